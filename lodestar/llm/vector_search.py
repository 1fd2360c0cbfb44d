"""Exact top-k vector search with multi-resolution segment statistics.

Vectors are cut into segments. A segment's mean and deviation bound its share of an inner product
from above (and so the distance from below): sum(q * x) <= n * (mean_q * mean_x + dev_q * dev_x).
Each task compares a block of queries with its rows coarse to fine and computes exact scores only
for pairs whose bound still reaches the query's k-th best score so far.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from lodestar.llm.texts import quoted
from lodestar.session import checkpoint

#: Segments per resolution, coarse to fine.
RESOLUTIONS = (4, 16)
QUERY_BLOCK = 4096
CHUNK = 2048
#: Above this share of surviving pairs, scoring a whole chunk at once is cheaper than picking pairs.
DENSE = 0.1


def usable(vector: Column) -> Column:
    """True for vectors without NULL, NaN or infinite components (empty ones included)."""
    ok = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(ok, F.lit(False))


def scaled(column: pa.Array, scale: int, width: int | None = None) -> np.ndarray:
    """Rows of ``floor(scale * x)`` as doubles; short vectors are filled up with zeros."""
    lengths = np.diff(column.offsets.to_numpy())
    values = np.floor(column.flatten().to_numpy(zero_copy_only=False).astype(np.float64) * scale)
    width = int(lengths.max(initial=0)) if width is None else width
    out = np.zeros((len(column), width))
    at = np.arange(len(values)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    rows = np.repeat(np.arange(len(column)), lengths)
    out[rows[at < width], at[at < width]] = values[at < width]
    return out


def summary(x: np.ndarray, segments: int) -> np.ndarray:
    """Segment means and deviations, weighted so that a dot product of two summaries is the bound."""
    parts = np.array_split(x, min(segments, max(1, x.shape[1])), axis=1)
    root = [np.sqrt(p.shape[1]) for p in parts]
    return np.column_stack([r * p.mean(axis=1) for r, p in zip(root, parts)] + [r * p.std(axis=1) for r, p in zip(root, parts)])


class Best:
    """The k best rows of every query so far; ties go to the smaller id."""

    def __init__(self, ids: np.ndarray, queries: np.ndarray, k: int):
        self.ids, self.queries, self.k = ids, queries, k
        self.summaries = [summary(queries, s) for s in RESOLUTIONS] if queries.shape[1] else []
        self.least = np.full(len(ids), -np.inf)
        self.rows = (np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.int64))

    def scores(self, x: np.ndarray, q: np.ndarray, c: np.ndarray) -> np.ndarray:
        """Exact scores of the pairs ``(q, c)``; whole numbers beyond 2^53 are summed as such."""
        limit = np.abs(x).max(initial=0) * np.abs(self.queries).max(initial=0) * max(1, x.shape[1])
        kind = np.float64 if limit < 2**53 else np.int64
        left, right = self.queries.astype(kind), x.astype(kind)
        if len(q) > DENSE * len(self.ids) * len(x):
            return (left @ right.T)[q, c].astype(np.int64)
        pieces = range(0, len(q), 1 << 18)
        return np.concatenate([np.einsum("ij,ij->i", left[q[i : i + (1 << 18)]], right[c[i : i + (1 << 18)]]) for i in pieces] or [np.zeros(0)]).astype(np.int64)

    def add(self, ids: np.ndarray, x: np.ndarray) -> None:
        wanted = self.least[:, None] * (1 - 1e-9 * np.sign(self.least[:, None])) - 1e-6
        q = c = None
        for mine, segments in zip(self.summaries, RESOLUTIONS):
            theirs = summary(x, segments)
            if q is None or len(q) > DENSE * len(self.ids) * len(x):
                q, c = np.nonzero(mine @ theirs.T >= wanted)
            else:
                near = np.einsum("ij,ij->i", mine[q], theirs[c]) >= wanted[q, 0]
                q, c = q[near], c[near]
        if q is None:
            q, c = (a.ravel() for a in np.indices((len(self.ids), len(x))))
        s = self.scores(x, q, c)
        good = (s >= self.least[q]) & (self.ids[q] != ids[c])
        rows = [np.concatenate(p) for p in zip(self.rows, (q[good], s[good], ids[c[good]]))]
        order = np.lexsort((rows[2], -rows[1], rows[0]))
        q, s, found = (r[order] for r in rows)
        # A repeated row has the same score, so its copies lie side by side.
        new = np.ones(len(q), bool)
        new[1:] = (np.diff(q) != 0) | (np.diff(s) != 0) | (np.diff(found) != 0)
        q, s, found = q[new], s[new], found[new]
        first = np.searchsorted(q, q)
        place = np.arange(len(q)) - first
        kept = place < self.k
        self.rows = (q[kept], s[kept], found[kept])
        last = place == self.k - 1
        self.least[q[last]] = s[last]


def top_k(vectors: DataFrame, queries: DataFrame, k: int = 5, scale: int = 256, vec_id: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """The ``k`` rows of ``vectors`` with the highest inner product for every row of ``queries``.

    Components count as ``floor(scale * x)``. Returns ``(query_id, rank, vec_id, score)``; a row
    is never its own neighbour, and ties go to the smaller id. Rows without an id, NULL vectors and
    vectors with a NULL or non-finite component take no part on either side.

    Repeated rows (same id and vector) count once: as queries they give one list of ``k`` rows,
    and as neighbours they take one rank. An id that asks with several vectors gets a list for
    each of them.

    Queries are read in blocks of ``QUERY_BLOCK``. Each block is broadcast, compared with all
    rows in one pass and let go before the next, so memory doesn't grow with their number.
    """
    rows = vectors.select(F.col(quoted(vec_id)).cast("bigint").alias("id"), F.col(quoted(vector)).alias("v")).where(F.col("id").isNotNull() & usable(F.col("v")))
    asked = queries.select(F.col(quoted(vec_id)).cast("bigint").alias("id"), F.col(quoted(vector)).alias("v")).where(F.col("id").isNotNull() & usable(F.col("v"))).distinct()
    spark = vectors.sparkSession
    found = spark.createDataFrame([], "query_id BIGINT, rank INT, vec_id BIGINT, score BIGINT")

    def blocks() -> Iterator[list]:
        held = []
        for row in asked.toLocalIterator():
            held.append(row)
            if len(held) == QUERY_BLOCK:
                yield held
                held = []
        if held:
            yield held

    for block in blocks():
        ids = np.array([r["id"] for r in block], np.int64)
        values = scaled(pa.array([r["v"] for r in block], pa.list_(pa.float64())), scale)
        shared = spark.sparkContext.broadcast((ids, values))

        def compare(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            best = Best(*shared.value, k)
            for batch in batches:
                for i in range(0, batch.num_rows, CHUNK):
                    part = batch.slice(i, CHUNK)
                    best.add(part.column(0).to_numpy(), scaled(part.column(1), scale, best.queries.shape[1]))
            q, s, c = best.rows
            yield pa.RecordBatch.from_arrays([pa.array(q), pa.array(best.ids[q]), pa.array(c), pa.array(s)], names=["query", "query_id", "vec_id", "score"])

        # Copies of a row that several tasks found share a rank, and one of them stays.
        order = W.partitionBy("query").orderBy(F.desc("score"), "vec_id")
        ranked = rows.mapInArrow(compare, "query BIGINT, query_id BIGINT, vec_id BIGINT, score BIGINT").withColumn("rank", F.dense_rank().over(order))
        best_rows = ranked.where(F.col("rank") <= k).dropDuplicates(["query", "rank"])
        found = found.unionByName(checkpoint(best_rows.select("query_id", "rank", "vec_id", "score")))
        shared.unpersist()
    return found
