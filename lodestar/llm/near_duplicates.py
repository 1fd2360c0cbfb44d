"""Near-duplicate documents by SimHash fingerprints and Burkhard-Keller trees.

A document's 64-bit fingerprint sums the hashes of its word shingles bit by bit. Documents
are linked when their fingerprints differ in at most ``max_bits`` bits, and every connected
component is one group of near-duplicates.

Finding links: the fingerprint is cut into ``max_bits + shared`` blocks. Two fingerprints
within ``max_bits`` agree on at least ``shared`` whole blocks, so each one joins a shard for
every choice of ``shared`` blocks and no link is missed. A shard is searched with a BK-tree.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lodestar.llm.texts import add_columns, quoted
from lodestar.session import checkpoint

HASH_SEED = 42
SHARD_TARGET = 500


def fingerprint(text: bytes | None, shingle_words: int) -> int:
    """SimHash of one text as a signed 64-bit integer; 0 when it has no words.

    A-Z are lower-cased, words end at ASCII white space, and repeated shingles count each
    time. A text with fewer words than a shingle is one shingle. A bit is set when more than
    half of the shingle hashes have it.
    """
    words = (text or b"").lower().split()
    if not words:
        return 0
    line = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    n = max(1, len(words) - shingle_words + 1)
    starts = [0, *(ends[: n - 1] + 1).tolist()]
    stops = ends[len(words) - n :].tolist()
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(line[a:b], HASH_SEED) for a, b in zip(starts, stops)], np.uint64)
    ones = np.zeros(64, np.int64)
    for i in range(0, n, 65_536):
        bits = np.unpackbits(hashes[i : i + 65_536].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(ones * 2 > n, bitorder="little").view(np.int64)[0])


def add_fingerprints(docs: DataFrame, text: str = "text", shingle_words: int = 4, keep_text: bool = True) -> DataFrame:
    """Append ``fingerprint`` (BIGINT) to every row; NULL and empty texts get 0."""

    def start():
        return lambda texts: [[fingerprint(t, shingle_words) for t in texts]]

    return add_columns(docs, text, "fingerprint BIGINT", start, keep_text)


def tree_links(values: list[int], radius: int) -> list[tuple[int, int]]:
    """Spanning links (as positions) of the values within ``radius`` bits of each other.

    Values enter a BK-tree one by one; a search follows only edges whose length differs from
    the distance at hand by at most ``radius``. All values below an edge no longer than the
    radius are linked to its upper node, so such a subtree is left out once that node and
    the new value are in one group: a dense cluster costs little more than its size.
    """
    children: list[dict[int, int]] = []
    group = list(range(len(values)))
    links = []

    def find(i: int) -> int:
        while group[i] != i:
            group[i] = group[group[i]]
            i = group[i]
        return i

    for i, value in enumerate(values):
        stack = [(0, -1)] if i else []
        while stack:
            node, upper = stack.pop()
            if upper >= 0 and find(upper) == find(i):
                continue
            d = (value ^ values[node]).bit_count()
            if d <= radius and find(node) != find(i):
                group[find(i)] = find(node)
                links.append((i, node))
            for edge, child in children[node].items():
                if -radius <= edge - d <= radius:
                    stack.append((child, node if edge <= radius else -1))
        children.append({})
        if i:
            node = 0
            while (child := children[node].get(d := (value ^ values[node]).bit_count())) is not None:
                node = child
            children[node][d] = i
    return links


def shard_masks(max_bits: int, shared: int) -> list[int]:
    """Bit masks (signed) of every choice of ``shared`` blocks out of ``max_bits + shared``."""
    cuts = [round(64 * i / (max_bits + shared)) for i in range(max_bits + shared + 1)]
    blocks = [((1 << b) - 1) ^ ((1 << a) - 1) for a, b in zip(cuts, cuts[1:])]
    masks = [sum(c) for c in combinations(blocks, shared)]
    return [m - (1 << 64) if m >> 63 else m for m in masks]


def links(nodes: DataFrame, max_bits: int) -> DataFrame:
    """Links ``(a, b)`` between nodes ``(node, fingerprint)`` with distinct fingerprints.

    More fingerprints use more shared blocks, which keeps shards small; the links are the same.
    """
    n, shared = nodes.count(), 1
    while n / 2 ** (64 * shared / (max_bits + shared)) > SHARD_TARGET and shared < 4:
        shared += 1
    masks = F.array(*[F.struct(F.lit(i).alias("i"), F.lit(m).alias("mask")) for i, m in enumerate(shard_masks(max_bits, shared))])
    sharded = (
        nodes.select("node", "fingerprint", F.explode(masks).alias("m"))
        .select(F.xxhash64("m.i", F.col("fingerprint").bitwiseAND(F.col("m.mask"))).alias("shard"), "fingerprint", "node")
        .repartition("shard")
        .sortWithinPartitions("shard", "fingerprint")
    )

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def found(keys, prints, ids):
            out = []
            cuts = [0, *(np.flatnonzero(np.diff(keys)) + 1).tolist(), len(keys)]
            prints = prints.view(np.uint64).tolist()
            for a, b in zip(cuts, cuts[1:]):
                if b - a > 1:
                    out += [(ids[a + i], ids[a + j]) for i, j in tree_links(prints[a:b], max_bits)]
            return pa.RecordBatch.from_arrays(
                [pa.array([x[0] for x in out], pa.int64()), pa.array([x[1] for x in out], pa.int64())], names=["a", "b"]
            )

        held = [np.zeros(0, np.int64)] * 3
        for batch in batches:
            held = [np.concatenate([h, c.to_numpy(zero_copy_only=False)]) for h, c in zip(held, batch.columns)]
            last = int(np.searchsorted(held[0], held[0][-1])) if len(held[0]) else 0
            if last:
                yield found(*(h[:last] for h in held))
                held = [h[last:] for h in held]
        if len(held[0]):
            yield found(*held)

    return sharded.mapInArrow(search, "a BIGINT, b BIGINT")


def connected_components(edges: DataFrame, nodes: tuple[str, str] = ("a", "b")) -> DataFrame:
    """Smallest reachable node of every linked node, as ``(node, component)``.

    Alternates two steps until nothing changes: every node hands its larger neighbours to the
    smallest one it knows, then its smaller ones. The number of rounds grows with the logarithm of the
    longest chain, and no group is gathered anywhere. Both sides of a join are saved first, so that
    Spark can split a node with very many neighbours over several tasks.
    """
    a, b = (F.col(quoted(x)) for x in nodes)
    edges = checkpoint(edges.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).where("u <> v").distinct())
    before = None
    while True:
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = checkpoint(both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m")))
        edges = checkpoint(both.where("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct())
        least = checkpoint(edges.groupBy("u").agg(F.min("v").alias("m")))
        moved = edges.join(least, "u").where("v <> m").select(F.col("v").alias("u"), F.col("m").alias("v"))
        edges = checkpoint(moved.unionByName(least.withColumnRenamed("m", "v")).distinct())
        now = edges.agg(F.count("u"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if now == before:
            return edges.select(F.col("u").alias("node"), F.col("v").alias("component"))
        before = now


def linked_rows(docs: DataFrame, text: str, shingle_words: int, max_bits: int) -> tuple[DataFrame, DataFrame]:
    """``docs`` with ``fingerprint`` in place of the text, and ``(fingerprint, root)`` of every distinct fingerprint.

    ``root`` is the smallest fingerprint of a group. Groups are built from fingerprints alone, so
    rows that share an id, or have none, aren't joined by it.
    """
    prints = checkpoint(add_fingerprints(docs, text, shingle_words, keep_text=False))
    nodes = checkpoint(prints.select("fingerprint").distinct())
    merged = connected_components(links(nodes.select(F.col("fingerprint").alias("node"), "fingerprint"), max_bits))
    roots = nodes.join(merged, F.col("fingerprint") == F.col("node"), "left")
    return prints, roots.select("fingerprint", F.coalesce("component", "fingerprint").alias("root"))


def near_duplicate_groups(
    docs: DataFrame, doc_id: str = "doc_id", text: str = "text", shingle_words: int = 4, max_bits: int = 4
) -> DataFrame:
    """One row ``(doc_id, fingerprint, component_id)`` per row of ``docs``.

    ``component_id`` is the smallest id reachable over links of at most ``max_bits`` differing
    bits, and NULL for a group without any id. Texts without words share fingerprint 0 and link
    like any other. Repeated rows stay repeated. An empty table gives an empty table.
    """
    narrow = docs.select(F.col(quoted(doc_id)).cast("bigint").alias("doc_id"), F.col(quoted(text)).alias("text"))
    prints, roots = linked_rows(narrow, "text", shingle_words, max_bits)
    least = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("least")).join(roots, "fingerprint")
    named = roots.join(least.groupBy("root").agg(F.min("least").alias("component_id")), "root")
    return prints.join(named, "fingerprint").select("doc_id", "fingerprint", "component_id")


def drop_near_duplicates(
    docs: DataFrame, doc_id: str = "doc_id", text: str = "text", shingle_words: int = 4, max_bits: int = 4
) -> DataFrame:
    """Keep exactly one row of every group, with all its columns: the one with the smallest id.

    Rows without an id come last, and fingerprints decide between rows that share an id. Rows
    are found again by a hash of id and text, so different texts under one id don't displace
    each other.
    """
    row = F.xxhash64(F.col(quoted(doc_id)), F.col(quoted(text)))
    narrow = docs.select(F.col(quoted(doc_id)).alias("doc_id"), row.alias("row"), F.col(quoted(text)).alias("text"))
    prints, roots = linked_rows(narrow, "text", shingle_words, max_bits)
    order = F.struct(F.col("doc_id").isNull(), "doc_id", "fingerprint", "row")
    first = prints.join(roots, "fingerprint").groupBy("root").agg(F.min(order)["row"].alias("_row"))
    kept = docs.withColumn("_row", row).join(first, "_row", "left_semi").dropDuplicates(["_row"])
    return kept.select(*map(quoted, docs.columns))
