"""Document quality from text statistics: random Fourier features, ridge and isotonic calibration.

Each document becomes a short vector of statistics (length, case, symbols, repetition, layout).
Random Fourier features of these vectors approximate a Gaussian kernel. Partitions sum the
normal equations of a ridge regression on the labels, and an isotonic curve fitted on labelled
documents kept apart turns its scores into probabilities.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lodestar.llm.texts import add_columns, quoted, without
from lodestar.session import checkpoint

STATISTICS = (
    "log_words", "word_length", "word_length_spread", "upper_share", "digit_share", "symbol_share",
    "space_share", "wide_share", "symbol_words", "shouted_words", "distinct_share", "top_word_share",
    "repeated_next", "repeated_lines", "words_per_line", "ends_of_sentence",
)
UPPER = bytes(range(65, 91))
DIGITS = bytes(range(48, 58))
SPACES = b" \t\n\r\x0b\x0c"
SYMBOLS = bytes(b for b in range(33, 127) if not chr(b).isalnum() and chr(b) not in ".,;:'\"-()?")
WIDE = bytes(range(192, 256))
#: Normal equations are summed in this many tasks, whatever the number of rows.
SUMS = 32


def statistics(text: bytes | None) -> list[float]:
    """The ``STATISTICS`` of one whole text; all 0 for NULL, empty and blank texts."""
    text = text or b""
    words = text.split()
    if not words:
        return [0.0] * len(STATISTICS)
    n, size = len(words), len(text)
    share = lambda chars: (size - len(text.translate(None, chars))) / size
    lengths = np.fromiter(map(len, words), np.float64, n)
    counts = Counter(words)
    lines = [x for x in text.splitlines() if x.strip()]
    return [
        float(np.log1p(n)), float(np.log(lengths.mean())), float(np.log1p(lengths.std())), share(UPPER), share(DIGITS),
        share(SYMBOLS), share(SPACES), share(WIDE), sum(not w.translate(None, SYMBOLS) or w[-1] in SYMBOLS for w in words) / n,
        sum(map(bytes.isupper, words)) / n, float(np.log(len(counts)) / np.log(n + 1)), max(counts.values()) / (n + 1),
        sum(map(eq, words, words[1:])) / n, 1 - len(set(lines)) / len(lines), float(np.log1p(n / len(lines))),
        (text.count(b".") + text.count(b"?") + text.count(b"!")) / n,
    ]


def add_statistics(docs: DataFrame, text: str = "text", keep_text: bool = False) -> DataFrame:
    """Append ``statistics`` (ARRAY<DOUBLE>, see ``STATISTICS``) to every row."""
    return add_columns(docs, text, "statistics ARRAY<DOUBLE>", lambda: lambda texts: [[statistics(t) for t in texts]], keep_text)


@dataclass
class QualityModel:
    """Scaling, random directions, ridge weights and calibration steps."""

    mean: np.ndarray
    spread: np.ndarray
    directions: np.ndarray
    phases: np.ndarray
    weights: np.ndarray
    levels: tuple[np.ndarray, np.ndarray] = (np.array([0.0, 1.0]), np.array([0.0, 1.0]))

    def features(self, x: np.ndarray) -> np.ndarray:
        z = np.cos(((x - self.mean) / self.spread) @ self.directions + self.phases) * np.sqrt(2 / len(self.phases))
        return np.column_stack([np.ones(len(x)), z])

    def raw(self, x: np.ndarray) -> np.ndarray:
        return self.features(x) @ self.weights

    def probability(self, x: np.ndarray) -> np.ndarray:
        return np.interp(self.raw(x), *self.levels)


def isotonic(scores: np.ndarray, y: np.ndarray, n: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Non-decreasing calibration points (score, share of 1) by pooling adjacent violators.

    ``y`` sums the labels of ``n`` rows at each ascending score.
    """
    pools: list[list[float]] = []
    for s, a, b in zip(scores, y, n):
        pools.append([s * b, a, b])
        while len(pools) > 1 and pools[-2][1] * pools[-1][2] >= pools[-1][1] * pools[-2][2]:
            last = pools.pop()
            pools[-1] = [p + q for p, q in zip(pools[-1], last)]
    p = np.array(pools)
    share, rows = p[:, 1].sum() / p[:, 2].sum(), p[:, 2].sum()
    # One more row of average quality everywhere: certainty stays below 0 and 1, and the order is kept.
    return p[:, 0] / p[:, 2], (p[:, 1] / p[:, 2] * rows + share) / (rows + 1)


def train(stats: DataFrame, labels: DataFrame, doc_id: str = "doc_id", label: str = "quality", width: int = 256, ridge: float = 1e-3, seed: int = 11) -> QualityModel:
    """Fit on every labelled row of ``stats`` (``doc_id``, ``statistics``).

    One fifth of the labelled documents, chosen by a hash of the id, calibrates the scores of a
    ridge fit on the others. Sums of ``width``-sized matrices are all that reaches the driver.
    Without both labels every document gets the share of 1 among the labels (0.5 without any).
    """
    known = labels.where(F.col(quoted(label)).isin(0, 1)).select(F.col(quoted(doc_id)).alias("id"), F.col(quoted(label)).cast("double").alias("y"))
    rows = stats.select(F.col(quoted(doc_id)).alias("id"), "statistics").join(known, "id")
    rows = checkpoint(rows.select("y", "statistics", (F.pmod(F.xxhash64("id", F.lit(3)), F.lit(5)) == 0).alias("kept_apart")))
    k = len(STATISTICS)
    moments = rows.agg(F.count("y"), F.avg("y"), *[f(F.col("statistics")[i]) for i in range(k) for f in (F.avg, F.stddev_pop)]).first()
    rng = np.random.default_rng(seed)
    mean, spread = (np.array([m or 0.0 for m in moments[2 + i :: 2]]) for i in (0, 1))
    model = QualityModel(
        mean, np.maximum(spread, 1e-3), rng.normal(size=(k, width)) / np.sqrt(k), rng.uniform(0, 2 * np.pi, width), np.zeros(width + 1)
    )
    share = moments[1] if moments[0] else 0.5
    if not moments[0] or share in (0, 1):
        model.levels = (np.array([0.0]), np.array([share]))
        return model

    def normal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        gram = np.zeros((width + 1, width + 2))
        for batch in batches:
            z = model.features(np.array(batch.column(1).to_pylist()).reshape(-1, k))
            gram += z.T @ np.column_stack([z, batch.column(0).to_numpy(zero_copy_only=False)])
        yield pa.RecordBatch.from_arrays([pa.array([gram.tobytes()], pa.binary())], names=["gram"])

    parts = rows.where("NOT kept_apart").select("y", "statistics").repartition(SUMS).mapInArrow(normal, "gram BINARY")
    gram = sum(np.frombuffer(r["gram"]).reshape(width + 1, width + 2) for r in parts.toLocalIterator())
    n = gram[0, 0]
    model.weights = np.linalg.solve(gram[:, :-1] + ridge * max(n, 1) / width * np.eye(width + 1), gram[:, -1])

    def raw(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            s = model.raw(np.array(batch.column(1).to_pylist()).reshape(-1, k))
            yield pa.RecordBatch.from_arrays([pa.array(np.clip(np.round(s * 1000), -1000, 2000).astype(np.int64)), batch.column(0)], names=["s", "y"])

    apart = rows.where("kept_apart").select("y", "statistics").mapInArrow(raw, "s BIGINT, y DOUBLE")
    curve = sorted(apart.groupBy("s").agg(F.sum("y").alias("y"), F.count("y").alias("n")).collect())  # at most 3001 rows
    if curve:
        s, y, n = np.array(curve, float).T
        model.levels = isotonic(s / 1000, y, n)
    return model


def add_quality(stats: DataFrame, model: QualityModel, threshold: float = 0.5) -> DataFrame:
    """Replace ``statistics`` by ``score`` (0 to 1) and ``predicted`` (1 from ``threshold`` on)."""
    source = without(stats, ["score", "predicted"])
    at = source.columns.index("statistics")
    kept = [i for i in range(len(source.columns)) if i != at]
    names = [source.columns[i] for i in kept] + ["score", "predicted"]
    schema = source.drop("statistics").withColumns({"score": F.lit(0.0), "predicted": F.lit(0)}).schema

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            p = model.probability(np.array(batch.column(at).to_pylist()).reshape(-1, len(STATISTICS)))
            made = [pa.array(p), pa.array((p >= threshold).astype(np.int32))]
            yield pa.RecordBatch.from_arrays([*(batch.column(i) for i in kept), *made], names=names)

    return source.mapInArrow(run, schema)
