"""Near-duplicate documents by the overlap of their word shingles, found with HyperMinHash registers.

A document is the set of its shingles. Their 64-bit hashes are dealt into buckets by the first bits; a
bucket keeps its smallest hash as a 16-bit register: the number of leading zeros and the ten bits
behind them. Empty buckets borrow from others in a fixed order. Two registers agree with the
probability of the Jaccard similarity, but for chance collisions, which the estimate takes out.

Groups of registers (bands) propose pairs: at a similarity of 0.8, one pair in 300,000 shares none of
the 42 bands. Pairs are proposed in three steps, so that a group of many near copies never gives
all its pairs: every document meets one representative of its bands, then those representatives
it isn't yet connected with. What is still apart within a band meets in full if the band is small. In
a large one, documents meet only if they differ from a typical one in the same way (see
:func:`alike_changed`). A pair with a sufficient estimate is confirmed on the full sets.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import lru_cache
from math import isqrt

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lodestar.llm.near_duplicates import connected_components
from lodestar.llm.texts import WordHashes, add_columns, mix, quoted, window_hashes
from lodestar.operators.joins import join_per_key
from lodestar.session import checkpoint, save

BUCKET_BITS = 8
BUCKETS = 1 << BUCKET_BITS
MANTISSA_BITS = 10
BAND_REGISTERS = 6
BANDS = BUCKETS // BAND_REGISTERS
#: Packed texts and registers in a block of documents, and pairs that a task compares.
BLOCK_BYTES = 16_000_000
TASK_PAIRS = 20_000
#: Documents of a band that are all paired with each other if need be.
SMALL_BAND = 16
#: Members of a family that tell which of its shingles are common.
TYPICAL = 16
_RANDOM = np.random.default_rng(11)
#: Per bucket, the order in which it looks for a filled one to borrow from.
LENDERS = np.argsort(_RANDOM.random((BUCKETS, BUCKETS)), axis=1)
BAND_FACTORS = _RANDOM.integers(0, 1 << 63, (BANDS, BAND_REGISTERS), np.uint64) * np.uint64(2) + np.uint64(1)


class Shingles:
    """Distinct shingle hashes of texts."""

    def __init__(self, words: int):
        self.words, self.hashes = words, WordHashes()

    def of(self, text: bytes | None) -> np.ndarray:
        """Sorted hashes; a text with fewer words than a shingle is one shingle, one without words has none."""
        words = (text or b"").lower().split()
        size = min(self.words, len(words))
        n = len(words) - size + 1 if words else 0
        return np.unique(window_hashes(self.hashes.of(words), slice(0, n), size))


def registers(hashes: np.ndarray) -> np.ndarray:
    """The 256 registers of a sorted, non-empty array of hashes."""
    bucket = (hashes >> np.uint64(64 - BUCKET_BITS)).astype(np.int64)
    filled, first = np.unique(bucket, return_index=True)
    rest = hashes[first] & np.uint64((1 << (64 - BUCKET_BITS)) - 1)
    fraction, exponent = np.frexp(rest.astype(np.float64))
    mantissa = np.maximum((fraction * 2 - 1) * (1 << MANTISSA_BITS), 0).astype(np.int64)
    out = np.full(BUCKETS, -1)
    out[filled] = (64 - BUCKET_BITS + 1 - exponent) * (1 << MANTISSA_BITS) + mantissa
    if len(filled) < BUCKETS:
        lender = LENDERS[np.arange(BUCKETS), np.argmax(out[LENDERS] >= 0, axis=1)]
        out = np.where(out >= 0, out, out[lender])
    return out.astype(np.uint16)


def band_hashes(values: np.ndarray) -> np.ndarray:
    """One hash per band of registers; ``values`` holds the registers of one document per row."""
    banded = values[:, : BANDS * BAND_REGISTERS].reshape(-1, BANDS, BAND_REGISTERS).astype(np.uint64)
    return mix((banded * BAND_FACTORS).sum(axis=2, dtype=np.uint64) + np.arange(BANDS, dtype=np.uint64))


def chance_of_equal(a: int, b: int) -> float:
    """Probability that registers of two unrelated sets with ``a`` and ``b`` shingles agree."""
    edges = 2.0 ** -np.arange(0, 65 - BUCKET_BITS)

    def zeros(n):
        return -np.diff(-np.expm1(max(1.0, n / BUCKETS) * np.log1p(-np.minimum(edges, 1 - 1e-16))))

    return float((zeros(a) * zeros(b)).sum()) / (1 << MANTISSA_BITS)


def estimate(a: np.ndarray, b: np.ndarray, chance: float | np.ndarray) -> float | np.ndarray:
    """Jaccard similarity from the share of equal registers, without the chance collisions."""
    return ((a == b).mean(axis=-1) - chance) / (1 - chance)


class Tile:
    """Sets of two blocks of documents, and the pairs of them that overlap enough."""

    def __init__(self, shingles: Shingles, percent: int, chance: Callable[[int, int], float]):
        self.shingles, self.percent, self.chance = shingles, percent, chance
        share = percent / 100
        #: Estimates more than five standard errors below rule a pair out; all others are compared in full.
        self.least = share - 5 * (share * (1 - share) / BUCKETS) ** 0.5
        self.places: dict[int, int] = {}
        self.sizes: list[int] = []
        self.packed: list[tuple[bytes, bytes]] = []
        self.sets: dict[int, np.ndarray] = {}

    def add(self, nodes: list[int], sizes: list[int], registers: list[bytes], texts: list[bytes]) -> None:
        self.places.update(zip(nodes, range(len(self.sizes), len(self.sizes) + len(nodes))))
        self.sizes += sizes
        self.packed += zip(registers, texts)

    def set_of(self, place: int) -> np.ndarray:
        if place not in self.sets:
            self.sets[place] = self.shingles.of(zstandard.ZstdDecompressor().decompress(self.packed[place][1]))
        return self.sets[place]

    def overlap(self, a: int, b: int) -> bool:
        both = len(np.intersect1d(self.set_of(a), self.set_of(b), assume_unique=True))
        return 100 * both >= self.percent * (self.sizes[a] + self.sizes[b] - both)

    def linked(self, one: list[int], other: list[int]) -> list[int]:
        """Positions of the pairs that overlap enough."""
        a, b = (np.fromiter(map(self.places.__getitem__, x), np.int64, len(x)) for x in (one, other))
        sizes = np.array(self.sizes)
        at = np.flatnonzero(self.percent * np.maximum(sizes[a], sizes[b]) <= 100 * np.minimum(sizes[a], sizes[b]))
        used, rows = np.unique(np.concatenate([a[at], b[at]]), return_inverse=True)
        values = np.frombuffer(b"".join(self.packed[i][0] for i in used), np.uint16).reshape(-1, BUCKETS)
        chances = np.array([self.chance(self.sizes[i], self.sizes[k]) for i, k in zip(a[at], b[at])])
        near = at[estimate(values[rows[: len(at)]], values[rows[len(at) :]], chances) >= self.least]
        return [i for i in near.tolist() if self.overlap(int(a[i]), int(b[i]))]


def confirm(pairs: DataFrame, sets: DataFrame, set_bytes: int, shingle_words: int, percent: int) -> DataFrame:
    """Those ``pairs`` ``(a, b)`` whose sets overlap by ``percent`` or more.

    Documents are dealt into blocks, and pairs into tiles of two blocks. A document travels once to every tile
    that needs it, not once per pair, so a large family of similar documents costs little traffic. A
    tile's documents fit in memory, since the number of blocks follows ``set_bytes``, the size of ``sets``.
    """
    pairs = checkpoint(pairs)
    tasks = 1 + pairs.count() // TASK_PAIRS + set_bytes // BLOCK_BYTES
    blocks = 1 + max(set_bytes // BLOCK_BYTES, isqrt(2 * tasks))
    one, other = (F.pmod(F.xxhash64(c), F.lit(blocks)) for c in "ab")
    tiled = pairs.select((F.least(one, other) * blocks + F.greatest(one, other)).alias("tile"), "a", "b")
    needed = tiled.select("tile", F.explode(F.array("a", "b")).alias("node")).distinct()
    members = needed.join(sets, "node").withColumnRenamed("node", "a")
    rows = members.unionByName(tiled, allowMissingColumns=True).select("tile", "a", "b", "size", "registers", "text")

    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shingles, chance = Shingles(shingle_words), lru_cache(100_000)(chance_of_equal)
        tile, number = None, None
        for batch in batches:
            tiles, paired = batch.column(0).to_numpy(), batch.column(2).is_valid().to_numpy(zero_copy_only=False)
            cuts = [0, *(np.flatnonzero(np.diff(tiles) | np.diff(paired)) + 1).tolist(), batch.num_rows]
            for start, stop in zip(cuts, cuts[1:]):
                if start == stop:
                    continue
                if tiles[start] != number:
                    tile, number = Tile(shingles, percent, chance), tiles[start]
                a, b, *body = (c.slice(start, stop - start) for c in batch.columns[1:])
                if paired[start]:
                    linked = pa.array(tile.linked(a.to_pylist(), b.to_pylist()), pa.int64())
                    yield pa.RecordBatch.from_arrays([a.take(linked), b.take(linked)], names=["a", "b"])
                else:
                    tile.add(a.to_pylist(), *(c.to_pylist() for c in body))

    # In every tile the documents come first, then the pairs.
    ordered = rows.repartition(tasks, "tile").sortWithinPartitions("tile", F.col("b").asc_nulls_first())
    return ordered.mapInArrow(check, "a BIGINT, b BIGINT")


def add_sketches(docs: DataFrame, text: str, shingle_words: int) -> DataFrame:
    """Replace the text by its set: ``n_shingles``, a 128-bit ``key`` of the whole set, ``registers`` and the packed ``words``."""

    def start():
        shingles, pack = Shingles(shingle_words), zstandard.ZstdCompressor(level=3).compress

        def compute(texts):
            out = []
            for t in texts:
                found = shingles.of(t)
                n = len(found)
                out.append((n, xxhash.xxh3_128_digest(found.tobytes()), registers(found).tobytes(), pack(t)) if n else (0, None, None, None))
            return list(zip(*out)) if out else [[]] * 4

        return compute

    return add_columns(docs, text, "n_shingles BIGINT, key BINARY, registers BINARY, words BINARY", start, keep_text=False)


def add_bands(sets: DataFrame) -> DataFrame:
    """``(band, node)`` for every band of every set."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = np.frombuffer(b"".join(batch.column(1).to_pylist()), np.uint16).reshape(-1, BUCKETS)
            bands = band_hashes(values).view(np.int64).ravel()
            yield pa.RecordBatch.from_arrays([pa.array(bands), pa.array(np.repeat(batch.column(0).to_numpy(), BANDS))], names=["band", "node"])

    return sets.select("node", "registers").mapInArrow(run, "band BIGINT, node BIGINT")


def typical_sets(typical: DataFrame, shingle_words: int) -> DataFrame:
    """``(family, pivot, shingles, counts, mine)`` of every family in ``typical`` ``(family, place, node, text)``.

    The pivot is the member with ``place`` 1. ``shingles`` are those of all given members, ``counts`` says how many have
    each, and ``mine`` whether the pivot has it.
    """

    def run(group: pa.Table) -> pa.Table:
        shingles, unpack = Shingles(shingle_words), zstandard.ZstdDecompressor().decompress
        rows = sorted(group.to_pylist(), key=lambda row: row["place"])
        sets = [shingles.of(unpack(row["text"])) for row in rows]
        found, counts = np.unique(np.concatenate(sets), return_counts=True)
        made = [rows[0]["family"], rows[0]["node"], found.tobytes(), counts.astype(np.uint8).tobytes(), np.isin(found, sets[0]).tobytes()]
        return pa.table([[x] for x in made], names=["family", "pivot", "shingles", "counts", "mine"])

    return typical.groupBy("family").applyInArrow(run, "family BIGINT, pivot BIGINT, shingles BINARY, counts BINARY, mine BINARY")


def changes_of(found: np.ndarray, shingles: np.ndarray, counts: np.ndarray, mine: np.ndarray) -> np.ndarray:
    """Shingles that only one of ``found`` and the pivot has; those that few typical members share come first."""
    at = np.minimum(np.searchsorted(shingles, found), len(shingles) - 1)
    known = shingles[at] == found
    has = np.zeros(len(shingles), bool)
    has[at[known]] = True
    changed = np.flatnonzero(has != mine)
    shared = np.where(has[changed], counts[changed], counts.max() - counts[changed])
    return np.concatenate([found[~known], shingles[changed[np.lexsort((changed, mine[changed], shared))]]])


def add_changes(members: DataFrame, shingle_words: int, percent: int) -> DataFrame:
    """What sets each of ``members`` apart from the pivot of its family (see :func:`typical_sets`).

    One row ``(family, pivot, node, own, near, weight, change, rest)`` per changed shingle, and one without a
    ``change`` per member. ``rest`` counts the member's changes from this one on, in an order that holds for the whole
    family. ``near`` tells whether the member and the pivot overlap enough. Changes that can't be the first common
    one of a linked pair are left out.
    """
    more, less = 100 + percent, 100 - percent
    columns = ["family", "pivot", "node", "own", "text", "shingles", "counts", "mine"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shingles, unpack = Shingles(shingle_words), zstandard.ZstdDecompressor().decompress
        family, typical = None, None
        for batch in batches:
            rows, near, weights, changes, rests = [], [], [], [], []
            for i, (name, text) in enumerate(zip(batch.column(0).to_pylist(), batch.column(4).to_pylist())):
                if name != family:
                    family = name
                    typical = [np.frombuffer(batch.column(c)[i].as_py(), t) for c, t in ((5, np.uint64), (6, np.uint8), (7, bool))]
                found = shingles.of(unpack(text))
                changed = changes_of(found, *typical)
                weight, reach = more * len(changed) - less * len(found), less * int(typical[2].sum())
                # A near member's partner is a far one, with a weight above the reach; no weight is below minus the reach.
                least = weight + (reach if weight <= reach else -reach)
                rest = np.arange(len(changed), 0, -1)
                kept = int(np.count_nonzero(2 * more * rest >= least))
                rows.append(np.full(kept + 1, i))
                near.append(np.full(kept + 1, weight <= reach))
                weights.append(np.full(kept + 1, weight))
                changes.append(pa.array([None, *changed[:kept].view(np.int64).tolist()], pa.int64()))
                rests.append(np.append(0, rest[:kept]))
            if rows:
                at, *whole = (pa.array(np.concatenate(x)) for x in (rows, near, weights, rests))
                yield pa.RecordBatch.from_arrays(
                    [*(batch.column(c).take(at) for c in range(4)), *whole[:2], pa.concat_arrays(changes), whole[2]],
                    names=[*columns[:4], "near", "weight", "change", "rest"],
                )

    ordered = members.select(*columns).sortWithinPartitions("family")
    return ordered.mapInArrow(run, "family BIGINT, pivot BIGINT, node BIGINT, own BIGINT, near BOOLEAN, weight BIGINT, change BIGINT, rest BIGINT")


def alike_changed(bands: DataFrame, sets: DataFrame, shingle_words: int, percent: int) -> tuple[DataFrame, DataFrame]:
    """Links ``(a, b)`` within large ``bands`` ``(band, node, own, main, size)``, and pairs that may be further ones.

    Bands with the same main group are one family. Its pivot is the document of that group that shares most bands with
    others. Let C be the shingles that set a document apart from the pivot. Two documents differ in |C1| + |C2| - 2
    |C1 and C2| shingles, so the sizes alone say how many changes a linked pair must have in common. Near copies that were
    edited independently have few, so they never meet, however many there are.
    """
    members = bands.groupBy(F.col("main").alias("family"), "node").agg(F.first("own").alias("own"), F.sum("size").alias("met"))
    members = checkpoint(members)
    place = F.row_number().over(Window.partitionBy("family").orderBy(F.col("met").desc(), "node"))
    first = members.where("own = family").withColumn("place", place).where(F.col("place") <= TYPICAL)
    texts = sets.select("node", "text")
    typical = typical_sets(first.join(texts, "node").select("family", "place", "node", "text"), shingle_words)
    told = checkpoint(typical.join(members.groupBy("family").agg(F.count("node").alias("n")), "family"))
    changes = save(add_changes(join_per_key(members.join(texts, "node"), told, "family", "n"), shingle_words, percent), "set_changes")

    links = changes.where("change is null and near and own <> family").select(F.col("node").alias("a"), F.col("pivot").alias("b"))
    changes = changes.where("change is not null").withColumn("own", F.when(F.col("near"), F.col("family")).otherwise(F.col("own")))
    apart = changes.where("own <> family").select("family", "change", *(F.col(c).alias(f"a_{c}") for c in ("node", "own", "weight", "rest")))
    common = (F.col("own") != F.col("a_own")) & ((F.col("own") == F.col("family")) | (F.col("a_node") < F.col("node")))
    enough = 2 * (100 + percent) * F.least("rest", "a_rest") >= F.col("weight") + F.col("a_weight")
    pairs = apart.join(changes, ["family", "change"]).where(common & enough)
    return links, pairs.select(F.col("a_node").alias("a"), F.col("node").alias("b"))


def linked_sets(sets: DataFrame, shingle_words: int, percent: int) -> DataFrame:
    """``(node, component)`` of all linked nodes of ``sets`` ``(node, size, registers, text)``."""
    bands = add_bands(sets)
    centers = checkpoint(bands.groupBy("band").agg(F.min("node").alias("center"), F.count("node").alias("n")).where("n > 1"))
    shared = save(join_per_key(bands, centers, "band", "n").select("band", "node", "center"), "shared_bands")
    near = save(sets.join(shared.select("node").distinct(), "node", "left_semi"), "near_sets")
    near_bytes = near.agg(F.sum(F.octet_length("text") + F.octet_length("registers"))).first()[0] or 0

    def placed(members: DataFrame, groups: DataFrame, node: str, name: str) -> DataFrame:
        renamed = groups.select(F.col("node").alias(node), F.col("component").alias(name))
        return members.join(renamed, node, "left").withColumn(name, F.coalesce(name, node))

    met = shared.where("node <> center").groupBy("node", "center").count()
    best = met.groupBy("node").agg(F.max(F.struct("count", -F.col("center"))).alias("best"))
    links = checkpoint(confirm(best.select(F.col("node").alias("a"), (-F.col("best.col2")).alias("b")), near, near_bytes, shingle_words, percent))
    stars = links.select(F.col("a").alias("node"), F.col("b").alias("component"))

    apart = placed(placed(met, stars, "node", "own"), stars, "center", "its").where("own <> its and own <> center")
    links = checkpoint(links.unionByName(confirm(apart.select(F.col("node").alias("a"), F.col("center").alias("b")), near, near_bytes, shingle_words, percent)))
    groups = connected_components(links)

    members = placed(shared.select("band", "node"), groups, "node", "own")
    sizes = members.groupBy("band", "own").count()
    mixed = checkpoint(sizes.groupBy("band").agg(F.max(F.struct("count", "own"))["own"].alias("main"), F.count("own").alias("groups"), F.sum("count").alias("size")).where("groups > 1"))
    open_bands = checkpoint(members.join(mixed.select("band", "main", "size"), "band"))
    small = open_bands.where(F.col("size") <= SMALL_BAND)
    few = small.where("own <> main").select("band", F.col("node").alias("a"), F.col("own").alias("a_own"))
    pairs = few.join(small, "band").where("own <> a_own and (own = main or a < node)").select("a", F.col("node").alias("b"))
    certain, possible = alike_changed(open_bands.where(F.col("size") > SMALL_BAND), near, shingle_words, percent)
    late = checkpoint(certain.unionByName(confirm(pairs.unionByName(possible).distinct(), near, near_bytes, shingle_words, percent)))
    return groups if late.isEmpty() else connected_components(links.unionByName(late))


def overlap_groups(
    docs: DataFrame, doc_id: str = "doc_id", text: str = "text", shingle_words: int = 2, percent: int = 80
) -> DataFrame:
    """One row ``(doc_id, n_shingles, component_id, kept)`` per row of ``docs``.

    Documents are linked when their sets of distinct shingles share at least ``percent`` of their union. A-Z
    are lower-cased and words end at ASCII white space; a text with fewer words than a shingle is one
    shingle. ``component_id`` is the smallest id reachable over links, and ``kept`` is true for that document.

    Documents without words are linked with nothing. Rows that repeat an id count as one document. Rows
    without an id are linked with nothing either: they stay, with a NULL ``component_id``. An empty table
    gives an empty one.
    """
    narrow = docs.select(F.col(quoted(doc_id)).cast("bigint").alias("doc_id"), F.col(quoted(text)).alias("text"))
    rows = save(add_sketches(narrow, "text", shingle_words), "set_sketches")
    known = rows.where("key is not null and doc_id is not null")
    classes = checkpoint(known.groupBy("key").agg(F.min("doc_id").alias("node"), F.count("key").alias("n")))
    first = known.join(classes.select("key", F.col("node").alias("doc_id")), ["key", "doc_id"], "left_semi")
    sets = first.select(F.col("doc_id").alias("node"), F.col("n_shingles").alias("size"), "registers", F.col("words").alias("text"))
    groups = linked_sets(sets, shingle_words, percent)
    named = checkpoint(classes.join(groups, "node", "left").select("key", "n", F.coalesce("component", "node").alias("component_id")))
    found = join_per_key(known.select("doc_id", "n_shingles", "key"), named, "key", "n").select("doc_id", "n_shingles", "component_id")
    alone = rows.where("key is null or doc_id is null").select("doc_id", "n_shingles", F.col("doc_id").alias("component_id"))
    return found.unionByName(alone).withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)))
