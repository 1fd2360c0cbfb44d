"""Find benchmark questions and answers inside documents with one Aho-Corasick automaton.

Texts are normalised to lower-case words (letters A-Z lowered; digits, letters and everything
beyond ASCII belong to words). Every run of ``window`` item words is one pattern; an item with
fewer words is one pattern as a whole. Each document is scanned once, and hits are mapped back
to word numbers and to character offsets of the original text.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import ahocorasick
import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lodestar.llm.texts import add_columns, quoted
from lodestar.session import checkpoint

#: Item text per automaton; a larger benchmark is matched in several scans.
BLOCK_BYTES = 16_000_000

#: A-Z become a-z; ASCII characters other than digits and letters become spaces.
WORD_BYTES = bytes(
    b + 32 if 65 <= b <= 90 else b if b >= 128 or 48 <= b <= 57 or 97 <= b <= 122 else 32 for b in range(256)
)

FIELDS = (
    "n_words BIGINT, hits ARRAY<STRUCT<first: INT, last: INT>>, "
    "spans ARRAY<STRUCT<start: INT, stop: INT>>, items ARRAY<STRING>"
)


def automaton(items: list[tuple[str | None, bytes]], window: int):
    """Automaton over the windows of ``(item_id, text)``; a value is (words, ids of its items)."""
    owners: dict[bytes, set] = defaultdict(set)
    for item, text in items:
        words = text.translate(WORD_BYTES).split()
        for i in range(max(1, len(words) - window + 1) if words else 0):
            owners[b" " + b" ".join(words[i : i + window]) + b" "].add(item)
    found = ahocorasick.Automaton()
    for pattern, ids in owners.items():
        found.add_word(pattern.decode("latin-1"), (pattern.count(b" ") - 1, frozenset(ids) - {None}))
    if owners:
        found.make_automaton()
    return found


def merged(ranges: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Disjoint sorted word ranges covering the same words (both ends included)."""
    out: list[tuple[int, int]] = []
    for a, b in sorted(ranges):
        if out and a <= out[-1][1] + 1:
            out[-1] = (out[-1][0], max(b, out[-1][1]))
        else:
            out.append((a, b))
    return out


def scan(text: bytes, patterns) -> tuple[int, list[tuple[int, int]], set[str]]:
    """Number of words, ranges of hit words and the ids of the items found in one text."""
    words = text.translate(WORD_BYTES).split()
    if not words or not len(patterns):
        return len(words), [], set()
    line = b" " + b" ".join(words) + b" "
    hits = list(patterns.iter(line.decode("latin-1")))
    if not hits:
        return len(words), [], set()
    gaps = np.flatnonzero(np.frombuffer(line, np.uint8) == 32)
    last = np.searchsorted(gaps, [end for end, _ in hits]) - 1
    ranges = {(int(b) - n + 1, int(b)) for b, (_, (n, _)) in zip(last, hits)}
    return len(words), merged(list(ranges)), set().union(*{ids for _, (_, ids) in hits})


def spans(text: bytes, ranges: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Character offsets (start, stop) in the original text of ranges of words."""
    if not ranges:
        return []
    inside = np.frombuffer(text.translate(WORD_BYTES), np.uint8) != 32
    edges = np.flatnonzero(np.diff(np.concatenate([[False], inside, [False]]).astype(np.int8)))
    chars = np.concatenate([[0], np.cumsum(np.frombuffer(text, np.uint8) & 0xC0 != 0x80)])
    return [(int(chars[edges[2 * a]]), int(chars[edges[2 * b + 1]])) for a, b in ranges]


def blocks(benchmark: DataFrame, item_id: str, text: str) -> Iterator[list[tuple[str | None, bytes]]]:
    """Distinct items in lists of at most ``BLOCK_BYTES`` of text, read partition by partition."""
    items = benchmark.select(F.col(quoted(item_id)).cast("string"), F.col(quoted(text)).cast("binary")).dropna(subset=[text]).distinct()
    held, size = [], 0
    for item, body in items.toLocalIterator():
        if held and size + len(body) > BLOCK_BYTES:
            yield held
            held, size = [], 0
        held.append((item, bytes(body)))
        size += len(body)
    yield held


def find_benchmark_text(
    docs: DataFrame,
    benchmark: DataFrame,
    text: str = "text",
    item_id: str = "item_id",
    item_text: str = "text",
    window: int = 10,
) -> DataFrame:
    """Append what each document shares with the benchmark; no shuffle of the documents.

    New columns: ``n_words``; ``hits`` (ranges of hit word numbers, both ends included);
    ``spans`` (their character offsets in the original text, stop excluded); ``items`` (ids of
    the items found, sorted as text). NULL texts have no words; NULL item texts are ignored;
    repeated items count once; an item without an id marks words but is not listed.

    Items are matched in blocks of bounded size. With more than one block the partial result
    is checkpointed between scans, so no process ever holds more than one block.
    """
    spark = docs.sparkSession
    earlier = {"hits": "_hits_before", "items": "_items_before"}
    scanned = None
    for block in blocks(benchmark, item_id, item_text):
        shared = spark.sparkContext.broadcast(block)

        def start(shared=shared):
            patterns = automaton(shared.value, window)

            def compute(texts, *before):
                rows = []
                for i, t in enumerate(texts):
                    n, ranges, ids = scan(t or b"", patterns)
                    if before:
                        ranges = merged(ranges + [(r["first"], r["last"]) for r in before[0][i]])
                        ids = ids.union(before[1][i])
                    rows.append((n, ranges, spans(t or b"", ranges), sorted(ids)))
                return [
                    [n for n, _, _, _ in rows],
                    [[{"first": a, "last": b} for a, b in ranges] for _, ranges, _, _ in rows],
                    [[{"start": a, "stop": b} for a, b in chars] for _, _, chars, _ in rows],
                    [ids for _, _, _, ids in rows],
                ]

            return compute

        if scanned is None:
            scanned = add_columns(docs, text, FIELDS, start)
        else:
            scanned = add_columns(checkpoint(scanned).withColumnsRenamed(earlier), text, FIELDS, start, given=tuple(earlier.values()))
    return scanned


def hit_words() -> Column:
    """Number of words covered by ``hits``."""
    return F.aggregate("hits", F.lit(0).cast("bigint"), lambda n, r: n + r["last"] - r["first"] + 1)
