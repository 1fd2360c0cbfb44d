"""Group spelling variants: words that one inserted, deleted or replaced letter turns into a far more common one.

Words are compared through a bit-sliced index. For every (position, letter) one bit set says which
words of a shard have that letter there, and a Python integer holds such a set. Reading a word letter by
letter, a few bit operations carry along the set of words that match it so far without an error
and the sets that match with one error: replaced (same position), deleted (one position lower) or
inserted (one higher).

Two words that differ in one letter agree in their first or in their last half, so a word only meets the
words of four shards. Only words, never texts, are sent there.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from itertools import chain, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lodestar.llm.texts import quoted, slices
from lodestar.session import checkpoint

#: A-Z, a-z and the letters from U+00C0 to U+00FF, as UTF-8.
LETTERS = rb"(?:[A-Za-z]|\xc3[\x80-\xbf])+"
SEND_WORDS = 400_000
INDEX_WORDS = 65_536


def word_counts(docs: DataFrame, text: str = "text", least_letters: int = 6, least_count: int = 5) -> DataFrame:
    """``(word, n)``: words of letters with only A-Z lower-cased, counted over all texts (NULL: none)."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        find, seen = re.compile(LETTERS).findall, Counter()

        def send():
            long = {t: n for w, n in seen.items() if len(w) >= least_letters and len(t := w.decode()) >= least_letters}
            seen.clear()
            return pa.RecordBatch.from_arrays([pa.array(long.keys(), pa.string()), pa.array(long.values(), pa.int64())], names=["word", "n"])

        for batch in batches:
            for piece in slices(batch, 0):
                for value in piece.column(0).cast(pa.binary()).to_pylist():
                    seen.update(find((value or b"").lower()))
                    if len(seen) > SEND_WORDS:
                        yield send()
        yield send()

    partial = docs.select(F.col(quoted(text)).alias("text")).mapInArrow(count, "word STRING, n BIGINT")
    return partial.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= least_count)


class LetterIndex:
    """Bit sets of the words that have a letter at a position."""

    def __init__(self, words: list[str]):
        size = len(words) // 8 + 1
        sets: dict = defaultdict(lambda: bytearray(size))
        for i, word in enumerate(words):
            for place in enumerate(word):
                sets[place][i >> 3] |= 1 << (i & 7)
            sets[len(word)][i >> 3] |= 1 << (i & 7)
        self.sets = {place: int.from_bytes(x, "little") for place, x in sets.items()}
        self.all = (1 << len(words)) - 1

    def near(self, word: str, apart: int = 0) -> tuple[int, int, int]:
        """Words one replaced, one deleted and one inserted letter away from ``word``.

        With ``apart``, words with the same first ``apart`` letters are left out.
        """
        get = self.sets.get
        same, replaced, deleted, inserted, alike = self.all, 0, 0, 0, 0
        for i, letter in enumerate(word):
            if apart and i == apart:
                alike = same
            here = get((i, letter), 0)
            replaced = replaced & here | same & ~here
            deleted = deleted & get((i - 1, letter), 0) | same
            inserted = (inserted | same) & get((i + 1, letter), 0)
            same &= here
        n = len(word)
        keep = ~alike
        return replaced & get(n, 0) & keep, deleted & get(n - 1, 0) & keep, (inserted | same) & get(n + 1, 0) & keep


def near_words(shard: str, rows: list[tuple[str, int]]) -> Iterator[tuple[str, int, int, str]]:
    """``(word, near words, n of the most frequent one, that word)`` for the words of one shard.

    A shard ``<length><side><letters>`` holds pairs whose shorter word has that length: words with the
    same first half (side ``<``) or the same last half but another first one (``>``).
    """
    side = "<" if "<" in shard else ">"
    length = int(shard.partition(side)[0])
    apart = 0 if side == "<" else length // 2
    for start in range(0, len(rows), INDEX_WORDS):
        block = rows[start : start + INDEX_WORDS]
        index = LetterIndex([w for w, _ in block])
        for word, _ in rows:
            replaced, deleted, inserted = index.near(word, apart)
            left = replaced | inserted if len(word) == length else deleted
            if left:
                found = []
                while left:
                    low = left & -left
                    found.append(block[low.bit_length() - 1])
                    left ^= low
                best, n = min(found, key=lambda x: (-x[1], x[0]))
                yield word, len(found), n, best


def nearest_forms(counts: DataFrame) -> DataFrame:
    """Per word of ``counts`` with near words: ``(word, n_near, best)``, ``best`` being ``(-n, word)`` of the most frequent."""
    length = F.char_length("word")
    shards = []
    for shorter in (length, length - 1):
        half = F.floor(shorter / 2).cast("int")
        shards += [F.concat(shorter, F.lit("<"), F.left("word", half)), F.concat(shorter, F.lit(">"), F.right("word", half))]
    sharded = counts.select(F.explode(F.array(*shards)).alias("shard"), "word", "n").repartition("shard").sortWithinPartitions("shard")

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = chain.from_iterable(zip(*(c.to_pylist() for c in b.columns)) for b in batches)
        out = []

        def send():
            columns = [pa.array(c, t) for c, t in zip(zip(*out), (pa.string(), pa.int64(), pa.int64(), pa.string()))]
            out.clear()
            return pa.RecordBatch.from_arrays(columns, names=["word", "near", "n", "form"])

        for shard, members in groupby(rows, itemgetter(0)):
            members = [m[1:] for m in members]
            if len(members) > 1:
                out += near_words(shard, members)
                if len(out) > 50_000:
                    yield send()
        if out:
            yield send()

    found = sharded.mapInArrow(search, "word STRING, near BIGINT, n BIGINT, form STRING")
    return found.groupBy("word").agg(F.sum("near").alias("n_near"), F.min(F.struct(-F.col("n"), "form")).alias("best"))


def follow(forms: DataFrame) -> DataFrame:
    """``(word, root)``: where the chain of ``form`` ends; every pass doubles the steps taken."""
    table = checkpoint(forms.select("word", F.coalesce("form", "word").alias("root")))
    while True:
        step = table.select(F.col("word").alias("root"), F.col("root").alias("next"))
        moved = checkpoint(table.join(step, "root").select("word", F.col("next").alias("root"), (F.col("next") != F.col("root")).alias("moved")))
        table = moved.select("word", "root")
        if moved.where("moved").isEmpty():
            return table


def spelling_variants(
    docs: DataFrame, text: str = "text", least_letters: int = 6, least_count: int = 5, ratio: int = 5
) -> DataFrame:
    """One row ``(word, form, root, n, n_near, form_n)`` for every word of ``docs`` that is long and frequent enough.

    ``n`` counts the word in all texts and ``n_near`` the other such words that differ from it in exactly one inserted,
    deleted or replaced letter. ``form`` is the most frequent of those (ties: the smallest in code-point
    order) if it occurs at least ``ratio`` (over 1) times as often as the word, else NULL; ``form_n`` is its count.
    ``root`` follows the forms to the last one and is the word itself without any.

    Repeated rows count each time. NULL and empty texts hold no words, and an empty table gives an empty one.
    """
    counts = checkpoint(word_counts(docs, text, least_letters, least_count))
    joined = counts.join(nearest_forms(counts), "word", "left")
    chosen = -F.col("best.col1") >= ratio * F.col("n")
    forms = checkpoint(
        joined.select(
            "word", F.when(chosen, F.col("best.form")).alias("form"), "n",
            F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(chosen, -F.col("best.col1")).alias("form_n"),
        )
    )
    return forms.join(follow(forms), "word").select("word", "form", "root", "n", "n_near", "form_n")
