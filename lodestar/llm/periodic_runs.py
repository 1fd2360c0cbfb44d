"""Find stretches of text that repeat with a period, such as looping boilerplate or stuck generators.

A stretch has period ``q`` when words ``q`` apart are equal, so it lies on one diagonal of the
word-by-word comparison of a text with itself. Diagonals are sparse: word after word is linked to its
earlier occurrences, and a lag becomes active only where a word returns at equal distances as
often as a run needs. The match lengths of an active lag then give its runs, at once and exactly. What a run
repeats is left out of the further search, so text that loops for very long costs little more than
its length.
"""

from __future__ import annotations

from fractions import Fraction

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lodestar.llm.texts import add_columns, quoted

RUN = "STRUCT<start: BIGINT, length: BIGINT, period: BIGINT>"


def runs_on_lag(ids: np.ndarray, lag: int, least: int) -> list[tuple[int, int, int]]:
    """Maximal runs ``(start, length, lag)`` of at least ``least`` words on one diagonal."""
    match = np.zeros(len(ids) - lag + 2, np.int8)
    match[1:-1] = ids[lag:] == ids[:-lag]
    turns = np.flatnonzero(np.diff(match))
    starts, lengths = turns[::2], turns[1::2] - turns[::2] + lag
    long = lengths >= least
    return [(s, n, lag) for s, n in zip(starts[long].tolist(), lengths[long].tolist())]


def periodic_runs(words: list, least_words: int = 6, least_periods: int = 4) -> list[tuple[int, int, int]]:
    """All runs ``(start, length, period)`` of a word sequence, by start and period.

    ``period`` is the smallest one of the stretch; no neighbouring word could extend it. A run has
    at least ``least_words`` words and ``least_periods`` (two or more) periods.

    All words look at their last earlier occurrence first, then at the one before, and so on.
    """
    number: dict = {}
    ids = np.array([number.setdefault(w, len(number)) for w in words], np.int32)
    if len(number) == len(words):
        return []
    order = np.argsort(ids, kind="stable")
    word = ids[order]
    ends = np.searchsorted(word, np.arange(len(number)), side="right") - 1
    first, last = order[np.append(0, ends[:-1] + 1)], order[ends]
    furthest = np.full(len(number), len(ids))
    found: dict[tuple[int, int], int] = {}
    known: set[int] = set()
    at, back = np.arange(len(ids)), 0
    while len(at):
        back += 1
        at = at[: np.searchsorted(at, len(order) - (least_periods - 1) * back)]
        at = at[word[at] == word[at + (least_periods - 1) * back]]
        lag = order[at + back] - order[at]
        even = at
        for k in range(2, least_periods):
            same = order[even + k * back] - order[even + (k - 1) * back] == lag
            even, lag = even[same], lag[same]
        for q in np.unique(lag).tolist() if len(lag) else []:
            if q in known:
                continue
            known.add(q)
            for start, length, _ in runs_on_lag(ids, q, max(least_words, least_periods * q)):
                found[start, length] = min(q, found.get((start, length), q))
                if least_periods > 2:
                    inside, times = np.unique(ids[start : start + q], return_counts=True)
                    only = (first[inside] >= start) & (last[inside] < start + length)
                    furthest[inside[only]] = np.minimum(furthest[inside[only]], times[only])
        if found:
            at = at[furthest[word[at]] > back]
    return sorted((start, length, period) for (start, length), period in found.items())


def first_copies(words: list, runs: list[tuple[int, int, int]]) -> list:
    """``words`` without those that a run repeats: its first period stays."""
    if not runs:
        return words
    edges = np.zeros(len(words) + 1, np.int64)
    for start, length, period in runs:
        edges[start + period] += 1
        edges[start + length] -= 1
    return [w for w, gone in zip(words, np.cumsum(edges).tolist()) if not gone]


def add_periodic_runs(docs: DataFrame, text: str = "text", least_words: int = 6, least_periods: int = 4) -> DataFrame:
    """Replace ``text`` by its words with every run cut to its first period, and append what was found.

    * ``runs``: all runs as ``(start, length, period)`` in words from 0, by start and period;
    * ``strongest``: the one with most periods (ties: smallest start, then period), NULL without runs.

    Words end at ASCII white space and are compared as they are; the kept ones are joined by one space.
    NULL and empty texts have no words and become empty. Rows are judged one by one, so repeated
    rows give repeated results. Columns of ``docs`` called like the new ones are replaced.
    """

    def start():
        def compute(texts):
            all_runs, strongest, kept = [], [], []
            for t in texts:
                words = (t or b"").split()
                runs = periodic_runs(words, least_words, least_periods)
                all_runs.append([dict(zip(("start", "length", "period"), r)) for r in runs])
                best = min(runs, key=lambda r: (-Fraction(r[1], r[2]), r[0], r[2]), default=None)
                strongest.append(best and dict(zip(("start", "length", "period"), best)))
                kept.append(b" ".join(first_copies(words, runs)).decode("utf-8", "replace"))
            return kept, all_runs, strongest

        return compute

    read = docs.withColumn("_text", F.col(quoted(text)))
    return add_columns(read, "_text", f"{quoted(text)} STRING, runs ARRAY<{RUN}>, strongest {RUN}", start, keep_text=False)
