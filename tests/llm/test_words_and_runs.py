"""Periodic runs and spelling variants against brute force. All texts are made up for these tests."""

import random
import re
from collections import Counter

from lodestar.llm import jobs, periodic_runs, spelling_variants


def all_runs(words, least_words, least_periods):
    """Every maximal stretch with its smallest period, lag by lag."""
    out = []
    for lag in range(1, len(words) // least_periods + 1):
        i = lag
        while i < len(words):
            j = i
            while j < len(words) and words[j] == words[j - lag]:
                j += 1
            start, length = i - lag, j - i + lag
            if j > i and length >= max(least_words, least_periods * lag):
                run = words[start:j]
                if not any(run[k:] == run[:-k] for k in range(1, lag)):
                    out.append((start, length, lag))
            i = j + 1
    return sorted(out)


def looping_words(rng):
    letters, out = "abcd"[: rng.choice([1, 2, 2, 3, 4])], []
    for _ in range(rng.randrange(8)):
        part = [rng.choice(letters) for _ in range(rng.randrange(1, 7))]
        if rng.random() < 0.4:
            part = part * rng.randrange(2, 6) + [rng.choice(letters)]
        out += part * rng.randrange(1, 6)
    return out


def test_runs_equal_those_of_every_lag():
    rng = random.Random(3)
    for _ in range(3000):
        words, periods = looping_words(rng), rng.choice([2, 3, 4, 4])
        assert periodic_runs.periodic_runs(words, 6, periods) == all_runs(words, 6, periods), words


def test_very_long_loops_stay_fast_and_whole():
    assert periodic_runs.periodic_runs(["a"] * 300_000) == [(0, 300_000, 1)]
    tail = [str(i) for i in range(5000)]
    assert periodic_runs.periodic_runs(["x", *tail * 5]) == [(1, 25_000, 5000)]


def test_run_table_handles_odd_rows(spark):
    rows = [(1, "so it goes " * 5, "own"), (1, "so it goes " * 5, "own"), (2, None, "own"), (3, " \t", "own"), (None, "A a A a A a A a b", "own"), (5, "one two", "own")]
    docs = spark.createDataFrame(rows, "doc_id BIGINT, text STRING, Runs STRING")
    got = {r.doc_id: (r.text, [tuple(x) for x in r.runs], r.strongest and tuple(r.strongest)) for r in periodic_runs.add_periodic_runs(docs).collect()}
    assert got == {
        1: ("so it goes", [(0, 15, 3)], (0, 15, 3)), 2: ("", [], None), 3: ("", [], None), None: ("A a b", [(0, 8, 2)], (0, 8, 2)), 5: ("one two", [], None),
    }
    summary = {r.doc_id: r for r in jobs.periodic_runs(docs).collect()}
    assert (summary[1].n_runs, summary[1].exponent_milli, summary[2].start, summary[2].n_runs) == (1, 5000, None, 0)
    assert jobs.periodic_runs(docs.limit(0)).collect() == []


def one_error(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    if len(a) > len(b):
        a, b = b, a
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def variants_of(texts, least_letters, least_count, ratio):
    counts = Counter(re.sub("[A-Z]", lambda m: m[0].lower(), w) for t in texts for w in re.findall("[A-Za-zÀ-ÿ]+", t or ""))
    counts = {w: n for w, n in counts.items() if len(w) >= least_letters and n >= least_count}
    forms, rows = {}, {}
    for w, n in counts.items():
        near = [x for x in counts if one_error(w, x)]
        best = min(near, key=lambda x: (-counts[x], x), default=None)
        forms[w] = best if best and counts[best] >= ratio * n else None
        rows[w] = (forms[w], n, len(near), counts.get(forms[w]))
    for w, (form, *rest) in rows.items():
        root = w
        while forms[root]:
            root = forms[root]
        rows[w] = (form, root, *rest)
    return rows


def test_variants_equal_all_pairs(spark):
    rng = random.Random(8)
    base = ["".join(rng.choice("abÉé") for _ in range(rng.randrange(3, 10))) for _ in range(40)]
    texts = []
    for _ in range(400):
        words = []
        for _ in range(rng.randrange(40)):
            w = rng.choice(base[: rng.randrange(1, 41)])
            if rng.random() < 0.3:
                i = rng.randrange(len(w))
                w = w[:i] + rng.choice(["", "a", "b" + w[i], "é"]) + w[i + 1 :]
            words.append(w.upper() if rng.random() < 0.1 and w.isascii() else w)
        texts.append(rng.choice([" ", "1", "·"]).join(words))
    texts += [None, "", texts[0], texts[0]]
    docs = spark.createDataFrame([(t, "own") for t in texts], "text STRING, word STRING").repartition(5)
    for letters, ratio in ((6, 5), (3, 2)):
        got = {r.word: (r.form, r.root, r.n, r.n_near, r.form_n) for r in spelling_variants.spelling_variants(docs, "text", letters, 5, ratio).collect()}
        want = variants_of(texts, letters, 5, ratio)
        assert got == want and any(v[0] for v in want.values())
    assert spelling_variants.spelling_variants(docs.limit(0)).collect() == []


def test_chains_of_forms_end_at_the_last(spark):
    chain = [(f"w{i}", f"w{i + 1}" if i < 20 else None) for i in range(21)] + [("alone", None)]
    roots = {r.word: r.root for r in spelling_variants.follow(spark.createDataFrame(chain, "word STRING, form STRING")).collect()}
    assert roots == {f"w{i}": "w20" for i in range(21)} | {"alone": "alone"}


def test_index_blocks_join_to_the_same_result(monkeypatch):
    rng = random.Random(5)
    rows = sorted({("".join(["abc", *(rng.choice("de") for _ in range(rng.choice([3, 4])))]), 5) for _ in range(60)})
    whole = sorted(spelling_variants.near_words("6<abc", rows))
    monkeypatch.setattr(spelling_variants, "INDEX_WORDS", 7)
    parts = Counter()
    for word, near, _, _ in spelling_variants.near_words("6<abc", rows):
        parts[word] += near
    assert parts == Counter({w: n for w, n, _, _ in whole})
