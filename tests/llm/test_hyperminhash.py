"""Groups by shingle overlap against all pairs. All texts are made up for these tests."""

import random

import numpy as np
import pytest

from lodestar.llm import hyperminhash


def near_copies(seed, n, length, edits):
    """A text and copies of it with a few words replaced each, so that copies differ more from each other."""
    rng = random.Random(seed)
    base = [f"w{rng.randrange(300)}" for _ in range(length)]
    return [" ".join(f"x{rng.randrange(10**6)}" if rng.random() < edits else w for w in base) for _ in range(n)]


def shingles(text):
    words = (text or "").lower().split()
    return {tuple(words[i : i + 2]) for i in range(max(1, len(words) - 1))} if words else set()


def test_groups_equal_those_of_all_pairs(spark):
    texts = near_copies(1, 60, 80, 0.05) + near_copies(2, 30, 300, 0.03) + near_copies(3, 40, 7, 0.05) + near_copies(4, 20, 40, 1)
    texts += [texts[0]] * 5 + ["Word", "word", "two words", "Two  Words", "", None, " \t", " ".join(near_copies(5, 1, 30_000, 0))]
    rows = [(i, t, "own") for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows + rows[:3] + [(None, texts[0], "own")], "doc_id BIGINT, text STRING, key STRING").repartition(4)
    sets = [shingles(t) for t in texts]
    root = list(range(len(texts)))
    links = [(a, b) for a in root for b in range(a) if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])]
    changed = True
    while changed:
        changed = False
        for a, b in links:
            if root[a] != root[b]:
                root[a] = root[b] = min(root[a], root[b])
                changed = True
    found = hyperminhash.overlap_groups(docs).collect()
    assert len(found) == len(texts) + 4
    got = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in found if r.doc_id is not None}
    assert got == {i: (len(sets[i]), root[i], root[i] == i) for i in range(len(texts))}
    assert [(r.component_id, r.kept) for r in found if r.doc_id is None] == [(None, True)]
    assert hyperminhash.overlap_groups(docs.limit(0)).collect() == []


@pytest.mark.parametrize("size,common", [(5, 4), (40, 36), (3000, 2500), (3000, 0)])
def test_estimates_follow_the_similarity(size, common):
    rng = np.random.default_rng(size)
    off, chance = [], hyperminhash.chance_of_equal(size, size)
    for _ in range(60):
        hashes = rng.integers(0, 1 << 64, 2 * size - common, np.uint64)
        a, b = np.sort(hashes[:size]), np.sort(hashes[size - common :])
        off.append(hyperminhash.estimate(hyperminhash.registers(a), hyperminhash.registers(b), chance) - common / (2 * size - common))
    assert abs(np.mean(off)) < 0.02 and np.abs(off).max() < 0.2


def test_copies_edited_on_their_own_are_not_all_paired(spark, monkeypatch):
    """Copies too far from the rest of their family met every member of it before."""
    rng, texts = random.Random(6), []
    base = [f"w{i}" for i in range(150)]
    for i in range(900):
        edits = 0.14 if i % 3 == 0 else 0.02
        texts.append(" ".join(f"x{rng.randrange(10**9)}" if rng.random() < edits else w for w in base))
    # Two copies that share their many changes belong together, though apart from the others.
    texts += [" ".join(f"y{i}" if i % 6 == 0 else w for i, w in enumerate(base)) + end for end in ("", " end")]
    pairs, confirm = [], hyperminhash.confirm

    def counted(found, *rest):
        pairs.append(found.count())
        return confirm(found, *rest)

    monkeypatch.setattr(hyperminhash, "confirm", counted)
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id BIGINT, text STRING")
    got = {r.doc_id: r.component_id for r in hyperminhash.overlap_groups(docs).collect()}
    sets, left, root = [shingles(t) for t in texts], set(range(len(texts))), {}
    while left:
        first = min(left)
        reached, left = [first], left - {first}
        for a in reached:
            near = [b for b in left if 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])]
            reached += near
            left -= set(near)
        root |= dict.fromkeys(reached, first)
    assert got == root and got[901] == 900
    assert pairs[-1] < 10 * len(texts)
