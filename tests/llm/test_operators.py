"""Small cases for the text corpus operators, each against a brute-force version or a round trip.

All texts, including insulting and disguised words, are made up for these tests.
"""

import random
import zlib

import numpy as np
import pytest

from lodestar.llm import (
    decontamination, main_text, mixing, near_duplicates, page_blocks, quality, range_coder, repeated_passages, sharding, toxicity, vector_search,
)

DOCS = "doc_id BIGINT, text STRING, source STRING, score STRING"


def words(seed, n, vocabulary=400):
    rng = random.Random(seed)
    return [f"w{rng.randrange(vocabulary)}" for _ in range(n)]


@pytest.fixture(scope="module")
def docs(spark):
    """Copies, near-copies, shared passages, NULLs, an empty and a long text, and a clashing column."""
    rows = [(i, " ".join(words(i, 30 + i)), f"s{i % 3}") for i in range(40)]
    rows += [(50, rows[3][1], "s0"), (51, rows[3][1], None), (52, None, "s1"), (53, "", "s2"), (54, "Short.", "s2"), (55, " ".join(words(9, 20_000)), "s0")]
    rows += [(60 + i, " ".join(words(60 + i, 15) + words(7, 25) + words(90 + i, 15)), "s1") for i in range(5)]
    return spark.createDataFrame([(*r, "own") for r in rows], DOCS).repartition(3)


def test_near_duplicates_match_all_pairs(spark, docs):
    got = {r.doc_id: (r.fingerprint, r.component_id) for r in near_duplicates.near_duplicate_groups(docs, max_bits=12).collect()}
    assert len(got) == docs.count()
    ids = sorted(got)
    root = {i: i for i in ids}
    for _ in ids:
        for a in ids:
            for b in ids:
                if ((got[a][0] ^ got[b][0]) & (2**64 - 1)).bit_count() <= 12:
                    root[a] = root[b] = min(root[a], root[b])
    assert {i: c for i, (_, c) in got.items()} == root
    kept = near_duplicates.drop_near_duplicates(docs.unionByName(docs.limit(4)), max_bits=12)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted(set(root.values()))


def test_one_row_of_every_group_stays_whatever_its_id(spark):
    one, two, three, four = (" ".join(words(i, 60)) for i in range(500, 504))
    rows = [(5, one), (5, two), (9, two), (None, three), (None, three), (None, four), (7, four), (5, one)]
    table = spark.createDataFrame(rows, "doc_id BIGINT, text STRING")
    kept = [tuple(r) for r in near_duplicates.drop_near_duplicates(table).collect()]
    assert sorted(kept, key=str) == sorted([(5, one), (5, two), (None, three), (7, four)], key=str)
    groups = near_duplicates.near_duplicate_groups(table).groupBy("fingerprint", "component_id").count().collect()
    assert sorted((r.component_id or 0, r["count"]) for r in groups) == [(0, 2), (5, 2), (5, 2), (7, 2)]


def test_tree_links_join_what_all_pairs_join():
    rng = random.Random(4)
    base = [rng.getrandbits(64) for _ in range(12)]
    values = list({b ^ sum(1 << rng.randrange(64) for _ in range(rng.randrange(5))) for b in base for _ in range(20)})

    def groups(links):
        root = list(range(len(values)))
        for _ in values:
            for a, b in links:
                root[a] = root[b] = min(root[a], root[b])
        return root

    pairs = [(a, b) for a in range(len(values)) for b in range(a) if (values[a] ^ values[b]).bit_count() <= 4]
    found = near_duplicates.tree_links(values, 4)
    assert set(found) <= set(pairs) and len(found) < len(values)
    assert groups(found) == groups(pairs)


def test_benchmark_text_is_found_with_offsets(spark, docs, monkeypatch):
    items = [(1, " ".join(words(7, 25)[3:20]).upper()), (1, "Short!"), (2, "never seen here"), (None, None), (3, "")]
    benchmark = spark.createDataFrame(items, "item_id BIGINT, text STRING")
    results = []
    for size in (decontamination.BLOCK_BYTES, 10):
        monkeypatch.setattr(decontamination, "BLOCK_BYTES", size)
        found = decontamination.find_benchmark_text(docs, benchmark).select("*", decontamination.hit_words().alias("n_hit"))
        results.append({r.doc_id: r for r in found.collect()})
    one, many = results
    assert one == many
    assert {i: r.n_hit for i, r in one.items() if r.n_hit} == {54: 1} | {i: 17 for i in range(60, 65)} | {7: 17}
    span = one[60].spans[0]
    assert one[60].text[span.start : span.stop] == " ".join(words(7, 25)[3:20])
    assert one[54].items == ["1"] and one[52].n_words == 0 and one[52].score == "own"


def test_mix_reaches_targets(spark, docs):
    sizes, plan = mixing.mix_sources(docs)
    rows = sizes.collect()
    assert len(rows) == docs.count()
    assert sum({r.source: r.target for r in rows}.values()) == pytest.approx(sum(r.size for r in rows))
    assert all(0 <= r.copies <= 3 and r.target <= 3 * r.source_size + 1e-6 for r in rows)
    mixed = mixing.take_copies(docs, plan)
    assert mixed.columns == docs.columns and mixed.count() == sum(r.copies for r in rows)
    assert sorted(sizes.collect()) == sorted(mixing.mix_sources(docs)[0].collect())
    even = spark.range(30_000).selectExpr("id AS doc_id", "'a b c' AS text", "if(id < 20000, 'x', 'y') AS source")
    taken = mixing.mix_sources(even)[0].groupBy("source").agg({"target": "max"}).collect()
    by = {r.source: r.n for r in mixing.mix_sources(even)[0].selectExpr("source", "size * copies AS n").groupBy("source").sum("n").withColumnRenamed("sum(n)", "n").collect()}
    assert all(abs(by[r[0]] - r[1]) <= 3 for r in taken)


def test_shards_are_even_and_rebalancing_moves_few_slots(spark):
    docs = spark.range(20_000).selectExpr("id AS doc_id", "repeat('x', cast(id % 97 AS INT)) AS text", "1 AS shard")
    slotted = sharding.add_slots(docs)
    sizes = sharding.slot_sizes(slotted).cache()
    first = sharding.assign_slots(sizes, 8).cache()
    rows = sharding.place_records(slotted, first).collect()
    load, places = {}, {}
    for r in rows:
        load[r.shard] = load.get(r.shard, 0) + r.size
        places.setdefault(r.shard, []).append(r.slot)
    assert len(rows) == 20_000 and max(load.values()) - min(load.values()) < 100
    assert all(sorted(p) == list(range(len(p))) for p in places.values())
    second = sharding.assign_slots(sizes, 9, first)
    moved = first.alias("a").join(second.alias("b"), "virtual_slot").where("a.shard <> b.shard").selectExpr("b.shard", "a.bytes").collect()
    assert sum(r.bytes for r in moved) < 1.2 * sum(load.values()) / 9
    assert second.count() == first.count()


def test_repeated_passages_match_brute_force(spark, docs):
    got = {r.doc_id: r for r in repeated_passages.remove_repeated_passages(docs).collect()}
    first = {}
    texts = {r.doc_id: (r.text or "").split() for r in docs.collect()}
    for i in sorted(texts):
        for k in range(len(texts[i]) - 12):
            first.setdefault(tuple(texts[i][k : k + 13]), i)
    for i, w in texts.items():
        gone = {j for k in range(len(w) - 12) if first[tuple(w[k : k + 13])] < i for j in range(k, k + 13)}
        assert (got[i].n_words, got[i].n_removed) == (len(w), len(gone))
        assert got[i].text == " ".join(x for j, x in enumerate(w) if j not in gone)
    assert got[50].n_removed == got[50].n_words and got[60].n_removed == 25 and got[3].n_removed == 0


def test_rows_without_an_id_keep_their_words(spark):
    text = " ".join(words(700, 30))
    table = spark.createDataFrame([(None, text), (None, text), (1, text), (2, text)], "doc_id BIGINT, text STRING")
    got = repeated_passages.remove_repeated_passages(table).collect()
    assert sorted((r.doc_id or 0, r.n_words, r.n_removed) for r in got) == [(0, 30, 0), (0, 30, 0), (1, 30, 0), (2, 30, 30)]


def test_vectors_without_an_id_take_no_part(spark):
    rows = [(None, [9.0, 9.0]), (1, [1.0, 0.0]), (2, [1.0, 1.0]), (3, [0.0, 1.0])]
    table = spark.createDataFrame(rows, "vec_id BIGINT, embedding ARRAY<DOUBLE>")
    got = vector_search.top_k(table, table, k=1, scale=1).collect()
    assert sorted((r.query_id, r.vec_id) for r in got) == [(1, 2), (2, 1), (3, 2)]


def test_segments_hold_documents_without_an_id():
    from lodestar.llm import token_files

    ids = np.arange(6, dtype=np.uint16)
    row = token_files.segment(0, 0, [None, None, 0, 7], [np.array([1, 2, 1, 2])], [ids])
    doc_ids, lengths, back = token_files.read_segment(row)
    assert doc_ids.to_pylist() == [None, None, 0, 7]
    assert lengths.tolist() == [1, 2, 1, 2] and (back == ids).all()


def test_vector_search_matches_brute_force(spark):
    rng = np.random.default_rng(2)
    rows = [(i, rng.normal(size=20).tolist()) for i in range(150)]
    rows += [(200 + i, rows[0][1]) for i in range(8)] + [(300, None), (301, [float("nan")] * 20), (302, [None] * 20)]
    table = spark.createDataFrame(rows, "vec_id BIGINT, embedding ARRAY<DOUBLE>")
    got = sorted(map(tuple, vector_search.top_k(table, table.where("vec_id % 50 = 0")).collect()))
    x = {i: np.floor(np.array(v) * 256).astype(int) for i, v in rows[:-3]}
    want = []
    for q in (i for i in x if i % 50 == 0):
        best = sorted((-int(x[q] @ v), i) for i, v in x.items() if i != q)[:5]
        want += [(q, k + 1, i, -s) for k, (s, i) in enumerate(best)]
    assert got == sorted(want)


def test_repeated_vectors_count_once(spark, monkeypatch):
    rng = np.random.default_rng(3)
    rows = [(i, rng.normal(size=8).tolist()) for i in range(60)]
    once = spark.createDataFrame(rows, "vec_id BIGINT, embedding ARRAY<DOUBLE>")
    many = spark.createDataFrame(rows + rows[:30] + rows[:1] * 3, once.schema).repartition(5)
    want = sorted(map(tuple, vector_search.top_k(once, once.where("vec_id % 20 = 0")).collect()))
    assert len(want) == 15
    for size in (vector_search.QUERY_BLOCK, 1):
        monkeypatch.setattr(vector_search, "QUERY_BLOCK", size)
        assert sorted(map(tuple, vector_search.top_k(many, many.where("vec_id % 20 = 0")).collect())) == want
    two = spark.createDataFrame([(0, rows[0][1]), (0, rows[1][1]), (0, rows[1][1])], once.schema)
    assert sorted(r["rank"] for r in vector_search.top_k(once, two).collect()) == [1, 1, 2, 2, 3, 3, 4, 4, 5, 5]


def test_range_coder_round_trip():
    rng = np.random.default_rng(1)
    for n in (0, 1, range_coder.BLOCK, range_coder.BLOCK + 1, 20_000):
        for ids in (rng.integers(0, 1 << 16, n), rng.zipf(1.4, n) % 50_000, np.full(n, 9)):
            ids = ids.astype(np.uint16)
            coded = range_coder.encode(ids)
            assert (range_coder.decode(coded, n) == ids).all()
    assert sum(map(len, coded)) < n / 8


def test_tokenizer_gives_the_same_ids_for_words_and_whole_texts():
    """The texts are made up to hold letters that change with case, joined marks and odd spaces."""
    import os

    import pyarrow as pa

    from lodestar.llm.token_files import WordTokenizer

    words = WordTokenizer(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    texts = pa.array(["skipped", None, "", " A\tİstanbul it's can't! ΣΑΣ. \x1cq\x85r ,.,", "e\u0301cole… 12ab3!! K Å. 한글 ﬁ", "plain words, twice plain"])
    for part in (texts, texts.slice(1), texts.slice(3, 2)):
        ids, lengths = words.encode(part, 2)
        ends = np.cumsum(lengths)
        for text, start, end in zip(part.to_pylist(), ends - lengths, ends):
            assert ids[start:end].tolist() == [*words.tokenizer.encode(text or "", add_special_tokens=False).ids, 2]


def test_tokenizers_share_the_words_they_have_learned(monkeypatch):
    import os

    import pyarrow as pa

    from lodestar.llm.token_files import WordTokenizer

    first = WordTokenizer(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    texts = pa.array(["plain words, plain école!", None])
    ids, lengths = first.encode(texts, 2)
    second = WordTokenizer(first.tokenizer, first.known)
    monkeypatch.setattr(second, "encode_words", None)
    again, same_lengths = second.encode(texts, 2)
    assert again.tolist() == ids.tolist() and same_lengths.tolist() == lengths.tolist()


def test_token_files_equal_the_tokenizer(spark, docs, scratch_dir):
    import os

    from tokenizers import Tokenizer

    from lodestar.llm import token_files

    file = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    extra = spark.createDataFrame([(70, "Don't stop, ΣΑΣ. <|endoftext|> e.g. 3.5,", "s", "x")], DOCS)
    token_files.write_token_files(docs.unionByName(extra), file, f"{scratch_dir}/tokens")
    got = sorted(token_files.token_documents(spark, f"{scratch_dir}/tokens").collect())
    tokenizer, at = Tokenizer.from_file(file), 0
    for r, d in zip(got, sorted(docs.unionByName(extra).collect()), strict=True):
        ids = np.array([*tokenizer.encode(d.text or "", add_special_tokens=False).ids, 2], "<u4")
        assert tuple(r) == (d.doc_id, at, len(ids), zlib.crc32(ids.tobytes()))
        at += len(ids)


def test_toxicity_sees_through_disguise(spark):
    good = [(i, " ".join(words(i, 40, 90))) for i in range(300)]
    bad = [(1000 + i, " ".join([*words(i, 20, 90), "idiot", *words(i + 1, 9, 90), "moron"])) for i in range(90)]
    docs = spark.createDataFrame([*good, *bad], "doc_id BIGINT, text STRING")
    model = toxicity.train(docs, docs.selectExpr("doc_id", "if(doc_id < 1000, 0, 1) AS toxic"))
    new = [(1, "w3 w4 1d10t w5 m0r0n"), (2, "i d i o t w8 w9 m.o.r.o.n w3"), (3, "w1 w2 w3 w4"), (4, None), (5, ""), (6, "idioooot mor0n")]
    scored = toxicity.add_toxicity(spark.createDataFrame(new, "doc_id BIGINT, text STRING"), model)
    assert {r.doc_id: r.predicted for r in scored.collect()} == {1: 1, 2: 1, 3: 0, 4: 0, 5: 0, 6: 1}


def test_labels_decide_whether_one_insult_is_enough(spark):
    """The texts are made up for the test."""
    good = [(i, " ".join(words(i, 40, 90))) for i in range(300)]
    bad = [(1000 + i, " ".join([*words(i, 20, 90), "idiot", *words(i + 1, 9, 90)])) for i in range(90)]
    docs = spark.createDataFrame([*good, *bad], "doc_id BIGINT, text STRING")
    new = spark.createDataFrame([(1, "You are an idiot."), (2, "You are a friend.")], "doc_id BIGINT, text STRING")
    model = toxicity.train(docs, docs.selectExpr("doc_id", "if(doc_id < 1000, 0, 1) AS toxic"))
    assert {r.doc_id: r.predicted for r in toxicity.add_toxicity(new, model).collect()} == {1: 1, 2: 0}


def test_quality_separates_held_out_documents(spark):
    rows = [(i, " ".join(words(i, 60)) if i % 3 else " ".join(["SPAM!!"] * (20 + i % 7)), int(i % 3 > 0)) for i in range(600)]
    stats = quality.add_statistics(spark.createDataFrame([*rows, (900, None, None)], "doc_id BIGINT, text STRING, quality INT").drop("quality"))
    labels = spark.createDataFrame([(i, q) for i, _, q in rows if i % 2], "doc_id BIGINT, quality INT")
    scored = {r.doc_id: r for r in quality.add_quality(stats, quality.train(stats, labels)).collect()}
    assert sum(scored[i].predicted == q for i, _, q in rows if i % 2 == 0) >= 295
    assert 0 <= scored[900].score <= 1
    nothing = quality.train(stats, labels.limit(0))
    assert {r.score for r in quality.add_quality(stats, nothing).collect()} == {0.5}


def test_main_text_of_unseen_layouts(spark):
    article = "<h1>A title</h1><p>First <b>bold</b>ly &amp; plain.<p>Second\n paragraph of this article, with more words."
    want = "A title First boldly & plain. Second paragraph of this article, with more words."
    pages = [
        (1, f"<body><nav><a href=x>Home</a></nav><article>{article}</article><footer>&copy; me</footer>"),
        (2, f"<div class='menu'><a href=x>Home</a></div><div class='post-body'>{article}</div><div class=comments><p>Nice one.</p></div>"),
        (3, None),
        (4, ""),
    ]
    found = main_text.add_main_text(spark.createDataFrame(pages, "page_id BIGINT, html STRING"))
    assert {r.page_id: r.text for r in found.collect()} == {1: want, 2: want, 3: "", 4: ""}
    xs, ys = main_text.practice(60, 123)
    right = [((p > 0.5) == (y > 0.5)).mean() for p, y in zip(main_text.train().label(xs), ys)]
    assert np.mean(right) > 0.97


def test_main_text_keeps_tables_and_knows_other_languages(spark):
    """The pages are made up for the test."""
    article = (
        "<h1>Harvest report</h1><p>The harvest was good this year, farmers said.</p><table><tr><th>Crop</th><th>Tons</th></tr>"
        "<tr><td>Wheat</td><td>120</td></tr></table><dl><dt>Yield</dt><dd>Tons for each hectare of land.</dd></dl>"
        "<figure><img src=a><figcaption>A field of wheat.</figcaption></figure><p>More rain is expected in the coming weeks.</p>"
    )
    want = (
        "Harvest report The harvest was good this year, farmers said. Crop Tons Wheat 120 Yield Tons for each hectare of land. "
        "A field of wheat. More rain is expected in the coming weeks."
    )
    pages = [
        (1, f"<body><nav><a href=x>Home</a></nav><article>{article}</article><footer>&copy; me</footer>"),
        (2, f"<div class=navigation><a href=x>Start</a></div><div class=inhalt>{article}</div><div class=kommentare><div class=kommentar><p>Sehr guter Beitrag, danke!</p></div></div><div class=fusszeile>Impressum</div>"),
        (3, f"<table><tr><td class=menu><a href=x>Home</a><br><a href=y>News</a></td><td class=content>{article}</td></tr></table>"),
        (3, None),
    ]
    table = spark.createDataFrame([(*p, "own") for p in pages], "page_id BIGINT, html STRING, text STRING")
    found = main_text.add_main_text(table)
    assert found.columns == ["page_id", "text"]
    assert sorted((r.page_id, r.text) for r in found.collect()) == [(1, want), (2, want), (3, ""), (3, want)]
    assert main_text.add_main_text(table.limit(0)).count() == 0


@pytest.mark.parametrize("piece", ["<div>x", "<div class='a b'>x", 'x <a href="', "<!-", "<b 'x>' ", "<svg>", "</p>x<p>"])
def test_reading_time_grows_with_the_page_only(piece):
    import time

    begun = time.perf_counter()
    page_blocks.blocks(piece * (1_000_000 // len(piece)))
    assert time.perf_counter() - begun < 15


def test_blocks_survive_broken_markup():
    assert [b.text for b in page_blocks.blocks("<p>a<p>b<script>x<y</script>c</div><!-- d")] == ["a", "bc"]
    assert [b.text for b in page_blocks.blocks("1 < 2 <a href='")] == ["1 < 2"]


@pytest.mark.parametrize("tag", ['<svg class="logo" />', "<math/>", "<svg>", "<iframe src=x>", '<object data="x">', "<svg><svg>no</svg>no</svg>"])
def test_text_after_an_element_without_end_tag_stays(tag):
    found = page_blocks.blocks(f"<header>{tag}</header><article><p>The whole article.</p></article><svg><text>no</text></svg>")
    assert [b.text for b in found] == ["The whole article."]


def test_empty_table(spark, docs):
    none = docs.limit(0)
    labels = spark.createDataFrame([], "doc_id BIGINT, toxic INT, quality INT")
    benchmark = spark.createDataFrame([], "item_id BIGINT, text STRING")
    slotted = sharding.add_slots(none)
    stats = quality.add_statistics(none)
    for made in (
        near_duplicates.near_duplicate_groups(none),
        decontamination.find_benchmark_text(none, benchmark),
        mixing.mix_sources(none)[0],
        sharding.place_records(slotted, sharding.assign_slots(sharding.slot_sizes(slotted), 4)),
        repeated_passages.remove_repeated_passages(none),
        toxicity.add_toxicity(none, toxicity.train(none, labels)),
        quality.add_quality(stats, quality.train(stats, labels)),
    ):
        assert made.count() == 0


def test_calibrated_shares_never_fall():
    rng = np.random.default_rng(2)
    for _ in range(50):
        n = rng.integers(1, 30, 12)
        levels = quality.isotonic(np.arange(12.0), rng.integers(0, n + 1), n)[1]
        assert (np.diff(levels) >= 0).all() and 0 < levels[0] and levels[-1] < 1
    assert quality.isotonic(np.arange(3.0), np.array([0, 0, 1]), np.array([1, 100, 100]))[1].argmax() == 1


def test_no_row_is_taken_more_often_than_the_limit(spark):
    docs = spark.createDataFrame([(i, "" if i % 2 else "a b c", "ab"[i % 3 > 0]) for i in range(60)] + [(90, "x " * 900, "z")], "doc_id BIGINT, text STRING, source STRING")
    _, plan = mixing.mix_sources(docs)
    taken = mixing.take_copies(docs, plan).groupBy("doc_id").count().collect()
    assert max(r["count"] for r in taken) == mixing.MAX_COPIES


def test_long_words_that_differ_are_no_repeat(spark):
    signs = [bin(i).count("1") % 2 for i in range(2048)]
    one, other = ("".join("ab"[b ^ s] for b in signs) for s in (0, 1))
    around = [f"w{i}" for i in range(12)]
    docs = spark.createDataFrame([(1, " ".join([*around, one])), (2, " ".join([*around, other]))], "doc_id BIGINT, text STRING")
    assert [r.n_removed for r in repeated_passages.remove_repeated_passages(docs).collect()] == [0, 0]


def test_slot_maps_get_new_versions(spark, scratch_dir):
    slot_map = spark.createDataFrame([(0, 1, 5, 2)], "virtual_slot INT, shard INT, bytes BIGINT, n BIGINT")
    first = sharding.save_map(slot_map, f"{scratch_dir}/map")
    sharding.save_map(slot_map.withColumn("shard", slot_map.shard + 1), f"{scratch_dir}/map")
    assert sharding.latest_version(spark, f"{scratch_dir}/map") == 2
    assert first.collect() == slot_map.collect() == sharding.load_map(spark, f"{scratch_dir}/map", 1).collect()
