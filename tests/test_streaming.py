"""Streaming jobs: a stop and restart midway gives the batch answer, nothing lost or doubled."""

import os

from lodestar.operators import ratings as rt
from lodestar.plans import photos as photo_plans
from lodestar.plans import tags as tag_plans
from lodestar.sources.tables import read_table
from lodestar.streaming import jobs
from lodestar.streaming.sinks import read_keyed, upsert_keyed
from tests.conftest import data_dir
from tests.oracle import rows_of_spark


def _split_into_files(spark, df, folder, parts):
    """Write ``df`` as ``parts`` numbered Parquet files under ``folder``; return their paths."""
    staging = folder + "-staging"
    df.repartition(parts).write.parquet(staging)
    files = sorted(f for f in os.listdir(staging) if f.endswith(".parquet"))
    return [os.path.join(staging, f) for f in files]


def _feed(files, source, upto):
    os.makedirs(source, exist_ok=True)
    for i, f in enumerate(files[:upto]):
        dst = os.path.join(source, f"part-{i:03d}.parquet")
        if not os.path.exists(dst):
            os.link(f, dst)


def test_ratings_upsert_survives_restart(spark, scratch_dir):
    d = data_dir("sf0.01")
    ratings = read_table(spark, d, "movie_ratings")
    # Late rows first: the stream sees the feed in a shuffled order.
    files = _split_into_files(spark, ratings.orderBy("ts", ascending=False), f"{scratch_dir}/r", 5)
    src, out, quar, ck = (f"{scratch_dir}/{x}" for x in ("src", "table", "quarantine", "ck"))
    _feed(files, src, 2)
    jobs.await_all(jobs.ratings_upsert_stream(spark, src, out, quar, ck, max_files=1))
    _feed(files, src, 5)
    jobs.await_all(jobs.ratings_upsert_stream(spark, src, out, quar, ck, max_files=1))
    want, nulls = rt.current_ratings(ratings)
    got = read_keyed(spark, out, ["user_id", "item_id"], ["ts", "rating"]).select("user_id", "item_id", "rating", "ts")
    assert rows_of_spark(got) == rows_of_spark(want.select("user_id", "item_id", "rating", "ts"))
    assert spark.read.parquet(quar).count() == nulls.count()


def test_upsert_replay_is_idempotent(spark, scratch_dir):
    schema = "k INT, ts BIGINT, v DOUBLE"
    b1 = spark.createDataFrame([(1, 5, 1.0), (2, 5, 2.0), (1, 3, 9.0)], schema)
    b2 = spark.createDataFrame([(1, 7, 3.0), (3, 1, 4.0)], schema)
    target = f"{scratch_dir}/t"
    read = lambda: rows_of_spark(read_keyed(spark, target, ["k"], ["ts"]).select("k", "ts", "v"))
    upsert_keyed(b1, target, ["k"], ["ts"], 0)
    upsert_keyed(b2, target, ["k"], ["ts"], 1)
    once = read()
    # A replayed batch appends its delta again; the merge ignores the copy.
    upsert_keyed(b2, target, ["k"], ["ts"], 1)
    upsert_keyed(b1, target, ["k"], ["ts"], 0)
    assert read() == once == [(1, 7, 3.0), (2, 5, 2.0), (3, 1, 4.0)]


def test_upsert_compaction_keeps_the_table(spark, scratch_dir):
    import random

    rnd = random.Random(4)
    schema = "k INT, ts BIGINT, v DOUBLE"
    target = f"{scratch_dir}/t"
    truth = {}
    for batch_id in range(7):
        rows = [(rnd.randint(0, 30), rnd.randint(0, 50), float(rnd.randint(0, 9))) for _ in range(25)]
        for k, ts, v in rows:
            if k not in truth or (ts, v) > truth[k]:
                truth[k] = (ts, v)
        upsert_keyed(spark.createDataFrame(rows, schema), target, ["k"], ["ts", "v"], batch_id, compact_every=3)
    got = {r["k"]: (r["ts"], r["v"]) for r in read_keyed(spark, target, ["k"], ["ts", "v"]).collect()}
    assert got == truth
    assert spark.read.parquet(f"{target}/_versions").count() == 2


def test_license_report_and_tag_counts_survive_restart(spark, scratch_dir):
    d = data_dir("odd")
    photos = read_table(spark, d, "photo_meta")
    files = _split_into_files(spark, photos, f"{scratch_dir}/p", 4)
    src = f"{scratch_dir}/src"
    lic = read_table(spark, d, "photo_licenses")
    shapes = read_table(spark, d, "country_shapes")
    for upto in (1, 3, 4):
        _feed(files, src, upto)
        jobs.await_all(jobs.license_report_stream(spark, src, lic, f"{scratch_dir}/lr", f"{scratch_dir}/ck-lr", max_files=1))
        jobs.await_all(
            jobs.country_tag_count_stream(spark, src, shapes, f"{scratch_dir}/tc", f"{scratch_dir}/ck-tc", max_files=2)
        )
        jobs.await_all(jobs.photo_ingest_stream(spark, src, f"{scratch_dir}/in", f"{scratch_dir}/ck-in", max_files=1))
    assert rows_of_spark(spark.read.parquet(f"{scratch_dir}/lr")) == rows_of_spark(photo_plans.license_report(spark, d))
    assert rows_of_spark(read_keyed(spark, f"{scratch_dir}/tc", ["country", "tag"], ["n"]).select("country", "tag", "n")) == rows_of_spark(
        tag_plans.country_tag_report(spark, d)
    )
    ingested = spark.read.parquet(f"{scratch_dir}/in")
    assert ingested.count() == photos.count()


def test_answer_upsert_and_item_counts_survive_restart(spark, scratch_dir):
    from lodestar.operators import answers as an

    d = data_dir("odd")
    answers = read_table(spark, d, "rating_answers")
    files = _split_into_files(spark, answers, f"{scratch_dir}/a", 3)
    src = f"{scratch_dir}/src"
    for upto in (1, 3):
        _feed(files, src, upto)
        jobs.await_all(
            jobs.answer_upsert_stream(spark, src, f"{scratch_dir}/t", f"{scratch_dir}/q", f"{scratch_dir}/ck", max_files=1)
        )
    want = an.new_user_ratings(answers).select("user_id", "item_id", "rating", "answered_at")
    got = read_keyed(spark, f"{scratch_dir}/t", ["user_id", "item_id"], ["answered_at", "rating"]).select(
        "user_id", "item_id", "rating", "answered_at"
    )
    assert rows_of_spark(got) == rows_of_spark(want)

    ratings = read_table(spark, d, "movie_ratings")
    rfiles = _split_into_files(spark, ratings, f"{scratch_dir}/r", 3)
    rsrc = f"{scratch_dir}/rsrc"
    for upto in (2, 3):
        _feed(rfiles, rsrc, upto)
        jobs.await_all(jobs.item_count_stream(spark, rsrc, f"{scratch_dir}/ic", f"{scratch_dir}/ck-ic", max_files=1))
    got = read_keyed(spark, f"{scratch_dir}/ic", ["item_id"], ["n"]).select("item_id", "n")
    assert rows_of_spark(got) == rows_of_spark(rt.item_rating_counts(ratings))


def test_keyed_table_without_rows_is_empty(spark, scratch_dir):
    none = spark.createDataFrame([], "k INT, ts BIGINT")
    upsert_keyed(none, f"{scratch_dir}/none", ["k"], ["ts"], 0)
    got = read_keyed(spark, f"{scratch_dir}/none", ["k"], ["ts"], schema="k INT, ts BIGINT")
    assert got.columns == ["k", "ts"] and got.count() == 0
