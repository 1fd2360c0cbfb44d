"""Rating and answer operators on small hand-built rows."""
from pyspark.sql import functions as F

from lodestar.operators import answers as an
from lodestar.operators import ratings as rt

SCHEMA = "user_id INT, item_id INT, rating DOUBLE, ts BIGINT"


def test_center_and_liked(spark):
    df = spark.createDataFrame([(1, 1, 1.0, 1), (1, 2, 3.0, 1), (1, 3, 5.0, 1), (2, 1, 4.0, 1), (2, 2, 4.0, 1),
                                (2, 3, None, 1)], SCHEMA)
    c = {(r["user_id"], r["item_id"]): r["centered"] for r in rt.center_ratings(df).collect()}
    assert c == {(1, 1): -2.0, (1, 2): 0.0, (1, 3): 2.0, (2, 1): 0.0, (2, 2): 0.0}
    strict = sorted((r[0], r[1]) for r in rt.liked(df).select("user_id", "item_id").collect())
    incl = sorted((r[0], r[1]) for r in rt.liked(df, inclusive=True).select("user_id", "item_id").collect())
    assert strict == [(1, 3)]
    assert incl == [(1, 2), (1, 3), (2, 1), (2, 2)]


def test_a_user_with_most_ratings_stays_spread_over_tasks(spark):
    user = F.when(F.col("id") % 10 < 7, 1).otherwise(F.col("id")).cast("int").alias("user_id")
    df = spark.range(80_000).select(user, F.col("id").cast("int").alias("item_id"), (F.col("id") % 9 / 2).alias("rating")).repartition(8)
    sizes = [r["count"] for r in rt.center_ratings(df).groupBy(F.spark_partition_id()).count().collect()]
    assert sum(sizes) == 80_000 and max(sizes) < 12_000


def test_centered_sums_to_zero_per_user(spark):
    rows = [(u, i, float((u * 7 + i * 3) % 10) / 2 + 0.5, i) for u in range(30) for i in range(u % 9 + 1)]
    df = spark.createDataFrame(rows, SCHEMA)
    sums = rt.center_ratings(df).groupBy("user_id").agg(F.sum("centered").alias("s")).collect()
    assert all(abs(r["s"]) < 1e-9 for r in sums)


def test_current_ratings_rules(spark):
    rows = [
        (1, 1, 3.0, 10), (1, 1, 4.0, 20), (1, 1, 4.0, 20),   # later wins; repeats collapse
        (1, 2, 2.0, 5), (1, 2, 4.5, 5),                        # tie on ts: larger rating
        (1, 3, None, 99), (1, 3, 1.0, 1),                      # NULL rating set aside
        (2, 1, 5.0, 7), (2, 1, 1.0, 3),                        # late arrival with an older ts
    ]
    cur, bad = rt.current_ratings(spark.createDataFrame(rows, SCHEMA))
    got = {(r["user_id"], r["item_id"]): (r["rating"], r["ts"], r["n_rows"]) for r in cur.collect()}
    assert got == {(1, 1): (4.0, 20, 3), (1, 2): (4.5, 5, 2), (1, 3): (1.0, 1, 1), (2, 1): (5.0, 7, 2)}
    assert bad.count() == 1


def test_split_is_stable_and_pairs_stay_together(spark):
    rows = [(u, i, 3.0, t) for u in range(50) for i in range(20) for t in (1, 2)]
    df = spark.createDataFrame(rows, SCHEMA)
    a = {(r[0], r[1], r[3]): r[5] for r in rt.split_ratings(df.repartition(1)).collect()}
    b = {(r[0], r[1], r[3]): r[5] for r in rt.split_ratings(df.repartition(7)).collect()}
    assert a == b
    for (u, i, t), side in a.items():
        assert a[(u, i, 1)] == a[(u, i, 2)] == side
    test_share = sum(1 for v in a.values() if v == "test") / len(a)
    assert 0.03 < test_share < 0.2


def test_most_rated_counts_every_row_and_breaks_ties_by_id(spark):
    rows = [(1, 5, None, 1), (2, 5, 1.0, 1), (3, 7, 1.0, 1), (4, 7, 1.0, 1), (5, 6, 2.0, 1), (6, 6, 2.0, 1), (7, 9, 2.0, 1)]
    got = [(r["rank"], r["item_id"], r["n"]) for r in rt.most_rated_items(spark.createDataFrame(rows, SCHEMA), 3).collect()]
    assert got == [(1, 5, 2), (2, 6, 2), (3, 7, 2)]


ANSWERS = "user_id INT, item_id INT, answer STRING, answered_at TIMESTAMP"


def test_new_user_ratings_latest_accepted(spark):
    import datetime as dt

    t = lambda s: dt.datetime(2025, 1, 1, 0, 0, s)
    rows = [
        (1, 10, "4", t(1)), (1, 10, "2", t(5)),     # retried: latest wins
        (1, 11, "3", t(1)), (1, 11, "abc", t(9)),   # a later rejected answer does not replace
        (1, 12, "0", t(1)),                          # zero is kept
        (1, 13, None, t(2)), (1, 14, "3.5", t(3)),
        (2, 10, "٣", t(1)), (2, 10, "٣", t(1)),     # exact copies
    ]
    r = {(x["user_id"], x["item_id"]): x["rating"] for x in an.new_user_ratings(spark.createDataFrame(rows, ANSWERS)).collect()}
    assert r == {(1, 10): 2.0, (1, 11): 3.0, (1, 12): 0.0, (2, 10): 3.0}
    q = {x["user_id"]: x.asDict() for x in an.answer_quality_by_user(spark.createDataFrame(rows, ANSWERS)).collect()}
    assert q[1] == dict(user_id=1, answers=7, accepted=4, missing=1, not_integer=2, out_of_range=0, movies=3)
    assert q[2]["accepted"] == 2 and q[2]["movies"] == 1
    liked = {(x["user_id"], x["item_id"]) for x in an.liked_new_user_ratings(spark.createDataFrame(rows, ANSWERS)).collect()}
    assert liked == {(1, 10), (1, 11), (2, 10)}


def test_zero_answers_can_be_dropped(spark):
    import datetime as dt

    rows = [(1, 10, "0", dt.datetime(2025, 1, 1)), (1, 11, "4", dt.datetime(2025, 1, 1))]
    df = spark.createDataFrame(rows, ANSWERS)
    assert an.new_user_ratings(df).count() == 2
    assert [r["item_id"] for r in an.new_user_ratings(df, keep_zeros=False).collect()] == [11]
