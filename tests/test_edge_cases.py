"""Values at the edges: long integers, time zones, spaces, NaN positions, repeated genres, equal scores."""

import datetime

from pyspark.sql import functions as F

from lodestar.operators import als, genres, geo, photos


def test_flag_accepts_integers_of_any_length(spark):
    df = spark.createDataFrame([("0000000000001",), (" 1 ",), ("+01",), ("10",), ("1.0",), ("-1",), (None,)], "v STRING")
    assert [r[0] for r in df.select(photos.text_is_int(F.col("v"), 1)).collect()] == [True, True, True, False, False, False, False]


def test_upload_month_is_utc_and_survives_any_number(spark):
    df = spark.createDataFrame([("1609462800",), ("1609462800000000",), ("9" * 60,), ("0" * 30 + "86400",), ("-1",), ("x",), (None,)], "date_uploaded STRING")
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        got = [r[0] for r in photos.with_upload_time(df).select("upload_month").collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    d = datetime.date
    assert got == [d(2021, 1, 1), None, None, d(1970, 1, 1), d(1969, 12, 1), None, None]


def test_nan_positions_have_no_country(spark):
    square = [[(-5.0, -5.0), (5.0, -5.0), (5.0, 5.0), (-5.0, 5.0), (-5.0, -5.0)]]
    shapes = spark.createDataFrame([(1, "AAA", square)], "shape_id INT, country STRING, rings ARRAY<ARRAY<STRUCT<lon: DOUBLE, lat: DOUBLE>>>")
    points = spark.createDataFrame([(1, float("nan"), 0.0), (2, 0.0, float("nan")), (3, 0.0, 0.0)], "id INT, longitude DOUBLE, latitude DOUBLE")
    assert {r.id: r.country for r in geo.assign_country(points, shapes).collect()} == {1: None, 2: None, 3: "AAA"}


def test_repeated_genre_counts_once(spark):
    catalog = spark.createDataFrame([(1, "One", "A|B|A")], "item_id INT, title STRING, genres STRING")
    ratings = spark.createDataFrame([(1, 1, 3.0, 1), (2, 1, 4.0, 1)], "user_id INT, item_id INT, rating DOUBLE, ts BIGINT")
    assert {r.genre: r.n_ratings for r in genres.genre_rating_stats(ratings, catalog).collect()} == {"A": 2, "B": 2}
    assert genres.top_items_per_genre(ratings, catalog).where("genre = 'A'").count() == 1


def test_equal_scores_rank_by_item_id(spark, monkeypatch):
    users = spark.createDataFrame([(1, [0.0, 0.0]), (2, [1.0, 0.0])], "id INT, features ARRAY<FLOAT>")
    items = spark.createDataFrame([(i, [float(i % 3), 1.0]) for i in range(30, 0, -1)], "id INT, features ARRAY<FLOAT>")
    for block in (als.ITEM_BLOCK, 7, 10):
        monkeypatch.setattr(als, "ITEM_BLOCK", block)
        got = {}
        for r in sorted(als.best_items(users, items, 4).collect(), key=lambda r: (-r.score, r.item_id)):
            got.setdefault(r.user_id, []).append(r.item_id)
        assert {u: x[:4] for u, x in got.items()} == {1: [1, 2, 3, 4], 2: [2, 5, 8, 11]}
