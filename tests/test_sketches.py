"""Approximate aggregates against exact brute force, on skewed data."""

import random
from collections import Counter

from pyspark.sql import functions as F

from lodestar.operators import sketches as sk
from lodestar.plans import genres as genre_plans
from lodestar.plans import photos as photo_plans
from lodestar.plans import ratings as rating_plans
from lodestar.plans import tags as tag_plans
from tests.conftest import data_dir


def test_heavy_hitters_exact_counts_and_thresholds(spark):
    rnd = random.Random(11)
    # One value holds a third of all rows; a long tail of rare values.
    vals = ["hot"] * 20000 + [f"w{int(rnd.paretovariate(1.1))}" for _ in range(40000)]
    df = spark.createDataFrame([(v,) for v in vals], "tag STRING").repartition(8)
    got = {r["tag"]: r["n"] for r in sk.heavy_hitters(df, "tag", 0.002, 0.001).collect()}
    exact = Counter(vals)
    total = len(vals)
    for tag, n in exact.items():
        if n >= 0.002 * total:
            assert got.get(tag) == n
        if n < 0.001 * total:
            assert tag not in got


def test_approx_quartiles_rank_error(spark):
    rnd = random.Random(2)
    rows = [(i % 5, float(rnd.randint(1, 10)) / 2) for i in range(5000)]
    df = spark.createDataFrame(rows, "item_id INT, rating DOUBLE")
    got = {r["item_id"]: r for r in sk.approx_quartiles(df, "item_id", "rating").collect()}
    for item in range(5):
        vals = sorted(v for i, v in rows if i == item)
        n = len(vals)
        assert got[item]["n"] == n
        for q, col in ((0.25, "p25"), (0.5, "p50"), (0.75, "p75")):
            v = got[item][col]
            lo = sum(1 for x in vals if x < v)
            hi = sum(1 for x in vals if x <= v)
            tol = max(1, 0.01 * n)
            assert lo - tol <= q * n <= hi + tol


def _within(approx, exact, rel):
    assert set(approx) == set(exact)
    for k, n in exact.items():
        assert abs(approx[k] - n) <= rel * n, (k, approx[k], n)


def test_distinct_estimates_on_tables(spark):
    d = data_dir("sf0.01")
    kept, _ = tag_plans._kept(spark, d)
    exact = {r[0]: r[1] for r in kept.select("country", F.explode("tags").alias("t")).where("t <> ''")
             .groupBy("country").agg(F.countDistinct("t")).collect()}
    approx = {r[0]: r[1] for r in tag_plans.approx_country_tag_variety(spark, d).collect()}
    _within(approx, exact, 0.05)
    ug = {r[0]: r[1] for r in genre_plans.approx_genre_raters(spark, d).collect()}
    ex = {r["genre"]: r["n_users"] for r in genre_plans.genre_rating_stats(spark, d).collect()}
    _within(ug, ex, 0.05)
    up = {r[0]: r[1] for r in photo_plans.approx_country_uploaders(spark, d).collect()}
    assert up and all(v > 0 for v in up.values())


def test_item_quartiles_on_table(spark):
    d = data_dir("odd")
    got = rating_plans.approx_item_rating_quantiles(spark, d)
    counts = {r[0]: r[1] for r in rating_plans.item_rating_counts(spark, d).collect()}
    rows = got.collect()
    assert all(r["n"] <= counts[r["item_id"]] for r in rows)
    assert all(r["p25"] <= r["p50"] <= r["p75"] for r in rows)
