"""Factorization and forest models: planted structure, brute-force top-k, grids, metrics."""

import pytest
from pyspark.sql import Observation
from pyspark.sql import functions as F

from lodestar.operators import als
from lodestar.operators import classify as cl
from lodestar.plans import als as als_plans
from lodestar.plans import credit as credit_plans
from lodestar.plans import ratings as rating_plans
from tests.conftest import data_dir


def _planted(spark):
    rows = [(u, i, 2.0 if u % 2 == i % 2 else -2.0) for u in range(60) for i in range(30)]
    df = spark.createDataFrame(rows, "user_id INT, item_id INT, centered DOUBLE")
    held = (F.col("user_id") * 7 + F.col("item_id")) % 11 == 0
    return df.where(~held), df.where(held)


def test_als_recovers_planted_matrix(spark):
    train, test = _planted(spark)
    model = als.make_als(rank=8, iterations=10, reg=0.01, seed=18).fit(train)
    pred = model.transform(test.withColumnRenamed("centered", "rating"))
    mse = pred.agg(F.avg(F.pow(F.col("rating") - F.col("prediction"), 2))).first()[0]
    assert pred.count() == 164
    assert mse < 0.01


def test_recommend_matches_brute_force_and_skips_non_catalog(spark):
    import random

    rnd = random.Random(3)
    uv = {u: [rnd.gauss(0, 1) for _ in range(3)] for u in range(40)}
    iv = {i: [rnd.gauss(0, 1) for _ in range(3)] for i in range(50)}
    rows = [(u, i, sum(a * b for a, b in zip(uv[u], iv[i]))) for u in uv for i in iv if (u + i) % 3]
    train = spark.createDataFrame(rows, "user_id INT, item_id INT, centered DOUBLE")
    model = als.make_als(rank=4, iterations=10, reg=0.01, seed=18).fit(train)
    skip = {0, 2, 4, 5, 9}
    catalog = spark.createDataFrame([(i, f"t{i}") for i in iv if i not in skip], "item_id INT, title STRING")
    users = spark.createDataFrame([(0,), (1,), (7,), (999,)], "user_id INT")
    got = als.recommend(model, users, catalog, train, k=5).collect()
    uf = {r["id"]: r["features"] for r in model.userFactors.collect()}
    itf = {r["id"]: r["features"] for r in model.itemFactors.collect()}
    for u in (0, 1, 7):
        scores = sorted((-sum(a * b for a, b in zip(uf[u], itf[i])), i) for i in itf if i not in skip)
        want = [i for _, i in scores[:5]]
        mine = [r["item_id"] for r in sorted((r for r in got if r["user_id"] == u), key=lambda r: r["rank"])]
        assert mine == want
    assert not any(r["user_id"] == 999 for r in got)


def test_item_search_equals_all_scores_and_skips_short_factors():
    import numpy as np

    rng = np.random.default_rng(6)
    items = rng.standard_normal((3000, 6)) * rng.pareto(1.5, (3000, 1))
    items[100:140] = items[5]  # equal factors: ties go to the smaller id
    ids = rng.permutation(9000)[:3000].astype(np.int32)
    users = np.vstack([rng.standard_normal((50, 6)), np.zeros((1, 6))])
    for k, with_seen in ((20, False), (20, True), (4000, True)):
        seen = [rng.choice(9500, 400) for _ in users] if with_seen else None
        row, item, score, pairs = als.search_items(users, seen, ids, items, k, chunk=100)
        for u in range(len(users)):
            every = sorted((-float((users[u] * items[i]).sum()), int(ids[i])) for i in range(3000) if seen is None or ids[i] not in seen[u])
            assert item[row == u].tolist() == [i for _, i in every[:k]]
        if k == 20:
            assert pairs < 0.3 * len(users) * len(ids)


def test_planted_taste_ranks_first(spark):
    train, _ = _planted(spark)
    model = als.make_als(rank=8, iterations=10, reg=0.01, seed=18).fit(train)
    catalog = spark.createDataFrame([(i, f"t{i}") for i in range(30)], "item_id INT, title STRING")
    users = spark.createDataFrame([(0,), (1,)], "user_id INT")
    got = als.recommend(model, users, catalog, train, k=15).collect()
    assert all(r["item_id"] % 2 == r["user_id"] % 2 for r in got)


@pytest.fixture(scope="module")
def sf001():
    return data_dir("sf0.01")


def test_als_fit_predict_beats_user_mean(spark, sf001):
    pred = als_plans.als_fit_predict(spark, sf001)
    mse = pred.agg(F.avg(F.pow(F.col("rating") - F.col("prediction"), 2))).first()[0]
    base = rating_plans.user_mean_baseline_mse(spark, sf001).first()["mse"]
    assert pred.count() > 0
    assert mse < base


def test_als_settings_report_shape(spark, sf001):
    rows = als_plans.als_settings_report(spark, sf001).collect()
    assert len(rows) == 12
    assert len({r["n_scored"] for r in rows}) == 1
    best = [r for r in rows if r["is_best"]]
    assert len(best) == 1 and best[0]["mse"] == min(r["mse"] for r in rows)


def test_recommendations_for_new_users(spark, sf001):
    recs = als_plans.recommend_new_users_als(spark, sf001).collect()
    by_user = {}
    for r in recs:
        by_user.setdefault(r["user_id"], []).append(r)
    assert by_user
    for rows in by_user.values():
        rows.sort(key=lambda r: r["rank"])
        assert [r["rank"] for r in rows] == list(range(1, 21))
        assert len({r["item_id"] for r in rows}) == 20
        assert all(a["score"] >= b["score"] for a, b in zip(rows, rows[1:]))


CREDIT_SCHEMA_SQL = "record_id BIGINT, " + ", ".join(f"{c} DOUBLE" for c in cl.CREDIT_VALUE_COLUMNS)


def _credit_rows(spark, rows):
    return spark.createDataFrame(rows, CREDIT_SCHEMA_SQL)


def test_load_credit_recodes_and_sets_aside(spark):
    base = [1.0] + [2.0] * 20
    with_null = [1.0] + [None] + [2.0] * 19
    rows = [(1, *base), (1, *base), (2, *with_null), (3, *([0.0] + [0.0] * 20))]
    recs, bad = cl.load_credit(_credit_rows(spark, rows))
    got = {r["record_id"]: r.asDict() for r in recs.collect()}
    assert set(got) == {1, 3} and bad.count() == 1
    assert got[1]["balance"] == 1.0 and got[1]["duration"] == 2.0 and got[1]["is_foreign"] == 1.0
    assert got[3]["savings"] == -1.0 and got[3]["history"] == 0.0


def test_label_index_order(spark):
    rows = [(i, float(l)) for i, l in enumerate([1, 1, 1, 0])]
    df = spark.createDataFrame(rows, "record_id BIGINT, creditability DOUBLE")
    idx, _ = cl.index_labels(df)
    assert {r["creditability"]: r["label_index"] for r in idx.collect()} == {1.0: 0.0, 0.0: 1.0}
    tie = spark.createDataFrame([(1, 1.0), (2, 0.0)], "record_id BIGINT, creditability DOUBLE")
    idx, _ = cl.index_labels(tie)
    assert {r["creditability"]: r["label_index"] for r in idx.collect()} == {0.0: 0.0, 1.0: 1.0}


def test_feature_auc_small_case(spark):
    rows = []
    for rid, (score, label) in enumerate([(0.9, 1), (0.6, 1), (0.6, 0), (0.2, 0)]):
        rows.append((rid, float(label), score, *([1.0] * 19)))
    got = {r["feature"]: r for r in cl.feature_auc(_credit_rows(spark, rows)).collect()}
    assert got["balance"]["auc"] == 0.875
    assert got["duration"]["auc"] == 0.5
    assert (got["balance"]["n_pos"], got["balance"]["n_neg"]) == (2, 2)


def test_forest_tuning_and_report(spark, sf001):
    grid = credit_plans.forest_grid_search(spark, sf001).collect()
    assert len(grid) == 18
    best = [r for r in grid if r["is_best"]]
    assert len(best) == 1 and best[0]["auc"] == max(r["auc"] for r in grid)
    report = {r["side"]: r for r in credit_plans.credit_risk_report(spark, sf001).collect()}
    assert set(report) == {"train", "test"}
    for r in report.values():
        assert (r["max_depth"], r["max_bins"], r["impurity"]) == (best[0]["max_depth"], best[0]["max_bins"], best[0]["impurity"])
    assert report["test"]["auc"] > 0.7
    scored = credit_plans.forest_score(spark, sf001)
    bad = scored.where((F.col("probability") < 0) | (F.col("probability") > 1)).count()
    assert bad == 0
    assert scored.where((F.col("probability") > 0.5) != (F.col("prediction") == 1.0)).count() == 0


def test_metrics_small_cases(spark):
    from lodestar.operators import metrics

    actual = spark.createDataFrame([(1, 1, 4.0), (1, 2, 2.0), (2, 1, 5.0)], "user_id INT, item_id INT, rating DOUBLE")
    pred = spark.createDataFrame([(1, 1, 3.0), (1, 2, 4.0), (3, 3, 1.0)], "user_id INT, item_id INT, prediction DOUBLE")
    r = metrics.mean_squared_error(metrics.join_predictions(actual, pred)).first()
    assert (r["n_scored"], r["mse"]) == (2, 2.5)
    scored = spark.createDataFrame([(0.9, 1.0), (0.6, 1.0), (0.6, 0.0), (0.2, 0.0)], "score DOUBLE, label DOUBLE")
    assert metrics.roc_auc(scored) == 0.875


def test_recommend_can_exclude_rated_items(spark):
    train, _ = _planted(spark)
    model = als.make_als(rank=8, iterations=10, reg=0.01, seed=18).fit(train)
    catalog = spark.createDataFrame([(i, f"t{i}") for i in range(30)], "item_id INT, title STRING")
    users = spark.createDataFrame([(0,), (3,)], "user_id INT")
    recs = als.recommend(model, users, catalog, train, k=5, exclude_rated=True).collect()
    rated = {(r[0], r[1]) for r in train.select("user_id", "item_id").collect()}
    for u in (0, 3):
        unrated = [i for i in range(30) if (u, i) not in rated]
        mine = [r["item_id"] for r in recs if r["user_id"] == u]
        assert set(mine) <= set(unrated)
        assert len(mine) == min(5, len(unrated))
    assert not any((r["user_id"], r["item_id"]) in rated for r in recs)


def test_train_only_means(spark, sf001):
    from lodestar.sources.tables import read_table

    r = read_table(spark, sf001, "movie_ratings")
    train, test, means = als.centered_split(r, train_only_means=True)
    tm = {x["user_id"]: x["avg(rating)"] for x in train.groupBy("user_id").agg(F.avg("rating")).collect()}
    assert {x["user_id"]: x["mean"] for x in means.collect()} == pytest.approx(tm)
    assert train.groupBy("user_id").agg(F.sum("centered").alias("s")).where(F.abs("s") > 1e-9).count() == 0


def test_unseen_recommendations_skip_answered_movies(spark, sf001):
    from lodestar.operators import answers as an
    from lodestar.sources.tables import read_table

    recs = als_plans.recommend_unseen_new_users_als(spark, sf001).collect()
    answered = {(r[0], r[1]) for r in an.new_user_ratings(read_table(spark, sf001, "rating_answers")).collect()}
    assert recs and not any((r["user_id"], r["item_id"]) in answered for r in recs)
    by_user = {}
    for r in recs:
        by_user.setdefault(r["user_id"], []).append(r["rank"])
    assert all(sorted(v) == list(range(1, 21)) for v in by_user.values())


def test_error_by_genre_counts_and_baseline(spark):
    from tests.oracle import rows_of_spark, rows_of_sql

    d = data_dir("sf0.01")
    got = als_plans.als_error_by_genre(spark, d).persist()
    assert rows_of_spark(got.drop("mse")) == rows_of_sql(d, als_plans.GENRE_BASELINE_ERROR_SQL)
    assert got.where("mse IS NULL OR isnan(mse)").count() == 0


def _observed_session(spark):
    """A query with an observed count has run in the session."""
    seen = Observation()
    spark.range(3).observe(seen, F.count(F.lit(1)).alias("n")).collect()
    assert seen.get == {"n": 3}


def _forest_records(spark):
    rows = [[i, float(i % 2), *[float((i * (j + 3)) % 7 + i % 2) for j in range(20)]] for i in range(200)]
    records = cl.split_credit(cl.load_credit(_credit_rows(spark, rows))[0])
    return records, cl.label_indexer().fit(records)


def test_forest_grid_after_an_observed_query(spark):
    _observed_session(spark)
    records, indexer = _forest_records(spark)
    rows, best = cl.forest_grid_search(records, indexer, grid=[(4, 25, "gini")])
    assert best == 0 and 0.5 < rows[0][3] <= 1.0


def test_refitted_forest_scores_after_an_observed_query(spark):
    _observed_session(spark)
    records, indexer = _forest_records(spark)
    model = cl.fit_best(records, (4, 25, "gini"), indexer)
    assert cl.forest_settings(model) == (4, 25, "gini")
    assert cl.score(model, records).where("probability BETWEEN 0 AND 1").count() == 200
    assert 0.5 < cl.auc(model.transform(records)) <= 1.0
