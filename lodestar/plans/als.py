"""Factorization recommender jobs: fit and predict, settings report and top-20 lists."""

from __future__ import annotations

from pyspark.ml.recommendation import ALSModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodestar.operators import als
from lodestar.operators import answers as an
from lodestar.operators.metrics import join_predictions
from lodestar.operators.neighbors import catalog_genres
from lodestar.plans.sql import GENRES_SQL, RATING_BUCKET_SQL
from lodestar.session import fingerprint, is_committed, job_dir, path_exists
from lodestar.sources.sinks import write_quarantine, write_table
from lodestar.sources.tables import read_table


def als_fit_predict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit rank-8 ALS on centered training ratings and predict the held-out ratings."""
    train, test, _ = als.centered_split(read_table(spark, data_dir, "movie_ratings"))
    model = als.fit(train)
    return als.predict(model, test).select("user_id", "item_id", "rating", "prediction")


def als_error_by_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out squared error per genre of the factorization and of the user's training mean.

    Every distinct pair of user and movie is predicted once and matched with its test
    ratings. A rating counts once for each distinct genre of its movie.
    """
    train, test, means = als.centered_split(read_table(spark, data_dir, "movie_ratings"))
    train = train.persist()
    try:
        model = als.fit(train)
    finally:
        train.unpersist()
    pairs = test.select("user_id", "item_id").distinct().join(means, "user_id")
    scored = join_predictions(test.select("user_id", "item_id", "rating"), als.predict(model, pairs))
    baseline = train.groupBy("user_id").agg(F.avg("rating").alias("baseline"))
    genres = catalog_genres(read_table(spark, data_dir, "movie_catalog"))
    by_genre = scored.join(baseline, "user_id").join(genres.select("item_id", "genres"), "item_id")
    error = lambda guess: F.avg(F.pow(F.col("rating") - F.col(guess), 2))
    return (
        by_genre.select("rating", "prediction", "baseline", F.explode(F.array_distinct("genres")).alias("genre"))
        .groupBy("genre")
        .agg(F.count(F.lit(1)).alias("n_scored"), error("prediction").alias("mse"), error("baseline").alias("baseline_mse"))
    )


# What the report gives beside the factorization's own error.
GENRE_BASELINE_ERROR_SQL = f"""
WITH s AS (SELECT *, {RATING_BUCKET_SQL} AS b FROM movie_ratings WHERE rating IS NOT NULL),
m AS (SELECT user_id, avg(rating) AS mean FROM s WHERE b < 90 GROUP BY user_id),
g AS (SELECT item_id, unnest(list_distinct({GENRES_SQL})) AS genre FROM movie_catalog)
SELECT genre, count(*) AS n_scored, avg((s.rating - m.mean) * (s.rating - m.mean)) AS baseline_mse
FROM s JOIN m USING (user_id) JOIN g USING (item_id)
WHERE s.b >= 90 AND s.item_id IN (SELECT item_id FROM s WHERE b < 90)
GROUP BY genre
"""


def als_settings_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out MSE of the twelve (rank, iterations, regularization) settings."""
    train, test, _ = als.centered_split(read_table(spark, data_dir, "movie_ratings"))
    return als.settings_report(train, test)


def als_recommend_all_users(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Top 20 catalog movies for every stored user; written as a table and returned."""
    base = out_dir or job_dir(spark, "als_recommend_all_users", data_dir)
    train, _, means = als.centered_split(read_table(spark, data_dir, "movie_ratings"))
    train = train.persist()
    try:
        model = als.fit(train)
        recs = als.recommend(model, None, read_table(spark, data_dir, "movie_catalog"), train, k=20)
        recs = recs.join(means, "user_id", "inner").withColumn("score", F.col("score") + F.col("mean"))
        table = write_table(recs.select("user_id", "rank", "item_id", "score"), f"{base}/recommendations")
    finally:
        train.unpersist()
    return table.select("user_id", "rank", "item_id", "score")


def _new_user_model(spark: SparkSession, data_dir: str, fitted: DataFrame) -> ALSModel:
    """ALS fitted on stored plus new-user ratings, saved once per input content.

    The model is kept under the job folder, keyed by fingerprints of the ratings and
    answers tables and the default settings, so both new-user jobs (and reruns over
    unchanged data) share one fit; changed data gets a new fit. An existing saved
    model is never replaced.
    """
    key = "-".join(
        [
            fingerprint(read_table(spark, data_dir, "movie_ratings")),
            fingerprint(read_table(spark, data_dir, "rating_answers")),
            f"r{als.DEFAULT_RANK}i{als.DEFAULT_ITERATIONS}g{als.DEFAULT_REG:g}s{als.DEFAULT_SEED}b{als.DEFAULT_BLOCKS}",
        ]
    )
    path = f"{job_dir(spark, 'als_new_user_model', data_dir)}/{key}"
    # Item factors are the last part of a model to be written.
    if is_committed(spark, f"{path}/itemFactors"):
        return ALSModel.load(path)
    model = als.fit(fitted)
    if not path_exists(spark, path):
        model.write().save(path)
    return model


def _new_user_recommendations(
    spark: SparkSession, data_dir: str, job: str, out_dir: str | None, exclude_answered: bool
) -> DataFrame:
    base = out_dir or job_dir(spark, job, data_dir)
    answers = read_table(spark, data_dir, "rating_answers")
    write_quarantine(an.rejected_answers(an.validate_answers(answers)), f"{base}/rejected_answers")
    train, _, _ = als.centered_split(read_table(spark, data_dir, "movie_ratings"))
    new = an.new_user_ratings(answers)
    new_means = new.groupBy("user_id").agg(F.avg("rating").alias("mean"))
    new_centered = new.join(new_means, "user_id").select(
        "user_id", "item_id", (F.col("rating") - F.col("mean")).alias("centered")
    )
    fitted = train.select("user_id", "item_id", "centered").unionByName(new_centered).persist()
    catalog = read_table(spark, data_dir, "movie_catalog")
    try:
        model = _new_user_model(spark, data_dir, fitted)
        recs = als.recommend(
            model, new_centered.select("user_id"), catalog, fitted, k=20, exclude_rated=exclude_answered
        )
        recs = recs.join(catalog.select("item_id", "title"), "item_id", "inner")
        table = write_table(recs.select("user_id", "rank", "item_id", "title", "score"), f"{base}/recommendations")
    finally:
        fitted.unpersist()
    return table.select("user_id", "rank", "item_id", "title", "score")


def recommend_new_users_als(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Add new users' answers to the training ratings, refit, and list 20 movies each.

    Rejected answers are set aside with their reason; recommendations (centered
    scores) are written as a table and returned. Movies a user already answered can
    appear; :func:`recommend_unseen_new_users_als` gives the list without them.
    """
    return _new_user_recommendations(spark, data_dir, "recommend_new_users_als", out_dir, False)


def recommend_unseen_new_users_als(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """As :func:`recommend_new_users_als`, but never recommends a movie the user answered.

    The answered movies are left out while scoring, so each list is the exact top 20 of the rest.
    """
    return _new_user_recommendations(spark, data_dir, "recommend_unseen_new_users_als", out_dir, True)
