"""Ratings jobs: statistics, centering, liked sets, cleaning, splits and most rated items."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lodestar.operators import ratings as rt
from lodestar.operators.sketches import approx_quartiles
from lodestar.plans.sql import RATING_BUCKET_SQL
from lodestar.session import job_dir
from lodestar.sources.sinks import write_quarantine, write_table
from lodestar.sources.tables import read_table


def _ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "movie_ratings")


def user_rating_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum, count and mean of each user's non-NULL ratings."""
    return rt.user_rating_stats(_ratings(spark, data_dir))


USER_RATING_STATS_SQL = """
SELECT user_id, count(*) AS n, sum(rating) AS total, sum(rating) / count(*) AS mean
FROM movie_ratings WHERE rating IS NOT NULL GROUP BY user_id
"""


def item_rating_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per movie, whatever their rating."""
    return rt.item_rating_counts(_ratings(spark, data_dir))


ITEM_RATING_COUNTS_SQL = "SELECT item_id, count(*) AS n FROM movie_ratings GROUP BY item_id"


def center_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each non-NULL rating minus its user's mean."""
    return rt.center_ratings(_ratings(spark, data_dir))


CENTER_RATINGS_SQL = """
SELECT r.user_id, r.item_id, r.rating, m.mean, r.rating - m.mean AS centered
FROM movie_ratings r
JOIN (SELECT user_id, avg(rating) AS mean FROM movie_ratings WHERE rating IS NOT NULL GROUP BY user_id) m
  USING (user_id)
WHERE r.rating IS NOT NULL
"""


def liked_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ratings strictly above the rater's own mean."""
    return rt.liked(_ratings(spark, data_dir)).select("user_id", "item_id", "rating")


LIKED_RATINGS_SQL = """
SELECT r.user_id, r.item_id, r.rating
FROM movie_ratings r
JOIN (SELECT user_id, avg(rating) AS mean FROM movie_ratings WHERE rating IS NOT NULL GROUP BY user_id) m
  USING (user_id)
WHERE r.rating IS NOT NULL AND r.rating > m.mean
"""


def current_ratings(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """One current rating per (user, movie); NULL-rating rows go to a quarantine table.

    Writes ``current`` and ``quarantine`` tables under the job folder (replaced on
    rerun) and returns the written ``current`` table.
    """
    base = out_dir or job_dir(spark, "current_ratings", data_dir)
    current, null_rows = rt.current_ratings(_ratings(spark, data_dir))
    write_quarantine(null_rows, f"{base}/quarantine")
    return write_table(current, f"{base}/current").select("user_id", "item_id", "rating", "ts", "n_rows")


CURRENT_RATINGS_SQL = """
SELECT user_id, item_id, arg_max(rating, (ts, rating)) AS rating, max(ts) AS ts, count(*) AS n_rows
FROM movie_ratings WHERE rating IS NOT NULL GROUP BY user_id, item_id
"""


def split_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each non-NULL rating with its seeded hash bucket and train/test side."""
    return rt.split_ratings(rt.rated(_ratings(spark, data_dir))).select(
        "user_id", "item_id", "rating", "ts", "bucket", "side"
    )


SPLIT_RATINGS_SQL = f"""
SELECT user_id, item_id, rating, ts, CAST(b AS INTEGER) AS bucket,
       CASE WHEN b < 90 THEN 'train' ELSE 'test' END AS side
FROM (SELECT *, {RATING_BUCKET_SQL} AS b FROM movie_ratings WHERE rating IS NOT NULL)
"""


def user_mean_baseline_mse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out MSE of the per-user training mean, the yardstick for factorization models."""
    return rt.user_mean_baseline(_ratings(spark, data_dir))


USER_MEAN_BASELINE_MSE_SQL = f"""
WITH s AS (SELECT *, {RATING_BUCKET_SQL} AS b FROM movie_ratings WHERE rating IS NOT NULL),
m AS (SELECT user_id, avg(rating) AS mean FROM s WHERE b < 90 GROUP BY user_id)
SELECT count(*) AS n_scored, avg((s.rating - m.mean) * (s.rating - m.mean)) AS mse
FROM s JOIN m USING (user_id) WHERE s.b >= 90
"""


def most_rated_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 200 movies with the most rating rows, ranked."""
    return rt.most_rated_items(_ratings(spark, data_dir), 200)


MOST_RATED_ITEMS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY n DESC, item_id) AS INTEGER) AS rank, item_id, n
FROM (SELECT item_id, count(*) AS n FROM movie_ratings GROUP BY item_id)
ORDER BY n DESC, item_id LIMIT 200
"""


def lookup_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Titles of the 200 most rated movies; ids missing from the catalog vanish."""
    top = rt.most_rated_items(_ratings(spark, data_dir), 200)
    return rt.lookup_titles(top, read_table(spark, data_dir, "movie_catalog"))


LOOKUP_TITLES_SQL = f"""
SELECT t.rank, t.item_id, c.title, t.n
FROM ({MOST_RATED_ITEMS_SQL}) t JOIN movie_catalog c USING (item_id)
"""


def approx_item_rating_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact count and approximate quartiles of each movie's ratings."""
    return approx_quartiles(_ratings(spark, data_dir), "item_id", "rating")
