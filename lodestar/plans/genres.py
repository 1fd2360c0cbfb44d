"""Catalog and per-genre jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lodestar.operators import genres as gn
from lodestar.operators.neighbors import catalog_genres as split_catalog
from lodestar.operators.sketches import approx_distinct
from lodestar.plans.sql import GENRES_SQL
from lodestar.sources.tables import read_table


def catalog_genres(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each catalog entry with its genre text split into a list."""
    return split_catalog(read_table(spark, data_dir, "movie_catalog"))


CATALOG_GENRES_SQL = f"SELECT item_id, title, {GENRES_SQL} AS genres FROM movie_catalog"

# Non-NULL ratings of catalog movies, one row per (rating, genre).
RATING_GENRES_SQL = f"""
SELECT r.user_id, r.item_id, r.rating, unnest(g.genres) AS genre
FROM movie_ratings r JOIN (SELECT item_id, {GENRES_SQL} AS genres FROM movie_catalog) g USING (item_id)
WHERE r.rating IS NOT NULL
"""


def genre_rating_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ratings, distinct raters and mean rating per genre."""
    return gn.genre_rating_stats(read_table(spark, data_dir, "movie_ratings"), read_table(spark, data_dir, "movie_catalog"))


GENRE_RATING_STATS_SQL = f"""
SELECT genre, count(*) AS n_ratings, count(DISTINCT user_id) AS n_users, avg(rating) AS mean_rating
FROM ({RATING_GENRES_SQL}) GROUP BY genre
"""


def top_items_per_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten most rated movies of each genre with their mean rating."""
    return gn.top_items_per_genre(
        read_table(spark, data_dir, "movie_ratings"), read_table(spark, data_dir, "movie_catalog"), 10
    )


TOP_ITEMS_PER_GENRE_SQL = f"""
WITH per_item AS (SELECT item_id, count(*) AS n, avg(rating) AS mean_rating
                  FROM movie_ratings WHERE rating IS NOT NULL GROUP BY item_id),
rows AS (SELECT p.item_id, c.title, p.n, p.mean_rating, unnest({GENRES_SQL.replace('genres', 'c.genres')}) AS genre
         FROM per_item p JOIN movie_catalog c USING (item_id))
SELECT genre, CAST(rank AS INTEGER) AS rank, item_id, title, n, mean_rating FROM (
  SELECT *, row_number() OVER (PARTITION BY genre ORDER BY n DESC, item_id) AS rank FROM rows
) WHERE rank <= 10
"""


def approx_genre_raters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct raters per genre (HyperLogLog++)."""
    rows = gn.rating_genres(read_table(spark, data_dir, "movie_ratings"), read_table(spark, data_dir, "movie_catalog"))
    return approx_distinct(rows, ["genre"], "user_id", "raters")
