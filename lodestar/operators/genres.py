"""Per-genre rating statistics and rankings.

A rating belongs once to every genre of its movie, even one that the catalog repeats. Statistics are computed in two
aggregation levels — first per (genre, user) or per item, then per genre — so the
few genre keys never receive raw rows: each level is combined map-side first.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lodestar.operators.neighbors import catalog_genres
from lodestar.operators.ratings import rated


def rating_genres(ratings: DataFrame, catalog: DataFrame) -> DataFrame:
    """Non-NULL ratings of catalog movies, one row per (rating, genre)."""
    genres = catalog_genres(catalog).select("item_id", "genres")
    return rated(ratings).join(genres, "item_id", "inner").select(
        "user_id", "item_id", "rating", F.explode(F.array_distinct("genres")).alias("genre")
    )


def genre_rating_stats(ratings: DataFrame, catalog: DataFrame) -> DataFrame:
    """Per genre: ratings, distinct raters and mean rating."""
    per_user = rating_genres(ratings, catalog).groupBy("genre", "user_id").agg(
        F.count(F.lit(1)).alias("n"), F.sum("rating").alias("s")
    )
    return per_user.groupBy("genre").agg(
        F.sum("n").cast("bigint").alias("n_ratings"),
        F.count(F.lit(1)).cast("bigint").alias("n_users"),
        (F.sum("s") / F.sum("n")).alias("mean_rating"),
    )


def top_items_per_genre(ratings: DataFrame, catalog: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` most rated catalog movies per genre (ties by item id) with their mean rating."""
    per_item = rated(ratings).groupBy("item_id").agg(F.count(F.lit(1)).alias("n"), F.avg("rating").alias("mean_rating"))
    cat = catalog_genres(catalog)
    rows = per_item.join(cat, "item_id", "inner").select(
        "item_id", "title", "n", "mean_rating", F.explode(F.array_distinct("genres")).alias("genre")
    )
    w = Window.partitionBy("genre").orderBy(F.col("n").desc(), F.col("item_id").asc())
    return (
        rows.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= k)
        .select("genre", F.col("rank").cast("int"), "item_id", "title", "n", "mean_rating")
    )
