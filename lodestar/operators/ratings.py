"""Rating operators: per-user statistics, centering, liked sets, cleaning, splits, top items.

Per-user means are computed with a grouped aggregate (partial aggregation on the
map side) and joined back on ``user_id``. The means of the users with most ratings are
broadcast (:func:`lodestar.operators.joins.join_per_key`), so a user with a large share of
all ratings never lands in one task the way a window over ``user_id`` would put it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lodestar.functions.hashing import DEFAULT_SEED, md5_bucket, side_of
from lodestar.operators.joins import join_per_key
from lodestar.operators.metrics import mean_squared_error

RATING_KEY = ["user_id", "item_id"]


def rated(ratings: DataFrame) -> DataFrame:
    """Rows with a non-NULL rating (repeats kept)."""
    return ratings.where(F.col("rating").isNotNull())


def user_rating_stats(ratings: DataFrame) -> DataFrame:
    """Sum, count and mean of each user's non-NULL ratings."""
    return (
        rated(ratings)
        .groupBy("user_id")
        .agg(F.count(F.lit(1)).alias("n"), F.sum("rating").alias("total"))
        .select("user_id", "n", "total", (F.col("total") / F.col("n")).alias("mean"))
    )


def user_means(ratings: DataFrame, value: str = "rating") -> DataFrame:
    """``(user_id, mean, n_rated)`` of every user."""
    return ratings.groupBy("user_id").agg(F.avg(value).alias("mean"), F.count(F.lit(1)).alias("n_rated"))


def with_user_mean(ratings: DataFrame, means: DataFrame | None = None, value: str = "rating") -> DataFrame:
    """Attach each row's user ``mean``.

    It is computed from ``ratings`` unless ``means`` (as made by :func:`user_means`) is given.
    """
    m = user_means(ratings, value) if means is None else means
    return join_per_key(ratings, m, "user_id", "n_rated").drop("n_rated")


def center_ratings(ratings: DataFrame, means: DataFrame | None = None) -> DataFrame:
    """Non-NULL ratings with their user's mean and ``centered = rating - mean``."""
    r = rated(ratings)
    return with_user_mean(r, means).select(
        "user_id", "item_id", "rating", "mean", (F.col("rating") - F.col("mean")).alias("centered")
    )


def liked(ratings: DataFrame, inclusive: bool = False) -> DataFrame:
    """Ratings above the rater's own mean: strictly (default) or at-or-above.

    Values are not centered; the ``mean`` column is kept.
    """
    withm = with_user_mean(rated(ratings))
    cond = F.col("rating") >= F.col("mean") if inclusive else F.col("rating") > F.col("mean")
    return withm.where(cond)


def current_ratings(ratings: DataFrame) -> tuple[DataFrame, DataFrame]:
    """One current rating per (user, item): greatest ``ts`` wins, then the larger rating.

    Returns ``(current, null_rows)``. Exact repeats collapse; ``n_rows`` counts the
    non-NULL rows seen for the pair. The winner is a ``max`` over ``(ts, rating)``
    structs, an associative aggregate that Spark combines map-side, so file order
    and late rows do not matter and no pair is ever held in memory as a list.
    """
    good = rated(ratings)
    current = good.groupBy(*RATING_KEY).agg(
        F.max(F.struct("ts", "rating")).alias("w"), F.count(F.lit(1)).alias("n_rows")
    )
    current = current.select(
        *RATING_KEY, F.col("w.rating").alias("rating"), F.col("w.ts").alias("ts"), "n_rows"
    )
    null_rows = ratings.where(F.col("rating").isNull()).withColumn("reason", F.lit("null_rating"))
    return current, null_rows


def split_ratings(ratings: DataFrame, seed: int = DEFAULT_SEED, train_below: int = 90) -> DataFrame:
    """Add ``bucket`` (seeded MD5 of user and item) and ``side``; one pair is never split."""
    b = md5_bucket(seed, "user_id", "item_id")
    return ratings.withColumn("bucket", b).withColumn("side", side_of(F.col("bucket"), train_below))


def item_rating_counts(ratings: DataFrame) -> DataFrame:
    """Rows per item, whatever their rating (NULLs and repeats included)."""
    return ratings.groupBy("item_id").agg(F.count(F.lit(1)).alias("n"))


def most_rated_items(ratings: DataFrame, n: int = 200) -> DataFrame:
    """The ``n`` items with the most rows, ties by item id; ``rank`` 1..n.

    ``orderBy().limit()`` is planned as a per-partition top-n, so only ``n`` rows
    per partition reach the final merge.
    """
    top = item_rating_counts(ratings).orderBy(F.col("n").desc(), F.col("item_id").asc()).limit(n)
    w = Window.orderBy(F.col("n").desc(), F.col("item_id").asc())
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "item_id", "n")


def lookup_titles(items: DataFrame, catalog: DataFrame) -> DataFrame:
    """Attach catalog titles to ranked items; ids missing from the catalog vanish."""
    return items.join(catalog.select("item_id", "title"), "item_id", "inner").select(
        "rank", "item_id", "title", "n"
    )


def user_mean_baseline(ratings: DataFrame, seed: int = DEFAULT_SEED) -> DataFrame:
    """Held-out MSE of predicting each test rating by its user's training mean."""
    s = split_ratings(rated(ratings), seed)
    test = with_user_mean(s.where(F.col("side") == "test"), user_means(s.where(F.col("side") == "train")))
    return mean_squared_error(test, "rating", "mean")
