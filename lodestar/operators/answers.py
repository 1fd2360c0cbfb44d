"""Questionnaire answers of new users: validation, current answers and quality counts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lodestar.functions.answers import (
    REASON_MISSING,
    REASON_NOT_INTEGER,
    REASON_OUT_OF_RANGE,
    ascii_digits,
    judge_normalised,
)


def validate_answers(answers: DataFrame) -> DataFrame:
    """Add ``value``, ``accepted`` and ``reason`` to every answer row (repeats kept).

    The digit-normalised text is its own column, computed once per row and then
    referenced by the checks.
    """
    normalised = answers.withColumn("__norm", ascii_digits(F.col("answer")))
    v = judge_normalised(F.col("answer"), F.col("__norm"))
    return normalised.withColumn("__v", v).select(
        "user_id",
        "item_id",
        "answer",
        "answered_at",
        F.col("__v.value").alias("value"),
        F.col("__v.reason").isNull().alias("accepted"),
        F.col("__v.reason").alias("reason"),
    )


def rejected_answers(validated: DataFrame) -> DataFrame:
    return validated.where(~F.col("accepted"))


def new_user_ratings(answers: DataFrame, keep_zeros: bool = True) -> DataFrame:
    """Accepted answers, latest ``answered_at`` per (user, item), as DOUBLE ratings.

    Zeros ("not seen") are kept by default, as the questionnaire stores them; pass
    ``keep_zeros=False`` to drop pairs whose latest answer is 0. The latest answer is
    a ``max`` over ``(answered_at, value)`` structs, combined map-side.
    """
    ok = validate_answers(answers).where("accepted")
    latest = ok.groupBy("user_id", "item_id").agg(F.max(F.struct("answered_at", "value")).alias("w"))
    out = latest.select(
        "user_id",
        "item_id",
        F.col("w.value").cast("double").alias("rating"),
        F.col("w.answered_at").alias("answered_at"),
    )
    return out if keep_zeros else out.where(F.col("rating") != 0)


def answer_quality_by_user(answers: DataFrame) -> DataFrame:
    """Per user: answers, accepted, counts per reject reason and distinct accepted movies."""
    v = validate_answers(answers)
    per_item = v.groupBy("user_id", "item_id").agg(
        F.count(F.lit(1)).alias("answers"),
        F.sum(F.col("accepted").cast("int")).alias("accepted"),
        F.sum((F.col("reason") == REASON_MISSING).cast("int")).alias("missing"),
        F.sum((F.col("reason") == REASON_NOT_INTEGER).cast("int")).alias("not_integer"),
        F.sum((F.col("reason") == REASON_OUT_OF_RANGE).cast("int")).alias("out_of_range"),
    )
    return per_item.groupBy("user_id").agg(
        F.sum("answers").cast("bigint").alias("answers"),
        F.sum("accepted").cast("bigint").alias("accepted"),
        F.coalesce(F.sum("missing"), F.lit(0)).cast("bigint").alias("missing"),
        F.coalesce(F.sum("not_integer"), F.lit(0)).cast("bigint").alias("not_integer"),
        F.coalesce(F.sum("out_of_range"), F.lit(0)).cast("bigint").alias("out_of_range"),
        F.sum((F.col("accepted") > 0).cast("int")).cast("bigint").alias("movies"),
    )


def liked_new_user_ratings(answers: DataFrame) -> DataFrame:
    """New users' current accepted answers at or above their own mean, with ``mean``."""
    r = new_user_ratings(answers)
    means = r.groupBy("user_id").agg(F.avg("rating").alias("mean"))
    return (
        r.join(means, "user_id", "inner")
        .where(F.col("rating") >= F.col("mean"))
        .select("user_id", "item_id", "rating", "mean")
    )


def append_new_user_ratings(stored: DataFrame, answers: DataFrame) -> DataFrame:
    """Stored non-NULL ratings (``source='stored'``) stacked with new users' ratings (``'new'``)."""
    s = stored.where(F.col("rating").isNotNull()).select(
        "user_id", "item_id", "rating", F.lit("stored").alias("source")
    )
    n = new_user_ratings(answers).select("user_id", "item_id", "rating", F.lit("new").alias("source"))
    return s.unionByName(n)
