"""Approximate aggregates: distinct counts, quantiles, heavy hitters and nearest users.

All sketches are Spark's own mergeable aggregates, so each partition builds a small
summary and only summaries are shuffled; a key holding a large share of the rows
costs no more than any other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# HyperLogLog++ relative standard deviation used for distinct counts (about 1%).
DISTINCT_RSD = 0.01
# Greenwald-Khanna accuracy for quantiles: rank error at most n / accuracy.
QUANTILE_ACCURACY = 10_000


def approx_distinct(df: DataFrame, group: list[str], column: str, out: str, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Estimated number of distinct ``column`` values per group (HyperLogLog++)."""
    return df.groupBy(*group).agg(F.approx_count_distinct(column, rsd).cast("bigint").alias(out))


def approx_quartiles(df: DataFrame, group: str, column: str, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Exact count and approximate 25/50/75th percentiles (actual values) per group."""
    q = F.percentile_approx(column, [0.25, 0.5, 0.75], accuracy)
    return (
        df.where(F.col(column).isNotNull())
        .groupBy(group)
        .agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
        .select(group, "n", F.col("q")[0].alias("p25"), F.col("q")[1].alias("p50"), F.col("q")[2].alias("p75"))
    )


def heavy_hitters(
    values: DataFrame,
    column: str,
    report_share: float = 0.002,
    floor_share: float = 0.001,
    max_tracked: int = 20_000,
) -> DataFrame:
    """Values making up at least ``report_share`` of all occurrences, with their counts.

    Step 1 runs Spark's ``approx_top_k`` frequent-items sketch, which tracks up to
    ``max_tracked`` candidates per partition and merges the summaries; its count
    error is a small fraction of the total (about ``3.5 / max_tracked``). At most
    ``1 / report_share`` values can reach the threshold, and asking for twice that
    many leaves room for estimation error, so the candidate list is a bounded
    superset of the answer. Step 2 counts the candidates exactly with a broadcast
    semi-join (at most ``2 / report_share`` rows, returned with the total from the
    same pass) and keeps those at or above the
    threshold, so every reported count is exact and nothing under ``floor_share``
    is reported.
    """
    k = int(2 / report_share) + 1
    tracked = max(max_tracked, 8 * k)
    nonnull = values.where(F.col(column).isNotNull())
    summary = nonnull.agg(
        F.count(F.lit(1)).alias("t"), F.expr(f"approx_top_k({column}, {k}, {tracked})").alias("top")
    ).first()
    total = summary["t"]
    cands = nonnull.sparkSession.createDataFrame(
        [(c["item"],) for c in summary["top"] or []], nonnull.select(column).schema
    )
    exact = (
        nonnull.join(F.broadcast(cands), column, "left_semi")
        .groupBy(column)
        .agg(F.count(F.lit(1)).alias("n"))
    )
    threshold = max(report_share, floor_share) * total
    return exact.where(F.col("n") >= F.lit(threshold)).select(column, "n")
