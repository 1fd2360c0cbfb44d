"""Mix sources to target weights with hash-threshold histograms.

Every source gets a target number of words. Whole copies of all its documents are taken as long
as they fit; the rest of the target is filled with the documents whose hash lies below a
threshold. Thresholds come from histograms of words by source and hash bucket: each pass
refines only the bucket in which a source's budget ends, so nothing is sorted and a source of
any size costs a few thousand counters. Lower budgets select subsets of higher ones.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from lodestar.llm.texts import quoted
from lodestar.session import broadcast_if_small, checkpoint

#: ASCII white space separates words.
WORD = r"[^\x20\x09-\x0D]+"
MAX_COPIES = 3
BUCKET_BITS = 12
LEVELS = 3


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("bigint")


def source_targets(sizes: DataFrame) -> DataFrame:
    """Target words of every source from ``(source, source_size)``.

    Sources in code-point order (NULL last) weigh 1, 2, 3, 1, 2, 3 ... and share the sum of all
    sizes. No target exceeds ``MAX_COPIES`` times the source's size; what is cut goes to the
    other sources by weight until none is above. With the sources in order of limit / weight,
    the words per weight left after cutting all earlier ones rise to the final rate and then
    fall, so that rate is their maximum. One row per source passes through the windows.
    """
    weight = ((F.row_number().over(W.orderBy(F.col("source").asc_nulls_last())) - 1) % 3 + 1).cast("double")
    limit = (F.col("source_size") * MAX_COPIES).cast("double")
    ranked = sizes.withColumn("weight", weight).withColumn("limit", limit)
    order = W.orderBy(F.col("limit") / F.col("weight"), F.col("source").asc_nulls_last())
    rest = order.rowsBetween(W.currentRow, W.unboundedFollowing)
    cut = F.sum("limit").over(order.rowsBetween(W.unboundedPreceding, W.currentRow)) - F.col("limit")
    total = F.sum("source_size").over(W.partitionBy(F.lit(0)))
    rate = ranked.withColumn("rate", (total - cut) / F.sum("weight").over(rest))
    best = F.max("rate").over(W.partitionBy(F.lit(0)))
    return rate.select("source", "source_size", F.least("limit", F.col("weight") * best).alias("target"))


def key_bits(doc_id: str, seed: int) -> Column:
    """Position of a document in its source's order of selection, uniform in ``[0, 2^36)``."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), F.col(quoted(doc_id))), 64 - BUCKET_BITS * LEVELS)


def thresholds(sized: DataFrame, targets: DataFrame) -> DataFrame:
    """Per source: whole ``copies`` of everything, and the ``bound`` below which one more is taken.

    ``sized`` holds ``(source, size, key)``.
    """
    copies = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0).cast("int")
    found = targets.withColumn("copies", copies).select(
        "*", (F.col("target") - F.col("copies") * F.col("source_size")).alias("budget"), F.lit(0).cast("bigint").alias("prefix")
    )
    for level in range(1, LEVELS + 1):
        prefix = F.shiftright("key", BUCKET_BITS * (LEVELS - level))
        edge = broadcast_if_small(found.select(F.col("source").alias("edge_source"), F.col("prefix").alias("edge")))
        inside = F.col("source").eqNullSafe(F.col("edge_source")) & (F.shiftright("bucket", BUCKET_BITS) == F.col("edge"))
        histogram = (
            sized.withColumn("bucket", prefix)
            .join(edge, inside)
            .groupBy("source", "bucket")
            .agg(F.sum("size").alias("words"))
            .withColumnRenamed("source", "edge_source")
        )
        before = W.partitionBy("edge_source").orderBy("bucket").rowsBetween(W.unboundedPreceding, W.currentRow)
        summed = histogram.withColumn("upto", F.sum("words").over(before))
        ends = found.join(summed, F.col("source").eqNullSafe(F.col("edge_source")) & (F.col("upto") - F.col("words") <= F.col("budget")), "left")
        last = F.max_by(F.struct("bucket", "upto", "words"), "bucket").alias("last")
        found = checkpoint(
            ends.groupBy("source", "source_size", "target", "copies", "budget", "prefix")
            .agg(last)
            .select(
                "source", "source_size", "target", "copies",
                F.coalesce(F.col("budget") - F.col("last.upto") + F.col("last.words"), "budget").alias("budget"),
                F.coalesce("last.bucket", F.shiftleft("prefix", BUCKET_BITS)).alias("prefix"),
                F.coalesce("last.words", F.lit(0)).alias("width"),
            )
        )
    taken = (F.col("budget") * 2 >= F.col("width")) & (F.col("budget") > 0)
    return found.select("source", "source_size", "target", "copies", (F.col("prefix") + taken.cast("bigint")).alias("bound"))


def mix_sources(
    docs: DataFrame, doc_id: str = "doc_id", source: str = "source", text: str = "text", seed: int = 7
) -> tuple[DataFrame, DataFrame]:
    """The mix as ``(sizes, plan)``.

    ``sizes`` has ``(doc_id, source, size, source_size, target, copies)`` for every row;
    ``plan`` has one row per source for :func:`take_copies`. Results depend only on ids, sources
    and texts, so reruns agree. A source ends within half a document of its target; rows that
    repeat an id are taken together. NULL texts have size 0.
    """
    key = key_bits(doc_id, seed)
    sized = checkpoint(
        docs.select(
            F.col(quoted(doc_id)).alias("doc_id"), F.col(quoted(source)).alias("source"),
            word_count(F.col(quoted(text))).alias("size"), key.alias("key"),
        )
    )
    targets = checkpoint(source_targets(sized.groupBy("source").agg(F.sum("size").alias("source_size"))))
    plan = thresholds(sized, targets)
    return with_copies(sized, plan).drop("key"), plan


def with_copies(keyed: DataFrame, plan: DataFrame) -> DataFrame:
    """Join the plan to rows with ``source`` and ``key`` and state how often each is taken."""
    plan = broadcast_if_small(plan.withColumnRenamed("source", "plan_source"))
    joined = keyed.join(plan, F.col("source").eqNullSafe(F.col("plan_source")))
    copies = F.least(F.col("copies") + (F.col("key") < F.col("bound")).cast("int"), F.lit(MAX_COPIES))
    return joined.withColumn("copies", copies).drop("plan_source", "bound")


def take_copies(docs: DataFrame, plan: DataFrame, doc_id: str = "doc_id", source: str = "source", seed: int = 7) -> DataFrame:
    """The mixed corpus: every row of ``docs`` as often as the plan takes it, columns unchanged."""
    packed = docs.select(F.struct(*[F.col(quoted(c)) for c in docs.columns]).alias("row"), F.col(quoted(source)).alias("source"), key_bits(doc_id, seed).alias("key"))
    chosen = with_copies(packed, plan).where("copies > 0")
    return chosen.select("row", F.explode(F.sequence(F.lit(1), F.col("copies")))).select("row.*")
