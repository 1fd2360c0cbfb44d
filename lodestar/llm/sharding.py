"""Spread records over shards of near-equal bytes through fixed virtual slots.

Records hash into a fixed number of slots; only bytes and counts per slot are gathered. A small
map assigns slots to shards. It is stored in versions, and rebalancing edits it: slots leave
overloaded shards for the emptiest ones while all others stay where they are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from lodestar.llm.texts import quoted, without
from lodestar.session import path_exists

SLOTS = 4096


def add_slots(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", slots: int = SLOTS) -> DataFrame:
    """Append ``size`` (UTF-8 bytes of the text plus 1; NULL counts as empty) and ``virtual_slot``."""
    body = F.coalesce(F.col(quoted(text)), F.lit(""))
    hashed = F.pmod(F.xxhash64(F.col(quoted(doc_id))), F.lit(slots)).cast("int")
    return without(docs, ["size", "virtual_slot"]).withColumns(
        {"size": F.octet_length(body).cast("bigint") + 1, "virtual_slot": hashed}
    )


def slot_sizes(slotted: DataFrame) -> DataFrame:
    return slotted.groupBy("virtual_slot").agg(F.sum("size").alias("bytes"), F.count(F.lit(1)).alias("n"))


def assign_slots(sizes: DataFrame, shards: int, current: DataFrame | None = None, tolerance: float = 0.01) -> DataFrame:
    """Slot-to-shard map ``(virtual_slot, shard, bytes, n)`` for the slot sizes.

    Without a ``current`` map every slot is free. Otherwise a shard keeps its slots, largest
    first, up to (1 + ``tolerance``) times the mean load, and only the others are free. Free
    slots go, largest first, to the shard with the least bytes so far. All of it works on one
    row per slot, so its cost doesn't depend on the number of records.
    """
    if current is None:
        placed = sizes.withColumn("shard", F.lit(None).cast("int"))
    else:
        mean = F.sum("bytes").over(W.partitionBy(F.lit(0))) / shards
        load = F.sum("bytes").over(W.partitionBy("shard").orderBy(F.desc("bytes"), "virtual_slot"))
        known = sizes.join(current.where(F.col("shard") < shards).select("virtual_slot", "shard"), "virtual_slot", "left")
        kept = known.withColumn("mean", mean).withColumn("load", load)
        placed = kept.withColumn("shard", F.when(F.col("load") <= F.col("mean") * (1 + tolerance), F.col("shard"))).drop("mean", "load")
    entry = F.struct("bytes", "virtual_slot", "n")
    fixed = F.collect_list(F.when(F.col("shard").isNotNull(), F.struct("shard", "bytes", "virtual_slot", "n")))
    free = F.sort_array(F.collect_list(F.when(F.col("shard").isNull(), entry)), asc=False)
    loads = F.transform(
        F.sequence(F.lit(0), F.lit(shards - 1)),
        lambda s: F.aggregate("fixed", F.lit(0).cast("bigint"), lambda t, x: t + F.when(x["shard"] == s, x["bytes"]).otherwise(0)),
    )

    def place(state, slot):
        emptiest = (F.array_position(state["loads"], F.array_min(state["loads"])) - 1).cast("int")
        grown = F.transform(state["loads"], lambda t, i: t + F.when(i == emptiest, slot["bytes"]).otherwise(0))
        return F.struct(grown.alias("loads"), F.concat(state["owners"], F.array(emptiest)).alias("owners"))

    begin = F.struct(loads.alias("loads"), F.array().cast("array<int>").alias("owners"))
    chosen = F.aggregate("free", begin, place, lambda state: state["owners"])
    moved = F.zip_with("free", chosen, lambda x, s: F.struct(s.alias("shard"), x["bytes"].alias("bytes"), x["virtual_slot"].alias("virtual_slot"), x["n"].alias("n")))
    one = placed.agg(fixed.alias("fixed"), free.alias("free"))
    return one.select(F.inline(F.concat("fixed", moved))).select("virtual_slot", "shard", "bytes", "n")


def latest_version(spark: SparkSession, path: str) -> int:
    """Number of the newest map below ``path``, 0 without any."""
    return spark.read.parquet(path).agg(F.max("version")).first()[0] or 0 if path_exists(spark, path) else 0


def save_map(slot_map: DataFrame, path: str, version: int | None = None) -> DataFrame:
    """Store the map below ``path`` as a new version (default: the next one) and return it as stored.

    Earlier versions stay, so results that were placed by them can still be read.
    """
    at = f"{path}/version={version or latest_version(slot_map.sparkSession, path) + 1}"
    slot_map.coalesce(1).write.parquet(at)
    return slot_map.sparkSession.read.schema(slot_map.schema).parquet(at)


def load_map(spark: SparkSession, path: str, version: int) -> DataFrame:
    return spark.read.schema("virtual_slot INT, shard INT, bytes BIGINT, n BIGINT").parquet(f"{path}/version={version}")


def place_records(slotted: DataFrame, slot_map: DataFrame, doc_id: str = "doc_id") -> DataFrame:
    """Append ``shard`` and ``slot``, the record's place in its shard, without gaps from 0.

    Places are numbered within a virtual slot and shifted by the sizes of the shard's earlier
    slots, so no shard is ever gathered in one task. The map has one row per slot.
    """
    before = W.partitionBy("shard").orderBy("virtual_slot").rowsBetween(W.unboundedPreceding, W.currentRow)
    offsets = slot_map.select("virtual_slot", "shard", (F.sum("n").over(before) - F.col("n")).alias("offset"))
    place = F.row_number().over(W.partitionBy("virtual_slot").orderBy(F.col(quoted(doc_id)))) - 1
    joined = without(slotted, ["shard", "slot", "offset"]).join(F.broadcast(offsets), "virtual_slot")
    return joined.withColumn("slot", (F.col("offset") + place).cast("bigint")).drop("offset")
