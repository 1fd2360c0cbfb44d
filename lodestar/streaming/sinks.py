"""A keyed upsert sink for ``foreachBatch``, merge-on-read.

A keyed table lives in one folder:

* ``delta/batch_id=<n>/`` — each micro-batch appends only its own rows, already
  reduced to one row per key, so a batch costs O(batch), not O(table);
* ``base/v=<version>/`` — a compacted snapshot, written every ``compact_every``
  batches into a new folder;
* ``_versions/`` — one row per finished snapshot: its version and the last batch
  it includes.

Reading the table merges the newest snapshot with the deltas of later batches.
The merge keeps, per key, the row with the greatest ``order`` struct. That rule is
idempotent and order-independent, so a micro-batch replayed after a failure (its
delta appended twice), rows arriving late or out of order, or a snapshot
interrupted before its version row was written all leave the same current table:
restarts lose and double nothing. Old snapshots and deltas are never deleted by
the sink; removing superseded folders is a maintenance decision for the table's
owner.
"""

from __future__ import annotations

import uuid
from functools import reduce
from operator import and_

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lodestar.session import path_exists

DEFAULT_COMPACT_EVERY = 16


def _reduce(df: DataFrame, keys: list[str], order: list[str], values: list[str]) -> DataFrame:
    rest = [c for c in values if c not in order]
    w = F.max(F.struct(*[F.col(c) for c in order + rest])).alias("__w")
    return df.groupBy(*keys).agg(w).select(*keys, *[F.col(f"__w.{c}").alias(c) for c in order + rest])


def _read(spark: SparkSession, path: str) -> DataFrame | None:
    try:
        return spark.read.parquet(path)
    except AnalysisException:
        return None


def _snapshot(spark: SparkSession, target: str) -> tuple[DataFrame | None, int]:
    """The newest finished snapshot and the last batch it covers (-1 when none)."""
    versions = _read(spark, f"{target}/_versions")
    if versions is None:
        return None, -1
    row = versions.orderBy(F.col("upto").desc(), F.col("version").desc()).first()
    if row is None:
        return None, -1
    base = spark.read.parquet(f"{target}/base/v={row['version']}")
    return base, int(row["upto"])


def read_keyed(
    spark: SparkSession,
    target: str,
    keys: list[str],
    order: list[str],
    values: list[str] | None = None,
    schema: str | None = None,
) -> DataFrame:
    """The current rows of a keyed table: newest snapshot merged with later deltas.

    A table that no row has reached yet is empty where ``schema`` gives its columns, and
    an error otherwise.
    """
    base, upto = _snapshot(spark, target)
    deltas = _read(spark, f"{target}/delta")
    parts = []
    if base is not None:
        parts.append(base)
    if deltas is not None:
        parts.append(deltas.where(F.col("batch_id") > upto).drop("batch_id"))
    if not parts and schema:
        return spark.createDataFrame([], schema)
    if not parts:
        raise FileNotFoundError(f"no keyed table at {target}")
    merged = parts[0] if len(parts) == 1 else parts[0].unionByName(parts[1])
    values = values or [c for c in merged.columns if c not in keys]
    return _reduce(merged, keys, order, values)


def compact(spark: SparkSession, target: str, keys: list[str], order: list[str]) -> None:
    """Write the current table as a new snapshot and record it in ``_versions``."""
    deltas = _read(spark, f"{target}/delta")
    if deltas is None:
        return
    upto = deltas.agg(F.max("batch_id")).first()[0]
    current = read_keyed(spark, target, keys, order)
    version = uuid.uuid4().hex[:16]
    current.write.parquet(f"{target}/base/v={version}")
    spark.createDataFrame([(version, int(upto))], "version STRING, upto BIGINT").write.mode("append").parquet(
        f"{target}/_versions"
    )


def upsert_keyed(
    batch: DataFrame,
    target: str,
    keys: list[str],
    order: list[str],
    batch_id: int,
    values: list[str] | None = None,
    compact_every: int = DEFAULT_COMPACT_EVERY,
) -> None:
    """Merge micro-batch ``batch_id`` into the keyed table at ``target``.

    ``order`` columns decide which row wins for a key (greatest wins); ``values``
    are carried along (default: every non-key column). The batch is reduced to one
    row per key and appended as its own delta partition; every ``compact_every``
    batches a new snapshot is written.
    """
    values = values or [c for c in batch.columns if c not in keys]
    reduced = _reduce(batch, keys, order, values).withColumn("batch_id", F.lit(int(batch_id)).cast("bigint"))
    reduced.write.mode("append").partitionBy("batch_id").parquet(f"{target}/delta")
    if compact_every and (int(batch_id) + 1) % compact_every == 0:
        compact(batch.sparkSession, target, keys, order)


def new_rows(batch: DataFrame, table: str, keys: list[str]) -> DataFrame:
    """The rows of ``batch`` whose ``keys`` the Parquet table doesn't hold yet, one for each key.

    NULLs count as equal. The stored table itself tells what is new, so a stream that appends these rows
    needs no state of its own, and a batch replayed after a failure adds only what is still missing.
    """
    new = batch.dropDuplicates(keys)
    if not path_exists(batch.sparkSession, table):
        return new
    fields = [f for f in batch.schema.fields if f.name in keys]
    stored = batch.sparkSession.read.schema(StructType(fields)).parquet(table).select(*[F.col(k).alias(f"_{k}") for k in keys])
    same = reduce(and_, [F.col(k).eqNullSafe(F.col(f"_{k}")) for k in keys])
    return new.join(stored, same, "left_anti")
