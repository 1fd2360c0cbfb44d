"""Table writes used by the jobs: result tables, quarantine tables and side counts."""

from __future__ import annotations

from pyspark.sql import DataFrame


def write_table(
    df: DataFrame,
    path: str,
    partition_by: list[str] | None = None,
    mode: str = "overwrite",
) -> DataFrame:
    """Write ``df`` as a Parquet table at ``path`` and return the table read back.

    The default ``overwrite`` makes a rerun replace the previous result instead of
    appending a second copy. Reading back, with the types that were written, gives
    callers a DataFrame whose lineage starts at the written files.
    """
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def write_quarantine(df: DataFrame, path: str) -> None:
    """Write set-aside rows (with their reason columns) to a quarantine table."""
    df.write.mode("overwrite").parquet(path)
