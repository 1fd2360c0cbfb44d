"""Parquet tables of a data folder, read with their declared schemas."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from lodestar.sources.schemas import TABLE_SCHEMAS


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``.

    Tables with a declared schema are read with it, so a file whose columns drift
    in type fails at the scan instead of deep inside a job; columns come back in
    declared order.
    """
    schema = TABLE_SCHEMAS.get(name)
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    df = reader.parquet(table_path(data_dir, name))
    if schema is not None:
        df = df.select(*schema.fieldNames())
    return df


def stream_table(spark: SparkSession, path: str, name: str, max_files_per_trigger: int | None = None):
    """Open ``path`` as a streaming Parquet source with the declared schema of ``name``.

    ``path`` is a folder that receives new files over time. A single local file is
    accepted as a one-file folder (its parent filtered to that file name).
    """
    reader = spark.readStream.schema(TABLE_SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    local = path[len("file:") :] if path.startswith("file:") else path
    if "://" not in path and os.path.isfile(local):
        reader = reader.option("pathGlobFilter", os.path.basename(local))
        path = os.path.dirname(local)
    return reader.parquet(path)
