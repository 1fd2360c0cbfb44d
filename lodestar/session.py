"""Session-level helpers: where jobs keep durable state, and size-checked broadcasts."""

from __future__ import annotations

import hashlib
import os
import tempfile
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Dimension tables at or below this many rows are broadcast; anything larger is
# left to Spark's join selection (sort-merge join with adaptive skew splitting).
DEFAULT_BROADCAST_ROWS = 2_000_000
# Version of the job-folder layout. A job whose streaming state or saved outputs
# change shape gets a new folder instead of resuming from incompatible progress.
JOB_LAYOUT_VERSION = 3


def work_dir(spark: SparkSession) -> str:
    """Shared folder for checkpoints, side tables and job outputs.

    Uses ``spark.checkpoint.dir`` (or a checkpoint dir already set on the context).
    Only a local-mode session without either gets a private temporary folder, so
    that tests and notebooks run without setup; on a cluster the setting is required.
    """
    conf_dir = spark.conf.get("spark.checkpoint.dir", None)
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if conf_dir:
        if not current:
            sc.setCheckpointDir(conf_dir)
        return conf_dir.rstrip("/")
    if current:
        return current.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a shared folder; jobs keep checkpoints, "
            "side tables and streaming progress there"
        )
    path = tempfile.mkdtemp(prefix="lodestar-")
    sc.setCheckpointDir(path)
    spark.conf.set("spark.checkpoint.dir", path)
    return path


def job_dir(spark: SparkSession, job: str, data_dir: str) -> str:
    """Stable output folder of one job over one input folder.

    Reruns over the same input land in the same place, so table writes replace
    the previous result and streaming jobs resume from their own progress.
    """
    where = data_dir if "://" in data_dir else os.path.abspath(data_dir)
    tag = hashlib.md5(where.rstrip("/").encode("utf-8")).hexdigest()[:10]
    return f"{work_dir(spark)}/jobs/v{JOB_LAYOUT_VERSION}/{job}-{tag}"


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder lies at ``path``, on any storage that Spark reaches."""
    try:
        spark.read.text(path)
        return True
    except AnalysisException:
        return False


def is_committed(spark: SparkSession, folder: str) -> bool:
    """Whether a write to ``folder`` has finished."""
    return path_exists(spark, f"{folder}/_SUCCESS")


def fingerprint(df: DataFrame) -> str:
    """Content fingerprint of a table: row count and the sum of 64-bit row hashes.

    One aggregate pass; any added, removed or changed row changes it (up to hash
    collisions), whatever the file layout.
    """
    row = df.agg(
        F.count(F.lit(1)).alias("n"),
        F.coalesce(F.sum(F.xxhash64(*df.columns).cast("decimal(38,0)")), F.lit(0)).alias("h"),
    ).first()
    return hashlib.md5(f"{row['n']}:{row['h']}".encode("utf-8")).hexdigest()[:12]


def broadcast_if_small(df: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Mark ``df`` for broadcast only after counting it.

    The count runs over a dimension-sized table; when it exceeds ``max_rows`` the
    DataFrame is returned unmarked and Spark plans a shuffle join instead.
    """
    if df.count() <= max_rows:
        return F.broadcast(df)
    return df


def checkpoint(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the reliable checkpoint folder and cut its lineage."""
    work_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def save(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new Parquet table in the shared folder and read it back.

    Like a checkpoint it cuts the lineage, and later readers load only the columns they use.
    """
    path = f"{work_dir(df.sparkSession)}/tables/{name}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)
