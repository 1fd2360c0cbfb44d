"""Streaming jobs run over a data folder: process what is there, then return the output table.

Progress lives in the job folder, so calling a job again resumes from where the
last run stopped; with no new input the output stays the same.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import DateType, StructField, StructType, TimestampType

from lodestar.plans import photos as photos_sql
from lodestar.plans import questionnaire as questionnaire_sql
from lodestar.plans import ratings as ratings_sql
from lodestar.plans import tags as tags_sql
from lodestar.session import job_dir
from lodestar.sources.schemas import PHOTO_SCHEMA
from lodestar.sources.tables import read_table, table_path
from lodestar.streaming import jobs
from lodestar.streaming.sinks import read_keyed


def stream_photo_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append photo records from a file stream to a month-partitioned table."""
    base = job_dir(spark, "stream_photo_ingest", data_dir)
    jobs.await_all(
        jobs.photo_ingest_stream(spark, table_path(data_dir, "photo_meta"), f"{base}/table", f"{base}/checkpoint")
    )
    # Declared types: a table whose months are all NULL has no other sign of their type.
    schema = StructType([*PHOTO_SCHEMA.fields, StructField("uploaded_at", TimestampType()), StructField("upload_month", DateType())])
    return spark.read.schema(schema).parquet(f"{base}/table").select(
        "photo_id", "user_id", "date_uploaded", "longitude", "latitude", "license", "uploaded_at", "upload_month"
    )


def stream_license_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The license report kept current over a file stream of photo records."""
    base = job_dir(spark, "stream_license_report", data_dir)
    licenses = read_table(spark, data_dir, "photo_licenses")
    jobs.await_all(
        jobs.license_report_stream(
            spark, table_path(data_dir, "photo_meta"), licenses, f"{base}/table", f"{base}/checkpoint"
        )
    )
    return spark.read.parquet(f"{base}/table")


def stream_item_rating_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running rating rows per movie over a file stream of ratings."""
    base = job_dir(spark, "stream_item_rating_counts", data_dir)
    jobs.await_all(
        jobs.item_count_stream(spark, table_path(data_dir, "movie_ratings"), f"{base}/table", f"{base}/checkpoint")
    )
    return read_keyed(spark, f"{base}/table", ["item_id"], ["n"], schema="item_id INT, n BIGINT").select("item_id", "n")


def stream_country_tag_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running per-country tag counts over a file stream of photo records."""
    base = job_dir(spark, "stream_country_tag_counts", data_dir)
    cells = photos_sql.border_cells(spark, data_dir)
    jobs.await_all(
        jobs.country_tag_count_stream(
            spark, table_path(data_dir, "photo_meta"), None, f"{base}/table", f"{base}/checkpoint", cells=cells
        )
    )
    schema = "country STRING, tag STRING, n BIGINT"
    return read_keyed(spark, f"{base}/table", ["country", "tag"], ["n"], schema=schema).select("country", "tag", "n")


def stream_ratings_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current rating per (user, movie) kept by upserts from a file stream of ratings."""
    base = job_dir(spark, "stream_ratings_upsert", data_dir)
    jobs.await_all(
        jobs.ratings_upsert_stream(
            spark,
            table_path(data_dir, "movie_ratings"),
            f"{base}/table",
            f"{base}/quarantine",
            f"{base}/checkpoint",
        )
    )
    schema = "user_id INT, item_id INT, ts BIGINT, rating DOUBLE"
    return read_keyed(spark, f"{base}/table", ["user_id", "item_id"], ["ts", "rating"], schema=schema).select(
        "user_id", "item_id", "rating", "ts"
    )


def stream_answer_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current accepted answer per (new user, movie) kept by upserts from a file stream."""
    base = job_dir(spark, "stream_answer_upsert", data_dir)
    jobs.await_all(
        jobs.answer_upsert_stream(
            spark,
            table_path(data_dir, "rating_answers"),
            f"{base}/table",
            f"{base}/quarantine",
            f"{base}/checkpoint",
        )
    )
    schema = "user_id INT, item_id INT, answered_at TIMESTAMP, rating DOUBLE"
    return read_keyed(spark, f"{base}/table", ["user_id", "item_id"], ["answered_at", "rating"], schema=schema).select(
        "user_id", "item_id", "rating", "answered_at"
    )


# A finished stream equals the batch job over the whole table.
STREAM_PHOTO_INGEST_SQL = (
    "SELECT photo_id, user_id, date_uploaded, longitude, latitude, license, uploaded_at, upload_month FROM ("
    + photos_sql.INGEST_PHOTO_RECORDS_SQL
    + ")"
)
STREAM_LICENSE_REPORT_SQL = photos_sql.LICENSE_REPORT_SQL
STREAM_ITEM_RATING_COUNTS_SQL = ratings_sql.ITEM_RATING_COUNTS_SQL
STREAM_COUNTRY_TAG_COUNTS_SQL = tags_sql.COUNTRY_TAG_REPORT_SQL
STREAM_RATINGS_UPSERT_SQL = (
    "SELECT user_id, item_id, rating, ts FROM (" + ratings_sql.CURRENT_RATINGS_SQL + ")"
)
STREAM_ANSWER_UPSERT_SQL = (
    "SELECT user_id, item_id, CAST(arg_max(value, answered_at) AS DOUBLE) AS rating, max(answered_at) AS answered_at "
    "FROM (" + questionnaire_sql.VALIDATE_ANSWERS_SQL + ") WHERE accepted GROUP BY user_id, item_id"
)
