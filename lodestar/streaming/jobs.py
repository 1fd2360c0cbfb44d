"""Streaming versions of the ingest, license-report, count and upsert jobs.

Every job reads its source folder as a Parquet file stream with the declared
schema, keeps its progress in its own checkpoint folder and writes either to an
exactly-once file sink (appends) or through :func:`upsert_keyed` (keyed tables,
read back with :func:`lodestar.streaming.sinks.read_keyed`).
``trigger='available_now'`` processes what is there and stops; a later start
resumes from the checkpoint and reads only new files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from lodestar.operators import photos as ph
from lodestar.operators import tags as tg
from lodestar.operators.answers import validate_answers
from lodestar.operators.photos import text_is_int
from lodestar.session import broadcast_if_small
from lodestar.sources.tables import stream_table
from lodestar.streaming.sinks import new_rows, upsert_keyed


def _trigger(writer, trigger: str | None):
    if trigger in (None, "available_now"):
        return writer.trigger(availableNow=True)
    return writer.trigger(processingTime=trigger)


def _file_sink(df: DataFrame, path: str, checkpoint: str, trigger: str | None, partition_by=None) -> StreamingQuery:
    w = df.writeStream.format("parquet").outputMode("append").option("checkpointLocation", checkpoint)
    if partition_by:
        w = w.partitionBy(*partition_by)
    return _trigger(w, trigger).start(path)


def _upsert_sink(df: DataFrame, target: str, checkpoint: str, trigger: str | None, keys, order, mode="append"):
    def merge(batch: DataFrame, batch_id: int) -> None:
        upsert_keyed(batch, target, keys, order, batch_id)

    w = df.writeStream.outputMode(mode).option("checkpointLocation", checkpoint).foreachBatch(merge)
    return _trigger(w, trigger).start()


def photo_ingest_stream(
    spark: SparkSession, source: str, table: str, checkpoint: str, trigger=None, max_files=None, files_per_month: int = 2
) -> StreamingQuery:
    """Append every arriving photo record, with upload time and month, to a month-partitioned table.

    A batch writes at most ``files_per_month`` files to each month, however many tasks
    read it; raise the number when batches hold very many records of one month.
    """
    photos = ph.with_upload_time(stream_table(spark, source, "photo_meta", max_files))
    spread = photos.repartition("upload_month", F.pmod(F.xxhash64("photo_id", "user_id"), F.lit(files_per_month)))
    return _file_sink(spread, table, checkpoint, trigger, ["upload_month"])


def license_report_stream(
    spark: SparkSession, source: str, licenses: DataFrame, table: str, checkpoint: str, trigger=None, max_files=None
) -> StreamingQuery:
    """Keep the license report current: each qualifying distinct tuple is appended once.

    Filters run first, that of the license list included. What remains of a batch is
    compared with the report stored so far, so the stream keeps no state of its own.
    """
    photos = stream_table(spark, source, "photo_meta", max_files)
    wanted = broadcast_if_small(licenses.where(text_is_int(F.col("NonDerivative"), 1)))
    tuples = (
        photos.where(ph.is_geotagged() & ph.is_open_license())
        .select(*ph.TUPLE_COLUMNS)
        .join(wanted.select(F.col("Name").alias("license")), "license", "left_semi")
        .select(*ph.TUPLE_COLUMNS)
    )

    def add(batch: DataFrame, batch_id: int) -> None:
        new = new_rows(batch, table, ph.TUPLE_COLUMNS)
        new.join(wanted, new["license"] == wanted["Name"]).write.mode("append").parquet(table)

    writer = tuples.writeStream.outputMode("append").option("checkpointLocation", checkpoint).foreachBatch(add)
    return _trigger(writer, trigger).start()


def item_count_stream(spark: SparkSession, source: str, table: str, checkpoint: str, trigger=None, max_files=None):
    """Running rows per item; the current counts are upserted into a keyed table."""
    ratings = stream_table(spark, source, "movie_ratings", max_files)
    counts = ratings.groupBy("item_id").agg(F.count(F.lit(1)).alias("n"))
    return _upsert_sink(counts, table, checkpoint, trigger, ["item_id"], ["n"], mode="update")


def country_tag_count_stream(
    spark: SparkSession,
    source: str,
    shapes: DataFrame | None,
    table: str,
    checkpoint: str,
    trigger=None,
    max_files=None,
    cells: DataFrame | None = None,
):
    """Running (country, tag) occurrence counts; current counts are upserted into a keyed table.

    Pass the borders' saved grid ``cells`` (rather than ``shapes``) so that micro-batches
    join a stored table instead of rebuilding the grid each time.
    """
    photos = stream_table(spark, source, "photo_meta", max_files)
    kept, _ = tg.located_tagged(photos, shapes, cells=cells)
    counts = tg.country_tag_counts(kept)
    return _upsert_sink(counts, table, checkpoint, trigger, ["country", "tag"], ["n"], mode="update")


def ratings_upsert_stream(
    spark: SparkSession, source: str, table: str, quarantine: str, checkpoint: str, trigger=None, max_files=None
) -> list[StreamingQuery]:
    """Keep each (user, movie)'s current rating: greater ``ts`` wins, then the larger rating.

    NULL-rating rows are appended to a quarantine table by a second query on the
    same source, with its own progress.
    """
    ratings = stream_table(spark, source, "movie_ratings", max_files)
    good = ratings.where(F.col("rating").isNotNull()).select("user_id", "item_id", "ts", "rating")
    bad = ratings.where(F.col("rating").isNull()).withColumn("reason", F.lit("null_rating"))
    q1 = _upsert_sink(good, table, f"{checkpoint}/upsert", trigger, ["user_id", "item_id"], ["ts", "rating"])
    q2 = _file_sink(bad, quarantine, f"{checkpoint}/quarantine", trigger)
    return [q1, q2]


def answer_upsert_stream(
    spark: SparkSession, source: str, table: str, quarantine: str, checkpoint: str, trigger=None, max_files=None
) -> list[StreamingQuery]:
    """Keep each new user's current accepted answer per movie; rejected answers are set aside."""
    answers = validate_answers(stream_table(spark, source, "rating_answers", max_files))
    good = answers.where("accepted").select(
        "user_id", "item_id", "answered_at", F.col("value").cast("double").alias("rating")
    )
    bad = answers.where(~F.col("accepted"))
    q1 = _upsert_sink(good, table, f"{checkpoint}/upsert", trigger, ["user_id", "item_id"], ["answered_at", "rating"])
    q2 = _file_sink(bad, quarantine, f"{checkpoint}/quarantine", trigger)
    return [q1, q2]


def await_all(queries) -> None:
    """Wait for every query (a list or one query) to finish, re-raising a failure."""
    for q in queries if isinstance(queries, list) else [queries]:
        q.awaitTermination()
        if q.exception() is not None:
            raise q.exception()
