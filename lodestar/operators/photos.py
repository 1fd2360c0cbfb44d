"""Photo-dump operators: distinct tuples, position and license filters, license join."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lodestar.session import broadcast_if_small

TUPLE_COLUMNS = ["photo_id", "longitude", "latitude", "license"]
# Licenses containing this case-sensitive text are excluded from the open-license reports.
SHARE_ALIKE = "Attribution-ShareAlike"
LATITUDE_SENTINEL = -1.0
# Epoch seconds of the first and the last second that a timestamp can hold.
TIMESTAMP_SECONDS = (-62_135_596_800, 253_402_300_799)


def distinct_photos(photos: DataFrame) -> DataFrame:
    """Distinct (photo_id, longitude, latitude, license) tuples; NULLs compare equal."""
    return photos.select(*TUPLE_COLUMNS).distinct()


def is_geotagged(lat: Column | str = "latitude", also: list[str] | None = None) -> Column:
    """Position test: latitude neither the -1 sentinel nor NULL.

    Only latitude is tested by default; pass ``also=['longitude']`` to test more
    columns the same way.
    """
    cols = [F.col(lat) if isinstance(lat, str) else lat] + [F.col(c) for c in (also or [])]
    cond = F.lit(True)
    for c in cols:
        cond = cond & c.isNotNull() & (c != F.lit(LATITUDE_SENTINEL))
    return cond


def is_open_license(lic: Column | str = "license") -> Column:
    """License present and free of the case-sensitive share-alike marker."""
    c = F.col(lic) if isinstance(lic, str) else lic
    return c.isNotNull() & ~c.contains(SHARE_ALIKE)


def text_is_int(text: Column, value: int) -> Column:
    """True when ``text``, trimmed of spaces, is an integer equal to ``value``.

    Any number of leading zeros is fine. Text that is not a plain integer (``'true'``,
    ``'1.0'``) or NULL never matches.
    """
    sign = "-" if value < 0 else "[+-]?" if value == 0 else "[+]?"
    return F.coalesce(F.trim(text).rlike(rf"\A{sign}0*{abs(value)}\z"), F.lit(False))


def geotagged_photos(photos: DataFrame) -> DataFrame:
    """Distinct tuples that have a position and an open (non share-alike) license."""
    return distinct_photos(photos.where(is_geotagged() & is_open_license()))


def photos_with_license(tuples: DataFrame, licenses: DataFrame) -> DataFrame:
    """Inner join of photo tuples with the license list on ``license = Name`` (exact text)."""
    lic = broadcast_if_small(licenses)
    return tuples.join(lic, tuples["license"] == lic["Name"], "inner").select(
        *[tuples[c] for c in TUPLE_COLUMNS], *[lic[c] for c in licenses.columns]
    )


def license_report(photos: DataFrame, licenses: DataFrame, flag: str = "NonDerivative") -> DataFrame:
    """Distinct geotagged open-license photos whose license row has ``flag`` = 1.

    The license list is filtered first and its names are applied to the photos as a
    broadcast semi-join together with the position and license filters, all below
    the distinct: the distinct's shuffle only carries photos that can survive, and
    the full license rows are attached to the distinct tuples afterwards.
    """
    wanted = broadcast_if_small(licenses.where(text_is_int(F.col(flag), 1)))
    names = wanted.select(F.col("Name").alias("__name"))
    candidates = photos.where(is_geotagged() & is_open_license()).join(
        names, F.col("license") == F.col("__name"), "left_semi"
    )
    tuples = distinct_photos(candidates).alias("__t")
    lic = wanted.alias("__lic")
    return tuples.join(lic, F.col("__t.license") == F.col("__lic.Name"), "inner").select(
        *[F.col(f"__t.{c}") for c in TUPLE_COLUMNS], *[F.col(f"__lic.{c}") for c in licenses.columns]
    )


def preview_photos(photos: DataFrame, n: int = 20) -> DataFrame:
    """First ``n`` distinct tuples by photo_id, license, latitude, longitude (NULLs first).

    Spark plans this as a per-partition top-n followed by a merge of ``n`` rows per
    partition, so no full sort of the dump happens.
    """
    order = [
        F.col("photo_id").asc_nulls_first(),
        F.col("license").asc_nulls_first(),
        F.col("latitude").asc_nulls_first(),
        F.col("longitude").asc_nulls_first(),
    ]
    top = distinct_photos(photos).orderBy(*order).limit(n)
    return top.select(F.row_number().over(Window.orderBy(*order)).alias("position"), *TUPLE_COLUMNS)


def photo_counts(photos: DataFrame) -> DataFrame:
    """One-row headline counts of a photo dump.

    Records are first combined per distinct tuple (map-side, so a photo id repeated
    in a large share of the records is collapsed before any shuffle), then per
    photo id, then into the single row.
    """
    per_tuple = (
        photos.select(*TUPLE_COLUMNS, "marker")
        .groupBy(*TUPLE_COLUMNS)
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.sum(F.when(F.col("marker") == 1, 1).otherwise(0)).alias("videos"),
        )
        .withColumn("geo", is_geotagged().cast("int"))
        .withColumn("open", (is_geotagged() & is_open_license()).cast("int"))
    )
    per_id = per_tuple.groupBy("photo_id").agg(
        F.sum("rows").alias("rows"),
        F.sum("videos").alias("videos"),
        F.count(F.lit(1)).alias("tuples"),
        F.sum("geo").alias("geo"),
        F.sum("open").alias("open"),
    )
    return per_id.agg(
        F.coalesce(F.sum("rows"), F.lit(0)).cast("bigint").alias("records"),
        F.count(F.lit(1)).cast("bigint").alias("distinct_photo_ids"),
        F.coalesce(F.sum("tuples"), F.lit(0)).cast("bigint").alias("distinct_tuples"),
        F.coalesce(F.sum("geo"), F.lit(0)).cast("bigint").alias("geotagged_tuples"),
        F.coalesce(F.sum("open"), F.lit(0)).cast("bigint").alias("open_tuples"),
        F.coalesce(F.sum("videos"), F.lit(0)).cast("bigint").alias("videos"),
    )


def with_upload_time(photos: DataFrame) -> DataFrame:
    """Add ``uploaded_at`` (epoch-seconds text as a UTC timestamp) and ``upload_month``.

    The month is that of the UTC day, whatever the session's time zone. Text that is not a
    whole number of seconds, or lies outside the years 1 to 9999, gives NULL for both.
    """
    text = F.col("date_uploaded")
    number = F.when(text.rlike(r"\A[+-]?[0-9]+\z"), text.try_cast("decimal(38,0)"))
    secs = F.when(number.between(*TIMESTAMP_SECONDS), number.cast("bigint"))
    day = F.date_add(F.lit("1970-01-01").cast("date"), F.floor(secs / 86_400).cast("int"))
    return photos.withColumn("uploaded_at", F.timestamp_seconds(secs)).withColumn("upload_month", F.trunc(day, "month"))


def license_audit(photos: DataFrame, licenses: DataFrame) -> DataFrame:
    """Every license that is listed or in use, with its photos and those under another license too.

    Names match exactly. Photos are distinct ids, so repeated records change nothing;
    records without a license are left out.
    """
    used = photos.where(F.col("license").isNotNull()).select("license", "photo_id").distinct()
    licenses_of_photo = F.count(F.lit(1)).over(Window.partitionBy("photo_id"))
    counts = used.withColumn("n", licenses_of_photo).groupBy("license").agg(
        F.count("photo_id").alias("photos"), F.count(F.when(F.col("n") > 1, F.col("photo_id"))).alias("conflicting")
    )
    names = licenses.where(F.col("Name").isNotNull()).groupBy(F.col("Name").alias("license")).agg(F.min("Id").alias("Id"))
    return counts.join(names.withColumn("listed", F.lit(True)), "license", "full").select(
        "license",
        F.coalesce("listed", F.lit(False)).alias("listed"),
        "Id",
        F.coalesce("photos", F.lit(0)).cast("bigint").alias("photos"),
        F.coalesce("conflicting", F.lit(0)).cast("bigint").alias("conflicting"),
    )
