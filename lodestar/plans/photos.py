"""Photo-dump jobs: license report, distinct tuples, counts, ingest and file round trips."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodestar.operators import photos as ph
from lodestar.operators.geo import DEFAULT_CELL_DEGREES, assign_country, saved_cells
from lodestar.operators.sketches import approx_distinct
from lodestar.plans.sql import POINT_COUNTRY_SQL
from lodestar.session import fingerprint, job_dir, save, work_dir
from lodestar.sources.files import read_photo_tsv, write_photo_tsv, write_single_csv
from lodestar.sources.schemas import PHOTO_SCHEMA
from lodestar.sources.sinks import write_table
from lodestar.sources.tables import read_table


def _photos(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "photo_meta")


def license_report(spark: SparkSession, data_dir: str, csv_dir: str | None = None) -> DataFrame:
    """Distinct geotagged photos outside share-alike licenses whose license forbids derivatives.

    The photo dump is read with its declared 23-column schema and the license list
    with its header names, all text. The report is also delivered as one CSV file
    with a header into a new folder (``csv_dir``, or a fresh folder under the job
    folder); an existing folder is never overwritten.
    """
    report = save(ph.license_report(_photos(spark, data_dir), read_table(spark, data_dir, "photo_licenses")), "license_report")
    target = csv_dir or f"{job_dir(spark, 'license_report', data_dir)}/csv-{uuid.uuid4().hex[:12]}"
    write_single_csv(report, target)
    return report


LICENSE_REPORT_SQL = """
SELECT t.photo_id, t.longitude, t.latitude, t.license,
       l.Id, l.Name, l.Url, l.NonDerivative, l.NonCommercial, l.ShareAlike
FROM (SELECT DISTINCT photo_id, longitude, latitude, license FROM photo_meta) t
JOIN photo_licenses l ON t.license = l.Name
WHERE t.latitude IS NOT NULL AND t.latitude <> -1
  AND t.license IS NOT NULL AND strpos(t.license, 'Attribution-ShareAlike') = 0
  AND regexp_full_match(trim(l.NonDerivative), '[+-]?[0-9]{1,9}')
  AND TRY_CAST(trim(l.NonDerivative) AS INTEGER) = 1
"""


def license_report_sql(spark: SparkSession, data_dir: str) -> DataFrame:
    """The license report written as Spark SQL over the two tables.

    Gives the same rows as :func:`license_report`; Catalyst plans both the same way
    (filters pushed below the distinct, broadcast license list). The tables are handed over as named
    arguments, so views of the session that have their names stay as they are.
    """
    tables = {name: read_table(spark, data_dir, name) for name in ("photo_meta", "photo_licenses")}
    return spark.sql(LICENSE_REPORT_SPARK_SQL, **tables)


# Spark SQL form of the license report; names in braces are the tables given to it.
LICENSE_REPORT_SPARK_SQL = r"""
SELECT t.photo_id, t.longitude, t.latitude, t.license,
       l.Id, l.Name, l.Url, l.NonDerivative, l.NonCommercial, l.ShareAlike
FROM (SELECT DISTINCT photo_id, longitude, latitude, license FROM {photo_meta}
      WHERE latitude IS NOT NULL AND latitude <> -1
        AND license IS NOT NULL AND NOT contains(license, 'Attribution-ShareAlike')) t
JOIN {photo_licenses} l ON t.license = l.Name
WHERE trim(l.NonDerivative) RLIKE '^[+]?0*1$'
"""


def distinct_photos(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct (photo_id, longitude, latitude, license) tuples of the dump."""
    return ph.distinct_photos(_photos(spark, data_dir))


DISTINCT_PHOTOS_SQL = "SELECT DISTINCT photo_id, longitude, latitude, license FROM photo_meta"


def geotagged_photos(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct tuples with a position (latitude tested) and an open license."""
    return ph.geotagged_photos(_photos(spark, data_dir))


GEOTAGGED_PHOTOS_SQL = """
SELECT DISTINCT photo_id, longitude, latitude, license FROM photo_meta
WHERE latitude IS NOT NULL AND latitude <> -1
  AND license IS NOT NULL AND strpos(license, 'Attribution-ShareAlike') = 0
"""


def photos_with_license(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct tuple with its license row, matched by exact license name."""
    return ph.photos_with_license(
        ph.distinct_photos(_photos(spark, data_dir)), read_table(spark, data_dir, "photo_licenses")
    )


PHOTOS_WITH_LICENSE_SQL = """
SELECT t.photo_id, t.longitude, t.latitude, t.license,
       l.Id, l.Name, l.Url, l.NonDerivative, l.NonCommercial, l.ShareAlike
FROM (SELECT DISTINCT photo_id, longitude, latitude, license FROM photo_meta) t
JOIN photo_licenses l ON t.license = l.Name
"""


def preview_photos(spark: SparkSession, data_dir: str) -> DataFrame:
    """First 20 distinct tuples in a stable order, numbered by ``position``."""
    return ph.preview_photos(_photos(spark, data_dir), 20)


PREVIEW_PHOTOS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY photo_id ASC NULLS FIRST, license ASC NULLS FIRST,
                                   latitude ASC NULLS FIRST, longitude ASC NULLS FIRST) AS INTEGER) AS position,
       photo_id, longitude, latitude, license
FROM (SELECT DISTINCT photo_id, longitude, latitude, license FROM photo_meta)
ORDER BY position LIMIT 20
"""


def photo_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Headline counts: records, distinct ids and tuples, geotagged and open tuples, videos."""
    return ph.photo_counts(_photos(spark, data_dir))


PHOTO_COUNTS_SQL = """
WITH t AS (SELECT DISTINCT photo_id, longitude, latitude, license FROM photo_meta)
SELECT (SELECT count(*) FROM photo_meta) AS records,
       (SELECT count(DISTINCT photo_id) FROM photo_meta) AS distinct_photo_ids,
       (SELECT count(*) FROM t) AS distinct_tuples,
       (SELECT count(*) FROM t WHERE latitude IS NOT NULL AND latitude <> -1) AS geotagged_tuples,
       (SELECT count(*) FROM t WHERE latitude IS NOT NULL AND latitude <> -1
          AND license IS NOT NULL AND strpos(license, 'Attribution-ShareAlike') = 0) AS open_tuples,
       (SELECT count(*) FROM photo_meta WHERE marker = 1) AS videos
"""


def border_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Grid cells of the ``country_shapes`` borders, built once per border-table content.

    The table is kept in the session's checkpoint folder under a fingerprint of the
    shapes, so every job (and every streaming micro-batch) over the same borders
    reads it instead of rebuilding it.
    """
    shapes = read_table(spark, data_dir, "country_shapes")
    folder = f"{work_dir(spark)}/tables/border_cells/v2/{fingerprint(shapes)}-{DEFAULT_CELL_DEGREES:g}"
    return saved_cells(shapes, folder)


def assign_photo_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every photo record with the country whose border contains its position, or NULL."""
    pts = _photos(spark, data_dir).select("photo_id", "longitude", "latitude")
    return assign_country(pts, cells=border_cells(spark, data_dir))


ASSIGN_PHOTO_COUNTRY_SQL = (
    "WITH "
    + POINT_COUNTRY_SQL.strip()
    + """
SELECT m.photo_id, m.longitude, m.latitude, pc.country
FROM photo_meta m LEFT JOIN point_country pc
  ON m.latitude <> -1 AND CAST(m.longitude AS DOUBLE) = pc.x AND CAST(m.latitude AS DOUBLE) = pc.y
"""
)


def photo_country_license_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct geotagged photos per (country, license); NULL country and license are groups.

    Tuples are made distinct first, so each distinct point is located once.
    """
    tuples = ph.distinct_photos(
        _photos(spark, data_dir).where(ph.is_geotagged() & F.col("longitude").isNotNull())
    )
    located = assign_country(tuples, cells=border_cells(spark, data_dir))
    return located.groupBy("country", "license").agg(F.count(F.lit(1)).alias("photos"))


PHOTO_COUNTRY_LICENSE_COUNTS_SQL = (
    "WITH "
    + POINT_COUNTRY_SQL.strip()
    + """
SELECT pc.country, t.license, count(*) AS photos
FROM (SELECT DISTINCT photo_id, longitude, latitude, license FROM photo_meta
      WHERE latitude IS NOT NULL AND latitude <> -1 AND longitude IS NOT NULL) t
LEFT JOIN point_country pc ON CAST(t.longitude AS DOUBLE) = pc.x AND CAST(t.latitude AS DOUBLE) = pc.y
GROUP BY pc.country, t.license
"""
)


def approx_country_uploaders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct uploading accounts per country (HyperLogLog++, ~1% error)."""
    pts = _photos(spark, data_dir).select("user_id", "longitude", "latitude")
    located = assign_country(pts, cells=border_cells(spark, data_dir), inside_only=True)
    return approx_distinct(located, ["country"], "user_id", "uploaders")


def ingest_photo_records(spark: SparkSession, data_dir: str, table_dir: str | None = None) -> DataFrame:
    """Load the dump into a table partitioned by upload month, with the parsed upload time.

    Every record is kept. The table is overwritten on rerun, so running twice gives
    the same table rather than a doubled one. Rows are rebalanced on the month before
    the write: adaptive execution splits a month holding a large share of the records
    over several tasks and merges small months, so each month gets a few well-sized
    files instead of one file per task per month.
    """
    target = table_dir or f"{job_dir(spark, 'ingest_photo_records', data_dir)}/photos"
    out = ph.with_upload_time(_photos(spark, data_dir)).hint("rebalance", "upload_month")
    table = write_table(out, target, partition_by=["upload_month"])
    return table.select(*PHOTO_SCHEMA.fieldNames(), "uploaded_at", "upload_month")


INGEST_PHOTO_RECORDS_SQL = r"""
SELECT *,
       CASE WHEN regexp_full_match(date_uploaded, '[+-]?[0-9]{1,18}')
            THEN make_timestamp(CAST(date_uploaded AS BIGINT) * 1000000) END AS uploaded_at,
       CAST(date_trunc('month', CASE WHEN regexp_full_match(date_uploaded, '[+-]?[0-9]{1,18}')
            THEN make_timestamp(CAST(date_uploaded AS BIGINT) * 1000000) END) AS DATE) AS upload_month
FROM photo_meta
"""


def photo_tsv_round_trip(spark: SparkSession, data_dir: str, tsv_dir: str | None = None) -> DataFrame:
    """Write the dump as headerless TSV and read it back with the declared schema."""
    target = tsv_dir or f"{job_dir(spark, 'photo_tsv_round_trip', data_dir)}/tsv-{uuid.uuid4().hex[:12]}"
    write_photo_tsv(_photos(spark, data_dir), target)
    back = read_photo_tsv(spark, target)
    return back.select("photo_id", "user_id", "longitude", "latitude", "user_tags", "license", "marker")
