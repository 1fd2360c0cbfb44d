"""Tag jobs: decoded tags, per-country tag counts, lists, rankings and sketches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodestar.operators import photos as ph
from lodestar.operators import tags as tg
from lodestar.operators.geo import assign_country
from lodestar.operators.sketches import approx_distinct, heavy_hitters
from lodestar.plans.photos import border_cells
from lodestar.plans.sql import KEPT_RECORDS_BY_MONTH_SQL, KEPT_RECORDS_SQL, LOCATED_RECORDS_SQL, TAGS_SQL
from lodestar.session import job_dir
from lodestar.sources.sinks import write_quarantine
from lodestar.sources.tables import read_table


def _kept(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return tg.located_tagged(read_table(spark, data_dir, "photo_meta"), cells=border_cells(spark, data_dir))


def decode_photo_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every record's tag list (NULL with ``decode_failed`` when the text cannot be decoded)."""
    photos = read_table(spark, data_dir, "photo_meta")
    return tg.with_decoded_tags(photos).select("photo_id", "tags", "decode_failed")


DECODE_PHOTO_TAGS_SQL = (
    "SELECT photo_id, tags, tags IS NULL AS decode_failed FROM (SELECT photo_id, "
    + TAGS_SQL
    + " AS tags FROM photo_meta)"
)


def country_tag_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Occurrences of each tag on located, tagged records per country.

    Records whose tags fail to decode are set aside with their ``photo_id`` in a
    quarantine table under the job folder.
    """
    kept, undecodable = _kept(spark, data_dir)
    write_quarantine(undecodable, f"{job_dir(spark, 'country_tag_report', data_dir)}/undecodable")
    return tg.country_tag_counts(kept)


COUNTRY_TAG_REPORT_SQL = (
    KEPT_RECORDS_SQL
    + "SELECT country, tag, count(*) AS n FROM (SELECT country, unnest(tags) AS tag FROM kept) GROUP BY country, tag"
)


def photo_country_tag_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tag occurrences per country and upload month, to follow how tagging changes over time.

    Records are located and decoded as in :func:`country_tag_report`; the month is
    the UTC month of ``date_uploaded`` (NULL when that is not whole epoch seconds).
    """
    photos = ph.with_upload_time(read_table(spark, data_dir, "photo_meta"))
    kept, _ = tg.located_tagged(photos, cells=border_cells(spark, data_dir), keep=["upload_month"])
    return tg.country_tag_trends(kept).select("country", "upload_month", "tag", "n")


PHOTO_COUNTRY_TAG_TRENDS_SQL = (
    KEPT_RECORDS_BY_MONTH_SQL
    + "SELECT country, upload_month, tag, count(*) AS n "
    + "FROM (SELECT country, upload_month, unnest(tags) AS tag FROM kept) GROUP BY country, upload_month, tag"
)


def tag_strings_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per country, the sorted list of its records' comma-joined tag strings."""
    kept, _ = _kept(spark, data_dir)
    return tg.tag_strings_by_country(kept)


TAG_STRINGS_BY_COUNTRY_SQL = (
    KEPT_RECORDS_SQL
    + "SELECT country, list_sort(list(array_to_string(tags, ','))) AS tag_strings FROM kept GROUP BY country"
)


def tags_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per country, all tags of its records in one sorted list, duplicates kept."""
    kept, _ = _kept(spark, data_dir)
    return tg.tags_by_country(kept)


TAGS_BY_COUNTRY_SQL = (
    KEPT_RECORDS_SQL
    + "SELECT country, list_sort(flatten(list(tags))) AS tags FROM kept GROUP BY country"
)


def first_country_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tag strings of the kept records of the smallest country code."""
    kept, _ = _kept(spark, data_dir)
    return tg.first_country_tags(kept)


FIRST_COUNTRY_TAGS_SQL = (
    KEPT_RECORDS_SQL
    + "SELECT country, array_to_string(tags, ',') AS tag_string FROM kept "
    + "WHERE country = (SELECT min(country) FROM kept)"
)


def country_top_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten most used non-empty tags per country."""
    kept, _ = _kept(spark, data_dir)
    return tg.top_tags(tg.country_tag_counts(kept), 10)


COUNTRY_TOP_TAGS_SQL = (
    KEPT_RECORDS_SQL
    + """SELECT country, CAST(rank AS INTEGER) AS rank, tag, n FROM (
  SELECT country, tag, n, row_number() OVER (PARTITION BY country ORDER BY n DESC, tag ASC) AS rank
  FROM (SELECT country, tag, count(*) AS n FROM (SELECT country, unnest(tags) AS tag FROM kept)
        WHERE tag <> '' GROUP BY country, tag)
) WHERE rank <= 10"""
)


def approx_country_tag_variety(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated number of distinct non-empty tags per country (HyperLogLog++)."""
    kept, _ = _kept(spark, data_dir)
    tags = kept.select("country", F.explode("tags").alias("tag")).where(F.col("tag") != "")
    return approx_distinct(tags, ["country"], "tag", "tags")


def approx_tag_heavy_hitters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tags with at least 0.2% of all non-empty tag occurrences, with their counts."""
    decoded = tg.with_decoded_tags(read_table(spark, data_dir, "photo_meta").select("user_tags"))
    tags = decoded.where(~F.col("decode_failed")).select(F.explode("tags").alias("tag")).where(F.col("tag") != "")
    return heavy_hitters(tags, "tag", report_share=0.002, floor_share=0.001)


def country_signature_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten tags that set each country apart from the others, by how many uploaders use them."""
    photos = read_table(spark, data_dir, "photo_meta")
    kept, _ = tg.located_tagged(photos, cells=border_cells(spark, data_dir), keep=["user_id"])
    return tg.signature_tags(kept)


COUNTRY_SIGNATURE_TAGS_SQL = (
    LOCATED_RECORDS_SQL
    + """, u AS (SELECT DISTINCT country, user_id, tag FROM (SELECT country, user_id, unnest(tags) AS tag FROM located) WHERE tag <> ''),
n AS (SELECT country, tag, count(*) AS a FROM u GROUP BY country, tag),
s AS (SELECT *, sum(a) OVER (PARTITION BY tag) - a AS b, sum(a) OVER (PARTITION BY country) AS c, sum(a) OVER () AS total FROM n),
e AS (SELECT *, c * (a + b) / total AS e, (total - c) * (a + b) / total AS f FROM s),
r AS (SELECT country, tag, a, 2 * (a * ln(a / e) + CASE WHEN b > 0 THEN b * ln(b / f) ELSE 0 END) AS score FROM e WHERE a > e)
SELECT country, CAST(row_number() OVER (PARTITION BY country ORDER BY round(score, 6) DESC, tag) AS INTEGER) AS rank, tag, a AS uploaders, score
FROM r QUALIFY rank <= 10"""
)


def popular_places(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten places in each country that most uploaders photographed, with their most used tag."""
    photos = read_table(spark, data_dir, "photo_meta")
    photos = photos.select("photo_id", "user_id", "user_tags", "longitude", "latitude")
    return tg.popular_places(assign_country(photos, cells=border_cells(spark, data_dir), inside_only=True))


POPULAR_PLACES_SQL = (
    LOCATED_RECORDS_SQL
    + """, p AS (SELECT *, floor(x / 0.25) * 0.25 AS cell_lon, floor(y / 0.25) * 0.25 AS cell_lat FROM located),
n AS (SELECT country, cell_lon, cell_lat, count(DISTINCT user_id) AS uploaders, count(DISTINCT photo_id) AS photos FROM p GROUP BY ALL),
t AS (SELECT country, cell_lon, cell_lat, tag, count(DISTINCT user_id) AS n
      FROM (SELECT country, cell_lon, cell_lat, user_id, unnest(tags) AS tag FROM p) WHERE tag <> '' GROUP BY ALL),
b AS (SELECT country, cell_lon, cell_lat, tag FROM t
      QUALIFY row_number() OVER (PARTITION BY country, cell_lon, cell_lat ORDER BY n DESC, tag) = 1)
SELECT country, CAST(row_number() OVER (PARTITION BY country ORDER BY uploaders DESC, photos DESC, cell_lon, cell_lat) AS INTEGER) AS rank,
       cell_lon, cell_lat, uploaders, photos, b.tag AS top_tag
FROM n LEFT JOIN b USING (country, cell_lon, cell_lat) QUALIFY rank <= 10"""
)
