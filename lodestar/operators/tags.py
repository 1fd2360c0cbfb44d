"""Tag operators over photo records: decoding, per-country counts, lists and rankings.

Counting always explodes tags and aggregates ``(country, tag)`` with Spark's
partial (map-side) aggregation, so a country holding a large share of all records
is reduced to one row per distinct tag before any shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lodestar.functions.text import decode_tags
from lodestar.operators.geo import assign_country
from lodestar.session import checkpoint


def with_decoded_tags(photos: DataFrame, column: str = "user_tags") -> DataFrame:
    """Add ``tags`` (NULL when undecodable) and ``decode_failed``."""
    return photos.withColumn("tags", decode_tags(F.col(column))).withColumn(
        "decode_failed", F.col("tags").isNull()
    )


def has_real_tags(tags: Column | str = "tags") -> Column:
    """A tag list other than ``[]`` and ``['']`` (NULL for an undecodable list).

    Decoded lists never end with an empty tag unless they are exactly ``['']``, so
    this is "some tag is non-empty"; the list is referenced once, which keeps the
    decoder from being re-run for each test.
    """
    t = F.col(tags) if isinstance(tags, str) else tags
    return F.exists(t, lambda x: x != F.lit(""))


def located_tagged(
    photos: DataFrame,
    shapes: DataFrame | None = None,
    cells: DataFrame | None = None,
    keep: list[str] | tuple[str, ...] = (),
) -> tuple[DataFrame, DataFrame]:
    """Records with a decoded, non-empty tag list and a country.

    Returns ``(kept, undecodable)``: ``kept`` has ``photo_id, country, tags``;
    ``undecodable`` lists the ``photo_id`` and raw text of records whose tags fail to
    decode. Tags are filtered before the point-in-polygon test so that records which
    cannot count are never geo-located. Borders come as ``shapes`` or as their
    prepared grid ``cells`` (see :func:`lodestar.operators.geo.assign_country`).
    Columns named in ``keep`` are carried through to ``kept``.

    Both tests expand a list of at most one value instead of filtering on a computed
    column, which Spark would compute for the filter and again for the result.
    """
    undecodable = with_decoded_tags(photos.select("photo_id", "user_tags")).where("decode_failed").drop("tags", "decode_failed")
    real = F.filter(F.array(decode_tags(F.col("user_tags"))), has_real_tags)
    candidates = photos.select("photo_id", "longitude", "latitude", *keep, F.explode(real).alias("tags"))
    located = assign_country(candidates, shapes, cells=cells, inside_only=True)
    return located.select("photo_id", "country", "tags", *keep), undecodable


def country_tag_counts(kept: DataFrame) -> DataFrame:
    """Occurrences of each tag per country; a tag repeated on one record counts each time."""
    return (
        kept.select("country", F.explode("tags").alias("tag"))
        .groupBy("country", "tag")
        .agg(F.count(F.lit(1)).alias("n"))
    )


def country_tag_trends(kept: DataFrame, period: str = "upload_month") -> DataFrame:
    """Occurrences of each tag per country and ``period`` (a NULL period is its own group).

    Like :func:`country_tag_counts`, the explode is combined map-side per
    (country, period, tag) before the shuffle, so a busy country or month is reduced
    to one row per distinct tag in each task.
    """
    return (
        kept.select("country", period, F.explode("tags").alias("tag"))
        .groupBy("country", period, "tag")
        .agg(F.count(F.lit(1)).alias("n"))
    )


def top_tags(counts: DataFrame, k: int = 10, keep_empty: bool = False) -> DataFrame:
    """The ``k`` most used tags per country, ties by tag text; ranks 1..k."""
    src = counts if keep_empty else counts.where(F.col("tag") != "")
    w = Window.partitionBy("country").orderBy(F.col("n").desc(), F.col("tag").asc())
    return (
        src.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= k)
        .select("country", F.col("rank").cast("int"), "tag", "n")
    )


def _expand_sorted(col_value: str, col_n: str) -> Column:
    # Sorted (value, n) pairs -> the value repeated n times, in order.
    return F.flatten(
        F.transform(
            F.array_sort(F.collect_list(F.struct(F.col(col_value).alias("v"), F.col(col_n).alias("n")))),
            lambda p: F.array_repeat(p["v"], p["n"].cast("int")),
        )
    )


def tags_by_country(kept: DataFrame) -> DataFrame:
    """Per country, every tag of its records in one list sorted by code point.

    The list is assembled from pre-aggregated ``(country, tag, n)`` rows, so the
    shuffle carries one row per distinct tag, not per occurrence.
    """
    counts = country_tag_counts(kept)
    return counts.groupBy("country").agg(_expand_sorted("tag", "n").alias("tags"))


def extract_pictures(lines: DataFrame, column: str = "value", keep: list[Column] | tuple[Column, ...] = ()) -> DataFrame:
    """Pictures from raw tab-separated photo lines: tag text and position.

    Fields are split on tabs with no quote handling; the zero-based fields 8, 10
    and 11 are the tag text, longitude and latitude (numbers that do not parse are
    NULL). Coordinates are read as the dump declares them, FLOAT, then widened, so
    they equal the values a typed read gives. The result has the columns the tag
    operators read, followed by those in ``keep``.
    """
    f = F.split(F.col(column), "\t", -1)
    return lines.select(
        F.get(f, 0).try_cast("bigint").alias("photo_id"),
        F.get(f, 8).alias("user_tags"),
        F.get(f, 10).try_cast("float").cast("double").alias("longitude"),
        F.get(f, 11).try_cast("float").cast("double").alias("latitude"),
        *keep,
    )


def format_tags(country: Column | str, tags: Column | str, sep: str = " ") -> Column:
    """``'<country>: <tag><sep><tag>...'``, a labelled one-line rendering of a tag list."""
    c = F.col(country) if isinstance(country, str) else country
    t = F.col(tags) if isinstance(tags, str) else tags
    return F.format_string("%s: %s", c, F.array_join(t, sep))


def tag_strings(kept: DataFrame) -> DataFrame:
    """``(country, tag_string)`` per kept record, tags joined by ``','``."""
    return kept.select("country", F.array_join("tags", ",").alias("tag_string"))


def tag_strings_by_country(kept: DataFrame) -> DataFrame:
    """Per country, the sorted list of its records' tag strings, duplicates kept.

    Identical strings are counted before the shuffle and expanded afterwards.
    """
    counts = tag_strings(kept).groupBy("country", "tag_string").agg(F.count(F.lit(1)).alias("n"))
    return counts.groupBy("country").agg(_expand_sorted("tag_string", "n").alias("tag_strings"))


def first_country_tags(kept: DataFrame) -> DataFrame:
    """Tag strings of the smallest country code that has any kept record."""
    first = kept.agg(F.min("country").alias("first_country"))
    strings = tag_strings(kept)
    return strings.join(F.broadcast(first), strings["country"] == first["first_country"], "left_semi")


def signature_tags(kept: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` tags that set each country apart, by log-likelihood ratio over their uploaders.

    ``kept`` has ``country, user_id, tags``. An uploader counts once for each tag and
    country, so bulk uploads and repeated records change nothing. Tags no more common
    in a country than elsewhere take no part.
    """
    uses = kept.select("country", "user_id", F.explode("tags").alias("tag")).where(F.col("tag") != "").distinct()
    counts = uses.groupBy("country", "tag").agg(F.count(F.lit(1)).alias("a"))
    # One row per country; all other sums follow from these and the counts per tag.
    countries = counts.groupBy("country").agg(F.sum("a").alias("c"))
    whole = countries.agg(F.sum("c").alias("total"))
    table = counts.withColumn("ab", F.sum("a").over(Window.partitionBy("tag"))).join(
        F.broadcast(countries.crossJoin(F.broadcast(whole))), "country"
    )
    a, b = F.col("a"), F.col("ab") - F.col("a")
    expected = F.col("c") * F.col("ab") / F.col("total")
    elsewhere = (F.col("total") - F.col("c")) * F.col("ab") / F.col("total")
    score = 2 * (a * F.ln(a / expected) + F.when(b > 0, b * F.ln(b / elsewhere)).otherwise(0.0))
    best = Window.partitionBy("country").orderBy(F.round("score", 6).desc(), F.col("tag"))
    return (
        table.where(a > expected)
        .select("country", "tag", a.alias("uploaders"), score.alias("score"))
        .withColumn("rank", F.row_number().over(best))
        .where(F.col("rank") <= k)
        .select("country", "rank", "tag", "uploaders", "score")
    )


def popular_places(located: DataFrame, k: int = 10, degrees: float = 0.25) -> DataFrame:
    """The ``k`` places of each country that most uploaders photographed, with their most used tag.

    ``located`` has ``country, user_id, photo_id, longitude, latitude, user_tags``. A
    place is a country's part of a square of ``degrees``. Only records of the places
    that are listed have their tags decoded.
    """
    cell = lambda c: (F.floor(F.col(c).cast("double") / degrees) * F.lit(degrees)).alias("cell_" + c[:3])
    placed = located.select("country", "user_id", "photo_id", "user_tags", cell("longitude"), cell("latitude"))
    place = ["country", "cell_lon", "cell_lat"]
    counts = placed.groupBy(*place).agg(
        F.count_distinct("user_id").alias("uploaders"), F.count_distinct("photo_id").alias("photos")
    )
    order = Window.partitionBy("country").orderBy(F.desc("uploaders"), F.desc("photos"), "cell_lon", "cell_lat")
    top = checkpoint(counts.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k))
    tagged = placed.join(F.broadcast(top.select(*place)), place, "left_semi").select(
        *place, "user_id", F.explode(decode_tags(F.col("user_tags"))).alias("tag")
    )
    users = tagged.where(F.col("tag") != "").groupBy(*place, "tag").agg(F.count_distinct("user_id").alias("n"))
    best = users.groupBy(*place).agg(F.min(F.struct((-F.col("n")).alias("n"), "tag"))["tag"].alias("top_tag"))
    return top.join(best, place, "left").select(
        "country", "rank", "cell_lon", "cell_lat", "uploaders", "photos", "top_tag"
    )
