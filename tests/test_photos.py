"""Photo operators on small hand-built rows."""

import datetime

from tests.conftest import data_dir
from lodestar.operators import photos as ph
from lodestar.sources.schemas import LICENSE_SCHEMA, PHOTO_SCHEMA


def _photo(photo_id, lon, lat, license, marker=0, tags="t", uploaded="1500000000"):
    row = {f.name: None for f in PHOTO_SCHEMA.fields}
    row.update(photo_id=photo_id, longitude=lon, latitude=lat, license=license, marker=marker,
               user_tags=tags, date_uploaded=uploaded, user_id="u", url="x", download_url="y")
    return tuple(row[f.name] for f in PHOTO_SCHEMA.fields)


def _photos(spark, rows):
    return spark.createDataFrame([_photo(*r) for r in rows], PHOTO_SCHEMA)


LICENSES = [
    ("1", "Attribution-NoDerivs License", "u1", "1", "0", "0"),
    ("2", "Attribution-ShareAlike License", "u2", "0", "0", "1"),
    ("3", "Odd Flag A", "u3", "true", "0", "0"),
    ("4", "Odd Flag B", "u4", "1.0", "0", "0"),
    ("5", "Odd Flag C", "u5", " 1", "0", "0"),
    ("6", "Odd Flag D", "u6", None, "0", "0"),
    ("7", "Attribution-NonCommercial-ShareAlike License", "u7", "1", "1", "1"),
]


def test_distinct_tuples_keep_second_license(spark):
    df = _photos(spark, [(1, 5.0, 5.0, "A"), (1, 5.0, 5.0, "A"), (1, 5.0, 5.0, "B"), (2, None, None, None), (2, None, None, None)])
    got = sorted(ph.distinct_photos(df).collect(), key=lambda r: (r[0], str(r[3])))
    assert [(r[0], r[3]) for r in got] == [(1, "A"), (1, "B"), (2, None)]


def test_position_filter_tests_latitude_only(spark):
    df = _photos(spark, [(1, 5.0, -1.0, "A"), (2, -1.0, 5.0, "A"), (3, 5.0, None, "A"), (4, None, 7.0, "A")])
    assert sorted(r[0] for r in ph.geotagged_photos(df).collect()) == [2, 4]


def test_share_alike_filter(spark):
    df = _photos(spark, [(1, 1.0, 1.0, "Attribution-ShareAlike License"),
                         (2, 1.0, 1.0, "Attribution-NonCommercial-ShareAlike License"),
                         (3, 1.0, 1.0, None), (4, 1.0, 1.0, "attribution-sharealike license")])
    assert sorted(r[0] for r in ph.geotagged_photos(df).collect()) == [2, 4]


def test_license_report_flags(spark):
    lic = spark.createDataFrame(LICENSES, LICENSE_SCHEMA)
    names = [l[1] for l in LICENSES]
    df = _photos(spark, [(i + 1, 1.0, 1.0, n) for i, n in enumerate(names)] + [(99, 1.0, 1.0, "Unlisted")])
    got = sorted((r["photo_id"], r["Id"]) for r in ph.license_report(df, lic).collect())
    # NoDerivs (flag '1') and the padded ' 1' match; the share-alike name is filtered
    # before the join; 'true', '1.0' and NULL never match.
    assert got == [(1, "1"), (5, "5"), (7, "7")]


def test_preview_order_nulls_first(spark):
    df = _photos(spark, [(2, 1.0, 1.0, "B"), (2, 1.0, 1.0, None), (1, 3.0, None, "A"), (1, 2.0, 4.0, "A")])
    got = [(r["position"], r["photo_id"], r["license"], r["latitude"]) for r in ph.preview_photos(df, 3).collect()]
    assert got == [(1, 1, "A", None), (2, 1, "A", 4.0), (3, 2, None, 1.0)]


def test_photo_counts(spark):
    df = _photos(spark, [(1, 1.0, 1.0, "A", 1), (1, 1.0, 1.0, "A", 1), (1, 1.0, 1.0, "Attribution-ShareAlike x", 0),
                         (2, 1.0, -1.0, "A", 0), (3, None, None, None, 0)])
    r = ph.photo_counts(df).first().asDict()
    assert r == dict(records=5, distinct_photo_ids=3, distinct_tuples=4, geotagged_tuples=2, open_tuples=1, videos=2)


def test_upload_time(spark):
    df = _photos(spark, [(1, 1.0, 1.0, "A", 0, "t", "1485657962"), (2, 1.0, 1.0, "A", 0, "t", "abc"),
                         (3, 1.0, 1.0, "A", 0, "t", "12.5")])
    got = {r["photo_id"]: (r["uploaded_at"], r["upload_month"]) for r in ph.with_upload_time(df).collect()}
    assert got[1] == (datetime.datetime(2017, 1, 29, 2, 46, 2), datetime.date(2017, 1, 1))
    assert got[2] == (None, None) and got[3] == (None, None)


def test_format_tags(spark):
    from lodestar.operators.tags import format_tags

    df = spark.createDataFrame([("XAB", ["a", "b c"])], "country STRING, tags ARRAY<STRING>")
    assert df.select(format_tags("country", "tags")).first()[0] == "XAB: a b c"
    assert df.select(format_tags("country", "tags", ",")).first()[0] == "XAB: a,b c"


def test_sql_report_leaves_the_views_of_the_session_alone(spark):
    from lodestar.plans import photos

    spark.range(3).createOrReplaceTempView("photo_meta")
    try:
        assert photos.license_report_sql(spark, data_dir("sf0.001")).count() > 0
        assert spark.table("photo_meta").columns == ["id"]
    finally:
        spark.catalog.dropTempView("photo_meta")
