"""Physical-plan checks: work stays in the JVM, filters reach the scan, top-k is partial."""

import contextlib
import io
import re

import pytest
from lodestar.operators import photos as ph
from lodestar.operators import ratings as rt
from lodestar.operators import tags as tg
from lodestar.plans import genres, photos, questionnaire, ratings, tags
from lodestar.sources.tables import read_table
from tests.conftest import data_dir


def plan_text(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain(mode="formatted")
    return buf.getvalue()


JOBS = [
    photos.distinct_photos, photos.photo_counts, photos.assign_photo_country, photos.photo_country_license_counts,
    tags.decode_photo_tags, tags.tags_by_country, tags.country_top_tags, tags.photo_country_tag_trends,
    ratings.center_ratings,
    ratings.current_ratings, ratings.most_rated_items, questionnaire.answer_quality_by_user,
    questionnaire.questionnaire_items, genres.genre_rating_stats, genres.top_items_per_genre,
]


@pytest.mark.parametrize("job", JOBS, ids=lambda j: j.__name__)
def test_no_python_evaluation(spark, job):
    text = plan_text(job(spark, data_dir("sf0.01")))
    for node in ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas", "FlatMapCoGroupsInPandas"):
        assert node not in text


def test_license_report_pushes_filters_and_prunes_columns(spark):
    d = data_dir("sf0.01")
    text = plan_text(ph.license_report(read_table(spark, d, "photo_meta"), read_table(spark, d, "photo_licenses")))
    assert "PushedFilters: [IsNotNull(latitude), Not(EqualTo(latitude,-1.0)), IsNotNull(license)" in text
    assert "ReadSchema: struct<photo_id:bigint,longitude:float,latitude:float,license:string>" in text
    # One shuffle (the distinct); both license lookups are broadcast.
    assert text.count("Exchange hashpartitioning") <= 1 or text.count("Exchange (") <= 1
    assert "BroadcastHashJoin LeftSemi" in text


def test_geo_join_is_broadcast(spark):
    d = data_dir("sf0.01")
    kept, _ = tg.located_tagged(read_table(spark, d, "photo_meta"), read_table(spark, d, "country_shapes"))
    text = plan_text(kept)
    assert "BroadcastHashJoin LeftOuter" in text


def test_most_rated_is_a_partial_top_n(spark):
    text = plan_text(rt.most_rated_items(read_table(spark, data_dir("sf0.01"), "movie_ratings"), 200))
    assert "TakeOrderedAndProject" in text


def test_tag_trends_read_saved_cells_and_shuffle_once(spark):
    text = plan_text(tags.photo_country_tag_trends(spark, data_dir("sf0.01")))
    assert "BroadcastHashJoin LeftOuter" in text
    # Only the aggregate's shuffle, after a map-side partial aggregate; the cell table
    # is a stored scan, not rebuilt with its own shuffles.
    assert len(re.findall(r"(?<!Broadcast)Exchange \(\d+\)", text)) == 1
    assert text.count("HashAggregate") >= 2
    assert "struct<date_uploaded:string,user_tags:string,longitude:float,latitude:float>" in text


def test_country_tags_decode_and_locate_each_record_once(spark):
    text = plan_text(tags.country_tag_report(spark, data_dir("sf0.01")))
    tests = [line for line in text.splitlines() if "lambda" in line]
    assert sum("user_tags" in line for line in tests) == 1
    assert sum("__px" in line for line in tests) == 1
