"""Readers and writers: TSV round trip, repeated headers, quoted CSV, single-file output."""

import os

import pytest
from lodestar.sources.schemas import PHOTO_SCHEMA
from lodestar.sources.tables import read_table
from tests.conftest import data_dir
from tests.oracle import rows_of_spark


def test_declared_schema_order(spark):
    df = read_table(spark, data_dir("sf0.001"), "photo_meta")
    assert df.schema == PHOTO_SCHEMA or [f.name for f in df.schema] == PHOTO_SCHEMA.fieldNames()


def test_license_report_sql_matches_dataframe_version(spark):
    from lodestar.plans import photos

    d = data_dir("odd")
    assert rows_of_spark(photos.license_report_sql(spark, d)) == rows_of_spark(photos.license_report(spark, d))
