"""Declared schemas of the input tables and files."""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    ByteType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

# The 23 columns of the photo metadata dump, in file order.
PHOTO_COLUMNS = [
    ("photo_id", LongType()),
    ("user_id", StringType()),
    ("user_nickname", StringType()),
    ("date_taken", StringType()),
    ("date_uploaded", StringType()),
    ("device", StringType()),
    ("title", StringType()),
    ("description", StringType()),
    ("user_tags", StringType()),
    ("machine_tags", StringType()),
    ("longitude", FloatType()),
    ("latitude", FloatType()),
    ("accuracy", StringType()),
    ("url", StringType()),
    ("download_url", StringType()),
    ("license", StringType()),
    ("license_url", StringType()),
    ("server_id", StringType()),
    ("farm_id", StringType()),
    ("secret", StringType()),
    ("secret_original", StringType()),
    ("extension_original", StringType()),
    ("marker", ByteType()),
]
PHOTO_SCHEMA = StructType([StructField(n, t, True) for n, t in PHOTO_COLUMNS])

# The license list: every column is text, named by the file header.
LICENSE_COLUMNS = ["Id", "Name", "Url", "NonDerivative", "NonCommercial", "ShareAlike"]
LICENSE_SCHEMA = StructType([StructField(n, StringType(), True) for n in LICENSE_COLUMNS])

POINT = StructType([StructField("lon", DoubleType()), StructField("lat", DoubleType())])
SHAPE_SCHEMA = StructType(
    [
        StructField("shape_id", IntegerType()),
        StructField("country", StringType()),
        StructField("rings", ArrayType(ArrayType(POINT))),
    ]
)

CATALOG_SCHEMA = StructType(
    [
        StructField("item_id", IntegerType()),
        StructField("title", StringType()),
        StructField("genres", StringType()),
    ]
)

RATING_SCHEMA = StructType(
    [
        StructField("user_id", IntegerType()),
        StructField("item_id", IntegerType()),
        StructField("rating", DoubleType()),
        StructField("ts", LongType()),
    ]
)

ANSWER_SCHEMA = StructType(
    [
        StructField("user_id", IntegerType()),
        StructField("item_id", IntegerType()),
        StructField("answer", StringType()),
        StructField("answered_at", TimestampType()),
    ]
)

# The label followed by the twenty predictors of a credit application, in file order.
CREDIT_VALUE_COLUMNS = [
    "creditability",
    "balance",
    "duration",
    "history",
    "purpose",
    "amount",
    "savings",
    "employment",
    "instPercent",
    "sexMarried",
    "guarantors",
    "residenceDuration",
    "assets",
    "age",
    "concCredit",
    "apartment",
    "credits",
    "occupation",
    "dependents",
    "hasPhone",
    "is_foreign",
]
CREDIT_SCHEMA = StructType(
    [StructField("record_id", LongType())]
    + [StructField(c, DoubleType()) for c in CREDIT_VALUE_COLUMNS]
)

TABLE_SCHEMAS = {
    "photo_meta": PHOTO_SCHEMA,
    "photo_licenses": LICENSE_SCHEMA,
    "country_shapes": SHAPE_SCHEMA,
    "movie_catalog": CATALOG_SCHEMA,
    "movie_ratings": RATING_SCHEMA,
    "rating_answers": ANSWER_SCHEMA,
    "credit_records": CREDIT_SCHEMA,
}
