"""Joins with one row per key, with and without keys that hold most rows."""

import pytest
from pyspark.sql import functions as F

from lodestar.operators.joins import join_per_key


@pytest.mark.parametrize("heavy", [1, 3, 1000])
def test_join_per_key_equals_a_plain_join(spark, heavy):
    rows = spark.createDataFrame([(k, i) for i in range(200) for k in ([1] * 5 + [i % 7, None])], "k INT, v INT")
    per_key = rows.where("k <> 3").groupBy("k").agg(F.count("k").alias("n"), F.sum("v").alias("total"))
    got = join_per_key(rows, per_key, "k", "n", heavy)
    want = rows.join(per_key, "k")
    assert got.columns == want.columns
    assert sorted(got.collect()) == sorted(want.collect())


def test_rows_of_a_heavy_key_are_not_shuffled(spark):
    rows = spark.range(100_000).select(F.when(F.col("id") % 10 < 7, 1).otherwise(F.col("id")).alias("k"), "id").repartition(8)
    per_key = rows.groupBy("k").agg(F.count("id").alias("n"))
    sizes = join_per_key(rows, per_key, "k", "n").groupBy(F.spark_partition_id()).count().collect()
    counts = sorted(r["count"] for r in sizes)
    assert sum(counts) == 100_000 and counts[-1] < 15_000
