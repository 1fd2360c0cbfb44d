"""Joins that stay even when a few keys hold a large share of all rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: So many of the largest keys are joined by broadcast; any other key holds less than this share of the rows.
HEAVY_KEYS = 1000


def join_per_key(rows: DataFrame, per_key: DataFrame, key: str, size: str, heavy_keys: int = HEAVY_KEYS) -> DataFrame:
    """Inner join of ``rows`` with a table of one row per key, such as its own aggregate by ``key``.

    ``size`` is the column of ``per_key`` with the number of rows of a key. The ``heavy_keys`` largest keys
    are broadcast, so their rows stay in the partitions they are in; only the others are shuffled,
    and each of those holds at most one part in ``heavy_keys``. The broadcast never has more rows
    than that, whatever the size of the tables.
    """
    heavy = F.broadcast(per_key.orderBy(F.col(size).desc(), key).limit(heavy_keys))
    light = rows.join(heavy.select(key), key, "left_anti")
    return rows.join(heavy, key).unionByName(light.join(per_key, key))
