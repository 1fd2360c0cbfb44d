"""Seeded, partitioning-independent hash buckets.

A row's bucket is the first eight hex digits of the MD5 digest of
``'<seed>:<key1>:<key2>...'``, read as an unsigned integer, modulo 100. The same key
always lands in the same bucket on any engine that has MD5, whatever the
partitioning or row order.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DEFAULT_SEED = 18


def hash_text(seed: int | str, *keys: Column | str) -> Column:
    cols = [F.col(k) if isinstance(k, str) else k for k in keys]
    return F.concat_ws(":", F.lit(str(seed)), *[c.cast("string") for c in cols])


def md5_digest(seed: int | str, *keys: Column | str) -> Column:
    """Full MD5 hex digest of the seeded key text."""
    return F.md5(hash_text(seed, *keys))


def md5_bucket(seed: int | str, *keys: Column | str, buckets: int = 100) -> Column:
    """Bucket in ``[0, buckets)`` from the first eight hex digits of the seeded MD5."""
    head = F.substring(md5_digest(seed, *keys), 1, 8)
    return (F.conv(head, 16, 10).cast("bigint") % F.lit(buckets)).cast("int")


def side_of(bucket: Column, train_below: int = 90) -> Column:
    """``'train'`` for buckets below ``train_below``, else ``'test'``."""
    return F.when(bucket < train_below, F.lit("train")).otherwise(F.lit("test"))
