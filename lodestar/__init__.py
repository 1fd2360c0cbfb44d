"""lodestar: photo-metadata, recommendation and credit-risk analytics as Spark jobs.

The package is organised by layer:

* ``lodestar.sources``   — readers and writers with declared schemas (Parquet, TSV, CSV, text).
* ``lodestar.functions`` — column expressions (tag decoding, genre splitting, answer checks, hashing).
* ``lodestar.operators`` — DataFrame -> DataFrame operators (photos, geo, tags, ratings, neighbors,
  factorization, classification, sketches).
* ``lodestar.plans``     — end-to-end jobs over a folder of tables, one function per report.
* ``lodestar.streaming`` — Structured Streaming versions of the ingest, upsert and count jobs.

Every function takes and returns DataFrames; the caller owns the SparkSession.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
