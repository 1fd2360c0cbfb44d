"""End-to-end jobs over a folder of Parquet tables.

Each job is a function ``(spark, data_dir) -> DataFrame`` that reads the tables it
needs from ``data_dir`` and returns its report. Jobs that keep tables (results,
quarantines, models, streaming progress) write them under
``lodestar.session.job_dir(spark, name, data_dir)``, inside the session's
checkpoint folder. Module-level ``*_SQL`` constants state the same results in
plain SQL over the tables as views; the tests run them on DuckDB as an
independent check.
"""
