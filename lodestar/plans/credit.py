"""Credit-risk jobs: loading, features, labels, splits, summaries and the tuned forest."""

from __future__ import annotations

import hashlib

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodestar.operators import classify as cl
from lodestar.session import fingerprint, is_committed, job_dir
from lodestar.sources.schemas import CREDIT_VALUE_COLUMNS
from lodestar.sources.sinks import write_quarantine, write_table
from lodestar.sources.tables import read_table

_RECODE_SQL = ", ".join(f"{c} - 1 AS {c}" if c in cl.RECODED else c for c in CREDIT_VALUE_COLUMNS)
_COMPLETE_SQL = " AND ".join(f"{c} IS NOT NULL" for c in CREDIT_VALUE_COLUMNS)


def _records(spark: SparkSession, data_dir: str) -> DataFrame:
    recs, _ = cl.load_credit(read_table(spark, data_dir, "credit_records"))
    return recs


def load_credit(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Complete, de-duplicated, recoded credit records.

    Incomplete rows go to a quarantine table and the recoded records are written as
    a table (both replaced on rerun); the written table is returned.
    """
    base = out_dir or job_dir(spark, "load_credit", data_dir)
    recs, incomplete = cl.load_credit(read_table(spark, data_dir, "credit_records"))
    write_quarantine(incomplete, f"{base}/incomplete")
    return write_table(recs, f"{base}/records").select("record_id", *CREDIT_VALUE_COLUMNS)


LOAD_CREDIT_SQL = f"SELECT DISTINCT record_id, {_RECODE_SQL} FROM credit_records WHERE {_COMPLETE_SQL}"


def credit_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each record's twenty recoded predictors packed into one list."""
    return cl.credit_features(_records(spark, data_dir))


CREDIT_FEATURES_SQL = (
    "SELECT record_id, creditability, ["
    + ", ".join(cl.FEATURES)
    + f"] AS features FROM ({LOAD_CREDIT_SQL})"
)


def credit_label_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label index by descending frequency (index 0 is the most frequent label)."""
    indexed, _ = cl.index_labels(_records(spark, data_dir))
    return indexed.select("record_id", "creditability", "label_index")


CREDIT_LABEL_INDEX_SQL = f"""
WITH r AS ({LOAD_CREDIT_SQL}),
o AS (SELECT creditability, CAST(row_number() OVER (ORDER BY count(*) DESC, CAST(creditability AS VARCHAR)) - 1 AS DOUBLE) AS label_index
      FROM r GROUP BY creditability)
SELECT r.record_id, r.creditability, o.label_index FROM r JOIN o USING (creditability)
"""


def split_credit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train/test side of each record by a seeded MD5 bucket of its id."""
    return cl.split_credit(_records(spark, data_dir)).select("record_id", "bucket", "side")


_CREDIT_BUCKET_SQL = "CAST(('0x' || substr(md5(concat_ws(':', '18', record_id)), 1, 8)) AS BIGINT) % 100"

SPLIT_CREDIT_SQL = f"""
SELECT record_id, CAST({_CREDIT_BUCKET_SQL} AS INTEGER) AS bucket,
       CASE WHEN {_CREDIT_BUCKET_SQL} < 90 THEN 'train' ELSE 'test' END AS side
FROM ({LOAD_CREDIT_SQL})
"""


def credit_class_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Good and bad records on each side of the split."""
    s = cl.split_credit(_records(spark, data_dir))
    return s.groupBy("side", "creditability").agg(F.count(F.lit(1)).alias("n"))


CREDIT_CLASS_BALANCE_SQL = f"""
SELECT CASE WHEN {_CREDIT_BUCKET_SQL} < 90 THEN 'train' ELSE 'test' END AS side, creditability, count(*) AS n
FROM ({LOAD_CREDIT_SQL}) GROUP BY 1, 2
"""


def credit_feature_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, NULLs, min, max and mean of each raw value column."""
    return cl.feature_summary(read_table(spark, data_dir, "credit_records"))


CREDIT_FEATURE_SUMMARY_SQL = (
    "SELECT column_name, count(*) AS n_rows, count(*) - count(v) AS n_null, min(v) AS min, max(v) AS max, avg(v) AS mean "
    "FROM (FROM credit_records UNPIVOT INCLUDE NULLS (v FOR column_name IN ("
    + ", ".join(CREDIT_VALUE_COLUMNS)
    + "))) GROUP BY column_name"
)


def credit_auc_by_feature(spark: SparkSession, data_dir: str) -> DataFrame:
    """Area under the ROC curve of each single recoded feature against the label."""
    return cl.feature_auc(_records(spark, data_dir))


# Brute force over every (good, bad) pair of records.
CREDIT_AUC_BY_FEATURE_SQL = f"""
WITH r AS ({LOAD_CREDIT_SQL}),
u AS (UNPIVOT r ON {", ".join(cl.FEATURES)} INTO NAME feature VALUE value),
p AS (SELECT feature, value FROM u WHERE creditability = 1),
n AS (SELECT feature, value FROM u WHERE creditability = 0),
np AS (SELECT feature, count(*) AS n_pos FROM p GROUP BY feature),
nn AS (SELECT feature, count(*) AS n_neg FROM n GROUP BY feature)
SELECT feature, any_value(np.n_pos) AS n_pos, any_value(nn.n_neg) AS n_neg,
       avg(CASE WHEN p.value > n.value THEN 1.0 WHEN p.value = n.value THEN 0.5 ELSE 0.0 END) AS auc
FROM p JOIN n USING (feature) JOIN np USING (feature) JOIN nn USING (feature)
GROUP BY feature
"""


def _tuned(spark: SparkSession, data_dir: str):
    """Tune the forest on the training side, refit the winner and save both.

    The grid results and the fitted pipeline are saved under the job folder, keyed
    by the tuning settings and a fingerprint of the credit table's content; later calls
    load them instead of refitting, and changed data or settings get a new fit. The grid
    is written last, so it marks a finished fit. Returns
    ``(grid_rows, model, records)``.
    """
    raw = read_table(spark, data_dir, "credit_records")
    settings = repr((cl.forest_grid(), cl.FOREST_TREES, cl.FOREST_SEED, cl.VALIDATION_SEED))
    key = f"{fingerprint(raw)}-{hashlib.md5(settings.encode()).hexdigest()[:12]}"
    base = f"{job_dir(spark, 'credit_forest', data_dir)}/{key}"
    recs = cl.split_credit(_records(spark, data_dir))
    if is_committed(spark, f"{base}/grid"):
        return spark.read.parquet(f"{base}/grid"), PipelineModel.load(f"{base}/model"), recs
    # The records feed the label index, the grid and the refit; keep them for the tuning.
    cached = recs.persist()
    try:
        indexer = cl.label_indexer().fit(cached)
        train = cached.where(F.col("side") == "train")
        rows, best = cl.forest_grid_search(train, indexer)
        model = cl.fit_best(train, rows[best][:3], indexer)
    finally:
        cached.unpersist()
    grid = spark.createDataFrame(
        [(d, b, i, float(a), n == best) for n, (d, b, i, a) in enumerate(rows)],
        "max_depth INT, max_bins INT, impurity STRING, auc DOUBLE, is_best BOOLEAN",
    )
    model.write().overwrite().save(f"{base}/model")
    grid.write.mode("overwrite").parquet(f"{base}/grid")
    return spark.read.parquet(f"{base}/grid"), model, recs


def forest_grid_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validation AUC of the eighteen forest settings and the winning one."""
    grid, _, _ = _tuned(spark, data_dir)
    return grid


def forest_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every record scored by the tuned forest (saved once, reloaded on rerun)."""
    _, model, recs = _tuned(spark, data_dir)
    scored = cl.score(model, recs)
    return scored.select("record_id", "side", "label_index", "probability", "prediction", "predicted_creditability")


def credit_risk_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and test AUC of the tuned forest with its winning settings.

    Incomplete records are set aside in a quarantine table; the settings reported
    are read from the fitted forest stage itself.
    """
    raw = read_table(spark, data_dir, "credit_records")
    _, incomplete = cl.load_credit(raw)
    write_quarantine(incomplete, f"{job_dir(spark, 'credit_risk_report', data_dir)}/incomplete")
    _, model, recs = _tuned(spark, data_dir)
    depth, bins, impurity = cl.forest_settings(model)
    scored = model.transform(recs).persist()
    rows = []
    try:
        for side in ("train", "test"):
            part = scored.where(F.col("side") == side)
            rows.append((side, part.count(), cl.auc(part), depth, bins, impurity))
    finally:
        scored.unpersist()
    return spark.createDataFrame(
        rows, "side STRING, n BIGINT, auc DOUBLE, max_depth INT, max_bins INT, impurity STRING"
    )
