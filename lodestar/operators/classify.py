"""Credit-risk classification: loading and recoding records, features, labels, forest tuning.

The model is a stock Spark ML pipeline (``VectorAssembler`` -> ``StringIndexer`` ->
``RandomForestClassifier``). Splits use seeded MD5 buckets of ``record_id`` so that
they do not depend on partitioning.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import IndexToString, StringIndexer, StringIndexerModel, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lodestar.functions.hashing import DEFAULT_SEED, md5_bucket, side_of
from lodestar.operators.metrics import roc_auc
from lodestar.session import checkpoint
from lodestar.sources.schemas import CREDIT_VALUE_COLUMNS

LABEL = "creditability"
FEATURES = CREDIT_VALUE_COLUMNS[1:]
# Coded columns whose codes start at 1 in the file; they are shifted to start at 0.
RECODED = [
    "balance",
    "savings",
    "employment",
    "sexMarried",
    "guarantors",
    "residenceDuration",
    "assets",
    "concCredit",
    "apartment",
    "credits",
    "occupation",
    "dependents",
    "hasPhone",
    "is_foreign",
]
# Attributes whose values are codes, not amounts.
CODED = [*RECODED, "history", "purpose", "instPercent"]
FOREST_SEED = 1234
FOREST_TREES = 20
# The tuning grid: tree depths, bin counts and impurity measures, tried in this order.
GRID_DEPTHS = [4, 6, 8]
GRID_BINS = [25, 28, 31]
GRID_IMPURITIES = ["entropy", "gini"]
VALIDATION_SEED = 75


def load_credit(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Set aside incomplete records, keep one row per ``record_id``, shift coded columns.

    Returns ``(records, incomplete)``. Out-of-range codes are not rejected (a code 0
    becomes -1). Copies share a ``record_id``, so de-duplication is a grouped
    ``first`` that Spark combines map-side.
    """
    good, incomplete = split_incomplete(raw)
    one = good.groupBy("record_id").agg(*[F.first(c).alias(c) for c in CREDIT_VALUE_COLUMNS])
    return one.select("record_id", *recoded_values()), incomplete


def split_incomplete(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Records with all values, and the others with a ``reason``."""
    complete = F.lit(True)
    for c in CREDIT_VALUE_COLUMNS:
        complete = complete & F.col(c).isNotNull()
    return raw.where(complete), raw.where(~complete).withColumn("reason", F.lit("missing_value"))


def recoded_values() -> list[Column]:
    """All value columns, with codes that start at 1 in the file shifted to start at 0."""
    return [(F.col(c) - 1).alias(c) if c in RECODED else F.col(c) for c in CREDIT_VALUE_COLUMNS]


def code_bad_rates(records: DataFrame) -> DataFrame:
    """Share of bad credit for every code of every coded attribute of recoded records."""
    codes = F.array(*[F.struct(F.lit(c).alias("feature"), F.col(c).alias("code")) for c in CODED])
    n, n_bad = F.count(F.lit(1)), F.count(F.when(F.col(LABEL) == 0, 1))
    return (
        records.select(LABEL, F.explode(codes).alias("c"))
        .groupBy("c.feature", "c.code")
        .agg(n.alias("n"), n_bad.alias("n_bad"), (n_bad / n).alias("bad_rate"))
    )


def credit_features(records: DataFrame) -> DataFrame:
    """``record_id, creditability, features``: the twenty predictors as one array, in file order."""
    return records.select("record_id", LABEL, F.array(*[F.col(c) for c in FEATURES]).alias("features"))


def split_credit(records: DataFrame, seed: int = DEFAULT_SEED, train_below: int = 90) -> DataFrame:
    """Add ``bucket`` (seeded MD5 of ``record_id``) and ``side``."""
    return records.withColumn("bucket", md5_bucket(seed, "record_id")).withColumn(
        "side", side_of(F.col("bucket"), train_below)
    )


def label_indexer(input_col: str = LABEL, output_col: str = "label_index") -> StringIndexer:
    """Most frequent label first; equal counts ordered by the label's text form."""
    return StringIndexer(inputCol=input_col, outputCol=output_col, stringOrderType="frequencyDesc")


def index_labels(records: DataFrame) -> tuple[DataFrame, StringIndexerModel]:
    model = label_indexer().fit(records)
    return model.transform(records), model


def feature_assembler() -> VectorAssembler:
    return VectorAssembler(inputCols=FEATURES, outputCol="features", handleInvalid="error")


def forest(max_depth: int = 5, max_bins: int = 32, impurity: str = "gini") -> RandomForestClassifier:
    """Random forest over continuous features (no category metadata), seed 1234, 20 trees."""
    return RandomForestClassifier(
        featuresCol="features",
        labelCol="label_index",
        numTrees=FOREST_TREES,
        seed=FOREST_SEED,
        maxDepth=max_depth,
        maxBins=max_bins,
        impurity=impurity,
        featureSubsetStrategy="auto",
    )


def forest_grid() -> list[tuple[int, int, str]]:
    return [(d, b, i) for d in GRID_DEPTHS for b in GRID_BINS for i in GRID_IMPURITIES]


def positive_probability(scored: DataFrame) -> DataFrame:
    """Add ``p1``: the model's probability of label index 1 (the rarer label)."""
    return scored.withColumn("p1", vector_to_array("probability")[1])


def auc(scored: DataFrame, label: str = "label_index", score: str = "probability") -> float:
    """Area under the ROC curve of ``score`` (index 1 of a vector) against ``label``."""
    return roc_auc(scored, label, score)


def forest_grid_search(
    train: DataFrame,
    indexer: StringIndexerModel,
    grid: list[tuple[int, int, str]] | None = None,
    fit_share: int = 75,
    parallelism: int = 9,
) -> tuple[list[tuple[int, int, str, float]], int]:
    """Validation AUC of each forest setting on a seeded ~75/25 part of ``train``.

    ``train`` holds recoded records and ``indexer`` the fitted label order. The two
    parts are assembled once and cached while the settings are fitted,
    ``parallelism`` at a time. Returns the per-setting rows and the index of the best
    setting (highest AUC, ties to the earlier setting).
    """
    grid = grid or forest_grid()
    b = md5_bucket(VALIDATION_SEED, "record_id")
    prepared = train.withColumn("__part", F.when(b < fit_share, "fit").otherwise("valid"))
    prepared = feature_assembler().transform(indexer.transform(prepared)).select(
        "record_id", "features", "label_index", "__part"
    )
    fit_df = prepared.where(F.col("__part") == "fit").persist()
    valid_df = prepared.where(F.col("__part") == "valid").persist()

    def run(setting):
        d, bins, imp = setting
        # A copy lacks the fit's summary, which refers to the session and can't always travel to executors.
        model = forest(d, bins, imp).fit(fit_df).copy()
        return d, bins, imp, auc(model.transform(valid_df))

    try:
        with ThreadPoolExecutor(max_workers=max(1, parallelism)) as pool:
            rows = list(pool.map(run, grid))
    finally:
        fit_df.unpersist()
        valid_df.unpersist()
    best = 0
    for i, r in enumerate(rows):
        if r[3] > rows[best][3]:
            best = i
    return rows, best


def fit_best(train: DataFrame, setting: tuple[int, int, str], indexer: StringIndexerModel) -> PipelineModel:
    """Refit features, label order and the chosen forest setting on all training records."""
    d, bins, imp = setting
    # A copy, without the fit's summary, as in the grid search.
    return Pipeline(stages=[feature_assembler(), indexer, forest(d, bins, imp)]).fit(train).copy()


def forest_settings(model: PipelineModel) -> tuple[int, int, str]:
    """The depth, bin count and impurity of the pipeline's forest stage."""
    rf = model.stages[-1]
    return int(rf.getMaxDepth()), int(rf.getMaxBins()), str(rf.getImpurity())


def score(model: PipelineModel, records: DataFrame) -> DataFrame:
    """Add ``label_index``, ``probability`` (of index 1), ``prediction`` and ``predicted_creditability``.

    ``prediction`` is 1 when the probability exceeds 0.5; the predicted label value is
    mapped back through the fitted label order.
    """
    scored = positive_probability(model.transform(records))
    labels = model.stages[1].labels
    out = scored.withColumn("prediction", F.when(F.col("p1") > 0.5, 1.0).otherwise(0.0))
    back = IndexToString(inputCol="prediction", outputCol="__pred_label", labels=labels)
    out = back.transform(out)
    return out.withColumn("predicted_creditability", F.col("__pred_label").cast("double")).withColumn(
        "probability", F.col("p1")
    ).drop("p1", "__pred_label")


def feature_auc(records: DataFrame) -> DataFrame:
    """Per feature, the probability that a good record's value exceeds a bad one's (ties 1/2).

    Computed from value counts per class: records are unpivoted into
    ``(feature, value)`` and counted per value, and a running count of negatives below
    each value gives the Mann-Whitney sum. The values are range-partitioned, so a
    feature with very many of them is summed by many tasks: each counts within its
    part, and the parts' totals (one row each) give what lies below them.
    """
    stacked = records.select(
        F.col(LABEL),
        F.explode(
            F.array(*[F.struct(F.lit(c).alias("feature"), F.col(c).cast("double").alias("value")) for c in FEATURES])
        ).alias("fv"),
    ).select("fv.feature", "fv.value", LABEL)
    per_value = stacked.groupBy("feature", "value").agg(
        F.sum((F.col(LABEL) == 1).cast("long")).alias("pos"),
        F.sum((F.col(LABEL) == 0).cast("long")).alias("neg"),
    )
    # Saved, as the parts' bounds are sampled and must be the same for both uses.
    parts = checkpoint(per_value.repartitionByRange("feature", "value").withColumn("part", F.spark_partition_id()))
    before = Window.rowsBetween(Window.unboundedPreceding, -1)
    totals = parts.groupBy("feature", "part").agg(F.sum("neg").alias("neg"))
    below = totals.select("feature", "part", F.sum("neg").over(before.partitionBy("feature").orderBy("part")).alias("parts_below"))
    within = F.sum("neg").over(before.partitionBy("feature", "part").orderBy("value"))
    ranked = parts.withColumn("within", within).join(below, ["feature", "part"]).withColumn(
        "neg_below", F.coalesce("within", F.lit(0)) + F.coalesce("parts_below", F.lit(0))
    )
    pos = F.col("pos").cast("double")
    agg = ranked.groupBy("feature").agg(
        F.sum("pos").alias("n_pos"),
        F.sum("neg").alias("n_neg"),
        F.sum(pos * (F.col("neg_below") + 0.5 * F.col("neg"))).alias("u"),
    )
    return agg.select(
        "feature",
        "n_pos",
        "n_neg",
        F.when((F.col("n_pos") > 0) & (F.col("n_neg") > 0), F.col("u") / F.col("n_pos") / F.col("n_neg")).alias(
            "auc"
        ),
    )


def feature_summary(raw: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Rows, NULLs, min, max and mean of each value column, in one aggregation pass."""
    cols = columns or CREDIT_VALUE_COLUMNS
    aggs = [F.count(F.lit(1)).alias("__rows")]
    for c in cols:
        aggs += [
            F.count(c).alias(f"{c}__n"),
            F.min(c).alias(f"{c}__min"),
            F.max(c).alias(f"{c}__max"),
            F.avg(c).alias(f"{c}__mean"),
        ]
    wide = raw.agg(*aggs)
    rows = F.explode(
        F.array(
            *[
                F.struct(
                    F.lit(c).alias("column_name"),
                    F.col(f"{c}__n").alias("n"),
                    F.col(f"{c}__min").cast("double").alias("min"),
                    F.col(f"{c}__max").cast("double").alias("max"),
                    F.col(f"{c}__mean").cast("double").alias("mean"),
                )
                for c in cols
            ]
        )
    )
    return wide.select(F.col("__rows").alias("n_rows"), rows.alias("s")).select(
        F.col("s.column_name").alias("column_name"),
        F.col("n_rows").cast("bigint").alias("n_rows"),
        (F.col("n_rows") - F.col("s.n")).cast("bigint").alias("n_null"),
        F.col("s.min").alias("min"),
        F.col("s.max").alias("max"),
        F.col("s.mean").alias("mean"),
    )
