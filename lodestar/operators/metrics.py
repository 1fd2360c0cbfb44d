"""Evaluation metrics: prediction joins, mean squared error and area under the ROC curve."""

from __future__ import annotations

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PAIR_KEY = ["user_id", "item_id"]


def join_predictions(actual: DataFrame, predicted: DataFrame, key: list[str] | None = None) -> DataFrame:
    """Inner join of actual ratings with predictions on the (user, item) key."""
    k = key or PAIR_KEY
    return actual.join(predicted.select(*k, "prediction"), k, "inner")


def mean_squared_error(pairs: DataFrame, actual: str = "rating", predicted: str = "prediction") -> DataFrame:
    """One row: ``n_scored`` pairs and their mean of (actual - predicted)^2."""
    return pairs.agg(
        F.count(F.lit(1)).alias("n_scored"),
        F.avg(F.pow(F.col(actual) - F.col(predicted), 2)).alias("mse"),
    )


def roc_auc(scored: DataFrame, label: str = "label", score: str = "score") -> float:
    """Area under the ROC curve of a score column (a number or a vector's index 1) against a 0/1 label."""
    ev = BinaryClassificationEvaluator(rawPredictionCol=score, labelCol=label, metricName="areaUnderROC", numBins=0)
    return ev.evaluate(scored)
