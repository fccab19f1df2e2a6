"""Model evaluation as DataFrame aggregates: accuracy, confusion matrix, ROC area,
R². Each is one aggregation pass; only the metric returns to the driver."""

from __future__ import annotations

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def accuracy(scored: DataFrame, label: str = "label", prediction: str = "prediction") -> DataFrame:
    """One row: the share of rows with prediction equal to label, null without rows."""
    return scored.agg(
        F.count(F.lit(1)).alias("n"),
        F.avg((F.col(label) == F.col(prediction)).cast("double")).alias("accuracy"),
    )


def confusion_matrix(scored: DataFrame, label: str, prediction: str, out: str = "n") -> DataFrame:
    """Rows per (label, prediction) pair that occurs; absent pairs are not listed."""
    return scored.groupBy(label, prediction).agg(F.count(F.lit(1)).alias(out))


def area_under_roc(scored: DataFrame, score: str, positive: str) -> float | None:
    """ROC area of ``score`` against the boolean column ``positive``.

    Ties share their mean rank (the curve takes one step per distinct score), no
    binning is applied, and the result is None when either class is absent.
    """
    counts = scored.agg(F.count_if(positive).alias("p"), F.count_if(~F.col(positive)).alias("n")).first()
    if not counts["p"] or not counts["n"]:
        return None
    staged = scored.select(F.col(score).cast("double").alias("_score"), F.col(positive).cast("double").alias("_label"))
    evaluator = BinaryClassificationEvaluator(
        rawPredictionCol="_score", labelCol="_label", metricName="areaUnderROC", numBins=0
    )
    return float(evaluator.evaluate(staged))


def metric_row(spark: SparkSession, name: str, value: float | None) -> DataFrame:
    return spark.createDataFrame([(value,)], f"{name} double")


def r_squared(scored: DataFrame, label: str, prediction: str) -> DataFrame:
    """One row: r2 = 1 - SSE/SST over the rows, and their number n."""
    stats = scored.agg(
        F.count(F.lit(1)).alias("n"),
        F.sum((F.col(label) - F.col(prediction)) ** 2).alias("sse"),
        F.var_pop(label).alias("var"),
    )
    return stats.select(
        (F.lit(1.0) - F.col("sse") / (F.col("var") * F.col("n"))).alias("r2"), F.col("n").cast("long").alias("n")
    )
