"""Survey jobs: one-hot encoding of three categories and a classification tree of
whether a respondent uses the method, tuned over depth by cross-validated ROC area.

Usable rows have no null among ``age_band``, ``education`` and ``wants_more``. The
label ``y`` is indexed by its text ('0', '1'), like the categories. Rows with the same
categories are the same to a tree, so trees are fitted and measured on one weighted
row per combination, however many responses there are. The ROC area of a tree ranks
rows by ``rawPrediction``, which for a tree is the class count of the row's leaf; the
report also gives the area by probability, the share of the class in the leaf.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.ml.classification import DecisionTreeClassificationModel, DecisionTreeClassifier
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import vector_to_array
from pyspark.ml.tuning import CrossValidator, ParamGridBuilder
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.operators.features import assemble, fit_index, frequency_index, one_hot, transform_index
from kestrel.operators.split import fold_number, with_test_flag
from kestrel.sources import read_table

Tables = str | Mapping[str, str]

CATEGORIES = ["age_band", "education", "wants_more"]
LABEL_TEXT = "y_text"
INDEXED = CATEGORIES + [LABEL_TEXT]
DEPTHS = [2, 3, 4, 5]
FOLDS = 4


def read_survey(spark: SparkSession, tables: Tables) -> DataFrame:
    return read_table(spark, tables, "survey_responses")


def usable_responses(raw: DataFrame) -> DataFrame:
    return raw.dropna(subset=CATEGORIES).withColumn(LABEL_TEXT, F.col("y").cast("string"))


def survey_category_index(raw: DataFrame) -> DataFrame:
    """``(column, value, idx, n)`` for the three categories and the label text."""
    index = frequency_index(usable_responses(raw), INDEXED)
    return index.select(
        F.when(F.col("column") == LABEL_TEXT, F.lit("y")).otherwise(F.col("column")).alias("column"), "value", "idx", "n"
    )


def encode_survey(raw: DataFrame) -> DataFrame:
    """Usable rows with ``features`` (concatenated one-hot vectors) and ``label``."""
    usable = usable_responses(raw)
    indexed = transform_index(usable, fit_index(usable, INDEXED))
    idx_cols = [c + "_idx" for c in CATEGORIES]
    encoded = one_hot(indexed, idx_cols)
    assembled = assemble(encoded, [c + "_vec" for c in idx_cols])
    return assembled.select("response_id", "features", F.col(LABEL_TEXT + "_idx").alias("label"))


def survey_one_hot_features(raw: DataFrame) -> DataFrame:
    return encode_survey(raw).select("response_id", vector_to_array("features").alias("features"), "label")


def response_groups(encoded: DataFrame, seed: int = 1234, test_weight: float = 0.2) -> DataFrame:
    """``(in_test, fold, features, label, weight)``: the number of encoded rows per side of
    the split, fold, feature vector and label."""
    dealt = with_test_flag(encoded, "response_id", test_weight, seed)
    dealt = dealt.withColumn("fold", fold_number("response_id", FOLDS, seed))
    return dealt.groupBy("in_test", "fold", "features", "label").agg(F.count("*").cast("double").alias("weight"))


def tree_estimator(max_depth: int = 5, seed: int = 1234) -> DecisionTreeClassifier:
    """Gini impurity, 32 bins, as Spark's defaults; rows count by their ``weight``."""
    return DecisionTreeClassifier(
        featuresCol="features", labelCol="label", weightCol="weight", maxDepth=max_depth, seed=seed
    )


def roc_evaluator(ranked_by: str = "rawPrediction") -> BinaryClassificationEvaluator:
    return BinaryClassificationEvaluator(
        rawPredictionCol=ranked_by, labelCol="label", weightCol="weight", metricName="areaUnderROC", numBins=0
    )


def score_tree(model: DecisionTreeClassificationModel, df: DataFrame) -> DataFrame:
    """Adds the leaf class counts, the share of class 1 and the predicted class."""
    scored = model.transform(df)
    counts = vector_to_array("rawPrediction")
    probs = vector_to_array("probability")
    return scored.select(
        *df.columns,
        counts.alias("leaf_counts"),
        F.element_at(probs, -1).alias("p_positive"),
        F.col("prediction"),
        F.col("rawPrediction"),
        F.col("probability"),
    )


def survey_tree_fit(raw: DataFrame, max_depth: int = 5) -> DataFrame:
    """Tree of the given depth on all usable rows; per row the leaf counts and prediction."""
    encoded = encode_survey(raw)
    model = tree_estimator(max_depth).fit(response_groups(encoded))
    return score_tree(model, encoded).select("response_id", "label", "leaf_counts", "p_positive", "prediction")


@dataclass
class DepthTuning:
    scores: list[tuple[int, float]]
    best_depth: int
    model: DecisionTreeClassificationModel


def tune_depth(groups: DataFrame, depths: Sequence[int] = DEPTHS, seed: int = 1234, parallelism: int = 4) -> DepthTuning:
    """Mean held-out ROC area per depth over the folds of ``response_groups``, then a refit
    of the best depth on all of them."""
    est = tree_estimator(seed=seed)
    grid = ParamGridBuilder().addGrid(est.maxDepth, list(depths)).build()
    search = CrossValidator(
        estimator=est,
        estimatorParamMaps=grid,
        evaluator=roc_evaluator(),
        foldCol="fold",
        numFolds=FOLDS,
        parallelism=parallelism,
    )
    data = groups.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        fitted = search.fit(data)
    finally:
        data.unpersist()
    scores = [(int(p[est.maxDepth]), float(m)) for p, m in zip(grid, fitted.avgMetrics)]
    best = max(scores, key=lambda s: (s[1], -s[0]))
    return DepthTuning(scores, best[0], fitted.bestModel)


def survey_tree_depth_scores(raw: DataFrame) -> DataFrame:
    """One row per depth 2..5: mean 4-fold ROC area over all usable rows, and the winner."""
    tuning = tune_depth(response_groups(encode_survey(raw)))
    rows = [(d, auc, d == tuning.best_depth) for d, auc in tuning.scores]
    return raw.sparkSession.createDataFrame(rows, "max_depth int, avg_auc double, is_best boolean")


@dataclass
class TreeReport:
    """``areas`` holds the ROC areas by name, as in the columns of the report table."""

    confusion: DataFrame
    best_depth: int
    areas: dict[str, float]


def survey_tree_report(raw: DataFrame, seed: int = 1234, test_weight: float = 0.2, tune_on: str = "train") -> TreeReport:
    """Encode, split 80/20, tune the depth (on the training part, or on all rows with
    ``tune_on='all'``), score both parts by ROC area, and count (label, prediction)
    pairs over all rows with the tuned tree."""
    groups = response_groups(encode_survey(raw), seed, test_weight).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        tuning = tune_depth(groups if tune_on == "all" else groups.where("NOT in_test"), seed=seed)
        scored = score_tree(tuning.model, groups)
        areas = {}
        for part, rows in (("train", scored.where("NOT in_test")), ("test", scored.where("in_test"))):
            areas[f"{part}_auc"] = float(roc_evaluator().evaluate(rows))
            areas[f"{part}_auc_by_probability"] = float(roc_evaluator("probability").evaluate(rows))
        table = scored.groupBy("label", "prediction").agg(F.sum("weight").cast("long").alias("n")).collect()
    finally:
        groups.unpersist()
    rows = [(r["label"], r["prediction"], r["n"]) for r in table]
    frame = raw.sparkSession.createDataFrame(rows, "label double, prediction double, n long")
    return TreeReport(frame, tuning.best_depth, areas)


def survey_tree_report_table(raw: DataFrame, seed: int = 1234) -> DataFrame:
    """The report as one table: the all-rows confusion counts beside the tuned depth
    and the ROC areas of the training and test parts."""
    report = survey_tree_report(raw, seed)
    areas = [F.lit(area).alias(name) for name, area in report.areas.items()]
    return report.confusion.select("label", "prediction", "n", F.lit(report.best_depth).alias("best_depth"), *areas)


def survey_confusion_matrix(raw: DataFrame, seed: int = 1234) -> DataFrame:
    return survey_tree_report(raw, seed).confusion


# --------------------------------------------------------------------------- jobs over tables


def survey_category_index_job(spark: SparkSession, tables: Tables) -> DataFrame:
    return survey_category_index(read_survey(spark, tables))


def survey_one_hot_features_job(spark: SparkSession, tables: Tables) -> DataFrame:
    return survey_one_hot_features(read_survey(spark, tables))


def survey_tree_fit_job(spark: SparkSession, tables: Tables) -> DataFrame:
    return survey_tree_fit(read_survey(spark, tables))


def survey_tree_depth_scores_job(spark: SparkSession, tables: Tables) -> DataFrame:
    return survey_tree_depth_scores(read_survey(spark, tables))


def survey_tree_report_job(spark: SparkSession, tables: Tables) -> DataFrame:
    return survey_tree_report_table(read_survey(spark, tables))


def survey_confusion_matrix_job(spark: SparkSession, tables: Tables) -> DataFrame:
    return survey_confusion_matrix(read_survey(spark, tables))


# --------------------------------------------------------------------------- DuckDB statements
# DuckDB statements over a ``survey_responses`` view, for the tests.

_SURVEY_STEPS = """
    WITH usable AS MATERIALIZED (
        SELECT *, CAST(y AS VARCHAR) AS y_text FROM survey_responses
        WHERE age_band IS NOT NULL AND education IS NOT NULL AND wants_more IS NOT NULL),
    long AS (""" + " UNION ALL ".join(
    f"SELECT '{'y' if c == LABEL_TEXT else c}' AS col, {c} AS value FROM usable" for c in INDEXED
) + """),
    ranks AS MATERIALIZED (
        SELECT col, value, CAST(row_number() OVER (PARTITION BY col ORDER BY n DESC, value) - 1 AS DOUBLE) AS idx, n,
               count(*) OVER (PARTITION BY col) AS k
        FROM (SELECT col, value, count(*) AS n FROM long GROUP BY ALL))
"""

SURVEY_CATEGORY_INDEX_SQL = _SURVEY_STEPS + 'SELECT col AS "column", value, idx, n FROM ranks'


def _one_hot(c: str, alias: str) -> str:
    return (
        f"list_transform(range(CAST({alias}.k - 1 AS BIGINT)), lambda p: CASE WHEN p = {alias}.idx THEN 1.0 ELSE 0.0 END)"
    )


SURVEY_ONE_HOT_FEATURES_SQL = _SURVEY_STEPS + (
    "SELECT u.response_id, list_concat("
    + ", ".join(_one_hot(c, f"r{i}") for i, c in enumerate(CATEGORIES))
    + ") AS features, ry.idx AS label FROM usable u "
    + " ".join(f"JOIN ranks r{i} ON r{i}.col = '{c}' AND r{i}.value = u.{c}" for i, c in enumerate(CATEGORIES))
    + " JOIN ranks ry ON ry.col = 'y' AND ry.value = u.y_text"
)
