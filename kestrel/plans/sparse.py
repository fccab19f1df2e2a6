"""Sparse-point jobs: LibSVM ingest, a seeded 60/40 split and naive Bayes on 692
non-negative features, with predictions reported as label values.

Points are parsed from raw LibSVM lines (see ``kestrel.sources.lines.parse_libsvm``)
and stay sparse: the model is fitted from per-(label, feature) sums and applied to
each point's non-zero entries (``kestrel.operators.naive_bayes.SparseNaiveBayes``).
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.operators.naive_bayes import SparseNaiveBayes, fit_sparse_naive_bayes
from kestrel.operators.split import with_test_flag
from kestrel.session import work_path
from kestrel.sources import read_table
from kestrel.sources.lines import parse_libsvm

Tables = str | Mapping[str, str]

NUM_FEATURES = 692


def read_libsvm_lines(spark: SparkSession, tables: Tables) -> DataFrame:
    return read_table(spark, tables, "libsvm_lines")


def libsvm_points_ingest(lines: DataFrame, num_features: int = NUM_FEATURES) -> DataFrame:
    return parse_libsvm(lines, num_features)


def sparse_points_split(points: DataFrame, seed: int = 1234, test_weight: float = 0.4) -> DataFrame:
    """``(point_id, in_test)``: each point goes to test with probability ``test_weight``,
    decided by a hash of (seed, point_id), so the split ignores partitioning."""
    return with_test_flag(points.select("point_id"), "point_id", test_weight, seed)


def sparse_naive_bayes_model(points: DataFrame) -> DataFrame:
    """``(label, feature, value)``: feature -1 is the class prior, 0..691 the weights."""
    return fit_sparse_naive_bayes(points, NUM_FEATURES).table(points.sparkSession)


def sparse_naive_bayes_scores(points: DataFrame) -> DataFrame:
    scored = fit_sparse_naive_bayes(points, NUM_FEATURES).score(points)
    return scored.select("point_id", "label", "prediction", F.col("probability_max").alias("probability"))


@dataclass
class SparseReport:
    rows: DataFrame
    accuracy: float | None
    model_path: str
    reload_agrees: bool


def sparse_naive_bayes_report(points: DataFrame, model_path: str, seed: int = 1234, test_weight: float = 0.4) -> SparseReport:
    """Split, fit on the training part, score every point, save the model, reload it
    and check that the reloaded model predicts exactly as the fitted one."""
    spark = points.sparkSession
    flagged = with_test_flag(points, "point_id", test_weight, seed)
    # Parsed points feed the fit, the reload check and the accuracy pass.
    cached = flagged.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        model = fit_sparse_naive_bayes(cached.where(~F.col("in_test")), NUM_FEATURES)
        model.save(spark, model_path, overwrite=True)
        reloaded = SparseNaiveBayes.load(spark, model_path, NUM_FEATURES)
        both = reloaded.score(model.score(cached).withColumnRenamed("prediction", "_first").drop(
            "probability_max", "probabilities"
        ))
        check = both.agg(
            F.count_if(~F.col("prediction").eqNullSafe(F.col("_first"))).alias("disagreements"),
            F.avg(F.when(F.col("in_test"), (F.col("_first") == F.col("label")).cast("double"))).alias("accuracy"),
        ).first()
    finally:
        cached.unpersist()
    rows = model.score(flagged).select("point_id", "in_test", "label", "prediction")
    return SparseReport(rows, check["accuracy"], model_path, check["disagreements"] == 0)


# --------------------------------------------------------------------------- jobs over tables


def libsvm_points_ingest_job(spark: SparkSession, tables: Tables) -> DataFrame:
    return libsvm_points_ingest(read_libsvm_lines(spark, tables))


def sparse_points_split_job(spark: SparkSession, tables: Tables) -> DataFrame:
    return sparse_points_split(libsvm_points_ingest(read_libsvm_lines(spark, tables)))


def sparse_naive_bayes_model_job(spark: SparkSession, tables: Tables) -> DataFrame:
    return sparse_naive_bayes_model(libsvm_points_ingest(read_libsvm_lines(spark, tables)))


def sparse_naive_bayes_scores_job(spark: SparkSession, tables: Tables) -> DataFrame:
    return sparse_naive_bayes_scores(libsvm_points_ingest(read_libsvm_lines(spark, tables)))


def sparse_naive_bayes_report_job(spark: SparkSession, tables: Tables) -> DataFrame:
    points = libsvm_points_ingest(read_libsvm_lines(spark, tables))
    report = sparse_naive_bayes_report(points, work_path(spark, "sparse-model"))
    if not report.reload_agrees:
        raise RuntimeError("reloaded naive Bayes model predicts differently")
    return report.rows


# --------------------------------------------------------------------------- DuckDB statements
# DuckDB statements over a ``libsvm_lines`` view, for the tests.

_SPARSE_STEPS = rf"""
    WITH parts AS MATERIALIZED (
        SELECT point_id, string_split(trim(line), ' ') AS p FROM libsvm_lines WHERE trim(line) <> ''),
    points AS MATERIALIZED (
        SELECT point_id, CAST(p[1] AS DOUBLE) AS label,
               list_transform(p[2:], lambda kv: CAST(split_part(kv, ':', 1) AS INTEGER) - 1) AS indices,
               list_transform(p[2:], lambda kv: CAST(split_part(kv, ':', 2) AS DOUBLE)) AS "values"
        FROM parts),
    entries AS MATERIALIZED (
        SELECT point_id, label, unnest(indices) AS feature, unnest("values") AS x FROM points),
    classes AS (SELECT label, count(*) AS n_c FROM points GROUP BY label),
    sums AS (SELECT c.label, f.feature, coalesce(sum(e.x), 0) AS s
             FROM classes c CROSS JOIN (SELECT range AS feature FROM range({NUM_FEATURES})) f
             LEFT JOIN entries e ON e.label = c.label AND e.feature = f.feature
             GROUP BY c.label, f.feature),
    totals AS (SELECT label, sum(s) AS t FROM sums GROUP BY label),
    model AS MATERIALIZED (
        SELECT label, -1 AS feature,
               ln((n_c + 1) / ((SELECT sum(n_c) FROM classes) + (SELECT count(*) FROM classes))) AS value
        FROM classes
        UNION ALL
        SELECT s.label, CAST(s.feature AS INTEGER), ln((s.s + 1) / (t.t + {NUM_FEATURES})) AS value
        FROM sums s JOIN totals t USING (label)),
    sc AS (SELECT pt.point_id, m.label AS cls,
                  m.value + coalesce((SELECT sum(e.x * w.value) FROM entries e JOIN model w
                                      ON w.feature = e.feature AND w.label = m.label
                                      WHERE e.point_id = pt.point_id), 0) AS score
           FROM points pt CROSS JOIN (SELECT * FROM model WHERE feature = -1) m),
    ranked AS (SELECT *, row_number() OVER (PARTITION BY point_id ORDER BY score DESC, cls) AS r,
                      max(score) OVER (PARTITION BY point_id) AS top FROM sc),
    per_id AS (SELECT point_id, any_value(cls) FILTER (WHERE r = 1) AS prediction,
                      1.0 / sum(exp(score - top)) AS probability FROM ranked GROUP BY point_id)
"""

LIBSVM_POINTS_INGEST_SQL = _SPARSE_STEPS + 'SELECT point_id, label, indices, "values" FROM points'

SPARSE_NAIVE_BAYES_MODEL_SQL = _SPARSE_STEPS + "SELECT label, feature, value FROM model"

SPARSE_NAIVE_BAYES_SCORES_SQL = _SPARSE_STEPS + (
    "SELECT p.point_id, p.label, s.prediction, s.probability FROM points p JOIN per_id s USING (point_id)"
)
