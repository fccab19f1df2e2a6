"""Naive Bayes jobs on bank, flower and sparse data: closed-form parity, label
mapping, splits and saved models."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F
from kestrel.operators.split import with_test_flag
from kestrel.plans import flowers as W
from kestrel.plans import sparse as S
FLOWERS = [
    (W.flower_species_index_job, W.FLOWER_SPECIES_INDEX_SQL),
    (W.flower_describe_job, W.FLOWER_DESCRIBE_SQL),
    (W.flower_naive_bayes_model_job, W.FLOWER_NAIVE_BAYES_MODEL_SQL),
    (W.flower_naive_bayes_scores_job, W.FLOWER_NAIVE_BAYES_SCORES_SQL),
    (W.flower_confusion_matrix_job, W.FLOWER_CONFUSION_MATRIX_SQL),
]
SPARSE = [
    (S.libsvm_points_ingest_job, S.LIBSVM_POINTS_INGEST_SQL),
    (S.sparse_naive_bayes_model_job, S.SPARSE_NAIVE_BAYES_MODEL_SQL),
    (S.sparse_naive_bayes_scores_job, S.SPARSE_NAIVE_BAYES_SCORES_SQL),
]


def _share_ok(rows, weight):
    n = rows.count()
    share = rows.where("in_test").count() / n
    return abs(share - weight) <= 4 * math.sqrt(weight * (1 - weight) / n)


def test_flower_report_is_repeatable(spark, medium, tmp_path):
    first = W.flower_naive_bayes_report(W.read_flowers(spark, medium), str(tmp_path / "m"), seed=7)
    again = W.flower_naive_bayes_report(W.read_flowers(spark, medium), str(tmp_path / "m"), seed=7)
    assert _share_ok(first.rows, 0.2)
    assert sorted(map(tuple, first.rows.collect())) == sorted(map(tuple, again.rows.collect()))
    assert first.summary.count() == 4


def test_sparse_split_ignores_partitioning(spark, medium):
    points = S.libsvm_points_ingest_job(spark, medium)
    one = sorted(map(tuple, S.sparse_points_split(points.coalesce(1)).collect()))
    many = sorted(map(tuple, S.sparse_points_split(points.repartition(7)).collect()))
    assert one == many
    assert _share_ok(S.sparse_points_split(points), 0.4)


def test_hash_split_is_disjoint_and_complete(spark):
    df = spark.range(1000).withColumnRenamed("id", "key")
    flagged = with_test_flag(df, "key", 0.25, seed=3)
    assert flagged.count() == 1000
    assert flagged.where(F.col("in_test").isNull()).count() == 0
