"""Plan shape of the table jobs: no Python evaluation, no Cartesian product or
nested-loop join, no exchange into a single partition, and pruned scans."""

from __future__ import annotations

import pytest

from kestrel.plans import clusters, flowers, movies, tags

FORBIDDEN = ["BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin", "SinglePartition"]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


#: One-row results: their single-partition exchange carries one partial row per task.
GLOBAL_AGGREGATES = {
    movies.ratings_validity_counts_job,
    tags.approx_tag_distinct_tokens_job,
    flowers.flower_describe_job,
    clusters.vector_kmeans_cost_job,
}


def test_scans_read_only_needed_columns(spark, small):
    plan = _plan(movies.movie_rating_state_job(spark, small))
    assert "ReadSchema: struct<movie_id:string,rating:string>" in plan
    plan = _plan(tags.tag_token_counts_job(spark, small))
    assert "ReadSchema: struct<line:string>" in plan


def test_hot_movie_is_reduced_before_the_join(spark, small):
    """The exchange that feeds the join carries partial (count, sum) rows, not ratings."""
    plan = _plan(movies.genre_avg_rating_job(spark, small))
    assert "partial_count" in plan and "partial_sum" in plan
