"""Catalogue and rating jobs: hand-worked cases, DuckDB parity and plan shape."""

from __future__ import annotations

import pytest

from kestrel.plans import movies as M
from tests.oracle import assert_same
from tests.tables import write_movie_tables

PARITY = [
    (M.genre_avg_rating_job, M.GENRE_AVG_RATING_SQL, False),
    (M.genre_avg_rating_exploded_job, M.GENRE_AVG_RATING_SQL, False),
    (M.genre_avg_rating_premerged_job, M.GENRE_AVG_RATING_SQL, False),
    (M.genre_rating_totals_job, M.GENRE_RATING_TOTALS_SQL, False),
    (M.genre_movie_counts_job, M.GENRE_MOVIE_COUNTS_SQL, False),
    (M.movie_genres_job, M.MOVIE_GENRES_SQL, False),
    (M.movies_ingest_job, M.MOVIES_INGEST_SQL, False),
    (M.movie_rating_state_job, M.MOVIE_RATING_STATE_SQL, False),
    (M.movie_avg_rating_job, M.MOVIE_AVG_RATING_SQL, False),
    (M.ratings_ingest_job, M.RATINGS_INGEST_SQL, False),
    (M.ratings_validity_counts_job, M.RATINGS_VALIDITY_COUNTS_SQL, False),
    (M.title_avg_rating_job, M.TITLE_AVG_RATING_SQL, True),
    (M.title_avg_rating_first_rows_job, M.TITLE_AVG_RATING_FIRST_ROWS_SQL, True),
    (M.title_rating_positions_job, M.TITLE_RATING_POSITIONS_SQL, False),
    (M.movies_csv_roundtrip_job, M.MOVIES_CSV_ROUNDTRIP_SQL, False),
]


@pytest.mark.parametrize("job, sql, ordered", PARITY, ids=[p[0].__name__ for p in PARITY])
def test_parity_on_odd_tables(spark, odd, job, sql, ordered):
    assert_same(job(spark, odd), odd, sql, ordered=ordered)


@pytest.mark.parametrize("job, sql, ordered", PARITY[:4] + PARITY[11:12], ids=["genre", "exploded", "premerged", "totals", "title"])
def test_parity_on_medium_tables(spark, medium, job, sql, ordered):
    assert_same(job(spark, medium), medium, sql, ordered=ordered)


@pytest.fixture(scope="module")
def tiny(spark, tmp_path_factory):
    return write_movie_tables(spark, tmp_path_factory.mktemp("tiny"))


def test_genre_means_are_over_ratings_not_movies(spark, tiny):
    for job in (M.genre_avg_rating_job, M.genre_avg_rating_exploded_job, M.genre_avg_rating_premerged_job):
        got = {r["genre"]: r["avg_rating"] for r in job(spark, tiny).collect()}
        assert got == pytest.approx({"X": 3.0, "Y": 11 / 3, "Z": 1.5})


def test_genre_movie_counts(spark, tiny):
    got = {r["genre"]: r["n"] for r in M.genre_movie_counts_job(spark, tiny).collect()}
    assert got == {"W": 1, "X": 1, "Y": 2, "Z": 1}


def test_titles_merge_and_sort(spark, tiny):
    got = [tuple(r) for r in M.title_avg_rating_job(spark, tiny).collect()]
    assert got == [("Alpha", 2.5), ("Beta, The", 5.0)]
    first = [tuple(r) for r in M.title_avg_rating_first_rows(M.read_movies(spark, tiny), M.read_ratings(spark, tiny), 1).collect()]
    assert first == [(1, "Alpha", 2.5)]


def test_repeated_rows_and_items_count_again(spark, tmp_path):
    # made-up catalogue: a repeated row and a genre listed twice
    movies = [("1", "A (2000)", "X|X"), ("1", "A (2000)", "X|X"), ("2", "B (2001)", None), ("3", "C (2002)", "|")]
    ratings = [("u", "1", "4", None), ("u", "1", "4", None), ("u", "2", " 2.0", None), ("u", "01", "5", None), ("u", "3", "n/a", None)]
    folder = write_movie_tables(spark, tmp_path, movies, ratings)
    totals = {r["genre"]: (r["n"], r["rating_sum"]) for r in M.genre_rating_totals_job(spark, folder).collect()}
    assert totals == {"X": (8, 32.0), "": (1, 2.0)}
    counts = M.ratings_validity_counts_job(spark, folder).first().asDict()
    assert counts == {"n_rows": 5, "n_valid": 4, "n_invalid": 1, "n_matched": 3}
    ingest = {r["movie_id"]: r["genre_list"] for r in M.movies_ingest_job(spark, folder).collect()}
    assert ingest == {"1": ["X", "X"], "2": [""], "3": []}
    state = {r["movie_id"]: (r["n"], r["rating_sum"]) for r in M.movie_rating_state_job(spark, folder).collect()}
    assert state == {"1": (2, 8.0), "2": (1, 2.0), "01": (1, 5.0)}


def test_row_positions_are_gap_free_whatever_the_partitioning(spark, medium):
    from pyspark.sql import functions as F

    from kestrel.operators.relational import row_index

    means = M.title_avg_rating(M.read_movies(spark, medium), M.read_ratings(spark, medium))
    for parts in (1, 3, 16):
        indexed = row_index(means.repartition(parts), M.title_order(), out="idx")
        stats = indexed.agg(F.min("idx"), F.max("idx"), F.countDistinct("idx"), F.count(F.lit(1))).first()
        assert stats[0] == 0 and stats[1] == stats[3] - 1 and stats[2] == stats[3]


def test_flagship_plan_reduces_ratings_before_the_join(spark, medium):
    df = M.genre_avg_rating_job(spark, medium)
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "CartesianProduct" not in plan and "Python" not in plan
    # ratings are read with only the two columns the job needs
    assert "ReadSchema: struct<movie_id:string,rating:string>" in plan


def test_positions_within_groups_span_partitions(spark):
    from pyspark.sql import functions as F

    from kestrel.operators.relational import row_index

    # one group holds most rows, so it spans several sorted partitions
    df = spark.range(0, 5000).select(
        F.when(F.col("id") % 10 < 8, F.lit("hot")).otherwise(F.concat(F.lit("g"), (F.col("id") % 10).cast("string"))).alias("g"),
        F.col("id"),
    )
    indexed = row_index(df.repartition(8), [F.col("id").asc()], out="idx", partition_by=["g"])
    stats = {r["g"]: (r["lo"], r["hi"], r["n"], r["d"]) for r in indexed.groupBy("g").agg(
        F.min("idx").alias("lo"), F.max("idx").alias("hi"), F.count(F.lit(1)).alias("n"), F.countDistinct("idx").alias("d")
    ).collect()}
    for g, (lo, hi, n, d) in stats.items():
        assert lo == 0 and hi == n - 1 and d == n, g
    first = indexed.where("g = 'hot'").orderBy("idx").limit(3).select("id").collect()
    assert [r["id"] for r in first] == [0, 1, 2]
