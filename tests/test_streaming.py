"""Streaming jobs: the final result equals the batch job, and a restart after a stop
neither loses nor repeats rows."""

from __future__ import annotations

import os
import shutil

import pytest
from pyspark.sql import functions as F

from kestrel.plans import movies as M
from kestrel.plans import tags as G
from kestrel.sources import read_table
from kestrel.streaming import jobs as J
from kestrel.streaming.state import RatingStateStore, start_rating_state_upsert
from tests.oracle import rows_of


def _stage_parts(df, folder, parts):
    """Write ``df`` as ``parts`` Parquet files, in stored order, under ``folder``/incoming-k."""
    indexed = df.withColumn("_k", F.monotonically_increasing_id())
    bounds = indexed.agg(F.min("_k"), F.max("_k")).first()
    step = (bounds[1] - bounds[0]) // parts + 1
    paths = []
    for i in range(parts):
        lo = bounds[0] + i * step
        piece = indexed.where((F.col("_k") >= lo) & (F.col("_k") < lo + step)).drop("_k")
        path = os.path.join(folder, f"part-{i:03d}")
        piece.coalesce(1).write.mode("overwrite").parquet(path)
        paths.append(path)
    return paths


def _move_into(paths, source):
    """Let staged files arrive in the watched folder (copied, so parts can be reused)."""
    os.makedirs(source, exist_ok=True)
    for p in paths:
        for name in os.listdir(p):
            if name.endswith(".parquet"):
                shutil.copy(os.path.join(p, name), os.path.join(source, f"{os.path.basename(p)}-{name}"))


@pytest.fixture(scope="module")
def ratings_parts(spark, small, tmp_path_factory):
    base = str(tmp_path_factory.mktemp("ratings-parts"))
    return _stage_parts(read_table(spark, small, "ratings"), base, 4)


def test_ingest_stream_restart_gives_the_batch_result(spark, small, ratings_parts, tmp_path):
    source, out = str(tmp_path / "source"), str(tmp_path / "out")
    _move_into(ratings_parts[:2], source)
    args = (spark, source, f"{out}/valid", f"{out}/quarantine", f"{out}/checkpoint")
    J.start_ratings_ingest(*args, max_files_per_trigger=1)
    _move_into(ratings_parts[2:], source)
    J.start_ratings_ingest(*args, max_files_per_trigger=1)
    J.start_ratings_ingest(*args, max_files_per_trigger=1)
    got = sorted(rows_of(J.read_valid_ratings(spark, f"{out}/valid")), key=str)
    want = sorted(rows_of(M.ratings_ingest_job(spark, small)), key=str)
    assert got == want
    total = spark.read.parquet(f"{out}/valid").count() + spark.read.parquet(f"{out}/quarantine").count()
    assert total == read_table(spark, small, "ratings").count()


def test_genre_stream_restart_gives_the_batch_result(spark, small, ratings_parts, tmp_path):
    source, out = str(tmp_path / "source"), str(tmp_path / "out")
    movies = read_table(spark, small, "movies")
    _move_into(ratings_parts[:3], source)
    J.start_genre_avg_rating(spark, source, movies, f"{out}/table", f"{out}/checkpoint", max_files_per_trigger=2)
    _move_into(ratings_parts[3:], source)
    J.start_genre_avg_rating(spark, source, movies, f"{out}/table", f"{out}/checkpoint", max_files_per_trigger=2)
    got = dict(rows_of(J.read_genre_avg_rating(spark, f"{out}/table")))
    want = dict(rows_of(M.genre_avg_rating_job(spark, small)))
    assert got == want


def test_token_stream_gives_the_batch_counts(spark, small, tmp_path):
    parts = _stage_parts(read_table(spark, small, "tag_lines"), str(tmp_path / "parts"), 3)
    source, out = str(tmp_path / "source"), str(tmp_path / "out")
    _move_into(parts[:1], source)
    J.start_tag_token_counts(spark, source, f"{out}/counts", f"{out}/checkpoint", max_files_per_trigger=1)
    _move_into(parts[1:], source)
    J.start_tag_token_counts(spark, source, f"{out}/counts", f"{out}/checkpoint", max_files_per_trigger=1)
    got = dict(rows_of(J.read_tag_token_counts(spark, f"{out}/counts")))
    want = dict(rows_of(G.tag_token_counts_job(spark, small)))
    assert got == want


def test_upsert_ignores_a_repeated_batch(spark, small, ratings_parts, tmp_path):
    store = RatingStateStore(spark, str(tmp_path / "store"))
    batches = [spark.read.parquet(p) for p in ratings_parts]
    assert store.merge(batches[0], 0)
    assert store.merge(batches[1], 1)
    assert not store.merge(batches[1], 1)
    assert store.merge(batches[2], 2)
    assert store.merge(batches[3], 3)
    got = sorted(rows_of(store.current()))
    want = sorted(rows_of(M.movie_rating_state_job(spark, small)))
    assert got == want


def test_upsert_stream_resumes(spark, small, ratings_parts, tmp_path):
    source, store_path, ckpt = str(tmp_path / "source"), str(tmp_path / "store"), str(tmp_path / "ckpt")
    _move_into(ratings_parts[:2], source)
    start_rating_state_upsert(spark, source, store_path, ckpt, max_files_per_trigger=1)
    _move_into(ratings_parts[2:], source)
    start_rating_state_upsert(spark, source, store_path, ckpt, max_files_per_trigger=1)
    got = sorted(rows_of(RatingStateStore(spark, store_path).current()))
    want = sorted(rows_of(M.movie_rating_state_job(spark, small)))
    assert got == want


def test_store_recovers_from_a_crash_between_snapshot_and_commit(spark, tmp_path):
    from kestrel.streaming.state import TotalsStore

    store = TotalsStore(spark, str(tmp_path / "store"), "genre")
    first = spark.createDataFrame([("X", 2, 7.0), ("Y", 1, 4.0)], "genre string, n long, rating_sum double")
    second = spark.createDataFrame([("X", 1, 1.0)], "genre string, n long, rating_sum double")
    assert store.merge_totals(first, 0)
    # a crash after writing snapshot 2 but before recording batch 1: the snapshot
    # exists, the commit does not
    merged = store.current().unionByName(second).groupBy("genre").sum("n", "rating_sum")
    merged.toDF("genre", "n", "rating_sum").write.mode("overwrite").parquet(str(tmp_path / "store/state/version=2"))
    assert store.version() == 1
    assert store.merge_totals(second, 1)
    assert not store.merge_totals(second, 1)
    got = {r["genre"]: (r["n"], r["rating_sum"]) for r in store.current().collect()}
    assert got == {"X": (3, 8.0), "Y": (1, 4.0)}


def test_token_counts_compaction_keeps_the_counts(spark, small, tmp_path):
    parts = _stage_parts(read_table(spark, small, "tag_lines"), str(tmp_path / "parts"), 3)
    source, out = str(tmp_path / "source"), str(tmp_path / "out")
    _move_into(parts[:2], source)
    J.start_tag_token_counts(spark, source, f"{out}/counts", f"{out}/checkpoint", max_files_per_trigger=1)
    through = J.compact_tag_token_counts(spark, f"{out}/counts")
    assert through >= 0
    _move_into(parts[2:], source)
    J.start_tag_token_counts(spark, source, f"{out}/counts", f"{out}/checkpoint", max_files_per_trigger=1)
    got = dict(rows_of(J.read_tag_token_counts(spark, f"{out}/counts")))
    want = dict(rows_of(G.tag_token_counts_job(spark, small)))
    assert got == want


def test_continuous_genre_stream(spark, small, ratings_parts, tmp_path):
    source, out = str(tmp_path / "source"), str(tmp_path / "out")
    movies = read_table(spark, small, "movies")
    _move_into(ratings_parts, source)
    query = J.start_genre_avg_rating(
        spark, source, movies, f"{out}/table", f"{out}/checkpoint", max_files_per_trigger=2, available_now=False
    )
    try:
        query.processAllAvailable()
    finally:
        query.stop()
    got = dict(rows_of(J.read_genre_avg_rating(spark, f"{out}/table")))
    assert got == dict(rows_of(M.genre_avg_rating_job(spark, small)))


def test_a_new_checkpoint_cannot_write_over_earlier_output(spark, small, tmp_path):
    movies = spark.read.parquet(f"{small}/movies.parquet")
    ratings, tags = f"{small}/ratings.parquet", f"{small}/tag_lines.parquet"
    starts = {
        "ingest": lambda out, check: J.start_ratings_ingest(spark, ratings, out, f"{out}-quarantine", check),
        "genres": lambda out, check: J.start_genre_avg_rating(spark, ratings, movies, out, check),
        "tokens": lambda out, check: J.start_tag_token_counts(spark, tags, out, check),
        "state": lambda out, check: start_rating_state_upsert(spark, ratings, out, check),
    }
    for name, start in starts.items():
        out = str(tmp_path / name)
        start(out, f"{out}-first")
        start(out, f"{out}-first")
        with pytest.raises(ValueError, match="another checkpoint"):
            start(out, f"{out}-second")
