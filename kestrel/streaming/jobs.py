"""Streaming ingest of ratings, running genre means and running tag-token counts.

Sources are folders (or single files) of Parquet rows read with a declared schema;
``max_files_per_trigger`` bounds the size of a micro-batch. ``run_to_end`` drives a
query with the available-now trigger: every file present at start is consumed in
bounded batches and the query then stops, which is how a scheduled incremental
job runs. A long-running deployment starts the same query with a processing-time
trigger instead.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from kestrel.functions import genre_items, tag_tokens
from kestrel.plans.movies import invalid_ratings, movie_rating_state, valid_ratings
from kestrel.session import work_path
from kestrel.sources.tables import RATINGS_SCHEMA, TAG_LINES_SCHEMA, read_table, table_path
from kestrel.streaming.common import BATCH_COLUMN, batch_path, refuse_foreign_output, run_to_end, stream_source
from kestrel.streaming.state import TotalsStore

Tables = str | Mapping[str, str]

#: Suffix of the sibling folder holding compacted token-count snapshots.
SNAPSHOT_SUFFIX = "_snapshots"

# --------------------------------------------------------------------------- ratings ingest


def start_ratings_ingest(
    spark: SparkSession,
    source: str,
    valid_path: str,
    quarantine_path: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Validate ratings as they arrive: valid rows (rating parsed to a double) go to
    ``valid_path`` and invalid rows, unchanged, to ``quarantine_path``. Late rows
    are kept; nothing is dropped for lateness."""

    refuse_foreign_output(spark, checkpoint, valid_path, quarantine_path)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        # Two filtered writes re-read the batch's files rather than caching the batch:
        # a Parquet re-read costs less than materialising a large batch in memory.
        valid_ratings(batch).write.mode("overwrite").parquet(batch_path(valid_path, batch_id))
        invalid_ratings(batch).write.mode("overwrite").parquet(batch_path(quarantine_path, batch_id))

    stream = stream_source(spark, source, RATINGS_SCHEMA, max_files_per_trigger)
    writer = stream.writeStream.foreachBatch(write_batch)
    if available_now:
        return run_to_end(writer, checkpoint)
    return writer.option("checkpointLocation", checkpoint).start()


def read_batches(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """All rows written by a batch-folder output, without the batch column."""
    return spark.read.schema(schema).parquet(path).drop(BATCH_COLUMN)


VALID_RATINGS_DDL = "user_id string, movie_id string, rating double, rated_at timestamp"


def read_valid_ratings(spark: SparkSession, path: str) -> DataFrame:
    return read_batches(spark, path, StructType.fromDDL(VALID_RATINGS_DDL))


# --------------------------------------------------------------------------- running genre means


def start_genre_avg_rating(
    spark: SparkSession,
    source: str,
    movies: DataFrame,
    out_path: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Keep per-genre (n, rating_sum) totals up to date as ratings arrive, and publish
    the updated table after every batch.

    Each micro-batch is reduced to a (count, sum) per movie first (map-side partial
    aggregation absorbs popular movies), joined to the fixed catalogue rows, spread
    over their genre items and merged into a versioned per-genre table under
    ``out_path`` (``kestrel.streaming.state.TotalsStore``). Streaming progress in
    ``checkpoint`` and the store's record of applied batch ids make a restart resume
    without loss or double counting. ``read_genre_avg_rating`` reads the latest
    published version."""
    refuse_foreign_output(spark, checkpoint, out_path)
    store = TotalsStore(spark, out_path, "genre")
    rows = movies.select("movie_id", genre_items("genres").alias("_items"))

    def merge_batch(batch: DataFrame, batch_id: int) -> None:
        per_movie = movie_rating_state(batch)
        per_genre = (
            rows.join(per_movie, "movie_id")
            .select(F.explode("_items").alias("genre"), "n", "rating_sum")
            .groupBy("genre")
            .agg(F.sum("n").alias("n"), F.sum("rating_sum").alias("rating_sum"))
        )
        store.merge_totals(per_genre, batch_id)

    stream = stream_source(spark, source, RATINGS_SCHEMA, max_files_per_trigger)
    writer = stream.writeStream.foreachBatch(merge_batch)
    if available_now:
        return run_to_end(writer, checkpoint)
    return writer.option("checkpointLocation", checkpoint).start()


def read_genre_avg_rating(spark: SparkSession, path: str) -> DataFrame:
    """The latest published genre means."""
    totals = TotalsStore(spark, path, "genre").current()
    return totals.select("genre", (F.col("rating_sum") / F.col("n")).alias("avg_rating"))


# --------------------------------------------------------------------------- running token counts


def start_tag_token_counts(
    spark: SparkSession,
    source: str,
    out_path: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Keep a running count per token as streaming state.

    In update mode each batch emits only the tokens whose count changed; they are
    written under the batch id, so a batch costs its own vocabulary, not the whole
    table. ``read_tag_token_counts`` reduces the batches to the latest count per
    token."""
    refuse_foreign_output(spark, checkpoint, out_path)
    lines = stream_source(spark, source, TAG_LINES_SCHEMA, max_files_per_trigger)
    counts = lines.select(F.explode(tag_tokens("line")).alias("token")).groupBy("token").agg(
        F.count(F.lit(1)).alias("n")
    )

    def write_changes(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(batch_path(out_path, batch_id))

    writer = counts.writeStream.outputMode("update").foreachBatch(write_changes)
    if available_now:
        return run_to_end(writer, checkpoint)
    return writer.option("checkpointLocation", checkpoint).start()


def _latest_snapshot(spark: SparkSession, path: str) -> int | None:
    """Batch id through which the newest compacted snapshot of ``path`` counts."""
    try:
        found = spark.read.parquet(f"{path.rstrip('/')}{SNAPSHOT_SUFFIX}").agg(F.max("through")).first()[0]
    except Exception as err:
        if "PATH_NOT_FOUND" in str(err) or "does not exist" in str(err):
            return None
        raise
    return found


def read_tag_token_counts(spark: SparkSession, path: str) -> DataFrame:
    """Latest count of every token: the newest compacted snapshot, updated by the
    batches written after it (one shuffle by token). Partition pruning on the batch
    id keeps older batches out of the scan, so reading costs the batches since the
    last compaction, not the whole history."""
    changes = spark.read.parquet(path)
    through = _latest_snapshot(spark, path)
    if through is None:
        return changes.groupBy("token").agg(F.max_by("n", BATCH_COLUMN).alias("n"))
    snapshot = (
        spark.read.parquet(f"{path.rstrip('/')}{SNAPSHOT_SUFFIX}")
        .where(F.col("through") == through)
        .select("token", "n", F.lit(through).cast("long").alias(BATCH_COLUMN))
    )
    recent = changes.where(F.col(BATCH_COLUMN) > through).select("token", "n", F.col(BATCH_COLUMN).cast("long"))
    return snapshot.unionByName(recent).groupBy("token").agg(F.max_by("n", BATCH_COLUMN).alias("n"))


def compact_tag_token_counts(spark: SparkSession, path: str) -> int:
    """Write the current counts as a snapshot through the newest written batch, into
    the sibling folder ``<path>_snapshots/through=<batch id>``; returns that id.

    Run it now and then on a long-running stream: later reads start from the
    snapshot. Batch outputs are left in place."""
    newest = spark.read.parquet(path).agg(F.max(BATCH_COLUMN)).first()[0]
    counts = read_tag_token_counts(spark, path)
    counts.write.mode("overwrite").parquet(f"{path.rstrip('/')}{SNAPSHOT_SUFFIX}/through={newest}")
    return int(newest)


# --------------------------------------------------------------------------- jobs over tables
# Each consumes the whole input table as a stream into a fresh work folder and
# returns the resulting table.


def ratings_ingest_stream_job(spark: SparkSession, tables: Tables) -> DataFrame:
    work = work_path(spark, "ratings-ingest-stream")
    start_ratings_ingest(
        spark, table_path(tables, "ratings"), f"{work}/valid", f"{work}/quarantine", f"{work}/checkpoint"
    )
    return read_valid_ratings(spark, f"{work}/valid")


def genre_avg_rating_stream_job(spark: SparkSession, tables: Tables) -> DataFrame:
    work = work_path(spark, "genre-avg-rating-stream")
    movies = read_table(spark, tables, "movies")
    start_genre_avg_rating(spark, table_path(tables, "ratings"), movies, f"{work}/out", f"{work}/checkpoint")
    return read_genre_avg_rating(spark, f"{work}/out")


def tag_token_counts_stream_job(spark: SparkSession, tables: Tables) -> DataFrame:
    work = work_path(spark, "tag-token-counts-stream")
    start_tag_token_counts(spark, table_path(tables, "tag_lines"), f"{work}/out", f"{work}/checkpoint")
    return read_tag_token_counts(spark, f"{work}/out")
