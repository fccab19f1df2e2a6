"""Stored (key, n, rating_sum) totals that batches of ratings are merged into: per
movie for the rating-state upsert, per genre for the streaming genre means.

Layout under the store folder:

* ``state/version=<v>/``  full snapshots of the state table, one per applied batch
* ``commits/``            one row per applied batch: (batch_id, version)

Merging batch ``b`` writes snapshot ``v + 1`` = snapshot ``v`` plus the batch's
per-movie totals, then appends the commit row. A batch whose id is already
committed is skipped, so replaying a batch after a failure changes nothing; a
crash between the two writes leaves an uncommitted snapshot that the retry
overwrites. Readers only follow committed versions.

Each merge rewrites the totals, which are catalogue-sized (one row per movie id or
genre), not ratings-sized; the batch itself is reduced per movie before anything
else, with map-side partial aggregation absorbing popular movies.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from kestrel.operators.relational import merge_totals
from kestrel.plans.movies import movie_rating_state
from kestrel.session import work_path
from kestrel.sources.tables import RATINGS_SCHEMA, table_path
from kestrel.streaming.common import refuse_foreign_output, run_to_end, stream_source

COMMITS_DDL = "batch_id bigint, version bigint"

Tables = str | Mapping[str, str]


class TotalsStore:
    """Versioned (key, n, rating_sum) totals that batches are merged into, once each."""

    def __init__(self, spark: SparkSession, path: str, key: str):
        self.spark = spark
        self.path = path.rstrip("/")
        self.key = key
        self.ddl = f"{key} string, n bigint, rating_sum double"

    @property
    def _commits_path(self) -> str:
        return f"{self.path}/commits"

    def _snapshot_path(self, version: int) -> str:
        return f"{self.path}/state/version={version}"

    def commits(self) -> list[tuple[int, int]]:
        """(batch_id, version) of every applied batch; one small row per batch."""
        try:
            rows = self.spark.read.schema(COMMITS_DDL).parquet(self._commits_path).collect()
        except Exception as err:
            if "PATH_NOT_FOUND" in str(err) or "does not exist" in str(err):
                return []
            raise
        return [(r["batch_id"], r["version"]) for r in rows]

    def version(self) -> int:
        found = [v for _, v in self.commits()]
        return max(found) if found else 0

    def current(self) -> DataFrame:
        """The committed totals (empty before the first batch)."""
        version = self.version()
        if version == 0:
            return self.spark.createDataFrame([], self.ddl)
        return self.spark.read.schema(self.ddl).parquet(self._snapshot_path(version))

    def merge_totals(self, delta: DataFrame, batch_id: int) -> bool:
        """Add a batch's (key, n, rating_sum) totals; False when the batch was applied."""
        applied = self.commits()
        if any(b == batch_id for b, _ in applied):
            return False
        version = max((v for _, v in applied), default=0)
        stacked = self.current().unionByName(delta.select(self.key, F.col("n").cast("long").alias("n"), "rating_sum"))
        merged = merge_totals(stacked, [self.key], n="n", total="rating_sum")
        merged.write.mode("overwrite").parquet(self._snapshot_path(version + 1))
        commit = self.spark.createDataFrame([(int(batch_id), version + 1)], COMMITS_DDL)
        commit.coalesce(1).write.mode("append").parquet(self._commits_path)
        return True


class RatingStateStore(TotalsStore):
    """Per-movie (n, rating_sum) over valid ratings, merged from batches of raw rows."""

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path, "movie_id")

    def merge(self, ratings: DataFrame, batch_id: int) -> bool:
        """Merge a batch of raw rating rows; returns False when it was already applied."""
        return self.merge_totals(movie_rating_state(ratings), batch_id)


def start_rating_state_upsert(
    spark: SparkSession,
    source: str,
    store_path: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Merge every micro-batch of a ratings stream into the store (to the end of the
    available input, or continuously with ``available_now=False``). Streaming
    progress and the store's commit log together make a restart resume without loss
    or double counting."""
    refuse_foreign_output(spark, checkpoint, store_path)
    store = RatingStateStore(spark, store_path)

    def merge_batch(batch: DataFrame, batch_id: int) -> None:
        store.merge(batch, batch_id)

    stream = stream_source(spark, source, RATINGS_SCHEMA, max_files_per_trigger)
    writer = stream.writeStream.foreachBatch(merge_batch)
    if available_now:
        return run_to_end(writer, checkpoint)
    return writer.option("checkpointLocation", checkpoint).start()


def movie_rating_state_upsert_job(spark: SparkSession, tables: Tables) -> DataFrame:
    """Stream the whole ratings table through the store and return the merged state."""
    work = work_path(spark, "movie-rating-state-upsert")
    start_rating_state_upsert(spark, table_path(tables, "ratings"), f"{work}/store", f"{work}/checkpoint")
    return RatingStateStore(spark, f"{work}/store").current()
