"""Dealing a corpus into shards of nearly equal size by longest processing time.

Rows of one group stay together. Groups are taken from the largest to the smallest, and
each goes to the shard that holds least so far."""

from __future__ import annotations

import heapq

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kestrel.llm.tables import corpus_table, settled

#: Groups below a thousandth of a shard are first gathered into this many piles by hash,
#: so that at most LARGE_PER_SHARD * shards + PILES sizes reach the driver.
PILES = 1 << 14
LARGE_PER_SHARD = 1000
#: Rows that are numbered together in one task.
CELL_ROWS = 50_000


def longest_first(sizes: list[tuple[int, object]], shards: int) -> list[tuple[object, int]]:
    """``(item, shard)`` for each ``(size, item)``: largest first, to the least loaded shard."""
    loads = [(0, shard) for shard in range(shards)]
    placed = []
    for size, item in sorted(sizes, key=lambda x: (-x[0], str(x[1]))):
        load, shard = heapq.heappop(loads)
        placed.append((item, shard))
        heapq.heappush(loads, (load + size, shard))
    return placed


def assign_shards(rows: DataFrame, size: str, group: str, order: list[str], shards: int) -> DataFrame:
    """``rows`` with ``shard`` (0 to ``shards`` - 1) and ``slot``, the gapless position from 0
    within the shard.

    ``size`` is a whole number per row; rows with an equal ``group`` (text; null is a group
    too) share a shard. ``order`` names columns that tell rows apart. The result depends on
    the rows alone, not on how they are partitioned. ``rows`` is read several times."""
    spark = rows.sparkSession
    keyed = rows.withColumn("_group", F.coalesce(F.col(group), F.lit("")))
    groups = keyed.groupBy("_group").agg(F.sum(size).alias("bytes"))
    total, count = keyed.agg(F.sum(size), F.count("*")).first()
    pile = F.pmod(F.xxhash64("_group"), F.lit(PILES)).cast("string")
    large = F.col("bytes") * LARGE_PER_SHARD * shards > F.lit(total or 0)
    item = F.when(large, F.concat(F.lit("group "), "_group")).otherwise(F.concat(F.lit("pile "), pile))
    sizes = groups.groupBy(item.alias("item")).agg(F.sum("bytes").alias("bytes")).collect()
    placed = longest_first([(r["bytes"], r["item"]) for r in sizes], shards)
    table = F.broadcast(spark.createDataFrame(placed or [("", 0)], "_item string, _shard int"))

    # A group that was placed by itself is found by name, any other by its pile.
    own = table.toDF("_own", "_own_shard")
    found = keyed.join(own, F.concat(F.lit("group "), "_group") == F.col("_own"), "left")
    found = found.join(table, F.concat(F.lit("pile "), pile) == F.col("_item"), "left")
    found = found.withColumn("shard", F.coalesce("_own_shard", "_shard")).drop("_own", "_own_shard", "_item", "_shard", "_group")
    return with_slots(found, "shard", order, max(1, -(-count // CELL_ROWS)))


def with_slots(rows: DataFrame, shard: str, order: list[str], cells: int) -> DataFrame:
    """Numbers the rows of each shard from 0. Rows are dealt into ``cells`` by a hash of
    ``order``, numbered within each cell, and moved up by what earlier cells hold."""
    celled = rows.withColumn("_cell", F.pmod(F.xxhash64(*order), F.lit(cells)))
    counts = celled.groupBy(shard, "_cell").agg(F.count("*").alias("_n"))
    before = Window.partitionBy(shard).orderBy("_cell").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(shard, "_cell", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before"))
    within = F.row_number().over(Window.partitionBy(shard, "_cell").orderBy(*order)) - 1
    numbered = celled.withColumn("_within", within).join(offsets, [shard, "_cell"])
    return numbered.withColumn("slot", F.col("_before") + F.col("_within")).drop("_cell", "_within", "_before")


def write_shards(docs: DataFrame, assigned: DataFrame, path: str, id_col: str = "doc_id") -> None:
    """Writes ``docs`` with one folder per shard, rows in the order of their slots."""
    joined = docs.join(assigned.select(id_col, "shard", "slot"), id_col)
    joined.repartitionByRange("shard", "slot").sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(path)


def text_sizes(docs: DataFrame, text: Column) -> DataFrame:
    """``(doc_id, size, text_crc32, text_digest)``: UTF-8 bytes plus one, so that empty texts
    count too; a null text has none."""
    data = F.coalesce(text.cast("string"), F.lit("")).cast("binary")
    return docs.select(
        "doc_id",
        (F.octet_length(data) + 1).cast("long").alias("size"),
        F.crc32(data).alias("text_crc32"),
        F.sha2(data, 256).alias("text_digest"),
    )


def document_shards_job(spark: SparkSession, tables: str, shards: int = 16) -> DataFrame:
    """A shard for every row of ``documents``: equal texts together, bytes nearly equal."""
    sizes = settled(text_sizes(corpus_table(spark, tables, "documents"), F.col("text")))
    placed = assign_shards(sizes, "size", "text_digest", ["doc_id"], shards)
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )
