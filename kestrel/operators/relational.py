"""Relational building blocks: exploding item lists, keyed totals and means, and
gap-free positions over a global order."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kestrel.session import ensure_checkpoint_dir


def explode_items(df: DataFrame, items: Column, out: str, position: str | None = None) -> DataFrame:
    """One row per item of the array ``items``, other columns repeated.

    Rows with an empty array produce nothing; duplicates within an array are kept.
    With ``position`` the 0-based item position is added as an int column.
    """
    if position is None:
        return df.select("*", F.explode(items).alias(out))
    return df.select("*", F.posexplode(items).alias(position, out))


def count_by(df: DataFrame, keys: Sequence[str], out: str = "n") -> DataFrame:
    """Rows per key. Partial counts are combined map-side before the shuffle, so a
    hot key costs one row per task, not one per occurrence."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(out))


def totals_by(df: DataFrame, keys: Sequence[str], value: str, n: str = "n", total: str = "total") -> DataFrame:
    """Mergeable (count, sum) state of ``value`` per key; nulls are not counted."""
    return df.groupBy(*keys).agg(F.count(value).alias(n), F.sum(value).alias(total))


def merge_totals(df: DataFrame, keys: Sequence[str], n: str = "n", total: str = "total") -> DataFrame:
    """Adds (count, sum) states of disjoint row sets per key."""
    return df.groupBy(*keys).agg(F.sum(n).alias(n), F.sum(total).alias(total))


def merge_means(df: DataFrame, keys: Sequence[str], mean: str, n: str, out: str) -> DataFrame:
    """Merges (mean, count) states per key into the count-weighted mean."""
    return df.groupBy(*keys).agg(
        (F.sum(F.col(mean) * F.col(n)) / F.sum(n)).alias(out), F.sum(n).alias(n)
    )


def first_rows(df: DataFrame, n: int, order_by: Sequence[Column], rank: str = "rank") -> DataFrame:
    """The first ``n`` rows of a total order, numbered 1..n.

    ``orderBy().limit()`` plans as a distributed top-k (each task keeps n rows), so
    the window that numbers them sees at most n rows.
    """
    top = df.orderBy(*order_by).limit(n)
    return top.select(F.row_number().over(Window.orderBy(*order_by)).alias(rank), "*")


def row_index(
    df: DataFrame, order_by: Sequence[Column], out: str = "idx", partition_by: Sequence[str] = ()
) -> DataFrame:
    """Adds the gap-free 0-based position of every row in a total order, counted
    within each ``partition_by`` group when one is given.

    A window would pull every row of an order (or of a group) into one task.
    Instead the rows are range-partitioned by a global sort on (group, order), the
    sorted partitions are checkpointed so that their ids are stable, and each row's
    position is its partition's offset (a prefix sum over per-partition counts, one
    number per partition) plus its place inside the partition. A group that spans
    many partitions stays spread over them; its first position is then subtracted.
    ``order_by`` must make the order total within a group for a repeatable result.
    """
    spark = df.sparkSession
    ensure_checkpoint_dir(spark)
    keys = [F.col(c).asc() for c in partition_by] + list(order_by)
    ordered = df.orderBy(*keys).select(
        "*",
        F.spark_partition_id().alias("_kestrel_part"),
        F.monotonically_increasing_id().alias("_kestrel_mono"),
    )
    ordered = ordered.checkpoint(eager=True)
    counts = ordered.groupBy("_kestrel_part").count().collect()
    offsets, running = [], 0
    for row in sorted(counts, key=lambda r: r["_kestrel_part"]):
        offsets.append((row["_kestrel_part"], running))
        running += row["count"]
    offset_df = spark.createDataFrame(offsets or [(0, 0)], "_kestrel_part int, _kestrel_offset long")
    inside = F.col("_kestrel_mono") - F.shiftleft(F.col("_kestrel_part").cast("long"), 33)
    placed = (
        ordered.join(F.broadcast(offset_df), "_kestrel_part")
        .withColumn(out, F.col("_kestrel_offset") + inside)
        .drop("_kestrel_part", "_kestrel_mono", "_kestrel_offset")
    )
    if not partition_by:
        return placed
    starts = placed.groupBy(*partition_by).agg(F.min(out).alias("_kestrel_start"))
    return (
        placed.join(starts, list(partition_by))
        .withColumn(out, F.col(out) - F.col("_kestrel_start"))
        .drop("_kestrel_start")
    )


def describe_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """``(column, n, mean, stddev, min, max)`` per numeric column, as numbers.

    One aggregation pass computes every statistic; the single result row is then
    unpivoted into one row per column. ``stddev`` is the sample deviation (divisor
    n - 1) and null below two values; nulls are ignored."""
    stats = df.agg(
        *[
            expr.alias(f"{c}__{name}")
            for c in columns
            for name, expr in [
                ("n", F.count(c)),
                ("mean", F.avg(c)),
                ("stddev", F.stddev_samp(c)),
                ("min", F.min(c)),
                ("max", F.max(c)),
            ]
        ]
    )
    rows = F.array(
        *[
            F.struct(
                F.lit(c).alias("column"),
                F.col(f"{c}__n").cast("long").alias("n"),
                F.col(f"{c}__mean").cast("double").alias("mean"),
                F.when(F.col(f"{c}__n") >= 2, F.col(f"{c}__stddev")).cast("double").alias("stddev"),
                F.col(f"{c}__min").cast("double").alias("min"),
                F.col(f"{c}__max").cast("double").alias("max"),
            )
            for c in columns
        ]
    )
    return stats.select(F.explode(rows).alias("_r")).select("_r.*")
