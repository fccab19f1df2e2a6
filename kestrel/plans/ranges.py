"""The distributed range job: double the integers 1..n and keep those above a bound.

It reads no table; it exists as the smallest end-to-end check of a cluster (range,
projection, filter, sink) and is not part of the table jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def doubled_range(spark: SparkSession, n: int = 100_000, above: int = 10) -> DataFrame:
    """``value`` = 2 * i for i in 1..n (both ends included), keeping values > ``above``."""
    return spark.range(1, n + 1).select((F.col("id") * 2).alias("value")).where(F.col("value") > above)
