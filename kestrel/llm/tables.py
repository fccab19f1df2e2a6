"""Reading the corpus tables: ``documents``, ``pages``, ``benchmark``, ``labels`` and
``conversations``, each ``<name>.parquet`` in a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kestrel.session import ensure_checkpoint_dir, work_path
from kestrel.sources import table_path


def corpus_table(spark: SparkSession, tables: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables, name))


def settled(df: DataFrame) -> DataFrame:
    """``df`` computed once and kept in the shared checkpoint folder, so that later
    steps neither repeat its work nor depend on any single executor."""
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` as a Parquet table in the shared checkpoint folder. Unlike ``settled`` rows it is
    compressed, and joins know its size when they are planned."""
    path = work_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
