"""Stream sources and the available-now driver shared by the streaming jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

BATCH_COLUMN = "batch_id"


def _file_system(spark: SparkSession, path: str):
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def _is_file(spark: SparkSession, path: str) -> bool:
    fs, hpath = _file_system(spark, path)
    return fs.exists(hpath) and fs.getFileStatus(hpath).isFile()


def refuse_foreign_output(spark: SparkSession, checkpoint: str, *outputs: str) -> None:
    """Fails when a new checkpoint is about to write to an output that already exists.

    Batches are told apart by their number, and a new checkpoint counts from 0 again: its
    batches would replace those of the earlier one, or be taken for repeats of them."""
    fs, started = _file_system(spark, f"{checkpoint.rstrip('/')}/metadata")
    if fs.exists(started):
        return
    for output in outputs:
        fs, hpath = _file_system(spark, output)
        if fs.exists(hpath):
            raise ValueError(f"{output} was written with another checkpoint than {checkpoint}; use that one or a new output")


def stream_source(spark: SparkSession, path: str, schema: StructType, max_files_per_trigger: int | None = None) -> DataFrame:
    """New Parquet files under folder ``path`` as a stream. A single file is read by
    watching its folder for that file name only."""
    reader = spark.readStream.schema(schema).format("parquet")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if _is_file(spark, path):
        folder, _, name = path.rstrip("/").rpartition("/")
        return reader.option("pathGlobFilter", name).load(folder or "/")
    return reader.load(path)


def batch_path(root: str, batch_id: int) -> str:
    return f"{root.rstrip('/')}/{BATCH_COLUMN}={batch_id}"


def run_to_end(writer, checkpoint: str) -> StreamingQuery:
    """Start ``writer`` with a checkpoint, consume what is available, and wait."""
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    return query
