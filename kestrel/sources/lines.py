"""Parsers for raw text lines: dense space-separated points and LibSVM records.

Both parse with built-in expressions and higher-order functions, so a line never
leaves the JVM. A malformed line fails the job through ``raise_error`` rather than
being skipped: silently dropping training points would change every model.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

_NUMBER = r"[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?"


def _checked(ok: Column, value: Column, message: Column) -> Column:
    """``value`` where ``ok`` holds; otherwise the task fails with ``message``. The
    check rides on the value itself, so pruning cannot drop it while it is used."""
    return F.when(ok, value).otherwise(F.raise_error(message))


def parse_dense_points(lines: DataFrame, dims: int = 3, names: tuple[str, ...] = ("x", "y", "z")) -> DataFrame:
    """``(point_id, line)`` to one row per line with ``dims`` double coordinates.

    Trailing white space is trimmed; the numbers must be separated by single spaces.
    The whole line is checked by one regular expression, so no per-item lambda runs.
    """
    if len(names) != dims:
        raise ValueError("one name per dimension")
    text = F.regexp_replace("line", r"\s+\z", "")
    shape = "^" + " ".join([_NUMBER] * dims) + "$"
    staged = lines.select("point_id", F.split(text, " ", -1).alias("_parts"), text.rlike(shape).alias("_ok"))
    message = F.concat(F.lit("malformed point line "), F.col("point_id").cast("string"))
    coords = [
        _checked(F.col("_ok"), F.col("_parts")[i].cast("double"), message).alias(name)
        for i, name in enumerate(names)
    ]
    return staged.select("point_id", *coords)


def parse_libsvm(lines: DataFrame, num_features: int) -> DataFrame:
    """``(point_id, line)`` to ``(point_id, label, indices, values)`` sparse points.

    Blank lines are skipped. File indices start at 1 and must ascend strictly up to
    ``num_features``; ``indices`` are returned 0-based. The line's shape is checked
    by one regular expression and the pairs are pulled out with
    ``regexp_extract_all``, so parsing runs no per-pair lambda.
    """
    text = F.regexp_replace("line", r"^\s+|\s+$", "")
    kept = lines.select("point_id", text.alias("_text")).where(F.col("_text") != "")
    # The possessive repeat never goes back, so the stack doesn't grow with the line.
    shape = f"^{_NUMBER}(?: [0-9]+:{_NUMBER})*+$"
    idx = F.regexp_extract_all("_text", F.lit(r" ([0-9]+):"), 1).cast("array<int>")
    vals = F.regexp_extract_all("_text", F.lit(f":({_NUMBER})"), 1).cast("array<double>")
    staged = kept.select(
        "point_id",
        F.substring_index("_text", " ", 1).alias("_label"),
        F.col("_text").rlike(shape).alias("_shape"),
        idx.alias("_idx"),
        vals.alias("_vals"),
    )
    ascending = (F.col("_idx") == F.array_sort("_idx")) & (F.size(F.array_distinct("_idx")) == F.size("_idx"))
    in_range = (F.size("_idx") == 0) | ((F.array_min("_idx") >= 1) & (F.array_max("_idx") <= num_features))
    valid = staged.select("point_id", "_label", "_idx", "_vals", (F.col("_shape") & ascending & in_range).alias("_valid"))
    message = F.concat(F.lit("malformed LibSVM line "), F.col("point_id").cast("string"))
    # As a filter the check also runs for jobs that use nothing but the ids.
    return valid.where(_checked(F.col("_valid"), F.lit(True), message)).select(
        "point_id",
        F.col("_label").try_cast("double").alias("label"),
        F.transform("_idx", lambda i: i - 1).alias("indices"),
        F.col("_vals").alias("values"),
    )


def read_text_lines(spark: SparkSession, path: str) -> DataFrame:
    """Text files as ``(line_id, line)``, one row per line.

    ``line_id`` is unique but not consecutive (partition id and position), so no
    shuffle or single-task numbering is needed; use ``row_index`` when gap-free
    numbers are wanted."""
    return spark.read.text(path).select(
        F.monotonically_increasing_id().alias("line_id"), F.col("value").alias("line")
    )


def read_libsvm_file(spark: SparkSession, path: str, num_features: int) -> DataFrame:
    """LibSVM text files through Spark's ``libsvm`` source: ``(label, features)`` with
    sparse vectors of ``num_features`` slots (file indices start at 1)."""
    return spark.read.format("libsvm").option("numFeatures", str(num_features)).load(path)
