"""Declared schemas of the input tables and the Parquet reader and writer."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

MOVIES_SCHEMA = T.StructType(
    [
        T.StructField("movie_id", T.StringType()),
        T.StructField("title", T.StringType()),
        T.StructField("genres", T.StringType()),
    ]
)

RATINGS_SCHEMA = T.StructType(
    [
        T.StructField("user_id", T.StringType()),
        T.StructField("movie_id", T.StringType()),
        T.StructField("rating", T.StringType()),
        T.StructField("rated_at", T.TimestampType()),
    ]
)

TAG_LINES_SCHEMA = T.StructType(
    [T.StructField("line_id", T.LongType()), T.StructField("line", T.StringType())]
)

#: Bank contact columns in file order; everything but the id arrives as text.
BANK_TEXT_COLUMNS = [
    "age", "job", "marital", "education", "default", "balance", "housing", "loan",
    "contact", "day", "month", "duration", "campaign", "pdays", "previous", "poutcome",
    "label",
]
BANK_CONTACTS_SCHEMA = T.StructType(
    [T.StructField("contact_id", T.LongType())]
    + [T.StructField(c, T.StringType()) for c in BANK_TEXT_COLUMNS]
)

FLOWER_MEASURE_COLUMNS = ["sepal_length", "sepal_width", "petal_length", "petal_width"]
FLOWER_MEASURES_SCHEMA = T.StructType(
    [T.StructField("sample_id", T.LongType())]
    + [T.StructField(c, T.DoubleType()) for c in FLOWER_MEASURE_COLUMNS]
    + [T.StructField("species", T.StringType())]
)

AD_CHANNELS = ["tv", "radio", "newspaper"]
AD_SPEND_SCHEMA = T.StructType(
    [T.StructField("market_id", T.LongType())]
    + [T.StructField(c, T.DoubleType()) for c in AD_CHANNELS + ["sales"]]
)

SURVEY_RESPONSES_SCHEMA = T.StructType(
    [
        T.StructField("response_id", T.LongType()),
        T.StructField("age_band", T.StringType()),
        T.StructField("education", T.StringType()),
        T.StructField("wants_more", T.StringType()),
        T.StructField("y", T.IntegerType()),
    ]
)

LIBSVM_LINES_SCHEMA = T.StructType(
    [T.StructField("point_id", T.LongType()), T.StructField("line", T.StringType())]
)

VECTOR_LINES_SCHEMA = T.StructType(
    [T.StructField("point_id", T.LongType()), T.StructField("line", T.StringType())]
)

SCHEMAS = {
    "movies": MOVIES_SCHEMA,
    "ratings": RATINGS_SCHEMA,
    "tag_lines": TAG_LINES_SCHEMA,
    "bank_contacts": BANK_CONTACTS_SCHEMA,
    "flower_measures": FLOWER_MEASURES_SCHEMA,
    "ad_spend": AD_SPEND_SCHEMA,
    "survey_responses": SURVEY_RESPONSES_SCHEMA,
    "libsvm_lines": LIBSVM_LINES_SCHEMA,
    "vector_lines": VECTOR_LINES_SCHEMA,
}


def table_path(folder: str | Mapping[str, str], name: str) -> str:
    """Location of table ``name``: ``<folder>/<name>.parquet``, or ``folder[name]`` when
    ``folder`` maps table names to their own paths."""
    if isinstance(folder, Mapping):
        return folder[name]
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str | Mapping[str, str], name: str) -> DataFrame:
    """Read table ``name`` with its declared schema (see ``table_path`` for ``folder``).

    Parquet column pruning and filter pushdown still apply: only the columns a job
    selects are decoded.
    """
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(folder, name))


def write_table(df: DataFrame, path: str, fmt: str = "parquet", mode: str = "overwrite") -> None:
    """Write every row of ``df`` as a table (the sink behind every job's output)."""
    df.write.format(fmt).mode(mode).save(path)
