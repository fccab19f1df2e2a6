"""Feature encoding: frequency-ranked category indices, one-hot vectors, assembly.

The index of a value is its 0-based rank by falling row count within its column,
ties by ascending value text (so '10' precedes '9'). The ranking is computed once
for all columns in a single aggregation over an unpivoted (column, value) view;
``fit_index`` fits the same ranking with ``StringIndexer`` (frequency order, ties
by value text) to transform rows, keeping the label lists in the JVM.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.feature import OneHotEncoder, StringIndexer, StringIndexerModel, VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kestrel.operators.relational import row_index


def value_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """``(column, value, n)``: rows holding each text value of each column."""
    pairs = F.explode(
        F.array(*[F.struct(F.lit(c).alias("column"), F.col(c).cast("string").alias("value")) for c in columns])
    )
    return df.select(pairs.alias("_p")).select("_p.*").groupBy("column", "value").agg(F.count(F.lit(1)).alias("n"))


def frequency_index(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """``(column, value, idx, n)``: the frequency rank of every value of every column.

    Ranks are gap-free positions within each column (``row_index``): the distinct
    values are sorted globally and spread over many tasks, so a column with a huge
    number of distinct values never lands in one task.
    """
    counts = value_counts(df, columns)
    ranked = row_index(counts, [F.col("n").desc(), F.col("value").asc()], out="idx", partition_by=["column"])
    return ranked.select("column", "value", F.col("idx").cast("double").alias("idx"), F.col("n").cast("long").alias("n"))


def with_frequency_index(df: DataFrame, index: DataFrame, columns: Sequence[str], suffix: str = "_idx") -> DataFrame:
    """Adds ``<column>_idx`` from an index table (see ``frequency_index``); null for a null or a value
    that the table lacks. The table is joined column by column, so a column with very many
    values needs no list on any single machine."""
    for c in columns:
        known = index.where(F.col("column") == c).select(F.col("value").alias("_value"), F.col("idx").alias(c + suffix))
        df = df.join(known, F.col(c).cast("string") == F.col("_value"), "left").drop("_value")
    return df


@dataclass
class FittedIndex:
    """A value-to-index mapping fitted by ``StringIndexer`` on the executors."""

    model: StringIndexerModel
    columns: list[str]

    def labels_of(self, column: str) -> list[str]:
        """Values of one column by index; only that column's list crosses to Python."""
        arrays = self.model._java_obj.labelsArray()
        return list(arrays[self.columns.index(column)])


def fit_index(df: DataFrame, columns: Sequence[str], suffix: str = "_idx") -> FittedIndex:
    """Frequency ranks of every value of ``columns`` (ties by value text), fitted in
    one aggregation by ``StringIndexer``; numeric columns are ranked by their text.
    The label lists stay in the JVM, and the output columns carry exact nominal
    metadata."""
    as_text = df.select([F.col(c).cast("string").alias(c) for c in columns])
    indexer = StringIndexer(
        inputCols=list(columns),
        outputCols=[c + suffix for c in columns],
        stringOrderType="frequencyDesc",
        handleInvalid="error",
    )
    return FittedIndex(indexer.fit(as_text), list(columns))


def transform_index(df: DataFrame, index: FittedIndex) -> DataFrame:
    """Adds the ``<column>_idx`` columns of a fitted index."""
    as_text = df.withColumns({c: F.col(c).cast("string") for c in index.columns if dict(df.dtypes)[c] != "string"})
    return index.model.transform(as_text)


def assemble(df: DataFrame, inputs: Sequence[str], out: str = "features") -> DataFrame:
    """Concatenates numeric and vector columns, in order, into one vector column."""
    return VectorAssembler(inputCols=list(inputs), outputCol=out, handleInvalid="error").transform(df)


def one_hot(df: DataFrame, index_columns: Sequence[str], suffix: str = "_vec") -> DataFrame:
    """One-hot vectors of size k-1 per index column (the last index is all zeros).

    The index columns come from ``transform_index``, whose metadata records each
    column's k values, so fitting the encoder reads no data and a part of the rows
    lacking the highest index still encodes with the full width.
    """
    encoder = OneHotEncoder(
        inputCols=list(index_columns), outputCols=[c + suffix for c in index_columns], dropLast=True
    )
    return encoder.fit(df).transform(df)
