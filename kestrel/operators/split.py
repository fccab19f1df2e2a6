"""Repeatable random splits and fold numbers.

A row's side is decided by a hash of (seed, key), mapped to a uniform number in
[0, 1). The decision is independent per key, needs no shuffle, and gives the same
assignment however the table is partitioned or re-read, unlike ``randomSplit``,
whose result depends on partition layout and row order. Rows that repeat a key
(exact copies of one record) fall on the same side, except with
``with_test_flag_per_row``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_TWO_POW_53 = float(2**53)


def uniform_hash(key: Column | str, seed: int) -> Column:
    """A number in [0, 1) determined by ``seed`` and ``key``."""
    key = F.col(key) if isinstance(key, str) else key
    bits = F.shiftrightunsigned(F.xxhash64(F.lit(seed).cast("long"), key), 11)
    return bits.cast("double") / F.lit(_TWO_POW_53)


def test_flag(key: Column | str, test_weight: float, seed: int) -> Column:
    """True for rows assigned to the test part, with probability ``test_weight``."""
    return uniform_hash(key, seed) < F.lit(test_weight)


def with_test_flag(df: DataFrame, key: str, test_weight: float, seed: int, out: str = "in_test") -> DataFrame:
    return df.withColumn(out, test_flag(key, test_weight, seed))


def with_test_flag_per_row(df: DataFrame, key: str, test_weight: float, seed: int, out: str = "in_test") -> DataFrame:
    """Like ``with_test_flag``, but copies of a row with the same key are assigned independently:
    each copy's number is part of the hash."""
    numbered = df.withColumn("_copy", F.row_number().over(Window.partitionBy(key).orderBy(F.lit(0))))
    return numbered.withColumn(out, test_flag(F.struct(key, "_copy"), test_weight, seed)).drop("_copy")


def train_test_split(df: DataFrame, key: str, test_weight: float, seed: int) -> tuple[DataFrame, DataFrame]:
    """Disjoint (train, test) parts whose union is ``df``."""
    flag = test_flag(key, test_weight, seed)
    return df.where(~flag), df.where(flag)


def fold_number(key: Column | str, folds: int, seed: int) -> Column:
    """Fold 0..folds-1 for cross-validation, an int column usable as ``foldCol``."""
    return F.floor(uniform_hash(key, seed + 7919) * folds).cast("int")
