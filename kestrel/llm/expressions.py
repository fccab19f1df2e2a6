"""Column expressions over word arrays that stay inside the JVM."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` applied to ``value``, which is computed once per row. Without the binding
    the optimizer may copy an expression to every place that names it, and a place inside
    a lambda is evaluated for every element."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def steps(n: Column) -> Column:
    """The int array 0, 1, ... n - 1; empty for n below 1."""
    return F.slice(F.sequence(F.lit(0), F.greatest(n, F.lit(0))), F.lit(1), F.greatest(n, F.lit(0)))


def words_between(text: Column, separators: str) -> Column:
    """The non-empty parts of ``text`` between runs of the characters in the class
    ``separators``; a null text has none."""
    return F.array_remove(F.split(F.coalesce(text.cast("string"), F.lit("")), f"[{separators}]+"), "")


def word_codes(words: Column) -> Column:
    """A 64-bit hash of each word."""
    return F.transform(words, lambda word: F.xxhash64(word))


def gram_hashes(codes: Column, size: int) -> Column:
    """A 64-bit hash of every run of ``size`` word codes, by its first word. ``codes`` should
    be bound by ``let``, since every element reads it."""
    return F.transform(steps(F.size(codes) - (size - 1)), lambda i: F.xxhash64(*(F.get(codes, i + k) for k in range(size))))
