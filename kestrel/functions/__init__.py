"""Column expressions shared by the jobs. All are built from ``pyspark.sql.functions``
so they stay inside whole-stage code generation; none is a Python UDF."""

from kestrel.functions.numbers import is_plain_decimal, is_plain_integer, parse_decimal, parse_int
from kestrel.functions.text import genre_items, split_items, tag_tokens

__all__ = [
    "genre_items",
    "is_plain_decimal",
    "is_plain_integer",
    "parse_decimal",
    "parse_int",
    "split_items",
    "tag_tokens",
]
