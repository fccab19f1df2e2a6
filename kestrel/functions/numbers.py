"""Strict number parsing.

A plain decimal is an optional sign, digits, and optionally a point and digits, with
surrounding white space ignored ('4', '4.0', ' 3.5'). Text such as 'n/a', '-', 'NaN',
'4,5' or '1e3' is not a number here, although a bare cast would accept some of it.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_DECIMAL = r"^\s*[+-]?[0-9]+(\.[0-9]+)?\s*$"
_INTEGER = r"^\s*[+-]?[0-9]+\s*$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_plain_decimal(text: Column | str) -> Column:
    """True when ``text`` is a plain decimal number within the range of a double; false
    for null and for digits so many that the number would be infinite."""
    finite = F.abs(decimal_value(text)) < F.lit(float("inf"))
    return F.coalesce(_col(text).rlike(_DECIMAL) & finite, F.lit(False))


def parse_decimal(text: Column | str) -> Column:
    """The number in ``text`` as a double, or null when it is not a plain decimal."""
    text = _col(text)
    return F.when(is_plain_decimal(text), decimal_value(text))


def decimal_value(text: Column | str) -> Column:
    """The number in text already known to be a plain decimal, as a double (the
    cast itself ignores surrounding white space)."""
    return _col(text).try_cast("double")


def parse_int(text: Column | str) -> Column:
    """``text`` as an int when it is an optional sign and digits (white space around
    ignored) within int range, else null; the cast yields null on overflow."""
    text = _col(text)
    return F.when(text.rlike(_INTEGER), text.try_cast("int"))


def is_plain_integer(text: Column | str) -> Column:
    """True when ``text`` is an optional sign and digits that fit a 32-bit int."""
    return parse_int(text).isNotNull()
