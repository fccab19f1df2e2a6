"""Splitting delimited text into items.

Items follow the JVM ``String.split`` rule the catalogue files were written for: the
text is cut at every separator and trailing empty items are dropped, so ``'a|b|'``
gives ``[a, b]``, ``'|'`` gives ``[]`` and ``''`` gives ``['']``. Spark SQL's
``split`` keeps trailing empty items, hence the explicit strip below.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def split_items(text: Column | str, sep: str) -> Column:
    """``array<string>`` of the items of ``text`` cut at the literal ``sep``.

    Trailing empty items are dropped; an empty text is one empty item, while a text
    made only of separators has no items. Null text gives null.
    """
    text = _col(text)
    quoted = re.escape(sep)
    # \z anchors at the very end; $ would also match before a final line break.
    stripped = F.regexp_replace(text, f"(?:{quoted})+\\z", "")
    parts = F.split(stripped, quoted, -1)
    only_separators = (stripped == F.lit("")) & (text != F.lit(""))
    return F.when(only_separators, F.array().cast("array<string>")).otherwise(parts)


def genre_items(genres: Column | str) -> Column:
    """Genre items of a catalogue row: null counts as '', split at every '|'."""
    return split_items(F.coalesce(_col(genres), F.lit("")), "|")


def tag_tokens(line: Column | str) -> Column:
    """Tokens of a tag line: comma items after the leading record key."""
    items = split_items(line, ",")
    return F.slice(items, 2, F.greatest(F.size(items) - 1, F.lit(0)))
