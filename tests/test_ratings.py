"""Jobs on current ratings and tag pairs against DuckDB, and their laws on small tables."""

from __future__ import annotations

import datetime
import re

import pytest
from kestrel.plans import tags as G


def rows(df):
    return sorted(map(repr, df.collect()))


def test_a_very_long_tag_line_counts_like_any_other(spark):
    long = "k," + ",".join(f"t{i}" for i in range(20_000)) + ",a,b"
    lines = [(0, long), *[(i, "k,a,b,a,") for i in range(1, 60)], *[(i, "k,a") for i in range(60, 100)], (100, "k,,"), (101, "")]
    found = G.tag_associations(spark.createDataFrame(lines, "line_id long, line string"), percent=2)
    assert sorted(map(tuple, found.collect())) == [("a", "b", 60, 0.6, 1.0), ("b", "a", 60, 1.0, 1.0)]
