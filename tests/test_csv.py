"""CSV exports: catalogue round trip and the rating-record reader."""

from __future__ import annotations

import datetime

import pytest

from kestrel.plans import movies as M
from kestrel.sources.tables import MOVIES_SCHEMA
from tests.oracle import assert_same


def test_round_trip_keeps_awkward_titles(spark, tmp_path):
    # made-up catalogue rows with commas, quotes, a line break and spaces
    rows = [
        ("1", "Harbor, The (1998)", "Drama|Crime"),
        ("2", 'Say "Hi" (2001)', "Comedy|"),
        ("3", "Trailing space (1990) ", None),
        ("4", "Two\nlines (1980)", ""),
        ("5", "Señora (1978)", "(no genres listed)"),
        ("5", "Señora (1978)", "(no genres listed)"),
    ]
    movies = spark.createDataFrame(rows, MOVIES_SCHEMA)
    back = M.movies_csv_roundtrip(movies, str(tmp_path / "csv"))
    got = sorted((r["movie_id"], r["title"], r["genres"] or "") for r in back.collect())
    assert got == sorted((m, t, g or "") for m, t, g in rows)


def test_catalogue_round_trip_on_odd_tables(spark, odd):
    assert_same(M.movies_csv_roundtrip_job(spark, odd), odd, M.MOVIES_CSV_ROUNDTRIP_SQL)
