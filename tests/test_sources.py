"""Readers for text, CSV with a header, LibSVM files and the range job."""

from __future__ import annotations

import pytest
from pyspark.sql import types as T

from kestrel.operators.relational import describe_columns
from kestrel.plans.ranges import doubled_range
from kestrel.plans.sparse import sparse_points_split
from kestrel.plans.tags import tag_token_counts
from kestrel.sources.lines import parse_libsvm, read_libsvm_file, read_text_lines


def test_doubled_range(spark):
    df = doubled_range(spark)
    stats = df.selectExpr("count(*)", "min(value)", "max(value)").first()
    assert tuple(stats) == (99_995, 12, 200_000)


def test_text_lines_feed_the_token_count(spark, tmp_path):
    # made-up tag export lines
    (tmp_path / "tags.txt").write_text("k1,a,b,a\nk2,,a,,\nno comma\n")
    lines = read_text_lines(spark, str(tmp_path / "tags.txt"))
    assert lines.select("line_id").distinct().count() == 3
    got = {r["token"]: r["n"] for r in tag_token_counts(lines).collect()}
    assert got == {"a": 3, "b": 1, "": 1}


def test_libsvm_file(spark, tmp_path):
    (tmp_path / "p.txt").write_text("1 1:5 3:7\n0 2:1\n")
    df = read_libsvm_file(spark, str(tmp_path / "p.txt"), 4)
    rows = sorted((r["label"], r["features"].size, list(r["features"].indices)) for r in df.collect())
    assert rows == [(0.0, 4, [1]), (1.0, 4, [0, 2])]


def test_describe_columns(spark):
    df = spark.createDataFrame([(1.0, None), (3.0, 2.0), (None, None)], "a double, b double")
    rows = {r["column"]: tuple(r)[1:] for r in describe_columns(df, ["a", "b"]).collect()}
    assert rows["a"] == (2, 2.0, 2 ** 0.5, 1.0, 3.0)
    assert rows["b"] == (1, 2.0, None, 2.0, 2.0)


def test_long_libsvm_lines_parse_and_malformed_ones_fail_the_split(spark):
    # lines made up for this test
    long = "1 " + " ".join(f"{i}:1" for i in range(1, 20_001))
    lines = spark.createDataFrame([(1, long)], "point_id long, line string")
    assert parse_libsvm(lines, 20_000).selectExpr("size(indices)").first()[0] == 20_000
    broken = parse_libsvm(spark.createDataFrame([(2, "1 5:x")], "point_id long, line string"), 692)
    with pytest.raises(Exception, match="malformed LibSVM line 2"):
        sparse_points_split(broken).collect()
