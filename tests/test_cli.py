"""The command-line entry point writes result tables and reports."""

from __future__ import annotations

import json

from kestrel import cli


def test_genre_means_and_ingest(spark, small, tmp_path, capsys):
    cli.main(["genre_avg_rating", "--tables", small, "--output", str(tmp_path / "genre")])
    report = json.loads(capsys.readouterr().out.strip().splitlines()[-1])
    assert report["ratings_left_out_invalid"] > 0
    assert spark.read.parquet(str(tmp_path / "genre")).count() > 0
    cli.main(["ratings_ingest", "--table", f"ratings={small}/ratings.parquet", "--output", str(tmp_path / "r")])
    report = json.loads(capsys.readouterr().out.strip().splitlines()[-1])
    assert report["valid"] + report["quarantined"] == spark.read.parquet(f"{small}/ratings.parquet").count()


def test_token_counts_from_text(spark, tmp_path, capsys):
    # made-up tag export lines
    (tmp_path / "tags.txt").write_text("k,a,b\nk,a\n")
    cli.main(["tag_token_counts", "--text", str(tmp_path / "tags.txt"), "--output", str(tmp_path / "out")])
    got = {r["token"]: r["n"] for r in spark.read.parquet(str(tmp_path / "out")).collect()}
    assert got == {"a": 2, "b": 1}


def test_kmeans_report_from_text(spark, tmp_path, capsys):
    # point lines made up for this test: two pairs
    (tmp_path / "points.txt").write_text("5 1 -2\n7 1 -2 \n-40 8 3\n-40 8 7\n")
    cli.main(["vector_kmeans_report", "--text", str(tmp_path / "points.txt"), "--output", str(tmp_path / "km"),
              "--model", str(tmp_path / "model")])
    report = json.loads(capsys.readouterr().out.strip().splitlines()[-1])
    assert abs(report["cost"] - 10) < 1e-9
    sizes = [r["n"] for r in spark.read.parquet(str(tmp_path / "km")).orderBy("cluster").collect()]
    assert sizes == [2, 2]
