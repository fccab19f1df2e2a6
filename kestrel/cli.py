"""Command-line entry point: run one job over input tables and write its result.

    python -m kestrel.cli genre_avg_rating --tables /data/tables --output /out/genre_means
    python -m kestrel.cli genre_avg_rating --table movies=/data/movies.parquet \\
        --table ratings=/data/ratings.parquet --output /out/genre_means
    python -m kestrel.cli ratings_ingest --tables /data/tables --output /out/ratings
    python -m kestrel.cli tag_token_counts --text /data/tag_exports/ --output /out/token_counts
    python -m kestrel.cli vector_kmeans_report --text /data/points.txt --output /out/km --model /models/km
    python -m kestrel.cli bank_naive_bayes_report --tables /data --output /out/bank --model /models/bank
    python -m kestrel.cli bank_saved_model_scores --csv /data/new.csv --output /out/new --model /models/bank

Inputs are Parquet tables named after their role (``movies``, ``ratings``,
``tag_lines``, ``bank_contacts``, ``flower_measures``, ``ad_spend``,
``survey_responses``, ``libsvm_lines``, ``vector_lines``); ``--tables`` names a folder
of ``<name>.parquet`` tables and ``--table name=path`` points one table elsewhere.
Ingest jobs write ``valid`` and ``quarantine`` tables under the output folder;
report jobs also save their model (overwriting) and print their test metric.
"""

from __future__ import annotations

import argparse
import json
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from kestrel.session import DEFAULT_CONF, ensure_checkpoint_dir
from kestrel.plans import (
    advertising,
    bank,
    call_list,
    clusters,
    flowers,
    movies,
    ratings,
    recommender,
    similar,
    sparse,
    survey,
    tags,
)
from kestrel.sources import table_path, read_table, write_table
from kestrel.sources.lines import read_text_lines

#: Jobs that score CSV files with a saved model, see ``--model`` and ``--csv``.
CSV_SCORERS = {"bank_saved_model_scores": bank.score_bank_csv, "flower_saved_model_scores": flowers.score_flower_csv}

TableJob = Callable[[SparkSession, object], DataFrame]

TABLE_JOBS: dict[str, TableJob] = {
    "genre_avg_rating": movies.genre_avg_rating_job,
    "genre_avg_rating_exploded": movies.genre_avg_rating_exploded_job,
    "genre_avg_rating_premerged": movies.genre_avg_rating_premerged_job,
    "genre_rating_totals": movies.genre_rating_totals_job,
    "genre_movie_counts": movies.genre_movie_counts_job,
    "movie_genres": movies.movie_genres_job,
    "movies_ingest": movies.movies_ingest_job,
    "movie_rating_state": movies.movie_rating_state_job,
    "movie_avg_rating": movies.movie_avg_rating_job,
    "ratings_validity_counts": movies.ratings_validity_counts_job,
    "title_avg_rating": movies.title_avg_rating_job,
    "title_avg_rating_first_rows": movies.title_avg_rating_first_rows_job,
    "title_rating_positions": movies.title_rating_positions_job,
    "ratings_latest": ratings.ratings_latest_job,
    "genre_top_movies": ratings.genre_top_movies_job,
    "genre_rating_trend": ratings.genre_rating_trend_job,
    "rating_past_features": ratings.rating_past_features_job,
    "movie_recommendations": recommender.movie_recommendations_job,
    "similar_movies": similar.similar_movies_job,
    "tag_associations": tags.tag_associations_job,
    "tag_line_tokens": tags.tag_line_tokens_job,
    "tag_token_counts": tags.tag_token_counts_job,
    "approx_tag_distinct_tokens": tags.approx_tag_distinct_tokens_job,
    "bank_column_indices": bank.bank_column_indices_job,
    "bank_indexed_features": bank.bank_indexed_features_job,
    "bank_naive_bayes_model": bank.bank_naive_bayes_model_job,
    "bank_naive_bayes_scores": bank.bank_naive_bayes_scores_job,
    "bank_naive_bayes_auc": bank.bank_naive_bayes_auc_job,
    "bank_confusion_matrix": bank.bank_confusion_matrix_job,
    "flower_species_index": flowers.flower_species_index_job,
    "flower_describe": flowers.flower_describe_job,
    "flower_naive_bayes_model": flowers.flower_naive_bayes_model_job,
    "flower_naive_bayes_scores": flowers.flower_naive_bayes_scores_job,
    "flower_confusion_matrix": flowers.flower_confusion_matrix_job,
    "libsvm_points_ingest": sparse.libsvm_points_ingest_job,
    "sparse_points_split": sparse.sparse_points_split_job,
    "sparse_naive_bayes_model": sparse.sparse_naive_bayes_model_job,
    "sparse_naive_bayes_scores": sparse.sparse_naive_bayes_scores_job,
    "vector_points_ingest": clusters.vector_points_ingest_job,
    "ad_spend_ols_fit": advertising.ad_spend_ols_fit_job,
    "ad_spend_ols_r2": advertising.ad_spend_ols_r2_job,
    "ad_spend_ols_predictions": advertising.ad_spend_ols_predictions_job,
    "ad_spend_ridge_fit": advertising.ad_spend_ridge_fit_job,
    "ad_spend_elastic_net_fit": advertising.ad_spend_elastic_net_fit_job,
    "ad_spend_grid_scores": advertising.ad_spend_grid_scores_job,
    "ad_spend_regression_report": advertising.ad_spend_regression_report_job,
    "survey_category_index": survey.survey_category_index_job,
    "survey_one_hot_features": survey.survey_one_hot_features_job,
    "survey_tree_fit": survey.survey_tree_fit_job,
    "survey_tree_depth_scores": survey.survey_tree_depth_scores_job,
    "survey_tree_report": survey.survey_tree_report_job,
    "survey_confusion_matrix": survey.survey_confusion_matrix_job,
}


def _ratings_ingest(spark, tables, args) -> dict:
    raw = read_table(spark, tables, "ratings")
    write_table(movies.valid_ratings(raw), f"{args.output}/valid", args.format)
    write_table(movies.invalid_ratings(raw), f"{args.output}/quarantine", args.format)
    valid = spark.read.format(args.format).load(f"{args.output}/valid").count()
    quarantined = spark.read.format(args.format).load(f"{args.output}/quarantine").count()
    total = raw.count()
    if valid + quarantined != total:
        raise RuntimeError(f"{valid} valid + {quarantined} quarantined rows != {total} input rows")
    return {"valid": valid, "quarantined": quarantined}


def _rating_means(job):
    """A rating-mean job that also reports how many rating rows it left out."""

    def run(spark, tables, args) -> dict:
        write_table(job(spark, tables), args.output, args.format)
        counts = movies.ratings_validity_counts_job(spark, tables).first()
        return {"ratings_left_out_invalid": counts["n_invalid"], "ratings_unmatched": counts["n_valid"] - counts["n_matched"]}

    return run


def _rating_reports(spark, tables, args) -> dict:
    """Reads CSV files: --table movies=PATH --table ratings=PATH."""
    movies.write_rating_reports(spark, table_path(tables, "movies"), table_path(tables, "ratings"), args.output)
    return {}


def _tag_token_counts(spark, tables, args) -> dict:
    lines = read_text_lines(spark, args.text) if args.text else read_table(spark, tables, "tag_lines")
    write_table(tags.tag_token_counts(lines), args.output, args.format)
    return {}


def _bank_ingest(spark, tables, args) -> dict:
    raw = read_table(spark, tables, "bank_contacts")
    write_table(bank.bank_contacts_ingest(raw), f"{args.output}/valid", args.format)
    write_table(bank.bank_contacts_quarantine(raw), f"{args.output}/quarantine", args.format)
    return {}


def _bank_report(spark, tables, args) -> dict:
    raw = bank.read_bank_csv(spark, args.csv) if args.csv else read_table(spark, tables, "bank_contacts")
    report = bank.bank_naive_bayes_report(raw, args.model, seed=args.seed)
    write_table(report.rows, args.output, args.format)
    write_table(bank.bank_contacts_quarantine(raw), f"{args.output}_quarantine", args.format)
    return {"test_accuracy": report.accuracy, "model": report.model_path}


def _flower_report(spark, tables, args) -> dict:
    raw = flowers.read_flowers_csv(spark, args.csv) if args.csv else read_table(spark, tables, "flower_measures")
    report = flowers.flower_naive_bayes_report(raw, args.model, seed=args.seed)
    write_table(report.rows, args.output, args.format)
    write_table(report.summary, f"{args.output}_describe", args.format)
    return {"test_accuracy": report.accuracy, "model": report.model_path}


def _recommender_test(spark, tables, args) -> dict:
    write_table(recommender.movie_recommender_test_job(spark, tables), args.output, args.format)
    return {"root_mean_squared_error": recommender.root_mean_squared_error(spark.read.format(args.format).load(args.output))}


def _call_list(spark, tables, args) -> dict:
    write_table(call_list.bank_call_list_job(spark, tables), args.output, args.format)
    return {"area_under_roc": call_list.call_list_area(spark.read.format(args.format).load(args.output))}


def _csv_scores(spark, tables, args) -> dict:
    CSV_SCORERS[args.job](spark, args.model, args.csv, args.output)
    return {}


def _point_lines(spark, tables, args, table: str):
    """Point lines from text files (``--text``) or from the named lines table."""
    if args.text:
        return read_text_lines(spark, args.text).withColumnRenamed("line_id", "point_id")
    return read_table(spark, tables, table)


def _sparse_report(spark, tables, args) -> dict:
    points = sparse.libsvm_points_ingest(_point_lines(spark, tables, args, "libsvm_lines"))
    report = sparse.sparse_naive_bayes_report(points, args.model, seed=args.seed)
    write_table(report.rows, args.output, args.format)
    return {"test_accuracy": report.accuracy, "reload_agrees": report.reload_agrees, "model": report.model_path}


def _kmeans_report(spark, tables, args) -> dict:
    points = clusters.vector_points_ingest(_point_lines(spark, tables, args, "vector_lines"))
    report = clusters.vector_kmeans_report(points, args.model, seed=args.seed, overwrite=not args.keep_existing)
    write_table(report.rows, args.output, args.format)
    return {"cost": report.cost, "model": report.model_path}


RUNNERS = {
    "ratings_ingest": _ratings_ingest,
    "genre_avg_rating": _rating_means(movies.genre_avg_rating_job),
    "title_avg_rating": _rating_means(movies.title_avg_rating_job),
    "rating_reports_from_csv": _rating_reports,
    "movie_recommender_test": _recommender_test,
    "bank_call_list": _call_list,
    **dict.fromkeys(CSV_SCORERS, _csv_scores),
    "tag_token_counts": _tag_token_counts,
    "bank_contacts_ingest": _bank_ingest,
    "bank_naive_bayes_report": _bank_report,
    "flower_naive_bayes_report": _flower_report,
    "sparse_naive_bayes_report": _sparse_report,
    "vector_kmeans_report": _kmeans_report,
}


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="kestrel", description=__doc__, formatter_class=argparse.RawDescriptionHelpFormatter)
    parser.add_argument("job", choices=sorted(set(TABLE_JOBS) | set(RUNNERS)))
    parser.add_argument("--tables", help="folder of <name>.parquet input tables")
    parser.add_argument("--table", action="append", default=[], metavar="NAME=PATH", help="path of one input table")
    parser.add_argument("--output", required=True, help="where the result table is written")
    parser.add_argument("--format", default="parquet", help="output format (parquet, csv, json, ...)")
    parser.add_argument("--model", help="model folder for report jobs")
    parser.add_argument("--seed", type=int, default=1234)
    parser.add_argument("--keep-existing", action="store_true", help="fail instead of overwriting a saved model")
    parser.add_argument(
        "--text",
        help="read lines from text files instead of a table (tag_token_counts, vector_kmeans_report, "
        "sparse_naive_bayes_report)",
    )
    parser.add_argument(
        "--csv", help="read CSV files with a header (bank and flower reports, and scores by a saved --model)"
    )
    args = parser.parse_args(argv)

    overrides = dict(item.split("=", 1) for item in args.table)
    if overrides:
        names = ["movies", "ratings", "tag_lines", "bank_contacts", "flower_measures", "ad_spend",
                 "survey_responses", "libsvm_lines", "vector_lines"]
        tables = {n: overrides.get(n, f"{(args.tables or '.').rstrip('/')}/{n}.parquet") for n in names}
    else:
        tables = args.tables
    if tables is None and not args.text and not args.csv:
        parser.error("give --tables, --table or --csv")
    if args.job in CSV_SCORERS and not (args.model and args.csv):
        parser.error("scores by a saved model need --model and --csv")

    spark = SparkSession.builder.appName(f"kestrel-{args.job}").getOrCreate()
    for key, value in DEFAULT_CONF.items():
        if key.startswith("spark.sql."):
            spark.conf.set(key, value)
    ensure_checkpoint_dir(spark)
    if args.job in RUNNERS:
        if args.job.endswith("_report") and not args.model:
            parser.error("report jobs need --model")
        info = RUNNERS[args.job](spark, tables, args)
    else:
        write_table(TABLE_JOBS[args.job](spark, tables), args.output, args.format)
        info = {}
    print(json.dumps({"job": args.job, "output": args.output, **info}))


if __name__ == "__main__":
    main()
