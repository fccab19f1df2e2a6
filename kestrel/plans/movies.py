"""Catalogue and rating jobs: ingest, per-movie state, genre and title means.

Data model. ``movies(movie_id, title, genres)`` is a catalogue whose rows may repeat
whole; ``genres`` is a pipe-separated list (see ``kestrel.functions.genre_items``).
``ratings(user_id, movie_id, rating, rated_at)`` holds ratings as text; a rating row
is valid when its text is a plain decimal number. Ids are matched as exact text, so
``'01'`` and ``' 1'`` never match ``'1'``.

Scale. Ratings outnumber catalogue rows by about 500 to 1 and a few movies hold a
large share of all ratings. Every job that joins ratings to the catalogue therefore
first reduces ratings to a (count, sum) state per movie id: the partial aggregate is
combined map-side, so a movie with a third of all ratings still ships only one row
per task into the shuffle, and the join then pairs two catalogue-sized inputs.
Whether that join broadcasts is left to adaptive execution, which compares the
measured size of each side with ``spark.sql.autoBroadcastJoinThreshold`` and falls
back to a sort-merge join when the catalogue is too large.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.functions import genre_items, is_plain_decimal
from kestrel.functions.numbers import decimal_value
from kestrel.operators.relational import (
    count_by,
    explode_items,
    first_rows,
    merge_means,
    row_index,
    totals_by,
)
from kestrel.session import work_path
from kestrel.sources import read_table
from kestrel.sources.csv import read_movies_csv, read_rating_records, write_csv_records

Tables = str | Mapping[str, str]


# --------------------------------------------------------------------------- readers


def read_movies(spark: SparkSession, tables: Tables) -> DataFrame:
    return read_table(spark, tables, "movies")


def read_ratings(spark: SparkSession, tables: Tables) -> DataFrame:
    return read_table(spark, tables, "ratings")


# --------------------------------------------------------------------------- ingest


def valid_ratings(ratings: DataFrame) -> DataFrame:
    """Valid rating rows with the rating as a double; repeats and late rows kept.

    The filter has already checked the text, so the projection only converts it."""
    return ratings.where(is_plain_decimal("rating")).select(
        "user_id", "movie_id", decimal_value("rating").alias("rating"), "rated_at"
    )


def invalid_ratings(ratings: DataFrame) -> DataFrame:
    """Rating rows whose rating is not a plain decimal, unchanged (the quarantine)."""
    return ratings.where(~is_plain_decimal("rating"))


def ratings_validity_counts(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """One row: all rating rows, valid ones, invalid ones and valid ones whose movie id
    is in the catalogue.

    Rating rows are first reduced to (rows, valid rows) per movie id, so a popular
    movie contributes one partial row per task; the catalogue's distinct ids are then
    left-joined as a flag, so each rating row counts once however often its movie
    row repeats."""
    per_movie = ratings.groupBy("movie_id").agg(
        F.count(F.lit(1)).alias("_rows"), F.count_if(is_plain_decimal("rating")).alias("_valid")
    )
    ids = movies.select("movie_id").distinct().withColumn("_in_catalogue", F.lit(True))
    flagged = per_movie.join(ids, "movie_id", "left")
    totals = flagged.agg(
        F.sum("_rows").alias("n_rows"),
        F.sum("_valid").alias("n_valid"),
        F.sum(F.when(F.col("_in_catalogue"), F.col("_valid")).otherwise(0)).alias("n_matched"),
    )
    return totals.select(
        F.coalesce("n_rows", F.lit(0)).cast("long").alias("n_rows"),
        F.coalesce("n_valid", F.lit(0)).cast("long").alias("n_valid"),
        F.coalesce(F.col("n_rows") - F.col("n_valid"), F.lit(0)).cast("long").alias("n_invalid"),
        F.coalesce("n_matched", F.lit(0)).cast("long").alias("n_matched"),
    )


def movies_ingest(movies: DataFrame) -> DataFrame:
    """One row per catalogue id with its genre items as a list.

    A repeated id always repeats its whole row, so any copy serves."""
    return movies.dropDuplicates(["movie_id"]).select(
        "movie_id", "title", genre_items("genres").alias("genre_list")
    )


def movie_genres(movies: DataFrame) -> DataFrame:
    """One row per genre item of every catalogue row, with its 0-based position."""
    items = movies.select("movie_id", genre_items("genres").alias("_items"))
    return explode_items(items, F.col("_items"), "genre", position="position").select(
        "movie_id", F.col("position").cast("int").alias("position"), "genre"
    )


# --------------------------------------------------------------------------- state


def movie_rating_state(ratings: DataFrame) -> DataFrame:
    """Mergeable per-movie state (n, rating_sum) over valid rows, keyed by the id text."""
    valid = ratings.where(is_plain_decimal("rating")).select("movie_id", decimal_value("rating").alias("rating"))
    state = totals_by(valid, ["movie_id"], "rating", n="n", total="rating_sum")
    return state.select("movie_id", F.col("n").cast("long").alias("n"), "rating_sum")


def genre_movie_counts(movies: DataFrame) -> DataFrame:
    """Genre item occurrences over all catalogue rows, repeats included."""
    exploded = explode_items(movies.select(genre_items("genres").alias("_items")), F.col("_items"), "genre")
    return count_by(exploded.select("genre"), ["genre"], out="n")


def genre_rating_totals(movies: DataFrame, ratings: DataFrame) -> DataFrame:
    """Per-genre (n, rating_sum) over every (movie row, genre item, valid rating) match.

    Ratings are reduced per movie before the join; each catalogue row then spreads
    its movie's state over its genre items (an item listed twice counts twice)."""
    state = movie_rating_state(ratings)
    rows = movies.select("movie_id", genre_items("genres").alias("_items"))
    matched = rows.join(state, "movie_id")
    per_genre = explode_items(matched, F.col("_items"), "genre")
    return per_genre.groupBy("genre").agg(
        F.sum("n").cast("long").alias("n"), F.sum("rating_sum").alias("rating_sum")
    )


def genre_avg_rating(movies: DataFrame, ratings: DataFrame) -> DataFrame:
    """Mean rating per genre: a mean over ratings, not over per-movie means."""
    totals = genre_rating_totals(movies, ratings)
    return totals.select("genre", (F.col("rating_sum") / F.col("n")).alias("avg_rating"))


def genre_avg_rating_exploded(movies: DataFrame, ratings: DataFrame) -> DataFrame:
    """The genre means computed by exploding the catalogue first.

    Catalogue rows become (movie_id, genre) pairs before any join, and each pair is
    matched with its movie's rating state: the choice for catalogues with many genres
    per movie, where the pairs rather than the catalogue rows are the join input.
    Ratings are still reduced per movie before the join, so popular movies cost one
    partial row per task.
    """
    items = movies.select("movie_id", genre_items("genres").alias("_items"))
    pairs = explode_items(items, F.col("_items"), "genre").select("movie_id", "genre")
    matched = pairs.join(movie_rating_state(ratings), "movie_id")
    return matched.groupBy("genre").agg((F.sum("rating_sum") / F.sum("n")).alias("avg_rating"))


def genre_avg_rating_premerged(movies: DataFrame, ratings: DataFrame) -> DataFrame:
    """The genre means merged from per-movie (mean, count) states, weighted by count."""
    state = movie_rating_state(ratings).select(
        "movie_id", (F.col("rating_sum") / F.col("n")).alias("movie_mean"), "n"
    )
    rows = movies.select("movie_id", genre_items("genres").alias("_items")).join(state, "movie_id")
    per_genre = explode_items(rows, F.col("_items"), "genre")
    return merge_means(per_genre, ["genre"], "movie_mean", "n", "avg_rating").select("genre", "avg_rating")


def movie_avg_rating(movies: DataFrame, ratings: DataFrame) -> DataFrame:
    """Rating count and mean per catalogue id; each id counts once."""
    catalogue = movies.dropDuplicates(["movie_id"]).select("movie_id", "title")
    state = movie_rating_state(ratings)
    return catalogue.join(state, "movie_id").select(
        "movie_id",
        "title",
        F.col("n").alias("n_ratings"),
        (F.col("rating_sum") / F.col("n")).alias("avg_rating"),
    )


def title_rating_totals(movies: DataFrame, ratings: DataFrame) -> DataFrame:
    """Per-title (n, rating_sum): ids sharing a title merge, repeated rows count again."""
    state = movie_rating_state(ratings)
    return (
        movies.select("movie_id", "title")
        .join(state, "movie_id")
        .groupBy("title")
        .agg(F.sum("n").alias("n"), F.sum("rating_sum").alias("rating_sum"))
    )


def title_order() -> list:
    """Ascending mean, ties by ascending title (byte order of UTF-8 is code-point order)."""
    return [F.col("avg_rating").asc(), F.col("title").asc()]


def title_avg_rating(movies: DataFrame, ratings: DataFrame) -> DataFrame:
    """Mean rating per title, ascending by mean, ties by title (code-point order)."""
    totals = title_rating_totals(movies, ratings)
    means = totals.select("title", (F.col("rating_sum") / F.col("n")).alias("avg_rating"))
    return means.orderBy(*title_order())


def title_avg_rating_first_rows(movies: DataFrame, ratings: DataFrame, n: int = 20) -> DataFrame:
    """The first ``n`` rows of the sorted per-title means, ranked from 1."""
    totals = title_rating_totals(movies, ratings)
    means = totals.select("title", (F.col("rating_sum") / F.col("n")).alias("avg_rating"))
    top = first_rows(means, n, title_order(), rank="rank")
    return top.select(F.col("rank").cast("int").alias("rank"), "title", "avg_rating")


def title_rating_positions(movies: DataFrame, ratings: DataFrame) -> DataFrame:
    """Every per-title mean with its gap-free 0-based position in the sorted order."""
    totals = title_rating_totals(movies, ratings)
    means = totals.select("title", (F.col("rating_sum") / F.col("n")).alias("avg_rating"))
    return row_index(means, title_order(), out="idx").select("idx", "title", "avg_rating")


def movies_csv_roundtrip(movies: DataFrame, folder: str) -> DataFrame:
    """Write the catalogue as headerless CSV files into ``folder`` and read them back
    with the declared schema: titles with commas or quotes come back whole."""
    write_csv_records(movies.select("movie_id", "title", "genres"), folder)
    return read_movies_csv(movies.sparkSession, folder)


# --------------------------------------------------------------------------- jobs over tables


def movies_csv_roundtrip_job(spark: SparkSession, tables: Tables) -> DataFrame:
    return movies_csv_roundtrip(read_movies(spark, tables), work_path(spark, "movies-csv"))



def ratings_ingest_job(spark: SparkSession, tables: Tables) -> DataFrame:
    return valid_ratings(read_ratings(spark, tables))


def ratings_validity_counts_job(spark: SparkSession, tables: Tables) -> DataFrame:
    return ratings_validity_counts(read_ratings(spark, tables), read_movies(spark, tables))


def movies_ingest_job(spark: SparkSession, tables: Tables) -> DataFrame:
    return movies_ingest(read_movies(spark, tables))


def movie_genres_job(spark: SparkSession, tables: Tables) -> DataFrame:
    return movie_genres(read_movies(spark, tables))


def movie_rating_state_job(spark: SparkSession, tables: Tables) -> DataFrame:
    return movie_rating_state(read_ratings(spark, tables))


def genre_movie_counts_job(spark: SparkSession, tables: Tables) -> DataFrame:
    return genre_movie_counts(read_movies(spark, tables))


def genre_rating_totals_job(spark: SparkSession, tables: Tables) -> DataFrame:
    return genre_rating_totals(read_movies(spark, tables), read_ratings(spark, tables))


def genre_avg_rating_job(spark: SparkSession, tables: Tables) -> DataFrame:
    return genre_avg_rating(read_movies(spark, tables), read_ratings(spark, tables))


def genre_avg_rating_exploded_job(spark: SparkSession, tables: Tables) -> DataFrame:
    return genre_avg_rating_exploded(read_movies(spark, tables), read_ratings(spark, tables))


def genre_avg_rating_premerged_job(spark: SparkSession, tables: Tables) -> DataFrame:
    return genre_avg_rating_premerged(read_movies(spark, tables), read_ratings(spark, tables))


def movie_avg_rating_job(spark: SparkSession, tables: Tables) -> DataFrame:
    return movie_avg_rating(read_movies(spark, tables), read_ratings(spark, tables))


def title_avg_rating_job(spark: SparkSession, tables: Tables) -> DataFrame:
    return title_avg_rating(read_movies(spark, tables), read_ratings(spark, tables))


def title_avg_rating_first_rows_job(spark: SparkSession, tables: Tables, n: int = 20) -> DataFrame:
    return title_avg_rating_first_rows(read_movies(spark, tables), read_ratings(spark, tables), n)


def title_rating_positions_job(spark: SparkSession, tables: Tables) -> DataFrame:
    return title_rating_positions(read_movies(spark, tables), read_ratings(spark, tables))


# --------------------------------------------------------------------------- DuckDB statements
# DuckDB statements for the jobs above, over views named after the input tables. The
# tests run each against DuckDB and compare with the Spark result.

_VALID_RATINGS = r"""
    SELECT user_id, movie_id,
           CAST(regexp_replace(rating, '^\s+|\s+$', '', 'g') AS DOUBLE) AS rating, rated_at
    FROM ratings
    WHERE rating IS NOT NULL AND regexp_full_match(rating, '\s*[+-]?[0-9]+(\.[0-9]+)?\s*')
"""

_GENRE_LISTS = r"""
    SELECT movie_id, title,
           CASE WHEN stripped = '' AND g <> '' THEN []::VARCHAR[]
                ELSE string_split(stripped, '|') END AS items
    FROM (SELECT movie_id, title, coalesce(genres, '') AS g,
                 regexp_replace(coalesce(genres, ''), '\|+$', '') AS stripped
          FROM movies)
"""

RATINGS_INGEST_SQL = _VALID_RATINGS

MOVIES_CSV_ROUNDTRIP_SQL = "SELECT movie_id, title, nullif(genres, '') AS genres FROM movies"

RATINGS_VALIDITY_COUNTS_SQL = rf"""
    SELECT count(*) AS n_rows,
           count(*) FILTER (WHERE ok) AS n_valid,
           count(*) FILTER (WHERE NOT ok) AS n_invalid,
           count(*) FILTER (WHERE ok AND movie_id IN (SELECT movie_id FROM movies)) AS n_matched
    FROM (SELECT movie_id,
                 coalesce(regexp_full_match(rating, '\s*[+-]?[0-9]+(\.[0-9]+)?\s*'), false) AS ok
          FROM ratings)
"""

MOVIES_INGEST_SQL = rf"""
    SELECT movie_id, any_value(title) AS title, any_value(items) AS genre_list
    FROM ({_GENRE_LISTS}) GROUP BY movie_id
"""

MOVIE_GENRES_SQL = rf"""
    SELECT movie_id, CAST(unnest(range(len(items))) AS INTEGER) AS position, unnest(items) AS genre
    FROM ({_GENRE_LISTS})
"""

MOVIE_RATING_STATE_SQL = rf"""
    SELECT movie_id, count(*) AS n, sum(rating) AS rating_sum FROM ({_VALID_RATINGS}) GROUP BY movie_id
"""

GENRE_MOVIE_COUNTS_SQL = rf"""
    SELECT genre, count(*) AS n FROM (SELECT unnest(items) AS genre FROM ({_GENRE_LISTS})) GROUP BY genre
"""

GENRE_RATING_TOTALS_SQL = rf"""
    SELECT g.genre, count(*) AS n, sum(r.rating) AS rating_sum
    FROM (SELECT movie_id, unnest(items) AS genre FROM ({_GENRE_LISTS})) g
    JOIN ({_VALID_RATINGS}) r ON g.movie_id = r.movie_id
    GROUP BY g.genre
"""

GENRE_AVG_RATING_SQL = rf"""
    SELECT genre, rating_sum / n AS avg_rating FROM ({GENRE_RATING_TOTALS_SQL})
"""

MOVIE_AVG_RATING_SQL = rf"""
    SELECT m.movie_id, m.title, count(*) AS n_ratings, avg(r.rating) AS avg_rating
    FROM (SELECT movie_id, any_value(title) AS title FROM movies GROUP BY movie_id) m
    JOIN ({_VALID_RATINGS}) r ON m.movie_id = r.movie_id
    GROUP BY m.movie_id, m.title
"""

TITLE_AVG_RATING_SQL = rf"""
    SELECT m.title, avg(r.rating) AS avg_rating
    FROM movies m JOIN ({_VALID_RATINGS}) r ON m.movie_id = r.movie_id
    GROUP BY m.title
    ORDER BY avg_rating, title
"""

TITLE_AVG_RATING_FIRST_ROWS_SQL = rf"""
    SELECT CAST(row_number() OVER (ORDER BY avg_rating, title) AS INTEGER) AS rank, title, avg_rating
    FROM ({TITLE_AVG_RATING_SQL})
    ORDER BY rank
    LIMIT 20
"""

TITLE_RATING_POSITIONS_SQL = rf"""
    SELECT row_number() OVER (ORDER BY avg_rating, title) - 1 AS idx, title, avg_rating
    FROM ({TITLE_AVG_RATING_SQL})
"""


# --------------------------------------------------------------------------- reports from CSV files


def rating_reports(movies: DataFrame, ratings: DataFrame) -> DataFrame:
    """``(report, name, n_ratings, avg_rating)``: the mean rating of every title (report
    'title') and of every genre (report 'genre'), with the ratings behind it."""
    totals = {"title": title_rating_totals(movies, ratings), "genre": genre_rating_totals(movies, ratings)}
    rows = [
        df.select(F.lit(name).alias("report"), F.col(name).alias("name"), F.col("n").cast("long").alias("n_ratings"),
                  (F.col("rating_sum") / F.col("n")).alias("avg_rating"))
        for name, df in totals.items()
    ]
    return rows[0].unionByName(rows[1])


def write_rating_reports(spark: SparkSession, movies_csv: str, ratings_csv: str, output: str) -> DataFrame:
    """Reads headerless CSV files of movies and ratings and writes under ``output``: the
    ``title`` report by ascending mean, the ``genre`` report, and the rating records without
    a valid rating, unchanged, as text in ``quarantine``. Returns both reports as written.

    The records are read and parsed once. A filter on parsed fields would parse a record again
    for each use of them, so the fields stay on the executors' disks until quarantine and reports
    are written, with the text of invalid records only."""
    unsorted = work_path(spark, "unsorted-reports")
    invalid = F.when(~is_plain_decimal("rating"), F.col("record")).alias("invalid")
    ratings = read_rating_records(spark, ratings_csv).select("movie_id", "rating", invalid).persist(StorageLevel.DISK_ONLY)
    # Both reports start from this state and find it here.
    state = movie_rating_state(ratings).persist(StorageLevel.DISK_ONLY)
    try:
        ratings.where("invalid IS NOT NULL").select("invalid").write.text(f"{output}/quarantine")
        rating_reports(read_movies_csv(spark, movies_csv), ratings).write.parquet(unsorted)
    finally:
        state.unpersist()
        ratings.unpersist()
    reports = spark.read.parquet(unsorted)
    by_mean = [F.col("avg_rating").asc(), F.col("name").asc()]
    for name in ("title", "genre"):
        reports.where(F.col("report") == name).orderBy(*by_mean).write.parquet(f"{output}/{name}")
    return spark.read.parquet(f"{output}/title", f"{output}/genre")


#: The same reports over the tables ``movies`` and ``ratings``.
RATING_REPORTS_SQL = r"""
WITH valid AS (
  SELECT movie_id, TRY_CAST(trim(rating) AS DOUBLE) AS rating FROM ratings
  WHERE regexp_full_match(rating, '\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\s*')
), state AS (SELECT movie_id, count(*) AS n, sum(rating) AS total FROM valid GROUP BY movie_id),
cut AS (
  SELECT movie_id, CASE WHEN coalesce(genres, '') = '' THEN [''] ELSE string_split(regexp_replace(genres, '\|+$', ''), '|') END AS items, genres
  FROM movies
), genre AS (SELECT movie_id, unnest(items) AS name FROM cut WHERE NOT regexp_full_match(coalesce(genres, ''), '\|+'))
SELECT 'title' AS report, title AS name, sum(n)::BIGINT AS n_ratings, sum(total) / sum(n) AS avg_rating
FROM movies JOIN state USING (movie_id) GROUP BY title
UNION ALL
SELECT 'genre', name, sum(n)::BIGINT, sum(total) / sum(n) FROM genre JOIN state USING (movie_id) GROUP BY name
"""
