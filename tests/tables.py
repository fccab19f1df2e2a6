"""Small hand-made tables for tests, written as Parquet into a test folder."""

from __future__ import annotations

import datetime

from kestrel.sources.tables import MOVIES_SCHEMA, RATINGS_SCHEMA

T0 = datetime.datetime(2020, 1, 1)

#: A tiny catalogue: titles shared by two ids, a quoted comma, an unrated movie.
MOVIES = [
    ("1", "Alpha", "X|Y"),
    ("2", "Beta, The", "Y"),
    ("3", "Alpha", "Z"),
    ("4", "Unrated", "W"),
]

#: Ratings, including one for a movie absent from the catalogue.
RATINGS = [
    ("u1", "1", "4.0", T0),
    ("u2", "1", "2.0", T0),
    ("u1", "2", "5.0", T0),
    ("u1", "3", "1.5", T0),
    ("u1", "9", "3.0", T0),
]


def write_movie_tables(spark, folder, movies=MOVIES, ratings=RATINGS):
    spark.createDataFrame(movies, MOVIES_SCHEMA).coalesce(1).write.mode("overwrite").parquet(f"{folder}/movies.parquet")
    spark.createDataFrame(ratings, RATINGS_SCHEMA).coalesce(1).write.mode("overwrite").parquet(f"{folder}/ratings.parquet")
    return str(folder)
