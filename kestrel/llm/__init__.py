"""Operators that prepare a text corpus for training language models.

Every module holds one operator with its own interface (DataFrames in, DataFrames
out, settings as arguments) and a ``*_job(spark, tables)`` function that applies it
to a folder of tables."""
