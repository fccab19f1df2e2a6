"""Incremental jobs on Structured Streaming.

Each job reads new Parquet files of an input table as a stream and keeps its
progress in a checkpoint folder, so a stopped job restarts where it left off.
Outputs are written per micro-batch into a folder named after the batch id with
overwrite semantics: when a batch is replayed after a failure, its output replaces
the earlier attempt instead of being appended twice.
"""
