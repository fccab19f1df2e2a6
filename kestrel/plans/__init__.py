"""End-to-end jobs. Each module holds pure DataFrame-to-DataFrame functions plus a
``*_job(spark, tables)`` function per job that reads its input tables (a folder of
``<name>.parquet`` tables, or a mapping of table name to path) and returns the result."""
