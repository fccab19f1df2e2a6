"""kestrel: catalogue, rating and classic machine-learning jobs on Spark DataFrames.

Subpackages:

* ``sources``   readers and writers with declared schemas (Parquet tables, CSV, text,
                LibSVM and dense-vector lines)
* ``functions`` column expressions (item splitting, strict number parsing)
* ``operators`` reusable DataFrame operators (keyed aggregates, gap-free indexing,
                feature encoding, model fitting and evaluation)
* ``plans``     the end-to-end jobs, one function per job
* ``streaming`` incremental versions of the ingest and aggregate jobs
"""

__version__ = "0.1.0"
