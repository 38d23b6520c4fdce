"""Named queries. Each takes a SparkSession and a data directory, transforms the input tables and returns a DataFrame.

Queries that write output use a new directory under ``spark.checkpoint.dir``; call the jobs directly to choose the
path. Queries that can be expressed in SQL are followed by a DuckDB reference query named ``<NAME>_SQL``. It is written
independently and as simply as possible, and the tests compare the two results.
"""
