"""Batch jobs.

Every job takes a SparkSession and ``data``, either a directory of tables or a mapping from table name to
path, and returns its result as a DataFrame. Jobs that write data also take ``output``, which defaults to a
new directory under ``spark.checkpoint.dir``.

Each module has a companion ``<module>_sql`` with equivalent DuckDB queries that the tests use as a reference.
"""
