"""Predefined jobs that run on a directory of retail Parquet tables.

Each takes ``(spark, data_dir)`` and returns a DataFrame. Jobs that write tables default to a new
scratch warehouse, isolating them from production layers. Those with reusable output, such as a
model or the catalog, also accept a target ``warehouse``. The ``*_sql`` modules provide independent
DuckDB reference queries that the tests compare each job against.
"""
