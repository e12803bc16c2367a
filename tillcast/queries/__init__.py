"""Predefined reports and jobs over a directory of Parquet tables. Each takes ``(spark, data_dir)``.

Each ``<name>_sql`` module holds the DuckDB reference queries that the tests compare with ``<name>``.
"""
