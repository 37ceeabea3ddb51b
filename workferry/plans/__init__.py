"""Migration jobs and reports.

Each package contains DataFrame transformations, a ``queries`` module whose ``(spark, data_dir)``
entry points run them on a directory of Parquet tables, and a ``duckdb_sql`` module with equivalent
SQL that the tests use as a reference implementation.
"""
