"""Predefined queries over a data directory. Each takes ``(spark, data_dir)`` and returns a DataFrame.

Queries that write tables or models also accept an ``output_dir``. By default they write to scratch space,
which lasts until the application ends. Where a query can be expressed in SQL, the matching ``_sql`` module
provides a DuckDB reference implementation, and the tests compare the two.
"""
