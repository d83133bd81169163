"""Predefined queries over a directory of the standard tables.

Each query is a function of ``(spark, data_dir)``. Where a query can be expressed in plain SQL, an
accompanying ``*_SQL`` constant holds the DuckDB equivalent, and the tests check that both return
the same result.
"""
