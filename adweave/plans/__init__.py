"""Batch queries.

Each query is a DataFrame transformation, followed by a ``*_query(spark, data_dir)`` wrapper that
runs it on the tables in a directory. The matching ``*_sql`` module contains equivalent DuckDB
SQL, which the tests use as a reference.
"""
