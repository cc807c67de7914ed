"""Predefined queries over a directory of Parquet tables.

Each query is a function that takes a Spark session and the directory and returns a DataFrame.
Queries that run a job write its output under a new path in the shared checkpoint directory, then
read it back and return it.

If a query can be expressed in SQL, the ``<NAME>_SQL`` constant next to it holds the DuckDB
equivalent. The tests compare each query's result against this reference SQL.
"""
