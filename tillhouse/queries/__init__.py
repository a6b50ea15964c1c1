"""Named queries over a dataset (see `sources.datasets`), each a function of (spark, dataset).

Queries that can be expressed in plain SQL have a reference SQL constant, written for DuckDB over
views named after the dataset's tables. Tests compare each query's result with its reference SQL.
"""
