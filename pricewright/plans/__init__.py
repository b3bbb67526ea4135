"""Predefined reports over the shop's tables.

Every report takes a SparkSession and the directory containing the tables, and returns a DataFrame. Reports that also
write data accept an ``output`` path, which defaults to a scratch directory. The ``*_sql`` modules contain equivalent
DuckDB queries that the tests use as reference implementations.
"""
