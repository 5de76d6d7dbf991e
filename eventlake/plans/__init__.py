"""Predefined queries. Each takes a SparkSession and a directory of extracts, and returns a DataFrame.

Queries that write data use a scratch lake and return the data read back from it. For queries with
exact results, `sql/NAME.sql` holds a DuckDB reference query, and the tests compare the two.
"""
