"""Predefined queries. Each takes a SparkSession and the input directory, and returns a DataFrame.

Queries that can be expressed in SQL have a ``.sql`` file of the same name next to their module. It
is written for DuckDB, independently of the Spark code, and the tests compare the two results.
"""
