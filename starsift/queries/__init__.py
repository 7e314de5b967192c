"""Predefined queries over a folder of input tables.

Each query takes ``(spark, folder)`` and returns a DataFrame. Queries that can be expressed in SQL
have an equivalent DuckDB statement defined next to them, and the tests compare the two results.
"""
