"""Batch jobs, organized into one package per domain.

In each package, the transformation modules take and return DataFrames, ``jobs`` runs them on a
directory of Parquet tables, and ``sql`` provides DuckDB reference queries for the tests.
"""
