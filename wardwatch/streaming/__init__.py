"""Structured Streaming versions of the merges and reports.

Corrections arrive weeks or years after the original rows, so the streams use no watermarks and
never drop late data. Small aggregates use Spark's state store. State that grows with the row count
is stored in a table partitioned by month, and each micro-batch reads only the affected partitions.
"""
