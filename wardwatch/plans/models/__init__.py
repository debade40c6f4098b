"""Models that train on rows before a cutoff and score the rows on or after it.

Training rows with identical features are pre-aggregated into one weighted row. This produces the
same fit without rescanning the source table on each iteration.
"""
