"""Recall analytics on Spark.

Builds a one-row-per-event analysis table from product recall records and
computes the frequency tables, trends, distribution statistics, rank tests,
codebook and map tables of the standard recall analysis, all as Spark jobs.
"""

__version__ = "0.1.0"
