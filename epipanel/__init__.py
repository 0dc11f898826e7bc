"""epipanel: a Spark-native engine for epidemiological surveillance panels.

The library loads daily case histories (national, state and municipal rows in
one table), resolves their dirty repeats, computes indicator cards and
regional summaries, checks data quality, and publishes results to catalog
tables, Parquet folders, message topics and search indexes.

Every transformation is a ``DataFrame -> DataFrame`` function built from
Spark's own operators so Catalyst can push filters, prune columns and plan
partial aggregation; jobs that read tables take their locations as
arguments.
"""

__all__ = ["schema"]
