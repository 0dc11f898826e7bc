"""Query plans: each builds a DataFrame from input DataFrames, plus a job that reads a dataset folder.

Jobs take ``(spark, base)`` where ``base`` is a folder holding the stored
tables (``case_panel``, ``landing_lines``, ``topic_messages``) as Parquet.
Constants ending in ``_SQL`` state the same result in DuckDB SQL over views
named after those tables; the tests compare the two.
"""
