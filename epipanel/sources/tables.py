"""Reading the stored Parquet tables of a dataset folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """One stored table of the folder ``base`` (``<base>/<name>.parquet``)."""
    return spark.read.parquet(table_path(base, name))


def read_panel(spark: SparkSession, base: str) -> DataFrame:
    """The stored case panel."""
    return read_table(spark, base, "case_panel")


def read_landing_lines(spark: SparkSession, base: str) -> DataFrame:
    """Raw lines of the landed extract files."""
    return read_table(spark, base, "landing_lines")


def read_topic_messages(spark: SparkSession, base: str) -> DataFrame:
    """A message topic that was read back and stored as a table."""
    return read_table(spark, base, "topic_messages")
