"""Bounded reads of a message topic.

``read_topic`` reads a Kafka topic as a batch from the earliest retained
offset (the Kafka connector must be on the classpath; without it Spark
raises). Topics persisted as tables with the same record layout are read
with ``epipanel.sources.tables.read_topic_messages``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_topic(spark: SparkSession, servers: str, topic: str, starting: str = "earliest",
               ending: str = "latest", options: dict[str, str] | None = None) -> DataFrame:
    """Every retained message of ``topic`` between two offsets, as a batch."""
    reader = (spark.read.format("kafka")
              .option("kafka.bootstrap.servers", servers)
              .option("subscribe", topic)
              .option("startingOffsets", starting)
              .option("endingOffsets", ending))
    for k, v in (options or {}).items():
        reader = reader.option(k, v)
    return reader.load()


def stream_topic(spark: SparkSession, servers: str, topic: str, starting: str = "earliest",
                 options: dict[str, str] | None = None) -> DataFrame:
    """The topic as an unbounded stream from ``starting``; offsets are tracked by the checkpoint."""
    reader = (spark.readStream.format("kafka")
              .option("kafka.bootstrap.servers", servers)
              .option("subscribe", topic)
              .option("startingOffsets", starting)
              .option("failOnDataLoss", "true"))
    for k, v in (options or {}).items():
        reader = reader.option(k, v)
    return reader.load()
