"""Connector-backed sources and sinks raise when their connector is missing; they never fall back."""

import pytest
from epipanel.sources.topic import read_topic


def _has(spark, fmt: str) -> bool:
    try:
        spark._jvm.org.apache.spark.sql.execution.datasources.DataSource.lookupDataSource(
            fmt, spark._jsparkSession.sessionState().conf())
        return True
    except Exception:
        return False


def test_kafka_read_raises_without_connector(spark):
    if _has(spark, "kafka"):
        pytest.skip("the Kafka connector is installed")
    with pytest.raises(Exception, match="(?i)kafka"):
        read_topic(spark, "localhost:9092", "topic-deaths-card")
