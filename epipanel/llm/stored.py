"""Store the steps of a long job in shared storage, so that each can free what it shuffled."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from epipanel.session import checkpoint_root

FREE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


@contextmanager
def stored_steps(spark: SparkSession) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """A function that writes a DataFrame to the checkpoint folder and reads it back.

    Meanwhile Spark deletes the shuffle files of every query as soon as it ends, so executors
    hold those of one step only. Later steps read stored tables and never need them. Build the
    job's result after the block: a DataFrame made inside would shuffle anew each time it is used.
    """
    folder, before, steps = f"{checkpoint_root(spark)}/steps-{uuid.uuid4().hex}", spark.conf.get(FREE_SHUFFLES), 0

    def store(step: DataFrame) -> DataFrame:
        nonlocal steps
        steps += 1
        step.write.parquet(f"{folder}/{steps}")
        return spark.read.schema(step.schema).parquet(f"{folder}/{steps}")

    spark.conf.set(FREE_SHUFFLES, "true")
    try:
        yield store
    finally:
        spark.conf.set(FREE_SHUFFLES, before)
