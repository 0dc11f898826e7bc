"""Gapless ranks within groups of any size, without one task per group."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def same_keys(left: DataFrame, right: DataFrame, keys: list[str]) -> Column:
    """Join condition on ``keys`` under which NULL equals NULL."""
    condition = F.lit(True)
    for key in keys:
        condition = condition & left[key].eqNullSafe(right[f"_{key}"])
    return condition


def rank_within(rows: DataFrame, keys: list[str], order: list[str], name: str) -> DataFrame:
    """Add ``name``: each row's position from 0 within its ``keys``, in a fixed pseudo-random order.

    Groups are cut into salted parts by a hash of ``order``; rows are numbered within
    their part, and the parts' counts give where each part starts. A group holding a
    third of all rows is thus spread over all tasks. Rows equal in ``order`` are
    interchangeable.
    """
    parts = max(int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")), 16) * 4
    salted = rows.withColumn("_part", F.pmod(F.xxhash64(F.lit("part"), *order), F.lit(parts)).cast("int"))
    counts = salted.groupBy(*keys, "_part").agg(F.count("*").alias("_n"))
    before = Window.partitionBy(*keys).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select(
        *[F.col(k).alias(f"_{k}") for k in [*keys, "_part"]],
        F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_start"))
    within = Window.partitionBy(*keys, "_part").orderBy(F.xxhash64(*order), *order)
    numbered = salted.withColumn("_at", F.row_number().over(within) - 1)
    return (numbered.join(starts, same_keys(numbered, starts, [*keys, "_part"]))
            .withColumn(name, (F.col("_start") + F.col("_at")).cast("long"))
            .select(*rows.columns, name))
