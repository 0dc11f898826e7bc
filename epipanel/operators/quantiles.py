"""Exact per-group quantiles without gathering a group into one task.

Values are range-partitioned by (group, value), so a group with a third of
all rows spreads over many partitions. Each row's rank within its group is
its position inside its partition plus the count of the group's values in
earlier partitions; those per-partition counts form a table of at most
(partitions + groups) rows. Only the rows at the needed ranks are kept, and
the quantile interpolates between them.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from epipanel.operators.resolve import null_safe_join
from epipanel.session import checkpoint_root


def rank_within_groups(df: DataFrame, groups: Sequence[str], value: str,
                       partitions: int | None = None) -> DataFrame:
    """Rows of (groups, value) with ``_rank``: 1-based position of value in its group's ascending order.

    Rows with a NULL value are dropped. The ranked rows are checkpointed so
    that the partition-dependent numbering is computed exactly once.
    """
    spark = df.sparkSession
    vals = df.select(*groups, value).where(F.col(value).isNotNull())
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ordered = vals.repartitionByRange(n, *groups, value).sortWithinPartitions(*groups, value)
    numbered = ordered.select(
        *groups, value,
        F.spark_partition_id().alias("_part"),
        F.monotonically_increasing_id().alias("_seq"),
    )
    checkpoint_root(spark)
    numbered = numbered.checkpoint(eager=True)
    per_part = numbered.groupBy("_part", *groups).agg(
        F.count(F.lit(1)).alias("_cnt"), F.min("_seq").alias("_first"))
    w = Window.partitionBy(*groups).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_part.withColumn("_before", F.coalesce(F.sum("_cnt").over(w), F.lit(0)))
    ranked = null_safe_join(numbered, offsets.select("_part", *groups, "_before", "_first"),
                            ["_part", *groups])
    return ranked.select(*groups, value,
                         (F.col("_before") + F.col("_seq") - F.col("_first") + 1).alias("_rank"))


def group_quantiles(df: DataFrame, groups: Sequence[str], value: str, probs: Sequence[float],
                    names: Sequence[str] | None = None, partitions: int | None = None) -> DataFrame:
    """Per group: ``n`` and each p-quantile, position 1 + p(n-1), linear between neighbours.

    Groups with no non-NULL value are absent.
    """
    names = list(names or [f"p{int(round(p * 100))}" for p in probs])
    ranked = rank_within_groups(df, groups, value, partitions)
    counts = ranked.groupBy(*groups).agg(F.max("_rank").alias("n"))
    targets = []
    for p, name in zip(probs, names):
        pos = F.lit(1.0) + F.lit(float(p)) * (F.col("n") - 1)
        targets.append(counts.select(*groups, "n", F.lit(name).alias("_q"),
                                     F.floor(pos).cast("long").alias("_lo"),
                                     F.ceil(pos).cast("long").alias("_hi"),
                                     (pos - F.floor(pos)).alias("_frac")))
    want = targets[0]
    for t in targets[1:]:
        want = want.unionByName(t)
    ends = want.select(*groups, "_q", F.col("_lo").alias("_rank"), F.lit("lo").alias("_end")).unionByName(
        want.select(*groups, "_q", F.col("_hi").alias("_rank"), F.lit("hi").alias("_end")))
    picked = null_safe_join(ranked, ends, [*groups, "_rank"])
    by_end = picked.groupBy(*groups, "_q").agg(
        F.max(F.when(F.col("_end") == "lo", F.col(value))).alias("_vlo"),
        F.max(F.when(F.col("_end") == "hi", F.col(value))).alias("_vhi"))
    with_frac = null_safe_join(by_end, want.select(*groups, "_q", "_frac", "n"), [*groups, "_q"])
    q = with_frac.withColumn("_v", F.col("_vlo") + F.col("_frac") * (F.col("_vhi") - F.col("_vlo")))
    out = q.groupBy(*groups).agg(F.max("n").alias("n"),
                                 *[F.max(F.when(F.col("_q") == nm, F.col("_v"))).alias(nm) for nm in names])
    return out.select(*groups, "n", *names)
