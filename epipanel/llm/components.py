"""Connected components of a link table by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from epipanel.session import checkpoint_root


def connected_components(links: DataFrame) -> DataFrame:
    """Smallest reachable node of every linked node.

    ``links`` has columns ``a`` and ``b``; the result has ``node`` and ``component``.
    Each pass ties every node's neighbours to the smallest of them, first the larger
    neighbours, then the smaller ones, until the links are stars around each
    component's smallest node. Hubs are handled by a pre-aggregated minimum and a join,
    which adaptive execution can split. Each pass is checkpointed to shared storage.
    Links with a NULL end or between a node and itself say nothing and are left out.
    """
    checkpoint_root(links.sparkSession)
    now = (links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
           .where("a <> b and a is not null and b is not null").distinct().checkpoint())
    seen = None
    while True:
        both = now.unionByName(now.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        large = (both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
                 .distinct())
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).where("a <> b")
        now = small.unionByName(least.select("a", F.col("m").alias("b"))).distinct().checkpoint()
        state = now.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == seen:
            return now.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
                now.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
        seen = state
