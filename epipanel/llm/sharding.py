"""Even shards that never separate equal texts, cut at the smallest feasible capacity."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window

from epipanel.llm.ordering import rank_within
from epipanel.session import checkpoint_root

TRIALS = 32  # capacities tried in each pass of the search


def _cuts(ends: DataFrame, capacities: list[int], shards: int, total: int) -> list[list[int]]:
    """Greedy shard ends for each capacity: every shard takes whole groups while they fit."""
    found: list[list[int]] = [[0] for _ in capacities]
    for _ in range(shards):
        limits = [cuts[-1] + c for cuts, c in zip(found, capacities)]
        # only groups that end within reach are read: the table is sorted by end
        near = ends.where(F.col("end").between(min(x[-1] for x in found), max(limits)))
        # limits rise with the capacities; each group counts for the first limit that it fits
        below = F.size(F.filter(F.lit(limits), lambda x: x < F.col("end"))).alias("fits")
        last = {r.fits: r.end for r in near.groupBy(below).agg(F.max("end").alias("end")).collect()}
        reached = 0
        for i, cuts in enumerate(found):
            reached = max(reached, last.get(i, 0))
            cuts.append(max(cuts[-1], reached))
        if all(x[-1] == total for x in found):
            break
    return found


def balanced_cuts(ends: DataFrame, shards: int, total: int, largest: int) -> list[int]:
    """Ends of the shards at the smallest capacity for which ``shards`` shards hold everything.

    ``ends`` has the running total ``end`` after each group. The search narrows the range of
    capacities by trying evenly spaced ones at once, so each pass over the groups does
    the work of several halvings.
    """
    low, high = max(-(-total // shards), largest), -(-total // shards) + largest
    best = None
    while True:
        step = max(1, -(-(high - low) // TRIALS))
        capacities = sorted({*range(low, high, step), high})
        tried = _cuts(ends, capacities, shards, total)
        i = next(i for i, cuts in enumerate(tried) if cuts[-1] == total)
        best = tried[i]
        if i == 0 or capacities[i] - capacities[i - 1] == 1:
            return best[1:]
        low, high = capacities[i - 1] + 1, capacities[i]


def balanced_shards(documents: DataFrame, shards: int = 8) -> DataFrame:
    """Put every document into one of ``shards`` shards of nearly equal bytes.

    A document weighs its text's UTF-8 bytes plus one; a NULL text counts as an empty one. Equal texts form one
    group that is never separated; groups are ordered by text digest, and contiguous runs
    of them become shards. Returns ``doc_id``, ``size``, ``text_crc32``,
    ``shard`` and ``slot``, the gapless position in the shard. Other columns are ignored.
    """
    checkpoint_root(documents.sparkSession)
    text = F.coalesce("text", F.lit("")).cast("binary")
    sized = documents.select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32"),
        F.md5(text).alias("digest")).checkpoint()
    groups = (sized.groupBy("digest").agg(F.sum("size").alias("bytes"))
              .withColumn("part", F.substring("digest", 1, 3)))
    # at most 4,097 parts, so their running totals fit one task at any size
    parts = groups.groupBy("part").agg(F.sum("bytes").alias("part_bytes"), F.max("bytes").alias("largest"))
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.select("part", "largest", "part_bytes",
                         F.coalesce(F.sum("part_bytes").over(earlier), F.lit(0)).alias("start"))
    running = Window.partitionBy("part").orderBy("digest")
    ends = (groups.join(F.broadcast(parts.select("part", "start")), "part")
            .select("digest", (F.col("start") + F.sum("bytes").over(running)).alias("end")).checkpoint())
    whole = parts.agg(F.sum("part_bytes").alias("total"), F.max("largest").alias("largest")).first()
    lasts: list[str] = []
    if whole.total:
        cuts = balanced_cuts(ends, shards, whole.total, whole.largest)
        lasts = [r.digest for r in ends.where(F.col("end").isin(cuts[:-1])).orderBy("end").collect()]
    shard = F.lit(0)
    for last in lasts:
        shard = shard + (F.col("digest") > last).cast("int")
    placed = sized.select("doc_id", "size", "text_crc32", shard.cast("int").alias("shard"))
    return rank_within(placed, ["shard"], ["doc_id", "text_crc32"], "slot")


def document_shards(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All documents in eight shards of nearly equal bytes, equal texts together."""
    return balanced_shards(spark.read.parquet(f"{sf_dir}/documents.parquet"), 8).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))
