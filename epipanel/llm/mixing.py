"""Mix sources to target weights by fitting each source's word budget exactly."""

from __future__ import annotations

from collections.abc import Iterable

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from epipanel.llm.ordering import rank_within, same_keys
from epipanel.session import checkpoint_root

WEIGHTS = (3.0, 1.0, 2.0)
EXACT_WORDS = 4096  # the last words of a budget, fitted by dynamic programming


def source_targets(sizes: list[int], weights: Iterable[float], share: float, most: float) -> list[float]:
    """Split ``share`` of all words by weight; no source gets over ``most`` times its size.

    What a capped source can't take goes to the others by weight, until none is above its cap.
    """
    weights = list(weights)
    targets = [0.0] * len(sizes)
    free, rest = set(range(len(sizes))), share * sum(sizes)
    while free:
        unit = rest / sum(weights[i] for i in free)
        over = {i for i in free if weights[i] * unit > most * sizes[i]}
        if not over:
            for i in free:
                targets[i] = weights[i] * unit
            break
        for i in over:
            targets[i] = most * sizes[i]
            rest -= targets[i]
        free -= over
    return targets


def fit_budget(counts: dict[int, int], budget: int) -> dict[int, int]:
    """How many documents of each size to take so that their sizes sum to ``budget`` or just below.

    Every size first gives its proportional share, then larger sizes fill up until only
    ``EXACT_WORDS`` or so remain; a bounded-knapsack table over those finds the best sum.
    """
    counts = {size: n for size, n in counts.items() if size > 0}
    total = sum(size * n for size, n in counts.items())
    if budget >= total:
        return counts
    taken = {size: n * max(budget - EXACT_WORDS, 0) // total for size, n in counts.items()}
    left = budget - sum(size * n for size, n in taken.items())
    for size in sorted(counts, reverse=True):
        more = min(counts[size] - taken[size], max(left - EXACT_WORDS, 0) // size)
        taken[size] += more
        left -= more * size
    steps, sums, within = [], 1, (1 << left + 1) - 1  # bit s of sums: some choice adds up to s
    for size in sorted(counts):
        spare, batch = min(counts[size] - taken[size], left // size), 1
        while spare > 0:
            batch = min(batch, spare)
            steps.append((size, batch, sums))
            sums |= sums << size * batch & within
            spare -= batch
            batch *= 2
    at = sums.bit_length() - 1
    for size, batch, before in reversed(steps):
        if not before >> at & 1:
            taken[size] += batch
            at -= size * batch
    return taken


def seed_key(seed: int) -> Column:
    """Seeded order of documents."""
    return F.xxhash64(F.lit(seed), "doc_id", "text")


def mix_plan(documents: DataFrame, weights: tuple[float, ...] = WEIGHTS, share: float = 1.5, most: int = 2,
          seed: int = 42) -> DataFrame:
    """Choose how often each document enters a mix whose sources meet their target words.

    Sources are ordered by code point, NULL last, and take ``weights`` in turn; their number must
    suit the driver, the number of documents needn't. A source whose target exceeds its size
    repeats all its documents, then a seeded choice by size fills the remainder.
    Returns ``doc_id``, ``size`` (words; NULL text: 0), ``source_size``, ``target``, ``repeats`` and
    ``seed_key``, which tells rows with a repeated doc_id apart. Documents without words are never repeated and cost nothing.
    """
    checkpoint_root(documents.sparkSession)
    words = F.coalesce(F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")
    keys = documents.select("doc_id", "source", words.alias("_size"),
                            seed_key(seed).alias("seed_key")).checkpoint()
    sources = [(r.source, r.n) for r in keys.groupBy("source").agg(F.sum("_size").alias("n")).collect()]
    sources.sort(key=lambda x: (x[0] is None, (x[0] or "").encode("utf-8", "surrogatepass")))
    targets = source_targets([n for _, n in sources], [weights[i % len(weights)] for i in range(len(sources))],
                             share, most)
    spark = documents.sparkSession
    table = spark.createDataFrame(
        [(s, n, float(t), int(min(t // n, most)) if n else 0, round(t - min(t // n, most) * n) if n else 0)
         for (s, n), t in zip(sources, targets)],
        "_source string, source_size long, target double, whole int, budget long")
    lengths = keys.groupBy("source", "_size").count()
    lengths = lengths.join(F.broadcast(table), lengths.source.eqNullSafe(table._source))

    def plan(rows: pd.DataFrame) -> pd.DataFrame:
        taken = fit_budget(dict(zip(rows["_size"].tolist(), rows["count"].tolist())), int(rows["budget"].iloc[0]))
        return pd.DataFrame({"_source": rows["source"], "__size": rows["_size"],
                             "chosen": [taken.get(x, 0) for x in rows["_size"].tolist()],
                             **{c: rows[c] for c in ("source_size", "target", "whole")}})

    # one row per distinct length of a source
    chosen = lengths.groupBy("source").applyInPandas(
        plan, "_source string, __size long, chosen long, source_size long, target double, whole int")
    ranked = rank_within(keys, ["source", "_size"], ["seed_key", "doc_id"], "_rank")
    return ranked.join(chosen, same_keys(ranked, chosen, ["source", "_size"])).select(
        "doc_id", F.col("_size").alias("size"), "source_size", "target",
        (F.col("whole") + (F.col("_rank") < F.col("chosen")).cast("int")).alias("repeats"), "seed_key")


def mixed(documents: DataFrame, weights: tuple[float, ...] = WEIGHTS, share: float = 1.5, most: int = 2,
          seed: int = 42) -> DataFrame:
    """The mix itself: the input's rows and columns, each document as often as planned.

    Rows equal in doc_id and text share one decision.
    """
    plan = mix_plan(documents, weights, share, most, seed)
    often = plan.where("repeats > 0").groupBy(F.col("doc_id").alias("_id"), F.col("seed_key").alias("_key")).agg(
        F.max("repeats").alias("_repeats"))
    own = documents.columns
    return (documents.join(often, F.col("doc_id").eqNullSafe(F.col("_id")) & (seed_key(seed) == F.col("_key")))
            .select(*own, F.explode(F.sequence(F.lit(1), F.col("_repeats"))).alias("_copy")).drop("_copy"))


def source_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Words every document gives to a mix of 150% of the corpus, sources weighing 3, 1, 2 in turn."""
    return mix_plan(spark.read.parquet(f"{sf_dir}/documents.parquet")).select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.col("repeats")).alias("taken"))
