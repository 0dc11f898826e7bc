"""Exact top-k search by inner product, accumulated term at a time."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

QUERY_BLOCK = 2048  # queries whose score arrays one task holds at a time
ROW_BLOCK = 8192  # rows that one task scores them against


def _matrix(vectors: pd.Series, width: int) -> np.ndarray:
    out = np.zeros((len(vectors), width), np.int64)
    for i, vector in enumerate(vectors):
        out[i, :len(vector)] = vector
    return out


def best_in_block(queries: pd.DataFrame, rows: pd.DataFrame, k: int) -> pd.DataFrame:
    """The ``k`` best rows of the block for each query, ties to the smaller id."""
    rows = rows.sort_values("vec_id")
    ids, own = rows["vec_id"].to_numpy(), queries["vec_id"].to_numpy()
    width = max(map(len, [*queries["terms"], *rows["terms"]]), default=0)
    postings, asked = _matrix(rows["terms"], width).T.copy(), _matrix(queries["terms"], width)
    found = []
    for at in range(0, len(own), 64):
        some = asked[at:at + 64]
        scores = np.zeros((len(some), len(ids)), np.int64)
        for term in range(width):
            holders = np.flatnonzero(postings[term])
            askers = np.flatnonzero(some[:, term])
            if len(holders) == len(ids) and len(askers) == len(some):
                scores += some[:, term, None] * postings[term]
            elif len(holders) and len(askers):
                scores[np.ix_(askers, holders)] += some[askers, term, None] * postings[term, holders]
        for i, line in enumerate(scores):
            other = np.flatnonzero(ids != own[at + i])
            values = line[other]
            if len(values) > k:
                least = np.partition(values, len(values) - k)[len(values) - k]
                above, equal = np.flatnonzero(values > least), np.flatnonzero(values == least)
                keep = np.concatenate([above, equal[:k - len(above)]])  # ids ascend, so ties go to the smaller
            else:
                keep = np.arange(len(values))
            found.append(pd.DataFrame({"query_id": own[at + i], "vec_id": ids[other[keep]], "score": values[keep]}))
    return pd.concat(found) if found else pd.DataFrame({"query_id": [], "vec_id": [], "score": []}).astype("int64")


def top_k(vectors: DataFrame, queries: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` rows of ``vectors`` with the highest integer inner product for each query.

    Both inputs have ``vec_id`` and ``terms`` (array of long; shorter arrays end in zeros). Queries
    and rows are dealt to blocks of bounded size, and every query block meets every row block
    in a task of its own. A row never matches a query with its own id. Rows with a NULL id
    or vector take no part, and rows that repeat an id count once.
    Returns ``query_id``, ``rank`` (from 1), ``vec_id`` and ``score``.
    """
    vectors, queries = (x.select("vec_id", "terms").dropna().dropDuplicates(["vec_id"]) for x in (vectors, queries))
    row_blocks = max(1, -(-vectors.count() // ROW_BLOCK))
    query_blocks = max(1, -(-queries.count() // QUERY_BLOCK))

    def dealt(rows: DataFrame, own: str, blocks: int, other: str, others: int) -> DataFrame:
        return (rows.withColumn(own, F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).cast("int"))
                .withColumn(other, F.explode(F.sequence(F.lit(0), F.lit(others - 1)))))

    left = dealt(queries, "q", query_blocks, "r", row_blocks).groupBy("q", "r")
    right = dealt(vectors, "r", row_blocks, "q", query_blocks).groupBy("q", "r")
    best = left.cogroup(right).applyInPandas(
        lambda a, b: best_in_block(a, b, k), "query_id long, vec_id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Five best matches of every embedding whose id is divisible by 50, over all embeddings."""
    embeddings = spark.read.parquet(f"{sf_dir}/embeddings.parquet")
    sound = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    whole = embeddings.where(sound).select(
        "vec_id", F.transform("embedding", lambda x: F.floor(x.cast("double") * 256)).alias("terms"))
    return top_k(whole, whole.where("vec_id % 50 = 0"), 5)
