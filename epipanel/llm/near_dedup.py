"""Near-duplicate documents by SimHash, found through tables of distances to pivots."""

from __future__ import annotations

from itertools import combinations, repeat

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from epipanel.llm.components import connected_components
from epipanel.session import checkpoint_root

SEGMENTS = 4
PIVOTS = 9  # reference fingerprints; their distances on two segments tell most fingerprints apart


def shingle_fingerprint(text: str | None, words_per_shingle: int) -> int:
    """Majority vote of the shingles' XXH64 bits, as a signed 64-bit number.

    Words are separated by ASCII white space and A-Z is lower-cased. A text with fewer
    words than a shingle counts as one shingle; a text without words gives zero.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    if len(words) < words_per_shingle:
        shingles = [b" ".join(words)]
    else:
        shingles = map(b" ".join, zip(*(words[i:] for i in range(words_per_shingle))))
    hashes = np.array(list(map(xxhash.xxh64_intdigest, shingles, repeat(42))), dtype="<u8")
    votes = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(votes * 2 > len(hashes), bitorder="little").view("<i8")[0])


def fingerprints(documents: DataFrame, words_per_shingle: int = 3) -> DataFrame:
    """Columns ``doc_id`` and ``bits`` (the fingerprint as a long) of every document."""
    @F.pandas_udf("long")
    def of_text(texts: pd.Series) -> pd.Series:
        return pd.Series([shingle_fingerprint(x, words_per_shingle) for x in texts], dtype="int64")

    return documents.select("doc_id", of_text("text").alias("bits"))


def _pivot_distances(bits: Column, segment: int) -> Column:
    """Distances to every pivot over one segment of the fingerprint, packed five bits each."""
    width = 64 // SEGMENTS
    mask = (1 << width) - 1
    part = F.shiftrightunsigned(bits, segment * width).bitwiseAND(F.lit(mask))
    packed = F.lit(0).cast("long")
    for pivot in range(PIVOTS):
        reference = xxhash.xxh64_intdigest(f"pivot {pivot}") >> segment * width & mask
        distance = F.bit_count(part.bitwiseXOR(F.lit(reference))).cast("long")
        packed = packed.bitwiseOR(F.shiftleft(distance, 5 * pivot))
    return packed


def near_links(distinct_bits: DataFrame, max_distance: int = 2) -> DataFrame:
    """All pairs ``a`` < ``b`` of fingerprints that differ in at most ``max_distance`` bits.

    The distance table holds each fingerprint's distance to every pivot, segment by
    segment. A pair within the limit is equal on all but ``max_distance`` segments, so its
    coordinates differ by zero there: joining on those coordinates loses no pair. On the
    other segments a coordinate may differ by ``max_distance`` at most. Survivors are
    verified bit by bit inside the join, so only true links leave it.
    """
    if not 0 <= max_distance < SEGMENTS:
        raise ValueError(f"max_distance must be from 0 to {SEGMENTS - 1}")
    table = distinct_bits.select("bits", *[_pivot_distances(F.col("bits"), s).alias(f"d{s}") for s in range(SEGMENTS)])
    equal = list(combinations(range(SEGMENTS), SEGMENTS - max_distance))
    keyed = table.select("bits", F.explode(F.array(*[
        F.struct(F.lit(i).alias("choice"), F.xxhash64(F.lit(i), *[f"d{s}" for s in chosen]).alias("key"))
        for i, chosen in enumerate(equal)])).alias("k")).select("bits", "k.choice", "k.key")
    a, b = keyed.alias("a"), keyed.alias("b")
    coordinate_gap = F.greatest(*[
        F.abs(F.bit_count(F.col("a.bits").bitwiseXOR(F.lit(p))) - F.bit_count(F.col("b.bits").bitwiseXOR(F.lit(p))))
        for p in (np.array([xxhash.xxh64_intdigest(f"pivot {i}") for i in range(PIVOTS)], "u8").view("i8").tolist())])
    return (a.join(b, (F.col("a.key") == F.col("b.key")) & (F.col("a.choice") == F.col("b.choice"))
                   & (F.col("a.bits") < F.col("b.bits")) & (coordinate_gap <= max_distance)
                   & (F.bit_count(F.col("a.bits").bitwiseXOR(F.col("b.bits"))) <= max_distance))
            .select(F.col("a.bits").alias("a"), F.col("b.bits").alias("b")).distinct())


def near_duplicates(documents: DataFrame, words_per_shingle: int = 3, max_distance: int = 2) -> DataFrame:
    """Component of every document under links between near fingerprints.

    Returns ``doc_id``, ``fingerprint`` (16 hex digits) and ``component_id``, the smallest
    doc_id reachable. Equal texts share a fingerprint and are compared once. NULL and
    empty texts have fingerprint zero and link like any other. Rows with a NULL doc_id
    keep their row; other columns are ignored.
    """
    checkpoint_root(documents.sparkSession)
    marked = fingerprints(documents, words_per_shingle).checkpoint()
    firsts = marked.groupBy("bits").agg(F.min("doc_id").alias("first_id"))
    parts = connected_components(near_links(firsts.select("bits"), max_distance))
    grouped = firsts.join(parts, firsts.bits == parts.node, "left").select(
        "bits", "first_id", F.coalesce("component", "bits").alias("component"))
    smallest = grouped.groupBy("component").agg(F.min("first_id").alias("component_id"))
    classes = grouped.join(smallest, "component").select("bits", "component_id")
    return marked.join(classes, "bits").select(
        "doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id")


def near_duplicate_classes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate class of every document: three-word shingles, two bits."""
    return near_duplicates(spark.read.parquet(f"{sf_dir}/documents.parquet"), 3, 2)
