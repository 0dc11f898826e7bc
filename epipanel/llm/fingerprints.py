"""SimHash fingerprints of whole texts, and a lookup of all fingerprints within a radius."""

from __future__ import annotations

from collections import Counter
from functools import lru_cache
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from epipanel.session import checkpoint_root


@lru_cache(maxsize=200_000)
def word_signs(term: str) -> bytes:
    """+1 or -1 for each bit of the term's hash."""
    bits = np.frombuffer(xxhash.xxh64_digest(term.encode("utf-8", "surrogatepass")), np.uint8)
    return (np.unpackbits(bits).astype(np.int8) * 2 - 1).tobytes()


def fingerprint(text: str | None) -> int:
    """Weighted vote of the text's words on 64 signed bits, as a signed number.

    A word weighs the logarithm of its count times its length: repeated function words
    would otherwise make all texts of a language alike. A text without words gives zero.
    """
    terms = Counter((text or "").lower().split())
    if not terms:
        return 0
    signs = np.frombuffer(b"".join(map(word_signs, terms)), np.int8).reshape(-1, 64)
    weights = np.log1p(np.fromiter(terms.values(), np.float32, len(terms)))
    weights *= np.fromiter(map(len, terms), np.float32, len(terms)).clip(max=16)
    return int(np.packbits(weights @ signs.astype(np.float32) > 0).view(">i8")[0])


@F.pandas_udf(LongType())
def text_fingerprint(texts: pd.Series) -> pd.Series:
    return pd.Series([fingerprint(x) for x in texts], dtype="int64")


def distance(a: Column, b: Column) -> Column:
    """Number of differing bits."""
    return F.bit_count(a.bitwiseXOR(b))


def _masks(radius: int, blocks: int) -> list[int]:
    """Bit masks, as signed numbers, of every choice of ``blocks - radius`` blocks."""
    edges = [round(64 * i / blocks) for i in range(blocks + 1)]
    masks = [sum(((1 << edges[i + 1] - edges[i]) - 1) << edges[i] for i in chosen)
             for chosen in combinations(range(blocks), blocks - radius)]
    return [m - (1 << 64) if m >> 63 else m for m in masks]


def _block_tables(rows: DataFrame, name: str, masks: list[int]) -> DataFrame:
    """One row per fingerprint and table, keyed by the table's blocks."""
    return rows.select(F.col("bits").alias(name), F.posexplode(F.array(*[
        F.col("bits").bitwiseAND(F.lit(m)) for m in masks])).alias(f"{name}_table", f"{name}_key"))


def _meet(a: str, b: str, radius: int, masks: list[int]) -> Column:
    """Join condition: within the radius, and in the first table that has the pair."""
    differing = F.col(a).bitwiseXOR(F.col(b))
    first = F.lit(len(masks))
    for i, mask in reversed(list(enumerate(masks))):
        first = F.when(differing.bitwiseAND(F.lit(mask)) == 0, i).otherwise(first)
    return ((F.col(f"{a}_table") == F.col(f"{b}_table")) & (F.col(f"{a}_key") == F.col(f"{b}_key"))
            & (F.bit_count(differing) <= radius) & (first == F.col(f"{a}_table")))


def within_radius(table: DataFrame, queries: DataFrame, radius: int = 3, blocks: int = 5) -> DataFrame:
    """All fingerprints of ``table`` within ``radius`` bits of each fingerprint of ``queries``.

    Both have one column ``bits`` of distinct numbers. Fingerprints are cut into ``blocks``
    blocks; a pair within the radius agrees on all but ``radius`` of them, so one table per
    choice of agreeing blocks, keyed by those blocks, holds every such pair. Returns
    ``query_bits``, ``bits`` and ``distance``.
    """
    masks = _masks(radius, blocks)
    return _block_tables(table, "t", masks).join(
        _block_tables(queries, "q", masks), _meet("t", "q", radius, masks)).select(
            F.col("q").alias("query_bits"), F.col("t").alias("bits"), distance(F.col("q"), F.col("t")).alias("distance"))


def near_pairs(table: DataFrame, radius: int = 3, blocks: int = 5) -> DataFrame:
    """All pairs ``a`` < ``b`` of the distinct fingerprints ``bits`` within ``radius`` bits, each once."""
    masks = _masks(radius, blocks)
    return _block_tables(table, "a", masks).join(
        _block_tables(table, "b", masks), (F.col("a") < F.col("b")) & _meet("a", "b", radius, masks)).select("a", "b")


def with_next_text(documents: DataFrame) -> DataFrame:
    """Every text with its fingerprint, and both of the next lower doc_id (after the lowest: the highest).

    Documents are dealt to ranges of doc_id; the highest document of each range is also
    the successor of the range above, so every range finds its neighbours by itself.
    """
    spark = documents.sparkSession
    parts = max(int(spark.conf.get("spark.sql.shuffle.partitions")), 8)
    texts = documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text"), text_fingerprint("text").alias("bits"))
    cuts = texts.agg(F.percentile_approx("doc_id", [i / parts for i in range(1, parts)], 100 * parts)).first()[0] or []
    cuts = sorted(set(cuts))
    # number of cuts at or below the doc_id; NULL ids come before all others
    place = F.coalesce(F.size(F.filter(F.array(*map(F.lit, cuts)), lambda c: c <= F.col("doc_id"))), F.lit(0)) \
        if cuts else F.lit(0)
    placed = texts.withColumn("part", F.when(F.col("doc_id").isNull(), 0).otherwise(place)).withColumn("own", F.lit(True))
    highest = {r.part: r.top for r in placed.groupBy("part").agg(F.max("doc_id").alias("top")).collect()}
    order = sorted(highest)
    # the range above each range; the highest document of all follows the lowest one
    above = {highest[p]: order[(i + 1) % len(order)] for i, p in enumerate(order) if highest[p] is not None}
    joints = spark.createDataFrame(list(above.items()), "doc_id long, part int") if above else None
    if joints is not None:
        ends = texts.where(F.col("doc_id").isin(list(above))).dropDuplicates(["doc_id"])
        placed = placed.unionByName(ends.join(F.broadcast(joints), "doc_id").withColumn("own", F.lit(False)))
    down = Window.partitionBy("part").orderBy(F.desc("own"), F.desc_nulls_last("doc_id"), "text")
    return (placed.select("doc_id", "text", "bits", "own", F.lead("text").over(down).alias("next_text"),
                          F.lead("bits").over(down).alias("next_bits")).where("own")
            .select("doc_id", "text", "bits", F.coalesce("next_text", "text").alias("next_text"),
                    F.coalesce("next_bits", "bits").alias("next_bits")))


def edit_robustness(documents: DataFrame, radius: int = 3) -> DataFrame:
    """How far each fingerprint moves when the last third of the text is replaced.

    The replacement comes from the next lower doc_id. Returns ``doc_id``, ``n_chars``,
    ``edited_sha256``, both fingerprints as hex, ``near_edited`` and ``near_next`` (share of equal
    bits with the edited and with the next text), and ``n_within``: for every doc_id
    divisible by 50, the number of documents within ``radius`` bits, itself included.
    NULL texts count as empty; other columns are ignored.
    """
    checkpoint_root(documents.sparkSession)
    third = F.floor(F.char_length("text") / 3).cast("int")
    edited = F.concat(F.expr("left(text, char_length(text) - cast(floor(char_length(text) / 3) as int))"),
                      F.substring(F.col("next_text"), F.lit(1), third))
    marked = (with_next_text(documents).withColumn("edited", edited)
              .select("doc_id", F.char_length("text").cast("long").alias("n_chars"),
                      F.sha2(F.col("edited").cast("binary"), 256).alias("edited_sha256"),
                      "bits", text_fingerprint("edited").alias("edited_bits"), "next_bits").checkpoint())
    counts = marked.groupBy("bits").count()
    queries = marked.where("doc_id % 50 = 0").select("bits").distinct()
    near = within_radius(counts.select("bits"), queries, radius).join(counts, "bits").groupBy(
        F.col("query_bits").alias("bits")).agg(F.sum("count").alias("n_within"))
    asked = marked.join(near, "bits", "left")
    return asked.select(
        "doc_id", "n_chars", "edited_sha256", *[
            F.lower(F.lpad(F.hex(b), 16, "0")).alias(n) for b, n in (("bits", "fingerprint"), ("edited_bits", "edited_fingerprint"))],
        (1 - distance(F.col("bits"), F.col("edited_bits")) / 64).alias("near_edited"),
        (1 - distance(F.col("bits"), F.col("next_bits")) / 64).alias("near_next"),
        F.when(F.col("doc_id") % 50 == 0, F.col("n_within")).alias("n_within"))


def document_fingerprints(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fingerprints of all documents and of their edited texts."""
    return edit_robustness(spark.read.parquet(f"{sf_dir}/documents.parquet"))
