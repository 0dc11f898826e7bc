"""Documents linked by the share of word shingles they have in common, joined exactly region by region.

The number of shingles that only one of two texts has is a metric. Linked texts are close in it, so the
triangle inequality bounds how far their distances to any pivot differ. The first pivot is the empty set,
whose distances are the set sizes: they divide texts into rings, and those near a ring's edge are
replicated into the next. Within a ring the space splits again, by classes of shingles over which the distance adds up:
with more classes than linked texts have differences, two such texts coincide in one class at least.
Texts that coincide nowhere are never compared. What hangs together otherwise is joined on the whole sets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from epipanel.llm.components import connected_components
from epipanel.session import checkpoint_root

RING = 1.5  # largest over smallest set size in a ring
REGION = 3_000_000  # shingles in a block of texts; a task compares two blocks
PLACES = 1 << 25  # bits that mark the documents to be compared, whatever their number
MIX = np.uint64(0x9E3779B97F4A7C15)


def shingles(text: str | None, words_per_shingle: int) -> np.ndarray:
    """Distinct 64-bit hashes of the text's shingles, in rising order.

    Words are separated by ASCII white space and A-Z is lower-cased. Fewer words than a shingle's make one.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return np.zeros(0, np.uint64)
    codes = np.array(list(map(xxhash.xxh3_64_intdigest, words)), np.uint64)
    size = min(words_per_shingle, len(codes))
    hashes = np.full(len(codes) - size + 1, size, np.uint64)
    for i in range(size):
        hashes = hashes * MIX + codes[i:len(codes) - size + 1 + i]
    hashes ^= hashes >> np.uint64(31)
    return np.unique(hashes * np.uint64(0xBF58476D1CE4E5B9))


def set_number(hashes: np.ndarray) -> int:
    return xxhash.xxh3_64_intdigest(hashes.tobytes()) - (1 << 63)


def _ring(size: int) -> int:
    return int(np.log(size) / np.log(RING))


def region_marks(hashes: np.ndarray, least_percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Marks of the regions that hold the set, and for each how many marks the set must share to have a link.

    A ring has more classes than linked sets may have differences, so linked sets are equal in some. Those that are spare
    keep apart texts that have only a passage in common, which makes few classes equal. Empty classes count
    only if the set has more of them than are spare.
    """
    marks, shares = [], []
    for ring in range(_ring(len(hashes)), _ring(len(hashes) * 100 // least_percent) + 1):
        largest = int(RING ** (ring + 1)) + 1
        differences = (100 - least_percent) * 2 * largest // (100 + least_percent)
        spare = 2 + differences // 6
        classes = (hashes >> np.uint64(20)) % np.uint64(differences + 1 + spare)
        sums = np.zeros(differences + 1 + spare, np.uint64)
        np.add.at(sums, classes, hashes)
        sums += MIX * np.arange(1, len(sums) + 1, dtype=np.uint64) + np.uint64(ring)
        sums = (sums ^ sums >> np.uint64(32)) * np.uint64(0xD6E8FEB86659FD93)
        held = np.bincount(classes.astype(np.int64), minlength=len(sums)) > 0
        empty = int((~held).sum())
        marks.append(sums[held] if empty <= spare else sums)
        shares.append(np.full(len(marks[-1]), spare + 1 - (empty if empty <= spare else 0), np.int32))
    return np.concatenate(marks).view(np.int64), np.concatenate(shares)


def linking_pairs(sets: list[np.ndarray], least_percent: int) -> list[tuple[int, int]]:
    """Links between the sets that suffice to connect all linked ones; positions in the list."""
    sizes = np.array([len(x) for x in sets])
    owners = np.repeat(np.arange(len(sets)), sizes)
    distinct, numbers = np.unique(np.concatenate(sets), return_inverse=True)
    by_number = np.argsort(numbers, kind="stable")
    holders, first = owners[by_number], np.searchsorted(numbers[by_number], np.arange(len(distinct) + 1))
    shared = np.diff(first) > 1  # shingles of one set only say nothing
    groups, pairs, ends = np.arange(len(sets)), [], np.cumsum(sizes)
    for i, end in enumerate(ends.tolist()):
        own = numbers[end - sizes[i]:end]
        own = own[shared[own]]
        if not len(own):
            continue
        many = first[own + 1] - first[own]
        at = np.arange(many.sum()) + np.repeat(first[own] - np.cumsum(many) + many, many)
        common = np.bincount(holders[at], minlength=len(sets))
        linked = np.flatnonzero((common > 0) & (100 * common >= least_percent * (sizes + sizes[i] - common)))
        for j in linked[np.unique(groups[linked], return_index=True)[1]].tolist():
            if groups[j] != groups[i]:
                groups[groups == groups[j]] = groups[i]
                pairs.append((i, j))
    return pairs


def _whole_sets(documents: DataFrame, candidates: DataFrame, words_per_shingle: int) -> DataFrame:
    """``set_id`` and ``hashes`` of the documents whose ids the candidates have, and of a few others.

    The ids are marked in a bitmap of fixed size, so texts are read where they lie instead of being shuffled to a join.
    """
    at = F.pmod(F.xxhash64("doc_id"), F.lit(PLACES))
    found = candidates.groupBy(F.bitmap_bucket_number(at + 1).alias("bucket")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position(at + 1)).alias("bits")).collect()
    held = {row.bucket: bytes(row.bits) for row in found}
    size = len(next(iter(held.values()), b"\0" * (PLACES // 8)))
    bitmap = np.frombuffer(b"".join(held.get(i + 1, bytes(size)) for i in range(PLACES // 8 // size)), np.uint8)
    shared = documents.sparkSession.sparkContext.broadcast(bitmap)

    @F.pandas_udf("set_id long, hashes binary")
    def whole_set(texts: pd.Series, places: pd.Series) -> pd.DataFrame:
        wanted = shared.value[places // 8] >> (places % 8) & 1
        sets = [shingles(text, words_per_shingle) if asked else None for text, asked in zip(texts, wanted)]
        return pd.DataFrame({"set_id": pd.array([None if x is None else set_number(x) for x in sets], "Int64"),
                             "hashes": [None if x is None else x.tobytes() for x in sets]})

    return documents.select(whole_set("text", at).alias("found")).select("found.*").where("set_id is not null")


def _region_links(sets: DataFrame, least_percent: int) -> DataFrame:
    """Links ``a``, ``b`` that connect all linked sets of each region.

    Sets of a large region stand in blocks by size. Two blocks meet in a task if the sizes of some of their sets allow a link.
    Small regions share a task.
    """
    total = sets.agg(F.sum("n_shingles")).first()[0] or 0
    sets = sets.withColumn("ring", F.floor(F.log(F.col("n_shingles").cast("double")) * 8))
    by_ring = sets.groupBy("region", "ring").agg(F.sum("n_shingles").alias("held"))
    large = by_ring.groupBy("region").agg(F.sum("held").alias("held")).where(F.col("held") > REGION).select("region")
    placed = sets.join(by_ring.join(large, "region"), ["region", "ring"], "left")
    alone = F.col("held").isNotNull()
    placed = placed.select(
        "set_id", "n_shingles", "hashes",
        F.when(alone, F.col("region")).otherwise(F.pmod(F.xxhash64("region"), F.lit(1 + 2 * total // REGION))).alias("area"),
        F.when(alone, F.col("ring")).otherwise(0).alias("ring"),
        F.when(alone, F.pmod(F.xxhash64("set_id"), F.ceil(F.col("held") / REGION))).otherwise(0).alias("part"))
    blocks = placed.groupBy("area", "ring", "part").agg(F.min("n_shingles").alias("low"), F.max("n_shingles").alias("high"))
    a, b = blocks.alias("a"), blocks.alias("b")
    meeting = a.join(b, F.expr(
        f"a.area = b.area and (a.ring, a.part) <= (b.ring, b.part) and 100 * a.high >= {least_percent} * b.low")).select(
        "a.area", F.struct("a.ring", "a.part").alias("one"), F.struct("b.ring", "b.part").alias("other"))
    tasks = meeting.select("area", "one", "other", F.explode(F.array_distinct(F.array("one", "other"))).alias("block"))
    dealt = placed.withColumn("block", F.struct("ring", "part")).join(tasks, ["area", "block"]).select(
        F.xxhash64("area", "one", "other").alias("task"), "set_id", "hashes")

    def join(rows: pd.DataFrame) -> pd.DataFrame:
        ids = rows["set_id"].to_numpy()
        pairs = linking_pairs([np.frombuffer(x, "<u8") for x in rows["hashes"]], least_percent)
        return pd.DataFrame([(ids[i], ids[j]) for i, j in pairs], columns=["a", "b"], dtype="int64")

    return dealt.groupBy("task").applyInPandas(join, "a long, b long")


def shingle_classes(documents: DataFrame, words_per_shingle: int = 5, least_percent: int = 80) -> DataFrame:
    """Connected classes of texts that share ``least_percent`` of all their distinct shingles or more.

    Returns ``doc_id``, ``n_shingles`` and ``component_id``, the smallest doc_id reachable by links. Texts with equal sets are
    compared once. NULL texts and texts without words have no shingles and link with nothing, not even each
    other. Every row gives one row, also those that repeat or lack a doc_id; other columns are ignored. Sets are told apart by
    64-bit hashes.
    """
    checkpoint_root(documents.sparkSession)

    @F.pandas_udf("n_shingles long, set_id long")
    def measured(texts: pd.Series) -> pd.DataFrame:
        sizes, numbers = [], []
        for text in texts:
            hashes = shingles(text, words_per_shingle)
            sizes.append(len(hashes))
            numbers.append(set_number(hashes) if len(hashes) else None)
        return pd.DataFrame({"n_shingles": sizes, "set_id": pd.array(numbers, "Int64")})

    def deal_out(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            for at in range(0, len(rows), 500):
                sets = [x for text in rows["text"].iloc[at:at + 500] if len(x := shingles(text, words_per_shingle))]
                if sets:
                    marks, shares = zip(*(region_marks(x, least_percent) for x in sets))
                    yield pd.DataFrame({"set_id": np.repeat(list(map(set_number, sets)), list(map(len, marks))),
                                        "mark": np.concatenate(marks), "least": np.concatenate(shares)})

    marked = documents.select("doc_id", measured("text").alias("found")).select("doc_id", "found.*").checkpoint()
    distinct = marked.where("set_id is not null").groupBy("set_id").agg(
        F.min("doc_id").alias("first_id"), F.first("n_shingles").alias("n_shingles"))
    dealt = documents.select("text").mapInPandas(deal_out, "set_id long, mark long, least int")
    same = Window.partitionBy("mark")
    shared = dealt.withColumns({"first": F.min("set_id").over(same), "last": F.max("set_id").over(same)}).where(
        "first <> last").select("set_id", "mark", "least").distinct().checkpoint()
    possible = shared.groupBy("set_id", "least").count().where("count >= least").select("set_id").distinct()
    near = connected_components(shared.join(possible, "set_id", "left_semi").select(
        F.min("set_id").over(same).alias("a"), F.col("set_id").alias("b")).where("a <> b"))
    candidates = distinct.join(near, distinct.set_id == near.node).select(
        F.col("first_id").alias("doc_id"), "set_id", "n_shingles", F.col("component").alias("region")).checkpoint()
    sets = _whole_sets(documents, candidates, words_per_shingle).join(
        candidates.drop("doc_id"), "set_id").dropDuplicates(["set_id"]).checkpoint()
    links = connected_components(_region_links(sets, least_percent))

    parts = distinct.join(links, distinct.set_id == links.node, "left").select(
        "set_id", "first_id", F.coalesce("component", "set_id").alias("component"))
    smallest = parts.groupBy("component").agg(F.min("first_id").alias("component_id"))
    classes = parts.join(smallest, "component").select("set_id", "component_id")
    return marked.join(classes, "set_id", "left").select("doc_id", "n_shingles", F.when(
        F.col("set_id").isNull(), F.col("doc_id")).otherwise(F.col("component_id")).alias("component_id"))


def document_classes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Class of every document whose four-word shingles are 85% the same as another's."""
    return shingle_classes(spark.read.parquet(f"{sf_dir}/documents.parquet"), 4, 85)
