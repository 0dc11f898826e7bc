"""Best-fit packing of token pieces into training sequences, planned on length counts."""

from __future__ import annotations

import os
import re
import zlib
from bisect import bisect_left, insort
from functools import lru_cache

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from epipanel.llm.ordering import rank_within
from epipanel.session import checkpoint_root

PIECES = "array<struct<piece:int,start:long,length:int,ids_crc32:long>>"
PLAN = "length int, first_rank long, end_rank long, first_sequence long, offset int"
WORDS_KEPT = 200_000  # encoded words in a generation
# Latin letters, then signs: two units to the vocabulary
LETTERS_AND_SIGNS = re.compile(r"([A-Za-zÀ-ÖØ-öø-įı-ɏ]+)([!-&(-/:-@\[-`{-~]*)")
# the vocabulary writes each byte as a character of its own; those that don't print are numbered from 256
BYTE_NAMES = {byte: 256 + i for i, byte in enumerate([*range(33), *range(127, 161), 173])}


class _Words:
    """Encoded words in two generations: when the recent one is full, words that recur move on and the others are dropped."""

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        self.codes = [i.to_bytes(4, "little") for i in range(self.tokenizer.get_vocab_size())]
        self.recent: dict[str, bytes] = {"": b""}
        self.older: dict[str, bytes] = {}

    def _unit(self, text: str) -> bytes:
        """Letters or signs that the vocabulary doesn't split first, so its merges apply directly."""
        if not text.isascii():
            text = text.encode("utf-8").decode("latin-1").translate(BYTE_NAMES)
        return b"".join([self.codes[token.id] for token in self.tokenizer.model.tokenize(text)])

    def with_words(self, words: set[str]) -> dict[str, bytes]:
        """The recent generation, with the given words in it."""
        if len(self.recent) > WORDS_KEPT:
            self.recent, self.older = {"": b""}, self.recent
        recent, older, others = self.recent, self.older, []
        for word in words:
            if word in recent:
                continue
            if word in older:
                recent[word] = older[word]
            elif plain := LETTERS_AND_SIGNS.fullmatch(word):
                code = b""
                for unit in plain[1].lower(), plain[2]:
                    if unit not in recent:
                        recent[unit] = older.get(unit) or self._unit(unit)
                    code += recent[unit]
                recent[word] = code
            else:
                others.append(word)
        for i in range(0, len(others), 20_000):
            some = others[i:i + 20_000]
            for word, code in zip(some, self.tokenizer.encode_batch(some, add_special_tokens=False)):
                recent[word] = b"".join([self.codes[t] for t in code.ids])
        return recent


@lru_cache(maxsize=2)
def _vocabulary(path: str) -> _Words:
    return _Words(path)


def encoded(texts: list[str], path: str) -> list[bytes]:
    """Token ids of each text as little-endian unsigned 32-bit numbers.

    The vocabulary drops white space and never joins across it, so each distinct
    blank-separated word is encoded once and looked up after that.
    """
    split = [text.replace("\n", " ").split(" ") for text in texts]
    known = _vocabulary(path).with_words(set().union(*split))
    return [b"".join(map(known.__getitem__, words)) for words in split]


def token_pieces(documents: DataFrame, vocabulary: str, capacity: int) -> DataFrame:
    """Each document's ids and a closing id 0, cut every ``capacity`` tokens."""
    @F.pandas_udf(PIECES)
    def cut(texts: pd.Series) -> pd.Series:
        rows = []
        for at in range(0, len(texts), 256):
            for ids in encoded([x or "" for x in texts.iloc[at:at + 256]], vocabulary):
                ids += bytes(4)
                rows.append([(i, i * capacity, len(part) // 4, zlib.crc32(part))
                             for i, part in enumerate(ids[j:j + 4 * capacity] for j in range(0, len(ids), 4 * capacity))])
        return pd.Series(rows)

    return documents.select("doc_id", F.inline(cut("text")))


def best_fit_plan(counts: dict[int, int], capacity: int) -> list[tuple[int, int, int, int, int]]:
    """Place counted lengths, longest first, into the fullest sequences that still have room.

    Sequences filled alike are handled together as a run of consecutive numbers. Returns
    rows (length, first rank, end rank, first sequence, offset): the pieces of that
    length with those ranks go to consecutive sequences at that offset.
    """
    plan: list[tuple[int, int, int, int, int]] = []
    open_runs: list[tuple[int, int, int]] = []  # room left, first sequence, number of sequences
    sequences = 0
    for length in sorted(counts, reverse=True):
        rank, left = 0, counts[length]
        while left:
            at = bisect_left(open_runs, (length, -1, -1))
            if at < len(open_runs):
                room, first, many = open_runs.pop(at)
            else:
                room, first, many = capacity, sequences, -(-left // (capacity // length))
                sequences += many
            each = room // length
            full = min(many, left // each)  # sequences that take as many as they can hold
            if full:
                for i in range(each):
                    plan.append((length, rank, rank + full, first, capacity - room + i * length))
                    rank += full
                left -= full * each
                if room - each * length:
                    insort(open_runs, (room - each * length, first, full))
            if full < many:
                some = left if left < each else 0  # one more sequence takes the rest
                for i in range(some):
                    plan.append((length, rank, rank + 1, first + full, capacity - room + i * length))
                    rank += 1
                left -= some
                if some and room - some * length:
                    insort(open_runs, (room - some * length, first + full, 1))
                if many - full - bool(some):
                    insort(open_runs, (room, first + full + bool(some), many - full - bool(some)))
    return plan


def packed(documents: DataFrame, vocabulary: str, capacity: int = 2048) -> DataFrame:
    """Pack every document's tokens into as few sequences of ``capacity`` tokens as best fit finds.

    Only documents longer than ``capacity`` are cut. The plan is made from the number of pieces of
    each length, at most ``capacity`` numbers whatever the corpus size; pieces then take the
    planned places by their rank within their length. NULL texts count as empty and hold only
    the closing id. Returns ``doc_id``, ``piece``, ``start``, ``length``, ``ids_crc32``,
    ``sequence_id`` and ``offset``. Other columns are ignored.
    """
    spark = documents.sparkSession
    checkpoint_root(spark)
    pieces = token_pieces(documents, vocabulary, capacity).checkpoint()
    counts = {r.length: r["count"] for r in pieces.groupBy("length").count().collect()}
    plan = spark.createDataFrame(best_fit_plan(counts, capacity), PLAN).withColumnRenamed("length", "_length")
    ranked = rank_within(pieces, ["length"], ["doc_id", "piece", "ids_crc32"], "rank")
    return (ranked.join(F.broadcast(plan), (F.col("length") == F.col("_length"))
                        & (F.col("rank") >= F.col("first_rank")) & (F.col("rank") < F.col("end_rank")))
            .select("doc_id", "piece", "start", F.col("length").cast("long").alias("length"), "ids_crc32",
                    (F.col("first_sequence") + F.col("rank") - F.col("first_rank")).alias("sequence_id"),
                    F.col("offset").cast("long").alias("offset")))


def packed_sequences(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All documents packed into sequences of at most 2,048 tokens."""
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return packed(spark.read.parquet(f"{sf_dir}/documents.parquet"), vocabulary, 2048)
