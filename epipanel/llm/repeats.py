"""Find stretches of text that repeat periodically, and cut each down to its first period."""

from __future__ import annotations

from collections import defaultdict

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

FOUND = "runs array<struct<start:long,length:long,period:long>>, collapsed string"


class _Group:
    """Places whose suffixes begin with the same words, between the groups that sort before and after."""

    __slots__ = ("places", "length", "below", "above")

    def __init__(self, places: list[int], length: int, below: _Group | None, above: _Group | None = None):
        self.places, self.length, self.below, self.above = places, length, below, above
        if below:
            below.above = self
        if above:
            above.below = self


def lyndon_lengths(symbols: list[int]) -> list[int]:
    """Length of the longest Lyndon word that starts at each place.

    This is the grouping phase of a linear-time suffix sorter. Places wait in groups, ordered by the
    words known to start there. The highest group is finished first: what its places share is their longest
    Lyndon word. The nearest place still waiting to the left of a finished one takes that word on, once for each
    finished place, and moves to a new group right above its own.
    """
    starts = defaultdict(list)
    for i, symbol in enumerate(symbols):
        starts[symbol].append(i)
    group: _Group | None = None
    group_of: list[_Group | None] = [None] * len(symbols)
    for symbol in sorted(starts):
        group = _Group(starts[symbol], 1, group)
        for i in group.places:
            group_of[i] = group
    before, after = list(range(-1, len(symbols) - 1)), list(range(1, len(symbols) + 1))  # neighbours that still wait
    lengths = [0] * len(symbols)
    while group:
        taken: dict[int, int] = {}
        for i in group.places:
            if group_of[i] is group:
                lengths[i] = group.length
                left, right = before[i], after[i]
                if right < len(symbols):
                    before[right] = left
                if left >= 0:
                    after[left] = right
                    taken[left] = taken.get(left, 0) + 1
        moved = defaultdict(list)
        for i, times in taken.items():
            moved[times, group_of[i]].append(i)
        for (times, old), places in sorted(moved.items(), key=lambda x: -x[0][0]):
            new = _Group(places, old.length + times * group.length, old, old.above)
            for i in places:
                group_of[i] = new
        group = group.below
    return lengths


def _agreeing(symbols: list[int], a: int, b: int) -> int:
    """How many symbols from place ``a`` on equal those from the later place ``b`` on."""
    at, step, growing = b, 1, True
    while step:
        if at + step <= len(symbols) and symbols[at - b + a:at - b + a + step] == symbols[at:at + step]:
            at += step
            step *= 2 if growing else 1
        else:
            growing = False
            step //= 2
    return at - b


def periodic_runs(symbols: list[int]) -> set[tuple[int, int, int]]:
    """(start, length, period) of all runs: stretches of two periods or more that go on as far as they can.

    Under one of the two orders of the symbols, each period of a run is the longest Lyndon word at
    its start. So extending every such word to both sides, as long as words one period apart agree, finds all runs.
    """
    found, last, backwards = set(), len(symbols) - 1, symbols[::-1]
    for ordered in (symbols, [-x for x in symbols]):
        reached: dict[int, int] = {}  # by period: up to where its extensions are known
        for i, period in enumerate(lyndon_lengths(ordered)):
            if i + period > last or symbols[i] != symbols[i + period] or i <= reached.get(period, -1):
                continue
            more = _agreeing(symbols, i, i + period)
            less = _agreeing(backwards, last - i - period + 1, last - i + 1)
            reached[period] = i + more
            if less + more >= period:
                found.add((i - less, less + more + period, period))
    return found


def long_runs(words: list[bytes], least_words: int, least_periods: int) -> list[tuple[int, int, int]]:
    """Runs of at least that many words and periods (three or more), by start, then period.

    In such a run, every sequence of ``least_words // 3`` words occurs again one period further or earlier. So
    only stretches made of sequences that recur in the text are searched; no run is lost.
    """
    if least_periods < 3 or least_words < 3:
        raise ValueError("least_periods and least_words must be 3 or more")
    size = least_words // 3
    if len(words) < least_words:
        return []
    codes = np.fromiter(map(hash, words), np.int64, len(words)).astype(np.uint64)
    sequences = np.zeros(len(words) - size + 1, np.uint64)
    for i in range(size):
        sequences = sequences * np.uint64(0x9E3779B97F4A7C15) + codes[i:len(codes) - size + 1 + i]
    ordered = np.sort(sequences)
    again = ordered[1:][ordered[1:] == ordered[:-1]]
    if not len(again):
        return []
    edges = np.flatnonzero(np.diff(np.isin(sequences, again).astype(np.int8), prepend=0, append=0))
    found = []
    for first, end in zip(edges[::2].tolist(), (edges[1::2] + size - 1).tolist()):
        if end - first >= least_words:
            numbers: dict[bytes, int] = {}
            symbols = [numbers.setdefault(word, len(numbers)) for word in words[first:end]]
            found += [(first + start, length, period) for start, length, period in periodic_runs(symbols)
                      if length >= max(least_words, least_periods * period)]
    return sorted(found, key=lambda x: (x[0], x[2]))


def without_runs(words: list[bytes], runs: list[tuple[int, int, int]]) -> list[bytes]:
    """The words that no run holds after its first period."""
    stays = np.ones(len(words), bool)
    for start, length, period in runs:
        stays[start + period:start + length] = False
    return words if stays.all() else [words[i] for i in np.flatnonzero(stays)]


def repeated_runs(documents: DataFrame, least_words: int = 24, least_periods: int = 3) -> DataFrame:
    """Periodic stretches of every whole text, and the text without their repetitions.

    Words are separated by ASCII white space and compared as they stand. Returns ``doc_id``, ``runs`` (start and length in
    words, and period; by start, then period) and ``collapsed``, the words that stay, joined by single blanks. NULL
    and empty texts have no runs and an empty ``collapsed``. Every row gives one row; other columns are ignored.
    """
    @F.pandas_udf(FOUND)
    def find(texts: pd.Series) -> pd.DataFrame:
        rows = []
        for text in texts:
            words = (text or "").encode("utf-8", "surrogatepass").split()
            runs = long_runs(words, least_words, least_periods)
            rows.append((runs, b" ".join(without_runs(words, runs)).decode("utf-8", "surrogatepass")))
        return pd.DataFrame(rows, columns=["runs", "collapsed"])

    return documents.select("doc_id", find("text").alias("found")).select("doc_id", "found.*")


def run_report(documents: DataFrame) -> DataFrame:
    """Each document's runs of 24 words and three periods or more, in numbers and digests.

    Shows the run with the highest ratio of length to period (ties: the earliest, then the shortest period), with that
    ratio in thousandths; NULL without a run. ``runs_sha256`` covers all runs and ``collapsed_sha256`` the text that stays.
    """
    found = repeated_runs(documents, 24, 3)

    def higher(best, run):
        # lengths and periods are cross-multiplied, as a quotient might round two ratios to one
        return F.when(best.isNull() | (run.length * best.period > best.length * run.period), run).otherwise(best)

    first = F.aggregate("runs", F.get("runs", F.lit(0)), higher)
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r.start, r.length, r.period), F.lit("\n")))
    return found.withColumn("best", first).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), "best.start", "best.length", "best.period",
        F.expr("best.length * 1000 div best.period").alias("exponent_milli"),
        F.sha2(F.array_join(lines, "").cast("binary"), 256).alias("runs_sha256"),
        F.sha2(F.col("collapsed").cast("binary"), 256).alias("collapsed_sha256"))
