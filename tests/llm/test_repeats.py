"""Periodic runs against a search of every period, and the texts that are left."""

import random

import pytest

from epipanel.llm import repeats


def _all_runs(symbols):
    found = {}
    for period in range(1, len(symbols) // 2 + 1):
        at = 0
        while at + period < len(symbols):
            end = at
            while end + period < len(symbols) and symbols[end] == symbols[end + period]:
                end += 1
            if end - at >= period:
                found.setdefault((at, end + period - at), period)
            at = end + 1
    return {(start, length, period) for (start, length), period in found.items()}


def _texts():
    chosen = random.Random(4)
    for size in (1, 2, 3, 40):
        for _ in range(150):
            words = [b"w%d" % chosen.randrange(size) for _ in range(chosen.randrange(90))]
            at, period = chosen.randrange(len(words) + 1), chosen.randrange(1, 12)
            yield words[:at] + (words[at:at + period] * chosen.randrange(12))[:chosen.randrange(150)] + words[at:]


def test_lyndon_lengths_reach_the_next_smaller_suffix():
    chosen = random.Random(2)
    for _ in range(500):
        symbols = [chosen.randrange(chosen.choice([1, 2, 4])) for _ in range(chosen.randrange(30))]
        want = [next((j for j in range(i + 1, len(symbols)) if symbols[j:] < symbols[i:]), len(symbols)) - i
                for i in range(len(symbols))]
        assert repeats.lyndon_lengths(symbols) == want


def test_runs_match_a_search_of_every_period():
    for words in _texts():
        symbols = [int(w[1:]) for w in words]
        every = _all_runs(symbols)
        assert repeats.periodic_runs(symbols) == every
        want = sorted((r for r in every if r[1] >= max(24, 3 * r[2])), key=lambda r: (r[0], r[2]))
        assert repeats.long_runs(words, 24, 3) == want


def test_texts_keep_the_first_period(spark):
    verse = "one two\tthree  four five six seven eight"
    texts = [f"start {verse} {verse}\n{verse} one end", None, "", " \n", verse, "la " * 30, "la " * 23, "é " * 200_000]
    rows = spark.createDataFrame([(i, t, "own") for i, t in enumerate(texts)] + [(4, verse, "own"), (None, "la " * 30, None)],
                                 "doc_id long, text string, runs string")
    got = repeats.repeated_runs(rows).collect()
    assert len(got) == len(texts) + 2
    held = {r.doc_id: ([tuple(x) for x in r.runs], r.collapsed) for r in got}
    plain = " ".join(verse.split())
    assert held[0] == ([(1, 25, 8)], f"start {plain} end")
    assert held[1] == held[2] == held[3] == ([], "")
    assert held[4] == ([], plain)
    assert held[5] == held[None] == ([(0, 30, 1)], "la")
    assert held[6] == ([], " ".join(["la"] * 23))
    assert held[7] == ([(0, 200_000, 1)], "é")
    assert repeats.repeated_runs(rows.limit(0)).count() == 0


def test_report_shows_the_run_with_most_periods(spark):
    text = " ".join(["a b c"] * 9 + ["stop"] + ["d e"] * 15 + ["stop"] + ["f g"] * 15)
    report = repeats.run_report(spark.createDataFrame([(1, text), (2, None)], "doc_id long, text string")).orderBy("doc_id").collect()
    assert tuple(report[0])[:6] == (1, 3, 28, 30, 2, 15_000)
    assert tuple(report[1])[:6] == (2, 0, None, None, None, None) and report[1].runs_sha256 == report[1].collapsed_sha256


def test_fewer_than_three_periods_are_refused():
    with pytest.raises(ValueError):
        repeats.long_runs([b"a"] * 50, 24, 2)
