"""Classes of texts with shared shingles against a comparison of all pairs."""

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from epipanel.llm import jaccard_join


def _set(text, size):
    words = "".join(c.lower() if c.isascii() else c for c in text or "").split()
    return {tuple(words[i:i + size]) for i in range(max(1, len(words) - size + 1))} if words else set()


def _classes(rows, size, percent):
    sets = [_set(text, size) for _, text in rows]
    parent = list(range(len(rows)))

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i

    for i, j in combinations(range(len(rows)), 2):
        if sets[i] and 100 * len(sets[i] & sets[j]) >= percent * len(sets[i] | sets[j]) and sets[j]:
            parent[root(i)] = root(j)
    smallest = {}
    for i, (doc_id, _) in enumerate(rows):
        if doc_id is not None:
            smallest[root(i)] = min(doc_id, smallest.get(root(i), doc_id))
    return sorted(((i, len(sets[n]), smallest.get(root(n))) for n, (i, _) in enumerate(rows)), key=str)


def _near_copies():
    chosen = random.Random(5)
    texts = []
    for words in (3, 8, 12, 40, 90, 300):
        for _ in range(6):
            text = [f"w{chosen.randrange(400)}" for _ in range(words)]
            texts.append(" ".join(text))
            for _ in range(5):  # each copy differs in some words and may lose or gain others at its end
                copy = text[:]
                for _ in range(chosen.randrange(0, 1 + words // 16)):
                    copy[chosen.randrange(words)] = "other"
                texts.append(" ".join(copy[chosen.randrange(1 + words // 20):] + ["more"] * chosen.randrange(1 + words // 20)))
    return texts


@pytest.mark.parametrize("percent,region", [(85, 4_000_000), (85, 400), (60, 4_000_000)])
def test_classes_match_a_comparison_of_all_pairs(spark, monkeypatch, percent, region):
    monkeypatch.setattr(jaccard_join, "REGION", region)  # small blocks, so that regions are split
    texts = [None, "", " \n", "one", "One", "one two", "é É", "same " * 50, "same " * 30, *_near_copies()]
    rows = [*enumerate(texts), (None, texts[20]), (None, "alone"), (7, "same " * 50), (9, "another text under a known id")]
    table = spark.createDataFrame([(i, t, "own", 1) for i, t in rows], "doc_id long, text string, marks string, set_id int")
    got = jaccard_join.shingle_classes(table, 4, percent).collect()
    assert sorted(map(tuple, got), key=str) == _classes(rows, 4, percent)


def test_linked_sets_share_enough_marks():
    chosen = random.Random(9)
    for size in [*range(1, 40), 100, 999, 5000]:
        for _ in range(20):
            a = {chosen.getrandbits(64) for _ in range(size)}
            b = set(a)
            while 100 * len(a & b) >= 85 * len(a | b):  # differ as far as a link allows
                last = set(b)
                b = b - {chosen.choice(sorted(b))} if chosen.random() < 0.5 else b | {chosen.getrandbits(64)}
            one, other = (dict(zip(*jaccard_join.region_marks(np.array(sorted(x), "u8"), 85))) for x in (a, last))
            for marks in (one, other):
                shared = Counter(marks[mark] for mark in one.keys() & other.keys())
                assert any(many >= least for least, many in shared.items())


def test_tables_without_words_give_no_links(spark):
    table = spark.createDataFrame([(1, None), (2, ""), (2, "")], "doc_id long, text string")
    assert sorted(map(tuple, jaccard_join.shingle_classes(table).collect())) == [(1, 0, 1), (2, 0, 2), (2, 0, 2)]
    assert jaccard_join.shingle_classes(table.limit(0)).count() == 0
