"""Whitened vectors against numpy's own covariance, with whole numbers held exactly."""

import random
from fractions import Fraction

import numpy as np
import pytest

from epipanel.llm import whitening

SCHEMA = "vec_id long, terms array<long>, n string, component string"


def _vectors(spark, rows):
    return spark.createDataFrame([(i, v, "own", "own") for i, v in rows], SCHEMA)


def test_covariance_from_variances_is_exact(spark):
    chosen = random.Random(1)
    for size in (900, 3_000_000_000_000_000):  # the second needs more than 64 bits
        rows = [[100_000 + chosen.randrange(-size, size) for _ in range(5)] for _ in range(70)]
        sums = [sum(x) for x in zip(*rows)]
        centre = [round(Fraction(s, len(rows))) for s in sums]
        means = [Fraction(s, len(rows)) for s in sums]
        want = [[sum((r[i] - means[i]) * (r[j] - means[j]) for r in rows) / len(rows) for j in range(5)] for i in range(5)]
        assert whitening.covariance(_vectors(spark, enumerate(rows)), len(rows), sums, centre) == want


def test_whitened_vectors_have_variance_one_and_no_covariance(spark):
    made = np.random.default_rng(3)
    rows = (100_000 + made.normal(size=(400, 12)) @ made.normal(size=(12, 12)) * 300).astype(int).tolist()
    rows[7] = rows[6]
    table = _vectors(spark, [*enumerate(rows), (None, rows[0]), (900, None)])
    held = np.array([*rows, rows[0]], float)
    got = whitening.whitened(table, 4).collect()
    assert len(got) == 401 * 4 and {r.n for r in got} == {401}
    values, axes = np.linalg.eigh(np.cov(held.T, bias=True))
    for k in range(4):
        own = {r.vec_id: r for r in got if r.component == k + 1}
        want = (held - held.mean(axis=0)) @ axes[:, -1 - k] / np.sqrt(values[-1 - k])
        sign = np.sign(want[0] * own[0].whitened)
        assert [own[i].whitened for i in range(400)] == pytest.approx((sign * want[:400]).tolist(), abs=1e-8)
        assert own[0].explained == pytest.approx(values[-1 - k] / values.sum())
        assert own[0].identity_error < 1e-9
    sums = [sum(x) for x in zip(*rows, rows[0])]
    assert own[5].deviation == sum((401 * x - s) ** 2 for x, s in zip(rows[5], sums))


def test_vectors_without_variance_or_rows(spark):
    alone = whitening.whitened(_vectors(spark, [(1, [5, 6]), (2, [5, 6])])).collect()
    assert [(r.component, r.whitened, r.explained, r.identity_error, int(r.deviation)) for r in alone] == [
        (1, None, None, None, 0), (2, None, None, None, 0)] * 2
    flat = whitening.whitened(_vectors(spark, [(1, [5, 6]), (2, [9]), (3, [5, 6])])).collect()
    assert {r.component: r.whitened is None for r in flat} == {1: False, 2: True}
    assert whitening.whitened(_vectors(spark, [(1, None)])).count() == whitening.whitened(_vectors(spark, [(1, [])])).count() == 0


def test_embeddings_with_missing_or_endless_entries_take_no_part(spark, tmp_path):
    rows = [(i, [float(i % 7), float(i % 3)]) for i in range(30)]
    odd = [(30, None), (31, [None, 1.0]), (32, [float("nan"), 1.0]), (33, [float("inf"), 1.0])]
    spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>").write.parquet(f"{tmp_path}/embeddings.parquet")
    got = whitening.whitened_embeddings(spark, str(tmp_path)).collect()
    assert {r.vec_id for r in got} == set(range(30)) and len(got) == 60
    terms = [(int(a * 1024) + 100_000, int(b * 1024) + 100_000) for _, (a, b) in rows]
    sums = [sum(x) for x in zip(*terms)]
    assert {r.vec_id: r.deviation for r in got} == {
        i: sum((30 * x - s) ** 2 for x, s in zip(t, sums)) for i, t in enumerate(terms)}
