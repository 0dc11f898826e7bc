"""Whiten embeddings with a covariance that is put together from exact variances alone."""

from __future__ import annotations

from collections.abc import Iterator
from decimal import Decimal
from fractions import Fraction
from itertools import combinations_with_replacement

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from epipanel.session import checkpoint_root

RESULT = ("vec_id long, component int, n long, deviation decimal(38,0), whitened double, explained double, "
          "identity_error double")
LIMB = 40  # bits of a sum that one column carries, so that adding up millions of them stays exact
LIMBS = 4
BLOCK = 4096  # vectors whose pair sums are held at a time


def _matrix(vectors: pd.Series, width: int) -> np.ndarray:
    out = np.zeros((len(vectors), width), np.int64)
    for i, vector in enumerate(vectors):
        out[i, :len(vector)] = vector
    return out


def _centred(rows: np.ndarray, centre: list[int]) -> np.ndarray:
    """Distance to the centre, as plain Python numbers where squares of pair sums might not fit 64 bits."""
    reach = max(int(rows.max(initial=0)), -int(rows.min(initial=0))) + max(map(abs, centre))
    exact = np.int64 if 4 * len(centre) * max(1, len(rows)) * reach ** 2 < 1 << 63 else object
    return rows.astype(exact) - np.array(centre, exact)


def pair_squares(rows: np.ndarray, centre: list[int]) -> np.ndarray:
    """Sum over the rows of (a + b) squared, for every pair of centred dimensions a <= b, in rising order."""
    total = 0
    for at in range(0, len(rows), BLOCK):
        centred = _centred(rows[at:at + BLOCK], centre)
        sums = [((centred[:, i:i + 1] + centred[:, i:]) ** 2).sum(axis=0) for i in range(len(centre))]
        total = total + np.concatenate(sums).astype(object)
    return total


def covariance(vectors: DataFrame, n: int, sums: list[int], centre: list[int]) -> list[list[Fraction]]:
    """Covariance of all dimensions, divisor ``n``, without any rounding.

    Only squares are added up: those of each centred dimension and those of the sum of each two.
    The variance of a sum exceeds the sum of both variances by twice the covariance. Rows are
    centred at the whole number next to the mean, and what is left of the mean is taken off at the end.
    """
    width = len(sums)
    pairs = list(combinations_with_replacement(range(width), 2))

    def squares(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = 0
        for rows in batches:
            if len(rows):
                total = total + pair_squares(_matrix(rows["terms"], width), centre)
        if not isinstance(total, int):
            limbs = {f"s{k}": [int(x) >> LIMB * k & (1 << LIMB) - 1 for x in total] for k in range(LIMBS)}
            yield pd.DataFrame({"pair": range(len(pairs)), **limbs})

    parts = [f"s{k}" for k in range(LIMBS)]
    found = (vectors.select("terms").mapInPandas(squares, "pair int, " + ", ".join(f"{x} long" for x in parts))
             .groupBy("pair").agg(*[F.sum(x).alias(x) for x in parts]).collect())  # one row for two dimensions
    left = [s - n * c for s, c in zip(sums, centre)]
    spread = {}  # variance of each pair's sum
    for row in found:
        i, j = pairs[row.pair]
        total = sum(row[x] << LIMB * k for k, x in enumerate(parts))
        spread[i, j] = Fraction(n * total - (left[i] + left[j]) ** 2, n * n)
    own = [spread[i, i] / 4 for i in range(width)]
    return [[(spread[min(i, j), max(i, j)] - own[i] - own[j]) / 2 for j in range(width)] for i in range(width)]


def whitened(vectors: DataFrame, components: int = 8) -> DataFrame:
    """Each vector's coordinates on the strongest ``components``, scaled to variance one.

    Takes ``vec_id`` and ``terms``, an array of whole numbers; shorter arrays end in zeros and other columns
    are ignored. Rows without ``terms`` are left out; repeated rows and rows without an id count as they are.
    Returns a row for each vector and component: ``n`` (vectors in all), ``deviation`` (n to the second times
    the squared distance to the mean, exact; NULL beyond 38 digits), ``whitened``, ``explained`` (the component's share of
    the whole variance) and ``identity_error``, measured on the result: by how much an entry of
    its covariance differs from the identity at most. Components without any variance have
    NULL there. A table without vectors gives no rows.
    """
    spark = vectors.sparkSession
    checkpoint_root(spark)
    vectors = vectors.select("vec_id", "terms").where("terms is not null")
    n = vectors.count()
    totals = {r.pos: int(r.total) for r in vectors.select(F.posexplode("terms")).groupBy("pos").agg(
        F.sum(F.col("col").cast("decimal(38,0)")).alias("total")).collect()}  # one row for each dimension
    if not totals:
        return spark.createDataFrame([], RESULT)
    sums = [totals[i] for i in range(len(totals))]
    centre = [round(Fraction(s, n)) for s in sums]
    matrix = np.array([[float(x) for x in row] for row in covariance(vectors, n, sums, centre)])
    values, axes = np.linalg.eigh(matrix)
    strongest = np.argsort(-values, kind="stable")[:components]
    values, axes, trace = values[strongest], axes[:, strongest], float(np.trace(matrix))
    sound = values > len(sums) * np.finfo(float).eps * max(trace, 0.0)
    scaled = axes / np.sqrt(np.where(sound, values, 1.0))
    left = [s - n * c for s, c in zip(sums, centre)]

    def project(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            if rows.empty:
                continue
            centred = _centred(_matrix(rows["terms"], len(sums)), centre)
            squares, crossed = (centred ** 2).sum(axis=1), centred.astype(object).dot(np.array(left, object))
            far = [n * n * int(q) - 2 * n * int(c) + sum(x * x for x in left) for q, c in zip(squares, crossed)]
            places = (centred.astype(float) - np.array([float(Fraction(x, n)) for x in left])) @ scaled
            yield pd.DataFrame({"vec_id": rows["vec_id"].astype("Int64"),
                                "deviation": [Decimal(x) if x < 10 ** 38 else None for x in far],
                                "places": [[x if ok else None for x, ok in zip(row, sound)] for row in places.tolist()]})

    placed = vectors.mapInPandas(project, "vec_id long, deviation decimal(38,0), places array<double>").checkpoint()
    pairs = list(combinations_with_replacement(np.flatnonzero(sound).tolist(), 2))
    error = None
    if pairs:
        measured = placed.agg(*[F.covar_pop(F.col("places")[i], F.col("places")[j]) for i, j in pairs]).first()
        error = max(abs(x - (i == j)) for x, (i, j) in zip(measured, pairs))
    shares = F.array(*[F.lit(float(v) / trace if trace > 0 else None).cast("double") for v in values])
    return placed.select("vec_id", "deviation", F.posexplode("places").alias("at", "whitened")).select(
        "vec_id", (F.col("at") + 1).alias("component"), F.lit(n).cast("long").alias("n"), "deviation", "whitened",
        F.get(shares, F.col("at")).alias("explained"), F.lit(error).cast("double").alias("identity_error"))


def whitened_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every sound embedding on its eight strongest components, in steps of 1/1024.

    Embeddings that are NULL or hold a NULL or non-finite entry are left out. A ``deviation`` too large for a long is NULL.
    """
    embeddings = spark.read.parquet(f"{sf_dir}/embeddings.parquet")
    sound = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))

    def steps(x):
        within = F.greatest(F.least(x.cast("double") * 1024, F.lit(2.0 ** 60)), F.lit(-2.0 ** 60))  # what a long can hold
        return F.floor(within) + 100_000

    whole = embeddings.where(sound).select("vec_id", F.transform("embedding", steps).alias("terms"))
    return whitened(whole, 8).withColumn("deviation", F.expr("try_cast(deviation as long)"))
