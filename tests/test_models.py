"""Models and approximations: brute-force checks and properties on made-up and real series."""

import datetime as dt
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from epipanel.operators.quantiles import group_quantiles
from epipanel.plans import epidemics, places
from epipanel.schema import PANEL_SCHEMA
from epipanel.sources.tables import read_panel


def _state_rows(spark, cases, start=dt.date(2020, 3, 1), state="QQ"):
    # A made-up state series: one state row per day.
    total, rows = 0, []
    for i, c in enumerate(cases):
        total += int(c)
        rows.append(("Norte", state, None, "13", None, None, None, start + dt.timedelta(days=i), "1",
                     1000000, total, int(c), 0, 0, None, None, None))
    return spark.createDataFrame(rows, PANEL_SCHEMA)


def test_exact_quantiles_match_numpy_on_a_hot_group(spark):
    rng = np.random.default_rng(3)
    vals = [("hot", float(v)) for v in rng.normal(size=3000)] + [("cold", float(v)) for v in rng.normal(size=7)] \
        + [(None, 1.0), (None, 2.0), ("hot", None)]
    df = spark.createDataFrame(vals, "g string, v double")
    got = {r["g"]: r for r in group_quantiles(df, ["g"], "v", [0.25, 0.5, 0.75], partitions=16).collect()}
    for g in ["hot", "cold", None]:
        xs = np.array([v for k, v in vals if k == g and v is not None])
        assert got[g]["n"] == len(xs)
        for p, name in [(0.25, "p25"), (0.5, "p50"), (0.75, "p75")]:
            assert math.isclose(got[g][name], float(np.quantile(xs, p)), rel_tol=1e-12, abs_tol=1e-12)


def test_approx_quantiles_within_rank_error(spark, sf0001):
    panel = read_panel(spark, sf0001)
    approx = {r["state"]: r for r in places.approx_incidence_quantiles(panel).collect()}
    vals = places.municipal_latest(panel).where(F.col("incidence").isNotNull()).select("state", "incidence").collect()
    for state, row in approx.items():
        xs = sorted(r["incidence"] for r in vals if r["state"] == state)
        n = len(xs)
        assert row["n"] == n
        for p, name in [(0.5, "p50"), (0.9, "p90")]:
            ranks = [i + 1 for i, x in enumerate(xs) if x == row[name]]
            assert ranks and min(abs(r - p * n) for r in ranks) <= 0.01 * n + 1


def test_approx_places_within_five_percent(spark, sf0001):
    panel = read_panel(spark, sf0001)
    approx = {r[0]: r[1] for r in places.approx_reporting_places(panel).collect()}
    exact = {r[0]: r[1] for r in panel.where(F.col("report_date").isNotNull() & F.col("municipality_code").isNotNull())
             .groupBy("report_date").agg(F.count_distinct("municipality_code")).collect()}
    assert approx.keys() == exact.keys()
    assert all(abs(approx[d] - exact[d]) <= 0.05 * exact[d] for d in exact)


def test_reproduction_number_of_steady_growth(spark):
    r_true, si = 1.3, epidemics.serial_interval_weights()
    cases = [100.0] * 30
    for _ in range(120):
        cases.append(r_true * sum(w * cases[-s] for s, w in enumerate(si, start=1)))
    rt = epidemics.reproduction_number(_state_rows(spark, np.round(cases)))
    last = rt.orderBy(F.desc("report_date")).first()
    assert abs(last["rt"] - r_true) < 0.05


def test_waves_find_two_peaks(spark):
    t = np.arange(300)
    cases = 1000 * np.exp(-((t - 60) / 20) ** 2) + 800 * np.exp(-((t - 220) / 25) ** 2)
    waves = epidemics.wave_detection(_state_rows(spark, np.round(cases))).orderBy("wave").collect()
    assert len(waves) == 2
    start = dt.date(2020, 3, 1)
    assert abs((waves[0]["peak_date"] - start).days - 60) <= 3 and abs((waves[1]["peak_date"] - start).days - 220) <= 3


def test_logistic_fit_of_young_and_of_finished_waves():
    for days, midpoint in ((40, 60.0), (200, 30.0)):
        t = np.arange(days, dtype="float64")
        k, r, t0, _ = epidemics.fit_logistic(t, 5000.0 / (1.0 + np.exp(-0.15 * (t - midpoint))))
        assert k == pytest.approx(5000, rel=0.01) and r == pytest.approx(0.15, rel=0.01) and t0 == pytest.approx(midpoint, abs=0.5)
    t = np.arange(40, dtype="float64")
    k, r, t0, _ = epidemics.fit_logistic(t, np.exp(0.1 * t))
    assert (k, t0) == (None, None) and r == pytest.approx(0.1, rel=0.01)


def test_logistic_fit_recovers_parameters():
    t = np.arange(120, dtype=float)
    y = 50000 / (1 + np.exp(-0.08 * (t - 60)))
    k, r, t0, _ = epidemics.fit_logistic(t, y)
    assert abs(k / 50000 - 1) < 0.02 and abs(r - 0.08) < 0.005 and abs(t0 - 60) < 1


def test_forecast_beats_seasonal_naive(spark, sf001):
    panel = read_panel(spark, sf001)
    fc = epidemics.case_forecast(panel)
    series = places.state_series(panel).select("region", "state", "report_date", "cases_new")
    assert fc.where(~(F.col("predicted") >= 0)).count() == 0
    cut = fc.agg(F.min("forecast_date")).first()[0] - dt.timedelta(days=1)
    s = {(r[0], r[1], r[2]): r[3] for r in series.collect()}
    err = base = n = 0
    for r in fc.collect():
        actual = s.get((r["region"], r["state"], r["forecast_date"]))
        if actual is None:
            continue
        back = 7 if r["forecast_date"] - dt.timedelta(days=7) <= cut else 14
        b = s.get((r["region"], r["state"], r["forecast_date"] - dt.timedelta(days=back))) or 0
        err += abs(r["predicted"] - actual)
        base += abs(b - actual)
        n += 1
    assert n > 0 and err <= base


def test_exact_quantiles_with_ties_do_not_depend_on_partitioning(spark):
    rng = np.random.default_rng(11)
    # Made-up values with heavy ties: integers drawn from a small range.
    vals = [("a", float(v)) for v in rng.integers(0, 5, size=997)] + [("b", float(v)) for v in rng.integers(0, 3, size=4)]
    df = spark.createDataFrame(vals, "g string, v double")
    results = []
    for parts in (1, 7, 23):
        got = {r["g"]: (r["n"], r["p25"], r["p50"], r["p75"])
               for r in group_quantiles(df, ["g"], "v", [0.25, 0.5, 0.75], partitions=parts).collect()}
        results.append(got)
    assert results[0] == results[1] == results[2]
    for g in ("a", "b"):
        xs = np.array([v for k, v in vals if k == g])
        assert results[0][g][1:] == tuple(float(np.quantile(xs, p)) for p in (0.25, 0.5, 0.75))
