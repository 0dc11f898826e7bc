"""Curves, clusters and estimates on made-up histories with known answers, and against plain searches."""

import datetime as dt
import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from epipanel.plans import clusters, curves, estimates, warnings
from epipanel.schema import PANEL_COLUMNS
from epipanel.streaming.alarms import followed

SUNDAY = dt.date(2021, 1, 3)
SCHEMA = "municipality_code string, week_start date, visits bigint"


def _week(i):
    return SUNDAY + dt.timedelta(7 * i)


def _best_split(y):
    """All splits into phases of four weeks or more, the cheapest first."""
    def splits(at):
        if at == len(y):
            yield ()
        for end in range(at + 4, len(y) + 1):
            for rest in splits(end):
                yield (end, *rest)

    def cost(ends):
        total = 0.0
        for a, b in zip((0, *ends), ends):
            x = np.arange(b - a)
            total += 3 + float(((y[a:b] - np.polyval(np.polyfit(x, y[a:b], 1), x)) ** 2).sum())
        return total

    costs = [(cost(ends), ends) for ends in splits(0)]
    least = min(costs)[0]
    return min(ends for total, ends in costs if total <= least + 1e-9)


def test_phases_are_the_cheapest_of_all_splits():
    chosen = random.Random(1)
    for _ in range(60):
        n = chosen.randrange(4, 17)
        y = np.log1p([chosen.choice([0, 0, 1, 3, 40, 900]) for _ in range(n)])
        assert tuple(end for _, end, _ in curves.phases(y)) == _best_split(y)


def test_growth_and_decline_are_told_apart(spark):
    rows = [("a", _week(i), round(math.exp(i)) if i < 8 else round(math.exp(16 - i))) for i in range(16) if i != 3]
    rows += [rows[0], ("b", _week(0), 5), ("b", _week(2), 5), ("c", _week(0), None), ("c", _week(5), -4), (None, _week(1), 3)]
    got = curves.growth_phases(spark.createDataFrame(rows, SCHEMA)).orderBy("municipality_code", "phase").collect()
    assert [(r.municipality_code, r.phase) for r in got] == [("a", 1), ("a", 2), ("c", 1)]
    assert got[0].weekly_growth > 0.7 and got[1].weekly_growth < -0.7 and got[2].weekly_growth == 0
    assert (got[0].start_week, got[1].end_week, got[2].end_week) == (_week(0), _week(15), _week(5))


def _panel(spark, rows, columns):
    held = spark.createDataFrame(rows, columns)
    return held.select(*[c if c in held.columns else F.lit(None).cast("string").alias(c) for c in PANEL_COLUMNS])


def test_a_planted_cluster_is_found_and_chance_is_not(spark):
    chosen = np.random.default_rng(2)
    rows = []
    for region in range(12):
        for week in range(30):
            cases = int(chosen.poisson(20)) + (60 if region == 4 and week in (10, 11, 12) else 0)
            rows.append((f"r{region}", f"m{region}", _week(week), cases * week, cases))
    rows += [rows[0], ("r0", "m0", _week(0), None, 9000), ("r99", "m99", _week(3), 1, -5), (None, "m1", _week(0), 10 ** 6, 10 ** 6)]
    table = _panel(spark, rows, "health_region_code string, municipality_code string, report_date date, cases_total long, cases_new long")
    got = {r.health_region_code: r for r in clusters.case_clusters(table).collect()}
    assert (got["r4"].start_week, got["r4"].weeks, got["r4"].p_value) == (_week(10), 3, 0.001)
    assert len(got) == 12 and min(r.p_value for code, r in got.items() if code != "r4") > 0.01
    assert clusters.case_clusters(table.limit(0)).count() == 0


def test_ranges_count_a_place_once(spark):
    rows = [("AM", f"m{i}", dt.date(2021, month, day), 1) for i in range(200) for month, day in ((1, 5), (1, 6), (3, 1)) if i < 100 or month == 3]
    rows += [("AC", "x", dt.date(2021, 2, 1), 3), ("AC", "y", dt.date(2021, 1, 1), 0), (None, "z", dt.date(2021, 1, 1), 9)]
    table = _panel(spark, rows, "state string, municipality_code string, report_date date, cases_new long")
    got = {(r.state, r.from_month.month, r.to_month.month): r.places
           for r in estimates.places_in_any_range(estimates.daily_place_sketches(table)).collect()}
    want = {("AM", 1, 1): 100, ("AM", 1, 2): 100, ("AM", 1, 3): 200, ("AM", 2, 3): 200, ("AM", 3, 3): 200,
            ("AC", 1, 2): 1, ("AC", 1, 3): 1, ("AC", 2, 2): 1, ("AC", 2, 3): 1}
    assert got == {k: pytest.approx(v, rel=0.05) for k, v in want.items()}


def test_alarms_open_go_on_and_close():
    weeks = [_week(i) for i in range(6)]
    first = followed([], False, {weeks[1]}, weeks[:3])
    assert first == [(weeks[2], 1, None)]
    assert followed(first, True, {weeks[4]}, weeks[3:]) == [(weeks[2], 2, weeks[4]), (weeks[5], 1, None)]
    assert followed([], False, set(), weeks) == []


def test_warnings_beat_repeating_the_present_at_several_cutoffs(spark, sf001):
    panel = spark.read.parquet(f"{sf001}/case_panel.parquet")
    last = panel.where("region = 'Brasil'").agg(F.max("report_date")).first()[0]
    for earlier in (0, 30):
        end = last - dt.timedelta(earlier)
        got = {r.municipality_code: r.probability for r in warnings.hotspot_warning(panel.where(F.col("report_date") <= F.lit(end))).collect()}

        def hot(until):
            return {r.municipality_code: (r.cases[0] + r.cases[1]) / r.population * 100_000 >= 150
                    for r in warnings.weekly_histories(panel, until).collect()}

        before, after = hot(end - dt.timedelta(14)), hot(end)
        assert got.keys() == before.keys() and len(got) >= 100
        assert all(0 <= p <= 1 for p in got.values())
        missed = sum((p - after.get(code, False)) ** 2 for code, p in got.items())
        assert missed <= 0.5 * sum(before[code] != after.get(code, False) for code in got)
    assert warnings.hotspot_warning(panel.limit(0)).count() == 0
