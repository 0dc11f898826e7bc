"""Restated counts, clean series and repaired lines on small made-up rows and against DuckDB."""

import datetime as dt
from itertools import product

import numpy as np
import pytest

from epipanel.plans import epidemics, repair, revisions
from epipanel.schema import PANEL_SCHEMA
from tests.helpers import assert_same_rows, data_dir

DAY = dt.date(2021, 3, 1)


def panel_rows(spark, days):
    """Made-up reports of one municipality: (day number, total cases, new cases)."""
    return spark.createDataFrame(
        [("Norte", "AM", "Teste", "13", "130009", None, None, DAY + dt.timedelta(days=i), "9", 1000, total, new, 0, 0,
          None, None, "0") for i, total, new in days], PANEL_SCHEMA)


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_version_history_matches_duckdb(spark, scale):
    base = data_dir(scale)
    assert_same_rows(revisions.count_version_history_job(spark, base), base, revisions.COUNT_VERSION_HISTORY_SQL)


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_hotspot_replay_matches_duckdb(spark, scale):
    base = data_dir(scale)
    assert_same_rows(revisions.hotspot_replay_job(spark, base), base, revisions.HOTSPOT_REPLAY_SQL)


def test_nowcast_recovers_a_known_pattern_of_late_reports(spark):
    known_after = [40, 60, 80, 90, 100]  # made up: percent of a day's cases known when it is so many days old
    rows = [(DAY + dt.timedelta(days=day + age), "AM", code, DAY + dt.timedelta(days=day), percent * size * (1 + day % 3) // 10, 0)
            for code, size in (("130009", 10), ("130010", 40)) for day in range(20) for age, percent in enumerate(known_after)
            if day + age < 20]
    schema = "issue_date date, state string, municipality_code string, report_date date, cases_new long, deaths_new long"
    got = revisions.nowcast_backfill(spark.createDataFrame(rows, schema), settled=6).collect()
    assert sorted(r.days_old for r in got) == [0, 1, 2, 3, 4, 5]
    for r in got:
        assert r.nowcast_cases == pytest.approx(500 * (1 + (r.report_date - DAY).days % 3))
    assert revisions.nowcast_backfill(spark.createDataFrame([], schema)).collect() == []


def test_rising_fit_is_the_closest_allowed_series():
    rng = np.random.default_rng(5)
    for _ in range(40):
        figures = rng.integers(-2, 7, size=4).astype(float)
        last = max(figures[-1], 0.0)
        got = revisions.rising_fit(figures)
        assert (np.diff(got) >= 0).all() and got[0] >= 0 and got[-1] == last
        steps = np.linspace(0, last, 13)
        least = min(((np.array(x) - figures[:-1]) ** 2).sum() for x in product(steps, repeat=3) if list(x) == sorted(x))
        assert ((got[:-1] - figures[:-1]) ** 2).sum() <= least + 1e-9


def test_clean_series_fills_days_and_mends_totals(spark):
    rows = panel_rows(spark, [(0, None, 1), (1, 4, 4), (1, 4, 4), (2, 2, -2), (4, 10, 8)])
    got = revisions.clean_municipal_series(rows).orderBy("report_date").collect()
    assert [r.cases_total for r in got] == [0, 3, 3, 3, 10]
    assert [r.cases_new for r in got] == [0, 3, 0, 0, 7]
    assert [r.reported for r in got] == [True, True, True, False, True]


def test_only_certain_fields_are_repaired(spark):
    def line(date, population, cases):
        return f"Sul;PR;Nome;41;410001;;;{date};9;{population};{cases};1;0;0;;;0\r"

    lines = [line("2021-03-01", "1.234", "12.0"), line("01/03/2021 10:00:00", "NA", "-5"), line("2021-03-01", "5,5", "1"),
             line("2021-02-30", "1", "1"), line("2021-03-01", "0.123", "1"), "a;b"]
    reasons = ["bad_integer", "bad_date", "bad_integer", "bad_date", "bad_integer", "field_count"]
    rows = spark.createDataFrame([("f", i, r, x) for i, (r, x) in enumerate(zip(reasons, lines))],
                                 "file_name string, line_no long, reason string, line string")
    got = repair.repair_lines(rows).orderBy("line_no").collect()
    assert [r.status for r in got] == ["repaired"] * 2 + ["rejected"] * 4
    assert [(r.report_date, r.population, r.cases_total) for r in got[:3]] == [(DAY, 1234, 12), (DAY, None, -5), (None, None, None)]
    assert [r.line for r in got] == lines


def test_every_quarantined_line_is_judged(spark):
    from epipanel.plans.landing import landing_quarantine_job
    for scale in ("sf0.001", "odd"):
        judged = repair.landing_repair_job(spark, data_dir(scale), "repair_check")
        assert judged.count() == landing_quarantine_job(spark, data_dir(scale), "quarantine_check").count()


def test_no_cases_make_no_wave():
    assert epidemics.split_waves(np.arange(30), np.zeros(30)) == []
