"""Forecasts add up over all levels, use no later reports, and beat repeating the last week."""

import datetime as dt

import duckdb
import pandas as pd
import pytest
from pyspark.sql import functions as F

from epipanel.plans.forecasts import coherent_forecasts, coherent_forecasts_job
from epipanel.schema import PANEL_SCHEMA
from epipanel.sources.tables import read_panel
from tests.helpers import data_dir

ACTUAL_SQL = """
SELECT state, municipality_code, CAST(report_date - CAST(dayofweek(report_date) AS INTEGER) AS DATE) AS week_start,
       sum(coalesce(cases_new, 0)) AS cases
FROM (SELECT * FROM read_parquet('{}/case_panel.parquet')
      WHERE state IS NOT NULL AND municipality_code IS NOT NULL AND report_date IS NOT NULL
      QUALIFY row_number() OVER (PARTITION BY state, municipality_code, report_date
                                 ORDER BY cases_total DESC NULLS LAST, cases_new DESC NULLS LAST) = 1)
GROUP BY ALL
"""


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_forecasts_add_up_and_beat_the_last_week(spark, scale):
    got = coherent_forecasts_job(spark, data_dir(scale)).toPandas()
    got[["cutoff", "week_start"]] = got[["cutoff", "week_start"]].apply(pd.to_datetime)
    assert got.predicted.ge(0).all() and not got.duplicated(["cutoff", "level", "state", "municipality_code", "week_start"]).any()
    actual = duckdb.sql(ACTUAL_SQL.format(data_dir(scale))).df()
    actual["week_start"] = pd.to_datetime(actual.week_start)
    places = got[got.level == "municipality"].copy()
    for name, week in (("actual", places.week_start), ("repeated", places.cutoff - pd.Timedelta(days=6))):
        keys = places[["state", "municipality_code"]].assign(week_start=week)
        places[name] = keys.merge(actual, "left")["cases"].fillna(0).to_numpy()
    for level, keys in (("municipality", ["state", "municipality_code"]), ("state", ["state"]), ("national", [])):
        sums = places.groupby(["cutoff", "week_start", *keys])[["predicted", "actual", "repeated"]].sum().reset_index()
        rows = got[got.level == level].merge(sums, on=["cutoff", "week_start", *keys], suffixes=("", "_sum"))
        assert len(rows) == len(sums) == (got.level == level).sum()
        assert rows.predicted.to_numpy() == pytest.approx(rows.predicted_sum.to_numpy())
        assert (rows.predicted - rows.actual).abs().mean() <= 0.8 * (rows.repeated - rows.actual).abs().mean()


def test_later_reports_change_nothing(spark, sf0001):
    panel = read_panel(spark, sf0001)
    got = coherent_forecasts(panel)
    cutoff = got.agg(F.min("cutoff")).first()[0]
    later = panel.withColumn("cases_new", F.when(F.col("report_date") > F.lit(cutoff), 0).otherwise(F.col("cases_new")))
    rows = [sorted(map(repr, f.where(F.col("cutoff") == F.lit(cutoff)).select(
        "level", "state", "municipality_code", "week_start", F.round("predicted", 6)).collect())) for f in (got, coherent_forecasts(later))]
    assert rows[0] == rows[1] and rows[0]


def test_panels_without_dated_or_positive_reports(spark):
    assert coherent_forecasts(spark.createDataFrame([], PANEL_SCHEMA)).collect() == []
    # Made-up reports with no new cases.
    rows = [("Sul", "PR", None, "41", "1", None, None, dt.date(2021, 1, 1) + dt.timedelta(days), "1", 10, None, None, 0, 0, None, None, "0")
            for days in range(0, 170, 7)]
    got = coherent_forecasts(spark.createDataFrame(rows, PANEL_SCHEMA)).collect()
    assert {r.predicted for r in got} == {0.0} and {r.level for r in got} == {"municipality", "state", "national"}
