"""Rows of small, dense files are dealt to tasks before they are sorted or grouped."""

import datetime as dt

import pytest

from epipanel.operators.resolve import dealt_by
from epipanel.plans import forecasts, places, quality
from epipanel.schema import PANEL_SCHEMA


@pytest.mark.parametrize("job", [
    quality.exact_repeats_job,
    quality.conflicting_reports_job,
    places.approx_incidence_quantiles_job,
    places.health_region_summary_job,
    places.top_municipalities_incidence_job,
    places.metro_interior_lethality_job,
    places.municipal_latest_job,
    quality.panel_dedup_job,
    forecasts.coherent_forecasts_job,
])
def test_no_task_sorts_or_groups_the_rows_that_it_read(spark, tmp_path, job):
    row = ("Norte", "AM", "A", "13", "130001", "13001", "R", dt.date(2021, 7, 6), "27", 10, 1, 1, 0, 0, None, None, "0")
    spark.createDataFrame([row, row], PANEL_SCHEMA).write.parquet(f"{tmp_path}/case_panel.parquet")
    plan = job(spark, str(tmp_path))._jdf.queryExecution().executedPlan().toString()
    first_steps = plan[plan.rindex("Exchange"):]
    assert "Sort" not in first_steps and "Aggregate" not in first_steps


def test_more_rows_are_dealt_to_more_tasks(spark):
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    rows = spark.range(100 * tasks)
    assert dealt_by(rows, ["id"]).rdd.getNumPartitions() == tasks
    assert dealt_by(rows, ["id"], rows_per_task=25).rdd.getNumPartitions() == 4 * tasks
