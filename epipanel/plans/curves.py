"""Weekly visit curves of municipalities: when they changed course, and which places run ahead."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from epipanel.functions.shipping import ship_with_tasks
from epipanel.sources.tables import read_table

LEAST_WEEKS = 4  # in a phase
PHASE_COST = 3.0  # what a further phase must save in squared residuals
EQUAL_COST = 1e-9


def line_fits(y: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Slope and squared residuals of the least-squares line through ``y[i:j]``, at [i, j]."""
    x = np.arange(len(y), dtype=float) - len(y) / 2
    level = y - y.mean()

    def sums(values: np.ndarray) -> np.ndarray:
        ends = np.concatenate([[0.0], np.cumsum(values)])
        return ends[None, :] - ends[:, None]

    n = np.maximum(sums(np.ones(len(y))), 1.0)
    xx = sums(x * x) - sums(x) ** 2 / n
    xy = sums(x * level) - sums(x) * sums(level) / n
    yy = sums(level * level) - sums(level) ** 2 / n
    slopes = np.divide(xy, xx, out=np.zeros_like(xy), where=xx > 1e-6)
    return slopes, np.maximum(yy - slopes * xy, 0.0)


def phases(y: np.ndarray) -> list[tuple[int, int, float]]:
    """The cheapest split of the series: first place, end and slope of each phase.

    ``rest[i]`` is the least cost from place ``i`` on. Of splits that cost the same, the one whose first
    differing phase ends earlier is taken.
    """
    slopes, residuals = line_fits(y)
    rest = np.full(len(y) + 1, np.inf)
    rest[-1] = 0.0
    for i in range(len(y) - LEAST_WEEKS, -1, -1):
        rest[i] = PHASE_COST + (residuals[i, i + LEAST_WEEKS:] + rest[i + LEAST_WEEKS:]).min()
    found, at, spent = [], 0, 0.0
    while at < len(y):
        costs = spent + PHASE_COST + residuals[at, at + LEAST_WEEKS:]
        step = int(np.argmax(costs + rest[at + LEAST_WEEKS:] <= rest[0] + EQUAL_COST))
        end = at + LEAST_WEEKS + step
        found.append((at, end, slopes[at, end]))
        at, spent = end, costs[step]
    return found


def _phases_of_place(rows: pd.DataFrame) -> pd.DataFrame:
    visits = pd.Series(rows["visits"].to_numpy(float), pd.to_datetime(rows["week_start"])).sort_index()
    weeks = pd.date_range(visits.index[0], visits.index[-1], freq="7D")
    if len(weeks) < LEAST_WEEKS:
        return pd.DataFrame(columns=["municipality_code", "phase", "start_week", "end_week", "weekly_growth"], dtype=object)
    y = np.log1p(visits.reindex(weeks).ffill().fillna(0.0).clip(lower=0.0).to_numpy())
    found = phases(y)
    return pd.DataFrame({
        "municipality_code": rows["municipality_code"].iloc[0], "phase": range(1, len(found) + 1),
        "start_week": [weeks[a].date() for a, _, _ in found], "end_week": [weeks[b - 1].date() for _, b, _ in found],
        "weekly_growth": [round(slope, 8) for _, _, slope in found]})


def growth_phases(visits: DataFrame) -> DataFrame:
    """Phases of steady growth or decline of each municipality's weekly visits, with their weekly rate.

    A phase is a straight line through the logarithm of visits, over four weeks or more. A week without a
    report repeats the one before. Copies of a report count once. A place's group holds one row per week of the calendar.
    """
    weeks = visits.where("municipality_code is not null and week_start is not null").groupBy(
        "municipality_code", "week_start").agg(F.max("visits").alias("visits"))
    return weeks.groupBy("municipality_code").applyInPandas(
        _phases_of_place, "municipality_code string, phase int, start_week date, end_week date, weekly_growth double")


def growth_phases_job(spark: SparkSession, base: str) -> DataFrame:
    return growth_phases(read_table(spark, base, "weekly_visits"))


ship_with_tasks(__name__)
