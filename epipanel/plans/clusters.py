"""Clusters in time and space: weeks in which a health region had strikingly many cases."""

from __future__ import annotations

import datetime as dt
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from epipanel.functions.calendar import week_start
from epipanel.functions.shipping import ship_with_tasks
from epipanel.session import checkpoint_root
from epipanel.sources.tables import read_panel

LONGEST = 8  # weeks in a cluster
SIMULATIONS = 999
FOUND = ("health_region_code string, start int, weeks int, cases long, expected double, score double, "
         "chance_scores array<double>")
RESULT = "health_region_code string, start_week date, weeks int, cases bigint, expected double, score double, p_value double"


def weekly_region_cases(panel: DataFrame) -> DataFrame:
    """New cases per health region and Sunday-to-Saturday week; of repeated reports of a place and day one counts."""
    order = Window.partitionBy("municipality_code", "report_date").orderBy(
        F.desc_nulls_last("cases_total"), F.desc_nulls_last("cases_new"), "health_region_code")
    days = panel.where("health_region_code is not null and municipality_code is not null and report_date is not null").select(
        "health_region_code", "report_date", "cases_new", F.row_number().over(order).alias("place")).where("place = 1")
    return days.groupBy("health_region_code", week_start("report_date").alias("week")).agg(
        F.sum(F.greatest(F.coalesce("cases_new", F.lit(0)), F.lit(0))).alias("cases"))


def period_scores(counts: np.ndarray, shares: np.ndarray, weeks: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Cases, expected cases and score of every period of that many weeks.

    ``counts`` has a row per series. The score is the log-likelihood ratio of a raised rate in the period; 0 without an excess.
    """
    def sums(values: np.ndarray) -> np.ndarray:
        ends = np.concatenate([np.zeros((*values.shape[:-1], 1), values.dtype), values.cumsum(axis=-1)], axis=-1)
        return ends[..., weeks:] - ends[..., :-weeks]

    total = counts.sum(axis=-1, keepdims=True)
    cases, within = sums(counts), sums(shares)
    expected = total * within / shares.sum()
    inside = cases * np.log(np.maximum(cases, 1) / np.maximum(expected, 1e-300))
    outside = (total - cases) * np.log(np.maximum(total - cases, 1) / np.maximum(total - expected, 1e-300))
    return cases, expected, np.where(cases > expected, inside + outside, 0.0)


def _strongest(code: str, counts: np.ndarray, shares: np.ndarray) -> tuple | None:
    """The region's highest-scoring period, and the highest score in each simulated history."""
    best = None
    for weeks in range(1, min(LONGEST, len(counts)) + 1):
        cases, expected, scores = period_scores(counts, shares, weeks)
        at = int(scores.argmax())
        found = (scores[at], -at, -weeks, int(cases[at]), float(expected[at]))
        best = max(best or found, found)
    if best[0] <= 0:
        return None
    chance = np.random.default_rng(zlib.crc32(code.encode())).multinomial(counts.sum(), shares / shares.sum(), SIMULATIONS)
    highest = np.max([period_scores(chance, shares, weeks)[2].max(axis=1)
                      for weeks in range(1, min(LONGEST, len(counts)) + 1)], axis=0)
    return code, -best[1], -best[2], best[3], best[4], float(best[0]), highest


def case_clusters(panel: DataFrame) -> DataFrame:
    """Per health region, the one to eight weeks with the most striking excess of cases, and how likely chance explains it.

    Expected are the region's cases spread over weeks as everyone's are. ``p_value`` is the share of simulated histories in which
    any region reaches the score. Each task simulates whole regions; only the highest scores meet.
    """
    spark = panel.sparkSession
    checkpoint_root(spark)
    weekly = weekly_region_cases(panel).checkpoint()
    by_week = {r.week: int(r.cases) for r in weekly.groupBy("week").agg(F.sum("cases").alias("cases")).collect()}  # one row a week
    if not sum(by_week.values()):
        return spark.createDataFrame([], RESULT)
    first, last = min(by_week), max(by_week)
    shares = np.array([by_week.get(first + dt.timedelta(7 * i), 0) for i in range((last - first).days // 7 + 1)])
    regions = weekly.groupBy("health_region_code").agg(F.collect_list(F.struct(
        (F.datediff("week", F.lit(first)) / 7).cast("int").alias("at"), "cases")).alias("counts"))

    def strongest(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            found = []
            for code, weeks in zip(rows["health_region_code"], rows["counts"]):
                counts = np.zeros(len(shares), np.int64)
                for week in weeks:
                    counts[week["at"]] = week["cases"]
                if best := _strongest(code, counts, shares):
                    found.append(best)
            yield pd.DataFrame(found, columns=["health_region_code", "start", "weeks", "cases", "expected", "score", "chance_scores"])

    found = regions.repartition("health_region_code").mapInPandas(strongest, FOUND).checkpoint()
    highest = [r.score for r in found.select(F.posexplode("chance_scores").alias("at", "score")).groupBy("at").agg(
        F.max("score").alias("score")).collect()]  # one row a simulation
    reached = F.size(F.filter(F.lit(highest or [0.0]), lambda x: x >= F.col("score")))
    return found.select(
        "health_region_code", F.date_add(F.lit(first), F.col("start") * 7).alias("start_week"), "weeks", "cases", "expected", "score",
        ((reached + 1) / (SIMULATIONS + 1)).alias("p_value"))


def case_clusters_job(spark: SparkSession, base: str) -> DataFrame:
    return case_clusters(read_panel(spark, base))


ship_with_tasks(__name__)
