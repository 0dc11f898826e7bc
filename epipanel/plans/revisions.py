"""Restated counts: what was known when, what is still to come, and series that add up."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from epipanel.functions.shipping import ship_with_tasks
from epipanel.sinks.tables import write_table
from epipanel.sources.tables import read_panel, read_table


def count_version_history(bulletins: DataFrame) -> DataFrame:
    """Every version of a municipality's counts for a day, with the dates between which it was current.

    A bulletin that repeats the counts of the one before opens no version. The newest
    version has no ``valid_to``; the others end the day before the next one begins.
    """
    by_issue = Window.partitionBy("municipality_code", "report_date").orderBy("issue_date")
    opened = bulletins.withColumns({
        "_first": F.row_number().over(by_issue) == 1,
        "_same": F.col("cases_new").eqNullSafe(F.lag("cases_new").over(by_issue))
        & F.col("deaths_new").eqNullSafe(F.lag("deaths_new").over(by_issue)),
    }).where(F.col("_first") | ~F.col("_same"))
    return opened.select(
        "municipality_code", "report_date", F.row_number().over(by_issue).alias("version"),
        F.col("issue_date").alias("valid_from"), F.date_sub(F.lead("issue_date").over(by_issue), 1).alias("valid_to"),
        "state", "cases_new", "deaths_new")


def count_version_history_job(spark: SparkSession, base: str, table: str = "count_version_history") -> DataFrame:
    """Store the history as a table and return it as stored."""
    write_table(count_version_history(read_table(spark, base, "count_versions")), table)
    return spark.table(table)


def restated_changes(bulletins: DataFrame) -> DataFrame:
    """By how much each bulletin changed a municipality's new cases of a day; the changes of a day add up to its newest figure."""
    cases = F.coalesce("cases_new", F.lit(0))
    by_issue = Window.partitionBy("state", "municipality_code", "report_date").orderBy("issue_date")
    return bulletins.select("state", "municipality_code", "report_date", "issue_date",
                            (cases - F.coalesce(F.lag(cases).over(by_issue), F.lit(0))).alias("change"))


def growth_to_come(changes: DataFrame, last_issue: dt.date, settled: int) -> list[float]:
    """For each age in days, the factor by which the count of a day of that age still grows until it is ``settled`` days old.

    Counts of all places are compared from one age to the next, over the days that have reached the later one, and these
    steps are chained. The aggregate has one row per age.
    """
    reached = F.least(F.datediff(F.lit(last_issue), "report_date"), F.lit(settled))
    aged = (changes.groupBy("report_date", F.greatest(F.datediff("issue_date", "report_date"), F.lit(0)).alias("since"))
            .agg(F.sum("change").alias("change")).withColumn("reached", reached).where("since <= reached"))
    ages = aged.select("change", "reached", F.explode(F.sequence("since", "reached")).alias("age")).groupBy("age").agg(
        F.sum("change").alias("known"), F.sum(F.when(F.col("age") < F.col("reached"), F.col("change"))).alias("carried"))
    by_age = {r.age: r for r in ages.collect()}
    factors = [1.0]
    for age in range(settled - 1, -1, -1):
        now, later = by_age.get(age), by_age.get(age + 1)
        step = later.known / now.carried if now and later and now.carried and now.carried > 0 else 1.0
        factors.append(factors[-1] * step)
    return factors[::-1]


def nowcast_backfill(bulletins: DataFrame, settled: int = 42) -> DataFrame:
    """Eventual new cases of each state's recent days, which later bulletins will still raise.

    A day's reported count is multiplied by the growth that earlier days showed from the same age on. Days of ``settled`` days
    or more are taken as final and left out. ``days_old`` counts from the newest bulletin.
    """
    last_issue = bulletins.agg(F.max("issue_date")).first()[0]
    changes = restated_changes(bulletins)
    factors = growth_to_come(changes, last_issue, settled) if last_issue else [1.0]
    days = changes.groupBy("state", "report_date").agg(F.sum("change").alias("reported_cases"))
    return days.withColumn("days_old", F.datediff(F.lit(last_issue).cast("date"), "report_date")).where(
        F.col("days_old").between(0, settled - 1)).select(
        "state", "report_date", "days_old", "reported_cases", F.get(F.lit(factors), "days_old").alias("factor"),
        (F.col("reported_cases") * F.get(F.lit(factors), "days_old")).alias("nowcast_cases"))


def hotspot_replay(bulletins: DataFrame, panel: DataFrame, threshold: float = 150.0, days: int = 14) -> DataFrame:
    """Each past day's incidence hotspots as known then, held against the final counts.

    A hotspot has ``threshold`` or more new cases per 100,000 residents in the last ``days`` days. Per bulletin and state,
    ``flagged`` counts the hotspots known on the day, ``confirmed`` those that the final counts bear out, and ``missed``
    those that only the final counts show. Every change adds to a place's two sums on the day it takes effect and leaves them when its
    day is too old, so no day's list is computed from the start.
    """
    left = F.date_add("report_date", days)
    in_time = F.when(F.col("issue_date") < left, F.col("change")).otherwise(0)
    nothing = F.lit(0).cast("long")

    def step(date: Column, known: Column, final: Column) -> Column:
        return F.struct(date.alias("date"), known.alias("known"), final.alias("final"))

    steps = restated_changes(bulletins).select("state", "municipality_code", F.inline(F.array(
        step(F.col("report_date"), nothing, F.col("change")),
        step(F.greatest("report_date", "issue_date"), in_time, nothing),
        step(left, -in_time, -F.col("change")))))
    by_date = Window.partitionBy("state", "municipality_code").orderBy("date")
    sums = steps.groupBy("state", "municipality_code", "date").agg(F.sum("known").alias("known"), F.sum("final").alias("final")).select(
        "state", "municipality_code", "date", F.date_sub(F.lead("date").over(by_date), 1).alias("until"),
        F.sum("known").over(by_date).alias("known"), F.sum("final").over(by_date).alias("final"))
    people = panel.where("municipality_code is not null").groupBy("municipality_code").agg(F.max("population").alias("population"))
    hot = sums.join(people.where("population > 0"), "municipality_code").select(
        "state", F.explode(F.sequence("date", "until")).alias("issue_date"),
        *[(F.col(figure) / F.col("population") * 100_000 >= threshold).alias(figure) for figure in ("known", "final")],
    ).where("known or final")
    issues = bulletins.select("issue_date").distinct()
    first = bulletins.agg(F.date_add(F.min("issue_date"), days - 1).alias("first"))  # one row
    return hot.join(issues.join(first, F.col("issue_date") >= F.col("first")), "issue_date", "left_semi").groupBy("issue_date", "state").agg(
        F.count_if("known").alias("flagged"), F.count_if(F.col("known") & F.col("final")).alias("confirmed"),
        F.count_if(~F.col("known")).alias("missed"))


def nowcast_backfill_job(spark: SparkSession, base: str) -> DataFrame:
    return nowcast_backfill(read_table(spark, base, "count_versions"))


def hotspot_replay_job(spark: SparkSession, base: str) -> DataFrame:
    return hotspot_replay(read_table(spark, base, "count_versions"), read_panel(spark, base))


def rising_fit(figures: np.ndarray) -> np.ndarray:
    """The never-falling series closest to ``figures`` by squares, from 0 up to and ending in the last figure."""
    last = max(float(figures[-1]), 0.0)
    means: list[float] = []
    sizes: list[int] = []
    for value in figures[:-1]:
        mean, size = float(value), 1
        while means and means[-1] >= mean:  # neighbours out of order share their mean
            before, many = means.pop(), sizes.pop()
            mean, size = (before * many + mean * size) / (many + size), many + size
        means.append(mean)
        sizes.append(size)
    return np.append(np.clip(np.repeat(means, sizes), 0.0, last), last)


def _clean_place(rows: pd.DataFrame) -> pd.DataFrame:
    """One place's days, of which each has one row, as a complete series."""
    rows = rows.set_index(pd.to_datetime(rows["report_date"])).sort_index()
    days = pd.date_range(rows.index[0], rows.index[-1])
    out = pd.DataFrame({"municipality_code": rows["municipality_code"].iloc[0], "report_date": days.date,
                        "reported": days.isin(rows.index)})
    for kind in ("cases", "deaths"):
        figures = rows[f"{kind}_total"].dropna()
        if len(figures):
            figures = pd.Series(rising_fit(figures.to_numpy("float64")), figures.index)
        total = figures.reindex(days).astype("float64").ffill().fillna(0.0).to_numpy()
        out[f"{kind}_total"] = total
        out[f"{kind}_new"] = np.diff(total, prepend=0.0).round(8)
    return out


def clean_municipal_series(panel: DataFrame) -> DataFrame:
    """Daily municipal series without gaps, negative counts or falling totals.

    Each place has a row for every calendar day from its first to its last report; ``reported`` tells
    which days had one. Totals are the closest never-falling series to the reported ones and end in
    the latest; daily counts are their rise. Repeated reports are reduced before
    the shuffle, so a place's group holds one row per day.
    """
    days = (panel.where("municipality_code is not null and report_date is not null")
            .groupBy("municipality_code", "report_date")
            .agg(F.max("cases_total").cast("double").alias("cases_total"),
                 F.max("deaths_total").cast("double").alias("deaths_total")))
    return days.groupBy("municipality_code").applyInPandas(
        _clean_place, "municipality_code string, report_date date, cases_total double, cases_new double, "
                      "deaths_total double, deaths_new double, reported boolean")


def clean_municipal_series_job(spark: SparkSession, base: str) -> DataFrame:
    return clean_municipal_series(read_panel(spark, base))


# The same history in DuckDB SQL.
COUNT_VERSION_HISTORY_SQL = """
WITH told AS (
  SELECT *, row_number() OVER w AS place, lag(cases_new) OVER w AS cases_before, lag(deaths_new) OVER w AS deaths_before
  FROM count_versions WINDOW w AS (PARTITION BY municipality_code, report_date ORDER BY issue_date)),
opened AS (
  SELECT * FROM told WHERE place = 1 OR cases_new IS DISTINCT FROM cases_before OR deaths_new IS DISTINCT FROM deaths_before)
SELECT municipality_code, report_date, CAST(row_number() OVER w AS INTEGER) AS version, issue_date AS valid_from,
       lead(issue_date) OVER w - 1 AS valid_to, state, cases_new, deaths_new
FROM opened WINDOW w AS (PARTITION BY municipality_code, report_date ORDER BY issue_date)
"""

# The same replay in DuckDB SQL, which looks every past day up anew.
HOTSPOT_REPLAY_SQL = """
WITH people AS (SELECT municipality_code, max(population) AS population FROM case_panel GROUP BY 1 HAVING max(population) > 0),
issues AS (SELECT DISTINCT issue_date AS d FROM count_versions WHERE issue_date >= (SELECT min(issue_date) + 13 FROM count_versions)),
days AS (
  SELECT d, state, municipality_code, report_date, max_by(coalesce(cases_new, 0), issue_date) AS final,
         max_by(coalesce(cases_new, 0), issue_date) FILTER (issue_date <= d) AS known
  FROM issues JOIN count_versions ON report_date BETWEEN d - 13 AND d GROUP BY ALL),
places AS (
  SELECT d, state, coalesce(sum(known), 0) / any_value(population) * 100000 >= 150 AS known,
         sum(final) / any_value(population) * 100000 >= 150 AS final
  FROM days JOIN people USING (municipality_code) GROUP BY d, state, municipality_code)
SELECT d AS issue_date, state, count(*) FILTER (known) AS flagged, count(*) FILTER (known AND final) AS confirmed,
       count(*) FILTER (final AND NOT known) AS missed
FROM places WHERE known OR final GROUP BY d, state
"""

ship_with_tasks(__name__)
