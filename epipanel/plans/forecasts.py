"""Weekly forecasts that add up from municipalities to the country."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from epipanel.functions.calendar import week_start
from epipanel.operators.resolve import pick_from_files
from epipanel.sources.tables import read_panel

CUTOFFS = (2, 6, 10, 14, 18, 22)  # weeks before the panel's last full week
HORIZON = 2  # weeks ahead
LEVEL_WEEKS = 6  # weeks from which a municipality's share is told
DAMPING = 0.8  # how much of the last week's growth goes on
MOST_GROWTH = 3.0  # by which the country's cases may multiply, or divide, in a week
RESULT = "cutoff date, level string, state string, municipality_code string, week_start date, predicted double"


def coherent_forecasts(panel: DataFrame) -> DataFrame:
    """New cases of the next two weeks for every municipality, its state and the country, as forecast at six cutoffs.

    The country's course is the steadiest, so its cases are carried on as they grew in the last week. Each municipality gets its
    share of the last six weeks' cases, and states and country are the sums of their municipalities; so all
    levels add up. Only reports up to a cutoff are used for it. Without dated reports there are no rows.
    """
    latest = panel.agg(F.max("report_date")).first()[0]
    if latest is None:
        return panel.sparkSession.createDataFrame([], RESULT)
    saturday = latest - dt.timedelta((latest.weekday() - 5) % 7)
    cutoffs = F.lit([saturday - dt.timedelta(7 * weeks) for weeks in CUTOFFS])
    days = pick_from_files(panel.where("state is not null and municipality_code is not null and report_date is not null"),
                           ["state", "municipality_code", "report_date"], ["cases_total", "cases_new"])
    weekly = days.groupBy("state", "municipality_code", week_start("report_date").alias("week")).agg(
        F.coalesce(F.sum("cases_new"), F.lit(0)).alias("cases"))
    ago = F.floor(F.datediff("cutoff", "week") / 7)  # 0 in the week that the cutoff ends
    places = weekly.select("*", F.explode(cutoffs).alias("cutoff")).where("week <= cutoff").groupBy(
        "cutoff", "state", "municipality_code").agg(
        F.greatest(F.sum(F.when(ago < LEVEL_WEEKS, F.col("cases")).otherwise(0)), F.lit(0)).alias("recent"),
        *[F.sum(F.when(ago == weeks, F.col("cases")).otherwise(0)).alias(name) for weeks, name in enumerate(("now", "before"))])
    country = places.groupBy("cutoff").agg(*[F.greatest(F.sum(c), F.lit(0)).alias("all_" + c) for c in ("recent", "now", "before")])
    growth = F.when((F.col("all_now") > 0) & (F.col("all_before") > 0), F.least(F.greatest(
        F.col("all_now") / F.col("all_before"), F.lit(1 / MOST_GROWTH)), F.lit(MOST_GROWTH))).otherwise(1.0)
    share = F.when(F.col("all_recent") > 0, F.col("recent") / F.col("all_recent")).otherwise(0.0)
    ahead = places.join(F.broadcast(country), "cutoff").select(  # one row per cutoff
        "cutoff", "state", "municipality_code", share.alias("share"), "all_now", growth.alias("growth"),
        F.explode(F.sequence(F.lit(1), F.lit(HORIZON))).alias("ahead"))
    forecast = ahead.select("cutoff", "state", "municipality_code", F.date_add("cutoff", F.col("ahead") * 7 - 6).alias("week_start"),
                            (F.col("share") * F.col("all_now") * F.col("growth") ** (DAMPING * F.col("ahead"))).alias("predicted"))
    every, columns = ["cutoff", "week_start"], ["cutoff", "week_start", "state", "municipality_code"]
    level = (F.when(F.grouping("state") == 1, "national").when(F.grouping("municipality_code") == 1, "state").otherwise("municipality"))
    return forecast.groupingSets([columns, [*every, "state"], every], *columns).agg(
        level.alias("level"), F.sum("predicted").alias("predicted")).select(
        "cutoff", "level", "state", "municipality_code", "week_start", "predicted")


def coherent_forecasts_job(spark: SparkSession, base: str) -> DataFrame:
    return coherent_forecasts(read_panel(spark, base))
