"""Estimates where plain figures mislead or cost too much: rates of small places, counts over any range of months."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from epipanel.operators.resolve import pick_from_files
from epipanel.sinks.tables import write_table
from epipanel.sources.tables import read_panel

SKETCH_BITS = 12  # logarithm of the registers in a distinct-count sketch: a standard error of 1.6%


def small_area_rates(panel: DataFrame) -> DataFrame:
    """Death rates per 100,000 of every municipality, raw and drawn towards its state's rate.

    The weight of a place's own rate is the share of its spread that the state's places differ by beyond chance:
    the fewer people live there, the more of its rate is chance. Places are taken at their latest report;
    those without deaths or population known there are left out.
    """
    reports = panel.where("state is not null and municipality_code is not null and report_date is not null")
    latest = pick_from_files(reports, ["state", "municipality_code"], ["report_date", "deaths_total", "population"])
    places = latest.where("deaths_total >= 0 and population > 0").withColumn("rate", F.col("deaths_total") / F.col("population"))
    means = places.groupBy("state").agg(
        (F.sum("deaths_total") / F.sum("population")).alias("mean"), F.count("*").alias("places"), F.sum("population").alias("people"))
    known = places.join(means, "state")
    spread = known.groupBy("state").agg(
        F.sum(F.col("population") * (F.col("rate") - F.col("mean")) ** 2).alias("squares"))
    excess = F.greatest(F.col("squares") / F.col("people") - F.col("mean") * F.col("places") / F.col("people"), F.lit(0.0))
    own = F.when(excess > 0, excess / (excess + F.col("mean") / F.col("population"))).otherwise(0.0)
    return known.join(spread, "state").select(
        "state", "municipality_code", "population", "deaths_total", (F.col("rate") * 100_000).alias("raw_rate"),
        ((F.col("mean") + own * (F.col("rate") - F.col("mean"))) * 100_000).alias("smoothed_rate"))


def daily_place_sketches(panel: DataFrame) -> DataFrame:
    """Per state and day, a small summary from which the number of places with new cases can be told."""
    active = panel.where("state is not null and municipality_code is not null and report_date is not null and cases_new > 0")
    return active.groupBy("state", "report_date").agg(
        F.hll_sketch_agg("municipality_code", F.lit(SKETCH_BITS)).alias("places"))


def places_in_any_range(sketches: DataFrame) -> DataFrame:
    """For each state and range of months, about how many municipalities had new cases.

    Answered from the daily summaries alone: those of a range are merged, so a place that was active in several months
    counts once. The number of rows depends on the calendar, not on the panel.
    """
    monthly = sketches.groupBy("state", F.trunc("report_date", "month").alias("month")).agg(F.hll_union_agg("places").alias("places"))
    months = monthly.select("month").distinct()
    ranges = months.select(F.col("month").alias("from_month")).join(
        months.select(F.col("month").alias("to_month")), F.col("from_month") <= F.col("to_month"))
    within = F.col("month").between(F.col("from_month"), F.col("to_month"))
    return monthly.join(ranges, within).groupBy("state", "from_month", "to_month").agg(
        F.hll_sketch_estimate(F.hll_union_agg("places")).cast("double").alias("places"))


def small_area_rates_job(spark: SparkSession, base: str) -> DataFrame:
    return small_area_rates(read_panel(spark, base))


def places_in_any_range_job(spark: SparkSession, base: str, table: str = "daily_place_sketches") -> DataFrame:
    """Store the daily summaries as a table and answer every range from it."""
    write_table(daily_place_sketches(read_panel(spark, base)), table)
    return places_in_any_range(spark.table(table))


# The same rates in DuckDB SQL.
SMALL_AREA_RATES_SQL = """
WITH latest AS (
  SELECT * FROM case_panel WHERE state IS NOT NULL AND municipality_code IS NOT NULL AND report_date IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY state, municipality_code
    ORDER BY report_date DESC, deaths_total DESC NULLS LAST, population DESC NULLS LAST) = 1),
places AS (
  SELECT state, municipality_code, population, deaths_total, deaths_total / population AS r
  FROM latest WHERE deaths_total >= 0 AND population > 0),
means AS (SELECT state, sum(deaths_total) / sum(population) AS m, count(*) AS k, sum(population) AS people FROM places GROUP BY state),
spreads AS (
  SELECT state, any_value(m) AS m, greatest(sum(population * (r - m) ** 2) / any_value(people) - any_value(m * k / people), 0) AS v
  FROM places JOIN means USING (state) GROUP BY state)
SELECT state, municipality_code, population, deaths_total, r * 100000 AS raw_rate,
       (m + CASE WHEN v > 0 THEN v / (v + m / population) ELSE 0 END * (r - m)) * 100000 AS smoothed_rate
FROM places JOIN spreads USING (state)
"""
