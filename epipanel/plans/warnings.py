"""Early warning of incidence hotspots, learned from the panel's own past."""

from __future__ import annotations

import datetime as dt

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from epipanel.operators.levels import is_national
from epipanel.operators.resolve import pick_from_files
from epipanel.session import checkpoint_root
from epipanel.sources.tables import read_panel

HORIZON = 2  # weeks ahead
SEEN = 12  # weeks from which a place's own level is told
LEARNED = 30  # earlier weeks from which probabilities are learned
HOT = 150.0  # new cases per 100,000 in two weeks
PRIOR = 3.0  # cases by which a small place's level is drawn to the common one
RESULT = "municipality_code string, probability double"


def weekly_histories(panel: DataFrame, cutoff: dt.date) -> DataFrame:
    """Population and new cases of each municipality, week by week back from the cutoff (``cases[0]`` is the newest)."""
    known = panel.where(F.col("municipality_code").isNotNull() & (F.col("report_date") <= F.lit(cutoff)))
    days = pick_from_files(known, ["municipality_code", "report_date"], ["cases_total", "deaths_total", "cases_new", "population"])
    weeks = days.groupBy("municipality_code", F.floor(F.datediff(F.lit(cutoff), "report_date") / 7).cast("int").alias("week")).agg(
        F.sum("cases_new").alias("cases"), F.max(F.struct("report_date", "population")).alias("latest"))
    places = weeks.groupBy("municipality_code").agg(
        F.max("latest").getField("population").alias("population"),
        F.map_from_entries(F.collect_list(F.struct("week", "cases"))).alias("by_week"))  # as long as the calendar
    length = F.lit(HORIZON + LEARNED + SEEN - 1)
    return places.where("population > 0").select("municipality_code", "population", F.transform(
        F.sequence(F.lit(0), length), lambda i: F.coalesce(F.col("by_week")[i], F.lit(0))).alias("cases"))


def outlook(histories: DataFrame) -> DataFrame:
    """At the end of each week, ``back`` weeks before the cutoff: how far the cases expected next exceed a hotspot's.

    All places together tell the course: their last two weeks go on as they changed. A place follows at its own level, its share of
    cases over the last weeks. ``excess`` is in standard deviations, ``ratio`` a logarithm, and ``label`` what came.
    """
    people = histories.agg(F.sum("population")).first()[0]
    by_week = {r.pos: r.cases for r in histories.select(F.posexplode("cases")).groupBy("pos").agg(F.sum("col").alias("cases")).collect()}
    totals = [max(by_week[i], 1) / people for i in range(len(by_week))] if by_week else []  # one number a week
    pairs = [a + b for a, b in zip(totals, totals[1:])]
    ends = range(min(LEARNED + HORIZON, len(totals) - SEEN + 1))
    ahead = F.lit([pairs[i] * (pairs[i] / pairs[i + 1]) ** HORIZON for i in ends])
    common = F.lit([sum(totals[i:i + SEEN]) for i in ends])

    def cases(first: Column, weeks: int) -> Column:
        return F.aggregate(F.slice("cases", first + 1, weeks), F.lit(0).cast("long"), lambda total, x: total + x)

    back, population = F.col("back"), F.col("population")
    weeks = histories.select("*", F.explode(F.lit(list(ends))).alias("back")).where(f"back = 0 or back >= {HORIZON}")
    level = (F.greatest(cases(back, SEEN), F.lit(0)) + PRIOR) / (F.get(common, back) * population + PRIOR)
    expected = F.get(ahead, back) * population * level
    needed = population * HOT / 100_000
    return weeks.select(
        "municipality_code", "back", ((expected - needed) / F.sqrt(expected + (0.15 * expected) ** 2)).alias("excess"),
        F.log((expected + 0.5) / (needed + 0.5)).alias("ratio"),
        F.when(back > 0, (cases(back - HORIZON, HORIZON) >= needed).cast("double")).alias("label"))


def hotspot_warning(panel: DataFrame) -> DataFrame:
    """Probability that each municipality is an incidence hotspot in the two weeks after the cutoff.

    The cutoff lies two weeks before the newest national report, so the forecast can be held against what came. A logistic
    model learns from earlier weeks how often an outlook came true; later rows aren't read.
    """
    spark = panel.sparkSession
    checkpoint_root(spark)
    last = panel.where(is_national()).agg(F.max("report_date")).first()[0]
    if last is None:
        return spark.createDataFrame([], RESULT)
    histories = weekly_histories(panel, last - dt.timedelta(7 * HORIZON)).checkpoint()
    if histories.isEmpty():
        return spark.createDataFrame([], RESULT)
    seen = VectorAssembler(inputCols=["excess", "ratio"], outputCol="features").transform(outlook(histories)).checkpoint()
    past, now = seen.where("back > 0"), seen.where("back = 0")
    share = past.agg(F.avg("label")).first()[0]
    if share in (None, 0.0, 1.0):  # nothing to tell apart
        return now.select("municipality_code", F.lit(share or 0.0).alias("probability"))
    model = LogisticRegression(regParam=0.001).fit(past)
    return model.transform(now).select("municipality_code", vector_to_array("probability")[1].alias("probability"))


def hotspot_warning_job(spark: SparkSession, base: str) -> DataFrame:
    return hotspot_warning(read_panel(spark, base))
