"""Streams that watch others: places that fall silent, and published cards that disagree with the panel."""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from epipanel.functions.messages import decode_deaths_card
from epipanel.functions.shipping import ship_with_tasks
from epipanel.operators.levels import is_national
from epipanel.plans.topic import CARD_HISTORY_SQL
from epipanel.sinks.versioned import read_current, replace_versioned

ALARMS = "array<struct<silent_from:date,silent_weeks:int,resumed_on:date>>"


def followed(alarms: list, known: bool, reported: set[dt.date], weeks: list[dt.date]) -> list[tuple]:
    """A place's alarms after further weeks: a week without its report opens one or goes on, a report closes it."""
    found = [tuple(a) for a in alarms]
    for week in weeks:
        silent = bool(found) and found[-1][2] is None
        if week in reported:
            if silent:
                found[-1] = (*found[-1][:2], week)
            known = True
        elif silent:
            found[-1] = (found[-1][0], found[-1][1] + 1, None)
        elif known:
            found.append((week, 1, None))
    return found


def silent_places_stream(visits: DataFrame, table: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Keep an alarm for every place that stops sending its weekly figures, until it reports again.

    ``visits`` arrive in order of ``week_start``. The table holds a row per place with all its alarms and the newest week
    it has taken in. Each batch replaces it whole and leaves out weeks already taken in, so a batch that is
    repeated after a stop changes nothing. Weeks in which no place reports don't count.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        stored = read_current(spark, table) if spark.catalog.tableExists(table) else spark.createDataFrame(
            [], f"municipality_code string, alarms {ALARMS}, last_week date")
        last = stored.agg(F.max("last_week")).first()[0]
        new = batch.where("municipality_code is not null and week_start is not null")
        if last is not None:
            new = new.where(F.col("week_start") > F.lit(last))
        weeks = sorted(r[0] for r in new.select("week_start").distinct().collect())  # the calendar's, not the data's size
        if not weeks:
            return

        def follow(rows: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for places in rows:
                yield pd.DataFrame({
                    "municipality_code": places["municipality_code"], "last_week": weeks[-1],
                    "alarms": [followed([] if old is None else [(a["silent_from"], a["silent_weeks"], a["resumed_on"]) for a in old],
                                        old is not None, set() if sent is None else set(sent), weeks)
                               for old, sent in zip(places["alarms"], places["sent"])]})

        sent = new.groupBy("municipality_code").agg(F.collect_set("week_start").alias("sent"))
        places = stored.select("municipality_code", "alarms").join(sent, "municipality_code", "full")
        replace_versioned(places.mapInPandas(follow, f"municipality_code string, alarms {ALARMS}, last_week date"), table)

    writer = visits.writeStream.option("checkpointLocation", checkpoint).foreachBatch(write)
    return (writer.trigger(**trigger) if trigger else writer).start()


def silent_places(spark: SparkSession, table: str) -> DataFrame:
    """All alarms so far; those still open have no ``resumed_on``."""
    return read_current(spark, table).select("municipality_code", F.inline("alarms"))


def card_check_stream(messages: DataFrame, panel: DataFrame, table: str, checkpoint: str,
                      trigger: dict | None = None) -> StreamingQuery:
    """Compare each published deaths card with the panel's national row of its day, whichever arrives first.

    Both streams feed one state per day: its cards, and the row with the largest totals so far. So a card whose row is late or
    missing is shown at once without it, and completed when the row comes. The table holds a row per delivered card.
    """
    cards = decode_deaths_card(messages).where("valid").select(
        F.date_sub(F.to_date("timestamp"), 1).alias("report_date"),
        F.struct("partition", "offset", F.col("deaths_total").alias("card_deaths")).alias("card"),
        F.lit(None).cast("struct<cases_total:bigint,deaths_total:bigint>").alias("figures"))
    days = panel.where(is_national() & F.col("report_date").isNotNull()).select(
        "report_date", F.lit(None).cast("struct<partition:int,offset:bigint,card_deaths:double>").alias("card"),
        F.struct("cases_total", "deaths_total").alias("figures"))
    by_day = cards.unionByName(days).groupBy("report_date").agg(
        F.collect_set("card").alias("cards"), F.max("figures").alias("figures"))

    def write(batch: DataFrame, batch_id: int) -> None:
        checked = batch.select("report_date", F.inline("cards"), F.col("figures.deaths_total").alias("panel_deaths"))
        replace_versioned(checked.select(
            "partition", "offset", "report_date", "card_deaths", "panel_deaths",
            (F.col("card_deaths") - F.col("panel_deaths")).alias("difference")), table)

    writer = by_day.writeStream.outputMode("complete").option("checkpointLocation", checkpoint).foreachBatch(write)
    return (writer.trigger(**trigger) if trigger else writer).start()


# The final results in DuckDB SQL, over the whole tables.
SILENT_PLACES_SQL = """
WITH weeks AS (
  SELECT week_start, row_number() OVER (ORDER BY week_start) AS n FROM (SELECT DISTINCT week_start FROM weekly_visits)),
told AS (SELECT DISTINCT municipality_code, week_start, n FROM weekly_visits JOIN weeks USING (week_start)),
gaps AS (
  SELECT municipality_code, n + 1 AS silent, lead(week_start) OVER w AS resumed_on,
         coalesce(lead(n) OVER w, (SELECT max(n) + 1 FROM weeks)) - n - 1 AS many
  FROM told WINDOW w AS (PARTITION BY municipality_code ORDER BY n))
SELECT municipality_code, week_start AS silent_from, CAST(many AS INTEGER) AS silent_weeks, resumed_on
FROM gaps JOIN weeks ON n = silent WHERE many > 0
"""

CARD_CHECK_SQL = f"""
WITH cards AS (
  SELECT h."partition", h."offset", CAST(m.timestamp AS DATE) - 1 AS report_date, h.deaths_total AS card_deaths
  FROM ({CARD_HISTORY_SQL}) h JOIN topic_messages m ON h."partition" = m."partition" AND h."offset" = m."offset" WHERE h.valid),
days AS (
  SELECT report_date, deaths_total AS panel_deaths FROM case_panel WHERE region = 'Brasil' AND report_date IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY report_date ORDER BY cases_total DESC NULLS LAST, deaths_total DESC NULLS LAST) = 1)
SELECT "partition", "offset", report_date, card_deaths, panel_deaths, card_deaths - panel_deaths AS difference
FROM cards LEFT JOIN days USING (report_date)
"""

ship_with_tasks(__name__)
