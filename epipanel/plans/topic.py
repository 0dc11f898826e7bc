"""The deaths-card topic: read-back, decoding, latest card and delivery audits.

Each reporting run published the national deaths card as one keyless JSON
message; publication is at least once, so the topic holds repeats, and
early runs used older field names. These jobs read every retained message
from the earliest offset.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from epipanel.functions.messages import DEATHS_CARD_FIELDS, card_problem, decode_deaths_card, message_text
from epipanel.operators.resolve import pick_one
from epipanel.sinks.tables import write_table
from epipanel.sources.tables import read_topic_messages

DEATHS_TOPIC = "topic-deaths-card"
FIGURES = [current for current, _ in DEATHS_CARD_FIELDS]


def card_readback(messages: DataFrame, topic: str = DEATHS_TOPIC) -> DataFrame:
    """Every message of the topic with its value as UTF-8 text, unparsed."""
    return messages.where(F.col("topic") == F.lit(topic)).select(
        "partition", "offset", message_text("value").alias("value"))


def card_history(messages: DataFrame) -> DataFrame:
    """Every message decoded into typed card figures, with ``valid`` false when unreadable."""
    decoded = decode_deaths_card(messages)
    return decoded.select("partition", "offset", F.col("timestamp").alias("published_at"), "valid", *FIGURES)


def latest_card(messages: DataFrame) -> DataFrame:
    """The readable card with the latest publish time (ties: higher partition, then offset).

    Always exactly one row; all NULL when no message is readable.
    """
    decoded = card_history(messages).where(F.col("valid"))
    row = pick_one(decoded, ["published_at", "partition", "offset"], FIGURES)
    return row.select("published_at", *FIGURES)


def duplicate_deliveries(messages: DataFrame) -> DataFrame:
    """Messages delivered more than once: same topic and identical value bytes."""
    g = messages.groupBy("topic", "value").agg(
        F.count(F.lit(1)).alias("copies"), F.min("timestamp").alias("first_at"), F.max("timestamp").alias("last_at"))
    return g.where(F.col("copies") > 1).select("topic", message_text("value").alias("value"), "copies",
                                               "first_at", "last_at")


def malformed_messages(messages: DataFrame) -> DataFrame:
    """Messages that are not a complete card, with the reason."""
    out = messages.select("partition", "offset", card_problem("value").alias("reason"),
                          message_text("value").alias("value"))
    return out.where(F.col("reason").isNotNull())


def publish_gaps(messages: DataFrame) -> DataFrame:
    """Days between the first and last publish day on which nothing was published."""
    days = messages.select(F.to_date("timestamp").alias("day")).where(F.col("day").isNotNull()).distinct()
    bounds = days.agg(F.min("day").alias("lo"), F.max("day").alias("hi"))
    # One row per calendar day in the range: bounded by the length of the history.
    calendar = bounds.where(F.col("lo").isNotNull()).select(
        F.explode(F.sequence("lo", "hi")).alias("missing_day"))
    return calendar.join(days, calendar["missing_day"] == days["day"], "left_anti")


def card_readback_job(spark: SparkSession, base: str) -> DataFrame:
    return card_readback(read_topic_messages(spark, base))


def card_history_job(spark: SparkSession, base: str) -> DataFrame:
    return card_history(read_topic_messages(spark, base))


def latest_card_job(spark: SparkSession, base: str) -> DataFrame:
    return latest_card(read_topic_messages(spark, base))


def duplicate_deliveries_job(spark: SparkSession, base: str) -> DataFrame:
    return duplicate_deliveries(read_topic_messages(spark, base))


def malformed_messages_job(spark: SparkSession, base: str, table: str = "topic_quarantine") -> DataFrame:
    """Keep messages that are not a complete card, with their reason, in a table (replaced); return it."""
    write_table(malformed_messages(read_topic_messages(spark, base)), table)
    return spark.table(table)


def publish_gaps_job(spark: SparkSession, base: str) -> DataFrame:
    return publish_gaps(read_topic_messages(spark, base))


# The same results in DuckDB SQL, over a view named topic_messages.

CARD_READBACK_SQL = """
SELECT "partition", "offset", decode(value) AS value FROM topic_messages WHERE topic = 'topic-deaths-card'
"""

_DECODE_CTE = """
WITH m AS (SELECT *, decode(value) AS txt FROM topic_messages),
j AS (SELECT *, CASE WHEN trim(txt) LIKE '{%}' AND json_valid(txt) AND json_type(txt) = 'OBJECT'
                     THEN CAST(txt AS JSON) END AS obj FROM m),
k AS (SELECT *, json_keys(obj) AS ks FROM j),
f AS (SELECT *,
  CASE WHEN list_contains(ks, 'deaths_total') THEN obj->>'deaths_total' ELSE obj->>'Obitos_Acumulados' END AS s1,
  CASE WHEN list_contains(ks, 'deaths_new') THEN obj->>'deaths_new' ELSE obj->>'Obitos_Novos' END AS s2,
  CASE WHEN list_contains(ks, 'lethality') THEN obj->>'lethality' ELSE obj->>'Letalidade' END AS s3,
  CASE WHEN list_contains(ks, 'mortality') THEN obj->>'mortality' ELSE obj->>'Mortalidade' END AS s4
  FROM k),
d AS (SELECT *, obj IS NOT NULL AS valid,
  TRY_CAST(replace(s1, ',', '') AS DOUBLE) AS deaths_total, TRY_CAST(replace(s2, ',', '') AS DOUBLE) AS deaths_new,
  TRY_CAST(replace(s3, ',', '') AS DOUBLE) AS lethality, TRY_CAST(replace(s4, ',', '') AS DOUBLE) AS mortality
  FROM f)
"""

CARD_HISTORY_SQL = _DECODE_CTE + """
SELECT "partition", "offset", "timestamp" AS published_at, valid, deaths_total, deaths_new, lethality, mortality FROM d
"""

LATEST_CARD_SQL = _DECODE_CTE + """
, pick AS (SELECT * FROM d WHERE valid ORDER BY "timestamp" DESC, "partition" DESC, "offset" DESC LIMIT 1)
SELECT pick."timestamp" AS published_at, deaths_total, deaths_new, lethality, mortality
FROM (SELECT 1 AS k) one LEFT JOIN pick ON TRUE
"""

DUPLICATE_DELIVERIES_SQL = """
SELECT topic, decode(value) AS value, count(*) AS copies, min("timestamp") AS first_at, max("timestamp") AS last_at
FROM topic_messages GROUP BY topic, value HAVING count(*) > 1
"""

MALFORMED_MESSAGES_SQL = _DECODE_CTE + """
SELECT "partition", "offset",
  CASE WHEN obj IS NULL THEN 'not_json'
       WHEN NOT ((list_contains(ks, 'deaths_total') OR list_contains(ks, 'Obitos_Acumulados'))
             AND (list_contains(ks, 'deaths_new') OR list_contains(ks, 'Obitos_Novos'))
             AND (list_contains(ks, 'lethality') OR list_contains(ks, 'Letalidade'))
             AND (list_contains(ks, 'mortality') OR list_contains(ks, 'Mortalidade'))) THEN 'missing_field'
  END AS reason, txt AS value
FROM d WHERE obj IS NULL OR NOT ((list_contains(ks, 'deaths_total') OR list_contains(ks, 'Obitos_Acumulados'))
             AND (list_contains(ks, 'deaths_new') OR list_contains(ks, 'Obitos_Novos'))
             AND (list_contains(ks, 'lethality') OR list_contains(ks, 'Letalidade'))
             AND (list_contains(ks, 'mortality') OR list_contains(ks, 'Mortalidade')))
"""

PUBLISH_GAPS_SQL = """
WITH d AS (SELECT DISTINCT CAST("timestamp" AS DATE) AS day FROM topic_messages),
c AS (SELECT CAST(unnest(generate_series(min(day), max(day), INTERVAL 1 DAY)) AS DATE) AS missing_day FROM d)
SELECT missing_day FROM c WHERE missing_day NOT IN (SELECT day FROM d)
"""
