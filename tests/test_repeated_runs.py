"""Runs repeated by a new session over the same warehouse, and inputs with unusual endings."""

import datetime
import os
import subprocess
import sys

from pyspark.sql import functions as F
from epipanel.plans.quality import panel_dedup
from epipanel.schema import PANEL_COLUMNS
from epipanel.sources.extract import raw_file_audit

RUN = """
import sys
from pyspark.sql import SparkSession
from epipanel.plans import landing, reports, topic
from epipanel.sinks.topic import TopicLog
spark = (SparkSession.builder.master("local[2]").config("spark.ui.enabled", "false")
         .config("spark.sql.shuffle.partitions", "4").config("spark.sql.warehouse.dir", sys.argv[1]).getOrCreate())
counts = [job(spark, sys.argv[2]).count() for job in (
    reports.recovery_card_job, landing.landing_quarantine_job, topic.malformed_messages_job)]
log = TopicLog(table="cards", topic="cards")
log.publish(spark.range(1))
print("COUNTS", counts, log.read(spark).count())
"""


def test_reports_without_a_date_are_kept(spark):
    day = datetime.date(2021, 1, 1)
    rows = spark.createDataFrame([("Sul", None, 5), ("Sul", None, 7), ("Sul", day, 3), ("Sul", day, 3)],
                                 "region string, report_date date, cases_total long")
    panel = rows.select(*[c if c in rows.columns else F.lit(None).cast("long").alias(c) for c in PANEL_COLUMNS])
    got = {(r.report_date, r.cases_total) for r in panel_dedup(panel).collect()}
    assert got == {(None, 7), (day, 3)}


def test_a_file_with_an_empty_first_line_keeps_its_data_lines(spark, tmp_path):
    (tmp_path / "a.csv").write_text("\nx;1\ny;2\n")
    (tmp_path / "b.csv").write_text("h;n\nx;1\n")
    got = raw_file_audit(spark, str(tmp_path)).orderBy("file_path").collect()
    assert [(r.lines, r.data_rows) for r in got] == [(3, 2), (2, 1)]
