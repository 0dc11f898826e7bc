"""Repair of quarantined extract lines whose meaning is certain."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from epipanel.functions.parsing import computed_once, empty_as_null, split_fields, strip_carriage_return
from epipanel.schema import DATE_FIELD_POSITION, INTEGER_FIELD_POSITIONS, PANEL_COLUMNS
from epipanel.sinks.tables import write_table
from epipanel.sources.extract import quarantine_lines
from epipanel.sources.tables import read_landing_lines

TIME = r"( ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9])?"
REPORTED = ["region", "state", "municipality_code", "report_date", "population", "cases_total", "cases_new",
            "deaths_total", "deaths_new"]


def certain_digits(field: Column) -> Column:
    """The digits that an integer field stands for: ``12``, ``12.0`` or ``1.234``; NULL for other forms."""
    return (F.when(field.rlike(r"\A-?[0-9]+(\.0)?\z"), F.regexp_replace(field, r"\.0\z", ""))
            .when(field.rlike(r"\A-?[1-9][0-9]{0,2}(\.[0-9]{3})+\z"), F.replace(field, F.lit("."), F.lit(""))))


def certain_date(field: Column) -> Column:
    """A calendar date as yyyy-mm-dd or dd/mm/yyyy, whose time of day is dropped; NULL for other forms."""
    day = F.substring(field, 1, 10)
    return (F.when(field.rlike(rf"\A[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}{TIME}\z"), F.try_to_date(day, "yyyy-MM-dd"))
            .when(field.rlike(rf"\A[0-9]{{2}}/[0-9]{{2}}/[0-9]{{4}}{TIME}\z"), F.try_to_date(day, "dd/MM/yyyy")))


def repair_lines(quarantined: DataFrame, sep: str = ";", keep: tuple[str, ...] = ()) -> DataFrame:
    """Judge every quarantined line: ``status`` is 'repaired' or 'rejected'.

    Repaired lines carry all panel columns. Rejected ones, whose fields don't match the header or
    can be read in more than one way, have NULL there. The line's text is kept in both cases,
    and so are the columns named in ``keep``.
    """
    fields = computed_once(quarantined, _fields=split_fields(strip_carriage_return(F.col("line")), sep))
    split = fields.select("file_name", "line_no", "reason", "line", *keep, *[
        F.coalesce(F.get("_fields", i), F.lit("")).alias(name) for i, name in enumerate(PANEL_COLUMNS)])
    integers = [PANEL_COLUMNS[i - 1] for i in INTEGER_FIELD_POSITIONS]
    date = PANEL_COLUMNS[DATE_FIELD_POSITION - 1]
    sound = F.col("reason").isin("bad_integer", "bad_date") & certain_date(F.col(date)).isNotNull()
    for name in integers:
        sound = sound & (F.col(name).isin("", "NA") | certain_digits(F.col(name)).isNotNull())

    def value(name: str) -> Column:
        if name in integers:
            return certain_digits(F.col(name)).try_cast("bigint")
        return certain_date(F.col(name)) if name == date else empty_as_null(F.col(name))

    return computed_once(split, _sound=sound).select(
        "file_name", "line_no", F.when(F.col("_sound"), "repaired").otherwise("rejected").alias("status"), "reason",
        "line", *keep, *[F.when(F.col("_sound"), value(name)).alias(name) for name in PANEL_COLUMNS])


def landing_repair_job(spark: SparkSession, base: str, table: str = "landing_repaired") -> DataFrame:
    """Store all quarantined lines by outcome, repaired ones as typed panel rows, and return them as stored."""
    write_table(repair_lines(quarantine_lines(read_landing_lines(spark, base))), table, partition_by=["status"])
    return spark.table(table).select("file_name", "line_no", "status", *REPORTED)
