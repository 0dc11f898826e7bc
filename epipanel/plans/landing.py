"""Landed extract files: typed scan, validation, header and file audits.

The extract arrives as ';'-delimited files, each with its own header line,
split by date range. These jobs read the landed lines where they are
stored, bind fields by position to the declared schema and keep every
unreadable field as NULL, so a bad field never silently drops its row; the
quarantine lists what was malformed and why.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from epipanel.sinks.tables import write_table
from epipanel.sources import extract
from epipanel.sources.tables import read_landing_lines


def landing_scan(lines: DataFrame) -> DataFrame:
    """Typed rows of every data line, with the file they came from."""
    return extract.parse_landed_lines(lines, keep=("file_name",))


def landing_scan_job(spark: SparkSession, base: str) -> DataFrame:
    return landing_scan(read_landing_lines(spark, base))


def landing_quarantine_job(spark: SparkSession, base: str, table: str = "landing_checked") -> DataFrame:
    """Check every landed data line once and store them all, partitioned by outcome.

    The 'quarantined' partition keeps malformed lines with their reason; the
    'valid' partition passes valid lines on unchanged. The table is replaced
    on each run; the quarantine is returned as stored.
    """
    checked = extract.check_lines(read_landing_lines(spark, base)).withColumn(
        "outcome", F.when(F.col("reason").isNull(), F.lit("valid")).otherwise(F.lit("quarantined")))
    write_table(checked, table, partition_by=["outcome"])
    return quarantined_lines(spark, table)


def quarantined_lines(spark: SparkSession, table: str = "landing_checked") -> DataFrame:
    """The quarantined lines of a checked-lines table, with their reason."""
    return spark.table(table).where(F.col("outcome") == "quarantined").select("file_name", "line_no", "reason", "line")


def passed_lines(spark: SparkSession, table: str = "landing_checked") -> DataFrame:
    """The valid lines of a checked-lines table, unchanged."""
    return spark.table(table).where(F.col("outcome") == "valid").select("file_name", "line_no", "line", "landed_at")


def header_audit_job(spark: SparkSession, base: str) -> DataFrame:
    return extract.header_audit(read_landing_lines(spark, base))


def file_audit_job(spark: SparkSession, base: str) -> DataFrame:
    return extract.file_audit(read_landing_lines(spark, base))


# The same results in DuckDB SQL, over a view named landing_lines.

_FIELDS = ["region", "state", "municipality", "state_code", "municipality_code", "health_region_code",
           "health_region_name", "report_date", "epi_week", "population", "cases_total", "cases_new",
           "deaths_total", "deaths_new", "recovered", "monitored", "metro_flag"]
_INTS = {"population", "cases_total", "cases_new", "deaths_total", "deaths_new", "recovered", "monitored"}


def _field_sql(i: int, name: str) -> str:
    raw = f"nullif(f[{i + 1}], '')"
    if name in _INTS:
        return f"CASE WHEN regexp_full_match({raw}, '-?[0-9]+') THEN TRY_CAST({raw} AS BIGINT) END AS {name}"
    if name == "report_date":
        return (f"CASE WHEN regexp_full_match({raw}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}([ T][0-9]{{1,2}}:[0-9]{{2}}"
                f"(:[0-9]{{2}}(\\.[0-9]+)?)?)?') THEN TRY_CAST(substr({raw}, 1, 10) AS DATE) END AS {name}")
    return f"{raw} AS {name}"


_SCAN_CTE = f"""
WITH t AS (SELECT file_name, line_no, landed_at, regexp_replace(line, '\\r$', '') AS text FROM landing_lines
           WHERE line_no > 1),
s AS (SELECT file_name, line_no, landed_at, string_split(text, ';') AS f FROM t WHERE text <> ''),
typed AS (SELECT {", ".join(_field_sql(i, n) for i, n in enumerate(_FIELDS))}, file_name, line_no, landed_at FROM s)
"""

LANDING_SCAN_SQL = _SCAN_CTE + f"SELECT {', '.join(_FIELDS)}, file_name FROM typed"

LANDING_QUARANTINE_SQL = """
WITH h AS (SELECT file_name, max(len(string_split(regexp_replace(line, '\\r$', ''), ';'))) AS hf
           FROM landing_lines WHERE line_no = 1 GROUP BY file_name),
t AS (SELECT l.file_name, l.line_no, l.line, regexp_replace(l.line, '\\r$', '') AS text, h.hf
      FROM landing_lines l LEFT JOIN h USING (file_name) WHERE l.line_no > 1),
s AS (SELECT *, string_split(text, ';') AS f FROM t),
c AS (SELECT file_name, line_no, line,
  CASE WHEN text = '' THEN 'empty'
       WHEN hf IS NULL OR len(f) <> hf THEN 'field_count'
       WHEN list_bool_or([coalesce(x, '') <> '' AND NOT regexp_full_match(coalesce(x, ''), '-?[0-9]+')
                          FOR x IN [f[10], f[11], f[12], f[13], f[14], f[15], f[16]]]) THEN 'bad_integer'
       WHEN NOT (regexp_full_match(coalesce(f[8], ''), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                 AND TRY_CAST(f[8] AS DATE) IS NOT NULL) THEN 'bad_date'
  END AS reason FROM s)
SELECT file_name, line_no, reason, line FROM c WHERE reason IS NOT NULL
"""

HEADER_AUDIT_SQL = """
WITH f AS (SELECT DISTINCT file_name FROM landing_lines),
h AS (SELECT file_name, regexp_replace(regexp_replace(max(line), '^\\x{FEFF}', ''), '\\r$', '') AS header
      FROM landing_lines WHERE line_no = 1 GROUP BY file_name)
SELECT f.file_name, h.header, CAST(len(string_split(h.header, ';')) AS INTEGER) AS fields
FROM f LEFT JOIN h USING (file_name)
"""

FILE_AUDIT_SQL = """
SELECT file_name, max(landed_at) AS landed_at, count(*) AS lines,
       count(*) FILTER (WHERE line_no > 1 AND regexp_replace(line, '\\r$', '') <> '') AS data_rows,
       CAST(sum(octet_length(encode(line)) + 1) AS BIGINT) AS bytes
FROM landing_lines GROUP BY file_name
"""
