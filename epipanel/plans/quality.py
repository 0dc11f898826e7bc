"""Data-quality checks on the stored panel.

Each check returns only the offending rows or places, with the figures a
reviewer needs to resolve them. They size the work of de-duplication, expose
downward corrections and gaps, and verify labels that downstream reports
rely on.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from epipanel.functions.calendar import epi_week_label
from epipanel.operators.levels import is_national, is_not_national, is_state_row, unassigned_code
from epipanel.operators.resolve import dealt_by, null_safe_join, pick_from_files, resolve_place_days
from epipanel.schema import PANEL_COLUMNS, PLACE_DAY_KEY, PLACE_KEY, RESOLUTION_ORDER
from epipanel.plans.places import national_latest_day
from epipanel.sources.tables import read_panel


def panel_dedup(panel: DataFrame) -> DataFrame:
    """One row per place and day: repeats and conflicts resolved by the fixed order.

    NULL is a key value like any other, so reports without a date are kept too.
    """
    return pick_from_files(panel, PLACE_DAY_KEY, RESOLUTION_ORDER, PANEL_COLUMNS).select(*PANEL_COLUMNS)


def exact_repeats(panel: DataFrame) -> DataFrame:
    """Rows that occur more than once verbatim, with their copy count."""
    rows = dealt_by(panel.select(*PANEL_COLUMNS), PANEL_COLUMNS)
    return rows.groupBy(*PANEL_COLUMNS).agg(F.count(F.lit(1)).alias("copies")).where(F.col("copies") > 1)


def conflicting_reports(panel: DataFrame) -> DataFrame:
    """Place-days reported more than once with different figures.

    Distinct versions are counted by first grouping identical rows, which
    keeps NULL equal to NULL and collapses copies before the key shuffle.
    """
    versions = dealt_by(panel.select(*PANEL_COLUMNS), PANEL_COLUMNS).groupBy(*PANEL_COLUMNS).agg(F.count(F.lit(1)).alias("_n"))
    per_key = versions.groupBy(*PLACE_DAY_KEY).agg(
        F.sum("_n").cast("bigint").alias("copies"),
        F.count(F.lit(1)).alias("versions"),
        F.min("cases_total").alias("min_cases_total"),
        F.max("cases_total").alias("max_cases_total"),
    )
    return per_key.where(F.col("versions") > 1)


def _with_previous(days: DataFrame, cols: list[str]) -> DataFrame:
    w = Window.partitionBy(*PLACE_KEY).orderBy("report_date")
    return days.withColumns({"previous_date": F.lag("report_date").over(w),
                             **{f"previous_{c}": F.lag(c).over(w) for c in cols}})


def new_cases_consistency(panel: DataFrame) -> DataFrame:
    """Days whose new cases disagree with the change in cumulative cases since the previous report."""
    days = _with_previous(resolve_place_days(panel, carry=[]), ["cases_total"])
    expected = F.col("cases_total") - F.col("previous_cases_total")
    out = days.where(F.col("previous_date").isNotNull()).select(
        *PLACE_KEY, "report_date", "previous_date", "cases_new", expected.alias("expected_new"))
    return out.where(F.col("expected_new").isNotNull() & F.col("cases_new").isNotNull()
                     & (F.col("expected_new") != F.col("cases_new")))


def downward_corrections(panel: DataFrame) -> DataFrame:
    """Place-days with negative daily counts or cumulative totals below the previous report."""
    days = _with_previous(resolve_place_days(panel, carry=[]), ["cases_total", "deaths_total"])
    flags = {
        "negative_cases_new": F.col("cases_new") < 0,
        "negative_deaths_new": F.col("deaths_new") < 0,
        "falling_cases_total": F.col("cases_total") < F.col("previous_cases_total"),
        "falling_deaths_total": F.col("deaths_total") < F.col("previous_deaths_total"),
    }
    out = days.select(*PLACE_KEY, "report_date",
                      *[F.coalesce(v, F.lit(False)).alias(k) for k, v in flags.items()])
    any_flag = None
    for k in flags:
        any_flag = F.col(k) if any_flag is None else (any_flag | F.col(k))
    return out.where(any_flag)


def level_reconciliation(panel: DataFrame) -> DataFrame:
    """Each day's national and state cumulative cases against the sum of the level below."""
    days = resolve_place_days(panel, carry=[]).select(*PLACE_DAY_KEY, "cases_total")
    national = days.where(is_national())
    states = days.where(is_state_row())
    municipal = days.where(F.col("municipality_code").isNotNull())
    state_parts = states.groupBy("report_date").agg(
        F.sum("cases_total").alias("sum_of_parts"), F.count(F.lit(1)).alias("parts"))
    nat = national.join(state_parts, "report_date").select(
        F.lit("national").alias("level"), F.col("region"), F.lit(None).cast("string").alias("state"),
        "report_date", F.col("cases_total").alias("reported"), "sum_of_parts", "parts")
    muni_parts = municipal.groupBy("state", "report_date").agg(
        F.sum("cases_total").alias("sum_of_parts"), F.count(F.lit(1)).alias("parts"))
    st = states.join(muni_parts, ["state", "report_date"]).select(
        F.lit("state").alias("level"), "region", "state", "report_date",
        F.col("cases_total").alias("reported"), "sum_of_parts", "parts")
    out = nat.unionByName(st)
    return out.select("level", "region", "state", "report_date", "reported",
                      F.col("sum_of_parts").cast("bigint").alias("sum_of_parts"), "parts",
                      (F.col("reported") - F.col("sum_of_parts")).cast("bigint").alias("difference"))


def reporting_gaps(panel: DataFrame) -> DataFrame:
    """Places with missing days between their first and last report."""
    days = panel.where(F.col("report_date").isNotNull()).select(*PLACE_DAY_KEY).distinct()
    g = days.groupBy(*PLACE_KEY).agg(F.min("report_date").alias("first_date"),
                                     F.max("report_date").alias("last_date"),
                                     F.count(F.lit(1)).alias("reported_days"))
    g = g.withColumn("missing_days",
                     (F.datediff("last_date", "first_date") + 1 - F.col("reported_days")).cast("bigint"))
    return g.where(F.col("missing_days") > 0)


def stale_places(panel: DataFrame) -> DataFrame:
    """Places whose latest report lags the latest national reporting day."""
    last = national_latest_day(panel)
    rows = panel.where(is_not_national() & F.col("report_date").isNotNull())
    g = rows.groupBy(*PLACE_KEY).agg(F.max(F.struct("report_date", "municipality")).alias("_l"))
    out = g.select(*PLACE_KEY, F.col("_l.municipality").alias("municipality"),
                   F.col("_l.report_date").alias("last_date"))
    out = out.where(F.col("last_date") < last)
    return out.withColumn("days_behind", F.datediff(last, F.col("last_date")).cast("int"))


def epi_week_validation(panel: DataFrame) -> DataFrame:
    """Dated rows whose epidemiological week label is missing or wrong."""
    rows = panel.where(F.col("report_date").isNotNull()).select(*PLACE_DAY_KEY, "epi_week").distinct()
    rows = rows.withColumn("expected_week", epi_week_label("report_date"))
    return rows.where(F.col("epi_week").isNull() | (F.col("epi_week") != F.col("expected_week")))


def population_consistency(panel: DataFrame) -> DataFrame:
    """Places whose population figure changes across reports."""
    per_value = panel.groupBy(*PLACE_KEY, "population").agg(F.count(F.lit(1)).alias("_n"))
    g = per_value.groupBy(*PLACE_KEY).agg(
        F.count("population").alias("values"),
        F.min("population").alias("min_population"),
        F.max("population").alias("max_population"),
        F.sum(F.when(F.col("population").isNull(), F.col("_n")).otherwise(0)).cast("bigint").alias("null_rows"),
    )
    return g.where(F.col("values") > 1)


def column_quality_profile(panel: DataFrame) -> DataFrame:
    """Per panel column: rows, NULLs and distinct non-NULL values (text compared exactly).

    Columns are unpivoted to (column, value text) pairs and counted in two
    hash aggregations, so every column's distinct count runs in one pass.
    """
    cols = [c for c in panel.columns]
    long = panel.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column"), F.col(c).cast("string").alias("value")) for c in cols
    ])).alias("_p")).select("_p.column", "_p.value")
    per_value = long.groupBy("column", "value").agg(F.count(F.lit(1)).alias("_n"))
    g = per_value.groupBy("column").agg(
        F.sum("_n").cast("bigint").alias("rows"),
        F.sum(F.when(F.col("value").isNull(), F.col("_n")).otherwise(0)).cast("bigint").alias("nulls"),
        F.count("value").alias("distinct_values"),
    )
    # A table with no rows still lists its columns.
    names = panel.sparkSession.createDataFrame([(c,) for c in cols], "column string")
    out = names.join(g, "column", "left")
    return out.select("column", F.coalesce("rows", F.lit(0)).cast("bigint").alias("rows"),
                      F.coalesce("nulls", F.lit(0)).cast("bigint").alias("nulls"),
                      F.coalesce("distinct_values", F.lit(0)).cast("bigint").alias("distinct_values"))


def municipality_name_collisions(panel: DataFrame) -> DataFrame:
    """Names carried by more than one municipality code, with the states they appear in."""
    rows = panel.where(F.col("municipality").isNotNull() & F.col("municipality_code").isNotNull())
    pairs = rows.groupBy("municipality", "municipality_code", "state").agg(F.count(F.lit(1)).alias("_n"))
    g = pairs.groupBy("municipality").agg(
        F.count_distinct("municipality_code").alias("codes"),
        F.array_sort(F.collect_set("state")).alias("states"))
    return g.where(F.col("codes") > 1)


def unassigned_cases(panel: DataFrame) -> DataFrame:
    """Per state, cases and deaths not assigned to a municipality on their latest reported day."""
    rows = panel.where(F.col("municipality_code").isNotNull() & F.col("report_date").isNotNull()
                       & (F.col("municipality_code") == unassigned_code()))
    g = rows.groupBy("state").agg(
        F.max(F.struct("report_date", "cases_total")).alias("_c"),
        F.max(F.struct("report_date", "deaths_total")).alias("_d"))
    return g.select("state", F.col("_c.report_date").alias("last_date"),
                    F.col("_c.cases_total").alias("cases_total"), F.col("_d.deaths_total").alias("deaths_total"))


def peak_latest_gap(panel: DataFrame) -> DataFrame:
    """States whose all-time peak differs from the figure on their latest report."""
    rows = panel.where(is_state_row() & F.col("report_date").isNotNull())
    g = rows.groupBy("region", "state").agg(
        F.max("cases_total").alias("peak_cases_total"),
        F.max(F.struct("report_date", "cases_total")).alias("_c"),
        F.max("deaths_total").alias("peak_deaths_total"),
        F.max(F.struct("report_date", "deaths_total")).alias("_d"))
    out = g.select("region", "state", F.col("_c.report_date").alias("last_date"), "peak_cases_total",
                   F.col("_c.cases_total").alias("latest_cases_total"), "peak_deaths_total",
                   F.col("_d.deaths_total").alias("latest_deaths_total"))
    differs = (~F.col("peak_cases_total").eqNullSafe(F.col("latest_cases_total"))
               | F.col("latest_cases_total").isNull()
               | ~F.col("peak_deaths_total").eqNullSafe(F.col("latest_deaths_total"))
               | F.col("latest_deaths_total").isNull())
    return out.where(differs)


# Jobs over a dataset folder.

def panel_dedup_job(spark: SparkSession, base: str) -> DataFrame:
    return panel_dedup(read_panel(spark, base))


def exact_repeats_job(spark: SparkSession, base: str) -> DataFrame:
    return exact_repeats(read_panel(spark, base))


def conflicting_reports_job(spark: SparkSession, base: str) -> DataFrame:
    return conflicting_reports(read_panel(spark, base))


def new_cases_consistency_job(spark: SparkSession, base: str) -> DataFrame:
    return new_cases_consistency(read_panel(spark, base))


def downward_corrections_job(spark: SparkSession, base: str) -> DataFrame:
    return downward_corrections(read_panel(spark, base))


def level_reconciliation_job(spark: SparkSession, base: str) -> DataFrame:
    return level_reconciliation(read_panel(spark, base))


def reporting_gaps_job(spark: SparkSession, base: str) -> DataFrame:
    return reporting_gaps(read_panel(spark, base))


def stale_places_job(spark: SparkSession, base: str) -> DataFrame:
    return stale_places(read_panel(spark, base))


def epi_week_validation_job(spark: SparkSession, base: str) -> DataFrame:
    return epi_week_validation(read_panel(spark, base))


def population_consistency_job(spark: SparkSession, base: str) -> DataFrame:
    return population_consistency(read_panel(spark, base))


def column_quality_profile_job(spark: SparkSession, base: str) -> DataFrame:
    return column_quality_profile(read_panel(spark, base))


def municipality_name_collisions_job(spark: SparkSession, base: str) -> DataFrame:
    return municipality_name_collisions(read_panel(spark, base))


def unassigned_cases_job(spark: SparkSession, base: str) -> DataFrame:
    return unassigned_cases(read_panel(spark, base))


def peak_latest_gap_job(spark: SparkSession, base: str) -> DataFrame:
    return peak_latest_gap(read_panel(spark, base))


# The same results in DuckDB SQL, over a view named case_panel.

_ORDER_ALL = ", ".join(f"{c} DESC NULLS LAST" for c in
                       ["cases_total", "deaths_total", "cases_new", "deaths_new"]
                       + [c for c in PANEL_COLUMNS if c not in PLACE_DAY_KEY
                          + ["cases_total", "deaths_total", "cases_new", "deaths_new"]])
_DEDUP_ALL = f"""(SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY region, state, municipality_code, report_date ORDER BY {_ORDER_ALL}) AS rn
  FROM case_panel WHERE report_date IS NOT NULL) WHERE rn = 1)"""
_ALL = ", ".join(PANEL_COLUMNS)

PANEL_DEDUP_SQL = f"SELECT {_ALL} FROM {_DEDUP_ALL.replace('WHERE report_date IS NOT NULL', '')} d"

EXACT_REPEATS_SQL = f"SELECT {_ALL}, count(*) AS copies FROM case_panel GROUP BY ALL HAVING count(*) > 1"

CONFLICTING_REPORTS_SQL = f"""
WITH v AS (SELECT {_ALL}, count(*) AS n FROM case_panel GROUP BY ALL)
SELECT region, state, municipality_code, report_date, CAST(sum(n) AS BIGINT) AS copies, count(*) AS versions,
       min(cases_total) AS min_cases_total, max(cases_total) AS max_cases_total
FROM v GROUP BY region, state, municipality_code, report_date HAVING count(*) > 1
"""

NEW_CASES_CONSISTENCY_SQL = f"""
WITH d AS {_DEDUP_ALL},
p AS (SELECT *, lag(report_date) OVER w AS previous_date, lag(cases_total) OVER w AS previous_total FROM d
      WINDOW w AS (PARTITION BY region, state, municipality_code ORDER BY report_date))
SELECT region, state, municipality_code, report_date, previous_date, cases_new,
       cases_total - previous_total AS expected_new
FROM p WHERE previous_date IS NOT NULL AND cases_total - previous_total IS NOT NULL AND cases_new IS NOT NULL
  AND cases_total - previous_total <> cases_new
"""

DOWNWARD_CORRECTIONS_SQL = f"""
WITH d AS {_DEDUP_ALL},
p AS (SELECT *, lag(cases_total) OVER w AS pc, lag(deaths_total) OVER w AS pd FROM d
      WINDOW w AS (PARTITION BY region, state, municipality_code ORDER BY report_date)),
f AS (SELECT region, state, municipality_code, report_date,
        coalesce(cases_new < 0, false) AS negative_cases_new, coalesce(deaths_new < 0, false) AS negative_deaths_new,
        coalesce(cases_total < pc, false) AS falling_cases_total, coalesce(deaths_total < pd, false) AS falling_deaths_total
      FROM p)
SELECT * FROM f WHERE negative_cases_new OR negative_deaths_new OR falling_cases_total OR falling_deaths_total
"""

LEVEL_RECONCILIATION_SQL = f"""
WITH d AS {_DEDUP_ALL},
n AS (SELECT * FROM d WHERE region = 'Brasil'),
s AS (SELECT * FROM d WHERE region IS DISTINCT FROM 'Brasil' AND state IS NOT NULL AND municipality_code IS NULL),
m AS (SELECT * FROM d WHERE municipality_code IS NOT NULL),
sp AS (SELECT report_date, sum(cases_total) AS sp, count(*) AS parts FROM s GROUP BY report_date),
mp AS (SELECT state, report_date, sum(cases_total) AS sp, count(*) AS parts FROM m GROUP BY state, report_date)
SELECT 'national' AS level, n.region, CAST(NULL AS VARCHAR) AS state, n.report_date, n.cases_total AS reported,
       CAST(sp.sp AS BIGINT) AS sum_of_parts, sp.parts, CAST(n.cases_total - sp.sp AS BIGINT) AS difference
FROM n JOIN sp USING (report_date)
UNION ALL
SELECT 'state', s.region, s.state, s.report_date, s.cases_total, CAST(mp.sp AS BIGINT), mp.parts,
       CAST(s.cases_total - mp.sp AS BIGINT)
FROM s JOIN mp ON s.state = mp.state AND s.report_date = mp.report_date
"""

REPORTING_GAPS_SQL = """
SELECT region, state, municipality_code, min(report_date) AS first_date, max(report_date) AS last_date,
       count(DISTINCT report_date) AS reported_days,
       CAST((max(report_date) - min(report_date) + 1) - count(DISTINCT report_date) AS BIGINT) AS missing_days
FROM case_panel WHERE report_date IS NOT NULL
GROUP BY region, state, municipality_code
HAVING (max(report_date) - min(report_date) + 1) - count(DISTINCT report_date) > 0
"""

STALE_PLACES_SQL = """
WITH l AS (SELECT max(report_date) AS l FROM case_panel WHERE region = 'Brasil'),
p AS (SELECT region, state, municipality_code, max(report_date) AS last_date FROM case_panel
      WHERE region IS DISTINCT FROM 'Brasil' AND report_date IS NOT NULL GROUP BY region, state, municipality_code),
nm AS (SELECT c.region, c.state, c.municipality_code, max(c.municipality) AS municipality FROM case_panel c JOIN p
         ON c.region IS NOT DISTINCT FROM p.region AND c.state IS NOT DISTINCT FROM p.state
        AND c.municipality_code IS NOT DISTINCT FROM p.municipality_code AND c.report_date = p.last_date
       GROUP BY c.region, c.state, c.municipality_code)
SELECT p.region, p.state, p.municipality_code, nm.municipality, p.last_date,
       CAST((SELECT l FROM l) - p.last_date AS INTEGER) AS days_behind
FROM p JOIN nm ON p.region IS NOT DISTINCT FROM nm.region AND p.state IS NOT DISTINCT FROM nm.state
  AND p.municipality_code IS NOT DISTINCT FROM nm.municipality_code
WHERE p.last_date < (SELECT l FROM l)
"""

EPI_WEEK_VALIDATION_SQL = """
WITH r AS (SELECT DISTINCT region, state, municipality_code, report_date, epi_week FROM case_panel
           WHERE report_date IS NOT NULL),
e AS (SELECT *, CAST(CAST(floor((dayofyear(CAST(report_date - CAST(dayofweek(report_date) AS INTEGER) + 3 AS DATE)) - 1) / 7) + 1 AS INTEGER) AS VARCHAR) AS expected_week FROM r)
SELECT * FROM e WHERE epi_week IS NULL OR epi_week <> expected_week
"""

POPULATION_CONSISTENCY_SQL = """
SELECT region, state, municipality_code, count(DISTINCT population) AS "values",
       min(population) AS min_population, max(population) AS max_population,
       CAST(count(*) FILTER (WHERE population IS NULL) AS BIGINT) AS null_rows
FROM case_panel GROUP BY region, state, municipality_code HAVING count(DISTINCT population) > 1
"""

COLUMN_QUALITY_PROFILE_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS \"column\", count(*) AS \"rows\", count(*) - count({c}) AS nulls, "
    f"count(DISTINCT {c}) AS distinct_values FROM case_panel" for c in PANEL_COLUMNS)

MUNICIPALITY_NAME_COLLISIONS_SQL = """
SELECT municipality, count(DISTINCT municipality_code) AS codes, list_sort(list_distinct(list(state))) AS states
FROM case_panel WHERE municipality IS NOT NULL AND municipality_code IS NOT NULL
GROUP BY municipality HAVING count(DISTINCT municipality_code) > 1
"""

UNASSIGNED_CASES_SQL = """
WITH u AS (SELECT * FROM case_panel WHERE municipality_code IS NOT NULL AND report_date IS NOT NULL
             AND municipality_code = state_code || '000000'),
l AS (SELECT state, max(report_date) AS last_date FROM u GROUP BY state)
SELECT l.state, l.last_date, max(u.cases_total) AS cases_total, max(u.deaths_total) AS deaths_total
FROM l JOIN u ON l.state IS NOT DISTINCT FROM u.state AND u.report_date = l.last_date
GROUP BY l.state, l.last_date
"""

PEAK_LATEST_GAP_SQL = """
WITH s AS (SELECT * FROM case_panel WHERE region IS DISTINCT FROM 'Brasil' AND state IS NOT NULL
             AND municipality_code IS NULL AND report_date IS NOT NULL),
g AS (SELECT region, state, max(report_date) AS last_date, max(cases_total) AS peak_cases_total,
             max(deaths_total) AS peak_deaths_total FROM s GROUP BY region, state),
l AS (SELECT g.region, g.state, max(s.cases_total) AS latest_cases_total, max(s.deaths_total) AS latest_deaths_total
      FROM g JOIN s ON g.region IS NOT DISTINCT FROM s.region AND g.state IS NOT DISTINCT FROM s.state
       AND s.report_date = g.last_date GROUP BY g.region, g.state)
SELECT g.region, g.state, g.last_date, g.peak_cases_total, l.latest_cases_total, g.peak_deaths_total,
       l.latest_deaths_total
FROM g JOIN l ON g.region IS NOT DISTINCT FROM l.region AND g.state IS NOT DISTINCT FROM l.state
WHERE g.peak_cases_total IS DISTINCT FROM l.latest_cases_total OR l.latest_cases_total IS NULL
   OR g.peak_deaths_total IS DISTINCT FROM l.latest_deaths_total OR l.latest_deaths_total IS NULL
"""
