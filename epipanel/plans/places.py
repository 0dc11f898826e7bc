"""Per-place indicators: latest figures, rankings, spreads and growth.

Most queries start from one of two cheap building blocks: the resolved
latest row of every place (one aggregation that both resolves repeats and
picks the latest day) or the resolved daily series of state totals. Both
combine map-side before shuffling, so a place or day with many copies never
lands whole in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from epipanel.functions.calendar import day_number, week_start
from epipanel.functions.measures import incidence, lethality, mortality
from epipanel.operators.levels import is_municipal_row, is_national, is_not_national, is_state_row
from epipanel.operators.quantiles import group_quantiles
from epipanel.operators.resolve import latest_per_group, null_safe_join, pick_by_group, resolve_place_days
from epipanel.schema import PLACE_KEY, RESOLUTION_ORDER
from epipanel.sources.tables import read_panel

STATE_KEY = ["region", "state"]
# Columns carried with a municipality's latest row; on exact ties of the
# resolution order they also decide, in this order, which row is kept.
MUNICIPAL_CARRY = ["municipality", "population", "health_region_code", "health_region_name", "metro_flag"]
STATE_CARRY = ["population"]


def municipal_latest_rows(panel: DataFrame) -> DataFrame:
    """Per municipal place, its resolved row on its latest date (``last_date``)."""
    return latest_per_group(panel.where(is_municipal_row()), PLACE_KEY, MUNICIPAL_CARRY)


def municipal_latest(panel: DataFrame) -> DataFrame:
    """Latest cumulative cases, deaths and rates of every municipality."""
    m = municipal_latest_rows(panel)
    return m.select("region", "state", "municipality_code", "municipality", "last_date", "population",
                    "cases_total", "deaths_total", incidence().alias("incidence"),
                    mortality().alias("mortality"), lethality().alias("lethality"))


def state_latest_rows(panel: DataFrame) -> DataFrame:
    return latest_per_group(panel.where(is_state_row()), STATE_KEY, STATE_CARRY)


def state_latest_summary(panel: DataFrame) -> DataFrame:
    """Per state, the figures of its own latest report (not the all-time peaks), with rates."""
    s = state_latest_rows(panel)
    return s.select("region", "state", "last_date", "population", "cases_total", "deaths_total",
                    "cases_new", "deaths_new", incidence().alias("incidence"),
                    mortality().alias("mortality"), lethality().alias("lethality"))


def state_series(panel: DataFrame) -> DataFrame:
    """Resolved daily rows of state totals."""
    return resolve_place_days(panel.where(is_state_row()), carry=["population"])


def moving_average_7d(panel: DataFrame) -> DataFrame:
    """Seven-day moving averages of new cases and deaths for every place and reporting day.

    Missing days and NULL values count as zero; the divisor is always 7.
    """
    days = resolve_place_days(panel, carry=[])
    w = Window.partitionBy(*PLACE_KEY).orderBy(day_number("report_date")).rangeBetween(-6, 0)
    return days.select(
        *PLACE_KEY, "report_date",
        (F.sum(F.coalesce(F.col("cases_new"), F.lit(0))).over(w) / 7.0).alias("cases_new_avg7"),
        (F.sum(F.coalesce(F.col("deaths_new"), F.lit(0))).over(w) / 7.0).alias("deaths_new_avg7"),
    )


def weekly_state_summary(panel: DataFrame) -> DataFrame:
    """New cases and deaths per state and Sunday-to-Saturday week, from state rows."""
    s = state_series(panel)
    return s.groupBy(*STATE_KEY, week_start("report_date").alias("week_start")).agg(
        F.sum("cases_new").cast("bigint").alias("cases_new"),
        F.sum("deaths_new").cast("bigint").alias("deaths_new"),
        F.count(F.lit(1)).alias("days"),
    )


def week_over_week_growth(panel: DataFrame) -> DataFrame:
    """Per state and week, new cases against the previous week as a growth ratio."""
    weekly = weekly_state_summary(panel).select(*STATE_KEY, "week_start", "cases_new")
    previous = weekly.select(*STATE_KEY, F.date_add("week_start", 7).alias("week_start"),
                             F.col("cases_new").alias("previous_cases_new"))
    joined = null_safe_join(weekly, previous, [*STATE_KEY, "week_start"], "left")
    growth = F.try_divide(F.col("cases_new").cast("double"), F.col("previous_cases_new").cast("double")) - 1
    return joined.select(*STATE_KEY, "week_start", "cases_new", "previous_cases_new",
                         F.when(F.col("previous_cases_new") != 0, growth).alias("growth"))


def top_municipalities_incidence(panel: DataFrame, k: int = 10) -> DataFrame:
    """Per state, the k municipalities with the highest cumulative incidence on their latest report.

    The rank filter is applied per task before the shuffle as well as after
    it, so a state with most of the municipalities never ships them all.
    """
    m = municipal_latest(panel).where(F.col("incidence").isNotNull() & F.col("state").isNotNull())
    w = Window.partitionBy("state").orderBy(F.col("incidence").desc(), F.col("municipality_code").asc(),
                                            F.col("region").asc())
    ranked = m.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    return ranked.select("state", F.col("rank").cast("int"), "municipality_code", "municipality", "incidence")


def state_incidence_rank(panel: DataFrame) -> DataFrame:
    """States ranked by cumulative incidence on their latest report (ties share a rank)."""
    s = state_latest_summary(panel)
    # One row per state: a single ordered window over a few dozen rows.
    w = Window.orderBy(F.col("incidence").desc_nulls_last())
    return s.select("region", "state", "last_date", "incidence", F.rank().over(w).cast("int").alias("rank"))


def peak_day_per_state(panel: DataFrame) -> DataFrame:
    """Per state, the largest daily new-case count and the earliest day it was reported."""
    rows = panel.where(is_state_row() & F.col("report_date").isNotNull() & F.col("cases_new").isNotNull())
    picked = rows.groupBy(*STATE_KEY).agg(
        F.max(F.struct(F.col("cases_new"), (-day_number("report_date")).alias("neg_day"))).alias("p"))
    return picked.select(*STATE_KEY, F.date_from_unix_date(-F.col("p.neg_day")).alias("peak_date"),
                         F.col("p.cases_new").alias("peak_cases_new"))


def doubling_time(panel: DataFrame) -> DataFrame:
    """Per state, days since cumulative cases were last at most half their latest value."""
    s = state_series(panel)
    latest = pick_by_group(s, STATE_KEY, ["report_date"], ["cases_total"]).select(
        *STATE_KEY, F.col("report_date").alias("last_date"), F.col("cases_total").alias("last_total"))
    earlier = null_safe_join(s.select(*STATE_KEY, "report_date", "cases_total"), latest, STATE_KEY)
    halves = earlier.where((F.col("report_date") < F.col("last_date")) & (F.col("last_total") > 0)
                           & F.col("cases_total").isNotNull()
                           & (F.col("cases_total") * 2 <= F.col("last_total")))
    half = halves.groupBy(*STATE_KEY).agg(F.max("report_date").alias("half_date"))
    out = null_safe_join(latest, half, STATE_KEY, "left")
    return out.select(*STATE_KEY, "last_date", F.col("last_total").alias("cases_total"), "half_date",
                      F.datediff("last_date", "half_date").cast("int").alias("doubling_days"))


def health_region_summary(panel: DataFrame) -> DataFrame:
    """Per health region: municipalities, population, latest cases and deaths, incidence."""
    m = municipal_latest_rows(panel)
    g = m.groupBy("state", "health_region_code").agg(
        F.max("health_region_name").alias("health_region_name"),
        F.count(F.lit(1)).alias("municipalities"),
        F.sum("population").cast("bigint").alias("population"),
        F.sum("cases_total").cast("bigint").alias("cases_total"),
        F.sum("deaths_total").cast("bigint").alias("deaths_total"),
    )
    return g.withColumn("incidence", incidence())


def metro_interior_lethality(panel: DataFrame) -> DataFrame:
    """Per state, lethality of metropolitan against interior municipalities on their latest reports."""
    m = municipal_latest_rows(panel)
    g = m.groupBy("state", "metro_flag").agg(
        F.count(F.lit(1)).alias("municipalities"),
        F.sum("cases_total").cast("bigint").alias("cases_total"),
        F.sum("deaths_total").cast("bigint").alias("deaths_total"),
    )
    return g.withColumn("lethality", lethality())


def first_case_spread(panel: DataFrame) -> DataFrame:
    """Per state and day: municipalities with their first case that day, and reached so far."""
    firsts = (panel.where(is_municipal_row() & F.col("report_date").isNotNull() & (F.col("cases_total") > 0))
              .groupBy(*PLACE_KEY).agg(F.min("report_date").alias("first_case_date")))
    per_day = firsts.groupBy("state", "first_case_date").agg(F.count(F.lit(1)).alias("new_places"))
    w = Window.partitionBy("state").orderBy("first_case_date").rowsBetween(Window.unboundedPreceding, 0)
    return per_day.withColumn("places_reached", F.sum("new_places").over(w).cast("bigint"))


def state_share_of_national(panel: DataFrame) -> DataFrame:
    """Per day, each state's cumulative cases as a percentage of the national figure."""
    top = panel.where(F.col("municipality_code").isNull())
    days = resolve_place_days(top, carry=[])
    national = days.where(is_national() & (F.col("cases_total") > 0)).select(
        "report_date", F.col("cases_total").alias("national_total"))
    states = days.where(is_state_row() & F.col("cases_total").isNotNull())
    joined = states.join(national, "report_date")
    return joined.select(*STATE_KEY, "report_date", "cases_total",
                         (F.col("cases_total") / F.col("national_total") * 100).alias("share"))


def level_rollup_from_municipal(panel: DataFrame) -> DataFrame:
    """State, region and national daily totals rebuilt from municipal rows alone."""
    rows = panel.where(is_municipal_row() & is_not_national())
    days = resolve_place_days(rows, carry=[])
    per_state = days.groupBy("report_date", *STATE_KEY).agg(
        F.sum("cases_total").alias("cases_total"), F.sum("deaths_total").alias("deaths_total"),
        F.count(F.lit(1)).alias("places"))
    rolled = per_state.rollup("report_date", "region", "state").agg(
        F.sum("cases_total").cast("bigint").alias("cases_total"),
        F.sum("deaths_total").cast("bigint").alias("deaths_total"),
        F.sum("places").cast("bigint").alias("places"),
        F.grouping_id().alias("_gid"))
    level = (F.when(F.col("_gid") == 0, F.lit("state")).when(F.col("_gid") == 1, F.lit("region"))
             .when(F.col("_gid") == 3, F.lit("national")))
    return rolled.where(F.col("_gid").isin(0, 1, 3)).select(
        level.alias("level"), "report_date", "region", "state", "cases_total", "deaths_total", "places")


def municipality_history(panel: DataFrame, name: str | Column) -> DataFrame:
    """Every row of municipalities named exactly ``name``, newest first."""
    target = name if isinstance(name, Column) else F.lit(name)
    return panel.where(F.col("municipality") == target).orderBy(F.col("report_date").desc_nulls_last())


def incidence_quartiles(panel: DataFrame) -> DataFrame:
    """Per state, exact quartiles of municipal incidence on each municipality's latest report."""
    m = municipal_latest(panel).select("state", "incidence")
    return group_quantiles(m, ["state"], "incidence", [0.25, 0.5, 0.75], ["p25", "p50", "p75"])


def approx_incidence_quantiles(panel: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per state, approximate median and 90th percentile of municipal incidence.

    ``percentile_approx`` keeps a bounded sketch per group; its rank error is
    at most n / accuracy.
    """
    m = municipal_latest(panel).where(F.col("incidence").isNotNull())
    g = m.groupBy("state").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("incidence", [0.5, 0.9], accuracy).alias("q"))
    return g.select("state", "n", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"))


def approx_reporting_places(panel: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per reporting day, an approximate count of distinct municipality codes (HyperLogLog++)."""
    rows = panel.where(F.col("report_date").isNotNull() & F.col("municipality_code").isNotNull())
    return rows.groupBy("report_date").agg(
        F.approx_count_distinct("municipality_code", rsd).cast("double").alias("approx_places"))


def national_latest_day(panel: DataFrame) -> Column:
    """Scalar subquery: the latest national reporting day (NULL without national rows)."""
    return panel.where(is_national()).select(F.max("report_date")).scalar()


def incidence_hotspots(panel: DataFrame, threshold: float = 150.0, days: int = 14) -> DataFrame:
    """Municipalities whose new cases over the last ``days`` days reach ``threshold`` per 100,000."""
    last = national_latest_day(panel)
    daily = resolve_place_days(panel.where(is_municipal_row()), carry=["population"])
    in_window = (F.col("report_date") >= F.date_sub(last, days - 1)) & (F.col("report_date") <= last)
    per_place = daily.groupBy(*PLACE_KEY).agg(
        F.sum(F.when(in_window, F.coalesce(F.col("cases_new"), F.lit(0))).otherwise(0)).cast("bigint").alias("new_14d"),
        F.max(F.struct(F.col("report_date"), *[F.col(c) for c in RESOLUTION_ORDER], F.col("population"))).alias("_l"))
    out = per_place.select(*PLACE_KEY, F.col("_l.population").alias("population"), "new_14d")
    out = out.withColumn("rate_14d", F.col("new_14d") / F.col("population") * 100000)
    return out.where(last.isNotNull() & (F.col("population") > 0) & (F.col("rate_14d") >= threshold))


def log_growth_slope(panel: DataFrame, days: int = 14) -> DataFrame:
    """Per state, the least-squares slope of log cumulative cases over the last ``days`` days."""
    s = state_series(panel)
    w = Window.partitionBy(*STATE_KEY)
    s = s.withColumn("last_date", F.max("report_date").over(w))
    x = F.datediff("report_date", "last_date")
    use = (x >= -(days - 1)) & (F.col("cases_total") > 0)
    g = s.groupBy(*STATE_KEY).agg(
        F.max("last_date").alias("last_date"),
        F.count_if(use).alias("points"),
        F.regr_slope(F.when(use, F.log(F.col("cases_total").cast("double"))),
                     F.when(use, x.cast("double"))).alias("slope"))
    return g.withColumn("slope", F.when(F.col("points") >= 2, F.col("slope")))


# Jobs over a dataset folder.

def municipal_latest_job(spark: SparkSession, base: str) -> DataFrame:
    return municipal_latest(read_panel(spark, base))


def state_latest_summary_job(spark: SparkSession, base: str) -> DataFrame:
    return state_latest_summary(read_panel(spark, base))


def moving_average_7d_job(spark: SparkSession, base: str) -> DataFrame:
    return moving_average_7d(read_panel(spark, base))


def weekly_state_summary_job(spark: SparkSession, base: str) -> DataFrame:
    return weekly_state_summary(read_panel(spark, base))


def week_over_week_growth_job(spark: SparkSession, base: str) -> DataFrame:
    return week_over_week_growth(read_panel(spark, base))


def top_municipalities_incidence_job(spark: SparkSession, base: str) -> DataFrame:
    return top_municipalities_incidence(read_panel(spark, base))


def state_incidence_rank_job(spark: SparkSession, base: str) -> DataFrame:
    return state_incidence_rank(read_panel(spark, base))


def peak_day_per_state_job(spark: SparkSession, base: str) -> DataFrame:
    return peak_day_per_state(read_panel(spark, base))


def doubling_time_job(spark: SparkSession, base: str) -> DataFrame:
    return doubling_time(read_panel(spark, base))


def health_region_summary_job(spark: SparkSession, base: str) -> DataFrame:
    return health_region_summary(read_panel(spark, base))


def metro_interior_lethality_job(spark: SparkSession, base: str) -> DataFrame:
    return metro_interior_lethality(read_panel(spark, base))


def first_case_spread_job(spark: SparkSession, base: str) -> DataFrame:
    return first_case_spread(read_panel(spark, base))


def state_share_of_national_job(spark: SparkSession, base: str) -> DataFrame:
    return state_share_of_national(read_panel(spark, base))


def level_rollup_from_municipal_job(spark: SparkSession, base: str) -> DataFrame:
    return level_rollup_from_municipal(read_panel(spark, base))


def busiest_municipality_name(panel: DataFrame) -> Column:
    """Scalar subquery: the municipality name with the most rows (ties to the smallest name)."""
    counts = panel.where(F.col("municipality").isNotNull()).groupBy("municipality").count()
    return counts.orderBy(F.col("count").desc(), F.col("municipality").asc()).limit(1).select("municipality").scalar()


def municipality_history_lookup_job(spark: SparkSession, base: str, name: str | None = None) -> DataFrame:
    """History of the municipality called ``name``; by default the name with the most reports."""
    panel = read_panel(spark, base)
    return municipality_history(panel, name if name is not None else busiest_municipality_name(panel))


def incidence_quartiles_job(spark: SparkSession, base: str) -> DataFrame:
    return incidence_quartiles(read_panel(spark, base))


def approx_incidence_quantiles_job(spark: SparkSession, base: str) -> DataFrame:
    return approx_incidence_quantiles(read_panel(spark, base))


def approx_reporting_places_job(spark: SparkSession, base: str) -> DataFrame:
    return approx_reporting_places(read_panel(spark, base))


def incidence_hotspots_job(spark: SparkSession, base: str) -> DataFrame:
    return incidence_hotspots(read_panel(spark, base))


def log_growth_slope_job(spark: SparkSession, base: str) -> DataFrame:
    return log_growth_slope(read_panel(spark, base))


# The same results in DuckDB SQL, over a view named case_panel.

_ORDER4 = "cases_total DESC NULLS LAST, deaths_total DESC NULLS LAST, cases_new DESC NULLS LAST, deaths_new DESC NULLS LAST"
_NOT_NATIONAL = "region IS DISTINCT FROM 'Brasil'"
_STATE_ROWS = f"{_NOT_NATIONAL} AND state IS NOT NULL AND municipality_code IS NULL"


def _dedup_sql(where: str, tie: str = "") -> str:
    order = _ORDER4 + (", " + tie if tie else "")
    return f"""(SELECT * EXCLUDE (rn) FROM (
      SELECT *, row_number() OVER (PARTITION BY region, state, municipality_code, report_date ORDER BY {order}) AS rn
      FROM case_panel WHERE report_date IS NOT NULL AND ({where})) WHERE rn = 1)"""


_MUNI_TIE = ("municipality DESC NULLS LAST, population DESC NULLS LAST, health_region_code DESC NULLS LAST, "
             "health_region_name DESC NULLS LAST, metro_flag DESC NULLS LAST")

_MUNICIPAL_LATEST_CTE = f"""
WITH ml AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY region, state, municipality_code
                                 ORDER BY report_date DESC, {_ORDER4}, {_MUNI_TIE}) AS rn
    FROM case_panel WHERE municipality_code IS NOT NULL AND report_date IS NOT NULL) WHERE rn = 1
), mlr AS (
  SELECT *, report_date AS last_date,
    CAST(cases_total AS DOUBLE) / NULLIF(CAST(population AS DOUBLE), 0) * 100000 AS incidence,
    CAST(deaths_total AS DOUBLE) / NULLIF(CAST(population AS DOUBLE), 0) * 100000 AS mortality,
    CAST(deaths_total AS DOUBLE) / NULLIF(CAST(cases_total AS DOUBLE), 0) * 100 AS lethality
  FROM ml
)
"""

MUNICIPAL_LATEST_SQL = _MUNICIPAL_LATEST_CTE + """
SELECT region, state, municipality_code, municipality, last_date, population, cases_total, deaths_total,
       incidence, mortality, lethality FROM mlr
"""

STATE_LATEST_SUMMARY_SQL = f"""
WITH sl AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY region, state ORDER BY report_date DESC, {_ORDER4},
                                 population DESC NULLS LAST) AS rn
    FROM case_panel WHERE {_STATE_ROWS} AND report_date IS NOT NULL) WHERE rn = 1
)
SELECT region, state, report_date AS last_date, population, cases_total, deaths_total, cases_new, deaths_new,
  CAST(cases_total AS DOUBLE) / NULLIF(CAST(population AS DOUBLE), 0) * 100000 AS incidence,
  CAST(deaths_total AS DOUBLE) / NULLIF(CAST(population AS DOUBLE), 0) * 100000 AS mortality,
  CAST(deaths_total AS DOUBLE) / NULLIF(CAST(cases_total AS DOUBLE), 0) * 100 AS lethality
FROM sl
"""

MOVING_AVERAGE_7D_SQL = f"""
SELECT region, state, municipality_code, report_date,
  sum(coalesce(cases_new, 0)) OVER w / 7.0 AS cases_new_avg7,
  sum(coalesce(deaths_new, 0)) OVER w / 7.0 AS deaths_new_avg7
FROM {_dedup_sql("TRUE")} d
WINDOW w AS (PARTITION BY region, state, municipality_code ORDER BY report_date
             RANGE BETWEEN INTERVAL 6 DAYS PRECEDING AND CURRENT ROW)
"""

_WEEKLY_CTE = f"""
WITH wk AS (
  SELECT region, state, CAST(report_date - CAST(dayofweek(report_date) AS INTEGER) AS DATE) AS week_start,
         CAST(sum(cases_new) AS BIGINT) AS cases_new, CAST(sum(deaths_new) AS BIGINT) AS deaths_new,
         count(*) AS days
  FROM {_dedup_sql(_STATE_ROWS)} d
  GROUP BY region, state, week_start
)
"""

WEEKLY_STATE_SUMMARY_SQL = _WEEKLY_CTE + "SELECT * FROM wk"

WEEK_OVER_WEEK_GROWTH_SQL = _WEEKLY_CTE + """
SELECT w.region, w.state, w.week_start, w.cases_new, p.cases_new AS previous_cases_new,
       CAST(w.cases_new AS DOUBLE) / NULLIF(CAST(p.cases_new AS DOUBLE), 0) - 1 AS growth
FROM wk w LEFT JOIN wk p
  ON w.region IS NOT DISTINCT FROM p.region AND w.state IS NOT DISTINCT FROM p.state
 AND p.week_start = CAST(w.week_start - INTERVAL 7 DAYS AS DATE)
"""

TOP_MUNICIPALITIES_INCIDENCE_SQL = _MUNICIPAL_LATEST_CTE + """
SELECT state, CAST(rank AS INTEGER) AS rank, municipality_code, municipality, incidence FROM (
  SELECT *, row_number() OVER (PARTITION BY state ORDER BY incidence DESC, municipality_code ASC, region ASC) AS rank
  FROM mlr WHERE incidence IS NOT NULL AND state IS NOT NULL) WHERE rank <= 10
"""

STATE_INCIDENCE_RANK_SQL = f"""
WITH s AS ({STATE_LATEST_SUMMARY_SQL})
SELECT region, state, last_date, incidence,
       CAST(rank() OVER (ORDER BY incidence DESC NULLS LAST) AS INTEGER) AS rank FROM s
"""

PEAK_DAY_PER_STATE_SQL = f"""
SELECT region, state, min(report_date) FILTER (WHERE cases_new = mx) AS peak_date, max(mx) AS peak_cases_new FROM (
  SELECT *, max(cases_new) OVER (PARTITION BY region, state) AS mx FROM case_panel
  WHERE {_STATE_ROWS} AND report_date IS NOT NULL AND cases_new IS NOT NULL)
GROUP BY region, state
"""

DOUBLING_TIME_SQL = f"""
WITH d AS {_dedup_sql(_STATE_ROWS, "population DESC NULLS LAST")},
l AS (SELECT region, state, report_date AS last_date, cases_total AS last_total FROM (
        SELECT *, row_number() OVER (PARTITION BY region, state ORDER BY report_date DESC) rn FROM d) WHERE rn = 1),
h AS (SELECT l.region, l.state, max(d.report_date) AS half_date FROM l JOIN d
        ON l.region IS NOT DISTINCT FROM d.region AND l.state IS NOT DISTINCT FROM d.state
       WHERE d.report_date < l.last_date AND l.last_total > 0 AND d.cases_total IS NOT NULL
         AND d.cases_total * 2 <= l.last_total
       GROUP BY l.region, l.state)
SELECT l.region, l.state, l.last_date, l.last_total AS cases_total, h.half_date,
       CAST(l.last_date - h.half_date AS INTEGER) AS doubling_days
FROM l LEFT JOIN h ON l.region IS NOT DISTINCT FROM h.region AND l.state IS NOT DISTINCT FROM h.state
"""

HEALTH_REGION_SUMMARY_SQL = _MUNICIPAL_LATEST_CTE + """
SELECT state, health_region_code, max(health_region_name) AS health_region_name, count(*) AS municipalities,
       CAST(sum(population) AS BIGINT) AS population, CAST(sum(cases_total) AS BIGINT) AS cases_total,
       CAST(sum(deaths_total) AS BIGINT) AS deaths_total,
       CAST(sum(cases_total) AS DOUBLE) / NULLIF(CAST(sum(population) AS DOUBLE), 0) * 100000 AS incidence
FROM mlr GROUP BY state, health_region_code
"""

METRO_INTERIOR_LETHALITY_SQL = _MUNICIPAL_LATEST_CTE + """
SELECT state, metro_flag, count(*) AS municipalities, CAST(sum(cases_total) AS BIGINT) AS cases_total,
       CAST(sum(deaths_total) AS BIGINT) AS deaths_total,
       CAST(sum(deaths_total) AS DOUBLE) / NULLIF(CAST(sum(cases_total) AS DOUBLE), 0) * 100 AS lethality
FROM mlr GROUP BY state, metro_flag
"""

FIRST_CASE_SPREAD_SQL = """
WITH f AS (SELECT region, state, municipality_code, min(report_date) AS first_case_date FROM case_panel
           WHERE municipality_code IS NOT NULL AND report_date IS NOT NULL AND cases_total > 0
           GROUP BY region, state, municipality_code),
p AS (SELECT state, first_case_date, count(*) AS new_places FROM f GROUP BY state, first_case_date)
SELECT state, first_case_date, new_places,
       CAST(sum(new_places) OVER (PARTITION BY state ORDER BY first_case_date) AS BIGINT) AS places_reached FROM p
"""

STATE_SHARE_OF_NATIONAL_SQL = f"""
WITH d AS {_dedup_sql("municipality_code IS NULL")},
n AS (SELECT report_date, cases_total AS nt FROM d WHERE region = 'Brasil' AND cases_total > 0)
SELECT s.region, s.state, s.report_date, s.cases_total, CAST(s.cases_total AS DOUBLE) / n.nt * 100 AS share
FROM d s JOIN n USING (report_date)
WHERE s.{_NOT_NATIONAL} AND s.state IS NOT NULL AND s.municipality_code IS NULL AND s.cases_total IS NOT NULL
"""

LEVEL_ROLLUP_FROM_MUNICIPAL_SQL = f"""
WITH d AS {_dedup_sql("municipality_code IS NOT NULL AND " + _NOT_NATIONAL)}
SELECT 'state' AS level, report_date, region, state, CAST(sum(cases_total) AS BIGINT) AS cases_total,
       CAST(sum(deaths_total) AS BIGINT) AS deaths_total, count(*) AS places FROM d GROUP BY report_date, region, state
UNION ALL
SELECT 'region', report_date, region, NULL, CAST(sum(cases_total) AS BIGINT), CAST(sum(deaths_total) AS BIGINT), count(*)
FROM d GROUP BY report_date, region
UNION ALL
SELECT 'national', report_date, NULL, NULL, CAST(sum(cases_total) AS BIGINT), CAST(sum(deaths_total) AS BIGINT), count(*)
FROM d GROUP BY report_date
"""

MUNICIPALITY_HISTORY_LOOKUP_SQL = """
WITH name AS (SELECT municipality FROM case_panel WHERE municipality IS NOT NULL
              GROUP BY municipality ORDER BY count(*) DESC, municipality LIMIT 1)
SELECT * FROM case_panel WHERE municipality = (SELECT municipality FROM name)
"""

INCIDENCE_QUARTILES_SQL = _MUNICIPAL_LATEST_CTE + """
SELECT state, count(incidence) AS n,
       quantile_cont(incidence, 0.25) AS p25, quantile_cont(incidence, 0.5) AS p50,
       quantile_cont(incidence, 0.75) AS p75
FROM mlr WHERE incidence IS NOT NULL GROUP BY state
"""

INCIDENCE_HOTSPOTS_SQL = f"""
WITH l AS (SELECT max(report_date) AS l FROM case_panel WHERE region = 'Brasil'),
d AS {_dedup_sql("municipality_code IS NOT NULL", "population DESC NULLS LAST")},
p AS (
  SELECT region, state, municipality_code,
    CAST(sum(CASE WHEN report_date BETWEEN (SELECT l FROM l) - 13 AND (SELECT l FROM l)
                  THEN coalesce(cases_new, 0) ELSE 0 END) AS BIGINT) AS new_14d,
    arg_max(population, report_date) AS population
  FROM d GROUP BY region, state, municipality_code)
SELECT region, state, municipality_code, population, new_14d,
       CAST(new_14d AS DOUBLE) / population * 100000 AS rate_14d
FROM p WHERE (SELECT l FROM l) IS NOT NULL AND population > 0
  AND CAST(new_14d AS DOUBLE) / population * 100000 >= 150
"""

LOG_GROWTH_SLOPE_SQL = f"""
WITH d AS {_dedup_sql(_STATE_ROWS, "population DESC NULLS LAST")},
x AS (SELECT *, max(report_date) OVER (PARTITION BY region, state) AS last_date FROM d),
y AS (SELECT *, (report_date - last_date) >= -13 AND cases_total > 0 AS use FROM x)
SELECT region, state, max(last_date) AS last_date, count(*) FILTER (WHERE use) AS points,
  CASE WHEN count(*) FILTER (WHERE use) >= 2 THEN
    regr_slope(CASE WHEN use THEN ln(cases_total) END, CASE WHEN use THEN CAST(report_date - last_date AS DOUBLE) END)
  END AS slope
FROM y GROUP BY region, state
"""
