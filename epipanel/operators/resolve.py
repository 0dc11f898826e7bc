"""Resolve repeated and conflicting reports, and pick latest rows.

A grouped pick keeps, per key, the first row in a descending, NULLs-last
order of the given columns (the carried columns break remaining ties). It is
written as ``row_number() == 1`` so Spark limits each key to one row inside
every task before the shuffle and again after it: a key with millions of
copies costs one row per task rather than one task holding every copy.

The ungrouped pick is ``max(struct(a, b, ...))``: it keeps the row with the
largest ``a``, then ``b``, ..., and because NULL orders below any value it
behaves the same way; an ungrouped aggregate always returns one row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from epipanel.schema import PANEL_COLUMNS, PLACE_DAY_KEY, RESOLUTION_ORDER

ROWS_PER_TASK = 250_000  # panel rows that a task sorts in about 100 MB


def _pick(order: Sequence[str], carry: Sequence[str]) -> Column:
    fields = list(dict.fromkeys([*order, *carry]))
    return F.max(F.struct(*[F.col(c) for c in fields]))


def dealt_by(df: DataFrame, keys: Sequence[str], rows_per_task: int = ROWS_PER_TASK) -> DataFrame:
    """The same rows, dealt by ``keys`` to as many tasks as a shuffle has, or more if each would get over ``rows_per_task``.

    Panel files are small for their many rows, so a task that sorts or groups the rows it has just read may need
    gigabytes of memory. The number of tasks is given, since Spark would otherwise join partitions by their compressed size.
    It follows the number of rows, which are counted first, so a task needs no more memory when the panel grows.
    """
    tasks = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.repartition(max(tasks, -(-df.count() // rows_per_task)), *keys)


def pick_by_group(df: DataFrame, keys: Sequence[str], order: Sequence[str],
                  carry: Sequence[str] = ()) -> DataFrame:
    """One row per key: the row largest in ``order`` (NULLs last), with ``carry`` columns.

    Output columns: keys, then order and carry columns (each once).
    """
    fields = [c for c in dict.fromkeys([*order, *carry]) if c not in keys]
    w = Window.partitionBy(*keys).orderBy(*[F.col(c).desc_nulls_last() for c in fields])
    ranked = df.select(*keys, *fields).withColumn("_rank", F.row_number().over(w))
    return ranked.where(F.col("_rank") == 1).select(*keys, *fields)


def pick_from_files(df: DataFrame, keys: Sequence[str], order: Sequence[str], carry: Sequence[str] = ()) -> DataFrame:
    """``pick_by_group`` for rows that come straight from files.

    Rows are dealt to tasks by group and by the task that read them, so a group with very many
    copies is still cut down in several tasks.
    """
    columns = list(dict.fromkeys([*keys, *order, *carry]))
    read = df.select(*columns, F.spark_partition_id().alias("_read_by"))
    return pick_by_group(dealt_by(read, [*keys, "_read_by"]), keys, order, carry)


def pick_one(df: DataFrame, order: Sequence[str], carry: Sequence[str] = ()) -> DataFrame:
    """The single row largest in ``order``; always exactly one row (all NULL on empty input)."""
    fields = list(dict.fromkeys([*order, *carry]))
    picked = df.agg(_pick(order, fields).alias("_pick"))
    return picked.select(*[F.col("_pick." + c).alias(c) for c in fields])


def resolve_place_days(panel: DataFrame, carry: Sequence[str] | None = None) -> DataFrame:
    """One row per place and reporting day (NULL dates dropped).

    Repeats keep the largest cases_total, then deaths_total, cases_new,
    deaths_new. ``carry`` lists the other columns to keep (default: all
    panel columns). Rows still tied agree on these four and may differ
    elsewhere; any of them may be kept.
    """
    carry = [c for c in (PANEL_COLUMNS if carry is None else carry)]
    out = pick_from_files(panel.where(F.col("report_date").isNotNull()), PLACE_DAY_KEY,
                          RESOLUTION_ORDER, carry)
    wanted = [c for c in PANEL_COLUMNS if c in set(PLACE_DAY_KEY) | set(RESOLUTION_ORDER) | set(carry)]
    extra = [c for c in out.columns if c not in wanted]
    return out.select(*wanted, *extra)


def latest_per_group(df: DataFrame, keys: Sequence[str], carry: Sequence[str] = (),
                     date: str = "report_date") -> DataFrame:
    """Per group, its resolved row on its latest date, in one aggregation.

    Ordering by (date, cases_total, deaths_total, cases_new, deaths_new) picks
    the latest date and, within it, the row that resolving repeats would
    keep, so no separate de-duplication pass is needed. The date is returned
    as ``last_date``.
    """
    out = pick_from_files(df.where(F.col(date).isNotNull()), keys, [date, *RESOLUTION_ORDER], carry)
    return out.withColumnRenamed(date, "last_date")


def null_safe_join(left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner") -> DataFrame:
    """Join on keys where NULL equals NULL; keeps the left side's key columns."""
    renamed = right.select(*[F.col(c).alias("_r_" + c) if c in keys else F.col(c) for c in right.columns])
    cond = None
    for k in keys:
        term = left[k].eqNullSafe(renamed["_r_" + k])
        cond = term if cond is None else cond & term
    joined = left.join(renamed, cond, how)
    if how in ("left_semi", "left_anti", "semi", "anti", "leftsemi", "leftanti"):
        return joined
    return joined.drop(*["_r_" + k for k in keys])
