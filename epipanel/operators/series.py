"""Daily series helpers: complete calendars per group, so day lags are row lags."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from epipanel.operators.resolve import null_safe_join


def complete_days(df: DataFrame, keys: Sequence[str], date: str = "report_date",
                  values: Sequence[str] = ()) -> DataFrame:
    """One row per group and calendar day between the group's first and last date.

    Days without a row get NULL values. The calendar of a group is as long
    as its history, never longer.
    """
    bounds = df.groupBy(*keys).agg(F.min(date).alias("_lo"), F.max(date).alias("_hi"))
    calendar = bounds.select(*keys, F.explode(F.sequence("_lo", "_hi")).alias(date))
    return null_safe_join(calendar, df.select(*keys, date, *values), [*keys, date], "left")
