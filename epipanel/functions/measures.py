"""Epidemiological rates and their display form.

Every rate divides first and then scales, so results match to the last bit
whatever engine recomputes them, and a zero or NULL divisor gives NULL
instead of an error.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

PER_100K = 100000
PERCENT = 100


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def ratio(numerator: Column | str, divisor: Column | str, scale: int = 1) -> Column:
    """numerator / divisor * scale as a double; NULL when the divisor is 0 or NULL."""
    quotient = F.try_divide(_col(numerator).cast("double"), _col(divisor).cast("double"))
    # try_divide gives NULL for x/0; double division by 0.0 would give NULL too.
    return quotient * F.lit(scale) if scale != 1 else quotient


def incidence(cases: Column | str = "cases_total", population: Column | str = "population") -> Column:
    """Cumulative cases per 100,000 residents."""
    return ratio(cases, population, PER_100K)


def mortality(deaths: Column | str = "deaths_total", population: Column | str = "population") -> Column:
    """Cumulative deaths per 100,000 residents."""
    return ratio(deaths, population, PER_100K)


def lethality(deaths: Column | str = "deaths_total", cases: Column | str = "cases_total") -> Column:
    """Deaths as a percentage of cases."""
    return ratio(deaths, cases, PERCENT)


def display(c: Column | str, decimals: int = 1) -> Column:
    """Display string with ',' thousands separators and fixed decimals.

    Rounds half to even on the binary value (0.25 -> '0.2'); NULL stays NULL.
    Apply last: never round a value before formatting it.
    """
    return F.format_number(_col(c), decimals)


def display_columns(names: list[str], decimals: int = 1) -> list[Column]:
    """``display`` for several columns, keeping their names."""
    return [display(n, decimals).alias(n) for n in names]
