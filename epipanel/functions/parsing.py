"""Strict parsing of text fields from delimited extract lines.

A field that does not have the exact expected form becomes NULL; it never
drops its row and never raises, whatever the session's ANSI setting.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

INTEGER_PATTERN = r"\A-?[0-9]+\z"
# A calendar date, optionally followed by a time of day that is dropped.
DATE_WITH_OPTIONAL_TIME = r"\A([0-9]{4}-[0-9]{2}-[0-9]{2})([ T][0-9]{1,2}:[0-9]{2}(:[0-9]{2}(\.[0-9]+)?)?)?\z"
DATE_ONLY = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def empty_as_null(field: Column) -> Column:
    """An empty field means NULL."""
    return F.when(field != F.lit(""), field)


def parse_long(field: Column) -> Column:
    """An optional minus and digits, as a bigint; anything else is NULL.

    '12.0', '1.234', '5,5', 'NA' and out-of-range values give NULL.
    """
    # try_cast alone would accept a leading '+' and surrounding white space
    return F.when(field.rlike(INTEGER_PATTERN), field.try_cast("bigint"))


def parse_date(field: Column) -> Column:
    """yyyy-mm-dd, optionally followed by a time of day; other forms are NULL.

    Impossible calendar days (2021-02-30) are NULL as well.
    """
    plain = F.length(field) == 10
    with_time = (F.length(field) > 10) & field.rlike(DATE_WITH_OPTIONAL_TIME)
    return (F.when(plain & (F.substring(field, 5, 1) == "-"), F.try_to_date(field, "yyyy-MM-dd"))
            .when(with_time, F.try_to_date(F.substring(field, 1, 10), "yyyy-MM-dd")))


def is_exact_date(field: Column) -> Column:
    """True when the field is exactly a valid calendar date yyyy-mm-dd."""
    return F.coalesce(
        field.rlike(DATE_ONLY) & F.try_to_date(field, "yyyy-MM-dd").isNotNull(),
        F.lit(False),
    )


def strip_carriage_return(line: Column) -> Column:
    """Drop one trailing carriage return."""
    return F.regexp_replace(line, r"\r\z", "")


def strip_byte_order_mark(line: Column) -> Column:
    """Drop one leading byte-order mark (U+FEFF)."""
    return F.regexp_replace(line, "^\ufeff", "")


def split_fields(line: Column, sep: str = ";") -> Column:
    """Split a line on a literal separator, keeping empty trailing fields."""
    return F.split(line, re.escape(sep), -1)


def computed_once(df: DataFrame, **columns: Column) -> DataFrame:
    """``df`` with further columns, each computed once per row.

    Spark copies the expression of a plain column to every place that refers to it, so a line would be split
    again for each field and each test of it. A generator's output is computed before it is used.
    """
    return df.select("*", F.inline(F.array(F.struct(*[c.alias(name) for name, c in columns.items()]))))
