"""Row levels of the panel: national, state and municipal rows share one table.

Text is compared exactly, and a NULL region is a value of its own, so
"not national" must be written null-safely.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from epipanel.schema import NATIONAL_LABEL


def is_national(label: str = NATIONAL_LABEL) -> Column:
    """Rows whose region is exactly the national label (a plain equality, so it reaches the scan).

    For use in filters: a NULL region gives NULL, which a filter drops.
    """
    return F.col("region") == F.lit(label)


def is_not_national(label: str = NATIONAL_LABEL) -> Column:
    """Rows whose region is anything else, NULL included."""
    return ~F.col("region").eqNullSafe(F.lit(label))


def is_state_row(label: str = NATIONAL_LABEL) -> Column:
    """State totals: not national, state set, no municipality code."""
    return is_not_national(label) & F.col("state").isNotNull() & F.col("municipality_code").isNull()


def is_municipal_row() -> Column:
    """Rows of one municipality (unassigned-case codes included)."""
    return F.col("municipality_code").isNotNull()



def unassigned_code() -> Column:
    """The code that marks cases not assigned to a municipality of the state."""
    return F.concat(F.col("state_code"), F.lit("000000"))
