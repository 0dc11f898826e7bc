"""Sink round trips: partitioned tables, atomic replacement, topic log, index documents."""

import datetime as dt
import json
import os

import pytest
from epipanel.schema import PANEL_SCHEMA
from epipanel.sinks.versioned import read_current, replace_versioned

D = dt.date(2021, 7, 6)
# Made-up rows with awkward partition values.
ODD_NAMES = [None, "São João", "d'x/y z", "Trailing ", "123", "São", "x" * 80]


def _rows(spark):
    rows = [("Norte", "AM", n, "13", f"13{i:04d}", None, None, D, "27", 10, 1, 1, 0, 0, None, None, "0")
            for i, n in enumerate(ODD_NAMES)]
    return spark.createDataFrame(rows + rows[:2], PANEL_SCHEMA)


def test_versioned_replace_is_whole(spark):
    df = _rows(spark)
    replace_versioned(df, "versioned_t")
    replace_versioned(df.limit(2), "versioned_t")
    assert read_current(spark, "versioned_t").count() == 2
