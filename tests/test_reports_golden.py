"""Cards and summaries on a small hand-made panel that exercises the known traps.

The rows are made up for the test: three levels, national rows out of date
order, a downward correction, a late state, an unnamed municipality without
population, an accented name in two states, zero population and a NULL region.
"""

import datetime as dt
from epipanel.schema import PANEL_SCHEMA

D5, D6 = dt.date(2021, 7, 5), dt.date(2021, 7, 6)
ROWS = [
    ("Brasil", None, None, "76", None, None, None, D6, "27", 2000000, 50000, 1200, 1250, 30, 45000, 3750, None),
    ("Brasil", None, None, "76", None, None, None, D5, "27", 2000000, 48800, 1500, 1220, 40, 43000, 4580, None),
    ("Norte", "AM", None, "13", None, None, None, D5, "27", 400000, 10100, 100, 300, 5, None, None, None),
    ("Norte", "AM", None, "13", None, None, None, D6, "27", 400000, 10000, -100, 310, 10, None, None, None),
    ("Norte", "AM", "Manaus", "13", "130001", "13001", "Capital", D6, "27", 200000, 6000, 20, 200, 4, None, None, "1"),
    ("Norte", "AM", None, "13", "130000", None, None, D6, "27", None, 15, 0, 0, 0, None, None, None),
    ("Norte", "PA", None, "15", None, None, None, D5, "27", 600000, 15000, 300, 340, 6, None, None, None),
    ("Norte", "PA", "São João", "15", "150001", "15001", "Vale", D5, "27", 5000, 0, 0, 0, 0, None, None, "0"),
    ("Sul", "PR", None, "41", None, None, None, D6, "27", 1000000, 25000, 1000, 600, 14, None, None, None),
    ("Sul", "PR", "São João", "41", "410001", "41001", "Serra", D6, "27", 10000, 250, 5, 4, 0, None, None, "0"),
    ("Vazia", "ZZ", None, "99", None, None, None, D6, "27", 0, 7, 7, 0, 0, None, None, None),
    (None, "XX", None, "98", None, None, None, D6, "27", 100, 999999, 1, 999, 1, None, None, None),
]


def _panel(spark, rows=ROWS):
    return spark.createDataFrame(rows, PANEL_SCHEMA)


def test_display_rounds_half_even_on_the_double(spark):
    from pyspark.sql import functions as F
    from epipanel.functions.measures import display
    df = spark.createDataFrame([(0.25,), (0.35,), (0.75,), (-0.04,), (999.95,)], "x double")
    assert [r[0] for r in df.select(display(F.col("x"))).collect()] == ["0.2", "0.3", "0.8", "-0.0", "1,000.0"]
