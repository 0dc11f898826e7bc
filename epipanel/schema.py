"""The panel's data model: column names, types, source header names and keys."""

from __future__ import annotations

from pyspark.sql import types as T

# Panel columns in file order, with their Spark types.
PANEL_FIELDS: list[tuple[str, T.DataType]] = [
    ("region", T.StringType()),
    ("state", T.StringType()),
    ("municipality", T.StringType()),
    ("state_code", T.StringType()),
    ("municipality_code", T.StringType()),
    ("health_region_code", T.StringType()),
    ("health_region_name", T.StringType()),
    ("report_date", T.DateType()),
    ("epi_week", T.StringType()),
    ("population", T.LongType()),
    ("cases_total", T.LongType()),
    ("cases_new", T.LongType()),
    ("deaths_total", T.LongType()),
    ("deaths_new", T.LongType()),
    ("recovered", T.LongType()),
    ("monitored", T.LongType()),
    ("metro_flag", T.StringType()),
]

PANEL_COLUMNS: list[str] = [name for name, _ in PANEL_FIELDS]
PANEL_SCHEMA = T.StructType([T.StructField(n, t, True) for n, t in PANEL_FIELDS])

# Header names used by the public source files, in the same column order.
SOURCE_HEADER = [
    "regiao", "estado", "municipio", "coduf", "codmun", "codRegiaoSaude",
    "nomeRegiaoSaude", "data", "semanaEpi", "populacaoTCU2019", "casosAcumulado",
    "casosNovos", "obitosAcumulado", "obitosNovos", "Recuperadosnovos",
    "emAcompanhamentoNovos", "interiormetropolitana",
]
SOURCE_TO_PANEL = dict(zip(SOURCE_HEADER, PANEL_COLUMNS))

# Positions (1-based) of integer and date fields in a delimited line.
INTEGER_FIELD_POSITIONS = [i + 1 for i, (_, t) in enumerate(PANEL_FIELDS) if isinstance(t, T.LongType)]
DATE_FIELD_POSITION = PANEL_COLUMNS.index("report_date") + 1

# The label that marks national rows in the region column (exact text).
NATIONAL_LABEL = "Brasil"

# A place is identified by these columns, NULL equal to NULL.
PLACE_KEY = ["region", "state", "municipality_code"]
# A place-day, the natural key of a panel row.
PLACE_DAY_KEY = PLACE_KEY + ["report_date"]

# Order that resolves repeated reports of one place-day: largest first.
RESOLUTION_ORDER = ["cases_total", "deaths_total", "cases_new", "deaths_new"]
# Order that picks one national row among several on the same day.
NATIONAL_ORDER = RESOLUTION_ORDER + ["recovered", "monitored", "population"]

# Raw landed-line table: one row per physical line of an extract file.
LANDING_SCHEMA = T.StructType([
    T.StructField("file_name", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("line", T.StringType()),
    T.StructField("landed_at", T.TimestampNTZType()),
])

# A message topic read as a batch (the record layout of a Kafka source).
TOPIC_SCHEMA = T.StructType([
    T.StructField("key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("timestamp", T.TimestampNTZType()),
    T.StructField("timestampType", T.IntegerType()),
])

# A published message as the topic log keeps it.
MESSAGE_SCHEMA = T.StructType([
    T.StructField("value", T.BinaryType()),
    T.StructField("topic", T.StringType()),
    T.StructField("timestamp", T.TimestampNTZType()),
])
