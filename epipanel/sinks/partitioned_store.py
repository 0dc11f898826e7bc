"""Partitioned catalog tables, and views of them whose partitions are replaced together.

A merge that touches a few partitions writes only those, into a new table that points to the present folders of
all others. Then the view switches to that table in one catalog operation, so readers see a merge whole or not at
all. Untouched partitions are neither read nor rewritten: the cost follows the data that changes, not the
size of the table. Earlier tables and their folders are kept.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager, nullcontext

from pyspark.sql import DataFrame, SparkSession

from epipanel.session import unique_suffix
from epipanel.sinks.versioned import table_root


SHOWN = "epipanel.shown_table"
OPEN_FILES = "spark.sql.maxConcurrentOutputFileWriters"
FEW = 60  # partitions that a task writes side by side; if it meets more, it sorts the rest of its rows


def _q(name: str) -> str:
    return ".".join(f"`{part}`" for part in name.split("."))


def _literal(value: str) -> str:
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


@contextmanager
def _open_files(spark: SparkSession, most: int) -> Iterator[None]:
    """Let each task write up to ``most`` partitions side by side instead of sorting its rows by partition first."""
    before = spark.conf.get(OPEN_FILES)
    spark.conf.set(OPEN_FILES, str(most))
    try:
        yield
    finally:
        spark.conf.set(OPEN_FILES, before)


def create_partitioned(df: DataFrame, name: str, column: str, few: bool = False) -> str:
    """(Re)create table ``name`` from ``df``, partitioned by ``column``; returns the version folder.

    Rows are brought together by ``column`` before they are written. With ``few`` values, such as months, each task
    writes its rows where they are, and nothing is shuffled or sorted.
    """
    spark = df.sparkSession
    folder = f"{table_root(spark, name)}/v_{unique_suffix()}"
    data = df.select(*[c for c in df.columns if c != column], column)
    with _open_files(spark, FEW) if few else nullcontext():
        (data if few else data.hint("rebalance", column)).write.mode("errorifexists").partitionBy(column).parquet(folder)
    cols = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in data.schema.fields)
    spark.sql(f"DROP TABLE IF EXISTS {_q(name)}")
    spark.sql(f"CREATE TABLE {_q(name)} ({cols}) USING parquet PARTITIONED BY (`{column}`) LOCATION '{folder}'")
    spark.sql(f"ALTER TABLE {_q(name)} RECOVER PARTITIONS")
    spark.catalog.refreshTable(name)
    return folder


def _show(spark: SparkSession, name: str, table: str) -> None:
    """Make ``name`` a view of ``table``: one catalog operation, after which readers see the new content."""
    spark.sql(f"CREATE OR REPLACE VIEW {_q(name)} TBLPROPERTIES ('{SHOWN}' = '{table}') AS SELECT * FROM {_q(table)}")


def shown_table(spark: SparkSession, name: str) -> str:
    """The partitioned table that ``name`` shows now."""
    return {r.key: r.value for r in spark.sql(f"SHOW TBLPROPERTIES {_q(name)}").collect()}[SHOWN]


def partition_folders(spark: SparkSession, table: str, column: str) -> dict[str, str]:
    """The folder of each partition of ``table``, by value."""
    values = [row[0].split("=", 1)[1] for row in spark.sql(f"SHOW PARTITIONS {_q(table)}").collect()]
    return {value: spark.sql(f"DESCRIBE EXTENDED {_q(table)} PARTITION (`{column}` = {_literal(value)})")
            .where("col_name = 'Location'").first().data_type for value in values}


def create_switched(df: DataFrame, name: str, column: str) -> None:
    """Store ``df`` partitioned by ``column`` and show it as ``name``.

    The column's values must not be NULL and must be few and plain text, such as months.
    """
    table = f"{name}_{unique_suffix()}"
    create_partitioned(df, table, column, few=True)
    _show(df.sparkSession, name, table)


def replace_partitions(df: DataFrame, name: str, column: str) -> list[str]:
    """Replace the partitions of ``name`` present in ``df`` with its rows, all at once; returns their values.

    ``df`` must hold the complete new content of every partition it touches. Its rows go to a new table, which takes the
    other partitions from where they are. A run that fails before the last step leaves ``name`` as it was.
    """
    spark = df.sparkSession
    before = partition_folders(spark, shown_table(spark, name), column)
    table = f"{name}_{unique_suffix()}"
    create_partitioned(df, table, column, few=True)
    written = [row[0].split("=", 1)[1] for row in spark.sql(f"SHOW PARTITIONS {_q(table)}").collect()]
    others = " ".join(f"PARTITION (`{column}` = {_literal(value)}) LOCATION {_literal(folder)}"
                      for value, folder in before.items() if value not in written)
    if others:
        spark.sql(f"ALTER TABLE {_q(table)} ADD {others}")
    _show(spark, name, table)
    return sorted(written)
