"""Catalog tables replaced atomically by switching their location.

Each replacement writes a complete new version folder and then points the
catalog table at it in one metadata operation, so readers see either the
old or the new content, never a half-written table, and a failed run leaves
the previous version in place. Earlier version folders are kept for
inspection and rollback.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from epipanel.session import unique_suffix, warehouse_root


def _quote(name: str) -> str:
    return ".".join(f"`{part}`" for part in name.split("."))


def table_root(spark: SparkSession, name: str) -> str:
    return f"{warehouse_root(spark)}/epipanel_versions/{name.replace('.', '__')}"


def replace_versioned(df: DataFrame, name: str, partition_by: Sequence[str] = (), fmt: str = "parquet") -> str:
    """Write ``df`` as a new version of table ``name`` and switch the table to it; returns the folder."""
    spark = df.sparkSession
    folder = f"{table_root(spark, name)}/v_{unique_suffix()}"
    data = df.hint("rebalance", *partition_by) if partition_by else df
    writer = data.write.mode("errorifexists").format(fmt)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(folder)
    if spark.catalog.tableExists(name):
        spark.sql(f"ALTER TABLE {_quote(name)} SET LOCATION '{folder}'")
        if partition_by:
            spark.sql(f"ALTER TABLE {_quote(name)} RECOVER PARTITIONS")
        spark.catalog.refreshTable(name)
    else:
        spark.catalog.createTable(name, path=folder, source=fmt, schema=df.schema)
        if partition_by:
            spark.sql(f"ALTER TABLE {_quote(name)} RECOVER PARTITIONS")
    return folder


def read_current(spark: SparkSession, name: str) -> DataFrame:
    """The table's current version, even if another session switched it since this one last read it."""
    spark.catalog.refreshTable(name)
    return spark.table(name)
