"""Catalog namespace and table listing for the session catalog (the Hive metastore when
the session has Hive support)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def use_database(spark: SparkSession, database: str, create: bool = True) -> None:
    """Make ``database`` current, creating it if absent."""
    if create:
        spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`")
    spark.catalog.setCurrentDatabase(database)


def table_columns(spark: SparkSession, database: str | None = None) -> DataFrame:
    """One row per table column of a database: table, column, data_type, is_partition."""
    db = database or spark.catalog.currentDatabase()
    rows = []
    for t in spark.catalog.listTables(db):
        for c in spark.catalog.listColumns(f"{db}.{t.name}"):
            rows.append((t.name, c.name, c.dataType, bool(c.isPartition)))
    return spark.createDataFrame(rows, "table string, column string, data_type string, "
                                       "is_partition boolean")


def drop_table(spark: SparkSession, table: str) -> None:
    """Drop a table if it exists. Jobs never call this on their own; it is an explicit choice."""
    spark.sql(f"DROP TABLE IF EXISTS {table}")
