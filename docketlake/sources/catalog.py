"""Helpers to look up tables in the Spark catalog and register CSV folders as external tables."""

from __future__ import annotations

import hashlib
import json
from collections.abc import Collection, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.catalog import Table
from pyspark.sql.types import StringType, StructField, StructType

from docketlake.sources.csv import READ_OPTIONS

_DESCRIPTION = "Uploaded CSV files, definition "


def scan_table(
    spark: SparkSession, name: str, condition: Column | str | None = None
) -> DataFrame:
    """Read a table or view by name, optionally filtering at the source."""
    table = spark.table(name)
    return table if condition is None else table.where(condition)


def find_tables(
    spark: SparkSession, prefix: str, allowlist: Collection[str]
) -> list[str]:
    """Return the names of existing tables and views that start with ``prefix`` and are in ``allowlist``."""
    name = F.col("tableName")
    matches = spark.sql("SHOW TABLES").where(
        name.startswith(prefix) & name.isin(*allowlist)
    )
    return sorted({row.tableName for row in matches.collect()})


def register_csv_table(
    spark: SparkSession, name: str, folder: str, columns: Sequence[str]
) -> None:
    """Create or replace an all-string external table over the CSV files in ``folder``.

    If the definition is unchanged, the table is only refreshed to pick up new files. No files are deleted: a managed
    table is never replaced, because dropping it would delete its data.
    """
    description = (
        _DESCRIPTION
        + hashlib.sha256(json.dumps([folder, *columns]).encode()).hexdigest()
    )
    existing = _find_table(spark, name)
    if existing and existing.description == description:
        spark.catalog.refreshTable(name)
        return
    if existing:
        _drop_external_table(spark, name, existing)
    schema = StructType([StructField(column, StringType()) for column in columns])
    options = {"header": "true", "pathGlobFilter": "*.csv", **READ_OPTIONS}
    spark.catalog.createTable(name, folder, "csv", schema, description, **options)


def unregister_csv_table(spark: SparkSession, name: str) -> None:
    """Drop a table created by ``register_csv_table``, keeping its files. This is a no-op for any other table."""
    existing = _find_table(spark, name)
    if existing and (existing.description or "").startswith(_DESCRIPTION):
        _drop_external_table(spark, name, existing)


def _find_table(spark: SparkSession, name: str) -> Table | None:
    return spark.catalog.getTable(name) if spark.catalog.tableExists(name) else None


def _drop_external_table(spark: SparkSession, name: str, table: Table) -> None:
    if table.tableType != "EXTERNAL":
        raise ValueError(
            f"{name} exists and is not an external table, so it is not replaced."
        )
    spark.sql("DROP TABLE IDENTIFIER(:name)", {"name": name})
