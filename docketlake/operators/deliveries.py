"""Incremental partner deliveries that exclude previously delivered records, so nobody is contacted twice."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from docketlake.functions.text import display_header
from docketlake.operators.csv_files import decode_csv_files, read_records, under
from docketlake.operators.ordering import sort_balanced
from docketlake.operators.relations import filter_without_pushdown, join_lookup

DELIVERED = "delivered"
KEY_COLUMN = "surrogate_key"
SORT_COLUMNS = ("date_filed", "case_number")


def read_delivery_history(objects: DataFrame) -> DataFrame:
    """Decode delivered files, adding ``recipient`` and ``key_place`` (the key column's position, or 0 if missing)."""
    recipient = F.regexp_extract("path", rf"\A{DELIVERED}/([^/]+)/", 1)
    key_position = F.array_position("header", display_header(KEY_COLUMN)).cast("int")
    files = decode_csv_files(under(objects, DELIVERED).where(recipient != ""))
    return files.withColumns({"recipient": recipient, "key_place": key_position})


def files_without_key(history: DataFrame) -> DataFrame:
    """Return the delivered files that are missing the key column."""
    return filter_without_pushdown(history, F.col("key_place") == 0).select(
        "recipient", "path", "header"
    )


def delivered_records(history: DataFrame) -> DataFrame:
    """Return one row per delivered record with its key, resolving the key column by name in each file."""
    records = read_records(filter_without_pushdown(history, F.col("key_place") > 0))
    return records.select(
        "recipient",
        "path",
        "modified_at",
        F.element_at("cells", F.col("key_place")).alias(KEY_COLUMN),
    )


def delivered_keys(history: DataFrame) -> DataFrame:
    """Aggregate file counts, record counts and first and last delivery times per recipient and key."""
    return (
        delivered_records(history)
        .groupBy("recipient", KEY_COLUMN)
        .agg(
            F.countDistinct("path").alias("files"),
            F.count("*").alias("records"),
            F.min("modified_at").alias("first_delivered_at"),
            F.max("modified_at").alias("last_delivered_at"),
        )
    )


def null_safe_key(column: str) -> Column:
    """Build a null-safe join key, ``_key``: the value prefixed with ``=``, or an empty string for null."""
    return F.coalesce(
        F.concat(F.lit("="), F.col(column).cast("string")), F.lit("")
    ).alias("_key")


def exclude_delivered(
    rows: DataFrame,
    key: str,
    delivered: DataFrame,
    delivered_key: str,
    observation: Observation | None = None,
) -> DataFrame:
    """Return rows whose ``key`` is not in ``delivered``. Matching is null-safe, and duplicates are preserved.

    The action that evaluates the result also records ``rows_before`` and ``rows_after`` in ``observation``.
    """
    sent_keys = (
        delivered.select(null_safe_key(delivered_key))
        .distinct()
        .withColumn("_key_was_sent", F.lit(True))
    )
    joined = join_lookup(
        rows.select("*", null_safe_key(key)), sent_keys, ["_key"], "left"
    )
    is_new = F.isnull("_key_was_sent")
    if observation is not None:
        # Observe after the join: a stage before a shuffle may be re-executed, which would double-count its rows.
        joined = joined.observe(
            observation,
            F.count("*").alias("rows_before"),
            F.count_if(is_new).alias("rows_after"),
        )
    return joined.where(is_new).drop("_key", "_key_was_sent")


def flatten_for_delivery(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Select ``columns`` and convert arrays to comma-separated strings, writing null elements as empty strings."""

    def flatten_column(name: str) -> Column:
        is_array = isinstance(df.schema[name].dataType, ArrayType)
        return (
            F.array_join(F.col(name).cast("array<string>"), ", ", "").alias(name)
            if is_array
            else F.col(name)
        )

    return df.select(*map(flatten_column, columns))


def delivery_order(columns: Iterable[str] = SORT_COLUMNS) -> list[Column]:
    """Return ascending, nulls-last sort expressions for ``columns``."""
    return [F.asc_nulls_last(column) for column in columns]


def with_display_headers(df: DataFrame) -> DataFrame:
    """Rename columns to display headers, e.g. ``date_filed`` becomes ``Date Filed``."""
    return df.toDF(*map(display_header, df.columns))


def format_delivery(
    rows: DataFrame, sort_columns: Sequence[str] = SORT_COLUMNS
) -> DataFrame:
    """Sort rows globally by whichever ``sort_columns`` are present and apply display headers."""
    sort_order = delivery_order(
        column for column in sort_columns if column in rows.columns
    )
    return with_display_headers(sort_balanced(rows, sort_order) if sort_order else rows)
