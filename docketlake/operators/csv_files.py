"""Load CSV files from object DataFrames with ``path``, ``modified_at`` and ``content`` columns."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docketlake.functions import csv_text
from docketlake.functions.paths import parent_folder, is_csv
from docketlake.functions.text import empty_as_null

STAGING = "staging"
PRODUCTION = "prod"

# Columns that uniquely identify a file version.
VERSION_COLUMNS = ("path", "modified_at")

# The column name pandas assigns to an unnamed row index when reading a CSV file.
UNNAMED_INDEX_COLUMN = "Unnamed: 0"


def under(objects: DataFrame, *folders: str) -> DataFrame:
    """Filter to objects in any of ``folders``, including subfolders."""
    return objects.where(has_prefix([f"{folder}/" for folder in folders]))


def has_prefix(prefixes: Sequence[str]) -> Column:
    """Return whether an object's path starts with any of ``prefixes``."""
    condition = F.lit(False)
    for prefix in prefixes:
        condition |= F.col("path").startswith(prefix)
    return condition


def decode_objects(objects: DataFrame, *passthrough_columns: str) -> DataFrame:
    """Replace ``content`` with ``folder``, ``encoding``, ``text`` and ``header``, keeping ``passthrough_columns``.

    Only CSV files are decoded. ``encoding`` is null for non-CSV objects and objects with null content.
    """
    content = F.when(is_csv(F.col("path")), F.col("content"))
    decoded = objects.select(
        "path",
        "modified_at",
        *passthrough_columns,
        parent_folder(F.col("path")).alias("folder"),
        F.when(content.isNotNull(), csv_text.detect_encoding(content)).alias(
            "encoding"
        ),
        csv_text.decode(content).alias("text"),
    )
    return decoded.withColumn("header", csv_text.parse_header(F.col("text")))


def decode_csv_files(objects: DataFrame) -> DataFrame:
    """Filter to CSV files and decode them with ``decode_objects``."""
    return decode_objects(objects.where(is_csv(F.col("path"))))


def build_manifest(files: DataFrame) -> DataFrame:
    """Replace each decoded file's text with its data record count (``records``) and maximum field count (``widest``)."""
    field_counts = F.transform(csv_text.split_records(F.col("text")), csv_text.width_of)
    stats = {
        "records": F.greatest(F.size("widths") - 1, F.lit(0)).cast("long"),
        "widest": F.array_max("widths"),
    }
    return (
        files.withColumn("widths", field_counts)
        .withColumns(stats)
        .drop("text", "widths")
    )


def read_records(
    files: DataFrame, *, null_tokens: Sequence[str] = (), with_headers: bool = False
) -> DataFrame:
    """Explode decoded files into data records with a 1-based ``record_no`` and ``cells`` sized to the header.

    Empty cells and ``null_tokens``, such as ``NA``, become null. ``with_headers`` includes each file's header as
    record 0, so header-only files still appear in the output.
    """
    records = files.select(
        "*",
        F.posexplode(csv_text.split_records(F.col("text"))).alias(
            "record_no", "record"
        ),
    )
    if not with_headers:
        records = records.where(F.col("record_no") > 0)
    cells = csv_text.normalize_fields(F.col("fields"), F.size("header"))
    if null_tokens:
        cells = F.transform(cells, lambda cell: F.when(~cell.isin(*null_tokens), cell))
    return (
        records.withColumn("fields", csv_text.parse_fields(F.col("record")))
        .withColumns({"record_no": F.col("record_no").cast("long"), "cells": cells})
        .drop("text", "record", "fields")
    )


def sanitize_columns(header: Column) -> Column:
    """Drop exported index columns from a header and replace spaces with underscores."""
    return spaces_as_underscores(_drop_index_columns(header, header))


def spaces_as_underscores(header: Column) -> Column:
    """Replace spaces in column names with underscores, e.g. ``case type`` becomes ``case_type``."""
    return F.transform(header, lambda name: F.replace(name, F.lit(" "), F.lit("_")))


def scrub_line_breaks(cell: Column) -> Column:
    """Remove CR and replace LF with a space so that line-based readers do not split the record."""
    return empty_as_null(
        F.replace(F.replace(cell, F.lit("\r")), F.lit("\n"), F.lit(" "))
    )


def sanitize_cells(cells: Column, header: Column) -> Column:
    """Drop index cells to align with ``sanitize_columns(header)`` and remove line breaks."""
    return F.transform(_drop_index_columns(cells, header), scrub_line_breaks)


def transcode_files(files: DataFrame) -> DataFrame:
    """Re-encode decoded files as UTF-8 objects with LF line endings so they can be read as a single table."""
    content = csv_text.render_file(csv_text.split_records(F.col("text")))
    return files.select("path", "modified_at", content.alias("content"))


def sanitize_files(files: DataFrame) -> DataFrame:
    """Re-encode files like ``transcode_files``, sanitizing headers and cells and sizing each record to the header."""
    header = F.col("header")
    column_names = F.col("names")

    def sanitize_record(record: Column, index: Column) -> Column:
        cells = sanitize_cells(
            csv_text.normalize_fields(csv_text.parse_fields(record), F.size(header)),
            header,
        )
        is_plain = ~record.contains('"') & ~record.contains("\r")
        is_clean = (
            is_plain
            & (F.size(column_names) == F.size(header))
            & (csv_text.width_of(record) == F.size(header))
        )
        rendered = csv_text.render_record(
            F.when(index == 0, column_names).otherwise(cells)
        )
        return F.when((index > 0) & is_clean, record).otherwise(rendered)

    content = csv_text.render_file(
        F.transform(csv_text.split_records(F.col("text")), sanitize_record)
    )
    return files.withColumn("names", sanitize_columns(header)).select(
        "path", "modified_at", content.alias("content")
    )


def _drop_index_columns(values: Column, header: Column) -> Column:
    return F.filter(
        values,
        lambda _, i: (header[i] != UNNAMED_INDEX_COLUMN)
        & ((i > 0) | (header[i] != "")),
    )
