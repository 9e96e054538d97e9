"""Reconcile the expected production files with the actual ones, record by record."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docketlake.operators.csv_files import decode_objects, read_records
from docketlake.operators.headers import to_production_path

MISSING = "missing"
STALE = "stale"
CURRENT = "current"


class UnreconciledUploads(Exception):
    """Raised when accepted uploads are still not reflected in production after a repair."""


def diff_records(expected: DataFrame, actual: DataFrame) -> DataFrame:
    """Return the ``path`` and ``cells`` of records whose positions differ between the expected and actual files.

    ``lacking`` is the expected count minus the actual count: negative for a surplus, and zero for a record that has
    only moved. ``is_header`` marks header rows. The shuffle key includes the record number, so neither a large file nor
    a heavily duplicated record causes skew, and matching records are filtered out early.
    """

    def read_signed_records(objects: DataFrame, sign: int) -> DataFrame:
        records = read_records(decode_objects(objects), with_headers=True)
        return records.select(
            "path", "record_no", "cells", F.lit(sign).alias("lacking")
        )

    net_count = F.sum("lacking").alias("lacking")
    by_position = (
        read_signed_records(expected, 1)
        .unionByName(read_signed_records(actual, -1))
        .groupBy("path", "record_no", "cells")
        .agg(net_count)
    )
    mismatches = by_position.where(F.col("lacking") != 0)
    return mismatches.groupBy(
        "path", (F.col("record_no") == 0).alias("is_header"), "cells"
    ).agg(net_count)


def classify_expected_files(
    expected: DataFrame, actual: DataFrame, differences: DataFrame
) -> DataFrame:
    """Return the status (``found``), ``missing_records`` and ``surplus_records`` for each expected ``path``.

    ``expected`` holds each file's record count in ``records``, and ``actual`` lists the paths present in production.
    """

    def sum_positive_deltas(delta: Column) -> Column:
        return F.sum(F.when(~F.col("is_header") & (delta > 0), delta).otherwise(0))

    net_count = F.col("lacking")
    stale = differences.groupBy("path").agg(
        sum_positive_deltas(net_count).alias("lacking"),
        sum_positive_deltas(-net_count).alias("surplus"),
    )
    files = expected.join(
        actual.select("path", F.lit(True).alias("is_held")), "path", "left"
    ).join(stale, "path", "left")
    is_missing = F.isnull("is_held")
    return files.select(
        "path",
        F.when(is_missing, MISSING)
        .when(F.isnull("lacking"), CURRENT)
        .otherwise(STALE)
        .alias("found"),
        F.when(is_missing, F.col("records"))
        .otherwise(F.zeroifnull("lacking"))
        .alias("missing_records"),
        F.zeroifnull("surplus").alias("surplus_records"),
    )


def production_receipts(
    findings: DataFrame, actual: DataFrame, staged: DataFrame
) -> DataFrame:
    """Return a row per expected or ``actual`` file, with its ``header``, ``records`` and, if unexpected, the cause."""
    staged_paths = staged.select(
        to_production_path(F.col("path")).alias("path"),
        F.lit("rejected_upload").alias("cause"),
    )
    files = findings.join(actual.select("path", "header", "records"), "path", "full")
    status = F.coalesce("found", "cause", F.lit("no_upload"))
    return (
        files.join(staged_paths.distinct(), "path", "left")
        .withColumn("found", status)
        .drop("cause")
    )
