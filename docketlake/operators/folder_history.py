"""Reconstruct a folder's point-in-time state at each upload, accounting for overwritten files.

A file version is identified by its path and modification time, and is valid until a later upload overwrites that path.
Validating an upload needs only two aggregates over the versions not yet overwritten: ``_oldest``, the oldest file,
and ``_mixed_since``, the order key of the oldest file with a different header. Per-row state therefore stays constant
in size, regardless of how many versions a folder has.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from docketlake.operators.headers import file_order_key
from docketlake.operators.ordering import (
    sort_into_slices,
    top_per_group,
    with_preceding_min,
)
from docketlake.operators.relations import join_lookup
from docketlake.workspace import checkpoint, checkpoint_with_metrics


def with_folder_state(uploads: DataFrame, staged: DataFrame) -> DataFrame:
    """Add ``baseline`` (the header of the folder's oldest file) and ``is_mixed`` (headers differ) as of each upload.

    ``staged`` must contain the headers of all file versions in the uploads' folders. The version an upload overwrites
    is excluded. If the folder held no other CSV file, ``baseline`` is null and ``is_mixed`` is false.
    """
    files, metrics = checkpoint_with_metrics(
        _select_baseline_candidates(staged), replaced=F.count("replaced_at")
    )
    with_state = (
        _compute_historical_folder_state(uploads, files)
        if metrics["replaced"]
        else _join_current_folder_state(uploads, files)
    )
    baseline = F.when(F.col("_oldest.age") < file_order_key(), F.col("_oldest.header"))
    is_mixed = F.coalesce(F.col("_mixed_since") < file_order_key(), F.lit(False))
    return with_state.withColumns({"baseline": baseline, "is_mixed": is_mixed}).drop(
        "_oldest", "_mixed_since"
    )


def get_validity_intervals(staged: DataFrame) -> DataFrame:
    """Return each CSV file version's ``folder``, ``header`` and validity interval.

    ``age`` is the version's order key; ``replaced_at`` is the next version's order key, or null if there is none.
    """
    files = staged.where(F.isnotnull("encoding")).select(
        "folder", "header", file_order_key().alias("age")
    )
    return files.withColumn(
        "replaced_at", F.lead("age").over(Window.partitionBy("age.path").orderBy("age"))
    )


def _select_baseline_candidates(staged: DataFrame) -> DataFrame:
    """Select all overwritten files and, among current files, the earliest for each of a folder's two oldest headers."""
    earliest_per_header = (
        get_validity_intervals(staged)
        .groupBy("folder", "header", "replaced_at")
        .agg(F.min("age").alias("age"))
    )
    candidates = top_per_group(
        earliest_per_header, ["folder", "replaced_at"], ["age"], 2, "_place"
    )
    return candidates.select(
        "folder", "replaced_at", F.struct("age", "header").alias("file")
    )


def _join_current_folder_state(uploads: DataFrame, files: DataFrame) -> DataFrame:
    """Join one state per folder to the uploads, which is sufficient when no file has been overwritten."""
    mixed_since = F.when(F.count("*") > 1, F.max("file.age"))
    folder_states = files.groupBy("folder").agg(
        F.min("file").alias("_oldest"), mixed_since.alias("_mixed_since")
    )
    return join_lookup(uploads, folder_states, ["folder"], "left")


def _compute_historical_folder_state(uploads: DataFrame, files: DataFrame) -> DataFrame:
    """Compute ``_oldest`` and ``_mixed_since`` for each upload as running minima in reverse chronological order.

    This works because the set of versions not yet overwritten only grows in that order. Adding a file with the same
    header as the oldest leaves ``_mixed_since`` unchanged. With a different header, the folder is mixed from the later
    of the two files onward.
    """
    upload_events = uploads.select(
        "folder", file_order_key().alias("_moment")
    ).distinct()
    events = files.withColumnRenamed("replaced_at", "_moment").unionByName(
        upload_events, allowMissingColumns=True
    )
    sorted_events = sort_into_slices(
        events, ["folder", F.desc_nulls_first("_moment"), F.asc_nulls_first("file")]
    )
    with_oldest = checkpoint(
        with_preceding_min(sorted_events, ["folder"], F.col("file"), "_oldest")
    )
    mismatch_start = F.when(
        F.col("file.header") != F.col("_oldest.header"),
        F.greatest("file.age", "_oldest.age"),
    )
    with_mixed_since = with_preceding_min(
        with_oldest, ["folder"], mismatch_start, "_mixed_since"
    )
    folder_states = with_mixed_since.where(F.isnull("file")).select(
        "_moment", "_oldest", "_mixed_since"
    )
    return (
        uploads.withColumn("_moment", file_order_key())
        .join(folder_states, "_moment", "left")
        .drop("_moment")
    )
