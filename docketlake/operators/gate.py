"""Schema validation for uploads: four header checks, against the staging folder and against production.

A file is identified by its path and modification time. A later file at the same path replaces it, and an upload is
validated against its folder's contents at arrival time. Files are compared with a per-folder summary, not pairwise.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docketlake.functions.paths import is_csv, is_folder_marker
from docketlake.operators.csv_files import sanitize_columns, spaces_as_underscores
from docketlake.operators.folder_history import (
    get_validity_intervals,
    with_folder_state,
)
from docketlake.operators.headers import (
    file_order_key,
    find_header_mismatches,
    get_folder_baselines,
    has_duplicate_names,
    to_production_path,
)
from docketlake.operators.relations import join_lookup
from docketlake.operators.spans import list_covering, list_first_covering
from docketlake.workspace import checkpoint

CHECKS = ("staging_header", "staging_folder", "prod_header", "prod_folder")
ACCEPTED = "accepted"
SKIPPED = "skipped"
VANISHED = "vanished"
NOT_WRITTEN = "not_written"


class RejectedUploads(Exception):
    """Raised when uploads fail validation and remain in staging."""


def check_incoming_headers(
    uploads: DataFrame, staged: DataFrame, production: DataFrame
) -> DataFrame:
    """Add ``match``, ``mismatch`` or ``no_baseline`` for each of ``CHECKS``, and the folder's ``baseline`` header.

    ``staged`` holds the headers of all files that arrived in the uploads' folders, including the uploads themselves,
    and ``production`` holds the headers of the production files. A file is checked only against earlier uploads, and
    the production file it replaces does not count against it.
    """
    prod_baselines = get_folder_baselines(production).select(
        F.col("folder").alias("_twin"), F.struct("*").alias("_production")
    )
    uploads_with_state = with_folder_state(uploads, staged).withColumn(
        "_twin", to_production_path(F.col("folder"))
    )
    joined = join_lookup(uploads_with_state, prod_baselines, ["_twin"], "left")

    header = F.col("header")
    baseline = F.col("baseline")
    prod_summary = F.col("_production")
    has_staging_baseline = baseline.isNotNull()
    has_prod_baseline = prod_summary.isNotNull()
    replaces_mismatched_file = prod_summary["first_deviant"][
        "path"
    ] == to_production_path(F.col("path"))
    results = (
        _check_result(
            has_staging_baseline,
            spaces_as_underscores(header) != spaces_as_underscores(baseline),
        ),
        _check_result(has_staging_baseline, F.col("is_mixed")),
        _check_result(
            has_prod_baseline, sanitize_columns(header) != prod_summary["baseline"]
        ),
        _check_result(
            has_prod_baseline, prod_summary["more_deviants"] | ~replaces_mismatched_file
        ),
    )
    return joined.withColumns(dict(zip(CHECKS, results))).drop(
        "is_mixed", "_twin", "_production"
    )


def schema_gate(
    uploads: DataFrame, staged: DataFrame, production: DataFrame
) -> DataFrame:
    """Validate an upload manifest, adding ``verdict`` (the first failed check, if any) and ``rows_written``."""
    failed = {check: F.col(check) == "mismatch" for check in CHECKS}
    verdict = (
        F.when(is_folder_marker(F.col("path")), SKIPPED)
        .when(~is_csv(F.col("path")), "not_csv")
        .when(F.isnull("encoding"), VANISHED)
        .when(
            (F.size("header") == 0) | (F.col("widest") > F.size("header")), "unreadable"
        )
        .when(failed["staging_header"], "staging_header")
        .when(failed["staging_folder"], "staging_folder")
        .when(has_duplicate_names(sanitize_columns(F.col("header"))), "name_clash")
        .when(failed["prod_header"], "prod_header")
        .when(failed["prod_folder"], "prod_folder")
        .otherwise(ACCEPTED)
    )
    return _with_verdict(
        check_incoming_headers(uploads, staged, production), verdict
    ).drop(*CHECKS)


def confirm_writes(verdicts: DataFrame, receipts: DataFrame) -> DataFrame:
    """Join each accepted upload to its production write receipt, marking it ``not_written`` if the write failed."""
    target_path = F.when(
        F.col("verdict") == ACCEPTED, to_production_path(F.col("path"))
    ).otherwise(F.col("path"))
    keyed = verdicts.drop(*receipts.columns[1:]).withColumn("_target", target_path)
    with_receipts = keyed.join(
        receipts.withColumnRenamed("path", "_target"), "_target", "left"
    ).drop("_target")
    return _with_verdict(
        with_receipts,
        F.when(F.isnull("write_error"), F.col("verdict")).otherwise(NOT_WRITTEN),
    )


def add_blocking_files(
    verdicts: DataFrame, staged: DataFrame, production: DataFrame
) -> DataFrame:
    """Add ``blocking_files``, the sorted paths of all other files that caused an upload to be rejected."""
    blocked = _blocked_uploads(verdicts)
    return _join_blocking_files(
        verdicts,
        list_covering(
            blocked, _blocking_file_intervals(blocked, staged, production), "standard"
        ),
    )


def describe_rejections(
    verdicts: DataFrame, staged: DataFrame, production: DataFrame, max_listed: int = 20
) -> str:
    """Return a message listing the first rejected files with their failed checks and blocking files; empty if none."""
    rejected = verdicts.where(~F.col("verdict").isin(ACCEPTED, SKIPPED))
    if not (total := rejected.count()):
        return ""
    reported = rejected.orderBy("path").limit(max_listed)
    if "blocking_files" not in reported.columns:
        reported = checkpoint(reported)
        blocked = _blocked_uploads(reported)
        # Fetch one extra path, since the list may include the production file that the upload replaces.
        blocking_paths = list_first_covering(
            blocked,
            _blocking_file_intervals(blocked, staged, production),
            "standard",
            max_listed + 1,
        )
        reported = _join_blocking_files(reported, blocking_paths)
    blockers = F.array_join(F.slice("blocking_files", 1, max_listed), ", ")
    reason = F.concat_ws(" because of ", "verdict", F.when(blockers != "", blockers))
    entries = sorted(
        f"{path} ({reason_text})"
        for path, reason_text in reported.select("path", reason).collect()
    )
    return f"{total} uploads were rejected, among them: {', '.join(entries)}"


def _blocked_uploads(verdicts: DataFrame) -> DataFrame:
    """Return each blocked upload's order key (``moment``) and the requirement (``standard``) its blockers violate."""
    folder = F.col("folder")
    verdict = F.col("verdict")
    staging_requirement = F.when(
        verdict == "staging_folder", _header_requirement(folder, F.col("baseline"))
    )
    requirement = staging_requirement.when(
        verdict == "prod_folder", _header_requirement(to_production_path(folder))
    )
    return verdicts.select(
        requirement.alias("standard"), file_order_key().alias("moment")
    ).where(F.isnotnull("standard"))


def _blocking_file_intervals(
    blocked: DataFrame, staged: DataFrame, production: DataFrame
) -> DataFrame:
    """Return the path and validity interval of each file violating a requirement; unbounded for production files."""
    requirements = blocked.select("standard", "standard.*").distinct()
    mismatches = (
        get_validity_intervals(staged)
        .join(requirements, "folder")
        .where(F.col("header") != F.col("baseline"))
    )
    staged_intervals = mismatches.selectExpr(
        "standard", "age AS since", "replaced_at AS until", "age.path AS value"
    )
    prod_mismatches = (
        find_header_mismatches(production)
        .select("folder", F.col("path").alias("value"))
        .join(requirements, "folder")
    )
    return staged_intervals.unionByName(
        prod_mismatches.select("standard", "value"), allowMissingColumns=True
    )


def _join_blocking_files(verdicts: DataFrame, blocking_paths: DataFrame) -> DataFrame:
    paths_by_upload = blocking_paths.select(
        F.col("moment").alias("_moment"), F.col("values").alias("_paths")
    )
    joined = verdicts.withColumn("_moment", file_order_key()).join(
        paths_by_upload, "_moment", "left"
    )
    other_paths = F.array_remove(
        F.coalesce("_paths", F.array()), to_production_path(F.col("path"))
    )
    return joined.select(*verdicts.columns, other_paths.alias("blocking_files"))


def _with_verdict(uploads: DataFrame, verdict: Column) -> DataFrame:
    verdicts = uploads.withColumn("verdict", verdict)
    return verdicts.withColumn(
        "rows_written",
        F.when(F.col("verdict") == ACCEPTED, F.col("records")).otherwise(0),
    )


def _header_requirement(folder: Column, baseline: Column | None = None) -> Column:
    return F.struct(
        folder.alias("folder"), F.lit(baseline).cast("array<string>").alias("baseline")
    )


def _check_result(has_baseline: Column, is_mismatch: Column) -> Column:
    return F.when(
        has_baseline, F.when(is_mismatch, "mismatch").otherwise("match")
    ).otherwise("no_baseline")
