"""Header checks that keep misaligned files out of tables.

All CSV files in a folder form one table, aligned by position, and the oldest file defines its columns. Files are
compared with one summary row per folder, never pairwise.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docketlake.functions.csv_text import FALLBACK_ENCODING
from docketlake.functions.paths import ancestor_folders, file_name, is_csv
from docketlake.functions.text import look_up
from docketlake.operators.csv_files import PRODUCTION, STAGING, sanitize_columns
from docketlake.operators.ordering import top_per_group
from docketlake.operators.relations import join_lookup, union_all


class InconsistentFolders(Exception):
    """Raised when folders contain files with mismatched headers."""


def file_order_key() -> Column:
    """Return a sort key that orders files from oldest to newest."""
    return F.struct("modified_at", "path")


def to_production_path(staging_path: Column) -> Column:
    """Convert the staging path of a file or folder to its production path."""
    return F.regexp_replace(staging_path, rf"\A{STAGING}", PRODUCTION)


def oldest_files(files: DataFrame) -> DataFrame:
    """Return each folder's oldest file (``path``, ``modified_at``) and file count, using only a file listing."""
    folders = files.groupBy("folder").agg(
        F.min(file_order_key()).alias("oldest"), F.count("*").alias("csv_files")
    )
    return folders.select("folder", "oldest.*", "csv_files")


def canonical_headers(files: DataFrame) -> DataFrame:
    """Return each folder's oldest file, that file's header, and the file count."""
    folders = files.groupBy("folder").agg(
        F.min(F.struct("modified_at", "path", "header")).alias("oldest"),
        F.count("*").alias("csv_files"),
    )
    return folders.select(
        "folder",
        F.col("oldest.path").alias("oldest_path"),
        "oldest.header",
        "csv_files",
    )


def find_header_mismatches(files: DataFrame) -> DataFrame:
    """Return the files whose header differs from their folder's ``baseline``, with the first mismatched column."""
    column_matches = F.zip_with("baseline", "header", F.equal_null)
    baselines = canonical_headers(files).select(
        "folder", "oldest_path", F.col("header").alias("baseline")
    )
    mismatches = join_lookup(files, baselines, ["folder"]).where(
        F.col("header") != F.col("baseline")
    )
    return mismatches.withColumn(
        "first_position", F.array_position(column_matches, False).cast("int")
    ).withColumns(
        {
            "expected": F.try_element_at("baseline", "first_position"),
            "found": F.try_element_at("header", "first_position"),
            "reordered": F.sort_array("baseline") == F.sort_array("header"),
        }
    )


def get_folder_baselines(files: DataFrame) -> DataFrame:
    """Summarize each folder for upload validation, which needs only its three oldest distinct headers.

    The summary holds the ``baseline`` header from ``oldest_path``, the order key of the first mismatched file
    (``first_deviant``), and whether there are others (``more_deviants``). The last two are null if all headers match.
    """
    variants = (
        files.where(is_csv(F.col("path")))
        .groupBy("folder", "header")
        .agg(F.min(file_order_key()).alias("first"), F.count("*").alias("files"))
    )
    is_mismatch = F.col("place") > 1
    return (
        top_per_group(variants, ["folder"], ["first"], 3, "place")
        .groupBy("folder")
        .agg(
            F.min("first")["path"].alias("oldest_path"),
            F.min_by("header", "place").alias("baseline"),
            F.min(F.when(is_mismatch, F.col("first"))).alias("first_deviant"),
            (F.sum(F.when(is_mismatch, F.col("files")).otherwise(0)) > 1).alias(
                "more_deviants"
            ),
        )
    )


def build_promoted_manifest(accepted: DataFrame) -> DataFrame:
    """Build the manifest of the production files that accepted uploads are promoted to."""
    prod_paths = {
        column: to_production_path(F.col(column)) for column in ("path", "folder")
    }
    return accepted.withColumns(
        {**prod_paths, "header": sanitize_columns(F.col("header"))}
    )


def plan_tables(
    files: DataFrame, table_names: Mapping[str, str] | None = None
) -> DataFrame:
    """Derive each folder's table definition from its newest file, or record in ``skipped`` why it has none.

    The table is named after that file, unless ``table_names`` overrides the name for the folder.
    """
    latest_files = files.groupBy("folder").agg(
        F.max(F.struct("modified_at", "path", "header")).alias("newest")
    )
    stem = F.regexp_replace(file_name(F.col("newest.path")), r"\.csv\z", "")
    header = F.col("newest.header")
    header_error = (
        F.when(F.size(header) == 0, "no_header")
        .when(F.array_contains(header, ""), "blank_column_name")
        .when(has_duplicate_names(F.transform(header, F.lower)), "repeated_column_name")
    )
    derived_name = F.concat(
        F.lit("src_"), F.lower(F.regexp_replace(stem, "[^A-Za-z0-9]", "_"))
    )
    table_name = F.coalesce(look_up(F.col("folder"), table_names or {}), derived_name)
    candidates = latest_files.withColumns(
        {"table_name": table_name, "flaw": header_error}
    )
    selected_folders = (
        candidates.where(F.isnull("flaw"))
        .groupBy("table_name")
        .agg(F.max_by("folder", "newest").alias("winner"))
    )
    skip_reason = F.coalesce(
        "flaw", F.when(F.col("winner") != F.col("folder"), "table_name_taken")
    )
    return candidates.join(selected_folders, "table_name", "left").select(
        "table_name",
        "folder",
        header.alias("column_names"),
        skip_reason.alias("skipped"),
    )


def audit_files(files: DataFrame) -> DataFrame:
    """Return ``path, finding, detail`` for each issue that would fail validation or break a table; see ``audit_lake``."""
    csv_files = files.where(is_csv(F.col("path")))
    folders = files.select("folder").distinct()
    parents = (
        folders.select(F.explode(ancestor_folders(F.col("folder"))).alias("folder"))
        .groupBy("folder")
        .count()
    )
    mixed_folders = folders.join(parents, "folder").withColumnRenamed("folder", "path")
    mismatch_detail = F.format_string(
        "column %d is %s, but %s in %s",
        "first_position",
        _quote_or_missing("found"),
        _quote_or_missing("expected"),
        "oldest_path",
    )
    findings = [
        (
            "not_csv",
            files.where(~is_csv(F.col("path"))),
            F.lit("the name does not end in .csv"),
        ),
        (
            "mixed_folder",
            mixed_folders,
            F.format_string("holds files, as do %d of its subfolders", "count"),
        ),
        ("header_mismatch", find_header_mismatches(csv_files), mismatch_detail),
        (
            "not_utf8",
            files.where(F.col("encoding") == FALLBACK_ENCODING),
            F.lit(f"read as {FALLBACK_ENCODING}"),
        ),
    ]
    return union_all(
        flagged.select("path", F.lit(finding).alias("finding"), detail.alias("detail"))
        for finding, flagged, detail in findings
    )


def validate_folders(files: DataFrame) -> DataFrame:
    """Return each folder's ``verdict``, its ``deviant_files`` and ``stray_files``, and its ``kept_files`` count.

    ``files`` must have a ``finding`` column from ``find_files_to_remove``, null for files without a finding.
    """

    def collect_paths(finding: str) -> Column:
        return F.sort_array(
            F.collect_list(F.when(F.col("finding") == finding, F.col("path")))
        )

    folders = files.groupBy("folder").agg(
        collect_paths("header_mismatch").alias("deviant_files"),
        collect_paths("not_csv").alias("stray_files"),
        F.count_if(F.isnull("finding")).alias("kept_files"),
    )
    verdict = F.when(F.col("kept_files") == 0, "no_baseline").when(
        F.size("deviant_files") > 0, "inconsistent"
    )
    return folders.select(
        "folder", verdict.otherwise("consistent").alias("verdict"), *folders.columns[1:]
    )


def find_files_to_remove(files: DataFrame) -> DataFrame:
    """Return the ``path``, ``finding`` and ``detail`` of non-CSV files and files with mismatched headers."""
    return audit_files(files).where(F.col("finding").isin("not_csv", "header_mismatch"))


def raise_on_inconsistency(folders: DataFrame, max_listed: int = 1000) -> None:
    """Raise ``InconsistentFolders`` if ``validate_folders`` found any, listing them and their mismatched files."""
    inconsistent = folders.where(F.col("verdict") == "inconsistent")
    reported = (
        inconsistent.select("folder", F.array_join("deviant_files", ", "))
        .orderBy("folder")
        .take(max_listed)
    )
    if reported:
        details = "; ".join(f"{folder} ({files})" for folder, files in reported)
        raise InconsistentFolders(
            f"{inconsistent.count()} folders are inconsistent: {details}"
        )


def has_duplicate_names(names: Column) -> Column:
    """Check whether a header contains duplicate column names."""
    return F.size(F.array_distinct(names)) < F.size(names)


def _quote_or_missing(column: str) -> Column:
    return F.coalesce(F.concat(F.lit("'"), column, F.lit("'")), F.lit("missing"))
