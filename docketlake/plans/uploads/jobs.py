"""Jobs for CSV files that analysts upload to ``staging/<folder>/``. Valid files feed the table over ``prod/<folder>/``.

Jobs read the lake from the ``lake_files`` table. Those that accept ``lake_root`` can use a file system folder instead.
Jobs that validate headers share a header manifest in their ``output_dir``, and open only the files missing from it.
"""

from __future__ import annotations

import hashlib
from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docketlake.functions.paths import is_folder_marker
from docketlake.operators import column_types, gate, headers
from docketlake.operators.csv_files import (
    PRODUCTION,
    STAGING,
    has_prefix,
    build_manifest,
    read_records,
    sanitize_columns,
    sanitize_cells,
)
from docketlake.operators.ordering import latest_per_key
from docketlake.operators.reconciliation import UnreconciledUploads, production_receipts
from docketlake.sources.lake import HeaderManifest, Lake
from docketlake.sources.output import Output
from docketlake.sources.production import ProductionStore
from docketlake.sources.production_copy import ProductionCopy
from docketlake.sources.tables import read_for_parsing
from docketlake.sources.vault import Vault
from docketlake.streaming.uploads import LOG_BYTES_PER_BATCH, UploadGate
from docketlake.workspace import checkpoint, run_concurrently

UNAUDITED_PREFIXES = ("delivered/", "staging/test_files/", "prod/test_files/")

_VERDICT_COLUMNS = ("path", "verdict", "rows_written")
ARRIVAL_COLUMNS = ("path", "attempt", "verdict", "rows_written", "blocking_files")


def ingest_uploads(
    spark: SparkSession,
    data_dir: str,
    *,
    lake_root: str | None = None,
    database: str = "default",
    table_names: Mapping[str, str] | None = None,
    fail_on_rejection: bool = False,
    output_dir: str | None = None,
) -> DataFrame:
    """Validate every staged object, promote the accepted files and register their folders' tables.

    Returns each object's verdict, which names the first failed check. Rejected files stay in staging. With
    ``lake_root``, files are promoted in place; otherwise into a copy of their production folders in the output.
    ``table_names`` overrides table names per production folder; by default a table is named after its newest file.
    ``fail_on_rejection`` raises an error after the valid files are promoted, so that monitoring detects failures.

    Each upload is read once, so the promoted bytes are the validated ones. An upload deleted before the read is marked
    ``vanished``, and a valid one that cannot be written is marked ``not_written``. Results are stored in ``verdicts``.
    """
    output = Output.of(spark, "ingest_uploads", output_dir)
    lake = _open_lake(spark, data_dir, lake_root)
    manifest = _open_header_manifest(spark, data_dir, lake_root, output_dir)
    store = ProductionStore(lake, output, database, table_names)
    staged, production_headers = run_concurrently(
        spark,
        [
            lambda: store.vault.admit(lake.under(STAGING)),
            lambda: manifest.headers_of(_select_matching_production_folders(lake)),
        ],
    )
    validation_results = checkpoint(
        gate.schema_gate(staged, staged, production_headers)
    )
    write_results = store.promote(validation_results, production_headers)
    verdicts = output.store(
        gate.confirm_writes(validation_results, write_results.rows), "verdicts"
    )
    if fail_on_rejection:
        messages = [
            gate.describe_rejections(validation_results, staged, production_headers),
            write_results.describe_failures(),
        ]
        if any(messages):
            raise gate.RejectedUploads("\n".join(filter(None, messages)))
    return verdicts.select(*_VERDICT_COLUMNS)


def ingest_uploads_stream(
    spark: SparkSession,
    data_dir: str,
    *,
    lake_root: str | None = None,
    database: str = "default",
    table_names: Mapping[str, str] | None = None,
    fail_on_rejection: bool = False,
    list_blockers: bool = False,
    batch_bytes: int = LOG_BYTES_PER_BATCH,
    output_dir: str | None = None,
) -> DataFrame:
    """Validate and promote staged objects as a stream of arrival events, and return all verdicts to date.

    Runs that share an ``output_dir`` are incremental: each processes new or replaced objects, so a corrected file is
    revalidated, and retries uploads marked ``not_written``. ``list_blockers`` adds each arrival's ``attempt`` and
    ``blocking_files``. See ``ingest_uploads`` for the other options.
    """
    output = Output.of(spark, "ingest_uploads_stream", output_dir)
    store = ProductionStore(
        _open_lake(spark, data_dir, lake_root), output, database, table_names
    )
    validator = UploadGate(store, list_blockers)
    validator.log_arrivals(
        _open_header_manifest(spark, data_dir, lake_root, output_dir)
    )
    validator.start(batch_bytes=batch_bytes).awaitTermination()
    if fail_on_rejection:
        validator.raise_on_rejection()
    return validator.verdicts().select(
        *(ARRIVAL_COLUMNS if list_blockers else _VERDICT_COLUMNS)
    )


def reconcile_production(
    spark: SparkSession,
    data_dir: str,
    *,
    lake_root: str | None = None,
    fail_on_unrepaired: bool = False,
    output_dir: str | None = None,
) -> DataFrame:
    """Compare production with the accepted uploads record by record, repair a copy, and report each file's status.

    For an accepted upload, ``found`` is ``missing``, ``stale`` or ``current``, with counts of missing and extra
    records. Any other production CSV file is marked ``rejected_upload`` or ``no_upload``. ``header`` and
    ``records`` are read back after the repair.

    The lake is not modified, so a rerun gives the same findings. The output contains the repaired copy as ``lake``,
    the ``verdicts``, the ``differences`` in stale files, and the uploads still ``unrepaired`` after a second
    comparison. If any remain, ``fail_on_unrepaired`` raises an error after all outputs are written.
    """
    output = Output.of(spark, "reconcile_production", output_dir)
    lake = _open_lake(spark, data_dir, lake_root)
    content_store = Vault(output)
    production = lake.under(PRODUCTION).where(~is_folder_marker(F.col("path")))
    with output.replacing("lake") as root:
        production_copy = ProductionCopy(root)
        staged, production_files = run_concurrently(
            spark,
            [
                lambda: content_store.admit(lake.under(STAGING)),
                partial(production_copy.fill, production),
            ],
        )
        verdicts = output.store(
            gate.schema_gate(staged, staged, production_files).drop("rows_written"),
            "verdicts",
        )
        accepted = latest_per_key(
            verdicts.where(F.col("verdict") == gate.ACCEPTED), ["path"], ["modified_at"]
        )
        result = production_copy.reconcile(
            content_store.due_files(accepted), production_files
        )

    file_statuses = production_receipts(result.findings, result.held, staged)
    reports = {
        "receipts": file_statuses,
        "unrepaired": result.unrepaired,
        "differences": result.differences,
    }
    file_statuses, unrepaired, _ = run_concurrently(
        spark, [partial(output.store, df, name) for name, df in reports.items()]
    )
    if fail_on_unrepaired and (first_unrepaired := unrepaired.orderBy("path").first()):
        raise UnreconciledUploads(
            f"{unrepaired.count()} files are not as they are due; {first_unrepaired.path} is {first_unrepaired.found}."
        )
    return file_statuses


def audit_lake(
    spark: SparkSession,
    data_dir: str,
    *,
    lake_root: str | None = None,
    folder: str | None = None,
    ignore_prefixes: Sequence[str] = UNAUDITED_PREFIXES,
    output_dir: str | None = None,
) -> DataFrame:
    """Report unexpected and non-UTF-8 files, header mismatches in a folder, and folders that mix files and subfolders.

    The audit covers the whole lake or a single ``folder``. Its findings overwrite the previous report, and audited
    files are not modified.
    """
    files = _open_lake(spark, data_dir, lake_root).where(
        ~is_folder_marker(F.col("path")) & ~has_prefix(ignore_prefixes)
    )
    audited = files if folder is None else files.under(folder)
    file_metadata = audited.with_other_files(
        _open_header_manifest(spark, data_dir, lake_root, output_dir).headers_of(
            audited
        )
    )
    return Output.of(spark, "audit_lake", output_dir).store(
        headers.audit_files(file_metadata), "findings"
    )


def clean_upload_folders(
    spark: SparkSession,
    data_dir: str,
    *,
    lake_root: str | None = None,
    ignore_prefixes: Sequence[str] = UNAUDITED_PREFIXES,
    fail_on_inconsistency: bool = False,
    output_dir: str | None = None,
) -> DataFrame:
    """Validate upload folders, quarantine mismatched and unexpected files, and count accepted uploads before and after.

    The lake is not modified. The output contains the remaining files as ``lake_files.parquet``, which any job can use
    as input, the removed files under ``quarantine``, and the reasons in ``quarantine_reasons``. If a folder is
    inconsistent, ``fail_on_inconsistency`` raises an error after all outputs are written.
    """
    output = Output.of(spark, "clean_upload_folders", output_dir)
    lake = _open_lake(spark, data_dir, lake_root)
    manifest = _open_header_manifest(spark, data_dir, lake_root, output_dir)
    production = lake.under(PRODUCTION)
    staged, production_headers = run_concurrently(
        spark,
        [lambda: _load_staged_manifest(lake), lambda: manifest.headers_of(production)],
    )
    files = staged.unionByName(
        production.with_other_files(production_headers), allowMissingColumns=True
    )
    files = files.where(~is_folder_marker(F.col("path")) & ~has_prefix(ignore_prefixes))
    quarantined = output.store(
        headers.find_files_to_remove(files), "quarantine_reasons"
    )

    def exclude_quarantined(objects: DataFrame) -> DataFrame:
        return objects.join(quarantined, "path", "left_anti")

    def count_accepted(
        uploads: DataFrame, production_files: DataFrame, count_column: str
    ) -> DataFrame:
        accepted = gate.schema_gate(uploads, uploads, production_files).where(
            F.col("verdict") == gate.ACCEPTED
        )
        return (
            accepted.where(~has_prefix(ignore_prefixes))
            .groupBy("folder")
            .agg(F.count("*").alias(count_column))
        )

    counts_before, counts_after, *_ = run_concurrently(
        spark,
        [
            lambda: count_accepted(staged, production_headers, "accepted_before"),
            lambda: count_accepted(
                exclude_quarantined(staged),
                exclude_quarantined(production_headers),
                "accepted_after",
            ),
            lambda: output.store(
                lake.among(exclude_quarantined(lake.listing())).as_table(),
                "lake_files.parquet",
            ),
            lambda: _quarantine(lake.among(quarantined, ["path"]), output),
        ],
    )
    folders = headers.validate_folders(files.join(quarantined, "path", "left"))
    report = output.store(
        folders.join(counts_before, "folder", "left")
        .join(counts_after, "folder", "left")
        .fillna(0),
        "folders",
    )
    if fail_on_inconsistency:
        headers.raise_on_inconsistency(report)
    return report


def check_upload_headers(
    spark: SparkSession,
    data_dir: str,
    *,
    lake_root: str | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Dry-run all four header checks on every staged CSV file, so that uploaders see all failures at once."""
    lake = _open_lake(spark, data_dir, lake_root)
    manifest = _open_header_manifest(spark, data_dir, lake_root, output_dir)
    staged = manifest.headers_of(lake.under(STAGING))
    production_headers = manifest.headers_of(_select_matching_production_folders(lake))
    return gate.check_incoming_headers(staged, staged, production_headers).select(
        "path", *gate.CHECKS
    )


def canonical_headers(
    spark: SparkSession, data_dir: str, *, lake_root: str | None = None
) -> DataFrame:
    """Return the header that defines each folder's table, opening only the folder's oldest CSV file."""
    files = _select_uploads(spark, data_dir, lake_root).csv_files()
    oldest_files = checkpoint(headers.oldest_files(files.listing()))
    folder_headers = (
        files.among(oldest_files)
        .open()
        .select("folder", F.col("path").alias("oldest_path"), "header")
    )
    return folder_headers.join(oldest_files.select("folder", "csv_files"), "folder")


def find_deviant_files(
    spark: SparkSession,
    data_dir: str,
    *,
    lake_root: str | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Find files whose header does not match their folder's table, with the first mismatch and the record count."""
    files = _select_uploads(spark, data_dir, lake_root)
    manifest = _open_header_manifest(spark, data_dir, lake_root, output_dir)
    mismatches = headers.find_header_mismatches(manifest.headers_of(files))
    with_counts = mismatches.join(
        build_manifest(files.among(mismatches).open()).select("path", "records"), "path"
    )
    return with_counts.select(
        "path",
        "oldest_path",
        "first_position",
        "expected",
        "found",
        "reordered",
        "records",
    )


def load_mixed_encoding(
    spark: SparkSession,
    data_dir: str,
    *,
    lake_root: str | None = None,
    null_tokens: Sequence[str] = (),
) -> DataFrame:
    """Load every uploaded record as an array of strings, detecting the encoding per file."""
    records = read_records(
        _select_uploads(spark, data_dir, lake_root).open(), null_tokens=null_tokens
    )
    return records.select("path", "record_no", "encoding", "cells")


def scrub_uploads(
    spark: SparkSession, data_dir: str, *, lake_root: str | None = None
) -> DataFrame:
    """Sanitize staged records for loading: no line breaks, leftover index column or spaces in column names."""
    records = read_records(_open_lake(spark, data_dir, lake_root).under(STAGING).open())
    return records.select(
        "path",
        "record_no",
        sanitize_columns(F.col("header")).alias("column_names"),
        sanitize_cells(F.col("cells"), F.col("header")).alias("cells"),
    )


def load_typed_statistics(
    spark: SparkSession,
    data_dir: str,
    *,
    lake_root: str | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Load all uploaded caseload statistics into one typed table, quarantining records that do not match its schema."""
    typed_records = column_types.read_typed(
        _select_uploads(spark, data_dir, lake_root).open()
    )
    return Output.of(spark, "load_typed_statistics", output_dir).store_with_quarantine(
        typed_records, "statistics"
    )


def infer_upload_types(
    spark: SparkSession, data_dir: str, *, lake_root: str | None = None
) -> DataFrame:
    """Infer the type of each column in every production folder from all of its values."""
    return column_types.infer_types(
        _open_lake(spark, data_dir, lake_root).under(PRODUCTION).open()
    )


def register_csv_tables(
    spark: SparkSession,
    data_dir: str,
    *,
    database: str = "default",
    table_names: Mapping[str, str] | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Write out the production folders, register an all-string table over each, and query the tables for row counts.

    The ``tables`` output also records which folders were skipped, and why.
    """
    output = Output.of(spark, "register_csv_tables", output_dir)
    production = _open_lake(spark, data_dir, None).under(PRODUCTION)
    store = ProductionStore(production, output, database)
    files = _open_header_manifest(spark, data_dir, None, output_dir).headers_of(
        production
    )
    table_plan = headers.plan_tables(files, table_names)
    stored_plan, _ = run_concurrently(
        spark,
        [
            partial(output.store, table_plan, "tables"),
            partial(store.copy_in, production),
        ],
    )
    return store.register_and_count(stored_plan, files)


def _open_lake(spark: SparkSession, data_dir: str, lake_root: str | None) -> Lake:
    if lake_root is None:
        return Lake.of_table(read_for_parsing(spark, data_dir, "lake_files"))
    return Lake.of_folder(spark, lake_root)


def _open_header_manifest(
    spark: SparkSession, data_dir: str, lake_root: str | None, output_dir: str | None
) -> HeaderManifest:
    """Open this lake's header manifest. Without ``output_dir`` it is not persisted, as no later run could find it."""
    lake_id = hashlib.sha256(str(lake_root or data_dir).encode()).hexdigest()[:16]
    return HeaderManifest(
        Output.of(spark, "header_manifests", output_dir) / lake_id
        if output_dir
        else None
    )


def _select_uploads(spark: SparkSession, data_dir: str, lake_root: str | None) -> Lake:
    return _open_lake(spark, data_dir, lake_root).under(STAGING, PRODUCTION)


def _load_staged_manifest(lake: Lake) -> DataFrame:
    uploads = lake.under(STAGING)
    return checkpoint(uploads.with_other_files(build_manifest(uploads.open())))


def _select_matching_production_folders(lake: Lake) -> Lake:
    """Select the production folders that have staged uploads."""
    folders = (
        lake.under(STAGING)
        .listing()
        .select(headers.to_production_path(F.col("folder")).alias("folder"))
    )
    return lake.under(PRODUCTION).among(folders.distinct(), ["folder"])


def _quarantine(files: Lake, output: Output) -> None:
    with output.replacing("quarantine") as path:
        files.copy_to(path)
