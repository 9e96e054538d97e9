"""Streaming validation and promotion of new and corrected uploads."""

from __future__ import annotations

import logging
from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from docketlake.operators.csv_files import PRODUCTION, STAGING, VERSION_COLUMNS
from docketlake.operators.gate import (
    ACCEPTED,
    NOT_WRITTEN,
    RejectedUploads,
    confirm_writes,
    describe_rejections,
    add_blocking_files,
    schema_gate,
)
from docketlake.operators.relations import prepare_lookup_table
from docketlake.sources.lake import HEADER_SCHEMA, HeaderManifest
from docketlake.sources.production import ProductionStore
from docketlake.sources.state import ChangeTable, Versions
from docketlake.streaming.runner import start_query
from docketlake.workspace import checkpoint, run_concurrently

logger = logging.getLogger(__name__)

# Approximate limit on the bytes read from the arrival log per batch.
LOG_BYTES_PER_BATCH = 16 << 20

_ARRIVAL_SCHEMA = f"{HEADER_SCHEMA}, digest string, records bigint, widest int"
_VERDICT_SCHEMA = f"""
    {_ARRIVAL_SCHEMA}, verdict string, rows_written bigint, blocking_files array<string>, written_bytes bigint,
    written_sha256 string, write_error string"""


class UploadGate:
    """Validates each upload against its folder at arrival time and against the initial production snapshot.

    Arrivals are keyed by path and modification time, so a corrected file is validated again. Spark's file source would
    miss such files, as well as empty and hidden ones, so the query reads an arrival log of headers and digests instead.
    File contents are copied to the store's vault when logged, so later changes to a staged file have no effect.
    A validation result is only committed together with the write result for its production file.

    ``list_blockers`` stores the full list of blocking files with each result, which can be long. A batch's rejection
    message names some of them regardless of this setting.
    """

    def __init__(self, store: ProductionStore, list_blockers: bool = False) -> None:
        self.rejections: list[str] = []
        self._store = store
        self._list_blockers = list_blockers
        self._production = Versions(store.output / "production_at_start", HEADER_SCHEMA)
        self._arrivals = ChangeTable(store.output / "arrivals", _ARRIVAL_SCHEMA)
        self._verdicts = ChangeTable(store.output / "verdicts", _VERDICT_SCHEMA)
        self._written_late = ChangeTable(store.output / "written_late", _VERDICT_SCHEMA)

    def log_arrivals(self, headers: HeaderManifest) -> None:
        """Copy and log new or changed staged objects. The first call also snapshots the production headers."""
        if not self._production.numbers():
            self._production.write_once(
                0, headers.headers_of(self._store.lake.under(PRODUCTION))
            )
        staged = self._store.lake.under(STAGING)
        if self._arrivals.batches():
            staged = staged.among(
                staged.listing().join(
                    self._arrivals.read(), list(VERSION_COLUMNS), "left_anti"
                )
            )
        self._arrivals.append(self._store.vault.admit(staged))

    def start(
        self, interval: str | None = None, batch_bytes: int = LOG_BYTES_PER_BATCH
    ) -> StreamingQuery:
        """Retry failed writes, then start processing the arrival log. Batches may arrive in any order."""
        if self._verdicts.batches():
            failed_writes = self._current_verdicts().where(
                F.col("verdict") == NOT_WRITTEN
            )
            if not failed_writes.isEmpty():
                accepted = checkpoint(
                    failed_writes.withColumn("verdict", F.lit(ACCEPTED))
                )
                retried = confirm_writes(accepted, self._write(accepted))
                self._written_late.append(retried.where(F.col("verdict") == ACCEPTED))
        return start_query(
            self._arrivals.stream(batch_bytes),
            self.handle_batch,
            self._store.output,
            interval,
        )

    def handle_batch(self, arrivals: DataFrame, batch_id: int) -> None:
        """Validate and promote one batch. Results are committed last, so an earlier failure only repeats the writes."""
        if self._verdicts.has_batch(batch_id):
            return
        folders = prepare_lookup_table(arrivals.select("folder").distinct())
        staged = self._arrivals.read().join(folders, "folder", "left_semi")
        production = self._production.latest()
        validated = checkpoint(schema_gate(arrivals, staged, production))

        def report_rejections() -> DataFrame:
            results = (
                checkpoint(add_blocking_files(validated, staged, production))
                if self._list_blockers
                else validated
            )
            self._signal(describe_rejections(results, staged, production))
            return results

        results, write_results = run_concurrently(
            self._store.output.spark,
            [report_rejections, partial(self._write, validated)],
        )
        self._verdicts.apply(confirm_writes(results, write_results), batch_id)

    def verdicts(self) -> DataFrame:
        """Return each arrival's validation and write results. ``attempt`` numbers a path's arrivals from 1."""
        attempt = F.row_number().over(Window.partitionBy("path").orderBy("modified_at"))
        return self._current_verdicts().withColumn("attempt", attempt)

    def raise_on_rejection(self) -> None:
        """Raise ``RejectedUploads`` with all rejections and write failures this validator reported, if any."""
        if self.rejections:
            raise RejectedUploads("\n".join(self.rejections))

    def _current_verdicts(self) -> DataFrame:
        retried = self._written_late.read()
        return (
            self._verdicts.read()
            .join(retried, list(VERSION_COLUMNS), "left_anti")
            .unionByName(retried)
        )

    def _write(self, validation_results: DataFrame) -> DataFrame:
        write_results = self._store.promote(
            validation_results, self._production.latest(), self._current_verdicts()
        )
        self._signal(write_results.describe_failures())
        return write_results.rows

    def _signal(self, message: str) -> None:
        if message:
            logger.warning(message)
            self.rejections.append(message)
