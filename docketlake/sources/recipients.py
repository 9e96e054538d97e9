"""Staged deliveries and delivery history for each recipient and table."""

from __future__ import annotations

import logging
from datetime import UTC, date, datetime, time
from functools import cached_property

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from docketlake.functions.dates import utc_date
from docketlake.functions.paths import file_name
from docketlake.functions.text import display_header
from docketlake.operators import deliveries
from docketlake.operators.csv_files import VERSION_COLUMNS, under
from docketlake.operators.deliveries import DELIVERED, KEY_COLUMN, SORT_COLUMNS
from docketlake.sources.ledger import Ledger
from docketlake.sources.output import Output
from docketlake.sources.state import Versions
from docketlake.sources.tables import SCHEMAS
from docketlake.workspace import checkpoint, run_concurrently

logger = logging.getLogger(__name__)

ROW_KEY = "row_key"

# The source table of the delivery files in the lake.
_LAKE_DELIVERY_TABLE = "evictions"
_KEYS_SCHEMA = f"{ROW_KEY} string, sent_on date"


class StaleDeliveryError(Exception):
    """Raised when a delivery contains keys that were sent after it was staged, so it must be restaged."""


class Subscription:
    """Manages ``to-<recipient>/staging/<date>/<table>`` and ``to-<recipient>/history/<table>``.

    The delivery history covers the recipient's delivery files in ``lake``, all releases, and all streamed deliveries.
    It stores the original key values, since CSV cannot distinguish an empty key from a null one.
    """

    def __init__(
        self, recipient: str, table: str, key: str, lake: DataFrame, output: Output
    ) -> None:
        self.recipient = recipient
        self.table = table
        self.key = key
        self._folder = output / f"to-{recipient}"
        self.stream_folder = self._folder / "stream" / table
        delivered = under(lake, f"{DELIVERED}/{recipient}").select(
            "path", "modified_at", "content"
        )
        self._lake_files = (
            delivered if table == _LAKE_DELIVERY_TABLE else delivered.limit(0)
        )

        self._history = history = self._folder / "history" / table
        self._stored_files = Versions(
            history / "files", f"{SCHEMAS['lake_files']}, released boolean"
        )
        self._released_keys = Ledger(history / "released", _KEYS_SCHEMA, [ROW_KEY])
        self._indexed_keys = Ledger(history / "indexed", _KEYS_SCHEMA, [ROW_KEY])
        self._indexed_files = Versions(
            history / "indexed_files", "path string, modified_at timestamp"
        )
        self._staged_against: dict[date, tuple[list[int], list[int]]] = {}

    def sent(self) -> DataFrame:
        """Return every sent key as a string ``row_key``, with its ``sent_on`` date."""
        recorded_keys = self._released_keys.read().unionByName(
            self.stream_ledger().read()
        )
        return recorded_keys.unionByName(self._earlier_keys)

    def stream_ledger(self, schema: StructType | str = _KEYS_SCHEMA) -> Ledger:
        """Return the ledger of streamed deliveries. ``schema`` may have columns beyond ``row_key`` and ``sent_on``."""
        return Ledger(self._history / "streamed", schema, [ROW_KEY])

    def index_earlier_files(self) -> None:
        """Incrementally index the keys in the lake's delivery files, so each file is read only once."""
        unindexed = self._earlier_objects().join(
            self._indexed_files.read_all(), list(VERSION_COLUMNS), "left_anti"
        )
        if not self._indexed_files.numbers() or not unindexed.isEmpty():
            batch_id = max(self._indexed_keys.batches(), default=-1) + 1
            self._indexed_keys.apply(
                _read_sent_keys(deliveries.read_delivery_history(unindexed)).distinct(),
                batch_id,
            )
            self._indexed_files.write_next(unindexed.select(*VERSION_COLUMNS))

    def sent_otherwise(self, lookup_keys: DataFrame) -> DataFrame:
        """Return the ``lookup_keys`` already sent in a release or an indexed delivery file. See ``Ledger.look_up``."""
        return self._released_keys.look_up(lookup_keys).unionByName(
            self._indexed_keys.look_up(lookup_keys)
        )

    def stage(self, requested: DataFrame, run_date: date) -> DataFrame:
        """Stage the unsent ``requested`` rows as the delivery for ``run_date``, and return them.

        Also writes two reports alongside ``delivery``: its ``row_counts`` and the historical ``files_without_key``.
        """
        staging = self._staging(run_date)
        history_batches = self._history_batches()
        observation = Observation()
        rows = staging.store(
            deliveries.exclude_delivered(
                requested, self.key, self.sent(), ROW_KEY, observation
            ),
            "rows",
        )
        self._staged_against[run_date] = history_batches

        def write_delivery() -> None:
            staging.export_csv(deliveries.format_delivery(rows), "delivery")

        def report_counts() -> None:
            metrics = observation.get
            logger.info(
                "Staged %d rows of %s for %s",
                metrics["rows_after"],
                self.table,
                self.recipient,
            )
            columns = [
                F.lit(metrics[name]).alias(name)
                for name in ("rows_before", "rows_after")
            ]
            staging.export_csv(
                staging.spark.range(1, numPartitions=1).select(*columns), "row_counts"
            )

        def report_files_without_key() -> None:
            staging.export_csv(
                deliveries.files_without_key(self._earlier_files), "files_without_key"
            )

        run_concurrently(
            staging.spark, [write_delivery, report_counts, report_files_without_key]
        )
        return rows

    def staged(self, run_date: date) -> DataFrame:
        """Return the rows most recently staged for ``run_date``."""
        return self._folder.spark.read.parquet(self._staging(run_date).path("rows"))

    def is_released(self, run_date: date) -> bool:
        """Return whether the delivery for ``run_date`` is fully committed to the history."""
        return self._released_keys.has_batch(_release_number(run_date))

    def release(self, run_date: date) -> DataFrame:
        """Idempotently commit the files staged for ``run_date`` to the history, and return the released keys.

        Also archives any delivery files from the lake that are not yet in the history.
        """
        batch_id = _release_number(run_date)
        if self.is_released(run_date):
            return self._released_keys.read_batch(batch_id)
        keys = self.staged(run_date).select(
            F.col(self.key).cast("string").alias(ROW_KEY)
        )
        # Staging already excluded sent keys, so recheck only if an earlier run staged them or the history has grown.
        may_be_stale = self._staged_against.get(run_date) != self._history_batches()
        if (
            may_be_stale
            and not keys.distinct()
            .intersect(self.sent().select(ROW_KEY).distinct())
            .isEmpty()
        ):
            raise StaleDeliveryError(
                f"Keys staged on {run_date} have since gone to {self.recipient}; stage it again."
            )

        staged_files = self._folder.spark.read.format("binaryFile").load(
            self._staging(run_date).path("delivery")
        )
        released_files = staged_files.select(
            F.concat(
                F.lit(f"{DELIVERED}/{self.recipient}/{run_date}/"),
                file_name(F.col("path")),
            ).alias("path"),
            F.lit(datetime.combine(run_date, time(), UTC)).alias("modified_at"),
            "content",
            F.lit(True).alias("released"),
        )
        unarchived_files = self._not_stored().withColumn("released", F.lit(False))
        self._stored_files.write_once(
            batch_id, released_files.unionByName(unarchived_files)
        )
        # Write the keys last, because they are the release's commit marker.
        self._released_keys.apply(keys.withColumn("sent_on", F.lit(run_date)), batch_id)
        return self._released_keys.read_batch(batch_id)

    @cached_property
    def _earlier_files(self) -> DataFrame:
        return checkpoint(deliveries.read_delivery_history(self._earlier_objects()))

    @cached_property
    def _earlier_keys(self) -> DataFrame:
        return checkpoint(_read_sent_keys(self._earlier_files))

    def _earlier_objects(self) -> DataFrame:
        """Return the delivery files that predate this history, including copies archived by a release."""
        archived_files = (
            self._stored_files.read_all().where(~F.col("released")).drop("released")
        )
        return self._not_stored().unionByName(archived_files)

    def _history_batches(self) -> tuple[list[int], list[int]]:
        """Return the release and stream batch IDs committed so far. Stored batches are immutable."""
        return self._released_keys.batches(), self.stream_ledger().batches()

    def _not_stored(self) -> DataFrame:
        return self._lake_files.join(
            self._stored_files.read_all(), ["path", "modified_at"], "left_anti"
        )

    def _staging(self, run_date: date) -> Output:
        return self._folder / "staging" / run_date.isoformat() / self.table


def export_by_delivery_date(rows: DataFrame, folder: Output, name: str) -> None:
    """Write sorted CSV files with display headers, partitioned by ``delivery_date``, unless ``name`` is complete.

    A recipient may have already fetched a completed export, and must not see the same rows under new file names.
    """
    if not folder.has(name):
        order = deliveries.delivery_order(map(display_header, SORT_COLUMNS))
        partition_columns = [display_header("delivery_date")]
        folder.export_csv(
            deliveries.with_display_headers(rows),
            name,
            folder_per=partition_columns,
            order=order,
        )


def _read_sent_keys(files: DataFrame) -> DataFrame:
    records = deliveries.delivered_records(files)
    return records.select(
        F.col(KEY_COLUMN).alias(ROW_KEY),
        utc_date(F.col("modified_at")).alias("sent_on"),
    )


def _release_number(run_date: date) -> int:
    return int(run_date.strftime("%Y%m%d"))
