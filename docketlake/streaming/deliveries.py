"""Streaming delivery of each load's new rows to a recipient."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from docketlake.operators.deliveries import null_safe_key
from docketlake.operators.relations import join_lookup, prepare_lookup_table
from docketlake.sources.ledger import Ledger
from docketlake.sources.recipients import ROW_KEY, Subscription, export_by_delivery_date
from docketlake.sources.tables import SOURCE_FILE
from docketlake.streaming.feed import TableFeed
from docketlake.streaming.runner import start_query
from docketlake.workspace import checkpoint_with_metrics, scratch_table

_IDENTITY_COLUMNS = (ROW_KEY, "loaded_on", "row")
_ENTRY_SCHEMA = f"{ROW_KEY} string, sent_on date, loaded_on date, {SOURCE_FILE} bigint, read bigint, sent bigint"


class RecurringDelivery:
    """Delivers the rows from each key's first load, skipping keys the subscription received in any other delivery.

    A ledger records every distinct eligible row with its ``read`` and ``sent`` counts. Reprocessed rows are
    deduplicated against it regardless of file name. Additional rows from a key's load are delivered only if the table
    still contains everything already sent for that load. Overwriting, compacting or correcting the table therefore
    never causes a duplicate delivery, and each batch reads only the ledger buckets for its own keys.

    Spark's streaming deduplication is unsuitable: it also drops duplicates within the first load, a watermark would
    expire keys and cause redelivery, and its state cannot be shared with the weekly deliveries.

    With a ``feed``, loads may arrive out of order across batches. Any other stream must provide loads in order and
    each row exactly once.
    """

    def __init__(
        self,
        subscription: Subscription,
        schema: StructType,
        feed: TableFeed | None = None,
        weekday: str = "Mon",
    ) -> None:
        self._subscription = subscription
        self._feed = feed
        self._weekday = weekday
        self._output = subscription.stream_folder
        self._generation = feed.generation if feed else 0
        self._row = StructType([field for field in schema if field.name != "loaded_on"])
        entry_schema = StructType.fromDDL(_ENTRY_SCHEMA).add("row", self._row)
        self._ledger = subscription.stream_ledger(entry_schema)
        # Stored separately so the main ledger does not grow each time the table is reprocessed.
        self._read_again = Ledger(
            self._output / f"read-again-{self._generation}", entry_schema, [ROW_KEY]
        )
        self._first_loads: DataFrame | None = None

    def start(self, loads: DataFrame, interval: str | None = None) -> StreamingQuery:
        """Finish any interrupted export, then start the query on a stream of rows with a ``loaded_on`` column."""
        for batch_id in self._ledger.batches()[-1:]:
            self._export(batch_id)
        self._subscription.index_earlier_files()
        if self._feed and (backlog := self._feed.backlog()) is not None:
            self._first_loads = scratch_table(
                _reloaded_keys(backlog.select(self._key(), "loaded_on"))
            )
        return start_query(
            loads, self.handle_batch, self._output, interval, self._generation
        )

    def handle_batch(self, loads: DataFrame, batch_id: int) -> None:
        """Commit a batch to the ledger, then export its new rows as CSV. It may hold several loads or part of one."""
        if not self._ledger.has_batch(batch_id):
            source = (
                F.col(SOURCE_FILE)
                if self._feed
                else F.lit(batch_id).cast("long").alias(SOURCE_FILE)
            )
            grouped = loads.groupBy(
                self._key(),
                "loaded_on",
                F.struct(*self._row.names).alias("row"),
                source,
            )
            entries = self._entries(
                grouped.agg(F.count("*").alias("read")),
                loads.select(self._key()),
                batch_id,
            )
            self._ledger.apply(
                entries.withColumn("sent_on", F.next_day("loaded_on", self._weekday)),
                batch_id,
            )
        self._export(batch_id)

    def sent(self) -> DataFrame:
        """Return all rows delivered by the stream, with their ``delivery_date``."""
        return _sent_rows(self._ledger.read())

    def _entries(
        self, incoming: DataFrame, keys: DataFrame, batch_id: int
    ) -> DataFrame:
        lookup_keys = prepare_lookup_table(keys.distinct())
        existing = self._ledger.look_up(lookup_keys)
        eligible_loads = self._due_loads(
            incoming, existing, self._subscription.sent_otherwise(lookup_keys)
        )
        eligible = join_lookup(
            incoming.select("*", null_safe_key(ROW_KEY)),
            eligible_loads,
            ["_key", "loaded_on"],
        )
        eligible, metrics = checkpoint_with_metrics(
            eligible, known=F.count_if("is_known")
        )
        new_entries = eligible.where(~F.col("is_known")).select(
            *incoming.columns, F.col("read").alias("sent")
        )
        if not metrics["known"]:
            return new_entries

        self._read_again.apply(
            eligible.where("is_known").select(incoming.columns), batch_id
        )
        entries = existing.unionByName(self._read_again.look_up(lookup_keys))
        if self._feed:
            current_files = self._feed.files().select(
                SOURCE_FILE, F.lit(1).alias("is_present")
            )
            entries = join_lookup(entries, current_files, [SOURCE_FILE], "left")
            entries = entries.withColumn("read", F.col("read") * F.col("is_present"))
        return new_entries.unionByName(
            _find_unsent_copies(entries), allowMissingColumns=True
        )

    def _due_loads(
        self, incoming: DataFrame, existing: DataFrame, excluded_keys: DataFrame
    ) -> DataFrame:
        """Select the load to deliver for each key: the one in the ledger if ``is_known``, otherwise the earliest.

        Keys already sent in another delivery are excluded.
        """
        key_rows = incoming.select(ROW_KEY, "loaded_on")
        history_dfs = [
            existing.select(ROW_KEY, F.col("loaded_on").alias("entered_load")),
            excluded_keys.select(ROW_KEY, F.lit(True).alias("is_barred")),
        ]
        for df in (
            history_dfs
            if self._first_loads is None
            else [*history_dfs, self._first_loads]
        ):
            key_rows = key_rows.unionByName(df, allowMissingColumns=True)
        keys = key_rows.groupBy(ROW_KEY).agg(
            F.coalesce(F.min("entered_load"), F.min("loaded_on")).alias("loaded_on"),
            (F.count("entered_load") > 0).alias("is_known"),
            F.count("is_barred").alias("other_deliveries"),
        )
        return keys.where(F.col("other_deliveries") == 0).select(
            null_safe_key(ROW_KEY), "loaded_on", "is_known"
        )

    def _export(self, batch_id: int) -> None:
        delivery_df = _sent_rows(self._ledger.read_batch(batch_id))
        export_by_delivery_date(
            delivery_df, self._output / "deliveries", f"batch-{batch_id}"
        )

    def _key(self) -> Column:
        return F.col(self._subscription.key).cast("string").alias(ROW_KEY)


def _reloaded_keys(loads: DataFrame) -> DataFrame:
    """Return the earliest load of each key with multiple loads. Other keys can be resolved within their own batch."""
    ranges = loads.groupBy(ROW_KEY).agg(
        F.min("loaded_on").alias("loaded_on"), F.max("loaded_on").alias("last_load")
    )
    return ranges.where(F.col("loaded_on") < F.col("last_load")).drop("last_load")


def _find_unsent_copies(entries: DataFrame) -> DataFrame:
    """Count row copies read but not yet sent, for keys whose sent rows are all still present. Each file counts once."""
    per_file = entries.groupBy(*_IDENTITY_COLUMNS, SOURCE_FILE).agg(
        F.max("read").alias("read"), F.sum("sent").alias("sent")
    )
    unsent_count = F.sum(F.zeroifnull("read") - F.zeroifnull("sent")).alias("sent")
    deltas, metrics = checkpoint_with_metrics(
        per_file.groupBy(*_IDENTITY_COLUMNS).agg(unsent_count), most=F.max("sent")
    )
    if metrics["most"] <= 0:
        return deltas.limit(0)
    keyed_deltas = deltas.select("*", null_safe_key(ROW_KEY))
    corrected_keys = keyed_deltas.where(F.col("sent") < 0).select("_key").distinct()
    return join_lookup(
        keyed_deltas.where(F.col("sent") > 0), corrected_keys, ["_key"], "left_anti"
    ).drop("_key")


def _sent_rows(entries: DataFrame) -> DataFrame:
    """Repeat each row ``sent`` times, exploding in chunks of 1,000 to limit array size."""
    chunks = entries.select(
        "sent_on",
        "row",
        F.explode(F.sequence("sent", F.lit(1), F.lit(-1000))).alias("left"),
    )
    exploded = chunks.select(
        "*", F.explode(F.sequence(F.lit(1), F.least("left", F.lit(1000))))
    )
    return exploded.select(F.col("sent_on").alias("delivery_date"), "row.*")
