"""Streaming ingestion of scraped records: deduplicated raw storage and upserts into the case table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from docketlake.functions.json_text import is_json_object
from docketlake.functions.paths import folder_label
from docketlake.operators.relations import prepare_lookup_table
from docketlake.operators.scrapes import (
    CASE_SCHEMA,
    LAYOUTS,
    Layouts,
    latest_cases,
    parse_sources,
    standardize_sources,
)
from docketlake.sources.filesystem import find_paths
from docketlake.sources.ledger import Ledger
from docketlake.sources.output import Output
from docketlake.sources.state import ChangeTable
from docketlake.sources.tables import SCHEMAS, SOURCE_FILE
from docketlake.streaming.runner import start_query


class RawLanding:
    """Appends each record once to ``records/zone=raw/by_source=<source>``, or to the quarantine zone if malformed.

    A ledger of ingested IDs lets each batch deduplicate without a full table scan.
    """

    def __init__(self, output: Output, generation: int = 0) -> None:
        self._output = output
        self._generation = generation
        self._path = output.path("records")
        self._ids = Ledger(output / "ids", "record_id bigint", ["record_id"])

    def start(self, records: DataFrame, interval: str | None = None) -> StreamingQuery:
        """Start ingesting a stream of scraped records. Duplicates may arrive at any time."""
        return start_query(
            records.drop(SOURCE_FILE),
            self.handle_batch,
            self._output,
            interval,
            self._generation,
        )

    def handle_batch(self, records: DataFrame, batch_id: int) -> None:
        """Append new records and commit their IDs to the ledger. A replayed batch writes only the missing records."""
        if self._ids.has_batch(batch_id):
            return
        seen_ids = self._not_entered()
        if self._ids.batches():
            seen_ids = seen_ids.unionByName(
                self._ids.look_up(
                    prepare_lookup_table(records.select("record_id").distinct())
                )
            )
        new_records = records.dropDuplicates(["record_id"]).join(
            seen_ids, "record_id", "left_anti"
        )
        partition_cols = {
            "zone": F.when(is_json_object(F.col("payload")), "raw").otherwise(
                "quarantine"
            ),
            "by_source": folder_label(F.col("source")),
            "batch": F.lit(batch_id),
        }
        new_records.withColumns(partition_cols).write.parquet(
            self._path, mode="append", partitionBy=list(partition_cols)
        )
        self._ids.apply(self._not_entered(), batch_id)

    def records(self) -> DataFrame:
        """Return all stored records, with a ``sound`` flag that is false for quarantined ones."""
        return (
            self._stored()
            .withColumn("sound", F.col("zone") == "raw")
            .drop("zone", "by_source", "batch")
        )

    def _not_entered(self) -> DataFrame:
        """Return the record IDs written since the last batch committed to the ledger."""
        return (
            self._stored()
            .where(F.col("batch") > max(self._ids.batches(), default=-1))
            .select("record_id")
        )

    def _stored(self) -> DataFrame:
        spark = self._output.spark
        schema = (
            f"{SCHEMAS['scraped_records']}, zone string, by_source string, batch bigint"
        )
        return spark.read.schema(schema).parquet(*find_paths(spark, self._path))


class CaseUpserts:
    """Maintains the latest valid record for each case, tolerating duplicate and out-of-order records."""

    def __init__(
        self, output: Output, layouts: Layouts = LAYOUTS, generation: int = 0
    ) -> None:
        self._output = output
        self._generation = generation
        self._layouts = layouts
        self._table = ChangeTable(output / "cases", CASE_SCHEMA, latest_cases)

    def start(self, records: DataFrame, interval: str | None = None) -> StreamingQuery:
        """Start upserting cases from a stream of scraped records."""
        return start_query(
            records, self.handle_batch, self._output, interval, self._generation
        )

    def handle_batch(self, records: DataFrame, batch_id: int) -> None:
        """Quarantine a batch's invalid records and upsert the valid ones."""
        parsed = parse_sources(records, self._layouts)
        valid_records = (self._output / "records").store_with_quarantine(
            parsed, f"batch-{batch_id}"
        )
        self._table.apply(
            latest_cases(standardize_sources(valid_records, self._layouts)), batch_id
        )

    def cases(self) -> DataFrame:
        """Return the current case table."""
        return self._table.read()
