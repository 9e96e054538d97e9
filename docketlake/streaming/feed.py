"""Streaming source for a warehouse table whose files may be overwritten, compacted or rewritten."""

from __future__ import annotations

import logging
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from docketlake.sources.filesystem import find_paths, create_marker_file
from docketlake.sources.output import Output
from docketlake.sources.state import Versions
from docketlake.sources.tables import (
    BATCH_BYTES,
    SOURCE_FILE,
    read_table,
    stream_table,
    table_files,
)

logger = logging.getLogger(__name__)

_LISTING_SCHEMA = f"{SOURCE_FILE} bigint, path string, modified_at timestamp, bytes bigint, generation int"
_HANDLED = "_HANDLED"


class TableFeed:
    """Streams the table ``name`` to a job that keeps its state in ``output``, and records each run's file listing.

    Spark's file source reads each path only once, so it misses files rewritten in place. When that happens, or when
    the whole table is replaced, a new ``generation`` of the query reprocesses all files. Jobs that cannot deduplicate
    rows should set ``restart_on_removal`` to also start a new generation whenever a file is removed.
    """

    def __init__(
        self,
        output: Output,
        data_dir: str,
        name: str,
        batch_bytes: int = BATCH_BYTES,
        restart_on_removal: bool = False,
    ) -> None:
        self._table = output.spark, data_dir, name
        self._batch_bytes = batch_bytes
        self._listings = Versions(output / "source_files", _LISTING_SCHEMA)
        files = self.files()
        self.generation = self._generation_for(files, restart_on_removal)
        self._listed = self._listings.write_next(
            files.withColumn("generation", F.lit(self.generation))
        )

    def files(self) -> DataFrame:
        """Return the current ``table_files`` listing."""
        return table_files(*self._table)

    def run(self, start_fn: Callable[[DataFrame], StreamingQuery]) -> None:
        """Pass the table's stream, including ``source_file``, to ``start_fn`` and wait for the query to terminate."""
        start_fn(
            stream_table(*self._table, self._batch_bytes, with_source=True)
        ).awaitTermination()
        folder = self._listings.folder
        create_marker_file(
            folder.spark, f"{folder.root}/v{self._listings.numbers()[-1]}/{_HANDLED}"
        )

    def backlog(self) -> DataFrame | None:
        """Return a superset of the rows in files no completed run has processed, or None if those fit in one batch."""
        folder = self._listings.folder
        markers = find_paths(folder.spark, f"{folder.root}/v*/{_HANDLED}")
        processed = self._listings.read(
            sorted(int(marker.split("/")[-2].removeprefix("v")) for marker in markers)[
                -1:
            ]
        )
        pending = self._listed.join(processed, [SOURCE_FILE, "generation"], "left_anti")
        pending_bytes, min_mtime_micros = pending.agg(
            F.sum("bytes"), F.min(F.unix_micros("modified_at"))
        ).first()
        if (pending_bytes or 0) <= self._batch_bytes:
            return None
        is_recent = F.col("_metadata.file_modification_time") >= F.timestamp_micros(
            F.lit(min_mtime_micros)
        )
        return read_table(*self._table).where(is_recent)

    def _generation_for(self, files: DataFrame, restart_on_removal: bool) -> int:
        if not self._listings.numbers():
            return 0
        current = files.select("path", F.col(SOURCE_FILE).alias("now"))
        is_unchanged = F.col("now") == F.col(SOURCE_FILE)
        aggs = (
            F.max("generation"),
            F.count("*"),
            F.count_if(is_unchanged),
            F.count_if(~is_unchanged),
        )
        generation, total, unchanged, rewritten = (
            self._listings.latest().join(current, "path", "left").agg(*aggs).first()
        )
        if (
            unchanged
            and not rewritten
            and (unchanged == total or not restart_on_removal)
        ):
            return generation
        logger.warning(
            "Files of the table %s were replaced, so all of it is read again.",
            self._table[-1],
        )
        return self._listings.numbers()[-1] + 1
