"""Output folders and writers for job results."""

from __future__ import annotations

import logging
import re
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import UTC, datetime
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from docketlake.functions.paths import folder_label
from docketlake.operators.ordering import sort_balanced, repartition_by_range_salted
from docketlake.sources.csv import csv_writer
from docketlake.sources.filesystem import find_paths, move_if_present
from docketlake.workspace import checkpoint, shared_folder

logger = logging.getLogger(__name__)

# Keeps a CSV file small enough for a spreadsheet to open and for one task to read back.
ROWS_PER_CSV_FILE = 500_000

_VALID_NAME_PATTERN = re.compile(r"[A-Za-z0-9][A-Za-z0-9_.-]*")


@dataclass(frozen=True)
class Output:
    """A job's output folder. Results go to named subfolders, and a rerun replaces only the subfolder it writes.

    Nothing is deleted: replaced subfolders are archived under ``_replaced``, and failed writes remain as ``_draft-*``.
    """

    spark: SparkSession
    root: str

    @classmethod
    def of(cls, spark: SparkSession, job: str, output_dir: str | None = None) -> Output:
        """Return the output at ``<output_dir>/<job>``, defaulting to a new folder in the cluster's shared folder."""
        parent = output_dir or f"{shared_folder(spark)}/docketlake-{uuid.uuid4().hex}"
        output = cls(spark, str(parent).rstrip("/")) / job
        logger.info("%s writes to %s", job, output.root)
        return output

    def __truediv__(self, name: str) -> Output:
        return Output(self.spark, self.path(name))

    def path(self, name: str) -> str:
        """Return the path of subfolder ``name``, validating the name to prevent path traversal."""
        if not _VALID_NAME_PATTERN.fullmatch(name):
            raise ValueError(
                f"{name!r} cannot name a folder; use letters, digits, '_', '-' and '.'."
            )
        return f"{self.root}/{name}"

    def has(self, name: str) -> bool:
        """Return whether subfolder ``name`` has a ``_SUCCESS`` marker from a completed Spark write."""
        return bool(find_paths(self.spark, f"{self.path(name)}/_SUCCESS"))

    @contextmanager
    def replacing(self, name: str) -> Iterator[str]:
        """Yield a temporary path that replaces subfolder ``name`` only if the write succeeds."""
        path = self.path(name)
        version = f"{name}-{datetime.now(UTC):%Y%m%dT%H%M%S%f}"
        temp_path = f"{self.root}/_draft-{version}"
        yield temp_path
        move_if_present(self.spark, path, f"{self.root}/_replaced/{version}")
        move_if_present(self.spark, temp_path, path)

    def store(self, df: DataFrame, name: str) -> DataFrame:
        """Write ``df`` as a Parquet table and return the stored table."""
        with self.replacing(name) as path:
            df.write.parquet(path)
        return self.spark.read.schema(df.schema).parquet(self.path(name))

    def store_with_quarantine(
        self, df: DataFrame, name: str, file_format: str = "parquet"
    ) -> DataFrame:
        """Write ``df`` in one pass, quarantining rows with a ``reason``, and return the stored valid rows.

        The output is partitioned into ``<name>/zone=clean`` and ``<name>/zone=quarantine``.
        """
        with_zone = df.withColumn(
            "zone", F.when(F.col("reason").isNull(), "clean").otherwise("quarantine")
        )
        with self.replacing(name) as path:
            with_zone.write.save(
                path, file_format, partitionBy="zone", compression="zstd"
            )
        stored = self.spark.read.load(self.path(name), file_format, with_zone.schema)
        return stored.where(F.col("zone") == "clean").drop("zone", "reason")

    def export_csv(
        self,
        df: DataFrame,
        name: str,
        *,
        order: Sequence[Column | str] = (),
        folder_per: Sequence[str] = (),
        small_folders: bool = False,
        header: bool = True,
        rows_per_file: int = ROWS_PER_CSV_FILE,
    ) -> str:
        """Write ``df`` as CSV files and return their folder. ``order`` sorts globally across files in name order.

        ``folder_per`` partitions the output into ``by_<column>=<value>`` subfolders while keeping those columns in
        the files. Several tasks may write one subfolder; set ``small_folders`` to use one task when each has few rows.
        """
        labels = {
            f"by_{column}".lower().replace(" ", "_"): folder_label(F.col(column))
            for column in folder_per
        }
        if labels:
            # Writing many small folders is slow for its data size, so fix the partition count to prevent coalescing.
            num_partitions = int(self.spark.conf.get("spark.sql.shuffle.partitions"))
            if small_folders:
                df = df.withColumns(labels).repartition(num_partitions, *labels)
            else:
                # Partition labels duplicate their source columns, so add them after the shuffle.
                df = repartition_by_range_salted(
                    df, [*folder_per, *order], num_partitions
                ).withColumns(labels)
            df = df.sortWithinPartitions(*labels, *order)
        elif order:
            df = sort_balanced(df, order)
        writer = csv_writer(df, header=header).option(
            "maxRecordsPerFile", rows_per_file
        )
        with self.replacing(name) as path:
            writer.save(path, partitionBy=list(labels))
        return self.path(name)

    def deliver(self, df: DataFrame, name: str, **export_options: Any) -> DataFrame:
        """Checkpoint ``df``, write it with ``export_csv``, and return the rows with their original types."""
        checkpointed = checkpoint(df)
        self.export_csv(checkpointed, name, **export_options)
        return checkpointed
