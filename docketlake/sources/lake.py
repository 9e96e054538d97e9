"""Access to the upload lake, backed by a table or a folder, and a persistent manifest of its CSV headers."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from docketlake.functions.paths import parent_folder, is_csv
from docketlake.operators.csv_files import VERSION_COLUMNS, has_prefix, decode_objects
from docketlake.operators.relations import prepare_lookup_table
from docketlake.sources.objects import (
    copy_objects,
    list_objects,
    read_objects,
    write_objects,
)
from docketlake.sources.output import Output
from docketlake.sources.state import ChangeTable
from docketlake.workspace import checkpoint

HEADER_SCHEMA = "path string, modified_at timestamp, folder string, encoding string, header array<string>"


@dataclass(frozen=True)
class Lake:
    """A selection of objects, filtered on path and modification time alone so that only required files are opened."""

    entries: DataFrame
    root: str | None = None

    @classmethod
    def of_table(cls, objects: DataFrame) -> Lake:
        """Create a lake from a table with ``path``, ``modified_at`` and ``content`` columns."""
        return cls(
            objects.select(
                *VERSION_COLUMNS,
                parent_folder(F.col("path")).alias("folder"),
                "content",
            )
        )

    @classmethod
    def of_folder(cls, spark: SparkSession, root: str) -> Lake:
        """Create a lake from the files currently under ``root``."""
        return cls(
            list_objects(spark, root).withColumn(
                "folder", parent_folder(F.col("path"))
            ),
            root,
        )

    def where(self, condition: Column) -> Lake:
        """Filter objects by a condition on ``path``, ``modified_at`` and ``folder``."""
        return Lake(self.entries.where(condition), self.root)

    def under(self, *folders: str) -> Lake:
        """Select the objects under any of ``folders``, recursively."""
        return self.where(has_prefix([f"{folder}/" for folder in folders]))

    def among(self, lookup: DataFrame, keys: Sequence[str] = VERSION_COLUMNS) -> Lake:
        """Select the objects that match a row of ``lookup``, using a semi join on ``keys``."""
        return Lake(
            self.entries.join(
                prepare_lookup_table(lookup.select(*keys)), list(keys), "left_semi"
            ),
            self.root,
        )

    def csv_files(self) -> Lake:
        """Select only the CSV files."""
        return self.where(is_csv(F.col("path")))

    def listing(self) -> DataFrame:
        """Return each object's ``path``, ``modified_at`` and ``folder``."""
        return self.entries.select(*VERSION_COLUMNS, "folder")

    def open(self) -> DataFrame:
        """Read the CSV files and decode them with ``decode_objects``. Non-CSV files are never read."""
        return decode_objects(self.csv_files().as_table())

    def with_other_files(self, csv_metadata: DataFrame) -> DataFrame:
        """Union ``csv_metadata`` with a listing-only row for each non-CSV object."""
        return csv_metadata.unionByName(
            self.where(~is_csv(F.col("path"))).listing(), allowMissingColumns=True
        )

    def copy_to(self, root: str) -> None:
        """Copy every object, unchanged, to the folder ``root``."""
        if self.root is None:
            write_objects(self.entries, root)
        else:
            copy_objects(self.entries, self.root, root)

    def as_table(self) -> DataFrame:
        """Read each object's content, which must be under 2 GB. Fails if one was changed or deleted after listing."""
        if self.root is None:
            return self.entries.select(*VERSION_COLUMNS, "content")
        stale_listing_error = F.raise_error(
            F.concat(
                "path",
                F.lit(
                    " was changed or removed after it was listed; run the job again."
                ),
            )
        )
        content = F.when(
            F.col("now") == F.col("modified_at"), F.col("content")
        ).otherwise(stale_listing_error)
        return read_objects(self.entries, self.root).select(
            *VERSION_COLUMNS, content.alias("content")
        )

    def as_found(self) -> DataFrame:
        """Like ``as_table``, but replaced objects get their new ``modified_at`` and deleted ones have null content."""
        if self.root is None:
            return self.as_table()
        modified_at = F.coalesce("now", "modified_at").alias("modified_at")
        return read_objects(self.entries, self.root).select(
            "path", modified_at, "content"
        )


class HeaderManifest:
    """Caches CSV encodings and headers in ``folder`` by path and modification time, so each file is opened once."""

    def __init__(self, folder: Output | None) -> None:
        self._known = folder and ChangeTable(
            folder, HEADER_SCHEMA, lambda files: files.dropDuplicates(VERSION_COLUMNS)
        )

    def headers_of(self, lake: Lake) -> DataFrame:
        """Return the encoding and header of each CSV file in ``lake``, opening only uncached files."""
        if self._known is None:
            return checkpoint(lake.open().drop("text"))
        csv_listing = lake.csv_files().listing()
        self._known.append(
            lake.among(
                csv_listing.join(self._known.read(), list(VERSION_COLUMNS), "left_anti")
            )
            .open()
            .drop("text")
        )
        return checkpoint(
            self._known.read().join(csv_listing, list(VERSION_COLUMNS), "left_semi")
        )
