"""Immutable copies of uploads as they were validated, which uploaders cannot overwrite or delete."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docketlake.operators.csv_files import (
    VERSION_COLUMNS,
    build_manifest,
    decode_objects,
    sanitize_files,
)
from docketlake.operators.headers import to_production_path
from docketlake.sources.lake import Lake
from docketlake.sources.objects import (
    write_objects_if_absent,
    read_objects,
    limit_arrow_batch_size,
)
from docketlake.sources.output import Output
from docketlake.workspace import checkpoint


@dataclass(frozen=True)
class Vault:
    """Stores each file's content in ``vault/``, keyed by its SHA-256 ``digest``.

    Identical content is deduplicated across uploads and file names, task retries write the same files, and lookup
    cost does not depend on the size of the store.
    """

    output: Output

    def admit(self, uploads: Lake) -> DataFrame:
        """Return the upload manifest with each CSV file's ``digest``, copying the file to the store in the same read.

        A file replaced since listing uses its current content and modification time. A deleted file has no digest.
        """
        hashed_files = (
            uploads.csv_files().as_found().withColumn("digest", F.sha2("content", 256))
        )
        stored_files = write_objects_if_absent(
            hashed_files, self.output.path("vault"), _place()
        )
        with limit_arrow_batch_size(stored_files.sparkSession):
            return checkpoint(
                uploads.with_other_files(
                    build_manifest(decode_objects(stored_files, "digest"))
                )
            )

    def due_files(self, accepted: DataFrame) -> DataFrame:
        """Build production objects from accepted uploads. ``content`` is null if the copy is missing or corrupt."""
        stored_files = read_objects(
            accepted.select(*VERSION_COLUMNS, "digest"),
            self.output.path("vault"),
            _place(),
        )
        verified = stored_files.withColumn(
            "content",
            F.when(F.sha2("content", 256) == F.col("digest"), F.col("content")),
        )
        return sanitize_files(decode_objects(verified)).withColumn(
            "path", to_production_path(F.col("path"))
        )


def _place() -> Column:
    return F.concat(F.left("digest", F.lit(2)), F.lit("/"), "digest")
