"""An isolated copy of production that can be reconciled against the accepted uploads and repaired."""

from __future__ import annotations

from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docketlake.operators.csv_files import (
    VERSION_COLUMNS,
    build_manifest,
    decode_objects,
)
from docketlake.operators.reconciliation import (
    CURRENT,
    classify_expected_files,
    diff_records,
)
from docketlake.operators.relations import prepare_lookup_table
from docketlake.sources.lake import Lake
from docketlake.sources.objects import read_objects, write_with_receipts
from docketlake.workspace import checkpoint, checkpoint_with_metrics, scratch_table


class Reconciliation(NamedTuple):
    """The result of reconciling the copy against the expected files.

    ``findings`` and ``differences`` are the file statuses and record-level diffs before repair. ``held`` is the
    manifest after repair, and ``unrepaired`` lists the files that are still missing or stale.
    """

    findings: DataFrame
    differences: DataFrame
    held: DataFrame
    unrepaired: DataFrame


@dataclass(frozen=True)
class ProductionCopy:
    """A copy of the production files under ``root``. Assumes there are no other writers."""

    root: str

    def fill(self, production: Lake) -> DataFrame:
        """Copy the production objects to ``root`` byte for byte, and return their manifest from ``survey``."""
        production.copy_to(self.root)
        return self.survey(production.csv_files().listing())

    def survey(self, listing: DataFrame) -> DataFrame:
        """Return the manifest, including ``digest``, of the CSV files in ``listing`` that are currently in the copy."""
        existing = read_objects(listing.select(*VERSION_COLUMNS), self.root).where(
            F.isnotnull("content")
        )
        return checkpoint(_build_manifest(existing).drop("content"))

    def reconcile(
        self, expected_objects: DataFrame, actual: DataFrame
    ) -> Reconciliation:
        """Compare the expected files with a ``survey`` result, then rewrite and recheck the missing and stale ones."""
        expected = scratch_table(
            _build_manifest(expected_objects).select(
                *VERSION_COLUMNS, "digest", "records", "content"
            )
        )
        findings, differences = self._compare(expected, actual)

        repair_paths = prepare_lookup_table(
            findings.where(F.col("found") != CURRENT).select("path")
        )
        to_repair = expected.join(repair_paths, "path", "left_semi")
        errors = write_with_receipts(to_repair, self.root).rows.select(
            "path", "write_error"
        )
        repaired = self.survey(to_repair)
        unrepaired = (
            self._compare(to_repair, repaired)[0]
            .where(F.col("found") != CURRENT)
            .join(errors, "path")
        )
        updated_manifest = actual.join(repair_paths, "path", "left_anti").unionByName(
            repaired
        )
        return Reconciliation(findings, differences, updated_manifest, unrepaired)

    def _compare(
        self, expected: DataFrame, actual: DataFrame
    ) -> tuple[DataFrame, DataFrame]:
        """Return file statuses and record-level diffs. Only files with mismatched digests are split into records."""
        digests = expected.select(*VERSION_COLUMNS, "digest").join(
            actual.select("path", F.col("digest").alias("held")), "path"
        )
        mismatched, metrics = checkpoint_with_metrics(
            digests.where(~F.equal_null("digest", "held")), files=F.count("*")
        )
        if metrics["files"]:
            to_diff = expected.join(
                prepare_lookup_table(mismatched.select("path")), "path", "left_semi"
            )
            differences = scratch_table(
                diff_records(to_diff, read_objects(mismatched, self.root))
            )
        else:
            differences = diff_records(expected, expected).limit(0)
        return (
            classify_expected_files(
                expected.select("path", "records"), actual, differences
            ),
            differences,
        )


def _build_manifest(objects: DataFrame) -> DataFrame:
    return build_manifest(
        decode_objects(
            objects.withColumn("digest", F.sha2("content", 256)), "digest", "content"
        )
    )
