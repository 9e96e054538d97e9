"""The production store: folders of clean CSV files, each registered as a catalog table."""

from __future__ import annotations

import uuid
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import batched

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from docketlake.functions.csv_text import UTF_8
from docketlake.functions.paths import ancestor_folders, is_csv
from docketlake.operators.csv_files import PRODUCTION, VERSION_COLUMNS, transcode_files
from docketlake.operators.gate import ACCEPTED, confirm_writes
from docketlake.operators.headers import build_promoted_manifest, plan_tables
from docketlake.operators.ordering import latest_per_key
from docketlake.operators.relations import union_all
from docketlake.sources.catalog import (
    register_csv_table,
    unregister_csv_table,
    scan_table,
)
from docketlake.sources.lake import Lake
from docketlake.sources.objects import (
    SPARK_UNSAFE_PATH_PATTERN,
    Receipts,
    readable_path,
    stored_path,
    write_objects,
    write_with_receipts,
)
from docketlake.sources.output import Output
from docketlake.sources.vault import Vault
from docketlake.workspace import (
    checkpoint,
    checkpoint_with_metrics,
    run_concurrently,
    session_settings,
)

_TABLES_PER_BATCH = 256
_TABLES_PER_COUNT = 32

# Uploads are mostly small, but Spark's defaults suit large files: it adds a 4 MB open cost per file, splits every
# table across all cores, and allocates a 2 MB buffer per file. These settings let a task read up to 256 files or 16 MB.
_SMALL_FILE_SETTINGS = {
    "spark.sql.files.openCostInBytes": 64 << 10,
    "spark.sql.files.maxPartitionBytes": 16 << 20,
    "spark.sql.files.minPartitionNum": 1,
    "spark.sql.csv.parser.inputBufferSize": 32 << 10,
}


@dataclass(frozen=True)
class ProductionStore:
    """Manages the files under ``prod/`` and their tables in ``database``.

    A folder-backed ``lake`` is updated in place. A table-backed ``lake`` uses a copy in ``output``.
    ``table_names`` overrides table names per folder; by default a table is named after its folder's newest file.
    """

    lake: Lake
    output: Output
    database: str = "default"
    table_names: Mapping[str, str] | None = None

    @property
    def root(self) -> str:
        return self.lake.root or self.output.path("lake")

    @property
    def vault(self) -> Vault:
        return Vault(self.output)

    def promote(
        self, verdicts: DataFrame, existing: DataFrame, earlier: DataFrame | None = None
    ) -> Receipts:
        """Clean and write the accepted uploads, overwriting files of the same name, and register the affected tables.

        Content is read from ``vault``, so it matches the bytes that were validated. ``existing`` holds the headers of
        the production files. Passing the ``earlier`` verdicts gives the same result as a single batch of all uploads:
        older versions never overwrite newer ones, and a table named after an earlier upload is superseded.
        """
        accepted = _select_accepted_uploads(verdicts)
        earlier = (
            accepted.limit(0) if earlier is None else _select_accepted_uploads(earlier)
        )
        to_promote = _get_latest_versions(
            accepted.withColumn("is_new", F.lit(True)), earlier
        ).where("is_new")

        def copy_sibling_files() -> None:
            promoted = build_promoted_manifest(accepted)
            new_folders = promoted.select("folder").join(
                build_promoted_manifest(earlier), "folder", "left_anti"
            )
            siblings = existing.join(new_folders, "folder", "left_semi").join(
                promoted, "path", "left_anti"
            )
            self.copy_in(self.lake.under(PRODUCTION).among(siblings))

        def write_uploads() -> Receipts:
            return write_with_receipts(self.vault.due_files(to_promote), self.root)

        steps = [write_uploads, partial(self._plan, accepted, earlier)]
        receipts, plan, *_ = run_concurrently(
            self.output.spark, steps if self.lake.root else [*steps, copy_sibling_files]
        )
        if receipts.failures:
            accepted = _select_accepted_uploads(confirm_writes(verdicts, receipts.rows))
            plan = self._plan(accepted, earlier)
        self._update_tables(plan, accepted, existing, earlier)
        return receipts

    def copy_in(self, files: Lake) -> None:
        """Copy production files from a table-backed lake into the store, transcoding them to UTF-8."""
        write_objects(transcode_files(files.open()), self.root)

    def register_and_count(self, plan: DataFrame, files: DataFrame) -> DataFrame:
        """Register a ``plan_tables`` result, and add each table's ``row_count`` and ``first_column_values``."""
        planned = _drop_skipped(plan)
        counts = [
            planned.select(
                "table_name", F.lit(0).alias("rows"), F.lit(0).alias("values")
            )
        ]
        for batch in self._located(planned, files):
            self._register(batch)
            groups = batched([table for table, _ in batch], _TABLES_PER_COUNT)
            with session_settings(self.output.spark, _SMALL_FILE_SETTINGS):
                counts += run_concurrently(
                    self.output.spark, [partial(self._count, group) for group in groups]
                )
        aggregates = [
            F.sum("rows").alias("row_count"),
            F.sum("values").alias("first_column_values"),
        ]
        return planned.join(
            union_all(counts).groupBy("table_name").agg(*aggregates), "table_name"
        )

    def _plan(self, accepted: DataFrame, earlier: DataFrame) -> DataFrame:
        return self.output.store(
            plan_tables(
                build_promoted_manifest(_get_latest_versions(accepted, earlier)),
                self.table_names,
            ),
            "tables",
        )

    def _update_tables(
        self,
        plan: DataFrame,
        written: DataFrame,
        existing: DataFrame,
        earlier: DataFrame,
    ) -> None:
        tables = _drop_skipped(plan)
        previous_tables = _drop_skipped(
            plan_tables(build_promoted_manifest(earlier), self.table_names)
        )
        unchanged = previous_tables.join(
            build_promoted_manifest(written), "folder", "left_anti"
        )
        promoted = build_promoted_manifest(_get_latest_versions(written, earlier))
        files = existing.join(promoted, "path", "left_anti").unionByName(
            promoted, allowMissingColumns=True
        )
        for batch in self._located(
            tables.join(unchanged, ["table_name", "folder"], "left_anti"), files
        ):
            self._register(batch)
        for table in previous_tables.join(
            tables, "table_name", "left_anti"
        ).toLocalIterator():
            unregister_csv_table(self.output.spark, self._name(table))

    def _located(
        self, tables: DataFrame, files: DataFrame
    ) -> Iterator[list[tuple[Row, str]]]:
        """Yield ``(table, location)`` pairs in bounded batches, since the catalog registers tables one at a time.

        The location is the production folder, unless Spark would misread it. In that case it is a new copy in the
        output, with a single encoding and escaped file names. The original files are not modified.
        """
        flagged = tables.join(
            self._misread_folders(files).withColumn("is_misread", F.lit(True)),
            "folder",
            "left",
        )
        flagged, metrics = checkpoint_with_metrics(
            flagged, misread=F.count("is_misread")
        )
        copy_root = (self.output / "readable").path(uuid.uuid4().hex)
        if metrics["misread"]:
            originals = Lake.of_folder(self.output.spark, self.root).among(
                flagged.where("is_misread"), ["folder"]
            )
            write_objects(transcode_files(originals.open()), copy_root, readable_path)

        def resolve_location(table: Row) -> str:
            return (
                readable_path(copy_root, table.folder)
                if table.is_misread
                else stored_path(self.root, table.folder)
            )

        for batch in batched(flagged.toLocalIterator(), _TABLES_PER_BATCH):
            yield [(table, resolve_location(table)) for table in batch]

    def _misread_folders(self, files: DataFrame) -> DataFrame:
        """Return folders containing a non-UTF-8 CSV, a Spark-unsafe CSV name, or a path that looks like a partition."""
        path = F.col("path")
        objects = files.unionByName(
            self.lake.under(PRODUCTION).listing(), allowMissingColumns=True
        )
        needs_transcoding = (F.col("encoding") != UTF_8) & F.lit(
            self.lake.root is not None
        )
        folders = F.when(
            path.rlike("[=:]"),
            F.array_append(ancestor_folders(F.col("folder")), F.col("folder")),
        ).when(
            needs_transcoding | (is_csv(path) & path.rlike(SPARK_UNSAFE_PATH_PATTERN)),
            F.array("folder"),
        )
        return objects.select(F.explode(folders).alias("folder")).distinct()

    def _register(self, table_locations: Sequence[tuple[Row, str]]) -> None:
        register = partial(register_csv_table, self.output.spark)
        calls = [
            partial(register, self._name(table), folder, table.column_names)
            for table, folder in table_locations
        ]
        run_concurrently(self.output.spark, calls)

    def _count(self, tables: Sequence[Row]) -> DataFrame:
        aggregates = F.count("*").alias("rows"), F.countDistinct("cell").alias("values")
        return checkpoint(
            union_all(map(self._first_column, tables))
            .groupBy("table_name")
            .agg(*aggregates)
        )

    def _first_column(self, table: Row) -> DataFrame:
        quoted_name = "`" + table.column_names[0].replace("`", "``") + "`"
        rows = scan_table(self.output.spark, self._name(table))
        return rows.select(
            F.lit(table.table_name).alias("table_name"),
            F.col(quoted_name).alias("cell"),
        )

    def _name(self, table: Row) -> str:
        return f"{self.database}.{table.table_name}"


def _select_accepted_uploads(verdicts: DataFrame) -> DataFrame:
    return verdicts.where(F.col("verdict") == ACCEPTED).select(
        *VERSION_COLUMNS, "folder", "header", "digest"
    )


def _get_latest_versions(uploads: DataFrame, other_uploads: DataFrame) -> DataFrame:
    return latest_per_key(
        uploads.unionByName(other_uploads, allowMissingColumns=True),
        ["path"],
        ["modified_at"],
    )


def _drop_skipped(plan: DataFrame) -> DataFrame:
    return plan.where(F.isnull("skipped")).drop("skipped")
