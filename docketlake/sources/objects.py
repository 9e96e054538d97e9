"""Read and write files as DataFrames of objects with ``path``, ``modified_at`` and ``content`` columns.

Spark's file source skips empty files and those named ``_*`` or ``.*``, which audits must include, and its writers
generate their own file names. Executors therefore list, read and write these files through Arrow file systems.
"""

from __future__ import annotations

import hashlib
import posixpath
import re
import uuid
from collections.abc import Callable, Iterator
from contextlib import AbstractContextManager, contextmanager, suppress
from typing import NamedTuple

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from docketlake.operators.relations import union_all
from docketlake.workspace import checkpoint_with_metrics, session_settings

# Matches path segments that resolve to the current or parent folder, and NUL, which file systems reject.
_PATH_TRAVERSAL_PATTERN = re.compile(r"(?:^|(?<=/))(?:/|\.(?=\.?/))|\x00")
# Matches characters that Hadoop would interpret as a glob, a URI scheme, a partition or a hidden file.
SPARK_UNSAFE_PATH_PATTERN = r"(?:^|(?<=/))[._/]|[%:=*?\[\]{}\\\x00-\x1f]"

_BYTES_PER_BATCH = 1 << 20
_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_READ_RESULT_SCHEMA = pa.schema(
    {"now": pa.timestamp("us", "UTC"), "content": pa.binary()}
)
_RECEIPT_SCHEMA = pa.schema(
    {
        "written_bytes": pa.int64(),
        "written_sha256": pa.string(),
        "write_error": pa.string(),
    }
)


class Receipts(NamedTuple):
    """Write results per ``path``: ``written_bytes`` and ``written_sha256`` on success, otherwise ``write_error``."""

    rows: DataFrame
    failures: int

    def describe_failures(self, max_files: int = 20) -> str:
        """Return a message listing up to ``max_files`` failed writes and their errors; empty if none failed."""
        if not self.failures:
            return ""
        failed = (
            self.rows.where(F.isnotnull("write_error")).orderBy("path").take(max_files)
        )
        details = ", ".join(
            f"{receipt.path} ({receipt.write_error})" for receipt in failed
        )
        return f"{self.failures} files could not be written, among them: {details}"


def stored_path(root: str, path: str) -> str:
    """Return the storage location of ``path`` under ``root``, escaping only path traversal and NUL characters."""
    return root + "/" + _PATH_TRAVERSAL_PATTERN.sub(_percent_encode, path)


def readable_path(root: str, path: str) -> str:
    """Return the location under ``root`` for a Spark-readable copy of ``path``, with unsafe characters escaped."""
    return root + "/" + re.sub(SPARK_UNSAFE_PATH_PATTERN, _percent_encode, path)


def limit_arrow_batch_size(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily limit Arrow batches sent to Python to about 1 MB, instead of up to 10,000 whole files.

    A worker holds several copies of its batch in memory. The session setting is restored when the last context exits.
    """
    return session_settings(spark, {_BATCH_BYTES_SETTING: _BYTES_PER_BATCH})


def list_objects(spark: SparkSession, root: str) -> DataFrame:
    """List every file's ``path`` (relative to ``root``) and ``modified_at``, scanning each level in parallel."""

    def list_folders(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, base = _open_store(root)
        for batch in batches:
            for folder in batch["path"].to_pylist():
                entries = store.get_file_info(
                    fs.FileSelector(posixpath.join(base, folder))
                )
                yield pa.record_batch(
                    {
                        "path": pa.array(
                            [
                                posixpath.join(folder, entry.base_name)
                                for entry in entries
                            ],
                            pa.string(),
                        ),
                        "modified_at": pa.array(
                            [entry.mtime for entry in entries],
                            pa.timestamp("us", "UTC"),
                        ),
                        "is_folder": pa.array(
                            [entry.type == fs.FileType.Directory for entry in entries],
                            pa.bool_(),
                        ),
                    }
                )

    files_by_level = []
    folders = spark.range(1).select(F.lit("").alias("path"))
    folder_count = 1
    while folder_count:
        partitioned = folders.repartition(
            min(folder_count, spark.sparkContext.defaultParallelism), "path"
        )
        entries = partitioned.mapInArrow(
            list_folders, "path string, modified_at timestamp, is_folder boolean"
        )
        entries, metrics = checkpoint_with_metrics(
            entries, folders=F.count_if("is_folder")
        )
        files_by_level.append(entries.where(~F.col("is_folder")).drop("is_folder"))
        folders = entries.where("is_folder").select("path")
        folder_count = metrics["folders"]
    return union_all(files_by_level)


def read_objects(
    listing: DataFrame, root: str, storage_key: Column | None = None
) -> DataFrame:
    """Add each file's ``content`` and current modification time (``now``) to ``listing``; null for missing files.

    Files are located by ``storage_key``, which defaults to the ``path`` column.
    """

    def read_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, base = _open_store(root)
        for batch in batches:
            results, buffered_bytes = [], 0
            for end, name in enumerate(batch["_file"].to_pylist(), 1):
                results.append(_read_file(store, stored_path(base, name)))
                buffered_bytes += len(results[-1].get("content", b""))
                if buffered_bytes >= _BYTES_PER_BATCH or end == len(batch):
                    yield _append_columns(
                        batch[end - len(results) : end].drop_columns("_file"),
                        results,
                        _READ_RESULT_SCHEMA,
                    )
                    results, buffered_bytes = [], 0

    files = _repartition_by_path(listing).withColumn(
        "_file", F.col("path") if storage_key is None else storage_key
    )
    return files.mapInArrow(
        read_files,
        StructType([*listing.schema, *from_arrow_schema(_READ_RESULT_SCHEMA)]),
    )


def write_objects_if_absent(
    objects: DataFrame, root: str, storage_key: Column
) -> DataFrame:
    """Lazily write each row's ``content`` to ``storage_key`` under ``root``, passing the rows through unchanged.

    Files that already exist with the expected size are skipped. Evaluate the result within ``limit_arrow_batch_size``.
    """

    def write_missing_files(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        store, base = _open_store(root)
        for batch in batches:
            for name, content in zip(batch["_file"].to_pylist(), batch["content"]):
                if (
                    content.is_valid
                    and store.get_file_info(stored_path(base, name)).size
                    != content.as_buffer().size
                ):
                    with _open_atomic_writer(store, stored_path(base, name)) as stream:
                        stream.write(content.as_buffer())
            yield batch.drop_columns("_file")

    return objects.withColumn("_file", storage_key).mapInArrow(
        write_missing_files, objects.schema
    )


def write_with_receipts(objects: DataFrame, root: str) -> Receipts:
    """Write objects like ``write_objects``, but record per-file errors instead of failing the job."""

    def write_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, base = _open_store(root)
        for batch in batches:
            targets = [stored_path(base, path) for path in batch["path"].to_pylist()]
            receipts = [
                _write_file(store, target, content)
                for target, content in zip(targets, batch["content"])
            ]
            yield _append_columns(batch.select(["path"]), receipts, _RECEIPT_SCHEMA)

    schema = StructType([objects.schema["path"], *from_arrow_schema(_RECEIPT_SCHEMA)])
    receipts = objects.select("path", "content").mapInArrow(write_files, schema)
    with limit_arrow_batch_size(objects.sparkSession):
        rows, metrics = checkpoint_with_metrics(
            receipts, failures=F.count("write_error")
        )
    return Receipts(rows, metrics["failures"])


def write_objects(
    objects: DataFrame, root: str, resolve_path: Callable[[str, str], str] = stored_path
) -> None:
    """Write each object's ``content`` under ``root``, at the location returned by ``resolve_path``."""

    def write_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, base = _open_store(root)
        for batch in batches:
            for path, content in zip(batch["path"].to_pylist(), batch["content"]):
                with _open_atomic_writer(store, resolve_path(base, path)) as stream:
                    stream.write(content.as_buffer())
            yield batch.select(["path"])

    written = objects.select("path", "content").mapInArrow(write_files, "path string")
    with limit_arrow_batch_size(objects.sparkSession):
        written.write.save(format="noop", mode="append")


def copy_objects(listing: DataFrame, root: str, target_root: str) -> None:
    """Copy the files in ``listing`` to the same paths under ``target_root``, streaming them to support any size."""

    def copy_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        (store, base), (target_store, target_base) = _open_store(root), _open_store(
            target_root
        )
        for batch in batches:
            for path in batch["path"].to_pylist():
                source = store.open_input_stream(
                    posixpath.join(base, path), compression=None
                )
                with source, _open_atomic_writer(
                    target_store, stored_path(target_base, path)
                ) as stream:
                    stream.upload(source)
            yield batch.select(["path"])

    _repartition_by_path(listing.select("path")).mapInArrow(
        copy_files, "path string"
    ).write.save(format="noop", mode="append")


def _read_file(store: fs.FileSystem, location: str) -> dict:
    with suppress(FileNotFoundError):
        if (info := store.get_file_info(location)).is_file:
            with store.open_input_stream(location, compression=None) as stream:
                return {"now": info.mtime, "content": stream.read()}
    return {}


def _write_file(store: fs.FileSystem, target: str, content: pa.BinaryScalar) -> dict:
    if not content.is_valid:
        return {"write_error": "Its content is lost."}
    data = content.as_buffer()
    try:
        if store.get_file_info(target).type == fs.FileType.Directory:
            return {"write_error": "A folder has its name."}
        with _open_atomic_writer(store, target) as stream:
            stream.write(data)
        if store.get_file_info(target).size != data.size:
            return {"write_error": "The store does not hold all of it."}
    except OSError as error:
        return {"write_error": str(error)}
    return {
        "written_bytes": data.size,
        "written_sha256": hashlib.sha256(data).hexdigest(),
    }


def _append_columns(
    batch: pa.RecordBatch, records: list[dict], schema: pa.Schema
) -> pa.RecordBatch:
    columns = pa.RecordBatch.from_pylist(records, schema).columns
    return pa.record_batch(
        [*batch.columns, *columns], [*batch.schema.names, *schema.names]
    )


@contextmanager
def _open_atomic_writer(store: fs.FileSystem, target: str) -> Iterator[pa.NativeFile]:
    """Write to a hidden temp file and rename it, so readers never see a partial file and retries are idempotent."""
    folder = posixpath.dirname(target)
    temp_path = f"{folder}/.{uuid.uuid4().hex}.draft"
    store.create_dir(folder)
    with store.open_output_stream(temp_path, compression=None) as stream:
        yield stream
    store.move(temp_path, target)


def _repartition_by_path(listing: DataFrame) -> DataFrame:
    return listing.repartition(
        listing.sparkSession.sparkContext.defaultParallelism, "path"
    )


def _percent_encode(found: re.Match) -> str:
    return f"%{ord(found.group()):02X}"


def _open_store(root: str) -> tuple[fs.FileSystem, str]:
    """Return the Arrow file system and base path for a Spark-style path or URI."""
    local_path = re.sub(r"\Afile:/+", "/", root)
    if "://" not in local_path:
        return fs.LocalFileSystem(), posixpath.abspath(local_path)
    return fs.FileSystem.from_uri(re.sub(r"\As3[an]:", "s3:", root))
