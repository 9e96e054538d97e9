"""Tables persisted across runs as append-only numbered Parquet folders, so a failed run never exposes partial state."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from itertools import count, takewhile

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from docketlake.sources.filesystem import find_paths
from docketlake.sources.output import Output
from docketlake.workspace import checkpoint_with_metrics


@dataclass(frozen=True)
class Versions:
    """Numbered Parquet folders. A version is committed and immutable once Spark writes its ``_SUCCESS`` marker."""

    folder: Output
    schema: StructType | str
    store: Callable[[Output, DataFrame, str], object] = Output.store

    def numbers(self) -> list[int]:
        """Return the committed version numbers in ascending order."""
        markers = find_paths(self.folder.spark, f"{self.folder.root}/v[0-9]*/_SUCCESS")
        return sorted(
            int(marker.split("/")[-2].removeprefix("v")) for marker in markers
        )

    def read(self, versions: Sequence[int]) -> DataFrame:
        """Read the given versions, or return an empty DataFrame if there are none."""
        return _read_folders(
            self.folder.spark,
            self.schema,
            [self.folder.path(f"v{n}") for n in versions],
        )

    def read_all(self) -> DataFrame:
        """Read all committed versions of an append-only table."""
        return self.read(self.numbers())

    def stream(self, batch_bytes: int) -> DataFrame:
        """Stream all versions in micro-batches of whole files, up to ``batch_bytes`` per batch."""
        reader = self.folder.spark.readStream.schema(self.schema).option(
            "maxBytesPerTrigger", batch_bytes
        )
        return reader.parquet(f"{self.folder.root}/v[0-9]*")

    def write_once(self, version: int, df: DataFrame) -> DataFrame:
        """Write ``df`` as ``version`` unless it is already committed, and return the stored data."""
        if version not in self.numbers():
            self.store(self.folder, df, f"v{version}")
        return self.read([version])

    def latest(self) -> DataFrame:
        """Read the latest committed version."""
        return self.read(self.numbers()[-1:])

    def write_next(self, df: DataFrame) -> DataFrame:
        """Write ``df`` as the next version and return the stored data."""
        return self.write_once(max(self.numbers(), default=-1) + 1, df)


class ChangeTable:
    """A merge-on-read table that is updated incrementally, without a full rewrite per batch.

    Each batch stores only its own changes, and ``merge_fn`` reduces any mix of old and new rows to the current ones;
    by default, all rows are kept. Every ``merge_every`` batches are also compacted into one folder, and those folders
    are compacted in turn. Read and write amplification therefore grow logarithmically with the number of batches.
    """

    def __init__(
        self,
        folder: Output,
        schema: StructType | str,
        merge_fn: Callable[[DataFrame], DataFrame] = lambda df: df,
        merge_every: int = 16,
    ) -> None:
        self._spark = folder.spark
        self._root = folder.root
        self._schema = schema
        self._changes = Versions(folder / "changes", schema, self._store)
        self._merged = folder / "merged"
        self._fold = merge_fn
        self._merge_every = merge_every

    def batches(self) -> list[int]:
        """Return the committed batch IDs in ascending order."""
        return self._changes.numbers()

    def has_batch(self, batch_id: int) -> bool:
        """Return whether the batch has been committed."""
        return batch_id in self.batches()

    def apply(self, changes: DataFrame, batch_id: int) -> None:
        """Commit a batch's changes idempotently. A replayed batch keeps the data from its first commit."""
        if self.has_batch(batch_id):
            # Upstream stateful operators only commit their state if the batch is evaluated.
            changes.write.save(format="noop", mode="append")
        self._changes.write_once(batch_id, changes)
        batch_ids = self.batches()
        group = batch_ids[
            -max(
                size
                for size in self._run_sizes(batch_ids)
                if len(batch_ids) % size == 0
            ) :
        ]
        if len(folders := self._folders(group)) > 1:
            self._store(
                self._merged, self._fold(self._scan(folders)), _batch_range_name(group)
            )

    def append(self, changes: DataFrame) -> DataFrame:
        """Commit ``changes`` as the next batch and return them. Skip the write if they are empty."""
        changes, metrics = checkpoint_with_metrics(changes, rows=F.count("*"))
        if metrics["rows"]:
            self.apply(changes, max(self.batches(), default=-1) + 1)
        return changes

    def stream(self, batch_bytes: int) -> DataFrame:
        """Stream the changes as they are written."""
        return self._changes.stream(batch_bytes)

    def read(self) -> DataFrame:
        """Read the table as of the last committed batch."""
        return self._fold(self._scan(self._folders(self.batches())))

    def read_batch(self, batch_id: int) -> DataFrame:
        """Read the changes of one committed batch."""
        return self._changes.read([batch_id])

    def _folders(self, batch_ids: list[int]) -> list[str]:
        """Return the fewest folders that cover exactly the given batches."""
        compacted = {
            marker.split("/")[-2]
            for marker in find_paths(self._spark, f"{self._merged.root}/v*/_SUCCESS")
        }
        folders = []
        while batch_ids:
            size = max(
                (
                    n
                    for n in self._run_sizes(batch_ids)
                    if _batch_range_name(batch_ids[:n]) in compacted
                ),
                default=1,
            )
            group, batch_ids = batch_ids[:size], batch_ids[size:]
            folders.append(
                self._merged.path(_batch_range_name(group))
                if size > 1
                else self._changes.folder.path(f"v{group[0]}")
            )
        return folders

    def _run_sizes(self, batch_ids: Sequence[int]) -> Iterator[int]:
        return takewhile(
            lambda size: size <= len(batch_ids),
            (self._merge_every**level for level in count()),
        )

    def _scan(self, folders: Sequence[str]) -> DataFrame:
        return _read_folders(self._spark, self._schema, folders)

    def _store(self, folder: Output, df: DataFrame, name: str) -> None:
        folder.store(df, name)


def _batch_range_name(batch_ids: Sequence[int]) -> str:
    return f"v{batch_ids[0]}-to-{batch_ids[-1]}-of-{len(batch_ids)}"


def _read_folders(
    spark: SparkSession, schema: StructType | str, folders: Sequence[str]
) -> DataFrame:
    if not folders:
        return spark.createDataFrame([], schema).limit(0)
    return spark.read.schema(schema).parquet(*folders, recursiveFileLookup=True)
