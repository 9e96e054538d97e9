"""An append-only table that supports key lookups without a full scan."""

from __future__ import annotations

import posixpath
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from docketlake.operators.relations import union_all
from docketlake.sources.filesystem import find_paths
from docketlake.sources.output import Output
from docketlake.sources.state import ChangeTable
from docketlake.workspace import checkpoint_with_metrics

BUCKET_ROWS = 1 << 18

_MAX_BUCKET_BITS = 16


class Ledger(ChangeTable):
    """A ``ChangeTable`` whose folders are hash-partitioned on ``keys``, as ``bits=<n>/bucket=<number>``.

    Each folder has enough buckets to limit them to about ``BUCKET_ROWS`` rows; smaller folders are unpartitioned.
    Looking up a key therefore reads one bucket per folder, regardless of how large the ledger grows.
    """

    def __init__(
        self, folder: Output, schema: StructType | str, keys: Sequence[str]
    ) -> None:
        super().__init__(folder, schema)
        self._keys = list(keys)

    def look_up(self, lookup_keys: DataFrame) -> DataFrame:
        """Return the rows that match ``lookup_keys``, using null-safe equality.

        ``lookup_keys`` should come from ``prepare_lookup_table`` and must have the same key types as the ledger.
        """
        key = F.struct(*self._keys)
        return self.buckets_of(lookup_keys).join(
            lookup_keys.select(key.alias("_wanted")),
            key == F.col("_wanted"),
            "left_semi",
        )

    def buckets_of(self, lookup_keys: DataFrame) -> DataFrame:
        """Read the buckets that may contain ``lookup_keys``, plus all unpartitioned folders.

        Collects at most 65,536 bucket IDs to the driver.
        """
        folders = self._folders(self.batches())
        partition_paths = find_paths(self._spark, f"{self._root}/*/v*/bits=*")
        bits_by_name = {
            path.split("/")[-2]: int(path.rpartition("=")[2])
            for path in partition_paths
        }
        bits = {
            folder: bits_by_name.get(posixpath.basename(folder), 0)
            for folder in folders
        }
        scans = [self._scan([folder for folder in folders if not bits[folder]])]
        if max_bits := max(bits.values(), default=0):
            buckets = [
                bucket
                for (bucket,) in lookup_keys.select(self._bucket(max_bits))
                .distinct()
                .collect()
            ]
            for folder in filter(bits.get, folders):
                bucket_filter = F.col("bucket").isin(
                    sorted({bucket % (1 << bits[folder]) for bucket in buckets})
                )
                scans.append(
                    self._spark.read.schema(self._schema)
                    .parquet(folder)
                    .where(bucket_filter)
                )
        return union_all(scan.select(scans[0].columns) for scan in scans)

    def _store(self, folder: Output, rows: DataFrame, name: str) -> None:
        rows, metrics = checkpoint_with_metrics(rows, rows=F.count("*"))
        bits = min((metrics["rows"] // BUCKET_ROWS).bit_length(), _MAX_BUCKET_BITS)
        partition_columns = (
            {"bits": F.lit(bits), "bucket": self._bucket(bits)} if bits else {}
        )
        # Rebalancing splits a hot key's bucket across several tasks.
        partitioned = (
            rows.withColumns(partition_columns).hint("rebalance", "bucket")
            if bits
            else rows.coalesce(1)
        )
        with folder.replacing(name) as path:
            partitioned.write.parquet(path, partitionBy=list(partition_columns))

    def _bucket(self, bits: int) -> Column:
        return F.pmod(F.xxhash64(*self._keys), F.lit(1 << bits))
