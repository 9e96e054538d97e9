"""Balanced, stable shard assignment using Maglev consistent hashing (Eisenbud et al., 2016)."""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterable, Iterator
from itertools import count, cycle, islice

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DEFAULT_SLOTS = 65_537
# The lookup table is broadcast, so cap its size. This limit keeps 20,000 shards balanced to within 1%.
MAX_SLOTS = 1 << 21


def assign_shards(
    df: DataFrame,
    shards: Iterable[int],
    key: str = "doc_id",
    slots: int = DEFAULT_SLOTS,
) -> DataFrame:
    """Add a ``shard`` column with an id from ``shards``, using a broadcast join on the hash of ``key`` (no shuffle).

    Slot counts differ by at most one between shards, and adding or removing a shard moves few rows between the
    other shards. Rows with the same key, including null, go to the same shard, so avoid skewed keys.
    Duplicate rows are preserved, other columns pass through unchanged, and an existing ``shard`` column is replaced.
    Empty input returns an empty result.
    """
    shard_by_slot = F.split(
        F.lit(",".join(map(str, build_slot_table(shards, slots)))), ","
    ).cast("array<int>")
    slot_table = df.sparkSession.range(1, numPartitions=1).select(
        F.posexplode(shard_by_slot).alias("slot", "shard")
    )
    # Hash the key as a string so the assignment does not depend on the width of an integer type.
    slot = F.pmod(F.xxhash64(F.col(key).cast("string")), F.lit(slots)).cast("int")
    with_slots = df.drop("shard").select(F.struct("*").alias("row"), slot.alias("slot"))
    return with_slots.join(F.broadcast(slot_table), "slot").select("row.*", "shard")


def write_shards(df: DataFrame, path: str, rows_per_file: int = 1_000_000) -> None:
    """Write Parquet partitioned into ``shard=<number>`` directories. Large shards are split across tasks and files."""
    rebalanced = df.hint("rebalance", "shard")
    rebalanced.write.option("maxRecordsPerFile", rows_per_file).parquet(
        path, partitionBy="shard", compression="zstd"
    )


def build_slot_table(shards: Iterable[int], slots: int = DEFAULT_SLOTS) -> list[int]:
    """Map each slot to a shard. In round-robin order, each shard takes the first free slot in its permutation."""
    shards = sorted(set(shards))
    if not 1 < slots <= MAX_SLOTS or any(
        slots % divisor == 0 for divisor in range(2, math.isqrt(slots) + 1)
    ):
        raise ValueError(f"The number of slots must be a prime below {MAX_SLOTS}.")
    if not 0 < len(shards) <= slots:
        raise ValueError(f"There must be from 1 to {slots} shards.")

    shard_by_slot: dict[int, int] = {}
    round_robin = cycle([(shard, slot_permutation(shard, slots)) for shard in shards])
    for shard, preferred_slots in islice(round_robin, slots):
        shard_by_slot[
            next(slot for slot in preferred_slots if slot not in shard_by_slot)
        ] = shard
    return [shard_by_slot[slot] for slot in range(slots)]


def slot_permutation(shard: int, slots: int) -> Iterator[int]:
    """Yield slots in the shard's preference order. The slot count is prime, so any stride visits every slot."""
    digest = hashlib.sha256(str(shard).encode()).digest()
    offset = int.from_bytes(digest[:8]) % slots
    stride = int.from_bytes(digest[8:16]) % (slots - 1) + 1
    return (position % slots for position in count(offset, stride))
