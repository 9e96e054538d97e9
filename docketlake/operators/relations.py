"""Union, filter and join helpers."""

from __future__ import annotations

import math
from collections.abc import Iterable, Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, MapType, StringType, StructType

from docketlake.operators.ordering import top_per_group
from docketlake.workspace import checkpoint_with_metrics, scratch_table_with_metrics

BROADCAST_BYTES = 32 << 20

# A key is hot if it has more than this fraction of all rows, which also bounds the number of hot keys.
_HOT_KEY_FRACTION = 1e-4
_MIN_HOT_KEY_ROWS = 64
# A key can cause task skew if it has more than this fraction of the average rows per task.
_TASK_SKEW_FRACTION = 0.1


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union one or more DataFrames by column name."""
    return reduce(DataFrame.unionByName, dfs)


def filter_without_pushdown(df: DataFrame, condition: Column) -> DataFrame:
    """Filter rows while blocking predicate pushdown, which would evaluate expensive columns twice."""
    return df.withColumn(
        "_kept", F.explode(F.when(condition, F.array(F.lit(True))))
    ).drop("_kept")


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Perform an inner or left equi-join that treats null join keys as equal."""
    key = F.struct(*keys)
    return (
        left.withColumn("_key", key)
        .join(right.withColumn("_key", key).drop(*keys), "_key", how)
        .drop("_key")
    )


def prepare_lookup_table(
    df: DataFrame, broadcast_bytes: int = BROADCAST_BYTES
) -> DataFrame:
    """Prepare the small side of a join whose large side may have hot keys.

    ``df`` is materialized and broadcast only if it fits in ``broadcast_bytes``. Otherwise both sides are plain
    shuffles, so Spark can split skewed partitions, which it cannot do if an aggregation feeds the join directly.
    """
    materialized, size_bytes = _materialize_with_size(df)
    return F.broadcast(materialized) if size_bytes <= broadcast_bytes else materialized


def broadcast_if_small(
    df: DataFrame, broadcast_bytes: int = BROADCAST_BYTES
) -> DataFrame | None:
    """Like ``prepare_lookup_table``, but return None if ``df`` is too large. Use for broadcast-only joins."""
    materialized, size_bytes = _materialize_with_size(df)
    return F.broadcast(materialized) if size_bytes <= broadcast_bytes else None


def join_lookup(
    rows: DataFrame,
    other: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    broadcast_bytes: int = BROADCAST_BYTES,
) -> DataFrame:
    """Join possibly skewed ``rows`` to ``other``, broadcasting ``other`` if it is small and salting otherwise."""
    materialized, size_bytes = _materialize_with_size(other)
    return _join_broadcast_or_salted(
        rows, materialized, keys, how, size_bytes <= broadcast_bytes
    )


def join_stored(
    rows: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    broadcast_bytes: int = BROADCAST_BYTES,
    *,
    distinct: bool = False,
) -> DataFrame:
    """Like ``join_lookup``, but estimate the size of a filtered or projected stored ``table`` without copying it.

    With ``distinct``, ``rows`` are deduplicated during the join, which takes fewer shuffles than doing so beforehand.
    """
    (size_bytes,) = table.agg(_estimate_total_bytes(table)).first()
    is_small = (size_bytes or 0) <= broadcast_bytes
    if distinct and not is_small:
        return join_salted(rows, table, keys, how, distinct=True)
    return _join_broadcast_or_salted(
        rows.distinct() if distinct else rows, table, keys, how, is_small
    )


class KeyCounts(NamedTuple):
    """A table's key distribution: the row ``count`` per key, and the sum and maximum of those counts."""

    counts: DataFrame
    total: int | None
    largest: int | None

    @classmethod
    def of(cls, counts: DataFrame) -> KeyCounts:
        """Materialize and summarize a DataFrame with a ``count`` per key and, optionally, other aggregates."""
        materialized, metrics = scratch_table_with_metrics(
            counts, total=F.sum("count"), largest=F.max("count")
        )
        return cls(materialized, **metrics)


def join_salted(
    rows: DataFrame,
    other: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    sizes: KeyCounts | None = None,
    *,
    distinct: bool = False,
) -> DataFrame:
    """Perform an inner, left, semi or anti equi-join, salting hot keys in ``rows`` to spread them across tasks.

    Matching rows of ``other`` are replicated for each salt value. Only the hot keys are broadcast, and by definition
    there are fewer than 10,000. Pass ``sizes`` to reuse precomputed key counts. With ``distinct``, ``rows`` are
    deduplicated using the join's own shuffle.
    """
    sizes = sizes or KeyCounts.of(rows.groupBy(*keys).count())
    if distinct and _has_key_skew(sizes):
        # Duplicate rows get the same salt, so deduplicate skewed input before the join's shuffle.
        rows, distinct = rows.distinct(), False

    def apply_join(left: DataFrame, right: DataFrame, on: list[str]) -> DataFrame:
        return (_distinct_within(left, on) if distinct else left).join(right, on, how)

    threshold = max(
        math.ceil((sizes.total or 0) * _HOT_KEY_FRACTION), _MIN_HOT_KEY_ROWS
    )
    if (sizes.largest or 0) <= threshold:
        return apply_join(rows, other, list(keys))

    key = F.struct(*keys).alias("_hot_key")
    hot_keys = sizes.counts.where(F.col("count") > threshold).select(
        key, F.ceil(F.col("count") / threshold).alias("_ways")
    )
    num_salts = F.coalesce("_ways", F.lit(1))

    def with_salt(df: DataFrame, salt: Column) -> DataFrame:
        flagged = df.select("*", key).join(F.broadcast(hot_keys), "_hot_key", "left")
        return flagged.withColumn("_salt", salt).drop("_hot_key", "_ways")

    # Derive the salt from a row hash so that partitioning is deterministic across task retries.
    hash_columns = [f"`{name}`" for name, dtype in rows.dtypes if "map<" not in dtype]
    salted = with_salt(rows, F.pmod(F.xxhash64(*hash_columns), num_salts))
    return apply_join(
        salted,
        with_salt(other, F.explode(F.sequence(F.lit(0), num_salts - 1))),
        [*keys, "_salt"],
    ).drop("_salt")


def _distinct_within(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Deduplicate rows, partitioning and sorting by ``keys`` so that a join on them needs no extra shuffle or sort."""
    columns = [*keys, *(column for column in rows.columns if column not in keys)]
    return top_per_group(rows.repartition(*keys), columns, keys, 1, "_copy").drop(
        "_copy"
    )


def _has_key_skew(sizes: KeyCounts) -> bool:
    num_partitions = int(
        sizes.counts.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    return (sizes.largest or 0) > _TASK_SKEW_FRACTION * (
        sizes.total or 0
    ) / num_partitions


def _join_broadcast_or_salted(
    rows: DataFrame, other: DataFrame, keys: Sequence[str], how: str, is_small: bool
) -> DataFrame:
    return (
        rows.join(F.broadcast(other), list(keys), how)
        if is_small
        else join_salted(rows, other, keys, how)
    )


def _materialize_with_size(df: DataFrame) -> tuple[DataFrame, int]:
    materialized, metrics = checkpoint_with_metrics(df, bytes=_estimate_total_bytes(df))
    return materialized, metrics["bytes"] or 0


def _estimate_total_bytes(df: DataFrame) -> Column:
    """Estimate size as 8 bytes per row and per field, plus the length of string, binary and nested (as JSON) values."""
    varlen_columns = [
        F.col(field.name)
        for field in df.schema
        if isinstance(field.dataType, (StringType, BinaryType))
    ]
    nested_columns = [
        field.name
        for field in df.schema
        if isinstance(field.dataType, (ArrayType, MapType, StructType))
    ]
    lengths = (
        F.zeroifnull(F.octet_length(column))
        for column in [*varlen_columns, *map(F.to_json, nested_columns)]
    )
    return F.sum(sum(lengths, F.lit(8 * (1 + len(df.columns))).cast("long")))
