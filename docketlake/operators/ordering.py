"""Order-dependent operators that stay parallel on skewed data.

A window function processes a whole group in one task. These operators instead sort the table into range partitions,
called slices here, process each slice independently, and exchange only one summary row per group and slice.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from docketlake.workspace import checkpoint

Order = Sequence[Column | str]


def repartition_by_range_salted(
    df: DataFrame, order: Order, num_partitions: int | None = None
) -> DataFrame:
    """Range-partition by ``order``, salted with the input partition ID so that a hot key spans multiple tasks."""
    partition_args = (
        [*order, "_origin"]
        if num_partitions is None
        else [num_partitions, *order, "_origin"]
    )
    return (
        df.withColumn("_origin", F.spark_partition_id())
        .repartitionByRange(*partition_args)
        .drop("_origin")
    )


def sort_balanced(df: DataFrame, order: Order) -> DataFrame:
    """Sort the table globally without sending all rows of a hot key to one task."""
    return repartition_by_range_salted(df, order).sortWithinPartitions(*order)


def top_per_group(
    df: DataFrame, keys: Sequence[str], order: Order, limit: int, rank_col: str
) -> DataFrame:
    """Return each group's first ``limit`` rows, numbered in ``rank_col``. Spark applies the limit before the shuffle."""
    numbered = df.withColumn(
        rank_col, F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    )
    return numbered.where(F.col(rank_col) <= limit)


def latest_per_key(
    df: DataFrame, keys: Sequence[str], recency: Sequence[str]
) -> DataFrame:
    """Return the latest row for each key, as ordered by the ``recency`` columns."""
    return top_per_group(
        df, keys, [F.desc(column) for column in recency], 1, "_place"
    ).drop("_place")


def number_rows(
    df: DataFrame,
    keys: Sequence[str],
    order: Order,
    row_number_col: str,
    size_col: str | None = None,
) -> DataFrame:
    """Number each group's rows from 1 in ``row_number_col``, optionally adding the group's row count as ``size_col``."""
    return number_sliced_rows(
        sort_into_slices(df, [*keys, *order]), keys, row_number_col, size_col
    )


def number_sliced_rows(
    sliced: DataFrame,
    keys: Sequence[str],
    row_number_col: str,
    size_col: str | None = None,
) -> DataFrame:
    """Like ``number_rows``, for a table already sorted by ``sort_into_slices`` on the keys, then the ordering columns."""
    number_columns = {
        row_number_col: F.col("_before") + F.col("_line") - F.col("_first_line") + 1
    }
    numbered = _with_offsets(sliced, keys, F.lit(1)).withColumns(
        number_columns | ({size_col: F.col("_total")} if size_col else {})
    )
    return numbered.drop("_run", "_slice", "_line", "_first_line", "_before", "_total")


def running_total(
    df: DataFrame, keys: Sequence[str], order: Order, weight_col: str
) -> DataFrame:
    """Add each group's cumulative sum of ``weight_col`` (``running``, including the current row) and its ``total``."""
    with_offsets = _with_offsets(
        sort_into_slices(df, [*keys, *order]), keys, F.col(weight_col)
    )
    slice_running_sum = F.sum(weight_col).over(
        Window.partitionBy("_run").orderBy("_line")
    )
    running_sum = F.col("_before") + slice_running_sum
    return with_offsets.select(
        *df.columns, running_sum.alias("running"), F.col("_total").alias("total")
    )


def with_previous_row(df: DataFrame, keys: Sequence[str], order: Order) -> DataFrame:
    """Add ``previous``, a struct of the preceding row in the same group; null for the group's first row."""
    sliced = sort_into_slices(df, [*keys, *order])
    row = F.struct(*df.columns)
    last_rows = sliced.groupBy("_slice").agg(F.max_by(row, "_line").alias("row"))
    carryover_rows = last_rows.select(
        "row.*",
        F.lead("_slice").over(Window.orderBy("_slice")).alias("_slice"),
        F.lit(-1).alias("_line"),
    )
    previous = F.lag(row).over(Window.partitionBy(*keys, "_slice").orderBy("_line"))
    lagged = sliced.unionByName(carryover_rows).withColumn("previous", previous)
    return lagged.where(F.col("_line") >= 0).drop("_slice", "_line")


def with_preceding_min(
    sliced: DataFrame, keys: Sequence[str], value: Column, output_col: str
) -> DataFrame:
    """Add ``output_col``, the minimum of ``value`` over the group's preceding rows; null if none of them has a value.

    The input must be sorted by ``sort_into_slices`` on the keys, then the ordering columns. Slices are preserved.
    """

    def preceding_min(partition_cols: Sequence[str], order: str) -> Column:
        return F.min(output_col).over(
            Window.partitionBy(*partition_cols)
            .orderBy(order)
            .rowsBetween(Window.unboundedPreceding, -1)
        )

    slice_minimums = sliced.groupBy(*keys, "_slice").agg(F.min(value).alias(output_col))
    carryover_rows = slice_minimums.withColumns(
        {output_col: preceding_min(keys, "_slice"), "_line": F.lit(-1)}
    )
    combined = sliced.withColumn(output_col, value).unionByName(
        carryover_rows, allowMissingColumns=True
    )
    return combined.withColumn(
        output_col, preceding_min([*keys, "_slice"], "_line")
    ).where(F.col("_line") >= 0)


def exact_median(
    df: DataFrame, keys: Sequence[str], value_col: str, output_col: str
) -> DataFrame:
    """Compute the median of ``value_col`` for each group with a non-null value, even if the values exceed memory.

    Spark's built-in ``median`` holds a group's distinct values in one task, which works for day counts but not amounts.
    """
    value_counts = (
        df.where(F.col(value_col).isNotNull())
        .groupBy(*keys, value_col)
        .agg(F.count("*").alias("_copies"))
    )
    ranked = running_total(value_counts, keys, [value_col], "_copies")
    cumulative_count = F.col("running")
    preceding_count = F.col("running") - F.col("_copies")
    middle_values = ranked.where(
        (2 * cumulative_count >= F.col("total"))
        & (2 * preceding_count <= F.col("total"))
    )
    return middle_values.groupBy(*keys).agg(F.avg(value_col).alias(output_col))


def sort_into_slices(df: DataFrame, order: Order) -> DataFrame:
    """Sort the table into slices. Range boundaries are sampled, so a checkpoint keeps them stable for downstream reads."""
    position_columns = {
        "_slice": F.spark_partition_id(),
        "_line": F.monotonically_increasing_id(),
    }
    return checkpoint(sort_balanced(df, order).withColumns(position_columns))


def _with_offsets(sliced: DataFrame, keys: Sequence[str], weight: Column) -> DataFrame:
    """Add the preceding cumulative weight and the group total to each run (a group's rows within one slice)."""
    run_key = F.struct(*keys, "_slice").alias("_run")
    runs = sliced.groupBy(*keys, "_slice").agg(
        F.sum(weight).alias("_weight"), F.min("_line").alias("_first_line")
    )
    group_window = Window.partitionBy(*keys)
    offsets = runs.select(
        run_key,
        "_first_line",
        (
            F.sum("_weight").over(group_window.orderBy("_slice")) - F.col("_weight")
        ).alias("_before"),
        F.sum("_weight").over(group_window).alias("_total"),
    )
    return sliced.select("*", run_key).join(offsets, "_run")
