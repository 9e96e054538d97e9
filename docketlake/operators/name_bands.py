"""Size and tune the blocking key range (band) within which names are compared."""

from __future__ import annotations

from bisect import bisect_left, bisect_right, insort

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from docketlake.functions.names import blocking_range, letter_sum, name_blocking_key
from docketlake.functions.numbers import integer_divide
from docketlake.operators.ordering import number_rows
from docketlake.operators.similar_names import ORDER

_BLOCK_KEYS = ("jurisdiction", "block")


def count_band_candidates(names: DataFrame, block_size: int = 20_000) -> DataFrame:
    """For each name, count the later names in its jurisdiction that fall within its band, without generating pairs.

    The sorted names are split into blocks. Each task receives one block and a histogram of later blocks' positions.
    """
    numbered = number_rows(names, ["jurisdiction"], [ORDER], "place").select(
        "jurisdiction",
        integer_divide(F.col("place") - 1, block_size).alias("block"),
        "place",
        "clean_name",
        name_blocking_key(F.col("clean_name")).alias("position"),
    )
    low, high = blocking_range(F.col("position"))
    blocks = numbered.withColumns({"low": low, "high": high}).groupBy(*_BLOCK_KEYS)
    return blocks.cogroup(
        _count_positions_in_later_blocks(numbered).groupBy(*_BLOCK_KEYS)
    ).applyInPandas(
        _count_in_block,
        "jurisdiction string, clean_name string, position bigint, candidates bigint",
    )


def fit_position_weight(names: DataFrame) -> DataFrame:
    """Fit a linear regression of letter sum on name length per jurisdiction. The slope is the weight to use."""
    points = names.select(
        "jurisdiction",
        F.length("clean_name").alias("x"),
        letter_sum(F.col("clean_name")).alias("y"),
    )
    x_varies, y_varies = (F.min(axis) < F.max(axis) for axis in "xy")
    return points.groupBy("jurisdiction").agg(
        F.count("*").alias("name_count"),
        F.when(x_varies, F.regr_slope("y", "x")).alias("slope"),
        F.when(x_varies, F.regr_intercept("y", "x")).alias("intercept"),
        F.when(x_varies & y_varies, F.regr_r2("y", "x")).alias("r_squared"),
    )


def _count_positions_in_later_blocks(numbered: DataFrame) -> DataFrame:
    """For each block, count the ``names`` in all later blocks ``at`` each position."""
    descending_window = Window.partitionBy("jurisdiction", "position").orderBy(
        F.desc("block")
    )
    # A block's cumulative count applies to every earlier block, back to the previous one containing the position.
    target_block = F.explode(F.sequence("previous", F.col("block") - 1))
    return (
        numbered.groupBy(*_BLOCK_KEYS, "position")
        .count()
        .withColumns(
            {
                "names": F.sum("count").over(descending_window),
                "previous": F.lead("block", 1, 0).over(descending_window),
            }
        )
        .where(F.col("block") > 0)
        .select("jurisdiction", target_block, "position", "names")
        .toDF(*_BLOCK_KEYS, "at", "names")
    )


def _count_in_block(block: pd.DataFrame, after: pd.DataFrame) -> pd.DataFrame:
    block = block.sort_values("place", ascending=False)
    after = after.sort_values("at")
    prefix_sums = np.concatenate([[0], after["names"].cumsum()]).astype(np.int64)
    start = after["at"].searchsorted(block["low"], "left")
    stop = after["at"].searchsorted(block["high"], "right")
    later_block_counts = prefix_sums[stop] - prefix_sums[start]

    later_positions: list[int] = []
    same_block_counts = []
    for position, low, high in block[["position", "low", "high"]].itertuples(
        index=False
    ):
        same_block_counts.append(
            bisect_right(later_positions, high) - bisect_left(later_positions, low)
        )
        insort(later_positions, position)

    # Clamp to zero: a negative position has reversed bounds, so its band is empty.
    candidates = np.maximum(later_block_counts + same_block_counts, 0)
    return block[["jurisdiction", "clean_name", "position"]].assign(
        candidates=candidates
    )
