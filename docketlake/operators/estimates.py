"""Approximate aggregations using mergeable sketches: one pass, fixed memory per group and no shuffle of raw values."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docketlake.operators.filers import plaintiffs
from docketlake.operators.relations import join_stored
from docketlake.operators.representation import TOTAL

AMOUNT_PERCENTILES = (25, 50, 75, 95)

# The relative rank error is at most 1 / accuracy.
_QUANTILE_ACCURACY = 2000

# 2^14 HyperLogLog registers give a standard error of 0.8%.
_DISTINCT_PRECISION = 14


def amount_quantiles(cases: DataFrame) -> DataFrame:
    """Count cases with a principal amount and compute its approximate percentiles per state and case type."""
    probabilities = [percentile / 100 for percentile in AMOUNT_PERCENTILES]
    quantiles = F.percentile_approx(
        "principal_amount", probabilities, _QUANTILE_ACCURACY
    )
    quantile_columns = [
        quantiles[index].alias(f"q{percentile}")
        for index, percentile in enumerate(AMOUNT_PERCENTILES)
    ]
    cases_with_amount = cases.where(
        F.isnotnull("principal_amount") & ~F.isnan("principal_amount")
    )
    return cases_with_amount.groupBy("state", "clean_case_type").agg(
        F.count("*").alias("cases"), *quantile_columns
    )


def distinct_defendants(parties: DataFrame, cases: DataFrame) -> DataFrame:
    """Estimate distinct eviction defendants per state and filing year, merging the yearly sketches for totals."""
    named_defendants = parties.where(
        (F.col("party_type") == "defendant") & (F.trim("party_name") != "")
    )
    defendants = named_defendants.select(
        "case_key", F.xxhash64(F.lower(F.trim("party_name"))).alias("name")
    )
    evictions = cases.where(
        (F.col("clean_case_type") == "eviction") & F.isnotnull("date_filed")
    )
    yearly_sketches = (
        join_stored(
            defendants,
            evictions.select("case_key", "state", "date_filed"),
            ["case_key"],
        )
        .groupBy("state", F.year("date_filed").alias("year"))
        .agg(
            F.count("*").alias("rows"),
            F.hll_sketch_agg("name", _DISTINCT_PRECISION).alias("sketch"),
        )
    )
    periods = yearly_sketches.withColumn(
        "year_filed", F.explode(F.array(F.format_string("%04d", "year"), F.lit(TOTAL)))
    )
    return periods.groupBy("state", "year_filed").agg(
        F.sum("rows").alias("defendant_rows"),
        F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("defendants"),
    )


def frequent_plaintiffs(parties: DataFrame, min_share: float = 0.002) -> DataFrame:
    """Find frequent plaintiff name spellings using an approximate top-k sketch.

    The result includes every spelling with at least ``min_share`` of the plaintiff rows, and none with less than half
    that share. The count error is at most ``3.5 * total_rows / max_items_tracked``, which is under ``min_share / 5``
    of the rows.
    """
    k = math.ceil(2 / min_share)
    max_items_tracked = math.ceil(20 / min_share)
    top_k = F.call_function(
        "approx_top_k", F.col("party_name"), F.lit(k), F.lit(max_items_tracked)
    )
    summary = plaintiffs(parties).agg(
        top_k.alias("top"), F.count("*").alias("total_rows")
    )
    estimates = summary.select(
        F.inline("top").alias("party_name", "estimated_rows"), "total_rows"
    )
    return estimates.where(
        F.col("estimated_rows") >= 0.75 * min_share * F.col("total_rows")
    )
