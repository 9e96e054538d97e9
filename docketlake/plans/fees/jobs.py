"""Jobs that measure the landlord attorney fees charged to tenants in default judgments.

Courts file commercial and residential evictions under one case type, and commercial fees would skew the results,
so a case is included only if all its defendants are labelled as individuals with high confidence.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from docketlake.operators import fees
from docketlake.operators.deliveries import flatten_for_delivery
from docketlake.operators.fees import CERTAINTY_THRESHOLD
from docketlake.sources.output import Output
from docketlake.sources.tables import read_table, read_tables

STATE = "SC"
YEAR = 2022
PARTNER_COLUMNS = (
    "case_key",
    "case_number",
    "county",
    "date_filed",
    "date_disposed",
    "defendants",
    "party_labels",
    "attorney_fees",
)

_TABLES = ("court_cases", "parties", "raw_cases")


def attorney_fee_cases(
    spark: SparkSession,
    data_dir: str,
    *,
    state: str = STATE,
    year: int = YEAR,
    output_dir: str | None = None,
) -> DataFrame:
    """Store the high-confidence residential default evictions that have attorney fees, for one state and year."""
    fee_cases = fees.attorney_fee_cases(
        *read_tables(spark, data_dir, *_TABLES), state, year
    )
    return Output.of(spark, "attorney_fee_cases", output_dir).store(fee_cases, "cases")


def attorney_fee_delivery(
    spark: SparkSession,
    data_dir: str,
    *,
    state: str = STATE,
    year: int = YEAR,
    columns: Sequence[str] = PARTNER_COLUMNS,
    output_dir: str | None = None,
) -> DataFrame:
    """Write the attorney-fee cases as CSV with a partner's columns, flattening arrays to strings."""
    fee_cases = fees.attorney_fee_cases(
        *read_tables(spark, data_dir, *_TABLES), state, year
    )
    return Output.of(spark, "attorney_fee_delivery", output_dir).deliver(
        flatten_for_delivery(fee_cases, columns), "cases"
    )


def attorney_fee_summary(
    spark: SparkSession, data_dir: str, *, state: str = STATE, year: int = YEAR
) -> DataFrame:
    """Summarize attorney fees in residential default evictions per county."""
    return fees.summarize_fees(
        fees.residential_fees(*read_tables(spark, data_dir, *_TABLES), state, year)
    )


def classify_evictions(
    spark: SparkSession, data_dir: str, *, certainty: float = CERTAINTY_THRESHOLD
) -> DataFrame:
    """Classify each case as commercial or not from its defendants' labels, and flag high-confidence results."""
    return fees.classify_evictions(read_table(spark, data_dir, "parties"), certainty)


def collect_defendants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collect each case's defendants, labels and scores into three parallel arrays."""
    return fees.collect_defendants(read_table(spark, data_dir, "parties"))


def default_hearing_fees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attorney fees and costs as numbers, from every scrape whose last hearing ended in a default judgment."""
    return fees.default_hearing_fees(read_table(spark, data_dir, "raw_cases"))


def residential_defaults(
    spark: SparkSession,
    data_dir: str,
    *,
    state: str = STATE,
    year: int = YEAR,
    certainty: float = CERTAINTY_THRESHOLD,
) -> DataFrame:
    """Return high-confidence residential default evictions for one state and year, with or without attorney fees."""
    return fees.residential_defaults(
        *read_tables(spark, data_dir, "court_cases", "parties"), state, year, certainty
    )


def residential_default_funnel(
    spark: SparkSession, data_dir: str, *, certainty: float = CERTAINTY_THRESHOLD
) -> DataFrame:
    """Count evictions per state and year after each filter used to select high-confidence residential defaults."""
    return fees.residential_default_funnel(
        *read_tables(spark, data_dir, "court_cases", "parties"), certainty
    )


def certainty_threshold_sweep(
    spark: SparkSession,
    data_dir: str,
    *,
    percents: Sequence[int] = fees.CERTAINTY_PERCENTS,
) -> DataFrame:
    """Count the residential evictions retained per state at each certainty threshold, to help tune the threshold."""
    return fees.certainty_threshold_sweep(
        *read_tables(spark, data_dir, "court_cases", "parties"), percents
    )
