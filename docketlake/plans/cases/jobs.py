"""Case-level jobs. ``court_cases`` has one row per case; ``raw_cases`` has the case details from each scrape."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from docketlake.operators import cases, estimates
from docketlake.operators.evictions import REPORT_YEARS, Years
from docketlake.sources.output import Output
from docketlake.sources.tables import read_table, read_tables


def dedupe_cases(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Store the latest scrape of each case, with its nested details and scrape count."""
    latest_scrapes = cases.dedupe_cases(read_table(spark, data_dir, "raw_cases"))
    return Output.of(spark, "dedupe_cases", output_dir).store(latest_scrapes, "cases")


def derive_case_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive each case's closed status, legal representation per side, and days to judgment and to a writ."""
    return _load_case_facts(spark, data_dir).select(
        "case_key",
        "closed",
        "any_plaintiff_represented",
        "any_defendant_represented",
        "filing_to_judgment",
        "days_disposition_to_writ",
    )


def representation_by_state(
    spark: SparkSession, data_dir: str, *, years: Years = REPORT_YEARS
) -> DataFrame:
    """Compare representation, default judgments and case duration across states and case types."""
    return cases.representation_by_state(_load_case_facts(spark, data_dir), years)


def rescrape_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Diff consecutive scrapes of each case to help evaluate the rescrape intervals."""
    return cases.diff_consecutive_scrapes(read_table(spark, data_dir, "raw_cases"))


def rescrape_queue(
    spark: SparkSession,
    data_dir: str,
    *,
    run_date: date = date(2023, 6, 29),
    stale_after_days: int = 7,
) -> DataFrame:
    """List the open evictions to rescrape before the weekly delivery, stalest first within each county."""
    return cases.build_rescrape_queue(
        *read_tables(spark, data_dir, "court_cases", "raw_cases"),
        run_date,
        stale_after_days,
    )


def approx_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quantiles of claim amounts per state and case type."""
    return estimates.amount_quantiles(read_table(spark, data_dir, "court_cases"))


def _load_case_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    return cases.derive_case_facts(
        *read_tables(spark, data_dir, "court_cases", "parties", "raw_cases")
    )
