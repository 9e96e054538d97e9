"""Jobs that aggregate county docket exports into eviction counts for charts and reconcile with official court totals.

The chart jobs also write ``uncounted_rows``, which lists states without a profile and evictions with invalid dates.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docketlake.operators import caseloads, filings, timeseries
from docketlake.operators.filings import COUNTY_KEY_COLUMNS, PROFILES, Profiles
from docketlake.sources.output import Output
from docketlake.sources.tables import BATCH_BYTES, read_table, read_tables
from docketlake.streaming.feed import TableFeed
from docketlake.streaming.filings import DailyFilingCounts
from docketlake.workspace import checkpoint, run_concurrently

WINDOW_START = date(2020, 2, 22)
WINDOW_END = date(2020, 4, 15)

VERIFIED_COUNTIES = (
    "Oskaminster",
    "Hesenwood",
    "Fort Bramevbrook",
    "Freyowcombe",
    "Sorolea",
    "Rudarmere",
    "Kesolmoor",
    "Embewold",
    "Brenithgarth",
)


def extract_filings(
    spark: SparkSession,
    data_dir: str,
    *,
    profiles: Profiles = PROFILES,
    output_dir: str | None = None,
) -> DataFrame:
    """Extract eviction filings, with their case IDs and dates, from the docket text."""
    dockets = read_table(spark, data_dir, "filings")
    dockets_without_profile = dockets.where(~F.col("state").isin(*profiles))
    output = Output.of(spark, "extract_filings", output_dir)
    output.export_csv(
        filings.uncounted_rows(
            filings.aggregate_dockets(dockets_without_profile, profiles)
        ),
        "uncounted_rows",
    )
    return filings.extract_filings(dockets, profiles).select(
        *COUNTY_KEY_COLUMNS, "case_id", "filing_date"
    )


def filter_courts(
    spark: SparkSession, data_dir: str, *, profiles: Profiles = PROFILES
) -> DataFrame:
    """Return docket rows of any case type from the states and courts covered by the eviction series."""
    return filings.filter_courts(read_table(spark, data_dir, "filings"), profiles)


def daily_filing_counts(
    spark: SparkSession,
    data_dir: str,
    *,
    cutoff: date | None = date(2020, 9, 30),
    profiles: Profiles = PROFILES,
) -> DataFrame:
    """Count eviction filings per county and day, up to a cutoff date."""
    return filings.daily_counts(
        filings.extract_filings(read_table(spark, data_dir, "filings"), profiles),
        cutoff,
    )


def daily_filings_stream(
    spark: SparkSession,
    data_dir: str,
    *,
    profiles: Profiles = PROFILES,
    batch_bytes: int = BATCH_BYTES,
    output_dir: str | None = None,
) -> DataFrame:
    """Stream filings, including all late-arriving rows, into daily county eviction counts and return the stored counts.

    Filings have no unique key, so removing or rewriting any table file (e.g. by compaction) triggers a full recount.
    """
    output = Output.of(spark, "daily_filings_stream", output_dir)
    feed = TableFeed(output, data_dir, "filings", batch_bytes, restart_on_removal=True)
    counter = DailyFilingCounts(output, profiles, feed.generation)
    feed.run(counter.start)
    return counter.counts()


def align_filing_years(
    spark: SparkSession,
    data_dir: str,
    *,
    years: Sequence[int] = (2016, 2017, 2018, 2019, 2020),
    cutoff: date | None = None,
    include_dec31: bool = False,
    profiles: Profiles = PROFILES,
) -> DataFrame:
    """Pivot each county's daily eviction counts to one column per year, plus the prior-year average."""
    filing_counts = filings.aggregate_dockets(
        read_table(spark, data_dir, "filings"), profiles
    )
    return timeseries.pivot_years(
        timeseries.align_years(filing_counts, cutoff, include_dec31), years
    )


def monthly_filing_rates(
    spark: SparkSession,
    data_dir: str,
    *,
    cutoff: date | None = None,
    include_dec31: bool = False,
    profiles: Profiles = PROFILES,
    output_dir: str | None = None,
) -> DataFrame:
    """Compute monthly eviction filings per 10,000 renter households by county and year, plus the prior-year average."""
    output = Output.of(spark, "monthly_filing_rates", output_dir)
    filing_counts = _load_filing_counts(spark, data_dir, profiles)
    aligned = timeseries.align_years(filing_counts, cutoff, include_dec31)
    rates = checkpoint(
        timeseries.monthly_rates(aligned, read_table(spark, data_dir, "households"))
    )
    _write_chart(
        output,
        "monthly",
        timeseries.pivot_series(rates, "month_end", "rate"),
        filing_counts,
    )
    return rates


def cumulative_filings(
    spark: SparkSession,
    data_dir: str,
    *,
    cutoff: date | None = None,
    include_dec31: bool = False,
    profiles: Profiles = PROFILES,
    output_dir: str | None = None,
) -> DataFrame:
    """Compute year-to-date running totals of eviction filings by county and year, plus the prior-year average."""
    output = Output.of(spark, "cumulative_filings", output_dir)
    filing_counts = _load_filing_counts(spark, data_dir, profiles)
    running_totals = checkpoint(
        timeseries.cumulative_counts(
            timeseries.align_years(filing_counts, cutoff, include_dec31)
        )
    )
    chart = timeseries.pivot_series(
        running_totals, "calendar_date", "cumulative", prefix="cumulative_"
    )
    _write_chart(output, "cumulative", chart, filing_counts)
    return running_totals


def weekly_filing_counts(
    spark: SparkSession,
    data_dir: str,
    *,
    first_date: date = WINDOW_START,
    last_date: date = WINDOW_END,
    cutoff: date | None = None,
    include_dec31: bool = False,
    profiles: Profiles = PROFILES,
    output_dir: str | None = None,
) -> DataFrame:
    """Compare each county's weekly eviction filings in a date range across years, and write the daily counts."""
    output = Output.of(spark, "weekly_filing_counts", output_dir)
    filing_counts = _load_filing_counts(spark, data_dir, profiles)
    aligned = checkpoint(
        _align_date_window(filing_counts, first_date, last_date, cutoff, include_dec31)
    )
    daily_series = timeseries.daily_series(aligned)
    _write_chart(
        output,
        "daily",
        timeseries.pivot_series(daily_series, "calendar_date", "filings"),
        filing_counts,
    )
    return timeseries.weekly_counts(aligned, first_date)


def daily_filing_window(
    spark: SparkSession,
    data_dir: str,
    *,
    first_date: date = WINDOW_START,
    last_date: date = WINDOW_END,
    cutoff: date | None = None,
    include_dec31: bool = False,
    profiles: Profiles = PROFILES,
) -> DataFrame:
    """Count daily eviction filings in a date range by county and year, plus the prior-year average."""
    filing_counts = filings.aggregate_dockets(
        read_table(spark, data_dir, "filings"), profiles
    )
    return timeseries.daily_series(
        _align_date_window(filing_counts, first_date, last_date, cutoff, include_dec31)
    )


def daily_filings_with_dispositions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each county's daily eviction filing counts, left joined to its disposition counts for the same dates."""
    evictions = read_table(spark, data_dir, "court_cases").where(
        (F.col("clean_case_type") == "eviction") & F.isnotnull("county")
    )

    def count_by_day(event: str) -> DataFrame:
        event_date = F.col(f"date_{event}")
        return (
            evictions.where(event_date.isNotNull())
            .groupBy(*COUNTY_KEY_COLUMNS, event_date.alias("court_date"))
            .agg(F.count("*").alias(event))
        )

    return timeseries.attach_counts(
        count_by_day("filed"),
        count_by_day("disposed"),
        [*COUNTY_KEY_COLUMNS, "court_date"],
        "disposed",
    )


def posting_lag(
    spark: SparkSession, data_dir: str, *, load_weekday: str = "Thu"
) -> DataFrame:
    """Measure each county court's posting lag and how many cases miss the next weekly delivery as a result."""
    return filings.posting_lag(read_table(spark, data_dir, "filings"), load_weekday)


def county_period_totals(
    spark: SparkSession,
    data_dir: str,
    *,
    counties: Sequence[str] = VERIFIED_COUNTIES,
    output_dir: str | None = None,
) -> DataFrame:
    """Return the official totals of new civil cases for ``counties`` per reporting period, and write them as CSV."""
    totals = caseloads.county_period_totals(
        read_table(spark, data_dir, "court_reports"), counties
    )
    return Output.of(spark, "county_period_totals", output_dir).deliver(
        totals, "totals", order=["county", "timeframe"]
    )


def verify_scrape_coverage(
    spark: SparkSession, data_dir: str, *, state: str = "TX"
) -> DataFrame:
    """Reconcile the reporting state's scraped case counts with its official court totals, per county and period."""
    reports, cases = read_tables(spark, data_dir, "court_reports", "court_cases")
    return caseloads.scrape_coverage(reports, cases.where(F.col("state") == state))


def _load_filing_counts(
    spark: SparkSession, data_dir: str, profiles: Profiles
) -> DataFrame:
    """Aggregate the dockets and checkpoint the result, so a chart job scans the docket text only once."""
    return checkpoint(
        filings.aggregate_dockets(read_table(spark, data_dir, "filings"), profiles)
    )


def _align_date_window(
    filing_counts: DataFrame,
    first_date: date,
    last_date: date,
    cutoff: date | None,
    include_dec31: bool,
) -> DataFrame:
    return timeseries.slice_dates(
        timeseries.align_years(filing_counts, cutoff, include_dec31),
        first_date,
        last_date,
    )


def _write_chart(
    output: Output, name: str, chart: DataFrame, filing_counts: DataFrame
) -> None:
    """Write a chart table as one file per county, along with the ``uncounted_rows`` report of excluded rows."""
    period_column = chart.columns[len(COUNTY_KEY_COLUMNS)]
    run_concurrently(
        output.spark,
        [
            lambda: output.export_csv(
                chart,
                name,
                order=[period_column],
                folder_per=COUNTY_KEY_COLUMNS,
                small_folders=True,
            ),
            lambda: output.export_csv(
                filings.uncounted_rows(filing_counts), "uncounted_rows"
            ),
        ],
    )
