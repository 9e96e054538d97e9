"""Year-over-year comparisons of each county's eviction filings.

All years are aligned to a single leap-year calendar by month and day. The input is already aggregated to one row per
county and day, so the cost scales with the number of counties and years, not with the number of filings.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from docketlake.operators.filings import COUNTY_KEY_COLUMNS

CALENDAR_YEAR = 2020
BASELINE = "avg"

_YEAR_KEYS = (*COUNTY_KEY_COLUMNS, "year", "is_prior")


def align_years(
    filing_counts: DataFrame, cutoff: date | None = None, include_dec31: bool = False
) -> DataFrame:
    """Return zero-filled counts per county, year and ``calendar_date``; ``is_prior`` flags all but the latest year.

    Every year in a county's export is included, even if it has no evictions. The calendar has 365 days, which
    excludes 31 December unless ``include_dec31`` is set. Filings after ``cutoff`` count as zero.
    """
    filing_date = F.col("filing_date")
    is_counted = (
        filing_date.isNotNull() if cutoff is None else filing_date <= F.lit(cutoff)
    )
    map_entry = F.struct(
        F.make_date(
            F.lit(CALENDAR_YEAR), F.month(filing_date), F.dayofmonth(filing_date)
        ),
        "filings",
    )
    county_years = (
        filing_counts.where(F.col("covered"))
        .groupBy(*COUNTY_KEY_COLUMNS, "year")
        .agg(
            F.map_from_entries(F.collect_list(F.when(is_counted, map_entry))).alias(
                "by_day"
            )
        )
        .withColumn(
            "is_prior",
            F.col("year") < F.max("year").over(Window.partitionBy(*COUNTY_KEY_COLUMNS)),
        )
    )
    last_day = date(CALENDAR_YEAR, 12, 31 if include_dec31 else 30)
    date_spine = county_years.withColumn(
        "calendar_date",
        F.explode(F.sequence(F.lit(date(CALENDAR_YEAR, 1, 1)), F.lit(last_day))),
    )
    filings = F.coalesce(F.try_element_at("by_day", "calendar_date"), F.lit(0))
    return date_spine.select(*_YEAR_KEYS, "calendar_date", filings.alias("filings"))


def prior_year_baseline(
    yearly: DataFrame, period_columns: Sequence[str], measures: Sequence[str]
) -> DataFrame:
    """Label each year as a ``series`` and add the ``avg`` series, the mean of prior years (null if there are none)."""
    series = F.explode(F.array(F.col("year").cast("string"), F.lit(BASELINE)))
    include_in_mean = (F.col("series") != BASELINE) | F.col("is_prior")
    means = [
        F.avg(F.when(include_in_mean, F.col(measure))).alias(measure)
        for measure in measures
    ]
    return (
        yearly.dropna(subset="year")
        .withColumn("series", series)
        .groupBy(*COUNTY_KEY_COLUMNS, "series", *period_columns)
        .agg(*means)
    )


def daily_series(aligned: DataFrame) -> DataFrame:
    """Return filing counts per county, series and day."""
    return prior_year_baseline(aligned, ["calendar_date"], ["filings"])


def monthly_rates(
    aligned: DataFrame, households: DataFrame, scale: int = 10_000
) -> DataFrame:
    """Return monthly filings per ``scale`` renter households. The baseline divides by mean prior-year households."""
    month_end = F.last_day("calendar_date").alias("month_end")
    monthly_totals = aligned.groupBy(*_YEAR_KEYS, month_end).agg(
        F.sum("filings").alias("filings")
    )
    with_households = monthly_totals.join(
        households, [*COUNTY_KEY_COLUMNS, "year"], "left"
    )
    series = prior_year_baseline(
        with_households, ["month_end"], ["filings", "renter_households"]
    )
    rate = F.try_divide(F.col("filings") * scale, F.col("renter_households"))
    return series.withColumn("rate", rate).drop("renter_households")


def slice_dates(aligned: DataFrame, first_date: date, last_date: date) -> DataFrame:
    """Filter to calendar dates between ``first_date`` and ``last_date``, inclusive."""
    if (
        not date(CALENDAR_YEAR, 1, 1)
        <= first_date
        <= last_date
        <= date(CALENDAR_YEAR, 12, 31)
    ):
        raise ValueError(
            f"{first_date} to {last_date} is not a window of the {CALENDAR_YEAR} calendar."
        )
    return aligned.where(F.col("calendar_date").between(first_date, last_date))


def weekly_counts(daily_counts: DataFrame, first_date: date) -> DataFrame:
    """Sum filings per series in seven-day buckets from ``first_date``; ``days`` identifies a partial last week."""
    week_start = F.date_sub(
        "calendar_date", F.datediff("calendar_date", F.lit(first_date)) % 7
    ).alias("week_start")
    weekly_totals = daily_counts.groupBy(*_YEAR_KEYS, week_start).agg(
        F.count("*").cast("int").alias("days"), F.sum("filings").alias("filings")
    )
    return prior_year_baseline(weekly_totals, ["week_start", "days"], ["filings"])


def cumulative_counts(aligned: DataFrame) -> DataFrame:
    """Return the year-to-date running total for each series."""
    running_total = F.sum("filings").over(
        Window.partitionBy(*COUNTY_KEY_COLUMNS, "year").orderBy("calendar_date")
    )
    return prior_year_baseline(
        aligned.withColumn("cumulative", running_total),
        ["calendar_date"],
        ["cumulative"],
    )


def pivot_series(
    series: DataFrame, period_column: str, measure: str, prefix: str = ""
) -> DataFrame:
    """Pivot for charting: one row per county and period, and one ``<prefix><series>`` column per series."""
    prefixed = series.withColumn("series", F.concat(F.lit(prefix), "series"))
    return (
        prefixed.groupBy(*COUNTY_KEY_COLUMNS, period_column)
        .pivot("series")
        .max(measure)
    )


def pivot_years(aligned: DataFrame, years: Sequence[int]) -> DataFrame:
    """Pivot to one row per county and day, with ``y<year>`` counts for ``years`` and the mean of all prior years."""
    counts = [
        F.max(F.when(F.col("year") == year, F.col("filings"))).alias(f"y{year}")
        for year in years
    ]
    prior_avg = F.avg(F.when(F.col("is_prior"), F.col("filings"))).alias("prior_avg")
    return aligned.groupBy(*COUNTY_KEY_COLUMNS, "calendar_date").agg(*counts, prior_avg)


def attach_counts(
    series: DataFrame, counts: DataFrame, keys: Sequence[str], column: str
) -> DataFrame:
    """Left join ``column`` from ``counts`` onto ``series``, filling nulls with 0. No rows are added or removed."""
    return series.join(counts.select(*keys, column), list(keys), "left").fillna(
        {column: 0}
    )
