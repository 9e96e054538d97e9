"""Aggregate official court caseload reports and compare them with scraped case counts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from docketlake.functions.dates import try_make_date
from docketlake.functions.numbers import finite_decimal

# A reporting period such as '9/1/2018 - 8/31/2019'.
_PERIOD = (
    r"\A([0-9]{1,2})/([0-9]{1,2})/([0-9]{4}) - ([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})\z"
)


def county_period_totals(reports: DataFrame, counties: Sequence[str]) -> DataFrame:
    """Sum the cases added for each of ``counties`` in every period reported by any county, filling gaps with 0."""
    county = F.when(F.col("county").isin(*counties), F.col("county")).alias("county")
    totals = (
        reports.where(F.isnotnull("date_range"))
        .groupBy("date_range", county)
        .agg(_cases_added().alias("added"))
    )
    map_entry = F.when(F.col("county").isNotNull(), F.struct("county", "added"))
    periods = totals.groupBy("date_range").agg(
        F.map_from_entries(F.collect_list(map_entry)).alias("by_county")
    )
    return periods.withColumn(
        "county", F.explode(F.array_distinct(F.lit(list(counties))))
    ).select(
        "county",
        F.col("date_range").alias("timeframe"),
        F.coalesce(F.try_element_at("by_county", "county"), F.lit(0.0)).alias(
            "civil_cases"
        ),
    )


def scrape_coverage(reports: DataFrame, cases: DataFrame) -> DataFrame:
    """Compute the ratio of scraped to officially reported cases per county and reporting period.

    Periods may overlap. Each period's count is the difference between the county's cumulative filing counts at its
    boundaries, which avoids a range join between cases and periods.
    """
    county = F.upper(F.trim("county")).alias("county")
    totals = reports.groupBy("county", "date_range").agg(_cases_added().alias("added"))
    parsed = totals.select(
        county,
        _period_date(1).alias("period_start"),
        _period_date(4).alias("period_end"),
        "added",
    )
    periods = (
        parsed.dropna()
        .groupBy("county", "period_start", "period_end")
        .agg(F.sum("added").alias("reported"))
    )

    boundaries = F.array(
        F.struct(F.date_sub("period_start", 1).alias("day"), F.lit(-1).alias("sign")),
        F.struct(F.col("period_end").alias("day"), F.lit(1).alias("sign")),
    )
    daily_counts = (
        cases.groupBy("county", "date_filed")
        .count()
        .select(county, F.col("date_filed").alias("day"), "count")
    )
    timeline = periods.select("*", F.inline(boundaries)).unionByName(
        daily_counts.dropna(), allowMissingColumns=True
    )
    running_totals = timeline.withColumn(
        "so_far", F.sum("count").over(Window.partitionBy("county").orderBy("day"))
    )
    scraped_count = F.greatest(F.sum(F.col("sign") * F.col("so_far")), F.lit(0)).alias(
        "scraped"
    )
    period_counts = (
        running_totals.dropna(subset="sign")
        .groupBy(*periods.columns)
        .agg(scraped_count)
    )
    return period_counts.withColumn(
        "coverage", F.when(F.col("reported") > 0, F.col("scraped") / F.col("reported"))
    )


def _cases_added() -> Column:
    """Sum the ``added`` column, treating placeholders such as ``---`` and ``NR`` as zero."""
    return F.coalesce(F.sum(finite_decimal(F.col("added"))), F.lit(0.0))


def _period_date(first_group: int) -> Column:
    month, day, year = (
        F.regexp_extract("date_range", _PERIOD, first_group + n).try_cast("int")
        for n in range(3)
    )
    return try_make_date(year, month, day)
