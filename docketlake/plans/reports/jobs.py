"""Reports on legal representation and its effect on case outcomes, built from the ``evictions`` table.

Each job covers one ``county`` or all counties, and counts the cases closed in ``years`` unless stated otherwise.
"""

from __future__ import annotations

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docketlake.operators import evictions, memo, representation
from docketlake.operators.evictions import REPORT_YEARS, Years
from docketlake.operators.relations import union_all
from docketlake.sources.output import Output
from docketlake.sources.tables import read_table
from docketlake.workspace import checkpoint, run_concurrently


def enrich_evictions(
    spark: SparkSession, data_dir: str, *, years: Years = REPORT_YEARS
) -> DataFrame:
    """Derive each eviction's total amount, date parts, representation class, normalized judgment and cohort flags."""
    return evictions.flag_cohorts(
        _load_enriched_evictions(spark, data_dir), years
    ).select(
        *("surrogate_key", "county", "principal_plus_other"),
        *(
            "year_filed",
            "month_filed",
            "year_disposed",
            "month_disposed",
            "representation",
            "judgment",
        ),
        *("in_filed", "in_disposed", "in_closed", "in_writs"),
    )


def representation_report(
    spark: SparkSession,
    data_dir: str,
    *,
    county: str | None = None,
    years: Years = REPORT_YEARS,
    run_date: date | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Return the formatted cells of the representation memo's five tables.

    Also exports the headline metrics, transposed shares, chart data and two supplementary tables to a dated folder.
    """
    closed_cases = checkpoint(
        representation.aggregate_weighted_cases(
            _load_closed_evictions(spark, data_dir, county, years)
        )
    )
    attachments = {
        "representation_headline": representation.representation_headline(closed_cases),
        "representation_shares_wide": representation.representation_shares_wide(
            closed_cases
        ),
        "yearly_representation_long": representation.yearly_representation_long(
            closed_cases
        ),
        "writ_time_by_year_and_representation": representation.writ_time_by_year_and_representation(
            closed_cases
        ),
        "writ_time_quartiles": representation.writ_time_quartiles(closed_cases),
    }
    output = _get_dated_output(spark, "representation_report", run_date, output_dir)
    export_tasks = [
        partial(output.export_csv, table, name, order=table.columns[:2])
        for name, table in attachments.items()
    ]
    cells, *_ = run_concurrently(
        spark,
        [lambda: checkpoint(memo.representation_cells(closed_cases)), *export_tasks],
    )
    return cells.withColumnRenamed("table_name", "section")


def full_eviction_report(
    spark: SparkSession,
    data_dir: str,
    *,
    county: str | None = None,
    years: Years = REPORT_YEARS,
    run_date: date | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Build the full formatted eviction report: Filings, Representation, Outcomes and Financials.

    Returns one row per county, section, table, row and measure, and exports one CSV file per county to a dated folder.
    """
    filed_cases = evictions.select_cohort(
        _load_enriched_evictions(spark, data_dir), "filed", county, years
    )
    closed_cases = _load_closed_evictions(spark, data_dir, county, years)
    section_builders = {
        "Filings": lambda: memo.filing_cells(filed_cases),
        "Representation": lambda: memo.representation_cells(
            checkpoint(representation.aggregate_weighted_cases(closed_cases))
        ),
        "Outcomes": lambda: memo.outcome_cells(closed_cases),
        "Financials": lambda: memo.financial_cells(closed_cases),
    }

    def build_section(title: str) -> DataFrame:
        return checkpoint(section_builders[title]()).withColumn("section", F.lit(title))

    key_columns = ["county", "section", "table_name", "row_label", "measure"]
    report = union_all(
        run_concurrently(
            spark, [partial(build_section, title) for title in section_builders]
        )
    ).select(*key_columns, "cell")
    output = _get_dated_output(spark, "full_eviction_report", run_date, output_dir)
    output.export_csv(
        report, "report", order=key_columns, folder_per=["county"], small_folders=True
    )
    return report


def representation_headline(
    spark: SparkSession,
    data_dir: str,
    *,
    county: str | None = None,
    years: Years = REPORT_YEARS,
) -> DataFrame:
    """Compute headline landlord and tenant representation metrics for each county."""
    return representation.representation_headline(
        _load_closed_evictions(spark, data_dir, county, years)
    )


def representation_shares(
    spark: SparkSession,
    data_dir: str,
    *,
    county: str | None = None,
    years: Years = REPORT_YEARS,
) -> DataFrame:
    """Rank each county's representation classes by their share of closed evictions."""
    return representation.representation_shares(
        _load_closed_evictions(spark, data_dir, county, years)
    )


def representation_shares_wide(
    spark: SparkSession,
    data_dir: str,
    *,
    county: str | None = None,
    years: Years = REPORT_YEARS,
) -> DataFrame:
    """Pivot the shares to the memo layout: a ``cases`` and a ``percent`` row per county, and a column per class."""
    return representation.representation_shares_wide(
        _load_closed_evictions(spark, data_dir, county, years)
    )


def yearly_representation(
    spark: SparkSession,
    data_dir: str,
    *,
    county: str | None = None,
    years: Years = REPORT_YEARS,
) -> DataFrame:
    """Compute landlord and tenant representation counts and rates per county and year, with a total row."""
    return representation.yearly_representation_total(
        _load_closed_evictions(spark, data_dir, county, years)
    )


def yearly_representation_long(
    spark: SparkSession,
    data_dir: str,
    *,
    county: str | None = None,
    years: Years = REPORT_YEARS,
) -> DataFrame:
    """Return yearly representation rates in long format for charting, one row per county, year and side."""
    return representation.yearly_representation_long(
        _load_closed_evictions(spark, data_dir, county, years)
    )


def duration_by_representation(
    spark: SparkSession,
    data_dir: str,
    *,
    county: str | None = None,
    years: Years = REPORT_YEARS,
) -> DataFrame:
    """Summarize the duration of closed evictions by county and representation class."""
    return representation.duration_by_representation(
        _load_closed_evictions(spark, data_dir, county, years)
    )


def writ_time_by_representation(
    spark: SparkSession,
    data_dir: str,
    *,
    county: str | None = None,
    years: Years = REPORT_YEARS,
) -> DataFrame:
    """Summarize days from case closure to writ of eviction by class, including empty classes and a total."""
    return representation.writ_time_by_representation(
        _load_closed_evictions(spark, data_dir, county, years)
    )


def writ_time_by_year(
    spark: SparkSession,
    data_dir: str,
    *,
    county: str | None = None,
    years: Years = REPORT_YEARS,
) -> DataFrame:
    """Summarize days from case closure to writ of eviction by county and year, with a total."""
    return representation.writ_time_by_year(
        _load_closed_evictions(spark, data_dir, county, years)
    )


def writ_time_by_year_and_representation(
    spark: SparkSession,
    data_dir: str,
    *,
    county: str | None = None,
    years: Years = REPORT_YEARS,
    run_date: date | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Summarize days to writ by county, year and class, and export the result as CSV to a dated folder."""
    writ_times = representation.writ_time_by_year_and_representation(
        _load_closed_evictions(spark, data_dir, county, years)
    )
    output = _get_dated_output(
        spark, "writ_time_by_year_and_representation", run_date, output_dir
    )
    return output.deliver(
        writ_times, "writ_times", order=["county", "year_disposed", "place"]
    )


def writ_time_quartiles(
    spark: SparkSession,
    data_dir: str,
    *,
    county: str | None = None,
    years: Years = REPORT_YEARS,
    run_date: date | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Compute exact quartiles of days to writ per county and year, and export them as CSV to a dated folder."""
    quartiles = representation.writ_time_quartiles(
        _load_closed_evictions(spark, data_dir, county, years)
    )
    output = _get_dated_output(spark, "writ_time_quartiles", run_date, output_dir)
    return output.deliver(quartiles, "quartiles", order=["county", "year_disposed"])


def judgment_mix(
    spark: SparkSession,
    data_dir: str,
    *,
    county: str | None = None,
    years: Years = representation.JUDGMENT_YEARS,
) -> DataFrame:
    """Compute the distribution of judgments per representation class for decided cases filed in ``years``."""
    cases = evictions.select_county(_load_enriched_evictions(spark, data_dir), county)
    return representation.judgment_mix(representation.with_unit_weight(cases), years)


def judgment_amounts_by_year(
    spark: SparkSession,
    data_dir: str,
    *,
    county: str | None = None,
    years: Years = REPORT_YEARS,
) -> DataFrame:
    """Summarize the amounts owed in closed evictions by county and year."""
    return representation.judgment_amounts(
        _load_closed_evictions(spark, data_dir, county, years),
        ["county", "year_disposed"],
    )


def _load_enriched_evictions(spark: SparkSession, data_dir: str) -> DataFrame:
    return evictions.enrich_cases(read_table(spark, data_dir, "evictions"))


def _load_closed_evictions(
    spark: SparkSession, data_dir: str, county: str | None, years: Years
) -> DataFrame:
    return representation.with_unit_weight(
        evictions.select_cohort(
            _load_enriched_evictions(spark, data_dir), "closed", county, years
        )
    )


def _get_dated_output(
    spark: SparkSession, job: str, run_date: date | None, output_dir: str | None
) -> Output:
    return Output.of(spark, job, output_dir) / (run_date or date.today()).isoformat()
