"""Format report tables as display text, one row per cell, for use in a document template."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from docketlake.functions.numbers import percent
from docketlake.functions.text import (
    format_days,
    format_dollars,
    format_percent,
    recode,
)
from docketlake.operators import representation
from docketlake.operators.evictions import has_writ
from docketlake.operators.relations import union_all
from docketlake.operators.representation import TOTAL

UNKNOWN_CLASS = "NA"
MISSING_VALUE_TEXT = "n/a"


def representation_cells(closed_cases: DataFrame) -> DataFrame:
    """Build the cells of the five legal representation tables from weighted closed cases."""
    share_cells = {
        "cases": _count("cases"),
        "percent": format_percent(F.col("percent")),
    }
    yearly_cells = {
        name: _count(name)
        for name in ("dispositions", "landlords_represented", "tenants_represented")
    }
    yearly_cells |= {
        name: format_percent(F.col(name))
        for name in ("landlord_rep_rate", "tenant_rep_rate")
    }
    tables = [
        ("shares", representation.representation_shares, "representation", share_cells),
        (
            "duration",
            representation.duration_by_representation,
            "representation",
            _format_day_columns("cases"),
        ),
        (
            "writ_class",
            representation.writ_time_by_representation,
            "representation",
            _format_day_columns("writs"),
        ),
        (
            "writ_year",
            representation.writ_time_by_year,
            "year_disposed",
            _format_day_columns("writs"),
        ),
        (
            "yearly",
            representation.yearly_representation_total,
            "year_disposed",
            yearly_cells,
        ),
    ]
    return union_all(
        _unpivot_to_cells(build(closed_cases), name, label_col, cells)
        for name, build, label_col, cells in tables
    )


def filing_cells(filings: DataFrame) -> DataFrame:
    """Build the cells for eviction filing counts and open case counts, by year and by calendar month."""
    counts = filings.groupBy("county", "year_filed", "month_filed").agg(
        F.count("*").alias("filings"),
        F.count_if(F.isnull("date_disposed")).alias("still_open"),
    )
    cells = {
        "filings": _count("filings"),
        "percent": _share_of_county("filings"),
        "still_open": _count("still_open"),
    }
    return union_all(
        _unpivot_to_cells(
            _sum_with_total(counts, label_col, ["filings", "still_open"]),
            name,
            label_col,
            cells,
        )
        for name, label_col in (("by_year", "year_filed"), ("by_month", "month_filed"))
    )


def outcome_cells(closed_cases: DataFrame) -> DataFrame:
    """Build the cells for closed case outcomes and writ rates, by judgment, year and representation class."""
    label_cols = {
        "by_judgment": "judgment",
        "by_year": "year_disposed",
        "by_representation": "representation",
    }
    counts = closed_cases.groupBy("county", *label_cols.values()).agg(
        F.count("*").alias("cases"), F.count_if(has_writ()).alias("writs")
    )
    cells = {
        "cases": _count("cases"),
        "percent": _share_of_county("cases"),
        "writs": _count("writs"),
        "writ_rate": format_percent(percent(F.col("writs"), F.col("cases"))),
    }
    return union_all(
        _unpivot_to_cells(
            _sum_with_total(counts, label_col, ["cases", "writs"]),
            name,
            label_col,
            cells,
        )
        for name, label_col in label_cols.items()
    )


def financial_cells(closed_cases: DataFrame) -> DataFrame:
    """Build the cells for the judgment amounts of closed cases, per year and in total."""
    periods = closed_cases.withColumn(
        "period",
        F.explode(F.array(F.col("year_disposed").cast("string"), F.lit(TOTAL))),
    )
    cells = {name: _count(name) for name in ("cases", "cases_with_amount")}
    cells |= {
        name: format_dollars(F.col(name))
        for name in ("total_amount", "mean_amount", "median_amount")
    }
    return _unpivot_to_cells(
        representation.judgment_amounts(periods, ["county", "period"]),
        "by_year",
        "period",
        cells,
    )


def _unpivot_to_cells(
    table: DataFrame, table_name: str, label_col: str, cells: Mapping[str, Column]
) -> DataFrame:
    """Unpivot a table into ``county, table_name, row_label, measure, cell`` rows."""
    labeled = table.withColumn(
        "row_label", F.coalesce(F.col(label_col), F.lit(UNKNOWN_CLASS))
    )
    cell_exprs = [
        F.coalesce(cell, F.lit(MISSING_VALUE_TEXT)).alias(measure)
        for measure, cell in cells.items()
    ]
    formatted = labeled.select(
        "county", F.lit(table_name).alias("table_name"), "row_label", *cell_exprs
    )
    return formatted.unpivot(
        ["county", "table_name", "row_label"], list(cells), "measure", "cell"
    )


def _sum_with_total(
    counts: DataFrame, label_col: str, measures: list[str]
) -> DataFrame:
    # Court data may contain the total row's label as a value, so quote it to avoid a collision.
    escaped_label = recode(F.col(label_col).cast("string"), {TOTAL: f"'{TOTAL}'"})
    row_label = F.when(F.grouping(label_col) == 1, TOTAL).otherwise(escaped_label)
    sums = counts.groupingSets(
        [["county", label_col], ["county"]], "county", label_col
    ).agg(
        row_label.alias("_text"),
        *(F.sum(measure).alias(measure) for measure in measures),
    )
    return sums.select("county", F.col("_text").alias(label_col), *measures)


def _share_of_county(count_col: str) -> Column:
    """Format a count as a percentage of its county's total row, which holds the maximum count."""
    return format_percent(
        percent(F.col(count_col), F.max(count_col).over(Window.partitionBy("county")))
    )


def _count(count_col: str) -> Column:
    return F.col(count_col).cast("string")


def _format_day_columns(count_col: str) -> dict[str, Column]:
    """Format durations, rounding means and total-row medians to whole days; other medians keep half days."""
    median = F.when(F.col("row_label") == TOTAL, F.bround("median_days")).otherwise(
        F.col("median_days")
    )
    return {
        count_col: _count(count_col),
        "median_days": format_days(median),
        "mean_days": format_days(F.bround("mean_days")),
    }
