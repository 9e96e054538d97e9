"""Legal representation rates for landlords and tenants, and their relation to case duration and outcome.

The operators take weighted cases, where ``weight`` is the number of cases a row represents. ``with_unit_weight``
sets it to one, and ``aggregate_weighted_cases`` pre-aggregates cases so that many reports can share one scan.
Exact quantiles of durations keep one counter per distinct day count, regardless of a county's case volume.
Window functions run only on aggregated rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from docketlake.functions.dates import in_years
from docketlake.functions.numbers import percent, thousandths
from docketlake.operators.evictions import REPRESENTATION_CLASSES, Years, has_writ
from docketlake.operators.ordering import exact_median
from docketlake.operators.relations import join_null_safe

TOTAL = "Total"
JUDGMENT_YEARS = Years(2016, 2022)
QUARTILES = (0, 25, 50, 75, 100)

_GROUPING_COLUMNS = (
    "county",
    "year_disposed",
    "any_plaintiff_represented",
    "any_defendant_represented",
    "representation",
    "filing_to_judgment",
    "days_disposition_to_writ",
)


def with_unit_weight(cases: DataFrame) -> DataFrame:
    """Add a ``weight`` of one to each case."""
    return cases.withColumn("weight", F.lit(1).cast("long"))


def aggregate_weighted_cases(cases: DataFrame) -> DataFrame:
    """Group cases by the columns the representation reports use, with the case count as ``weight``."""
    return cases.groupBy(*_GROUPING_COLUMNS).agg(F.count("*").alias("weight"))


def representation_headline(closed: DataFrame) -> DataFrame:
    """Return case counts and percentages per county for each represented side and representation class."""
    landlord = F.col("any_plaintiff_represented")
    tenant = F.col("any_defendant_represented")
    conditions = {
        "landlord": landlord,
        "tenant": tenant,
        "both": landlord & tenant,
        "neither": ~landlord & ~tenant,
        "plaintiff_only": landlord & ~tenant,
        "defendant_only": ~landlord & tenant,
    }
    measures = [F.sum("weight").alias("closed_cases")]
    for name, condition in conditions.items():
        measures.append(_cases(condition).alias(f"{name}_cases"))
        measures.append(
            percent(_cases(condition), F.sum("weight")).alias(f"{name}_percent")
        )
    return closed.groupBy("county").agg(*measures)


def representation_shares(closed: DataFrame) -> DataFrame:
    """Return the case count, percentage and rank of each representation class within its county."""
    counts = closed.groupBy("county", "representation").agg(
        F.sum("weight").alias("cases")
    )
    county_total = F.sum("cases").over(Window.partitionBy("county"))
    return counts.withColumns(
        {
            "percent": percent(F.col("cases"), county_total),
            "place": _place("cases", "county"),
        }
    )


def representation_shares_wide(closed: DataFrame) -> DataFrame:
    """Pivot ``representation_shares`` to one column per class, with a ``cases`` and a ``percent`` row per county."""
    shares = representation_shares(closed)
    unpivoted = shares.unpivot(
        ["county", "representation"], ["cases", "percent"], "measure", "value"
    )
    classes = list(REPRESENTATION_CLASSES.values())
    pivoted = (
        unpivoted.groupBy("county", "measure")
        .pivot("representation", [*classes, None])
        .sum("value")
        .fillna(0)
    )
    class_columns = [label.lower().replace(" ", "_") for label in classes]
    return pivoted.toDF("county", "measure", *class_columns, "representation_unknown")


def yearly_representation(closed: DataFrame) -> DataFrame:
    """Return landlord and tenant representation counts and rates per county and year."""
    return closed.groupBy("county", "year_disposed").agg(*_representation_measures())


def yearly_representation_total(closed: DataFrame) -> DataFrame:
    """Return ``yearly_representation`` plus a ``Total`` row per county, with its rates computed from total counts."""
    return _by_year_with_total(closed, _representation_measures())


def yearly_representation_long(closed: DataFrame) -> DataFrame:
    """Unpivot ``yearly_representation`` to one row per county, year and party type for charting."""
    rate_columns = [
        F.col("landlord_rep_rate").alias("Landlord"),
        F.col("tenant_rep_rate").alias("Tenant"),
    ]
    yearly = yearly_representation(closed)
    return yearly.unpivot(
        ["county", "year_disposed"], rate_columns, "party_type", "percent_represented"
    )


def duration_by_representation(closed: DataFrame) -> DataFrame:
    """Summarize days from filing to judgment per county and representation class."""
    durations = closed.groupBy("county", "representation").agg(
        *_duration_measures(F.col("filing_to_judgment"), "cases")
    )
    return durations.withColumn("place", _place("cases", "county"))


def writ_time_by_representation(closed: DataFrame) -> DataFrame:
    """Summarize days to writ per county, in total and for all four representation classes, including empty ones.

    Cases with an unknown class are included in the total and get their own row only if they have writs.
    """
    label = F.when(F.grouping("representation") == 1, TOTAL).otherwise(
        F.col("representation")
    )
    row = F.struct(label.alias("representation"), *_writ_measures())
    grouped = closed.groupingSets(
        [["county", "representation"], ["county"]], "county", "representation"
    )
    by_county = (
        grouped.agg(row.alias("row"))
        .groupBy("county")
        .agg(F.collect_list("row").alias("rows"))
    )

    missing_classes = F.array_except(
        F.lit(list(REPRESENTATION_CLASSES.values())), F.col("rows.representation")
    )
    empty_measures = [
        F.lit(0).alias("writs"),
        F.lit(None).alias("median_days"),
        F.lit(None).alias("mean_days"),
    ]
    default_rows = F.transform(
        missing_classes,
        lambda name: F.struct(name.alias("representation"), *empty_measures),
    )
    all_classes = by_county.select("county", F.inline(F.concat("rows", default_rows)))
    return all_classes.where(F.col("representation").isNotNull() | (F.col("writs") > 0))


def writ_time_by_year(closed: DataFrame) -> DataFrame:
    """Summarize days to writ per county and year, with a total row per county."""
    return _by_year_with_total(closed.where(has_writ()), _writ_measures())


def writ_time_by_year_and_representation(closed: DataFrame) -> DataFrame:
    """Summarize days to writ per county, year and class, ranked by writ count within each county and year."""
    durations = (
        closed.where(has_writ())
        .groupBy("county", "year_disposed", "representation")
        .agg(*_writ_measures())
    )
    return durations.withColumn("place", _place("writs", "county", "year_disposed"))


def writ_time_quartiles(closed: DataFrame) -> DataFrame:
    """Compute exact, linearly interpolated quartiles of days to writ per county and year."""
    quartiles = F.percentile(
        "days_disposition_to_writ", [pct / 100 for pct in QUARTILES], F.col("weight")
    )
    columns = [quartiles[index].alias(f"q{pct}") for index, pct in enumerate(QUARTILES)]
    return closed.where(has_writ()).groupBy("county", "year_disposed").agg(*columns)


def judgment_mix(cases: DataFrame, years: Years = JUDGMENT_YEARS) -> DataFrame:
    """Compute the distribution of judgments per county and class, for disposed cases filed in ``years``.

    ``judgment_rank`` ranks a county's judgments by mean rate across classes, so all its charts use the same order.
    """
    disposed = cases.where(in_years(F.col("date_filed"), *years)).dropna(
        subset=["date_disposed", "representation"]
    )
    counts = disposed.groupBy("county", "representation", "judgment").agg(
        F.sum("weight").alias("cases")
    )
    class_total = F.sum("cases").over(Window.partitionBy("county", "representation"))
    shares = counts.repartition("county").withColumn(
        "share", thousandths(F.col("cases"), class_total)
    )
    with_mean_share = shares.withColumn(
        "mean_share", F.avg("share").over(Window.partitionBy("county", "judgment"))
    )
    rank_window = Window.partitionBy("county").orderBy(F.desc("mean_share"), "judgment")
    return with_mean_share.select(
        *counts.columns,
        (F.col("share") / 1000).alias("rate"),
        (F.col("share") / 10).alias("percents"),
        F.dense_rank().over(rank_window).alias("judgment_rank"),
    )


def judgment_amounts(closed: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute the total, mean and exact median amount awarded per group. Expects one unweighted row per case."""
    amount_column = "principal_plus_other"
    totals = closed.groupBy(*keys).agg(
        F.count("*").alias("cases"),
        F.count(amount_column).alias("cases_with_amount"),
        F.sum(amount_column).alias("total_amount"),
        F.avg(amount_column).alias("mean_amount"),
    )
    return join_null_safe(
        totals, exact_median(closed, keys, amount_column, "median_amount"), keys, "left"
    )


def _cases(condition: Column) -> Column:
    return F.sum(F.when(condition, F.col("weight")).otherwise(0))


def _place(count_column: str, *keys: str) -> Column:
    return F.row_number().over(
        Window.partitionBy(*keys).orderBy(
            F.desc(count_column), F.asc_nulls_last("representation")
        )
    )


def _representation_measures() -> list[Column]:
    dispositions = F.sum("weight")
    landlords = _cases(F.col("any_plaintiff_represented"))
    tenants = _cases(F.col("any_defendant_represented"))
    return [
        dispositions.alias("dispositions"),
        landlords.alias("landlords_represented"),
        tenants.alias("tenants_represented"),
        percent(landlords, dispositions).alias("landlord_rep_rate"),
        percent(tenants, dispositions).alias("tenant_rep_rate"),
    ]


def _duration_measures(days: Column, count_alias: str) -> list[Column]:
    case_count = _cases(days.isNotNull())
    return [
        case_count.alias(count_alias),
        F.percentile(days, 0.5, F.col("weight")).alias("median_days"),
        F.try_divide(F.sum(days * F.col("weight")), case_count).alias("mean_days"),
    ]


def _writ_measures() -> list[Column]:
    return _duration_measures(
        F.when(has_writ(), F.col("days_disposition_to_writ")), "writs"
    )


def _by_year_with_total(cases: DataFrame, measures: Sequence[Column]) -> DataFrame:
    aggregated = cases.groupingSets(
        [["county", "year_disposed"], ["county"]], "county", "year_disposed"
    ).agg(*measures)
    return aggregated.withColumn(
        "year_disposed", F.coalesce(F.col("year_disposed").cast("string"), F.lit(TOTAL))
    )
