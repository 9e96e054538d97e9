"""Telling residential from commercial evictions, and finding the attorney fees charged in default judgments."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docketlake.functions.dates import in_years
from docketlake.functions.numbers import parse_money
from docketlake.operators.ordering import exact_median
from docketlake.operators.relations import join_null_safe, prepare_lookup_table
from docketlake.workspace import checkpoint

CERTAINTY_THRESHOLD = 0.9
CERTAINTY_PERCENTS = (50, 60, 70, 80, 85, 90, 95, 99)

# Values that denote a default judgment in the standardized table and in raw hearing results.
DEFAULT_DISPOSITION = "default judgment"
DEFAULT_HEARING_RESULT = "Default Judgment"

_DEFENDANT_LISTS = {
    "defendants": "party_name",
    "party_labels": "party_label",
    "party_label_scores": "party_label_score",
}


def classify_evictions(
    parties: DataFrame, threshold: float = CERTAINTY_THRESHOLD
) -> DataFrame:
    """Classify each case that has defendants by eviction type and certainty.

    A case is commercial if any defendant is an entity, and uncertain if any label score is below ``threshold``.
    """
    return _aggregate_defendant_labels(parties).select(
        "case_key",
        F.when(F.col("has_entity"), "commercial")
        .otherwise("non-commercial")
        .alias("eviction_type"),
        F.when(_is_certain(threshold), "certain")
        .otherwise("uncertain")
        .alias("eviction_type_certainty"),
    )


def collect_defendants(parties: DataFrame) -> DataFrame:
    """Collect each case's defendant names, labels and scores into three parallel arrays in docket order.

    Rows are collected as structs to preserve nulls. An is-null flag before each field makes its nulls sort last.
    """
    fields = []
    for column in ("ordinality_in_party_type", *_DEFENDANT_LISTS.values()):
        fields += [F.isnull(column).alias(f"no_{column}"), F.col(column)]
    sorted_rows = F.sort_array(F.collect_list(F.struct(*fields)))
    grouped = (
        _filter_defendants(parties).groupBy("case_key").agg(sorted_rows.alias("rows"))
    )
    return grouped.select(
        "case_key",
        *(F.col("rows")[field].alias(name) for name, field in _DEFENDANT_LISTS.items()),
    )


def residential_defaults(
    cases: DataFrame,
    parties: DataFrame,
    state: str,
    year: int,
    threshold: float = CERTAINTY_THRESHOLD,
) -> DataFrame:
    """Return residential default-judgment evictions for ``state`` and ``year`` that meet the certainty ``threshold``."""
    default_cases = _filter_default_judgments(cases, state, year)
    return _filter_residential(
        default_cases,
        parties.join(_select_case_keys(default_cases), "case_key", "left_semi"),
        threshold,
    )


def filter_last_hearing(
    scrapes: DataFrame, result: str = DEFAULT_HEARING_RESULT, hearing_index: int = -1
) -> DataFrame:
    """Filter to scrapes whose last listed hearing has ``result``; ``hearing_index=1`` checks the first instead."""
    return scrapes.where(
        F.try_element_at("hearing_information.result", F.lit(hearing_index)) == result
    )


def extract_fees(scrapes: DataFrame) -> DataFrame:
    """Parse the judgment's ``attorney_fees`` and ``costs`` into numeric columns."""
    judgment = F.col("judgment_information")
    return scrapes.withColumns(
        {
            "attorney_fees": parse_money(judgment["attorney_fees"]),
            "costs": parse_money(judgment["costs"]),
        }
    )


def default_hearing_fees(scrapes: DataFrame) -> DataFrame:
    """Fees and costs of each distinct scrape that ends in a default judgment."""
    with_fees = extract_fees(filter_last_hearing(scrapes))
    hearing_count = F.size("hearing_information.result").alias("hearings")
    return with_fees.select(
        "scrape_id", "case_key", hearing_count, "attorney_fees", "costs"
    ).dropDuplicates(["scrape_id"])


def residential_fees(
    cases: DataFrame, parties: DataFrame, scrapes: DataFrame, state: str, year: int
) -> DataFrame:
    """Return one row per residential default-judgment eviction and distinct positive attorney fee in its scrapes."""
    default_cases = _filter_default_judgments(cases, state, year)
    keys = _select_case_keys(default_cases)
    with_fees = extract_fees(
        filter_last_hearing(scrapes.join(keys, "case_key", "left_semi"))
    )
    fees = (
        with_fees.where(F.col("attorney_fees") > 0)
        .select("case_key", "attorney_fees")
        .distinct()
    )
    return _filter_residential(
        default_cases, parties.join(keys, "case_key", "left_semi"), CERTAINTY_THRESHOLD
    ).join(fees, "case_key")


def attorney_fee_cases(
    cases: DataFrame, parties: DataFrame, scrapes: DataFrame, state: str, year: int
) -> DataFrame:
    """Return ``residential_fees`` joined with each case's defendant arrays.

    The arrays are built after filtering to avoid collecting defendants for very large cases that do not qualify.
    """
    fee_cases = checkpoint(residential_fees(cases, parties, scrapes, state, year))
    defendants = collect_defendants(
        parties.join(_select_case_keys(fee_cases), "case_key", "left_semi")
    )
    return fee_cases.join(defendants, "case_key").select(
        *cases.columns,
        "eviction_type",
        "eviction_type_certainty",
        *_DEFENDANT_LISTS,
        "attorney_fees",
    )


def summarize_fees(fees: DataFrame) -> DataFrame:
    """Compute attorney fee statistics per county. A case with conflicting fees counts once, using its maximum fee."""
    per_case = checkpoint(
        fees.groupBy("case_key", "county").agg(
            F.max("attorney_fees").alias("fee"), F.count("*").alias("versions")
        )
    )
    totals = per_case.groupBy("county").agg(
        F.count("*").alias("cases"),
        F.count_if(F.col("versions") > 1).alias("conflicting_cases"),
        F.sum("fee").alias("total_fees"),
        F.avg("fee").alias("mean_fee"),
        F.max("fee").alias("max_fee"),
    )
    medians = exact_median(per_case, ["county"], "fee", "median_fee")
    return join_null_safe(totals, medians, ["county"], "inner").select(
        "county",
        "cases",
        "conflicting_cases",
        "total_fees",
        "mean_fee",
        "median_fee",
        "max_fee",
    )


def residential_default_funnel(
    cases: DataFrame, parties: DataFrame, threshold: float = CERTAINTY_THRESHOLD
) -> DataFrame:
    """Count the evictions remaining after each successive filter, per state and disposition year."""
    disposed = _filter_evictions(cases).where(F.col("date_disposed").isNotNull())
    is_default = F.col("disposition") == DEFAULT_DISPOSITION
    is_residential_default = is_default & ~F.col("has_entity")
    return (
        disposed.join(_aggregate_defendant_labels(parties), "case_key", "left")
        .groupBy("state", F.year("date_disposed").alias("year_disposed"))
        .agg(
            F.count("*").alias("evictions"),
            F.count_if(is_default).alias("defaults"),
            F.count_if(is_default & F.col("has_entity").isNotNull()).alias(
                "with_defendants"
            ),
            F.count_if(is_residential_default).alias("residential"),
            F.count_if(is_residential_default & _is_certain(threshold)).alias(
                "certain"
            ),
        )
    )


def certainty_threshold_sweep(
    cases: DataFrame, parties: DataFrame, percents: Sequence[int] = CERTAINTY_PERCENTS
) -> DataFrame:
    """Count the residential evictions per state that meet each certainty threshold, in a single pass."""
    residential = _filter_evictions(cases).join(
        _aggregate_defendant_labels(parties).where(~F.col("has_entity")), "case_key"
    )
    threshold_counts = [
        F.struct(
            F.lit(percent).alias("threshold_percent"),
            F.count_if(_is_certain(percent / 100)).alias("certain"),
        )
        for percent in percents
    ]
    per_state = residential.groupBy("state").agg(
        F.count("*").alias("residential"), F.array(*threshold_counts).alias("trials")
    )
    return (
        per_state.select("*", F.inline("trials"))
        .select("state", "threshold_percent", "residential", "certain")
        .withColumn("kept_share", F.col("certain") / F.col("residential"))
    )


def _filter_evictions(cases: DataFrame) -> DataFrame:
    return cases.where(F.col("clean_case_type") == "eviction")


def _filter_default_judgments(cases: DataFrame, state: str, year: int) -> DataFrame:
    is_default = (F.col("state") == state) & (
        F.col("disposition") == DEFAULT_DISPOSITION
    )
    return _filter_evictions(cases).where(
        is_default & in_years(F.col("date_disposed"), year, year)
    )


def _select_case_keys(cases: DataFrame) -> DataFrame:
    """Build a case key lookup table for filtering parties and scrapes before aggregation."""
    return prepare_lookup_table(cases.select("case_key"))


def _filter_residential(
    cases: DataFrame, parties: DataFrame, threshold: float
) -> DataFrame:
    is_residential = (F.col("eviction_type") == "non-commercial") & (
        F.col("eviction_type_certainty") == "certain"
    )
    return cases.join(
        classify_evictions(parties, threshold).where(is_residential), "case_key"
    )


def _filter_defendants(parties: DataFrame) -> DataFrame:
    return parties.where(F.col("party_type") == "defendant")


def _aggregate_defendant_labels(parties: DataFrame) -> DataFrame:
    """Compute each case's ``has_entity`` and ``lowest_score``, which determine its classification at any threshold."""
    return (
        _filter_defendants(parties)
        .groupBy("case_key")
        .agg(
            F.bool_or(F.col("party_label").eqNullSafe("entity")).alias("has_entity"),
            F.min("party_label_score").alias("lowest_score"),
        )
    )


def _is_certain(threshold: float) -> Column:
    """Return whether ``lowest_score`` meets ``threshold``. Null and NaN scores count as certain."""
    return F.coalesce(F.col("lowest_score") >= threshold, F.lit(True))
