"""Transformations for the standardized case table and its scrape history."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docketlake.functions.dates import in_years, utc_date
from docketlake.operators.evictions import REPORT_YEARS, Years, classify_representation
from docketlake.operators.fees import DEFAULT_DISPOSITION
from docketlake.operators.ordering import latest_per_key, number_rows, with_previous_row
from docketlake.operators.relations import prepare_lookup_table

# Hearing results that close a case.
CLOSING_RESULTS = (
    "Default Judgment",
    "Judgment",
    "Dismissed No Funds",
    "Released",
    "Payment Of Garnishment",
)

_SCRAPE_ORDER_COLUMNS = ("scraped_at", "scrape_id")


def dedupe_cases(scrapes: DataFrame) -> DataFrame:
    """Return the latest scrape for each case, adding the case's distinct scrape count as ``scrapes``."""
    scrape_counts = scrapes.groupBy("case_key").agg(
        F.countDistinct("scrape_id").alias("scrapes")
    )
    return latest_per_key(scrapes, ["case_key"], _SCRAPE_ORDER_COLUMNS).join(
        scrape_counts, "case_key"
    )


def derive_case_facts(
    cases: DataFrame, parties: DataFrame, scrapes: DataFrame
) -> DataFrame:
    """Add closure and representation flags, and the days from filing to judgment and from disposition to writ.

    A case is closed if its latest scrape has a closing hearing result, a non-blank judgment or an appeal. A side is
    represented if any of its parties is; the flag is null if none of them has representation data.
    """
    is_closed = (
        F.arrays_overlap("hearing_information.result", F.lit(list(CLOSING_RESULTS)))
        | (F.trim("judgment_information.judgment") != "")
        | F.col("appeal_date").isNotNull()
    )
    outcomes = scrapes.select(
        "case_key",
        *_SCRAPE_ORDER_COLUMNS,
        is_closed.alias("closes"),
        "judgment_information.writ_date",
    )
    side_conditions = {
        f"any_{side}_represented": F.col("party_type") == side
        for side in ("plaintiff", "defendant")
    }
    representation = parties.groupBy("case_key").agg(
        *(
            F.bool_or(F.when(condition, F.col("represented"))).alias(flag)
            for flag, condition in side_conditions.items()
        )
    )
    with_outcomes = cases.join(
        latest_per_key(outcomes, ["case_key"], _SCRAPE_ORDER_COLUMNS),
        "case_key",
        "left",
    )
    return with_outcomes.join(representation, "case_key", "left").select(
        *cases.columns,
        F.coalesce("closes", F.lit(False)).alias("closed"),
        *side_conditions,
        F.datediff("date_disposed", "date_filed").alias("filing_to_judgment"),
        F.datediff("writ_date", "date_disposed").alias("days_disposition_to_writ"),
    )


def representation_by_state(
    case_facts: DataFrame, years: Years = REPORT_YEARS
) -> DataFrame:
    """Compute the count, default rate and median duration of closed cases by state, case type and representation."""
    closed_cases = classify_representation(
        case_facts.where(F.col("closed") & in_years(F.col("date_disposed"), *years))
    )
    return closed_cases.groupBy("state", "clean_case_type", "representation").agg(
        F.count("*").alias("cases"),
        (F.count_if(F.col("disposition") == DEFAULT_DISPOSITION) / F.count("*")).alias(
            "default_share"
        ),
        F.median("filing_to_judgment").alias("median_days"),
    )


def get_upsert_changes(target: DataFrame, source: DataFrame) -> DataFrame:
    """Return the rows inserted or updated by upserting ``source`` into ``target``, with their ``merge_action``.

    ``source`` must have one row per case. An existing row is updated only if the scrape is newer than its
    ``updated_at``, and nulls in ``source`` never overwrite existing values.
    """
    updates = source.withColumnRenamed("scraped_at", "updated_at")
    update_columns = [
        column
        for column in target.columns
        if column in updates.columns and column != "case_key"
    ]
    matched = target.join(
        prepare_lookup_table(updates.select("case_key")), "case_key", "left_semi"
    )
    joined = matched.join(
        updates.select("case_key", F.struct(*update_columns).alias("_new")),
        "case_key",
        "right",
    )
    is_new = F.isnull("updated_at")
    merged = {
        column: F.coalesce(F.col("_new")[column], F.col(column))
        for column in update_columns
    }
    changed = joined.where(is_new | (F.col("_new.updated_at") > F.col("updated_at")))
    return changed.withColumns(
        {**merged, "merge_action": F.when(is_new, "inserted").otherwise("updated")}
    ).drop("_new")


def diff_consecutive_scrapes(scrapes: DataFrame) -> DataFrame:
    """Compare each scrape's hearing count, judgment and fees with the previous scrape of the same case."""
    snapshots = scrapes.select(
        "case_key",
        *_SCRAPE_ORDER_COLUMNS,
        F.coalesce(F.array_size("hearing_information.hearing_date"), F.lit(0)).alias(
            "hearings"
        ),
        "judgment_information.judgment",
        "judgment_information.attorney_fees",
    )
    with_previous = with_previous_row(snapshots, ["case_key"], _SCRAPE_ORDER_COLUMNS)
    # Duplicate scrapes are adjacent after sorting, so this filter also deduplicates them.
    return with_previous.where(
        F.col("previous.scrape_id") != F.col("scrape_id")
    ).select(
        "scrape_id",
        "case_key",
        F.col("previous.scrape_id").alias("previous_scrape_id"),
        F.datediff(
            utc_date(F.col("scraped_at")), utc_date(F.col("previous.scraped_at"))
        ).alias("days_between"),
        (F.col("hearings") - F.col("previous.hearings")).alias("hearings_added"),
        (~F.equal_null("judgment", "previous.judgment")).alias("judgment_changed"),
        (~F.equal_null("attorney_fees", "previous.attorney_fees")).alias(
            "fees_changed"
        ),
    )


def build_rescrape_queue(
    cases: DataFrame, scrapes: DataFrame, run_date: date, stale_after_days: int = 7
) -> DataFrame:
    """Return open evictions that are unscraped or stale as of ``run_date``, ranked stalest first within each county."""
    open_evictions = cases.where(
        (F.col("clean_case_type") == "eviction") & F.isnull("date_disposed")
    )
    last_scraped = (
        scrapes.withColumn("scraped_on", utc_date(F.col("scraped_at")))
        .where(F.col("scraped_on") <= F.lit(run_date))
        .groupBy("case_key")
        .agg(F.max("scraped_on").alias("last_scraped_on"))
        .withColumn("stale_days", F.datediff(F.lit(run_date), "last_scraped_on"))
    )
    with_staleness = open_evictions.select("case_key", "state", "county").join(
        last_scraped, "case_key", "left"
    )
    stale_cases = with_staleness.where(
        F.isnull("stale_days") | (F.col("stale_days") >= stale_after_days)
    )
    return number_rows(
        stale_cases,
        ["state", "county"],
        [F.asc_nulls_first("last_scraped_on"), "case_key"],
        "queue_no",
    )
