"""Assign scraped evictions to weekly Monday deliveries, processing any number of weeks in a single pass."""

from __future__ import annotations

from datetime import UTC, date, datetime, time, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from docketlake.functions.dates import utc_date, weekday_on_or_after
from docketlake.operators.ordering import latest_per_key
from docketlake.operators.scraped_parties import with_party_lists
from docketlake.operators.scrapes import parse_sources, standardize_sources

DELIVERED_COLUMNS = (
    "case_key",
    "delivery_date",
    "record_id",
    "state",
    "county",
    "case_number",
    "date_filed",
)

_RECENCY_COLUMNS = ("scraped_at", "record_id")


def first_delivery_date(landed_at: Column) -> Column:
    """Return the first Monday delivery a record is eligible for. The cutoff is the end of the prior Thursday, UTC."""
    return F.next_day(weekday_on_or_after(utc_date(landed_at), "Thu"), "Mon")


def filter_by_delivery_dates(
    records: DataFrame, first_monday: date, last_monday: date
) -> DataFrame:
    """Keep records whose first delivery date is in the inclusive range, using a predicate that can be pushed down."""
    start, end = (
        datetime.combine(day, time(), UTC)
        for day in (first_monday - timedelta(days=10), last_monday - timedelta(days=3))
    )
    return records.where(
        (F.col("landed_at") >= F.lit(start)) & (F.col("landed_at") < F.lit(end))
    )


def summarize_weeks(records: DataFrame) -> DataFrame:
    """Compute the record count and a checksum of record IDs per ``delivery_date``, without reading payloads."""
    checksum = F.sum(F.xxhash64("record_id").cast("decimal(20, 0)")).alias("checksum")
    by_week = records.groupBy(
        first_delivery_date(F.col("landed_at")).alias("delivery_date")
    )
    return by_week.agg(F.count("*").alias("records"), checksum)


def parse_with_parties(
    records: DataFrame, min_delivery_date: date | None = None
) -> DataFrame:
    """Run ``parse_sources``, adding ``parties`` and a ``delivery_date`` no earlier than ``min_delivery_date``."""
    delivery_date = F.greatest(
        first_delivery_date(F.col("landed_at")), F.lit(min_delivery_date)
    )
    enriched = with_party_lists(records).withColumn("delivery_date", delivery_date)
    return parse_sources(enriched, carried=["delivery_date", "parties"])


def weekly_versions(valid_records: DataFrame) -> DataFrame:
    """Standardize the latest record per case and delivery. The output stays small however often a case is scraped."""
    return standardize_sources(
        latest_per_key(valid_records, ["case_key", "delivery_date"], _RECENCY_COLUMNS)
    ).drop("invalid_fields")


def latest_versions(versions: DataFrame) -> DataFrame:
    """Return the latest version of each case as of the last delivery."""
    return latest_per_key(versions, ["case_key"], _RECENCY_COLUMNS)


def first_evictions(versions: DataFrame) -> DataFrame:
    """Return each case and its ``defendants`` as of the first delivery in which its latest record is an eviction."""
    recency = F.struct(*_RECENCY_COLUMNS)
    running_max = F.max(recency).over(
        Window.partitionBy("case_key").orderBy("delivery_date")
    )
    current = versions.withColumn("_is_current", recency == running_max).where(
        "_is_current"
    )
    row_number = F.row_number().over(
        Window.partitionBy("case_key").orderBy("delivery_date")
    )
    earliest = (
        current.where(F.col("clean_case_type") == "eviction")
        .withColumn("_place", row_number)
        .where("_place = 1")
    )
    defendants = F.filter("parties", lambda party: party["party_type"] == "defendant")[
        "party_name"
    ]
    return earliest.select(*DELIVERED_COLUMNS, defendants.alias("defendants"))
