"""Join addresses to the results of an external geocoder."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docketlake.operators.ordering import latest_per_key


def attach_geocodes(addresses: DataFrame, geocodes: DataFrame) -> DataFrame:
    """Add each address's latest geocoding result, even a failed one, or nulls if it has none."""
    return addresses.join(_latest(geocodes), "row_id", "left")


def filter_ungeocoded(addresses: DataFrame, geocodes: DataFrame) -> DataFrame:
    """Return the addresses that have no geocoding result or whose latest result is not a match."""
    return addresses.join(_latest(geocodes).where("matched"), "row_id", "left_anti")


def match_rates(geocoded: DataFrame) -> DataFrame:
    """Compute geocoder response counts, match counts and match rates per jurisdiction and ``parse_status``."""
    response_count = F.count("geocoded_at")
    match_count = F.count_if("matched")
    return geocoded.groupBy("jurisdiction", "parse_status").agg(
        F.count("*").alias("addresses"),
        response_count.alias("answered"),
        match_count.alias("located"),
        F.try_divide(match_count, response_count).alias("match_rate"),
    )


def evictions_by_tract(party_counts: DataFrame, geocodes: DataFrame) -> DataFrame:
    """Count eviction defendants and their cases per jurisdiction, tract and year; the tract is null if unmatched."""
    defendants = party_counts.where(
        (F.col("party_type") == "defendant") & (F.col("case_type") == "eviction")
    )
    tract = F.when(F.col("matched"), F.col("tract")).alias("tract")
    return (
        attach_geocodes(defendants, geocodes)
        .groupBy("jurisdiction", tract, "year")
        .agg(
            F.count("*").alias("defendant_rows"),
            F.sum(F.coalesce("party_count", F.lit(0))).alias("cases"),
        )
    )


def _latest(geocodes: DataFrame) -> DataFrame:
    return latest_per_key(geocodes, ["row_id"], ["geocoded_at"])
