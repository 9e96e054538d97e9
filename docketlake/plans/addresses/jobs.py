"""Jobs that prepare geocoder input files (street, city, state and ZIP code) and process the geocoding results.

These jobs do not call the geocoder. Its results are read from the ``geocodes`` table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docketlake.operators import addresses, geocodes
from docketlake.operators.addresses import ADDRESS_FIELDS
from docketlake.operators.relations import filter_without_pushdown
from docketlake.sources.csv import scan_csv
from docketlake.sources.output import Output
from docketlake.sources.tables import read_for_parsing, read_table, read_tables

ADDRESSES_PER_REQUEST = 1000

_REQUEST_COLUMNS = ("row_id", *ADDRESS_FIELDS)


def match_cities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the city of each distinct party address in a known state by longest suffix match against the gazetteer."""
    parties, gazetteer = read_tables(spark, data_dir, "parties", "gazetteer")
    address_counts = (
        parties.where(F.isnotnull("party_address"))
        .groupBy("party_address")
        .agg(F.count("*").alias("mentions"))
    )
    matched = addresses.match_cities(address_counts, gazetteer)
    known_state_matches = filter_without_pushdown(
        matched, F.col("state").isin(addresses.known_states(gazetteer))
    )
    return known_state_matches.select(
        "party_address", "state", "city", "tokens_before", "mentions"
    )


def structure_addresses(
    spark: SparkSession, data_dir: str, *, house_number: str = "last"
) -> DataFrame:
    """Parse the free-text addresses in ``party_counts`` into street, city, state and ZIP code."""
    party_counts = read_for_parsing(spark, data_dir, "party_counts")
    gazetteer = read_table(spark, data_dir, "gazetteer")
    return addresses.structure_addresses(
        party_counts, gazetteer, house_number=house_number
    ).select(*_REQUEST_COLUMNS)


def geocode_addresses(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Parse all addresses, store them with their latest geocoding results, and export them as request files."""
    output = Output.of(spark, "geocode_addresses", output_dir)
    geocoded = geocodes.attach_geocodes(
        structure_addresses(spark, data_dir), read_table(spark, data_dir, "geocodes")
    )
    stored = output.store(geocoded, "addresses")
    _write_requests(output, stored, ADDRESSES_PER_REQUEST)
    return stored


def geocode_request_batches(
    spark: SparkSession,
    data_dir: str,
    *,
    batch_size: int = ADDRESSES_PER_REQUEST,
    output_dir: str | None = None,
) -> DataFrame:
    """Batch ungeocoded addresses into request files, and return each address with its file name as ``batch``."""
    pending = geocodes.filter_ungeocoded(
        structure_addresses(spark, data_dir), read_table(spark, data_dir, "geocodes")
    )
    requests_dir = _write_requests(
        Output.of(spark, "geocode_request_batches", output_dir), pending, batch_size
    )
    requests = scan_csv(spark, requests_dir, pending.schema, header=False)
    return requests.select(
        "row_id", F.col("_metadata.file_name").alias("batch"), *ADDRESS_FIELDS
    ).fillna("")


def geocode_match_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute geocoding match rates by jurisdiction and address parse status."""
    gazetteer, geocode_results = read_tables(spark, data_dir, "gazetteer", "geocodes")
    structured = addresses.structure_addresses(
        read_for_parsing(spark, data_dir, "party_counts"), gazetteer
    )
    with_status = structured.withColumn(
        "parse_status", addresses.parse_status(gazetteer)
    )
    return geocodes.match_rates(geocodes.attach_geocodes(with_status, geocode_results))


def evictions_by_tract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count eviction defendants by census tract and year, using their geocoded addresses."""
    return geocodes.evictions_by_tract(
        *read_tables(spark, data_dir, "party_counts", "geocodes")
    )


def _write_requests(output: Output, structured: DataFrame, batch_size: int) -> str:
    return output.export_csv(
        structured.select(*_REQUEST_COLUMNS),
        "requests",
        header=False,
        rows_per_file=batch_size,
    )
