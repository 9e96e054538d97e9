"""Normalize scraped JSON records from multiple source layouts to the case table schema."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from docketlake.functions.dates import parse_date, utc_date
from docketlake.functions.json_text import is_json_object, parse_json
from docketlake.functions.numbers import parse_money
from docketlake.functions.text import empty_as_null
from docketlake.operators.ordering import latest_per_key

FIELDS = (
    "state",
    "county",
    "case_number",
    "case_type",
    "date_filed",
    "date_disposed",
    "principal_amount",
)
CASE_COLUMNS = (
    "state",
    "county",
    "case_number",
    "clean_case_type",
    "date_filed",
    "date_disposed",
    "principal_amount",
)
CASE_SCHEMA = """
    case_key bigint, record_id bigint, scraped_at timestamp, state string, county string, case_number string,
    clean_case_type string, date_filed date, date_disposed date, principal_amount double"""

UNKNOWN_SOURCE = "unknown_source"
BAD_PAYLOAD = "bad_payload"

# Lowercase case types that courts use for evictions.
EVICTION_TYPES = (
    "rule to vacate",
    "unlawful detainer",
    "eviction",
    "61 - jp landlord tenant",
)


@dataclass(frozen=True)
class Layout:
    """A source's field mapping, as dot-separated JSON paths, and its date format."""

    state: str
    county: str
    case_number: str
    case_type: str
    date_filed: str
    date_disposed: str
    principal_amount: str
    date_format: str

    def key(self, field: str) -> str:
        """Return the JSON path for one of ``FIELDS``."""
        return getattr(self, field)

    def schema(self) -> StructType:
        """Return the JSON read schema for the mapped fields, with every value typed as a string."""
        return _text_schema(self.key(field).split(".") for field in FIELDS)


Layouts = Mapping[str, Layout]

LAYOUTS: Layouts = {
    "portal": Layout(
        "state",
        "county",
        "case_number",
        "case_type",
        "filed",
        "disposed",
        "claim",
        "yyyy-MM-dd",
    ),
    "docket": Layout(
        "ST",
        "Locality",
        "DocketNo",
        "Type",
        "FileDate",
        "CloseDate",
        "Amount",
        "MM/dd/yyyy",
    ),
    "registry": Layout(
        state="court.state",
        county="court.county",
        case_number="matter.id",
        case_type="matter.category",
        date_filed="matter.opened",
        date_disposed="matter.closed",
        principal_amount="matter.claim",
        date_format="yyyyMMdd",
    ),
}

PORTAL_SCHEMA = """
    state string, county string, case_number string, case_type string, filed string, disposed string, claim string,
    hearing_information array<struct<date string, result string>>, parties array<struct<type string, name string>>"""


def parse_sources(
    records: DataFrame, layouts: Layouts = LAYOUTS, carried: Sequence[str] = ()
) -> DataFrame:
    """Parse ``FIELDS`` as trimmed strings using each source's layout, passing through the ``carried`` columns.

    Invalid records get an error ``reason`` and null fields, and retain their ``payload`` for inspection.
    """
    source = F.col("source")
    payload = F.col("payload")
    reason = F.when(~source.isin(*layouts), UNKNOWN_SOURCE).when(
        ~is_json_object(payload), BAD_PAYLOAD
    )
    documents = {
        f"_{index}": F.when(
            F.isnull("reason") & (source == name), parse_json(payload, layout.schema())
        )
        for index, (name, layout) in enumerate(layouts.items())
    }

    def extract_field(field: str) -> Column:
        candidates = [
            F.col(f"{document}.{layout.key(field)}")
            for document, layout in zip(documents, layouts.values())
        ]
        return empty_as_null(F.trim(F.coalesce(*candidates))).alias(field)

    parsed = records.withColumn("reason", reason).withColumns(documents)
    return parsed.select(
        "record_id",
        "case_key",
        "source",
        "scraped_at",
        *map(extract_field, FIELDS),
        *carried,
        *_error_columns(),
    )


def standardize_sources(parsed: DataFrame, layouts: Layouts = LAYOUTS) -> DataFrame:
    """Cast and normalize parsed fields. ``invalid_fields`` lists those that failed type conversion."""

    def parse_date_field(field: str) -> Column:
        candidates = [
            F.when(
                F.col("source") == name, parse_date(F.col(field), layout.date_format)
            )
            for name, layout in layouts.items()
        ]
        return F.coalesce(*candidates)

    typed_columns = {
        "date_filed": parse_date_field("date_filed"),
        "date_disposed": parse_date_field("date_disposed"),
        "principal_amount": parse_money(F.col("principal_amount")),
    }
    converted = parsed.withColumns(
        {f"_{field}": value for field, value in typed_columns.items()}
    )
    invalid_fields = [
        F.when(F.isnotnull(field) & F.isnull(f"_{field}"), field)
        for field in typed_columns
    ]
    standardized_columns = {
        "state": F.upper("state"),
        "clean_case_type": _clean_case_type(F.lower("case_type")),
        "invalid_fields": F.array_except(
            F.array(*invalid_fields), F.array(F.lit(None))
        ),
        **{field: F.col(f"_{field}") for field in typed_columns},
    }
    return converted.withColumns(standardized_columns).drop(
        "case_type", *(f"_{field}" for field in typed_columns)
    )


def latest_cases(standardized: DataFrame) -> DataFrame:
    """Return the latest record for each case, without merging in values from older records."""
    versions = standardized.select("case_key", "record_id", "scraped_at", *CASE_COLUMNS)
    return latest_per_key(versions, ["case_key"], ["scraped_at", "record_id"])


def unpack_json(records: DataFrame, schema: StructType | str) -> DataFrame:
    """Expand payloads into raw ``schema`` columns and deduplicate. Malformed payloads get an error ``reason``."""
    payload = F.col("payload")
    validated = records.withColumn(
        "reason", F.when(~is_json_object(payload), BAD_PAYLOAD)
    )
    parsed = validated.withColumn(
        "document", F.when(F.isnull("reason"), parse_json(payload, schema))
    )
    return parsed.select(
        "record_id", "case_key", "document.*", *_error_columns()
    ).distinct()


def landing_summary(landed: DataFrame) -> DataFrame:
    """Count valid (``sound``) records, their distinct cases, and quarantined records per source and scrape date."""
    is_valid = F.col("sound")
    return landed.groupBy(
        "source", utc_date(F.col("scraped_at")).alias("scrape_date")
    ).agg(
        F.count_if(is_valid).alias("landed"),
        F.count_if(~is_valid).alias("quarantined"),
        F.countDistinct(F.when(is_valid, F.col("case_key"))).alias("cases"),
    )


def _error_columns() -> list[Column]:
    return [
        F.col("reason"),
        F.when(F.isnotnull("reason"), F.col("payload")).alias("payload"),
    ]


def _clean_case_type(lowercase_type: Column) -> Column:
    return (
        F.when(lowercase_type.isin(*EVICTION_TYPES), "eviction")
        .when(lowercase_type.contains("debt"), "debt")
        .when(lowercase_type == "small claims", "small claims")
        .when(lowercase_type.isNotNull(), "other")
    )


def _text_schema(paths: Iterable[list[str]]) -> StructType:
    subpaths_by_key: dict[str, list[list[str]]] = {}
    for key, *rest in paths:
        subpaths_by_key.setdefault(key, []).append(rest)
    schema = StructType()
    for key, subpaths in subpaths_by_key.items():
        schema.add(key, _text_schema(subpaths) if all(subpaths) else StringType())
    return schema
