"""Readers and declared schemas for the warehouse tables."""

from __future__ import annotations

import logging
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from docketlake.sources.catalog import scan_table
from docketlake.sources.csv import READ_OPTIONS, scan_csv_as_text
from docketlake.sources.filesystem import find_paths, is_folder, get_size_bytes

logger = logging.getLogger(__name__)

CATALOG_PREFIX = "catalog:"
BATCH_BYTES = 16 << 30
SOURCE_FILE = "source_file"

_SPLIT_BYTES = 32 << 20

SCHEMAS = {
    "parties": """
        case_key bigint, party_type string, party_name string, party_label string, party_label_score double,
        ordinality_in_party_type int, represented boolean, party_address string""",
    "court_cases": """
        case_key bigint, case_number string, state string, county string, clean_case_type string, date_filed date,
        date_disposed date, disposition string, principal_amount double, updated_at timestamp""",
    "raw_cases": """
        scrape_id bigint, case_key bigint, scraped_at timestamp,
        judgment_information struct<judgment string, attorney_fees string, costs string, writ_date date>,
        hearing_information array<struct<hearing_date date, result string>>, appeal_date date""",
    "scraped_records": """
        record_id bigint, case_key bigint, source string, scraped_at timestamp, landed_at timestamp, payload string""",
    "lake_files": "path string, modified_at timestamp, content binary",
    "evictions": """
        surrogate_key string, case_number string, county string, defendant_name string, date_filed date,
        date_disposed date, judgment string, principal_amount double, other_amount double,
        any_plaintiff_represented boolean, any_defendant_represented boolean, filing_to_judgment int,
        days_disposition_to_writ int, loaded_on date""",
    "filings": """
        state string, county string, year int, month int, day int, case_description string,
        case_information string, posted_at timestamp""",
    "households": "state string, county string, year int, renter_households double",
    "court_reports": "county string, court string, case_category string, date_range string, added string",
    "party_counts": """
        row_id bigint, jurisdiction string, party_name string, party_type string, party_address string,
        case_type string, year int, party_count bigint""",
    "geocodes": "row_id bigint, geocoded_at timestamp, matched boolean, lat double, lon double, tract string",
}

# Key and timestamp columns that jobs depend on. Other declared columns are read as null when missing.
REQUIRED_COLUMNS = {
    *(
        "case_key",
        "scrape_id",
        "record_id",
        "row_id",
        "path",
        "source",
        "state",
        "jurisdiction",
    ),
    *("scraped_at", "landed_at", "updated_at", "modified_at", "geocoded_at"),
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``, falling back to ``<name>.csv``; either may be a file or a folder.

    If ``data_dir`` is ``catalog:<database>``, read the table from the catalog instead. Declared columns come first,
    with their declared types, followed by any extra columns unchanged. Values that fail to cast become null and are
    counted in a warning. A table without a declared schema, such as the gazetteer, keeps its source schema.
    """
    file_format, location = _resolve_table_source(spark, data_dir, name)
    source_df = _scan(spark, file_format, location)
    if name not in SCHEMAS:
        return source_df
    schema = _declared_schema(source_df, name)
    extra_fields = [
        field for field in source_df.schema if field.name.lower() not in schema.names
    ]
    if file_format == "parquet":
        return spark.read.schema(StructType([*schema, *extra_fields])).parquet(location)
    _log_cast_failures(source_df, schema, name)
    return source_df.select(
        *_cast_to_schema(source_df, schema),
        *(_quote_identifier(field.name) for field in extra_fields),
    )


def stream_table(
    spark: SparkSession,
    data_dir: str,
    name: str,
    batch_bytes: int = BATCH_BYTES,
    with_source: bool = False,
) -> DataFrame:
    """Stream the declared columns of ``read_table`` directly from the table's files, up to ``batch_bytes`` per batch.

    ``with_source`` adds a ``source_file`` column matching the one in ``table_files``.
    """
    file_format, location = _resolve_table_source(spark, data_dir, name)
    source_df = _scan(spark, file_format, location)
    schema = _declared_schema(source_df, name)
    # By default, Spark skips a newly added file if its modification time is over a week older than the newest file's.
    reader = spark.readStream.options(
        maxBytesPerTrigger=batch_bytes, maxFileAge="36500d"
    )
    if file_format == "catalog":
        stream = reader.table(location)
    else:
        # The streaming file source needs a folder or a glob, so use a glob that matches only the single file.
        source_path = (
            location
            if is_folder(spark, location)
            else f"{location[:-1]}[{location[-1]}]"
        )
        if file_format == "parquet":
            stream = reader.schema(schema).parquet(source_path)
        else:
            stream = reader.options(**READ_OPTIONS).csv(
                source_path, source_df.schema, header=True, enforceSchema=False
            )
    return stream.select(
        *_cast_to_schema(stream, schema), *([_source_file()] if with_source else [])
    )


def table_files(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """List a table's files with ``path``, ``modified_at``, ``bytes`` and ``source_file``, a hash of those three."""
    file_format, location = _resolve_table_source(spark, data_dir, name)
    if file_format == "catalog":
        spark.catalog.refreshTable(location)
        location = [unquote(path) for path in scan_table(spark, location).inputFiles()]
    files = spark.read.load(location, "binaryFile", recursiveFileLookup=True)
    file_metadata = files.select(_source_file(), "path", "modificationTime", "length")
    return file_metadata.toDF(SOURCE_FILE, "path", "modified_at", "bytes")


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read several tables in the given order."""
    return [read_table(spark, data_dir, name) for name in names]


def read_for_parsing(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table for expensive per-row work, repartitioning across all cores if it has only a few small files."""
    df = read_table(spark, data_dir, name)
    parallelism = spark.sparkContext.defaultParallelism
    files = df.inputFiles()
    if (
        0 < len(files) < parallelism
        and sum(get_size_bytes(spark, unquote(file)) for file in files)
        < parallelism * _SPLIT_BYTES
    ):
        return df.repartition(parallelism, df.columns[0])
    return df


def _resolve_table_source(
    spark: SparkSession, data_dir: str, name: str
) -> tuple[str, str]:
    path = f"{data_dir}/{name}"
    if path.startswith(CATALOG_PREFIX):
        return "catalog", f"{data_dir.removeprefix(CATALOG_PREFIX)}.{name}"
    if find_paths(spark, f"{path}.csv") and not find_paths(spark, f"{path}.parquet"):
        return "csv", f"{path}.csv"
    return "parquet", f"{path}.parquet"


def _declared_schema(df: DataFrame, name: str) -> StructType:
    schema = StructType.fromDDL(SCHEMAS[name])
    if missing := REQUIRED_COLUMNS.intersection(schema.names).difference(df.columns):
        raise ValueError(
            f"The table {name} lacks the required columns {sorted(missing)}."
        )
    return schema


def _source_file() -> Column:
    # Normalize repeated slashes, which can differ between a stream and a file listing for the same path.
    path = F.regexp_replace("_metadata.file_path", "/+", "/")
    return F.xxhash64(
        path, "_metadata.file_size", "_metadata.file_modification_time"
    ).alias(SOURCE_FILE)


def _scan(spark: SparkSession, file_format: str, location: str) -> DataFrame:
    if file_format == "parquet":
        return spark.read.parquet(location)
    return (
        scan_table(spark, location)
        if file_format == "catalog"
        else scan_csv_as_text(spark, location)
    )


def _cast_to_schema(df: DataFrame, schema: StructType) -> list[Column]:
    column_names = {column.lower() for column in df.columns}
    source_columns = [
        F.col(field.name) if field.name in column_names else F.lit(None)
        for field in schema
    ]
    return [
        column.try_cast(field.dataType).alias(field.name)
        for column, field in zip(source_columns, schema)
    ]


def _log_cast_failures(df: DataFrame, schema: StructType, name: str) -> None:
    source_types = {field.name.lower(): field.dataType for field in df.schema}
    count_exprs = [
        F.count_if(
            F.isnotnull(field.name)
            & F.col(field.name).try_cast(field.dataType).isNull()
        ).alias(field.name)
        for field in schema
        if source_types.get(field.name, field.dataType) != field.dataType
    ]
    totals = df.agg(*count_exprs).first().asDict() if count_exprs else {}
    if failure_counts := {column: count for column, count in totals.items() if count}:
        logger.warning(
            "Values of the table %s that do not convert are read as null: %s",
            name,
            failure_counts,
        )


def _quote_identifier(column: str) -> str:
    return "`" + column.replace("`", "``") + "`"
