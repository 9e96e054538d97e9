"""Partner delivery jobs. Partners use the data for outreach, so each recipient receives a record only once.

A delivery is first staged for manual review, and is added to the recipient's delivery history only on release. All jobs
with the same ``output_dir``, including the streaming job, share that history.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping, Sequence
from datetime import date
from functools import partial
from typing import TypedDict

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from docketlake.functions.dates import utc_date
from docketlake.operators import deliveries
from docketlake.operators.deliveries import KEY_COLUMN, SORT_COLUMNS
from docketlake.operators.ordering import number_sliced_rows, sort_into_slices
from docketlake.operators.relations import union_all
from docketlake.sources.catalog import find_tables, scan_table
from docketlake.sources.csv import scan_csv
from docketlake.sources.output import Output
from docketlake.sources.recipients import ROW_KEY, Subscription
from docketlake.sources.tables import BATCH_BYTES, SCHEMAS, read_for_parsing, read_table
from docketlake.sources.weekly_cycle import WeeklyCycle
from docketlake.streaming.deliveries import RecurringDelivery
from docketlake.streaming.feed import TableFeed
from docketlake.workspace import run_concurrently


class Request(TypedDict):
    """A request for the catalog tables in ``allowed`` that match ``prefix``; ``keys`` maps each to its key column."""

    prefix: str
    allowed: Sequence[str]
    keys: Mapping[str, str]


RUN_DATE = date(2023, 7, 3)
# Known missed runs to backfill, keyed by run date.
MISSED_DATES = {RUN_DATE: (date(2023, 6, 26),)}

# The warehouse table requested by each recipient, and the key column of each table.
REQUESTS = {"aid_north": "evictions", "aid_south": "evictions"}
TABLE_KEYS = {"evictions": KEY_COLUMN, "court_cases": "case_key"}

# The catalog views that expose warehouse tables to data requests.
REQUEST_VIEWS = {
    "req_evictions": "evictions",
    "req_cases": "court_cases",
    "req_filings": "filings",
}
ALLOWED_VIEWS = ("req_evictions", "req_cases", "req_appeals")
VIEW_KEYS = {"req_evictions": KEY_COLUMN, "req_cases": "case_key"}
CATALOG_REQUESTS = {
    "aid_north": Request(prefix="req_", allowed=ALLOWED_VIEWS, keys=VIEW_KEYS),
    "aid_south": Request(prefix="req_e", allowed=ALLOWED_VIEWS, keys=VIEW_KEYS),
}

OUTREACH_COLUMNS = (KEY_COLUMN, "case_number", "county", "defendant_name", "date_filed")
_LISTED_COLUMNS = ("case_number", "date_filed")


def deliver_request_tables(
    spark: SparkSession,
    data_dir: str,
    *,
    run_date: date = RUN_DATE,
    requests: Mapping[str, Request] = CATALOG_REQUESTS,
    missed_dates: Sequence[date] | None = None,
    release: bool = False,
    output_dir: str | None = None,
) -> DataFrame:
    """Stage each recipient's requested tables, excluding keys already delivered, and list the staged rows.

    Runs in ``missed_dates`` are backfilled first: each includes the rows loaded or updated before its date and is
    released immediately. By default, only the default ``run_date`` has missed dates. If ``release`` is set, the files
    previously staged for ``run_date`` are released unchanged.
    """
    missed_dates = (
        MISSED_DATES.get(run_date, ()) if missed_dates is None else missed_dates
    )
    _register_request_views(spark, data_dir)
    make_subscription = _make_subscription_factory(spark, data_dir, output_dir)

    def deliver_table(recipient: str, table_name: str, key_column: str) -> DataFrame:
        subscription = make_subscription(
            recipient, REQUEST_VIEWS.get(table_name, table_name), key_column
        )
        df = scan_table(spark, table_name)
        for day in sorted(missed_dates):
            if not subscription.is_released(day):
                subscription.stage(_filter_loaded_before(df, day), day)
                subscription.release(day)
        if release:
            subscription.release(run_date)
        elif not subscription.is_released(run_date):
            subscription.stage(df, run_date)

        label_columns = F.lit(recipient).alias("recipient"), F.lit(table_name).alias(
            "table_name"
        )
        detail_columns = [
            F.col(column) if column in df.columns else F.lit(None).alias(column)
            for column in _LISTED_COLUMNS
        ]
        columns = (
            *label_columns,
            F.col(key_column).cast("string").alias(ROW_KEY),
            *detail_columns,
        )
        run_dates = sorted({*missed_dates, run_date})
        return union_all(
            subscription.staged(day).select(F.lit(day).alias("run_date"), *columns)
            for day in run_dates
        )

    return _run_and_union(
        spark,
        (
            partial(
                deliver_table,
                recipient,
                table_name,
                _get_key_column(table_name, request["keys"]),
            )
            for recipient, request in requests.items()
            for table_name in _requested_tables(
                spark, request["prefix"], request["allowed"]
            )
        ),
    )


def weekly_delivery(
    spark: SparkSession,
    data_dir: str,
    *,
    run_date: date = RUN_DATE,
    requests: Mapping[str, str] = REQUESTS,
    keys: Mapping[str, str] = TABLE_KEYS,
    output_dir: str | None = None,
) -> DataFrame:
    """Stage a dated CSV delivery of one warehouse table per recipient, excluding records already delivered to them.

    The files contain all of the table's columns. The result contains the outreach columns, with nulls for any that the
    table lacks. The delivery history is not modified.
    """
    make_subscription = _make_subscription_factory(spark, data_dir, output_dir)
    result_schema = _eviction_schema(*OUTREACH_COLUMNS, "judgment")

    def stage_table(recipient: str, table_name: str) -> DataFrame:
        staged = make_subscription(
            recipient, table_name, _get_key_column(table_name, keys)
        ).stage(read_table(spark, data_dir, table_name), run_date)
        return staged.to(result_schema).select(F.lit(recipient).alias("recipient"), "*")

    return _run_and_union(
        spark, (partial(stage_table, *request) for request in requests.items())
    )


def release_delivery(
    spark: SparkSession,
    data_dir: str,
    *,
    run_date: date = RUN_DATE,
    requests: Mapping[str, str] = REQUESTS,
    keys: Mapping[str, str] = TABLE_KEYS,
    stage_first: bool = True,
    output_dir: str | None = None,
) -> DataFrame:
    """Idempotently add the files staged for ``run_date`` to each recipient's history, and return all delivered keys.

    Pass ``stage_first=False`` to release exactly the files that were staged by ``weekly_delivery`` and reviewed. The
    release is rejected if any of their keys have since been sent in another delivery.
    """
    make_subscription = _make_subscription_factory(spark, data_dir, output_dir)

    def release_table(recipient: str, table_name: str) -> DataFrame:
        subscription = make_subscription(
            recipient, table_name, _get_key_column(table_name, keys)
        )
        if stage_first and not subscription.is_released(run_date):
            subscription.stage(read_table(spark, data_dir, table_name), run_date)
        released = subscription.release(run_date).withColumn("is_released", F.lit(True))
        records = released.unionByName(subscription.sent(), allowMissingColumns=True)
        return records.groupBy(
            F.lit(recipient).alias("recipient"), F.col(ROW_KEY).alias(KEY_COLUMN)
        ).agg(
            F.min("sent_on").alias("first_delivered_on"),
            F.count("is_released").alias("released_rows"),
        )

    return _run_and_union(
        spark, (partial(release_table, *request) for request in requests.items())
    )


def deliver_once_stream(
    spark: SparkSession,
    data_dir: str,
    *,
    recipient: str = "aid_north",
    batch_bytes: int = BATCH_BYTES,
    output_dir: str | None = None,
) -> DataFrame:
    """Stream the weekly eviction loads to a recipient, deduplicated by key, and return all rows sent by the stream.

    The table may be overwritten, compacted or corrected between runs: new rows are identified from the delivery ledger.
    """
    subscription = _make_subscription_factory(spark, data_dir, output_dir)(
        recipient, "evictions", KEY_COLUMN
    )
    feed = TableFeed(subscription.stream_folder, data_dir, "evictions", batch_bytes)
    delivery = RecurringDelivery(
        subscription, _eviction_schema(*OUTREACH_COLUMNS), feed
    )
    feed.run(delivery.start)
    return delivery.sent()


def deliver_scraped_evictions(
    spark: SparkSession,
    data_dir: str,
    *,
    last_monday: date | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Run the weekly cycle: standardize the scrapes landed by Thursday, and deliver each new eviction on Monday.

    Runs all pending deliveries, up to ``last_monday`` or until all records are processed, and returns every delivered
    case as of its delivery, with its defendants. A case is delivered only once, the first time its latest record
    classifies it as an eviction. The output also contains the standardized ``cases`` and ``parties`` as of the last
    delivery, and ``records`` includes the invalid records with their rejection reasons.
    """
    cycle = WeeklyCycle(Output.of(spark, "deliver_scraped_evictions", output_dir))
    cycle.catch_up(read_for_parsing(spark, data_dir, "scraped_records"), last_monday)
    return cycle.sent()


def delivered_keys(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Return the previously delivered keys per recipient, showing which were delivered more than once.

    Files without a key column are listed in the output.
    """
    output = Output.of(spark, "delivered_keys", output_dir)
    history = deliveries.read_delivery_history(
        read_table(spark, data_dir, "lake_files")
    )
    output.export_csv(deliveries.files_without_key(history), "files_without_key")
    return deliveries.delivered_keys(history)


def extract_request_tables(
    spark: SparkSession,
    data_dir: str,
    *,
    prefix: str = "req_",
    allowed: Sequence[str] = ALLOWED_VIEWS,
    output_dir: str | None = None,
) -> DataFrame:
    """Export each catalog table in ``allowed`` that matches ``prefix``, sorted and with display headers.

    Returns an index of the exported rows with their table name, line number, filing date and case number.
    """
    _register_request_views(spark, data_dir)
    output = Output.of(spark, "extract_request_tables", output_dir)

    def export_table(table_name: str) -> DataFrame:
        df = scan_table(spark, table_name)
        sorted_df = sort_into_slices(df, deliveries.delivery_order())
        output.export_csv(
            deliveries.with_display_headers(sorted_df.to(df.schema)), table_name
        )
        return number_sliced_rows(sorted_df, [], "line_no").select(
            F.lit(table_name).alias("table_name"), "line_no", *SORT_COLUMNS
        )

    return _run_and_union(
        spark,
        (
            partial(export_table, table_name)
            for table_name in _requested_tables(spark, prefix, allowed)
        ),
    )


def export_parties_csv(
    spark: SparkSession,
    data_dir: str,
    *,
    run_date: date = RUN_DATE,
    output_dir: str | None = None,
) -> DataFrame:
    """Export parties to a dated CSV directory and read them back. Lossless, except that empty strings become null."""
    parties = read_table(spark, data_dir, "parties")
    export_dir = Output.of(spark, "export_parties_csv", output_dir).export_csv(
        parties, run_date.isoformat()
    )
    return scan_csv(spark, export_dir, parties.schema)


def _make_subscription_factory(
    spark: SparkSession, data_dir: str, output_dir: str | None
) -> Callable[[str, str, str], Subscription]:
    """Return a factory that builds a ``Subscription`` from a recipient, table name and key column."""
    lake_files = read_table(spark, data_dir, "lake_files")
    output = Output.of(spark, "deliveries", output_dir)
    return partial(Subscription, lake=lake_files, output=output)


def _eviction_schema(*columns: str) -> StructType:
    full_schema = StructType.fromDDL(SCHEMAS["evictions"])
    return StructType([full_schema[column] for column in columns])


def _run_and_union(
    spark: SparkSession, steps: Iterable[Callable[[], DataFrame]]
) -> DataFrame:
    """Run steps concurrently and union their results. No step starts until all have been built without error."""
    return union_all(run_concurrently(spark, list(steps)))


def _register_request_views(spark: SparkSession, data_dir: str) -> None:
    for view_name, table_name in REQUEST_VIEWS.items():
        read_table(spark, data_dir, table_name).createOrReplaceTempView(view_name)


def _requested_tables(
    spark: SparkSession, prefix: str, allowed: Sequence[str]
) -> list[str]:
    if not (table_names := find_tables(spark, prefix, allowed)):
        raise LookupError(
            f"None of the tables {list(allowed)} exists with the prefix {prefix!r}."
        )
    return table_names


def _get_key_column(table_name: str, keys: Mapping[str, str]) -> str:
    if table_name not in keys:
        raise LookupError(f"The request names no key for the table {table_name}.")
    return keys[table_name]


def _filter_loaded_before(df: DataFrame, cutoff: date) -> DataFrame:
    """Return the rows loaded or last updated before ``cutoff``, or no rows if the table tracks neither date."""
    if "loaded_on" in df.columns:
        return df.where(F.col("loaded_on") < F.lit(cutoff))
    if "updated_at" in df.columns:
        return df.where(utc_date(F.col("updated_at")) < F.lit(cutoff))
    return df.limit(0)
