"""Jobs that process scraped records. Each scrape of a case lands one JSON record in the source site's layout."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docketlake.operators import scraped_parties, scrapes
from docketlake.operators.cases import get_upsert_changes
from docketlake.operators.ordering import latest_per_key
from docketlake.operators.relations import filter_without_pushdown, prepare_lookup_table
from docketlake.operators.scrapes import LAYOUTS, Layouts
from docketlake.sources.output import Output
from docketlake.sources.state import ChangeTable, Versions
from docketlake.sources.tables import BATCH_BYTES, read_for_parsing, read_table
from docketlake.streaming.feed import TableFeed
from docketlake.streaming.scrapes import CaseUpserts, RawLanding
from docketlake.workspace import checkpoint


def land_scrapes_stream(
    spark: SparkSession,
    data_dir: str,
    *,
    batch_bytes: int = BATCH_BYTES,
    output_dir: str | None = None,
) -> DataFrame:
    """Stream records exactly once into a raw table per source, and return record counts by source and day."""
    output = Output.of(spark, "land_scrapes_stream", output_dir)
    feed = TableFeed(output, data_dir, "scraped_records", batch_bytes)
    landing = RawLanding(output, feed.generation)
    feed.run(landing.start)
    return scrapes.landing_summary(landing.records())


def compact_json_to_orc(
    spark: SparkSession,
    data_dir: str,
    *,
    source: str = "portal",
    schema: str = scrapes.PORTAL_SCHEMA,
    output_dir: str | None = None,
) -> DataFrame:
    """Compact one source's JSON into large ORC files, preserving nested fields and quarantining malformed payloads."""
    parsed = scrapes.unpack_json(
        _read_scraped_records(spark, data_dir).where(F.col("source") == source), schema
    )
    output = Output.of(spark, "compact_json_to_orc", output_dir)
    return output.store_with_quarantine(
        parsed.hint("rebalance"), f"source-{source}", "orc"
    ).drop("payload")


def standardize_sources(
    spark: SparkSession, data_dir: str, *, layouts: Layouts = LAYOUTS
) -> DataFrame:
    """Map every record to the standard schema, flagging invalid records and fields."""
    parsed = (
        scrapes.parse_sources(_read_scraped_records(spark, data_dir), layouts)
        .drop("payload")
        .distinct()
    )
    status = F.coalesce("reason", F.lit("ok")).alias("status")
    return scrapes.standardize_sources(parsed, layouts).select(
        "record_id",
        "case_key",
        "source",
        status,
        *scrapes.CASE_COLUMNS,
        "invalid_fields",
    )


def build_standard_cases(
    spark: SparkSession,
    data_dir: str,
    *,
    layouts: Layouts = LAYOUTS,
    output_dir: str | None = None,
) -> DataFrame:
    """Parse records into ORC, quarantine invalid ones, and write the latest record per case as the case table."""
    output = Output.of(spark, "build_standard_cases", output_dir)
    valid_records = output.store_with_quarantine(
        scrapes.parse_sources(_read_scraped_records(spark, data_dir), layouts),
        "records",
        "orc",
    )
    return output.store(
        scrapes.latest_cases(scrapes.standardize_sources(valid_records, layouts)),
        "cases",
    )


def build_standard_parties(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Write one labeled row per party in each case's latest valid record, in the schema the fee jobs expect.

    Cases whose record has no parties are exported to ``cases_without_parties``.
    """
    output = Output.of(spark, "build_standard_parties", output_dir)
    party_lists = checkpoint(
        scraped_parties.latest_party_lists(_read_scraped_records(spark, data_dir))
    )
    output.export_csv(
        party_lists.where(F.size("parties") == 0).drop("parties"),
        "cases_without_parties",
    )
    return output.store(scraped_parties.standard_parties(party_lists), "parties")


def upsert_cases_stream(
    spark: SparkSession,
    data_dir: str,
    *,
    layouts: Layouts = LAYOUTS,
    batch_bytes: int = BATCH_BYTES,
    output_dir: str | None = None,
) -> DataFrame:
    """Upsert streamed records into a case table. The final result matches ``build_standard_cases``."""
    output = Output.of(spark, "upsert_cases_stream", output_dir)
    feed = TableFeed(output, data_dir, "scraped_records", batch_bytes)
    upserts = CaseUpserts(output, layouts, feed.generation)
    feed.run(upserts.start)
    return upserts.cases()


def merge_scrapes_into_cases(
    spark: SparkSession,
    data_dir: str,
    *,
    layouts: Layouts = LAYOUTS,
    output_dir: str | None = None,
) -> DataFrame:
    """Upsert newly scraped cases into a stored copy of ``court_cases``, and return each row with its merge action.

    The table is copied once. Each merge then atomically writes only the changed rows, or nothing if there are no
    changes. The copy is scanned for the incoming keys, and is not shuffled as long as the key set is small.
    """
    output = Output.of(spark, "merge_scrapes_into_cases", output_dir)
    cases = read_table(spark, data_dir, "court_cases")
    base_snapshot = Versions(output / "original", cases.schema).write_once(0, cases)
    deduplicate = partial(latest_per_key, keys=["case_key"], recency=["updated_at"])
    change_table = ChangeTable(output / "cases", cases.schema, deduplicate)

    target = _upsert_cases(base_snapshot, change_table.read())
    valid_records = filter_without_pushdown(
        scrapes.parse_sources(_read_scraped_records(spark, data_dir), layouts),
        F.isnull("reason"),
    )
    incoming = checkpoint(
        scrapes.latest_cases(scrapes.standardize_sources(valid_records, layouts))
    )
    changes = change_table.append(get_upsert_changes(target, incoming))
    return _upsert_cases(target.withColumn("merge_action", F.lit("kept")), changes)


def _upsert_cases(target: DataFrame, updates: DataFrame) -> DataFrame:
    return target.join(
        prepare_lookup_table(updates.select("case_key")), "case_key", "left_anti"
    ).unionByName(updates)


def _read_scraped_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_for_parsing(spark, data_dir, "scraped_records")
