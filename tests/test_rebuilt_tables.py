"""Stream results match a single fresh run when the source table is overwritten, compacted or corrected between runs."""

import os
from datetime import date
from pathlib import Path

import pytest

from docketlake.plans.deliveries.jobs import deliver_once_stream
from docketlake.plans.scrapes.jobs import land_scrapes_stream
from docketlake.sources.ledger import Ledger
from docketlake.sources.output import Output
from docketlake.sources.tables import SCHEMAS
from docketlake.streaming.deliveries import RecurringDelivery
from tests.support import assert_rows_equal, read_csv_rows, read_folder, collect_rows
from tests.test_streams import INCREMENTAL_STREAM_CASES, load, record


def parts(input_dir: str, table: str) -> set[Path]:
    return set(Path(input_dir, f"{table}.parquet").glob("part-*"))


def read_surrogate_keys(output_dir: Path) -> list[str]:
    return sorted(row["Surrogate Key"] for row in read_csv_rows(output_dir))


def with_defendant_name(rows: list[dict], name: str) -> list[dict]:
    return [{**row, "defendant_name": name} for row in rows]


@pytest.mark.parametrize(
    "job, table, first, later, column, expected", INCREMENTAL_STREAM_CASES
)
def test_overwrite_with_new_rows_and_compaction_do_not_double_count(
    spark, save_table, out, job, table, first, later, column, expected
):
    def run_and_collect(input_dir: str) -> list:
        return sorted(
            value
            for (value,) in collect_rows(
                job(spark, input_dir, output_dir=out).select(column)
            )
        )

    run_and_collect(save_table(table, first))
    input_dir = save_table(table, first[:1], later)
    files_to_compact = parts(input_dir, table)
    save_table(table, first[1:], mode="append")
    assert run_and_collect(input_dir) == expected

    save_table(table, first[:1] + later, mode="append")
    for part_file in files_to_compact:
        part_file.unlink()
    assert run_and_collect(input_dir) == expected
    assert read_surrogate_keys(out) == (expected if job is deliver_once_stream else [])


def test_overwrite_delivers_inserted_rows_but_not_updated_rows(
    spark, save_table, out, monkeypatch
):
    monkeypatch.setattr("docketlake.sources.ledger.BUCKET_ROWS", 2)
    unchanged_rows = load(0, "twice", "twice", None, "")
    input_dir = save_table(
        "evictions",
        unchanged_rows + with_defendant_name(load(0, "corrected", "joined"), "Old"),
    )
    deliver_once_stream(spark, input_dir, output_dir=out)
    initial_files = read_folder(
        out / "deliveries/to-aid_north/stream/evictions/deliveries"
    )

    new_rows = (
        with_defendant_name(load(0, "corrected", "joined"), "New")
        + load(0, "twice")
        + load(-1, "", "early")
    )
    save_table(
        "evictions",
        new_rows,
        unchanged_rows + with_defendant_name(load(0, "joined"), "Old"),
    )
    delivered_df = deliver_once_stream(spark, input_dir, batch_bytes=1, output_dir=out)

    null_name_rows = [
        (key, None) for key in ("twice", "twice", "twice", None, "", "early")
    ]
    expected = [
        *null_name_rows,
        ("corrected", "Old"),
        ("joined", "Old"),
        ("joined", "New"),
    ]
    assert_rows_equal(delivered_df.select("surrogate_key", "defendant_name"), expected)
    assert read_surrogate_keys(out) == sorted(key or "" for key, _ in expected)
    assert (
        initial_files.items()
        <= read_folder(
            out / "deliveries/to-aid_north/stream/evictions/deliveries"
        ).items()
    )


def test_overwrite_during_startup_does_not_redeliver_rows(
    spark, save_table, out, monkeypatch
):
    rows = load(0, "a", "a", "b")
    original_start = RecurringDelivery.start
    input_dir = save_table("evictions", rows)
    deliver_once_stream(spark, input_dir, output_dir=out)

    def overwrite_and_start(delivery, loads):
        save_table("evictions", rows + load(1, "c"))
        return original_start(delivery, loads)

    monkeypatch.setattr(RecurringDelivery, "start", overwrite_and_start)
    deliver_once_stream(spark, input_dir, output_dir=out)
    assert read_surrogate_keys(out) == ["a", "a", "b", "c"]


def test_restart_exports_pending_rows_after_source_file_is_deleted(
    spark, save_table, out, stop_at
):
    input_dir = save_table("evictions", load(0, "a", *["flood"] * 2_345))
    with stop_at(Output, "export_csv"):
        deliver_once_stream(spark, input_dir, output_dir=out)
    deliver_once_stream(
        spark, save_table("evictions", load(0, "a") + load(1, "b")), output_dir=out
    )
    assert read_surrogate_keys(out) == ["a", "b", *["flood"] * 2_345]


def test_rerun_does_not_read_processed_files(spark, save_table, out):
    input_dir = save_table("evictions", load(0, "a"))
    (part_file,) = parts(input_dir, "evictions")
    # Rename the file to sort last, because Spark infers the table schema from the first file.
    processed_file = part_file.rename(part_file.with_name("z.parquet"))
    deliver_once_stream(spark, input_dir, output_dir=out)

    # Corrupt the file so that any read fails, preserving its size and modification time.
    original_stat = processed_file.stat()
    processed_file.write_bytes(bytes(original_stat.st_size))
    os.utime(processed_file, ns=(original_stat.st_atime_ns, original_stat.st_mtime_ns))
    save_table("evictions", load(2, "a", "b"), load(1, "b"), mode="append")
    df = deliver_once_stream(spark, input_dir, batch_bytes=1, output_dir=out).select(
        "delivery_date", "surrogate_key"
    )
    assert_rows_equal(df, [(date(2023, 6, 5), "a"), (date(2023, 6, 12), "b")])


def test_handles_catalog_table_overwrite(spark, out):
    spark.sql("CREATE DATABASE rebuilt")
    spark.createDataFrame([], SCHEMAS["lake_files"]).write.saveAsTable(
        "rebuilt.lake_files"
    )
    for rows in (load(0, "a"), load(0, "a", "a") + load(1, "a", "b")):
        df = spark.createDataFrame(rows, SCHEMAS["evictions"]).coalesce(1)
        df.write.saveAsTable(
            "rebuilt.evictions", mode="overwrite", partitionBy="loaded_on"
        )
        deliver_once_stream(spark, "catalog:rebuilt", output_dir=out)
    assert read_surrogate_keys(out) == ["a", "a", "b"]


def test_restart_does_not_reingest_landed_records_from_new_files(
    spark, save_table, out, stop_at
):
    input_dir = save_table("scraped_records", [record(1, 0, "{}")])
    with stop_at(Ledger, "apply"):
        land_scrapes_stream(spark, input_dir, output_dir=out)
    for mode in ("overwrite", "append"):
        save_table(
            "scraped_records", [record(1, 0, "{}"), record(2, 0, "{}")], mode=mode
        )
        assert land_scrapes_stream(spark, input_dir, output_dir=out).first().landed == 2
