"""All court records and names in this file are synthetic test data."""

import json
from datetime import UTC, date, datetime, timedelta

import pytest

from docketlake.plans.deliveries.jobs import deliver_scraped_evictions
from docketlake.plans.specs import build_sql
from docketlake.sources.ledger import Ledger
from docketlake.sources.output import Output
from docketlake.sources.state import ChangeTable, Versions
from tests.support import (
    assert_rows_equal,
    at,
    read_csv_rows,
    read_folder,
    collect_rows,
    run_duckdb_query,
)

FIRST_MONDAY = date(2023, 7, 3)
LAST_INSTANT_BEFORE_CUTOFF = datetime(2023, 6, 29, 23, 59, 59, 999_999, UTC)


def get_monday(week: int) -> date:
    return FIRST_MONDAY + timedelta(weeks=week)


def make_scrape(
    record_id: int,
    case_key: int,
    week: int,
    case_type: str = "Eviction",
    hour: int | None = None,
    **fields,
):
    """Build a portal record that lands one microsecond before the delivery cutoff for ``week``."""
    return dict(
        record_id=record_id,
        case_key=case_key,
        source="portal",
        scraped_at=at(record_id if hour is None else hour),
        landed_at=LAST_INSTANT_BEFORE_CUTOFF + timedelta(weeks=week),
        payload=json.dumps({"case_type": case_type, **fields}),
    )


def sent_by(spark, input_dir, output_dir, **options) -> list[tuple]:
    delivered_df = deliver_scraped_evictions(
        spark, input_dir, output_dir=output_dir, **options
    )
    rows = sorted(
        collect_rows(delivered_df.select("case_key", "delivery_date", "record_id"))
    )
    exported_rows = [
        (int(row["Case Key"]), row["Delivery Date"])
        for row in read_csv_rows(output_dir)
    ]
    assert sorted(exported_rows) == [
        (case_key, str(delivery_date)) for case_key, delivery_date, _ in rows
    ]
    return rows


def test_incremental_runs_match_full_run_and_write_standard_tables(
    spark, data_dir, out
):
    _, expected = run_duckdb_query(build_sql("deliver_scraped_evictions"), data_dir)
    runs = [
        (get_monday(1), get_monday(1)),
        (get_monday(4), get_monday(4)),
        (get_monday(2), get_monday(4)),
        (None, date.max),
    ]
    for last_monday, delivered_through in runs:
        delivered_df = deliver_scraped_evictions(
            spark, data_dir, last_monday=last_monday, output_dir=out
        )
        assert_rows_equal(
            delivered_df, [row for row in expected if row[1] <= delivered_through]
        )

    for table in ("cases", "parties"):
        columns, rows = run_duckdb_query(build_sql(f"build_standard_{table}"), data_dir)
        stored_df = spark.read.parquet(str(out / "deliver_scraped_evictions" / table))
        assert stored_df.columns == columns
        assert_rows_equal(stored_df, rows)
    batch_dates = sorted(
        path.name[:10] for path in (out / "deliver_scraped_evictions/records").iterdir()
    )
    assert batch_dates[1:] == [str(get_monday(2)), str(get_monday(5))]
    assert len(read_csv_rows(out)) == len(expected)
    for partition_dir in out.glob(
        "deliver_scraped_evictions/deliveries/*/by_delivery_date=*"
    ):
        sort_keys = [
            (row["Date Filed"] or "~", row["Case Number"] or "~")
            for row in read_csv_rows(partition_dir)
        ]
        assert sort_keys == sorted(sort_keys)


def test_case_is_delivered_once_when_latest_record_first_becomes_eviction(
    spark, save_table, out
):
    parties = [
        ("defendant", "B"),
        ("plaintiff", "P"),
        (" DEFENDANT ", " A "),
        ("defendant", " "),
        ("defendant", "B"),
    ]
    records = [
        *[
            make_scrape(
                1,
                1,
                0,
                parties=[dict(type=role, name=name) for role, name in parties],
                state="sc",
            )
        ]
        * 2,
        make_scrape(2, 1, 1, "Debt"),
        make_scrape(3, 1, 2),
        make_scrape(4, 2, 0)
        | dict(landed_at=LAST_INSTANT_BEFORE_CUTOFF + timedelta(microseconds=1)),
        make_scrape(5, 3, 0, "Debt"),
        make_scrape(6, 3, 3),
        make_scrape(7, 4, 0),
        make_scrape(8, 4, 0, "Debt", hour=7),
        make_scrape(10, 5, 0, "Debt"),
        make_scrape(9, 5, 1),
        make_scrape(11, 6, 0),
        make_scrape(12, 6, 0) | dict(payload="{"),
        make_scrape(13, 7, 0) | dict(source="kiosk"),
    ]
    expected = [
        (1, get_monday(0), 1),
        (2, get_monday(1), 4),
        (3, get_monday(3), 6),
        (6, get_monday(0), 11),
    ]
    assert sent_by(spark, save_table("scraped_records", records), out) == expected
    assert {(row["State"], row["Defendants"]) for row in read_csv_rows(out)} == {
        ("SC", "B, A, B"),
        ("", ""),
    }
    quarantine_df = spark.read.parquet(
        str(out / "deliver_scraped_evictions/records/*/zone=quarantine")
    )
    assert_rows_equal(
        quarantine_df.select("record_id", "reason"),
        [(12, "bad_payload"), (13, "unknown_source")],
    )


def test_table_rebuild_does_not_redeliver_and_late_records_go_in_next_delivery(
    spark, save_table, out
):
    initial = [make_scrape(1, 1, 0), make_scrape(5, 2, 0, "Debt")]
    assert sent_by(spark, save_table("scraped_records", initial), out) == [
        (1, get_monday(0), 1)
    ]
    delivered_files = read_folder(out / "deliver_scraped_evictions/deliveries")

    for table in ("cases", "parties"):
        spark.range(0).write.parquet(
            str(out / "deliver_scraped_evictions" / table), mode="overwrite"
        )
    assert sent_by(
        spark, save_table("scraped_records", initial[::-1], initial), out
    ) == [(1, get_monday(0), 1)]

    late_records = [make_scrape(2, 1, 0), make_scrape(3, 2, 0), make_scrape(4, 3, -2)]
    expected = [(1, get_monday(0), 1), (3, get_monday(1), 4)]
    assert (
        sent_by(spark, save_table("scraped_records", initial + late_records), out)
        == expected
    )
    assert (
        delivered_files.items()
        <= read_folder(out / "deliver_scraped_evictions/deliveries").items()
    )
    cases_df = spark.read.parquet(str(out / "deliver_scraped_evictions/cases"))
    assert_rows_equal(
        cases_df.select("case_key", "record_id"), [(1, 2), (2, 5), (3, 4)]
    )


@pytest.mark.parametrize(
    "owner, step",
    [
        (Ledger, "apply"),
        (Output, "export_csv"),
        (ChangeTable, "append"),
        (Versions, "write_next"),
    ],
)
def test_delivers_exactly_once_when_interrupted_before_any_step(
    spark, save_table, out, stop_at, owner, step
):
    input_dir = save_table(
        "scraped_records", [make_scrape(1, 1, 0), make_scrape(3, 2, 0, "Debt")]
    )
    with stop_at(owner, step):
        deliver_scraped_evictions(spark, input_dir, output_dir=out)
    save_table(
        "scraped_records",
        [make_scrape(2, 2, 1), make_scrape(4, 1, 1), make_scrape(5, 3, 1)],
        mode="append",
    )
    assert sent_by(spark, input_dir, out) == [
        (1, get_monday(0), 1),
        (3, get_monday(1), 5),
    ]
