"""Streams reach the same final state regardless of micro-batch boundaries or mid-batch failures."""

from datetime import date, timedelta
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from docketlake.plans.deliveries.jobs import deliver_once_stream
from docketlake.plans.filings.jobs import daily_filings_stream
from docketlake.plans.scrapes.jobs import land_scrapes_stream, upsert_cases_stream
from docketlake.plans.uploads.jobs import ingest_uploads_stream
from docketlake.sources.output import Output
from docketlake.sources.production import ProductionStore
from docketlake.sources.recipients import Subscription
from docketlake.sources.state import Versions
from docketlake.sources.tables import BATCH_BYTES, SCHEMAS
from docketlake.streaming.deliveries import RecurringDelivery
from docketlake.streaming.filings import DailyFilingCounts
from docketlake.streaming.scrapes import CaseUpserts, RawLanding
from tests.support import assert_rows_equal, at, read_csv_rows, lake, collect_rows

THURSDAY = date(2023, 6, 1)


@pytest.fixture
def output(spark, out):
    return Output.of(spark, "stream", out)


@pytest.fixture
def feed(spark, output, monkeypatch):
    """Run each batch on a new job instance. The last batch fails after its first write and is then retried."""
    original_write_once = Versions.write_once

    def write_then_fail(self, version, df):
        original_write_once(self, version, df)
        raise RuntimeError("a crash made up for the test")

    def run_batches(make_job, schema, *batches):
        landing = Versions(output / "landing", schema)
        for batch_id, rows in enumerate(batches):
            landing.write_once(
                batch_id, spark.createDataFrame(rows, schema).coalesce(1)
            )
            if batch_id == len(batches) - 1:
                failing_job = make_job()
                with monkeypatch.context() as patch, pytest.raises(
                    StreamingQueryException, match="made up"
                ):
                    patch.setattr(Versions, "write_once", write_then_fail)
                    failing_job.start(landing.stream(BATCH_BYTES)).awaitTermination()
            make_job().start(landing.stream(BATCH_BYTES)).awaitTermination()
        return make_job()

    return run_batches


def record(
    record_id: int,
    hour: int,
    payload: str | None,
    source: str = "portal",
    landed: int = 0,
) -> dict:
    return dict(
        record_id=record_id,
        case_key=1,
        source=source,
        scraped_at=at(hour),
        landed_at=at(landed),
        payload=payload,
    )


def make_filing(day: int, posted_hour: int) -> dict:
    return dict(
        state="SC",
        county="A",
        year=2020,
        month=2,
        day=day,
        case_information="Rule to Vacate",
        posted_at=at(posted_hour),
    )


def load(week: int, *keys: str | None) -> list[dict]:
    return [
        dict(surrogate_key=key, loaded_on=THURSDAY + timedelta(weeks=week))
        for key in keys
    ]


# Each case: job, source table, initial rows, later rows (tied, late, duplicate or new), result column, expected values.
INCREMENTAL_STREAM_CASES = [
    (
        daily_filings_stream,
        "filings",
        [make_filing(1, 0), make_filing(1, 5)],
        [make_filing(1, n) for n in (5, 2, 9)],
        "filings",
        [5],
    ),
    (
        land_scrapes_stream,
        "scraped_records",
        [record(1, 0, "{}", landed=5)],
        [
            record(1, 0, "{}", landed=5),
            record(2, 0, "{}", landed=5),
            record(3, 0, "{}", landed=1),
        ],
        "landed",
        [3],
    ),
    (
        upsert_cases_stream,
        "scraped_records",
        [record(1, 0, "{}", landed=5)],
        [record(2, 1, "{}")],
        "record_id",
        [2],
    ),
    (
        deliver_once_stream,
        "evictions",
        load(2, "a", "a") + load(3, "a"),
        load(3, "b") + load(1, "c") + load(4, "a", "b"),
        "surrogate_key",
        ["a", "a", "b", "c"],
    ),
]


@pytest.mark.parametrize(
    "is_rewritten", [False, True], ids=["a new file", "a rewritten file"]
)
@pytest.mark.parametrize(
    "job, table, first, later, column, expected", INCREMENTAL_STREAM_CASES
)
def test_rerun_handles_tied_late_and_duplicate_rows(
    spark,
    write_tables,
    tmp_path,
    out,
    job,
    table,
    first,
    later,
    column,
    expected,
    is_rewritten,
):
    input_dir = tmp_path / "data"
    (input_dir / f"{table}.parquet").mkdir(parents=True)
    for name, rows in [
        ("a", first),
        ("a", first + later) if is_rewritten else ("b", later),
    ]:
        staging_dir = Path(write_tables(**{table: rows}))
        (staging_dir / f"{table}.parquet").replace(
            input_dir / f"{table}.parquet/{name}.parquet"
        )
        (staging_dir / "lake_files.parquet").replace(input_dir / "lake_files.parquet")
        result = job(spark, str(input_dir), output_dir=out)
    assert sorted(value for (value,) in collect_rows(result.select(column))) == expected


def test_size_limited_batches_handle_out_of_order_loads(spark, write_tables, out):
    input_dir = Path(write_tables())
    (input_dir / "evictions.parquet").unlink()
    for rows in (load(2, "a", "b"), load(1, "a"), load(1, "a")):
        df = spark.createDataFrame(rows, SCHEMAS["evictions"])
        df.coalesce(1).write.parquet(
            str(input_dir / "evictions.parquet"), mode="append"
        )
    delivered_df = deliver_once_stream(
        spark, str(input_dir), batch_bytes=1, output_dir=out
    )
    expected = [
        (date(2023, 6, 12), "a"),
        (date(2023, 6, 12), "a"),
        (date(2023, 6, 19), "b"),
    ]
    assert_rows_equal(delivered_df.select("delivery_date", "surrogate_key"), expected)
    assert (
        len(
            list(
                out.glob(
                    "deliveries/to-aid_north/history/evictions/streamed/changes/v*"
                )
            )
        )
        == 3
    )


def test_validates_uploads_against_previous_runs_and_initial_production_state(
    spark, write_tables, out, monkeypatch
):
    objects = lake(
        ("prod/b/1.csv", b"k\n1\n"),
        ("prod/b/2.csv", b"x\n"),
        ("staging/a/1.csv", b"k\n1\n"),
        ("staging/a/2.csv", b"x\n2\n"),
        ("staging/b/2.csv", b"k\n2\n"),
        ("staging/a/3.csv", b"k\n3\n"),
        ("staging/b/3.csv", b"k\n3\n"),
        ("staging/c/late.csv", b"k\n4\n5\n"),
    )
    original_promote = ProductionStore.promote

    def promote_then_fail(*args):
        original_promote(*args)
        raise RuntimeError("a crash made up for the test")

    ingest_uploads_stream(spark, write_tables(lake_files=objects[:5]), output_dir=out)
    input_dir = write_tables(lake_files=objects)
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="made up"
    ):
        patch.setattr(ProductionStore, "promote", promote_then_fail)
        ingest_uploads_stream(spark, input_dir, output_dir=out)

    expected_verdicts = [
        "accepted",
        "staging_header",
        "accepted",
        "staging_folder",
        "prod_folder",
        "accepted",
    ]
    result = ingest_uploads_stream(spark, input_dir, output_dir=out).select(
        "path", "verdict"
    )
    assert_rows_equal(
        result, zip((upload["path"] for upload in objects[2:]), expected_verdicts)
    )
    assert [
        row["k"] for row in read_csv_rows(out / "ingest_uploads_stream/lake/prod")
    ] == ["1", "1", "2", "4", "5"]
    assert spark.table("src_late").count() == 2


def test_key_is_delivered_only_with_its_first_load(spark, output, out, feed):
    loads = spark.createDataFrame(
        [], "surrogate_key string, case_number string, date_filed date, loaded_on date"
    )
    history = spark.createDataFrame(
        lake(("delivered/aid/1.csv", b"Surrogate Key\nold\n")), SCHEMAS["lake_files"]
    )
    subscription = Subscription("aid", "evictions", "surrogate_key", history, output)
    batches = [
        load(0, "old", "a", "a", None) + load(1, "a", "b", None),
        load(1, "b") + load(90, "a", "b", "c", None, "old"),
    ]
    delivery = feed(
        lambda: RecurringDelivery(subscription, loads.schema), loads.schema, *batches
    )

    week_key_pairs = [(0, "a"), (0, "a"), (0, None), (1, "b"), (1, "b"), (90, "c")]
    expected = [
        (THURSDAY + timedelta(weeks=week, days=4), key) for week, key in week_key_pairs
    ]
    assert_rows_equal(
        delivery.sent().select("delivery_date", "surrogate_key"), expected
    )
    assert len(read_csv_rows(out)) == len(expected)


def test_late_duplicate_and_invalid_records_do_not_overwrite_latest_record(
    spark, output, out, feed
):
    first = [
        record(2, 5, '{"county": "tied but earlier"}'),
        record(3, 5, '{"state": "sc"}'),
    ]
    second = [
        *first,
        record(9, 1, '{"county": "late"}'),
        record(4, 9, "{"),
        record(5, 9, "{}", source="kiosk"),
    ]
    upserts = feed(
        lambda: CaseUpserts(output), SCHEMAS["scraped_records"], first, second
    )

    assert collect_rows(upserts.cases().select("record_id", "state", "county")) == [
        (3, "SC", None)
    ]
    quarantine_df = spark.read.parquet(str(out / "stream/records/*/zone=quarantine"))
    assert_rows_equal(
        quarantine_df.select("payload", "reason"),
        [("{", "bad_payload"), ("{}", "unknown_source")],
    )


def test_replayed_batch_is_not_counted_twice(output, feed):
    batches = [make_filing(1, 0), make_filing(1, 0)], [
        make_filing(1, 9000),
        make_filing(29, 9001),
        make_filing(30, 9002),
    ]
    counter = feed(lambda: DailyFilingCounts(output), SCHEMAS["filings"], *batches)
    assert_rows_equal(
        counter.counts(),
        [
            ("SC", "A", date(2020, 2, 1), 3, at(9000)),
            ("SC", "A", date(2020, 2, 29), 1, at(9001)),
        ],
    )


def test_replayed_batch_is_not_ingested_twice(spark, output):
    landing = RawLanding(output)
    batch_df = spark.createDataFrame([record(1, 0, "{}")], SCHEMAS["scraped_records"])
    for _ in range(2):
        landing.handle_batch(batch_df, 0)
    assert landing.records().count() == 1


def test_landing_removes_high_volume_and_late_arriving_duplicates(
    spark, write_tables, out
):
    records = [
        *[record(1, 0, "{}")] * 25_000,
        record(1, 0, "{}", landed=9000),
        record(2, 23, None),
        record(3, 24, "{}", source="../é"),
    ]
    summary = land_scrapes_stream(
        spark, write_tables(scraped_records=records), output_dir=out
    )
    assert_rows_equal(
        summary,
        [("portal", date(2023, 1, 1), 1, 1, 1), ("../é", date(2023, 1, 2), 1, 0, 1)],
    )
    assert (out / "land_scrapes_stream/records/zone=raw/by_source=portal").is_dir()
