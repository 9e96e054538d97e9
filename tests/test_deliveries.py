from collections import Counter
from datetime import timedelta
from functools import partial

import pytest
from pyspark.sql import functions as F

from docketlake.operators import deliveries as operators
from docketlake.operators import relations
from docketlake.plans.deliveries import jobs
from docketlake.plans.deliveries.jobs import OUTREACH_COLUMNS, REQUESTS, RUN_DATE
from docketlake.sources.output import Output
from docketlake.sources.recipients import StaleDeliveryError, Subscription
from docketlake.sources.tables import read_table
from tests.models import lake as model
from tests.support import (
    assert_rows_equal,
    at,
    csv_files,
    read_csv_rows,
    lake,
    load,
    collect_rows,
)

NEXT_WEEK = RUN_DATE + timedelta(days=7)


@pytest.fixture
def histories(data_dir):
    objects = load(data_dir, "lake_files")
    return {recipient: model.delivered(objects, recipient) for recipient in REQUESTS}


@pytest.fixture
def evictions(data_dir):
    return load(data_dir, "evictions")


def assert_sorted_with_nulls_last(rows: list[dict]) -> None:
    sort_keys = [
        (
            not row["Date Filed"],
            row["Date Filed"],
            not row["Case Number"],
            row["Case Number"],
        )
        for row in rows
    ]
    assert sort_keys == sorted(sort_keys)


def test_weekly_delivery(spark, data_dir, histories, evictions, out, many_partitions):
    unsent = {
        name: [row for row in evictions if row["surrogate_key"] not in sent]
        for name, sent in histories.items()
    }
    expected = [
        (name, *map(row.get, (*OUTREACH_COLUMNS, "judgment")))
        for name, rows in unsent.items()
        for row in rows
    ]
    assert_rows_equal(jobs.weekly_delivery(spark, data_dir, output_dir=out), expected)

    for recipient, rows in unsent.items():
        staging_dir = out / f"deliveries/to-{recipient}/staging/2023-07-03/evictions"
        csv_rows = read_csv_rows(staging_dir / "delivery")
        assert Counter(row["Defendant Name"] for row in csv_rows) == Counter(
            row["defendant_name"] or "" for row in rows
        )
        assert_sorted_with_nulls_last([row for row in csv_rows if row["Case Number"]])
        assert read_csv_rows(staging_dir / "row_counts") == [
            {"rows_before": str(len(evictions)), "rows_after": str(len(rows))}
        ]


def test_release_delivery(spark, data_dir, histories, evictions, out):
    expected = []
    for recipient, sent in histories.items():
        expected += [
            (recipient, key, files[0].modified_at.date(), 0)
            for key, files in sent.items()
        ]
        new_key_counts = Counter(
            row["surrogate_key"]
            for row in evictions
            if row["surrogate_key"] not in sent
        )
        expected += [
            (recipient, key, RUN_DATE, row_count)
            for key, row_count in new_key_counts.items()
        ]
    for _ in range(2):
        assert_rows_equal(
            jobs.release_delivery(spark, data_dir, output_dir=out), expected
        )
    assert jobs.weekly_delivery(
        spark, data_dir, run_date=NEXT_WEEK, output_dir=out
    ).isEmpty()


def test_delivered_keys(spark, data_dir, histories):
    expected = [
        (
            recipient,
            key,
            len({file.path for file in files}),
            len(files),
            files[0].modified_at,
            files[-1].modified_at,
        )
        for recipient, sent in histories.items()
        for key, files in sent.items()
    ]
    assert_rows_equal(jobs.delivered_keys(spark, data_dir), expected)


def test_deliver_once_stream(spark, data_dir, histories, evictions, out):
    first_loads = {
        row["surrogate_key"]: row["loaded_on"]
        for row in sorted(evictions, key=lambda r: r["loaded_on"])[::-1]
    }
    expected = [
        (
            row["loaded_on"] + timedelta(days=7 - row["loaded_on"].weekday()),
            *map(row.get, OUTREACH_COLUMNS),
        )
        for row in evictions
        if row["surrogate_key"] not in histories["aid_north"]
        and row["loaded_on"] == first_loads[row["surrogate_key"]]
    ]
    assert_rows_equal(
        jobs.deliver_once_stream(spark, data_dir, output_dir=out), expected
    )
    written_rows = [
        (row["Delivery Date"], row["Surrogate Key"]) for row in read_csv_rows(out)
    ]
    assert_rows_equal(
        written_rows, [(str(day), key or "") for day, key, *_ in expected]
    )


def test_staging_keeps_duplicate_and_null_keys_and_only_release_updates_history(
    spark, write_tables, out
):
    history = lake(
        ("delivered/aid_north/1.csv", b"Surrogate Key,County\na,x\na,x\n"),
        (
            "delivered/aid_north/older/2.csv",
            b"County,Surrogate Key,Surrogate Key\nx,b,c\n",
        ),
        ("delivered/aid_north/3.csv", b"surrogate_key\nc\n"),
        ("delivered/aid_south/1.csv", b"County,Surrogate Key\nx,\nx, b\n"),
        ("delivered/aid_north_east/1.csv", b"Surrogate Key\nc\n"),
    )
    rows = [
        dict(surrogate_key=key, loaded_on=RUN_DATE) for key in ("b", "c", "c", None)
    ]
    input_dir = write_tables(lake_files=history, evictions=rows)
    expected = [("aid_north", key) for key in ("c", "c", None)] + [
        ("aid_south", key) for key in "bcc"
    ]

    for day in (RUN_DATE, RUN_DATE, NEXT_WEEK):
        staged_df = jobs.weekly_delivery(spark, input_dir, run_date=day, output_dir=out)
        assert_rows_equal(staged_df.select("recipient", "surrogate_key"), expected)
    north_dir = out / "deliveries/to-aid_north/staging/2023-07-03/evictions"
    assert len(read_csv_rows(north_dir / "delivery")) == 3
    assert [row["path"] for row in read_csv_rows(north_dir / "files_without_key")] == [
        "delivered/aid_north/3.csv"
    ]

    jobs.release_delivery(
        spark,
        input_dir,
        requests={"aid_north": "evictions"},
        stage_first=False,
        output_dir=out,
    )
    next_week_df = jobs.weekly_delivery(
        spark, input_dir, run_date=NEXT_WEEK, output_dir=out
    )
    assert_rows_equal(next_week_df.select("recipient", "surrogate_key"), expected[3:])


def test_release_preserves_empty_string_key(spark, write_tables, out):
    input_dir = write_tables(evictions=[dict(surrogate_key="", loaded_on=RUN_DATE)])
    options = dict(requests={"aid_north": "evictions"}, output_dir=out)
    assert collect_rows(jobs.release_delivery(spark, input_dir, **options)) == [
        ("aid_north", "", RUN_DATE, 1)
    ]
    assert jobs.weekly_delivery(spark, input_dir, **options).isEmpty()


def test_deduplicates_keys_across_batch_and_streaming_deliveries(
    spark, write_tables, out
):
    def write_evictions(keys: str) -> str:
        return write_tables(
            evictions=[dict(surrogate_key=key, loaded_on=RUN_DATE) for key in keys]
        )

    options = dict(requests={"aid_north": "evictions"}, output_dir=out)
    jobs.release_delivery(spark, write_evictions("a"), **options)
    input_dir = write_evictions("ab")
    jobs.weekly_delivery(spark, input_dir, run_date=NEXT_WEEK, **options)
    assert collect_rows(
        jobs.deliver_once_stream(spark, input_dir, output_dir=out).select(
            "surrogate_key"
        )
    ) == [("b",)]
    with pytest.raises(StaleDeliveryError):
        jobs.release_delivery(
            spark, input_dir, run_date=NEXT_WEEK, stage_first=False, **options
        )
    staged_df = jobs.weekly_delivery(
        spark, write_evictions("abc"), run_date=NEXT_WEEK, **options
    )
    assert collect_rows(staged_df.select("surrogate_key")) == [("c",)]


def test_each_request_table_is_delivered_incrementally_by_its_own_key(
    spark, data_dir, histories, evictions, out
):
    missed_date = RUN_DATE - timedelta(days=7)
    cases = load(data_dir, "court_cases")
    expected = []
    deliveries = [
        (name, "req_evictions", evictions, "surrogate_key", set(histories[name]))
        for name in histories
    ]
    for recipient, table, rows, key_col, sent in [
        *deliveries,
        ("aid_north", "req_cases", cases, "case_key", set()),
    ]:
        backfill_rows = [
            row
            for row in rows
            if (row.get("loaded_on") or row["updated_at"].date()) < missed_date
        ]
        for day, batch in ((missed_date, backfill_rows), (RUN_DATE, rows)):
            staged = [
                (row[key_col], row["case_number"], row["date_filed"])
                for row in batch
                if row[key_col] not in sent
            ]
            expected += [
                (day, recipient, table, None if key is None else str(key), *rest)
                for key, *rest in staged
            ]
            sent |= {row[0] for row in staged}

    for release in (False, True):
        assert_rows_equal(
            jobs.deliver_request_tables(
                spark, data_dir, release=release, output_dir=out
            ),
            expected,
        )
    staging_dir = out / "deliveries/to-aid_north/staging"
    assert sum(
        len(read_csv_rows(folder))
        for folder in staging_dir.glob("*/court_cases/delivery")
    ) == len(cases)
    tables = {"aid_north": "court_cases", "aid_south": "evictions"}
    assert jobs.weekly_delivery(
        spark, data_dir, run_date=NEXT_WEEK, requests=tables, output_dir=out
    ).isEmpty()


def test_delivers_custom_catalog_table_with_all_columns(spark, write_tables, out):
    spark.createDataFrame(
        [(7, "kept")], "appeal_no int, clerk_note string"
    ).createOrReplaceTempView("own_appeals")
    requests = {
        "aid": jobs.Request(
            prefix="own_", allowed=["own_appeals"], keys={"own_appeals": "appeal_no"}
        )
    }
    input_dir = write_tables(
        court_cases=[dict(case_key=1, case_number="A-1", state="SC", updated_at=at())]
    )
    jobs.deliver_request_tables(
        spark, input_dir, requests=requests, missed_dates=[], output_dir=out
    )
    delivered_rows = read_csv_rows(
        out / "deliveries/to-aid/staging/2023-07-03/own_appeals/delivery"
    )
    assert delivered_rows == [{"Appeal No": "7", "Clerk Note": "kept"}]
    assert (
        jobs.weekly_delivery(spark, input_dir, requests={"aid": "court_cases"})
        .first()
        .case_number
        == "A-1"
    )


def test_subscription_scans_requested_rows_once_and_parses_history_once(
    spark, write_tables, out, monkeypatch
):
    def with_row_counter(df, accumulator):
        return df.where(
            F.udf(lambda: accumulator.add(1) or True, "boolean").asNondeterministic()()
        )

    rows_read = spark.sparkContext.accumulator(0)
    rows_parsed = spark.sparkContext.accumulator(0)
    parse_records = operators.delivered_records
    monkeypatch.setattr(
        operators,
        "delivered_records",
        lambda df: with_row_counter(parse_records(df), rows_parsed),
    )
    history = lake(("delivered/aid/1.csv", b"Surrogate Key\n0\n1\n2\n"))
    lake_df = read_table(spark, write_tables(lake_files=history), "lake_files")
    subscription = Subscription(
        "aid", "evictions", "id", lake_df, Output.of(spark, "deliveries", out)
    )

    assert (
        subscription.stage(
            with_row_counter(spark.range(10), rows_read), RUN_DATE
        ).count()
        == 7
    )
    subscription.release(RUN_DATE)
    assert subscription.stage(spark.range(12), NEXT_WEEK).count() == 2
    assert (rows_read.value, rows_parsed.value) == (10, 3)


@pytest.mark.parametrize("broadcast_bytes", [0, relations.BROADCAST_BYTES])
def test_row_counts_handle_null_empty_and_duplicate_keys_and_empty_runs(
    spark, write_tables, out, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(
        operators,
        "join_lookup",
        partial(relations.join_lookup, broadcast_bytes=broadcast_bytes),
    )
    lake_df = read_table(spark, write_tables(), "lake_files")
    subscription = Subscription(
        "aid", "notes", "key", lake_df, Output.of(spark, "deliveries", out)
    )
    runs = [
        ([], []),
        ([None, None, "a"], [None, None, "a"]),
        ([None, "", "b", "b", *["a"] * 200], ["", "b", "b"]),
    ]

    for week, (input_keys, new_keys) in enumerate([*runs, (["", None], []), ([], [])]):
        day = RUN_DATE + timedelta(weeks=week)
        requested_df = spark.createDataFrame(list(zip(input_keys)), "key string")
        assert_rows_equal(
            subscription.stage(
                requested_df if input_keys else requested_df.limit(0), day
            ),
            zip(new_keys),
        )
        counts = csv_files(out / f"deliveries/to-aid/staging/{day}/notes/row_counts")
        assert counts == [
            [["rows_before", "rows_after"], [str(len(input_keys)), str(len(new_keys))]]
        ]
        subscription.release(day)


@pytest.mark.parametrize("sent_by", ["release", "stream"])
def test_release_revalidates_keys_after_history_changes(
    spark, write_tables, out, sent_by
):
    lake_df = read_table(spark, write_tables(), "lake_files")
    stale, other = (
        Subscription(
            "aid", "notes", "key", lake_df, Output.of(spark, "deliveries", out)
        )
        for _ in range(2)
    )
    requested_df = spark.createDataFrame([(None,)], "key string")
    stale.stage(requested_df, NEXT_WEEK)
    if sent_by == "release":
        other.stage(requested_df, RUN_DATE)
        other.release(RUN_DATE)
    else:
        other.stream_ledger().apply(
            requested_df.toDF("row_key").withColumn("sent_on", F.lit(RUN_DATE)), 0
        )
    with pytest.raises(StaleDeliveryError):
        stale.release(NEXT_WEEK)


def test_custom_run_date_stages_without_releasing(spark, write_tables, out):
    input_dir = write_tables(
        evictions=[dict(surrogate_key="a", loaded_on=RUN_DATE - timedelta(days=30))]
    )
    requests = {"aid_south": jobs.CATALOG_REQUESTS["aid_south"]}
    staged_df = jobs.deliver_request_tables(
        spark, input_dir, run_date=NEXT_WEEK, requests=requests, output_dir=out
    )
    assert collect_rows(staged_df.select("run_date", "row_key")) == [(NEXT_WEEK, "a")]
    assert not (out / "deliveries/to-aid_south/history").exists()


def test_request_tables_are_globally_sorted_across_files(
    spark, data_dir, out, many_partitions
):
    jobs.extract_request_tables(spark, data_dir, output_dir=out)
    extract_dir = out / "extract_request_tables"
    assert sorted(path.name for path in extract_dir.iterdir()) == [
        "req_cases",
        "req_evictions",
    ]
    assert len(csv_files(extract_dir / "req_cases")) > 1
    csv_rows = read_csv_rows(extract_dir / "req_cases")
    assert len(csv_rows) == len(load(data_dir, "court_cases"))
    assert list(csv_rows[0])[:5] == [
        "Case Key",
        "Case Number",
        "State",
        "County",
        "Clean Case Type",
    ]
    assert_sorted_with_nulls_last([row for row in csv_rows if row["Case Number"]])


def test_request_without_matching_tables_raises(spark, write_tables):
    with pytest.raises(LookupError):
        jobs.extract_request_tables(spark, write_tables(), prefix="other_")


def test_export_round_trips_special_characters_and_preserves_other_run_dates(
    spark, write_tables, out
):
    texts = [
        "a\rb",
        "a\r\nb",
        "\n",
        " x ",
        "   ",
        '"',
        '""',
        "\\",
        'a\\"b',
        ",",
        "N/A",
        "\t",
        "#x",
        "é𝒜",
        "null",
        None,
    ]
    rows = [
        dict(case_key=n, party_name=text, party_address=text, party_label_score=n / 7)
        for n, text in enumerate(texts)
    ]
    input_dir = write_tables(parties=rows)
    for day in (RUN_DATE, NEXT_WEEK, NEXT_WEEK):
        exported_df = jobs.export_parties_csv(
            spark, input_dir, run_date=day, output_dir=out
        )
        assert sorted(collect_rows(exported_df)) == [
            tuple(row.values()) for row in load(input_dir, "parties")
        ]
    assert [row["party_name"] or None for row in read_csv_rows(out)] == texts * 2
