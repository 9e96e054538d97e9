import json
from datetime import date

from docketlake.plans.scrapes import jobs
from tests.support import (
    assert_rows_equal,
    at,
    read_csv_rows,
    read_folder,
    collect_rows,
)


def records(
    *payloads: str | dict | None, source: str = "portal", first_id: int = 0
) -> list[dict]:
    serialized = [
        json.dumps(payload) if isinstance(payload, dict) else payload
        for payload in payloads
    ]
    return [
        dict(
            record_id=n,
            case_key=n,
            source=source,
            scraped_at=at(5),
            landed_at=at(6),
            payload=text,
        )
        for n, text in enumerate(serialized, first_id)
    ]


def test_payload_must_be_a_single_valid_json_object(spark, write_tables):
    # Synthetic payloads, deliberately malformed.
    invalid = [None, "", "[]", "[{}]", "null", "1", '"a"', "<html>"]
    invalid += ["{", '{"a": 1}x', "{}{}", "{},{}", "{}]", "{'a': 1}"]
    invalid += [
        '{"a": NaN}',
        '{"a": 1,}',
        '{"a": 01}',
        '{"a": "\n"}',
        '{"a": "\\q"}',
        '{},{"_seal": "0"}]',
    ]
    valid = [
        "{}",
        ' {"a": [{"b": null}]}\r\n',
        '{"a": 1, "a": 2}',
        '{"_seal": {}}',
        {"clerk_note": "x" * 500_000},
    ]
    result = jobs.standardize_sources(
        spark, write_tables(scraped_records=records(*invalid, *valid))
    )
    statuses = [
        status
        for (status,) in collect_rows(result.orderBy("record_id").select("status"))
    ]
    assert statuses == ["bad_payload"] * len(invalid) + ["ok"] * len(valid)


def test_invalid_value_does_not_affect_other_fields(spark, write_tables):
    portal = records(
        {
            "state": " sc ",
            "case_type": "RULE TO VACATE",
            "filed": " 2020-02-29 ",
            "disposed": "2021-02-29",
            "claim": 12,
        },
        {
            "state": "",
            "case_type": "Bad Debt",
            "filed": "2020-2-29",
            "disposed": "2020-02-29\n",
            "claim": "1e999",
        },
        {
            "case_type": "Small Claims",
            "filed": "1582-10-10",
            "disposed": " ",
            "claim": "$ 1,250.50",
        },
    )
    docket = records(
        {
            "Type": "Tort",
            "FileDate": "02/29/2020",
            "CloseDate": "2020-02-29",
            "Amount": "5d",
        },
        source="docket",
        first_id=3,
    )
    registry = records(
        {"court": "none", "matter": {"opened": 20200229, "claim": "$"}},
        source="registry",
        first_id=4,
    )
    result = jobs.standardize_sources(
        spark, write_tables(scraped_records=(portal + docket + registry) * 2)
    )

    leap_day = date(2020, 2, 29)
    columns = [
        "state",
        "clean_case_type",
        "date_filed",
        "principal_amount",
        "invalid_fields",
    ]
    assert collect_rows(result.orderBy("record_id").select(columns)) == [
        ("SC", "eviction", leap_day, 12.0, ["date_disposed"]),
        (None, "debt", None, None, ["date_filed", "date_disposed", "principal_amount"]),
        (None, "small claims", date(1582, 10, 10), 1250.5, []),
        (None, "other", leap_day, None, ["date_disposed", "principal_amount"]),
        (None, None, leap_day, None, ["principal_amount"]),
    ]


def test_compaction_preserves_nested_fields_and_quarantines_invalid_payloads(
    spark, write_tables, out
):
    nested = {
        "state": " x",
        "county": "",
        "claim": 7,
        "hearing_information": [],
        "parties": [{"name": "é"}, None, {}],
    }
    input_dir = write_tables(scraped_records=records(nested, "{") * 2)
    for _ in range(2):
        compacted_df = jobs.compact_json_to_orc(spark, input_dir, output_dir=out)
        parties = [dict(type=None, name="é"), None, dict(type=None, name=None)]
        assert collect_rows(compacted_df.select(*nested)) == [
            (" x", "", "7", [], parties)
        ]
    zones = out / "compact_json_to_orc/source-portal"
    assert len(list((zones / "zone=clean").glob("*.zstd.orc"))) == 1
    assert collect_rows(
        spark.read.orc(str(zones / "zone=quarantine")).select("payload", "reason")
    ) == [("{", "bad_payload")]


def test_merge_is_idempotent_and_ignores_uncommitted_version(spark, write_tables, out):
    cases = [
        dict(
            case_key=key,
            state="TX",
            county="Old",
            disposition="dismissed",
            updated_at=at(hour),
        )
        for key, hour in ((0, 4), (1, 5), (9, 0))
    ]
    input_dir = write_tables(
        court_cases=cases, scraped_records=records(*[{"state": "SC"}] * 3)
    )
    columns = [
        "case_key",
        "state",
        "county",
        "disposition",
        "updated_at",
        "merge_action",
    ]
    expected = [
        (0, "SC", "Old", "dismissed", at(5), "updated"),
        (1, "TX", "Old", "dismissed", at(5), "kept"),
        (2, "SC", None, None, at(5), "inserted"),
        (9, "TX", "Old", "dismissed", at(0), "kept"),
    ]
    assert_rows_equal(
        jobs.merge_scrapes_into_cases(spark, input_dir, output_dir=out).select(columns),
        expected,
    )

    uncommitted_dir = out / "merge_scrapes_into_cases/cases/changes/v1"
    uncommitted_dir.mkdir()
    (uncommitted_dir / "part-0.parquet").write_text(
        "half a file, made up for this test"
    )
    files_before_rerun = read_folder(out)
    rerun_df = jobs.merge_scrapes_into_cases(spark, input_dir, output_dir=out)
    assert_rows_equal(
        rerun_df.select(columns), [(*row[:-1], "kept") for row in expected]
    )
    assert read_folder(out) == files_before_rerun
    assert (
        spark.read.parquet(
            str(out / "merge_scrapes_into_cases/cases/changes/v0")
        ).count()
        == 2
    )


def test_case_and_parties_use_only_latest_valid_record(spark, write_tables, out):
    raw_parties = [
        {"type": " Defendant", "name": " Ann  Lée "},
        None,
        {"name": "Oak LLC"},
        {"type": "x", "name": " "},
    ]
    rescrapes = records(
        {"county": "Old", "parties": [{"name": "Old"}]},
        {"state": "sc", "parties": raw_parties * 2},
        "{",
    )
    styles = [{"Style": "A Bank v. B v. C"}, {"Style": "A V. B"}, {"Style": " v. ..."}]
    other_records = records(*styles, source="docket", first_id=3) + records(
        {}, source="kiosk", first_id=6
    )
    input_dir = write_tables(
        scraped_records=([row | {"case_key": 0} for row in rescrapes] + other_records)
        * 2
    )

    cases = jobs.build_standard_cases(spark, input_dir).select(
        "case_key", "record_id", "state", "county"
    )
    assert_rows_equal(
        cases, [(0, 1, "SC", None), *((key, key, None, None) for key in (3, 4, 5))]
    )
    parties = jobs.build_standard_parties(spark, input_dir, output_dir=out).drop(
        "party_label_score"
    )
    expected = [
        *((0, "defendant", position, "Ann  Lée", "person", 1) for position in (1, 2)),
        *((0, None, position, "Oak LLC", "entity", 1) for position in (1, 2)),
        (3, "plaintiff", 1, "A Bank", "entity", 3),
        (3, "defendant", 1, "B v. C", "person", 3),
        (5, "defendant", 1, "...", None, 5),
    ]
    assert_rows_equal(parties, expected)
    assert [row["case_key"] for row in read_csv_rows(out)] == ["4"]
