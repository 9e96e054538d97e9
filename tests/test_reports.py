from collections import Counter
from datetime import date
from math import nan
from statistics import median

import pytest

from docketlake.plans.reports import jobs
from tests.support import (
    assert_rows_equal,
    csv_files,
    read_csv_rows,
    load,
    collect_rows,
)

PLAINTIFF, NEITHER, BOTH = (
    "Plaintiff represented",
    "Neither party represented",
    "Both parties represented",
)


def eviction(**overrides) -> dict:
    flags = dict(any_plaintiff_represented=True, any_defendant_represented=False)
    return (
        dict(
            county="A",
            date_filed=date(2020, 1, 5),
            date_disposed=date(2020, 3, 1),
            **flags,
        )
        | overrides
    )


def test_representation_report_formats_values_and_writes_attachments(
    spark, write_tables, out
):
    evictions = [
        eviction(days_disposition_to_writ=days) for days in (-3, None, 0, 10, 11, 30)
    ]
    evictions += [
        eviction(any_plaintiff_represented=False, filing_to_judgment=days)
        for days in (-1, 0) * 4
    ]
    evictions += [
        eviction(any_defendant_represented=True),
        eviction(any_defendant_represented=None),
        eviction(county="B"),
    ]
    report = jobs.representation_report(
        spark,
        write_tables(evictions=evictions),
        county="A",
        run_date=date(2023, 7, 3),
        output_dir=out,
    )
    cells = {row[1:4]: row[4] for row in collect_rows(report)}
    expected = {
        ("shares", "NA", "percent"): "6.2%",
        ("shares", "Neither party represented", "percent"): "50%",
        ("duration", "Neither party represented", "median_days"): "-0.5 days",
        ("duration", "Neither party represented", "mean_days"): "0 days",
        ("duration", "Plaintiff represented", "cases"): "0",
        ("writ_class", "Plaintiff represented", "median_days"): "10.5 days",
        ("writ_class", "Total", "median_days"): "10 days",
        ("writ_class", "Total", "mean_days"): "13 days",
        ("writ_class", "Defendant represented", "writs"): "0",
        ("writ_class", "Defendant represented", "mean_days"): "n/a",
        ("writ_class", "NA", "writs"): None,
        ("yearly", "Total", "landlords_represented"): "8",
    }
    assert {key: cells.get(key) for key in expected} == expected

    report_dir = out / "representation_report/2023-07-03"
    assert len(list(report_dir.iterdir())) == 5
    assert csv_files(report_dir / "writ_time_quartiles")[0][1] == [
        "A",
        "2020",
        "0.0",
        "7.5",
        "10.5",
        "15.75",
        "30.0",
    ]


def test_total_amount_requires_only_one_non_missing_component(spark, write_tables):
    amounts = [(5.0, 2.0), (5.0, None), (nan, 2.0), (None, nan)]
    input_dir = write_tables(
        evictions=[eviction(principal_amount=a, other_amount=b) for a, b in amounts]
    )
    assert_rows_equal(
        jobs.enrich_evictions(spark, input_dir).select("principal_plus_other"),
        [(7.0,), (5.0,), (2.0,), (None,)],
    )
    assert_rows_equal(
        jobs.judgment_amounts_by_year(spark, input_dir),
        [("A", 2020, 4, 3, 14.0, 14 / 3, 5.0)],
    )


def test_full_report_matches_python_reference(spark, data_dir, out):
    report = collect_rows(jobs.full_eviction_report(spark, data_dir, output_dir=out))
    cells = {row[:5]: row[5] for row in report}
    assert len(cells) == len(report) == len(read_csv_rows(out))

    def get_measure(section: str, table: str, measure: str) -> dict:
        return {
            (key[0], key[3]): cell
            for key, cell in cells.items()
            if (key[1], key[2], key[4]) == (section, table, measure)
        }

    def count_by(rows: list[dict], label_fn) -> dict:
        counts = Counter(
            (row["county"], label) for row in rows for label in (label_fn(row), "Total")
        )
        return {key: str(count) for key, count in counts.items()}

    with_county = [
        row for row in load(data_dir, "evictions") if row["county"] is not None
    ]
    filed = [
        row
        for row in with_county
        if row["date_filed"] and row["date_filed"].year >= 2017
    ]
    closed = [
        row
        for row in with_county
        if row["date_disposed"] and 2017 <= row["date_disposed"].year <= 2022
    ]
    writs = [
        row
        for row in closed
        if row["days_disposition_to_writ"] is not None
        and row["days_disposition_to_writ"] >= 0
    ]
    labels = {
        None: "appealed",
        "not found/unserved": "unserved",
        "transfer/change of venue": "transfer",
    }

    assert get_measure("Filings", "by_year", "filings") == count_by(
        filed, lambda row: f"{row['date_filed']:%Y}"
    )
    assert get_measure("Filings", "by_month", "filings") == count_by(
        filed, lambda row: f"{row['date_filed']:%m}"
    )
    assert get_measure("Representation", "yearly", "dispositions") == count_by(
        closed, lambda row: f"{row['date_disposed']:%Y}"
    )
    assert get_measure("Outcomes", "by_judgment", "cases") == count_by(
        closed, lambda row: labels.get(row["judgment"], row["judgment"])
    )
    assert (
        get_measure("Outcomes", "by_year", "writs").items()
        >= count_by(writs, lambda row: f"{row['date_disposed']:%Y}").items()
    )
    for county in {row["county"] for row in closed}:
        amount_pairs = [
            (row["principal_amount"], row["other_amount"])
            for row in closed
            if row["county"] == county
        ]
        valid_amounts = [
            [value for value in pair if value is not None and value == value]
            for pair in amount_pairs
        ]
        if totals := [sum(pair) for pair in valid_amounts if pair]:
            assert (
                cells[county, "Financials", "by_year", "Total", "median_amount"]
                == f"${median(totals):,.2f}"
            )


BOTH, LANDLORD, NEITHER = (
    "Both parties represented",
    "Plaintiff represented",
    "Neither party represented",
)
UNREPRESENTED_IN_2021 = dict(
    any_plaintiff_represented=False, date_disposed=date(2021, 1, 1)
)
SIXTEEN_CLOSED_CASES = [
    *[eviction(judgment="dismissed")] * 9,
    eviction(days_disposition_to_writ=0),
    eviction(days_disposition_to_writ=11, judgment="not found/unserved"),
    eviction(days_disposition_to_writ=-1, judgment="dismissed"),
    eviction(any_defendant_represented=True, days_disposition_to_writ=10, judgment=""),
    eviction(any_defendant_represented=None, days_disposition_to_writ=40),
    eviction(**UNREPRESENTED_IN_2021, days_disposition_to_writ=30, judgment="b"),
    eviction(**UNREPRESENTED_IN_2021, judgment="a"),
]
EXPECTED_REPORT_ROWS = {
    "representation_headline": [
        (16, 14, 87.5, 1, 6.2, 1, 6.2, 2, 12.5, 12, 75.0, 0, 0.0)
    ],
    "yearly_representation_long": [
        (2020, "Landlord", 100.0),
        (2020, "Tenant", 7.1),
        (2021, "Landlord", 0.0),
        (2021, "Tenant", 0.0),
    ],
    "writ_time_by_year": [
        ("2020", 4, 10.5, 15.25),
        ("2021", 1, 30.0, 30.0),
        ("Total", 5, 11.0, 18.2),
    ],
    "writ_time_by_year_and_representation": [
        (2020, LANDLORD, 2, 5.5, 5.5, 1),
        (2020, BOTH, 1, 10.0, 10.0, 2),
        (2020, None, 1, 40.0, 40.0, 3),
        (2021, NEITHER, 1, 30.0, 30.0, 1),
    ],
    "judgment_mix": [
        (BOTH, "", 1, 1.0, 100.0, 1),
        (LANDLORD, "dismissed", 10, 0.833, 83.3, 2),
        (NEITHER, "a", 1, 0.5, 50.0, 3),
        (NEITHER, "b", 1, 0.5, 50.0, 4),
        (LANDLORD, "appealed", 1, 0.083, 8.3, 5),
        (LANDLORD, "unserved", 1, 0.083, 8.3, 6),
    ],
}


@pytest.fixture
def sixteen_cases(write_tables):
    excluded_cases = [
        eviction(county=None),
        eviction(date_disposed=None, days_disposition_to_writ=1),
    ]
    return write_tables(evictions=SIXTEEN_CLOSED_CASES + excluded_cases)


@pytest.mark.parametrize("job", EXPECTED_REPORT_ROWS)
def test_report_tables_handle_ties_and_nulls(spark, sixteen_cases, job):
    assert_rows_equal(
        getattr(jobs, job)(spark, sixteen_cases),
        [("A", *row) for row in EXPECTED_REPORT_ROWS[job]],
    )


def test_wide_shares_fill_missing_category_with_zero(spark, sixteen_cases):
    columns = [
        f"{party}_represented"
        for party in ("neither_party", "both_parties", "plaintiff", "defendant")
    ]
    df = jobs.representation_shares_wide(spark, sixteen_cases).select(
        "measure", *columns, "representation_unknown"
    )
    assert_rows_equal(
        df,
        [("cases", 2.0, 1.0, 12.0, 0.0, 1.0), ("percent", 12.5, 6.2, 75.0, 0.0, 6.2)],
    )


@pytest.fixture
def sixteen_closed_cases(write_tables):
    """Write 16 reportable cases with mixed representation: 12 landlord only, 2 neither party, 1 both, 1 unknown."""
    days = [(-4, 0), (1, 3), (2, 9), (9, -1), *[(None, None)] * 8]
    evictions = [
        eviction(filing_to_judgment=judgment, days_disposition_to_writ=writ)
        for judgment, writ in days
    ]
    evictions += [
        eviction(
            any_plaintiff_represented=False,
            date_disposed=date(2022, 12, 31),
            filing_to_judgment=5,
        )
    ] * 2
    evictions += [
        eviction(any_defendant_represented=True, date_disposed=date(2022, 1, 1)),
        eviction(any_plaintiff_represented=None, days_disposition_to_writ=20),
        eviction(date_disposed=date(2023, 1, 1)),
        eviction(date_disposed=None),
        eviction(county=None),
    ]
    return write_tables(evictions=evictions)


@pytest.mark.parametrize(
    ("job", "columns", "expected"),
    [
        (
            jobs.representation_shares,
            "representation string, cases bigint, percent double, place int",
            [
                (PLAINTIFF, 12, 75.0, 1),
                (NEITHER, 2, 12.5, 2),
                (BOTH, 1, 6.2, 3),
                (None, 1, 6.2, 4),
            ],
        ),
        (
            jobs.yearly_representation,
            "year_disposed string, dispositions bigint, landlords_represented bigint, tenants_represented bigint, "
            "landlord_rep_rate double, tenant_rep_rate double",
            [
                ("2020", 13, 12, 0, 92.3, 0.0),
                ("2022", 3, 1, 1, 33.3, 33.3),
                ("Total", 16, 13, 1, 81.2, 6.2),
            ],
        ),
        (
            jobs.duration_by_representation,
            "representation string, cases bigint, median_days double, mean_days double, place int",
            [(PLAINTIFF, 4, 1.5, 2.0, 1), (NEITHER, 2, 5.0, 5.0, 2)]
            + [(BOTH, 0, None, None, 3), (None, 0, None, None, 4)],
        ),
        (
            jobs.writ_time_by_representation,
            "representation string, writs bigint, median_days double, mean_days double",
            [(PLAINTIFF, 3, 3.0, 4.0), (None, 1, 20.0, 20.0), ("Total", 4, 6.0, 8.0)]
            + [
                (category, 0, None, None)
                for category in (NEITHER, BOTH, "Defendant represented")
            ],
        ),
    ],
)
def test_report_tables_match_expected_schema_and_rows(
    spark, sixteen_closed_cases, job, columns, expected
):
    result = job(spark, sixteen_closed_cases)
    assert ", ".join(map(" ".join, result.dtypes)) == f"county string, {columns}"
    assert_rows_equal(result, [("A", *row) for row in expected])
