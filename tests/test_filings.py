from datetime import date

import pytest

from docketlake.operators.filings import DocketProfile
from docketlake.plans.filings import jobs
from tests.support import assert_rows_equal, at, csv_files, read_csv_rows, collect_rows


def make_filing(
    year: int | None, month: int | None, day: int | None, **overrides
) -> dict:
    text = "{case_number=7, case_sub_type=Rule to Vacate}"
    defaults = dict(state="SC", county="A", case_information=text, posted_at=at())
    return dict(year=year, month=month, day=day, **defaults | overrides)


@pytest.fixture
def three_years(write_tables):
    filings = (
        [make_filing(2018, 1, 1)] * 2
        + [make_filing(2019, 1, 1)] * 4
        + [make_filing(2020, 1, 1)] * 9
    )
    filings += [
        make_filing(2019, 12, 31),
        make_filing(2020, 2, 29),
        make_filing(2019, 2, 29),
        make_filing(2020, 1, 1, state="TN"),
    ]
    filings += [
        make_filing(2020, 1, 1, county="One Year"),
        make_filing(None, 1, 1, county="No Year"),
    ]
    household_counts = {2018: 20_000.0, 2019: None, 2020: 0.0}
    households = [
        dict(state="SC", county="A", year=year, renter_households=count)
        for year, count in household_counts.items()
    ]
    return write_tables(filings=filings, households=households)


def test_aligns_filing_years_to_common_calendar(spark, three_years):
    rows = {
        row[1:3]: row[3:]
        for row in collect_rows(jobs.align_filing_years(spark, three_years))
    }
    assert len(rows) == 3 * 365
    assert rows["A", date(2020, 1, 1)] == (None, None, 2, 4, 9, 3.0)
    assert rows["A", date(2020, 2, 29)] == (None, None, 0, 0, 1, 0.0)
    assert rows["One Year", date(2020, 1, 1)] == (None, None, None, None, 1, None)
    assert rows["No Year", date(2020, 1, 1)] == (None,) * 6


@pytest.mark.parametrize(
    "options, last_line",
    [
        ({}, ["2020-12-30", "2.0", "4.0", "10.0", "3.0"]),
        (
            {"include_dec31": True, "cutoff": date(2020, 1, 1)},
            ["2020-12-31", "2.0", "5.0", "9.0", "3.5"],
        ),
    ],
)
def test_cumulative_filings_csv_output(spark, three_years, out, options, last_line):
    jobs.cumulative_filings(spark, three_years, output_dir=out, **options)
    ((header, *lines),) = csv_files(
        out / "cumulative_filings/cumulative/by_state=SC/by_county=A"
    )
    assert header[2:] == [
        "calendar_date",
        "cumulative_2018",
        "cumulative_2019",
        "cumulative_2020",
        "cumulative_avg",
    ]
    assert lines[-1][2:] == last_line


def test_monthly_rates_and_uncounted_rows_report(spark, three_years, out):
    rates_df = jobs.monthly_filing_rates(spark, three_years, output_dir=out).where(
        "county = 'A' AND month_end = '2020-01-31'"
    )
    expected = [
        ("2018", 2.0, 1.0),
        ("2019", 4.0, None),
        ("2020", 9.0, None),
        ("avg", 3.0, 1.5),
    ]
    assert_rows_equal(rates_df.select("series", "filings", "rate"), expected)
    assert [len(file) for file in csv_files(out / "monthly_filing_rates/monthly")] == [
        13,
        13,
    ]
    assert sorted(
        tuple(row.values())
        for row in read_csv_rows(out / "monthly_filing_rates/uncounted_rows")
    ) == [
        ("SC", "A", "eviction_with_bad_date", "1"),
        ("SC", "No Year", "eviction_with_bad_date", "1"),
        ("TN", "A", "state_without_profile", "1"),
    ]


def test_weeks_align_to_window_start_date(spark, three_years, out):
    window = dict(first_date=date(2020, 2, 22), last_date=date(2020, 3, 1))
    weekly_df = jobs.weekly_filing_counts(
        spark, three_years, output_dir=out, **window
    ).where("county = 'A' AND series = '2020'")
    assert_rows_equal(
        weekly_df.select("week_start", "days", "filings"),
        [(date(2020, 2, 22), 7, 0), (date(2020, 2, 29), 2, 1.0)],
    )
    assert (
        len(read_csv_rows(out / "weekly_filing_counts/daily/by_state=SC/by_county=A"))
        == 9
    )
    with pytest.raises(ValueError, match="calendar"):
        jobs.daily_filing_window(spark, three_years, first_date=date(2019, 1, 1))


def test_extract_filings_filters_by_marker_and_court_and_parses_ids_and_dates(
    spark, write_tables
):
    marker = "61 - JP LANDLORD TENANT"
    descriptions = [
        f"[{{case_id={court}-1, case_id=2, {marker}"
        for court in ("JP13", "JP9", "JP16", " JP9")
    ]
    filings = [
        make_filing(2020, 1, 1, state="DE", case_description=text)
        for text in [*descriptions, descriptions[0].lower(), None]
    ]
    filings += [
        make_filing(0, 1, 1, case_information="Rule to Vacate"),
        make_filing(9999, 13, 1, case_information="Rule to Vacate case_number="),
        make_filing(1, 1, 1, case_information="Rule to Vacate case_number= 5}"),
    ]
    input_dir = write_tables(filings=filings)
    expected = [
        ("JP13-1", date(2020, 1, 1)),
        ("JP9-1", date(2020, 1, 1)),
        (None, None),
        ("", None),
        (" 5}", date(1, 1, 1)),
    ]
    assert_rows_equal(
        jobs.extract_filings(spark, input_dir).select("case_id", "filing_date"),
        expected,
    )

    profiles = {"DE": DocketProfile("case_description", marker, "id=", courts=["JP16"])}
    assert collect_rows(
        jobs.extract_filings(spark, input_dir, profiles=profiles).select("case_id")
    ) == [("JP16-1",)]


def test_invalid_counts_and_missing_counties_default_to_zero(spark, write_tables):
    raw_counts = [" 3 ", "2.0", "-1", "1e2", "1,204", "NaN", "5d", "---", "", None]
    reports = [dict(county="A", date_range="p", added=text) for text in raw_counts]
    reports.append(dict(county="a", date_range="q", added="1"))
    totals_df = jobs.county_period_totals(
        spark, write_tables(court_reports=reports), counties=["A", "B"]
    )
    assert_rows_equal(
        totals_df, [("A", "p", 104.0), ("A", "q", 0), ("B", "p", 0), ("B", "q", 0)]
    )


def test_coverage_of_overlapping_reversed_and_malformed_periods(spark, write_tables):
    periods = [
        "1/1/2020 - 1/3/2020",
        "01/01/2020 - 1/3/2020",
        "1/3/2020 - 1/9/2020",
        "1/9/2020 - 1/1/2020",
        "2/30/2020 - 3/1/2020",
    ]
    reports = [dict(county=" a", date_range=period, added="2") for period in periods]
    cases = [
        dict(case_key=day, state="TX", county="A ", date_filed=date(2020, 1, day))
        for day in (1, 3, 4, 5)
    ]
    coverage_df = jobs.verify_scrape_coverage(
        spark, write_tables(court_reports=reports, court_cases=cases)
    )
    assert_rows_equal(
        coverage_df.select("reported", "scraped", "coverage"),
        [(4.0, 2, 0.5), (2.0, 3, 1.5), (2.0, 0, 0)],
    )


@pytest.mark.parametrize(
    "options, days, filings", [({}, 2, 0), ({"include_dec31": True}, 3, 1)]
)
def test_window_includes_dec31_only_when_enabled(
    spark, three_years, options, days, filings
):
    window = dict(
        first_date=date(2020, 12, 29), last_date=date(2020, 12, 31), **options
    )
    weekly_df = jobs.weekly_filing_counts(spark, three_years, **window).where(
        "series = '2019'"
    )
    assert collect_rows(weekly_df.select("days", "filings")) == [(days, filings)]
    assert (
        jobs.daily_filing_window(spark, three_years, **window)
        .where("series = '2019'")
        .count()
        == days
    )


def test_dispositions_join_only_to_days_with_filings(spark, write_tables):
    jan1, jan2, jan3 = (date(2020, 1, day) for day in (1, 2, 3))
    case_dates = [(jan1, jan2), (jan1, jan3), (jan2, None), (None, jan2)]
    cases = [
        dict(
            state="SC",
            county="A",
            clean_case_type="eviction",
            date_filed=a,
            date_disposed=b,
        )
        for a, b in case_dates
    ]
    cases += [
        cases[0] | override
        for override in ({"county": None}, {"clean_case_type": "debt"}, {"state": "TX"})
    ]
    daily_df = jobs.daily_filings_with_dispositions(
        spark, write_tables(court_cases=cases)
    )
    assert_rows_equal(
        daily_df,
        [("SC", "A", jan1, 2, 0), ("SC", "A", jan2, 1, 2), ("TX", "A", jan1, 1, 0)],
    )


def test_posting_lag_reports_lag_stats_and_missed_loads(spark, write_tables):
    # 5 January 2023 was a Thursday. The lags are -1, 0, 1, 3 and 3 days; only the 1-day lag misses its load.
    filed_and_posted = [(2, 0), (5, 4), (5, 5), (2, 4), (2, 4), (32, 40)]
    filings = [
        make_filing(2023, 1, day, posted_at=at(24 * offset_days))
        for day, offset_days in filed_and_posted
    ]
    assert_rows_equal(
        jobs.posting_lag(spark, write_tables(filings=filings)),
        [("SC", "A", 5, 1.0, 3.0, 1)],
    )


def test_filter_courts_matches_code_at_fixed_offset_regardless_of_case_type(
    spark, write_tables
):
    included = [("DE", "[{case_id=JP13-20-1, type=DEBT}]")] * 2 + [
        ("DE", "[{case_id=JP9-20-2}]"),
        ("SC", None),
    ]
    excluded = [
        ("DE", text)
        for text in (
            "[{case_id=JP16-20-3}]",
            " [{case_id=JP13-20-4}]",
            "[{case_id=jp9",
            None,
        )
    ]
    filings = [
        dict(state=state, county="A", case_description=text, posted_at=at())
        for state, text in [*included, *excluded, ("GA", "[{case_id=JP13-20-5}]")]
    ]
    assert_rows_equal(
        jobs.filter_courts(spark, write_tables(filings=filings)).select(
            "state", "case_description"
        ),
        included,
    )
