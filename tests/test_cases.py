from datetime import date

from docketlake.plans.cases import jobs
from tests.support import assert_rows_equal, at, collect_rows


def make_scrape(scrape_id: int, case_key: int, hour: int = 0, **fields) -> dict:
    return dict(scrape_id=scrape_id, case_key=case_key, scraped_at=at(hour), **fields)


def test_dedupe_keeps_latest_scrape_without_filling_nulls(spark, write_tables):
    older_scrape = make_scrape(
        9, 1, judgment_information=dict(judgment="x"), appeal_date=date(2020, 1, 1)
    )
    scrapes = [
        older_scrape,
        make_scrape(1, 1, 5),
        *[make_scrape(2, 1, 5, hearing_information=[None])] * 2,
    ]
    scrapes.append(make_scrape(3, 2, hearing_information=[]))
    latest_df = jobs.dedupe_cases(spark, write_tables(raw_cases=scrapes))
    assert_rows_equal(
        latest_df,
        [(1, 2, at(5), None, [None], None, 3), (2, 3, at(), None, [], None, 1)],
    )


def test_derives_closed_and_represented_flags(spark, write_tables):
    scrapes = [
        make_scrape(
            1,
            1,
            hearing_information=[
                None,
                dict(result="Released"),
                dict(result="Continued"),
            ],
        ),
        make_scrape(2, 2, judgment_information=dict(judgment="\t")),
        make_scrape(3, 3, appeal_date=date(2020, 1, 1)),
        make_scrape(4, 4, appeal_date=date(2020, 1, 1)),
        make_scrape(
            5,
            4,
            judgment_information=dict(judgment="  "),
            hearing_information=[None, dict(result="judgment")],
        ),
    ]
    represented_flags = [
        (1, None),
        (1, False),
        (1, True),
        (2, None),
        (2, False),
        (3, None),
    ]
    input_dir = write_tables(
        court_cases=[dict(case_key=key, state="SC") for key in range(1, 6)],
        raw_cases=scrapes,
        parties=[
            dict(case_key=key, party_type="plaintiff", represented=flag)
            for key, flag in represented_flags
        ],
    )
    result = jobs.derive_case_facts(spark, input_dir).select(
        "case_key", "closed", "any_plaintiff_represented"
    )
    assert_rows_equal(
        result,
        [
            (1, True, True),
            (2, True, False),
            (3, True, None),
            (4, False, None),
            (5, False, None),
        ],
    )


def test_compares_scrapes_of_skewed_case_across_partitions(
    spark, write_tables, many_partitions
):
    scrapes = [
        make_scrape(
            n, 1, hour=n // 2 * 12, judgment_information=dict(attorney_fees=str(n // 3))
        )
        for n in range(400)
    ]
    changes_df = jobs.rescrape_changes(
        spark, write_tables(raw_cases=scrapes * 3 + [make_scrape(999, 2)])
    )
    assert_rows_equal(
        changes_df,
        [(n, 1, n - 1, int(n % 4 == 0), 0, False, n % 3 == 0) for n in range(1, 400)],
    )


def test_rescrape_queue_counts_utc_days_and_ignores_future_scrapes(spark, write_tables):
    cases = [
        dict(case_key=key, state="SC", clean_case_type="eviction")
        for key in range(1, 5)
    ]
    scrapes = [
        make_scrape(1, 1, hour=23),
        make_scrape(2, 2, hour=24),
        make_scrape(3, 3, hour=24 * 8),
        make_scrape(4, 1, hour=24 * 8),
    ]
    queue_df = jobs.rescrape_queue(
        spark,
        write_tables(court_cases=cases, raw_cases=scrapes),
        run_date=date(2023, 1, 8),
    )
    assert collect_rows(
        queue_df.orderBy("queue_no").select("case_key", "stale_days")
    ) == [(3, None), (4, None), (1, 7)]


def test_representation_by_state_keeps_null_categories_and_negative_durations(
    spark, write_tables
):
    def make_case(key: int, filed_day: int | None, **overrides) -> dict:
        dates = dict(
            date_filed=filed_day and date(2020, 1, filed_day),
            date_disposed=date(2020, 1, 10),
        )
        return dict(case_key=key, state="SC", **dates | overrides)

    cases = [
        make_case(1, 1, disposition="default judgment"),
        make_case(2, 12),
        make_case(3, None),
        make_case(4, None),
        make_case(5, 1),
    ]
    cases.append(make_case(6, 1, date_disposed=date(2023, 1, 1)))
    sides = [("plaintiff", True), ("plaintiff", False), ("defendant", False)]
    parties = [
        dict(case_key=key, party_type=side, represented=flag)
        for key in (1, 2, 3)
        for side, flag in sides
    ]
    scrapes = [
        make_scrape(key, key, appeal_date=date(2020, 2, 1)) for key in (1, 2, 3, 4, 6)
    ]
    result = jobs.representation_by_state(
        spark, write_tables(court_cases=cases, parties=parties, raw_cases=scrapes)
    )
    assert_rows_equal(
        result,
        [
            ("SC", None, "Plaintiff represented", 3, 1 / 3, 3.5),
            ("SC", None, None, 1, 0.0, None),
        ],
    )
