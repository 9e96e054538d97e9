from datetime import date
from math import nan

from docketlake.operators.fees import filter_last_hearing
from docketlake.plans.fees import jobs
from docketlake.sources.tables import read_table
from tests.support import assert_rows_equal, at, collect_rows

DEFAULT_JUDGMENT_HEARING = dict(result="Default Judgment")
CONTINUED_HEARING = dict(result="Continued")


def case(key: int, **changes) -> dict:
    defaults = dict(
        state="SC",
        clean_case_type="eviction",
        disposition="default judgment",
        date_disposed=date(2022, 12, 31),
    )
    return dict(case_key=key, updated_at=at(), **defaults | changes)


def make_party(key: int, **changes) -> dict:
    defaults = dict(
        party_type="defendant",
        party_name="A",
        party_label="person",
        party_label_score=0.9,
    )
    return dict(case_key=key, **defaults | changes)


def make_scrape(
    key: int,
    fee: str | None = "$1,250.50",
    hearings=(CONTINUED_HEARING, DEFAULT_JUDGMENT_HEARING),
    number: int = 0,
) -> dict:
    details = dict(
        judgment_information=dict(attorney_fees=fee), hearing_information=hearings
    )
    return dict(scrape_id=key * 100 + number, case_key=key, scraped_at=at(), **details)


def test_attorney_fee_cases_applies_each_filter(spark, write_tables):
    cases = [
        *map(case, range(1, 8)),
        case(8, date_disposed=date(2023, 1, 1)),
        case(9, disposition="Default Judgment"),
    ]
    parties = [make_party(key) for key in (1, 2, 3, 4, 6, 7, 8, 9)] + [
        make_party(1, party_type="plaintiff", party_label="entity"),
        make_party(2, party_label=None, party_label_score=None),
        make_party(2, party_label_score=nan),
        make_party(3, party_label="entity"),
        make_party(4, party_label_score=0.89),
        make_party(5, party_type="Defendant"),
    ]
    scrapes = [make_scrape(key) for key in (1, 1, 2, 3, 4, 5, 8, 9)] + [
        make_scrape(1, "1250.5", number=1),
        make_scrape(2, "7", number=1),
    ]
    scrapes += [
        make_scrape(6, fee, number=n)
        for n, fee in enumerate(["$0.00", "-1", "n/a", "NaN", "5d", "25%", "", None])
    ]
    scrapes += [
        make_scrape(7, hearings=h, number=n)
        for n, h in enumerate(
            [
                [DEFAULT_JUDGMENT_HEARING, CONTINUED_HEARING],
                [DEFAULT_JUDGMENT_HEARING, None],
                [],
                None,
            ]
        )
    ]
    input_dir = write_tables(court_cases=cases, parties=parties, raw_cases=scrapes)

    result = jobs.attorney_fee_cases(spark, input_dir).select(
        "case_key", "attorney_fees"
    )
    assert_rows_equal(result, [(1, 1250.5), (2, 1250.5), (2, 7.0)])
    assert collect_rows(jobs.attorney_fee_summary(spark, input_dir)) == [
        (None, 2, 1, 2501.0, 1250.5, 1250.5, 1250.5)
    ]
    assert collect_rows(
        jobs.attorney_fee_cases(spark, input_dir, year=2023).select("case_key")
    ) == [(8,)]


def test_delivery_lists_preserve_positions_of_nulls_and_duplicates(spark, write_tables):
    parties = [
        make_party(1, party_name="no place"),
        make_party(1, ordinality_in_party_type=2, party_name=None, party_label=None),
        *[make_party(1, ordinality_in_party_type=2, party_name='é,"\n')] * 2,
        make_party(1, ordinality_in_party_type=1, party_name="z"),
    ]
    input_dir = write_tables(
        court_cases=[case(1)], parties=parties, raw_cases=[make_scrape(1)]
    )
    delivery_df = jobs.attorney_fee_delivery(
        spark, input_dir, columns=["defendants", "party_labels"]
    )
    assert collect_rows(delivery_df) == [
        ('z, é,"\n, é,"\n, , no place', "person, person, person, , person")
    ]


def test_hearing_index_selects_first_hearing(spark, write_tables):
    input_dir = write_tables(
        raw_cases=[
            make_scrape(1),
            make_scrape(2, hearings=[DEFAULT_JUDGMENT_HEARING, CONTINUED_HEARING]),
        ]
    )
    assert (
        filter_last_hearing(read_table(spark, input_dir, "raw_cases"), hearing_index=1)
        .first()
        .case_key
        == 2
    )


def test_funnel_stage_counts_and_threshold_sweep(spark, write_tables):
    cases = [
        *map(case, range(1, 6)),
        case(6, disposition=None),
        case(7, date_disposed=None),
    ]
    cases += [
        case(8, clean_case_type="debt"),
        case(9, state="TX", disposition="dismissed"),
    ]
    parties = [
        make_party(1),
        make_party(1),
        make_party(2, party_label=None, party_label_score=None),
        make_party(3, party_label_score=0.5),
    ]
    parties += [
        make_party(3),
        make_party(4, party_label="entity"),
        make_party(4),
        make_party(7, party_label_score=nan),
        make_party(8),
    ]
    input_dir = write_tables(court_cases=cases, parties=parties)

    funnel_df = jobs.residential_default_funnel(spark, input_dir)
    assert_rows_equal(
        funnel_df, [("SC", 2022, 6, 5, 4, 3, 2), ("TX", 2022, 1, 0, 0, 0, 0)]
    )
    sweep_df = jobs.certainty_threshold_sweep(spark, input_dir, percents=[50, 90, 95])
    assert_rows_equal(
        sweep_df, [("SC", 50, 4, 4, 1.0), ("SC", 90, 4, 3, 0.75), ("SC", 95, 4, 2, 0.5)]
    )


def test_default_hearing_fees_keeps_zero_negative_and_unparseable_fees(
    spark, write_tables
):
    scrapes = [
        make_scrape(1),
        make_scrape(1),
        make_scrape(
            2, "$ 0", [None, DEFAULT_JUDGMENT_HEARING, DEFAULT_JUDGMENT_HEARING]
        ),
        make_scrape(3, "-1e1"),
    ]
    scrapes += [
        make_scrape(4, "($50.00)"),
        make_scrape(5, hearings=[DEFAULT_JUDGMENT_HEARING, None]),
        make_scrape(6, hearings=[]),
    ]
    fees_df = jobs.default_hearing_fees(spark, write_tables(raw_cases=scrapes))
    assert_rows_equal(
        fees_df.drop("costs"),
        [(100, 1, 2, 1250.5), (200, 2, 3, 0.0), (300, 3, 2, -10.0), (400, 4, 2, None)],
    )


def test_any_entity_or_low_confidence_defendant_determines_classification(
    spark, write_tables
):
    parties = [
        make_party(1),
        make_party(1),
        make_party(
            1, party_type="plaintiff", party_label="entity", party_label_score=0.1
        ),
    ]
    parties += [
        make_party(2),
        make_party(2, party_label="entity"),
        make_party(3),
        make_party(3, party_label_score=0.89),
    ]
    parties += [
        make_party(4, party_label=None, party_label_score=None),
        make_party(4, party_label_score=nan),
    ]
    parties += [
        make_party(5, party_label="Entity"),
        make_party(6, party_type="Defendant"),
    ]
    result = jobs.classify_evictions(spark, write_tables(parties=parties))
    assert result.columns == ["case_key", "eviction_type", "eviction_type_certainty"]
    certain_noncommercial = [(key, "non-commercial", "certain") for key in (1, 4, 5)]
    assert_rows_equal(
        result,
        [
            *certain_noncommercial,
            (2, "commercial", "certain"),
            (3, "non-commercial", "uncertain"),
        ],
    )


def test_defendant_arrays_stay_aligned_with_ties_nulls_and_duplicates(
    spark, write_tables
):
    sorted_rows = [
        (1, "Z", "person", 0.5),
        (1, "a", "entity", 0.7),
        (1, "a", "entity", None),
        (1, "a", None, 0.1),
    ]
    sorted_rows += [
        (1, None, "person", 0.2),
        (2, "B", "person", 0.9),
        (2, "B", "person", 0.9),
        (None, "A", None, None),
    ]
    columns = (
        "ordinality_in_party_type",
        "party_name",
        "party_label",
        "party_label_score",
    )
    parties = [
        make_party(1, **dict(zip(columns, row))) for row in reversed(sorted_rows)
    ] + [make_party(2, party_type="plaintiff")]
    result = jobs.collect_defendants(spark, write_tables(parties=parties))
    _, *expected_arrays = map(list, zip(*sorted_rows))
    assert result.columns == [
        "case_key",
        "defendants",
        "party_labels",
        "party_label_scores",
    ]
    assert collect_rows(result) == [(1, *expected_arrays)]
