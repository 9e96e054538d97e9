from collections import Counter, defaultdict

import pytest

from docketlake.plans.addresses import jobs
from tests.models import addresses as model
from tests.support import assert_rows_equal, at, csv_files, load, collect_rows

GAZETTEER = [
    dict(tn="memphis"),
    dict(tn="oak ridge"),
    dict(tn="Capital"),
    dict(tn="st. a+b"),
]


@pytest.fixture
def cities(data_dir):
    return model.cities_by_state(load(data_dir, "gazetteer"))


@pytest.fixture
def structured(data_dir, cities):
    rows = load(data_dir, "party_counts")
    return {
        row["row_id"]: model.structure(row["party_address"], cities)
        for row in rows
        if row["party_address"] is not None
    }


@pytest.fixture
def latest(data_dir):
    return {
        row["row_id"]: row
        for row in sorted(
            load(data_dir, "geocodes"), key=lambda row: row["geocoded_at"]
        )
    }


def test_structure_addresses(spark, data_dir, structured):
    assert_rows_equal(
        jobs.structure_addresses(spark, data_dir),
        [(key, *fields) for key, fields in structured.items()],
    )


def test_match_cities(spark, data_dir, cities):
    expected = []
    for address, mentions in Counter(
        row["party_address"] for row in load(data_dir, "parties")
    ).items():
        tokens = model.tokenize_address(address or "")
        if len(tokens) >= 3 and tokens[-2] in cities:
            expected.append(
                (
                    address,
                    tokens[-2],
                    *model.find_city(tokens[:-2], cities[tokens[-2]]),
                    mentions,
                )
            )
    assert_rows_equal(jobs.match_cities(spark, data_dir), expected)


def test_geocode_addresses(spark, data_dir, structured, latest, out):
    geocode_columns = ("geocoded_at", "matched", "lat", "lon", "tract")
    expected = [
        (key, *fields, *map(latest.get(key, {}).get, geocode_columns))
        for key, fields in structured.items()
    ]
    assert_rows_equal(jobs.geocode_addresses(spark, data_dir, output_dir=out), expected)

    files = csv_files(out / "geocode_addresses/requests")
    assert max(map(len, files)) <= 1000
    assert sorted(record for file in files for record in file) == sorted(
        [str(key), *fields] for key, fields in structured.items()
    )


def test_request_batches_contain_each_unmatched_address_once(
    spark, data_dir, structured, latest, out
):
    expected = [
        (key, *fields)
        for key, fields in structured.items()
        if not latest.get(key, {}).get("matched")
    ]
    for _ in range(2):
        batches_df = jobs.geocode_request_batches(
            spark, data_dir, batch_size=40, output_dir=out
        )
        assert_rows_equal(batches_df.drop("batch"), expected)
        batch_sizes = Counter(
            batch for (batch,) in collect_rows(batches_df.select("batch"))
        )
        assert sorted(batch_sizes.values()) == sorted(map(len, csv_files(out)))
        assert max(batch_sizes.values()) == 40


def test_geocode_match_rates(spark, data_dir, structured, latest, cities):
    groups = defaultdict(list)
    for row in load(data_dir, "party_counts"):
        if row["row_id"] in structured:
            street, city, state, _ = structured[row["row_id"]]
            checks = {
                "too_short": state,
                "unknown_state": state in cities,
                "no_city": city,
                "no_street": street,
            }
            status = next(
                (name for name, passed in checks.items() if not passed), "complete"
            )
            groups[row["jurisdiction"], status].append(latest.get(row["row_id"]))
    expected = []
    for group, geocodes in groups.items():
        outcomes = [bool(geocode["matched"]) for geocode in geocodes if geocode]
        expected.append(
            (
                *group,
                len(geocodes),
                len(outcomes),
                sum(outcomes),
                sum(outcomes) / len(outcomes) if outcomes else None,
            )
        )
    assert_rows_equal(jobs.geocode_match_rates(spark, data_dir), expected)


def test_address_parsing_edge_cases(spark, write_tables):
    expected = {
        "12 Main St Memphis TN 38103": ("12 Main St", "Memphis", "TN", "38103"),
        "9 Elm Rd, Oak Ridge;TN\n03783": ("9 Elm Rd", "Oak Ridge", "TN", "03783"),
        "9 Elm Rd Ridge TN 1": ("9 Elm Rd", "Ridge", "TN", "1"),
        "9 Elm Rd Oak Ridge tn 1": ("9 Elm Rd Oak", "Ridge", "tn", "1"),
        "9 Elm Rd Nowhere TN 1": ("9 Elm Rd Nowhere", "", "TN", "1"),
        "9 Elm Capital TN 1": ("9 Elm Capital", "", "TN", "1"),
        "9 Elm Memphis GA 1": ("9 Elm Memphis", "", "GA", "1"),
        "12 Main St Apt 4 Memphis TN 1": ("4 Main St Apt", "Memphis", "TN", "1"),
        "12 Main St #4 Memphis TN 1": ("12 Main St", "Memphis", "TN", "1"),
        "12 1/2 Main Memphis TN 1": ("", "Memphis", "TN", "1"),
        "½ Ñu 4B [Oak] (Ridge) TN 1": ("½ Ñu 4B", "Oak Ridge", "TN", "1"),
        "5 Elm () TN 1": ("5 Elm", "", "TN", "1"),
        "5 Oak () TN 1": ("", "Oak ", "TN", "1"),
        "5 Elm (X) ZZ 1": ("5 Elm", "(X)", "ZZ", "1"),
        "5 Elm St. A+B TN 1": ("5 Elm", "St. A+B", "TN", "1"),
        "5 Elm m.mphis TN 1": ("5 Elm m.mphis", "", "TN", "1"),
        "5 Elm K R TN 1": ("5 Elm", "K R", "TN", "1"),
        "1 "
        + "Long " * 3000
        + "Memphis TN 1": ("1" + " Long" * 3000, "Memphis", "TN", "1"),
        "Memphis TN": ("", "", "", ""),
        "": ("", "", "", ""),
    }
    rows = [
        dict(row_id=n, jurisdiction="j", party_address=address)
        for n, address in enumerate([*expected, None])
    ]
    result = jobs.structure_addresses(
        spark, write_tables(party_counts=rows, gazetteer=GAZETTEER)
    )
    assert_rows_equal(
        result, [(n, *fields) for n, fields in enumerate(expected.values())]
    )


def test_house_number_option_selects_first_number(spark, write_tables):
    rows = [
        dict(row_id=1, jurisdiction="j", party_address="12 Main St Apt 4 Memphis TN 1")
    ]
    result = jobs.structure_addresses(
        spark,
        write_tables(party_counts=rows, gazetteer=GAZETTEER),
        house_number="first",
    )
    assert result.first().street_address == "12 Main St Apt"


def test_later_failed_geocode_overrides_earlier_match(spark, write_tables):
    geocodes = [
        dict(row_id=1, geocoded_at=at(0), matched=True, tract="t"),
        *[dict(row_id=1, geocoded_at=at(1))] * 2,
    ]
    input_dir = write_tables(
        party_counts=[dict(row_id=1, jurisdiction="j", party_address='"')],
        geocodes=geocodes,
    )
    assert collect_rows(
        jobs.geocode_addresses(spark, input_dir).select("geocoded_at", "tract")
    ) == [(at(1), None)]
    assert collect_rows(
        jobs.geocode_request_batches(spark, input_dir).drop("batch")
    ) == [(1, "", "", "", "")]


def test_assigns_defendant_tract_only_when_latest_geocode_matched(spark, write_tables):
    defaults = dict(
        jurisdiction="j",
        party_type="defendant",
        case_type="eviction",
        year=2020,
        party_count=2,
    )
    overrides = [
        {},
        {"party_count": None},
        {},
        {},
        {"year": None},
        {"party_type": "plaintiff"},
    ]
    rows = [
        defaults | override | {"row_id": row_id}
        for row_id, override in enumerate(overrides)
    ]
    responses = [
        (0, 0, True, "old"),
        (0, 1, True, "t"),
        (0, 1, True, "t"),
        (1, 0, True, "t"),
    ]
    responses += [
        (2, 0, True, "t"),
        (2, 1, False, "t"),
        (4, 0, True, "t"),
        (5, 0, True, "t"),
    ]
    geocodes = [
        dict(row_id=n, geocoded_at=at(h), matched=matched, tract=tract)
        for n, h, matched, tract in responses
    ]
    tracts_df = jobs.evictions_by_tract(
        spark, write_tables(party_counts=rows, geocodes=geocodes)
    )
    assert_rows_equal(
        tracts_df,
        [("j", "t", 2020, 2, 2), ("j", None, 2020, 2, 4), ("j", "t", None, 1, 2)],
    )
