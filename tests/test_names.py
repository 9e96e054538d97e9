"""Test the name jobs against the pairwise reference model, using the shared tables and edge-case rows."""

from collections import defaultdict

import pytest

from docketlake.operators.resolution import ATTRIBUTE_LISTS, NameRules
from docketlake.plans.names import jobs
from docketlake.plans.specs import build_sql
from tests.models import names as model
from tests.support import (
    assert_rows_equal,
    read_csv_rows,
    load,
    collect_rows,
    run_duckdb_query,
)


def tallies(
    *names: str | None, jurisdiction: str = "j", first_id: int = 1, **columns
) -> list[dict]:
    return [
        dict(row_id=n, jurisdiction=jurisdiction, party_name=name, **columns)
        for n, name in enumerate(names, first_id)
    ]


def cases_of(rows: list[dict]) -> int:
    return sum(row["party_count"] or 0 for row in rows)


@pytest.fixture
def rows(data_dir):
    return load(data_dir, "party_counts")


@pytest.mark.parametrize(
    "scorer, job",
    [("edit", jobs.similar_names_edit), ("gestalt", jobs.similar_names_gestalt)],
)
def test_similar_names(spark, data_dir, rows, scorer, job):
    assert_rows_equal(job(spark, data_dir), model.similar_pairs(rows, scorer))


def test_blocking_has_high_recall_and_no_false_positives(spark, data_dir, rows):
    actual = collect_rows(jobs.similar_names_blocked(spark, data_dir))
    expected = set(model.similar_pairs(rows))
    assert len(set(actual)) == len(actual) >= 0.95 * len(expected)
    assert set(actual) <= expected


def compute_expected_matches(rows: list[dict], scorer: str = "edit") -> list[tuple]:
    expected = []
    for jurisdiction, names in model.names_in_order(rows).items():
        parties = defaultdict(list)
        for name, leader in model.assign_leaders(names, scorer).items():
            parties[leader].append(name)
        for leader, members in parties.items():
            attributes = [
                list(dict.fromkeys(names[name][0][column] for name in members))
                for column in ATTRIBUTE_LISTS
            ]
            expected.append(
                (
                    jurisdiction,
                    leader,
                    members[1:],
                    *attributes,
                    sum(cases_of(names[name]) for name in members),
                )
            )
    return expected


def test_resolve_case_parties(spark, data_dir):
    columns, party_counts = run_duckdb_query(build_sql("build_party_counts"), data_dir)
    party_counts.sort(
        key=lambda row: (-row[-1], [(value is not None, value) for value in row])
    )
    rows = [
        dict(
            zip(columns, row),
            row_id=row_id,
            jurisdiction="/".join(part for part in row[:2] if part is not None),
        )
        for row_id, row in enumerate(party_counts)
    ]
    assert_rows_equal(
        jobs.resolve_case_parties(spark, data_dir), compute_expected_matches(rows)
    )


@pytest.mark.parametrize(
    "scorer, job",
    [("edit", jobs.resolve_parties), ("gestalt", jobs.resolve_parties_gestalt)],
)
def test_resolve_parties(spark, data_dir, rows, out, scorer, job):
    expected = compute_expected_matches(rows, scorer)
    assert_rows_equal(job(spark, data_dir, output_dir=out), expected)
    report_dir = out / "resolve_parties" / scorer
    assert len(read_csv_rows(report_dir / "parties")) == len(expected)
    assert sum(
        int(row["fuzzy_match_count"]) for row in read_csv_rows(report_dir / "merges")
    ) == sum(len(p[2]) for p in expected)


def test_assign_leaders(spark, data_dir, rows):
    expected = [
        (row["row_id"], jurisdiction, name, leader, names[leader][0]["row_id"])
        for jurisdiction, names in model.names_in_order(rows).items()
        for name, leader in model.assign_leaders(names).items()
        for row in names[name]
    ]
    assert_rows_equal(jobs.assign_leaders(spark, data_dir), expected)


def test_resolution_stats(spark, data_dir, rows):
    legal_forms = ("llc", "inc", "pllc")
    settings = {
        "A": NameRules(stopwords=legal_forms, remove_digits=True, scorer="edit"),
        "B": NameRules(
            abbreviations={}, stopwords=legal_forms, remove_digits=True, scorer="edit"
        ),
        "C": NameRules(
            abbreviations={}, stopwords=(), remove_digits=True, scorer="edit"
        ),
        "D": NameRules(
            abbreviations={}, stopwords=(), remove_digits=False, scorer="edit"
        ),
        "E": NameRules(stopwords=legal_forms, remove_digits=True, scorer="gestalt"),
    }
    expected = []
    for setting, rules in settings.items():
        for jurisdiction, names in model.names_in_order(rows, rules).items():
            num_rows = sum(map(len, names.values()))
            num_parties = len(set(model.assign_leaders(names, rules.scorer).values()))
            expected.append(
                (
                    setting,
                    jurisdiction,
                    num_rows,
                    num_rows - len(names),
                    len(names) - num_parties,
                    num_parties,
                )
            )
    assert_rows_equal(jobs.resolution_stats(spark, data_dir), expected)


def test_second_load_preserves_leaders_and_is_idempotent(spark, data_dir, rows, out):
    def get_load_id(row: dict) -> int:
        return 1 if row["year"] is not None and row["year"] < 2020 else 2

    expected = [
        (jurisdiction, name, get_load_id(names[name][0]), leader, cases_of(names[name]))
        for jurisdiction, names in model.names_in_order(
            rows, order=lambda row: (get_load_id(row), row["row_id"])
        ).items()
        for name, leader in model.assign_leaders(names).items()
    ]
    for _ in range(2):
        assert_rows_equal(
            jobs.extend_party_resolution(spark, data_dir, output_dir=out), expected
        )


def test_multiple_incremental_loads_merge_without_reassigning_leaders(
    spark, write_tables, out
):
    rows = tallies("abcdefghij", first_id=50, year=2019, party_count=1) + tallies(
        "klmnopqrst", first_id=40, year=2020
    )
    third_load = tallies("abcdefghxy", "zzzzyyyyxx", first_id=30)
    for new_rows in (
        [],
        third_load,
        tallies("zzzzyyyyxw", "abcdefghij", party_count=2),
    ):
        rows += new_rows
        resolved_df = jobs.extend_party_resolution(
            spark, write_tables(party_counts=rows), output_dir=out
        )
    expected = [
        ("abcdefghij", 1, "abcdefghij", 3),
        ("klmnopqrst", 2, "klmnopqrst", 0),
        ("abcdefghxy", 3, "abcdefghij", 0),
        ("zzzzyyyyxx", 3, "zzzzyyyyxx", 0),
        ("zzzzyyyyxw", 4, "zzzzyyyyxx", 2),
    ]
    assert_rows_equal(resolved_df.drop("jurisdiction"), expected)


def test_name_chain_groups(spark, data_dir, rows):
    assert_rows_equal(jobs.name_chain_groups(spark, data_dir), model.chain_groups(rows))


def test_top_resolved_filers(spark, data_dir, rows):
    expected = []
    for jurisdiction, names in model.names_in_order(rows).items():
        filers = defaultdict(list)
        for name, leader in model.assign_leaders(names).items():
            for row in names[name]:
                if (row["party_type"], row["case_type"]) == ("plaintiff", "eviction"):
                    filers[leader].append(row)
        total = sum(map(cases_of, filers.values()))
        for rank, leader in enumerate(
            sorted(filers, key=lambda name: (-cases_of(filers[name]), name))[:10], 1
        ):
            num_cases = cases_of(filers[leader])
            num_spellings = len({row["party_name"] for row in filers[leader]})
            expected.append(
                (
                    jurisdiction,
                    rank,
                    leader,
                    num_cases,
                    num_spellings,
                    num_cases / total if total else None,
                )
            )
    assert_rows_equal(jobs.top_resolved_filers(spark, data_dir), expected)


def test_link_filers_across_jurisdictions(spark, data_dir, rows, write_tables):
    reassigned_rows = [{**row, "jurisdiction": f"j{row['row_id'] % 3}"} for row in rows]
    plaintiffs = model.names_in_order(
        [row for row in reassigned_rows if row["party_type"] == "plaintiff"]
    )
    filers = {
        (jurisdiction, name)
        for jurisdiction, names in plaintiffs.items()
        for name in names
        if name.strip(" ")
    }
    matches = {
        a: {b for b in filers if a[0] != b[0] and model.is_similar(a[1], b[1])}
        for a in filers
    }

    actual = collect_rows(
        jobs.link_filers_across_jurisdictions(
            spark, write_tables(party_counts=reassigned_rows)
        )
    )
    for jurisdiction, name, other_jurisdiction, other_name, similarity in actual:
        assert (other_jurisdiction, other_name) in matches[jurisdiction, name]
        assert similarity == 2 * model.subsequence(name, other_name) / (
            len(name) + len(other_name)
        )
    linked = {row[:2] for row in actual}
    exact_matched = {
        filer for filer in filers if any(name == filer[1] for _, name in matches[filer])
    }
    fuzzy_only = {filer for filer in filers if matches[filer]} - exact_matched
    assert len(linked) == len(actual)
    assert exact_matched <= linked
    assert len(fuzzy_only & linked) >= 0.95 * len(fuzzy_only) > 0


@pytest.mark.parametrize(
    "names, parties",
    [
        (
            ["abcdefghij", "abcdefghxy", "abcdefwzxy"],
            [("abcdefghij", ["abcdefghxy"]), ("abcdefwzxy", [])],
        ),
        (
            ["abcdefghxy", "abcdefghij", "abcdefwzxy"],
            [("abcdefghxy", ["abcdefghij", "abcdefwzxy"])],
        ),
        (["abcd", "abcdef"], [("abcd", []), ("abcdef", [])]),
        (
            ["ACME Properties, LLC", None, "Acme Property Inc.", "1.", "LLC"],
            [("acme prop", []), ("", [])],
        ),
    ],
    ids=[
        "not transitive",
        "the middle name first",
        "outside the band",
        "equal once cleaned",
    ],
)
def test_resolve_parties_edge_cases(spark, write_tables, names, parties):
    resolved_df = jobs.resolve_parties(
        spark, write_tables(party_counts=tallies(*names))
    )
    assert_rows_equal(resolved_df.select("party_name", "aliases"), parties)


def test_cleaning_rules(spark, write_tables):
    names = [
        "123 Oak Apartments, L.L.C.",
        "A|B \tÉ & Co ",
        "inc inc",
        "Bank Bank",
        "𝒜_[x]^`\\-",
    ]
    input_dir = write_tables(party_counts=tallies(*names))
    cleaned_rows = collect_rows(
        jobs.clean_party_names(spark, input_dir).orderBy("row_id")
    )
    assert [row[2] for row in cleaned_rows] == [
        " oak apt",
        "a|b é co ",
        "",
        "bk bk",
        "𝒜x",
    ]

    rules = NameRules(
        abbreviations={"oak": "o"}, stopwords=["apartments"], remove_digits=False
    )
    assert (
        jobs.clean_party_names(spark, input_dir, rules=rules)
        .orderBy("row_id")
        .first()
        .clean_name
        == "123 o llc"
    )


def test_rejects_unknown_scorer():
    with pytest.raises(ValueError, match="Unknown scorer"):
        NameRules(scorer="soundex")


def test_fit_position_weight_returns_nulls_for_zero_variance(spark, write_tables):
    same_length_rows = tallies("ab", "cd", jurisdiction="one length")
    same_sum_rows = tallies("c", "a b", jurisdiction="one sum", first_id=9)
    fits_df = jobs.fit_position_weight(
        spark, write_tables(party_counts=same_length_rows + same_sum_rows)
    )
    assert_rows_equal(
        fits_df, [("one length", 2, None, None, None), ("one sum", 2, 0, 35.0, None)]
    )


def test_merge_exact_names_sums_counts_and_keeps_first_row_attributes(
    spark, write_tables
):
    columns = (
        "row_id",
        "jurisdiction",
        "party_name",
        "party_type",
        "party_address",
        "case_type",
        "year",
        "party_count",
    )
    records = [
        (7, "A", "OAK", "plaintiff", "1 Main St", "debt", 2019, 5),
        (2, "A", "Oak.", None, None, "eviction", 2018, None),
        (9, "A", "OAK", "plaintiff", "1 Main St", "debt", 2019, 5),
        (3, "B", "oak", "defendant", None, None, None, None),
        (4, "A", "123", None, None, None, None, 1),
        (5, "A", None, None, None, None, None, 8),
    ]
    result_df = jobs.merge_exact_names(
        spark,
        write_tables(party_counts=[dict(zip(columns, record)) for record in records]),
    )
    assert result_df.columns == [
        "jurisdiction",
        "clean_name",
        "first_row_id",
        *columns[3:],
        "source_rows",
    ]
    expected = [
        ("A", "oak", 2, None, None, "eviction", 2018, 10, 3),
        ("A", "", 4, None, None, None, None, 1, 1),
        ("B", "oak", 3, "defendant", None, None, None, 0, 1),
    ]
    assert_rows_equal(result_df, expected)
