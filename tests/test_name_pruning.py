"""Test the candidate pruning that keeps name matching subquadratic. Names generated here are random syllables."""

import math
import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from docketlake.operators import resolution
from docketlake.plans.names import jobs
from docketlake.sources.output import Output
from docketlake.sources.party_index import PartyIndex
from docketlake.sources.tables import SCHEMAS
from tests.models import names as model
from tests.support import assert_rows_equal, load, collect_rows
from tests.test_names import tallies

SYLLABLES = [
    onset + vowel + coda
    for onset in "bcdfghklmnprstvwz"
    for vowel in "aeiou"
    for coda in ("", "n", "r")
]


def generate_names(
    count: int, suffix: str = "", syllables_per_word: tuple[int, ...] = (2, 3)
) -> list[str]:
    rng = random.Random(count)
    names = (
        " ".join("".join(rng.choices(SYLLABLES, k=size)) for size in syllables_per_word)
        + suffix
        for _ in range(count)
    )
    return list(dict.fromkeys(names))


def make_names_df(spark, **names_by_jurisdiction: list[str]):
    rows = [
        (jurisdiction, name)
        for jurisdiction, names in names_by_jurisdiction.items()
        for name in names
    ]
    columns = dict(zip(resolution.NAME, zip(*rows)), first_row_id=range(len(rows)))
    return spark.createDataFrame(pa.table(columns))


def test_effort_report_covers_all_names_and_in_band_pairs(spark, data_dir):
    groups = model.names_in_order(load(data_dir, "party_counts"))
    report = jobs.name_matching_effort(spark, data_dir).collect()
    assert {row.jurisdiction: row.names for row in report} == {
        jurisdiction: len(names) for jurisdiction, names in groups.items()
    }
    for row in report:
        in_band_count = sum(
            model.in_band(*pair) for pair in combinations(groups[row.jurisdiction], 2)
        )
        assert (
            in_band_count
            <= row.met_pairs
            == row.screened_pairs
            <= math.comb(row.names, 2)
        )


@pytest.mark.parametrize(
    "is_broadcast", [True, False], ids=["a small load", "a load too large to broadcast"]
)
def test_incremental_load_prunes_stored_parties_to_candidates(
    spark, out, monkeypatch, is_broadcast
):
    monkeypatch.setattr("docketlake.sources.ledger.BUCKET_ROWS", 100)
    if not is_broadcast:
        monkeypatch.setattr(
            "docketlake.sources.party_index.broadcast_if_small", lambda _: None
        )
    leaders = generate_names(400)
    index = PartyIndex(Output.of(spark, "index", out))
    stored_df = make_names_df(spark, **{f"j{i}": leaders for i in range(12)})
    extra_columns = {
        "first_load": F.lit(1),
        "party_count": F.lit(1).cast("long"),
        "leader_name": F.col("clean_name"),
    }
    index.add(stored_df.withColumns(extra_columns), 1)

    rows = tallies(leaders[3], leaders[5][:-1] + "q", "xxxx yyyyyy", jurisdiction="j0")
    cleaned_df = resolution.clean_party_names(
        spark.createDataFrame(rows, SCHEMAS["party_counts"])
    )
    candidates_df = index.relevant_to(cleaned_df)
    assert candidates_df.count() < (10 if is_broadcast else 2_000)
    resolved_df = resolution.resolve_load(candidates_df, cleaned_df, 2).select(
        "clean_name", "first_load", "leader_name"
    )
    expected = [(1, leaders[3]), (2, leaders[5]), (2, "xxxx yyyyyy")]
    assert_rows_equal(
        resolved_df,
        [(row["party_name"], *result) for row, result in zip(rows, expected)],
    )


def test_rollup_deduplicates_attributes_for_leader_with_many_aliases(spark):
    id_col = F.col("id")
    assigned_df = spark.range(100_001).withColumns(
        {
            "jurisdiction": F.lit("j"),
            "clean_name": id_col.cast("string"),
            "leader_name": F.lit("0"),
            "first_row_id": id_col,
            "party_count": F.lit(2),
            "party_type": F.when(id_col % 2 == 1, "plaintiff"),
            "party_address": F.lit("1 Main St"),
            "case_type": F.lit(None).cast("string"),
            "year": (2020 - id_col % 3).cast("int"),
        }
    )
    aliases = [str(alias) for alias in range(1, 100_001)]
    expected = (
        "j",
        "0",
        aliases,
        [None, "plaintiff"],
        ["1 Main St"],
        [None],
        [2020, 2019, 2018],
        200_002,
    )
    assert collect_rows(resolution.roll_up_parties(assigned_df)) == [expected]
