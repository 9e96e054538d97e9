"""Test the code paths for very large groups on small inputs by lowering the size limits."""

import random

import numpy as np
import pyarrow as pa
import pytest

from docketlake.functions import similarity
from docketlake.operators import resolution
from docketlake.operators.name_bands import count_band_candidates
from docketlake.sources.tables import SCHEMAS, read_table
from tests.models import names as model
from tests.support import assert_rows_equal


def mutate_name(name: str, rng: random.Random, alphabet: str) -> str:
    chars = list(name)
    for _ in range(rng.randint(0, len(name) // 2 + 1)):
        index = rng.randint(0, len(chars))
        chars[index : index + rng.randint(0, 1)] = rng.choices(
            alphabet, k=rng.randint(0, 1)
        )
    return "".join(chars)


@pytest.fixture(scope="module")
def rows():
    """Generate synthetic clusters of misspellings near the similarity threshold, with rare and control characters."""
    rng, spellings = random.Random(7), ["", " ", "\x01", "\x01\x02", "\x1f"]
    for length in (1, 2, 3, 4, 5, 7, 10, 12, 15, 20, 20, 27, 40, 64, 90):
        alphabet = rng.choice(["ab", "abcde ", "abcdefghijklmnopqrstuvwxyzé ", "ab𝒜\0"])
        base_name = "".join(rng.choices(alphabet, k=length))
        spellings += [mutate_name(base_name, rng, alphabet) for _ in range(45)]
    rng.shuffle(spellings)
    return [
        dict(
            row_id=index * 7 - 100,
            jurisdiction="small" if index % 6 == 0 else "large",
            party_name=name,
        )
        for index, name in enumerate(spellings)
    ]


@pytest.fixture(scope="module")
def names(spark, rows):
    return resolution.distinct_names(
        resolution.clean_party_names(
            spark.createDataFrame(rows, SCHEMAS["party_counts"])
        )
    )


@pytest.mark.parametrize("block_names", [1, 37, 10_000])
def test_band_counts_are_independent_of_block_size(names, rows, block_names):
    expected = []
    for jurisdiction, ordered_names in model.names_in_order(rows).items():
        ordered_names = list(ordered_names)
        for index, name in enumerate(ordered_names):
            num_candidates = sum(
                model.in_band(name, other) for other in ordered_names[index + 1 :]
            )
            expected.append((jurisdiction, name, model.position(name), num_candidates))
    assert_rows_equal(count_band_candidates(names, block_names), expected)


def test_gestalt_score_is_asymmetric():
    assert (
        similarity.count_gestalt_matches_local("tide", "diet"),
        similarity.count_gestalt_matches_local("diet", "tide"),
    ) == (1, 2)
