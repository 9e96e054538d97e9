"""Name similarity scores and the length bounds they imply.

Both scores are twice the number of matched characters divided by the combined length. The ``edit`` score uses the
longest common subsequence and is an integer percentage. The ``gestalt`` score uses the Ratcliff/Obershelp algorithm,
which never matches more characters, so gestalt matches are a subset of edit matches.
"""

from __future__ import annotations

from fractions import Fraction

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from docketlake.functions.numbers import divide_round_half_even, integer_divide

EDIT = "edit"
GESTALT = "gestalt"

# Fraction of the combined length that must match for a score of 80%. An edit score of 79.5 rounds up to 80.
EDIT_MATCH_FRACTION = Fraction(159, 400)
GESTALT_MATCH_FRACTION = Fraction(2, 5)


def min_matched_chars(
    total_length: Column, ratio: Fraction = EDIT_MATCH_FRACTION
) -> Column:
    """Return the minimum number of matched characters for two names to reach the similarity threshold."""
    return integer_divide(
        total_length.cast("long") * ratio.numerator + (ratio.denominator - 1),
        ratio.denominator,
    )


def min_matched_chars_local(total_length: np.ndarray | int) -> np.ndarray | int:
    """Compute ``min_matched_chars`` for the edit score on NumPy arrays or ints, for use inside a task."""
    return -(
        total_length * EDIT_MATCH_FRACTION.numerator // -EDIT_MATCH_FRACTION.denominator
    )


def max_candidate_length(length: Column) -> Column:
    """Return the maximum length of a name that can match a name of the given ``length``."""
    return _scale_length(length, 1 / EDIT_MATCH_FRACTION - 1)


def max_edits_to_shorter(length: Column) -> Column:
    """Return the maximum insertions and deletions between a name of ``length`` and an equal-length or shorter match."""
    return _scale_length(length, 2 - 4 * EDIT_MATCH_FRACTION)


def similarity_ratio(matched_chars: Column, total_length: Column) -> Column:
    """Return the similarity score from 0 to 1."""
    return 2 * matched_chars / total_length


def similarity_percent(matched_chars: Column, total_length: Column) -> Column:
    """Return the similarity score from 0 to 100, rounded half to even."""
    return divide_round_half_even(200 * matched_chars, total_length).cast("int")


def gestalt_match_count(earlier_name: Column, later_name: Column) -> Column:
    """Count the characters matched by Ratcliff/Obershelp, or return null if ``earlier_name`` is null.

    The result depends on argument order. The UDF is marked nondeterministic only to stop the optimizer from
    re-evaluating it for a filter on its result.
    """

    def count_matches(left: pd.Series, right: pd.Series) -> pd.Series:
        return pd.Series(
            [
                None if pd.isna(a) else count_gestalt_matches_local(a, b)
                for a, b in zip(left, right)
            ],
            dtype="Int64",
        )

    return F.pandas_udf(count_matches, LongType()).asNondeterministic()(
        earlier_name, later_name
    )


def count_gestalt_matches_local(a: str, b: str) -> int:
    """Count matched characters by finding the longest common substring, then repeating on either side of it.

    Ties go to the leftmost occurrence in ``a``, then in ``b``.
    """
    matched_chars, stack = 0, [(a, b)]
    while stack:
        a, b = stack.pop()
        start = size = 0
        for index in range(len(a)):
            while index + size < len(a) and a[index : index + size + 1] in b:
                start, size = index, size + 1
        if size:
            prefix, _, suffix = b.partition(a[start : start + size])
            stack += [(a[:start], prefix), (a[start + size :], suffix)]
            matched_chars += size
    return matched_chars


def _scale_length(length: Column, factor: Fraction) -> Column:
    return integer_divide(
        length.cast("long") * factor.numerator, factor.denominator
    ).cast("int")
