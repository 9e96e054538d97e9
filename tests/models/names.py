"""Reference model for pairwise name matching, using longest common subsequence (LCS) and ``SequenceMatcher``."""

from __future__ import annotations

import string
from collections import Counter
from difflib import SequenceMatcher
from fractions import Fraction
from functools import cache
from itertools import combinations

import regex

from docketlake.operators.resolution import RULES, NameRules


def clean(name: str, rules: NameRules = RULES) -> str:
    chars_to_remove = set(string.punctuation + string.digits * rules.remove_digits) - {
        "|"
    }
    text = regex.sub(
        r"\p{White_Space}+", " ", "".join(c for c in name if c not in chars_to_remove)
    ).lower()
    return " ".join(
        rules.abbreviations.get(word, word)
        for word in text.split(" ")
        if word not in rules.stopwords
    )


@cache
def position(name: str) -> int:
    return sum(ord(character) - 31 for character in name)


def in_band(earlier: str, later: str) -> bool:
    return 4 * position(earlier) <= 5 * position(later) <= 6 * position(earlier)


@cache
def subsequence(a: str, b: str) -> int:
    prev_row = [0] * (len(b) + 1)
    for x in a:
        row = [0]
        for index, y in enumerate(b):
            row.append(
                prev_row[index] + 1 if x == y else max(row[-1], prev_row[index + 1])
            )
        prev_row = row
    return prev_row[-1]


def gestalt(a: str, b: str) -> int:
    return sum(
        block.size
        for block in SequenceMatcher(None, a, b, autojunk=False).get_matching_blocks()
    )


@cache
def _character_multiset(name: str) -> frozenset:
    return frozenset(
        (character, index)
        for character, count in Counter(name).items()
        for index in range(count)
    )


def is_similar(a: str, b: str) -> bool:
    """Return whether the edit score is at least 80. The character-overlap prefilter is only an optimization."""
    cutoff = 159 * (len(a) + len(b))
    return (
        400 * len(_character_multiset(a) & _character_multiset(b)) >= cutoff
        and 400 * subsequence(a, b) >= cutoff
    )


def matches(earlier: str, later: str, scorer: str = "edit") -> bool:
    if not (in_band(earlier, later) and is_similar(earlier, later)):
        return False
    return scorer == "edit" or 5 * gestalt(earlier, later) >= 2 * (
        len(earlier) + len(later)
    )


def score(a: str, b: str, scorer: str = "edit") -> float:
    total = len(a) + len(b)
    return (
        round(Fraction(200 * subsequence(a, b), total))
        if scorer == "edit"
        else 2 * gestalt(a, b) / total
    )


def names_in_order(
    rows: list[dict], rules: NameRules = RULES, order=lambda row: row["row_id"]
):
    """Sort rows by ``order`` and group them by jurisdiction and cleaned name, skipping null names."""
    groups: dict[str, dict[str, list[dict]]] = {}
    for row in sorted(rows, key=order):
        if row["party_name"] is not None:
            groups.setdefault(row["jurisdiction"], {}).setdefault(
                clean(row["party_name"], rules), []
            ).append(row)
    return groups


def similar_pairs(rows: list[dict], scorer: str = "edit") -> list[tuple]:
    return [
        (jurisdiction, a, b, score(a, b, scorer))
        for jurisdiction, names in names_in_order(rows).items()
        for a, b in combinations(names, 2)
        if matches(a, b, scorer)
    ]


def assign_leaders(names, scorer: str = "edit") -> dict[str, str]:
    leaders, leader_by_name = [], {}
    for name in names:
        leader_by_name[name] = next(
            (leader for leader in leaders if matches(leader, name, scorer)), name
        )
        if leader_by_name[name] == name:
            leaders.append(name)
    return leader_by_name


def chain_groups(rows: list[dict]) -> list[tuple]:
    result = []
    for jurisdiction, names in names_in_order(rows).items():
        components = {name: {name} for name in names}
        for a, b in combinations(names, 2):
            if components[a] is not components[b] and matches(a, b):
                merged = components[a] | components[b]
                components.update(dict.fromkeys(merged, merged))
        leaders = set(assign_leaders(names).values())
        for name, component in components.items():
            first_member = min(component, key=lambda member: names[member][0]["row_id"])
            result.append(
                (
                    jurisdiction,
                    name,
                    first_member,
                    len(component),
                    len(component & leaders),
                )
            )
    return result
