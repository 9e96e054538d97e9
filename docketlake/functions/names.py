"""Party name normalization and blocking keys for fuzzy matching."""

from __future__ import annotations

from collections.abc import Collection, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from docketlake.functions.text import recode

# Abbreviating common business words reduces how much they inflate the similarity of unrelated names.
ABBREVIATIONS = {
    "apartment": "apt",
    "apartments": "apt",
    "company": "co",
    "furniture": "fur",
    "credit": "cr",
    "management": "mgt",
    "financial": "fin",
    "service": "svc",
    "services": "svc",
    "acceptance": "acc",
    "corporation": "corp",
    "property": "prop",
    "properties": "prop",
    "recovery": "rec",
    "holdings": "hld",
    "bonding": "bnd",
    "collection": "col",
    "rental": "rtl",
    "rentals": "rtl",
    "homes": "hms",
    "group": "grp",
    "realty": "rlt",
    "bank": "bk",
    "capital": "cap",
    "place": "pl",
    "manor": "mn",
    "insurance": "ins",
    "acquisitions": "acq",
    "union": "un",
}

# Legal entity suffixes, which clerks record inconsistently.
STOPWORDS = ("llc", "inc", "pllc")

# A letter's value is its code point minus the offset. The blocking key adds the weight once per character.
LETTER_CODE_OFFSET = 64
LENGTH_WEIGHT = 33


def normalize_names(name: Column, remove_digits: bool = True) -> Column:
    """Lowercase, remove ASCII punctuation except ``|`` and optionally digits, and collapse whitespace (no trim)."""
    removal_pattern = r"[\p{Punct}0-9&&[^|]]" if remove_digits else r"[\p{Punct}&&[^|]]"
    return F.lower(
        F.regexp_replace(
            F.regexp_replace(name, removal_pattern, ""), r"\p{IsWhite_Space}+", " "
        )
    )


def drop_stopwords(tokens: Column, stopwords: Collection[str] = STOPWORDS) -> Column:
    """Remove stopwords from an array of tokens."""
    return (
        F.filter(tokens, lambda token: ~token.isin(*stopwords)) if stopwords else tokens
    )


def abbreviate_names(
    tokens: Column, abbreviations: Mapping[str, str] = ABBREVIATIONS
) -> Column:
    """Replace each token with its abbreviation, if it has one."""
    return F.transform(tokens, lambda token: recode(token, abbreviations))


def clean_name(
    name: Column,
    abbreviations: Mapping[str, str] = ABBREVIATIONS,
    stopwords: Collection[str] = STOPWORDS,
    remove_digits: bool = True,
) -> Column:
    """A name ready for matching: ``123 Oak Apartments, L.L.C.`` gives ``" oak apt"``."""
    tokens = F.split(normalize_names(name, remove_digits), " ")
    return F.array_join(
        abbreviate_names(drop_stopwords(tokens, stopwords), abbreviations), " "
    )


def letter_sum(name: Column) -> Column:
    """Sum a name's code points, subtracting ``LETTER_CODE_OFFSET`` from each."""
    code_point_sum = F.aggregate(
        F.split(name, ""), F.lit(0).cast("long"), lambda acc, char: acc + F.ascii(char)
    )
    return code_point_sum - F.length(name).cast("long") * LETTER_CODE_OFFSET


def name_blocking_key(name: Column) -> Column:
    """Compute a name's numeric blocking key. Only names with nearby keys are compared."""
    return letter_sum(name) + F.length(name).cast("long") * LENGTH_WEIGHT


def blocking_range(blocking_key: Column) -> tuple[Column, Column]:
    """Return the inclusive key range of the later names to compare against: 0.8 to 1.2 times ``blocking_key``."""
    return F.ceil(blocking_key * 4 / 5), F.floor(blocking_key * 6 / 5)
