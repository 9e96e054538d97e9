"""Brute-force reference address parser that checks each token suffix against every city in the state."""

from __future__ import annotations

import unicodedata
from itertools import takewhile

import regex


def cities_by_state(gazetteer: list[dict]) -> dict[str, list[str]]:
    return {
        state.upper(): [row[state] for row in gazetteer if row[state] is not None]
        for state in gazetteer[0]
    }


def tokenize_address(address: str) -> list[str]:
    return [
        token
        for token in regex.split(r"[\p{White_Space},;]", address.replace("#", " # "))
        if token
    ]


def find_city(tokens: list[str], cities: list[str]) -> tuple[str, int]:
    for start in range(len(tokens)):
        suffix = "".join(c for c in " ".join(tokens[start:]) if c not in "()[]{}")
        lowercase_suffix = suffix.lower()
        if any(lowercase_suffix in city for city in cities):
            return suffix, start
    return "", len(tokens)


def structure(address: str, cities: dict[str, list[str]]) -> tuple[str, str, str, str]:
    if len(tokenize_address(address)) < 3:
        return "", "", "", ""
    *tokens, state, zip_code = tokenize_address(address)
    city, city_start = (
        find_city(tokens, cities[state])
        if state in cities
        else (tokens[-1], len(tokens) - 1)
    )
    street = list(
        takewhile(
            lambda token: _unicode_categories(token) == {"N"}
            or "L" in _unicode_categories(token),
            tokens[:city_start],
        )
    )
    numbers = [token for token in street if _unicode_categories(token) == {"N"}]
    words = [token for token in street if "L" in _unicode_categories(token)]
    return (
        " ".join(numbers[-1:] + words) if numbers and words else "",
        city,
        state,
        zip_code,
    )


def _unicode_categories(token: str) -> set[str]:
    return {unicodedata.category(character)[0] for character in token}
