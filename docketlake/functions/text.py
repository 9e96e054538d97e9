"""String helpers and display formatting for report headers and numbers."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F


def empty_as_null(text: Column) -> Column:
    """Convert empty strings to null."""
    return F.when(text != "", text)


def look_up(text: Column, mapping: Mapping[str, str]) -> Column:
    """Look up ``text`` in ``mapping``, returning null if the key is missing."""
    keys, values = (
        F.lit(list(items)).cast("array<string>")
        for items in (mapping.keys(), mapping.values())
    )
    return F.try_element_at(F.map_from_arrays(keys, values), text)


def recode(text: Column, replacements: Mapping[str, str]) -> Column:
    """Replace values that exactly match a key in ``replacements``, leaving the rest unchanged."""
    return F.coalesce(look_up(text, replacements), text)


def display_header(column_name: str) -> str:
    """``surrogate_key`` as ``Surrogate Key``."""
    return " ".join(word.capitalize() for word in column_name.split("_"))


def format_plain_number(number: Column, decimals: int = 1) -> Column:
    """Format a number without an exponent, negative zero or trailing zeros, e.g. ``50`` or ``6.2``."""
    return F.regexp_replace(
        number.try_cast(f"decimal(38,{decimals})").cast("string"), r"\.?0+\z", ""
    )


def format_percent(percentage: Column) -> Column:
    """Format a percentage, e.g. ``6.2%`` or ``50%``."""
    return F.concat(format_plain_number(percentage), F.lit("%"))


def format_days(days: Column) -> Column:
    """Format a duration in days, e.g. ``10.5 days`` or ``1 days``."""
    return F.concat(format_plain_number(days), F.lit(" days"))


def format_dollars(amount: Column) -> Column:
    """Format a dollar amount, e.g. ``$1,250.50`` or ``-$3.00``."""
    return F.concat(
        F.when(amount < 0, "-$").otherwise("$"), F.format_number(F.abs(amount), 2)
    )
