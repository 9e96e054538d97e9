"""Parse free-text addresses into geocoder fields, using a gazetteer to identify the city."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docketlake.functions.text import empty_as_null
from docketlake.operators.relations import prepare_lookup_table

ADDRESS_FIELDS = ("street_address", "city", "state", "zip_code")

_TOKEN = r"#|[^\p{IsWhite_Space},;#]+"
_BRACKETS = r"[()\[\]{}]"

# Patterns for space-joined tokens: a numeric token, and the leading tokens that are numeric or contain a letter.
_NUMBER = r"(?<![^ ])\p{N}++(?![^ ])"
_STREET = rf"\A(?:(?:{_NUMBER}|[^ \p{{L}}]*+\p{{L}}[^ ]*+) ?)*+"

# Number of trailing characters used as the blocking key for city lookups.
_NGRAM_LENGTH = 3


def known_states(gazetteer: DataFrame) -> list[str]:
    """Return the uppercased states in the gazetteer, which has one column of city names per state."""
    return [column.upper() for column in gazetteer.columns]


def match_cities(
    addresses: DataFrame, gazetteer: DataFrame, address_col: str = "party_address"
) -> DataFrame:
    """Add ``state``, ``zip_code`` and ``city``, plus ``tokens_before`` and ``text_before`` for what precedes the city.

    The last two tokens are the state and ZIP code; addresses with fewer than three tokens get empty fields. For a known
    state, the city is the longest suffix of the remaining tokens that is a substring of one of its city names, so
    ``Ridge`` matches ``oak ridge``. For an unknown state, the city is the token before the state.
    """
    tokens = F.col("_tokens")
    num_tokens = F.col("_count")
    city_length = F.col("_length")
    address_parts = {
        "state": F.when(num_tokens > 0, F.get(tokens, num_tokens)).otherwise(""),
        "zip_code": F.when(num_tokens > 0, F.get(tokens, num_tokens + 1)).otherwise(""),
        "_rest": F.array_join(F.slice(tokens, 1, num_tokens), " "),
    }
    with_join_keys = (
        addresses.withColumn(
            "_tokens", F.regexp_extract_all(address_col, F.lit(_TOKEN), 0)
        )
        .withColumn("_count", F.greatest(F.size(tokens) - 2, F.lit(0)))
        .withColumns(address_parts)
        .withColumn("_bare", F.regexp_replace("_rest", _BRACKETS, ""))
        .withColumn("_lowered", F.lower("_bare"))
        .withColumn(
            "_fragment",
            _ngram_or_empty(
                F.substring(
                    _words("_lowered", F.lit(-1)), -_NGRAM_LENGTH, _NGRAM_LENGTH
                )
            ),
        )
    )

    def extend_match(match_length: Column, suffix_length: Column) -> Column:
        # A suffix can only match if all shorter suffixes do, so skip the check after the first miss.
        is_match = (match_length == suffix_length - 1) & F.col("_cities").contains(
            _words("_lowered", -suffix_length)
        )
        return F.when(is_match, suffix_length).otherwise(match_length)

    is_known = F.col("state").isin(known_states(gazetteer))
    longest_match = F.aggregate(
        F.sequence(F.lit(1), num_tokens), F.lit(0), extend_match
    )
    joined = with_join_keys.join(
        prepare_lookup_table(_build_city_ngram_index(gazetteer)),
        ["state", "_fragment"],
        "left",
    )
    return joined.withColumn(
        "_length",
        F.when(is_known, longest_match).otherwise(F.least(num_tokens, F.lit(1))),
    ).select(
        *(name for name in addresses.columns if name not in ADDRESS_FIELDS),
        "state",
        "zip_code",
        F.when(is_known, _words("_bare", -city_length))
        .otherwise(_words("_rest", -city_length))
        .alias("city"),
        (num_tokens - city_length).alias("tokens_before"),
        _words("_rest", num_tokens - city_length).alias("text_before"),
    )


def structure_addresses(
    addresses: DataFrame,
    gazetteer: DataFrame,
    address_col: str = "party_address",
    house_number: str = "last",
) -> DataFrame:
    """Parse each address into non-null ``ADDRESS_FIELDS`` columns, dropping rows with a null address.

    The street ends before the first token that is neither numeric nor contains a letter, and requires both a number
    and a name. By default the last number is the house number, so ``12 Main St Apt 4`` gives ``4 Main St Apt``;
    ``house_number="first"`` gives ``12 Main St Apt``.
    """
    number_index = {"first": 1, "last": -1}[house_number]
    with_cities = match_cities(
        addresses.where(F.isnotnull(address_col)), gazetteer, address_col
    )
    street_number = F.try_element_at(
        F.regexp_extract_all("_street", F.lit(_NUMBER), 0), F.lit(number_index)
    )
    street_name = empty_as_null(F.trim(F.regexp_replace("_street", f"{_NUMBER} ?", "")))
    return (
        with_cities.withColumn("_street", F.regexp_extract("text_before", _STREET, 0))
        .withColumn(
            "street_address",
            F.coalesce(F.concat(street_number, F.lit(" "), street_name), F.lit("")),
        )
        .drop("_street", "tokens_before", "text_before")
    )


def parse_status(gazetteer: DataFrame) -> Column:
    """Return the first validation failure for a parsed address, or ``complete`` if there is none."""
    return (
        F.when(F.col("state") == "", "too_short")
        .when(~F.col("state").isin(known_states(gazetteer)), "unknown_state")
        .when(F.col("city") == "", "no_city")
        .when(F.col("street_address") == "", "no_street")
        .otherwise("complete")
    )


def _build_city_ngram_index(gazetteer: DataFrame) -> DataFrame:
    """Index newline-separated city names by state and n-gram. The empty n-gram maps to every city in the state.

    Each address then needs one lookup and no re-aggregation, and is compared with only a few candidate names.
    """
    cities = gazetteer.unpivot([], None, "state", "city").dropna()
    start_positions = F.sequence(
        F.lit(1), F.greatest(F.length("city") - _NGRAM_LENGTH + 2, F.lit(1))
    )
    ngram = _ngram_or_empty(F.substr("city", "start", F.lit(_NGRAM_LENGTH)))
    return (
        cities.withColumn("start", F.explode(start_positions))
        .groupBy(F.upper("state").alias("state"), ngram.alias("_fragment"))
        .agg(F.concat_ws("\n", F.collect_list("city")).alias("_cities"))
    )


def _ngram_or_empty(text: Column) -> Column:
    return F.when(F.length(text) == _NGRAM_LENGTH, text).otherwise("")


def _words(column: str, count: Column) -> Column:
    """Return the first ``count`` space-separated words, or the last ``-count`` if ``count`` is negative."""
    return F.call_function("substring_index", F.col(column), F.lit(" "), count)
