"""Strict JSON parsing."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def parse_json(text: Column, schema: StructType | str) -> Column:
    """Parse ``text`` as strict JSON, keeping only the fields declared in ``schema``."""
    return F.from_json(text, schema, _STRICT_JSON_OPTIONS)


def is_json_object(text: Column) -> Column:
    """Check whether ``text`` is exactly one complete JSON object. Never returns null.

    Spark stops parsing after the first value and ignores trailing content. To detect it, the text is wrapped in an
    array with a sentinel as the second element, which the parser only finds there if nothing comes in between.
    """
    sentinel = F.xxhash64(text).cast("string")
    wrapped = F.concat(F.lit("["), text, F.lit(',{"_seal":"'), sentinel, F.lit('"}]'))
    second_element = F.get(parse_json(wrapped, "array<struct<_seal string>>"), 1)
    return F.coalesce(
        text.rlike(r"\A\s*\{") & (second_element["_seal"] == sentinel), F.lit(False)
    )
