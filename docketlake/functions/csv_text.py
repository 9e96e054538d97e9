"""Column expressions to parse a file's CSV text into records and fields, and to serialize it back.

Spark's CSV source applies one header and one encoding to all the files it reads, and silently misaligns those that
differ. Here each file is a row with its own header and encoding, and only built-in expressions are used.
"""

from __future__ import annotations

from codecs import BOM_UTF8

from pyspark.sql import Column
from pyspark.sql import functions as F

from docketlake.functions.text import empty_as_null

UTF_8 = "UTF-8"
FALLBACK_ENCODING = "ISO-8859-1"

# Follows RFC 4180. Quoting can only begin at the start of a field, and a CR without LF is literal text.
# Possessive quantifiers prevent regex stack overflows on long fields.
_QUOTED = r'"(?:[^"]++|"")*+"'
_RECORD = rf'(?:[^"\r\n]++|(?<![^,\n]){_QUOTED}|"|\r(?!\n))++'
_FIELD_AFTER_COMMA = rf",((?:{_QUOTED})?+[^,]*+)"


def detect_encoding(content: Column) -> Column:
    """Return UTF-8 if ``content`` is valid UTF-8, otherwise the fallback encoding, which can decode any byte."""
    return F.when(F.is_valid_utf8(content.cast("string")), UTF_8).otherwise(
        FALLBACK_ENCODING
    )


def decode(content: Column) -> Column:
    """Decode a file's bytes to text, stripping the byte-order mark from UTF-8 content."""
    has_bom = F.substring(content, 1, len(BOM_UTF8)) == F.lit(BOM_UTF8)
    as_utf8 = F.substr(content, F.when(has_bom, len(BOM_UTF8) + 1).otherwise(1)).cast(
        "string"
    )
    return F.when(detect_encoding(content) == UTF_8, as_utf8).otherwise(
        F.decode(content, FALLBACK_ENCODING)
    )


def split_records(text: Column) -> Column:
    """Split CSV text into raw records, including the header and skipping empty lines."""
    return F.regexp_extract_all(text, F.lit(_RECORD), 0)


def parse_header(text: Column) -> Column:
    """Return the column names in the first record, or an empty array if the file has no records."""
    header = F.regexp_extract(text, _RECORD, 0)
    return F.when(header != "", parse_fields(header)).otherwise(F.array())


def parse_fields(record: Column) -> Column:
    """Split a record into unquoted field values."""
    unquoted = F.transform(_extract_raw_fields(record), _unquote)
    return F.when(record.contains('"'), unquoted).otherwise(F.split(record, ","))


def width_of(record: Column) -> Column:
    """Count the fields in a record."""
    comma_count = F.octet_length(record) - F.octet_length(F.replace(record, F.lit(",")))
    return F.when(record.contains('"'), F.size(_extract_raw_fields(record))).otherwise(
        comma_count + 1
    )


def normalize_fields(fields: Column, width: Column) -> Column:
    """Truncate or null-pad ``fields`` to ``width``, and convert empty strings to null."""
    padded = F.slice(F.concat(fields, F.array_repeat(F.lit(""), width)), 1, width)
    is_normalized = (F.size(fields) == width) & ~F.array_contains(fields, "")
    return F.when(is_normalized, fields).otherwise(F.transform(padded, empty_as_null))


def render_record(fields: Column) -> Column:
    """Serialize ``fields`` as a CSV record with every field quoted."""
    return F.array_join(F.transform(fields, _quote), ",")


def render_file(records: Column) -> Column:
    """Serialize ``records`` as newline-terminated UTF-8 bytes."""
    return F.concat(F.array_join(records, "\n"), F.lit("\n")).cast("binary")


def _extract_raw_fields(record: Column) -> Column:
    return F.regexp_extract_all(
        F.concat(F.lit(","), record), F.lit(_FIELD_AFTER_COMMA), 1
    )


def _unquote(field: Column) -> Column:
    unquoted = F.replace(
        F.substr(field, F.lit(2), F.length(field) - 2), F.lit('""'), F.lit('"')
    )
    return F.when(field.startswith('"') & field.endswith('"'), unquoted).otherwise(
        field
    )


def _quote(cell: Column) -> Column:
    return F.concat_ws(
        "", F.lit('"'), F.replace(cell, F.lit('"'), F.lit('""')), F.lit('"')
    )
