"""Schema-based casting and full-scan type inference for uploaded CSV data."""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docketlake.functions.numbers import finite_decimal
from docketlake.functions.text import empty_as_null
from docketlake.operators.csv_files import read_records, spaces_as_underscores
from docketlake.operators.relations import filter_without_pushdown

# Maps each column to a parser that returns null for invalid input. None leaves the column as a string.
Schema = Mapping[str, Callable[[Column], Column] | None]


def four_digit_year(text: Column) -> Column:
    """Parse a four-digit year, allowing surrounding spaces. Return null for any other input."""
    return F.when(text.rlike(r"\A *[0-9]{4} *\z"), text.try_cast("int"))


STATISTICS_SCHEMA: Schema = {
    "year": four_digit_year,
    "county": None,
    "case_category": None,
    "case_type": None,
    "case_type_code": None,
    "variable": None,
    "value": finite_decimal,
}

# Ordered from narrowest to widest; a column takes the widest type required by any of its values.
_TYPES = ("bigint", "double", "string")


def read_typed(files: DataFrame, schema: Schema = STATISTICS_SCHEMA) -> DataFrame:
    """Read typed records from decoded files, matching columns to ``schema`` by name.

    Files are skipped unless they contain each schema column exactly once. Records with unparseable values get a
    ``reason`` quoting those values.
    """
    expected_columns = F.lit(list(schema))
    file_columns = spaces_as_underscores(F.col("header"))
    matches_schema = F.sort_array(
        F.filter(file_columns, lambda name: name.isin(*schema))
    ) == F.sort_array(expected_columns)
    positions = F.transform(
        expected_columns, lambda name: F.array_position(file_columns, name).cast("int")
    )
    records = read_records(
        filter_without_pushdown(files, matches_schema).withColumn("places", positions)
    )
    raw_records = records.select(
        "path",
        "record_no",
        *(
            F.element_at("cells", F.col("places")[index]).alias(name)
            for index, name in enumerate(schema)
        ),
    )
    parsed_columns = {
        name: parser(F.col(name)) for name, parser in schema.items() if parser
    }
    parse_errors = [
        F.when(
            value.isNull() & (F.trim(name) != ""),
            F.concat(F.lit(f"bad {name} '"), name, F.lit("'")),
        )
        for name, value in parsed_columns.items()
    ]
    return raw_records.withColumns(
        {**parsed_columns, "reason": empty_as_null(F.concat_ws("; ", *parse_errors))}
    )


def infer_types(files: DataFrame) -> DataFrame:
    """Infer the narrowest type that fits all values, and count filled and missing cells, per folder and column."""
    cells = read_records(files, with_headers=True).select(
        "folder",
        "record_no",
        F.inline(F.arrays_zip("header", "cells")).alias("column_name", "cell"),
    )
    is_data = F.col("record_no") > 0
    text = F.trim("cell")
    type_index = (
        F.when(text.rlike(r"\A[+-]?[0-9]{1,18}\z"), 0)
        .when(finite_decimal(text).isNotNull(), 1)
        .otherwise(2)
    )
    classified_cells = cells.withColumn(
        "needs", F.when(is_data & (text != ""), type_index)
    )
    return classified_cells.groupBy("folder", "column_name").agg(
        F.coalesce(F.get(F.lit(list(_TYPES)), F.max("needs")), F.lit(_TYPES[-1])).alias(
            "inferred_type"
        ),
        F.count("needs").alias("filled"),
        (F.count_if(is_data) - F.count("needs")).alias("missing"),
    )
