"""Spark CSV reader and writer, configured to use RFC 4180 quoting and preserve cell values."""

from __future__ import annotations

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, MapType, StructType

READ_OPTIONS = {"multiLine": "true", "escape": '"'}

# Use LF as the line separator: with CRLF, the writer would also convert each LF inside a cell to CRLF.
_WRITE_OPTIONS = {
    "encoding": "UTF-8",
    "lineSep": "\n",
    "escape": '"',
    "emptyValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}


def scan_csv(
    spark: SparkSession,
    path: str,
    schema: StructType | str | None = None,
    *,
    header: bool = True,
    encoding: str = "UTF-8",
) -> DataFrame:
    """Read CSV files that share a schema. If ``schema`` is omitted, it is inferred in an extra pass."""
    reader = spark.read.options(**READ_OPTIONS, header=header, encoding=encoding)
    return reader.csv(path, schema=schema, inferSchema=schema is None)


def scan_csv_as_text(spark: SparkSession, path: str) -> DataFrame:
    """Read CSV files as string columns named by their header. The read fails if headers differ between files."""
    return spark.read.options(**READ_OPTIONS, header=True, enforceSchema=False).csv(
        path
    )


def csv_writer(df: DataFrame, *, header: bool = True) -> DataFrameWriter:
    """Return a CSV writer for ``df``, serializing array, map and struct columns as JSON."""
    nested_columns = [
        field.name
        for field in df.schema
        if isinstance(field.dataType, (ArrayType, MapType, StructType))
    ]
    serialized = df.withColumns({name: F.to_json(df[name]) for name in nested_columns})
    return serialized.write.format("csv").options(**_WRITE_OPTIONS, header=header)
