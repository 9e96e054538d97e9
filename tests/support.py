"""Test helpers for reading results and comparing them regardless of row order."""

from __future__ import annotations

import csv
import math
import os
import tracemalloc
from collections.abc import Iterable
from datetime import UTC, datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow.parquet as pq
from pyspark.sql import DataFrame


def at(hours: float = 0) -> datetime:
    """Return the timestamp ``hours`` hours after 2023-01-01 00:00 UTC."""
    return datetime(2023, 1, 1, tzinfo=UTC) + timedelta(hours=hours)


def lake(*files: tuple[str, bytes]) -> list[dict]:
    """Build lake objects from ``(path, content)`` pairs, each modified one hour after the previous one."""
    return [
        dict(path=path, modified_at=at(hour), content=content)
        for hour, (path, content) in enumerate(files)
    ]


def write_folder(root: Path, objects: Iterable[dict]) -> str:
    """Write lake objects to disk with their modification times and return the root path."""
    for obj in objects:
        path = root / obj["path"]
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(obj["content"])
        os.utime(path, (0, obj["modified_at"].timestamp()))
    return str(root)


def read_folder(root: Path) -> dict[str, bytes]:
    return {
        str(path.relative_to(root)): path.read_bytes()
        for path in root.rglob("*")
        if path.is_file()
    }


def load(data_dir: str, table: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()


def collect_rows(df: DataFrame) -> list[tuple]:
    return [tuple(row.values()) for row in df.toArrow().to_pylist()]


def run_duckdb_query(sql: str, data_dir: str) -> tuple[list[str], list[tuple]]:
    with duckdb.connect() as connection:
        for table in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(str(table)).create_view(table.stem)
        result = connection.sql(sql)
        return result.columns, result.fetchall()


def csv_files(folder: Path) -> list[list[list[str]]]:
    """Return the records of each CSV file under ``folder`` in path order, skipping ``_replaced`` directories."""
    records_per_file = []
    for path in sorted(
        path for path in folder.rglob("*.csv") if "_replaced" not in path.parts
    ):
        with path.open(encoding="utf-8", newline="") as file:
            records_per_file.append(list(csv.reader(file)))
    return records_per_file


def read_csv_rows(folder: Path) -> list[dict[str, str]]:
    return [
        dict(zip(header, record, strict=True))
        for header, *records in csv_files(folder)
        for record in records
    ]


def assert_rows_equal(
    actual: DataFrame | Iterable[tuple], expected: Iterable[tuple]
) -> None:
    """Assert that the rows are equal as multisets. Floats use a tolerance because summation order can vary."""
    lhs = sorted(
        collect_rows(actual) if isinstance(actual, DataFrame) else actual, key=_sort_key
    )
    rhs = sorted(expected, key=_sort_key)
    for left, right in zip(lhs, rhs):
        assert _values_equal(
            left, right
        ), f"found {left}, expected {right} ({len(lhs)} and {len(rhs)} rows)"
    assert len(lhs) == len(rhs)


def _sort_key(value) -> str:
    if isinstance(value, (tuple, list)):
        return repr([_sort_key(item) for item in value])
    if isinstance(value, datetime):
        return str(value.timestamp())
    return (
        f"{value + 0:.9g}"
        if isinstance(value, float) and value != 0
        else repr(0 if value == 0 else value)
    )


def _values_equal(left, right) -> bool:
    if isinstance(left, (tuple, list)) and isinstance(right, (tuple, list)):
        return len(left) == len(right) and all(map(_values_equal, left, right))
    if isinstance(left, float) and isinstance(right, (float, int)):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9) or (
            math.isnan(left) and math.isnan(right)
        )
    return left == right


def measure_peak_memory(func) -> tuple:
    """Call ``func`` and return its result and the peak bytes allocated by Python and NumPy."""
    tracemalloc.start()
    try:
        return func(), tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
