from __future__ import annotations

import os
import shutil
from contextlib import contextmanager
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from docketlake.session import build_session
from docketlake.sources.tables import SCHEMAS


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    temp_dir = tmp_path_factory.mktemp("spark")
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
        "spark.sql.warehouse.dir": str(temp_dir / "warehouse"),
        "spark.checkpoint.dir": str(temp_dir / "checkpoints"),
        # Use a large UTC offset to expose dates that depend on the session time zone.
        "spark.sql.session.timeZone": "America/Los_Angeles",
    }
    session = build_session("docketlake-tests", "local[*]", settings)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(
    scope="session", params=os.environ.get("TEST_DATA_SETS", "sf0.01").split()
)
def data_dir(request) -> str:
    """Return a directory with all tables. ``TEST_DATA_SETS`` lists the ``TEST_DATA_DIR`` subdirectories to test."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("Set TEST_DATA_DIR to run the tests that read the shared tables.")
    return str(Path(os.environ["TEST_DATA_DIR"]) / request.param)


@pytest.fixture
def write_tables(spark, tmp_path):
    """Write tables from lists of dicts and return their directory. Omitted columns are null, omitted tables empty."""
    tables_dir = tmp_path / "tables"
    tables_dir.mkdir()

    def write(**tables: list[dict]) -> str:
        for name, schema in {**SCHEMAS, "gazetteer": "tn string, ga string"}.items():
            pq.write_table(
                _as_arrow(tables.get(name, []), schema), tables_dir / f"{name}.parquet"
            )
        return str(tables_dir)

    return write


@pytest.fixture
def save_table(spark, write_tables, tmp_path):
    """Write a table with Spark, one file per batch of rows, and return the base directory. ``lake_files`` is empty."""
    tables_dir = tmp_path / "saved tables"
    tables_dir.mkdir()
    shutil.copy(f"{write_tables()}/lake_files.parquet", tables_dir)

    def save(name: str, *batches: list[dict], mode: str = "overwrite") -> str:
        for index, rows in enumerate(batches):
            df = spark.createDataFrame(_as_arrow(rows, SCHEMAS[name])).coalesce(1)
            df.write.parquet(
                str(tables_dir / f"{name}.parquet"), mode="append" if index else mode
            )
        return str(tables_dir)

    return save


@pytest.fixture
def stop_at(monkeypatch):
    """Return a context manager that injects and expects a failure before (or ``after``) a method's first call."""

    @contextmanager
    def inject_failure(target: type, method: str, after: bool = False):
        original = getattr(target, method)

        def crash(*args, **kwargs):
            if after:
                original(*args, **kwargs)
            raise RuntimeError("a crash made up for the test")

        with monkeypatch.context() as patch, pytest.raises(
            Exception, match="a crash made up"
        ):
            patch.setattr(target, method, crash)
            yield

    return inject_failure


@pytest.fixture
def out(tmp_path) -> Path:
    return tmp_path / "out"


@pytest.fixture
def many_partitions(spark):
    """Disable AQE partition coalescing so that groups span multiple tasks."""
    config_key = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(config_key, "false")
    yield
    spark.conf.unset(config_key)


def _as_arrow(rows: list[dict], schema: str) -> pa.Table:
    return pa.Table.from_pylist(rows, to_arrow_schema(StructType.fromDDL(schema)))
