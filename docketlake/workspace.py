"""Utilities for the cluster's shared directory and for intermediate results that survive executor loss."""

from __future__ import annotations

import threading
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import Any, TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, SparkSession

from docketlake.sources.filesystem import create_scratch_folder

T = TypeVar("T")

_CONCURRENT_ACTIONS = 8
_FAST_COMPRESSION = {"compression": "zstd", "parquet.compression.codec.zstd.level": "1"}

_settings_lock = threading.Lock()
_previous_settings: dict[tuple[SparkSession, str], list[str | None]] = {}


def shared_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. A single-machine session without one uses its warehouse."""
    sc = spark.sparkContext
    configured_dir = spark.conf.get("spark.checkpoint.dir", None)
    if sc.getCheckpointDir() is None:
        if not configured_dir and not sc.master.startswith("local"):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that every executor can reach."
            )
        sc.setCheckpointDir(
            configured_dir
            or f"{spark.conf.get('spark.sql.warehouse.dir')}/docketlake-checkpoints"
        )
    return configured_dir or sc.getCheckpointDir()


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to the shared directory and return the checkpointed DataFrame."""
    shared_folder(df.sparkSession)
    return df.checkpoint()


def checkpoint_with_metrics(
    df: DataFrame, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Checkpoint ``df`` and return it with aggregate metrics observed during the same pass."""
    return _save_and_measure(checkpoint, df, metrics)


def scratch_table(df: DataFrame) -> DataFrame:
    """Materialize ``df`` like ``checkpoint``, but as Parquet for compression and downstream column pruning."""
    spark = df.sparkSession
    path = f"{create_scratch_folder(spark, shared_folder(spark))}/table"
    df.write.options(**_FAST_COMPRESSION).parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def scratch_table_with_metrics(
    df: DataFrame, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Materialize ``df`` as a ``scratch_table`` and return it with aggregate metrics observed during the write."""
    return _save_and_measure(scratch_table, df, metrics)


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], T]]
) -> list[T]:
    """Run independent Spark actions concurrently so that small jobs do not leave the cluster idle."""
    with ThreadPoolExecutor(_CONCURRENT_ACTIONS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str | int]
) -> Iterator[None]:
    """Override settings that do not affect results, restoring the originals when the last active context exits."""
    with _settings_lock:
        for name, value in settings.items():
            _previous_settings.setdefault((spark, name), []).append(
                spark.conf.get(name, None)
            )
            spark.conf.set(name, value)
    try:
        yield
    finally:
        with _settings_lock:
            for name in settings:
                if (previous_value := _previous_settings[spark, name].pop()) is None:
                    spark.conf.unset(name)
                else:
                    spark.conf.set(name, previous_value)
                if not _previous_settings[spark, name]:
                    del _previous_settings[spark, name]


def _save_and_measure(
    save: Callable[[DataFrame], DataFrame], df: DataFrame, metrics: dict[str, Column]
) -> tuple[DataFrame, dict[str, Any]]:
    observation = Observation()
    saved_df = save(
        df.observe(
            observation, *(column.alias(name) for name, column in metrics.items())
        )
    )
    return saved_df, observation.get
