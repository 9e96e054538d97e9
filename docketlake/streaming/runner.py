"""Shared setup for starting streaming queries."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from docketlake.sources.output import Output

BATCHES_PER_GENERATION = 10**9

# Late data must not be dropped, so state never expires. RocksDB keeps it on disk instead of the heap.
_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def start_query(
    stream: DataFrame,
    handle_batch: Callable[[DataFrame, int], None],
    output: Output,
    interval: str | None,
    generation: int = 0,
) -> StreamingQuery:
    """Start or resume a query. It triggers every ``interval``, or if that is None, processes available data and stops.

    Each ``generation`` reads the source from the beginning, with batch IDs above those of all earlier generations.
    """
    base_batch_id = generation * BATCHES_PER_GENERATION
    writer = stream.writeStream.outputMode("update").foreachBatch(
        lambda df, n: handle_batch(df, base_batch_id + n)
    )
    triggered_writer = (
        writer.trigger(processingTime=interval)
        if interval
        else writer.trigger(availableNow=True)
    )
    conf = output.spark.conf
    missing_keys = [key for key in _STATE_SETTINGS if conf.get(key, None) is None]
    try:
        for key in missing_keys:
            conf.set(key, _STATE_SETTINGS[key])
        return triggered_writer.option(
            "checkpointLocation", output.path(f"progress-{generation}")
        ).start()
    finally:
        for key in missing_keys:
            conf.unset(key)
