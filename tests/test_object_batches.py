"""Test that Python workers process files in size-limited Arrow batches. File contents are synthetic."""

from pyspark.sql import functions as F

from docketlake.sources.lake import Lake
from docketlake.sources.objects import (
    limit_arrow_batch_size,
    write_objects,
    write_with_receipts,
)
from docketlake.sources.output import Output
from docketlake.sources.vault import Vault

MAX_BYTES_PER_BATCH_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def test_promotion_limits_arrow_batch_size_at_every_step(spark, out, monkeypatch):
    content = F.concat(
        F.lit("note\n"), F.repeat(F.lit("x"), 100_000), F.col("id").cast("string")
    ).cast("binary")
    columns = {
        "path": F.format_string("staging/a/%d.csv", "id"),
        "modified_at": F.timestamp_seconds("id"),
    }
    files_df = spark.range(60, numPartitions=1).withColumns(
        {**columns, "content": content}
    )
    original_map_in_arrow = type(files_df).mapInArrow

    def check_size(batch):
        if batch.nbytes > 2 << 20:
            raise MemoryError(f"A batch has {batch.nbytes} bytes.")
        return batch

    def map_in_arrow_with_size_check(df, func, schema):
        return original_map_in_arrow(
            df, lambda batches: map(check_size, func(map(check_size, batches))), schema
        )

    monkeypatch.setattr(type(files_df), "mapInArrow", map_in_arrow_with_size_check)
    store = Vault(Output.of(spark, "uploads", out))
    receipts = write_with_receipts(
        store.due_files(store.admit(Lake.of_table(files_df))).coalesce(1),
        str(out / "lake"),
    )
    write_objects(files_df, str(out / "lake"))
    assert (receipts.rows.count(), receipts.failures) == (60, 0)
    assert len(list((out / "lake").rglob("*.csv"))) == 120
    assert spark.conf.get(MAX_BYTES_PER_BATCH_KEY, None) is None


def test_restores_session_config_after_last_overlapping_write(spark, request):
    request.addfinalizer(lambda: spark.conf.unset(MAX_BYTES_PER_BATCH_KEY))
    spark.conf.set(MAX_BYTES_PER_BATCH_KEY, "32m")
    first_context = limit_arrow_batch_size(spark)
    first_context.__enter__()
    with limit_arrow_batch_size(spark):
        first_context.__exit__(None, None, None)
        assert spark.conf.get(MAX_BYTES_PER_BATCH_KEY) != "32m"
    assert spark.conf.get(MAX_BYTES_PER_BATCH_KEY) == "32m"
