import pytest
from pyspark.sql import functions as F

from docketlake.operators.relations import prepare_lookup_table
from docketlake.sources.ledger import Ledger
from docketlake.sources.output import Output
from docketlake.sources.state import ChangeTable
from tests.support import assert_rows_equal


@pytest.fixture(autouse=True)
def small_buckets(monkeypatch):
    monkeypatch.setattr("docketlake.sources.ledger.BUCKET_ROWS", 500)


def make_ledger(spark, output_dir) -> Ledger:
    return Ledger(
        Output.of(spark, "ledger", output_dir), "key string, id long", ["key"]
    )


def keys(spark, *values):
    return prepare_lookup_table(
        spark.range(1).select(F.explode(F.lit(list(values))).alias("key"))
    )


def test_lookup_scan_size_is_bounded_regardless_of_ledger_size(spark, tmp_path):
    keys_df = keys(spark, "7", "1234", "absent")
    for num_rows in (1_900, 30_000):
        ledger = make_ledger(spark, tmp_path / str(num_rows))
        ledger.append(
            spark.range(num_rows).select(F.col("id").cast("string").alias("key"), "id")
        )
        assert_rows_equal(ledger.look_up(keys_df), [("7", 7), ("1234", 1234)])
        assert ledger.buckets_of(keys_df).count() < 3 * 550
        assert ledger.read().count() == num_rows


def test_lookup_handles_null_empty_and_hot_keys_across_batch_sizes(spark, out):
    ledger = make_ledger(spark, out)
    key_col = F.when(F.col("id") % 3 == 1, "").when(F.col("id") % 3 == 2, F.hex("id"))
    for start, end in [(0, 5_000), (5_000, 5_010), (5_010, 5_010), (5_010, 6_000)]:
        ledger.append(spark.range(start, end).select(key_col.alias("key"), "id"))
    assert_rows_equal(
        ledger.look_up(keys(spark, None, "2")),
        [("2", 2), *((None, n) for n in range(0, 6_000, 3))],
    )


def test_compaction_limits_directory_count_with_out_of_order_batch(spark, out):
    table = ChangeTable(Output.of(spark, "table", out), "id long", merge_every=2)
    expected = []
    for batch_id in (10, 20, 30, 40, 15, 50, 60, 70, 80):
        table.apply(spark.range(batch_id, batch_id + 1, numPartitions=1), batch_id)
        expected.append((batch_id,))
        assert_rows_equal(table.read(), expected)
    assert {path.split("/")[-2] for path in table.read().inputFiles()} == {
        "v10-to-70-of-8",
        "v80",
    }
