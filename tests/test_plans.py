"""Test invariants shared by all jobs and the query plans that read the largest tables."""

import inspect
import re
from functools import partial
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from docketlake.cli import discover_jobs, main
from docketlake.operators.relations import (
    broadcast_if_small,
    join_lookup,
    join_stored,
    prepare_lookup_table,
)
from docketlake.workspace import run_concurrently
from tests.support import assert_rows_equal, collect_rows


def get_query_plan(df) -> str:
    return df._sc._jvm.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), "formatted"
    )


def test_all_jobs_handle_empty_tables_and_unknown_columns(spark, write_tables):
    input_dir = write_tables()
    for path in Path(input_dir).iterdir():
        pq.write_table(
            pq.read_table(path).append_column("clerk_note", pa.array([], pa.string())),
            path,
        )
    assert (
        "clerk_note" in discover_jobs()["attorney_fee_cases"](spark, input_dir).columns
    )

    def count_job_rows(name: str) -> tuple[str, int]:
        return name, discover_jobs()[name](spark, input_dir).count()

    assert dict(
        run_concurrently(
            spark, [partial(count_job_rows, name) for name in discover_jobs()]
        )
    ) == dict.fromkeys(discover_jobs(), 0)


def test_all_jobs_have_docstrings_and_require_only_spark_and_data_dir():
    for job in discover_jobs().values():
        required_params = [
            name
            for name, param in inspect.signature(job).parameters.items()
            if param.default is param.empty
        ]
        assert required_params == ["spark", "data_dir"]
        assert job.__doc__


@pytest.mark.parametrize(
    "name, pushed, unread",
    [
        (
            "residential_defaults",
            "GreaterThanOrEqual(date_disposed,2022-01-01)",
            "party_name",
        ),
        ("default_hearing_fees", "", "hearing_date"),
        (
            "writ_time_by_year",
            "GreaterThanOrEqual(days_disposition_to_writ,0)",
            "defendant_name",
        ),
        (
            "daily_filing_counts",
            "StringContains(case_information,Rule to Vacate)",
            "posted_at",
        ),
        ("scrub_uploads", "StringStartsWith(path,staging/)", "modified_at"),
        ("structure_addresses", "IsNotNull(party_address)", "party_name"),
        ("standardize_sources", "", "landed_at"),
    ],
)
def test_plans_push_down_filters_prune_columns_and_avoid_python_udfs(
    spark, data_dir, name, pushed, unread
):
    plan = get_query_plan(discover_jobs()[name](spark, data_dir))
    assert pushed in " ".join(re.findall("PushedFilters: .*", plan))
    assert unread not in " ".join(re.findall("ReadSchema: .*", plan))
    assert not re.search("Python|InPandas|InArrow|Cartesian|NestedLoop", plan)


@pytest.mark.parametrize(
    "name", ["derive_case_facts", "evictions_by_tract", "label_review_sample"]
)
def test_window_group_limit_is_applied_before_shuffle(spark, data_dir, name):
    assert re.search(
        r"row_number\(\), \d+, Partial",
        get_query_plan(discover_jobs()[name](spark, data_dir)),
    )


def test_lookup_is_broadcast_only_within_threshold(spark):
    def has_broadcast_hint(max_bytes: int) -> bool:
        return (
            "broadcast"
            in prepare_lookup_table(spark.range(100), max_bytes)
            ._jdf.queryExecution()
            .analyzed()
            .toString()
        )

    assert has_broadcast_hint(10_000)
    assert not has_broadcast_hint(100)


@pytest.mark.parametrize("how", ["inner", "left", "left_anti"])
def test_join_lookup_salts_hot_keys_when_too_large_to_broadcast(
    spark, many_partitions, how
):
    skewed_df = spark.range(30_000).withColumn(
        "key", F.when(F.col("id") % 3 > 0, 7).when(F.col("id") > 9, F.col("id"))
    )
    lookup_df = spark.range(100).select(
        (F.col("id") % 50).alias("key"), F.col("id").alias("value")
    )
    joined_df = join_lookup(skewed_df, lookup_df, ["key"], how, broadcast_bytes=0)
    assert_rows_equal(
        joined_df.select(skewed_df.join(lookup_df, "key", how).columns),
        collect_rows(skewed_df.join(lookup_df, "key", how)),
    )
    assert re.search(r"keys.*key.*_salt", get_query_plan(joined_df))


def test_lookup_size_estimate_counts_nullable_string_binary_and_nested_columns(spark):
    text = F.repeat(F.lit("é"), 500)
    values = [
        text,
        text.cast("binary"),
        F.array(text),
        F.struct(text),
        F.create_map(F.lit("key"), text),
    ]
    columns = {
        f"column_{i}": F.when(F.col("id") == i, value) for i, value in enumerate(values)
    }
    lookup_df = spark.range(len(values)).withColumns(columns)
    assert broadcast_if_small(lookup_df, 5_000) is None
    assert broadcast_if_small(lookup_df, 6_000) is not None


@pytest.mark.parametrize("limit", [0, 10_000])
def test_join_stored_scans_files_directly_and_broadcasts_only_within_threshold(
    spark, tmp_path, limit
):
    pq.write_table(
        pa.table({"key": range(50), "value": range(50), "unread": range(50)}),
        tmp_path / "table.parquet",
    )
    stored_df = spark.read.parquet(str(tmp_path)).select("key", "value")
    skewed_df = spark.range(300).withColumn(
        "key", F.when(F.col("id") % 3 > 0, 7).otherwise(F.col("id"))
    )
    joined_df = join_stored(skewed_df, stored_df, ["key"], broadcast_bytes=limit)

    key_by_id = {row_id: 7 if row_id % 3 else row_id for row_id in range(300)}
    assert_rows_equal(
        joined_df.select("id", "value"),
        [(row_id, key) for row_id, key in key_by_id.items() if key < 50],
    )
    plan = get_query_plan(joined_df)
    assert (
        "ReadSchema: struct<key:bigint,value:bigint>" in plan
        and "ExistingRDD" not in plan
    )
    assert ("_salt" in plan) == (limit == 0)


@pytest.mark.parametrize(
    "copies, shuffles, is_salted", [(2, 1, False), (200, 1, True), (10_000, 2, True)]
)
def test_deduplication_reuses_join_shuffle_unless_key_is_heavily_skewed(
    spark, many_partitions, copies, shuffles, is_salted
):
    input_df = spark.range(30_000).select(
        (F.col("id") % 10_000).alias("key"), (F.col("id") % 4_000).alias("payload")
    )
    input_df = input_df.union(spark.range(copies).select(F.lit(7), F.col("id") % 90))
    stored_df = spark.range(9_000).withColumnRenamed("id", "key")
    joined_df = join_stored(
        input_df, stored_df, ["key"], broadcast_bytes=0, distinct=True
    )

    plan = get_query_plan(joined_df)
    assert len(re.findall(r"\) Exchange\nInput .*payload", plan)) == shuffles
    assert ("_salt" in plan) == is_salted
    assert_rows_equal(
        joined_df, collect_rows(input_df.distinct().join(stored_df, "key"))
    )


def test_cli_passes_options_and_writes_result(spark, data_dir, out, monkeypatch):
    monkeypatch.setattr("docketlake.cli.build_session", lambda _: spark)
    options = ["--years", "[2019, 2019]", "--run-date", "2023-07-03", "--show", "0"]
    main(["writ_time_quartiles", "--data", data_dir, "--output", str(out), *options])
    result_df = spark.read.parquet(str(out / "results/writ_time_quartiles"))
    assert {row.year_disposed for row in result_df.collect()} == {2019}
    assert (out / "writ_time_quartiles/2023-07-03/quartiles").is_dir()
