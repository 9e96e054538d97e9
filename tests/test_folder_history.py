import random

import pytest
from pyspark.sql import functions as F

from docketlake.operators.folder_history import with_folder_state
from docketlake.operators.ordering import sort_into_slices, with_preceding_min
from tests.support import assert_rows_equal, at, collect_rows

FILE_EVENT_SCHEMA = "modified_at timestamp, path string, folder string, header array<string>, encoding string"


def generate_file_events(seed: int, with_replacements: bool) -> list[tuple]:
    """Generate events with half in one folder, many timestamp ties, mostly equal headers and some unreadable files."""
    rng, events = random.Random(seed), {}
    for i in range(600):
        folder = f"staging/{rng.choice([0, rng.randrange(40)])}"
        path = f"{folder}/{rng.randrange(5) if with_replacements else i}.csv"
        header = rng.choice([["a", "b"]] * 12 + [["b", "a"], ["a"], [], None])
        events[at(rng.randrange(200)), path] = (
            folder,
            header,
            None if header is None else "utf-8",
        )
    return [(*version, *attributes) for version, attributes in events.items()]


def compute_expected_states(events: list[tuple]) -> list[tuple]:
    """Replay the events in memory and return the baseline header and mixed-header flag for each one."""
    files_by_folder, states = {}, []
    for modified_at, path, folder, header, encoding in sorted(events):
        files = files_by_folder.setdefault(folder, {})
        if encoding:
            files.pop(path, None)
        headers = list(files.values())
        states.append(
            (
                modified_at,
                path,
                next(iter(headers), None),
                any(other != headers[0] for other in headers),
            )
        )
        if encoding:
            files[path] = header
    return states


def compute_folder_states(spark, uploads: list[tuple], staged: list[tuple]):
    dfs = (spark.createDataFrame(rows, FILE_EVENT_SCHEMA) for rows in (uploads, staged))
    return with_folder_state(*dfs).select("modified_at", "path", "baseline", "is_mixed")


@pytest.mark.parametrize("with_replacements", [False, True])
def test_folder_states_match_event_replay(spark, many_partitions, with_replacements):
    events = generate_file_events(1, with_replacements)
    assert_rows_equal(
        compute_folder_states(spark, events, events), compute_expected_states(events)
    )


def test_batch_states_match_full_history_states(spark, many_partitions):
    events = sorted(generate_file_events(2, with_replacements=True))
    assert_rows_equal(
        compute_folder_states(spark, events[::7] * 2, events),
        compute_expected_states(events)[::7] * 2,
    )
    assert (
        collect_rows(compute_folder_states(spark, [], events))
        == collect_rows(compute_folder_states(spark, [], []))
        == []
    )


def test_folder_states_when_all_files_in_large_folder_are_replaced(
    spark, many_partitions
):
    num_files, id_col = 50_000, F.col("id")
    events_df = spark.range(2 * num_files).select(
        F.timestamp_seconds(id_col).alias("modified_at"),
        F.format_string("staging/a/%d.csv", id_col % num_files).alias("path"),
        F.lit("staging/a").alias("folder"),
        F.array(F.when(id_col < num_files, "old").otherwise("new")).alias("header"),
        F.lit("utf-8").alias("encoding"),
    )
    counts_df = (
        with_folder_state(events_df, events_df).groupBy("baseline", "is_mixed").count()
    )
    expected = [
        (None, False, 1),
        (["old"], False, num_files),
        (["old"], True, num_files - 2),
        (["new"], False, 1),
    ]
    assert_rows_equal(counts_df, expected)


def test_preceding_min_spans_slices_and_ignores_nulls(spark, many_partitions):
    rng = random.Random(3)
    rows = [
        (
            rng.choice(["a", "a", "b", None]),
            n,
            rng.choice([None, rng.randrange(999 - n)]),
        )
        for n in range(300)
    ]
    sliced_df = sort_into_slices(
        spark.createDataFrame(rows, "key string, place int, value int"),
        ["key", "place"],
    )

    def get_preceding_min(key, index):
        return min(
            (
                value
                for row_key, _, value in rows[:index]
                if row_key == key and value is not None
            ),
            default=None,
        )

    result_df = with_preceding_min(sliced_df, ["key"], F.col("value"), "least")
    assert sliced_df.where("key = 'a'").select("_slice").distinct().count() > 2
    assert_rows_equal(
        result_df.select("place", "least"),
        [(index, get_preceding_min(key, index)) for key, index, _ in rows],
    )
