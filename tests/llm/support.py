"""Synthetic data generators and assertions shared by the operator tests."""

from __future__ import annotations

import math
import random
import re
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support import collect_rows

_SYLLABLES = "ba ce di fo gu ha je ki lo mu na pe qui ro su ta ve wi xo zu".split()


def make_text(seed: object, num_words: int) -> str:
    """Generate random words with commas and periods. Texts with different seeds have no passage in common."""
    rng = random.Random(str(seed))
    suffixes = [""] * 10 + [",", "."]
    words = (
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(num_words)
    )
    return " ".join(word + rng.choice(suffixes) for word in words)


def edge_case_rows() -> list[tuple[int | None, str | None]]:
    """Return rows covering null ids, null, empty, blank and very long texts, duplicates, and one id with two texts."""
    return [
        (901, None),
        (902, ""),
        (903, " \t\r\n\n"),
        (904, "Één ÉÉN één 漢字 🙂 \x00 <|endoftext|>"),
        (905, make_text("long", 30_000)),
        (906, "x" * 20_000),
        (907, make_text("twice", 30)),
        (907, make_text("twice", 30)),
        (908, make_text("one", 30)),
        (908, make_text("other", 30)),
        (None, make_text("nameless", 30)),
        (None, None),
    ]


def collect_retained_rows(result_df: DataFrame, docs_df: DataFrame) -> list[tuple]:
    """Return the ids and texts retained by a filter, asserting that the schema and other columns are unchanged."""
    rows = collect_rows(result_df)
    assert result_df.dtypes == docs_df.dtypes
    assert all(set(row[2:]) == {"mine"} for row in rows)
    return [row[:2] for row in rows]


def plan_has(df: DataFrame, pattern: str) -> bool:
    return bool(re.search(pattern, df._jdf.queryExecution().executedPlan().toString()))


def embeddings_with_clashes(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Build a multi-partition DataFrame from ``(vec_id, vector)`` pairs, with extra columns to test name collisions."""
    rows = list(rows)
    ids, vectors = zip(*rows) if rows else ((), ())
    table = pa.table(
        {
            "vec_id": pa.array(ids, pa.int64()),
            "embedding": pa.array(vectors, pa.list_(pa.float64())),
        }
    )
    extra_cols = (
        "point",
        "count",
        "weight",
        "digest",
        "whitened",
        "draw",
        "to_pivots",
        "cluster",
        "distance",
        "a.b c",
    )
    return (
        spark.createDataFrame(table)
        .repartition(3)
        .select("*", *(F.lit("mine").alias(name) for name in extra_cols))
    )


def invalid_vectors(dimension: int) -> list[tuple[int, list | None]]:
    """Return rows whose vector is null or contains a null or non-finite value."""
    vectors = [
        [1.0] * (dimension - 1) + [value]
        for value in (None, math.nan, math.inf, -math.inf)
    ]
    return list(enumerate([None, *vectors], 9000))
