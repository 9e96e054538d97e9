from __future__ import annotations

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

# Names that collide with the operators' intermediate and output columns, plus one that needs quoting.
CLASHING_COLUMNS = (
    *(
        "document",
        "row",
        "count",
        "fingerprint",
        "component_id",
        "lines",
        "removed",
        "lines_removed",
        "words",
    ),
    *(
        "score",
        "slot",
        "seed",
        "value",
        "items",
        "start",
        "length",
        "_salt",
        "log_words",
        "message",
        "a.b c",
    ),
)


@pytest.fixture
def corpus(spark):
    """Build a multi-partition DataFrame from ``(doc_id, text)`` pairs, with extra columns to test name collisions."""

    def build(rows):
        ids, texts = zip(*rows) if rows else ((), ())
        table = pa.table(
            {"doc_id": pa.array(ids, pa.int64()), "text": pa.array(texts, pa.string())}
        )
        docs_df = spark.createDataFrame(table).coalesce(3)
        return docs_df.select(
            "*", *(F.lit("mine").alias(name) for name in CLASHING_COLUMNS)
        )

    return build
