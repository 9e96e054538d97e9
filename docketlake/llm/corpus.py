"""Shared schema conventions and helpers for document tables.

A document table has an integer ``doc_id`` and a ``text`` column, where null is treated as an empty string. Other
columns may have any name: they are either ignored or passed through unchanged.
"""

from __future__ import annotations

import os
from collections.abc import Iterable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The vocabulary is copied to every executor, so cap its size.
MAX_VOCABULARY_BYTES = 64 << 20


def text_or_empty() -> Column:
    """Return ``text``, converting null to an empty string and invalid UTF-8 bytes to the replacement character."""
    return F.coalesce(F.make_valid_utf8(F.col("text").cast("string")), F.lit("")).alias(
        "text"
    )


def select_texts(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` as a long and a non-null ``text``."""
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), text_or_empty())


def document_key() -> Column:
    """Build the non-null ``document`` struct used to identify and sort documents.

    Rows with the same id and text are one document. Documents sort by id, nulls last, then by a hash of the text.
    """
    doc_id = F.col("doc_id").cast("long")
    fields = (
        doc_id.isNull().alias("anonymous"),
        doc_id.alias("doc_id"),
        F.xxhash64(text_or_empty()).alias("digest"),
    )
    return F.struct(*fields).alias("document")


def with_document_key(docs: DataFrame) -> DataFrame:
    """Add the ``document`` key and nest the input columns in ``row`` to avoid collisions with intermediate columns."""
    return docs.select(document_key(), F.struct("*").alias("row"))


def bounded_sample(df: DataFrame, max_rows: int, sample_key: Column) -> DataFrame:
    """Sample up to ``max_rows`` rows with the lowest ``sample_key`` hashes, regardless of partitioning."""
    key_hash = F.shiftrightunsigned(F.xxhash64(sample_key), 1)
    # Pre-filter rows whose hash is too high to be selected, so the single task that merges the results gets few rows.
    fraction = min(1.0, (2 * max_rows + 100) / max(df.count(), 1))
    return df.where(key_hash <= fraction * 2.0**63).orderBy(key_hash).limit(max_rows)


def split_batches_by_size(
    batches: Iterable[pa.RecordBatch], target_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Split batches into non-empty chunks of about ``target_bytes`` of text. A longer text is kept whole."""
    for batch in batches:
        chunk_ids = (
            np.cumsum(pc.binary_length(batch["text"]).to_numpy(), dtype=np.int64)
            // target_bytes
        )
        _, starts, sizes = np.unique(chunk_ids, return_index=True, return_counts=True)
        for start, size in zip(starts, sizes):
            yield batch.slice(start, size)


def read_vocabulary(file_path: str, tokenizer_dir: str | None = None) -> bytes:
    """Read a tokenizer file. Relative paths resolve against ``tokenizer_dir``, which defaults to ``$TOKENIZER_DIR``."""
    path = Path(tokenizer_dir or os.environ.get("TOKENIZER_DIR", ""), file_path)
    if path.stat().st_size > MAX_VOCABULARY_BYTES:
        raise ValueError(
            f"{path} is larger than the {MAX_VOCABULARY_BYTES} bytes that may be sent to every executor."
        )
    return path.read_bytes()
