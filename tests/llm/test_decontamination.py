import random
import re

import numpy as np
import pytest

from docketlake.llm import jobs
from tests.support import load, collect_rows


def split_words(text):
    return re.findall(r"[^\W_]+", (text or "").casefold())


def reference_tiles(pattern, text, min_length):
    pattern, text, tiles = list(pattern), list(text), []

    def match_at(pattern_start, text_start):
        length = 0
        while pattern_start + length < len(pattern) and text_start + length < len(text):
            if (
                not pattern[pattern_start + length]
                or pattern[pattern_start + length] != text[text_start + length]
            ):
                break
            length += 1
        return pattern_start, text_start, length

    while pattern and text:
        matches = (
            match_at(i, j) for i in range(len(pattern)) for j in range(len(text))
        )
        pattern_start, text_start, length = max(matches, key=lambda match: match[2])
        if length < min_length:
            break
        pattern[pattern_start : pattern_start + length] = text[
            text_start : text_start + length
        ] = [0] * length
        tiles.append((pattern_start, text_start, length))
    return tiles


def make_benchmark_df(spark, rows):
    return spark.createDataFrame(
        [(*row, "mine") for row in rows], "item_id long, text string, words string"
    )


def test_job_flags_documents_containing_benchmark_items(spark, data_dir):
    items = [
        " ".join(split_words(row["text"]))
        for row in load(data_dir, "benchmark")
        if row["text"]
    ]
    texts = {
        row["doc_id"]: " ".join(split_words(row["text"]))
        for row in load(data_dir, "documents")
    }
    expected = {
        doc_id: any(item in text for item in items) for doc_id, text in texts.items()
    }
    assert any(expected.values())
    assert (
        dict(
            collect_rows(
                jobs.contamination(spark, data_dir).select("doc_id", "contaminated")
            )
        )
        == expected
    )
