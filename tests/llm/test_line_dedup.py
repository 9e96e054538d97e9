import os
import random
from collections import Counter

import pytest

from docketlake.llm import jobs
from tests.support import assert_rows_equal, load


def common_prefix_length(left, right):
    return len(os.path.commonprefix([left, right]))


def reference_dedupe(rows, min_words, min_documents, min_copies):
    """Remove repeated line windows with enough words or a frequent line. Short windows suffice to cover long ones."""
    doc_freq = Counter(
        line
        for _, text in rows
        for line in {line.strip(" \t\r") for line in (text or "").split("\n")}
    )
    line_counts = Counter(
        line.strip(" \t\r") for _, text in rows for line in (text or "").split("\n")
    )
    seen, results = set(), []
    for doc_id, text in sorted(rows):
        lines = (text or "").split("\n")
        nonblank_lines = [
            (index, line.strip(" \t\r"))
            for index, line in enumerate(lines)
            if line.strip(" \t\r")
        ]
        removed = set()
        for start in range(len(nonblank_lines)):
            for end in range(
                start + 1, min(start + min_words + 1, len(nonblank_lines)) + 1
            ):
                window = tuple(line for _, line in nonblank_lines[start:end])
                is_frequent = any(
                    doc_freq[line] >= min_documents or line_counts[line] >= min_copies
                    for line in window
                )
                word_count = sum(
                    max(len(line.split()), len(line) // 6) for line in window
                )
                if window in seen and (is_frequent or word_count >= min_words):
                    removed.update(
                        range(nonblank_lines[start][0], nonblank_lines[end - 1][0] + 1)
                    )
                seen.add(window)
        deduplicated_text = "\n".join(
            line for index, line in enumerate(lines) if index not in removed
        )
        results.append((doc_id, deduplicated_text if removed else text, len(removed)))
    return results


def test_job_matches_sliding_window_reference(spark, data_dir):
    expected = reference_dedupe(
        [(row["doc_id"], row["text"]) for row in load(data_dir, "documents")], 3, 3, 4
    )
    assert any(removed for _, _, removed in expected)
    assert_rows_equal(jobs.deduplicated_lines(spark, data_dir), expected)
