import math
import re
import zlib
from itertools import pairwise, zip_longest
from unicodedata import category

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from docketlake.llm import jobs
from docketlake.llm.corpus import bounded_sample
from tests.llm.support import make_text
from tests.support import assert_rows_equal, load, collect_rows


def make_corrupted_text(seed):
    """Generate deliberately corrupted text: uppercase exclamations, symbol noise, or a single repeated word."""
    words = make_text(seed, 30 + seed % 50).split()
    variants = (
        [word.upper() + "!!" for word in words],
        [word + "$$#" for word in words],
        words[:1] * 40,
    )
    return " ".join(variants[seed % 3])


def make_labels_df(spark, rows):
    return spark.createDataFrame(
        [(*row, "mine") for row in rows], "doc_id long, quality int, text string"
    )


def reference_statistics(text):
    """Compute the quality statistics for one text in pure Python."""
    words = re.findall(r"\S+", text, re.ASCII)
    lines = [line for line in text.split("\n") if line]

    def ratio(numerator, denominator):
        return numerator / denominator if denominator else 0.0

    return dict(
        log_words=math.log1p(len(words)),
        characters_per_word=ratio(len(text), len(words)),
        words_per_line=ratio(len(words), len(lines)),
        short_word_share=ratio(sum(len(word) <= 3 for word in words), len(words)),
        distinct_word_share=ratio(len(set(words)), len(words)),
        vocabulary_growth=ratio(math.log1p(len(set(words))), math.log1p(len(words))),
        distinct_pair_share=ratio(len(set(zip_longest(words, words[1:]))), len(words)),
        echoed_word_share=ratio(
            sum(word == next_word for word, next_word in pairwise(words)), len(words)
        ),
        distinct_line_share=ratio(len(set(lines)), len(lines)),
        capital_share=ratio(sum(category(char) == "Lu" for char in text), len(text)),
        digit_share=ratio(sum(category(char)[0] == "N" for char in text), len(text)),
        symbol_share=ratio(
            sum(category(char)[0] == "S" or char in "#%&*@\\_" for char in text),
            len(text),
        ),
        full_stops_per_word=ratio(text.count("."), len(words)),
        commas_per_word=ratio(text.count(","), len(words)),
        exclamations_per_word=ratio(text.count("!") + text.count("?"), len(words)),
    )


def reference_score(model, statistics):
    def is_satisfied(condition):
        name, operator, threshold = condition.split()
        return (statistics[name] <= float(threshold.removesuffix("D"))) == (
            operator == "<="
        )

    active_weights = [
        weight
        for rule, weight in model.weights.items()
        if all(map(is_satisfied, rule.split(" AND ")))
    ]
    return 1 / (1 + math.exp(-model.intercept - sum(active_weights)))


def test_predicts_held_out_labels(spark, data_dir):
    labels = {row["doc_id"]: row["quality"] for row in load(data_dir, "labels")}
    scores = collect_rows(jobs.quality_scores(spark, data_dir))
    assert len(scores) == len(load(data_dir, "documents"))
    for doc_id, held_out, score, predicted in scores:
        assert held_out == (zlib.crc32(str(doc_id).encode()) % 5 == 0)
        assert 0 <= score <= 1 and predicted == (score >= 0.3)
    for label in (0, 1):
        correct = [
            row[3] == label for row in scores if row[1] and labels.get(row[0]) == label
        ]
        assert sum(correct) >= 0.9 * len(correct) > 0


def test_flipping_held_out_labels_does_not_change_scores(spark, tmp_path):
    texts = [
        make_text(n, 30 + n % 50) if n % 2 else make_corrupted_text(n)
        for n in range(120)
    ]
    pq.write_table(
        pa.table({"doc_id": range(120), "text": texts}), tmp_path / "documents.parquet"
    )
    scores = []
    for is_flipped in (False, True):
        quality = [
            n % 2 ^ (is_flipped and zlib.crc32(str(n).encode()) % 5 == 0)
            for n in range(120)
        ]
        pq.write_table(
            pa.table({"doc_id": range(120), "quality": quality}),
            tmp_path / "labels.parquet",
        )
        scores.append(collect_rows(jobs.quality_scores(spark, str(tmp_path))))
    assert_rows_equal(*scores)


def test_bounded_sample_is_independent_of_partitioning(spark):
    single_partition_df, multi_partition_df = (
        spark.range(5000, numPartitions=partitions) for partitions in (1, 7)
    )
    sample = collect_rows(
        bounded_sample(single_partition_df, 40, single_partition_df.id)
    )
    assert len(sample) == 40
    assert_rows_equal(
        bounded_sample(multi_partition_df, 40, multi_partition_df.id), sample
    )
