import zlib
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import strategies as st
from tokenizers import Tokenizer

from docketlake.llm import jobs
from docketlake.llm.corpus import read_vocabulary
from tests.support import load, collect_rows

EDGE_CASE_TEXT = st.lists(
    st.sampled_from(
        [
            *" \n\t\r\x0b\x1c\x85   　'sae1.é€漢🙂\x00",
            "  ",
            " the",
            "'ll",
            "<|endoftext|>",
        ]
    )
).map("".join)


def reference_encoder(vocabulary_file="byte_bpe_50k.json"):
    tokenizer = Tokenizer.from_buffer(read_vocabulary(vocabulary_file))
    return lambda text, *eos: np.array(
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, *eos], "<u4"
    )


def piece_lengths(windows):
    return [[piece.length for piece in window.pieces] for window in windows]


def contiguous_total_length(spans):
    total_length = 0
    for start, length in sorted(spans):
        assert start == total_length and length > 0
        total_length += length
    return total_length


def test_job_packs_each_token_once_with_low_padding(spark, data_dir):
    encode = reference_encoder()
    spans_by_document = defaultdict(list)
    spans_by_sequence = defaultdict(list)
    token_ids = {
        row["doc_id"]: encode(row["text"], 1) for row in load(data_dir, "documents")
    }
    for doc_id, start, length, checksum, total, sequence_id, offset in collect_rows(
        jobs.packed_pieces(spark, data_dir)
    ):
        assert (checksum, total) == (
            zlib.crc32(token_ids[doc_id][start : start + length]),
            len(token_ids[doc_id]),
        )
        spans_by_document[doc_id].append((start, length))
        spans_by_sequence[sequence_id].append((offset, length))
    assert all(
        contiguous_total_length(spans_by_document[doc_id]) == len(token_ids[doc_id])
        for doc_id in token_ids
    )
    sequence_lengths = [
        contiguous_total_length(spans) for spans in spans_by_sequence.values()
    ]
    assert max(sequence_lengths) <= 2048 and sum(sequence_lengths) > 0.995 * 2048 * (
        len(sequence_lengths) - 1
    )
