"""Count WordPiece tokens in linear time (Song et al., "Fast WordPiece Tokenization", 2021)."""

from __future__ import annotations

from collections import deque
from collections.abc import Iterable, Iterator
from functools import lru_cache
from typing import NamedTuple

import pyarrow as pa
import regex
import sentencepiece
from pyspark.sql import DataFrame

from docketlake.llm.corpus import read_vocabulary, select_texts

# Each punctuation mark, ASCII symbol or Han character is treated as a separate word.
_STANDALONE_CHARS = r"\p{P}\p{Han}$+<=>^`|~"
_WORD = regex.compile(rf"[{_STANDALONE_CHARS}]|[^{_STANDALONE_CHARS}]+")

_WORD_START, _INSIDE_WORD, _NO_LINK = 0, 1, -1
_CHUNK_CACHE_SIZE = 1 << 18


class Automaton(NamedTuple):
    """A vocabulary trie with one root for word-initial pieces and another for continuation pieces.

    When a node has no edge for the next character, greedy matching counts ``pops[node]`` completed pieces and follows
    the failure link ``failures[node]``. This avoids both backtracking and building the piece strings.
    """

    edges: list[dict[str, int]]
    failures: list[int]
    pops: list[int]


def count_tokens(docs: DataFrame, automaton: Automaton) -> DataFrame:
    """Return ``doc_id``, ``words``, ``tokens`` and ``unknown_words`` for each row of ``docs``, without a shuffle.

    Text is split into words on whitespace and punctuation, preserving case. Each word is tokenized left to right by
    greedy longest match; a word that cannot be tokenized is unknown and counts as one token. Words and texts have no
    length limit. Null or empty texts get zero counts. Null ids and duplicate rows are processed like any others.
    Other columns are ignored, and empty input returns an empty result.
    """
    broadcast_automaton = docs.sparkSession.sparkContext.broadcast(tuple(automaton))

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        local_automaton = Automaton(*broadcast_automaton.value)

        @lru_cache(_CHUNK_CACHE_SIZE)
        def count_chunk(chunk: str) -> tuple[int, int, int]:
            piece_counts = [
                count_pieces(local_automaton, word) for word in _WORD.findall(chunk)
            ]
            num_unknown = piece_counts.count(0)
            return len(piece_counts), sum(piece_counts) + num_unknown, num_unknown

        for batch in batches:
            totals = {"words": [], "tokens": [], "unknown_words": []}
            for text in batch["text"]:
                counts = zip((0, 0, 0), *map(count_chunk, text.as_py().split()))
                for column, chunk_counts in zip(totals.values(), counts):
                    column.append(sum(chunk_counts))
            columns = {
                name: pa.array(values, pa.int64()) for name, values in totals.items()
            }
            yield pa.record_batch({"doc_id": batch["doc_id"], **columns})

    return select_texts(docs).mapInArrow(
        count_partition, "doc_id long, words long, tokens long, unknown_words long"
    )


def count_pieces(automaton: Automaton, word: str) -> int:
    """Count the pieces in a word using greedy longest match. Return zero if any part of the word has no match."""
    edges, failures, pops = automaton
    node, num_pieces = _WORD_START, 0
    for character in word:
        while character not in edges[node]:
            node, num_pieces = failures[node], num_pieces + pops[node]
            if node == _NO_LINK:
                return 0
        node = edges[node][character]
    while node not in (_INSIDE_WORD, _NO_LINK):
        node, num_pieces = failures[node], num_pieces + pops[node]
    return num_pieces if node == _INSIDE_WORD else 0


def build_automaton(
    initial_pieces: Iterable[str], continuation_pieces: Iterable[str]
) -> Automaton:
    """Build an automaton from word-initial and continuation pieces, both given without prefix markers."""
    edges: list[dict[str, int]] = [{}, {}]
    terminal_nodes = set()
    for root, pieces in (
        (_WORD_START, initial_pieces),
        (_INSIDE_WORD, continuation_pieces),
    ):
        for piece in pieces:
            node = root
            for character in piece:
                node = edges[node].setdefault(character, len(edges))
                if node == len(edges):
                    edges.append({})
            terminal_nodes.add(node)

    failures = [_NO_LINK] * len(edges)
    pops = [0] * len(edges)
    queue = deque([_WORD_START, _INSIDE_WORD])
    while queue:
        parent = queue.popleft()
        for character, node in edges[parent].items():
            queue.append(node)
            if node in terminal_nodes:
                failures[node], pops[node] = _INSIDE_WORD, 1
                continue
            fallback = failures[parent]
            num_pops = pops[parent]
            while fallback != _NO_LINK and character not in edges[fallback]:
                fallback, num_pops = failures[fallback], num_pops + pops[fallback]
            if fallback != _NO_LINK:
                failures[node], pops[node] = edges[fallback][character], num_pops
    return Automaton(edges, failures, pops)


def load_automaton(filename: str, directory: str | None = None) -> Automaton:
    """Load an automaton from a SentencePiece ``.model`` or a text file of one piece per line with ``##`` continuations.

    In a SentencePiece vocabulary, single characters and pieces with a leading space marker can start a word.
    """
    content = read_vocabulary(filename, directory)
    if not filename.endswith(".model"):
        pieces = content.decode("utf-8").split()
        initial_pieces = [piece for piece in pieces if not piece.startswith("##")]
        return build_automaton(
            initial_pieces, [piece[2:] for piece in pieces if piece.startswith("##")]
        )

    model = sentencepiece.SentencePieceProcessor(model_proto=content)
    special_checks = (model.is_control, model.is_unknown, model.is_byte)
    pieces = [
        model.id_to_piece(i)
        for i in range(model.vocab_size())
        if not any(check(i) for check in special_checks)
    ]
    initial_pieces = [
        piece.removeprefix("▁")
        for piece in pieces
        if piece.startswith("▁") or len(piece) == 1
    ]
    return build_automaton(
        initial_pieces, [piece for piece in pieces if not piece.startswith("▁")]
    )
