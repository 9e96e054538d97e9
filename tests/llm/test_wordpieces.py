import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, models, pre_tokenizers

from docketlake.llm import jobs
from docketlake.llm.wordpieces import (
    build_automaton,
    count_pieces,
    count_tokens,
    load_automaton,
)
from tests.llm.support import edge_case_rows, plan_has, make_text
from tests.support import assert_rows_equal, load, collect_rows

PIECES = st.sets(st.text("abc", min_size=1, max_size=5), max_size=14)


def greedy_pieces(word, prefixes, continuations):
    piece_count, vocabulary = 0, prefixes
    while word:
        length = max(
            (size for size in range(1, len(word) + 1) if word[:size] in vocabulary),
            default=0,
        )
        if not length:
            return 0
        word, piece_count, vocabulary = word[length:], piece_count + 1, continuations
    return piece_count


@settings(max_examples=1000, deadline=None)
@given(PIECES, PIECES, st.text("abc", min_size=1, max_size=14), st.booleans())
def test_automaton_piece_count_matches_greedy_reference(
    prefixes, continuations, word, with_letters
):
    letters = set("abc") if with_letters else set()
    prefixes = prefixes | letters
    continuations = continuations | letters
    assert count_pieces(
        build_automaton(prefixes, continuations), word
    ) == greedy_pieces(word, prefixes, continuations)


def test_counts_match_wordpiece_tokenizer(corpus, tmp_path):
    words = make_text("vocabulary", 300).replace(",", "").replace(
        ".", ""
    ).split() + list("abcdefghijklmnopqrstuvwx")
    pieces = sorted({"[UNK]", ".", *words, *(f"##{piece}" for piece in words[100:])})
    (tmp_path / "vocab.txt").write_text("\n".join(pieces))
    tokenizer = Tokenizer(
        models.WordPiece(
            {piece: index for index, piece in enumerate(pieces)}, unk_token="[UNK]"
        )
    )
    tokenizer.pre_tokenizer = pre_tokenizers.BertPreTokenizer()

    rows = [
        (1, "don't (stop)-now $5"),
        *(row for row in edge_case_rows() if row[0] not in (904, 906)),
    ]
    expected = []
    for doc_id, text in rows:
        encoded = tokenizer.encode(text or "")
        expected.append(
            (
                doc_id,
                len(set(encoded.word_ids)),
                len(encoded),
                encoded.tokens.count("[UNK]"),
            )
        )
    counts_df = count_tokens(corpus(rows), load_automaton("vocab.txt", str(tmp_path)))
    assert_rows_equal(counts_df, expected)
    assert not plan_has(counts_df, "Exchange")


def test_counts_long_and_non_latin_words_without_truncation(corpus):
    automaton = build_automaton(["x", "漢"], ["x", "xxx"])
    rows = [(1, "x" * 300_002), (2, "漢字x x"), (3, "x" * 1000 + "y")]
    assert_rows_equal(
        count_tokens(corpus(rows), automaton),
        [(1, 1, 100_002, 0), (2, 4, 4, 1), (3, 1, 1, 1)],
    )


def test_public_vocabulary_covers_corpus(spark, data_dir):
    counts = collect_rows(jobs.token_counts(spark, data_dir))
    assert len(counts) == len(load(data_dir, "documents"))
    assert all(
        num_words <= num_tokens and not num_unknown
        for _, num_words, num_tokens, num_unknown in counts
    )


def test_rejects_vocabulary_too_large_to_broadcast(tmp_path):
    with (tmp_path / "huge.txt").open("wb") as file:
        file.truncate(65 << 20)
    with pytest.raises(ValueError, match="larger"):
        load_automaton(str(tmp_path / "huge.txt"))


def test_invalid_utf8_bytes_count_as_replacement_characters(spark):
    # The synthetic input deliberately contains invalid UTF-8.
    docs_df = spark.sql("SELECT 1 AS doc_id, string(X'78FF2078') AS text")
    assert collect_rows(count_tokens(docs_df, build_automaton(["x"], ["\ufffd"]))) == [
        (1, 2, 3, 0)
    ]
