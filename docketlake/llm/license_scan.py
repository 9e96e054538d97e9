"""Detect the licenses that documents declare and evaluate their terms, in a single pass with no shuffle.

An Aho-Corasick automaton matches all notice phrases and identifier tags at once. A tag is followed by a license
expression, and notices joined by "or", "and" or "with" also form one. Each expression is parsed and evaluated.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Mapping, Sequence
from typing import NamedTuple

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from docketlake.llm import license_terms
from docketlake.llm.corpus import text_or_empty, select_texts
from docketlake.llm.license_terms import (
    LINKING_EXCEPTIONS,
    UNKNOWN,
    MalformedExpression,
    Terms,
)
from docketlake.operators.relations import filter_without_pushdown

# Plain names of the three most common licenses.
BASE_NOTICES = {
    "mit license": "mit",
    "apache license": "apache",
    "general public license": "gpl",
}

# Additional license and exception names, and phrases from their standard notices, keyed by label.
_NOTICE_VARIANTS = {
    "mit": (
        "mit licence",
        "mit licensed",
        "permission is hereby granted free of charge to any person",
    ),
    "apache": (
        "apache licence",
        "apache software license",
        "apache 2 0 license",
        "apache org licenses",
    ),
    "bsd": (
        "bsd license",
        "bsd licence",
        "bsd 2 clause",
        "bsd 3 clause",
        "redistribution and use in source",
    ),
    "isc": ("isc license",),
    "zlib": ("zlib license",),
    "bsl": ("boost software license",),
    "mpl": ("mozilla public license",),
    "epl": ("eclipse public license",),
    "gpl": ("general public licence", "gnu gpl", "gplv2", "gplv3"),
    "lgpl": (
        "lesser general public license",
        "library general public license",
        "gnu lgpl",
        "lgplv2",
        "lgplv3",
    ),
    "agpl": ("affero general public license", "gnu agpl", "agplv3"),
    "gfdl": ("gnu free documentation license",),
    "eupl": ("european union public licence",),
    "odbl": ("open database license",),
    "cc-by": ("cc by", "creative commons attribution"),
    "cc-by-sa": (
        "cc by sa",
        "creative commons attribution sharealike",
        "creative commons attribution share alike",
    ),
    "cc-by-nd": (
        "cc by nd",
        "creative commons attribution noderivatives",
        "creative commons attribution noderivs",
    ),
    "cc-by-nc": (
        "cc by nc",
        "creative commons attribution noncommercial",
        "creative commons attribution non commercial",
    ),
    "cc-by-nc-sa": (
        "cc by nc sa",
        "creative commons attribution noncommercial sharealike",
    ),
    "cc-by-nc-nd": (
        "cc by nc nd",
        "creative commons attribution noncommercial noderivatives",
    ),
    "cc0": ("cc0 1 0", "creative commons zero"),
    "public-domain": (
        "released into the public domain",
        "dedicated to the public domain",
    ),
    "busl": ("business source license",),
    "sspl": ("server side public license",),
    "proprietary": ("all rights reserved", "proprietary and confidential"),
    "classpath-exception": ("classpath exception",),
    "gcc-exception": ("gcc runtime library exception",),
}
NOTICES = BASE_NOTICES | {
    phrase: label for label, phrases in _NOTICE_VARIANTS.items() for phrase in phrases
}

# Tags that introduce an expression. Plain tags also occur in prose, so they only count before known licenses.
_FORMAL_TAGS = ("spdx license identifier", "license expression")
_PLAIN_TAGS = ("license", "licence")
_TAG_SEPARATOR = re.compile(rb"""["']?[ \t]*[:=][ \t]*["']?""")

# Confidence, by statement kind, that a license applies to the document and is not just mentioned in it.
_CONFIDENCE_BY_KIND = {"tag": 1.0, "grant": 0.9, "mention": 0.5, "malformed": 0.3}
_GRANT_KEYWORDS = re.compile(
    rb"\b(?:under|licensed|released|dedicated|reserved|granted|redistribution|copyright)\b"
)
_LATER_VERSIONS = re.compile(
    rb"\bor +(?:later|newer|higher|at +your +option +any|any +later)\b"
)
_NEARBY_WORDS = 8

_SPACE = ord(" ")
_NORMALIZATION_TABLE = bytes(
    byte if byte > 0x7F or chr(byte).isalnum() else _SPACE for byte in range(256)
).lower()

_SPAN_FIELDS = {"start": pa.int64(), "length": pa.int64()}
_REPORT_TYPE = pa.struct(
    {
        "n_words": pa.int64(),
        "notices": pa.list_(
            pa.struct(
                {
                    "phrase": pa.string(),
                    "label": pa.string(),
                    "word": pa.int64(),
                    **_SPAN_FIELDS,
                }
            )
        ),
        "statements": pa.list_(
            pa.struct(
                {
                    **dict.fromkeys(("kind", "expression", "terms"), pa.string()),
                    **_SPAN_FIELDS,
                }
            )
        ),
        "labels": pa.list_(pa.string()),
        "terms": pa.string(),
        "score": pa.float64(),
    }
)


class _PhraseMatch(NamedTuple):
    """A matched phrase with its half-open word and byte ranges. ``label`` is None for tags."""

    phrase: str
    label: str | None
    word: int
    next_word: int
    start: int
    end: int


class _LicenseStatement(NamedTuple):
    kind: str
    tokens: Sequence[str]
    labels: set[str]
    terms: Terms
    start: int
    end: int


def scan_licenses(docs: DataFrame, notices: Mapping[str, str] = NOTICES) -> DataFrame:
    """Return ``doc_id``, ``n_words``, ``notices``, ``statements``, ``labels``, ``terms`` and ``score`` for each row.

    Words are runs of ASCII letters, digits and non-ASCII characters, with A to Z lowercased. The ``notices`` column
    lists every whole-word match of a given phrase, including matches nested in longer ones, each with the index of its
    first ``word`` and its character span. ``statements`` holds the expressions parsed from tags and notices,
    ``labels`` the licenses they name, and ``terms`` the strictest of their ``Terms``. ``score`` is the confidence,
    from 0 to 1, that one of them applies. A granted license overrides "All rights reserved". Malformed expressions
    and unrecognized labels have unknown terms.

    Texts are scanned in full, in linear time. A text that is null, empty or names no license yields empty lists,
    null terms and a score of 0. Null ids and duplicate rows are preserved, other columns are not read, and empty
    input returns an empty result.
    """
    return (
        select_texts(docs)
        .select("doc_id", _build_report(F.col("text"), notices).alias("report"))
        .select("doc_id", "report.*")
    )


def drop_restricted(
    docs: DataFrame,
    strictest_allowed: Terms = Terms.PERMISSIVE,
    notices: Mapping[str, str] = NOTICES,
) -> DataFrame:
    """Drop rows in which ``scan_licenses`` finds terms stricter than ``strictest_allowed``, keeping all columns."""
    with_terms = docs.select(
        F.struct("*").alias("row"),
        _build_report(text_or_empty(), notices)["terms"].alias("terms"),
    )
    allowed_terms = [
        terms.name.lower() for terms in Terms if terms <= strictest_allowed
    ]
    return filter_without_pushdown(
        with_terms, F.isnull("terms") | F.col("terms").isin(allowed_terms)
    ).select("row.*")


def _build_report(text: Column, notices: Mapping[str, str]) -> Column:
    automaton = ahocorasick.Automaton()
    for phrase, label in (
        dict.fromkeys(_FORMAL_TAGS + _PLAIN_TAGS) | dict(notices)
    ).items():
        if not (words := phrase.encode().translate(_NORMALIZATION_TABLE).split()):
            raise ValueError(f"The notice {phrase!r} has no words.")
        automaton.add_word(
            b" ".join([b"", *words, b""]).decode("latin-1"), (phrase, label, len(words))
        )
    automaton.make_automaton()

    @F.arrow_udf(from_arrow_type(_REPORT_TYPE))
    def scan(texts: pa.Array) -> pa.Array:
        return pa.array(
            [_scan(text.as_buffer().to_pybytes(), automaton) for text in texts],
            _REPORT_TYPE,
        )

    return scan(text)


def _scan(text: bytes, automaton: ahocorasick.Automaton) -> dict:
    normalized = text.translate(_NORMALIZATION_TABLE)
    padded = np.frombuffer(b" " + normalized + b" ", np.uint8)
    in_word = padded != _SPACE
    # Collapse separators to single spaces so phrases match whole words regardless of punctuation or whitespace.
    collapsed = padded[in_word | np.r_[True, in_word[:-1]]]
    report = {
        "n_words": np.count_nonzero(collapsed == _SPACE) - 1,
        "notices": [],
        "statements": [],
        "labels": [],
    }
    raw_matches = list(automaton.iter(collapsed.tobytes().decode("latin-1")))
    if not raw_matches:
        return report | {"score": 0.0}

    word_starts, word_ends = np.flatnonzero(np.diff(in_word)).reshape(-1, 2).T
    next_words = (
        np.flatnonzero(collapsed == _SPACE)
        .searchsorted([end for end, _ in raw_matches])
        .tolist()
    )
    matches = [
        _PhraseMatch(
            phrase,
            label,
            stop - n_words,
            stop,
            int(word_starts[stop - n_words]),
            int(word_ends[stop - 1]),
        )
        for stop, (_, (phrase, label, n_words)) in zip(next_words, raw_matches)
    ]
    matches.sort(key=lambda match: (match.start, -match.end))
    tags, notices = _parse_tags(text, matches)
    statements = sorted(
        [*tags, *_join_notices(normalized, word_starts, notices)],
        key=lambda statement: statement.start,
    )
    return (
        report
        | _to_character_spans(
            text, [match for match in matches if match.label], statements
        )
        | _summarize_statements(statements)
    )


def _parse_tags(
    text: bytes, matches: Sequence[_PhraseMatch]
) -> tuple[list[_LicenseStatement], list[_PhraseMatch]]:
    """Return the statements parsed from tags, and the notices not contained in one of them or in a longer notice."""
    statements, notices, consumed_until = [], [], 0
    for match in matches:
        if match.end <= consumed_until:
            continue
        if match.label:
            notices.append(match)
            consumed_until = match.end
        elif separator := _TAG_SEPARATOR.match(text, match.end):
            tokens, end = license_terms.tokenize_expression(text, separator.end())
            statement = _evaluate_statement(
                "tag",
                tokens,
                license_terms.extract_license_families(tokens),
                match.start,
                end,
            )
            if match.phrase in _FORMAL_TAGS or (
                statement.kind == "tag" and _has_only_known_identifiers(statement, text)
            ):
                statements.append(statement)
                consumed_until = end
    return statements, notices


def _has_only_known_identifiers(statement: _LicenseStatement, text: bytes) -> bool:
    """Check that a plain tag is followed only by known identifiers, with no trailing prose."""
    return (
        UNKNOWN not in statement.labels
        and not text[statement.end : statement.end + 2].lstrip(b" ")[:1].isalnum()
    )


def _join_notices(
    normalized: bytes, word_starts: np.ndarray, notices: Sequence[_PhraseMatch]
) -> Iterator[_LicenseStatement]:
    """Convert notices to statements, combining nearby notices that have an operator word between them."""
    groups: list[tuple[list[str], list[_PhraseMatch]]] = []
    for notice in notices:
        if groups and (
            operator := _operator_between(normalized, groups[-1][1][-1], notice)
        ):
            groups[-1][0].extend([operator, notice.label])
            groups[-1][1].append(notice)
        elif notice.label not in LINKING_EXCEPTIONS:
            groups.append(([notice.label], [notice]))
    for tokens, (first, *rest) in groups:
        is_granted = _GRANT_KEYWORDS.search(
            normalized, word_starts[max(first.word - _NEARBY_WORDS, 0)], first.end
        )
        labels = set(tokens[::2]).difference(LINKING_EXCEPTIONS)
        end = [first, *rest][-1].end
        yield _evaluate_statement(
            "grant" if is_granted else "mention", tokens, labels, first.start, end
        )


def _operator_between(
    normalized: bytes, left: _PhraseMatch, right: _PhraseMatch
) -> str | None:
    if right.word - left.next_word > _NEARBY_WORDS:
        return None
    words = _LATER_VERSIONS.sub(b"", normalized[left.end : right.start]).split()
    if right.label in LINKING_EXCEPTIONS:
        return (
            "WITH"
            if b"with" in words and left.label not in LINKING_EXCEPTIONS
            else None
        )
    return "OR" if b"or" in words else "AND" if b"and" in words else None


def _evaluate_statement(
    kind: str, tokens: Sequence[str], labels: set[str], start: int, end: int
) -> _LicenseStatement:
    try:
        return _LicenseStatement(
            kind, tokens, labels, license_terms.evaluate(tokens), start, end
        )
    except MalformedExpression:
        return _LicenseStatement("malformed", tokens, labels, Terms.UNKNOWN, start, end)


def _to_character_spans(
    text: bytes,
    notices: Sequence[_PhraseMatch],
    statements: Sequence[_LicenseStatement],
) -> dict:
    """Format notices and statements for the report, converting byte offsets to character offsets."""
    continuation_offsets = np.flatnonzero(np.frombuffer(text, np.uint8) >> 6 == 0b10)

    def to_span(item: _PhraseMatch | _LicenseStatement) -> tuple[int, int]:
        start, end = (
            offset - int(continuation_offsets.searchsorted(offset))
            for offset in (item.start, item.end)
        )
        return start, end - start

    return {
        "notices": [
            (notice.phrase, notice.label, notice.word, *to_span(notice))
            for notice in notices
        ],
        "statements": [
            (
                s.kind,
                license_terms.format_expression(s.tokens),
                s.terms.name.lower(),
                *to_span(s),
            )
            for s in statements
        ],
    }


def _summarize_statements(statements: Sequence[_LicenseStatement]) -> dict:
    licenses = [
        statement
        for statement in statements
        if statement.kind == "tag" or statement.terms < Terms.PROPRIETARY
    ]
    applicable = (
        licenses
        if any(statement.kind in ("tag", "grant") for statement in licenses)
        else statements
    )
    return {
        "labels": sorted(
            {label for statement in statements for label in statement.labels}
        ),
        "terms": (
            max(statement.terms for statement in applicable).name.lower()
            if applicable
            else None
        ),
        "score": max(
            (_CONFIDENCE_BY_KIND[statement.kind] for statement in statements),
            default=0.0,
        ),
    }
