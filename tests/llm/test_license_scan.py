"""All license notices in this file are synthetic test data and do not apply to any code or content."""

import random
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from docketlake.llm import jobs
from docketlake.llm.license_scan import NOTICES, drop_restricted, scan_licenses
from docketlake.llm.license_terms import (
    MalformedExpression,
    Terms,
    evaluate,
    family_of,
    tokenize_expression,
    to_postfix,
)
from docketlake.llm.statements import BASE_LICENSE_NOTICES
from tests.llm.support import collect_retained_rows, edge_case_rows, plan_has, make_text
from tests.support import assert_rows_equal, load, collect_rows, run_duckdb_query

LEAVES = {
    "CC0-1.0": Terms.PUBLIC_DOMAIN,
    "mit": Terms.PERMISSIVE,
    "Apache-2.0 WITH LLVM-exception": Terms.PERMISSIVE,
    "GPL-2.0+ with Classpath-exception-2.0": Terms.WEAK_COPYLEFT,
    "GPL-3.0-or-later": Terms.COPYLEFT,
    "GPL-3.0-only WITH Some-other-exception": Terms.COPYLEFT,
    "CC-BY-NC-4.0": Terms.RESTRICTED_USE,
    "DocumentRef-a:LicenseRef-b": Terms.UNKNOWN,
}
TREES = st.recursive(
    st.sampled_from(list(LEAVES)),
    lambda sub: st.tuples(sub, st.sampled_from(["AND", "or"]), sub),
)


def render_expression(tree, parent_operator="or"):
    """Render an expression tree with minimal parentheses."""
    if isinstance(tree, str):
        return tree
    left, operator, right = tree
    text = f"{render_expression(left, operator)} {operator} {render_expression(right, operator)}"
    return f"({text})" if (parent_operator, operator) == ("AND", "or") else text


def evaluate_terms(tree):
    if isinstance(tree, str):
        return LEAVES[tree]
    left, operator, right = tree
    return {"AND": max, "or": min}[operator](
        evaluate_terms(left), evaluate_terms(right)
    )


def tokenize_text(text):
    return tokenize_expression(text.encode(), 0)[0]


def reference_notices(text, notices):
    words = list(re.finditer(r"[0-9A-Za-z\x80-\U0010ffff]+", text or ""))
    lowercase_words = [word[0].encode().lower().decode() for word in words]
    matches = []
    for phrase, label in notices.items():
        phrase_words = phrase.split(" ")
        for word_index in (
            n for n, word in enumerate(lowercase_words) if word == phrase_words[0]
        ):
            if (
                lowercase_words[word_index : word_index + len(phrase_words)]
                == phrase_words
            ):
                start = words[word_index].start()
                end = words[word_index + len(phrase_words) - 1].end()
                matches.append((phrase, label, word_index, start, end - start))
    return len(words), sorted(matches, key=lambda notice: (notice[2], -notice[4]))


@settings(max_examples=300, deadline=None, database=None)
@given(TREES)
def test_expression_evaluation_matches_tree_evaluation(tree):
    assert evaluate(
        tokenize_text(f"{render_expression(tree)} */ and more")
    ) == evaluate_terms(tree)


def test_operator_precedence_is_with_then_and_then_or():
    assert (
        to_postfix(tokenize_text("a OR b AND c WITH d OR e"))
        == "a b c d WITH AND OR e OR".split()
    )


@pytest.mark.parametrize(
    "text",
    [
        "",
        "MIT OR",
        "AND MIT",
        "(MIT",
        "()",
        ")",
        "(MIT ISC)",
        "(MIT OR ISC) WITH x",
        "MIT WITH x WITH y",
    ],
)
def test_rejects_malformed_expressions(text):
    with pytest.raises(MalformedExpression):
        evaluate(tokenize_text(text))


def test_evaluates_long_deeply_nested_expression():
    assert (
        evaluate(tokenize_text("(GPL-2.0 OR " * 20_000 + "MIT" + ")" * 20_000))
        == Terms.PERMISSIVE
    )


def test_license_family_uses_longest_prefix_match():
    identifiers = [
        "CC-BY-NC-SA-4.0",
        "cc-by-4.0",
        "GPLv3",
        "LGPL-2.1+",
        "MIT-0",
        "Mitchell",
        "0BSD",
    ]
    assert list(map(family_of, identifiers)) == [
        "cc-by-nc-sa",
        "cc-by",
        "gpl",
        "lgpl",
        "mit",
        "unknown",
        "0bsd",
    ]


def test_automaton_matches_brute_force_notice_search(corpus):
    rng = random.Random(15)
    words = "MIT mit License license LICENSES Apache lesser General public cc by nc émit É K 漢 2".split()
    words += ["general public license", "mit license", "cc by"]
    separators = [" ", " ", " ", "\n", "_", " -- ", "\x00", "\x7f", " ", ""]
    texts = [
        "".join(
            rng.choice(words) + rng.choice(separators)
            for _ in range(rng.randint(1, 30))
        )
        for _ in range(500)
    ]
    rows = [
        *enumerate(texts),
        *edge_case_rows(),
        (600, make_text("filler", 50_000) + " MIT License"),
    ]

    scanned_df = scan_licenses(corpus(rows))
    actual = [(row.doc_id, row.n_words, row.notices) for row in scanned_df.collect()]
    assert_rows_equal(
        actual, [(doc_id, *reference_notices(text, NOTICES)) for doc_id, text in rows]
    )
    assert not plan_has(scanned_df, "Exchange")


def test_parses_tags_and_notices_as_expressions(corpus):
    cases = {
        "/* SPDX-License-Identifier: (GPL-2.0+ or MIT) and Zlib */": (
            ["gpl", "mit", "zlib"],
            "permissive",
            1.0,
        ),
        "SPDX-License-Identifier: GPL-2.0 WITH Linux-syscall-note\nOR MIT": (
            ["gpl"],
            "weak_copyleft",
            1.0,
        ),
        "spdx-license-identifier: CC-BY-NC-4.0 OR BSD-3-Clause.": (
            ["bsd", "cc-by-nc"],
            "permissive",
            1.0,
        ),
        "SPDX-License-Identifier: LicenseRef-Own": (["unknown"], "unknown", 1.0),
        "SPDX-License-Identifier: (MIT OR": (["mit"], "unknown", 0.3),
        '{"name": "x", "license": "ISC"}': (["isc"], "permissive", 1.0),
        "Driving license: none. Fishing licence: Apache County only.": ([], None, 0.0),
        "Under the GNU General Public License, version 2, or the MIT License.": (
            ["gpl", "mit"],
            "permissive",
            0.9,
        ),
        "Under the GNU GPL 2 or later and the MIT License.": (
            ["gpl", "mit"],
            "copyleft",
            0.9,
        ),
        "Under the General Public License with the Classpath exception.": (
            ["gpl"],
            "weak_copyleft",
            0.9,
        ),
        "Under the GNU Lesser General Public License.": (
            ["lgpl"],
            "weak_copyleft",
            0.9,
        ),
        "All rights reserved. Licensed under the Apache License.": (
            ["apache", "proprietary"],
            "permissive",
            0.9,
        ),
        f"We like the MIT license. {make_text(1, 20)} All rights reserved.": (
            ["mit", "proprietary"],
            "proprietary",
            0.9,
        ),
        "Is CC BY-NC-ND too strict?": (["cc-by-nc-nd"], "restricted_use", 0.5),
        "A classpath exception was thrown.": ([], None, 0.0),
        None: ([], None, 0.0),
    }
    result_df = scan_licenses(corpus(list(enumerate(cases)))).select(
        "doc_id", "labels", "terms", "score"
    )
    assert_rows_equal(
        result_df,
        [(doc_id, *expected) for doc_id, expected in enumerate(cases.values())],
    )


def test_reports_character_spans_and_supports_custom_notices(corpus):
    tag = "SPDX-License-Identifier:  ( mit or ISC )"
    text = f"é🙂 {tag} // under the House Rules"
    (report,) = scan_licenses(corpus([(1, text)]), {"house rules": "house"}).collect()
    expected = [
        ("tag", "(mit OR ISC)", "permissive", 3, len(tag)),
        ("grant", "house", "unknown", len(text) - 11, 11),
    ]
    assert (report.statements, report.labels) == (expected, ["house", "isc", "mit"])


def test_drops_restricted_documents_and_retains_edge_case_rows(corpus):
    allowed_rows = [
        *edge_case_rows(),
        (1, "SPDX-License-Identifier: GPL-3.0-only OR MIT"),
    ]
    df = corpus(
        [
            *allowed_rows,
            (2, "SPDX-License-Identifier: GPL-3.0-only AND MIT"),
            (None, "All rights reserved"),
        ]
    )
    assert_rows_equal(collect_retained_rows(drop_restricted(df), df), allowed_rows)


def test_job_matches_reference_sql_and_detects_additional_licenses(spark, data_dir):
    columns, expected_rows = run_duckdb_query(BASE_LICENSE_NOTICES, data_dir)
    result_df = jobs.licenses(spark, data_dir)
    assert any(row[2] for row in expected_rows)
    assert_rows_equal(result_df.select(columns), expected_rows)

    texts = {
        row["doc_id"]: (row["text"] or "").lower()
        for row in load(data_dir, "documents")
    }
    extras = {"cc by-nc": "cc-by-nc", "all rights reserved": "proprietary"}
    for doc_id, base, labels, score in collect_rows(
        result_df.select("doc_id", "base_labels", "labels", "score")
    ):
        expected = {
            *base.split(","),
            *(label for phrase, label in extras.items() if phrase in texts[doc_id]),
        } - {""}
        assert labels == ",".join(sorted(expected))
        assert 0 <= score <= 1 and (score > 0) == bool(expected)
