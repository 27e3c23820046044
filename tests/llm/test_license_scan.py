"""Test license scanning against a brute-force phrase search and a recursive evaluator. All texts are synthetic."""

import random
import re

import pytest
from hypothesis import given
from hypothesis import strategies as st

from starcast.llm.license_scan import filter_by_license, scan_licenses
from starcast.llm.license_terms import LICENSES, ExpressionParser, License, LicenseTerms
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    ascii_lower,
    assert_conflicting_columns_preserved,
    create_documents_df,
    with_conflicting_columns,
)

SPDX_TAG = "SPDX-License-Identifier:"
TERMS_BY_LICENSE = {
    "CC0-1.0": LicenseTerms.PUBLIC_DOMAIN,
    "MIT": LicenseTerms.PERMISSIVE,
    "Apache-2.0 WITH LLVM-exception": LicenseTerms.PERMISSIVE,
    "GPL-2.0-only WITH Classpath-exception-2.0": LicenseTerms.WEAK_COPYLEFT,
    "GPL-3.0-or-later": LicenseTerms.COPYLEFT,
    "GPL-2.0+ with made-up-exception": LicenseTerms.COPYLEFT,
    "CC-BY-NC-SA-4.0": LicenseTerms.RESTRICTED,
    "LicenseRef-mine": LicenseTerms.UNKNOWN,
}
EXPRESSION_TREES = st.recursive(
    st.sampled_from(list(TERMS_BY_LICENSE)),
    lambda operand: st.tuples(operand, st.sampled_from(["AND", "OR"]), operand),
)


def evaluate(expression):
    return ExpressionParser().evaluate(re.findall(r"[()]|[^\s()]+", expression))


def format_expression(tree, parent_operator="OR"):
    """Format an expression tree, adding parentheses only where operator precedence requires them."""
    if isinstance(tree, str):
        return tree
    left, operator, right = tree
    text = f"{format_expression(left, operator)} {operator} {format_expression(right, operator)}"
    return f"({text})" if (parent_operator, operator) == ("AND", "OR") else text


def terms_of(tree):
    return (
        TERMS_BY_LICENSE[tree]
        if isinstance(tree, str)
        else {"AND": max, "OR": min}[tree[1]](map(terms_of, tree[::2]))
    )


def words_of(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text))


def run_license_scan(spark, texts, *args):
    return sorted(
        scan_licenses(
            create_documents_df(spark, list(texts)).coalesce(2), *args
        ).collect()
    )


@given(EXPRESSION_TREES)
def test_parser_matches_recursive_evaluation(tree):
    assert (
        evaluate(format_expression(tree)).terms
        == evaluate(f"(({format_expression(tree).lower()}))").terms
        == terms_of(tree)
    )


@pytest.mark.parametrize(
    "expression",
    [
        "",
        "MIT AND",
        "OR MIT",
        "(MIT",
        "()",
        "MIT AND OR ISC",
        "(MIT) WITH x",
        "MIT WITH x WITH y",
    ],
)
def test_parser_rejects_malformed_expressions(expression):
    with pytest.raises(ValueError):
        evaluate(expression)


def test_parser_handles_deep_nesting_and_stops_at_trailing_text():
    assert (
        evaluate("(" * 50_000 + "MIT" + ")" * 50_000).terms == LicenseTerms.PERMISSIVE
    )
    assert evaluate("ISC OR GPL-2.0 see also AND more") == (
        LicenseTerms.PERMISSIVE,
        ["gpl", "isc"],
        3,
    )
    assert evaluate("MIT) AND GPL-2.0") == (LicenseTerms.PERMISSIVE, ["mit"], 1)


def test_phrase_search_matches_brute_force(spark):
    rng = random.Random(0)
    phrases = [
        phrase
        for license_def in LICENSES
        for phrase in (*license_def.names, *license_def.notices)
    ]
    fragments = [
        *phrases,
        *["cc", "by", "nc", "MIT", "license", "licenses", "submit", "é", "gnu general"]
        * 8,
    ]
    separators = [" ", " ", "\n * ", "-", "_", "", " "]
    texts = [
        "".join(
            rng.choice(fragments) + rng.choice(separators)
            for _ in range(rng.randrange(12))
        )
        for _ in range(600)
    ]
    texts += [*EDGE_CASE_TEXTS, "ends in mit", "license starts", "cc", None, "by"]
    for row in run_license_scan(spark, texts):
        words, text_bytes = words_of(row.text), (row.text or "").encode()
        expected = {
            (offset, " ".join(phrase_words))
            for phrase_words in map(words_of, phrases)
            for offset in range(len(words))
            if words[offset : offset + len(phrase_words)] == phrase_words
        }
        assert row.n_words == len(words)
        assert [(finding.word, finding.phrase) for finding in row.findings] == sorted(
            expected
        )
        for finding in row.findings:
            assert (
                words_of(text_bytes[finding.start : finding.end].decode())
                == finding.phrase.split()
            )


def test_resolves_terms_from_tags_notices_and_names(spark):
    expected = {
        f"/* {SPDX_TAG} MIT OR CC-BY-NC-4.0 */": (
            ["cc-by", "cc-by-nc", "mit"],
            "permissive",
            1.0,
        ),
        f"<!-- {SPDX_TAG} (MIT or ISC) and MPL-2.0-->": (
            ["isc", "mit", "mpl"],
            "weak_copyleft",
            1.0,
        ),
        f"{SPDX_TAG} MIT\nAND GPL-3.0": (["mit"], "permissive", 1.0),
        f"{SPDX_TAG} MIT. {SPDX_TAG} AGPL-3.0-only": (["agpl", "mit"], "copyleft", 1.0),
        '{"spdx_license_identifier": "BSD-3-Clause"}': (["bsd"], "permissive", 1.0),
        f"{SPDX_TAG} LicenseRef-Secret": (["unknown"], "unknown", 1.0),
        f"{SPDX_TAG} (MIT AND\n": (["unknown"], "unknown", 0.3),
        f"An SPDX license identifier is short.\n{SPDX_TAG} 0BSD": (
            ["bsd"],
            "permissive",
            1.0,
        ),
        "# Permission is hereby granted,\n# free of charge, to any person": (
            ["mit"],
            "permissive",
            0.9,
        ),
        "Under the GNU Lesser General Public Licence": (["lgpl"], "weak_copyleft", 0.6),
        "Licensed under CC BY-NC 4.0.": (["cc-by", "cc-by-nc"], "restricted", 0.6),
        "© Nobody. All rights reserved.": (["all-rights-reserved"], "reserved", 0.9),
        "All rights reserved. BSD License.": (
            ["all-rights-reserved", "bsd"],
            "permissive",
            0.9,
        ),
        "Please submit licenses to the Apache tribe.": ([], None, 0.0),
        "": ([], None, 0.0),
        None: ([], None, 0.0),
    }
    rows = run_license_scan(spark, expected)
    assert {row.text: (row.labels, row.terms, row.score) for row in rows} == expected
    tag = rows[0].findings[0]
    assert (tag.phrase, rows[0].text[tag.start : tag.end]) == (
        "mit or cc-by-nc-4.0",
        f"{SPDX_TAG} MIT OR CC-BY-NC-4.0",
    )


def test_license_field_must_fully_parse_as_expression_of_known_licenses(spark):
    expected = {
        '{"name": "x", "license": "(MIT OR CC-BY-NC-4.0)"}': (
            ["cc-by", "cc-by-nc", "mit"],
            "permissive",
            0.9,
        ),
        "[package]\nlicense = 'MIT AND GPL-3.0-only'": (
            ["gpl", "mit"],
            "copyleft",
            0.9,
        ),
        "License-Expression: GPL-2.0 WITH Classpath-exception-2.0\r\n": (
            ["gpl"],
            "weak_copyleft",
            0.9,
        ),
        "---\nlicence: apache-2.0 \nlicense: odbl": (
            ["apache", "odbl"],
            "copyleft",
            0.9,
        ),
        f"{SPDX_TAG} ISC OR DocumentRef-license:GPL-3.0": (
            ["isc", "unknown"],
            "permissive",
            1.0,
        ),
        "License: MIT License": (["mit"], "permissive", 0.6),
        "Licence: mit freundlicher Genehmigung": ([], None, 0.0),
        "Driving license: none": ([], None, 0.0),
        "license: MIT OR": ([], None, 0.0),
        "license:" * 20_000: ([], None, 0.0),
    }
    assert {
        row.text: (row.labels, row.terms, row.score)
        for row in run_license_scan(spark, expected)
    } == expected


def test_evaluates_license_names_joined_in_prose_as_one_expression(spark):
    expected = {
        "Use the MIT License or the GNU GPL, version 2.": (
            ["mit or gpl"],
            "permissive",
        ),
        " * GNU GPL v2 or later, or (at your option)\n * the Apache License 2.0": (
            ["gpl or apache"],
            "permissive",
        ),
        "CC BY-NC 4.0 and/or the Boost Software License": (
            ["cc-by-nc or boost"],
            "permissive",
        ),
        "the MIT License and the terms of the GNU AGPL": (["mit and agpl"], "copyleft"),
        "GNU GPL 2.0 with the Classpath Exception": (
            ["gpl with classpath-exception"],
            "weak_copyleft",
        ),
        "GNU GPL with one exception or CC BY-ND": (
            ["gpl with one-exception or cc-by-nd"],
            "copyleft",
        ),
        "ISC License or GNU GPL and CC BY-NC": (
            ["isc or gpl and cc-by-nc"],
            "permissive",
        ),
        "MIT License or GNU GPL. Pictures: CC BY-NC": (["mit or gpl"], "restricted"),
        "Not the MIT License. Or the GNU GPL?": ([], "copyleft"),
        "MIT License, or so we thought, GNU GPL": ([], "copyleft"),
        f"{SPDX_TAG} CC-BY-4.0 OR CC-BY-NC-4.0": ([], "permissive"),
        "GNU GPL or " * 20_000
        + "MIT License": (["gpl or " * 20_000 + "mit"], "permissive"),
    }
    rows = run_license_scan(spark, expected)
    statement_phrases = [
        [finding.phrase for finding in row.findings if finding.kind == "statement"]
        for row in rows
    ]
    assert {
        row.text: (phrases, row.terms) for row, phrases in zip(rows, statement_phrases)
    } == expected
    statement, *names = rows[0].findings
    assert rows[0].text[statement.start : statement.end] == "MIT License or the GNU GPL"
    assert [(name.phrase, name.in_tag) for name in names] == [
        ("mit license", True),
        ("gnu gpl", True),
    ]
    assert (rows[0].labels, rows[0].score) == (["gpl", "mit"], 0.7)


def test_scans_long_texts_without_truncation(spark):
    prose_row, tags_row = run_license_scan(
        spark,
        [
            "word " * 2_000_000 + "MIT License",
            f"{SPDX_TAG} MIT AND " * 20_000 + "GPL-2.0",
        ],
    )
    assert (prose_row.n_words, [finding.word for finding in prose_row.findings]) == (
        2_000_002,
        [2_000_000],
    )
    assert len(tags_row.findings) == 20_000 and tags_row.findings[-1].labels == [
        "gpl",
        "mit",
    ]


def test_supports_custom_licenses(spark):
    custom_license = License(
        "house", LicenseTerms.RESTRICTED, "licenseref-house", ["Hausübliche Lizenz"]
    )
    rows = run_license_scan(
        spark,
        ["HAUSübliche  Lizenz", f"{SPDX_TAG} LicenseRef-House-1.0", "MIT License"],
        [custom_license],
    )
    assert [row.terms for row in rows] == ["restricted", "restricted", None]


def test_filter_preserves_duplicate_rows_and_extra_columns(spark):
    rows = [
        (1, "MIT License"),
        (1, "MIT License"),
        (2, "GNU GPL"),
        (None, "plain"),
        (3, None),
    ]
    docs_df = with_conflicting_columns(
        create_documents_df(spark, rows), "terms", "Score"
    ).withColumnRenamed("text", "Text")
    assert_conflicting_columns_preserved(scan_licenses(docs_df))
    assert (
        filter_by_license(docs_df).collect()
        == docs_df.filter("NOT doc_id <=> 2").collect()
    )
    assert [
        row.doc_id
        for row in filter_by_license(
            docs_df, LicenseTerms.COPYLEFT, keep_unmarked=False
        ).collect()
    ] == [1, 1, 2]


def test_handles_empty_input(spark):
    assert run_license_scan(spark, []) == []
