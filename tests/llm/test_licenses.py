"""Test licence detection against a naive phrase search, and expression parsing against known results."""

import re
from collections import Counter

import pytest

from candlemill.llm import queries
from candlemill.llm.license_expressions import Restrictiveness, evaluate, to_postfix
from candlemill.llm.licenses import BASE_PHRASES, PHRASES, scan_licenses
from tests.llm.samples import EDGE_CASE_ROWS, count_occurrences, documents


def reference_phrase_search(text, phrases):
    words = re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower().decode()
    )
    return len(words), sorted(
        (position, phrase)
        for phrase in phrases
        if (phrase_words := phrase.split())[0] in words
        for position in range(len(words))
        if words[position : position + len(phrase_words)] == phrase_words
    )


@pytest.mark.parametrize(
    ("expression", "postfix", "terms"),
    [
        ("MIT */ ignored", "mit", Restrictiveness.PERMISSIVE),
        (
            "MIT OR GPL-2.0+ AND SSPL-1.0",
            "mit gpl-2.0+ sspl-1.0 and or",
            Restrictiveness.PERMISSIVE,
        ),
        (
            "(MIT or GPL-2.0+) and SSPL-1.0.",
            "mit gpl-2.0+ or sspl-1.0 and",
            Restrictiveness.RESTRICTED,
        ),
        (
            "ISC AND GPL-2.0 WITH Class-2.0)",
            "isc gpl-2.0 class-2.0 with and",
            Restrictiveness.WEAK_COPYLEFT,
        ),
        ("CC-BY-NC-4.0\nOR MIT", "cc-by-nc-4.0", Restrictiveness.RESTRICTED),
        (
            "LicenseRef-own AND Mitre",
            "licenseref-own mitre and",
            Restrictiveness.UNKNOWN,
        ),
        pytest.param(
            "(" * 5000 + "CC0-1.0" + ")" * 5000,
            "cc0-1.0",
            Restrictiveness.PUBLIC_DOMAIN,
            id="(((",
        ),
    ],
)
def test_expressions_respect_precedence_and_parentheses(expression, postfix, terms):
    tokens, _ = to_postfix(expression)
    assert tokens == postfix.split() and evaluate(tokens).terms == terms


@pytest.mark.parametrize(
    "expression", ["", "OR MIT", "MIT AND", "(MIT", "()", "(MIT ISC)"]
)
def test_incomplete_expressions_raise_value_error(expression):
    with pytest.raises(ValueError):
        to_postfix(expression)


def test_license_scan_query_matches_reference(spark, data_folder, stored_texts):
    expected = Counter()
    for doc_id, text in stored_texts:
        n_words, matches = reference_phrase_search(text, BASE_PHRASES)
        match_span = (matches[0][0], matches[-1][0]) if matches else (None, None)
        labels = ",".join(sorted({BASE_PHRASES[phrase] for _, phrase in matches}))
        expected[doc_id, n_words, len(matches), *match_span, labels] += 1
    result = queries.license_scan(spark, data_folder)
    assert count_occurrences(result, *result.columns[:6]) == expected


def test_scan_handles_spdx_tags_nested_phrases_and_edge_cases(spark):
    texts = [
        "é /* SPDX-License-Identifier: (GPL-3.0-only OR MIT) */ SPDX-License-Identifier: AND",
        "GNU Lesser General\n * Public LICENSE",
        "MIT_license, mit-LICENSE; submit license, MIT licensed, éMIT license. CC BY-NC 4.0",
        "ends in apache",
        "license begins",
    ]
    rows = [*enumerate(texts), *EDGE_CASE_ROWS]
    scanned = scan_licenses(
        documents(spark, rows).orderBy("doc_id").coalesce(1)
    ).collect()
    assert Counter(
        (
            row.doc_id,
            row.n_words,
            *sorted((notice.word, notice.phrase) for notice in row.notices),
        )
        for row in scanned
    ) == Counter(
        (i, n, *matches)
        for i, text in rows
        for n, matches in [reference_phrase_search(text, PHRASES)]
    )
    licensed = [row for row in scanned if row.score]
    assert {
        row.doc_id: (row.expressions, row.labels, row.terms) for row in licensed
    } == {
        0: (["(GPL-3.0-only OR MIT)"], ["gpl", "mit"], "permissive"),
        1: ([], ["lgpl"], "weak_copyleft"),
        2: ([], ["cc-by-nc", "mit"], "restricted"),
    }


@pytest.mark.parametrize("rows", [[], [(1, None)]])
def test_empty_table_or_null_text_yields_no_licenses(spark, rows):
    assert count_occurrences(scan_licenses(documents(spark, rows)), "score") == Counter(
        (0.0,) for _ in rows
    )
