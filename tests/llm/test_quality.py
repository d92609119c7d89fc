"""Test quality metrics against plain Python, and the cascade's rule ordering and short-circuiting."""

import re
from collections import Counter

from pyspark.sql import functions as F

from candlemill.llm import queries
from candlemill.llm.corpus import Corpus
from candlemill.llm.quality import (
    ALL_RULES,
    Cascade,
    drop_low_quality,
    order_rules,
    quality_report,
)
from tests.llm.samples import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_ROWS,
    count_occurrences,
    documents,
    make_random_text,
    uses_python_udf,
)

METRIC_COLUMNS = (
    "doc_id n_words word_chars n_symbols n_dup_lines n_repeat_words base_failed".split()
)

# Synthetic low-quality texts, keyed by the rule that rejects them.
LOW_QUALITY_TEXTS = {
    "symbols": make_random_text(40, 1).replace(" ", "$$ "),
    "scattered_letters": " ".join(make_random_text(9, 2)),
    "shouting": make_random_text(40, 3).upper(),
    "numbers": " ".join(map(str, range(1000, 1040))),
    "broken_encoding": make_random_text(40, 4).replace("a", "�"),
    "repeated_lines": "".join(
        f"{make_random_text(6, n)}\nbuy now\nbuy now\n" for n in range(5)
    ),
    "teasers": "".join(f"{make_random_text(6, n)}...\n" for n in range(5)),
}


def reference_quality_metrics(doc_id, text):
    text = text or ""
    words = re.findall(r"[^ \t-\r]+", text)
    lines = [line for line in text.split("\n") if line.encode().split()]
    ngrams = list(zip(*(words[offset:] for offset in range(8))))
    ngram_counts = Counter(ngrams)
    repeated = {
        i + offset
        for i, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for offset in range(8)
    }
    failed = len(words) < 20 or 100 * len(repeated) > 30 * len(words)
    counts = (
        len("".join(words)),
        sum(map(text.count, "#*$%&|<>")),
        len(lines) - len(set(lines)),
    )
    return doc_id, len(words), *counts, len(repeated), failed


def test_quality_rules_query_matches_reference_metrics_and_labels(
    spark, data_folder, stored_texts
):
    report = queries.quality_rules(spark, data_folder)
    assert not uses_python_udf(report)
    assert count_occurrences(report, *METRIC_COLUMNS) == Counter(
        reference_quality_metrics(*row) for row in stored_texts
    )
    labelled = report.where("n_words >= 20").join(
        Corpus(spark, data_folder).labels(), "doc_id"
    )
    confusion = count_occurrences(labelled, "quality", "kept")
    assert confusion[1, False] + confusion[0, True] <= 0.01 * confusion.total()


def test_rules_handle_edge_cases_thresholds_and_low_quality_texts(spark):
    passage = make_random_text(15, "twice")
    boundary_texts = [
        f"{passage} {make_random_text(n, n)} {passage}" for n in (70, 69)
    ] + [make_random_text(20, 0), make_random_text(19, 0)]
    boundary_texts += ["ha " * 8, "ha " * 9, "a\r\na\n \n \na"]
    rows = [*enumerate([*LOW_QUALITY_TEXTS.values(), *boundary_texts]), *EDGE_CASE_ROWS]
    docs = documents(spark, rows)
    report = quality_report(docs).collect()
    assert Counter(tuple(row)[:7] for row in report) == Counter(
        reference_quality_metrics(*row) for row in rows
    )
    reasons = {row.doc_id: row.rejected_by for row in report if row.rejected_by}
    assert reasons == dict(enumerate(LOW_QUALITY_TEXTS))

    valid_rows = [
        row
        for row in rows[len(LOW_QUALITY_TEXTS) :]
        if not reference_quality_metrics(*row)[-1]
    ]
    assert Counter(row.doc_id for row in report if row.kept) == Counter(
        row[0] for row in valid_rows
    )
    assert count_occurrences(drop_low_quality(docs)) == Counter(
        (*row, *CONFLICTING_COLUMNS) for row in valid_rows
    )


def test_rules_are_ordered_by_marginal_rejections_per_cost():
    costs = {"dear": 100, "cheap": 1, "twin": 2, "idle": 1, "rare": 4}
    failures = [
        ({"dear", "cheap", "twin"}, 30),
        ({"dear"}, 50),
        ({"rare"}, 3),
        (set(), 900),
    ]
    assert order_rules(costs, failures) == ["cheap", "rare", "dear", "idle", "twin"]


def test_cascade_orders_rejecting_rule_first_and_short_circuits(spark):
    docs = documents(spark, [(n, make_random_text(40, n).upper()) for n in range(30)])
    assert next(iter(Cascade.planned_for(docs).rules)) == "shouting"
    rules = {
        "shouting": ALL_RULES["shouting"],
        "trap": lambda doc: F.raise_error(doc.text).isNull(),
    }
    assert drop_low_quality(docs, Cascade(rules)).collect() == []


def test_empty_table_yields_empty_report(spark):
    assert quality_report(documents(spark, [])).collect() == []
