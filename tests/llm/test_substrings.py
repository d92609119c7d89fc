"""Test substring deduplication against a brute-force count of all word n-grams."""

from collections import Counter
from hashlib import sha256

import pytest

from candlemill.llm import queries
from candlemill.llm.substrings import remove_repeated_passages
from tests.llm.samples import (
    EDGE_CASE_ROWS,
    count_occurrences,
    documents,
    get_executed_plan,
    make_random_text,
)


def reference_substring_dedup(rows, window):
    doc_words = [(text or "").encode().split() for _, text in rows]
    doc_ngrams = [
        list(zip(*(words[offset:] for offset in range(window)))) for words in doc_words
    ]
    ngram_counts = Counter(ngram for ngrams in doc_ngrams for ngram in ngrams)
    for (doc_id, _), words, ngrams in zip(rows, doc_words, doc_ngrams):
        repeated = {
            i + offset
            for i, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for offset in range(window)
        }
        deduplicated = b" ".join(
            word for i, word in enumerate(words) if i not in repeated
        )
        yield doc_id, len(words), len(repeated), deduplicated.decode()


def test_substring_dedup_query_matches_reference_and_reuses_shuffle(
    spark, data_folder, stored_texts, configure
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    result = queries.substring_dedup(spark, data_folder)
    expected = reference_substring_dedup(stored_texts, 35)
    assert Counter(map(tuple, result.collect())) == Counter(
        (*counts, sha256(text.encode()).hexdigest()) for *counts, text in expected
    )
    reused_exchanges = [
        line
        for line in get_executed_plan(result).splitlines()
        if "ReusedExchange" in line
    ]
    assert any(
        "text#" in line and "hashpartitioning(id" in line for line in reused_exchanges
    )


@pytest.mark.parametrize(
    ("window", "minimiser", "bucket_windows"), [(35, 8, 40), (4, 2, 3)]
)
def test_dedup_matches_reference_for_split_buckets_and_edge_cases(
    spark, as_if_huge, window, minimiser, bucket_windows
):
    passage = make_random_text(35, "passage")
    short_passage = make_random_text(34, "almost")
    intra_doc_passage = make_random_text(36, "twice")
    texts = [
        f"{make_random_text(n, n)} {passage}\n{make_random_text(9, -n)}"
        for n in range(1, 30)
    ]
    texts += [
        f"{make_random_text(20, n)} {short_passage} {make_random_text(20, -n)}"
        for n in range(30, 60)
    ]
    texts += [
        f"{intra_doc_passage} and {intra_doc_passage}",
        "ha " * 35,
        "ho " * 36,
        "a b c " * 400,
        passage.upper(),
    ]
    rows = [*enumerate(texts), *EDGE_CASE_ROWS]
    result = remove_repeated_passages(
        documents(spark, rows), window, minimiser, bucket_windows
    )
    assert count_occurrences(result) == Counter(reference_substring_dedup(rows, window))


def test_empty_table_yields_empty_result(spark):
    assert remove_repeated_passages(documents(spark, [])).collect() == []
