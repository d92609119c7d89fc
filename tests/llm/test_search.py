"""Test BM25 search against brute-force scoring of every query-document pair."""

import math
import random
import re
from collections import Counter
from dataclasses import replace
from itertools import pairwise

import numpy as np
import pyarrow.parquet as pq
import pytest
from hypothesis import given
from hypothesis import strategies as st
from hypothesis.extra.numpy import arrays

from candlemill.llm import queries
from candlemill.llm.maxscore import Query, Segment
from candlemill.llm.search import BM25Config, search
from tests.llm.samples import (
    EDGE_CASE_ROWS,
    count_occurrences,
    documents,
    make_random_text,
)

ITEM_SCHEMA = "item_id long, text string"
SHAPES = st.tuples(st.integers(0, 30), st.integers(0, 7))
IMPACTS = arrays(np.int64, SHAPES, elements=st.integers(0, 4))


def count_terms(text):
    lowered = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    return Counter(re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", lowered))


def reference_top_k(rows, items, k=10):
    doc_stats = [
        (doc_id, terms, terms.total())
        for doc_id, text in rows
        if (terms := count_terms(text))
    ]
    n_docs = len(doc_stats)
    total_length = sum(length for *_, length in doc_stats)
    doc_freqs = Counter(term for _, terms, _ in doc_stats for term in terms)
    idf = {
        t: math.floor(1000 * math.log((2 * n_docs + 2) / (2 * freq + 1)))
        for t, freq in doc_freqs.items()
    }

    def score_document(query_terms, terms, length):
        norm = 10 + 90 * length * n_docs // total_length
        shared_terms = query_terms & terms.keys()
        return sum(
            idf[t] * (10**9 * terms[t] // (1000 * terms[t] + 8 * norm))
            for t in shared_terms
        )

    expected = Counter()
    for item_id, text in set(items):
        query_terms = set(count_terms(text))
        hits = [
            (doc_id, doc_score)
            for doc_id, *stats in doc_stats
            if (doc_score := score_document(query_terms, *stats))
        ]
        hits.sort(key=lambda hit: (-hit[1], hit[0] is None, hit[0] or 0))
        expected.update((item_id, rank, *hit) for rank, hit in enumerate(hits[:k], 1))
    return expected


def indexed(impacts):
    """Build an index segment from a document-term impact matrix, and a query for all its terms."""
    rows, terms = np.nonzero(impacts)
    n_terms = impacts.shape[1]
    pairs = np.array(list(pairwise(range(n_terms))), np.int64).reshape(-1, 2)
    segment = Segment.invert(rows, terms, impacts[rows, terms], n_terms, pairs)
    return segment, Query(np.arange(n_terms), np.arange(len(pairs)))


@given(IMPACTS)
def test_pair_bounds_hold_and_are_never_looser_than_term_maxima(impacts):
    segment, query = indexed(impacts)
    for position, bound in enumerate(segment.bounds(query)):
        remaining = impacts[:, position:]
        assert (
            remaining.sum(axis=1).max(initial=0)
            <= bound
            <= remaining.max(axis=0, initial=0).sum()
        )


@given(IMPACTS, st.integers(1, 5), st.integers(1, 12))
def test_pruning_preserves_top_k_results_and_ties(impacts, k, threshold):
    segment, query = indexed(impacts)
    matches = segment.search(query, k, threshold)
    scores = impacts.sum(axis=1)
    cutoff = max([threshold, *sorted(scores, reverse=True)[k - 1 : k]])
    assert set(np.flatnonzero(scores >= cutoff)) <= set(matches.documents)
    assert (matches.scores == scores[matches.documents]).all()


def test_pair_bounds_prune_more_postings_than_term_maxima():
    impacts = np.zeros((4000, 5), np.int64)
    impacts[:10, 0] = 25
    impacts[np.arange(4000), 1 + np.arange(4000) % 4] = 10
    segment, query = indexed(impacts)
    unpaired = replace(segment, joint_maxima=segment.maxima[:-1] + segment.maxima[1:])
    assert segment.search(query, 10).n_visited == 50
    assert unpaired.search(query, 10).n_visited > 2000


@pytest.mark.parametrize(
    "ranking", [BM25Config(), BM25Config(k=3, block_bytes=400, segment_bytes=1)]
)
def test_ranking_matches_reference_for_edge_cases_duplicates_and_ties(
    spark, at_both_scales, ranking
):
    rng = random.Random(1)
    words = make_random_text(40, "vocabulary").split()

    def make_zipf_text(n_words):
        return " ".join(rng.choices(words, [1 / n for n in range(1, 41)], k=n_words))

    duplicate_text = make_zipf_text(12)
    rows = [
        (n, make_zipf_text(rng.randint(1, 60))) for n in range(200)
    ] + EDGE_CASE_ROWS
    rows += [(doc_id, duplicate_text) for doc_id in [None, *range(290, 260, -1), 261]]
    items = [(n, make_zipf_text(rng.randint(1, 9))) for n in range(12)]
    items += [
        (20, duplicate_text),
        (20, duplicate_text),
        (20, "ΟΔΟΣ IT'S οδος"),
        (21, None),
        (22, " !? "),
    ]
    items += [
        (None, make_random_text(5, "no id").upper()),
        (23, "a" * 20_000),
        (24, "unheard"),
    ]
    result = search(
        documents(spark, rows), spark.createDataFrame(items, ITEM_SCHEMA), ranking
    )
    assert count_occurrences(result) == reference_top_k(rows, items, ranking.k)


def test_ranked_search_query_matches_reference(spark, data_folder, stored_texts):
    items = pq.read_table(f"{data_folder}/benchmark.parquet").to_pylist()
    expected = reference_top_k(
        stored_texts, [(item["item_id"], item["text"]) for item in items]
    )
    result = queries.ranked_search(spark, data_folder)
    assert [dtype for _, dtype in result.dtypes] == [
        "bigint",
        "int",
        "bigint",
        "bigint",
    ]
    assert count_occurrences(result) == expected


def test_empty_inputs_yield_no_results(spark):
    items = spark.createDataFrame([(1, "a word")], ITEM_SCHEMA)
    assert search(documents(spark, []), items).collect() == []
    assert search(documents(spark, [(1, None), (2, "?")]), items).collect() == []
    assert search(documents(spark, EDGE_CASE_ROWS), items.limit(0)).collect() == []
