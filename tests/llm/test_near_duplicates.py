"""Test the Jaccard similarity join against a brute-force pairwise comparison."""

from collections import Counter
from itertools import combinations

import pytest

from candlemill.llm import near_duplicates, queries
from candlemill.llm.minhash import Banding
from candlemill.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    cluster_near_duplicates,
)
from tests.llm.samples import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_ROWS,
    count_occurrences,
    documents,
    replace_words,
    make_random_text,
)


def reference_duplicate_clusters(rows):
    doc_words = [(text or "").lower().encode().split() for _, text in rows]
    shingles = [
        {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))}
        for words in doc_words
    ]
    clusters = [{index} for index in range(len(rows))]
    link_counts = Counter()
    for a, b in combinations(range(len(rows)), 2):
        sizes = sorted([len(shingles[a]), len(shingles[b])])
        if 5 * sizes[0] >= 4 * sizes[1] and 9 * len(
            shingles[a] & shingles[b]
        ) >= 4 * sum(sizes):
            link_counts.update([a, b])
            for member in (merged := clusters[a] | clusters[b]):
                clusters[member] = merged
    doc_ids = [{rows[member][0] for member in cluster} - {None} for cluster in clusters]
    return Counter(
        (row[0], min(doc_ids[i], default=None), link_counts[i])
        for i, row in enumerate(rows)
    )


def test_chooses_most_selective_banding_that_meets_target_recall():
    banding = Banding.for_recall(0.8, 0.9999, 192)
    assert banding == Banding(bands=31, rows=6)
    assert Banding(30, 6).recall_at(0.8) < 0.9999 <= banding.recall_at(0.8)
    with pytest.raises(ValueError):
        Banding.for_recall(0.1, 0.9999, 8)


def test_jaccard_join_query_matches_reference(spark, data_folder, stored_texts):
    assert count_occurrences(
        queries.jaccard_join(spark, data_folder)
    ) == reference_duplicate_clusters(stored_texts)


def test_cluster_spanning_many_tiles_counts_each_link_once(spark):
    base = make_random_text(200, "group")
    chain = [make_random_text(150, "chain")]
    for step in range(6):
        chain.append(replace_words(chain[-1], 2, step))
    boundary_words = make_random_text(54, "border").split()
    at_threshold = [" ".join(boundary_words[:n]) for n in (54, 44, 35)]
    texts = [replace_words(base, n % 5, n) for n in range(90)] + chain + at_threshold
    texts += [base.upper(), "two words", "Two  words", "two other"]
    rows = [*enumerate(texts), *EDGE_CASE_ROWS]
    actual = count_occurrences(
        cluster_near_duplicates(documents(spark, rows), SimilarityConfig(block_texts=8))
    )
    assert actual == reference_duplicate_clusters(rows)
    assert {(97, 97, 1), (98, 97, 1), (99, 99, 0)} <= actual.keys()


def test_dedup_keeps_one_row_per_cluster_and_preserves_columns(spark, as_if_huge):
    text = make_random_text(100, 1)
    other_text = make_random_text(100, 2)
    rows = [
        (7, text),
        (3, replace_words(text, 1, 1)),
        (None, text),
        (5, other_text),
        (5, other_text),
    ]
    rows += [(None, "alone"), (None, "twice"), (None, "twice"), (9, None), (8, "")]
    deduplicated = drop_near_duplicates(documents(spark, rows))
    expected = [rows[1], rows[3], (None, "alone"), (None, "twice"), (8, "")]
    assert count_occurrences(deduplicated) == Counter(
        (*row, *CONFLICTING_COLUMNS) for row in expected
    )


def test_dedup_preserves_links_between_large_clusters_and_to_outliers(spark):
    base = make_random_text(200, "crowd")
    chain = [base]
    for step in range(5):
        chain.append(replace_words(chain[-1], 3, step))
    linked_texts = [
        replace_words(text, 1, 100 + n) for text in (base, chain[-1]) for n in range(40)
    ]
    unrelated_texts = [
        replace_words(make_random_text(200, "apart"), 1, n) for n in range(30)
    ]
    outliers = [replace_words(base, 4 + n % 4, 200 + n) for n in range(30)]
    rows = list(enumerate(linked_texts + unrelated_texts + outliers + chain[1:-1]))
    cluster_ids = {
        cluster_id for _, cluster_id, _ in reference_duplicate_clusters(rows)
    }
    assert cluster_ids & set(range(110)) == {0, 80} and 2 < len(cluster_ids) < 2 + len(
        outliers
    )
    deduplicated = drop_near_duplicates(
        documents(spark, rows), SimilarityConfig(block_texts=8)
    )
    assert count_occurrences(deduplicated, "doc_id") == Counter(
        (doc_id,) for doc_id in cluster_ids
    )


@pytest.fixture
def seats(monkeypatch):
    """Return a list that records the number of texts passed to `_in_tiles` in each round."""
    original_in_tiles = near_duplicates._in_tiles
    counts = []

    def in_tiles_spy(assignments):
        counts.append(assignments.count())
        return original_in_tiles(assignments)

    monkeypatch.setattr(near_duplicates, "_in_tiles", in_tiles_spy)
    return counts


def test_large_cluster_dedup_scales_linearly(spark, seats):
    base = make_random_text(200, "form letter")
    rows = [(n, replace_words(base, 1, n)) for n in range(600)]
    deduplicated = drop_near_duplicates(
        documents(spark, rows), SimilarityConfig(block_texts=8)
    )
    assert count_occurrences(deduplicated, "doc_id") == Counter([(0,)])
    assert sum(seats) < 3 * len(rows)


def test_large_cluster_link_counting_scales_linearly(spark, seats):
    base = make_random_text(200, "form letter")
    rows = [(n, replace_words(base, 1 + n % 2, n % 7_900)) for n in range(8_000)]
    clusters = cluster_near_duplicates(documents(spark, rows))
    assert count_occurrences(clusters, "class_id", "n_links") == {
        (0, len(rows) - 1): len(rows)
    }
    assert sum(seats) < 2.1 * len(rows)


def test_empty_table_yields_no_clusters(spark):
    assert cluster_near_duplicates(documents(spark, [])).collect() == []
