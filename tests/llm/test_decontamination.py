"""Tests for decontamination against a dynamic programming edit distance reference."""

import random
import re
from collections import Counter

import pyarrow.parquet as pq
import pytest
from hypothesis import given
from hypothesis import strategies as st

from candlemill.llm import queries
from candlemill.llm.decontamination import (
    MatchConfig,
    best_match,
    contamination,
    drop_contaminated,
    find_leaks,
)
from tests.llm.samples import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_ROWS,
    count_occurrences,
    documents,
    replace_words,
    make_random_text,
)

ITEM_SCHEMA = "item_id long, text string"


def reference_edit_distance(pattern, text):
    row = [0] * (len(text) + 1)
    for pattern_symbol in pattern:
        prev_row, row = row, [row[0] + 1]
        for i, symbol in enumerate(text):
            row.append(
                min(
                    prev_row[i] + (symbol != pattern_symbol),
                    prev_row[i + 1] + 1,
                    row[-1] + 1,
                )
            )
    return min(row), row.index(min(row))


def tokenize_words(text):
    return re.findall(r"[^\W_]+", text.lower())


@given(st.text("abc", min_size=1, max_size=80), st.text("abc", max_size=100))
def test_bit_vector_edit_distance_matches_reference(pattern, text):
    assert best_match(pattern, text) == reference_edit_distance(pattern, text)


@pytest.mark.parametrize("block_bytes", [1 << 20, 250])
def test_finds_all_matches_within_max_edit_distance(spark, block_bytes):
    rng = random.Random(3)
    items = [rng.choices("abc", k=length) for length in range(1, 23)]
    texts = [rng.choices("abc", k=rng.randint(0, 120)) for _ in range(60)]
    matches = [
        (doc_id, item_id, *reference_edit_distance(item, text), len(item))
        for doc_id, text in enumerate(texts)
        for item_id, item in enumerate(items)
    ]
    expected = Counter(match for match in matches if match[2] <= match[4] // 5)
    leaks = find_leaks(
        documents(spark, list(enumerate(map(" ".join, texts)))),
        spark.createDataFrame(list(enumerate(map(" ".join, items))), ITEM_SCHEMA),
        MatchConfig(block_bytes=block_bytes),
    )
    assert len(expected) > 20 and count_occurrences(leaks) == expected


def test_detects_edited_items_and_keeps_edge_case_rows(spark, at_both_scales):
    item = make_random_text(20, "item")
    item_rows = [
        (2, item),
        (1, item),
        (1, item),
        (3, None),
        (4, "?!"),
        (None, make_random_text(9, "unnamed")),
    ]
    items = spark.createDataFrame(item_rows, ITEM_SCHEMA)
    contaminated = [
        (
            1,
            f"{make_random_text(9, 1)} “{item.upper().replace(' ', ',\n')}” {make_random_text(9, 2)}",
        ),
        (9004, replace_words(item, 4, 1)),
        (None, make_random_text(9, "unnamed")),
    ]
    clean = [(3, replace_words(item, 5, 1)), *EDGE_CASE_ROWS]
    docs = documents(spark, contaminated + clean)
    assert count_occurrences(contamination(docs, items)) == Counter(
        [(1, True, 2, 1, 0, 20), (9004, True, 2, 1, 4, 20), (None, True, 1, None, 0, 9)]
        + [(doc_id, False, 0, None, None, None) for doc_id, _ in clean]
    )
    assert count_occurrences(drop_contaminated(docs, items)) == Counter(
        (*row, *CONFLICTING_COLUMNS) for row in clean
    )


def test_detects_short_items_and_items_without_spaces(spark):
    question = "What is the capital city of France?"
    problem = "小明有5个苹果，吃了2个，还剩几个？"
    items = spark.createDataFrame(
        [(1, question), (2, problem), (3, "Eureka")], ITEM_SCHEMA
    )
    texts = [
        question,
        f"练习𠀀{problem}答",
        problem.replace("苹果", "梨"),
        "eureka!",
        "eurekas 小明",
    ]
    leaks = find_leaks(documents(spark, list(enumerate(texts))), items)
    expected = [(0, 1, 0, 7), (1, 2, 0, 15), (2, 2, 2, 15), (3, 3, 0, 1)]
    assert count_occurrences(
        leaks, "doc_id", "item_id", "distance", "item_words"
    ) == Counter(expected)


def test_stored_documents_match_reference(spark, data_folder, stored_texts):
    items = pq.read_table(f"{data_folder}/benchmark.parquet").to_pylist()
    items, expected = [
        (item["item_id"], tokenize_words(item["text"])) for item in items
    ], Counter()
    for doc_id, text in stored_texts:
        words = tokenize_words(text)
        word_set = set(words)
        # Prune candidates: each item word missing from the text costs at least one edit.
        candidates = [
            (n, item)
            for n, item in items
            if 5 * sum(w not in word_set for w in item) <= len(item)
        ]
        matches = [
            (reference_edit_distance(item, words)[0], item_id, len(item))
            for item_id, item in candidates
        ]
        matches = [match for match in matches if match[0] <= match[2] // 5]
        distance, item_id, length = min(matches, default=[None] * 3)
        expected[doc_id, bool(matches), len(matches), item_id, distance, length] += 1
    assert any(row[1] for row in expected)
    assert (
        count_occurrences(queries.benchmark_contamination(spark, data_folder))
        == expected
    )


def test_empty_inputs_have_no_contamination(spark):
    items = spark.createDataFrame([(1, make_random_text(20, 1))], ITEM_SCHEMA)
    assert contamination(documents(spark, []), items).collect() == []
    assert drop_contaminated(
        documents(spark, EDGE_CASE_ROWS), items.limit(0)
    ).count() == len(EDGE_CASE_ROWS)
