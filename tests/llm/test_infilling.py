"""Tests for fill-in-the-middle samples, using a regex-based reference and round-trip checks."""

import random
import re
from collections import Counter
from hashlib import sha256

import numpy as np
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from candlemill.llm import queries
from candlemill.llm.infilling import InfillingConfig, fill_in_middle, restore_text
from candlemill.llm.skip_list import SkipList
from tests.llm.samples import (
    EDGE_CASE_ROWS,
    count_occurrences,
    documents,
    get_executed_plan,
)


def sha256_hex(text):
    return sha256(text.encode()).hexdigest()


def reference_infilling_sample(doc_id, text, seed=42, percent=50):
    text = text or ""
    units = re.findall(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+", text)
    digest = sha256_hex(f"{seed}:{'' if doc_id is None else doc_id}")
    draws = [int(digest[start : start + 8], 16) for start in range(0, 32, 8)]
    if not text or re.search("<[PSM]>", text) or draws[2] % 100 >= percent:
        return doc_id, len(units), "plain", None, None, text
    mid_start, mid_end = sorted(draw % (len(units) + 1) for draw in draws[:2])
    prefix, middle, suffix = map(
        "".join, (units[:mid_start], units[mid_start:mid_end], units[mid_end:])
    )
    context = [f"<P>{prefix}", f"<S>{suffix}"]
    form, context = ("spm", context[::-1]) if draws[3] % 100 < 80 else ("psm", context)
    return (
        doc_id,
        len(units),
        form,
        len(prefix),
        len(middle),
        f"{''.join(context)}<M>{middle}",
    )


def make_edge_case_rows():
    rng = random.Random(5)
    fragments = [*"<>PSM \t\nä日😀\x00\xa0", "<P", "M>", "word"]
    rows = [
        (n, "".join(rng.choices(fragments, k=rng.randint(0, 25))))
        for n in range(-50, 500)
    ]
    return [*rows, *EDGE_CASE_ROWS, (2**62, "the <M> mark")]


@given(st.lists(st.integers(1, 50), max_size=700))
def test_skip_list_offsets_match_prefix_sums(widths):
    skip_list = SkipList.of(np.array(widths, np.int64))
    offsets = skip_list.code_points_before(np.arange(len(widths) + 1))
    assert offsets.tolist() == np.cumsum([0, *widths]).tolist()


def test_each_skip_list_level_spans_full_text_with_fewer_links():
    levels = SkipList.of(np.full(100_000, 3)).lanes
    assert {(level.units[:-1].sum(), level.code_points.sum()) for level in levels} == {
        (1e5, 3e5)
    }
    assert 5 <= len(levels) <= 8 and len(levels[-1].units) <= 8


def test_edge_case_rows_match_reference(spark, at_both_scales):
    rows = make_edge_case_rows()
    expected = Counter(reference_infilling_sample(*row) for row in rows)
    assert {sample[2] for sample in expected} == {"plain", "psm", "spm"}
    assert count_occurrences(fill_in_middle(documents(spark, rows))) == expected


def test_samples_round_trip_to_original_text(spark):
    rows = make_edge_case_rows()
    samples = fill_in_middle(
        documents(spark, rows), InfillingConfig(seed=7, percent=100)
    )
    assert count_occurrences(samples) == Counter(
        reference_infilling_sample(*row, seed=7, percent=100) for row in rows
    )
    restored = count_occurrences(
        samples, "doc_id", restore_text(F.col("text"), F.col("form"))
    )
    assert restored == Counter((doc_id, text or "") for doc_id, text in rows)


def test_stored_documents_match_reference(spark, data_folder, stored_texts):
    samples = [
        (reference_infilling_sample(doc_id, text), text)
        for doc_id, text in stored_texts
    ]
    expected = Counter(
        (*metadata, sha256_hex(sample), sha256_hex(text))
        for (*metadata, sample), text in samples
    )
    assert count_occurrences(queries.infilling_samples(spark, data_folder)) == expected


def test_plan_has_no_shuffle_and_empty_input_returns_no_rows(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert "Exchange" not in get_executed_plan(fill_in_middle(docs))
    assert fill_in_middle(docs).collect() == []
