"""Test sequence packing against item-by-item bin packing and reference token ids."""

import math
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from candlemill.llm import queries
from candlemill.llm.bins import plan_bin_assignments
from candlemill.llm.bpe import encode
from candlemill.llm.packing import assemble_sequences, split_into_pieces, pack_pieces
from tests.llm.samples import (
    EDGE_CASE_ROWS,
    count_occurrences,
    documents,
    make_random_text,
)


@pytest.fixture(scope="module")
def ids_of(tokenizer_folder):
    tokenizer = Tokenizer.from_file(f"{tokenizer_folder}/{queries.WORD_TOKENIZER}")
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return lambda text: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]


def reference_bin_fills(lengths, capacity):
    """Return the sorted bin fill levels after packing items one at a time."""
    large_items = sorted(n for n in lengths if 3 * n > capacity)
    fills = []
    while large_items:
        fills.append(large_items.pop())
        if candidates := [n for n in large_items if fills[-1] + n <= capacity]:
            fills[-1] += large_items.pop(len(candidates) - 1)
    for length in sorted((n for n in lengths if 3 * n <= capacity), reverse=True):
        best_fit = max((fill for fill in fills if fill + length <= capacity), default=0)
        if best_fit:
            fills.remove(best_fit)
        fills.append(best_fit + length)
    return sorted(fills)


def compute_bin_fills(placements):
    """Return sorted bin fill levels from (bin, offset, length) tuples, asserting there are no gaps."""
    fills = defaultdict(int)
    for bin_id, offset, length in sorted(placements):
        assert offset == fills[bin_id]
        fills[bin_id] += length
    assert list(fills) == list(range(len(fills)))
    return sorted(fills.values())


def get_placements(packed):
    return count_occurrences(packed, "sequence_id", "offset", "length").elements()


def reference_chunks(rows, encode_text, capacity):
    for doc_id, text in rows:
        ids = np.array(encode_text(text), "<u4")
        for chunk_index, start in enumerate(range(0, len(ids), capacity)):
            chunk = ids[start : start + capacity]
            yield doc_id, chunk_index, start, len(chunk), chunk.tobytes()


@given(st.dictionaries(st.integers(1, 30), st.integers(1, 25)))
def test_bin_plan_matches_item_by_item_packing(histogram):
    placements, ranks = [], defaultdict(list)
    for (
        length,
        first_rank,
        stop_rank,
        first_bin,
        per_bin,
        offset,
    ) in plan_bin_assignments(histogram, 30):
        ranks[length] += range(first_rank, stop_rank)
        for bin_index, slot in (
            divmod(n, per_bin) for n in range(stop_rank - first_rank)
        ):
            placements.append((first_bin + bin_index, offset + slot * length, length))
    assert ranks == {length: list(range(count)) for length, count in histogram.items()}
    assert compute_bin_fills(placements) == reference_bin_fills(
        list(Counter(histogram).elements()), 30
    )


def test_bin_plan_for_trillions_of_items_is_compact_and_near_optimal():
    rng = random.Random(2)
    histogram = {n: rng.randint(1, 10**12 // n) for n in range(1, 4097)}
    plan = plan_bin_assignments(histogram, 4096)
    n_bins = max(
        run.first_bin + (run.stop_rank - run.first_rank) // run.per_bin for run in plan
    )
    assert len(plan) < 10 * 4096
    assert n_bins * 4096 < 1.001 * sum(
        length * count for length, count in histogram.items()
    )


@pytest.mark.parametrize("task_rows", [1000, 7])
def test_packing_skewed_lengths_matches_reference(spark, at_both_scales, task_rows):
    rng = random.Random(4)
    lengths = [rng.randint(1, 50) for _ in range(200)] + [13] * 400
    packed = pack_pieces(
        spark.createDataFrame([(n,) for n in lengths], "length int"), 50, task_rows
    )
    assert compute_bin_fills(get_placements(packed)) == reference_bin_fills(lengths, 50)


def test_identical_rows_are_ranked_across_multiple_partitions(spark, configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    packed = pack_pieces(spark.range(3000).select(F.lit(13).alias("length")), 50)
    assert max(count_occurrences(packed.select(F.spark_partition_id())).values()) < 1000


def test_columns_are_preserved_and_invalid_lengths_get_null_placements(spark):
    conflicting_columns = [
        "row",
        "id",
        "rank",
        "share",
        "place",
        "per_bin",
        "offset",
        "sequence_id",
    ]
    df = spark.createDataFrame([(None,), (0,), (9,), (8,)], "length long")
    packed = pack_pieces(
        df.withColumns({name: F.lit(name) for name in conflicting_columns}), 8
    )
    placements = {None: (None, None), 0: (None, None), 9: (None, None), 8: (0, 0)}
    assert count_occurrences(packed) == Counter(
        (n, *conflicting_columns[:-2], *placement)
        for n, placement in placements.items()
    )


def test_sequences_preserve_all_token_ids_for_edge_cases(
    spark, tokenizer_folder, ids_of
):
    rows = (
        EDGE_CASE_ROWS
        + [(n, make_random_text(n, n)) for n in range(60)]
        + [(70, "a " * 127), (71, "a " * 128)]
    )
    vocabulary = queries.installed_vocabulary(queries.WORD_TOKENIZER, tokenizer_folder)
    packed = pack_pieces(
        split_into_pieces(encode(documents(spark, rows), vocabulary), 128, 1), 128
    )
    expected = Counter(reference_chunks(rows, ids_of, 128))
    assert count_occurrences(packed.drop("sequence_id", "offset")) == expected

    unpacked = Counter()
    for _, ids, doc_ids, offsets in assemble_sequences(packed).collect():
        assert len(ids) <= 4 * 128
        parts = np.split(np.frombuffer(ids, "<u4"), offsets[1:])
        unpacked.update(
            (doc_id, part.tobytes()) for doc_id, part in zip(doc_ids, parts)
        )
    assert unpacked == Counter((chunk[0], chunk[-1]) for chunk in expected.elements())


def test_packed_sequences_query_matches_reference_and_is_near_optimal(
    spark, data_folder, stored_texts, ids_of
):
    packed = queries.packed_sequences(spark, data_folder)
    chunks = reference_chunks(stored_texts, ids_of, 4096)
    expected = [(*metadata, zlib.crc32(ids)) for *metadata, ids in chunks]
    assert count_occurrences(packed.drop("sequence_id", "offset")) == Counter(expected)
    fills = compute_bin_fills(get_placements(packed))
    assert fills == reference_bin_fills([chunk[3] for chunk in expected], 4096)
    assert len(fills) <= math.ceil(1.01 * sum(fills) / 4096)


def test_empty_table_yields_no_sequences(spark):
    encoded = spark.createDataFrame([], "doc_id long, ids binary")
    assert (
        assemble_sequences(pack_pieces(split_into_pieces(encoded, 8, 1), 8)).collect()
        == []
    )
