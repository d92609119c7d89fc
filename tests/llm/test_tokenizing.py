"""Test encoding, decoding and token counts against the `tokenizers` package."""

import json
import os
import random
import string
from collections import Counter
from hashlib import sha256
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from candlemill.llm import bpe, queries
from candlemill.llm.queries import BYTE_TOKENIZER, WORD_TOKENIZER
from candlemill.llm.token_counts import count_tokens
from candlemill.llm.vocabulary import Vocabulary
from tests.llm.samples import EDGE_CASE_ROWS, count_occurrences, documents

EDGE_CASE_STRINGS = [
    *"' 's 't 're 've 'm 'll 'd 'S l aaa 1 ٣ ½ . ! ß İ Σ é é ́ Å ᄀ ᅡ 😀".split(),
    *" \n\t\x1c\x85  　",
    "<|endoftext|>",
    "<|ENDOFTEXT|>",
    "<|startoftext|>",
    "<|endof",
    "text|>",
]
TEXTS = st.lists(
    st.sampled_from(EDGE_CASE_STRINGS) | st.text(max_size=3), max_size=14
).map("".join)


@pytest.fixture(scope="module")
def both(tokenizer_folder):
    """Map each tokenizer file name to its `Vocabulary` and reference `Tokenizer`."""
    loaded = {}
    for name in (BYTE_TOKENIZER, WORD_TOKENIZER):
        path = os.path.join(tokenizer_folder, name)
        loaded[name] = Vocabulary.load(path), Tokenizer.from_file(path)
    return loaded


def encode_text(tokenizer, text):
    return tokenizer.encode(text or "", add_special_tokens=False).ids


def serialize_token_ids(ids):
    return np.array(ids, "<u4").tobytes()


@pytest.mark.parametrize("name", [BYTE_TOKENIZER, WORD_TOKENIZER])
@settings(max_examples=200, deadline=None, derandomize=True)
@given(texts=st.lists(TEXTS, min_size=1, max_size=6))
def test_splitting_and_merging_match_reference(both, name, texts):
    vocabulary, tokenizer = both[name]
    pre_tokens, offsets = vocabulary.splitter.split(pa.array(texts))
    ids = vocabulary.merge(pre_tokens)
    for text, start, stop in zip(texts, offsets, offsets[1:]):
        assert ids[start:stop].flatten().to_pylist() == encode_text(tokenizer, text)


@pytest.mark.parametrize("name", [BYTE_TOKENIZER, WORD_TOKENIZER])
def test_long_random_pre_tokens_merge_in_few_rounds(both, name, monkeypatch):
    (vocabulary, tokenizer), rng = both[name], random.Random(1)
    alphabets = [string.ascii_lowercase, "日本語のテキストéñ", "-=*#._~"]
    words = ["".join(rng.choices(letters, k=200_000)) for letters in alphabets]
    rounds, original_ranks = [], Vocabulary._ranks
    monkeypatch.setattr(
        Vocabulary, "_ranks", lambda *args: rounds.append(1) or original_ranks(*args)
    )
    assert vocabulary.merge(pa.array(words)).to_pylist() == [
        encode_text(tokenizer, w) for w in words
    ]
    assert len(rounds) < 400


def test_bpe_round_trip_query_matches_reference(spark, data_folder, stored_texts, both):
    tokenizer = both[BYTE_TOKENIZER][1]
    expected = Counter()
    for doc_id, text in stored_texts:
        ids = encode_text(tokenizer, text)
        decoded = tokenizer.decode(ids, skip_special_tokens=False).encode()
        digests = (
            sha256(serialize_token_ids(ids)).hexdigest(),
            sha256(decoded).hexdigest(),
        )
        expected[doc_id, len(ids), *digests] += 1
    assert count_occurrences(queries.bpe_round_trip(spark, data_folder)) == expected


def test_round_trip_preserves_edge_case_rows(spark, both, configure):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "1"})
    vocabulary, tokenizer = both[BYTE_TOKENIZER]
    encoded = bpe.encode(documents(spark, EDGE_CASE_ROWS), vocabulary)
    expected = Counter(
        (doc_id, serialize_token_ids(encode_text(tokenizer, text)))
        for doc_id, text in EDGE_CASE_ROWS
    )
    assert count_occurrences(encoded, "doc_id", "ids") == expected
    assert count_occurrences(bpe.decode(encoded, vocabulary)) == Counter(
        (i, text or "") for i, text in EDGE_CASE_ROWS
    )


def test_decoding_replaces_invalid_utf8_and_skips_unknown_ids(spark, both):
    vocabulary, tokenizer = both[BYTE_TOKENIZER]
    ids = [*encode_text(tokenizer, "a😀")[:-1], 99_999, *encode_text(tokenizer, " b")]
    rows = [(1, serialize_token_ids(ids) + b"\1"), (2, None)]
    encoded = spark.createDataFrame(rows, "doc_id long, ids binary")
    assert count_occurrences(bpe.decode(encoded, vocabulary)) == Counter(
        [(1, tokenizer.decode(ids)), (2, "")]
    )
    with pytest.raises(ValueError):
        bpe.decode(encoded, both[WORD_TOKENIZER][0])


def test_token_counts_query_matches_reference(spark, data_folder, stored_texts, both):
    counts = [
        (i, text, len(encode_text(both[WORD_TOKENIZER][1], text)))
        for i, text in stored_texts
    ]
    expected = Counter((i, len(text.encode()), n, n > 2048) for i, text, n in counts)
    assert count_occurrences(queries.token_counts(spark, data_folder)) == expected


@pytest.mark.parametrize(
    ("name", "frequent"), [(WORD_TOKENIZER, 300), (BYTE_TOKENIZER, 0)]
)
def test_counts_do_not_depend_on_which_pre_tokens_are_shuffled(
    spark, both, name, frequent
):
    vocabulary, tokenizer = both[name]
    assert count_occurrences(
        count_tokens(documents(spark, EDGE_CASE_ROWS), vocabulary, frequent)
    ) == Counter(
        (i, len((text or "").encode()), len(encode_text(tokenizer, text)))
        for i, text in EDGE_CASE_ROWS
    )


@pytest.mark.parametrize("operator", [bpe.round_trip, count_tokens])
def test_empty_table_yields_no_tokens(spark, both, operator):
    assert operator(documents(spark, []), both[BYTE_TOKENIZER][0]).collect() == []


def test_unsupported_tokenizer_config_raises_value_error(tokenizer_folder, tmp_path):
    config = json.loads(
        Path(tokenizer_folder, BYTE_TOKENIZER).read_text(encoding="utf-8")
    )
    (tmp_path / "other.json").write_text(
        json.dumps(config | {"normalizer": {"type": "NFKC"}})
    )
    with pytest.raises(ValueError, match="unsupported"):
        Vocabulary.load(tmp_path / "other.json")
