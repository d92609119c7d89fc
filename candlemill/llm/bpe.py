"""Byte-pair encoding and decoding of documents, without a shuffle.

Token ids are packed into one binary value as little-endian unsigned 32-bit integers. Training data
loaders memory-map this layout, and Spark transfers it as a single value.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlemill.llm.batches import BATCH_BYTES, map_texts
from candlemill.llm.columns import doc_id, sanitize_text
from candlemill.llm.flat import Texts
from candlemill.llm.vocabulary import Vocabulary

_ENCODED_SCHEMA = "doc_id long, n_tokens long, ids binary"
_CACHE_BYTES = 8 << 20


def encode(docs_df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Tokenize each row into `doc_id`, `n_tokens` and packed `ids`. Null or empty text has no ids.

    No tokens are added, truncated or padded. A special token's string is encoded as that token.
    Texts of any length are encoded in full, duplicate rows are preserved, other columns are not
    read, and empty input produces an empty result.
    """
    texts_df = docs_df.select(doc_id(), sanitize_text())
    return map_texts(texts_df, _Encoder(vocabulary), _ENCODED_SCHEMA, BATCH_BYTES)


def decode(encoded_df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Return `doc_id` and the `text` decoded from each row's packed `ids` (empty for null `ids`).

    Unknown ids and a truncated trailing id are skipped.
    """
    _require_lossless(vocabulary)
    ids = F.coalesce("ids", F.lit(b""))
    aligned_ids = F.substring(ids, 1, F.length(ids) - F.length(ids) % 4)
    ids_df = encoded_df.select(doc_id(), aligned_ids.alias("text"))
    return map_texts(
        ids_df, lambda ids: _decode(ids, vocabulary), "doc_id long, text string"
    )


def round_trip(docs_df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Encode and decode in one pass, returning the `encode` columns and the decoded `text`."""
    _require_lossless(vocabulary)
    encoder = _Encoder(vocabulary)

    def encode_and_decode(texts: pa.Array) -> dict:
        encoded = encoder(texts)
        return encoded | _decode(encoded["ids"], vocabulary)

    texts_df = docs_df.select(doc_id(), sanitize_text())
    return map_texts(
        texts_df, encode_and_decode, f"{_ENCODED_SCHEMA}, text string", BATCH_BYTES
    )


class _Encoder:
    """Encodes a task's batches, applying BPE merges only to pre-tokens that are not cached."""

    def __init__(self, vocabulary: Vocabulary) -> None:
        self.vocabulary = vocabulary
        self.known = pa.array([], pa.large_string())
        self.known_ids = pa.array([], pa.list_(pa.int32()))

    def __call__(self, texts: pa.Array) -> dict:
        pre_tokens, offsets = self.vocabulary.splitter.split(texts)
        # Dictionary entries are ordered by first appearance, so uncached pre-tokens come last.
        dict_encoded = pa.concat_arrays([self.known, pre_tokens]).dictionary_encode()
        new_ids = self.vocabulary.merge(dict_encoded.dictionary[len(self.known) :])
        all_ids = pa.concat_arrays([self.known_ids, new_ids])
        ids = all_ids.take(dict_encoded.indices[len(self.known) :])

        byte_offsets = Texts.of(dict_encoded.dictionary).offsets
        n_cached = (
            np.searchsorted(
                byte_offsets + 16 * np.arange(len(byte_offsets)), _CACHE_BYTES
            )
            - 1
        )
        self.known, self.known_ids = (
            dict_encoded.dictionary[:n_cached],
            all_ids[:n_cached],
        )

        offsets = ids.offsets.to_numpy()[offsets].astype(np.int64)
        packed_ids = Texts(
            ids.values.to_numpy().astype("<u4").view(np.uint8), 4 * offsets
        )
        return {
            "n_tokens": np.diff(offsets),
            "ids": packed_ids.strings().view(pa.large_binary()),
        }


def _decode(packed_ids: pa.Array, vocabulary: Vocabulary) -> dict:
    flat_ids = Texts.of(packed_ids)
    return {"text": vocabulary.spell(flat_ids.data.view("<u4"), flat_ids.offsets // 4)}


def _require_lossless(vocabulary: Vocabulary) -> None:
    if not vocabulary.splitter.lossless:
        raise ValueError(
            "this vocabulary drops case and white space, so it cannot decode"
        )
