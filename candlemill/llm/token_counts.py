"""Count tokens per document without building token id sequences.

BPE merges run once per distinct pre-token in the corpus, and only the piece count is kept. That
table is joined to each document's pre-token frequencies. The join is split by frequency to handle
skew: a bounded number of the most frequent pre-tokens, which are the hot keys and cover nearly all
rows, use a map-side lookup, and the long tail uses a shuffle join.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlemill.llm.batches import BATCH_BYTES, Batches, map_batches, map_texts
from candlemill.llm.columns import doc_id, sanitize_text
from candlemill.llm.flat import to_list_array, parent_indices
from candlemill.llm.pretokens import PreTokenizer
from candlemill.llm.vocabulary import Vocabulary
from candlemill.plans.scratch import materialize

_MAX_FREQUENT_PRE_TOKEN_BYTES = 64
_COUNT_BUFFER_BYTES = 32 << 20


def count_tokens(
    docs: DataFrame, vocabulary: Vocabulary, frequent: int = 300_000
) -> DataFrame:
    """Return `doc_id`, `n_bytes` and `n_tokens` per row. Both counts are 0 for null or empty text.

    No tokens are added or truncated, and a special token's string counts as one token. `frequent`
    caps the number of pre-tokens sent to every task and does not affect the result.

    Texts of any length are counted in full, duplicate rows are preserved, other columns are not
    read, and empty input returns an empty result.
    """
    texts = docs.select(doc_id(), sanitize_text())
    piece_counts = materialize(pieces_per_pre_token(texts, vocabulary))
    eligible = piece_counts.where(
        F.octet_length("pre_token") <= _MAX_FREQUENT_PRE_TOKEN_BYTES
    )
    head = _most_frequent(eligible, frequent).select("pre_token", "n_pieces").toArrow()

    schema = """
        doc_id long, text_hash long, n_bytes long, counted long,
        rare array<struct<pre_token: string, times: int>>
    """
    count_fn = partial(
        _count_frequent, splitter=vocabulary.splitter, head=head.combine_chunks()
    )
    hashed_texts = texts.withColumn("text_hash", F.xxhash64("text"))
    partial_counts = map_texts(hashed_texts, count_fn, schema, BATCH_BYTES)

    # Keep row-level counts on the first exploded entry only. A row with no rare pre-tokens gets a
    # placeholder join key that never matches, since no pre-token has a digit followed by a space.
    key_cols = ["doc_id", "text_hash"]
    is_first_entry = F.coalesce(F.col("pos") == 0, F.lit(True))
    exploded = partial_counts.select("*", F.posexplode_outer("rare")).select(
        *key_cols,
        F.coalesce("col.pre_token", F.concat_ws(" ", F.lit("0"), *key_cols)).alias(
            "pre_token"
        ),
        "col.times",
        F.when(is_first_entry, F.col("n_bytes")).alias("n_bytes"),
        F.when(is_first_entry, F.col("counted")).alias("counted"),
    )
    rare_token_count = F.zeroifnull(F.sum(F.col("times") * F.col("n_pieces")))
    totals = (
        exploded.join(piece_counts.drop("times"), "pre_token", "left")
        .groupBy(*key_cols)
        .agg(
            F.max("n_bytes").alias("n_bytes"),
            F.count("n_bytes").alias("copies"),
            (F.sum("counted") + rare_token_count).alias("total"),
        )
    )
    return totals.withColumn("copy", F.explode(F.sequence(F.lit(1), "copies"))).select(
        "doc_id", "n_bytes", F.expr("total div copies").alias("n_tokens")
    )


def pieces_per_pre_token(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Return each distinct `pre_token` with its corpus frequency (`times`) and `n_pieces`."""
    count_fn = partial(_count_pre_tokens, splitter=vocabulary.splitter)
    partial_counts = map_batches(
        docs.select(sanitize_text()), count_fn, "text string, times long"
    )
    frequencies = partial_counts.groupBy("text").agg(F.sum("times").alias("times"))

    def count_pieces(pre_tokens: pa.Array) -> dict:
        return {
            "pre_token": pre_tokens,
            "n_pieces": vocabulary.merge(pre_tokens).value_lengths(),
        }

    return map_texts(
        frequencies, count_pieces, "pre_token string, times long, n_pieces long"
    )


def _most_frequent(piece_counts: DataFrame, limit: int) -> DataFrame:
    """Return up to `limit` of the most frequent pre-tokens, using a histogram to avoid a sort."""
    bucket = F.floor(8 * F.log2("times"))
    histogram = piece_counts.groupBy(bucket).count().collect()
    for bucket_id, n_rows in sorted(histogram, reverse=True):
        limit -= n_rows
        if limit < 0:
            return piece_counts.where(bucket > bucket_id)
    return piece_counts


def _count_pre_tokens(batches: Batches, splitter: PreTokenizer) -> Iterator[dict]:
    """Yield pre-token counts, pre-aggregated across batches in a bounded buffer."""

    def merge_counts(batch_counts: list[pa.StructArray]) -> dict:
        counts = pa.concat_arrays(batch_counts)
        encoded = counts.field("values").dictionary_encode()
        frequencies = np.bincount(encoded.indices, counts.field("counts")).astype(
            np.int64
        )
        return {"text": encoded.dictionary, "times": frequencies}

    buffer = []
    for batch in batches:
        buffer.append(splitter.split(batch["text"])[0].value_counts())
        if sum(counts.nbytes for counts in buffer) >= _COUNT_BUFFER_BYTES:
            yield merge_counts(buffer)
            buffer = []
    if buffer:
        yield merge_counts(buffer)


def _count_frequent(texts: pa.Array, splitter: PreTokenizer, head: pa.Table) -> dict:
    """For each text, count tokens from frequent pre-tokens and list rare pre-token frequencies."""
    pre_tokens, offsets = splitter.split(texts)
    head_idx = pc.index_in(pre_tokens, head["pre_token"].cast(pre_tokens.type))
    n_pieces = head["n_pieces"].take(head_idx).fill_null(0).to_numpy()
    text_idx = parent_indices(offsets)
    rare_idx = np.flatnonzero(n_pieces == 0)
    rare = pre_tokens.take(rare_idx).dictionary_encode()
    keys, counts = np.unique(
        text_idx[rare_idx] << 32 | rare.indices.to_numpy(), return_counts=True
    )
    entries = pa.StructArray.from_arrays(
        [rare.dictionary.take(keys & 0xFFFFFFFF), counts], ["pre_token", "times"]
    )
    return {
        "n_bytes": pc.binary_length(texts),
        "counted": np.bincount(text_idx, n_pieces, len(texts)).astype(np.int64),
        "rare": to_list_array(
            entries, np.searchsorted(keys >> 32, np.arange(len(texts) + 1))
        ),
    }
