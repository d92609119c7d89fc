"""Exact substring deduplication across a corpus, using super-k-mer partitioning.

The minimiser of a window of words is its n-gram with the smallest hash, so equal windows have
equal minimisers. Consecutive windows with the same minimiser form a run, which is shuffled to the
minimiser's bucket as one packed string. Each bucket sorts and counts its windows as strings:
hashes are used only for partitioning, never to test equality.

Minimisers are counted first, for two reasons. A run whose minimiser occurs only once cannot
contain a duplicate, so it is pruned before the bucket shuffle. A skewed minimiser is salted across
several buckets, each of which emits one partial count per distinct window for a final aggregation.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from candlemill.llm.batches import Batches, map_batches, map_texts, rebatch_by_key
from candlemill.llm.columns import doc_id, sanitize_text, split_words
from candlemill.llm.flat import (
    Texts,
    ngram_hashes,
    to_list_array,
    lengths_to_offsets,
    parent_indices,
    ranges,
)
from candlemill.plans.scratch import materialize

_MAX_RUN_LENGTH = 256
_TEXT_KEY = ["id", "text_hash"]


def remove_repeated_passages(
    docs: DataFrame,
    window: int = 35,
    minimiser: int = 8,
    windows_per_bucket: int = 50_000,
) -> DataFrame:
    """Remove duplicate passages, returning `doc_id`, `n_words`, `n_removed` and `text` per row.

    A word is removed if it lies in a window of `window` words that also occurs elsewhere in the
    input, in the same document or another. All occurrences are removed, including the first. Words
    are split on ASCII whitespace and compared exactly, and the remaining words are joined with
    single spaces. A text shorter than a window keeps all its words, a null text becomes empty, and
    duplicate rows count as separate occurrences. Texts are never truncated, other columns are not
    read, and an empty table gives an empty result.

    The length of the `minimiser` and the number of windows per bucket do not change the result.
    """
    if min(window, minimiser, windows_per_bucket) < 1:
        raise ValueError("window, minimiser and bucket_windows must be at least 1")
    texts = docs.select(doc_id(), sanitize_text()).withColumns(
        {
            "id": F.coalesce("doc_id", F.xxhash64(F.lit(0), "text")),
            "text_hash": F.xxhash64("text"),
        }
    )
    words = split_words(F.col("text")).alias("words")
    runs = _find_candidate_runs(
        texts.drop("doc_id"), window, min(minimiser, window), windows_per_bucket
    )
    # Both joins read the same columns of the texts, so Spark reuses a single shuffle.
    candidates = texts.join(runs, _TEXT_KEY).dropDuplicates([*_TEXT_KEY, "doc_id"])
    duplicate_spans = _find_duplicate_spans(
        candidates.select(*_TEXT_KEY, "copies", "runs", words), window
    )
    return (
        texts.join(duplicate_spans, _TEXT_KEY, "left")
        .select("doc_id", words, "cuts")
        .select(
            "doc_id",
            F.size("words").cast("long").alias("n_words"),
            _remaining_words().alias("kept"),
        )
        .select(
            "doc_id",
            "n_words",
            (F.col("n_words") - F.size("kept")).alias("n_removed"),
            F.concat_ws(" ", "kept").alias("text"),
        )
    )


def _find_candidate_runs(
    texts: DataFrame, window: int, minimiser: int, windows_per_bucket: int
) -> DataFrame:
    """Return each text's number of `copies` with the same id, and `runs` that may be duplicated."""
    schema = """
        id long, text_hash long,
        minimiser array<long>, start array<int>, n_windows array<short>, recurs array<boolean>
    """
    find_runs = partial(_find_runs, window=window, minimiser=minimiser)
    run_arrays = materialize(map_texts(texts, find_runs, schema))
    runs = run_arrays.select(
        *_TEXT_KEY, F.inline(F.arrays_zip(*run_arrays.drop(*_TEXT_KEY).columns))
    )
    repeated_minimisers = materialize(
        runs.groupBy("minimiser")
        .agg(
            F.sum(1 + F.col("recurs").cast("int")).alias("places"),
            F.ceil(F.sum("n_windows") / windows_per_bucket).alias("buckets"),
        )
        .where(F.col("places") > 1)
        .drop("places")
    )
    salt = F.pmod(F.xxhash64(*_TEXT_KEY, "start"), F.col("buckets"))
    run = F.struct(
        F.xxhash64("minimiser", salt).alias("bucket"),
        (F.col("buckets") > 1).alias("is_split"),
        "start",
        "n_windows",
    )
    n_copies = F.count("*") / F.size(F.collect_set(run))
    return (
        runs.join(repeated_minimisers, "minimiser")
        .groupBy(*_TEXT_KEY)
        .agg(F.collect_set(run).alias("runs"), n_copies.cast("long").alias("copies"))
    )


def _find_runs(texts: pa.Array, window: int, minimiser: int) -> dict:
    """Split each text into runs. `recurs` flags a run with its minimiser at several positions."""
    words = Texts.of(texts).words()
    hashes = ngram_hashes(words.hashes(), minimiser)
    # Pack the position into the low bits so that the sliding minimum also gives the argmin.
    minima = (hashes >> 32 << 32) | np.arange(len(hashes), dtype=np.uint64)
    width, covered = window - minimiser + 1, 1
    while covered < width:
        step = min(covered, width - covered)
        minima = np.minimum(minima[:-step], minima[step:])
        covered = covered + step

    counts = np.maximum(words.counts() - window + 1, 0)
    start = ranges(0, counts)
    min_positions = (
        minima[start + np.repeat(words.offsets[:-1], counts)].view(np.int64)
        & 0xFFFFFFFF
    )
    min_hashes = hashes[min_positions]
    is_run_start = start % _MAX_RUN_LENGTH == 0
    is_run_start[1:] |= min_hashes[1:] != min_hashes[:-1]
    run_starts = np.flatnonzero(is_run_start)
    n_windows = np.diff(run_starts, append=len(start))
    columns = {
        "minimiser": min_hashes[run_starts].view(np.int64),
        "start": start[run_starts],
        "n_windows": n_windows,
        "recurs": min_positions[run_starts]
        != min_positions[run_starts + n_windows - 1],
    }
    offsets = np.searchsorted(run_starts, lengths_to_offsets(counts))
    return {name: to_list_array(values, offsets) for name, values in columns.items()}


def _find_duplicate_spans(texts: DataFrame, window: int) -> DataFrame:
    """Return each text's word spans to remove as `cuts`, with starts and stops both ascending."""
    length = F.col("n_windows") + (window - 1)
    packed = F.concat_ws(" ", F.slice("words", F.col("start") + 1, length))
    buckets = (
        texts.select(*_TEXT_KEY, "copies", "words", F.inline("runs"))
        .select(
            *_TEXT_KEY, "copies", "bucket", "is_split", "start", packed.alias("packed")
        )
        .repartition("bucket")
        .sortWithinPartitions("bucket")
    )
    schema = "id long, text_hash long, start int, stop int, window binary, seen long"
    window_counts = map_batches(buckets, partial(_count_windows, window=window), schema)
    # Spans already resolved within their bucket have a null window, so partition them by text key.
    resolved_key = F.when(F.col("window").isNull(), F.xxhash64(*_TEXT_KEY))
    return (
        window_counts.withColumn(
            "seen", F.sum("seen").over(Window.partitionBy(resolved_key, "window"))
        )
        .where((F.col("seen") > 1) & F.col("start").isNotNull())
        .groupBy(*_TEXT_KEY)
        .agg(F.sort_array(F.collect_list(F.struct("start", "stop"))).alias("cuts"))
    )


def _count_windows(batches: Batches, window: int) -> Iterator[dict]:
    """Yield the duplicate spans in each bucket and partial window counts for salted minimisers."""
    for runs in rebatch_by_key(batches, "bucket"):
        packed = runs["packed"].dictionary_encode()
        windows, offsets = _unpack_windows(packed.dictionary, window)
        string_ids = packed.indices.to_numpy()
        lengths = np.diff(offsets)[string_ids]
        run_idx, window_idx = parent_indices(lengths_to_offsets(lengths)), ranges(
            offsets[string_ids], lengths
        )
        start = ranges(runs["start"].to_numpy(), lengths)
        rank = (
            pc.rank(windows, tiebreaker="dense").to_numpy().view(np.int64)[window_idx]
        )
        counts = np.bincount(rank, runs["copies"].to_numpy()[run_idx]).astype(np.int64)[
            rank
        ]

        is_duplicate = counts > 1
        extends_span = np.concatenate(
            [
                [False],
                is_duplicate[1:] & is_duplicate[:-1] & (run_idx[1:] == run_idx[:-1]),
            ]
        )
        first = np.flatnonzero(is_duplicate & ~extends_span)
        last = np.flatnonzero(is_duplicate & ~np.roll(extends_span, -1))
        yield {name: runs[name].take(run_idx[first]) for name in _TEXT_KEY} | {
            "start": start[first],
            "stop": start[last] + window,
            "window": pa.nulls(len(first)),
            "seen": counts[first],
        }

        salted_idx = np.flatnonzero(
            runs["is_split"].to_numpy(zero_copy_only=False)[run_idx]
        )
        distinct_idx = salted_idx[np.unique(rank[salted_idx], return_index=True)[1]]
        yield {name: runs[name].take(run_idx[distinct_idx]) for name in _TEXT_KEY} | {
            "start": pa.array(start[distinct_idx], mask=is_duplicate[distinct_idx]),
            "stop": start[distinct_idx] + window,
            "window": windows.take(window_idx[distinct_idx]),
            "seen": counts[distinct_idx],
        }


def _unpack_windows(packed: pa.Array, window: int) -> tuple[pa.Array, np.ndarray]:
    """Return all windows of the packed strings and each string's offsets into that array."""
    words = Texts.of(packed).words()
    counts = words.counts() - window + 1
    first_word = ranges(words.offsets[:-1], counts)
    data = words.data.tobytes()
    spans = zip(
        words.starts[first_word].tolist(), words.ends[first_word + window - 1].tolist()
    )
    return pa.array(
        [data[start:end] for start, end in spans], pa.large_binary()
    ), lengths_to_offsets(counts)


def _remaining_words() -> Column:
    """Return the `words` outside the spans in `cuts`."""
    starts = F.array_prepend(F.col("cuts.stop"), 0)
    stops = F.array_append(F.col("cuts.start"), F.size("words"))
    slices = F.zip_with(
        starts,
        stops,
        lambda start, stop: F.slice(
            "words", start + 1, F.greatest(stop - start, F.lit(0))
        ),
    )
    return F.coalesce(F.flatten(slices), "words")
