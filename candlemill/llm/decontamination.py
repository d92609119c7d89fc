"""Benchmark decontamination using approximate word-level matching.

An item with an edit budget of k words is split into k + 1 pieces. Any match contains at least one
piece unchanged, so exact hits on the pieces yield every candidate position. Myers' bit-parallel
algorithm then computes the actual edit distance for each candidate.
"""

import re
from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from candlemill.llm.batches import (
    Batches,
    iter_item_blocks,
    map_batches,
    iter_text_chunks,
)
from candlemill.llm.columns import doc_id, sanitize_text
from candlemill.llm.flat import (
    Texts,
    Words,
    ngram_hashes,
    is_word_character,
    parent_indices_at,
    ranges,
)
from candlemill.plans.lookup import Lookup
from candlemill.plans.scratch import materialize

_TEXT_KEY = ["id", "text_hash"]
_FILTER_BITS = 22

# Scripts without spaces between words: Thai, Lao, Tibetan, Burmese, Khmer, kana and ideographs.
_UNSPACED_SCRIPT_RE = re.compile(
    "[\u0e00-\u109f\u1780-\u17ff\u3005-\u30ff\u3400-\u9fff\uf900-\ufaff\uff66-\uff9f"
    "\U00020000-\U0003ffff]"
)
_IN_WORD, _OWN_WORD = 1, 2


@dataclass(frozen=True)
class MatchConfig:
    """Settings for matching benchmark items against documents.

    Words are lowercased runs of letters and digits, so case, punctuation and spacing are ignored.
    In scripts written without spaces, each character is a word. The edit budget (substitutions,
    deletions and insertions) is `error_share` of an item's word count, rounded down. The shortest
    items must therefore match exactly. Only items with no words, including nulls, can never match.

    Each task holds about `block_bytes` of items in memory at a time. A larger benchmark takes one
    pass over the documents per block, which does not affect the result.
    """

    error_share: float = 0.2
    block_bytes: int = 16 << 20

    def __post_init__(self) -> None:
        if not 0 <= self.error_share < 1:
            raise ValueError("error_share must lie in [0, 1)")


def find_leaks(
    docs: DataFrame, items: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Return one row per matching pair of rows from `docs` and `items` (`item_id`, `text`).

    Besides `doc_id` and `item_id`, the output has `distance`, the minimum word-level edit distance;
    `end_word`, the exclusive end offset in words of the first match at that distance; and
    `item_words`, the item's length, which helps identify coincidental matches.
    """
    return _match_items(docs, items, config).drop(*_TEXT_KEY)


def contamination(
    docs: DataFrame, items: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Return `doc_id`, `contaminated` and `n_items` for every input row, including duplicates.

    `n_items` counts distinct matched item ids. Ties for `closest_item` go to the lowest id.
    `closest_item`, `distance` and `item_words` are null for clean rows, and null or empty texts are
    clean. Texts are never truncated, and other columns are not read. If `docs` is empty, so is the
    result. If `items` is empty, every row is clean.
    """
    by_item = _match_items(docs, items, config).groupBy(*_TEXT_KEY, "item_id")
    closest = F.min(
        F.struct("distance", F.col("item_id").alias("closest_item"), "item_words")
    )
    by_text = by_item.agg(closest.alias("closest")).groupBy(*_TEXT_KEY)
    summary_df = by_text.agg(
        F.count("*").alias("n_items"), F.min("closest").alias("closest")
    )
    summary_df = summary_df.select(*_TEXT_KEY, "n_items", "closest.*")
    joined_df = Lookup(summary_df, _TEXT_KEY).attach(
        docs.select(doc_id(), *_text_key_columns()), "left"
    )
    return joined_df.select(
        "doc_id",
        F.col("n_items").isNotNull().alias("contaminated"),
        F.zeroifnull("n_items").alias("n_items"),
        "closest_item",
        "distance",
        "item_words",
    )


def drop_contaminated(
    docs: DataFrame, items: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Drop documents that contain any benchmark item, preserving all columns."""
    contaminated_keys = Lookup(
        _match_items(docs, items, config).select(*_TEXT_KEY).distinct(), _TEXT_KEY
    )
    keyed_df = docs.select(F.struct("*").alias("row"), *_text_key_columns())
    return contaminated_keys.attach(keyed_df, "anti").select("row.*")


def best_match(pattern: Sequence, text: Iterable) -> tuple[int, int]:
    """Return the edit distance and end offset of the substring of `text` closest to `pattern`.

    Ties go to the first match. A column of the distance matrix is stored as two bit vectors of its
    positive and negative vertical deltas (Myers, "A Fast Bit-Vector Algorithm for Approximate
    String Matching", 1999).
    """
    symbol_masks = defaultdict(int)
    for position, symbol in enumerate(pattern):
        symbol_masks[symbol] |= 1 << position
    full_mask = (1 << len(pattern)) - 1
    high_bit = 1 << len(pattern) - 1
    vert_pos = full_mask
    vert_neg = 0
    distance = len(pattern)
    best = distance, 0
    for end, symbol in enumerate(text, 1):
        match_mask = symbol_masks.get(symbol, 0) | vert_neg
        diag_zero = ((match_mask & vert_pos) + vert_pos ^ vert_pos) | match_mask
        horiz_pos = vert_neg | ~(diag_zero | vert_pos)
        horiz_neg = vert_pos & diag_zero
        distance += bool(horiz_pos & high_bit) - bool(horiz_neg & high_bit)
        if distance < best[0]:
            best = distance, end
        vert_neg = horiz_pos << 1 & diag_zero & full_mask
        vert_pos = (horiz_neg << 1 | ~(horiz_pos << 1 | diag_zero)) & full_mask
    return best


def _text_key_columns() -> list[Column]:
    """Build a join key that tolerates null or duplicate ids and avoids skew on duplicate texts."""
    return [F.xxhash64(doc_id()).alias("id"), F.xxhash64("text").alias("text_hash")]


def _match_items(docs: DataFrame, items: DataFrame, config: MatchConfig) -> DataFrame:
    keyed_df = docs.select(doc_id(), *_text_key_columns(), sanitize_text())
    schema = """doc_id long, id long, text_hash long,
        item_id long, distance int, end_word long, item_words long"""
    match_dfs = [
        materialize(map_batches(keyed_df, _PieceIndex(block, config).search, schema))
        for block in iter_item_blocks(items, config.block_bytes)
    ]
    return reduce(DataFrame.union, match_dfs)


def _class_of(character: str) -> int:
    if not is_word_character(character):
        return 0
    return _OWN_WORD if _UNSPACED_SCRIPT_RE.match(character) else _IN_WORD


def _tokenize(strings: pa.Array) -> Words:
    texts = Texts.lowered(strings)
    classes = texts.classes(_class_of)
    unspaced_positions = np.flatnonzero(classes == _OWN_WORD)
    starts = unspaced_positions[texts.data[unspaced_positions] >= 0xC0]
    ends = starts + 3 + (texts.data[starts] >= 0xF0)
    return texts.runs(classes > 0, breaks=np.concatenate([starts, ends]))


class _PieceIndex:
    """Index of the pieces in one block of benchmark items, sorted by hash."""

    def __init__(self, items: pa.Table, config: MatchConfig) -> None:
        words = _tokenize(items["text"].combine_chunks())
        self.item_ids = items["item_id"].combine_chunks()
        self.words = words.hashes()
        self.offsets = words.offsets
        lengths = words.counts()
        self.budgets = (lengths * config.error_share + 1e-9).astype(np.int64)

        n_pieces = np.where(lengths > 0, self.budgets + 1, 0)
        item_idx = np.repeat(np.arange(len(lengths)), n_pieces)
        piece_idx = ranges(0, n_pieces)
        piece_starts = piece_idx * lengths[item_idx] // n_pieces[item_idx]
        piece_sizes = (piece_idx + 1) * lengths[item_idx] // n_pieces[
            item_idx
        ] - piece_starts
        self.sizes = np.unique(piece_sizes).tolist()
        hashes = np.zeros(len(item_idx), np.uint64)
        for size in self.sizes:
            mask = piece_sizes == size
            hashes[mask] = ngram_hashes(self.words, size)[
                (self.offsets[item_idx] + piece_starts)[mask]
            ]
        order = np.argsort(hashes)
        self.hashes = hashes[order]
        self.items = item_idx[order]
        self.firsts = piece_starts[order]

    def search(self, batches: Batches) -> Iterator[dict]:
        """Yield the best match for each (text, item) pair within the item's edit budget."""
        prefilter = np.zeros(1 << _FILTER_BITS, bool)
        prefilter[self.hashes >> 64 - _FILTER_BITS] = True
        for chunk in iter_text_chunks(batches):
            words = _tokenize(chunk["text"])
            hashes, best = words.hashes(), {}
            for item_idx, hits in self._hits(hashes, prefilter).items():
                pattern = self.words[
                    self.offsets[item_idx] : self.offsets[item_idx + 1]
                ].tolist()
                for text_idx, start, stop in self._regions(
                    item_idx, hits, words.offsets
                ):
                    distance, end = best_match(pattern, hashes[start:stop].tolist())
                    if (
                        distance
                        < best.get((text_idx, item_idx), [self.budgets[item_idx] + 1])[
                            0
                        ]
                    ):
                        best[text_idx, item_idx] = (
                            distance,
                            start + end - words.offsets[text_idx],
                        )
            if best:
                text_idx, item_idx, distance, end = np.array(
                    [[*key, *best[key]] for key in best]
                ).T
                columns = {
                    name: chunk[name].take(text_idx) for name in ("doc_id", *_TEXT_KEY)
                }
                columns["item_words"] = (
                    self.offsets[item_idx + 1] - self.offsets[item_idx]
                )
                yield dict(
                    columns,
                    item_id=self.item_ids.take(item_idx),
                    distance=distance,
                    end_word=end,
                )

    def _hits(self, hashes: np.ndarray, prefilter: np.ndarray) -> dict[int, list]:
        """Map each item to its exact hits, as (piece offset in item, positions in `hashes`)."""
        positions_by_range = defaultdict(list)
        for size in self.sizes:
            ngrams = ngram_hashes(hashes, size)
            candidates = np.flatnonzero(
                prefilter[(ngrams >> 64 - _FILTER_BITS).view(np.int64)]
            )
            low, high = (
                self.hashes.searchsorted(ngrams[candidates], side)
                for side in ("left", "right")
            )
            for position, *piece_range in np.column_stack([candidates, low, high])[
                low < high
            ].tolist():
                positions_by_range[range(*piece_range)].append(position)
        hits = defaultdict(list)
        for piece_range, positions in positions_by_range.items():
            for piece_idx in piece_range:
                hits[self.items[piece_idx]].append((self.firsts[piece_idx], positions))
        return hits

    def _regions(
        self, item_idx: int, hits: list, offsets: np.ndarray
    ) -> list[list[int]]:
        """Return an item's candidate regions as `[text_idx, start, stop]`, merging overlaps."""
        length = self.offsets[item_idx + 1] - self.offsets[item_idx]
        budget = self.budgets[item_idx]
        hit_positions = np.concatenate([positions for _, positions in hits])
        item_starts = hit_positions - np.repeat(
            *zip(*((start, len(positions)) for start, positions in hits))
        )
        text_idx = parent_indices_at(offsets, hit_positions)
        starts = np.maximum(item_starts - budget, offsets[text_idx])
        stops = np.minimum(item_starts + length + budget, offsets[text_idx + 1])
        regions = []
        for region in sorted(np.column_stack([text_idx, starts, stops]).tolist()):
            if regions and region[1] < regions[-1][2]:
                regions[-1][2] = max(regions[-1][2], region[2])
            else:
                regions.append(region)
        return regions
