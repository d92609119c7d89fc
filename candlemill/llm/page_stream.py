"""Represent the visible text of a batch of pages as a single token stream."""

from functools import cached_property

import numpy as np
import pyarrow as pa

from candlemill.llm.flat import (
    Texts,
    ngram_hashes,
    to_list_array,
    lengths_to_offsets,
    parent_indices,
    ranges,
    mix64,
)
from candlemill.llm.suffix_array import SuffixArray, coverage_mask


class PageStream:
    """Concatenated page blocks and the n-grams of `depth` tokens (`heads`) within them.

    Each block is encoded as its words between two slot tokens, followed by a unique sentinel that
    stops repeats at the block boundary. Short blocks are padded with slot tokens so that they can
    still match as a whole.

    Attributes:
        words: the words of each block.
        pages, slots, zones, suspects: location metadata for each block.
        heads: the hash of each n-gram, stable across streams.
        head_blocks, word_blocks: the block index of each n-gram and each word.
    """

    def __init__(self, pages: pa.ListArray, depth: int) -> None:
        self.n_pages = len(pages)
        self._blocks = pages.flatten()
        self._depth = depth
        texts, *location_fields = self._blocks.flatten()
        self.words = Texts.of(texts).words()
        self.slots, self.zones, self.suspects = (
            field.to_numpy() for field in location_fields
        )
        self.pages = parent_indices(
            lengths_to_offsets(pages.value_lengths().to_numpy())
        )
        self.word_blocks = parent_indices(self.words.offsets)

        lengths = np.maximum(self.words.counts() + 2, depth) + 1
        self._offsets = lengths_to_offsets(lengths)
        self._word_places = ranges(self._offsets[:-1] + 1, self.words.counts())
        self._tokens = np.repeat(mix64(self.slots.view(np.uint64)), lengths)
        self._tokens[self._word_places] = self.words.hashes()
        self._tokens[self._offsets[1:] - 1] = np.arange(1, len(lengths) + 1)

        self._head_offsets = lengths_to_offsets(lengths - depth)
        self._head_places = ranges(self._offsets[:-1], lengths - depth)
        self.heads = mix64(ngram_hashes(self._tokens, depth)[self._head_places]).view(
            np.int64
        )
        self.head_blocks = parent_indices(self._head_offsets)

    def only(self, block_mask: np.ndarray) -> "PageStream":
        """Return a stream of the same pages, filtered to the blocks in `block_mask`."""
        offsets = lengths_to_offsets(
            np.bincount(self.pages[block_mask], minlength=self.n_pages)
        )
        return PageStream(
            to_list_array(self._blocks.filter(block_mask), offsets), self._depth
        )

    @cached_property
    def _suffixes(self) -> SuffixArray:
        return SuffixArray.of(self._tokens, self._depth)

    def intervals(self) -> np.ndarray:
        """Return each n-gram's suffix array interval. Identical n-grams share an interval."""
        return self._suffixes.intervals[self._head_places]

    def page_counts(self) -> np.ndarray:
        """Count the pages in this stream that contain each n-gram."""
        token_pages = np.repeat(self.pages, np.diff(self._offsets))
        return self._suffixes.page_counts(token_pages)[self._head_places]

    def once_each(self, ngram_mask: np.ndarray) -> np.ndarray:
        """Deduplicate the n-grams in `ngram_mask`, returning one index per interval."""
        indices = np.flatnonzero(ngram_mask)
        return indices[np.unique(self.intervals()[indices], return_index=True)[1]]

    def words_under(self, ngram_mask: np.ndarray) -> np.ndarray:
        """Return a mask of the words covered by any n-gram in `ngram_mask`."""
        return coverage_mask(
            self._head_places[ngram_mask], self._depth, len(self._tokens)
        )[self._word_places]

    def per_block(self, reducer: np.ufunc) -> np.ndarray:
        """Reduce each block's n-gram hashes to a single value."""
        return reducer.reduceat(self.heads, self._head_offsets[:-1])

    def openings(self, n_words: int) -> np.ndarray:
        """Hash each block's slot together with its prefix of up to `n_words` words."""
        first = self._offsets[:-1, None]
        last = self._offsets[1:, None] - 2
        n = n_words + 1
        tokens = self._tokens[np.minimum(first + np.arange(n), last)]
        return ngram_hashes(tokens.ravel(), n).view(np.int64)[::n]

    def words_per_page(self, word_mask: np.ndarray) -> np.ndarray:
        """Count the words selected by `word_mask` on each page."""
        return np.bincount(
            self.pages[self.word_blocks[word_mask]], minlength=self.n_pages
        )
