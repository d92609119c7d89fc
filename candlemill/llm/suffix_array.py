"""Suffix arrays of token streams, built by prefix doubling (Manber and Myers, 1993)."""

from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class SuffixArray:
    """A suffix array whose `order` sorts suffixes by their first `depth` tokens (their head).

    Adjacent suffixes with the same head form an interval, within which they stay in stream order.
    A token is part of a repeat of at least `depth` tokens if and only if it lies in the head of a
    suffix that shares its interval with another, so there is no need to sort by longer prefixes.

    `intervals` maps each position in the stream to its interval id.
    """

    order: np.ndarray
    intervals: np.ndarray

    @classmethod
    def of(cls, tokens: np.ndarray, depth: int) -> "SuffixArray":
        """Build the array by prefix doubling, ranking each prefix by the ranks of its halves."""
        ranks = np.unique(tokens, return_inverse=True)[1] + 1
        length = 1
        while length < depth:
            step = min(length, depth - length)
            pairs = ranks << 32
            pairs[:-step] |= ranks[step:]
            ranks = np.unique(pairs, return_inverse=True)[1] + 1
            length = length + step
        return cls(np.sort(ranks << 32 | np.arange(len(ranks))) & 0xFFFFFFFF, ranks)

    def page_counts(self, pages: np.ndarray) -> np.ndarray:
        """For each stream position, count the distinct pages containing the head starting there.

        `pages` maps each token to its page and must be in ascending order.
        """
        page = pages[self.order]
        interval = self.intervals[self.order]
        is_new = np.ones(len(page), bool)
        is_new[1:] = (interval[1:] != interval[:-1]) | (page[1:] != page[:-1])
        return np.bincount(interval[is_new])[self.intervals]


def coverage_mask(starts: np.ndarray, depth: int, n_tokens: int) -> np.ndarray:
    """Return a mask of the tokens covered by the `depth`-token spans that begin at `starts`."""
    covered = np.zeros(n_tokens + depth, bool)
    for offset in range(depth):
        covered[starts + offset] = True
    return covered[:n_tokens]
