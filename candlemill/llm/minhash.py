"""Word n-gram hashing and MinHash banding for locality-sensitive hashing (LSH)."""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from candlemill.llm.flat import Texts, ngram_hashes, lengths_to_offsets, ranges, mix64


def hash_word_ngrams(texts: pa.Array, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes of all lower-cased word n-grams and each text's offsets into them.

    A text with fewer than `n` words is padded to produce a single n-gram.
    """
    words = Texts.lowered(texts).words()
    padding = np.maximum(n - words.counts(), 0)
    hashes = np.insert(words.hashes(), np.repeat(words.offsets[1:], padding), 1)
    lengths = words.counts() + padding
    counts = lengths - n + 1
    return ngram_hashes(hashes, n)[
        ranges(lengths_to_offsets(lengths)[:-1], counts)
    ], lengths_to_offsets(counts)


@dataclass(frozen=True)
class Banding:
    """LSH parameters. Two sets are candidates if all `rows` MinHash values match in any band."""

    bands: int
    rows: int

    @classmethod
    def for_recall(cls, similarity: float, recall: float, max_hashes: int) -> "Banding":
        """Return the most selective banding that achieves `recall` for pairs at `similarity`."""
        if not (0 < similarity <= 1 and 0 < recall < 1):
            raise ValueError("similarity must lie in (0, 1] and recall in (0, 1)")
        for rows in range(max_hashes, 0, -1):
            for bands in range(1, max_hashes // rows + 1):
                if cls(bands, rows).recall_at(similarity) >= recall:
                    return cls(bands, rows)
        raise ValueError(
            f"{max_hashes} hashes cannot reach a recall of {recall} at {similarity}"
        )

    def recall_at(self, similarity: float) -> float:
        """Return the probability that two sets with this Jaccard similarity become candidates."""
        return 1 - math.pow(1 - similarity**self.rows, self.bands)

    def band_hashes(self, ngrams: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return a hash matrix of shape (sets, bands). Different bands do not collide."""
        seeds = mix64(np.arange(1, self.bands * self.rows + 1, dtype=np.uint64))
        # Odd multipliers permute the odd 32-bit integers, and the operation vectorizes in NumPy.
        values = (ngrams >> 32).astype(np.uint32) | 1
        permuted = np.empty_like(values)
        signatures = np.empty((len(seeds), len(offsets) - 1), np.uint32)
        for multiplier, min_hashes in zip(seeds.astype(np.uint32) | 1, signatures):
            np.multiply(values, multiplier, out=permuted)
            np.minimum.reduceat(permuted, offsets[:-1], out=min_hashes)
        hashes = seeds[: self.bands, None]
        for row in signatures.reshape(self.rows, self.bands, -1):
            hashes = mix64(hashes + row)
        return hashes.view(np.int64).T
