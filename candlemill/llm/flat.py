"""Flat byte-array representation of a batch of texts, for vectorized processing with NumPy.

Throughout this module, `offsets` has one more entry than there are items, and item `i` spans the
elements `offsets[i]:offsets[i + 1]`.
"""

import unicodedata
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# The increment and the two multipliers of the SplitMix64 generator.
_GOLDEN, _MIX_1, _MIX_2 = np.array(
    [0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB], np.uint64
)
_PREFIX_BYTE_MASKS = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijection where each bit depends on all input bits."""
    values = (values ^ (values >> 30)) * _MIX_1
    values = (values ^ (values >> 27)) * _MIX_2
    return values ^ (values >> 31)


def ngram_hashes(word_hashes: np.ndarray, n: int) -> np.ndarray:
    """Return one hash for each sliding window of `n` word hashes."""
    count = max(len(word_hashes) - n + 1, 0)
    ngrams = word_hashes[:count].copy()
    for offset in range(1, n):
        ngrams *= _GOLDEN
        ngrams += word_hashes[offset : offset + count]
    return ngrams


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert item lengths to offsets."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def parent_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the parent item index of each element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def parent_indices_at(offsets: np.ndarray, positions: np.ndarray) -> np.ndarray:
    """Return the parent item indices of the elements at `positions`."""
    return np.searchsorted(offsets, positions, "right") - 1


def ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the ranges `[start, start + length)` into one array."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def to_list_array(values: pa.Array | np.ndarray, offsets: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array with one list per item."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def is_word_character(character: str) -> bool:
    """Return whether the character is a Unicode letter, combining mark or number."""
    return unicodedata.category(character)[0] in "LMN"


@dataclass(frozen=True)
class Words:
    """Words stored as ordered byte spans of `data`, grouped into texts by `offsets`."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    def counts(self) -> np.ndarray:
        """Return the number of words in each text."""
        return np.diff(self.offsets)

    def strings(self) -> pa.Array:
        """Return the words as an Arrow string array."""
        boundaries = np.zeros(2 * len(self.starts) + 1, np.int64)
        boundaries[1::2], boundaries[2::2] = self.starts, self.ends
        return (
            Texts(self.data, boundaries)
            .strings()
            .take(np.arange(1, len(boundaries), 2))
        )

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word, computed over all its bytes in 8-byte chunks."""
        padded = np.concatenate([self.data, np.zeros(8, np.uint8)])
        uint64_view = np.ndarray(len(self.data) + 1, "<u8", padded, strides=(1,))

        def hash_chunks(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
            n_remaining = ends - starts
            chunks = (
                uint64_view[starts] & _PREFIX_BYTE_MASKS[np.minimum(n_remaining, 8)]
            )
            return mix64(chunks + n_remaining.view(np.uint64) * _GOLDEN)

        hashes = hash_chunks(self.starts, self.ends)
        long_word_idx = np.flatnonzero(self.ends - self.starts > 8)
        n_tail_chunks = (self.ends[long_word_idx] - self.starts[long_word_idx] - 1) // 8
        word_idx = np.repeat(long_word_idx, n_tail_chunks)
        tail_hashes = hash_chunks(
            self.starts[word_idx] + 8 * ranges(1, n_tail_chunks), self.ends[word_idx]
        )
        np.add.at(hashes, word_idx, tail_hashes)
        return hashes


@dataclass(frozen=True)
class Texts:
    """A batch of texts stored as concatenated UTF-8 bytes."""

    data: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, strings: pa.Array) -> "Texts":
        """Create a view of an Arrow string or binary array, which must not contain nulls."""
        strings = strings.cast(pa.large_binary())
        _, offsets, data = strings.buffers()
        offsets = np.frombuffer(offsets, np.int64, len(strings) + 1, 8 * strings.offset)
        data = np.frombuffer(data or b"", np.uint8)
        return cls(data[offsets[0] : offsets[-1]], offsets - offsets[0])

    @classmethod
    def lowered(cls, strings: pa.Array) -> "Texts":
        """Create a batch from the lowercased strings."""
        return cls.of(pc.utf8_lower(strings))

    def strings(self) -> pa.Array:
        """Return the texts as a zero-copy Arrow array."""
        buffers = pa.py_buffer(self.offsets), pa.py_buffer(self.data)
        return pa.LargeStringArray.from_buffers(len(self.offsets) - 1, *buffers)

    def classes(self, classify: Callable[[str], int]) -> np.ndarray:
        """Return each byte's character class, calling `classify` once per distinct character."""
        ascii_classes = bytes(classify(chr(code)) for code in range(128)) + bytes(128)
        classes = np.frombuffer(bytearray(self.data).translate(ascii_classes), np.uint8)
        non_ascii_idx = np.flatnonzero(self.data >= 0x80)
        data = self.data[non_ascii_idx]
        offsets = np.append(np.flatnonzero(data >= 0xC0), len(data))
        chars = Texts(data, offsets).strings().dictionary_encode()
        char_classes = np.array(
            [classify(char) for char in chars.dictionary.to_pylist()], np.uint8
        )
        classes[non_ascii_idx] = np.repeat(
            char_classes[chars.indices.to_numpy()], np.diff(offsets)
        )
        return classes

    def runs(self, mask: np.ndarray, breaks: np.ndarray | slice = slice(0)) -> Words:
        """Return the maximal runs of bytes set in `mask`, split at text boundaries and `breaks`."""
        continues_run = np.zeros(len(mask) + 1, bool)
        continues_run[1:-1] = mask[1:] & mask[:-1]
        continues_run[self.offsets] = continues_run[breaks] = False
        starts = np.flatnonzero(mask > continues_run[:-1])
        ends = np.flatnonzero(mask > continues_run[1:]) + 1
        return Words(self.data, starts, ends, np.searchsorted(starts, self.offsets))

    def words(self) -> Words:
        """Split the texts into words on ASCII whitespace."""
        return self.runs(
            (self.data != 0x20) & ((self.data < 0x09) | (self.data > 0x0D))
        )
