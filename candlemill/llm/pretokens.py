"""Vectorised pre-tokenization for byte-pair encoding (BPE).

The boundaries a tokenizer's split regex would produce are computed for a whole batch at once from
the classes of adjacent characters. The `tokenizers` package is used only to classify Unicode
characters and to normalise those that need special handling. Its Unicode tables are the source of
truth, and their versions differ from Python's.
"""

import re
import unicodedata

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Regex, normalizers

from candlemill.llm.flat import Texts, Words, parent_indices_at, ranges

_OTHER, _LETTER, _NUMBER, _SPACE = range(4)
_CLASS_PATTERNS = {_LETTER: r"\p{L}", _NUMBER: r"\p{N}", _SPACE: r"\s"}

# English contraction suffixes (after the apostrophe) that form separate pre-tokens.
_CONTRACTIONS = (b"s", b"t", b"re", b"ve", b"m", b"ll", b"d")

# Tokenizer config for the mode that lowercases text and drops whitespace.
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_WORD_STEPS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
    {
        "type": "Split",
        "pattern": {"Regex": _WORD_PATTERN},
        "behavior": "Removed",
        "invert": True,
    },
    {"type": "ByteLevel", "add_prefix_space": False, "use_regex": False},
]
_LOSSLESS_STEPS = [{"type": "ByteLevel", "add_prefix_space": False, "use_regex": True}]


class PreTokenizer:
    """Splits text into pre-tokens in either lossless mode or word mode.

    Lossless mode preserves every byte and attaches a space to the following word. Word mode applies
    NFC normalisation, lowercases, drops whitespace and splits digits individually. In both modes,
    each occurrence of a special token in the original text becomes a single pre-token.
    """

    def __init__(self, lossless: bool, specials: list[str]) -> None:
        self.lossless = lossless
        longest_first = sorted(specials, key=len, reverse=True)
        self._specials = specials and re.compile(
            "|".join(map(re.escape, longest_first)).encode()
        )
        self._classes: dict[str, int] = {}
        self._unusual: dict[str, bool] = {}

    @classmethod
    def described_by(cls, config: dict) -> "PreTokenizer":
        """Build a pre-tokenizer from a parsed tokenizer file. Raises ValueError if unsupported."""
        added_tokens = config["added_tokens"]
        unsupported_flags = ("single_word", "lstrip", "rstrip", "normalized")
        if any(token[flag] for token in added_tokens for flag in unsupported_flags):
            raise ValueError("only added tokens that match literally are supported")
        steps = []
        for stage, steps_key in (
            ("normalizer", "normalizers"),
            ("pre_tokenizer", "pretokenizers"),
        ):
            if step := config[stage]:
                steps += step.get(steps_key, [step])
        for lossless, expected in ((True, _LOSSLESS_STEPS), (False, _WORD_STEPS)):
            if len(steps) == len(expected) and all(
                a | b == a for a, b in zip(steps, expected)
            ):
                return cls(lossless, [token["content"] for token in added_tokens])
        raise ValueError(f"unsupported normalizer or pre-tokenizer: {steps}")

    def split(self, strings: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Return a flat array of pre-tokens in order, and each text's offsets into it."""
        texts = Texts.of(strings)
        special_spans = self._find_specials(texts)
        segments = Texts(texts.data, np.union1d(texts.offsets, special_spans))
        first_segment_idx = np.searchsorted(segments.offsets, texts.offsets)
        is_special = np.isin(segments.offsets[:-1], special_spans[:, 0])
        if not self.lossless:
            segments = self._normalise(segments, is_special)

        classes = segments.classes(self._class_of)
        is_boundary = self._cuts(segments, classes)
        interior_idx = ranges(
            segments.offsets[:-1][is_special] + 1,
            np.diff(segments.offsets)[is_special] - 1,
        )
        is_boundary[interior_idx] = False
        bounds = np.flatnonzero(is_boundary)
        if self.lossless:
            return Texts(segments.data, bounds).strings(), np.searchsorted(
                bounds, texts.offsets
            )
        non_space_idx = np.flatnonzero(classes[bounds[:-1]] != _SPACE)
        starts = bounds[non_space_idx]
        offsets = np.searchsorted(starts, segments.offsets[first_segment_idx])
        return (
            Words(segments.data, starts, bounds[non_space_idx + 1], offsets).strings(),
            offsets,
        )

    def _find_specials(self, texts: Texts) -> np.ndarray:
        spans = []
        if self._specials and self._specials.search(texts.data):
            for start, stop in zip(texts.offsets[:-1], texts.offsets[1:]):
                spans += [
                    m.span() for m in self._specials.finditer(texts.data, start, stop)
                ]
        return np.array(spans, np.int64).reshape(-1, 2)

    def _cuts(self, segments: Texts, classes: np.ndarray) -> np.ndarray:
        """Return a mask of the bytes that start a pre-token, with a trailing True for the end."""
        data = segments.data
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[1:-1] = classes[1:] != classes[:-1]
        if self.lossless:
            # Split off the last whitespace character before a word; U+0020 attaches to the word.
            is_boundary[segments.offsets] = False
            is_last_space = is_boundary[1:] & (classes == _SPACE)
            is_prefix_space = is_last_space & (data == 0x20)
            is_boundary[1:] &= ~is_prefix_space
            is_boundary[:-1] |= is_prefix_space
            standalone_idx = np.flatnonzero(is_last_space > is_prefix_space)
            while (is_continuation := data[standalone_idx] >> 6 == 2).any():
                standalone_idx -= is_continuation
            is_boundary[standalone_idx] = True
        else:
            digits = np.flatnonzero(classes == _NUMBER)
            is_boundary[digits[data[digits] >> 6 != 2]] = True
        is_boundary[segments.offsets] = True

        apostrophes = np.flatnonzero(is_boundary[:-1] & (data == ord("'")))
        bytes_left = (
            segments.offsets[parent_indices_at(segments.offsets, apostrophes) + 1]
            - apostrophes
        )
        for suffix in _CONTRACTIONS:
            matches = apostrophes[bytes_left > len(suffix)]
            for offset, byte in enumerate(suffix, 1):
                matches = matches[data[matches + offset] == byte]
            is_boundary[matches + 1], is_boundary[matches + 1 + len(suffix)] = (
                False,
                True,
            )
        return is_boundary

    def _normalise(self, segments: Texts, is_special: np.ndarray) -> Texts:
        strings = segments.strings()
        result = pc.utf8_lower(strings)
        needs_fallback = np.zeros(len(strings), bool)
        positions = np.flatnonzero(segments.classes(self._is_unusual).view(bool))
        needs_fallback[parent_indices_at(segments.offsets, positions)] = True
        if needs_fallback.any():
            pipeline = normalizers.Sequence(
                [normalizers.NFC(), normalizers.Lowercase()]
            )
            exact = [
                pipeline.normalize_str(s)
                for s in strings.filter(needs_fallback).to_pylist()
            ]
            result = pc.replace_with_mask(
                result, needs_fallback, pa.array(exact, result.type)
            )
        return Texts.of(
            pc.if_else(is_special, strings, result) if is_special.any() else result
        )

    def _is_unusual(self, char: str) -> bool:
        """Return whether the character may change under NFC or Arrow lowercases it differently."""
        if char not in self._unusual:
            lower = normalizers.Lowercase().normalize_str(char)
            self._unusual[char] = (
                unicodedata.category(char) in ("Mn", "Mc", "Me", "Cn")
                or "ᄀ" <= char <= "ᇿ"
                or not unicodedata.is_normalized("NFC", char)
                or lower != pc.utf8_lower(char).as_py()
            )
        return self._unusual[char]

    def _class_of(self, char: str) -> int:
        if char not in self._classes:
            self._classes[char] = _OTHER
            for char_class, pattern in _CLASS_PATTERNS.items():
                if not normalizers.Replace(Regex(pattern), "").normalize_str(char):
                    self._classes[char] = char_class
        return self._classes[char]
