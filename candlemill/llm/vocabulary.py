"""A byte-level BPE vocabulary with vectorized merges."""

import json
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from candlemill.llm.flat import Texts, to_list_array, ranges
from candlemill.llm.pretokens import PreTokenizer

_NO_MERGE = np.iinfo(np.int32).max
_LONG_BYTES = 64


@dataclass(frozen=True)
class Vocabulary:
    """BPE merge rules stored as arrays (about 1 MB), serialized with the tasks that use them."""

    splitter: PreTokenizer
    pieces: pa.Array
    specials: dict[str, int]
    byte_ids: np.ndarray
    last_byte_ids: np.ndarray
    pair_keys: np.ndarray
    pair_ranks: np.ndarray
    merged_ids: np.ndarray
    joinable: np.ndarray

    @classmethod
    def load(cls, path: str | Path) -> "Vocabulary":
        """Load a `tokenizer.json`, ignoring its truncation and padding settings.

        Raises ValueError if the tokenizer cannot be reproduced exactly.
        """
        config = json.loads(Path(path).read_text(encoding="utf-8"))
        model = config["model"]
        unsupported_options = ("dropout", "continuing_subword_prefix", "ignore_merges")
        if model["type"] != "BPE" or any(
            model.get(option) for option in unsupported_options
        ):
            raise ValueError(f"{path} is not a plain byte-level BPE model")
        ids, alphabet = model["vocab"], _byte_alphabet()
        specials = {token["content"]: token["id"] for token in config["added_tokens"]}

        pieces = [b""] * (max([*ids.values(), *specials.values()]) + 1)
        byte_decoder = {ord(char): byte for byte, char in enumerate(alphabet)}
        for token, token_id in (ids | specials).items():
            special_bytes = token.encode() if token in specials else None
            pieces[token_id] = special_bytes or token.translate(byte_decoder).encode(
                "latin-1"
            )

        pairs = (
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in model["merges"]
        )
        merges = np.array(
            [(ids[a], ids[b], ids[a + b]) for a, b in pairs], np.int64
        ).reshape(-1, 3)
        creation_rank = np.full(len(pieces), -1)
        np.maximum.at(creation_rank, merges[:, 2], np.arange(len(merges)))
        if (creation_rank[merges[:, :2]] >= np.arange(len(merges))[:, None]).any():
            raise ValueError(
                f"{path} has a merge that ranks before one that makes its parts"
            )
        keys = merges[:, 0] << 32 | merges[:, 1]
        order = np.argsort(keys)
        word_suffix = model.get("end_of_word_suffix") or ""
        joinable = np.zeros((256, 256), bool)
        for left, right, _ in merges.tolist():
            joinable[pieces[left][-1], pieces[right][0]] = True
        return cls(
            splitter=PreTokenizer.described_by(config),
            pieces=pa.array(pieces, pa.large_binary()),
            specials=specials,
            byte_ids=np.array([ids[char] for char in alphabet], np.int32),
            last_byte_ids=np.array(
                [ids[char + word_suffix] for char in alphabet], np.int32
            ),
            pair_keys=np.append(keys[order], np.iinfo(np.int64).max),
            pair_ranks=np.append(order, _NO_MERGE).astype(np.int32),
            merged_ids=merges[:, 2].astype(np.int32),
            joinable=joinable,
        )

    def merge(self, pre_tokens: pa.Array) -> pa.ListArray:
        """Apply BPE merges and return the token ids of each pre-token.

        The symbols of all words share one flat array, with an unmergeable sentinel after each word.
        Each iteration merges all occurrences of every word's lowest-ranked pair and removes words
        with no merges left. A long word would need one iteration per rank, so it is split between
        bytes that no merge rule joins.
        """
        end_id = len(self.pieces)
        split_id = len(self.pieces) + 1
        symbols = self._first_symbols(pre_tokens, end_id, split_id)
        output = np.full(len(symbols), -1, np.int32)
        positions = np.arange(len(symbols))
        ranks = self._ranks(symbols, np.roll(symbols, -1))
        while len(symbols):
            ends = np.flatnonzero(symbols >= end_id) + 1
            lengths = np.diff(ends, prepend=0)
            min_ranks = np.repeat(np.minimum.reduceat(ranks, ends - lengths), lengths)
            is_active = min_ranks != _NO_MERGE
            done_idx = np.flatnonzero(~is_active)
            output[positions[done_idx]] = symbols[done_idx]

            pairs = np.flatnonzero((ranks == min_ranks) & is_active)
            # Pairs overlap within a run of identical symbols, so merge every other pair.
            run_starts = np.maximum.accumulate(
                np.where(np.diff(pairs, prepend=-2) > 1, pairs, 0)
            )
            pairs = pairs[(pairs - run_starts) & 1 == 0]
            symbols[pairs] = self.merged_ids[ranks[pairs]]
            ranks[pairs], is_active[pairs + 1] = -1, False
            keep_idx = np.flatnonzero(is_active)
            symbols = symbols[keep_idx]
            positions = positions[keep_idx]
            ranks = ranks[keep_idx]

            merged_idx = np.flatnonzero(ranks < 0)
            changed_idx = np.concatenate([merged_idx - 1, merged_idx])
            ranks[changed_idx] = self._ranks(
                symbols[changed_idx], symbols[changed_idx + 1]
            )
        output = output[(output >= 0) & (output != split_id)]
        word_ends = np.flatnonzero(output == end_id)
        return to_list_array(
            output[output != end_id],
            np.append(0, word_ends - np.arange(len(word_ends))),
        )

    def spell(self, ids: np.ndarray, offsets: np.ndarray) -> pa.Array:
        """Decode each id sequence, skipping unknown ids and replacing invalid UTF-8 with U+FFFD."""
        is_known = (ids >= 0) & (ids < len(self.pieces))
        pieces = self.pieces.take(
            ids if is_known.all() else pa.array(ids, mask=~is_known)
        )
        flat = Texts.of(pieces.fill_null(b"") if pieces.null_count else pieces)
        encoded = (
            Texts(flat.data, flat.offsets[offsets]).strings().view(pa.large_binary())
        )
        return pa.array(
            [text.decode(errors="replace") for text in encoded.to_pylist()], pa.string()
        )

    def _first_symbols(
        self, pre_tokens: pa.Array, end_id: int, split_id: int
    ) -> np.ndarray:
        words = Texts.of(pre_tokens)
        last_idx = words.offsets[1:] - 1
        symbols = self.byte_ids[words.data]
        symbols[last_idx] = self.last_byte_ids[words.data[last_idx]]
        for special, token_id in self.specials.items():
            for i in np.flatnonzero(pc.equal(pre_tokens, special)):
                symbols[words.offsets[i] : last_idx[i]], symbols[last_idx[i]] = (
                    -1,
                    token_id,
                )
        long_words = np.flatnonzero(np.diff(words.offsets) > _LONG_BYTES)
        inner_idx = ranges(
            words.offsets[long_words] + 1,
            last_idx[long_words] - words.offsets[long_words],
        )
        split_points = inner_idx[
            ~self.joinable[words.data[inner_idx - 1], words.data[inner_idx]]
        ]
        sentinels = np.repeat([split_id, end_id], [len(split_points), len(last_idx)])
        symbols = np.insert(
            symbols, np.concatenate([split_points, last_idx + 1]), sentinels
        )
        return symbols[symbols >= 0]

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Look up each pair's merge rank by binary search over the sorted pair keys."""
        keys = left.astype(np.int64) << 32 | right
        idx = np.searchsorted(self.pair_keys, keys)
        return np.where(self.pair_keys[idx] == keys, self.pair_ranks[idx], _NO_MERGE)


def _byte_alphabet() -> list[str]:
    """Map each byte to a character: itself if visible, else the next unused one from U+0100."""
    substitutes = map(chr, range(0x100, 0x200))
    chars = map(chr, range(256))
    return [
        char if char.isprintable() and char != " " else next(substitutes)
        for char in chars
    ]
