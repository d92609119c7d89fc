"""A Bloom filter over a table of words, used to prefilter candidates before joining to it."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlemill.llm.batches import map_batches
from candlemill.llm.flat import Texts, Words

# Cap the filter at about two million 64-bit cells. Beyond that, the false-positive rate rises.
_MAX_CELLS = 1 << 21
_NUM_PROBES = 4


@dataclass(frozen=True)
class WordFilter:
    """A blocked Bloom filter in which each word sets a few bits in a single 64-bit cell."""

    cells: np.ndarray

    @classmethod
    def of(cls, words: DataFrame, n_words: int) -> "WordFilter":
        """Build a filter from the `text` column, sized for about `n_words` words."""
        n_cells = min(4 * n_words + 1, _MAX_CELLS)

        def hash_batch(batch: pa.RecordBatch) -> dict:
            texts = Texts.of(batch["text"])
            cell_idx, masks = _hash_to_cell_masks(
                texts.runs(np.ones(len(texts.data), bool)), n_cells
            )
            return {"cell": cell_idx, "bits": masks}

        hashed = map_batches(
            words, lambda batches: map(hash_batch, batches), "cell long, bits long"
        )
        cell_masks = (
            hashed.groupBy("cell").agg(F.bit_or("bits").alias("bits")).toArrow()
        )
        cells = np.zeros(n_cells, np.int64)
        cells[cell_masks["cell"].to_numpy()] = cell_masks["bits"].to_numpy()
        return cls(cells)

    def may_hold(self, words: Words) -> np.ndarray:
        """Test each word for membership. False positives are possible; false negatives are not."""
        cell_idx, masks = _hash_to_cell_masks(words, len(self.cells))
        return self.cells[cell_idx] & masks == masks


def _hash_to_cell_masks(words: Words, n_cells: int) -> tuple[np.ndarray, np.ndarray]:
    hashes = words.hashes().view(np.int64)
    masks = np.bitwise_or.reduce(
        [1 << (hashes >> 6 * probe & 63) for probe in range(_NUM_PROBES)]
    )
    return (hashes >> 6 * _NUM_PROBES) % n_cells, masks
