"""A lexicon of arbitrary size, stored as a table of automata that are built and run on executors.

An automaton's state count grows rapidly as entries are added, so entries are split into blocks with
one automaton each, and the closest match across all blocks is returned. The automata are grouped
into shards ("shelves") of bounded size, and no process loads more than one shard at a time.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce
from itertools import batched

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from candlemill.llm.automaton import NO_MATCH, Automaton, max_edit_distance
from candlemill.llm.batches import Batches, map_batches
from candlemill.plans.lookup import Lookup
from candlemill.plans.scratch import materialize

BLOCK_ENTRIES = 256
SHELF_BYTES = 32 << 20


def word_prefixes(word_col: str, lengths: range) -> Column:
    """Return a word's prefixes of the given lengths. The full word counts as a prefix."""
    valid_lengths = F.filter(
        F.lit(list(lengths)), lambda length: length <= F.length(word_col)
    )
    return F.transform(valid_lengths, lambda length: F.left(word_col, length))


@dataclass(frozen=True)
class Lexicon:
    """Fuzzy matcher for any number of terms and stems. Block and shard sizes don't affect results."""

    automata: DataFrame
    n_shelves: int

    @classmethod
    def of(
        cls,
        entries: DataFrame,
        block_entries: int = BLOCK_ENTRIES,
        shelf_bytes: int = SHELF_BYTES,
    ) -> "Lexicon":
        """Build a lexicon matching each `text` within its edit budget, or by prefix if `is_stem`."""
        entries = materialize(
            _with_has_stem(entries.select("text", "is_stem").distinct())
        )
        n_blocks = max(math.ceil(entries.count() / block_entries), 1)
        sorted_df = entries.repartitionByRange(n_blocks, "text").sortWithinPartitions(
            "text"
        )
        schema = "letters string, steps binary, distances binary"
        automata = materialize(
            map_batches(sorted_df, partial(_build_blocks, block_entries), schema)
        )
        n_automata, n_bytes = automata.agg(
            F.count("*"), F.sum(F.length("steps"))
        ).first()
        return cls(
            automata,
            min(math.ceil(n_bytes / shelf_bytes), n_automata) if n_bytes else 1,
        )

    def match(self, words: DataFrame) -> DataFrame:
        """Return each distinct matching `text` with `edits`, its distance to the closest entry."""
        words = words.select("text")
        if self.n_shelves > 1:
            words = materialize(words.distinct())
        match_dfs = (
            materialize(self._match_shelf(words, shard))
            for shard in range(self.n_shelves)
        )
        return (
            reduce(DataFrame.union, match_dfs)
            .groupBy("text")
            .agg(F.min("edits").alias("edits"))
        )

    def _match_shelf(self, words: DataFrame, shard: int) -> DataFrame:
        in_shard = (
            F.pmod(F.xxhash64("letters", "steps"), F.lit(self.n_shelves)) == shard
        )
        automata = [Automaton(*row) for row in self.automata.where(in_shard).collect()]

        def match_batches(batches: Batches) -> Iterator[dict]:
            for batch in batches:
                for automaton in automata:
                    edits = automaton.match(batch["text"])
                    is_match = edits != NO_MATCH
                    yield {
                        "text": batch["text"].filter(is_match),
                        "edits": edits[is_match],
                    }

        return map_batches(words, match_batches, "text string, edits int").distinct()


def _with_has_stem(entries: DataFrame) -> DataFrame:
    entries = materialize(entries)
    stems = Lookup(
        entries.where("is_stem").select(F.col("text").alias("stem")), ["stem"]
    )
    min_len, max_len = stems.table.agg(
        F.min(F.length("stem")), F.max(F.length("stem"))
    ).first()
    prefix = F.explode(
        word_prefixes("text", range(min_len or 0, (max_len or 0) + 1))
    ).alias("stem")
    matched_df = (
        stems.attach(entries.select("text", prefix), "semi").select("text").distinct()
    )
    return entries.join(matched_df.withColumn("has_stem", F.lit(True)), "text", "left")


def _build_blocks(block_entries: int, batches: Batches) -> Iterator[dict]:
    entries = (entry for batch in batches for entry in batch.to_pylist())
    for block in batched(entries, block_entries):
        terms = [entry for entry in block if not entry["is_stem"]]
        budgets = {
            term["text"]: max_edit_distance(term["text"], term["has_stem"])
            for term in terms
        }
        automaton = Automaton.of(
            budgets, [entry["text"] for entry in block if entry["is_stem"]]
        )
        yield {name: [value] for name, value in automaton._asdict().items()}
