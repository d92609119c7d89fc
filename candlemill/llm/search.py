"""Ranking a corpus for a set of queries by BM25, without shuffling texts or postings.

The index is partitioned by document, so a term that every document has burdens no task more than
another. One pass stores each document's counts of the query terms, which gives the corpus
statistics. Each task then inverts its documents, a bounded segment at a time, and searches them
(see `maxscore`). Only a task's best few documents per query travel.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from candlemill.llm.batches import (
    BATCH_BYTES,
    Batches,
    iter_item_blocks,
    map_batches,
    map_texts,
)
from candlemill.llm.columns import doc_id, sanitize_text
from candlemill.llm.flat import Texts, Words, lengths_to_offsets, parent_indices
from candlemill.llm.maxscore import Query, Segment, kth_largest_score
from candlemill.plans.scratch import materialize

_POSTING_DTYPE = np.dtype([("term", "<u4"), ("count", "<u4")])
_HIT_DTYPE = np.dtype([("score", np.int64), ("unnamed", bool), ("doc_id", np.int64)])
_IS_TERM_BYTE = np.array([byte >= 0x80 or chr(byte).isalnum() for byte in range(256)])


@dataclass(frozen=True)
class BM25Config:
    """BM25 in whole numbers, so that scores and ties are the same on every machine.

    Attributes:
        k: the number of documents returned per query.
        saturation_tenths: BM25's k1; the higher, the more a term's repeats count.
        length_percent: BM25's b; how far a long document's counts are discounted.
        block_bytes: the queries that a task holds. More take further passes over the documents.
        segment_bytes: the stored postings that a task inverts at a time.

    Neither size changes the result.
    """

    k: int = 10
    saturation_tenths: int = 8
    length_percent: int = 90
    block_bytes: int = 2 << 20
    segment_bytes: int = 8 << 20

    def __post_init__(self) -> None:
        if (
            self.k < 1
            or self.saturation_tenths < 0
            or not 0 <= self.length_percent <= 100
        ):
            raise ValueError(
                "k must be positive, saturation not negative and length in [0, 100]"
            )


def search(
    docs: DataFrame, items: DataFrame, ranking: BM25Config = BM25Config()
) -> DataFrame:
    """`item_id`, `rank` from 1, `doc_id` and `score` of the best documents for each of the `items`.

    Terms are the runs of ASCII letters, digits and non-ASCII characters of a whole text, however
    long, with A to Z in lower case. An item's terms count once each. Only scores above 0 are
    returned, so null and empty texts neither find nor are found, and an empty table on either side
    gives an empty result. Ties go to the lesser `doc_id`, with null ids last.

    Every row of `docs` is a document, a repeated one too. Repeated rows of `items` (`item_id`,
    `text`) are one query, and different texts under one id, or under none, are ranked separately.
    Other columns are not read.
    """
    rows = docs.select(doc_id(), sanitize_text())
    hits = [
        _search_block(rows, _QueryBlock.of(block), ranking).withColumn(
            "block", F.lit(number)
        )
        for number, block in enumerate(iter_item_blocks(items, ranking.block_bytes))
    ]

    def best(rows: DataFrame, *share: Column) -> DataFrame:
        contest = Window.partitionBy("block", "query", *share)
        rank = F.row_number().over(
            contest.orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
        )
        return rows.withColumn("rank", rank).where(F.col("rank") <= ranking.k)

    # A query has hits from every task, so they meet in two rounds.
    finalists = best(
        reduce(DataFrame.union, hits), F.pmod(F.xxhash64("doc_id"), F.lit(256))
    )
    return best(finalists).select("item_id", "rank", "doc_id", "score")


def _tokenize(strings: pa.Array) -> Words:
    texts = Texts.of(pc.ascii_lower(strings))
    return texts.runs(_IS_TERM_BYTE[texts.data])


@dataclass(frozen=True)
class _QueryBlock:
    """Some items, each with its distinct terms as places in their common `vocabulary`."""

    item_ids: pa.Array
    vocabulary: pa.Array
    terms: list[np.ndarray]

    @classmethod
    def of(cls, items: pa.Table) -> "_QueryBlock":
        words = _tokenize(items["text"].combine_chunks())
        numbered = words.strings().dictionary_encode()
        terms = map(
            np.unique, np.split(numbered.indices.to_numpy(), words.offsets[1:])[:-1]
        )
        return cls(items["item_id"].combine_chunks(), numbered.dictionary, list(terms))

    def count_terms(self, texts: pa.Array) -> dict:
        """Each text's `length` in terms, and its packed `postings` for the vocabulary."""
        words = _tokenize(texts)
        terms = pc.index_in(words.strings(), self.vocabulary).fill_null(-1).to_numpy()
        keys = parent_indices(words.offsets)[terms >= 0] << 32 | terms[terms >= 0]
        keys, counts = np.unique(keys, return_counts=True)
        postings = np.empty(len(keys), _POSTING_DTYPE)
        postings["term"], postings["count"] = keys & 0xFFFFFFFF, counts
        offsets = (
            lengths_to_offsets(np.bincount(keys >> 32, minlength=len(texts)))
            * _POSTING_DTYPE.itemsize
        )
        packed = (
            Texts(postings.view(np.uint8), offsets).strings().view(pa.large_binary())
        )
        return {"length": words.counts(), "postings": packed}

    def plan(self, weights: np.ndarray) -> tuple[list[Query], np.ndarray]:
        """The queries with their rarest terms first, and the pairs that they need bounds for."""
        pairs: dict[tuple[int, int], int] = {}
        queries = []
        for terms in self.terms:
            terms = terms[np.argsort(-weights[terms], kind="stable")]
            neighbours = zip(terms[:-1].tolist(), terms[1:].tolist())
            numbers = [pairs.setdefault(pair, len(pairs)) for pair in neighbours]
            queries.append(Query(terms, np.array(numbers, np.int64)))
        return queries, np.array(list(pairs), np.int64).reshape(-1, 2)


@dataclass(frozen=True)
class _Statistics:
    """The documents that have any term, all their terms, and each query term's weight."""

    n_documents: int
    n_terms: int
    weights: np.ndarray

    @classmethod
    def of(cls, index: DataFrame, vocabulary_size: int) -> "_Statistics":
        def count_holders(batches: Batches) -> Iterator[dict]:
            holders = np.zeros(vocabulary_size, np.int64)
            for batch in batches:
                holders += np.bincount(
                    _unpack_postings(batch)[1]["term"], minlength=vocabulary_size
                )
            yield {"term": np.flatnonzero(holders), "holders": holders[holders > 0]}

        n_documents, n_terms = index.agg(
            F.count_if(F.col("length") > 0), F.sum("length")
        ).first()
        counts = map_batches(
            index.select("postings"), count_holders, "term long, holders long"
        )
        weights = np.zeros(vocabulary_size, np.int64)
        for term, holders in counts.groupBy("term").sum("holders").collect():
            weights[term] = math.floor(
                1000 * math.log((2 * n_documents + 2) / (2 * holders + 1))
            )
        return cls(n_documents, n_terms or 1, weights)

    def impacts(
        self,
        postings: np.ndarray,
        documents: np.ndarray,
        lengths: list[int],
        ranking: BM25Config,
    ) -> np.ndarray:
        """What each posting adds to its document's score."""
        # Python's integers, since the product may pass 64 bits for a long text in a large corpus.
        scale = ranking.length_percent * self.n_documents
        rest = 100 - ranking.length_percent
        norms = np.array(
            [rest + scale * length // self.n_terms for length in lengths], np.int64
        )
        counts = postings["count"].astype(np.int64)
        damped = 1000 * counts + ranking.saturation_tenths * norms[documents]
        return self.weights[postings["term"]] * (1_000_000_000 * counts // damped)


def _search_block(
    rows: DataFrame, block: _QueryBlock, ranking: BM25Config
) -> DataFrame:
    schema = "doc_id long, length long, postings binary"
    index = materialize(map_texts(rows, block.count_terms, schema, BATCH_BYTES))
    task = partial(
        _top_k_per_partition,
        block,
        _Statistics.of(index, len(block.vocabulary)),
        ranking,
    )
    return map_batches(index, task, "query long, item_id long, doc_id long, score long")


def _top_k_per_partition(
    block: _QueryBlock, corpus: _Statistics, ranking: BM25Config, batches: Batches
) -> Iterator[dict]:
    """Each query's best documents. What one segment has found raises the bar for the next."""
    queries, pairs = block.plan(corpus.weights)
    best = [np.zeros(0, _HIT_DTYPE) for _ in queries]
    for rows in _iter_segments(batches, ranking.segment_bytes):
        documents, postings = _unpack_postings(rows)
        impacts = corpus.impacts(
            postings, documents, rows["length"].to_pylist(), ranking
        )
        segment = Segment.invert(
            documents, postings["term"], impacts, len(corpus.weights), pairs
        )
        entries = np.zeros(len(rows), _HIT_DTYPE)
        entries["unnamed"] = rows["doc_id"].is_null().to_numpy(zero_copy_only=False)
        entries["doc_id"] = rows["doc_id"].fill_null(0).to_numpy()
        for number, query in enumerate(queries):
            bar = max(kth_largest_score(best[number]["score"], ranking.k), 1)
            matches = segment.search(query, ranking.k, bar)
            found = entries[matches.documents]
            found["score"] = matches.scores
            hits = np.concatenate([best[number], found])
            order = np.lexsort((hits["doc_id"], hits["unnamed"], -hits["score"]))
            best[number] = hits[order[: ranking.k]]
    if best:
        hits = np.concatenate(best)
        query = parent_indices(lengths_to_offsets(list(map(len, best))))
        yield {
            "query": query,
            "item_id": block.item_ids.take(query),
            "doc_id": pa.array(hits["doc_id"].copy(), mask=hits["unnamed"].copy()),
            "score": hits["score"].copy(),
        }


def _iter_segments(batches: Batches, n_bytes: int) -> Iterator[pa.RecordBatch]:
    held: list[pa.RecordBatch] = []
    for batch in batches:
        held.append(batch)
        if sum(each.nbytes for each in held) >= n_bytes:
            yield pa.concat_batches(held)
            held = []
    if held:
        yield pa.concat_batches(held)


def _unpack_postings(rows: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """The row that each posting belongs to, and the postings."""
    packed = Texts.of(rows["postings"])
    return parent_indices(packed.offsets // _POSTING_DTYPE.itemsize), packed.data.view(
        _POSTING_DTYPE
    )
