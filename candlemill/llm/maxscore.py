"""Top-k search over an inverted index segment, using MaxScore with term-pair upper bounds.

MaxScore processes the rarest query terms first. Once the remaining terms cannot raise an unseen
document to the k-th best score, their posting lists are only probed for the remaining candidates
(Turtle and Flood, "Query Evaluation: Strategies and Optimizations", 1995).

Summing per-term maximum impacts gives a loose upper bound, because the maxima come from different
documents. Intersecting two posting lists gives the pair's maximum contribution to one document,
which for rare terms is often no more than the larger of the two individual maxima.
"""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from candlemill.llm.flat import lengths_to_offsets


class Query(NamedTuple):
    """Query `terms`, rarest first, and the ids of the `pairs` of adjacent terms."""

    terms: np.ndarray
    pairs: np.ndarray


class Matches(NamedTuple):
    """Matching documents, their total scores and the number of postings visited."""

    documents: np.ndarray
    scores: np.ndarray
    n_visited: int


@dataclass(frozen=True)
class Segment:
    """An inverted index segment: per-term posting lists with impacts, sorted by document.

    Attributes:
        offsets: start offset of each term's posting list.
        maxima: maximum impact of each term.
        joint_maxima: maximum summed impact of each pair over documents containing both terms.
    """

    n_documents: int
    offsets: np.ndarray
    documents: np.ndarray
    impacts: np.ndarray
    maxima: np.ndarray
    joint_maxima: np.ndarray

    @classmethod
    def invert(
        cls,
        documents: np.ndarray,
        terms: np.ndarray,
        impacts: np.ndarray,
        n_terms: int,
        pairs: np.ndarray,
    ) -> "Segment":
        """Build a segment from postings sorted by document, with joint maxima for `pairs`."""
        term_order = np.argsort(terms, kind="stable")
        lengths = np.bincount(terms, minlength=n_terms)
        segment = cls(
            n_documents=int(documents.max(initial=-1)) + 1,
            offsets=lengths_to_offsets(lengths),
            documents=documents[term_order],
            impacts=impacts[term_order],
            maxima=np.zeros(n_terms, np.int64),
            joint_maxima=np.zeros(len(pairs), np.int64),
        )
        np.maximum.at(segment.maxima, terms, impacts)
        for pair_id in np.flatnonzero(lengths[pairs].all(axis=1)):
            segment.joint_maxima[pair_id] = segment.intersect(*pairs[pair_id])[1].max(
                initial=0
            )
        return segment

    def postings(self, term: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the documents and impacts in a term's posting list."""
        term_slice = slice(self.offsets[term], self.offsets[term + 1])
        return self.documents[term_slice], self.impacts[term_slice]

    def probe(self, term: int, candidates: np.ndarray) -> np.ndarray:
        """Look up a term's impact on each candidate by binary search, returning 0 if absent."""
        documents, impacts = self.postings(term)
        if not len(documents):
            return np.zeros(len(candidates), np.int64)
        positions = np.minimum(documents.searchsorted(candidates), len(documents) - 1)
        return np.where(documents[positions] == candidates, impacts[positions], 0)

    def intersect(
        self, rare_term: int, common_term: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the documents on which both terms have an impact, with the summed impacts."""
        documents, impacts = self.postings(rare_term)
        common_impacts = self.probe(common_term, documents)
        return (
            documents[common_impacts > 0],
            (impacts + common_impacts)[common_impacts > 0],
        )

    def bounds(self, query: Query) -> list[int]:
        """Return an upper bound on the score contribution of each suffix of the query.

        Each term is counted alone or paired with its neighbour, whichever gives the tighter bound.
        """
        term_bounds = self.maxima[query.terms]
        pair_bounds = np.maximum.reduce(
            [term_bounds[:-1], term_bounds[1:], self.joint_maxima[query.pairs]]
        )
        suffix_bounds = [0, *term_bounds[-1:].tolist()]
        for term_bound, pair_bound in zip(
            term_bounds[-2::-1].tolist(), pair_bounds[::-1].tolist()
        ):
            suffix_bounds.append(
                min(term_bound + suffix_bounds[-1], pair_bound + suffix_bounds[-2])
            )
        return suffix_bounds[::-1]

    def search(self, query: Query, k: int, threshold: int = 1) -> Matches:
        """Return documents scoring at least `threshold`, including the top `k` and all ties."""
        terms = query.terms.tolist()
        bounds = self.bounds(query)
        partial_scores = np.zeros(self.n_documents, np.int64)
        term_idx = 0
        n_visited = 0
        while bounds[term_idx] >= threshold:
            documents, impacts = self.postings(terms[term_idx])
            partial_scores[documents] += impacts
            threshold = max(threshold, kth_largest_score(partial_scores[documents], k))
            term_idx = term_idx + 1
            n_visited = n_visited + len(documents)

        documents = np.flatnonzero(partial_scores >= threshold - bounds[term_idx])
        scores = partial_scores[documents]
        for term, remaining_bound in zip(terms[term_idx:], bounds[term_idx + 1 :]):
            if not len(documents):
                break
            scores = scores + self.probe(term, documents)
            n_visited = n_visited + len(documents)
            threshold = max(threshold, kth_largest_score(scores, k))
            is_candidate = scores >= threshold - remaining_bound
            documents = documents[is_candidate]
            scores = scores[is_candidate]
        return Matches(documents, scores, n_visited)


def kth_largest_score(scores: np.ndarray, k: int) -> int:
    """Return the `k`-th largest score, or 0 if there are fewer than `k` scores."""
    return int(np.partition(scores, -k)[-k]) if len(scores) >= k else 0
