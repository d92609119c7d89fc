"""Find near-duplicate documents with a self-join on the Jaccard similarity of word n-grams.

1. Deduplicate identical texts with a partial aggregate.
2. Shuffle by MinHash band hash. Texts that share an LSH bucket are candidates.
3. Partition texts with candidates into size-bounded blocks, co-locating similar texts. A text is
   on the build side of its own block, and on the probe side (`is_guest`) of each earlier block
   that contains one of its candidates. A tile is a block plus a bounded subset of its probe texts,
   so each candidate pair belongs to exactly one tile.
4. Verify each tile's pairs on the full n-gram sets. A tile returns per-text link counts and a
   spanning forest, so pairs are never materialized as rows and large groups span many tasks.
5. Merge the forests into clusters.

A large group would need a tile for each pair of its blocks, so its core is found first, in linear
time, and pairs within the core are skipped. When counting links, the core is a clique: texts so
close to the group's consensus that any two must be linked. When only clusters are needed, the core
is a connected component found in one round of comparisons.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import groupby
from operator import attrgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from candlemill.llm.batches import Batches, map_batches, map_texts, iter_text_chunks
from candlemill.llm.columns import doc_id, text_digest, sanitize_text
from candlemill.llm.flat import to_list_array
from candlemill.llm.minhash import Banding, hash_word_ngrams
from candlemill.plans.components import component_roots
from candlemill.plans.lookup import Lookup
from candlemill.plans.scratch import materialize

# Texts sampled from a large group. Its consensus is the n-grams found in a majority of the sample.
_CONSENSUS_SAMPLE_SIZE = 9


@dataclass(frozen=True)
class SimilarityConfig:
    """Matching criteria and block sizes for near-duplicate detection.

    `recall` is the probability of finding a pair exactly at `threshold`; it is higher for more
    similar pairs. A block holds about `block_grams` n-grams or `block_texts` texts, whichever limit
    is reached first. Neither limit affects the result.
    """

    n: int = 5
    threshold: float = 0.8
    recall: float = 0.9999
    max_hashes: int = 192
    block_grams: int = 1 << 20
    block_texts: int = 256

    def banding(self) -> Banding:
        """Return the LSH band and row counts for this configuration."""
        return Banding.for_recall(self.threshold, self.recall, self.max_hashes)


def cluster_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Cluster near-duplicates, returning `doc_id`, `class_id` and `n_links` for every row.

    Two rows are linked if their sets of lower-cased word n-grams meet the similarity threshold.
    `n_links` counts the other rows linked to a row, including identical texts and duplicate rows.
    A cluster is a connected component; its `class_id` is its minimum `doc_id`, or null if all its
    ids are null. Texts with fewer than `n` words link only to texts with the same words, so null
    and blank texts form one cluster. Texts are never truncated, other columns are not read, and
    empty input returns an empty result.
    """
    sketches = _compute_sketches(docs, similarity)
    texts = _distinct_texts(sketches, similarity)
    links = _count_links(docs, texts, similarity)
    n_links = (F.zeroifnull("links") + F.col("copies") - 1).alias("n_links")
    clusters = _cluster_texts(texts, links).select("digest", "class_id", n_links)
    rows = Lookup(clusters, ["digest"]).attach(
        sketches.select("doc_id", "digest"), "left"
    )
    return rows.select(
        "doc_id",
        F.coalesce("class_id", "doc_id").alias("class_id"),
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep the row with the minimum `doc_id` in each cluster, preserving all columns.

    Null ids sort last. Ties are broken by text digest and then by a hash of the row's JSON, so the
    result is independent of input order. Clusters are defined as in `cluster_near_duplicates`.
    Columns may have any names, and empty input returns an empty result.
    """
    texts = _distinct_texts(_compute_sketches(docs, similarity), similarity)
    clusters = _cluster_texts(texts, _find_spanning_links(docs, texts, similarity))
    cluster_lookup = Lookup(clusters.select("digest", "class_id", "stays"), ["digest"])
    rows = docs.select(F.struct("*").alias("row"), doc_id(), text_digest())
    min_id_rows = cluster_lookup.attach(rows).where(
        F.col("stays") & F.equal_null("doc_id", "class_id")
    )
    representatives = min_id_rows.groupBy("digest").agg(
        F.min_by("row", F.md5(F.to_json("row"))).alias("row")
    )
    return (
        cluster_lookup.attach(rows, "anti")
        .select("row.*")
        .union(representatives.select("row.*"))
    )


def _compute_sketches(docs: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    banding = similarity.banding()

    def sketch_batch(texts: pa.Array) -> dict:
        ngrams, offsets = hash_word_ngrams(texts, similarity.n)
        hashes = banding.band_hashes(ngrams, offsets).ravel()
        bands = to_list_array(hashes, np.arange(len(offsets)) * banding.bands)
        return {"n_grams": np.diff(offsets), "bands": bands}

    schema = "doc_id long, digest binary, n_grams long, bands array<long>"
    rows = docs.select(doc_id(), text_digest(), sanitize_text())
    return materialize(map_texts(rows, sketch_batch, schema, chunk_bytes=1 << 19))


def _distinct_texts(sketches: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Deduplicate texts by digest, assigning each a `node` id and a `weight` for block sizing."""
    min_weight = similarity.block_grams // similarity.block_texts
    texts = sketches.groupBy("digest").agg(
        F.min("doc_id").alias("first_id"),
        F.count("*").alias("copies"),
        F.greatest(F.max("n_grams"), F.lit(min_weight)).alias("weight"),
        F.first("bands").alias("bands"),
    )
    return materialize(texts.withColumn("node", F.monotonically_increasing_id()))


def _find_similar_pairs(
    docs: DataFrame,
    texts: DataFrame,
    node_groups: DataFrame,
    similarity: SimilarityConfig,
) -> DataFrame:
    """Verify all candidate pairs except those within a core."""
    assignments = _assign_tiles(
        _assign_blocks(node_groups, similarity.block_grams), similarity.block_grams
    )
    return _verify_candidates(
        assignments.join(_fetch_node_texts(docs, texts, node_groups), "node"),
        similarity,
    )


def _count_links(
    docs: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Count every text's links, deriving the counts within a clique from its size."""
    node_groups = _homes(texts)
    oversized_groups = _find_oversized_keys(node_groups, "home", similarity.block_grams)
    if not oversized_groups.n_rows:
        return _find_similar_pairs(docs, texts, node_groups, similarity)
    skewed_nodes = oversized_groups.attach(node_groups).withColumn(
        "tile", F.xxhash64("home", _node_salt())
    )
    sample_bucket = F.pmod(F.hash("node"), F.lit(_CONSENSUS_SAMPLE_SIZE))
    samples = skewed_nodes.groupBy("home", sample_bucket).agg(
        F.min("node").alias("node")
    )
    probe_rows = skewed_nodes.select("home", "tile").distinct().join(samples, "home")
    assignments = probe_rows.select("node", "tile", F.lit(True).alias("is_guest"))
    assignments = assignments.union(
        skewed_nodes.select("node", "tile", F.lit(False))
    ).withColumn("part", F.lit(0))
    tiles = _in_tiles(
        assignments.join(_fetch_node_texts(docs, texts, skewed_nodes), "node")
    )
    find_cliques = partial(_find_consensus_cliques, similarity=similarity)
    clique_nodes = materialize(
        map_batches(tiles, find_cliques, "node long, copies long")
    )

    members = node_groups.join(clique_nodes, "node").groupBy("home")
    cliques = members.agg(
        F.min("node").alias("anchor"), F.sum("copies").alias("n_rows")
    )
    annotated = Lookup(cliques, ["home"]).attach(
        node_groups.join(clique_nodes, "node", "left"), "left"
    )
    annotated = materialize(annotated)
    in_clique = F.col("copies").isNotNull()
    links = (F.col("n_rows") - F.col("copies")).alias("links")
    group_key = F.when(in_clique, _group_key(F.col("anchor"), loose=False)).otherwise(
        F.col("home")
    )
    regrouped = annotated.select("node", "weight", group_key.alias("home"), "buckets")
    clique_links = annotated.where(in_clique).select("node", "anchor", links)
    return clique_links.union(_find_similar_pairs(docs, texts, regrouped, similarity))


def _find_spanning_links(
    docs: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Find enough links to connect every cluster, skipping most links within large clusters.

    Each block of an oversized group is verified independently, probed only by the node in the
    group key. Any resulting component that exceeds the block capacity becomes a core.
    """
    node_groups = _homes(texts)
    oversized_groups = _find_oversized_keys(node_groups, "home", similarity.block_grams)
    if not oversized_groups.n_rows:
        return _find_similar_pairs(docs, texts, node_groups, similarity)
    skewed_nodes = oversized_groups.attach(node_groups).withColumn(
        "tile", F.xxhash64("home", _node_salt())
    )
    probe_rows = skewed_nodes.select(
        "home.node", "tile", F.lit(True).alias("is_guest")
    ).distinct()
    assignments = probe_rows.union(
        skewed_nodes.select("node", "tile", F.lit(False))
    ).withColumn("part", F.lit(0))
    initial_links = _verify_candidates(
        assignments.join(_fetch_node_texts(docs, texts, assignments), "node"),
        similarity,
    )

    with_roots = node_groups.join(
        component_roots(initial_links.select("node", "anchor")), "node", "left"
    )
    with_roots = with_roots.withColumn("root", F.coalesce("root", "node"))
    with_parts = _find_oversized_keys(
        with_roots, "root", similarity.block_grams
    ).attach(with_roots, "left")
    core_key = F.when(
        F.col("parts").isNotNull(), _group_key(F.col("root"), loose=False)
    )
    regrouped = with_parts.select(
        "node", "weight", F.coalesce(core_key, "home").alias("home"), "buckets"
    )
    return initial_links.union(
        _find_similar_pairs(docs, texts, materialize(regrouped), similarity)
    )


def _verify_candidates(
    tiled_texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return the `links` count and a connected `anchor` for each linked `node` in each tile."""
    verify = partial(_verify_tiles, similarity=similarity)
    return materialize(
        map_batches(
            _in_tiles(tiled_texts), verify, "node long, anchor long, links long"
        )
    )


def _in_tiles(tiled_texts: DataFrame) -> DataFrame:
    return tiled_texts.repartition("tile").sortWithinPartitions(
        "tile", "is_guest", "node"
    )


def _cluster_texts(texts: DataFrame, links: DataFrame) -> DataFrame:
    """Return `digest`, `class_id`, `copies`, `links` and `stays` for duplicated or linked texts."""
    link_counts = links.groupBy("node").agg(F.sum("links").alias("links"))
    members = materialize(
        texts.select("node", "digest", "first_id", "copies")
        .join(link_counts, "node", "left")
        .where((F.col("copies") > 1) | F.col("links").isNotNull())
        .join(component_roots(links.select("node", "anchor")), "node", "left")
        .withColumn("root", F.coalesce("root", "node"))
    )
    sort_key = F.struct(F.col("first_id").isNull(), "first_id", "digest")
    representatives = members.groupBy("root").agg(
        F.min("first_id").alias("class_id"), F.min_by("node", sort_key).alias("head")
    )
    is_representative = (F.col("node") == F.col("head")).alias("stays")
    clustered = Lookup(representatives, ["root"]).attach(members)
    return clustered.select("digest", "class_id", "copies", "links", is_representative)


def _homes(texts: DataFrame) -> DataFrame:
    """Return `node`, `weight`, group key (`home`) and shared `buckets` for texts with candidates.

    The key is the minimum node id among a text and its candidates, which co-locates most clusters.
    """
    postings = texts.select("node", "weight", F.explode("bands").alias("bucket"))
    buckets = postings.groupBy("bucket").agg(
        F.min("node").alias("least"), F.count("*").alias("n")
    )
    shared_buckets = Lookup(buckets.where(F.col("n") > 1).drop("n"), ["bucket"])
    return materialize(
        shared_buckets.attach(postings)
        .groupBy("node", "weight")
        .agg(
            _group_key(F.min("least"), loose=True),
            F.collect_list("bucket").alias("buckets"),
        )
    )


def _group_key(node: Column, loose: bool) -> Column:
    """Build the key for a group of co-located texts. Unless `loose`, they form a cluster's core.

    Cores sort first, so the few texts near a core are replicated to it rather than the reverse.
    """
    return F.struct(F.lit(loose).alias("loose"), node.alias("node")).alias("home")


def _assign_blocks(node_groups: DataFrame, capacity: int) -> DataFrame:
    """Assign texts to blocks, salting groups that exceed `capacity`."""
    block = F.struct("home", _node_salt().alias("part")).alias("block")
    oversized_groups = _find_oversized_keys(node_groups, "home", capacity)
    return oversized_groups.attach(node_groups, "left").select(
        "node", "weight", "buckets", block
    )


def _assign_tiles(node_blocks: DataFrame, capacity: int) -> DataFrame:
    """Return `node`, `tile`, `part` and `is_guest` for every tile that a text belongs to.

    A block's tiles are numbered by `part`. Its build texts are replicated to all of them but only
    compared with each other in part 0, which core blocks omit. Blocks are joined on bucket, and
    individual texts only on their own block, so a skewed bucket has one row per block and its
    probe rows are generated across many tasks. Each block is joined to its target groups before
    expanding to their blocks, so blocks of the same core are never paired.
    """
    block_buckets = node_blocks.select(
        "block", F.explode("buckets").alias("bucket")
    ).distinct()
    targets = block_buckets.select(
        "bucket", "block.home", F.col("block").alias("visited")
    )
    target_group = F.col("home")
    source_group = F.col("block.home")
    block_pairs = (
        block_buckets.join(targets.select("bucket", "home").distinct(), "bucket")
        .where(
            (target_group < source_group)
            | ((target_group == source_group) & source_group["loose"])
        )
        .join(targets, ["bucket", "home"])
        .where(F.col("visited") < F.col("block"))
        .groupBy("block", "visited")
        .agg(F.collect_list("bucket").alias("common"))
    )
    probes = materialize(
        node_blocks.join(block_pairs, "block")
        .where(F.arrays_overlap("buckets", "common"))
        .select("node", "weight", F.col("visited").alias("block"))
    )
    probe_rows = probes.select("node", "block", F.lit(True).alias("is_guest"))
    all_rows = probe_rows.union(node_blocks.select("node", "block", F.lit(False)))
    all_parts = F.sequence(F.lit(0), F.coalesce("parts", F.lit(1)) - 1)
    parts = F.when(F.col("is_guest"), F.array(_node_salt())).otherwise(all_parts)
    return (
        _find_oversized_keys(probes, "block", capacity)
        .attach(all_rows, "left")
        .withColumn("part", F.explode(parts))
        .withColumn("part", F.col("part") + (~F.col("block.home.loose")).cast("long"))
        .select("node", F.xxhash64("block", "part").alias("tile"), "part", "is_guest")
    )


def _find_oversized_keys(rows: DataFrame, key: str, capacity: int) -> Lookup:
    """Return keys whose total weight exceeds `capacity`, with the number of `parts` each needs."""
    sizes = rows.groupBy(key).agg(F.ceil(F.sum("weight") / capacity).alias("parts"))
    return Lookup(sizes.where(F.col("parts") > 1), [key])


def _node_salt() -> Column:
    return F.pmod(F.xxhash64("node"), F.coalesce("parts", F.lit(1)))


def _fetch_node_texts(docs: DataFrame, texts: DataFrame, nodes: DataFrame) -> DataFrame:
    """Return `node`, `copies`, `bands` and `text` for `nodes`, using each one's lowest-id row."""
    requested = texts.join(nodes, "node", "semi")
    first_id_lookup = Lookup(requested.select("digest", "first_id", "node"), ["digest"])
    return (
        first_id_lookup.attach(docs.select(doc_id(), text_digest(), "text"))
        .where(F.equal_null("doc_id", "first_id"))
        .select("node", sanitize_text())
        .dropDuplicates(["node"])
        .join(requested.select("node", "copies", "bands"), "node")
    )


class _TileText(NamedTuple):
    tile: int
    part: int
    is_guest: bool
    node: int
    copies: int
    bands: np.ndarray
    grams: np.ndarray


class _Block:
    """An index of a tile's build texts that tracks their link counts and connected components."""

    def __init__(self, build_texts: list[_TileText], threshold: float) -> None:
        self.threshold = threshold
        self.nodes = np.array([text.node for text in build_texts])
        self.copies = np.array([text.copies for text in build_texts])
        self.bands = np.array([text.bands for text in build_texts])
        self.sizes = np.array([len(text.grams) for text in build_texts])
        ngrams = np.concatenate([text.grams for text in build_texts])
        self.grams, ngram_ids = np.unique(ngrams, return_inverse=True)
        self.gram_numbers = np.split(ngram_ids, np.cumsum(self.sizes)[:-1])
        self.anchors = self.nodes.copy()
        self.links = np.zeros(len(build_texts), np.int64)
        if build_texts[0].part == 0:
            self._introduce(build_texts)

    def _introduce(self, build_texts: list[_TileText]) -> None:
        for idx in range(1, len(build_texts)):
            if len(matches := self._partners(build_texts[idx], among=idx)):
                self.links[idx] += self._link(build_texts[idx], matches)
                self._unite(np.append(matches, idx))

    def visit(self, probe_text: _TileText) -> list[tuple]:
        """Link a probe text to matching build texts, and return its output row if any match."""
        matches = self._partners(probe_text, among=len(self.nodes))
        if not len(matches):
            return []
        return [
            (probe_text.node, self._unite(matches), self._link(probe_text, matches))
        ]

    def linked_hosts(self) -> list[tuple]:
        """Return a (node, anchor, links) row for each build text with at least one link."""
        has_links = self.links > 0
        return list(
            zip(self.nodes[has_links], self.anchors[has_links], self.links[has_links])
        )

    def _partners(self, text: _TileText, among: int) -> np.ndarray:
        candidates = np.flatnonzero((self.bands[:among] == text.bands).any(axis=1))
        if not len(candidates):
            return candidates
        ngram_ids = np.searchsorted(self.grams, text.grams) % len(self.grams)
        in_text = np.zeros(len(self.grams), bool)
        in_text[ngram_ids[self.grams[ngram_ids] == text.grams]] = True
        sizes = self.sizes[candidates]
        candidate_ngram_ids = np.concatenate(
            [self.gram_numbers[idx] for idx in candidates.tolist()]
        )
        n_shared = np.add.reduceat(
            in_text[candidate_ngram_ids], np.cumsum(sizes) - sizes, dtype=np.int64
        )
        return candidates[
            n_shared / (sizes + len(text.grams) - n_shared) >= self.threshold
        ]

    def _link(self, text: _TileText, matches: np.ndarray) -> int:
        self.links[matches] += text.copies
        return self.copies[matches].sum()

    def _unite(self, indices: np.ndarray) -> int:
        min_anchor, *other_anchors = sorted(set(self.anchors[indices].tolist()))
        for anchor in other_anchors:
            self.anchors[self.anchors == anchor] = min_anchor
        return min_anchor


def _verify_tiles(batches: Batches, similarity: SimilarityConfig) -> Iterator[dict]:
    link_rows = []
    for _, tile in groupby(_iter_tile_texts(batches, similarity.n), attrgetter("tile")):
        for is_probe_side, texts in groupby(tile, attrgetter("is_guest")):
            if not is_probe_side:
                block = _Block(list(texts), similarity.threshold)
            else:
                link_rows += [
                    row for probe_text in texts for row in block.visit(probe_text)
                ]
        link_rows += block.linked_hosts()
        if len(link_rows) >= 10_000:
            yield _as_columns(link_rows)
            link_rows = []
    yield _as_columns(link_rows)


def _find_consensus_cliques(
    batches: Batches, similarity: SimilarityConfig
) -> Iterator[dict]:
    """Yield each tile's build texts that form a clique around the consensus of its probe texts.

    The intersection of two texts is at least the consensus minus their missing n-grams, and their
    union is at most the consensus plus their extra n-grams. They must therefore be linked if each
    uses less than half of the slack that the threshold allows.
    """
    threshold = similarity.threshold
    for _, tile in groupby(_iter_tile_texts(batches, similarity.n), attrgetter("tile")):
        build_texts, samples = (
            list(texts) for _, texts in groupby(tile, attrgetter("is_guest"))
        )
        ngrams, counts = np.unique(
            np.concatenate([sample.grams for sample in samples]), return_counts=True
        )
        consensus, members = ngrams[2 * counts > len(samples)], []
        for text in build_texts:
            n_shared = len(np.intersect1d(text.grams, consensus, assume_unique=True))
            n_missing = len(consensus) - n_shared
            n_extra = len(text.grams) - n_shared
            if n_missing + threshold * n_extra < (1 - threshold) * len(consensus) / 2:
                members.append(text)
        yield {
            "node": [text.node for text in members],
            "copies": [text.copies for text in members],
        }


def _as_columns(rows: list[tuple]) -> dict:
    return dict(
        zip(("node", "anchor", "links"), np.array(rows, np.int64).reshape(-1, 3).T)
    )


def _iter_tile_texts(batches: Batches, n: int) -> Iterator[_TileText]:
    for chunk in iter_text_chunks(batches):
        ngrams, offsets = hash_word_ngrams(chunk["text"], n)
        bands = chunk["bands"].flatten().to_numpy().reshape(len(chunk), -1)
        fields = (chunk[name].to_pylist() for name in _TileText._fields[:-2])
        for *values, text_ngrams in zip(
            *fields, bands, np.split(ngrams, offsets[1:-1])
        ):
            text_ngrams.sort()
            yield _TileText(
                *values,
                text_ngrams[np.append(True, text_ngrams[1:] != text_ngrams[:-1])],
            )
