"""Per-host template detection, using the suffix arrays of each host's shards.

A template has three parts: slots whose text mostly repeats, or shares a prefix, across different
articles; substrings that occur on nearly all pages, in any slot; and notices, which are whole
blocks that occur in most articles of a section. All thresholds are ratios, so a larger host of the
same kind has the same template. Detection takes two passes:

1. Profiling sums each slot's distinct text to identify the article slots. Each shard also emits
   as candidates the substrings and notices that meet the support threshold on its own pages.
   Anything globally frequent is locally frequent in at least one shard (Savasere, Omiecinski and
   Navathe, "An Efficient Algorithm for Mining Association Rules in Large Databases", 1995).
2. Each shard emits one row per suffix array interval that is a candidate or lies outside the
   article slots. Counts are aggregated by the hash of the head (a suffix's first `depth` words).
   A section's shards also fingerprint the articles that contain each candidate notice, so that
   duplicate articles count once.

A repeat is therefore counted even if all its occurrences are in different shards, and
article-specific substrings, which are the vast majority, are never shuffled.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from candlemill.llm.html_blocks import Zone
from candlemill.llm.page_stream import PageStream

SHARD_KEY = ("host", "shard")

# A page with fewer unique words is a duplicate or an empty template, so it cannot classify slots.
MIN_UNIQUE_WORDS = 20
# An article slot has at least this fraction of the text that varies between the host's pages.
_ARTICLE_SHARE = 0.2
# Any other slot belongs to the template if more than this fraction of it repeats across different
# articles, or if nearly all its blocks start with the same words.
_SLOT_REPEATED, _OPENING_WORDS = 0.5, 2
# Support thresholds for "nearly all" and "most", and the minimum pages for a meaningful ratio.
_NEARLY_ALL, _MOST, _LEAST_PAGES = 0.8, 0.5, 4

# A row's counts are scoped to a host or one of its sections, with `n_pages` in `span` shards. They
# describe a `slot`, a candidate `notice` or, if both are null, a candidate head.
_SCOPE_COLUMNS = ("host", "n_shards", "first_shard", "span", "n_pages")
_SURVEY, _COUNTS = (
    pa.schema(
        dict.fromkeys((*_SCOPE_COLUMNS, "slot", "notice", "hash", *metrics), pa.int64())
    )
    for metrics in (
        ("n_words", "page_words"),
        ("times", "openings", "first_story", "last_story"),
    )
)


def detect_host_templates(shards: GroupedData, depth: int) -> GroupedData:
    """Return the template of each shard's pages, as rows with a `slot`, a `head` or a `notice`.

    `shards` are pages grouped by `SHARD_KEY`, with their `blocks` and `section`. They also carry
    the host's `n_shards` and `n_pages` and the section's `span` and `section_pages`, which are null
    if the host or section fits in one shard. A section occupies consecutive shards, starting at
    `section` modulo `n_shards`.
    """
    profiles = shards.applyInArrow(
        lambda shard: _profile_shard(shard, depth), from_arrow_schema(_SURVEY)
    )
    counts = shards.cogroup(
        _replicate_to_shards(_find_article_slots_and_candidates(profiles))
    ).applyInArrow(
        lambda shard, plan: _count_repeats(shard, plan, depth),
        from_arrow_schema(_COUNTS),
    )
    return _replicate_to_shards(_build_template(counts))


def is_listed(values: np.ndarray, column: pa.ChunkedArray) -> np.ndarray:
    """Return a mask of the values that occur in a column of slots, heads or notices."""
    return np.isin(values, column.drop_null().to_numpy())


def hash_notices(shard: pa.Table, stream: PageStream) -> np.ndarray:
    """Hash each block together with its page's section."""
    return stream.per_block(np.add) ^ shard["section"].to_numpy()[stream.pages]


def is_original(
    stream: PageStream, is_unique: np.ndarray, is_shared: np.ndarray
) -> np.ndarray:
    """Return a mask of the pages with more than twice as many unique words as shared words.

    Any other page is a duplicate or a revision of an article, so its shared text is main content.
    """
    return stream.words_per_page(is_unique) > 2 * stream.words_per_page(is_shared)


def _profile_shard(shard: pa.Table, depth: int) -> pa.Table:
    """Return the shard's block hashes and word counts, and its candidate heads and notices."""
    n_pages = _get_host_scope(shard)["n_pages"]
    if n_pages < 2:
        return _SURVEY.empty_table()
    stream = PageStream(shard["blocks"].combine_chunks(), depth)
    n_words = stream.words.counts()
    slot_idx = np.unique(stream.slots, return_inverse=True)[1]
    slot_page_idx = np.unique(
        slot_idx * stream.n_pages + stream.pages, return_inverse=True
    )[1]
    blocks = _build_host_rows(
        _SURVEY,
        shard,
        slot=stream.slots,
        hash=stream.per_block(np.add),
        n_words=n_words,
        page_words=np.bincount(slot_page_idx, n_words).astype(np.int64)[slot_page_idx],
    )
    if n_pages < _LEAST_PAGES:
        return blocks
    frequent = stream.once_each(stream.page_counts() >= _NEARLY_ALL * stream.n_pages)
    heads = _build_host_rows(_SURVEY, shard, hash=stream.heads[frequent])
    return pa.concat_tables(
        [blocks, heads, _find_notice_candidates(shard, stream, depth)]
    )


def _find_notice_candidates(
    shard: pa.Table, stream: PageStream, depth: int
) -> pa.Table:
    """Find long blocks on most of a section's pages in this shard, unless marked as the article."""
    sections = shard["section"].to_numpy()
    _, section_idx, n_local_pages = np.unique(
        sections, return_inverse=True, return_counts=True
    )
    n_pages = np.maximum(
        shard["section_pages"].fill_null(0).to_numpy(), n_local_pages[section_idx]
    )
    is_eligible = np.isin(stream.zones, [Zone.UNMARKED, Zone.MAIN]) & (
        stream.words.counts() >= depth
    )
    pairs = np.unique(
        np.stack([hash_notices(shard, stream), stream.pages])[:, is_eligible], axis=1
    )
    hashes, first_idx, page_counts = np.unique(
        pairs[0], return_index=True, return_counts=True
    )
    page = pairs[1, first_idx]
    is_candidate = (page_counts >= _MOST * n_local_pages[section_idx[page]]) & (
        n_pages[page] >= _LEAST_PAGES
    )
    page = page[is_candidate]
    return _build_host_rows(
        _SURVEY,
        shard,
        notice=hashes[is_candidate],
        first_shard=sections[page] % _get_host_scope(shard)["n_shards"],
        span=shard["span"].fill_null(1).to_numpy()[page],
        n_pages=n_pages[page],
    )


def _find_article_slots_and_candidates(profiles: DataFrame) -> DataFrame:
    """Return each host's article slots and its deduplicated candidate heads and notices.

    A slot's `variety` is the word count of its distinct blocks minus its largest word count on one
    page. A slot has no variety if it is identical on every page, however long, or occurs on only
    one page. The window partition holds the remaining slots, so the site's layout bounds its size.
    """
    blocks = profiles.groupBy(*_SCOPE_COLUMNS, "slot", "notice", "hash").agg(
        F.max("n_words").alias("n_words"), F.max("page_words").alias("page_words")
    )
    is_candidate = F.col("slot").isNull()
    variety = F.col("variety")
    return (
        blocks.groupBy(*_SCOPE_COLUMNS, "slot", "notice", _candidate_head())
        .agg((F.sum("n_words") - F.max("page_words")).alias("variety"))
        .where(is_candidate | (variety > 0))
        .withColumn(
            "in_all", F.sum(variety).over(Window.partitionBy("host", "head", "notice"))
        )
        .where(is_candidate | (variety >= _ARTICLE_SHARE * F.col("in_all")))
    )


def _count_repeats(shard: pa.Table, plan: pa.Table, depth: int) -> pa.Table:
    """Count the shard's occurrences of each candidate and of all heads outside article slots."""
    if not (len(shard) and len(plan)):
        return _COUNTS.empty_table()
    stream = PageStream(shard["blocks"].combine_chunks(), depth)
    counts = [
        _count_candidate_heads(stream, plan["head"]),
        _count_notices(shard, stream, plan),
    ]
    counts += _count_slot_heads(stream, plan["slot"])
    return pa.concat_tables(
        _build_host_rows(_COUNTS, shard, **columns) for columns in counts
    )


def _count_candidate_heads(stream: PageStream, candidates: pa.ChunkedArray) -> dict:
    """Count the pages containing each candidate head. Only blocks with a candidate are sorted."""
    has_candidate = np.zeros(len(stream.slots), bool)
    has_candidate[stream.head_blocks[is_listed(stream.heads, candidates)]] = True
    filtered = stream.only(has_candidate)
    matches = filtered.once_each(is_listed(filtered.heads, candidates))
    return {"hash": filtered.heads[matches], "times": filtered.page_counts()[matches]}


def _count_notices(shard: pa.Table, stream: PageStream, plan: pa.Table) -> dict:
    """Return a row per candidate notice occurrence, with its article's fingerprint as `hash`."""
    candidates = plan.filter(plan["notice"].is_valid()).sort_by("notice")
    hashes = hash_notices(shard, stream)
    is_candidate = is_listed(hashes, plan["notice"])
    matches = candidates.take(
        candidates["notice"].to_numpy().searchsorted(hashes[is_candidate])
    )
    fingerprints = _fingerprint_articles(stream, is_listed(stream.slots, plan["slot"]))[
        stream.pages[is_candidate]
    ]
    return {name: matches[name] for name in (*_SCOPE_COLUMNS, "notice")} | {
        "hash": fingerprints
    }


def _count_slot_heads(stream: PageStream, article_slots: pa.ChunkedArray) -> list[dict]:
    """Count heads and block prefixes per non-article slot, with min/max article fingerprints."""
    in_article = is_listed(stream.slots, article_slots)
    has_article = (
        stream.words_per_page(in_article[stream.word_blocks]) >= MIN_UNIQUE_WORDS
    )
    non_article = stream.only(~in_article & has_article[stream.pages])
    fingerprints = _fingerprint_articles(stream, in_article)[non_article.pages]

    def count_by_slot(
        count_col: str, blocks: np.ndarray | slice, **keys: np.ndarray
    ) -> dict:
        rows = pa.table(
            {"slot": non_article.slots[blocks], "story": fingerprints[blocks], **keys}
        )
        aggregations = [("story", "count"), ("story", "min"), ("story", "max")]
        aggregated = rows.group_by(["slot", *keys], use_threads=False).aggregate(
            aggregations
        )
        source_cols = {
            count_col: "story_count",
            "first_story": "story_min",
            "last_story": "story_max",
        }
        return {
            name: aggregated[source_cols.get(name, name)]
            for name in ("slot", "hash", *source_cols)
        }

    return [
        count_by_slot(
            "times",
            non_article.head_blocks,
            interval=non_article.intervals(),
            hash=non_article.heads,
        ),
        count_by_slot(
            "openings", slice(None), hash=non_article.openings(_OPENING_WORDS)
        ),
    ]


def _fingerprint_articles(stream: PageStream, in_article: np.ndarray) -> np.ndarray:
    """Fingerprint each page's article so that exact duplicates and most near duplicates match.

    The fingerprint is the minimum head hash in the article's longest block.
    """
    min_hashes = stream.per_block(np.minimum)[in_article]
    pages = stream.pages[in_article]
    longest_first = np.lexsort((min_hashes, -stream.words.counts()[in_article]))
    article_pages, first_idx = np.unique(pages[longest_first], return_index=True)
    fingerprints = np.zeros(stream.n_pages, np.int64)
    fingerprints[article_pages] = min_hashes[longest_first[first_idx]]
    return fingerprints


def _build_template(counts: DataFrame) -> DataFrame:
    heads = counts.groupBy(*_SCOPE_COLUMNS, "slot", "notice", "hash").agg(
        F.sum("times").alias("times"),
        F.sum("openings").alias("openings"),
        (F.min("first_story") < F.max("last_story")).alias("recurs"),
    )
    head_count = F.col("times")
    prefix_count = F.col("openings")
    recurs = F.col("recurs")
    totals = heads.groupBy(*_SCOPE_COLUMNS, "slot", "notice", _candidate_head()).agg(
        F.count("*").alias("n_stories"),
        F.sum(head_count).alias("times"),
        F.sum(F.when(recurs, head_count)).alias("recurring"),
        F.sum(prefix_count).alias("n_blocks"),
        F.max(F.when(recurs, prefix_count)).alias("alike"),
    )

    def meets_support(count_col: str, min_support: float, total_col: str) -> Column:
        return F.col(count_col) >= F.greatest(
            min_support * F.col(total_col), F.lit(_LEAST_PAGES)
        )

    mostly_recurs = F.col("recurring") > _SLOT_REPEATED * head_count
    return totals.where(
        F.when(
            F.col("notice").isNotNull(), meets_support("n_stories", _MOST, "n_pages")
        )
        .when(F.col("slot").isNull(), meets_support("times", _NEARLY_ALL, "n_pages"))
        .otherwise(mostly_recurs | meets_support("alike", _NEARLY_ALL, "n_blocks"))
    )


def _candidate_head() -> Column:
    return F.when(F.coalesce("slot", "notice").isNull(), F.col("hash")).alias("head")


def _replicate_to_shards(df: DataFrame) -> GroupedData:
    first_shard = F.col("first_shard")
    replicated = df.withColumn(
        "shard", F.explode(F.sequence(first_shard, first_shard + F.col("span") - 1))
    )
    shard = (F.col("shard") % F.col("n_shards")).alias("shard")
    return replicated.select(*_SCOPE_COLUMNS, shard, "slot", "head", "notice").groupBy(
        *SHARD_KEY
    )


def _get_host_scope(shard: pa.Table) -> dict[str, int]:
    host, n_shards, n_pages = (
        shard[name][0].as_py() for name in ("host", "n_shards", "n_pages")
    )
    return dict(
        zip(
            _SCOPE_COLUMNS,
            (host, n_shards or 1, 0, n_shards or 1, n_pages or len(shard)),
        )
    )


def _build_host_rows(
    schema: pa.Schema, shard: pa.Table, **columns: np.ndarray
) -> pa.Table:
    """Build a table from `columns`. Scope columns default to the shard's host, the rest to null."""
    n_rows = max(map(len, columns.values()))
    merged = _get_host_scope(shard) | columns
    arrays = {
        name: np.full(n_rows, values, np.int64) for name, values in merged.items()
    }
    return pa.table(
        dict.fromkeys(schema.names, pa.nulls(n_rows, pa.int64())) | arrays, schema
    )
