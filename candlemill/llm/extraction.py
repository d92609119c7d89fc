"""Main text extraction from web pages using per-host template detection.

The token streams of a host's pages are concatenated, and a suffix array finds the long substrings
shared by distinct pages. Repeated text is removed as boilerplate if it is in a template slot that
contains little else, appears on nearly all pages, or is a whole block shared by most articles in a
section. Repetition alone never removes a page's main text, so an article that is published in
several versions, or quotes another, is preserved. Non-repeating boilerplate, such as reader
comments or the menu of a single-page host, is then detected from the markup.

A host too large for one task is split into shards of bounded size, by section and then by page
hash. Counts are aggregated across shards before any text is classified (see `templates`). Pages are
parsed and shuffled once, and every pass reuses that shuffle output.
"""

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlemill.llm.batches import map_texts
from candlemill.llm.columns import sanitize_text
from candlemill.llm.flat import to_list_array, lengths_to_offsets
from candlemill.llm.html_blocks import Zone, parse_blocks
from candlemill.llm.page_stream import PageStream
from candlemill.llm.templates import (
    MIN_UNIQUE_WORDS,
    SHARD_KEY,
    detect_host_templates,
    is_listed,
    is_original,
    hash_notices,
)
from candlemill.plans.lookup import Lookup
from candlemill.plans.scratch import materialize

_HOST_PATTERN = r"^\s*(?:[A-Za-z][A-Za-z0-9+.-]*://|//)?+(?:[^/?#@]*@)?([^/?#:\s]*)"
# The section is the first segment of a URL path that has at least two segments.
_SECTION_PATTERN = _HOST_PATTERN + r"[^/?#]*/([^/?#]+)/[^/?#]"

# Target page bytes per task, and a cap on the task count to keep the shuffle manageable.
_TASK_BYTES, _MOST_TASKS = 8 << 20, 100_000

# If the template covers more than this fraction of a block, the rest is treated as a template
# variable, such as a date or number.
_FILLED_IN_SHARE = 0.8
# Article markup is trusted if it covers more than this fraction of a page's remaining words.
_MARKED_SHARE = 0.15


def extract_main_text(
    pages: DataFrame, min_repeat_tokens: int = 8, shard_bytes: int = 1 << 20
) -> DataFrame:
    """Return `page_id`, `url` and the main `text` per row of `pages` (`page_id`, `url`, `html`).

    Retained blocks are joined with a single space. `n_repeated_words` counts the words removed as
    repeats of at least `min_repeat_tokens` tokens, and `n_marked_words` those removed by markup
    alone. Each task holds about `shard_bytes` of pages at a time, which does not affect the result.

    Null and empty pages produce an empty text. Malformed markup is parsed leniently, with no length
    limit. Pages without a host are grouped as one host. Duplicate rows count as copies of an
    article, and each retains its text. Other columns are not read. Empty input gives empty output.
    """
    if min(min_repeat_tokens, shard_bytes) < 1:
        raise ValueError("repeat_tokens and shard_bytes must be at least 1")
    shards = _parse_and_shard(pages, shard_bytes).groupBy(*SHARD_KEY)
    return shards.cogroup(
        detect_host_templates(shards, min_repeat_tokens)
    ).applyInArrow(
        lambda shard, template: _extract_shard(shard, template, min_repeat_tokens),
        "page_id long, url string, text string, n_repeated_words long, n_marked_words long",
    )


def _parse_and_shard(pages: DataFrame, shard_bytes: int) -> DataFrame:
    """Parse pages and repartition by shard, exceeding the default partition count if needed."""
    url = F.lower(sanitize_text("url"))
    section = F.regexp_replace(F.regexp_extract(url, _SECTION_PATTERN, 2), "[0-9]", "")
    df = pages.select(
        F.col("page_id").cast("long"),
        F.col("url").cast("string"),
        F.xxhash64(F.regexp_extract(url, _HOST_PATTERN, 1)).alias("host"),
        F.xxhash64(section).alias("section"),
        sanitize_text("html"),
    )
    section_stats_df = materialize(
        df.groupBy("host", "section").agg(
            F.sum(F.octet_length("text") + 100).alias("n_bytes"),
            F.count("*").alias("n_rows"),
        )
    )

    def find_oversized_groups(
        keys: list[str], shard_count_col: str, page_count_col: str
    ) -> Lookup:
        shard_count = F.ceil(F.sum("n_bytes") / shard_bytes).alias(shard_count_col)
        sizes_df = section_stats_df.groupBy(*keys).agg(
            shard_count, F.sum("n_rows").alias(page_count_col)
        )
        return Lookup(sizes_df.where(F.col(shard_count_col) > 1), keys)

    df = find_oversized_groups(["host"], "n_shards", "n_pages").attach(df, "left")
    df = find_oversized_groups(["host", "section"], "span", "section_pages").attach(
        df, "left"
    )
    n_shards, span = (F.coalesce(name, F.lit(1)) for name in ("n_shards", "span"))
    shard = F.pmod("section", n_shards) + F.pmod(
        F.xxhash64("page_id", "url", "text"), span
    )
    parsed_df = map_texts(
        df.withColumn("shard", shard % n_shards),
        lambda html: {"blocks": [parse_blocks(page) for page in html.to_pylist()]},
        """page_id long, url string, host long, shard long, n_shards long, n_pages long,
        section long, span long, section_pages long,
        blocks array<struct<text: string, slot: long, zone: byte, suspect: int>>""",
    )
    n_bytes = section_stats_df.agg(F.sum("n_bytes")).first()[0] or 0
    n_partitions = min(math.ceil(n_bytes / _TASK_BYTES), _MOST_TASKS)
    if n_partitions > int(pages.sparkSession.conf.get("spark.sql.shuffle.partitions")):
        return parsed_df.repartition(n_partitions, *SHARD_KEY)
    return parsed_df.repartition(*SHARD_KEY)


def _extract_shard(
    shard: pa.Table, template: pa.Table, min_repeat_tokens: int
) -> pa.Table:
    stream = PageStream(shard["blocks"].combine_chunks(), min_repeat_tokens)
    page_idx = stream.pages[stream.word_blocks]
    zones = stream.zones[stream.word_blocks]
    count_per_page = stream.words_per_page

    is_repeated = _boilerplate_mask(shard, stream, template)
    is_content = _filter_suspect_words(stream, ~is_repeated & (zones != Zone.FURNITURE))
    is_body = is_content & (zones != Zone.HEADLINE)
    min_zone = np.full(len(shard), Zone.UNMARKED)
    for zone in (Zone.MAIN, Zone.ARTICLE):
        n_zone_words = count_per_page(is_body & (zones >= zone))
        min_zone[n_zone_words > _MARKED_SHARE * count_per_page(is_body)] = zone
    keep_mask = is_content & (zones >= min_zone[page_idx])

    main_words = stream.words.strings().filter(keep_mask).cast(pa.string())
    return pa.table(
        {
            "page_id": shard["page_id"],
            "url": shard["url"],
            "text": pc.binary_join(
                to_list_array(
                    main_words, lengths_to_offsets(count_per_page(keep_mask))
                ),
                " ",
            ),
            "n_repeated_words": count_per_page(is_repeated),
            "n_marked_words": count_per_page(~is_repeated & ~keep_mask),
        }
    )


def _boilerplate_mask(
    shard: pa.Table, stream: PageStream, template: pa.Table
) -> np.ndarray:
    """Return a mask of the words that belong to the host's template.

    On pages that fail `is_original`, only template slots are masked, excluding any inside an
    element marked up as the article.
    """
    block_idx = stream.word_blocks
    in_article = stream.zones == Zone.ARTICLE
    in_slot = is_listed(stream.slots, template["slot"])
    is_common = stream.words_under(is_listed(stream.heads, template["head"]))
    n_covered = np.bincount(block_idx[is_common], minlength=len(stream.slots))
    is_templated = n_covered > _FILLED_IN_SHARE * stream.words.counts()
    is_notice = is_listed(hash_notices(shard, stream), template["notice"])
    is_common |= (is_templated | in_slot | is_notice)[block_idx]

    always_drop = in_slot & ~in_article
    is_candidate = (~always_drop & (stream.zones != Zone.FURNITURE))[block_idx]
    is_original_page = is_original(
        stream, is_candidate & ~is_common, is_candidate & is_common
    )
    return always_drop[block_idx] | (
        is_common & is_original_page[stream.pages[block_idx]]
    )


def _filter_suspect_words(stream: PageStream, word_mask: np.ndarray) -> np.ndarray:
    """Exclude words in suspected boilerplate from `word_mask`, except in the page's main group.

    A page's words are grouped by suspect element, with one trusted group for those outside any.
    The main group is the eligible one with the most words in `word_mask`. A suspect group is
    eligible if it has article markup, or if it is long enough and the trusted group has none.
    """
    block_idx = stream.word_blocks
    group_keys, group_idx = np.unique(
        stream.pages << 32 | stream.suspects, return_inverse=True
    )
    page_idx = group_keys >> 32
    trusted = group_keys & 0xFFFFFFFF == 0
    n_words = np.bincount(block_idx[word_mask], minlength=len(group_idx))
    sizes = np.bincount(group_idx, n_words)
    is_article = np.bincount(group_idx, n_words * (stream.zones == Zone.ARTICLE)) > 0
    eligible = (
        trusted
        | is_article
        | (sizes >= MIN_UNIQUE_WORDS)
        & ~np.isin(page_idx, page_idx[trusted & is_article])
    )
    largest_first = np.lexsort((-sizes * eligible, page_idx))
    trusted[largest_first[np.unique(page_idx[largest_first], return_index=True)[1]]] = (
        True
    )
    return word_mask & (trusted & eligible)[group_idx[block_idx]]
