"""Detect licence declarations in documents with a single Aho-Corasick pass."""

import re
from collections import defaultdict
from collections.abc import Mapping
from typing import NamedTuple

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from candlemill.llm.batches import map_texts
from candlemill.llm.columns import doc_id, sanitize_text
from candlemill.llm.flat import Texts, Words, lengths_to_offsets, parent_indices_at
from candlemill.llm.license_expressions import (
    RESTRICTIVENESS_BY_FAMILY,
    Grant,
    Restrictiveness,
    evaluate,
    to_postfix,
)

# Lower-case notice phrases mapped to their licence family.
BASE_PHRASES = {
    "mit license": "mit",
    "apache license": "apache",
    "general public license": "gpl",
}
PHRASES = BASE_PHRASES | {
    "affero general public license": "agpl",
    "all rights reserved": "proprietary",
    "apache licence": "apache",
    "artistic license": "artistic",
    "boost software license": "bsl",
    "bsd license": "bsd",
    "cc by": "cc-by",
    "cc by nc": "cc-by-nc",
    "cc by nd": "cc-by-nd",
    "cc by sa": "cc-by-sa",
    "cc0": "cc0",
    "creative commons attribution": "cc-by",
    "creative commons attribution noderivatives": "cc-by-nd",
    "creative commons attribution noncommercial": "cc-by-nc",
    "creative commons attribution sharealike": "cc-by-sa",
    "eclipse public license": "epl",
    "free documentation license": "gfdl",
    "general public licence": "gpl",
    "gnu gpl": "gpl",
    "isc license": "isc",
    "lesser general public license": "lgpl",
    "library general public license": "lgpl",
    "mit licence": "mit",
    "mozilla public license": "mpl",
    "permission is hereby granted free of charge": "mit",
    "redistribution and use in source and binary forms": "bsd",
    "released into the public domain": "public-domain",
}

_SPDX_TAG = "spdx license identifier"
_TAG_SEPARATOR_RE = re.compile(r"[ \t]*:?")

# Uncertainty factors for the confidence score: per valid SPDX tag and per notice phrase family.
_TAG_DOUBT, _NOTICE_DOUBT = 0.02, 0.25

_SCHEMA = """
    doc_id long, n_words long, notices array<struct<phrase: string, label: string, word: long>>,
    expressions array<string>, labels array<string>, terms string, score double
"""
_UNLICENSED = {
    "notices": [],
    "expressions": [],
    "labels": [],
    "terms": None,
    "score": 0.0,
}


def scan_licenses(docs: DataFrame, phrases: Mapping[str, str] = PHRASES) -> DataFrame:
    """Extract licence metadata for each row. Words are runs of a-z, digits and non-ASCII.

    - `n_words`: the word count.
    - `notices`: every phrase match, with its zero-based word offset.
    - `expressions`: the expressions in SPDX identifier tags. Malformed ones are skipped.
    - `labels`: the sorted licence families from notices and expressions, ignoring phrases nested
      in a longer match.
    - `terms`: the most restrictive terms found, or null if there are none.
    - `score`: confidence, from 0 to 1, that the text declares a licence.

    Null and empty texts produce zero words, empty lists and score 0. Texts are never truncated,
    duplicate rows are preserved, other columns are not read, and empty input returns an empty
    result.
    """
    automaton = ahocorasick.Automaton()
    for phrase in (*phrases, _SPDX_TAG):
        automaton.add_word(_join_words(_tokenize(pa.array([phrase]))), phrase)
    automaton.make_automaton()
    phrase_lengths = {
        phrase: len(_tokenize(pa.array([phrase])).starts)
        for phrase in (*phrases, _SPDX_TAG)
    }

    def scan_batch(texts: pa.Array) -> dict:
        words = _tokenize(texts)
        space_offsets = lengths_to_offsets(words.ends - words.starts + 1)
        matches_by_text = defaultdict(list)
        for end, phrase in automaton.iter(_join_words(words)):
            stop = int(np.searchsorted(space_offsets, end))
            text_idx = parent_indices_at(words.offsets, stop - phrase_lengths[phrase])
            if stop <= words.offsets[text_idx + 1]:
                matches_by_text[text_idx].append(
                    _PhraseMatch(stop - phrase_lengths[phrase], stop, phrase)
                )
        rows = [_UNLICENSED] * len(texts)
        raw_texts = Texts.of(texts)
        for text_idx, matches in matches_by_text.items():
            start, stop = raw_texts.offsets[text_idx : text_idx + 2]
            tag_ends = [
                words.ends[match.stop - 1] - start
                for match in matches
                if match.phrase == _SPDX_TAG
            ]
            spdx_grants = _parse_spdx_tags(
                raw_texts.data[start:stop].tobytes().decode("latin-1"), tag_ends
            )
            notices = [match for match in matches if match.phrase != _SPDX_TAG]
            rows[text_idx] = _summarize_licenses(
                notices, spdx_grants, phrases, words.offsets[text_idx]
            )
        columns = {name: [row[name] for row in rows] for name in _UNLICENSED}
        return columns | {"n_words": words.counts()}

    return map_texts(docs.select(doc_id(), sanitize_text()), scan_batch, _SCHEMA)


class _PhraseMatch(NamedTuple):
    start: int
    stop: int
    phrase: str


def _tokenize(strings: pa.Array) -> Words:
    texts = Texts.of(pc.ascii_lower(strings))
    data = texts.data
    is_letter = data - ord("a") < 26
    is_digit = data - ord("0") < 10
    return texts.runs(is_letter | is_digit | (data >= 0x80))


def _join_words(words: Words) -> str:
    """Join and surround the words with single spaces, decoding one character per byte."""
    word_list = pa.LargeListArray.from_arrays([0, len(words.starts)], words.strings())
    joined = pc.binary_join(word_list, pa.scalar(" ", pa.large_string()))[0]
    return f" {str(joined.as_buffer(), 'latin-1')} "


def _parse_spdx_tags(text: str, tag_ends: list[int]) -> dict[str, Grant]:
    grants = {}
    for tag_end in tag_ends:
        start = _TAG_SEPARATOR_RE.match(text, tag_end).end()
        try:
            postfix, end = to_postfix(text, start)
        except ValueError:
            continue
        grants[text[start:end].strip()] = evaluate(postfix)
    return grants


def _summarize_licenses(
    matches: list[_PhraseMatch],
    spdx_grants: dict[str, Grant],
    phrases: Mapping[str, str],
    word_offset: int,
) -> dict:
    notice_labels, max_stop = set(), 0
    matches.sort(key=lambda match: (match.start, -match.stop))
    for match in matches:
        if match.stop > max_stop:
            notice_labels.add(phrases[match.phrase])
            max_stop = match.stop
    grants = [
        Grant(
            frozenset([label]),
            RESTRICTIVENESS_BY_FAMILY.get(label, Restrictiveness.UNKNOWN),
        )
        for label in notice_labels
    ]
    grants += spdx_grants.values()
    return {
        "notices": [
            (match.phrase, phrases[match.phrase], match.start - word_offset)
            for match in matches
        ],
        "expressions": list(spdx_grants),
        "labels": sorted({label for grant in grants for label in grant.labels}),
        "terms": max(grant.terms for grant in grants).name.lower() if grants else None,
        "score": 1
        - _TAG_DOUBT ** len(spdx_grants) * _NOTICE_DOUBT ** len(notice_labels),
    }
