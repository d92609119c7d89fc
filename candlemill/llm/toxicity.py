"""Score documents for toxicity using fuzzy lexicon matching and context.

The lexicon is seeded with common English insults and learns more words and stems, in any language,
from labelled documents. Each hit is weighted by the surrounding words: quoted, reported or negated
insults are down-weighted, and insults aimed at the reader are up-weighted. A logistic model
converts the weighted hits into a probability.

Scoring scans the texts twice and never shuffles them. The first pass finds the corpus words that
match the lexicon. The second weights each occurrence of a candidate word, and a join with the
matches removes the false positives.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from candlemill.llm.batches import BATCH_BYTES, Batches, map_batches, map_texts
from candlemill.llm.columns import doc_id, sanitize_text
from candlemill.llm.flat import (
    Texts,
    Words,
    ngram_hashes,
    is_word_character,
    to_list_array,
    lengths_to_offsets,
    parent_indices,
    parent_indices_at,
    mix64,
)
from candlemill.llm.lexicon import Lexicon, word_prefixes
from candlemill.llm.word_filter import WordFilter
from candlemill.plans.lookup import Lookup
from candlemill.plans.scratch import materialize

# Common English insults.
INSULTS = """
    asshole bastard bitch clown cretin dimwit disgusting dumbass fuck fucker fucking halfwit idiot
    idiotic imbecile jackass jerk loser lowlife moron moronic pathetic scum scumbag stupid trash
    vermin worthless
""".split()

# Cue words that signal the intent of a nearby hit, and the weight multiplier for each kind.
_SECOND_PERSON_WORDS = "you your yours yourself u ur".split()
_REPORTED_SPEECH_WORDS = (
    "called calling calls quote quoted said saying says term word words wrote".split()
)
_NEGATION_WORDS = "aren isn never not wasn".split()
_ADDRESSED = 1.5
_REPORTED = 0.25
_DENIED = 0.25
_QUOTED = 0.1
_PER_EDIT = 0.7
_CUE_WORDS, _QUOTE_WORDS = 3, 20

# Initial weights and prior mean: intercept, hit density, misspelt density, total hit weight.
_PRIOR_WEIGHTS = (-4.0, 2.0, 0.0, 1.0)

_STEM_LENGTHS = range(4, 11)
_MIN_ODDS_RATIO = 15
_WORD, _DISGUISE, _QUOTE = 1, 2, 3
_CANDIDATES_SCHEMA = "array<struct<text string, weight double, quoted boolean>>"

# Contexts buffered per task, and salt buckets per word. Neither affects the resulting counts.
_HELD_CONTEXTS, _CONTEXT_PARTS = 2_000_000, 16


@dataclass(frozen=True)
class ToxicityModel:
    """A lexicon, a table of its false-positive matches (`ordinary`), and logistic weights."""

    lexicon: Lexicon
    ordinary: DataFrame
    weights: tuple[float, ...] = _PRIOR_WEIGHTS


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return `doc_id`, a `score` in [0, 1], `n_hits`, `n_misspelt` and `n_quoted` for each row.

    The score depends only on the text, which is never truncated, so duplicate rows get the same
    score and other columns are not read. Null and empty texts score the same as a text with no
    hits, and empty input returns an empty result.
    """
    log_odds = sum(
        weight * F.col("features")[i] for i, weight in enumerate(model.weights)
    )
    score = (0.5 + 0.5 * F.tanh(log_odds / 2)).alias("score")
    return _extract_features(docs, model).select(
        "doc_id", score, "n_hits", "n_misspelt", "n_quoted"
    )


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    insults: Sequence[str] = INSULTS,
    sample_rows: int = 10_000,
) -> ToxicityModel:
    """Fit a toxicity model from `labels` (`doc_id`, `toxic`).

    Word statistics cover all labelled documents. The model keeps all significant words, their best
    stems and all similarly spelt benign words, with no size limit. Its four weights are fitted on
    at most `sample_rows` documents. Null labels are ignored, and a document with conflicting labels
    is treated as toxic. With no labels, the model uses `insults` and the default weights.
    """
    doc_labels = labels.select(
        doc_id(), (F.col("toxic").cast("int") > 0).alias("toxic")
    ).dropna()
    doc_labels = Lookup(
        doc_labels.groupBy("doc_id").agg(F.max("toxic").alias("toxic")), ["doc_id"]
    )
    texts = docs.select(doc_id(), "text")
    word_stats = materialize(
        _count_word_contexts(doc_labels.attach(texts).select("toxic", sanitize_text()))
    )
    n_words, *totals = word_stats.agg(
        F.count("*"), F.sum("toxic"), F.sum("clean")
    ).first()
    n_toxic, n_clean = ((total or 0) + 1 for total in totals)
    base_rate = n_toxic / (n_toxic + n_clean)

    seed_word = F.explode(F.lit(list(insults)).cast("array<string>"))
    seeds = docs.sparkSession.range(0, 1, 1, 1).select(seed_word, F.lit(False))
    lexicon = Lexicon.of(
        _select_significant_entries(word_stats, base_rate, n_words).union(seeds)
    )
    benign_words = word_stats.where(
        (F.col("clean") >= 2) & ~_has_high_toxic_odds(base_rate)
    )
    model = ToxicityModel(lexicon, lexicon.match(benign_words).select("text"))

    is_sampled = (
        F.pmod(F.xxhash64("doc_id"), F.lit(max(doc_labels.n_rows, 1))) < sample_rows
    )
    sample = Lookup(doc_labels.table.where(is_sampled), ["doc_id"])
    training = sample.attach(_extract_features(sample.attach(texts, "semi"), model))
    return replace(model, weights=_fit_weights(training, sample_rows))


def _count_word_contexts(labelled: DataFrame) -> DataFrame:
    """Count the distinct contexts of each word (`text`) in `toxic` and `clean` texts.

    A context is a hash of the word and its two neighbours. Deduplicating contexts stops copies,
    boilerplate and repeated spam from counting as independent evidence. Contexts are shuffled as
    arrays and salted by their hash, which spreads a common word across several tasks.
    """
    grouped = map_batches(
        labelled, _collect_contexts, "text string, part int, contexts array<long>"
    )
    contexts = (
        grouped.repartition("text", "part")
        .select("text", "part", F.explode("contexts").alias("context"))
        .distinct()
    )
    is_toxic = F.col("context").bitwiseAND(1) == 1
    return contexts.groupBy("text").agg(
        F.count_if(is_toxic).alias("toxic"), F.count_if(~is_toxic).alias("clean")
    )


def _collect_contexts(batches: Batches) -> Iterator[dict]:
    """Buffer and deduplicate contexts across batches to reduce shuffle volume."""
    buffer, n_buffered = [], 0
    for batch in batches:
        buffer.append(_extract_contexts(batch))
        n_buffered += len(buffer[-1])
        if n_buffered >= _HELD_CONTEXTS:
            yield _group_distinct_contexts(pa.concat_tables(buffer))
            buffer, n_buffered = [], 0
    if n_buffered:
        yield _group_distinct_contexts(pa.concat_tables(buffer))


def _extract_contexts(batch: pa.RecordBatch) -> pa.Table:
    """Return each `word` with its `context` hash, whose lowest bit holds the toxic label."""
    words = _tokenize(*_classify_bytes(batch["text"]))
    encoded = words.strings().dictionary_encode()
    text_idx = parent_indices(words.offsets)
    padded = np.insert(words.hashes(), words.offsets, 0)
    hashes = mix64(ngram_hashes(padded, 3)[np.arange(len(text_idx)) + text_idx])
    is_toxic = batch["toxic"].to_numpy(zero_copy_only=False)[text_idx]
    return pa.table({"word": encoded, "context": (hashes << 1) | is_toxic})


def _group_distinct_contexts(occurrences: pa.Table) -> dict:
    """Return one row per word and salt bucket (`part`), with its distinct contexts."""
    words = occurrences["word"].combine_chunks()
    contexts = occurrences["context"].to_numpy()
    contexts, first_idx = np.unique(contexts, return_index=True)
    salts = ((contexts >> 1) % _CONTEXT_PARTS).astype(np.int64)
    group_keys = (
        words.indices.to_numpy()[first_idx].astype(np.int64) * _CONTEXT_PARTS + salts
    )
    contexts = contexts[np.argsort(group_keys)].view(np.int64)
    group_keys, lengths = np.unique(group_keys, return_counts=True)
    return {
        "text": words.dictionary.take(group_keys // _CONTEXT_PARTS),
        "part": group_keys % _CONTEXT_PARTS,
        "contexts": to_list_array(contexts, lengths_to_offsets(lengths)),
    }


def _has_high_toxic_odds(base_rate: float) -> Column:
    return (
        F.col("toxic") * (1 - base_rate) >= _MIN_ODDS_RATIO * F.col("clean") * base_rate
    )


def _select_significant_entries(
    word_stats: DataFrame, base_rate: float, n_words: int
) -> DataFrame:
    """Select significantly toxic words and the best stems, correcting for multiple comparisons."""
    stems = (
        word_stats.withColumn("stem", F.explode(word_prefixes("text", _STEM_LENGTHS)))
        .where(F.col("stem") != F.col("text"))
        .groupBy("stem")
        .agg(F.sum("toxic"), F.sum("clean"))
    )
    entries = word_stats.withColumn("is_stem", F.lit(False)).union(
        stems.select("*", F.lit(True))
    )

    def log_likelihood_term(label: str, expected_rate: float) -> Column:
        ratio = F.col(label) / (F.col("toxic") + F.col("clean")) / expected_rate
        return F.zeroifnull(F.col(label) * F.log(ratio))

    llr = F.round(
        log_likelihood_term("toxic", base_rate)
        + log_likelihood_term("clean", 1 - base_rate),
        6,
    )
    significant = entries.where(
        _has_high_toxic_odds(base_rate) & (llr > math.log(n_words + 1))
    )
    terms = significant.where(~F.col("is_stem")).select("text", "is_stem")
    return terms.union(_select_best_stems(significant, llr))


def _select_best_stems(entries: DataFrame, score: Column) -> DataFrame:
    """Select stems that outscore every entry extending them. Ties go to the longer entry."""
    sort_key = F.struct(-score, -F.length("text"), "text", "is_stem")
    prefixes = entries.withColumn(
        "stem", F.explode(word_prefixes("text", _STEM_LENGTHS))
    )
    best = prefixes.groupBy("stem").agg(F.min(sort_key).alias("best"))
    return best.where("best.is_stem AND best.text = stem").select(
        "best.text", "best.is_stem"
    )


def _fit_weights(training: DataFrame, limit: int) -> tuple[float, ...]:
    """Return the MAP weights under a unit-variance normal prior centred on the defaults."""
    sample = training.orderBy(F.xxhash64("doc_id", "features")).limit(limit).collect()
    labels = np.array([row.toxic for row in sample], float)
    weights = np.array(_PRIOR_WEIGHTS)
    features = np.array([row.features for row in sample]).reshape(-1, len(weights))
    for _ in range(100):
        probs = _sigmoid(features @ weights)
        hessian = (features.T * probs * (1 - probs)) @ features + np.eye(len(weights))
        step = np.linalg.solve(
            hessian, features.T @ (probs - labels) + weights - _PRIOR_WEIGHTS
        )
        weights -= step / max(1, np.abs(step).max())
    return tuple(weights.tolist())


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(values / 2)


def _class_of(character: str) -> int:
    if is_word_character(character):
        return _WORD
    return (
        _DISGUISE if character in "@$*" else _QUOTE if character in "\"'“”„‘’«»" else 0
    )


def _classify_bytes(strings: pa.Array) -> tuple[Texts, np.ndarray]:
    """Return the lowercased, space-padded texts and the character class of each byte."""
    texts = Texts.lowered(
        pc.binary_join_element_wise(" ", strings.cast(pa.string()), " ", "")
    )
    return texts, texts.classes(_class_of)


def _tokenize(texts: Texts, classes: np.ndarray) -> Words:
    """Split texts into words, allowing an obfuscation symbol between two word characters."""
    in_word = classes == _WORD
    symbol_idx = np.flatnonzero(classes == _DISGUISE)
    in_word[symbol_idx] = in_word[symbol_idx - 1] & in_word[symbol_idx + 1]
    return texts.runs(in_word)


def _extract_features(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return `doc_id`, `features` and hit counts for each row."""
    texts = docs.select(doc_id(), sanitize_text())
    matches = model.lexicon.match(
        map_batches(texts.select("text"), _iter_distinct_words, "text string")
    )
    toxic_words = Lookup(matches.join(model.ordinary, "text", "anti"), ["text"])
    weight_fn = partial(
        _weight_candidates, WordFilter.of(toxic_words.table, toxic_words.n_rows)
    )
    candidates = map_texts(
        texts,
        weight_fn,
        f"doc_id long, n_words long, suspects {_CANDIDATES_SCHEMA}",
        BATCH_BYTES,
    )
    candidates = materialize(
        candidates.withColumn("row", F.monotonically_increasing_id())
    )

    # Decimal sums are order-independent, so identical texts get identical scores.
    weight = (F.col("weight") * F.pow(_PER_EDIT, "edits")).cast("decimal(10, 9)")
    is_misspelt = F.col("edits") > 0
    hits = toxic_words.attach(candidates.select("row", F.inline("suspects")))
    totals = hits.groupBy("row").agg(
        F.sum(weight).cast("double").alias("abuse"),
        F.sum(F.when(is_misspelt, weight)).cast("double").alias("misspelt"),
        F.count("*").alias("n_hits"),
        F.count_if(is_misspelt).alias("n_misspelt"),
        F.count_if("quoted").alias("n_quoted"),
    )
    density = F.log1p(200 * F.col("abuse") / (F.col("n_words") + 30))
    misspelt_ratio = F.zeroifnull(F.try_divide("misspelt", "abuse"))
    features = F.array(F.lit(1.0), density, density * misspelt_ratio, F.log1p("abuse"))
    doc_stats = (
        candidates.drop("suspects")
        .join(totals, "row", "left")
        .fillna(0, totals.columns)
    )
    return doc_stats.select(
        "doc_id", features.alias("features"), "n_hits", "n_misspelt", "n_quoted"
    )


def _iter_distinct_words(batches: Batches) -> Iterator[dict]:
    for batch in batches:
        yield {"text": _tokenize(*_classify_bytes(batch["text"])).strings().unique()}


def _weight_candidates(suspects: WordFilter, strings: pa.Array) -> dict:
    """Return each text's `n_words` and its candidate hits (`suspects`), weighted by context."""
    texts, classes = _classify_bytes(strings)
    words = _tokenize(texts, classes)
    tokens = words.strings()
    hits = np.flatnonzero(suspects.may_hold(words))
    text_idx = parent_indices_at(words.offsets, hits)
    start = words.offsets[text_idx]
    stop = words.offsets[text_idx + 1]

    def has_cue(cues: list[str], words_after: int = 0) -> np.ndarray:
        window = hits[:, None] + np.arange(-_CUE_WORDS, words_after + 1)
        window = window.clip(start[:, None], stop[:, None] - 1)
        is_cue = pc.is_in(tokens.take(window.ravel()), pa.array(cues, tokens.type))
        return is_cue.to_numpy(zero_copy_only=False).reshape(window.shape).any(axis=1)

    is_quoted = _in_quotes(hits, words, texts.runs(classes == _QUOTE), classes)
    weight = (
        np.where(
            is_quoted,
            _QUOTED,
            np.where(has_cue(_SECOND_PERSON_WORDS, _CUE_WORDS), _ADDRESSED, 1),
        )
        * np.where(has_cue(_REPORTED_SPEECH_WORDS), _REPORTED, 1)
        * np.where(has_cue(_NEGATION_WORDS), _DENIED, 1)
    )
    fields = {
        "text": tokens.take(hits).cast(pa.string()),
        "weight": weight,
        "quoted": is_quoted,
    }
    candidates = to_list_array(
        pa.record_batch(fields).to_struct_array(), hits.searchsorted(words.offsets)
    )
    return {"n_words": words.counts(), "suspects": candidates}


def _in_quotes(
    hits: np.ndarray, words: Words, quotes: Words, classes: np.ndarray
) -> np.ndarray:
    """Return whether a quotation opens shortly before each hit and closes shortly after it."""
    is_opening = classes[quotes.ends] == _WORD
    not_apostrophe = ~(is_opening & (classes[quotes.starts - 1] == _WORD))
    next_word = np.searchsorted(words.starts, quotes.ends[not_apostrophe])
    next_word = np.concatenate([[-1], next_word, [len(words.starts) + 1]])
    text_idx = np.pad(
        parent_indices(quotes.offsets)[not_apostrophe], 1, constant_values=-1
    )
    is_opening = np.pad(is_opening[not_apostrophe], 1)
    prev_quote = parent_indices_at(next_word, hits)
    opened = is_opening[prev_quote] & (next_word[prev_quote] >= hits - _QUOTE_WORDS)
    closed = ~is_opening[prev_quote + 1] & (
        next_word[prev_quote + 1] <= hits + _QUOTE_WORDS + 1
    )
    return opened & closed & (text_idx[prev_quote] == text_idx[prev_quote + 1])
