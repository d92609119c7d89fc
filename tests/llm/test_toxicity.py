"""Test the edit-distance automaton, context rules, and accuracy on held-out documents.

The abusive sentences are synthetic test data.
"""

import math
import random
import re
from collections import Counter
from functools import cache

import pyarrow as pa
import pytest

from candlemill.llm import queries
from candlemill.llm.automaton import NO_MATCH, max_edit_distance
from candlemill.llm.corpus import Corpus
from candlemill.llm.flat import Texts
from candlemill.llm.lexicon import Lexicon
from candlemill.llm.toxicity import (
    ToxicityModel,
    _count_word_contexts,
    fit_toxicity,
    score_toxicity,
)
from candlemill.llm.word_filter import WordFilter
from tests.llm.samples import (
    EDGE_CASE_ROWS,
    count_occurrences,
    documents,
    make_random_text,
)

LABEL_SCHEMA = "doc_id long, toxic int"


@cache
def distance(a, b):
    if not a or not b:
        return len(a + b)
    costs = [
        distance(a[1:], b[1:]) + (a[0] != b[0]),
        distance(a[1:], b) + 1,
        distance(a, b[1:]) + 1,
    ]
    if min(len(a), len(b)) > 1 and a[:2] == b[1::-1]:
        costs.append(distance(a[2:], b[2:]) + 1)
    return min(costs)


def reference_min_edit_distance(word, terms, stems):
    max_edits = {
        term: max_edit_distance(term, term.startswith(stems)) for term in terms
    }
    match_distances = [
        d for term in terms if (d := distance(word, term)) <= max_edits[term]
    ]
    return 0 if word.startswith(stems) else min(match_distances, default=NO_MATCH)


def reference_toxicity_score(text, get_edit_distance, weights):
    """Return the toxicity score and the counts of hits, misspelt hits and quoted hits."""
    words = list(re.finditer(r"\w+", text.lower()))
    quotes = [
        quote for quote in re.finditer("['\"]+", text) if not is_apostrophe(quote)
    ]
    hits = []
    for n, word in enumerate(words):
        if (edits := get_edit_distance(word[0])) != NO_MATCH:
            preceding = {token[0] for token in words[max(n - 3, 0) : n]}
            addressed = "you" in preceding | {token[0] for token in words[n : n + 4]}
            quoted = is_quoted(word, words, quotes)
            weight = 0.7**edits * (0.1 if quoted else 1.5 if addressed else 1)
            hits.append(
                (weight * 0.25 ** len(preceding & {"said", "never"}), edits > 0, quoted)
            )
    total_weight, n_misspelt, n_quoted = (sum(hit[i] for hit in hits) for i in range(3))
    misspelt_ratio = sum(
        weight / total_weight for weight, misspelt, _ in hits if misspelt
    )
    density = math.log1p(200 * total_weight / (len(words) + 30))
    log_odds = math.sumprod(
        weights, [1, density, density * misspelt_ratio, math.log1p(total_weight)]
    )
    return 1 / (1 + math.exp(-log_odds)), len(hits), n_misspelt, n_quoted


def is_opening_quote(quote):
    return quote.string[quote.end() :][:1].isalnum()


def is_apostrophe(quote):
    return is_opening_quote(quote) and quote.string[: quote.start()][-1:].isalnum()


def is_quoted(word, words, quotes):
    def is_near(quote):
        low, high = sorted([quote.start(), word.start()])
        return sum(low < token.start() < high for token in words) <= 20

    before = [quote for quote in quotes if quote.start() < word.start()][-1:]
    after = [quote for quote in quotes if quote.start() > word.start()][:1]
    return [is_opening_quote(quote) for quote in before + after if is_near(quote)] == [
        True,
        False,
    ]


def make_words_df(spark, words):
    return spark.createDataFrame([(word,) for word in words], "text string")


def make_lexicon(spark, terms, stems, **size_options):
    entries = [(term, False) for term in terms] + [(stem, True) for stem in stems]
    return Lexicon.of(
        spark.createDataFrame(entries, "text string, is_stem boolean"), **size_options
    )


def get_match_distances(spark, lexicon, words):
    distances = dict(lexicon.match(make_words_df(spark, words)).collect())
    return [distances.get(word, NO_MATCH) for word in words]


def fit_model(spark, toxic, clean):
    labels = [(n, int(n < len(toxic))) for n in range(len(toxic + clean))]
    docs = documents(spark, list(enumerate(toxic + clean)))
    return fit_toxicity(docs, spark.createDataFrame(labels, LABEL_SCHEMA))


def count_hits(spark, model, texts):
    scores = score_toxicity(documents(spark, list(enumerate(texts))), model)
    return [row.n_hits for row in sorted(scores.collect())]


def test_automata_match_reference_edit_distances(spark):
    rng, stems = random.Random(5), ("ñbab",)
    terms = ["".join(rng.choices("abñ", k=length)) for length in (3, 5, 6, 6, 8, 9, 10)]
    words = [
        "".join(rng.choices("aabbññ語", k=rng.randint(0, 11))) for _ in range(3000)
    ]
    expected = [reference_min_edit_distance(word, terms, stems) for word in words]
    assert set(expected) == {NO_MATCH, 0, 1, 2}
    for size_options in (
        {},
        {"block_entries": 1},
        {"block_entries": 3, "shelf_bytes": 1},
    ):
        lexicon = make_lexicon(spark, terms, stems, **size_options)
        assert get_match_distances(spark, lexicon, words) == expected
    assert lexicon.n_shelves >= 3


def test_stem_limits_edit_distance_of_terms_in_other_blocks(spark):
    lexicon = make_lexicon(spark, ["aaaaa", "grumblewort"], ["grum"], block_entries=1)
    assert get_match_distances(spark, lexicon, ["xrumblewort", "xrumbleworx"]) == [
        1,
        NO_MATCH,
    ]


@pytest.mark.parametrize(("sized_for", "most_strangers"), [(500, 5), (1, 5000)])
def test_word_filter_has_no_false_negatives_even_over_capacity(
    spark, sized_for, most_strangers
):
    words = [f"wörd{n}" * (1 + n % 3) for n in range(5500)]
    word_filter = WordFilter.of(make_words_df(spark, words[:500]), sized_for)
    maybe_present = word_filter.may_hold(Texts.of(pa.array([" ".join(words)])).words())
    assert maybe_present[:500].all() and maybe_present[500:].sum() <= most_strangers


def test_scores_match_reference(spark, at_both_scales):
    rng = random.Random(3)
    terms = ["idiot", "loser", "grumblewort"]
    stems = ("snark",)
    tokens = "Idiot idoit loser closer grumblewort grmblewrt snarkiest you said never it's".split()
    tokens += ["garden"] * 12 + ['"', '"idiot', 'loser"', "'fine", "day',"]
    texts = [" ".join(rng.choices(tokens, k=n % 40)) for n in range(400)]
    texts += ['"idiot', '" garden', *(f'"idiot {"a " * n}"' for n in (20, 21))]
    lexicon = make_lexicon(spark, terms, stems)
    weights = (-3.0, 1.5, -0.5, 0.7)
    model = ToxicityModel(lexicon, make_words_df(spark, ["closer"]), weights)

    def get_edit_distance(word):
        return (
            NO_MATCH
            if word == "closer"
            else reference_min_edit_distance(word, terms, stems)
        )

    scores = sorted(
        score_toxicity(documents(spark, list(enumerate(texts))), model).collect()
    )
    expected = [
        pytest.approx(reference_toxicity_score(text, get_edit_distance, weights))
        for text in texts
    ]
    assert [row[1:] for row in scores] == expected
    assert sum(row.n_quoted for row in scores) > 50


def test_model_without_labels_flags_misspelt_abuse_but_not_quotations(spark):
    abusive = ["You idiot.", "what a stuipd idoit", "you are a l0ser and tr@sh"]
    abusive += ["It's w*rthless, isn't it"]
    harmless = [
        'The sign read "no idiot may pass" in red.',
        "They were called idiot at school.",
        "Kim is not stupid at all.",
        "A fine day.",
    ]
    rows = [*enumerate(abusive + harmless), *EDGE_CASE_ROWS]
    docs = documents(spark, rows)
    model = fit_toxicity(docs, spark.createDataFrame([], LABEL_SCHEMA))
    scores = score_toxicity(docs, model).collect()
    assert Counter(row.doc_id for row in scores) == Counter(
        doc_id for doc_id, _ in rows
    )
    assert all(0 < row.score < 1 for row in scores)
    assert {row.doc_id for row in scores if row.score >= 0.3} == set(
        range(len(abusive))
    )
    assert score_toxicity(docs.limit(0), model).collect() == []


def test_learns_new_insults_but_not_other_words_in_duplicated_text(spark):
    duplicate_text = make_random_text(60, "copied")
    toxic = [
        f"{make_random_text(20, n)} grumblewort {make_random_text(20, -n)}"
        for n in range(1, 21)
    ]
    toxic += [f"{duplicate_text} grumblewort"] * 20
    clean = [
        f"{make_random_text(20, n)} closer {make_random_text(20, -n)}"
        for n in range(100, 300)
    ]
    labels = [(n, int(n < len(toxic))) for n in range(240)] + [
        (0, 0),
        (50, None),
        (None, 1),
    ]
    docs = documents(spark, [*enumerate(toxic + clean), *EDGE_CASE_ROWS])
    model = fit_toxicity(docs, spark.createDataFrame(labels, LABEL_SCHEMA))
    unseen = documents(
        spark,
        [(1, "such a grumblwort"), (2, duplicate_text), (3, "come closer, closer")],
    )
    flagged = score_toxicity(unseen, model).where("score >= 0.3")
    assert [row.doc_id for row in flagged.collect()] == [1]


def test_heavy_duplication_does_not_make_common_word_toxic(spark):
    toxic = [
        f"{make_random_text(50, n)} garden {make_random_text(50, -n)} grumblewort"
        for n in range(1, 301)
    ]
    clean = [
        f"{make_random_text(50, n)} garden {make_random_text(50, -n)}"
        for n in range(301, 901)
    ]
    model = fit_model(spark, toxic + ["garden grumblewort"] * 20_000, clean)
    assert count_hits(spark, model, ["garden", "grumblewort"]) == [0, 1]


def test_learns_fifty_character_term(spark):
    term = "grumblewortsnickerdoodlefiddlestickscodswallopbunk"
    toxic = [
        f"{make_random_text(20, n)} {term} {make_random_text(20, -n)}"
        for n in range(1, 21)
    ]
    model = fit_model(spark, toxic, [make_random_text(40, n) for n in range(100, 300)])
    assert len(term) == 50 and count_hits(
        spark, model, [term, f"x{term[1:]}", "garden"]
    ) == [1, 1, 0]


def test_each_context_counts_once_per_label(spark, at_both_scales):
    rng = random.Random(1)
    vocabulary = make_random_text(25, "vocabulary").split()
    rows = [
        (n % 3 == 0, " ".join(rng.choices(vocabulary, k=n % 90))) for n in range(700)
    ]
    contexts = set()
    for toxic, text in rows:
        words = ["", *text.split(), ""]
        contexts |= {(toxic, *trigram) for trigram in zip(words, words[1:], words[2:])}
    counts = Counter((word, toxic) for toxic, _, word, _ in contexts)
    labelled = spark.createDataFrame(rows * 3, "toxic boolean, text string")
    expected = Counter(
        (word, counts[word, True], counts[word, False]) for word in set(vocabulary)
    )
    assert count_occurrences(_count_word_contexts(labelled)) == expected


def test_learns_all_predictive_terms_and_stems_and_excludes_benign_near_matches(spark):
    rng = random.Random(2)
    roots = ["".join(rng.choices("cfghjpqrvwxyz", k=6)) for _ in range(900)]
    insults, stems = roots[:600], roots[600:]
    toxic_words = insults * 8 + [
        stem + suffix for stem in stems for suffix in "aeioubdk"
    ]
    near_matches = [f"a{insult[1:]}" for insult in insults]
    toxic = [
        f"{make_random_text(1, n)} {word} {make_random_text(1, -n)}"
        for n, word in enumerate(toxic_words)
    ]
    clean = [
        f"{make_random_text(40, n)} {word} {make_random_text(40, -n)}"
        for n, word in enumerate(near_matches * 3)
    ]
    model = fit_model(spark, toxic, clean)
    unseen = (
        insults
        + [f"o{insult}" for insult in insults]
        + [f"{stem}mnst" for stem in stems]
    )
    assert count_hits(spark, model, unseen) == [1] * len(unseen)
    assert count_hits(spark, model, near_matches) == [0] * len(near_matches)


def test_held_out_f1_score_meets_threshold(spark, data_folder):
    labels = Corpus(spark, data_folder).labels()
    labelled = queries.toxicity(spark, data_folder).join(labels, "doc_id")
    confusion = count_occurrences(labelled.where("held_out"), "toxic", "predicted")
    assert (
        2 * confusion[1, 1] / (2 * confusion[1, 1] + confusion[1, 0] + confusion[0, 1])
        >= 0.85
    )
