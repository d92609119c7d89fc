"""Heuristic text quality filters, run as a short-circuiting cascade of Spark SQL expressions.

Rules are profiled on a sample to measure their cost and which documents they reject, then ordered
by rejections per unit cost. Evaluation stops at the first rule a document fails. The order affects
only performance: a document is kept if it passes all rules.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from candlemill.llm.columns import WORD_PATTERN, doc_id, let, sanitize_text, split_words

REPEAT_WINDOW = 8
SAMPLE_ROWS = 1_000


@dataclass(frozen=True)
class Document:
    """Quality metrics for one text. Each is computed only where an expression uses it."""

    text: Column
    words: Column

    def n_words(self) -> Column:
        """Count words delimited by ASCII whitespace."""
        return F.size(self.words).cast("long")

    def word_chars(self) -> Column:
        """Count the code points in all words."""
        return F.length(F.concat_ws("", self.words)).cast("long")

    def n_symbols(self) -> Column:
        """Count symbols typical of markup, tables and spam."""
        return self.count(r"[#*$%&|<>]")

    def count(self, pattern: str) -> Column:
        """Count regex matches in the text."""
        return F.regexp_count(self.text, F.lit(pattern)).cast("long")

    def lines(self) -> Column:
        """Return the non-blank lines."""
        return F.filter(F.split(self.text, "\n"), lambda line: line.rlike(WORD_PATTERN))

    def n_dup_lines(self) -> Column:
        """Count non-blank lines that duplicate an earlier line."""
        return let(self.lines(), _n_repeats).cast("long")

    def n_repeat_words(self) -> Column:
        """Count words covered by duplicate n-grams, including the first occurrence.

        Most texts have no duplicates, so n-gram hashes are checked first. The n-grams themselves
        are sorted and compared only if a hash repeats.
        """
        starts = F.sequence(F.lit(0), F.size(self.words) - REPEAT_WINDOW)

        def hash_ngram(start: Column) -> Column:
            return F.xxhash64(F.slice(self.words, start + 1, REPEAT_WINDOW))

        def build_ngram(start: Column) -> Column:
            ngram = F.concat_ws(" ", F.slice(self.words, start + 1, REPEAT_WINDOW))
            return F.struct(ngram.cast("binary").alias("words"), start.alias("start"))

        dup_starts = let(
            F.sort_array(F.transform(starts, build_ngram)), _repeated_window_starts
        )
        return (
            F.when(self.n_words() <= REPEAT_WINDOW, 0)
            .when(let(F.transform(starts, hash_ngram), _n_repeats) == 0, 0)
            .otherwise(let(dup_starts, _count_covered_words))
            .cast("long")
        )


def _n_repeats(values: Column) -> Column:
    return F.size(values) - F.size(F.array_distinct(values))


def _repeated_window_starts(sorted_ngrams: Column) -> Column:
    def is_duplicate(ngram: Column, i: Column) -> Column:
        prev_words, next_words = (
            F.get(sorted_ngrams, i + offset)["words"] for offset in (-1, 1)
        )
        return (ngram["words"] == prev_words) | (ngram["words"] == next_words)

    return F.sort_array(F.filter(sorted_ngrams, is_duplicate)["start"])


def _count_covered_words(starts: Column) -> Column:
    def count_new_words(start: Column, i: Column) -> Column:
        return F.least(start - F.get(starts, i - 1), F.lit(REPEAT_WINDOW))

    return F.aggregate(
        F.transform(starts, count_new_words), F.lit(0), lambda acc, x: acc + x
    )


def is_short(n_words: Column) -> Column:
    """Return whether the document has fewer than 20 words."""
    return n_words < 20


def is_repetitive(n_words: Column, n_repeat_words: Column) -> Column:
    """Return whether duplicate n-grams cover more than 30% of the words."""
    return 100 * n_repeat_words > 30 * n_words


def _most_lines_match(doc: Document, count_fn: Callable[[Column], Column]) -> Column:
    """Return whether `count_fn` counts more than half of the lines, and at least three."""
    return let(
        doc.lines(),
        lambda lines: count_fn(lines) > F.greatest(F.size(lines) / 2, F.lit(2)),
    )


def _make_line_counter(pattern: str) -> Callable[[Column], Column]:
    return lambda lines: F.size(F.filter(lines, lambda line: line.rlike(pattern)))


# A rule evaluates to true to reject a document. All rules are language-agnostic.
Rule = Callable[[Document], Column]

BASE_RULES: Mapping[str, Rule] = {
    "short": lambda doc: is_short(doc.n_words()),
    "repeated_windows": lambda doc: is_repetitive(doc.n_words(), doc.n_repeat_words()),
}
STYLE_RULES: Mapping[str, Rule] = {
    "symbols": lambda doc: doc.n_symbols() > 0.1 * doc.n_words() + 1,
    "scattered_letters": lambda doc: doc.word_chars() < 2 * doc.n_words(),
    "shouting": lambda doc: doc.count(r"\p{Lu}{2,}") > 0.5 * doc.n_words(),
    "numbers": lambda doc: doc.count(r"[0-9]\S*") > 0.6 * doc.n_words(),
    "broken_encoding": lambda doc: (
        doc.text.contains("�") & (doc.count("�") > 0.1 * doc.n_words())
    ),
    "repeated_lines": lambda doc: _most_lines_match(doc, _n_repeats),
    "teasers": lambda doc: (
        (doc.text.contains("...") | doc.text.contains("…"))
        & _most_lines_match(doc, _make_line_counter(r"(\.\.\.|…)\s*$"))
    ),
}
ALL_RULES: Mapping[str, Rule] = {**BASE_RULES, **STYLE_RULES}


@dataclass(frozen=True)
class Cascade:
    """Quality rules in evaluation order."""

    rules: Mapping[str, Rule]

    @classmethod
    def planned_for(
        cls,
        docs: DataFrame,
        rules: Mapping[str, Rule] = ALL_RULES,
        sample_rows: int = SAMPLE_ROWS,
    ) -> "Cascade":
        """Order the rules by profiling them on a uniform sample of about `sample_rows` rows."""
        sample_df = docs.select("text").sample(
            min(1.0, sample_rows / max(docs.count(), 1)), seed=0
        )
        timings_df = sample_df.select(
            _apply_to_document(lambda doc: _time_rules(doc, rules)).alias("trial")
        )
        steps = [F.col("trial")[i] for i in range(len(rules) + 1)]
        stats = (
            timings_df.groupBy(F.slice("trial.rejects", 2, len(rules)).alias("rejects"))
            .agg(
                F.count("*").alias("n_rows"),
                F.array(
                    *(F.sum(b["clock"] - a["clock"]) for a, b in zip(steps, steps[1:]))
                ),
            )
            .collect()
        )
        costs = {name: sum(row[2][i] for row in stats) for i, name in enumerate(rules)}
        failures = [
            ({name for name, failed in zip(rules, row.rejects) if failed}, row.n_rows)
            for row in stats
        ]
        return cls({name: rules[name] for name in order_rules(costs, failures)})

    def first_failure(self, doc: Document) -> Column:
        """Return the name of the first failing rule, or null. Later rules are not evaluated."""
        checks = [F.when(rule(doc), name) for name, rule in self.rules.items()]
        return F.coalesce(*checks, F.lit(None).cast("string"))


def order_rules(
    costs: Mapping[str, float], failures: Sequence[tuple[set[str], int]]
) -> list[str]:
    """Greedily order rules by the number of remaining documents they reject per unit cost.

    `failures` holds the document count for each combination of failed rules. Ties go to the cheaper
    rule.
    """
    order = []

    def score_rule(name: str) -> tuple:
        n_rejected = sum(n_rows for failed, n_rows in failures if name in failed)
        return n_rejected / max(costs[name], 1), -costs[name]

    while remaining := [name for name in costs if name not in order]:
        order.append(max(remaining, key=score_rule))
        failures = [
            (failed, n_rows) for failed, n_rows in failures if order[-1] not in failed
        ]
    return order


def drop_low_quality(docs: DataFrame, cascade: Cascade | None = None) -> DataFrame:
    """Return the rows that pass all quality rules, keeping all columns.

    Null and empty texts are rejected as too short. Each row is evaluated only on its own full text,
    so duplicate rows are all kept or all dropped. Columns may have any name, and empty input gives
    an empty result.
    """
    cascade = cascade or Cascade.planned_for(docs)
    return docs.where(_apply_to_document(cascade.first_failure).isNull())


def quality_report(docs: DataFrame, cascade: Cascade | None = None) -> DataFrame:
    """Return per-row quality metrics, `base_failed` and a `kept` flag matching `drop_low_quality`.

    All metrics are 0 for null or empty text. The base rules are evaluated from the metrics, and the
    remaining rules run only on rows that pass them. `rejected_by` names the first of those
    remaining rules to fail, so it depends on rule order if a row fails several.

    Texts are never truncated, duplicate rows are preserved, other columns are not read, and empty
    input gives an empty result.
    """
    cascade = cascade or Cascade.planned_for(docs, STYLE_RULES)

    def build_report(doc: Document) -> Column:
        names = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

        def apply_rules(metrics: Column) -> Column:
            n_words = metrics["n_words"]
            failed = is_short(n_words) | is_repetitive(
                n_words, metrics["n_repeat_words"]
            )
            rejected_by = F.when(~failed, cascade.first_failure(doc))
            return metrics.withField("base_failed", failed).withField(
                "rejected_by", rejected_by
            )

        return let(
            F.struct(*(getattr(doc, name)().alias(name) for name in names)), apply_rules
        )

    report_df = docs.select(
        doc_id(), F.inline(F.array(_apply_to_document(build_report)))
    )
    passes_all = ~F.col("base_failed") & F.col("rejected_by").isNull()
    return report_df.select(
        *report_df.columns[:-1], passes_all.alias("kept"), "rejected_by"
    )


def _apply_to_document(func: Callable[[Document], Column]) -> Column:
    """Apply `func` to each row's `Document`, splitting the text into words only once."""
    return let(
        sanitize_text(),
        lambda text: let(split_words(text), lambda w: func(Document(text, w))),
    )


def _time_rules(doc: Document, rules: Mapping[str, Rule]) -> Column:
    """Record the executor's clock at the start and after each rule, along with its result."""
    clock = (
        F.java_method(F.lit("java.lang.System"), F.lit("nanoTime"))
        .cast("long")
        .alias("clock")
    )
    results = [F.lit(False), *(rule(doc) for rule in rules.values())]
    return F.array(*(F.struct(result.alias("rejects"), clock) for result in results))
