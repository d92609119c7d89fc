"""Row-level PII detection and redaction using only Spark SQL expressions.

High-recall regexes generate candidate spans, which may overlap. Candidates that pass a format
validator, such as the Luhn check for card numbers, are always accepted. The rest are scored on
format and context by gradient-boosted trees, and accepted if their calibrated probability meets the
threshold for their PII kind.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from candlemill.llm.columns import doc_id, let, prefix_scan, sanitize_text
from candlemill.llm.pii_candidates import find_candidates
from candlemill.llm.pii_model import PiiModel, starter_model

_PAGE_CHARS = 1024


def find_pii(docs: DataFrame, model: PiiModel | None = None) -> DataFrame:
    """Return `doc_id` and the detected PII `spans` for each row, sorted by start offset.

    Each span has a `kind`, `start` and `end` offsets in code points, a `proven` flag (passed format
    validation) and the model's `probability`. Spans may overlap, but an unvalidated span contained
    in another is dropped. Null or empty text has no spans. Texts are never truncated, duplicate
    rows are preserved, other columns are not read, and empty input gives an empty result.
    """
    return _with_spans(docs.select(doc_id(), sanitize_text()), model).drop("text")


def redact_pii(docs: DataFrame, model: PiiModel | None = None) -> DataFrame:
    """Replace PII in `text` with placeholders such as `[EMAIL]`, keeping all rows and columns.

    Overlapping spans are merged into one placeholder with the first span's kind. Null text and text
    without PII are unchanged. If an `n_chars` column exists, it is updated for redacted rows. Other
    columns may have any name. Spans match those from `find_pii`, including for edge cases.
    """
    df = _with_spans(docs.select(F.struct("*").alias("row"), sanitize_text()), model)
    redacted = F.when(F.size("spans") > 0, _replace(F.col("text"), F.col("spans")))
    updates = {"text": F.col("redacted"), "n_chars": F.length("redacted")}

    def build_output_column(name: str) -> Column:
        old = F.col("row")[name]
        new = updates.get(name.lower())
        return (
            old
            if new is None
            else F.coalesce(new.try_cast(docs.schema[name].dataType), old)
        )

    df = df.select("row", redacted.alias("redacted"))
    return df.select(*(build_output_column(name).alias(name) for name in docs.columns))


def _with_spans(df: DataFrame, model: PiiModel | None) -> DataFrame:
    model = model or starter_model(df.sparkSession)
    fields = f"span.kind, span.start, span.end, span.proven, {model.probability_sql} AS probability"
    scored = F.expr(f"transform(spans, span -> struct({fields}))")

    def is_pii(span: Column) -> Column:
        return span["proven"] | (span["probability"] >= model.threshold(span["kind"]))

    candidates_df = df.withColumn("spans", find_candidates(F.col("text")))
    return candidates_df.withColumn(
        "spans", _drop_covered_spans(F.filter(scored, is_pii))
    )


def _drop_covered_spans(spans: Column) -> Column:
    """Sort spans by start and drop unvalidated ones covered by a longer or more confident span."""

    def with_sort_key(span: Column) -> Column:
        sort_key = span["start"], -span["end"], ~span["proven"], -span["probability"]
        return F.struct(*sort_key, span.alias("span"))

    def drop_covered(ordered: Column, max_ends: Column) -> Column:
        return F.filter(
            ordered, lambda span, i: span["proven"] | (span["end"] > max_ends[i])
        )

    ordered = F.sort_array(F.transform(spans, with_sort_key))["span"]
    return let(
        ordered,
        lambda arr: let(_reach(arr), lambda max_ends: drop_covered(arr, max_ends)),
    )


def _reach(spans: Column) -> Column:
    """Return the running maximum end offset before each span, followed by the overall maximum."""
    return prefix_scan(F.array_prepend(spans["end"], 0), F.greatest)


def _replace(text: Column, spans: Column) -> Column:
    """Replace spans with placeholders, paging the text because substring scans from the start."""

    def redact(pages: Column, max_ends: Column) -> Column:
        def build_segment(span: Column, i: Column) -> Column:
            gap = span["start"] - max_ends[i]
            first_page, n_pages = (
                (n / _PAGE_CHARS).cast("int") for n in (max_ends[i], gap)
            )
            page_text = F.concat_ws("", F.slice(pages, first_page + 1, n_pages + 2))
            prefix = F.substring(page_text, max_ends[i] % _PAGE_CHARS + 1, gap)
            return F.when(
                gap >= 0, F.concat(prefix, F.printf(F.lit("[%S]"), span["kind"]))
            )

        tail = F.substr(text, F.element_at(max_ends, -1) + 1)
        return F.concat_ws("", F.transform(spans, build_segment), tail)

    all_pages = F.regexp_extract_all(text, F.lit(f"(?s).{{1,{_PAGE_CHARS}}}+"), 0)
    return let(
        all_pages, lambda pages: let(_reach(spans), lambda ends: redact(pages, ends))
    )
