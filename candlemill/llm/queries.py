"""Named queries that each run one operator over a full table in a corpus directory."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from candlemill.llm.bpe import encode, round_trip
from candlemill.llm.corpus import Corpus
from candlemill.llm.decontamination import contamination
from candlemill.llm.extraction import extract_main_text
from candlemill.llm.infilling import fill_in_middle, restore_text
from candlemill.llm.licenses import BASE_PHRASES, scan_licenses
from candlemill.llm.near_duplicates import cluster_near_duplicates
from candlemill.llm.packing import split_into_pieces, pack_pieces
from candlemill.llm.pii import find_pii
from candlemill.llm.pii_candidates import BASE_KINDS, KINDS
from candlemill.llm.quality import quality_report
from candlemill.llm.search import search
from candlemill.llm.substrings import remove_repeated_passages
from candlemill.llm.token_counts import count_tokens
from candlemill.llm.toxicity import fit_toxicity, score_toxicity
from candlemill.llm.vocabulary import Vocabulary

BYTE_TOKENIZER = "byte_bpe_50k.json"
WORD_TOKENIZER = "word_bpe_49k.json"
CONTEXT_TOKENS = 2048
SEQUENCE_TOKENS, END_ID = 4096, 1
TOXICITY_THRESHOLD = 0.3


def installed_vocabulary(name: str, tokenizer_dir: str | None = None) -> Vocabulary:
    """Load a tokenizer file from `tokenizer_dir`, which defaults to $TOKENIZER_DIR."""
    return Vocabulary.load(
        os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)
    )


def jaccard_join(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and its number of similar documents."""
    return cluster_near_duplicates(Corpus.open(spark, corpus_dir).documents())


def toxicity(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Predict each document's toxicity probability, holding out a quarter from training."""
    corpus = Corpus.open(spark, corpus_dir)
    held_out = F.equal_null(F.crc32(F.col("doc_id").cast("string")) % 4, F.lit(2))
    model = fit_toxicity(corpus.documents(), corpus.labels().where(~held_out))
    return score_toxicity(corpus.documents(), model).select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        (F.col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted"),
        "n_hits",
        "n_misspelt",
        "n_quoted",
    )


def license_scan(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each document's licenses and the positions of the three most common notices."""
    base_notices = F.filter(
        "notices", lambda notice: notice["phrase"].isin(*BASE_PHRASES)
    )
    scanned = scan_licenses(Corpus.open(spark, corpus_dir).documents()).withColumn(
        "base", base_notices
    )

    def format_labels(labels: Column) -> Column:
        return F.array_join(F.sort_array(F.array_distinct(labels)), ",")

    return scanned.select(
        "doc_id",
        "n_words",
        F.size("base").cast("long").alias("n_base"),
        F.array_min("base.word").alias("first_word"),
        F.array_max("base.word").alias("last_word"),
        format_labels(F.col("base.label")).alias("base_labels"),
        format_labels(F.concat("base.label", "labels")).alias("labels"),
        "score",
        "terms",
    )


def personal_data(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each document's PII spans, with counts and a digest of the validated spans."""
    validated_spans = F.filter("spans", lambda span: span["proven"])
    pii = find_pii(Corpus.open(spark, corpus_dir).documents()).withColumn(
        "proven", validated_spans
    )

    def count_validated(kind: str) -> Column:
        return F.size(F.filter("proven", lambda span: span["kind"] == kind)).cast(
            "long"
        )

    def to_sortable_entry(span: Column) -> Column:
        text = F.concat_ws(":", span["kind"], span["start"], span["end"]).alias("text")
        return F.struct(
            F.array_position(F.lit(list(KINDS)), span["kind"]), span["start"], text
        )

    def format_spans(spans_col: str) -> Column:
        return F.array_join(
            F.sort_array(F.transform(spans_col, to_sortable_entry))["text"], ","
        )

    return pii.select(
        "doc_id",
        *(count_validated(kind).alias(f"n_{kind}") for kind in BASE_KINDS),
        F.sha2(format_spans("proven"), 256).alias("base_sha256"),
        format_spans("spans").alias("spans"),
    )


def bpe_round_trip(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each document's token count and digests of its token ids and decoded text."""
    docs = Corpus.open(spark, corpus_dir).documents()
    return with_digests(round_trip(docs, installed_vocabulary(BYTE_TOKENIZER))).drop(
        "ids"
    )


def with_digests(encoded: DataFrame) -> DataFrame:
    """Add a digest of a round trip's token ids and replace the decoded text with its digest."""
    ids_hash = F.sha2("ids", 256).alias("ids_sha256")
    text_hash = F.sha2("text", 256).alias("decoded_sha256")
    return encoded.select("doc_id", "n_tokens", ids_hash, text_hash, "ids")


def token_counts(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Count each document's bytes and tokens, and flag those that exceed the context window."""
    docs = Corpus.open(spark, corpus_dir).documents()
    counts = count_tokens(docs, installed_vocabulary(WORD_TOKENIZER))
    return counts.withColumn("over_limit", F.col("n_tokens") > CONTEXT_TOKENS)


def benchmark_contamination(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Flag documents that contain a benchmark item and report the closest match."""
    corpus = Corpus.open(spark, corpus_dir)
    return contamination(corpus.documents(), corpus.benchmark())


def quality_rules(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each document's quality metrics and whether it passes the quality rules."""
    return quality_report(Corpus.open(spark, corpus_dir).documents()).drop(
        "rejected_by"
    )


def substring_dedup(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Count the words removed from each document as duplicate passages, and hash the rest."""
    deduplicated = remove_repeated_passages(Corpus.open(spark, corpus_dir).documents())
    return deduplicated.withColumn("kept_sha256", F.sha2("text", 256)).drop("text")


def html_extraction(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each page's main text, its length and the number of words removed by each method."""
    return extract_main_text(Corpus.open(spark, corpus_dir).pages()).select(
        "page_id",
        "url",
        "text",
        F.length("text").cast("long").alias("n_chars"),
        "n_repeated_words",
        "n_marked_words",
    )


def ranked_search(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return the top ten documents by BM25 score for each benchmark item."""
    corpus = Corpus.open(spark, corpus_dir)
    return search(corpus.documents(), corpus.benchmark())


def infilling_samples(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each document's infilling split, with digests of the sample and the restored text."""
    return fill_in_middle(Corpus.open(spark, corpus_dir).documents()).select(
        "doc_id",
        F.col("n_units").alias("n"),
        "form",
        "prefix_chars",
        "middle_chars",
        F.sha2("text", 256).alias("output_sha256"),
        F.sha2(restore_text(F.col("text"), F.col("form")), 256).alias(
            "restored_sha256"
        ),
    )


def packed_sequences(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return the packed position and token id checksum of each document, or piece of a long one."""
    encoded = encode(
        Corpus.open(spark, corpus_dir).documents(), installed_vocabulary(WORD_TOKENIZER)
    )
    pieces = split_into_pieces(encoded, SEQUENCE_TOKENS, END_ID)
    return pack_pieces(
        pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), SEQUENCE_TOKENS
    )
