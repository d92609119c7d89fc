"""Convert raw documents to token ids: filter, deduplicate, decontaminate, redact and encode.

    spark-submit --conf spark.checkpoint.dir=SHARED corpus_pipeline.py CORPUS_FOLDER OUT_FOLDER

Each stage takes the Spark session, the previous stage's output and the corpus directory. All
stages except the last preserve their input columns, regardless of name. Every stage handles null
ids, very long texts and duplicate rows, and returns an empty output for an empty input.
"""

import sys

from pyspark.sql import DataFrame, SparkSession

from candlemill.llm.batches import limit_arrow_batch_size
from candlemill.llm.bpe import round_trip
from candlemill.llm.corpus import Corpus
from candlemill.llm.decontamination import drop_contaminated
from candlemill.llm.near_duplicates import drop_near_duplicates
from candlemill.llm.pii import redact_pii
from candlemill.llm.quality import drop_low_quality
from candlemill.llm.queries import BYTE_TOKENIZER, installed_vocabulary, with_digests
from candlemill.plans.scratch import scratch_folder
from candlemill.session import build_session


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail any quality rule, including those with null or empty text."""
    return drop_low_quality(docs)


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document, the one with the lowest id, per group of exact or near duplicates.

    Null and empty texts form a single group, and null ids sort last.
    """
    limit_arrow_batch_size(spark)
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item. Null and empty texts are kept."""
    return drop_contaminated(docs, Corpus.open(spark, sf_dir).benchmark())


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with placeholders. All rows are kept, and null and empty texts are unchanged."""
    return redact_pii(docs)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's packed token ids, with digests of the ids and of the decoded text.

    Null and empty texts produce no tokens.
    """
    limit_arrow_batch_size(spark)
    return with_digests(round_trip(docs, installed_vocabulary(BYTE_TOKENIZER)))


STAGES = [
    ("quality_rules", filter_quality),
    ("near_duplicates", deduplicate),
    ("decontamination", decontaminate),
    ("pii_redaction", redact),
    ("bpe_encoding", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in a corpus directory.

    Each stage's output is written to shared storage and read back, so losing an executor never
    causes a completed stage to be recomputed.
    """
    docs = Corpus.open(spark, sf_dir).documents()
    scratch_dir = scratch_folder(spark, "corpus")
    for name, stage in STAGES:
        result = stage(spark, docs, sf_dir)
        result.write.parquet(f"{scratch_dir}/{name}")
        docs = spark.read.schema(result.schema).parquet(f"{scratch_dir}/{name}")
    return docs


if __name__ == "__main__":
    if len(sys.argv) != 3:
        sys.exit(__doc__)
    run(build_session(), sys.argv[1]).write.parquet(sys.argv[2])
