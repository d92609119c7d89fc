"""Test the corpus pipeline end to end on synthetic documents."""

from collections import Counter

import corpus_pipeline
from candlemill.llm.bpe import decode
from candlemill.llm.queries import BYTE_TOKENIZER, installed_vocabulary
from tests.llm.samples import (
    EDGE_CASE_ROWS,
    count_occurrences,
    documents,
    replace_words,
    make_random_text,
)


def test_pipeline_applies_all_stages_and_keeps_clean_documents(
    spark, tmp_path, tokenizer_folder
):
    original = make_random_text(200, 1)
    benchmark_text = make_random_text(30, 2)
    pii_prefix = make_random_text(40, 3)
    rows = [
        (1, original),
        (2, replace_words(original, 1, 1)),
        (3, make_random_text(50, 4).upper()),
        (4, f"{make_random_text(50, 5)} {replace_words(benchmark_text, 2, 1)}"),
        (5, f"{pii_prefix} kim@example.org"),
        *EDGE_CASE_ROWS,
    ]
    documents(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")
    benchmark = spark.createDataFrame(
        [(1, benchmark_text)], "item_id long, text string"
    )
    benchmark.write.parquet(f"{tmp_path}/benchmark.parquet")

    encoded = corpus_pipeline.run(spark, str(tmp_path))
    valid_edge_cases = {
        row for row in EDGE_CASE_ROWS if len((row[1] or "").split()) >= 20
    }
    expected = Counter([(1, original), (5, f"{pii_prefix} [EMAIL]"), *valid_edge_cases])
    assert (
        count_occurrences(
            decode(encoded, installed_vocabulary(BYTE_TOKENIZER, tokenizer_folder))
        )
        == expected
    )


def test_stages_preserve_schema_of_empty_table(spark, data_folder, tokenizer_folder):
    docs = documents(spark, [])
    results = [stage(spark, docs, data_folder) for _, stage in corpus_pipeline.STAGES]
    assert [result.collect() for result in results] == [[]] * 5
    assert [result.dtypes for result in results[:-1]] == [docs.dtypes] * 4
