"""Synthetic test documents, including edge cases that every operator must handle."""

import random
from collections import Counter

import pyarrow as pa
from pyspark.sql import functions as F

# Extra input columns whose names collide with the operators' internal columns.
CONFLICTING_COLUMNS = "row id digest text_hash words spans n_words class_id node kept score host _salt".split()


def make_random_text(n_words, seed):
    """Generate random words, so that different texts do not share a passage by accident."""
    rng = random.Random(str(seed))
    words = (
        rng.choices("aeioubdklmnstäñ", k=rng.randint(2, 11)) for _ in range(n_words)
    )
    return " ".join(map("".join, words))


def replace_words(text, n_edits, seed):
    """Replace `n_edits` randomly chosen words in the text."""
    words, rng = text.split(), random.Random(seed)
    for index in rng.sample(range(len(words)), n_edits):
        words[index] = f"x{rng.random()}".replace(".", "")
    return " ".join(words)


EDGE_CASE_ROWS = [
    (9000, None),
    (9001, ""),
    (9002, " \t\r\n\x0b\x0c "),
    (None, make_random_text(60, "no id")),
    (None, make_random_text(50, "no id either")),
    (None, None),
    (9003, make_random_text(40, "repeated row")),
    (9003, make_random_text(40, "repeated row")),
    (9004, make_random_text(45, "one id")),
    (9004, make_random_text(45, "two texts")),
    (9005, make_random_text(30_000, "very long")),
    (9006, "a" * 20_000),
    (9007, "ΟΔΟΣ İstanbul é a b 日本語。 😀\x00 it's <|endoftext|> ½ 12"),
]


def documents(spark, rows):
    """Build a three-partition DataFrame of ids and texts, plus the conflicting extra columns."""
    ids, texts = zip(*rows) if rows else ((), ())
    table = pa.table(
        {"doc_id": pa.array(ids, pa.int64()), "text": pa.array(texts, pa.string())}
    )
    docs = spark.createDataFrame(table).repartition(3)
    return docs.withColumns({name: F.lit(name) for name in CONFLICTING_COLUMNS})


def count_occurrences(df, *columns):
    """Count the occurrences of each distinct row, optionally restricted to the given columns."""
    return Counter(map(tuple, df.select(*columns or "*").collect()))


def get_executed_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def uses_python_udf(df):
    return any(name in get_executed_plan(df) for name in ("Python", "Pandas", "Arrow"))
