"""Tests for passing Arrow batches to Python workers."""

from pyspark.sql import functions as F

from candlemill.llm.batches import BATCH_BYTES, map_batches


def test_splits_large_batches_without_changing_session_conf(spark, configure):
    configure({"spark.sql.execution.arrow.maxBytesPerBatch": str(2**31 - 1)})
    df = spark.range(0, 300, 1, 1).select(F.repeat(F.lit("x"), 100_000).alias("text"))
    original_conf = spark.conf.getAll

    def get_batch_sizes(batches):
        return (
            {"n_rows": [len(batch)], "n_bytes": [batch.nbytes]} for batch in batches
        )

    n_rows, n_bytes = zip(
        *map_batches(df, get_batch_sizes, "n_rows long, n_bytes long").collect()
    )
    assert sum(n_rows) == 300 and max(n_bytes) < 2 * BATCH_BYTES
    assert spark.conf.getAll == original_conf
