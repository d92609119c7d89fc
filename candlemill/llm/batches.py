"""Helpers for passing rows to Python workers in size-bounded Arrow batches."""

import math
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from candlemill.llm.columns import sanitize_text

BATCH_BYTES = 4 << 20
CHUNK_BYTES = 1 << 20

_BATCH_BYTES_CONF_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"

Batches = Iterable[pa.RecordBatch]


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Limit the Arrow batch size to reduce worker memory usage. Call this at job startup.

    Operators never modify the session, and results do not depend on this setting.
    """
    spark.conf.set(_BATCH_BYTES_CONF_KEY, str(BATCH_BYTES))


def map_batches(
    df: DataFrame, func: Callable[[Batches], Iterable[dict]], schema: str
) -> DataFrame:
    """Apply `func` to each partition. It must yield dicts of the `schema` columns, keyed by name.

    Processing a batch uses many times its size in memory, so large batches are split first.
    `func` never receives an empty batch.
    """
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    def process_partition(batches: Batches) -> Iterator[pa.RecordBatch]:
        for columns in func(
            chunk for batch in batches for chunk in _split_batch(batch)
        ):
            yield pa.RecordBatch.from_pydict(columns, arrow_schema)

    return df.mapInArrow(process_partition, spark_schema)


def map_texts(
    df: DataFrame,
    func: Callable[[pa.Array], dict],
    schema: str,
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Compute columns from each row's `text`. Other columns in `schema` are passed through."""

    def process_partition(batches: Batches) -> Iterator[dict]:
        for chunk in iter_text_chunks(batches, chunk_bytes):
            yield dict(zip(chunk.schema.names, chunk.columns)) | func(chunk["text"])

    return map_batches(df, process_partition, schema)


def iter_text_chunks(
    batches: Batches, chunk_bytes: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Yield batch slices with at most `chunk_bytes` of `text`, not counting their last row."""
    for batch in batches:
        sizes = pc.binary_length(batch["text"]).to_numpy()
        _, starts = np.unique(
            (np.cumsum(sizes) - sizes) // chunk_bytes, return_index=True
        )
        for start, stop in zip(starts, [*starts[1:], len(batch)]):
            yield batch.slice(start, stop - start)


def rebatch_by_key(batches: Batches, key: str) -> Iterator[pa.RecordBatch]:
    """Rebatch rows sorted by an integer `key` so that no key spans two batches."""
    buffered = []
    for batch in batches:
        keys = batch[key].to_numpy()
        last_group_start = np.searchsorted(keys, keys[-1])
        if last_group_start or (buffered and buffered[0][key][0].as_py() != keys[0]):
            yield pa.concat_batches([*buffered, batch.slice(0, last_group_start)])
            buffered = []
        buffered.append(batch.slice(last_group_start))
    if buffered:
        yield pa.concat_batches(buffered)


def iter_item_blocks(items_df: DataFrame, block_bytes: int) -> Iterator[pa.Table]:
    """Yield the distinct (`item_id`, `text`) pairs in one or more blocks of about `block_bytes`."""
    items_df = items_df.select(
        F.col("item_id").cast("long"), sanitize_text()
    ).distinct()
    total_bytes = items_df.agg(F.sum(F.octet_length("text") + 16)).first()[0] or 1
    n_blocks = math.ceil(total_bytes / block_bytes)
    block_col = F.pmod(F.xxhash64("item_id", "text"), F.lit(n_blocks))
    for block_id in range(n_blocks):
        yield items_df.where(block_col == block_id).toArrow()


def _split_batch(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    n_rows = len(batch) // max(batch.nbytes // BATCH_BYTES, 1) + 1
    return (batch.slice(start, n_rows) for start in range(0, len(batch), n_rows))
