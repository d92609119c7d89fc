"""Streaming file sources for a feed's landing directories."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from candlemill.sources.files import Folder

# Cap the micro-batch size to limit reprocessing after a failure and emit rows early in a backlog.
BATCH_BYTES = 64 * 2**20


def parquet_stream(
    spark: SparkSession,
    landing_dir: str,
    schema: StructType,
    batch_bytes: int | None = BATCH_BYTES,
) -> DataFrame:
    """Stream Parquet files, oldest first. Files must appear atomically and in arrival order."""
    return _reader(spark, landing_dir, batch_bytes).schema(schema).parquet(landing_dir)


def text_frame_stream(
    spark: SparkSession,
    landing_dir: str,
    conn_id: int = 0,
    batch_bytes: int | None = BATCH_BYTES,
) -> DataFrame:
    """Stream one connection's frames from small text files with one frame per line.

    `received_at` is the file modification time, so files need distinct modification times.
    `frame_id` holds a hash of the file path in the upper 32 bits and the line number in the lower
    32 bits, which preserves line order within a file.
    """
    files_df = _reader(spark, landing_dir, batch_bytes).text(
        landing_dir, wholetext=True
    )
    lines_df = files_df.select("_metadata", F.posexplode(F.split("value", r"\r?\n")))
    file_id = F.shiftleft(F.xxhash64("_metadata.file_path"), 32)
    return lines_df.where(F.col("col") != "").select(
        (file_id + F.col("pos")).alias("frame_id"),
        F.lit(conn_id).cast("long").alias("conn_id"),
        F.col("_metadata.file_modification_time").alias("received_at"),
        F.col("col").alias("value"),
    )


def _reader(
    spark: SparkSession, landing_dir: str, batch_bytes: int | None
) -> DataStreamReader:
    Folder(spark, landing_dir).create()
    reader = spark.readStream.option("recursiveFileLookup", "true")
    return reader.option("maxBytesPerTrigger", batch_bytes) if batch_bytes else reader
