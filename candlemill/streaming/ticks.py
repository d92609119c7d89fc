"""Streaming jobs that aggregate ticks into bars and compute indicators from the bars."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from candlemill import schemas
from candlemill.functions.times import seconds_between, utc_date, window_index
from candlemill.operators.bars import is_valid_tick, tick_aggregates
from candlemill.operators.one_pass import LiveSeries
from candlemill.periods import DEFAULT_PERIODS, Periods
from candlemill.sources.files import Folder
from candlemill.sources.tables import Table
from candlemill.streaming.admission import time_slices
from candlemill.streaming.series import Follower
from candlemill.streaming.sinks import Schedule, few_state_partitions, store_batches

ALLOWED_LATENESS_SECONDS = 60

_STORED_BAR_SCHEMA = schemas.build_schema(
    schemas.TICK_BAR_SCHEMA, trade_date=schemas.DATE
)


def build_closing_heartbeat(
    ticks: DataFrame,
    after: Column | str = "received_at",
    bar_seconds: int = 1,
    allowed_lateness: int = ALLOWED_LATENESS_SECONDS,
) -> DataFrame:
    """Build a heartbeat row with no trade data, to ingest after the ticks' trading session closes.

    Bars are finalized when the watermark passes them, but no trades advance it after the close.
    The heartbeat advances it just enough to finalize the bar containing the latest `after` value,
    so the next session's trades are not dropped as late.
    """
    bar_end = (window_index(F.max(after), bar_seconds) + 1) * bar_seconds
    heartbeat = ticks.agg(
        F.timestamp_seconds(bar_end + allowed_lateness + 1).alias("received_at")
    ).dropna()
    return ticks.limit(0).unionByName(heartbeat, allowMissingColumns=True)


def build_finalized_bars(
    ticks: DataFrame,
    bar_seconds: int = 1,
    allowed_lateness: int = ALLOWED_LATENESS_SECONDS,
) -> DataFrame:
    """Aggregate ticks into bars, emitting each once no more on-time trades can arrive for it.

    A trade is on time if it arrived within `allowed_lateness` seconds. This is computed from the
    trade's own timestamps, so results do not depend on micro-batch boundaries. The watermark only
    finalizes bars and evicts their state. Spark uses the minimum of the event-time and arrival-time
    watermarks, so a future-dated trade cannot cause other trades to be dropped as late.
    """
    watermark_delay = f"{allowed_lateness + 1} seconds"
    is_accepted = is_valid_tick() & (
        seconds_between("ts", "received_at") <= allowed_lateness
    )
    # Excluded rows, such as heartbeats, still advance the watermark. The filters reference the
    # watermark column to prevent Spark from pushing them down below the watermark.
    trades = (
        ticks.withColumn("counted_at", F.when(is_accepted, F.col("ts")))
        .withColumn("ts", F.coalesce("counted_at", "received_at"))
        .withWatermark("ts", watermark_delay)
        .where(F.col("ts").eqNullSafe(F.col("counted_at")))
        .select("tick_id", "sym", "ts", "price")
    )
    arrival_watermark = (
        ticks.select(F.col("received_at").alias("ts"))
        .withWatermark("ts", watermark_delay)
        .where(F.col("ts").isNull())
    )
    return (
        trades.unionByName(arrival_watermark, allowMissingColumns=True)
        .dropDuplicates(["tick_id", "ts"])
        .groupBy("sym", F.window("ts", f"{bar_seconds} seconds"))
        .agg(*tick_aggregates())
        .withColumn("s", F.col("window.start"))
        .select(*schemas.TICK_BAR_SCHEMA.names)
    )


def start_bar_builder(
    ticks: DataFrame, bars_path: str, schedule: Schedule
) -> StreamingQuery:
    """Append finalized bars to a date-partitioned table that a downstream stream can read.

    Uses Spark's file sink, whose metadata log exposes micro-batches atomically and in order.
    """
    writer = (
        build_finalized_bars(ticks).withColumn("trade_date", utc_date("s")).writeStream
    )
    parquet_writer = (
        writer.format("parquet").partitionBy("trade_date").option("path", bars_path)
    )
    with few_state_partitions(ticks.sparkSession):
        return schedule.start(parquet_writer)


def read_stored_bars(spark: SparkSession, bars_path: str) -> DataFrame:
    """Read the bars written by `start_bar_builder`."""
    Folder(spark, bars_path).create()
    return spark.read.schema(_STORED_BAR_SCHEMA).parquet(bars_path).drop("trade_date")


def start_bar_consumer(
    bars_path: str,
    calc_table: Table,
    schedule: Schedule,
    periods: Periods = DEFAULT_PERIODS,
) -> StreamingQuery:
    """Incrementally update a calc table from the output of an already started bar builder.

    Bars are finalized in time order, so event time doubles as arrival order. Rate limiting the
    source would split the builder's batches by file and break that order. A backlog is therefore
    read as one micro-batch and processed in time slices, each written separately.
    """
    series = LiveSeries(["finished_at"], periods=periods)
    follower = Follower(calc_table, schedule.bookmarks(calc_table.spark), series)

    def write_batch(batch: DataFrame, batch_label: str) -> None:
        for bars, n_bars, last_minute in time_slices(batch):
            new_bars = bars.withColumn("finished_at", F.col("s"))
            follower.advance(new_bars, f"{batch_label}.{last_minute}", n_bars)

    bar_stream = calc_table.spark.readStream.schema(_STORED_BAR_SCHEMA).parquet(
        bars_path
    )
    return store_batches(bar_stream, write_batch, schedule)
