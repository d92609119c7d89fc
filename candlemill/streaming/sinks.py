"""Helpers for running streaming queries with exactly-once writes."""

import threading
import time
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from candlemill.plans.metrics import compute
from candlemill.sources.tables import Store, Table
from candlemill.sources.warehouse import Warehouse

STATE_PARTITIONS_SETTING = "spark.candlemill.statePartitions"

_SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"
_QUERY_ID = "sql.streaming.queryId"
_SETTINGS_LOCK = threading.Lock()


@dataclass(frozen=True)
class Schedule:
    """The checkpoint location and trigger interval of a streaming query.

    Without `seconds`, the query processes all available input and then stops.
    """

    checkpoint: str
    seconds: float | None = None

    def part(self, name: str) -> "Schedule":
        """Return a copy with its own checkpoint subdirectory, for one of a job's queries."""
        return Schedule(f"{self.checkpoint}/{name}", self.seconds)

    def bookmarks(self, spark: SparkSession) -> Table:
        """Return this query's private series checkpoint table, under its checkpoint location."""
        return Warehouse(spark, f"{self.checkpoint}/tables").bookmarks

    def start(self, writer: DataStreamWriter) -> StreamingQuery:
        """Start a query with this checkpoint location and trigger."""
        writer = writer.option("checkpointLocation", self.checkpoint)
        if self.seconds is None:
            return writer.trigger(availableNow=True).start()
        return writer.trigger(processingTime=f"{self.seconds} seconds").start()


@contextmanager
def few_state_partitions(spark: SparkSession) -> Iterator[None]:
    """Default to one state partition per core for stateful queries started in this context.

    Adaptive execution cannot coalesce state partitions, and each is committed in every micro-batch,
    so a shuffle partition count tuned for batch jobs would slow down every poll.
    """
    cores = str(spark.sparkContext.defaultParallelism)
    with _SETTINGS_LOCK:
        original_setting = spark.conf.get(_SHUFFLE_PARTITIONS)
        spark.conf.set(
            _SHUFFLE_PARTITIONS, spark.conf.get(STATE_PARTITIONS_SETTING, cores)
        )
        try:
            yield
        finally:
            spark.conf.set(_SHUFFLE_PARTITIONS, original_setting)


def stop_between_batches(query: StreamingQuery, grace_seconds: float = 30) -> None:
    """Stop a query once it is idle. A batch that exceeds the grace period is retried on restart."""
    deadline = time.monotonic() + grace_seconds
    while (
        query.isActive
        and query.status["isTriggerActive"]
        and time.monotonic() < deadline
    ):
        time.sleep(0.05)
    query.stop()


def store_batches(
    stream: DataFrame, write_batch: Callable[[DataFrame, str], None], schedule: Schedule
) -> StreamingQuery:
    """Call `write_batch` with each micro-batch and a label that is stable across retries.

    `write_batch` must pass the label to every write as its idempotency key. It runs in the query's
    own session, with adaptive execution disabled to avoid a separate job for each small shuffle.
    """

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        spark.conf.set("spark.sql.adaptive.enabled", "false")
        spark.conf.set(_SHUFFLE_PARTITIONS, str(spark.sparkContext.defaultParallelism))
        write_batch(batch, _get_batch_key(batch, batch_id))

    return schedule.start(stream.writeStream.foreachBatch(process_batch))


def append_to_table(
    stream: DataFrame, table: Store, schedule: Schedule
) -> StreamingQuery:
    """Append each micro-batch of a stateful stream to a table as a single load."""

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        if table.has_load(label := _get_batch_key(batch, batch_id)):
            # The batch is already written, but it must be consumed for the stream state to advance.
            compute(batch)
        else:
            table.append(batch, label)

    with few_state_partitions(stream.sparkSession):
        return schedule.start(stream.writeStream.foreachBatch(process_batch))


def _get_batch_key(batch: DataFrame, batch_id: int) -> str:
    return f"{batch.sparkSession.sparkContext.getLocalProperty(_QUERY_ID)}#{batch_id}"
