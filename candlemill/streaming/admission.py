"""Slicing and buffering of bars by timestamp, independent of micro-batch boundaries."""

from collections.abc import Callable, Iterator
from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from candlemill.functions.times import MINUTE, window_index
from candlemill.operators.live_rule import PollClock
from candlemill.plans.lookup import Lookup
from candlemill.plans.metrics import observe
from candlemill.plans.scratch import scratch_folder
from candlemill.sources.tables import Table

SLICE_ROWS_SETTING = "spark.candlemill.sliceRows"
DEFAULT_SLICE_ROWS = 2_000_000


class TimeSlice(NamedTuple):
    """A slice of bars with its row count and last minute, in minutes since the epoch."""

    bars: DataFrame
    n_bars: int
    last_minute: int


def time_slices(bars: DataFrame) -> Iterator[TimeSlice]:
    """Yield bars in slices of whole minutes, oldest first, preserving the order of each series.

    A slice ends with the minute in which it reaches the session's `sliceRows` limit. A backlog is
    first staged in the shared directory, partitioned by slice, so processing reads each bar once.
    """
    spark = bars.sparkSession
    minute = window_index("s", MINUTE)
    limit = int(spark.conf.get(SLICE_ROWS_SETTING, str(DEFAULT_SLICE_ROWS)))
    n_bars, last_minute = bars.agg(F.count("s"), F.max(minute)).first()
    if n_bars <= limit:
        yield from [TimeSlice(bars, n_bars, last_minute)] if n_bars else []
        return
    # The unpartitioned window has one row per minute, so its size is bounded by the time range.
    n_preceding = F.sum("count").over(Window.orderBy("minute")) - F.col("count")
    with_minute = bars.withColumn("minute", minute)
    folder = scratch_folder(spark, "backlog")
    counts = with_minute.dropna(subset="minute").groupBy("minute").count()
    lookup = Lookup(
        counts.withColumn("slice", F.floor(n_preceding / limit)), ["minute"]
    )
    lookup.attach(with_minute).drop("minute", "count").write.partitionBy(
        "slice"
    ).parquet(folder)
    slices = lookup.table.groupBy("slice").agg(F.sum("count"), F.max("minute"))
    for index, *stats in sorted(slices.collect()):
        yield TimeSlice(
            spark.read.schema(bars.schema).parquet(f"{folder}/slice={index}"), *stats
        )


class PollBuffer:
    """Buffers bars and emits them in complete polls.

    The watermark is the latest `received_at` of any frame. Bars in the poll containing the
    watermark are buffered in a table, since the next micro-batch may add to that poll. Late bars
    are never dropped: one that arrives after its poll has closed is emitted as a separate poll.

    Args:
        buffer: the table that stores the bars of the open poll.
        clock: maps a timestamp to its poll.
        process: called with the bars of closed polls, a label and an upper bound on the row count.
    """

    def __init__(
        self,
        buffer: Table,
        clock: PollClock,
        process: Callable[[DataFrame, str, int], None],
    ) -> None:
        self._waiting = buffer
        self._clock = clock
        self._advance = process
        self._n_waiting = buffer.read().count() if buffer.partitions() else 0

    def admit(self, bars: DataFrame, label: str, max_rows: int, watermark: int) -> None:
        """Ingest a micro-batch, once per label. `watermark` is in epoch microseconds."""
        if self._waiting.has_load(label):
            return
        pending = bars.unionByName(self._waiting.read())
        is_open = (
            F.unix_micros("received_at") >= self._clock.poll_of(watermark)
        ).eqNullSafe(True)
        self._n_waiting += max_rows
        self._advance(pending.where(~is_open), label, self._n_waiting)
        self._n_waiting = observe(
            pending.where(is_open),
            lambda rows: self._waiting.replace(rows, label),
            n=F.count("*"),
        )["n"]

    def closing_label(self) -> str:
        """Return the label that the next `close` call will use for its writes."""
        return self._waiting.next_label()

    def close(self) -> None:
        """Flush the open poll when no more frames will arrive to advance the watermark."""
        if self._n_waiting:
            bars = self._waiting.read()
            self._advance(bars, self.closing_label(), self._n_waiting)
            self._waiting.replace(bars.limit(0))
            self._n_waiting = 0
