"""Replay of a recorded feed through a streaming job, to rebuild its tables or test a change."""

import math
from collections.abc import Callable, Iterator

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from candlemill.functions.times import floor_time
from candlemill.plans.scratch import scratch_folder, ensure_parallelism
from candlemill.sources.files import Folder
from candlemill.sources.inbox import parquet_stream

DELIVERY_ROWS_SETTING = "spark.candlemill.deliveryRows"
DEFAULT_DELIVERY_ROWS = 2_000_000
MIN_DELIVERIES = 2


class Replay:
    """Delivers a recorded feed to an inbox directory in bounded batches, in arrival order.

    Rows with the same arrival time, or in the same tumbling window of `window_seconds`, share a
    batch. There are at least two batches where the data allows, so a replay always exercises state
    recovery after a restart. With `spread`, even a small batch has one file per core, which helps
    when rows are expensive to decode.

    Attributes:
        stream: a streaming DataFrame over the inbox, with one micro-batch per delivered batch.
    """

    def __init__(
        self,
        recording: DataFrame,
        arrival_col: str,
        window_seconds: int = 0,
        spread: bool = False,
    ) -> None:
        spark = recording.sparkSession
        path = scratch_folder(spark, "replay")
        self._folder = Folder(spark, path)
        arrival = (
            floor_time(arrival_col, window_seconds)
            if window_seconds
            else F.col(arrival_col)
        )
        batched = _number_deliveries(recording, arrival)
        staged = ensure_parallelism(batched) if spread else batched
        staged.write.partitionBy("delivery").parquet(f"{path}/held")
        self.stream = parquet_stream(
            spark, f"{path}/inbox", recording.schema, batch_bytes=None
        )

    def deliveries(self) -> Iterator[int]:
        """Move each staged batch to the inbox and yield its ID. Yield 0 if nothing is staged."""
        staged_dirs = self._folder.find("held/delivery=*")
        if not staged_dirs:
            yield 0
        for batch_id in sorted(int(name.rpartition("=")[2]) for name in staged_dirs):
            self._folder.move(f"held/delivery={batch_id}", f"inbox/{batch_id}")
            yield batch_id

    def play(self, start_query: Callable[[DataFrame], StreamingQuery]) -> None:
        """After delivering each batch, start a self-terminating query and wait for it to finish."""
        for _ in self.deliveries():
            start_query(self.stream).awaitTermination()


def _number_deliveries(recording: DataFrame, arrival: Column) -> DataFrame:
    batch_size = recording.sparkSession.conf.get(
        DELIVERY_ROWS_SETTING, str(DEFAULT_DELIVERY_ROWS)
    )
    count = max(MIN_DELIVERIES, math.ceil(recording.count() / int(batch_size)))
    rows = recording.withColumn("_moment", F.unix_micros(arrival).cast("double"))
    quantiles = rows.approxQuantile(
        "_moment", [n / count for n in range(1, count)], 0.05 / count
    )
    splits = [-math.inf, *sorted(set(quantiles) or {0.0}), math.inf]
    batched = Bucketizer(
        splits=splits, inputCol="_moment", outputCol="delivery"
    ).transform(rows)
    return batched.select(*recording.columns, F.col("delivery").cast("int"))
