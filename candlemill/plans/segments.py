"""Split long series into segments: ranges of consecutive rows that fit in one task.

Segment boundaries are derived from each long series' row counts per ten-minute bucket. They depend
only on the data, so a task that is retried after a failure sees the same segments.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from candlemill.functions.times import (
    DAY,
    MINUTE,
    SECONDS_PER_WORD,
    second_bitmask,
    window_index,
)
from candlemill.plans.lookup import fits_broadcast
from candlemill.plans.scratch import materialize

SEGMENT_ROWS_SETTING = "spark.candlemill.segmentRows"
DEFAULT_SEGMENT_ROWS = 250_000

SEGMENT = "_segment"
UNSPLIT_SEGMENT = 0  # segment number of an unsplit series
FIRST = 1  # segments of a split series are numbered consecutively from here

_BUCKET_SECONDS = 10 * MINUTE
_BUCKETS_PER_MONTH = 30 * DAY // _BUCKET_SECONDS
_SIZE_COLUMNS = ("n_rows", "n_seconds")


def segment_rows(spark: SparkSession) -> int:
    """Return the target number of rows per segment."""
    return int(spark.conf.get(SEGMENT_ROWS_SETTING, str(DEFAULT_SEGMENT_ROWS)))


def max_unsplit_rows(spark: SparkSession) -> int:
    """Return the maximum number of rows a series can have without being split."""
    return 2 * segment_rows(spark)


@dataclass(frozen=True)
class Cuts:
    """Segment boundaries for the series that are long enough to split.

    `ranges` holds each segment's range of ten-minute buckets, with one row per 30-day period
    (`era`) that the segment overlaps. This keeps it small and allows segments to be assigned with
    an equi-join. Every segment except a series' last has at least `shortest` distinct timestamps.
    `crowded` is true if a segment is still oversized because of duplicate timestamps.
    """

    ranges: DataFrame
    keys: tuple[str, ...]
    time: str
    shortest: int
    crowded: bool

    @classmethod
    def find(
        cls, rows: DataFrame, keys: Sequence[str], time_column: str, min_rows: int
    ) -> "Cuts | None":
        """Plan segments with at least `min_rows` distinct timestamps, except each series' last.

        Scans the input once. Returns None if no series is long enough to split.
        """
        spark = rows.sparkSession
        buckets_df = (
            rows.groupBy(
                *keys, window_index(time_column, _BUCKET_SECONDS).alias("slot")
            )
            .agg(
                F.count("*").alias("n_rows"),
                _distinct_seconds(time_column).alias("n_seconds"),
            )
            .withColumn("length", F.sum("n_rows").over(Window.partitionBy(*keys)))
            .where(F.col("length") > max_unsplit_rows(spark))
        )
        ranges_df = materialize(
            _number_segments(buckets_df, keys, segment_rows(spark), min_rows)
            .groupBy(
                *keys, SEGMENT, F.floor(F.col("slot") / _BUCKETS_PER_MONTH).alias("era")
            )
            .agg(
                F.min("slot").alias("first_slot"),
                F.max("slot").alias("last_slot"),
                *(F.sum(name).alias(name) for name in _SIZE_COLUMNS),
            )
        )
        segments_df = ranges_df.groupBy(*keys, SEGMENT).agg(
            F.count("*").alias("n_ranges"),
            *(F.sum(name).alias(name) for name in _SIZE_COLUMNS),
        )
        prev_n_seconds = F.lag("n_seconds").over(
            Window.partitionBy(*keys).orderBy(SEGMENT)
        )
        n_ranges, min_distinct_seconds, max_segment_rows = (
            segments_df.withColumn("before", prev_n_seconds)
            .agg(F.sum("n_ranges"), F.min("before"), F.max("n_rows"))
            .first()
        )
        if not n_ranges:
            return None
        ranges_df = ranges_df.drop(*_SIZE_COLUMNS)
        if fits_broadcast(ranges_df, n_ranges):
            ranges_df = F.broadcast(ranges_df)
        has_oversized_segment = max_segment_rows > max_unsplit_rows(spark)
        return cls(
            ranges_df,
            tuple(keys),
            time_column,
            min_distinct_seconds or min_rows,
            has_oversized_segment,
        )

    def assign(self, rows: DataFrame) -> DataFrame:
        """Add the segment number to every row."""
        bucket = window_index(f"row.{self.time}", _BUCKET_SECONDS)
        join_conditions = [
            *(F.col(f"row.{key}") == F.col(f"cut.{key}") for key in self.keys),
            F.floor(bucket / _BUCKETS_PER_MONTH) == F.col("cut.era"),
            bucket.between(F.col("cut.first_slot"), F.col("cut.last_slot")),
        ]
        segment = F.coalesce(f"cut.{SEGMENT}", F.lit(UNSPLIT_SEGMENT)).alias(SEGMENT)
        joined_df = rows.alias("row").join(
            self.ranges.alias("cut"), join_conditions, "left"
        )
        return joined_df.select("row.*", segment)


def _distinct_seconds(time_column: str) -> Column:
    """Count the distinct seconds that have a row in a bucket, using a bitmap."""
    word_idx = F.floor(
        F.pmod(F.unix_seconds(time_column), F.lit(_BUCKET_SECONDS)) / SECONDS_PER_WORD
    )
    bitmask = second_bitmask(time_column)
    words = range(math.ceil(_BUCKET_SECONDS / SECONDS_PER_WORD))
    return sum(
        F.bit_count(F.bit_or(F.when(word_idx == n, bitmask).otherwise(0)))
        for n in words
    )


def _number_segments(
    buckets_df: DataFrame, keys: Sequence[str], target_rows: int, min_rows: int
) -> DataFrame:
    """Group each series' non-empty buckets into segments of about `target_rows` rows.

    Buckets are assigned in blocks with at least `min_rows` distinct timestamps, regardless of
    duplicate rows. Each bucket's distinct count is capped at `min_rows`, and a new block starts
    whenever the running total reaches a multiple of `2 * min_rows`.
    """
    series_window = Window.partitionBy(*keys)
    min_distinct = max(min_rows, 1)
    capped_count = F.least("n_seconds", F.lit(min_distinct))
    block = F.floor(
        (F.sum(capped_count).over(series_window.orderBy("slot")) - capped_count)
        / (2 * min_distinct)
    )
    preceding_window = series_window.orderBy("block").rangeBetween(
        Window.unboundedPreceding, -1
    )
    n_preceding_rows = F.coalesce(F.sum("n_rows").over(preceding_window), F.lit(0))
    return (
        buckets_df.withColumn("block", block)
        .withColumn("share", F.floor(n_preceding_rows / target_rows))
        .withColumn(SEGMENT, F.dense_rank().over(series_window.orderBy("share")))
    )
