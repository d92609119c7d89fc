"""Skew-resistant window functions over time series of any length.

`Window.partitionBy("sym")` sends a symbol's whole history to one task. A `Timeline` partitions by
series and segment instead. Results stay correct across segment boundaries by using overlap rows
for bounded windows, and one partial aggregate row per segment for running aggregates. When no
series is long enough to be split, every operation uses a single regular window.
"""

import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from candlemill.plans.scratch import materialize
from candlemill.plans.segments import (
    FIRST,
    SEGMENT,
    UNSPLIT_SEGMENT,
    Cuts,
    max_unsplit_rows,
    segment_rows,
)

DEFAULT_OVERLAP_ROWS = 64

_MIN_TASK_ROWS = 5_000
_MAX_TASKS = 100_000
_IS_OVERLAP = "_borrowed"

Transform = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class RunningAggregate:
    """An aggregate that can be computed per segment and merged; see `Timeline.with_earlier`."""

    value: Column
    aggregate: Callable[[Column], Column]
    merge: Callable[[Column, Column], Column]
    picks_nearest: bool = False


def total(value: Column) -> RunningAggregate:
    """Return a running sum, which is null if there are no non-null values."""
    return RunningAggregate(value, F.sum, lambda acc, x: F.coalesce(acc + x, acc, x))


def running_max(value: Column) -> RunningAggregate:
    """Return a running maximum."""
    return RunningAggregate(value, F.max, F.greatest)


def running_min(value: Column) -> RunningAggregate:
    """Return a running minimum."""
    return RunningAggregate(value, F.min, F.least)


def nearest_non_null(value: Column) -> RunningAggregate:
    """Return a running aggregate that selects the nearest non-null value."""
    last = partial(F.last, ignorenulls=True)
    return RunningAggregate(
        value, last, lambda acc, x: F.coalesce(x, acc), picks_nearest=True
    )


@dataclass(frozen=True)
class Timeline:
    """A DataFrame holding one ordered time series per key.

    Attributes:
        rows: the data, plus a segment column if `split`. Key and order columns are never null.
        keys: the columns that identify a series.
        order: the sort columns, unique within a series; the first is a timestamp.
        tasks: the number of shuffle partitions, based on the row count.
        reach: the minimum row count of any non-final segment, which limits window offsets.
        split: whether any series has more than one segment.
        costly: whether `rows` should be materialized before being read more than once.
    """

    rows: DataFrame
    keys: tuple[str, ...]
    order: tuple[str, ...]
    tasks: int
    reach: int
    split: bool
    costly: bool = False

    @classmethod
    def of(
        cls,
        rows: DataFrame,
        keys: Sequence[str] = ("sym",),
        order: Sequence[str] = ("s",),
        *,
        reach: int = DEFAULT_OVERLAP_ROWS,
        collapse: Transform | None = None,
        sized_like: DataFrame | None = None,
    ) -> "Timeline":
        """Count rows per series, split long series into segments and repartition by segment.

        `collapse` is an aggregation that deduplicates rows by key and timestamp. It reuses the
        shuffle, and also runs before it when there are enough duplicates to overload a task.
        `sized_like` is a cheaper DataFrame to count, with at least as many rows per series.
        """
        spark = rows.sparkSession
        counts = (rows if sized_like is None else sized_like).groupBy(*keys).count()
        n_rows, max_rows = (
            n or 0 for n in counts.agg(F.sum("count"), F.max("count")).first()
        )
        tasks = task_count(spark, n_rows)
        split = max_rows > max_unsplit_rows(spark)
        expensive = sized_like is not None
        return cls(
            rows, tuple(keys), tuple(order), tasks, reach, split, expensive
        )._lay_out(collapse)

    def regroup(self, rows: DataFrame, keys: Sequence[str], reach: int) -> "Timeline":
        """Repartition derived `rows` by `keys`. Their series must be no longer than the current ones."""
        rows = rows.drop(SEGMENT)
        return replace(
            self, rows=rows, keys=tuple(keys), reach=reach, costly=True
        )._lay_out()

    @property
    def group(self) -> tuple[str, ...]:
        """The partition columns that identify a segment."""
        return (*self.keys, SEGMENT) if self.split else self.keys

    def select(self, *columns: Column | str) -> DataFrame:
        """Return the given columns as a plain DataFrame, without the segment column."""
        return self.rows.drop(SEGMENT).select(*columns)

    def narrow(self, *columns: Column | str) -> "Timeline":
        """Select the given columns, retaining the partition and sort columns."""
        return replace(self, rows=self.rows.select(*self.group, *self.order, *columns))

    def with_columns(self, **columns: Column) -> "Timeline":
        """Add columns computed from the current row only."""
        return replace(self, rows=self.rows.withColumns(columns))

    def where(self, condition: Column) -> "Timeline":
        """Filter rows. Segments may become empty, so `with_neighbours` cannot be used afterwards."""
        return replace(self, rows=self.rows.where(condition), reach=0)

    def branch(self, key: str, variants: Column) -> "Timeline":
        """Explode the struct array `variants` and add its `key` field to the series keys."""
        rows = self.rows.select("*", F.inline(variants))
        return replace(self, rows=rows, keys=(*self.keys, key), reach=0)

    def with_neighbours(
        self,
        build_columns: Callable[[WindowSpec], Mapping[str, Column]],
        before: int = 0,
        after: int = 0,
    ) -> "Timeline":
        """Add window expressions over at most `before` preceding and `after` following rows."""
        if max(before, after) > self.reach:
            raise ValueError(
                f"this timeline can look only {self.reach} rows across a cut"
            )
        columns = dict(build_columns(self._window()))
        if not self.split:
            return replace(self, rows=self.rows.withColumns(columns))
        source = self.reusable()
        padded = self.shuffle(source.rows).withColumn(_IS_OVERLAP, F.lit(False))
        for n_rows, offset in ((before, 1), (after, -1)):
            if n_rows:
                padded = padded.unionByName(source._border(n_rows, offset))
        rows = (
            self.shuffle(padded)
            .withColumns(columns)
            .where(~F.col(_IS_OVERLAP))
            .drop(_IS_OVERLAP)
        )
        return replace(self, rows=rows, costly=True)

    def with_earlier(self, **aggregates: RunningAggregate) -> "Timeline":
        """Add aggregates over all preceding rows of the series, excluding the current row."""
        return self._with_running(aggregates, backwards=False)

    def with_later(self, **aggregates: RunningAggregate) -> "Timeline":
        """Add aggregates over all following rows of the series, excluding the current row."""
        return self._with_running(aggregates, backwards=True)

    def with_position(self) -> "Timeline":
        """Add `i`, the zero-based row index within each series."""
        indexed = self.with_earlier(i=total(F.lit(1)))
        return indexed.with_columns(i=F.coalesce("i", F.lit(0)))

    def shuffle(self, rows: DataFrame) -> DataFrame:
        """Repartition by segment. Spark skips the shuffle if the partitioning already matches."""
        return rows.repartition(self.tasks, *self.group)

    def reusable(self) -> "Timeline":
        """Materialize the rows for reuse across plan branches if they are expensive to recompute."""
        return (
            replace(self, rows=materialize(self.rows), costly=False)
            if self.costly
            else self
        )

    def _lay_out(self, collapse: Transform | None = None) -> "Timeline":
        rows, boundaries = self.rows, None
        if self.split:
            rows = self.reusable().rows
            boundaries = Cuts.find(rows, self.keys, self.order[0], self.reach)
        if boundaries:
            rows = boundaries.assign(
                collapse(rows) if collapse and boundaries.crowded else rows
            )
        reach = boundaries.shortest if boundaries else self.reach
        timeline = replace(
            self, reach=reach, split=boundaries is not None, costly=False
        )
        rows = timeline.shuffle(rows)
        return replace(timeline, rows=collapse(rows) if collapse else rows)

    def _window(self, backwards: bool = False) -> WindowSpec:
        direction = F.desc if backwards else F.asc
        return Window.partitionBy(*self.group).orderBy(*map(direction, self.order))

    def _border(self, n_rows: int, offset: int) -> DataFrame:
        """Copy each segment's boundary rows as overlap for the next (1) or previous (-1) segment."""
        overlap = (
            self.rows.withColumn(
                "_depth", F.row_number().over(self._window(backwards=offset > 0))
            )
            .where(
                (F.col("_depth") <= n_rows)
                & (F.col(SEGMENT) >= max(FIRST, FIRST - offset))
            )
            .withColumns({SEGMENT: F.col(SEGMENT) + offset, _IS_OVERLAP: F.lit(True)})
        )
        return self.shuffle(overlap.drop("_depth"))

    def _with_running(
        self, aggregates: Mapping[str, RunningAggregate], backwards: bool
    ) -> "Timeline":
        window = self._window(backwards).rowsBetween(Window.unboundedPreceding, -1)
        local_aggs = {
            name: agg.aggregate(agg.value).over(window)
            for name, agg in aggregates.items()
        }
        if not self.split:
            return replace(self, rows=self.rows.withColumns(local_aggs))
        source = self.reusable()
        merged_aggs = {
            name: agg.merge(F.col("_far")[name], F.col(name))
            for name, agg in aggregates.items()
        }
        prefix_df = source._passed_segments(aggregates, backwards)
        rows = (
            self.shuffle(source.rows)
            .withColumns(local_aggs)
            .join(prefix_df, list(self.group), "left")
        )
        return replace(
            self, rows=rows.withColumns(merged_aggs).drop("_far"), costly=True
        )

    def _passed_segments(
        self, aggregates: Mapping[str, RunningAggregate], backwards: bool
    ) -> DataFrame:
        """For each segment of a split series, aggregate prior segments in scan order into `_far`."""

        def aggregate_segment(agg: RunningAggregate) -> Column:
            if not agg.picks_nearest:
                return agg.aggregate(agg.value)
            sort_key = F.when(agg.value.isNotNull(), F.struct(*self.order))
            return (F.min_by if backwards else F.max_by)(agg.value, sort_key)

        segments = self.rows.where(F.col(SEGMENT) != UNSPLIT_SEGMENT).groupBy(
            *self.group
        )
        partials = segments.agg(
            *(aggregate_segment(agg).alias(name) for name, agg in aggregates.items())
        )
        window = (
            Window.partitionBy(*self.keys)
            .orderBy(F.desc(SEGMENT) if backwards else F.asc(SEGMENT))
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        prefix_aggs = [
            agg.aggregate(F.col(n)).over(window).alias(n)
            for n, agg in aggregates.items()
        ]
        return partials.select(*self.group, F.struct(*prefix_aggs).alias("_far"))


def task_count(spark: SparkSession, n_rows: int) -> int:
    """Return a task count of about one per segment, rounded up to a multiple of the core count.

    Small inputs get fewer tasks. Above the shuffle task limit, each processes several segments.
    """
    cores = spark.sparkContext.defaultParallelism
    waves = math.ceil(n_rows / segment_rows(spark) / cores)
    return max(1, min(waves * cores, n_rows // _MIN_TASK_ROWS, _MAX_TASKS))
