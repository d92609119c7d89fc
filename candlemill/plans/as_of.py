"""An as-of join that stays parallel when the data is skewed towards one symbol or timestamp."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from candlemill.functions.times import floor_time, window_index
from candlemill.plans.timeline import Timeline, nearest_non_null

_BUCKET_SECONDS = 10


def join_as_of(
    events: DataFrame,
    facts: DataFrame,
    time_col: str,
    keys: Sequence[str] = ("sym",),
    sized_like: DataFrame | None = None,
) -> DataFrame:
    """Left join each event to the value columns of the latest fact at or before its `time_col`.

    Events are never sorted. Only the start times of the ten-second buckets containing events are
    merged into the fact timeline. This splits each bucket into intervals with one valid fact.
    Events are matched to intervals by an equi-join on the bucket, which Spark can split under skew.

    Facts must be unique on `keys` and `time_col`. See `Timeline.of` for `sized_like`, which here
    represents facts and events combined.
    """
    value_cols = [name for name in facts.columns if name not in (*keys, time_col)]
    bucket_starts = events.select(
        *keys, floor_time(time_col, _BUCKET_SECONDS).alias("since")
    ).distinct()
    boundaries = facts.select(
        *keys, F.col(time_col).alias("since"), F.struct(*value_cols).alias("fact")
    )
    boundaries = boundaries.unionByName(bucket_starts, allowMissingColumns=True)
    order_cols = ("since", "is_fact")
    boundaries = boundaries.withColumn("is_fact", F.col("fact").isNotNull())
    merged = Timeline.of(boundaries, keys, order_cols, reach=0, sized_like=sized_like)
    by_bucket = Window.partitionBy(
        *merged.group, window_index("since", _BUCKET_SECONDS)
    ).orderBy(*order_cols)
    intervals = merged.with_earlier(
        earlier=nearest_non_null(F.col("fact"))
    ).rows.select(
        *keys,
        "since",
        F.lead("since").over(by_bucket).alias("until"),
        F.coalesce("fact", "earlier").alias("fact"),
    )
    event_time = F.col(f"event.{time_col}")
    valid_from = F.col("valid.since")
    valid_to = F.col("valid.until")
    join_conditions = [
        *(F.col(f"event.{key}") == F.col(f"valid.{key}") for key in keys),
        window_index(event_time, _BUCKET_SECONDS)
        == window_index(valid_from, _BUCKET_SECONDS),
        (event_time >= valid_from) & (valid_to.isNull() | (event_time < valid_to)),
    ]
    joined = events.alias("event").join(
        intervals.alias("valid"), join_conditions, "left"
    )
    return joined.select("event.*", "valid.fact.*")
