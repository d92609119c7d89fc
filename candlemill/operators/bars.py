"""Aggregate ticks into OHLC bars and resample bars to longer intervals."""

from collections.abc import Sequence
from datetime import time

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from candlemill.functions.prices import is_finite
from candlemill.functions.times import (
    DAY,
    EXCHANGE_ZONE,
    HOUR,
    MINUTE,
    floor_time,
    utc_date,
    window_index,
)
from candlemill.schemas import BAR_COLUMNS, PRICE_COLUMNS

REGULAR_HOURS = (time(9, 30), time(16, 0))


def is_valid_tick() -> Column:
    """Check that a tick has a symbol, a timestamp and a finite price."""
    return F.col("sym").isNotNull() & F.col("ts").isNotNull() & is_finite("price")


def deduplicate_ticks(ticks: DataFrame) -> DataFrame:
    """Drop invalid and duplicate ticks. Rows that share a `tick_id` are exact duplicates."""
    return (
        ticks.where(is_valid_tick()).select("tick_id", "sym", "ts", "price").distinct()
    )


def tick_aggregates() -> list[Column]:
    """Return the OHLC and `n_ticks` aggregate expressions. `tick_id` breaks timestamp ties."""
    sort_key = F.struct("ts", "tick_id", "price")
    return [
        F.min(sort_key)["price"].alias("o"),
        F.max("price").alias("h"),
        F.min("price").alias("l"),
        F.max(sort_key)["price"].alias("c"),
        F.count("*").alias("n_ticks"),
    ]


def bars_from_ticks(ticks: DataFrame, seconds: int = 1) -> DataFrame:
    """Build one bar per symbol and non-empty window. Duplicate ticks do not affect prices."""
    return _aggregate_ticks_by_window(ticks.where(is_valid_tick()), seconds).select(
        *BAR_COLUMNS
    )


def counted_bars_from_ticks(ticks: DataFrame, seconds: int = 1) -> DataFrame:
    """Build bars with an `n_ticks` count, which needs an extra shuffle to deduplicate the ticks."""
    return _aggregate_ticks_by_window(deduplicate_ticks(ticks), seconds).select(
        *BAR_COLUMNS, "n_ticks"
    )


def roll_up(bars: DataFrame, *group_cols: Column | str) -> DataFrame:
    """Aggregate clean bars into OHLC prices and `n_bars` per symbol and group.

    If the input is already rolled up, its existing `n_bars` values are summed.
    """
    n_bars = F.sum("n_bars") if "n_bars" in bars.columns else F.count("*")
    return bars.groupBy("sym", *group_cols).agg(
        F.min_by("o", "s").alias("o"),
        F.max("h").alias("h"),
        F.min("l").alias("l"),
        F.max_by("c", "s").alias("c"),
        n_bars.alias("n_bars"),
    )


def resample(bars: DataFrame, seconds: int) -> DataFrame:
    """Resample clean bars to a longer interval, with `s` set to the window start."""
    return roll_up(bars, floor_time("s", seconds).alias("start")).withColumnRenamed(
        "start", "s"
    )


def resample_to_widths(bars: DataFrame, widths: Sequence[int]) -> DataFrame:
    """Resample to several `width_seconds` by rolling up the smallest, which must divide them."""
    min_width = min(widths)
    if any(width % min_width for width in widths):
        raise ValueError(f"every width must be a multiple of the smallest, {min_width}")
    exploded = resample(bars, min_width).withColumn(
        "width_seconds", F.explode(F.lit(list(widths)))
    )
    window_start = floor_time("s", F.col("width_seconds")).alias("start")
    aggregated = roll_up(exploded, "width_seconds", window_start).withColumnRenamed(
        "start", "s"
    )
    return aggregated.select("width_seconds", *BAR_COLUMNS, "n_bars")


def session_bars(
    bars: DataFrame,
    timezone: str = EXCHANGE_ZONE,
    regular_hours: tuple[time, time] = REGULAR_HOURS,
) -> DataFrame:
    """Build one bar per symbol, local date and session phase ('pre', 'regular' or 'post')."""
    local_ts = F.from_utc_timestamp("s", timezone)
    second_of_day = F.pmod(F.unix_seconds(local_ts), F.lit(DAY))
    open_sec, close_sec = (
        t.hour * HOUR + t.minute * MINUTE + t.second for t in regular_hours
    )
    phase = (
        F.when(second_of_day < open_sec, "pre")
        .when(second_of_day < close_sec, "regular")
        .otherwise("post")
    )
    sessions = roll_up(
        bars, utc_date(local_ts).alias("trade_date"), phase.alias("phase")
    )
    return sessions.withColumnsRenamed(
        dict(zip(PRICE_COLUMNS, ("open", "high", "low", "close")))
    )


def resample_and_forward_fill(bars: DataFrame, seconds: int) -> DataFrame:
    """Resample bars and forward-fill each symbol's intraday gaps with the last close.

    Each window partition holds one day of resampled bars, so the interval bounds its size.
    """
    day_window = Window.partitionBy("sym", window_index("s", DAY)).orderBy("s")
    current_index = window_index("s", seconds)
    fill_end_index = F.coalesce(
        F.lead(current_index).over(day_window) - 1, current_index
    )
    time_grid = (
        resample(bars, seconds)
        .withColumn("last_covered", fill_end_index)
        .select(
            "*",
            F.posexplode(F.sequence(current_index, "last_covered")).alias(
                "age", "window"
            ),
        )
    )
    has_data = F.col("age") == 0
    return time_grid.select(
        F.timestamp_seconds(F.col("window") * seconds).alias("s"),
        *(
            F.when(has_data, F.col(name)).otherwise(F.col("c")).alias(name)
            for name in PRICE_COLUMNS
        ),
        "sym",
        F.when(has_data, F.col("n_bars")).otherwise(0).alias("n_bars"),
    )


def _aggregate_ticks_by_window(ticks: DataFrame, seconds: int) -> DataFrame:
    return ticks.groupBy("sym", floor_time("ts", seconds).alias("s")).agg(
        *tick_aggregates()
    )
