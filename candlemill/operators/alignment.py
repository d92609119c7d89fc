"""Align indicators with rows at a different time granularity, without look-ahead bias."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlemill.functions.times import floor_time
from candlemill.operators.bars import deduplicate_ticks, resample
from candlemill.operators.cleaning import bar_series
from candlemill.operators.families import Atr, Bands, Macd, PreviousRsi, Rsi
from candlemill.operators.indicators import attach_indicators, indicator_series
from candlemill.periods import DEFAULT_PERIODS, Periods
from candlemill.plans.as_of import join_as_of


def rsi_across_timeframes(
    raw: DataFrame, timeframes: Mapping[str, int], periods: Periods = DEFAULT_PERIODS
) -> DataFrame:
    """Return each bar's RSI along with the RSI of the latest completed window per timeframe.

    The window containing a bar is still open, so the latest completed window is the previous one
    in the series. This allows an equi-join instead of an as-of join.
    """
    bars = bar_series(raw, reach=periods.warmup)
    result = attach_indicators(bars, [Rsi], periods).select("sym", "s", "RSI")
    for name, seconds in timeframes.items():
        resampled = bars.regroup(
            resample(bars.rows, seconds), bars.keys, reach=periods.warmup
        )
        previous_rsi = attach_indicators(resampled, [PreviousRsi], periods).select(
            "sym", F.col("s").alias("start"), F.col("prev_rsi").alias(name)
        )
        result = result.withColumn("start", floor_time("s", seconds))
        result = result.join(previous_rsi, ["sym", "start"], "left")
    return result.select("sym", "s", "RSI", *timeframes)


def ticks_with_indicators(
    ticks: DataFrame,
    raw: DataFrame,
    periods: Periods = DEFAULT_PERIODS,
    bar_seconds: int = 1,
) -> DataFrame:
    """As-of join each tick to the timestamp (`bar_s`) and indicators of the latest closed bar."""
    indicators = indicator_series(raw, [Macd, Rsi, Bands, Atr], periods).select(
        "sym",
        F.timestamp_micros(F.unix_micros("s") + bar_seconds * 1_000_000).alias("ts"),
        F.col("s").alias("bar_s"),
        *("MACD", "RSI", "BBandUp", "BBandDown", "ATR"),
    )
    combined_keys = raw.select("sym").union(ticks.select("sym"))
    return join_as_of(
        deduplicate_ticks(ticks), indicators, "ts", sized_like=combined_keys
    )
