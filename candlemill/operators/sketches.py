"""Approximate aggregations using mergeable sketches, whose size does not grow with the group."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from candlemill.functions.prices import simple_return
from candlemill.functions.times import DAY, HOUR, floor_time, month_start
from candlemill.operators.windows import previous_bar
from candlemill.plans.timeline import Timeline

# 2^14 registers give a standard error of 0.8%, and near-exact counts for a few thousand symbols.
_HLL_BITS = 14
# The relative rank error of a quantile is at most 1 / _RANK_ACCURACY.
_RANK_ACCURACY = 5_000


def active_symbols(raw: DataFrame) -> DataFrame:
    """Count rows and approximate distinct symbols per UTC hour, day and month.

    The bars are read once: daily and monthly rollups merge the hourly HyperLogLog sketches.
    Symbols are hashed first because the sketch ignores empty strings.
    """
    hourly_sketches = (
        raw.dropna(subset=["s", "sym"])
        .groupBy(floor_time("s", HOUR).alias("hour"))
        .agg(
            F.count("*").alias("n_rows"),
            F.hll_sketch_agg(F.xxhash64("sym"), _HLL_BITS).alias("symbols"),
        )
    )
    period_starts = {
        "hour": F.col("hour"),
        "day": floor_time("hour", DAY),
        "month": month_start("hour"),
    }
    periods = [
        F.struct(F.lit(grain).alias("grain"), start.alias("period_start"))
        for grain, start in period_starts.items()
    ]
    return (
        hourly_sketches.select("n_rows", "symbols", F.inline(F.array(*periods)))
        .groupBy("grain", "period_start")
        .agg(
            F.sum("n_rows").alias("n_rows"),
            F.hll_sketch_estimate(F.hll_union_agg("symbols")).alias("n_symbols"),
        )
    )


def return_quantiles(bars: Timeline) -> DataFrame:
    """Estimate the 1st, 50th and 99th percentiles of each symbol's bar-to-bar returns."""
    bar_return = simple_return(F.col("prev_c"), F.col("c"))
    probabilities = {"p01": 0.01, "p50": 0.5, "p99": 0.99}
    return _quantiles(previous_bar(bars).rows, F.col("sym"), bar_return, probabilities)


def delay_quantiles(feed_bars: DataFrame, bar_seconds: int = 1) -> DataFrame:
    """Estimate latency quantiles per arrival hour, in milliseconds from bar end to arrival."""
    delay_ms = (
        F.unix_micros("received_at") - F.unix_micros("s")
    ) / 1000 - bar_seconds * 1000
    hour = floor_time("received_at", HOUR).alias("hour_start")
    return _quantiles(feed_bars, hour, delay_ms, {"p50": 0.5, "p95": 0.95, "p99": 0.99})


def _quantiles(
    df: DataFrame, group_key: Column, value: Column, probabilities: Mapping[str, float]
) -> DataFrame:
    estimates = F.percentile_approx(value, list(probabilities.values()), _RANK_ACCURACY)
    quantile_cols = [
        estimates[index].alias(name) for index, name in enumerate(probabilities)
    ]
    return (
        df.where(value.isNotNull())
        .groupBy(group_key)
        .agg(F.count("*").alias("n"), *quantile_cols)
    )
