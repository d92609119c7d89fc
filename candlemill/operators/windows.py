"""Indicators over fixed-size rolling windows of bars. They run entirely in the JVM."""

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F

from candlemill.functions.prices import array_median
from candlemill.periods import DEFAULT_PERIODS, Periods
from candlemill.plans.timeline import Timeline


def previous_bar(bars: Timeline) -> Timeline:
    """Add `prev_c`, `prev_h` and `prev_l` from the previous bar, regardless of any time gap."""
    return bars.with_neighbours(
        lambda window: {
            f"prev_{price}": F.lag(price).over(window) for price in ("c", "h", "l")
        },
        before=1,
    )


def gain_and_loss(bars: Timeline) -> Timeline:
    """Add the previous prices, and the close's `gain` and `loss`; both are 0 on the first bar."""
    close = F.col("c")
    prev_close = F.col("prev_c")
    zero = F.lit(0.0)
    return previous_bar(bars).with_columns(
        gain=F.greatest(close - prev_close, zero),
        loss=F.greatest(prev_close - close, zero),
    )


def bollinger_bands(bars: Timeline, periods: Periods = DEFAULT_PERIODS) -> Timeline:
    """Add the rolling mean `BBandBasis`, sample standard `deviation`, `BBandUp` and `BBandDown`."""
    lookback = periods.band_window - 1

    def compute_rolling_stats(window: WindowSpec) -> dict[str, Column]:
        frame = window.rowsBetween(-lookback, 0)
        is_full_window = F.lag("c", lookback).over(window).isNotNull()
        return {
            "BBandBasis": F.when(is_full_window, F.avg("c").over(frame)),
            "deviation": F.when(is_full_window, F.stddev_samp("c").over(frame)),
        }

    basis = F.col("BBandBasis")
    half_width = periods.band_width * F.col("deviation")
    return bars.with_neighbours(compute_rolling_stats, before=lookback).with_columns(
        BBandUp=basis + half_width, BBandDown=basis - half_width
    )


def price_spikes(
    bars: Timeline, half_window: int = 10, tolerance: float = 0.25
) -> DataFrame:
    """Find closes whose relative deviation from the centred rolling median exceeds `tolerance`."""

    def collect_window_closes(window: WindowSpec) -> dict[str, Column]:
        return {
            "around": F.collect_list("c").over(
                window.rowsBetween(-half_window, half_window)
            )
        }

    with_median = (
        bars.narrow("c")
        .with_neighbours(collect_window_closes, before=half_window, after=half_window)
        .select("sym", "s", "c", array_median(F.col("around")).alias("local_median"))
    )
    median = F.col("local_median")
    return with_median.where(F.abs(F.col("c") - median) > F.abs(median) * tolerance)
