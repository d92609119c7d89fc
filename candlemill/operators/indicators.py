"""Compute indicators over the full history of each series."""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F

from candlemill.functions.times import window_index
from candlemill.operators.bars import resample
from candlemill.operators.cleaning import bar_series
from candlemill.operators.families import ALL_FAMILIES, Atr, Dmi, Family
from candlemill.operators.selection import earliest_bars_per_symbol
from candlemill.periods import DEFAULT_PERIODS, Periods
from candlemill.plans.recurrence import Recurrence
from candlemill.plans.scan import scan
from candlemill.plans.scratch import materialize
from candlemill.plans.stretches import pack, unpack
from candlemill.plans.timeline import Timeline, Transform
from candlemill.schemas import CALC_COLUMNS, INTERMEDIATE_COLUMNS

CLOSING = "_closing"


def recurrence_of(families: Sequence[Family], periods: Periods) -> Recurrence:
    """Build the recurrence for the given indicator families and periods."""
    return Recurrence(family.of(periods) for family in families)


def attach_indicators(
    bars: Timeline,
    families: Sequence[Family] = ALL_FAMILIES,
    periods: Periods = DEFAULT_PERIODS,
    *,
    initial: DataFrame | None = None,
    keep: str | None = None,
    with_state: bool = False,
    state_seconds: int | None = None,
) -> Timeline:
    """Add the bar index `i` and each family's indicator columns. See `scan` for the options."""
    if bars.reach < periods.warmup:
        raise ValueError(
            f"these periods need a timeline with a reach of {periods.warmup}"
        )
    recurrence = recurrence_of(families, periods)
    state_options = {"with_state": with_state, "state_seconds": state_seconds}
    scanned = scan(bars, recurrence, initial=initial, keep=keep, **state_options)
    return replace(scanned, rows=recurrence.finish(scanned.rows))


def indicator_series(
    raw: DataFrame,
    families: Sequence[Family] = ALL_FAMILIES,
    periods: Periods = DEFAULT_PERIODS,
) -> Timeline:
    """Clean raw bars and add the indicator columns to each symbol's series."""
    return attach_indicators(bar_series(raw, reach=periods.warmup), families, periods)


def calc_rows(
    raw: DataFrame,
    periods: Periods = DEFAULT_PERIODS,
    keys: Sequence[str] = ("sym",),
    arrange: Transform | None = None,
) -> DataFrame:
    """Compute the 27 calc columns for every clean bar.

    Additional `keys` define separate series and come first in the output. `arrange` optionally
    repartitions by symbol and date; the output rows are then computed after that shuffle.
    """
    bars = bar_series(raw, keys, periods.warmup)
    if arrange:
        recurrence = recurrence_of(ALL_FAMILIES, periods)
        result = unpack(
            pack(bars, recurrence, periods.warmup), recurrence, arrange, keys
        )
    else:
        result = attach_indicators(bars, periods=periods).rows
    return result.select(
        *(key for key in keys if key not in CALC_COLUMNS), *CALC_COLUMNS
    )


def resampled_calc_rows(
    raw: DataFrame, seconds: int, periods: Periods = DEFAULT_PERIODS
) -> DataFrame:
    """Resample bars and compute the 27 calc columns. Empty windows are not filled."""
    bars = bar_series(raw, reach=0)
    resampled = bars.regroup(
        resample(bars.rows, seconds), bars.keys, reach=periods.warmup
    )
    return attach_indicators(resampled, periods=periods).select(*CALC_COLUMNS)


def drop_intermediate_columns(calc: DataFrame) -> DataFrame:
    """Drop the true range and the three running sums from calc rows."""
    return calc.drop(*INTERMEDIATE_COLUMNS)


def seed_values(raw: DataFrame, periods: Periods = DEFAULT_PERIODS) -> DataFrame:
    """Compute each symbol's seed values: the totals for Wilder's sums and the mean DX for ADX.

    A seed is null until the symbol has enough bars. `n_dx` counts the DX values in the mean;
    if it is still 0 after warm-up, the symbol will never have an ADX.
    """
    position, period = F.col("i"), periods.dmi_period
    warmup_bars = materialize(earliest_bars_per_symbol(raw, 2 * period + 1))
    warmup_indicators = indicator_series(warmup_bars, [Atr, Dmi], periods).rows

    def sum_seed_period(name: str) -> Column:
        return F.when(
            F.max(position) >= period, F.sum(F.when(position <= period, F.col(name)))
        )

    return warmup_indicators.groupBy("sym").agg(
        sum_seed_period("TR").alias("range_seed"),
        sum_seed_period("plus_dm").alias("plus_seed"),
        sum_seed_period("minus_dm").alias("minus_seed"),
        F.count("DX").alias("n_dx"),
        F.when(F.max(position) >= periods.first_adx, F.avg("DX")).alias("adx_seed"),
    )


def mark_closing_bars(bars: Timeline, seconds: int | None) -> Timeline:
    """Flag each series' last bar per time window, or its last bar overall if `seconds` is None."""

    def build_closing_flag(window: WindowSpec) -> dict[str, Column]:
        next_ts = F.lead("s").over(window)
        if seconds is None:
            return {CLOSING: next_ts.isNull()}
        return {
            CLOSING: ~window_index(next_ts, seconds).eqNullSafe(
                window_index("s", seconds)
            )
        }

    return bars.with_neighbours(build_closing_flag, after=1)


def closing_indicators(
    raw: DataFrame,
    seconds: int | None,
    families: Sequence[Family] = ALL_FAMILIES,
    periods: Periods = DEFAULT_PERIODS,
) -> DataFrame:
    """Compute full-history indicators and return only the bars flagged by `mark_closing_bars`."""
    bars = mark_closing_bars(bar_series(raw, reach=periods.warmup), seconds)
    return (
        attach_indicators(bars, families, periods, keep=CLOSING)
        .select("*")
        .drop(CLOSING)
    )
