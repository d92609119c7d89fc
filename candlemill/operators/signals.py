"""Signal detection: crossovers, breakouts, RSI zone episodes and stalled prices."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F

from candlemill.functions.prices import exceeds, round3, simple_return
from candlemill.operators.families import NEUTRAL, OVERSOLD
from candlemill.plans.timeline import Timeline, nearest_non_null

UP, DOWN = "up", "down"


def direction_of(value: Column, level: Column) -> Column:
    """Return 'up' if `value` is above `level`, 'down' if below, or null if within tolerance."""
    return F.when(exceeds(value, level), UP).when(exceeds(level, value), DOWN)


def macd_direction(histogram: Column) -> Column:
    """Return MACD's side of its signal line, from the histogram rounded to three decimals."""
    return direction_of(round3(histogram), F.lit(0.0))


def reversals(series: Timeline) -> Timeline:
    """Keep the rows whose `direction` is the opposite of the previous non-null one."""
    direction = F.col("direction")
    with_previous = series.where(direction.isNotNull()).with_earlier(
        before=nearest_non_null(direction)
    )
    return with_previous.where(direction != F.col("before"))


def crossings(series: Timeline, direction: Column, *output_cols: str) -> DataFrame:
    """Return the bars at which `direction` reverses, including `output_cols`."""
    crossovers = reversals(series.narrow(direction.alias("direction"), *output_cols))
    return crossovers.select("sym", "s", "direction", *output_cols)


def macd_crossings(series: Timeline) -> DataFrame:
    """Find MACD signal line crossovers. Touching the line without crossing it does not count."""
    return crossings(series, macd_direction(F.col("Diff")), "c", "MACD", "Sig9")


def dmi_crossings(series: Timeline) -> DataFrame:
    """Find +DI/-DI crossovers, with the trend strength (ADX) at each one."""
    return crossings(
        series, direction_of(F.col("PDI14"), F.col("NDI14")), "PDI14", "NDI14", "ADX"
    )


def band_breakouts(series: Timeline) -> DataFrame:
    """Find Bollinger band breakouts. `ended_s` is the time at which the close next changes side."""
    close = F.col("c")
    side = (
        F.when(exceeds(close, F.col("BBandUp")), "above")
        .when(exceeds(F.col("BBandDown"), close), "below")
        .otherwise("inside")
    )
    transitions = (
        series.narrow(side.alias("side"), "c", "BBandUp", "BBandDown")
        .with_neighbours(
            lambda window: {"before": F.lag("side").over(window)}, before=1
        )
        .where(F.col("side") != F.col("before"))
        .with_later(ended_s=nearest_non_null(F.col("s")))
    )
    breakouts = transitions.where(F.col("side") != "inside")
    return breakouts.select("sym", "s", "side", "c", "BBandUp", "BBandDown", "ended_s")


def aggregate_streaks(
    series: Timeline, label_col: str, *aggregates: Column
) -> DataFrame:
    """Aggregate each streak of consecutive bars with the same non-null `label_col` into one row.

    `ongoing` is true if the streak includes its symbol's latest bar.
    """

    def mark_boundaries(window: WindowSpec) -> Mapping[str, Column]:
        is_start = ~F.col(label_col).eqNullSafe(F.lag(label_col).over(window))
        return {
            "entry": F.when(is_start, F.col("s")),
            "newest": F.lead("s").over(window).isNull(),
        }

    streak_bars = (
        series.with_neighbours(mark_boundaries, before=1, after=1)
        .where(F.col(label_col).isNotNull())
        .with_earlier(last_entry=nearest_non_null(F.col("entry")))
    )
    start = F.coalesce("entry", "last_entry").alias("start_s")
    return streak_bars.rows.groupBy("sym", start).agg(
        F.max("s").alias("end_s"),
        F.max(label_col).alias(label_col),
        F.count("*").alias("n_bars"),
        *aggregates,
        F.bool_or("newest").alias("ongoing"),
    )


def zone_episodes(series: Timeline) -> DataFrame:
    """Find streaks of consecutive oversold (zone 1) or overbought (zone 2) bars."""
    zone = F.nullif(F.col("RSIOVERLINE").cast("int"), F.lit(NEUTRAL)).alias("zone")
    extreme_rsi = F.when(F.max("zone") == OVERSOLD, F.min("RSI")).otherwise(
        F.max("RSI")
    )
    return aggregate_streaks(
        series.narrow("RSI", zone), "zone", extreme_rsi.alias("extreme_rsi")
    )


def stalled_closes(bars: Timeline, min_bars: int) -> DataFrame:
    """Find streaks of at least `min_bars` bars with exactly the same close."""
    return aggregate_streaks(bars.narrow("c"), "c").where(F.col("n_bars") >= min_bars)


def forward_returns(series: Timeline, horizons: Sequence[int]) -> DataFrame:
    """Summarize forward returns per symbol, RSI zone and horizon, measured in bars."""

    def get_future_closes(window: WindowSpec) -> Mapping[str, Column]:
        future_closes = [
            F.struct(
                F.lit(horizon).alias("horizon"),
                F.lead("c", horizon).over(window).alias("to"),
            )
            for horizon in horizons
        ]
        return {"outlook": F.array(*future_closes)}

    zone = F.when(F.col("RSI").isNotNull(), F.col("RSIOVERLINE").cast("int"))
    observations = (
        series.narrow("c", zone.alias("zone"))
        .with_neighbours(get_future_closes, after=max(horizons))
        .select("sym", "zone", "c", F.inline("outlook"))
        .withColumn("change", simple_return(F.col("c"), F.col("to")))
        .dropna(subset=["zone", "change"])
    )
    return observations.groupBy("sym", "zone", "horizon").agg(
        F.count("*").alias("n_cases"),
        F.avg("change").alias("mean_return"),
        F.count_if(F.col("to") > F.col("c")).alias("n_up"),
    )
