"""Queries that compute technical indicators over historical bars."""

from pyspark.sql import DataFrame, SparkSession

from candlemill import schemas
from candlemill.functions.times import DAY, MINUTE, utc_date
from candlemill.jobs.calc_build import build_calc_table
from candlemill.operators import alignment, settings, splits, windows
from candlemill.operators.cleaning import bar_series
from candlemill.operators.families import Atr, Dmi, Family, Macd, Rsi
from candlemill.operators.indicators import (
    calc_rows,
    drop_intermediate_columns,
    indicator_series,
    resampled_calc_rows,
    seed_values,
)
from candlemill.sources.market_data import MarketData


def indicator_table(spark: SparkSession, folder: str) -> DataFrame:
    """Build the calc table with all 21 indicators over each symbol's full history."""
    data = MarketData(spark, folder)
    warehouse = data.new_warehouse("indicator-table")
    build_calc_table(data.raw_bars(), warehouse.calc, warehouse.rejected_bars)
    return warehouse.calc.read()


def split_adjusted_indicators(spark: SparkSession, folder: str) -> DataFrame:
    """Build a calc table from split-adjusted prices. The stored bars remain unadjusted."""
    data = MarketData(spark, folder)
    calc_table = data.new_warehouse("adjusted").bars(
        "adjusted_calc", schemas.ADJUSTED_CALC_SCHEMA
    )
    calc_table.replace(
        splits.adjusted_calc_rows(data.unadjusted_bars(), data.corporate_actions())
    )
    return calc_table.read()


def indicator_table_compact(spark: SparkSession, folder: str) -> DataFrame:
    """Return bars with their indicators, excluding the true range and the three running sums."""
    return drop_intermediate_columns(calc_rows(MarketData(spark, folder).raw_bars()))


def daily_reset_indicators(spark: SparkSession, folder: str) -> DataFrame:
    """Compute indicators that reset on each UTC date, so overnight gaps do not carry over."""
    bars = MarketData(spark, folder).raw_bars().withColumn("trade_date", utc_date("s"))
    return calc_rows(bars, keys=("sym", "trade_date"))


def daily_bar_indicators(spark: SparkSession, folder: str) -> DataFrame:
    """Compute indicators on bars resampled to a daily interval."""
    return resampled_calc_rows(MarketData(spark, folder).raw_bars(), DAY)


def indicators_by_settings(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each symbol's end-of-day indicators for every valid parameter set."""
    data = MarketData(spark, folder)
    return settings.day_end_indicators(data.raw_bars(), data.indicator_settings())


def bar_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Return each bar's index, the previous bar's prices and the close-to-close gain or loss."""
    bars = windows.gain_and_loss(
        bar_series(MarketData(spark, folder).raw_bars()).with_position()
    )
    return bars.select(
        "sym", "s", "i", "c", "prev_c", "prev_h", "prev_l", "gain", "loss"
    )


def bollinger_bands(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the close's 20-bar moving average, standard deviation and Bollinger bands."""
    bars = windows.bollinger_bands(bar_series(MarketData(spark, folder).raw_bars()))
    return bars.select(
        "sym", "s", "c", "BBandBasis", "deviation", "BBandUp", "BBandDown"
    )


def ema(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the 12-bar and 26-bar exponential moving averages of the close."""
    return _select_indicator_family(spark, folder, Macd, "c", "EMA12", "EMA26")


def macd(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the MACD line, its nine-bar signal line and their difference (the histogram)."""
    return _select_indicator_family(
        spark, folder, Macd, "EMA12", "EMA26", "MACD", "Sig9", "Diff"
    )


def rsi(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the 14-bar relative strength index and its oversold/overbought code."""
    return _select_indicator_family(
        spark, folder, Rsi, "avg_gain", "avg_loss", "RSI", "RSIOVERLINE"
    )


def atr(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the true range and its 14-bar exponential moving average."""
    return _select_indicator_family(spark, folder, Atr, "TR", "ATR")


def directional_movement(spark: SparkSession, folder: str) -> DataFrame:
    """Compute +DM, -DM and the smoothed sums of directional movement and true range."""
    return _select_indicator_family(
        spark, folder, Dmi, "plus_dm", "minus_dm", "TR14", "PDMI14", "NDMI14"
    )


def adx(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the directional indicators, DX and the average directional index."""
    return _select_indicator_family(
        spark, folder, Dmi, "PDI14", "NDI14", "DI14Diff", "DI14Sum", "DX", "ADX"
    )


def seed_aggregates(spark: SparkSession, folder: str) -> DataFrame:
    """Return each symbol's seed values for the running sums and ADX, or report them as missing."""
    return seed_values(MarketData(spark, folder).raw_bars())


def multi_timeframe_rsi(spark: SparkSession, folder: str) -> DataFrame:
    """Return each bar's RSI with the RSI of the last completed one-minute and five-minute bars."""
    timeframes = {"rsi_1m": MINUTE, "rsi_5m": 5 * MINUTE}
    result = alignment.rsi_across_timeframes(
        MarketData(spark, folder).raw_bars(), timeframes
    )
    return result.withColumnRenamed("RSI", "rsi_1s")


def ticks_with_indicators(spark: SparkSession, folder: str) -> DataFrame:
    """As-of join each trade to the indicators available at its timestamp."""
    data = MarketData(spark, folder)
    return alignment.ticks_with_indicators(data.trade_ticks(), data.raw_bars())


def _select_indicator_family(
    spark: SparkSession, folder: str, family: Family, *columns: str
) -> DataFrame:
    series = indicator_series(MarketData(spark, folder).raw_bars(), [family])
    return series.select("sym", "s", *columns)
