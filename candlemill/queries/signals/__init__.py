"""Queries that generate and backtest trading signals."""

from pyspark.sql import DataFrame, SparkSession

from candlemill.operators import backtest, signals
from candlemill.operators.cleaning import bar_series
from candlemill.operators.families import Atr, Dmi, Macd, Rsi
from candlemill.operators.indicators import attach_indicators, indicator_series
from candlemill.operators.stops import trailing_stop
from candlemill.operators.windows import bollinger_bands
from candlemill.sources.market_data import MarketData

HORIZONS = (1, 10, 60)


def macd_crossovers(spark: SparkSession, folder: str) -> DataFrame:
    """Find the bars where MACD crosses its signal line."""
    return signals.macd_crossings(
        indicator_series(MarketData(spark, folder).raw_bars(), [Macd])
    )


def dmi_crossovers(spark: SparkSession, folder: str) -> DataFrame:
    """Find the bars where the directional indicators cross, along with the trend strength."""
    return signals.dmi_crossings(
        indicator_series(MarketData(spark, folder).raw_bars(), [Dmi])
    )


def band_breakouts(spark: SparkSession, folder: str) -> DataFrame:
    """Find where the close breaks out of the Bollinger bands, and when each breakout ends."""
    return signals.band_breakouts(
        bollinger_bands(bar_series(MarketData(spark, folder).raw_bars()))
    )


def rsi_zone_episodes(spark: SparkSession, folder: str) -> DataFrame:
    """Find each continuous period in which a symbol was oversold or overbought."""
    return signals.zone_episodes(
        indicator_series(MarketData(spark, folder).raw_bars(), [Rsi])
    )


def rsi_forward_returns(spark: SparkSession, folder: str) -> DataFrame:
    """Compute 1-, 10- and 60-bar forward returns for oversold, overbought and neutral bars."""
    bars = bar_series(MarketData(spark, folder).raw_bars(), reach=max(HORIZONS))
    return signals.forward_returns(attach_indicators(bars, [Rsi]), HORIZONS)


def atr_trailing_stop(spark: SparkSession, folder: str) -> DataFrame:
    """Compute a trailing stop three ATRs from the close that only tightens until it is crossed."""
    return trailing_stop(indicator_series(MarketData(spark, folder).raw_bars(), [Atr]))


def macd_round_trips(spark: SparkSession, folder: str) -> DataFrame:
    """Return round-trip trades that buy on bullish MACD crossovers and sell on bearish ones."""
    return backtest.round_trips(MarketData(spark, folder).raw_bars())


def macd_settings_sweep(spark: SparkSession, folder: str) -> DataFrame:
    """Backtest the MACD crossover strategy for each symbol and valid parameter set."""
    data = MarketData(spark, folder)
    return backtest.sweep_parameters(data.raw_bars(), data.indicator_settings())


def macd_walk_forward(spark: SparkSession, folder: str) -> DataFrame:
    """Select each symbol's MACD parameters weekly from past results and evaluate out of sample."""
    data = MarketData(spark, folder)
    return backtest.walk_forward(data.raw_bars(), data.indicator_settings())
