"""Queries that filter, build, resample and validate bars."""

from pyspark.sql import DataFrame, SparkSession

from candlemill.functions.times import DAY, HOUR, MINUTE
from candlemill.operators import (
    bars,
    daily,
    quality,
    selection,
    sessions,
    signals,
    sketches,
    windows,
)
from candlemill.operators.cleaning import bar_series, clustered_bars
from candlemill.periods import DEFAULT_PERIODS
from candlemill.sources.market_data import MarketData


def watched_bars(spark: SparkSession, folder: str) -> DataFrame:
    """Return the raw bars for symbols on any watchlist."""
    data = MarketData(spark, folder)
    return selection.filter_symbols(data.raw_bars(), data.watchlists())


def bar_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Return the raw row count, valid bar count and time range for each symbol."""
    return selection.count_bars(MarketData(spark, folder).raw_bars())


def warmup_readiness(spark: SparkSession, folder: str) -> DataFrame:
    """Report whether each watchlist's symbols all have enough warm-up bars, and which has fewest."""
    data = MarketData(spark, folder)
    return selection.watchlist_readiness(data.watchlists(), data.raw_bars())


def latest_n_per_symbol(
    spark: SparkSession, folder: str, n: int = DEFAULT_PERIODS.warmup
) -> DataFrame:
    """Return the latest `n` bars per symbol, the lookback used to initialize a calculation."""
    return selection.latest_bars_per_symbol(MarketData(spark, folder).raw_bars(), n)


def latest_n(spark: SparkSession, folder: str, n: int = 1000) -> DataFrame:
    """Return the latest `n` bars across all symbols."""
    return selection.latest_bars_overall(MarketData(spark, folder).raw_bars(), n)


def daily_open_close(spark: SparkSession, folder: str) -> DataFrame:
    """Return the open and close per symbol and UTC date."""
    return daily.open_and_close(MarketData(spark, folder).raw_bars())


def open_close_lookup(spark: SparkSession, folder: str) -> DataFrame:
    """Look up the open and close for each requested symbol and date."""
    data = MarketData(spark, folder)
    return daily.answer_requests(data.open_close_requests(), data.raw_bars())


def session_open_close_lookup(spark: SparkSession, folder: str) -> DataFrame:
    """Look up the regular-session open and close for each request, in exchange time."""
    data = MarketData(spark, folder)
    requests = data.open_close_requests()
    calendar = data.exchange_calendar()
    return sessions.answer_session_requests(requests, data.raw_bars(), calendar)


def missed_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Find consecutive sessions with no bars for a symbol, as date ranges to backfill."""
    data = MarketData(spark, folder)
    return sessions.find_session_gaps(data.raw_bars(), data.exchange_calendar())


def daily_returns(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the overnight gap, return and realised volatility per symbol and day."""
    return daily.returns_and_volatility(MarketData(spark, folder).raw_bars())


def ohlc_bars(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate trade ticks into one-second OHLC bars."""
    return bars.counted_bars_from_ticks(MarketData(spark, folder).trade_ticks())


def resample_bars(spark: SparkSession, folder: str) -> DataFrame:
    """Resample bars to one-minute, five-minute, hourly and daily intervals."""
    clean_df = clustered_bars(MarketData(spark, folder).raw_bars())
    return bars.resample_to_widths(clean_df, (MINUTE, 5 * MINUTE, HOUR, DAY))


def exchange_hours_bars(spark: SparkSession, folder: str) -> DataFrame:
    """Build daily bars in New York time, split into pre-market, regular and after-hours sessions."""
    return bars.session_bars(clustered_bars(MarketData(spark, folder).raw_bars()))


def gap_filled_bars(spark: SparkSession, folder: str) -> DataFrame:
    """Resample to five-minute bars per symbol and day, forward-filling gaps with the last close."""
    return bars.resample_and_forward_fill(
        clustered_bars(MarketData(spark, folder).raw_bars()), 5 * MINUTE
    )


def raw_quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """Report incomplete, duplicate, conflicting and invalid raw rows per day."""
    return quality.daily_quality(MarketData(spark, folder).raw_bars())


def bar_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Find each symbol's intraday gaps of over a minute, which indicators silently ignore."""
    return quality.intraday_gaps(MarketData(spark, folder).raw_bars())


def price_spikes(spark: SparkSession, folder: str) -> DataFrame:
    """Find closes that are local outliers. Such bad prints distort indicators for many bars."""
    return windows.price_spikes(bar_series(MarketData(spark, folder).raw_bars()))


def stalled_prices(spark: SparkSession, folder: str) -> DataFrame:
    """Find periods where the close is flat for a full Bollinger window, suggesting a stale feed."""
    series = bar_series(MarketData(spark, folder).raw_bars())
    return signals.stalled_closes(series, DEFAULT_PERIODS.band_window)


def feed_tick_agreement(spark: SparkSession, folder: str) -> DataFrame:
    """Reconcile the feed with ticks, reporting missing bars and close differences per symbol-day."""
    data = MarketData(spark, folder)
    return quality.source_agreement(data.raw_bars(), data.trade_ticks())


def approx_active_symbols(spark: SparkSession, folder: str) -> DataFrame:
    """Return the approximate distinct count of traded symbols per hour, day and month."""
    return sketches.active_symbols(MarketData(spark, folder).raw_bars())


def approx_return_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the median and tail quantiles of each symbol's bar-to-bar returns."""
    return sketches.return_quantiles(bar_series(MarketData(spark, folder).raw_bars()))
