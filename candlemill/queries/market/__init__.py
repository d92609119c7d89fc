"""Cross-sectional queries over multiple symbols."""

from pyspark.sql import DataFrame, SparkSession

from candlemill.operators import correlations, screens
from candlemill.operators.daily import close_to_close_returns
from candlemill.operators.similarity import find_similar_symbols
from candlemill.sources.market_data import MarketData


def watchlist_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    """Return the latest close and indicators for each symbol on each watchlist."""
    data = MarketData(spark, folder)
    return screens.watchlist_snapshot(data.watchlists(), data.raw_bars())


def strongest_trends(spark: SparkSession, folder: str) -> DataFrame:
    """Return each day's top ten symbols by end-of-day ADX."""
    return screens.strongest_trends(MarketData(spark, folder).raw_bars())


def market_breadth(spark: SparkSession, folder: str) -> DataFrame:
    """Count the active symbols that are oversold, overbought or in an uptrend, per minute."""
    return screens.market_breadth(MarketData(spark, folder).raw_bars())


def watchlist_correlations(spark: SparkSession, folder: str) -> DataFrame:
    """Compute pairwise correlations of daily returns for symbols that share a watchlist."""
    data = MarketData(spark, folder)
    pairs = correlations.watchlist_pairs(data.watchlists())
    return correlations.pair_correlations(
        pairs, close_to_close_returns(data.raw_bars())
    )


def correlation_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Group watchlist symbols into connected components of the correlation graph."""
    watchlists = MarketData(spark, folder).watchlists()
    return correlations.correlation_groups(
        watchlists, watchlist_correlations(spark, folder)
    )


def approx_similar_symbols(spark: SparkSession, folder: str) -> DataFrame:
    """Find each symbol's five approximate nearest neighbours by daily returns."""
    return find_similar_symbols(
        close_to_close_returns(MarketData(spark, folder).raw_bars())
    )
