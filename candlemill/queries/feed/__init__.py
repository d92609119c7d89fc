"""Queries on feed coverage and data quality."""

from pyspark.sql import DataFrame, SparkSession

from candlemill.operators import outages, quality, sessions, sketches
from candlemill.periods import DEFAULT_PERIODS
from candlemill.plans.scratch import materialize
from candlemill.schemas import BAR_COLUMNS
from candlemill.sources.market_data import MarketData


def logger_outages(spark: SparkSession, folder: str) -> DataFrame:
    """Find periods when no running logger was subscribed to a symbol, and the trading time lost."""
    data = MarketData(spark, folder)
    runs = outages.finished_runs(data.feed_connections(), data.feed_frames())
    outages_df = materialize(outages.find_outages(runs))
    return sessions.with_session_seconds(
        outages_df, "down_from", "down_until", data.exchange_calendar()
    )
