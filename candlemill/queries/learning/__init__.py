"""Queries that fit machine learning models to historical bars."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from candlemill.models import anomalies, forecasts, regimes, smoothing
from candlemill.operators.cleaning import bar_series
from candlemill.operators.families import Dmi, Rsi
from candlemill.operators.indicators import indicator_series
from candlemill.sources.market_data import MarketData

TRAINING_CUTOFF = datetime(2024, 3, 18, tzinfo=UTC)


def fit_ema_weight(spark: SparkSession, folder: str) -> DataFrame:
    """Fit the EMA smoothing factor that best predicts the next close for each symbol."""
    return smoothing.fit_weights(bar_series(MarketData(spark, folder).raw_bars()))


def market_regimes(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster bars into four market regimes by momentum, direction and trend strength."""
    series = indicator_series(MarketData(spark, folder).raw_bars(), [Rsi, Dmi])
    return regimes.assign_regimes(
        series.select("sym", "s", *regimes.REGIME_FEATURES).dropna()
    )


def next_bar_direction(
    spark: SparkSession, folder: str, cutoff: datetime = TRAINING_CUTOFF
) -> DataFrame:
    """Predict the probability that the next close is higher, for bars at or after `cutoff`."""
    return forecasts.direction_forecast(MarketData(spark, folder).raw_bars(), cutoff)


def true_range_forecast(
    spark: SparkSession, folder: str, cutoff: datetime = TRAINING_CUTOFF
) -> DataFrame:
    """Predict the true range of each symbol's next bar, for bars at or after `cutoff`."""
    return forecasts.range_forecast(MarketData(spark, folder).raw_bars(), cutoff)


def unusual_bars(spark: SparkSession, folder: str) -> DataFrame:
    """Rank bars whose range, return and indicators are anomalous for their symbol."""
    return anomalies.rank_anomalies(
        anomalies.compute_bar_features(MarketData(spark, folder).raw_bars())
    )
