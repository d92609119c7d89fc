"""One-bar-ahead forecasts, trained on bars before a cutoff and scored on the remaining bars.

To avoid look-ahead bias, a training example and its next bar must both precede the cutoff, and its
features use no data after its own bar.
"""

from collections.abc import Sequence
from datetime import datetime

from pyspark.ml import Predictor
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression, LinearRegression
from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F

from candlemill.operators.cleaning import bar_series
from candlemill.operators.families import Atr, Dmi, Rsi
from candlemill.operators.indicators import attach_indicators
from candlemill.periods import DEFAULT_PERIODS, Periods
from candlemill.plans.scratch import materialize

RECENT_CHANGES = 14

# Clip log-odds to this magnitude to keep every probability strictly between 0 and 1.
_MAX_LOG_ODDS = 30.0


def direction_forecast(
    raw: DataFrame, cutoff: datetime, periods: Periods = DEFAULT_PERIODS
) -> DataFrame:
    """Return `went_up` and the logistic regression probability `p_up` of a higher next close."""
    features = ("RSI", "PDI14", "NDI14", "ADX", "rises")

    def build_window_columns(window: WindowSpec) -> dict[str, Column]:
        closes = [
            F.lag("c", offset).over(window) for offset in range(RECENT_CHANGES + 1)
        ]
        n_rises = sum(
            (newer > older).cast("int") for newer, older in zip(closes, closes[1:])
        )
        went_up = (F.lead("c").over(window) > F.col("c")).cast("int")
        return {
            "rises": n_rises,
            "went_up": went_up,
            "next_s": F.lead("s").over(window),
        }

    bars = bar_series(raw, reach=max(periods.warmup, RECENT_CHANGES))
    bars = bars.with_neighbours(build_window_columns, before=RECENT_CHANGES, after=1)
    examples = materialize(
        attach_indicators(bars, [Rsi, Dmi], periods)
        .where(F.col("i") > periods.first_adx)
        .select("sym", "s", "next_s", "went_up", *features)
        .dropna()
    )
    training = examples.where(F.col("next_s") < cutoff)
    log_odds = F.lit(0.0)
    if tuple(training.agg(F.min("went_up"), F.max("went_up")).first()) == (0, 1):
        # With so few features, reweighted least squares (IRLS) needs far fewer passes than L-BFGS.
        estimator = GeneralizedLinearRegression(
            labelCol="went_up", family="binomial", tol=1e-3
        )
        log_odds = _fit_linear_predictor(estimator, training, features)
    clipped_log_odds = F.greatest(
        F.least(log_odds, F.lit(_MAX_LOG_ODDS)), F.lit(-_MAX_LOG_ODDS)
    )
    p_up = 1 / (1 + F.exp(-clipped_log_odds))
    return examples.where(F.col("s") >= cutoff).select(
        "sym", "s", "went_up", p_up.alias("p_up")
    )


def range_forecast(
    raw: DataFrame, cutoff: datetime, periods: Periods = DEFAULT_PERIODS
) -> DataFrame:
    """Return the next bar's `actual` true range and its least-squares `forecast`.

    Ranges are expressed in basis points of the close and log1p-transformed, so a single model
    works for symbols at any price level.
    """
    close = F.col("c")

    def to_log_bps(amount: Column) -> Column:
        return F.log1p(10_000 * amount / close)

    def build_label_columns(window: WindowSpec) -> dict[str, Column]:
        high = F.lead("h").over(window)
        low = F.lead("l").over(window)
        next_range = F.greatest(high - low, F.abs(high - close), F.abs(low - close))
        return {"next_range": next_range, "next_s": F.lead("s").over(window)}

    bars = bar_series(raw, reach=periods.warmup).with_neighbours(
        build_label_columns, after=1
    )
    source_cols = {"actual": "next_range", "last_range": "TR", "usual_range": "ATR"}
    examples = materialize(
        attach_indicators(bars, [Atr], periods)
        .where(close > 0)
        .select(
            "sym",
            "s",
            "next_s",
            *(to_log_bps(F.col(source_cols[name])).alias(name) for name in source_cols),
        )
        .dropna()
    )
    training = examples.where(F.col("next_s") < cutoff)
    forecast = F.lit(0.0)
    if not training.isEmpty():
        estimator = LinearRegression(labelCol="actual", solver="normal")
        forecast = _fit_linear_predictor(
            estimator, training, ("last_range", "usual_range")
        )
    holdout = examples.where(F.col("s") >= cutoff)
    return holdout.select("sym", "s", "actual", forecast.alias("forecast"))


def _fit_linear_predictor(
    estimator: Predictor, training: DataFrame, features: Sequence[str]
) -> Column:
    """Fit a linear model on all training rows, and return it as a plain column expression."""
    assembler = VectorAssembler(
        inputCols=list(features), outputCol=estimator.getFeaturesCol()
    )
    model = estimator.fit(assembler.transform(training))
    terms = (
        F.col(name) * float(weight)
        for name, weight in zip(features, model.coefficients)
    )
    return sum(terms, F.lit(model.intercept))
