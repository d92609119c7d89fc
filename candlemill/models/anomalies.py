"""Detect bars that are anomalous for their symbol and rank them for review."""

from collections.abc import Iterable, Iterator
from itertools import combinations_with_replacement

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from candlemill.operators.cleaning import bar_series
from candlemill.operators.families import Atr, Macd, Rsi
from candlemill.operators.indicators import attach_indicators
from candlemill.operators.windows import previous_bar
from candlemill.periods import DEFAULT_PERIODS, Periods
from candlemill.plans.lookup import Lookup
from candlemill.plans.scratch import materialize
from candlemill.schemas import DOUBLE, TEXT, build_schema

FEATURES = ("range", "return", "atr", "macd", "rsi")

_FEATURE_PAIRS = tuple(combinations_with_replacement(range(len(FEATURES)), 2))
_MEAN_COLUMNS = [f"mean_{name}" for name in FEATURES]
_MATRIX_COLUMNS = [f"cell_{row}_{column}" for row, column in _FEATURE_PAIRS]

# Added to every variance so that a near-constant feature cannot dominate the score.
_VARIANCE_FLOOR = 0.01

# With five normally distributed features, about 1 in 1,000 bars exceeds the first threshold and
# 1 in 30 exceeds the second.
THRESHOLD, _ORDINARY = 4.5, 3.5
_BANDS_PER_E = 500


def compute_bar_features(
    raw: DataFrame, periods: Periods = DEFAULT_PERIODS
) -> DataFrame:
    """Compute `FEATURES` for every bar that has a previous bar.

    Price-based features are in basis points of the price. The inverse hyperbolic sine compresses
    their heavy tails while preserving sign. An undefined RSI is treated as neutral.
    """
    bars = previous_bar(bar_series(raw, reach=periods.warmup))
    price = F.greatest(F.abs("c"), F.abs("prev_c"))

    def to_asinh_bps(amount: Column) -> Column:
        return F.asinh(10_000 * F.try_divide(amount, price))

    features = (
        to_asinh_bps(F.col("h") - F.col("l")),
        to_asinh_bps(F.col("c") - F.col("prev_c")),
        to_asinh_bps(F.col("ATR")),
        to_asinh_bps(F.col("Diff")),
        F.coalesce("RSI", F.lit(50.0)) / 10,
    )
    feature_cols = [feature.alias(name) for name, feature in zip(FEATURES, features)]
    series = attach_indicators(bars, [Macd, Rsi, Atr], periods)
    return series.select("sym", "s", "c", *feature_cols).dropna()


def rank_anomalies(
    features: DataFrame,
    threshold: float = THRESHOLD,
    min_bars: int = DEFAULT_PERIODS.warmup,
) -> DataFrame:
    """Return bars whose `score` exceeds `threshold`, with their rank (`place`) within the symbol.

    `score` is the Mahalanobis distance from the symbol's mean, so it flags unusual combinations as
    well as extreme values. `main_feature` is its largest contributor. The baseline is refitted
    without the most distant bars so that outliers cannot mask each other.
    Symbols with fewer than `min_bars` bars have no baseline and are excluded.
    """
    features = materialize(features)
    initial_scores = _add_anomaly_scores(features, features, min_bars)
    inliers = initial_scores.where(F.col("score") <= _ORDINARY)
    anomalies = _add_anomaly_scores(features, inliers, 1).where(
        F.col("score") > threshold
    )
    return _add_score_rank(anomalies.select("sym", "s", "c", "score", "main_feature"))


def _add_score_rank(scored: DataFrame) -> DataFrame:
    """Rank within narrow score bands, then offset by the symbol's row count in higher bands."""
    banded = materialize(
        scored.withColumn("band", F.floor(_BANDS_PER_E * F.log1p("score")))
    )
    band_window = Window.partitionBy("sym").orderBy(F.desc("band"))
    offset = (F.sum("count").over(band_window) - F.col("count")).alias("above")
    counts = banded.groupBy("sym", "band").count()
    band_offsets = Lookup(counts.select("sym", "band", offset), ["sym", "band"])
    local_rank = F.row_number().over(
        Window.partitionBy("sym", "band").orderBy(F.desc("score"), "s")
    )
    rank = (F.col("above") + local_rank).alias("place")
    return band_offsets.attach(banded).select(
        "sym", rank, "s", "c", "score", "main_feature"
    )


def _add_anomaly_scores(
    df: DataFrame, reference: DataFrame, min_bars: int
) -> DataFrame:
    """Add `score` and `main_feature` using the per-symbol means and covariances of `reference`."""
    moments = reference.groupBy("sym").agg(
        F.count("*").alias("n"),
        *(F.avg(name).alias(mean) for name, mean in zip(FEATURES, _MEAN_COLUMNS)),
        *(
            F.covar_pop(FEATURES[i], FEATURES[j]).alias(name)
            for (i, j), name in zip(_FEATURE_PAIRS, _MATRIX_COLUMNS)
        ),
    )
    schema = build_schema(
        sym=TEXT, **dict.fromkeys(_MEAN_COLUMNS + _MATRIX_COLUMNS, DOUBLE)
    )
    baseline = (
        moments.where(F.col("n") >= min_bars)
        .drop("n")
        .mapInPandas(_invert_covariances, schema)
    )

    deltas = [F.col(name) - F.col(mean) for name, mean in zip(FEATURES, _MEAN_COLUMNS)]
    contributions = [
        delta
        * sum(
            F.col(f"cell_{min(i, j)}_{max(i, j)}") * other
            for j, other in enumerate(deltas)
        )
        for i, delta in enumerate(deltas)
    ]
    named_contributions = [
        F.struct(contribution.alias("share"), F.lit(name).alias("name"))
        for name, contribution in zip(FEATURES, contributions)
    ]
    score = F.sqrt(F.greatest(sum(contributions), F.lit(0.0)))
    main_feature = F.greatest(*named_contributions)["name"]
    return (
        Lookup(baseline)
        .attach(df)
        .withColumns({"score": score, "main_feature": main_feature})
    )


def _invert_covariances(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Replace each row's covariance matrix entries with those of its regularized inverse."""
    rows, columns = np.transpose(_FEATURE_PAIRS)
    for batch in batches:
        covariance = np.zeros((len(batch), len(FEATURES), len(FEATURES)))
        covariance[:, rows, columns] = covariance[:, columns, rows] = batch[
            _MATRIX_COLUMNS
        ].to_numpy()
        inverse = np.linalg.inv(covariance + _VARIANCE_FLOOR * np.eye(len(FEATURES)))
        yield batch.assign(**dict(zip(_MATRIX_COLUMNS, inverse[:, rows, columns].T)))
