"""Tests for trained models against NumPy reference fits and on held-out bars."""

from datetime import UTC, datetime

import numpy as np
import pytest

from candlemill.models import anomalies, forecasts, regimes, smoothing
from candlemill.operators.cleaning import bar_series
from candlemill.queries import learning
from candlemill.schemas import DOUBLE, LONG, build_schema
from tests import by_hand
from tests.comparing import run_sql
from tests.samples import (
    SPARSE_STEP_SECONDS,
    timestamp_at,
    make_df,
    make_bars_from_closes,
    make_dirty_bars,
    make_random_walk,
    collect_records,
)

CUTOFF = learning.TRAINING_CUTOFF
FEATURES = list(regimes.REGIME_FEATURES)


@pytest.fixture(scope="module")
def history(data_folder):
    pdf = (
        run_sql("history_indicators", data_folder).to_pandas().sort_values(["sym", "s"])
    )
    next_bars = pdf.groupby("sym")[["s", "c", "TR"]].shift(-1).add_prefix("next_")
    return pdf.join(next_bars)


def to_sorted_pandas(df):
    return df.orderBy("sym", "s").toArrow().to_pandas()


def with_intercept(pdf, columns):
    return np.column_stack([np.ones(len(pdf)), pdf[columns]])


def test_fitted_smoothing_weight_minimizes_mse(spark, at_both_scales):
    rows = make_dirty_bars()
    series = {
        sym: bars for sym, bars in by_hand.clean_series(rows).items() if len(bars) >= 29
    }
    fits = collect_records(
        smoothing.fit_weights(bar_series(make_df(spark, rows))), "sym"
    )
    assert [(fit["sym"], fit["n_bars"]) for fit in fits] == sorted(
        (sym, len(bars)) for sym, bars in series.items()
    )
    for fit in fits:
        closes = [bar.c for bar in series[fit["sym"]]]
        errors = {
            weight: np.mean(
                np.subtract(closes[1:], by_hand.compute_ema(closes, weight)[:-1]) ** 2
            )
            for weight in smoothing.WEIGHTS
        }
        assert [errors[fit["alpha"]], min(errors.values())] == pytest.approx(
            [fit["mse"]] * 2, 1e-9
        )


def test_direction_model_matches_logistic_regression_on_holdout(
    spark, data_folder, history
):
    is_up_by_symbol = (history["c"] > history["pc"]).groupby(history["sym"])
    samples = history.assign(
        rises=is_up_by_symbol.transform(lambda is_up: is_up.rolling(14).sum()),
        went_up=(history["next_c"] > history["c"]).astype(int),
    )
    samples = samples[samples["i"] >= 28].dropna(subset=[*FEATURES, "next_s"])
    train = samples[samples["next_s"] < CUTOFF]
    test = samples[samples["s"] >= CUTOFF]
    x = with_intercept(train, [*FEATURES, "rises"])
    weights = np.zeros(6)
    for _ in range(20):
        p = 1 / (1 + np.exp(-x @ weights))
        weights += np.linalg.solve(
            (x.T * p * (1 - p)) @ x, x.T @ (train["went_up"] - p)
        )
    reference_probs = 1 / (
        1 + np.exp(-with_intercept(test, [*FEATURES, "rises"]) @ weights)
    )

    def log_loss(p):
        return -np.mean(np.log(np.where(test["went_up"], p, 1 - p)))

    predictions = to_sorted_pandas(learning.next_bar_direction(spark, data_folder))
    assert list(predictions["went_up"]) == list(test["went_up"])
    assert log_loss(predictions["p_up"]) < 1.002 * log_loss(reference_probs)
    assert log_loss(predictions["p_up"]) < log_loss(train["went_up"].mean())


def test_range_model_matches_least_squares_on_holdout(spark, data_folder, history):
    samples = history[history["c"] > 0].dropna(subset=["TR", "next_s"]).copy()
    for column in ("TR", "ATR", "next_TR"):
        samples[column] = np.log1p(10_000 * samples[column] / samples["c"])
    train = samples[samples["next_s"] < CUTOFF]
    test = samples[samples["s"] >= CUTOFF]
    weights = np.linalg.lstsq(with_intercept(train, ["TR", "ATR"]), train["next_TR"])[0]
    predictions = to_sorted_pandas(learning.true_range_forecast(spark, data_folder))
    np.testing.assert_allclose(predictions["actual"], test["next_TR"], atol=1e-9)
    np.testing.assert_allclose(
        predictions["forecast"],
        with_intercept(test, ["TR", "ATR"]) @ weights,
        atol=1e-6,
    )


@pytest.mark.parametrize(
    ("model", "column", "neutral"),
    [
        (forecasts.direction_forecast, "p_up", 0.5),
        (forecasts.range_forecast, "forecast", 0),
    ],
)
def test_forecasts_have_no_lookahead_and_are_neutral_without_training_data(
    spark, model, column, neutral
):
    bars = make_random_walk(300)
    cutoff = timestamp_at(200 * SPARSE_STEP_SECONDS)
    perturbed_bars = bars[:250] + [bar._replace(c=bar.c + 5) for bar in bars[250:]]
    baseline, perturbed = (
        collect_records(model(make_df(spark, rows), cutoff))[:50]
        for rows in (bars, perturbed_bars)
    )
    assert [row[column] for row in baseline] == pytest.approx(
        [row[column] for row in perturbed]
    )
    untrained_df = model(make_df(spark, bars), datetime(2000, 1, 1, tzinfo=UTC))
    assert {row[column] for row in untrained_df.collect()} == {neutral}


def test_regime_inertia_is_close_to_best_of_ten_kmeans_runs(
    spark, data_folder, history
):
    result = to_sorted_pandas(learning.market_regimes(spark, data_folder))
    assert len(result) == len(history.dropna(subset=FEATURES))
    points = result[FEATURES].to_numpy()
    rng = np.random.default_rng(0)

    def compute_squared_distances(labels):
        centroids = np.array(
            [points[labels == cluster].mean(axis=0) for cluster in range(4)]
        )
        return ((points[:, None] - centroids) ** 2).sum(axis=2)

    inertias = []
    for _ in range(10):
        distances = ((points[:, None] - rng.choice(points, 4, replace=False)) ** 2).sum(
            axis=2
        )
        for _ in range(40):
            distances = compute_squared_distances(distances.argmin(axis=1))
        inertias.append(distances.min(axis=1).sum())
    labels = result["regime"].to_numpy()
    distances = compute_squared_distances(labels)
    assert np.mean(distances.argmin(axis=1) == labels) > 0.99
    assert distances[np.arange(len(points)), labels].sum() < 1.02 * min(inertias)


@pytest.mark.parametrize("n_distinct", [0, 1, 3, 4])
def test_assigns_one_regime_per_distinct_point_on_low_cardinality_input(
    spark, n_distinct
):
    values = [0.0] * 200 * bool(n_distinct) + [
        float(value) for value in range(1, n_distinct)
    ]
    points_df = make_df(spark, list(enumerate(values)), build_schema(n=LONG, x=DOUBLE))
    assignments = (
        regimes.assign_regimes(points_df, ["x"])
        .select("x", "regime")
        .distinct()
        .collect()
    )
    assert sorted(row.regime for row in assignments) == list(range(n_distinct))


def test_injected_anomalies_rank_highest_against_per_symbol_baseline(spark):
    rng = np.random.default_rng(4)
    anomaly_indices = range(100, 1100, 20)
    stable_bars = make_bars_from_closes(
        100 + rng.normal(0, 0.02, 1200).cumsum(), "CALM", spread=0.02
    )
    volatile_bars = make_bars_from_closes(
        100 + rng.normal(0, 1, 300).cumsum(), "WILD", spread=3.0
    )
    for i in anomaly_indices:
        stable_bars[i] = stable_bars[i]._replace(
            h=stable_bars[i].c + 3, l=stable_bars[i].c - 3
        )
    flat_bars = make_bars_from_closes([5] * 40, "STILL", spread=0.0)
    features_df = anomalies.compute_bar_features(
        make_df(
            spark, stable_bars + volatile_bars + flat_bars + make_random_walk(20, "FEW")
        )
    )
    ranked = collect_records(anomalies.rank_anomalies(features_df), "sym", "place")
    stable_ranked = [row for row in ranked if row["sym"] == "CALM"]
    assert {(row["s"], row["main_feature"]) for row in stable_ranked[:50]} == {
        (stable_bars[i].s, "range") for i in anomaly_indices
    }
    assert [row["place"] for row in stable_ranked] == list(
        range(1, len(stable_ranked) + 1)
    )
    assert stable_ranked == sorted(stable_ranked, key=lambda row: -row["score"])
    assert {row["sym"] for row in ranked} <= {"CALM", "WILD"} and len(ranked) - len(
        stable_ranked
    ) < 10
