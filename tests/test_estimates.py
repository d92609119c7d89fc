"""Tests that approximate results match exact results within their error bounds."""

import math
from datetime import date, timedelta

import numpy as np
import pandas as pd
import pytest

from candlemill.operators import similarity
from candlemill.queries import bars, feed, market
from candlemill.schemas import DATE, DOUBLE, TEXT, build_schema
from tests.comparing import run_sql
from tests.samples import make_df


def assert_quantiles(estimates, group_column, grouped_values, quantiles):
    assert (
        dict(zip(estimates[group_column], estimates["n"]))
        == grouped_values.size().to_dict()
    )
    for row in estimates.to_dict("records"):
        sorted_values = np.sort(grouped_values.get_group(row[group_column]))
        for name, quantile in quantiles.items():
            min_rank = max(math.floor((quantile - 0.002) * len(sorted_values)), 1)
            max_rank = min(
                math.ceil((quantile + 0.002) * len(sorted_values)), len(sorted_values)
            )
            assert (
                sorted_values[min_rank - 1] - 1e-9
                <= row[name]
                <= sorted_values[max_rank - 1] + 1e-9
            )


def assert_peer_accuracy(actual, returns):
    by_date = returns.pivot(index="trade_date", columns="sym", values="day_return")
    exact_correlations = by_date.corr(min_periods=20)
    n_hits = 0
    for sym in exact_correlations:
        exact_peers = (
            exact_correlations[sym].drop(sym).dropna().sort_values(ascending=False)
        )
        actual_peers = actual[actual["sym"] == sym].sort_values("place")
        assert list(actual_peers["place"]) == list(
            range(1, min(5, len(exact_peers)) + 1)
        )
        assert actual_peers["peer"].is_unique
        assert actual_peers["correlation"].is_monotonic_decreasing
        assert list(actual_peers["correlation"]) == pytest.approx(
            list(exact_peers[actual_peers["peer"]]), abs=1e-9
        )
        n_hits += (
            actual_peers["correlation"] >= exact_peers.iloc[:5].min() - 0.02
        ).sum()
    assert n_hits >= 0.93 * len(actual)


def test_distinct_symbols_per_period(spark, data_folder):
    raw = pd.read_parquet(f"{data_folder}/raw_bars.parquet").dropna(subset=["s", "sym"])
    estimates = bars.approx_active_symbols(spark, data_folder).toArrow().to_pandas()
    for grain, unit in (("hour", "h"), ("day", "D"), ("month", "M")):
        period_starts = raw["s"].dt.tz_localize(None).dt.to_period(unit).dt.start_time
        exact = raw.groupby(period_starts)["sym"].agg(["size", "nunique"])
        actual = estimates[estimates["grain"] == grain].sort_values("period_start")
        assert list(actual["period_start"].dt.tz_localize(None)) == list(exact.index)
        assert list(actual["n_rows"]) == list(exact["size"])
        assert list(actual["n_symbols"]) == pytest.approx(
            list(exact["nunique"]), rel=0.02
        )


def test_return_quantiles(spark, data_folder):
    changes = (
        run_sql("bar_changes", data_folder).to_pandas().query("c > 0 and prev_c > 0")
    )
    returns = (changes["c"] / changes["prev_c"] - 1).groupby(changes["sym"])
    estimates = bars.approx_return_quantiles(spark, data_folder).toArrow().to_pandas()
    assert_quantiles(estimates, "sym", returns, {"p01": 0.01, "p50": 0.5, "p99": 0.99})


def test_similar_symbols(spark, data_folder):
    actual = market.approx_similar_symbols(spark, data_folder).toArrow().to_pandas()
    assert_peer_accuracy(
        actual, run_sql("close_to_close_returns", data_folder).to_pandas()
    )


def test_similarity_search_prunes_clustered_data_and_finds_peers_for_isolated_symbols(
    spark, monkeypatch
):
    rng = np.random.default_rng(3)
    sectors = rng.normal(size=(30, 40))
    series = {
        f"S{n}": (0, sectors[n % 30] + 0.3 * rng.normal(size=40)) for n in range(600)
    }
    series |= {f"TWIN{n}": (0, sectors[0]) for n in range(150)}
    series |= {f"LONER{n}": (100, rng.normal(size=25)) for n in range(4)}
    series |= {"STILL": (0, np.zeros(40)), "BRIEF": (0, sectors[1][:19])}
    series |= {"WAKES": (15, np.append(np.full(25, 0.1), rng.normal(size=10)))}
    rows = [
        (sym, date(2024, 1, 1) + timedelta(start_day + day), float(value))
        for sym, (start_day, values) in series.items()
        for day, value in enumerate(values)
    ]
    returns_df = make_df(
        spark, rows, build_schema(sym=TEXT, trade_date=DATE, day_return=DOUBLE)
    )
    depth_for_recall = similarity._depth_for_recall
    depths = []
    monkeypatch.setattr(
        similarity,
        "_depth_for_recall",
        lambda *args: depths.append(depth_for_recall(*args)) or depths[0],
    )
    assert_peer_accuracy(
        similarity.find_similar_symbols(returns_df).toPandas(), returns_df.toPandas()
    )
    assert depths[0] < math.isqrt(len(series)) / 3
