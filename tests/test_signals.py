"""Tests for signals and backtests, especially events that span segment boundaries."""

import logging

import pyarrow.parquet as pq
import pytest
from pytest import approx

from candlemill import schemas
from candlemill.cli import discover_queries
from candlemill.operators import backtest, settings
from candlemill.operators.families import Atr
from candlemill.operators.indicators import indicator_series
from candlemill.operators.stops import trailing_stop
from tests import by_hand
from tests.comparing import assert_same_rows, run_sql
from tests.samples import (
    SPARSE_STEP_SECONDS,
    to_arrow_table,
    make_df,
    make_bars_from_closes,
    make_dirty_bars,
    make_random_walk,
    collect_records,
)

SETTINGS = [
    (1, 12, 26, 9, 14, 20, 14, 14, 2.0),
    (2, 4, 10, 16, 5, 1, 5, 5, 1.0),
    (3, 0, 26, 9, 14, 20, 14, 14, 2.0),
    (4, 8, 17, 9, 9, 50, 10, 20, 2.5),
]


@pytest.fixture(scope="module")
def odd_folder(tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("market")
    pq.write_table(to_arrow_table(make_dirty_bars()), data_dir / "raw_bars.parquet")
    pq.write_table(
        to_arrow_table(SETTINGS, schemas.SETTING_SCHEMA),
        data_dir / "indicator_settings.parquet",
    )
    return str(data_dir)


@pytest.mark.parametrize(
    "name",
    [
        "band_breakouts",
        "daily_returns",
        "dmi_crossovers",
        "indicators_by_settings",
        "macd_round_trips",
        "macd_settings_sweep",
        "multi_timeframe_rsi",
        "price_spikes",
        "rsi_forward_returns",
        "rsi_zone_episodes",
        "stalled_prices",
    ],
)
def test_queries_on_segmented_series_match_sql(spark, odd_folder, as_if_huge, name):
    assert_same_rows(
        discover_queries()[name](spark, odd_folder), run_sql(name, odd_folder)
    )


def reference_trailing_stops(bars):
    side, stop = "long", float("-inf")
    for row in by_hand.compute_indicators(bars)[1:]:
        long_stop = row["c"] - 3 * row["ATR"]
        short_stop = row["c"] + 3 * row["ATR"]
        if side == "long":
            side, stop = (
                ("short", short_stop)
                if stop - row["c"] > 1e-7
                else (side, max(stop, long_stop))
            )
        else:
            side, stop = (
                ("long", long_stop)
                if row["c"] - stop > 1e-7
                else (side, min(stop, short_stop))
            )
        yield side, stop


def test_trailing_stop_matches_reference(spark, at_both_scales):
    price_drop_bars = make_bars_from_closes(
        [50] * 20 + [10] * 140, "DROP", SPARSE_STEP_SECONDS, spread=0.1
    )
    rows = make_dirty_bars() + price_drop_bars
    actual = collect_records(
        trailing_stop(indicator_series(make_df(spark, rows), [Atr]))
    )
    series = sorted(by_hand.clean_series(rows).items())
    expected_sides, expected_stops = zip(
        *(step for _, bars in series for step in reference_trailing_stops(bars))
    )
    assert tuple(row["side"] for row in actual) == expected_sides
    assert [row["stop_price"] for row in actual] == approx(expected_stops, abs=1e-9)


def test_settings_are_compared_across_pages(spark, odd_folder, monkeypatch):
    monkeypatch.setattr(settings, "SETTINGS_PER_PAGE", 2)
    name = "macd_walk_forward"
    assert_same_rows(
        discover_queries()[name](spark, odd_folder), run_sql(name, odd_folder)
    )


def test_invalid_settings_are_logged_and_produce_no_rows(spark, caplog):
    invalid_settings_df = make_df(spark, SETTINGS[2:3], schemas.SETTING_SCHEMA)
    with caplog.at_level(logging.WARNING):
        assert backtest.walk_forward(
            make_df(spark, make_random_walk(50)), invalid_settings_df
        ).isEmpty()
    assert "setting 3" in caplog.text and "fast_span" in caplog.text
