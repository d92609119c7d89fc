"""Tests for indicators against known values and the reference implementation."""

import math

import pytest
from pytest import approx

from candlemill.operators import windows
from candlemill.operators.cleaning import bar_series
from candlemill.operators.indicators import calc_rows, indicator_series
from candlemill.periods import Periods
from tests import by_hand
from tests.comparing import assert_same_rows
from tests.samples import (
    Bar,
    timestamp_at,
    make_df,
    make_bars_from_closes,
    make_dirty_bars,
    collect_records,
)

RISING_CLOSES = range(100, 140)
GAP_PRICES = [
    (12, 9, 11),
    (14, 9, 13),
    (21, 18, 20),
    (18, 16, 17),
    (17.5, 16.5, 17),
    (18.5, 15.5, 17),
]


@pytest.fixture(scope="module")
def known(spark):
    """Return a function that looks up an indicator column for one of the sample series."""
    bars = [
        *make_bars_from_closes(RISING_CLOSES, "up"),
        *make_bars_from_closes(range(200, 160, -1), "down"),
        *make_bars_from_closes([100] * 40, "flat", spread=0.0),
        *make_bars_from_closes([100] * 29 + list(range(101, 112)), "wakes", spread=0.0),
        *make_bars_from_closes([100 + i % 2 for i in range(15)], "zigzag"),
        *make_bars_from_closes([*RISING_CLOSES[:28], 126], "reversal"),
        *make_bars_from_closes([100.0625], "even"),
        *make_bars_from_closes([0.5015], "binary"),
        *(
            Bar(timestamp_at(i), 1.0, *map(float, prices), "gaps")
            for i, prices in enumerate(GAP_PRICES)
        ),
    ]
    rows = collect_records(indicator_series(make_df(spark, bars)).select("*"))
    return lambda sym, column: [row[column] for row in rows if row["sym"] == sym]


@pytest.mark.parametrize(
    ("name", "first_defined"),
    [
        *((name, 0) for name in ("EMA12", "Sig9", "RSIOVERLINE", "PDMI14", "NDMI14")),
        *((name, 1) for name in ("TR", "ATR")),
        ("RSI", 13),
        *((name, 14) for name in ("TR14", "PDI14", "DI14Sum", "DX")),
        *((name, 19) for name in ("BBandUp", "BBandBasis")),
        ("ADX", 27),
    ],
)
def test_indicator_is_null_until_warmup_completes(known, name, first_defined):
    assert [value is not None for value in known("up", name)] == [
        i >= first_defined for i in range(40)
    ]


def test_linear_series_matches_closed_form_values(known):
    assert known("up", "EMA12") == approx(
        [c - 5.5 * (1 - (11 / 13) ** i) for i, c in enumerate(RISING_CLOSES)], abs=5e-4
    )
    expected = {
        "EMA26": 127.121,
        "MACD": 6.387,
        "Sig9": 6.115,
        "Diff": 0.272,
        "RSI": 100,
        "ATR": 2,
    }
    expected |= {
        "RSIOVERLINE": 2,
        "TR14": 28,
        "PDMI14": 14,
        "PDI14": 50,
        "DX": 100,
        "ADX": 100,
    }
    expected |= {"BBandBasis": 129.5, "BBandUp": 129.5 + 2 * math.sqrt(35)}
    assert {name: known("up", name)[-1] for name in expected} == approx(expected)


def test_falling_series_is_oversold(known):
    assert known("down", "RSI")[13:] == [0] * 27
    assert known("down", "RSIOVERLINE") == [0] * 13 + [1] * 27
    assert known("down", "NDI14")[14:] == approx([50] * 26)


def test_flat_prices_give_nulls_instead_of_division_errors(known):
    for name in ("RSI", "PDI14", "DX", "ADX"):
        assert known("flat", name) == [None] * 40
    assert known("flat", "BBandUp")[19:] == [100] * 21


def test_adx_stays_null_after_flat_start(known):
    assert known("wakes", "DX")[29:] == [100] * 11
    assert known("wakes", "ADX") == [None] * 40


def test_rsi_has_no_simple_average_seed(known):
    assert known("zigzag", "RSI")[14] == approx(1300 / 27)


def test_first_adx_uses_one_bar_lookahead(known):
    assert known("reversal", "ADX")[27:] == approx([99.047619, 98.095238])


def test_averages_are_rounded_half_to_even_on_their_binary_value(known):
    assert known("even", "EMA12") + known("binary", "EMA12") == [100.062, 0.501]


def test_true_range_and_directional_movement_handle_gaps_and_ties(known):
    assert known("gaps", "TR") == [None, 5, 8, 4, 1, 3]
    assert known("gaps", "ATR")[1:] == approx([5, 5.4, 5.213333, 4.651556, 4.431348])
    assert known("gaps", "plus_dm") == [0, 2, 7, 0, 0, 0]
    assert known("gaps", "minus_dm") == [0, 0, 0, 2, 0, 0]


@pytest.mark.parametrize("periods", [Periods(), Periods(4, 10, 16, 2, 45, 3, 5, 1.5)])
def test_calc_rows_match_reference_on_dirty_bars(spark, at_both_scales, periods):
    rows = make_dirty_bars()
    assert_same_rows(
        calc_rows(make_df(spark, rows), periods),
        by_hand.build_calc_table(rows, periods),
    )


def test_windowed_bollinger_bands_match_calc_table(spark, at_both_scales):
    rows = make_dirty_bars()
    columns = ["sym", "s", "BBandUp", "BBandDown", "BBandBasis"]
    bands_df = windows.bollinger_bands(bar_series(make_df(spark, rows))).select(
        *columns
    )
    assert_same_rows(bands_df, by_hand.build_calc_table(rows).select(columns))


def test_rejects_periods_below_two():
    with pytest.raises(ValueError, match="band_window"):
        Periods(band_window=1)
