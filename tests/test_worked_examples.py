"""Test named queries against hand-computed results on small synthetic datasets."""

import math
from datetime import UTC, date, datetime

import pyarrow.parquet as pq
import pytest

from candlemill import schemas
from candlemill.cli import discover_queries
from candlemill.operators import backtest, signals
from candlemill.periods import Periods
from candlemill.plans.timeline import Timeline
from tests import by_hand
from tests.comparing import assert_same_rows
from tests.samples import (
    Bar,
    to_arrow_table,
    timestamp_at,
    make_df,
    make_bars_from_closes,
    collect_records,
)

SECONDS_PER_DAY = 86_400
TABLE_SCHEMAS = {
    "corporate_actions": schemas.CORPORATE_ACTION_SCHEMA,
    "exchange_calendar": schemas.CALENDAR_SCHEMA,
    "open_close_requests": schemas.REQUEST_SCHEMA,
    "watchlists": schemas.WATCHLIST_SCHEMA,
    "new_bars": schemas.POLLED_BAR_SCHEMA,
    "indicator_settings": schemas.SETTING_SCHEMA,
    "trade_ticks": schemas.TICK_SCHEMA,
    "feed_connections": schemas.CONNECTION_SCHEMA,
    "feed_frames": schemas.FRAME_SCHEMA,
}

# New York DST starts on 10 March. Later entries close the 12th and make the 13th a half day.
CALENDAR = [(n, date(2024, 3, n), 570, 960) for n in (7, 8, 11, 12, 13, 14, 15)]
CALENDAR += [(20, date(2024, 3, 12), None, None), (21, date(2024, 3, 13), 570, 780)]

# With alternating closes, MACD(2, 3, 2) crosses down at bars 2, 4, ... and up at 3, 5, ...
# One share is bought at the open of bars 4, 6, ... and sold at the next open. Bar 5 is a Monday.
ZIGZAG_BARS = [
    bar._replace(o=float(open_price))
    for bar, open_price in zip(
        make_bars_from_closes([10, 20] * 7, step=SECONDS_PER_DAY, first=1),
        [1, 1, 1, 1, 10, 13, 20, 15, 10, 11, 7, 9, 4, 8],
    )
]
SHORT_PERIOD_SETTINGS = [
    (setting_id, 2, 3, 2, 14, 20, 14, 14, 2.0) for setting_id in (7, 5)
]


@pytest.fixture
def run(spark, tmp_path):
    def run_query(query_name, **tables):
        for table_name, rows in tables.items():
            arrow_table = to_arrow_table(
                rows, TABLE_SCHEMAS.get(table_name, schemas.BAR)
            )
            pq.write_table(arrow_table, tmp_path / f"{table_name}.parquet")
        return discover_queries()[query_name](spark, str(tmp_path))

    return run_query


def values(df, *columns):
    return [
        tuple(row.values()) for row in collect_records(df.select(*columns), *columns)
    ]


def make_march_bar(sym, day, hour, minute=0, price=1.0):
    return Bar(
        datetime(2024, 3, day, hour, minute, tzinfo=UTC),
        price,
        price,
        price,
        price,
        sym,
    )


def test_sessions_use_exchange_timezone_and_latest_calendar_entry(run):
    times = [(8, 14, 29), (8, 14, 30), (8, 20, 59), (8, 21, 0)]
    times += [(13, 13, 30), (13, 17, 0), (12, 15, 0)]
    bars = [make_march_bar("A", *time, price=float(n)) for n, time in enumerate(times)]
    requests = [
        (n, "A", f"2024-03-{day}")
        for n, day in enumerate(["08", "13", "12", "11", "8"])
    ]
    result_df = run(
        "session_open_close_lookup",
        raw_bars=bars,
        exchange_calendar=CALENDAR,
        open_close_requests=requests,
    )
    assert values(result_df, "request_id", "open", "close", "status") == [
        (0, 1, 2, "ok"),
        (1, 4, 4, "ok"),
        (2, None, None, "no_session"),
        (3, None, None, "not_found"),
        (4, None, None, "invalid"),
    ]


def test_missed_sessions_span_closed_days_and_stop_at_end_of_history(run):
    bars = [
        make_march_bar(*bar)
        for bar in [("A", 7, 15), ("A", 14, 15), ("B", 11, 15), ("C", 8, 23)]
    ]
    missed_df = run("missed_sessions", raw_bars=bars, exchange_calendar=CALENDAR)
    assert values(missed_df, *missed_df.columns) == [
        ("A", date(2024, 3, 8), date(2024, 3, 13), 3, False),
        ("B", date(2024, 3, 13), date(2024, 3, 14), 2, True),
    ]


def test_outages_cover_connection_gaps_and_count_only_session_time(run):
    def march_timestamp(day, hour, minute=0):
        return datetime(2024, 3, day, hour, minute, tzinfo=UTC)

    connections = [
        (1, march_timestamp(8, 14), march_timestamp(8, 16), "A.A"),
        (2, march_timestamp(8, 14, 30), march_timestamp(8, 15), "A.A"),
        (3, march_timestamp(8, 16), None, "A.A"),
        (4, march_timestamp(11, 14), march_timestamp(11, 19), "A.A, A.B"),
        (5, march_timestamp(12, 0), None, "A.A"),
        (6, march_timestamp(13, 16), march_timestamp(13, 23), "A.B"),
        (7, march_timestamp(13, 0), march_timestamp(14, 0), None),
    ]
    outages_df = run(
        "logger_outages",
        feed_connections=connections,
        feed_frames=[(1, 3, march_timestamp(8, 20), None)],
        exchange_calendar=CALENDAR,
    )
    assert [
        tuple(row.values()) for row in collect_records(outages_df, "sym", "down_from")
    ] == [
        ("A", march_timestamp(8, 20), march_timestamp(11, 14), False, 1.5 * 3600),
        ("A", march_timestamp(11, 19), march_timestamp(14, 0), True, 4.5 * 3600),
        ("B", march_timestamp(11, 19), march_timestamp(13, 16), False, 3.5 * 3600),
        ("B", march_timestamp(13, 23), march_timestamp(14, 0), True, 0),
    ]


def test_split_factors_compound_backwards_from_last_bar(run):
    bar_specs = [("A", 7, 15, 0, 60.0), ("A", 8, 0, 30, 66.0)]
    bar_specs += [("A", 8, 15, 0, 36.0), ("A", 11, 15, 0, 13.0)]
    ratios = [(8, 5, 1), (8, 2, 1), (8, 0, 1), (11, 3, 1), (12, 7, 1)]
    actions = [
        (n, "A", date(2024, 3, day), *ratio) for n, (day, *ratio) in enumerate(ratios)
    ]
    bars = [make_march_bar(*spec) for spec in bar_specs]
    calc_df = run(
        "split_adjusted_indicators", unadjusted_bars=bars, corporate_actions=actions
    )
    assert [row["split_factor"] for row in collect_records(calc_df)] == [6, 6, 3, 1]
    adjusted_bars = [
        make_march_bar(*spec[:4], 10.0 + n) for n, spec in enumerate(bar_specs)
    ]
    assert_same_rows(
        calc_df.drop("split_factor"), by_hand.build_calc_table(adjusted_bars)
    )


def test_daily_returns_skip_non_positive_prices(run):
    returns_df = run(
        "daily_returns",
        raw_bars=make_bars_from_closes([4, 0, 8])
        + make_bars_from_closes([10, 6], first=SECONDS_PER_DAY),
    )
    assert [row[1:] for row in values(returns_df, *returns_df.columns[1:])] == [
        (None, None, None, pytest.approx(math.log(2))),
        (8, 0.25, -0.25, pytest.approx(math.log(10 / 6))),
    ]


def test_price_spikes_deviate_over_25_percent_from_local_median(run):
    bars = make_bars_from_closes(
        [100] * 5 + [125, 126] + [100] * 5
    ) + make_bars_from_closes([10, 30], "TWO")
    assert values(run("price_spikes", raw_bars=bars), "c", "local_median") == [
        (10, 20),
        (30, 20),
        (126, 100),
    ]


def test_latest_n_breaks_ties_by_symbol(run):
    latest_df = run(
        "latest_n",
        raw_bars=make_bars_from_closes([1, 2], "B")
        + make_bars_from_closes([3, 4], "A") * 2,
    )
    assert values(latest_df, "recency", "c") == [(1, 4), (2, 2), (3, 3), (4, 1)]


def test_seed_aggregates_use_only_initial_bars(run):
    bars = make_bars_from_closes([*range(1, 30), 900]) + make_bars_from_closes(
        [5] * 29, "FLAT"
    )
    bars += make_bars_from_closes([5], "ONE")
    seeds_df = run("seed_aggregates", raw_bars=bars)
    assert values(seeds_df, *seeds_df.columns) == [
        ("AAA", 28, 14, 0, 15, 100),
        ("FLAT", 28, 0, 0, 0, None),
        ("ONE", None, None, None, 0, None),
    ]


def test_correlations_require_20_common_days_and_nonzero_variance(run):
    closes_by_symbol = {
        "A": [1, 2] * 10 + [1],
        "B": [2, 1] * 10 + [2],
        "FEW": [1, 2] * 10,
        "FLAT": [3] * 21,
    }
    bars = [
        bar
        for sym, closes in closes_by_symbol.items()
        for bar in make_bars_from_closes(closes, sym, step=SECONDS_PER_DAY)
    ]
    watchlists = [
        (n, sym)
        for n, other in enumerate(["B", "FEW", "FLAT", "X"])
        for sym in ("A", other)
    ]
    correlations_df = run(
        "watchlist_correlations", raw_bars=bars, watchlists=watchlists
    )
    assert values(correlations_df, "sym_b", "n_days", "correlation") == [
        ("B", 20, pytest.approx(-1)),
        ("FEW", 19, None),
        ("FLAT", 20, None),
        ("X", 0, None),
    ]


def test_warmup_releases_buffered_bars_when_29th_bar_is_polled(run):
    bars = make_bars_from_closes(range(30)) + make_bars_from_closes(range(28), "SHORT")
    released_df = run("stream_warmup", new_bars=[(bar.s, *bar) for bar in bars])
    assert values(released_df, "sym", "i", "released_at") == [
        ("AAA", i, timestamp_at(max(i, 28))) for i in range(30)
    ]


def test_macd_touching_signal_line_is_not_a_crossover(spark):
    macd_diffs = [0.0, 0.1, 0.0, 0.1, -0.0004, -0.1, 0.0004, -0.2, 0.001]
    rows = [
        ("A", timestamp_at(n), 1.0, diff, 0.0, diff)
        for n, diff in enumerate(macd_diffs)
    ]
    timeline = Timeline.of(
        spark.createDataFrame(rows, ["sym", "s", "c", "MACD", "Sig9", "Diff"])
    )
    crossovers_df = signals.macd_crossings(timeline)
    assert values(crossovers_df, "s", "direction") == [
        (timestamp_at(5), "down"),
        (timestamp_at(8), "up"),
    ]


def test_price_drop_after_uptrend_triggers_dmi_crossover_and_rsi_zone_change(run):
    bars = make_bars_from_closes([*range(1001, 1017), 508])
    crossovers_df = run("dmi_crossovers", raw_bars=bars)
    assert values(crossovers_df, "s", "direction", "ADX") == [
        (timestamp_at(16), "down", None)
    ]
    episodes_df = run("rsi_zone_episodes")
    assert values(episodes_df, "start_s", "end_s", "zone", "n_bars", "ongoing") == [
        (timestamp_at(13), timestamp_at(15), 2, 3, False),
        (timestamp_at(16), timestamp_at(16), 1, 1, True),
    ]
    forward_returns_df = run("rsi_forward_returns")
    assert values(
        forward_returns_df, "zone", "horizon", "n_cases", "n_up", "mean_return"
    ) == [(2, 1, 3, 2, pytest.approx((1 / 1014 + 1 / 1015 - 0.5) / 3))]


def test_breakout_ends_on_band_reentry_or_stays_open_at_last_bar(run):
    breakouts_df = run(
        "band_breakouts",
        raw_bars=make_bars_from_closes([10] * 20 + [20] + [10] * 20 + [0]),
    )
    assert values(breakouts_df, "s", "side", "BBandUp", "ended_s") == [
        (
            timestamp_at(20),
            "above",
            pytest.approx(10.5 + 2 * math.sqrt(5)),
            timestamp_at(21),
        ),
        (timestamp_at(41), "below", pytest.approx(9.5 + 2 * math.sqrt(5)), None),
    ]


def test_backtest_ignores_signal_on_last_bar(spark):
    round_trips_df = backtest.round_trips(
        make_df(spark, ZIGZAG_BARS[:9]), Periods(2, 3, 2)
    )
    assert [
        row[1:]
        for row in values(
            round_trips_df, "entry_s", "entry_price", "profit", "bars_held"
        )
    ] == [
        (10, 3, 1),
        (20, -5, 1),
        (10, None, None),
    ]


def test_drawdown_is_measured_from_peak_balance(run):
    bars = ZIGZAG_BARS + make_bars_from_closes([5], "IDLE")
    sweep_df = run(
        "macd_settings_sweep",
        raw_bars=bars,
        indicator_settings=SHORT_PERIOD_SETTINGS[:1],
    )
    assert values(
        sweep_df, "sym", "n_trades", "n_wins", "total_profit", "max_drawdown"
    ) == [
        ("AAA", 5, 4, 3 - 5 + 1 + 2 + 4, 5),
        ("IDLE", 0, 0, 0, 0),
    ]


def test_cross_week_trade_counts_in_past_profit_but_not_weekly_results(run):
    weekly_df = run(
        "macd_walk_forward",
        raw_bars=ZIGZAG_BARS,
        indicator_settings=SHORT_PERIOD_SETTINGS,
    )
    assert values(
        weekly_df, "week_start", "setting_id", "past_profit", "n_trades", "profit"
    ) == [
        (date(2024, 1, 8), 5, 0, 3, -5 + 1 + 2),
        (date(2024, 1, 15), 5, 3 - 5 + 1 + 2, 1, 4),
    ]


def test_screens_use_latest_bar_per_symbol(run):
    bars = [
        bar for sym in "KJIHGFEDCBA" for bar in make_bars_from_closes(range(1, 31), sym)
    ]
    bars += make_bars_from_closes(range(40, 20, -1), "DOWN") + make_bars_from_closes(
        [5] * 3, "NEW", first=59
    )
    trends_df = run("strongest_trends", raw_bars=bars)
    assert values(trends_df, "place", "sym", "s", "ADX") == [
        (rank, sym, timestamp_at(29), pytest.approx(100))
        for rank, sym in enumerate("ABCDEFGHIJ", 1)
    ]
    breadth_df = run("market_breadth")
    assert values(breadth_df, *breadth_df.columns) == [
        (timestamp_at(0), 13, 1, 11, 11),
        (timestamp_at(60), 1, 0, 0, 0),
    ]
    snapshot_df = run(
        "watchlist_snapshot", watchlists=[(1, "A"), (1, "A"), (1, "a"), (2, "DOWN")]
    )
    assert values(snapshot_df, "list_id", "sym", "c", "RSIOVERLINE") == [
        (1, "A", 30, 2),
        (1, "a", None, None),
        (2, "DOWN", 21, 1),
    ]


def test_stalled_prices_require_20_consecutive_equal_closes(run):
    stalls_df = run(
        "stalled_prices", raw_bars=make_bars_from_closes([4] * 19 + [5] * 20 + [6])
    )
    assert values(stalls_df, "start_s", "c", "n_bars", "ongoing") == [
        (timestamp_at(19), 5, 20, False)
    ]


def test_quality_report_assigns_each_row_to_one_category(run):
    valid, revised, flat = make_bars_from_closes([10, 11, 12])
    rows = [
        valid,
        valid,
        revised,
        revised._replace(c=11.5),
        flat._replace(h=12.0, l=12.0),
    ]
    rows += [
        valid._replace(o=math.nan),
        valid._replace(sym=None),
        valid._replace(s=None),
    ]
    close_above_high = valid._replace(s=timestamp_at(SECONDS_PER_DAY), c=11.01)
    zero_low = valid._replace(s=timestamp_at(SECONDS_PER_DAY + 1), l=0.0)
    report_df = run(
        "raw_quality_report",
        raw_bars=[*rows, close_above_high, close_above_high, zero_low],
    )
    assert values(report_df, *report_df.columns) == [
        (None, 1, 1, 0, 0, 0, 0),
        (date(2024, 1, 2), 7, 2, 3, 2, 1, 0),
        (date(2024, 1, 3), 3, 0, 2, 1, 0, 3),
    ]


def test_feed_is_compared_with_last_trade_per_second(run):
    trades = [(0.1, 90.0), (0.9, 100.0), (1.0, 50.0), (2.5, 70.0)]
    ticks = [
        (n, "AAA", timestamp_at(offset), price, timestamp_at(offset))
        for n, (offset, price) in enumerate(trades)
    ]
    bars = make_bars_from_closes([101, 50]) + make_bars_from_closes([60], first=9)
    (daily_row,) = run(
        "feed_tick_agreement", raw_bars=bars, trade_ticks=ticks
    ).collect()
    assert daily_row[:4] == ("AAA", date(2024, 1, 2), 3, 1)
    assert (daily_row.mean_gap_bp, daily_row.max_gap_bp) == pytest.approx((50, 100))


def test_minute_rsi_becomes_available_when_minute_ends(run):
    rising_bars = make_bars_from_closes(range(10, 24), step=60)
    boundary_bars = make_bars_from_closes(
        [23, 22], first=14 * 60 - 1
    ) + make_bars_from_closes([22, 99], first=15 * 60 - 1)
    rows = collect_records(
        run("multi_timeframe_rsi", raw_bars=rising_bars + boundary_bars)
    )
    gains = sum((13 / 14) ** lag for lag in range(1, 14))
    assert [row["rsi_1m"] for row in rows[:15]] == [None] * 15
    expected = [100, 100, 100 * gains / (gains + 1)]
    assert [row["rsi_1m"] for row in rows[15:]] == pytest.approx(expected)
    assert {row["rsi_5m"] for row in rows} == {None}


def test_end_of_day_indicators_are_computed_only_for_valid_settings(run):
    settings = [(1, 2, 3, 2, 2, 2, 3, 2, 1.0), (2, 2, 3, 1, 2, 2, 3, 2, 1.0)]
    bars = make_bars_from_closes([10, 16, 13])
    (row,) = collect_records(
        run("indicators_by_settings", raw_bars=bars, indicator_settings=settings)
    )
    assert (row["setting_id"], row["s"], row["ADX"]) == (1, timestamp_at(2), None)
    # The fast EMA is 10, 14, 13.333 and the slow EMA is 10, 13, 13. The true ranges are 7 and 4.
    expected = {"MACD": 0.333, "macd_signal": 0.444, "RSI": 50, "ATR": 5.5}
    expected["BBandUp"] = 14.5 + math.sqrt(4.5)
    assert {name: row[name] for name in expected} == pytest.approx(expected)
