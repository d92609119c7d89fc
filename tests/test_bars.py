"""Edge case tests for building, aggregating and looking up bars."""

from datetime import UTC, date, datetime

import pytest

from candlemill import schemas
from candlemill.operators import bars, daily, quality, selection
from tests import by_hand
from tests.samples import (
    NAN,
    Bar,
    timestamp_at,
    make_df,
    make_bars_from_closes,
    make_dirty_bars,
    make_random_walk,
    collect_records,
)


def test_ticks_are_deduplicated_and_timestamp_ties_are_broken_by_id(spark):
    trades = [
        (2, 0.5, 7.0),
        (1, 0.5, 5.0),
        (3, 0.999, 0.0),
        (3, 0.999, 0.0),
        (4, 0.7, NAN),
    ]
    rows = [
        (tick_id, "AAA", timestamp_at(second), price, timestamp_at(5))
        for tick_id, second, price in trades
    ]
    rows += [
        (5, None, timestamp_at(0), 1.0, timestamp_at(5)),
        (6, "AAA", None, 1.0, timestamp_at(5)),
    ]
    ticks_df = make_df(spark, rows, schemas.TICK_SCHEMA)
    expected = Bar(timestamp_at(0), 5, 7, 0, 0, "AAA")._asdict()
    assert collect_records(bars.bars_from_ticks(ticks_df)) == [expected]
    assert collect_records(bars.counted_bars_from_ticks(ticks_df)) == [
        expected | {"n_ticks": 3}
    ]


def test_exchange_phases_follow_daylight_saving(spark):
    times = [
        (8, 14, 29),
        (8, 14, 30),
        (8, 21, 0),
        (9, 0, 30),
        (11, 13, 30),
        (11, 19, 59),
    ]
    rows = [
        Bar(datetime(2024, 3, *time, tzinfo=UTC), 1.0, 1.0, 1.0, 1.0, "A")
        for time in times
    ]
    sessions = collect_records(
        bars.session_bars(make_df(spark, rows)), "trade_date", "phase"
    )
    assert [
        (row["trade_date"].day, row["phase"], row["n_bars"]) for row in sessions
    ] == [
        (8, "post", 2),
        (8, "pre", 1),
        (8, "regular", 1),
        (11, "regular", 2),
    ]


def test_resample_forward_fills_intraday_but_not_overnight(spark):
    rows = make_bars_from_closes([10, 20], step=900) + make_bars_from_closes(
        [30], step=86_400, first=1
    )
    resampled = collect_records(
        bars.resample_and_forward_fill(make_df(spark, rows), 300)
    )
    assert [row["h"] for row in resampled] == [11, 10, 10, 21, 31]
    assert [row["n_bars"] for row in resampled] == [1, 0, 0, 1, 1]


def test_resample_widths_must_be_multiples_of_smallest(spark):
    with pytest.raises(ValueError, match="multiple"):
        bars.resample_to_widths(make_df(spark, []), [60, 90])


def test_lookup_requires_strict_iso_dates(spark):
    date_strings = [
        "2024-01-02",
        "2024-01-03",
        " 2024-01-02",
        "2024-01-02\n",
        "2024-1-2",
        "2024-02-30",
    ]
    date_strings += ["0000-01-01", "2024-01-02T00", "", None]
    requests = [(n, "AAA", text) for n, text in enumerate(date_strings)] + [
        (99, None, date_strings[0])
    ]
    first, last = make_bars_from_closes([10, 20])
    raw_df = make_df(
        spark, [first, first._replace(o=11.0), last, last._replace(o=19.0, c=99.0)]
    )
    requests_df = make_df(spark, requests, schemas.REQUEST_SCHEMA)
    responses = collect_records(
        daily.answer_requests(requests_df, raw_df), "request_id"
    )
    assert [row["status"] for row in responses] == ["ok", "not_found"] + ["invalid"] * 9
    assert list(responses[0].values()) == [0, "AAA", date(2024, 1, 2), 11, 20, "ok"]


def test_reports_only_intraday_gaps_over_one_minute(spark):
    offsets = [0, 59, 119, 179.001, 86_400]
    raw_df = make_df(
        spark,
        [Bar(timestamp_at(second), 1.0, 1.0, 1.0, 1.0, "A") for second in offsets],
    )
    (gap,) = collect_records(quality.intraday_gaps(raw_df), "last_s")
    assert (gap["last_s"], gap["gap_seconds"]) == (timestamp_at(119), 60.001)


def test_calc_coverage_classifies_every_bar(spark):
    rows = make_bars_from_closes(range(10, 17))
    calc_df = make_df(spark, [rows[0], rows[1], rows[3], rows[4]])
    raw_df = make_df(
        spark, [*rows[1:], rows[1], rows[3]._replace(o=99.0), rows[4]._replace(o=0.0)]
    )
    (report,) = collect_records(quality.calc_coverage(calc_df, raw_df), "sym")
    assert list(report.values()) == ["AAA", 2, 2, 1, 1, 1, rows[2].s]


def test_bar_counts_are_exact_for_dense_sparse_and_subsecond_series(spark):
    rows = make_dirty_bars() + make_random_walk(500, "DENSE", step=0.25)
    counts = {
        row.sym: row.n_bars
        for row in selection.count_bars(make_df(spark, rows)).collect()
    }
    assert counts == {
        sym: len(symbol_bars) for sym, symbol_bars in by_hand.clean_series(rows).items()
    }


def test_latest_bars_per_symbol_ignores_duplicates(spark, at_both_scales):
    rows = make_dirty_bars() + make_random_walk(3000, "SAME-BIT", step=64)
    rows += make_bars_from_closes([1], "BUSY", step=30 * 86_400, first=1) * 100
    latest = collect_records(
        selection.latest_bars_per_symbol(make_df(spark, rows), 40).drop("recency")
    )
    series = sorted(by_hand.clean_series(rows).items())
    assert [Bar(**row) for row in latest] == [
        bar for _, symbol_bars in series for bar in symbol_bars[-40:]
    ]


def test_watchlist_readiness_depends_on_symbol_with_fewest_bars(spark):
    entries = [
        (1, "BUSY"),
        (1, "BUSY "),
        (1, "BUSY"),
        (2, "BUSY"),
        (2, ""),
        (3, "b"),
        (3, "a"),
    ]
    watchlists_df = make_df(
        spark, [*entries, (1, None), (4, None)], schemas.WATCHLIST_SCHEMA
    )
    result = collect_records(
        selection.watchlist_readiness(watchlists_df, make_df(spark, make_dirty_bars())),
        "list_id",
    )
    assert [list(row.values()) for row in result] == [
        [1, 2, 29, "BUSY ", True],
        [2, 2, 28, "", False],
        [3, 2, 0, "a", False],
        [4, 0, None, None, False],
    ]
