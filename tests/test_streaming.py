"""Tests for streaming jobs, which are stopped and restarted after each delivery of input."""

import os
from itertools import pairwise

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from candlemill import schemas
from candlemill.jobs.calc_build import build_bookmarks
from candlemill.operators.daily import DAY_KEY
from candlemill.plans import scan
from candlemill.plans.segments import SEGMENT, SEGMENT_ROWS_SETTING
from candlemill.sources.inbox import parquet_stream
from candlemill.sources.tables import Table
from candlemill.streaming import indicators, monitors, ticks
from candlemill.streaming.admission import SLICE_ROWS_SETTING
from candlemill.streaming.replay import DELIVERY_ROWS_SETTING, Replay
from candlemill.streaming.rollover import DayLog
from candlemill.streaming.sinks import STATE_PARTITIONS_SETTING, Schedule
from tests import by_hand
from tests.comparing import assert_same_rows
from tests.failures import dying_after
from tests.samples import (
    to_arrow_table,
    timestamp_at,
    make_df,
    make_bars_from_closes,
    make_random_walk,
    collect_records,
)

SECONDS_PER_DAY = 86_400


class FileSource:
    """A landing directory for test files, with a checkpoint for the job that reads it."""

    def __init__(self, warehouse, schema):
        self.folder = warehouse.path("inbox")
        self.schema = schema
        self.stream = parquet_stream(warehouse.spark, self.folder, schema)
        self.schedule = Schedule(warehouse.path("progress"))

    def land(self, rows):
        path = f"{self.folder}/{len(os.listdir(self.folder))}.parquet"
        pq.write_table(to_arrow_table(rows, self.schema), path)

    def deliver(self, rows, start_query, *args, **kwargs):
        self.land(rows)
        start_query(self.stream, *args, self.schedule, **kwargs).awaitTermination()


@pytest.fixture(autouse=True)
def few_state_partitions(configure):
    configure({STATE_PARTITIONS_SETTING: "2"})


@pytest.fixture
def polls(warehouse):
    return FileSource(warehouse, schemas.POLLED_BAR_SCHEMA)


@pytest.fixture
def frames(warehouse):
    return FileSource(warehouse, schemas.FRAME_SCHEMA)


def make_poll_rows(poll_second, bars):
    return [(timestamp_at(poll_second), *bar) for bar in bars]


def reference_polled_calc_rows(bars, end_offsets):
    """Return the expected live-rule calc rows for a series polled up to each of `end_offsets`."""
    rows = by_hand.compute_indicators(bars[: end_offsets[0]])
    for start, end in pairwise(end_offsets):
        rows += by_hand.compute_live_calc_rows(bars[:start], bars[start:end])
    return rows


def test_buffered_bars_survive_restart_and_late_bars_are_dropped(polls, warehouse):
    bars = make_random_walk(60)
    short_series = make_random_walk(28, "SHORT")
    calc_table = warehouse.calc
    polls.deliver(
        make_poll_rows(1, bars[:28] + short_series),
        indicators.start_continuous,
        calc_table,
    )
    assert calc_table.read().isEmpty()
    lower_duplicate = bars[28]._replace(o=0.0)
    invalid_bar = bars[59]._replace(h=None)
    polls.deliver(
        make_poll_rows(2, [lower_duplicate, bars[28], invalid_bar]),
        indicators.start_continuous,
        calc_table,
    )
    assert calc_table.read().count() == 29
    late_bars = [bars[30], bars[39]._replace(o=99.0)]
    rows = make_poll_rows(4, late_bars + bars[40:]) + make_poll_rows(
        3, [*bars[31:40], bars[29]]
    )
    polls.deliver(rows, indicators.start_continuous, calc_table)
    assert_same_rows(calc_table.read(), by_hand.build_calc_table(bars[:30] + bars[31:]))


def test_written_but_uncommitted_batch_is_not_duplicated(polls, warehouse):
    bars = make_random_walk(50)
    with dying_after(Table, "append"):
        polls.deliver(
            make_poll_rows(1, bars[:40]), indicators.start_continuous, warehouse.calc
        )
    polls.deliver(
        make_poll_rows(2, bars[40:]), indicators.start_continuous, warehouse.calc
    )
    assert_same_rows(warehouse.calc.read(), by_hand.build_calc_table(bars))


def test_stream_resumes_from_bookmarks(spark, polls, warehouse):
    history_lengths = {"WARM": 40, "IDLE": 35, "EDGE": 28, "COLD": 5, "NEW": 0}
    series = {sym: make_random_walk(50, sym) for sym in history_lengths}
    history = [bar for sym, n in history_lengths.items() for bar in series[sym][:n]]
    build_bookmarks(make_df(spark, history), warehouse.bookmarks)
    first_poll = series["WARM"][30:45] + series["COLD"][:10]
    for poll_second, bars in enumerate([first_poll, sum(series.values(), [])]):
        polls.deliver(
            make_poll_rows(poll_second, bars),
            indicators.start_continuous,
            warehouse.calc,
            bookmarks=warehouse.bookmarks,
        )
    expected = [
        row
        for sym, n in history_lengths.items()
        for row in by_hand.compute_indicators(series[sym])[n:]
    ]
    assert_same_rows(
        warehouse.calc.read(), to_arrow_table(expected, schemas.CALC_SCHEMA)
    )


def test_live_rule_finds_lookback_rows_regardless_of_age(polls, warehouse):
    bars = make_random_walk(150, step=10 * SECONDS_PER_DAY)
    warmup_rows = make_poll_rows(1, bars[:20]) + make_poll_rows(2, bars[20:100])
    for rows in (
        warmup_rows,
        make_poll_rows(3, bars[100:103]) + make_poll_rows(4, bars),
    ):
        polls.deliver(rows, indicators.start_live_rule, warehouse.calc)
    expected = by_hand.compute_indicators(bars[:100])
    expected += by_hand.compute_live_calc_rows(bars[:100], bars[100:103])
    expected += by_hand.compute_live_calc_rows(bars[:103], bars[103:])
    assert_same_rows(
        warehouse.calc.read(), to_arrow_table(expected, schemas.CALC_SCHEMA)
    )


def test_hot_symbol_is_split_across_tasks_and_can_switch_execution_path(
    polls, warehouse, configure, monkeypatch
):
    configure({SEGMENT_ROWS_SETTING: "5000"})
    hot = make_random_walk(42_000, "HOT", step=1)
    cold = make_random_walk(60, "COLD", step=1)
    original_fn, segments = scan._behind_starts, []

    def record_segments(*args):
        df = original_fn(*args)
        segments[:] = (
            df.groupBy(F.spark_partition_id(), "sym", SEGMENT).count().collect()
        )
        return df

    monkeypatch.setattr(scan, "_behind_starts", record_segments)
    backlog = make_poll_rows(2, hot[20:41_990] + cold[20:40]) + make_poll_rows(
        3, [hot[500]._replace(c=1.0)]
    )
    for rows in (
        make_poll_rows(1, hot[:20] + cold[:20]),
        backlog,
        make_poll_rows(4, hot[41_980:] + cold),
    ):
        polls.deliver(rows, indicators.start_continuous, warehouse.calc)
    partition_ids, symbols, _, segment_sizes = map(set, zip(*segments))
    assert (
        len(partition_ids) >= 4 and symbols == {"HOT"} and max(segment_sizes) <= 10_000
    )
    assert_same_rows(warehouse.calc.read(), by_hand.build_calc_table(hot + cold))


def test_live_rule_matches_reference_for_hot_and_cold_symbols(
    polls, warehouse, configure
):
    configure({SEGMENT_ROWS_SETTING: "70"})
    hot = make_random_walk(300, "HOT")
    cold = make_random_walk(45, "COLD")
    end_offsets = [
        (20, 20),
        (40, 31),
        (45, 33),
        (130, 34),
        (135, 36),
        (295, 40),
        (300, 45),
    ]
    rows = [
        make_poll_rows(n, hot[:hot_end][-170:] + cold[:cold_end][-20:])
        for n, (hot_end, cold_end) in enumerate(end_offsets)
    ]
    for batch in (
        sum(rows[:4], []),
        rows[4] + rows[5],
        make_poll_rows(9, hot[295:] + cold[40:]),
    ):
        polls.deliver(batch, indicators.start_live_rule, warehouse.calc)
    hot_offsets, cold_offsets = zip(*end_offsets[1:])
    expected = reference_polled_calc_rows(
        hot, hot_offsets
    ) + reference_polled_calc_rows(cold, cold_offsets)
    assert_same_rows(
        warehouse.calc.read(), to_arrow_table(expected, schemas.CALC_SCHEMA)
    )


def test_warmup_releases_symbol_when_29th_bar_arrives(polls, warehouse, at_both_scales):
    bars = make_random_walk(100)
    released_table = warehouse.bars("released", schemas.RELEASED_BAR_SCHEMA)
    later_polls = (
        make_poll_rows(2, bars[10:28])
        + make_poll_rows(3, bars[28:30])
        + make_poll_rows(4, bars[30:] + make_random_walk(28, "B"))
    )
    for rows in (make_poll_rows(1, bars[:10]), later_polls):
        polls.deliver(rows, indicators.start_warmup_gate, released_table)
    expected = [
        (*bar, i, timestamp_at(3 if i < 30 else 4)) for i, bar in enumerate(bars)
    ]
    assert_same_rows(
        released_table.read(), to_arrow_table(expected, schemas.RELEASED_BAR_SCHEMA)
    )


def test_daily_rollover_writes_history_exactly_once_despite_failures(
    spark, polls, warehouse
):
    day_log, (historical_bar, late_bar) = DayLog.of(warehouse), make_bars_from_closes(
        [5, 6], first=-SECONDS_PER_DAY
    )
    first, second, third = make_bars_from_closes([1, 2, 3], step=SECONDS_PER_DAY)
    higher_duplicate = first._replace(c=7.0)
    highest_duplicate = first._replace(c=8.0)
    for _ in range(2):
        day_log.begin_with(
            make_df(
                spark, [historical_bar, historical_bar, historical_bar._replace(o=None)]
            )
        )
    polls.deliver(
        make_poll_rows(
            0, [first, first, historical_bar._replace(c=1.0), first._replace(h=None)]
        ),
        day_log.start,
    )
    assert (day_log.current.read().count(), day_log.history.read().count()) == (3, 1)

    polls.land(
        make_poll_rows(1, [higher_duplicate, late_bar])
        + make_poll_rows(SECONDS_PER_DAY, [second, highest_duplicate, higher_duplicate])
    )
    polls.land(make_poll_rows(2 * SECONDS_PER_DAY, [third._replace(sym=None)]))
    for method_name, n_calls in (("append", 3), ("upsert", 1), ("drop_days", 1)):
        with dying_after(Table, method_name, n_calls):
            day_log.start(polls.stream, polls.schedule).awaitTermination()
    polls.deliver(make_poll_rows(2 * SECONDS_PER_DAY, [third]), day_log.start)

    days = [timestamp_at(n * SECONDS_PER_DAY).date() for n in (0, 1, 2, -1)]
    assert [
        tuple(row.values())
        for row in collect_records(day_log.report(), "log_date", "trade_date")
    ] == [
        (days[0], days[-1], 2, 1, 0, 2),
        (days[0], days[0], 3, 1, 0, 1),
        (days[1], days[0], 2, 0, 1, 1),
        (days[1], days[1], 1, 1, 0, 1),
        (days[2], days[2], 1, None, None, None),
    ]
    assert_same_rows(
        day_log.history.read(),
        to_arrow_table([historical_bar, late_bar, highest_duplicate, second]),
    )
    assert (day_log.current.read().count(), day_log.quarantine.read().count()) == (1, 3)


def test_alert_fires_on_zone_entry_and_is_not_repeated_after_restart(
    spark, polls, warehouse
):
    bars = make_bars_from_closes([100, 101] * 15 + [120, 130, 10])
    watchlists_df = make_df(
        spark,
        [(1, "AAA"), (1, "AAA"), (2, "AAA"), (3, "aaa")],
        schemas.WATCHLIST_SCHEMA,
    )
    alerts_table = warehouse.table("alerts", schemas.ALERT_SCHEMA)
    for poll_second, poll_bars in enumerate([bars[:31], bars[31:]]):
        polls.deliver(
            make_poll_rows(poll_second, poll_bars),
            indicators.start_rsi_alerts,
            watchlists_df,
            alerts_table,
        )
    rows = collect_records(alerts_table.read(), "s", "list_id")
    actual = [(row["c"], row["list_id"], row["zone"]) for row in rows]
    assert actual == [(120, 1, 2), (120, 2, 2), (10, 1, 1), (10, 2, 1)]


def test_arbitrarily_late_bar_updates_daily_summary(polls, warehouse):
    summary_table = warehouse.table(
        "days", schemas.DAILY_SUMMARY_SCHEMA, DAY_KEY, time="first_s"
    )
    first, middle, last = make_bars_from_closes([1, 2, 3])
    later_bars = make_bars_from_closes([9], step=90 * SECONDS_PER_DAY, first=1)
    for bars in ([middle, last, *later_bars], [first, last._replace(o=0.0, c=8.0)]):
        polls.deliver(
            make_poll_rows(0, bars), monitors.start_daily_summary, summary_table
        )
    summary = collect_records(monitors.read_daily_summary(summary_table), "trade_date")
    assert [(row["open"], row["close"]) for row in summary] == [(1, 3), (9, 9)]


def test_inactivity_is_reported_before_symbol_resumes(polls, warehouse):
    inactivity_table = warehouse.table(
        "silences", schemas.INACTIVITY_SCHEMA, time="last_heard"
    )

    def process_polls(*events):
        rows = [
            {"polled_at": timestamp_at(poll_second), "sym": sym}
            for poll_second, sym in events
        ]
        polls.deliver(rows, monitors.start_silence_watch, inactivity_table)
        return [
            list(row.values())
            for row in collect_records(
                monitors.read_inactivity_periods(inactivity_table), "sym"
            )
        ]

    assert process_polls((0, "A"), (1, "B"), (300, None)) == []
    assert process_polls((301, None)) == [["A", timestamp_at(0), None]]
    assert process_polls((400, "A"), (700, "A")) == [
        ["A", timestamp_at(0), timestamp_at(400)],
        ["B", timestamp_at(1), None],
    ]


def test_tick_bars_wait_for_on_time_trades(spark, warehouse):
    source = FileSource(warehouse, schemas.TICK_SCHEMA)
    bars_dir = warehouse.path("bars")

    def process_trades(*trades):
        rows = [
            (n, "AAA", timestamp_at(ts), float(n), timestamp_at(received))
            for n, ts, received in trades
        ]
        source.deliver(rows, ticks.start_bar_builder, bars_dir)
        return [
            (bar["s"], bar["n_ticks"])
            for bar in collect_records(ticks.read_stored_bars(spark, bars_dir))
        ]

    future_dated = (2, 9000, 1)
    assert process_trades((1, 0.5, 1), (1, 0.5, 1), future_dated, (3, 59, 60)) == []
    on_time = (4, 0.2, 60.2)
    too_late = (5, 0.3, 60.301)
    assert process_trades(on_time, too_late, (6, 100, 100)) == [(timestamp_at(0), 2)]
    source.land(
        ticks.build_closing_heartbeat(spark.read.parquet(source.folder))
        .toArrow()
        .to_pylist()
    )
    assert process_trades() == [
        (timestamp_at(0), 2),
        (timestamp_at(59), 1),
        (timestamp_at(100), 1),
    ]
    assert process_trades((7, 9100, 9100))[3:] == [(timestamp_at(9000), 1)]


def test_trades_after_session_close_reach_bar_and_calc_tables(spark, warehouse):
    source = FileSource(warehouse, schemas.TICK_SCHEMA)
    bars_dir = warehouse.path("bars")
    sessions = [
        make_bars_from_closes(range(1, 21), spread=0.0, first=offset)
        for offset in (0, SECONDS_PER_DAY)
    ]
    for bars in sessions:
        trades = [
            (int(bar.s.timestamp()), bar.sym, bar.s, bar.c, bar.s) for bar in bars
        ]
        heartbeat_df = ticks.build_closing_heartbeat(
            make_df(spark, trades, schemas.TICK_SCHEMA)
        )
        source.deliver(
            trades + heartbeat_df.toArrow().to_pylist(),
            ticks.start_bar_builder,
            bars_dir,
        )
        consumer_schedule = Schedule(warehouse.path("following"))
        ticks.start_bar_consumer(
            bars_dir, warehouse.calc, consumer_schedule
        ).awaitTermination()
    assert_same_rows(
        ticks.read_stored_bars(spark, bars_dir).drop("n_ticks"),
        to_arrow_table(sum(sessions, [])),
    )
    assert_same_rows(warehouse.calc.read(), by_hand.build_calc_table(sum(sessions, [])))


def test_bar_backlog_is_processed_in_bounded_slices(spark, warehouse, configure):
    configure({SLICE_ROWS_SETTING: "100"})
    source = FileSource(warehouse, schemas.TICK_SCHEMA)
    bars_dir = warehouse.path("bars")
    closes = [bar.c for bar in make_random_walk(240)]
    bars = make_bars_from_closes(closes, "A", 20, spread=0.0) + make_bars_from_closes(
        closes[:80], "B", 60, spread=0.0
    )
    trades = [(n, bar.sym, bar.s, bar.c, bar.s) for n, bar in enumerate(bars)]
    heartbeat_df = ticks.build_closing_heartbeat(
        make_df(spark, trades, schemas.TICK_SCHEMA)
    )
    source.deliver(
        trades + heartbeat_df.toArrow().to_pylist(), ticks.start_bar_builder, bars_dir
    )

    consumer_schedule = Schedule(warehouse.path("following"))
    with dying_after(Table, "append", calls=2):
        ticks.start_bar_consumer(
            bars_dir, warehouse.calc, consumer_schedule
        ).awaitTermination()
    assert warehouse.calc.read().count() == 200
    ticks.start_bar_consumer(
        bars_dir, warehouse.calc, consumer_schedule
    ).awaitTermination()
    rows_per_load = (
        spark.table(warehouse.calc.name).groupBy("load_id").count().collect()
    )
    assert [n for _, n in sorted(rows_per_load)] == [75, 125, 100, 20]
    assert_same_rows(warehouse.calc.read(), by_hand.build_calc_table(bars))


def test_replay_preserves_arrival_order_and_never_splits_a_poll(
    spark, warehouse, configure
):
    configure({DELIVERY_ROWS_SETTING: "25"})
    rows = [
        row
        for poll_second in range(20)
        for row in make_poll_rows(poll_second, make_bars_from_closes(range(5)))
    ]
    batches = []

    def record_batch(batch_df, _):
        batches.append(
            [row["polled_at"] for row in collect_records(batch_df, "polled_at")]
        )

    schedule = Schedule(warehouse.path("progress"))
    replay = Replay(make_df(spark, rows[::-1], schemas.POLLED_BAR_SCHEMA), "polled_at")
    replay.play(
        lambda stream: schedule.start(stream.writeStream.foreachBatch(record_batch))
    )
    assert sum(batches, []) == [row[0] for row in rows]
    assert len(batches) == 4 and all(len(batch) % 5 == 0 for batch in batches)
