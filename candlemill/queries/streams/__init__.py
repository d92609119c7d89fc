"""Streaming jobs driven by a replay of the recorded tables.

Each job is stopped after every replayed batch and restarted from its checkpoint.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candlemill import schemas
from candlemill.jobs.bar_tables import get_min_date
from candlemill.jobs.calc_build import build_with_bookmarks
from candlemill.jobs.settlement import settle
from candlemill.operators.daily import DAY_KEY
from candlemill.operators.selection import (
    filter_symbols,
    filter_new_rows,
    latest_timestamps,
)
from candlemill.plans.scan import STATE
from candlemill.sources.database import Database
from candlemill.sources.market_data import MarketData
from candlemill.sources.warehouse import Warehouse
from candlemill.streaming import indicators, monitors, ticks
from candlemill.streaming.replay import Replay
from candlemill.streaming.rollover import DayLog
from candlemill.streaming.sinks import Schedule


def trading_day_rollover(spark: SparkSession, folder: str) -> DataFrame:
    """Log the current day's polled bars, roll completed days into history and return the report."""
    data, warehouse, schedule = _set_up_stream(spark, folder, "rollover")
    day_log = DayLog.of(warehouse)
    day_log.begin_with(data.raw_bars())
    _replay_polls(data).play(lambda bars: day_log.start(bars, schedule))
    return day_log.report()


def stream_warmup(spark: SparkSession, folder: str) -> DataFrame:
    """Buffer each symbol's bars until 29 have arrived, and return the emitted bars."""
    data, warehouse, schedule = _set_up_stream(spark, folder, "warmup")
    sink = warehouse.bars("released", schemas.RELEASED_BAR_SCHEMA)
    _replay_polls(data).play(
        lambda bars: indicators.start_warmup_gate(bars, sink, schedule)
    )
    return sink.read()


def stream_indicators(spark: SparkSession, folder: str) -> DataFrame:
    """Update indicators incrementally, matching the batch results, and return the calc table."""
    data, warehouse, schedule = _set_up_stream(spark, folder, "indicators")
    _replay_polls(data).play(
        lambda bars: indicators.start_continuous(bars, warehouse.calc, schedule)
    )
    return warehouse.calc.read()


def stream_indicators_by_poll(spark: SparkSession, folder: str) -> DataFrame:
    """Update indicators, restarting the averages on each poll, and return the calc table."""
    data, warehouse, schedule = _set_up_stream(spark, folder, "by-poll")
    _replay_polls(data).play(
        lambda bars: indicators.start_live_rule(bars, warehouse.calc, schedule)
    )
    return warehouse.calc.read()


def stream_resume_from_history(spark: SparkSession, folder: str) -> DataFrame:
    """Resume from stored history, skipping warm-up for known symbols, and return the new rows."""
    data, warehouse, schedule = _set_up_stream(spark, folder, "resume")
    calc_table = warehouse.calc
    checkpoints = warehouse.bookmarks
    build_with_bookmarks(data.raw_bars(), calc_table, checkpoints)
    high_water_marks = latest_timestamps(checkpoints.read())
    _replay_polls(data).play(
        lambda bars: indicators.start_continuous(
            bars, calc_table, schedule, bookmarks=checkpoints
        )
    )
    return filter_new_rows(
        calc_table.read(get_min_date(data.new_bars())), high_water_marks
    )


def stream_rsi_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Emit and return an alert per watchlist whenever a symbol becomes oversold or overbought."""
    data, warehouse, schedule = _set_up_stream(spark, folder, "alerts")
    sink = warehouse.table("alerts", schemas.ALERT_SCHEMA)
    watchlists = data.watchlists()
    _replay_polls(data).play(
        lambda bars: indicators.start_rsi_alerts(bars, watchlists, sink, schedule)
    )
    return sink.read()


def stream_daily_open_close(spark: SparkSession, folder: str) -> DataFrame:
    """Track each symbol's daily open and latest close, and return the summary table."""
    data, warehouse, schedule = _set_up_stream(spark, folder, "daily-summary")
    sink = warehouse.table(
        "days", schemas.DAILY_SUMMARY_SCHEMA, DAY_KEY, time="first_s"
    )
    _replay_polls(data).play(
        lambda bars: monitors.start_daily_summary(bars, sink, schedule)
    )
    return monitors.read_daily_summary(sink)


def stream_silent_symbols(spark: SparkSession, folder: str) -> DataFrame:
    """Return periods of over five minutes with no bars for a symbol, and when its bars resumed."""
    data, warehouse, schedule = _set_up_stream(spark, folder, "silences")
    sink = warehouse.table("silences", schemas.INACTIVITY_SCHEMA, time="last_heard")
    _replay_polls(data).play(
        lambda bars: monitors.start_silence_watch(bars, sink, schedule)
    )
    return monitors.read_inactivity_periods(sink)


def stream_ohlc_bars(spark: SparkSession, folder: str) -> DataFrame:
    """Return one-second bars aggregated from streaming trades with a one-minute watermark."""
    data, warehouse, schedule = _set_up_stream(spark, folder, "tick-bars")
    bars_path = warehouse.path("raw")
    _replay_trades(data).play(
        lambda trades: ticks.start_bar_builder(trades, bars_path, schedule)
    )
    return ticks.read_stored_bars(spark, bars_path)


def stream_ticks_to_indicators(spark: SparkSession, folder: str) -> DataFrame:
    """Stream trades into a raw bar table, compute indicators from it and return the calc table."""
    data, warehouse, schedule = _set_up_stream(spark, folder, "tick-indicators")
    replay = _replay_trades(data)
    bars_path = warehouse.path("raw")
    for _ in replay.deliveries():
        ticks.start_bar_builder(
            replay.stream, bars_path, schedule.part("bars")
        ).awaitTermination()
        ticks.start_bar_consumer(
            bars_path, warehouse.calc, schedule.part("calc")
        ).awaitTermination()
    return warehouse.calc.read()


def _set_up_stream(
    spark: SparkSession, folder: str, name: str
) -> tuple[MarketData, Warehouse, Schedule]:
    data = MarketData(spark, folder)
    warehouse = data.new_warehouse(name)
    return data, warehouse, Schedule(warehouse.path("progress"))


def _replay_frames(data: MarketData, grouping_seconds: int = 0) -> Replay:
    return Replay(data.feed_frames(), "received_at", grouping_seconds, spread=True)


def _replay_polls(data: MarketData) -> Replay:
    return Replay(data.new_bars(), "polled_at")


def _replay_trades(data: MarketData) -> Replay:
    """Replay recorded trades, then a heartbeat that flushes all bars, even future-dated ones."""
    trades = data.trade_ticks()
    heartbeat = ticks.build_closing_heartbeat(
        trades, after=F.greatest("ts", "received_at")
    )
    return Replay(trades.union(heartbeat), "received_at")
