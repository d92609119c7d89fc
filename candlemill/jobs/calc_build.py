"""Jobs that build a calc table from historical data."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlemill.jobs.daily_bookmarks import forget
from candlemill.operators.cleaning import incomplete_bars
from candlemill.operators.continuation import (
    history_rows,
    pick_bookmarks,
    pick_daily_bookmarks,
    scan_history,
)
from candlemill.operators.frames import feed_bars, feed_rejects, parse_frames
from candlemill.operators.indicators import attach_indicators, calc_rows
from candlemill.operators.runs import calc_rows_per_run
from candlemill.operators.selection import latest_bars_per_symbol
from candlemill.periods import DEFAULT_PERIODS, Periods
from candlemill.plans.overlap import meanwhile
from candlemill.plans.scratch import cached, materialize
from candlemill.plans.timeline import Timeline
from candlemill.sources.tables import Store, Table


def build_calc_table(
    raw_df: DataFrame,
    calc: Table,
    quarantine: Table,
    periods: Periods = DEFAULT_PERIODS,
) -> None:
    """Compute all indicators over all raw bars, and quarantine incomplete bars."""
    with meanwhile(raw_df.sparkSession, quarantine.replace, incomplete_bars(raw_df)):
        write_calc_rows(raw_df, calc, periods)


def write_calc_rows(
    raw_df: DataFrame, calc: Table, periods: Periods = DEFAULT_PERIODS
) -> None:
    """Overwrite the calc table from raw bars, computing each row in the task that writes it."""
    calc.replace(
        calc_rows(raw_df, periods, arrange=calc.arrangement(raw_df)), arranged=True
    )


def build_bookmarks(
    raw_df: DataFrame, bookmarks: Table, periods: Periods = DEFAULT_PERIODS
) -> None:
    """Save each series' state after the raw bars, so updates and streams can resume from it."""
    bookmarks.replace(pick_bookmarks(scan_history(raw_df, periods), periods))


def build_with_bookmarks(
    raw_df: DataFrame,
    calc: Table,
    bookmarks: Table,
    periods: Periods = DEFAULT_PERIODS,
    daily: Table | None = None,
) -> None:
    """Overwrite the calc table, its bookmarks and any `daily` bookmarks from a single scan."""
    scanned_df = materialize(scan_history(raw_df, periods))
    if daily:
        forget(daily)
    calc.replace(
        history_rows(scanned_df, calc.arrangement(raw_df), periods), arranged=True
    )
    bookmarks.replace(pick_bookmarks(scanned_df, periods))
    if daily:
        daily.replace(pick_daily_bookmarks(scanned_df, periods), arranged=True)


def ensure_bookmarks(
    calc: Store, bookmarks: Table, periods: Periods = DEFAULT_PERIODS
) -> None:
    """Initialize the bookmarks from the calc table if they do not exist yet."""
    if bookmarks.is_new():
        calc_df = calc.read()
        if calc_df.isEmpty():
            bookmarks.replace(bookmarks.read())
        else:
            build_bookmarks(calc_df, bookmarks, periods)


def bootstrap_calc_table(
    raw_df: DataFrame, calc: Table, n_bars: int, periods: Periods = DEFAULT_PERIODS
) -> None:
    """Bootstrap symbols with no calc rows from their latest `n_bars` bars, if these cover warm-up."""
    existing_symbols_df = calc.read().select("sym").distinct()
    latest_df = materialize(
        latest_bars_per_symbol(raw_df, n_bars).join(existing_symbols_df, "sym", "anti")
    )
    series = attach_indicators(
        Timeline.of(latest_df, reach=periods.warmup), periods=periods
    )
    bar_count = F.col("i") + F.col("recency")
    calc.append(series.rows.where(bar_count >= periods.warmup))


def backfill_from_frames(
    frames_df: DataFrame,
    raw: Table,
    calc: Table,
    quarantine: Table,
    periods: Periods = DEFAULT_PERIODS,
) -> None:
    """Rebuild the raw and calc tables from frames. Unlike the live jobs, this includes late bars."""
    with cached(parse_frames(frames_df)) as parsed_df:
        raw.replace(feed_bars(parsed_df))
        quarantine.replace(feed_rejects(parsed_df))
    write_calc_rows(raw.read(), calc, periods)


def append_logger_runs(
    frames_df: DataFrame,
    connections_df: DataFrame,
    calc: Table,
    periods: Periods = DEFAULT_PERIODS,
) -> None:
    """Append the calc rows of every logger run that is not in the table yet."""
    pending_df = connections_df.join(
        calc.read().select("conn_id").distinct(), "conn_id", "anti"
    )
    calc.append(calc_rows_per_run(parse_frames(frames_df), pending_df, periods))
