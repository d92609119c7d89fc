"""Streaming queries that compute calc rows and alerts from bars."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from candlemill.operators.families import NEUTRAL, PreviousRsi, Rsi
from candlemill.operators.live_rule import PollClock
from candlemill.operators.one_pass import LiveSeries
from candlemill.operators.selection import watchlist_entries
from candlemill.periods import DEFAULT_PERIODS, Periods
from candlemill.plans.lookup import Lookup
from candlemill.sources.tables import Store, Table
from candlemill.streaming.series import Follower
from candlemill.streaming.sinks import Schedule, store_batches


def start_warmup_gate(
    bars: DataFrame,
    released: Table,
    schedule: Schedule,
    periods: Periods = DEFAULT_PERIODS,
) -> StreamingQuery:
    """Write each symbol's accepted bars once it has enough to warm up the indicators."""
    series = LiveSeries(families=(), periods=periods)
    processor = Follower(released, schedule.bookmarks(bars.sparkSession), series)
    return store_batches(bars, processor.advance, schedule)


def start_continuous(
    bars: DataFrame,
    calc: Store,
    schedule: Schedule,
    periods: Periods = DEFAULT_PERIODS,
    bookmarks: Table | None = None,
) -> StreamingQuery:
    """Append calc rows that match a batch calculation, regardless of micro-batch boundaries.

    With `bookmarks`, existing series resume from their checkpoints instead of warming up again. The
    stream updates those checkpoints, so a later load resumes where the stream left off.
    """
    bookmarks = bookmarks or schedule.bookmarks(bars.sparkSession)
    processor = Follower(calc, bookmarks, LiveSeries(periods=periods))
    return store_batches(bars, processor.advance, schedule)


def start_live_rule(
    bars: DataFrame, calc: Store, schedule: Schedule, periods: Periods = DEFAULT_PERIODS
) -> StreamingQuery:
    """Append calc rows using the live rule. Each poll (one `polled_at`) must arrive complete."""
    series = LiveSeries(periods=periods, polls=PollClock())
    processor = Follower(calc, schedule.bookmarks(bars.sparkSession), series)
    return store_batches(bars, processor.advance, schedule)


def start_rsi_alerts(
    bars: DataFrame,
    watchlists: DataFrame,
    alerts: Table,
    schedule: Schedule,
    periods: Periods = DEFAULT_PERIODS,
) -> StreamingQuery:
    """Emit an alert for each matching watchlist when a warmed-up symbol enters an RSI zone."""
    watchlist_lookup = Lookup(watchlist_entries(watchlists))
    zone = F.col("RSIOVERLINE")

    def build_alerts(rows: DataFrame) -> DataFrame:
        enters_zone = (zone != NEUTRAL) & (zone != F.col("prev_zone"))
        entries = rows.where((F.col("i") >= periods.warmup - 1) & enters_zone)
        return watchlist_lookup.attach(
            entries.select("sym", "s", zone.alias("zone"), "RSI", "c")
        )

    series = LiveSeries(families=(Rsi, PreviousRsi), periods=periods)
    processor = Follower(
        alerts, schedule.bookmarks(bars.sparkSession), series, build_alerts
    )
    return store_batches(bars, processor.advance, schedule)
