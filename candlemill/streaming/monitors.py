"""Streaming monitors for polled bars: daily open/close summaries and symbol inactivity."""

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from candlemill.jobs.bar_tables import get_distinct_dates
from candlemill.operators.daily import DAY_KEY, day_ends, merge_daily_summaries
from candlemill.plans.scratch import cached
from candlemill.sources.tables import Table
from candlemill.streaming.sinks import Schedule, append_to_table, store_batches

INACTIVITY_SECONDS = 300


def start_daily_summary(
    bars: DataFrame, days: Table, schedule: Schedule
) -> StreamingQuery:
    """Upsert the first and last bar for each symbol and date in a micro-batch.

    State is kept in the target table, so arbitrarily late bars are included and no streaming state
    accumulates.
    """

    def upsert_batch(batch: DataFrame, label: str) -> None:
        with cached(day_ends(batch)) as updates:
            stored = days.read_days(get_distinct_dates(updates, F.col("trade_date")))
            matched = stored.join(updates, list(DAY_KEY), "semi")
            days.upsert(merge_daily_summaries(updates.unionByName(matched)), label)

    return store_batches(bars, upsert_batch, schedule)


def read_daily_summary(days: Table) -> DataFrame:
    """Return the open and latest close per symbol and date, with their bar timestamps."""
    last_s = F.col("last_bar.s").alias("last_s")
    close = F.col("last_bar.c").alias("close")
    return days.read().select(*DAY_KEY, "first_s", "open", last_s, close)


def start_silence_watch(
    bars: DataFrame,
    reports: Table,
    schedule: Schedule,
    seconds: int = INACTIVITY_SECONDS,
) -> StreamingQuery:
    """Report a symbol that is missing from polls for over `seconds`, and again when it resumes.

    The watermark is the latest poll time of any symbol, with millisecond precision. Rows with a
    null symbol also advance it, so their filter references the watermark column to prevent
    predicate pushdown. Rows are deduplicated to one per symbol and poll before grouping.
    """

    def update_state(
        key: tuple[str], chunks: Iterable[pd.DataFrame], state: GroupState
    ):
        return _detect_inactivity(key[0], chunks, state, seconds)

    seen_at = F.when(F.col("sym").isNotNull(), F.col("polled_at"))
    inactivity_events = (
        bars.withWatermark("polled_at", "0 seconds")
        .where(F.col("polled_at").eqNullSafe(seen_at))
        .select("sym", "polled_at")
        .dropDuplicates()
        .select("sym", "polled_at", F.unix_micros("polled_at").alias("heard"))
        .groupBy("sym")
        .applyInPandasWithState(
            update_state,
            "sym string, last_heard long, resumed_at long",
            "last_heard long",
            "append",
            GroupStateTimeout.EventTimeTimeout,
        )
    )
    timestamp_cols = {
        name: F.timestamp_micros(name) for name in ("last_heard", "resumed_at")
    }
    return append_to_table(
        inactivity_events.withColumns(timestamp_cols), reports, schedule
    )


def read_inactivity_periods(reports: Table) -> DataFrame:
    """Return one row per inactivity period. `resumed_at` is null for ongoing periods."""
    return (
        reports.read()
        .groupBy("sym", "last_heard")
        .agg(F.max("resumed_at").alias("resumed_at"))
    )


def _detect_inactivity(
    sym: str, chunks: Iterable[pd.DataFrame], state: GroupState, seconds: int
) -> Iterator[pd.DataFrame]:
    if state.hasTimedOut:
        yield pd.DataFrame({"sym": sym, "last_heard": state.get, "resumed_at": None})
        return
    seen_at = np.array(state.get if state.exists else (), dtype=np.int64)
    for chunk in chunks:
        seen_at = np.union1d(seen_at, chunk["heard"])
    state.update((int(seen_at[-1]),))
    state.setTimeoutTimestamp(
        max(int(seen_at[-1]) // 1000 + seconds * 1000, state.getCurrentWatermarkMs(), 1)
    )
    gaps = np.flatnonzero(np.diff(seen_at) > seconds * 1_000_000)
    yield pd.DataFrame(
        {"sym": sym, "last_heard": seen_at[gaps], "resumed_at": seen_at[gaps + 1]}
    )
