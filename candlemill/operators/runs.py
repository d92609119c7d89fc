"""Reconstruct the indicator rows that each logger run would have calculated."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlemill.operators.arrival import accepted_series, first_arrivals
from candlemill.operators.frames import FRAME_ARRIVAL, feed_bars, subscriptions
from candlemill.operators.indicators import attach_indicators
from candlemill.periods import DEFAULT_PERIODS, Periods
from candlemill.plans.lookup import Lookup
from candlemill.plans.scratch import materialize
from candlemill.schemas import RUN_CALC_SCHEMA

RUN_SERIES = ("conn_id", "sym")


def calc_rows_per_run(
    parsed_frames: DataFrame, connections: DataFrame, periods: Periods = DEFAULT_PERIODS
) -> DataFrame:
    """Compute calc rows with an independent series per connection and subscribed symbol.

    A run starts calculating only once all its symbols are warmed up, so it produces no rows if
    any subscribed symbol never completes its warm-up.
    """
    subscribed = Lookup(subscriptions(connections), RUN_SERIES)
    bars = materialize(
        subscribed.attach(feed_bars(parsed_frames, "conn_id", *FRAME_ARRIVAL), "semi")
    )
    accepted = accepted_series(
        first_arrivals(bars, FRAME_ARRIVAL, RUN_SERIES), periods.warmup
    )
    rows = materialize(
        attach_indicators(accepted, periods=periods).select(*RUN_CALC_SCHEMA.names, "i")
    )
    warmed_up = rows.where(F.col("i") == periods.warmup - 1)
    blocked_runs = subscribed.table.join(warmed_up, list(RUN_SERIES), "anti").select(
        "conn_id"
    )
    return (
        Lookup(blocked_runs.distinct(), ["conn_id"])
        .attach(rows, "anti")
        .select(*RUN_CALC_SCHEMA.names)
    )
