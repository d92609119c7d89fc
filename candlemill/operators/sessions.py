"""Regular trading sessions in exchange local time, accounting for holidays and half days."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from candlemill.functions.times import HOUR, MINUTE, to_exchange_time, window_index
from candlemill.operators.cleaning import complete_bars
from candlemill.operators.daily import DAY_KEY, look_up_days
from candlemill.plans.lookup import Lookup


def trading_sessions(calendar: DataFrame) -> DataFrame:
    """Return the open and close minutes of each date's latest entry, if open precedes close."""
    hours = F.max_by(F.struct("open_minute", "close_minute"), "entry_id").alias("hours")
    latest = calendar.dropna(subset="trade_date").groupBy("trade_date").agg(hours)
    return latest.select("trade_date", "hours.*").where("open_minute < close_minute")


def session_bars(raw: DataFrame, sessions: Lookup) -> DataFrame:
    """Return complete in-session bars, joined with their session's `trade_date` and columns."""
    local_time = to_exchange_time("s")
    minute = 60 * F.hour(local_time) + F.minute(local_time)
    joined = sessions.attach(
        complete_bars(raw).withColumn("trade_date", local_time.cast("date"))
    )
    return joined.where(
        (minute >= F.col("open_minute")) & (minute < F.col("close_minute"))
    )


def answer_session_requests(
    requests: DataFrame, raw: DataFrame, calendar: DataFrame
) -> DataFrame:
    """Look up the regular-session open and close for each request's date.

    The `status` is 'ok', 'not_found', 'no_session' or 'invalid'.
    """
    sessions = Lookup(trading_sessions(calendar), ["trade_date"])
    results = look_up_days(requests, session_bars(raw, sessions))
    is_closed = (F.col("status") == "not_found") & F.col("open_minute").isNull()
    status = F.when(is_closed, "no_session").otherwise(F.col("status"))
    return (
        sessions.attach(results, "left")
        .withColumn("status", status)
        .select(*results.columns)
    )


def with_session_seconds(
    intervals: DataFrame, start_col: str, end_col: str, calendar: DataFrame
) -> DataFrame:
    """Add `session_seconds`, the in-session time between `start_col` and `end_col`.

    This is the difference in cumulative session time at the two endpoints, so an interval costs
    two lookups regardless of its length. The unpartitioned window holds one row per calendar hour.
    """
    endpoints = F.array(
        *(window_index(time_col, HOUR) for time_col in (start_col, end_col))
    )
    endpoint_hours = intervals.select(F.explode(endpoints).alias("hour")).distinct()
    hours = endpoint_hours.join(_session_hours(calendar), "hour", "full").fillna(
        0, ["opens", "length"]
    )
    prior_micros = F.sum("length").over(Window.orderBy("hour")) - F.col("length")
    hour_lookup = Lookup(hours.withColumn("before", prior_micros), ["hour"])

    def with_cumulative_time(
        df: DataFrame, time_col: str, output_col: str
    ) -> DataFrame:
        elapsed = F.least(
            F.greatest(F.unix_micros(time_col) - F.col("opens"), F.lit(0)), "length"
        )
        joined = hour_lookup.attach(df.withColumn("hour", window_index(time_col, HOUR)))
        return joined.select(*df.columns, (F.col("before") + elapsed).alias(output_col))

    cumulative = with_cumulative_time(
        with_cumulative_time(intervals, start_col, "_from"), end_col, "_until"
    )
    seconds = (F.col("_until") - F.col("_from")) / 1e6
    return cumulative.select(*intervals.columns, seconds.alias("session_seconds"))


def find_session_gaps(raw: DataFrame, calendar: DataFrame) -> DataFrame:
    """Find each run of consecutive sessions in which a symbol has no bars.

    A symbol is expected from its first session through the latest session with data for any
    symbol. A gap that includes that session is `ongoing`. Window partitions hold one row per date,
    so their size is bounded by the calendar.
    """
    by_date = Window.orderBy("trade_date")
    numbered_sessions = trading_sessions(calendar).select(
        "*",
        F.row_number().over(by_date).cast("long").alias("number"),
        F.lag("trade_date").over(by_date).alias("before"),
        F.lead("trade_date").over(by_date).alias("after"),
    )
    bars = session_bars(raw, Lookup(numbered_sessions, ["trade_date"]))
    covered = bars.select(*DAY_KEY, "number", "before", "after").distinct()
    end_sentinel = F.struct(
        (F.col("number") + 1).alias("number"), F.col("trade_date").alias("before")
    )
    next_covered = F.lead(F.struct("number", "before")).over(
        Window.partitionBy("sym").orderBy("number")
    )
    return (
        covered.withColumn("resumed", next_covered)
        .withColumn(
            "end", F.coalesce("resumed", covered.agg(F.max(end_sentinel)).scalar())
        )
        .select(
            "sym",
            F.col("after").alias("first_date"),
            F.col("end.before").alias("last_date"),
            (F.col("end.number") - F.col("number") - 1).alias("n_sessions"),
            F.col("resumed").isNull().alias("ongoing"),
        )
        .where(F.col("n_sessions") > 0)
    )


def _session_hours(calendar: DataFrame) -> DataFrame:
    """Split sessions by UTC hour, with each part's start (`opens`) and `length` in microseconds.

    Daylight saving transitions occur on the hour, so sessions that span one are handled correctly.
    """
    midnight_hour = F.unix_date("trade_date").cast("long") * 24
    candidate_hour = F.explode(F.sequence(midnight_hour, midnight_hour + 30))
    local_time = to_exchange_time(F.timestamp_seconds(F.col("hour") * HOUR))

    def to_clamped_micros(minute_col: str) -> Column:
        minute_offset = F.col(minute_col).cast("long") - 60 * F.hour(local_time)
        clamped_offset = F.least(F.greatest(minute_offset, F.lit(0)), F.lit(60))
        return (F.col("hour") * HOUR + clamped_offset * MINUTE) * 1_000_000

    start = to_clamped_micros("open_minute")
    end = to_clamped_micros("close_minute")
    hours = trading_sessions(calendar).withColumn("hour", candidate_hour)
    session_hours = hours.where(
        (local_time.cast("date") == F.col("trade_date")) & (start < end)
    )
    return session_hours.select(
        "hour", start.alias("opens"), (end - start).alias("length")
    )
