"""Compute daily opens, closes and returns.

Per-symbol window partitions hold one row per date, so the date range bounds their size.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from candlemill.functions.prices import simple_return
from candlemill.functions.times import parse_strict_date, utc_date
from candlemill.operators.cleaning import bar_series, complete_bars
from candlemill.plans.lookup import Lookup, fits_broadcast
from candlemill.plans.timeline import nearest_non_null
from candlemill.schemas import PRICE_COLUMNS

DAY_KEY = ("sym", "trade_date")


def day_ends(raw: DataFrame, date: Column | None = None) -> DataFrame:
    """Return `first_s`, `open` and `last_bar` per symbol and `date` (the UTC date by default)."""
    bar_summaries = complete_bars(raw).select(
        "sym",
        (utc_date("s") if date is None else date).alias("trade_date"),
        F.col("s").alias("first_s"),
        F.col("o").alias("open"),
        F.struct("s", *PRICE_COLUMNS).alias("last_bar"),
    )
    return merge_daily_summaries(bar_summaries)


def merge_daily_summaries(summaries: DataFrame) -> DataFrame:
    """Merge summaries by symbol and date. The merge is order-independent and idempotent.

    Timestamp ties resolve to the highest prices, so revised bars need no separate deduplication
    shuffle.
    """
    first_bar = F.min(F.struct("first_s", (0 - F.col("open")).alias("rank")))
    return summaries.groupBy(*DAY_KEY).agg(
        first_bar["first_s"].alias("first_s"),
        (0 - first_bar["rank"]).alias("open"),
        F.max("last_bar").alias("last_bar"),
    )


def open_and_close(raw: DataFrame) -> DataFrame:
    """Return the `open` and `close` for each symbol and UTC date that has a bar."""
    return day_ends(raw).select(*DAY_KEY, "open", F.col("last_bar.c").alias("close"))


def answer_requests(requests: DataFrame, raw: DataFrame) -> DataFrame:
    """Look up each request's open and close, with a `status` of 'ok', 'not_found' or 'invalid'."""
    return look_up_days(requests, raw.withColumn("trade_date", utc_date("s")))


def look_up_days(requests: DataFrame, dated_bars: DataFrame) -> DataFrame:
    """Look up the open and close for the requested days in bars that have a `trade_date`.

    If the requested keys are too large to broadcast, the semi-join runs after the aggregation to
    avoid shuffling the bars.
    """
    parsed = requests.withColumn("trade_date", parse_strict_date(F.col("date_text")))
    day_keys = Lookup(parsed.select(*DAY_KEY).dropna().distinct(), DAY_KEY)
    date = F.col("trade_date")
    if fits_broadcast(day_keys.table, day_keys.n_rows):
        summaries = day_ends(day_keys.attach(dated_bars, "semi"), date)
    else:
        summaries = day_ends(dated_bars, date).join(
            day_keys.table, list(DAY_KEY), "semi"
        )
    daily_prices = summaries.select(
        *DAY_KEY, "open", F.col("last_bar.c").alias("close")
    )
    status = (
        F.when(F.col("sym").isNull() | F.col("trade_date").isNull(), "invalid")
        .when(F.col("open").isNull(), "not_found")
        .otherwise("ok")
    )
    joined = Lookup(daily_prices, DAY_KEY).attach(parsed, "left")
    return joined.select(
        "request_id", *DAY_KEY, "open", "close", status.alias("status")
    )


def close_to_close_returns(raw: DataFrame) -> DataFrame:
    """Compute `day_return` per symbol and date where the close and previous close are positive."""
    day_return = simple_return(_previous_close(), F.col("close"))
    return open_and_close(raw).select(*DAY_KEY, day_return.alias("day_return")).dropna()


def returns_and_volatility(raw: DataFrame) -> DataFrame:
    """Compute overnight gap, daily return and realised volatility from positively priced bars."""
    bars = (
        bar_series(raw)
        .where((F.col("o") > 0) & (F.col("c") > 0))
        .narrow("o", "c", utc_date("s").alias("trade_date"))
        .with_earlier(before=nearest_non_null(F.struct("trade_date", "c")))
    )
    is_same_day = F.col("before.trade_date") == F.col("trade_date")
    log_return = F.when(is_same_day, F.log(F.col("c") / F.col("before.c"))).otherwise(
        0.0
    )
    daily_stats = bars.rows.groupBy(*DAY_KEY).agg(
        F.min_by("o", "s").alias("open"),
        F.max_by("c", "s").alias("close"),
        F.sqrt(F.sum(log_return * log_return)).alias("volatility"),
    )
    return daily_stats.withColumn("prev_close", _previous_close()).select(
        *DAY_KEY,
        "prev_close",
        simple_return(F.col("prev_close"), F.col("open")).alias("overnight_gap"),
        simple_return(F.col("prev_close"), F.col("close")).alias("day_return"),
        "volatility",
    )


def _previous_close() -> Column:
    return F.lag("close").over(Window.partitionBy("sym").orderBy("trade_date"))
