"""Market-wide screens built from each symbol's latest indicators in a period."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from candlemill.functions.times import DAY, MINUTE, floor_time, utc_date
from candlemill.operators.families import OVERBOUGHT, OVERSOLD, Dmi, Macd, Rsi
from candlemill.operators.indicators import closing_indicators
from candlemill.operators.selection import filter_symbols, watchlist_entries
from candlemill.periods import DEFAULT_PERIODS, Periods
from candlemill.plans.lookup import Lookup

_SNAPSHOT_COLUMNS = (
    "s",
    "c",
    "MACD",
    "Sig9",
    "RSI",
    "RSIOVERLINE",
    "BBandUp",
    "BBandDown",
    "ATR",
    "ADX",
)


def watchlist_snapshot(
    watchlists: DataFrame, raw: DataFrame, periods: Periods = DEFAULT_PERIODS
) -> DataFrame:
    """Return the latest close and indicators per watchlist entry, or nulls for unknown symbols."""
    latest = closing_indicators(filter_symbols(raw, watchlists), None, periods=periods)
    snapshot = Lookup(latest.select("sym", *_SNAPSHOT_COLUMNS)).attach(
        watchlist_entries(watchlists), "left"
    )
    return snapshot.select("list_id", "sym", *_SNAPSHOT_COLUMNS)


def strongest_trends(
    raw: DataFrame, top_n: int = 10, periods: Periods = DEFAULT_PERIODS
) -> DataFrame:
    """Return the `top_n` symbols per UTC date, ranked by closing ADX rounded to six decimals."""
    rank_window = Window.partitionBy("trade_date").orderBy(
        F.round("ADX", 6).desc(), "sym"
    )
    return (
        closing_indicators(raw, DAY, [Dmi], periods)
        .dropna(subset="ADX")
        .withColumn("trade_date", utc_date("s"))
        .withColumn("place", F.row_number().over(rank_window))
        .where(F.col("place") <= top_n)
        .select("trade_date", "place", "sym", "s", "ADX", "PDI14", "NDI14")
    )


def market_breadth(raw: DataFrame, periods: Periods = DEFAULT_PERIODS) -> DataFrame:
    """Count symbols traded per minute, and those closing oversold, overbought or in an uptrend."""
    minute_closes = closing_indicators(raw, MINUTE, [Macd, Rsi], periods)
    return minute_closes.groupBy(floor_time("s", MINUTE).alias("minute_start")).agg(
        F.count("*").alias("n_symbols"),
        F.count_if(F.col("RSIOVERLINE") == OVERSOLD).alias("n_oversold"),
        F.count_if(F.col("RSIOVERLINE") == OVERBOUGHT).alias("n_overbought"),
        F.count_if(F.col("EMA12") > F.col("EMA26")).alias("n_macd_up"),
    )
