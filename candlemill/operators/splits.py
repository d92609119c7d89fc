"""Adjust prices for stock splits so that indicators do not treat a split as a price drop."""

from dataclasses import replace

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from candlemill.functions.times import to_exchange_time
from candlemill.operators.cleaning import bar_series, complete_bars
from candlemill.operators.indicators import attach_indicators
from candlemill.periods import DEFAULT_PERIODS, Periods
from candlemill.plans.lookup import Lookup
from candlemill.schemas import ADJUSTED_CALC_SCHEMA, PRICE_COLUMNS


def split_factors(actions: DataFrame, raw: DataFrame) -> DataFrame:
    """Compute the cumulative `split_factor` per symbol and exchange date range [`since`, `until`).

    Only symbols with splits are returned, and a null bound is open-ended. Announcements for the
    same date are deduplicated to the latest valid one. Splits after a symbol's last bar are
    ignored, so that bar is never adjusted.
    """
    valid_actions = actions.dropna().where(
        (F.col("new_shares") >= 1) & (F.col("old_shares") >= 1)
    )
    last_date = to_exchange_time(F.max("s")).cast("date").alias("last_date")
    splits = (
        valid_actions.groupBy("sym", F.col("effective_date").alias("until"))
        .agg(F.max_by(F.struct("new_shares", "old_shares"), "action_id").alias("ratio"))
        .join(complete_bars(raw).groupBy("sym").agg(last_date), "sym")
        .where(F.col("until") <= F.col("last_date"))
        .select("sym", "until", "ratio.*")
    )
    current_ranges = splits.select(
        "sym", F.lit(None).cast("date"), F.lit(1), F.lit(1)
    ).distinct()
    latest_first = Window.partitionBy("sym").orderBy(F.desc_nulls_first("until"))
    factor = F.product("new_shares").over(latest_first) / F.product("old_shares").over(
        latest_first
    )
    valid_from = F.lead("until").over(latest_first)
    return splits.union(current_ranges).select(
        "sym", valid_from.alias("since"), "until", factor.alias("split_factor")
    )


def adjusted_calc_rows(
    raw: DataFrame, actions: DataFrame, periods: Periods = DEFAULT_PERIODS
) -> DataFrame:
    """Compute calc rows from prices divided by `split_factor`. Splits do not reset indicators."""
    bars = bar_series(raw, reach=periods.warmup)
    trade_date = to_exchange_time("s").cast("date")
    in_range = (F.col("since").isNull() | (trade_date >= F.col("since"))) & (
        F.col("until").isNull() | (trade_date < F.col("until"))
    )
    rows = Lookup(split_factors(actions, raw)).attach(bars.rows, "left").where(in_range)
    factor = F.coalesce("split_factor", F.lit(1.0))
    prices = [(F.col(price) / factor).alias(price) for price in PRICE_COLUMNS]
    adjusted = replace(bars, rows=rows).narrow(*prices, factor.alias("split_factor"))
    return attach_indicators(adjusted, periods=periods).select(
        *ADJUSTED_CALC_SCHEMA.names
    )
