"""Validate and deduplicate raw rows into one bar per symbol and timestamp."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from candlemill.functions.prices import is_complete_bar
from candlemill.plans.timeline import DEFAULT_OVERLAP_ROWS, Timeline
from candlemill.schemas import BAR_COLUMNS, PRICE_COLUMNS


def complete_bars(raw: DataFrame) -> DataFrame:
    """Return the rows that have a timestamp, a symbol and four finite prices."""
    return raw.where(is_complete_bar())


def incomplete_bars(raw: DataFrame) -> DataFrame:
    """Return the rows rejected by `complete_bars`, with a quarantine `reason`."""
    return raw.where(~is_complete_bar()).withColumn("reason", F.lit("incomplete"))


def distinct_bars(bars: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Deduplicate bars on all non-price columns, keeping the greatest (o, h, l, c) tuple.

    The tie-break is independent of arrival order, so every job picks the same version of a
    revised bar. `extra_aggs` are computed over each group of duplicates.
    """
    keys = [name for name in bars.columns if name not in ("s", *PRICE_COLUMNS)]
    deduped = bars.groupBy(*keys, "s").agg(
        F.max(F.struct(*PRICE_COLUMNS)).alias("_prices"), *extra_aggs
    )
    return deduped.select("*", "_prices.*").drop("_prices")


def clean_bars(raw: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Return one complete bar per symbol and timestamp."""
    return distinct_bars(complete_bars(raw.select(*BAR_COLUMNS)), *extra_aggs)


def bar_series(
    raw: DataFrame, keys: Sequence[str] = ("sym",), reach: int = DEFAULT_OVERLAP_ROWS
) -> Timeline:
    """Build one series of clean bars per key, deduplicating and sorting in a single shuffle."""
    bars = complete_bars(raw.select(*dict.fromkeys((*BAR_COLUMNS, *keys))))
    return Timeline.of(bars, keys, reach=reach, collapse=distinct_bars)


def clustered_bars(raw: DataFrame) -> DataFrame:
    """Return clean bars, partitioned so that consecutive bars are co-located.

    A downstream roll-up can then aggregate map-side before shuffling, if it needs a shuffle at all.
    """
    return bar_series(raw, reach=0).select(*BAR_COLUMNS)


def changed_bars(stored: DataFrame, incoming: DataFrame) -> DataFrame:
    """Return the bars to upsert into a clean bar table; `outcome` is 'inserted' or 'updated'."""
    stored_prices = stored.select("sym", "s", F.struct(*PRICE_COLUMNS).alias("stored"))
    outcome = F.when(F.col("stored").isNull(), "inserted").when(
        F.struct(*PRICE_COLUMNS) > F.col("stored"), "updated"
    )
    joined = clean_bars(incoming).join(stored_prices, ["sym", "s"], "left")
    return joined.select(*BAR_COLUMNS, outcome.alias("outcome")).dropna(
        subset="outcome"
    )
