"""Data quality reports for the stored bars and the feed."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from candlemill.functions.prices import (
    is_complete_bar,
    is_impossible_bar,
    simple_return,
)
from candlemill.functions.times import (
    DAY,
    floor_time,
    seconds_between,
    utc_date,
    window_index,
)
from candlemill.operators import frames
from candlemill.operators.bars import bars_from_ticks
from candlemill.operators.cleaning import clean_bars, complete_bars
from candlemill.plans.lookup import Lookup
from candlemill.schemas import PRICE_COLUMNS


def daily_quality(raw: DataFrame) -> DataFrame:
    """Count incomplete rows, duplicates, conflicting bars and impossible prices per UTC date."""
    is_complete = F.col("complete")
    bar_stats = raw.groupBy("sym", "s", is_complete_bar().alias("complete")).agg(
        F.count("*").alias("copies"),
        F.count_if(is_impossible_bar()).alias("impossible"),
        F.greatest(*(F.min(name) != F.max(name) for name in PRICE_COLUMNS)).alias(
            "revised"
        ),
    )
    return bar_stats.groupBy(utc_date("s").alias("trade_date")).agg(
        F.sum("copies").alias("n_rows"),
        F.sum(F.when(is_complete, 0).otherwise(F.col("copies"))).alias("n_incomplete"),
        F.count_if(is_complete).alias("n_bars"),
        F.sum(F.when(is_complete, F.col("copies") - 1).otherwise(0)).alias("n_repeats"),
        F.count_if(is_complete & F.col("revised")).alias("n_conflicts"),
        F.sum(F.when(is_complete, F.col("impossible")).otherwise(0)).alias(
            "n_impossible"
        ),
    )


def intraday_gaps(raw: DataFrame, seconds: int = 60) -> DataFrame:
    """Find gaps longer than `seconds` between a symbol's consecutive bars on the same UTC date.

    Such a gap cannot fit inside a window of that length, so each window is pre-aggregated to its
    first and last timestamp. This bounds the row count per day regardless of bar density.
    """
    window_bounds = (
        complete_bars(raw)
        .groupBy("sym", window_index("s", DAY).alias("day"), window_index("s", seconds))
        .agg(F.min("s").alias("first_s"), F.max("s").alias("last_s"))
    )
    next_ts = F.lead("first_s").over(
        Window.partitionBy("sym", "day").orderBy("first_s")
    )
    return (
        window_bounds.select("sym", "last_s", next_ts.alias("next_s"))
        .withColumn("gap_seconds", seconds_between("last_s", "next_s"))
        .where(F.col("gap_seconds") > seconds)
    )


def calc_coverage(calc: DataFrame, raw: DataFrame) -> DataFrame:
    """Reconcile a calc table against the current raw bars, counting bars by status per symbol.

    Pending bars are newer than the symbol's latest calc row and need an incremental update. Missed
    and outdated bars fall within the processed range and need a repair starting at `repair_from`.
    Orphaned calc rows have no matching raw bar.
    """
    prices = F.struct(*PRICE_COLUMNS)
    versions = complete_bars(raw).select("sym", "s", prices.alias("raw"))
    versions = versions.unionByName(calc.select("sym", "s", prices.alias("calc")), True)
    high_watermarks = Lookup(calc.groupBy("sym").agg(F.max("s").alias("newest")))
    bars = versions.groupBy("sym", "s").agg(
        *(F.max(side).alias(side) for side in ("raw", "calc"))
    )
    status_expr = (
        F.when(F.col("raw").isNull(), "orphaned")
        .when(F.col("raw") == F.col("calc"), "current")
        .when(F.col("calc").isNotNull(), "outdated")
        .when(F.col("s") < F.col("newest"), "missed")
        .otherwise("pending")
    )
    status_col = F.col("status")
    statuses = ("current", "pending", "missed", "outdated", "orphaned")
    classified = high_watermarks.attach(bars, "left").select(
        "sym", "s", status_expr.alias("status")
    )
    return classified.groupBy("sym").agg(
        *(F.count_if(status_col == status).alias(f"n_{status}") for status in statuses),
        F.min(F.when(status_col.isin("missed", "outdated"), F.col("s"))).alias(
            "repair_from"
        ),
    )


def source_agreement(raw: DataFrame, ticks: DataFrame) -> DataFrame:
    """Reconcile feed bars against tick-derived bars for each symbol and UTC date with ticks.

    The gap is the absolute difference between the two closes for the same second, in basis points
    of the tick-derived close.
    """
    first_second = ticks.agg(floor_time(F.min("ts"), 1)).scalar()
    feed_bars = clean_bars(raw.where(F.col("s") >= first_second))
    joined = bars_from_ticks(ticks).join(
        feed_bars.select("sym", "s", F.col("c").alias("feed_c")), ["sym", "s"], "left"
    )
    gap_bp = F.abs(simple_return(F.col("c"), F.col("feed_c"))) * 10_000
    return joined.groupBy("sym", utc_date("s").alias("trade_date")).agg(
        F.count("*").alias("n_traded_seconds"),
        F.count_if(F.col("feed_c").isNull()).alias("n_missed_seconds"),
        F.avg(gap_bp).alias("mean_gap_bp"),
        F.max(gap_bp).alias("max_gap_bp"),
    )


def connection_health_metrics(
    connections: DataFrame, parsed_frames: DataFrame
) -> DataFrame:
    """Report traffic by kind, unsubscribed bars and subscriptions with no bars per connection."""
    kind = F.col("kind")
    count_conditions = {
        "n_frames": F.col("pos") <= 0,
        "n_malformed": kind == frames.MALFORMED,
        "n_bars": kind == frames.BAR,
        "n_control": kind == frames.CONTROL,
        "n_incomplete": kind == frames.INCOMPLETE,
    }
    combined = (
        parsed_frames.select("conn_id", "sym", "pos", "kind")
        .unionByName(
            frames.subscriptions(connections).withColumn("asked", F.lit(True)), True
        )
        .unionByName(connections.select("conn_id", F.lit(True).alias("known")), True)
    )
    symbol_stats = combined.groupBy("conn_id", "sym").agg(
        *(
            F.count_if(condition).alias(name)
            for name, condition in count_conditions.items()
        ),
        *((F.count(flag) > 0).alias(flag) for flag in ("asked", "known")),
    )
    is_subscribed = F.col("asked")
    n_bars = F.col("n_bars")
    # The collected list is bounded by the size of the connection's subscription string.
    silent_syms = F.sort_array(
        F.collect_list(F.when(is_subscribed & (n_bars == 0), F.col("sym")))
    )
    connection_stats = symbol_stats.groupBy("conn_id").agg(
        *(F.sum(name).alias(name) for name in count_conditions),
        F.sum(F.when(is_subscribed, 0).otherwise(n_bars)).alias("n_unsubscribed"),
        silent_syms.alias("silent_symbols"),
        F.bool_or("known").alias("known"),
    )
    return connection_stats.where("known").drop("known")
