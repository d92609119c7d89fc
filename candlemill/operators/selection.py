"""Bar selection and counts: symbol filters, top-N queries and watchlist readiness."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from candlemill.functions.prices import is_complete_bar
from candlemill.functions.times import (
    DAY,
    SECONDS_PER_WORD,
    second_bitmask,
    utc_date,
    window_index,
)
from candlemill.operators.cleaning import clean_bars, complete_bars
from candlemill.periods import DEFAULT_PERIODS
from candlemill.plans.lookup import Lookup
from candlemill.schemas import BAR_COLUMNS

# Maximum number of symbols in an IN filter, which can be pushed down for data skipping.
_MAX_PUSHDOWN_SYMBOLS = 256


def watchlist_entries(watchlists: DataFrame) -> DataFrame:
    """Return the distinct (`list_id`, `sym`) pairs, excluding null symbols."""
    return watchlists.select("list_id", "sym").dropna(subset="sym").distinct()


def filter_by_symbol_list(df: DataFrame, symbols: Sequence[str] | None) -> DataFrame:
    """Filter to a short list of symbols, or return all rows if `symbols` is None."""
    return df if symbols is None else df.where(F.col("sym").isin(list(symbols)))


def collect_symbols_if_few(df: DataFrame) -> list[str] | None:
    """Collect the distinct symbols, or return None if they exceed the pushdown limit."""
    symbols = (
        df.select("sym").dropna().distinct().limit(_MAX_PUSHDOWN_SYMBOLS + 1).collect()
    )
    return (
        [row.sym for row in symbols] if len(symbols) <= _MAX_PUSHDOWN_SYMBOLS else None
    )


def latest_timestamps(df: DataFrame, time_col: str = "s") -> Lookup:
    """Build a lookup of each symbol's latest timestamp, in the `newest` column."""
    return Lookup(df.groupBy("sym").agg(F.max(time_col).alias("newest")))


def filter_new_rows(df: DataFrame, watermarks: Lookup) -> DataFrame:
    """Keep rows after their symbol's high watermark, and all rows of symbols without one."""
    is_new = F.col("newest").isNull() | (F.col("s") > F.col("newest"))
    return watermarks.attach(df, "left").where(is_new).select(*df.columns)


def filter_symbols(df: DataFrame, symbols: DataFrame) -> DataFrame:
    """Keep the rows whose `sym` occurs in `symbols`, preserving duplicates.

    Small symbol sets become a filter that is pushed down to the scan. Larger ones use a semi join.
    """
    symbol_lookup = Lookup(symbols.select("sym").distinct())
    if symbol_lookup.n_rows <= _MAX_PUSHDOWN_SYMBOLS:
        return filter_by_symbol_list(df, collect_symbols_if_few(symbol_lookup.table))
    return symbol_lookup.attach(df, "semi").select(*df.columns)


def latest_bars_per_symbol(raw: DataFrame, n: int) -> DataFrame:
    """Return each symbol's latest `n` clean bars, with a 1-based `recency` rank."""
    return _top_n_bars_per_symbol(raw, n, direction=-1).withColumnRenamed(
        "place", "recency"
    )


def earliest_bars_per_symbol(raw: DataFrame, n: int) -> DataFrame:
    """Return each symbol's earliest `n` clean bars."""
    return _top_n_bars_per_symbol(raw, n, direction=1).drop("place")


def _top_n_bars_per_symbol(raw: DataFrame, n: int, direction: int) -> DataFrame:
    """Return each symbol's first `n` clean bars in ascending (1) or descending (-1) time order.

    The rank is returned as `place`. A lower bound on the distinct seconds per day determines how
    many days are needed for each symbol. Only those days' bars are shuffled.
    """
    bars = complete_bars(raw)
    day = direction * window_index("s", DAY)
    daily_masks = bars.groupBy("sym", day.alias("day")).agg(
        F.bit_or(second_bitmask("s")).alias("seconds")
    )
    min_count = F.bit_count("seconds")
    by_symbol = Window.partitionBy("sym")
    cutoff_days = (
        daily_masks.withColumn(
            "passed", F.sum(min_count).over(by_symbol.orderBy("day")) - min_count
        )
        .where(F.col("passed") < n)
        .groupBy("sym")
        .agg(F.max("day").alias("last_day"))
    )
    candidates = clean_bars(
        Lookup(cutoff_days).attach(bars).where(day <= F.col("last_day"))
    )
    rank = F.row_number().over(by_symbol.orderBy(direction * F.unix_micros("s")))
    return candidates.select(*BAR_COLUMNS, rank.alias("place")).where(
        F.col("place") <= n
    )


def latest_bars_overall(raw: DataFrame, n: int) -> DataFrame:
    """Return the latest `n` clean bars across all symbols, with a 1-based `recency` rank.

    Only bars at the latest `n` distinct timestamps can qualify, so only those are shuffled for
    cleaning.
    """
    latest_times = (
        complete_bars(raw).select("s").distinct().orderBy(F.desc("s")).limit(n)
    )
    candidates = raw.where(F.col("s") >= latest_times.agg(F.min("s")).scalar())
    latest = clean_bars(candidates).orderBy(F.desc("s"), "sym").limit(n)
    sortable_bar = F.struct(
        (-F.unix_micros("s")).alias("age"), "sym", "s", "o", "h", "l", "c"
    )
    ranked = latest.agg(F.sort_array(F.collect_list(sortable_bar)).alias("bars"))
    return ranked.select(F.posexplode("bars").alias("place", "bar")).select(
        *(f"bar.{name}" for name in BAR_COLUMNS), (F.col("place") + 1).alias("recency")
    )


def count_bars(raw: DataFrame) -> DataFrame:
    """Return each symbol's row count, and the count and time range of its distinct complete bars.

    Distinct timestamps are counted exactly with bitmaps, so 64 one-second bars shuffle as one row.
    """
    bar_time = F.when(is_complete_bar(), F.col("s"))
    subsecond_micros = F.pmod(F.unix_micros(bar_time), F.lit(1_000_000))
    bucket_counts = (
        raw.dropna(subset="sym")
        .groupBy("sym", window_index(bar_time, SECONDS_PER_WORD), subsecond_micros)
        .agg(
            F.count("*").alias("n_rows"),
            F.bit_count(F.bit_or(second_bitmask(bar_time))).alias("n_bars"),
            F.min(bar_time).alias("first_s"),
            F.max(bar_time).alias("last_s"),
        )
    )
    return bucket_counts.groupBy("sym").agg(
        F.sum("n_rows").alias("n_rows"),
        F.coalesce(F.sum("n_bars"), F.lit(0)).alias("n_bars"),
        F.min("first_s").alias("first_s"),
        F.max("last_s").alias("last_s"),
    )


def daily_row_counts(calc: DataFrame) -> DataFrame:
    """Return the row count and latest timestamp per symbol and UTC date."""
    grouped = calc.groupBy("sym", utc_date("s").alias("trade_date"))
    return grouped.agg(F.count("*").alias("n_rows"), F.max("s").alias("newest"))


def watchlist_readiness(
    watchlists: DataFrame, raw: DataFrame, required_bars: int = DEFAULT_PERIODS.warmup
) -> DataFrame:
    """Report per watchlist whether every symbol has `required_bars`, and which has the fewest."""
    entries = watchlists.select("list_id", "sym").distinct()
    entry_counts = Lookup(count_bars(raw).select("sym", "n_bars")).attach(
        entries, "left"
    )
    symbol_count = F.struct(F.coalesce("n_bars", F.lit(0)).alias("n_bars"), "sym")
    min_entry = F.min(F.when(F.col("sym").isNotNull(), symbol_count))
    return entry_counts.groupBy("list_id").agg(
        F.count("sym").alias("n_symbols"),
        min_entry["n_bars"].alias("min_bars"),
        min_entry["sym"].alias("slowest_sym"),
        F.coalesce(min_entry["n_bars"] >= required_bars, F.lit(False)).alias("ready"),
    )
