"""Maintenance jobs for bar tables."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from candlemill.functions.times import utc_date
from candlemill.operators.bars import bars_from_ticks
from candlemill.operators.cleaning import changed_bars, clean_bars, incomplete_bars
from candlemill.plans.scratch import materialize
from candlemill.sources.tables import Table


def get_min_date(df: DataFrame, time_col: str = "s") -> date:
    """Return the earliest UTC date in a column, used to prune older partitions."""
    return df.agg(utc_date(F.min(time_col))).first()[0] or date.max


def get_distinct_dates(df: DataFrame, date_col: Column) -> list[str]:
    """Collect the distinct dates as strings. The result is small, as dates have low cardinality."""
    return df.agg(F.collect_set(date_col).cast("array<string>")).first()[0]


def compact_raw(raw_df: DataFrame, compacted: Table, quarantine: Table) -> None:
    """Deduplicate bars by symbol and time with a `copies` count, and quarantine incomplete bars."""
    quarantine.replace(incomplete_bars(raw_df))
    compacted.replace(clean_bars(raw_df, F.count("*").alias("copies")))


def merge_bars(bars: Table, incoming_df: DataFrame) -> DataFrame:
    """Upsert incoming bars into a table of clean bars, and return the changed rows."""
    existing_df = bars.read_days(get_distinct_dates(incoming_df, utc_date("s")))
    changes_df = materialize(changed_bars(existing_df, incoming_df))
    bars.upsert(changes_df)
    return changes_df


def fill_from_ticks(bars: Table, ticks_df: DataFrame) -> None:
    """Append bars with `origin` 'ticks' for the seconds that have trades but no stored bar."""
    existing_df = bars.read(since=get_min_date(ticks_df, "ts"))
    missing_df = bars_from_ticks(ticks_df).join(existing_df, ["sym", "s"], "anti")
    bars.append(missing_df.withColumn("origin", F.lit("ticks")))
