"""Queries that load, update and export warehouse tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candlemill import schemas
from candlemill.functions.prices import nan_to_null
from candlemill.functions.times import parse_strict_date, utc_date
from candlemill.jobs import bar_tables, calc_build
from candlemill.jobs.extracts import extract_days
from candlemill.operators.cleaning import clean_bars
from candlemill.operators.quality import calc_coverage
from candlemill.operators.selection import filter_new_rows, latest_timestamps
from candlemill.plans.lookup import Lookup
from candlemill.sources.database import Database
from candlemill.sources.market_data import MarketData
from candlemill.sources.tables import BAR_KEY
from candlemill.sources.warehouse import Warehouse


def create_and_append_raw(spark: SparkSession, folder: str) -> DataFrame:
    """Append historical and polled bars to a catalog table, creating it if it does not exist."""
    data = MarketData(spark, folder)
    warehouse = data.new_warehouse("catalog")
    for batch in (data.raw_bars(), data.new_bars()):
        warehouse.create()
        warehouse.raw.append(
            batch.withColumns(
                {name: nan_to_null(name) for name in schemas.PRICE_COLUMNS}
            )
        )
    return warehouse.raw.read()


def compact_raw_table(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate the raw table to one complete bar per symbol and timestamp."""
    data = MarketData(spark, folder)
    warehouse = data.new_warehouse("compaction")
    compacted_table = warehouse.bars("bars", schemas.COMPACTED_BAR_SCHEMA)
    bar_tables.compact_raw(data.raw_bars(), compacted_table, warehouse.rejected_bars)
    return compacted_table.read()


def merge_new_bars(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert polled bars into the clean bar table and return each bar with its merge outcome."""
    data = MarketData(spark, folder)
    table = data.new_warehouse("merge").bars("bars", schemas.BAR)
    table.replace(clean_bars(data.raw_bars()))
    changes = bar_tables.merge_bars(table, data.new_bars()).select(*BAR_KEY, "outcome")
    merged = (
        table.read().join(changes, list(BAR_KEY), "left").fillna({"outcome": "kept"})
    )
    return merged.select(*schemas.BAR_COLUMNS, "outcome")


def fill_gaps_from_ticks(spark: SparkSession, folder: str) -> DataFrame:
    """Backfill the seconds missing from the feed with bars aggregated from trade ticks."""
    data = MarketData(spark, folder)
    table = data.new_warehouse("gap-fill").bars("bars", schemas.SOURCED_BAR_SCHEMA)
    table.replace(clean_bars(data.raw_bars()).withColumn("origin", F.lit("feed")))
    bar_tables.fill_from_ticks(table, data.trade_ticks())
    return table.read()


def bootstrap_latest_bars(spark: SparkSession, folder: str, n: int = 100) -> DataFrame:
    """Bootstrap a calc table from each symbol's latest `n` bars, like a live job after warm-up."""
    data = MarketData(spark, folder)
    calc_table = data.new_warehouse("bootstrap").calc
    calc_build.bootstrap_calc_table(data.raw_bars(), calc_table, n)
    return calc_table.read()


def backfill_from_frames(spark: SparkSession, folder: str) -> DataFrame:
    """Rebuild the raw and calc tables from ingested frames in one batch, including late bars."""
    data = MarketData(spark, folder)
    warehouse = data.new_warehouse("backfill")
    frames = data.feed_frames()
    calc_build.backfill_from_frames(
        frames, warehouse.raw, warehouse.calc, warehouse.rejected_frames
    )
    return warehouse.calc.read()


def logger_runs(spark: SparkSession, folder: str) -> DataFrame:
    """Rebuild the calc rows for each logger run, with a separate warm-up per run."""
    data = MarketData(spark, folder)
    calc_table = data.new_warehouse("runs").bars(
        "run_calc", schemas.RUN_CALC_SCHEMA, ("conn_id", *BAR_KEY)
    )
    calc_build.append_logger_runs(
        data.feed_frames(), data.feed_connections(), calc_table
    )
    return calc_table.read()


def symbol_day_extracts(spark: SparkSession, folder: str) -> DataFrame:
    """Extract each requested symbol and date from the calc table, plus the 29 preceding rows."""
    data = MarketData(spark, folder)
    requests = data.open_close_requests().withColumn(
        "trade_date", parse_strict_date(F.col("date_text"))
    )
    return extract_days(_create_warehouse_with_history(data, "extracts").calc, requests)


def calc_table_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Report missing calc rows per symbol, relative to the union of raw and polled bars."""
    data = MarketData(spark, folder)
    raw_bars = data.raw_bars().unionByName(data.new_bars().drop("polled_at"))
    return calc_coverage(
        _create_warehouse_with_history(data, "audit").calc.read(), raw_bars
    )


def _create_warehouse_with_history(data: MarketData, name: str) -> Warehouse:
    warehouse = data.new_warehouse(name)
    calc_build.write_calc_rows(data.raw_bars(), warehouse.calc)
    return warehouse
