"""Readers for market data stored as one `<name>.parquet` file or directory per table."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from candlemill import schemas
from candlemill.plans.scratch import scratch_folder
from candlemill.sources.files import Folder
from candlemill.sources.warehouse import Warehouse

_BYTES_PER_BUCKET, _MOST_BUCKETS = 1 << 30, 64


@dataclass(frozen=True)
class MarketData:
    """Reads each input table with its declared schema."""

    spark: SparkSession
    folder: str

    def raw_bars(self) -> DataFrame:
        """Read one-second bars as ingested, including late, duplicate and incomplete records."""
        return self._read("raw_bars", schemas.BAR)

    def new_bars(self) -> DataFrame:
        """Read bars that have not been stored yet, with their poll timestamps."""
        return self._read("new_bars", schemas.POLLED_BAR_SCHEMA)

    def feed_frames(self) -> DataFrame:
        """Read raw, undecoded feed messages."""
        return self._read("feed_frames", schemas.FRAME_SCHEMA)

    def feed_connections(self) -> DataFrame:
        """Read feed connections and their subscriptions, one row per logger run."""
        return self._read("feed_connections", schemas.CONNECTION_SCHEMA)

    def trade_ticks(self) -> DataFrame:
        """Read individual trades."""
        return self._read("trade_ticks", schemas.TICK_SCHEMA)

    def watchlists(self) -> DataFrame:
        """Read users' symbol watchlists, one row per entry."""
        return self._read("watchlists", schemas.WATCHLIST_SCHEMA)

    def open_close_requests(self) -> DataFrame:
        """Read raw user requests for a symbol's open and close prices on a given date."""
        return self._read("open_close_requests", schemas.REQUEST_SCHEMA)

    def indicator_settings(self) -> DataFrame:
        """Read the indicator parameter sets to compare."""
        return self._read("indicator_settings", schemas.SETTING_SCHEMA)

    def unadjusted_bars(self) -> DataFrame:
        """Read raw bars with prices not adjusted for stock splits."""
        return self._read("unadjusted_bars", schemas.BAR)

    def corporate_actions(self) -> DataFrame:
        """Read stock split announcements, including corrections."""
        return self._read("corporate_actions", schemas.CORPORATE_ACTION_SCHEMA)

    def exchange_calendar(self) -> DataFrame:
        """Read the regular trading hours for each date, including later revisions."""
        return self._read("exchange_calendar", schemas.CALENDAR_SCHEMA)

    def new_warehouse(self, purpose: str) -> Warehouse:
        """Create an empty warehouse in shared scratch space, scaling bucket count to input size."""
        n_bytes = Folder(self.spark, self.folder).size()
        n_buckets = min(1 + n_bytes // _BYTES_PER_BUCKET, _MOST_BUCKETS)
        return Warehouse(self.spark, scratch_folder(self.spark, purpose), n_buckets)

    def _read(self, name: str, schema: StructType) -> DataFrame:
        return self.spark.read.schema(schema).parquet(f"{self.folder}/{name}.parquet")
