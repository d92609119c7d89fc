"""Table definitions for a single deployment."""

import hashlib
from dataclasses import replace

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from candlemill import schemas
from candlemill.sources.files import Folder
from candlemill.sources.tables import BAR_KEY, Table

DEFAULT_BUCKETS = 16


class Warehouse:
    """A catalog database whose tables are stored in subdirectories of `root`.

    Args:
        spark: the Spark session.
        root: a directory shared by all executors.
        buckets: the number of symbol buckets per date in new raw and calc tables. Reading or
            repairing a single symbol touches only one bucket.
        database: the database name in the catalog. Derived from `root` by default.

    Attributes:
        raw: all bars as received.
        calc: one row per symbol and timestamp, with all indicators.
        bookmarks: the latest checkpoint for each series in the calc table.
        daily_bookmarks: end-of-day checkpoints for each series, from which repairs start.
        open_poll: bars buffered by the live rule until their poll closes.
        settled_days: finalized dates, each with its latest raw load ID at finalization.
        rejected_bars: quarantined bars, with the rejection reason.
        rejected_frames: quarantined frames and events, with the rejection reason and original text.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        buckets: int = DEFAULT_BUCKETS,
        database: str | None = None,
    ) -> None:
        digest = hashlib.sha256(Folder(spark, root).uri.encode()).hexdigest()
        self.spark = spark
        self.root = root.rstrip("/")
        self.buckets = buckets
        self.database = database or f"candlemill_{digest[:16]}"
        self.raw = self.bars("raw", schemas.BAR, key=())
        self.calc = self.bars("calc", schemas.CALC_SCHEMA)
        self.bookmarks = self.table("bookmarks", schemas.CHECKPOINT_SCHEMA, time=None)
        self.daily_bookmarks = self.table(
            "daily_bookmarks",
            schemas.DAILY_CHECKPOINT_SCHEMA,
            key=("sym", "trade_date"),
        )
        self.open_poll = self.table("open_poll", schemas.FEED_BAR_SCHEMA, time=None)
        self.settled_days = self.table(
            "settled_days", schemas.FINALIZED_DAY_SCHEMA, time=None
        )
        self.rejected_bars = self.table(
            "rejected_bars", schemas.REJECTED_BAR_SCHEMA, time=None
        )
        self.rejected_frames = self.table(
            "rejected_frames", schemas.REJECTED_FRAME_SCHEMA, time=None
        )

    def create(self) -> None:
        """Create the database and the raw and calc tables if they do not exist."""
        self.raw.create()
        self.calc.create()

    def path(self, name: str) -> str:
        """Return the path of `name` under the warehouse root."""
        return f"{self.root}/{name}"

    def table(
        self,
        name: str,
        schema: StructType,
        key: tuple[str, ...] = (),
        time: str | None = "s",
    ) -> Table:
        """Return the table with the given name."""
        return Table(
            self.spark, f"{self.database}.{name}", self.path(name), schema, key, time
        )

    def bars(
        self, name: str, schema: StructType, key: tuple[str, ...] = BAR_KEY
    ) -> Table:
        """Return the table with the given name, bucketed by symbol for bar-level data volumes."""
        return replace(self.table(name, schema, key), buckets=self.buckets)
