"""Logging of polled bars to a current-day table, with rollover of completed days into history."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from candlemill import schemas
from candlemill.functions.prices import is_complete_bar
from candlemill.functions.times import utc_date
from candlemill.jobs.bar_tables import get_distinct_dates
from candlemill.operators.cleaning import (
    clean_bars,
    complete_bars,
    distinct_bars,
    incomplete_bars,
)
from candlemill.plans.metrics import compute, observe
from candlemill.plans.scratch import materialize
from candlemill.sources.tables import BAR_KEY, Table
from candlemill.sources.warehouse import Warehouse
from candlemill.streaming.sinks import Schedule, store_batches

_LEDGER_KEY = ("log_date", "trade_date")


@dataclass(frozen=True)
class DayLog:
    """The tables of a bar log that rolls over at UTC midnight.

    A bar's `log_date` comes from its poll time and its `trade_date` from its own timestamp. A log
    date closes once any row with a later log date arrives, even if it is not a valid bar.

    Attributes:
        current: complete bars for the open log date, including duplicates.
        history: the highest-valued version of each bar from closed log dates, including late bars.
        ledger: audit counts per closed log date and trade date.
        quarantine: incomplete rows.
    """

    current: Table
    history: Table
    ledger: Table
    quarantine: Table

    @classmethod
    def of(cls, warehouse: Warehouse) -> "DayLog":
        """Return the day log for a warehouse."""
        return cls(
            warehouse.table("current_day", schemas.POLLED_BAR_SCHEMA, time="polled_at"),
            warehouse.bars("history", schemas.BAR),
            warehouse.table("ledger", schemas.CLOSED_DAY_SCHEMA, time=None),
            warehouse.rejected_bars,
        )

    def begin_with(self, raw: DataFrame) -> None:
        """Seed the history table with cleaned raw bars if it has never been written to."""
        if self.history.is_new():
            self.quarantine.append(incomplete_bars(raw), self.history.next_label())
            self.history.replace(clean_bars(raw))

    def start(self, bars: DataFrame, schedule: Schedule) -> StreamingQuery:
        """Start logging a stream of bars, which must arrive in `polled_at` order."""
        return store_batches(bars, self._store, schedule)

    def report(self) -> DataFrame:
        """Return the ledger plus row counts for the open log date, whose other metrics are null."""
        open_groups = _dated(self.current.read()).groupBy(*_LEDGER_KEY)
        counts = open_groups.agg(F.count("*").alias("n_rows"))
        return self.ledger.read().unionByName(counts, allowMissingColumns=True)

    def _store(self, batch: DataFrame, label: str) -> None:
        def append_complete_bars(rows: DataFrame) -> None:
            self.current.append(complete_bars(rows), label)

        metrics = observe(
            batch,
            compute if self.current.has_load(label) else append_complete_bars,
            n_incomplete=F.count_if(~is_complete_bar()),
            today=F.max(utc_date("polled_at")).cast("string"),
        )
        if metrics["n_incomplete"]:
            self.quarantine.append(incomplete_bars(batch), label)
        latest_date = metrics["today"] or ""
        if completed_dates := {
            p.day for p in self.current.partitions() if p.day < latest_date
        }:
            self._close(completed_dates, label)

    def _close(self, log_dates: set[str], label: str) -> None:
        """Roll over log dates. Write the ledger before history changes; drop logged rows last."""
        logged = _dated(self.current.read_days(log_dates))
        stored = self.history.read_days(get_distinct_dates(logged, F.col("trade_date")))
        versions = materialize(_bar_versions(stored, logged))
        self.ledger.append(_ledger_entries(versions), label)
        changes = versions.where("log_date IS NOT NULL AND (added OR replaced)")
        self.history.upsert(clean_bars(changes), label)
        self.current.drop_days(log_dates)


def _dated(bars: DataFrame) -> DataFrame:
    date_cols = {"log_date": utc_date("polled_at"), "trade_date": utc_date("s")}
    return bars.withColumns(date_cols).drop("polled_at")


def _bar_versions(stored: DataFrame, logged: DataFrame) -> DataFrame:
    """Return each bar's stored and per-log-date versions, with `added` and `replaced` flags."""
    deduplicated = distinct_bars(logged, F.count("*").alias("n_rows"))
    versions = deduplicated.unionByName(
        stored.withColumn("trade_date", utc_date("s")), True
    )
    window = Window.partitionBy(*BAR_KEY).orderBy("log_date")
    prices = F.struct(*schemas.PRICE_COLUMNS)
    previous_max = F.max(prices).over(window.rowsBetween(Window.unboundedPreceding, -1))
    return versions.withColumns(
        {"added": previous_max.isNull(), "replaced": prices > previous_max}
    )


def _ledger_entries(versions: DataFrame) -> DataFrame:
    """Build ledger entries. Stored bars count as added on a null log date, which sorts first."""
    entries = versions.groupBy(*_LEDGER_KEY).agg(
        F.sum("n_rows").alias("n_rows"),
        F.count_if("added").alias("n_added"),
        F.count_if("replaced").alias("n_replaced"),
    )
    n_stored = F.sum("n_added").over(
        Window.partitionBy("trade_date").orderBy("log_date")
    )
    return entries.withColumn("n_stored", n_stored).dropna(subset="log_date")
