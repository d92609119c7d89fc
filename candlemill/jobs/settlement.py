"""End-of-day job that applies late-arriving bars to the calc table.

Batch loads and the live logger write late or revised bars to the raw table without recomputing
their calc rows. The catalog tracks which dates have had raw loads since the last settlement, so
only those are compared with the calc table, and each changed symbol resumes from a daily bookmark.
The cost of a nightly run therefore does not grow with the history.
"""

import pyarrow as pa
from pyspark.sql import functions as F

from candlemill.jobs.daily_bookmarks import catch_up
from candlemill.jobs.warehouse import repair
from candlemill.periods import DEFAULT_PERIODS, Periods
from candlemill.sources.catalog import NULL_PARTITION
from candlemill.sources.warehouse import Warehouse


def settle(tables: Warehouse, periods: Periods = DEFAULT_PERIODS) -> list[str]:
    """Repair, compact and bookmark the data ingested since the last run, and return its dates.

    Call this after the logger has shut down cleanly. The first run compares all dates. Every step
    is idempotent and the dates are marked as settled last, so the next run completes a failed one.

    As in a backfill, bars from all connections are included, and repaired rows get continuous
    averages. Do not settle a table that must preserve values computed with the live rule.
    """
    loads_by_day = get_unsettled_days(tables)
    if loads_by_day:
        repair(tables, tables.raw.read_days(loads_by_day), periods)
        tables.raw.compact()
        tables.calc.compact()
        catch_up(tables.calc, tables.daily_bookmarks, periods)
        settled_rows = pa.table(
            {"trade_date": list(loads_by_day), "raw_load": list(loads_by_day.values())}
        )
        tables.settled_days.append(tables.spark.createDataFrame(settled_rows))
    return list(loads_by_day)


def get_unsettled_days(tables: Warehouse) -> dict[str, int]:
    """Map each UTC date with a raw load since the last settlement to its latest load id."""
    watermark = tables.settled_days.read().agg(F.max("raw_load")).first()[0] or 0
    latest_loads = dict(
        sorted((partition.day, partition.load) for partition in tables.raw.partitions())
    )
    return {
        day: load_id
        for day, load_id in latest_loads.items()
        if load_id > watermark and day != NULL_PARTITION
    }
