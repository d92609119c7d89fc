"""The command line: one subcommand per job."""

import argparse
import inspect
import time
from collections.abc import Callable, Sequence
from contextlib import suppress
from dataclasses import fields
from datetime import UTC, date, datetime, timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from candlemill import schemas
from candlemill.jobs import settlement, warehouse
from candlemill.jobs.database import calculate_in_database, load_bars
from candlemill.jobs.day_counts import day_count_table
from candlemill.jobs.extracts import extract_day
from candlemill.operators.daily import open_and_close
from candlemill.periods import Periods
from candlemill.queries import (
    bars,
    feed,
    indicators,
    learning,
    market,
    signals,
    storage,
    streams,
)
from candlemill.session import build_session
from candlemill.sources.csv_export import write_csv
from candlemill.sources.database import Database
from candlemill.sources.inbox import parquet_stream, text_frame_stream
from candlemill.sources.warehouse import Warehouse
from candlemill.streaming.logger import (
    STEADY_POLL_SECONDS,
    WARMUP_POLL_SECONDS,
    LiveLogger,
)
from candlemill.streaming.rollover import DayLog
from candlemill.streaming.sinks import Schedule, stop_between_batches

Arguments = argparse.Namespace


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run the subcommand that the arguments name, in a new session unless one is given."""
    args = _build_parser().parse_args(argv)
    args.run(spark or build_session(), args)


def discover_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """The public functions of the query modules."""
    return {
        name: function
        for module in (
            bars,
            feed,
            indicators,
            learning,
            market,
            signals,
            storage,
            streams,
        )
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def _query(spark: SparkSession, args: Arguments) -> None:
    """Run a named query over a folder of market data, and show or store its result."""
    result = discover_queries()[args.name](spark, args.data)
    if args.out:
        result.write.parquet(args.out)
    else:
        result.show(truncate=False)


def _build(spark: SparkSession, args: Arguments) -> None:
    """Record a history of bars, and build the calc table and its bookmarks from it."""
    history = _read(spark, args.bars, schemas.BAR)
    warehouse.build(Warehouse(spark, args.warehouse), history, _periods_from_args(args))


def _backfill(spark: SparkSession, args: Arguments) -> None:
    """Rebuild the raw table, the calc table and its bookmarks from landed frames."""
    frames = _read(spark, args.frames, schemas.FRAME_SCHEMA)
    warehouse.backfill(
        Warehouse(spark, args.warehouse), frames, _periods_from_args(args)
    )


def _update(spark: SparkSession, args: Arguments) -> None:
    """Record new bars, and extend the calc table with them."""
    load = _read(spark, args.bars, schemas.BAR)
    warehouse.load(
        Warehouse(spark, args.warehouse), load, _periods_from_args(args), args.live_rule
    )


def _repair(spark: SparkSession, args: Arguments) -> None:
    """Repair the calc table with bars that were missed or revised."""
    late = _read(spark, args.bars, schemas.BAR)
    warehouse.repair(Warehouse(spark, args.warehouse), late, _periods_from_args(args))


def _settle(spark: SparkSession, args: Arguments) -> None:
    """After the close: take in the late bars that were recorded, and tidy their dates up."""
    for day in settlement.settle(
        Warehouse(spark, args.warehouse), _periods_from_args(args)
    ):
        print(f"settled {day}")


def _compact(spark: SparkSession, args: Arguments) -> None:
    """Rewrite the dates of the raw and calc tables that were appended to, in symbol buckets."""
    tables = Warehouse(spark, args.warehouse)
    tables.raw.compact()
    tables.calc.compact()


def _unused(spark: SparkSession, args: Arguments) -> None:
    """Print the folders that the warehouse's tables no longer read."""
    tables = Warehouse(spark, args.warehouse)
    log = DayLog.of(tables)
    counts = day_count_table(tables.calc)
    states = (
        tables.bookmarks,
        tables.daily_bookmarks,
        tables.open_poll,
        tables.settled_days,
    )
    logger_tables = (tables.raw, tables.calc, *states, counts)
    quarantines = (tables.rejected_bars, tables.rejected_frames)
    for table in (*logger_tables, *quarantines, log.current, log.history, log.ledger):
        for folder in table.unused_folders():
            print(folder)


def _export(spark: SparkSession, args: Arguments) -> None:
    """Export the calc table as CSV into a new folder."""
    write_csv(Warehouse(spark, args.warehouse).calc, args.out)


def _extract(spark: SparkSession, args: Arguments) -> None:
    """Export one symbol's calc rows of a UTC date, and the rows that lead into it, as CSV."""
    rows = extract_day(Warehouse(spark, args.warehouse).calc, args.symbol, args.date)
    write_csv(rows.select(*schemas.CALC_COLUMNS), args.out)


def _database(spark: SparkSession, args: Arguments) -> None:
    """Load bars into the session's SQL database, and bring its calc table up to date."""
    database = Database.of_session(spark)
    tables = Warehouse(spark, args.warehouse)
    load_bars(
        _read(spark, args.bars, schemas.BAR), database, tables.rejected_bars, args.label
    )
    calculate_in_database(database, _periods_from_args(args))


def _open_close(spark: SparkSession, args: Arguments) -> None:
    """Print one symbol's open and close on a UTC date."""
    start = datetime.combine(args.date, datetime.min.time(), UTC)
    on_date = (F.col("s") >= start) & (F.col("s") < start + timedelta(days=1))
    own = _read(spark, args.bars, schemas.BAR).where(
        on_date & (F.col("sym") == args.symbol)
    )
    day = open_and_close(own).first()
    if day is None:
        raise SystemExit(f"{args.symbol} has no bars on {args.date}")
    print(f"{args.symbol} {args.date}: open {day.open}, close {day.close}")


def _live(spark: SparkSession, args: Arguments) -> None:
    """Keep the raw and calc tables current from an inbox. Ctrl-C stops and exports."""
    if args.text:
        frames = text_frame_stream(spark, args.inbox)
    else:
        frames = parquet_stream(spark, args.inbox, schemas.FRAME_SCHEMA)
    read_connections = partial(
        _read, spark, args.connections, schemas.CONNECTION_SCHEMA
    )
    logger = LiveLogger(
        frames,
        Warehouse(spark, args.warehouse),
        args.out,
        database=Database.of_session(spark) if args.database else None,
        connections=read_connections if args.connections else None,
        symbols=args.symbols,
        live_rule=args.live_rule,
        periods=_periods_from_args(args),
    )
    with suppress(KeyboardInterrupt):
        if args.once:
            logger.catch_up()
        while not args.once:
            logger.keep_polling()
            time.sleep(WARMUP_POLL_SECONDS)
    print(f"exported to {logger.stop()}")


def _rollover(spark: SparkSession, args: Arguments) -> None:
    """Log polled bars from an inbox, and close each finished day into history. Ctrl-C stops."""
    tables = Warehouse(spark, args.warehouse)
    log = DayLog.of(tables)
    polled = parquet_stream(spark, args.inbox, schemas.POLLED_BAR_SCHEMA)
    log.begin_with(_read(spark, args.bars, schemas.BAR))
    seconds = None if args.once else STEADY_POLL_SECONDS
    query = log.start(polled, Schedule(tables.path("rollover"), seconds))
    with suppress(KeyboardInterrupt):
        query.awaitTermination()
    stop_between_batches(query)


def _read(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    return spark.read.schema(schema).parquet(path).select(*schema.names)


def _periods_from_args(args: Arguments) -> Periods:
    return Periods(
        **{field.name: getattr(args, field.name) for field in fields(Periods)}
    )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="candlemill", description="Price bars and indicators."
    )
    commands = parser.add_subparsers(required=True, metavar="command")
    paths = {
        "bars": "Parquet file or folder of bars",
        "data": "folder of market data",
        "frames": "Parquet file or folder of frames",
        "inbox": "folder in which the feed lands its files",
        "out": "folder to write to",
        "warehouse": "folder of the stored tables",
    }

    def command(
        run: Callable, *needed: str, periods: bool = False
    ) -> argparse.ArgumentParser:
        name = run.__name__.strip("_").replace("_", "-")
        sub = commands.add_parser(name, help=run.__doc__, description=run.__doc__)
        sub.set_defaults(run=run)
        for path in needed:
            sub.add_argument(f"--{path}", required=True, help=paths[path])
        for field in fields(Periods) if periods else ():
            option = f"--{field.name.replace('_', '-')}"
            sub.add_argument(
                option, type=field.type, default=field.default, metavar="N"
            )
        return sub

    query = command(_query, "data")
    query.add_argument(
        "name", choices=sorted(discover_queries()), metavar="name", help="%(choices)s"
    )
    query.add_argument("--out", help="new folder for the result, as Parquet")
    command(_build, "bars", "warehouse", periods=True)
    command(_backfill, "frames", "warehouse", periods=True)
    update = command(_update, "bars", "warehouse", periods=True)
    command(_repair, "bars", "warehouse", periods=True)
    command(_settle, "warehouse", periods=True)
    command(_compact, "warehouse")
    command(_unused, "warehouse")
    command(_export, "warehouse", "out")
    database = command(_database, "bars", "warehouse", periods=True)
    database.add_argument(
        "--label", default="", help="name of the load; a rerun adds nothing"
    )
    for sub in (command(_open_close, "bars"), command(_extract, "warehouse", "out")):
        sub.add_argument("symbol")
        sub.add_argument("date", type=date.fromisoformat)
    live = command(_live, "inbox", "warehouse", "out", periods=True)
    live.add_argument("--symbols", nargs="+", help="record only these symbols")
    live.add_argument(
        "--connections", help="Parquet table of what each connection subscribed to"
    )
    live.add_argument(
        "--database", action="store_true", help="keep the tables in the SQL database"
    )
    live.add_argument(
        "--text", action="store_true", help="files hold one frame per line"
    )
    for sub in (live, command(_rollover, "bars", "inbox", "warehouse")):
        sub.add_argument(
            "--once", action="store_true", help="work off what has landed, then stop"
        )
    for sub in (update, live):
        sub.add_argument(
            "--live-rule", action="store_true", help="restart averages at every poll"
        )
    return parser
