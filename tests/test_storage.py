"""Tests for catalog tables and CSV exports."""

import csv
from collections import defaultdict
from dataclasses import replace
from datetime import UTC, date, datetime
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from candlemill import schemas
from candlemill.plans.scratch import SHARED_FOLDER_SETTING, scratch_folder
from candlemill.sources import tables
from candlemill.sources.catalog import CatalogEntry, Partition
from candlemill.sources.leftovers import RETENTION_SETTING
from candlemill.sources.tables import Table
from candlemill.sources.warehouse import Warehouse
from tests.comparing import assert_same_rows
from tests.failures import damaged, dying_after, fail_first_task_attempts
from tests.samples import (
    Bar,
    to_arrow_table,
    make_df,
    make_bars_from_closes,
    make_dirty_bars,
    collect_records,
)

SECONDS_PER_DAY = 86_400
MONTHLY_STEP_SECONDS = 31 * SECONDS_PER_DAY


@pytest.fixture
def table(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "a folder, 'oddly' named")).bars(
        "bars", schemas.BAR
    )


def unregister_table(table):
    """Drop the table from the catalog to simulate a new session without a metastore."""
    table.spark.sql(f"DROP TABLE {table.name}")


def collect_closes(df):
    return [row["c"] for row in collect_records(df)]


def test_round_trip_preserves_all_rows(spark, table):
    min_date_bar = Bar(datetime(1, 1, 1, tzinfo=UTC), 1.0, 1.0, 1.0, 1.0, "OLD")
    rows = [*make_dirty_bars(), min_date_bar]
    assert table.read().dtypes == make_df(spark, []).dtypes and table.read().isEmpty()
    table.append(fail_first_task_attempts(make_df(spark, rows)))
    table.create()
    assert_same_rows(table.read(), to_arrow_table(rows))


def test_labelled_append_is_idempotent(spark, table):
    for label in ("hourly-1", "hourly-1", "1", "", ""):
        table.append(make_df(spark, make_bars_from_closes([1])), label)
    assert table.read().count() == 4


def test_numbered_label_is_high_water_mark_for_its_source(spark, table):
    table.append(make_df(spark, []), "stream#9.10")
    assert all(map(table.has_load, ["stream#9.10", "stream#9.9", "stream#8.11"]))
    assert not any(map(table.has_load, ["stream#9.11", "stream#10", "other#1", ""]))


def test_latest_upsert_wins_and_compaction_preserves_rows(spark, table):
    table.append(
        make_df(spark, make_bars_from_closes([1, 2, 3], step=MONTHLY_STEP_SECONDS))
    )
    table.upsert(
        make_df(
            spark, make_bars_from_closes([20, 30], step=MONTHLY_STEP_SECONDS, first=1)
        )
    )
    table.upsert(
        make_df(
            spark, make_bars_from_closes([300, 400], step=MONTHLY_STEP_SECONDS, first=2)
        )
    )
    table.upsert(make_df(spark, []))
    assert collect_closes(table.read()) == [1, 20, 300, 400]
    with damaged(table.read(since=date(2024, 2, 1)).inputFiles()):
        table.compact()
    assert collect_closes(table.read()) == [1, 20, 300, 400]
    assert (
        len(table.partitions()) == 4
        and min(partition.bucket for partition in table.partitions()) >= 0
    )


def test_uncommitted_load_is_invisible_and_can_be_retried(spark, table):
    df = make_df(spark, make_bars_from_closes([1, 2]))
    with dying_after(Table, "_write"):
        table.append(df, "day")
    assert table.read().isEmpty() and not table.has_load("day")
    table.append(df, "day")
    assert collect_closes(table.read()) == [1, 2]


@pytest.mark.parametrize("session_ends", [False, True])
def test_replace_is_atomic_when_interrupted_after_any_statement(
    spark, table, session_ends
):
    table.append(make_df(spark, make_bars_from_closes([0, 0], step=SECONDS_PER_DAY)))
    for n_statements in range(1, 5):
        label, updated_df = f"revision#{n_statements}", table.read().withColumn(
            "c", F.col("c") + 1
        )
        with dying_after(CatalogEntry, "_alter", n_statements):
            table.replace(updated_df, label)
        if session_ends:
            unregister_table(table)
        assert (
            collect_closes(table.read())
            == [n_statements - (not table.has_load(label))] * 2
        )
        table.replace(table.read().withColumn("c", F.col("c") + 1), label)
    assert collect_closes(table.read()) == [4, 4]


def test_new_session_recovers_rows_and_labels_despite_truncated_catalog_snapshot(
    spark, table
):
    table.append(make_df(spark, make_bars_from_closes([1])), "first")
    table.append(make_df(spark, make_bars_from_closes([2], first=1)), "second")
    snapshot_path = Path(table.path, "_catalog-0")
    snapshot_path.write_text(snapshot_path.read_text()[:-20])
    unregister_table(table)
    assert table.has_load("first") and not table.has_load("second")
    table.append(make_df(spark, make_bars_from_closes([2], first=1)), "second")
    unregister_table(table)
    assert collect_closes(table.read()) == [1, 2]


def test_replace_keeps_old_files_and_does_not_affect_planned_queries(spark, table):
    table.append(make_df(spark, make_bars_from_closes([1])))
    planned_df = table.read().select("c")
    files_before = set(Path(table.path).rglob("*"))
    planned_df.collect()
    table.replace(table.read().withColumn("c", F.col("c") + 1))
    assert (planned_df.collect(), collect_closes(table.read())) == ([(1,)], [2])
    assert files_before < set(Path(table.path).rglob("*"))


def test_sql_and_dataframe_reads_prune_date_partitions(spark, table):
    table.append(
        make_df(spark, make_bars_from_closes(range(6), step=MONTHLY_STEP_SECONDS // 2))
    )
    sql_df = spark.sql(f"SELECT * FROM {table.name} WHERE utc_day >= '2024-02-10'")
    for recent_df in (table.read(since=date(2024, 2, 10)), sql_df):
        assert (
            collect_closes(recent_df) == [3, 4, 5] and len(recent_df.inputFiles()) == 3
        )


def test_polls_are_compacted_incrementally_without_reading_other_dates(
    spark, table, monkeypatch
):
    monkeypatch.setattr(tables, "MERGE_RUNS", (9, 3))
    for second in range(2):
        table.append(
            make_df(spark, make_bars_from_closes([-1], first=second - SECONDS_PER_DAY))
        )
    with damaged(table.read().inputFiles()):
        for poll in range(16):
            bars_df = make_df(spark, make_bars_from_closes([poll], first=poll))
            if poll == 3:
                # Three statements commit the poll, and the fifth relocates the compacted partition.
                with dying_after(CatalogEntry, "_alter", 5):
                    table.append(bars_df, f"polls#{poll}")
            table.append(bars_df, f"polls#{poll}")
    unregister_table(table)
    assert collect_closes(table.read()) == [-1, -1, *range(16)]
    assert len(table.read(since=date(2024, 1, 2)).inputFiles()) <= 6


def test_run_deletes_only_its_own_superseded_directories(
    spark, table, configure, monkeypatch
):
    configure({RETENTION_SETTING: "0"})
    monkeypatch.setattr(tables, "MERGE_RUNS", (3,))
    previous_run_table = replace(table)
    previous_run_table.append(make_df(spark, make_bars_from_closes([-1])))
    (previous_run_dir,) = Path(table.path).glob("0*")

    table.replace(
        make_df(spark, make_bars_from_closes([-2, -1], step=SECONDS_PER_DAY, first=-2))
    )
    table.upsert(
        make_df(spark, make_bars_from_closes([-10], first=-1, step=SECONDS_PER_DAY))
    )
    table.append(make_df(spark, []))
    for poll in range(5):
        table.append(make_df(spark, make_bars_from_closes([poll], first=poll)))
    assert collect_closes(table.read()) == [-2, -10, *range(5)]
    assert [Path(directory).name for directory in table.unused_folders()] == [
        previous_run_dir.name
    ]


def test_directory_is_retained_when_later_call_completes_its_commit(
    spark, table, configure
):
    configure({RETENTION_SETTING: "0"})
    table.create()
    with dying_after(CatalogEntry, "_alter"):
        table.append(make_df(spark, make_bars_from_closes([1])))
    table.drop_days([date.min])
    table.append(make_df(spark, make_bars_from_closes([2], first=1)))
    assert collect_closes(table.read()) == [1, 2]


def test_trading_day_of_polls_never_exceeds_fifty_partitions():
    partitions, load_id, max_partitions = [], 0, 0
    for _ in range(4_680):
        load_id += 1
        groups = defaultdict(list)
        for partition in [*partitions, Partition("2024-01-02", -1, load_id)]:
            groups[tables._compaction_key(partition, load_id)].append(partition)
        partitions = [max(group) for group in groups.values()]
        load_id += sum(len(group) > 1 for group in groups.values())
        max_partitions = max(max_partitions, len(partitions))
    assert max_partitions <= 50


def test_symbol_filter_skips_parquet_pages_of_other_symbols(spark, table):
    timestamp = F.timestamp_seconds(F.col("id") / 100)
    symbol = F.format_string("S%d", F.col("id") % 100)
    prices = dict.fromkeys(schemas.PRICE_COLUMNS, F.col("id"))
    table.append(
        spark.range(40_000).withColumns({"s": timestamp, "sym": symbol, **prices})
    )
    symbol_df = table.read(symbols=["S42"])
    assert len(symbol_df.collect()) == 400
    scan_node = symbol_df._jdf.queryExecution().executedPlan().collectLeaves().head()
    assert scan_node.metrics().apply("numOutputRows").value() <= 1_100


def test_scratch_directories_are_unique_and_under_shared_directory(spark):
    first = scratch_folder(spark, "job")
    second = scratch_folder(spark, "job")
    assert first != second and first.startswith(
        spark.conf.get(SHARED_FOLDER_SETTING, "")
    )


def test_creating_existing_tables_preserves_rows_and_buckets(spark, tmp_path):
    (bar,) = make_bars_from_closes([1])
    Warehouse(spark, str(tmp_path), buckets=7, database="named").raw.replace(
        make_df(spark, [bar])
    )
    reopened = Warehouse(spark, str(tmp_path), buckets=2, database="named")
    reopened.create()
    reopened.raw.append(make_df(spark, [bar, Bar(*[None] * 6)]))
    assert_same_rows(reopened.raw.read(), to_arrow_table([bar, bar, Bar(*[None] * 6)]))
    assert reopened.raw.read(symbols=[bar.sym]).count() == 2
    assert tuple(spark.table("named.calc").columns[:27]) == schemas.CALC_COLUMNS
