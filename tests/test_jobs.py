"""Tests for the correctness, idempotency and failure recovery of batch jobs on stored tables."""

from datetime import date

import pytest
from pyspark.sql import functions as F

from candlemill import schemas
from candlemill.jobs import bar_tables, calc_build
from candlemill.jobs.extracts import extract_days
from candlemill.sources.tables import BAR_KEY, Table
from tests import by_hand
from tests.comparing import assert_same_rows
from tests.failures import fail_first_task_attempts
from tests.samples import (
    START,
    to_arrow_table,
    timestamp_at,
    make_df,
    frame_text,
    make_bars_from_closes,
    make_random_walk,
    collect_records,
)


def store_history(warehouse, bars):
    warehouse.calc.replace(
        warehouse.spark.createDataFrame(by_hand.build_calc_table(bars))
    )


def get_rows_excluding_bars(calc_table, bars):
    """Return the stored calc rows whose keys match none of the given bars."""
    unmatched_df = calc_table.read().join(
        make_df(calc_table.spark, bars), list(BAR_KEY), "anti"
    )
    return unmatched_df.select(*schemas.CALC_COLUMNS)


def test_calc_build_recovers_from_task_failures_and_quarantines_incomplete_bars(
    spark, warehouse
):
    rows = make_random_walk(40)
    raw_df = fail_first_task_attempts(make_df(spark, [*rows, rows[0]._replace(c=None)]))
    calc_build.build_calc_table(raw_df, warehouse.calc, warehouse.rejected_bars)
    assert_same_rows(warehouse.calc.read(), by_hand.build_calc_table(rows))
    assert [row.reason for row in warehouse.rejected_bars.read().collect()] == [
        "incomplete"
    ]


def test_bootstrap_uses_only_latest_bars_and_is_idempotent(spark, warehouse):
    long_series = make_random_walk(60)
    short_series = make_random_walk(28, "SHORT")
    for _ in range(2):
        calc_build.bootstrap_calc_table(
            make_df(spark, long_series + short_series), warehouse.calc, 35
        )
    assert_same_rows(warehouse.calc.read(), by_hand.build_calc_table(long_series[-35:]))


def test_backfill_is_idempotent(spark, warehouse):
    bars = make_random_walk(30)
    payloads = [frame_text(*bars[10:]), frame_text(*bars[:11]), "cut off"]
    frames_df = make_df(
        spark,
        [(n, 1, START, payload) for n, payload in enumerate(payloads)],
        schemas.FRAME_SCHEMA,
    )
    for _ in range(2):
        calc_build.backfill_from_frames(
            frames_df, warehouse.raw, warehouse.calc, warehouse.rejected_frames
        )
    assert (warehouse.raw.read().count(), warehouse.rejected_frames.read().count()) == (
        31,
        1,
    )
    assert_same_rows(warehouse.calc.read(), by_hand.build_calc_table(bars))


def test_symbol_without_bars_blocks_only_its_own_run(spark, warehouse):
    bars = make_random_walk(30)
    calc_table = warehouse.table("runs", schemas.RUN_CALC_SCHEMA)
    frames_df = make_df(
        spark, [(n, n, START, frame_text(*bars)) for n in (1, 2)], schemas.FRAME_SCHEMA
    )
    connections = [(1, START, None, "A.AAA"), (2, START, None, "A.AAA,A.SILENT")]
    connections_df = make_df(spark, connections, schemas.CONNECTION_SCHEMA)
    for _ in range(2):
        calc_build.append_logger_runs(frames_df, connections_df, calc_table)
    assert_same_rows(calc_table.read().drop("conn_id"), by_hand.build_calc_table(bars))


def test_merge_upserts_greater_versions_and_is_idempotent(spark, warehouse):
    bars_table = warehouse.table("bars", schemas.BAR, BAR_KEY)
    bars_table.append(make_df(spark, make_bars_from_closes([5, 5, 5])))
    incoming_df = make_df(spark, make_bars_from_closes([4, 5, 6, 7]))
    changes = collect_records(bar_tables.merge_bars(bars_table, incoming_df))
    assert [row["outcome"] for row in changes] == ["updated", "inserted"]
    assert bar_tables.merge_bars(bars_table, incoming_df).isEmpty()
    assert_same_rows(
        bars_table.read(), to_arrow_table(make_bars_from_closes([5, 5, 6, 7]))
    )


def test_fill_from_ticks_adds_only_missing_seconds_and_is_idempotent(spark, warehouse):
    bars_table = warehouse.table("bars", schemas.SOURCED_BAR_SCHEMA, BAR_KEY)
    bars_table.append(
        make_df(spark, make_bars_from_closes([5])).withColumn("origin", F.lit("feed"))
    )
    ticks_df = make_df(
        spark,
        [(n, "AAA", timestamp_at(n + 0.5), 9.0, timestamp_at(9)) for n in (0, 1)],
        schemas.TICK_SCHEMA,
    )
    for _ in range(2):
        bar_tables.fill_from_ticks(bars_table, ticks_df)
    stored_rows = collect_records(bars_table.read())
    assert [(row["c"], row["origin"]) for row in stored_rows] == [
        (5, "feed"),
        (9, "ticks"),
    ]


def test_extracts_include_lookback_rows_regardless_of_age(
    spark, warehouse, at_both_scales
):
    dense_bars = make_random_walk(330)
    sparse_bars = make_random_walk(40, "THIN", step=5 * 86_400)
    store_history(warehouse, dense_bars + sparse_bars)
    matched_requests = [
        (bar.sym, bar.s.date())
        for bar in (
            dense_bars[0],
            dense_bars[100],
            dense_bars[200],
            sparse_bars[3],
            sparse_bars[35],
        )
    ]
    unmatched_requests = [
        ("THIN", date(2024, 1, 3)),
        ("aaa", START.date()),
        (None, START.date()),
        ("AAA", None),
    ]
    requests_df = spark.createDataFrame(
        matched_requests * 2 + unmatched_requests, "sym string, trade_date date"
    )
    expected = []
    for sym, day in matched_requests:
        rows = by_hand.compute_indicators(dense_bars if sym == "AAA" else sparse_bars)
        day_indices = [i for i, row in enumerate(rows) if row["s"].date() == day]
        extract_indices = range(max(day_indices[0] - 29, 0), day_indices[-1] + 1)
        expected += [
            {"trade_date": day, "pos": i - day_indices[0], **rows[i]}
            for i in extract_indices
        ]
    schema = schemas.build_schema(
        schemas.build_schema(trade_date=schemas.DATE, pos=schemas.LONG),
        schemas.CALC_SCHEMA,
    )
    assert_same_rows(
        extract_days(warehouse.calc, requests_df), to_arrow_table(expected, schema)
    )
