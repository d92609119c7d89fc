"""Splitting long series into segments changes the partitioning but not the results."""

import re

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from candlemill.operators.cleaning import bar_series, clean_bars
from candlemill.operators.families import ALL_FAMILIES
from candlemill.operators.indicators import calc_rows, recurrence_of
from candlemill.periods import DEFAULT_PERIODS
from candlemill.plans.scan import STATE, scan
from candlemill.plans.scratch import materialize
from candlemill.plans.segments import SEGMENT, SEGMENT_ROWS_SETTING, UNSPLIT_SEGMENT
from candlemill.plans.timeline import running_max, nearest_non_null, total
from candlemill.schemas import BAR
from tests.comparing import assert_same_rows
from tests.samples import (
    START,
    make_df,
    make_dirty_bars,
    make_random_walk,
    collect_records,
)


def symbol_window():
    return Window.partitionBy("sym").orderBy("s")


def get_final_plan(df, capsys):
    df.toArrow()
    df.explain()
    return capsys.readouterr().out.split("== Initial Plan ==")[0]


@pytest.fixture(scope="module")
def dense_bars(spark):
    """Two long series of one-second bars with many flat periods; one series starts flat."""
    n_bars, rng = 130_000, np.random.default_rng(0)
    seconds = np.arange(n_bars)
    tables = []
    for sym, first_move in (("LONG", 0), ("LATE", 100)):
        is_moving = ((seconds % 600 >= 60) | (seconds < 600)) & (seconds >= first_move)
        close = (500 + np.cumsum(rng.integers(-5, 6, n_bars) * is_moving) / 100).round(
            2
        )
        timestamps = pa.array(
            int(START.timestamp()) + seconds, pa.timestamp("s", "UTC")
        )
        prices = [close, close + 0.02 * is_moving, close - 0.03 * is_moving, close]
        tables.append(pa.table([timestamps, *prices, [sym] * n_bars], BAR.names))
    return materialize(spark.createDataFrame(pa.concat_tables(tables), BAR))


def test_only_long_series_are_split_and_segment_sizes_are_bounded(spark, as_if_huge):
    bars = bar_series(make_df(spark, make_dirty_bars()), reach=10)
    segment_sizes = collect_records(
        bars.rows.groupBy("sym", SEGMENT).count(), "sym", SEGMENT
    )
    busy_segments = [row for row in segment_sizes if row["sym"] == "BUSY"]
    assert [row[SEGMENT] for row in busy_segments] == list(
        range(1, len(busy_segments) + 1)
    )
    assert all(10 <= bars.reach <= row["count"] <= 41 for row in busy_segments[:-1])
    assert [row[SEGMENT] for row in segment_sizes if row["sym"] == "BUSY "] == [
        UNSPLIT_SEGMENT
    ]


def test_bars_concentrated_in_a_few_hours_are_still_split(spark, configure):
    configure({SEGMENT_ROWS_SETTING: "2000"})
    bars = bar_series(make_df(spark, make_random_walk(12_000, step=0.5)))
    assert bars.rows.groupBy(SEGMENT).count().agg(F.max("count")).first()[0] <= 2400


def test_bounded_windows_span_segment_boundaries(spark, as_if_huge):
    def build_columns(window):
        return {
            "back": F.lag("c", 7).over(window),
            "ahead": F.lead("s", 3).over(window),
            "around": F.max("h").over(window.rowsBetween(-7, 3)),
        }

    raw_df = make_df(spark, make_dirty_bars())
    actual_df = (
        bar_series(raw_df, reach=7)
        .with_neighbours(build_columns, before=7, after=3)
        .select("*")
    )
    assert_same_rows(
        actual_df, clean_bars(raw_df).withColumns(build_columns(symbol_window()))
    )


def test_running_aggregates_propagate_across_empty_segments(spark, as_if_huge):
    raw_df = make_df(spark, make_dirty_bars())
    sparse_ts = F.when(F.hash("s") % 97 == 0, F.col("s"))
    is_even_day = F.floor(F.unix_seconds("s") / 86_400) % 2 == 0
    actual_df = (
        bar_series(raw_df, reach=1)
        .where(is_even_day)
        .with_position()
        .with_earlier(
            sum=total(F.col("c")),
            top=running_max(F.col("h")),
            last=nearest_non_null(sparse_ts),
        )
        .with_later(next=nearest_non_null(sparse_ts))
        .select("sym", "s", "i", "sum", "top", "last", "next")
    )
    preceding = symbol_window().rowsBetween(Window.unboundedPreceding, -1)
    following = symbol_window().rowsBetween(1, Window.unboundedFollowing)
    expected_df = clean_bars(raw_df.where(is_even_day)).select(
        "sym",
        "s",
        F.count("*").over(preceding).alias("i"),
        F.sum("c").over(preceding).alias("sum"),
        F.max("h").over(preceding).alias("top"),
        F.last(sparse_ts, True).over(preceding).alias("last"),
        F.first(sparse_ts, True).over(following).alias("next"),
    )
    assert_same_rows(actual_df, expected_df)


def test_window_exceeding_reach_raises(spark):
    bars = bar_series(make_df(spark, make_random_walk(5)), reach=2)
    with pytest.raises(ValueError, match="only 2 rows"):
        bars.with_neighbours(
            lambda window: {"far": F.lag("c", 3).over(window)}, before=3
        )


def test_segments_longer_than_recurrence_memory_skip_extra_averaging_passes(
    dense_bars, configure, capsys
):
    expected = calc_rows(dense_bars).toArrow()
    configure({SEGMENT_ROWS_SETTING: "25000"})
    assert (
        bar_series(dense_bars).reach
        > recurrence_of(ALL_FAMILIES, DEFAULT_PERIODS).memory
    )
    configure({SEGMENT_ROWS_SETTING: "35000"})
    segmented_df = calc_rows(dense_bars)
    assert_same_rows(segmented_df, expected)
    plan = get_final_plan(segmented_df, capsys)
    # Two stages compute and chain the segment summaries for the averages, two more do so for
    # the gaps in DX, and one computes the result.
    assert plan.count("MapInArrow") == 5
    assert "ReusedExchange" in plan


def test_scan_applies_initial_states_from_an_aggregation(dense_bars, configure):
    bars = bar_series(dense_bars)
    recurrence = recurrence_of([], DEFAULT_PERIODS)
    configure({"spark.sql.shuffle.partitions": str(bars.tasks)})
    state = F.array(
        F.count("*").cast("double"), *map(F.lit, recurrence.fresh[1:].tolist())
    )
    scanned = scan(
        bars, recurrence, initial=dense_bars.groupBy("sym").agg(state.alias(STATE))
    )
    assert scanned.rows.agg(F.min("i")).first()[0] == 130_000


def test_short_series_use_one_shuffle_one_sort_and_one_python_stage(
    spark, data_folder, capsys
):
    raw_df = spark.read.parquet(f"{data_folder}/raw_bars.parquet")
    plan = get_final_plan(calc_rows(raw_df), capsys)
    assert [
        plan.count(operator) for operator in ("Exchange ", "Sort [", "MapInArrow")
    ] == [1, 1, 1]
    assert "PushedFilters: [IsNotNull(s), IsNotNull(sym)" in plan


def test_duplicate_bars_are_partially_aggregated_before_shuffle(
    spark, as_if_huge, capsys
):
    bars = make_random_walk(200)
    plan = get_final_plan(
        bar_series(make_df(spark, bars + [bars[0]] * 100), reach=1).rows, capsys
    )
    assert re.search(
        r"Exchange hashpartitioning\(sym#\d+, s#\d+.*\n.*partial_max", plan
    )
