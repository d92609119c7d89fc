"""Tests for how often jobs scan their input and how many rows reach expensive steps."""

from pyspark.sql import functions as F

from candlemill import schemas
from candlemill.operators import daily, indicators
from candlemill.plans.segments import Cuts
from tests.samples import make_df, make_bars_from_closes, make_random_walk

SECONDS_PER_DAY = 86_400


def spy_on_input_row_counts(monkeypatch, module, function_name):
    """Patch a function and return a list that records the input row count of each call."""
    original = getattr(module, function_name)
    row_counts = []

    def spy(df, *args):
        row_counts.append(df.count())
        return original(df, *args)

    monkeypatch.setattr(module, function_name, spy)
    return row_counts


def test_segment_boundaries_are_found_in_one_scan_for_long_series_only(
    spark, as_if_huge
):
    bars = make_random_walk(200, "LONG") + make_random_walk(60)
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    df = make_df(spark, bars).mapInArrow(count_rows, schemas.BAR)
    boundaries = Cuts.find(df, ["sym"], "s", min_rows=1)
    assert {row.sym for row in boundaries.ranges.collect()} == {"LONG"}
    assert rows_read.value == len(bars)
    assert Cuts.find(df.where(F.col("sym") != "LONG"), ["sym"], "s", min_rows=1) is None


def test_lookup_aggregates_only_requested_days(spark, monkeypatch):
    row_counts = spy_on_input_row_counts(monkeypatch, daily, "day_ends")
    requested_bars = make_bars_from_closes([5, 6, 7])
    raw_df = make_df(
        spark,
        requested_bars
        + make_bars_from_closes([8] * 50, first=SECONDS_PER_DAY)
        + make_bars_from_closes([9] * 50, "BBB"),
    )
    requests_df = make_df(
        spark, [(n, "AAA", "2024-01-02") for n in range(4)], schemas.REQUEST_SCHEMA
    )
    responses = (
        daily.answer_requests(requests_df, raw_df).select("open", "close").collect()
    )
    assert responses == [(5, 7)] * 4 and row_counts == [len(requested_bars)]


def test_seed_values_use_only_warmup_bars(spark, monkeypatch):
    row_counts = spy_on_input_row_counts(monkeypatch, indicators, "indicator_series")
    seeds_df = indicators.seed_values(
        make_df(spark, make_random_walk(400) + make_random_walk(5, "NEW"))
    )
    assert seeds_df.count() == 2 and row_counts == [29 + 5]
