"""One long series does not cause extra scan passes over the other series."""

from pyspark.sql import functions as F

from candlemill.operators.cleaning import bar_series
from candlemill.operators.indicators import recurrence_of
from candlemill.periods import DEFAULT_PERIODS
from candlemill.plans import scan
from tests.samples import make_df, make_random_walk


def test_unsplit_series_are_sorted_only_in_final_pass(spark, as_if_huge, monkeypatch):
    original_fn = scan._behind_starts
    symbols_per_pass = []

    def record_symbols(bars, initial_states):
        symbols_per_pass.append(set(bars.rows.agg(F.collect_set("sym")).first()[0]))
        return original_fn(bars, initial_states)

    monkeypatch.setattr(scan, "_behind_starts", record_symbols)
    bars = bar_series(
        make_df(spark, make_random_walk(200, "LONG") + make_random_walk(40)), reach=1
    )
    scan.scan(bars, recurrence_of([], DEFAULT_PERIODS))
    assert symbols_per_pass == [{"LONG"}, {"LONG", "AAA"}]
