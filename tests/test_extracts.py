"""Tests that extract rows are numbered correctly regardless of file layout."""

from candlemill.jobs.extracts import extract_day
from candlemill.sources.warehouse import Warehouse
from tests import by_hand
from tests.samples import make_random_walk, collect_records
from tests.traffic import get_shuffle_columns, count_calc_row_transfers


def test_extract_shuffles_only_when_day_spans_multiple_files(spark, tmp_path):
    calc_table = Warehouse(spark, str(tmp_path / "a folder, 100% 'odd'")).calc
    bars = make_random_walk(70)
    day = bars[-1].s.date()
    rows = by_hand.build_calc_table(bars)
    day_start_index = [bar.s.date() for bar in bars].index(day)

    def assert_row_positions(extract_df, stored_bars):
        actual = [(row["pos"], row["s"]) for row in collect_records(extract_df)]
        assert actual == list(
            enumerate((bar.s for bar in stored_bars[day_start_index - 29 :]), -29)
        )

    calc_table.append(
        spark.createDataFrame(rows.take([i for i in range(70) if i != 60]))
    )
    single_file_df = extract_day(calc_table, "AAA", day)
    assert count_calc_row_transfers(get_shuffle_columns(single_file_df)) == 0
    calc_table.append(spark.createDataFrame(rows.take([60])))
    assert_row_positions(single_file_df, bars[:60] + bars[61:])
    assert_row_positions(extract_day(calc_table, "AAA", day), bars)
    assert extract_day(calc_table, "UNKNOWN", day).isEmpty()
