"""Tests that a batch build shuffles input bars but not calc rows."""

from candlemill.jobs.calc_build import build_calc_table
from candlemill.operators.indicators import calc_rows
from candlemill.plans.segments import SEGMENT_ROWS_SETTING
from candlemill.sources.warehouse import Warehouse
from tests.comparing import assert_same_rows
from tests.traffic import make_dense_bars, watching, count_calc_row_transfers


def test_large_date_partition_is_written_in_parallel_without_shuffling_calc_rows(
    spark, tmp_path, configure
):
    configure({SEGMENT_ROWS_SETTING: "5000"})
    warehouse = Warehouse(spark, str(tmp_path), buckets=1)
    raw_df = make_dense_bars(spark, 0, 100)
    with watching() as transfers:
        build_calc_table(raw_df, warehouse.calc, warehouse.rejected_bars)
    assert transfers and count_calc_row_transfers(transfers) == 0
    assert len(warehouse.calc.read().inputFiles()) == 2
    assert_same_rows(warehouse.calc.read(), calc_rows(raw_df))
