"""Tests for the storage footprint of a history with daily bookmarks."""

from urllib.parse import urlparse

import pyarrow.parquet as pq

from candlemill.jobs.calc_build import build_with_bookmarks
from tests.samples import make_df, make_random_walk
from tests.traffic import watching


def test_history_uses_zstd_and_daily_states_are_shuffled_once(spark, warehouse):
    calc_table = warehouse.calc
    daily_table = warehouse.daily_bookmarks
    with watching() as shuffles:
        build_with_bookmarks(
            make_df(spark, make_random_walk(60)),
            calc_table,
            warehouse.bookmarks,
            daily=daily_table,
        )
    assert sum({"trade_date", "state"} <= columns for columns in shuffles) == 1
    file_metadata = [
        pq.read_metadata(urlparse(uri).path) for uri in calc_table.read().inputFiles()
    ]
    assert {
        metadata.row_group(0).column(0).compression for metadata in file_metadata
    } == {"ZSTD"}
    assert len(daily_table.read().inputFiles()) == daily_table.read().count() == 2
