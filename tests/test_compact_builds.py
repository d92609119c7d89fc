"""Tests that building and exporting a calc table materializes no intermediate copy of its rows."""

import csv
from pathlib import Path

import pytest
from candlemill.jobs.calc_build import build_with_bookmarks
from tests import by_hand
from tests.comparing import assert_same_rows
from tests.samples import make_df, make_random_walk
from tests.traffic import watching, count_calc_row_transfers


def assert_ordered_export(export_dir, n_rows, max_rows_per_file):
    paths = sorted(Path(export_dir).glob("*.csv"))
    rows_by_file = [list(csv.reader(path.open(newline="")))[1:] for path in paths]
    rows = sum(rows_by_file, [])
    assert max(map(len, rows_by_file)) <= max_rows_per_file
    assert [int(row[0]) for row in rows] == list(range(n_rows))
    assert rows == sorted(rows, key=lambda row: (row[1], row[6]))


def test_build_does_not_shuffle_or_checkpoint_calc_rows(spark, warehouse):
    # EDGE's first ADX falls on the last bar of a date and looks ahead to a bar on the next date.
    bars = (
        make_random_walk(200)
        + make_random_walk(40, "EDGE", step=1_250)
        + make_random_walk(3, "NEW")
    )
    with watching() as transfers:
        build_with_bookmarks(make_df(spark, bars), warehouse.calc, warehouse.bookmarks)
    assert transfers and count_calc_row_transfers(transfers) == 0
    assert_same_rows(warehouse.calc.read(), by_hand.build_calc_table(bars))
