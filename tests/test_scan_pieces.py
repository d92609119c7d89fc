"""A scan processes each segment in bounded chunks, and chunking does not affect its results."""

from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from candlemill.operators.families import ALL_FAMILIES
from candlemill.operators.indicators import calc_rows, recurrence_of
from candlemill.periods import DEFAULT_PERIODS
from candlemill.plans import scan, stretches
from candlemill.plans.recurrence import Runs
from candlemill.plans.scan import IS_SEGMENT_START, STATE
from candlemill.plans.segments import SEGMENT_ROWS_SETTING
from tests import by_hand
from tests.comparing import assert_same_rows
from tests.samples import to_arrow_table, make_df, make_dirty_bars, make_random_walk

RECURRENCE = recurrence_of(ALL_FAMILIES, DEFAULT_PERIODS)
SCANS = {
    "summaries": partial(scan._compute_end_states, ["sym"], RECURRENCE),
    "rows": partial(scan._advance, RECURRENCE, None, False, "s", None),
    "last_states": partial(scan._advance, RECURRENCE, "kept", True, "s", None),
    "hourly_states": partial(scan._advance, RECURRENCE, "kept", True, "s", 3_600),
}
TASKS = SCANS | {
    "stretches": partial(
        stretches._pack_batches, RECURRENCE, DEFAULT_PERIODS.warmup, ["i"], 100
    )
}


def make_segment(n_bars, sym, initial_state=None):
    """Build the task input for one segment, prepending a state row if `initial_state` is given."""
    state_rows = [] if initial_state is None else [list(initial_state)]
    table = to_arrow_table(
        [{"sym": sym}] * len(state_rows) + make_random_walk(n_bars, sym)
    )
    row_index = np.arange(len(table))
    states = pa.array(state_rows + [[]] * n_bars, pa.list_(pa.float64()))
    table = table.append_column("kept", [row_index % 97 == 5]).append_column(
        STATE, states
    )
    return table.append_column(IS_SEGMENT_START, [row_index == 0])


@pytest.mark.parametrize("name", TASKS)
def test_task_buffers_at_most_one_chunk(name, monkeypatch):
    monkeypatch.setattr(scan, "_CHUNK_ROWS", 100)
    original_advance = RECURRENCE.advance
    buffered_counts = [0]

    def iter_batches():
        for batch in make_segment(2_000, "LONG").to_batches(10):
            buffered_counts.append(buffered_counts[-1] + len(batch))
            yield batch

    def spy_advance(bars, *args, **kwargs):
        buffered_counts.append(buffered_counts[-1] - len(bars))
        return original_advance(bars, *args, **kwargs)

    monkeypatch.setattr(RECURRENCE, "advance", spy_advance)
    assert list(TASKS[name](iter_batches()))
    assert max(buffered_counts) <= 110 and buffered_counts[-1] == 0


@pytest.mark.parametrize("name", SCANS)
@pytest.mark.parametrize(
    ("piece_bars", "batch_rows"), [(1, 7), (100, 100), (100, 5_000)]
)
def test_chunked_scan_matches_unchunked_scan_exactly(
    name, piece_bars, batch_rows, monkeypatch
):
    history = to_arrow_table(make_random_walk(50))
    _, (warm_state,) = RECURRENCE.advance(
        history, np.array([50]), RECURRENCE.fresh[None]
    )
    initial_states = {"NEW": None, "FIRST": RECURRENCE.fresh, "WARM": warm_state}
    segments = [
        make_segment(n_bars, f"{prefix}{n_bars}", initial_state)
        for prefix, initial_state in initial_states.items()
        for n_bars in (1, 100, 101, 0, 28, 99, 200, 333)
    ]
    batches = pa.concat_tables(segments).combine_chunks().to_batches(batch_rows)
    expected = pa.Table.from_batches(SCANS[name](batches))
    monkeypatch.setattr(scan, "_CHUNK_ROWS", piece_bars)
    actual = pa.Table.from_batches(SCANS[name](batches))
    np.testing.assert_equal(actual.to_pydict(), expected.to_pydict())


@pytest.mark.parametrize("period", [1, 2, 6.5, 14])
def test_smoothing_matches_pandas_ewm_for_any_run_length(period):
    lengths = np.array([1, 500, *[3] * 100, 20])
    values = np.random.default_rng(0).random(lengths.sum())
    values[[1, 2, 100]] = np.nan, np.nan, np.inf
    initial_values = np.where(np.arange(len(lengths)) % 2, np.nan, 0.5)
    expected = [
        pd.Series([initial, *run]).ewm(com=period - 1, adjust=False).mean()[1:]
        for initial, run in zip(initial_values, np.split(values, np.cumsum(lengths)))
    ]
    runs = Runs({}, lengths, np.tile(RECURRENCE.fresh, (len(lengths), 1)))
    np.testing.assert_array_equal(
        runs.smooth(values, period, initial_values), np.concatenate(expected)
    )


def test_build_with_multi_chunk_segments_matches_reference(
    spark, configure, monkeypatch
):
    configure({SEGMENT_ROWS_SETTING: "250"})
    monkeypatch.setattr(scan, "_CHUNK_ROWS", 40)
    monkeypatch.setattr(stretches, "_PIECE_BARS", 40)
    actual_df = calc_rows(
        make_df(spark, make_dirty_bars()),
        arrange=lambda packed_df: packed_df.repartition(2),
    )
    assert_same_rows(actual_df, by_hand.build_calc_table(make_dirty_bars()))
