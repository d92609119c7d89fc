"""Per-task memory usage is independent of series length."""

import numpy as np
import pyarrow as pa

from candlemill.operators.families import ALL_FAMILIES
from candlemill.operators.indicators import recurrence_of
from candlemill.periods import DEFAULT_PERIODS
from candlemill.plans import stretches
from candlemill.plans.scan import IS_SEGMENT_START
from tests.samples import to_arrow_table, make_random_walk


def test_long_series_are_processed_in_bounded_chunks_with_same_results(monkeypatch):
    series = [
        make_random_walk(5, "NEW"),
        make_random_walk(2_000, step=60),
        make_random_walk(40, "THIN", 86_400),
    ]
    bars = to_arrow_table(sum(series, []))
    lengths = np.array(list(map(len, series)))
    recurrence = recurrence_of(ALL_FAMILIES, DEFAULT_PERIODS)
    chunk_sizes = []
    original_advance = recurrence.advance
    expected, _ = original_advance(
        bars, lengths, np.tile(recurrence.fresh, (len(series), 1))
    )

    def spy_advance(bars, lengths, *args):
        chunk_sizes.append(lengths.sum())
        return original_advance(bars, lengths, *args)

    monkeypatch.setattr(recurrence, "advance", spy_advance)
    start_flags = pa.array(
        [bar is symbol_bars[0] for symbol_bars in series for bar in symbol_bars]
    )
    batches = bars.append_column(IS_SEGMENT_START, start_flags).to_batches()
    column_names = stretches._PACKED_BLOCK_SCHEMA.names
    packed_batches = stretches._pack_batches(
        recurrence, DEFAULT_PERIODS.warmup, column_names, 100, batches
    )
    non_null_batches = (batch.drop_null() for batch in packed_batches)
    actual = pa.Table.from_batches(
        stretches._unpack_batches(recurrence, (), list(expected), 100, non_null_batches)
    )
    assert max(chunk_sizes) <= 200
    for name, values in expected.items():
        np.testing.assert_allclose(
            actual[name], values, rtol=1e-12, atol=1e-12, err_msg=name
        )
