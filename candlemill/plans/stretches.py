"""Reduce shuffle size by packing scanned bars into blocks and expanding them after the shuffle.

A recurrence is evaluated per series, but tables are partitioned by date, and indicators make a bar
about eight times larger. The scan therefore only splits each series into packed blocks: the prices
for one UTC date, plus their start state. These are shuffled instead of the wide rows, and the task
that receives a block replays the same recurrence over it.
"""

from collections.abc import Iterable, Iterator, Sequence
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BooleanType

from candlemill.functions.times import DAY
from candlemill.plans.recurrence import Recurrence
from candlemill.plans.scan import (
    STATE,
    BarChunk,
    as_matrix,
    as_vectors,
    iter_bar_chunks,
    with_start_states,
)
from candlemill.plans.timeline import Timeline, Transform
from candlemill.schemas import DOUBLE, LONG, PRICE_COLUMNS, build_schema

N_BARS, ENDS_RUN = "n_bars", "ends_run"

_VECTOR = ArrayType(DOUBLE)
# A block outputs `n_bars` bars, starting at offset `_skipped` in its packed bars.
_PACKED_BLOCK_SCHEMA = build_schema(
    n_bars=LONG, _skipped=LONG, _start=_VECTOR, _s=ArrayType(LONG), _prices=_VECTOR
)
_PIECE_BARS = 50_000


def pack(
    bars: Timeline,
    recurrence: Recurrence,
    warmup: int,
    initial: DataFrame | None = None,
) -> DataFrame:
    """Return each block's last bar with its position `i`, end `state` and the packed block.

    The first `warmup` bars of each series are also included, with null state and block columns
    unless they end a block. `ends_run` flags the last bar of each run, which always includes the
    last bar of a series. See `scan` for `initial`.
    """
    bar_schema = bars.select(*bars.keys, "s", *PRICE_COLUMNS).schema
    schema = build_schema(
        bar_schema,
        _PACKED_BLOCK_SCHEMA,
        i=LONG,
        **{STATE: _VECTOR, ENDS_RUN: BooleanType()},
    )
    pack_partition = partial(
        _pack_batches, recurrence, warmup, schema.names, max(_PIECE_BARS, warmup)
    )
    return with_start_states(bars, recurrence, initial).mapInArrow(
        pack_partition, schema.toNullable()
    )


def unpack(
    packed_df: DataFrame,
    recurrence: Recurrence,
    arrange: Transform,
    keys: Sequence[str] = ("sym",),
) -> DataFrame:
    """Partition the packed blocks with `arrange`, then expand them to bars with result columns."""
    blocks_df = arrange(
        packed_df.dropna(subset=N_BARS).select(*keys, "s", *_PACKED_BLOCK_SCHEMA.names)
    )
    value_fields = dict.fromkeys((*PRICE_COLUMNS, *recurrence.outputs), DOUBLE)
    schema = build_schema(
        packed_df.select(*keys).schema, s=LONG, i=LONG, **value_fields
    ).toNullable()
    unpack_partition = partial(
        _unpack_batches, recurrence, keys, schema.names, _PIECE_BARS
    )
    unpacked_df = blocks_df.drop("s").mapInArrow(unpack_partition, schema)
    return recurrence.finish(unpacked_df.withColumn("s", F.timestamp_micros("s")))


def _pack_batches(
    recurrence: Recurrence,
    warmup: int,
    column_names: Sequence[str],
    piece_bars: int,
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for chunk in iter_bar_chunks(recurrence, batches, piece_bars):
        yield from _pack_runs(chunk, warmup).select(column_names).to_batches()


def _pack_runs(chunk: BarChunk, warmup: int) -> pa.Table:
    bars = chunk.bars
    lengths = chunk.lengths
    start_states = chunk.starts
    micros = bars["s"].cast(pa.int64()).to_numpy()
    run_ends = np.cumsum(lengths) - 1
    position = _concat_ranges(start_states[:, 0].astype(np.int64), lengths)
    is_run_end = np.isin(np.arange(len(bars)), run_ends)
    is_block_end = is_run_end | np.append(
        np.diff(micros // (DAY * 1_000_000)) != 0, True
    )
    block_ends = np.flatnonzero(is_block_end)
    _, end_states = chunk.advance(np.arange(0), block_ends)

    # State cannot represent a partial warm-up, so a block starting mid-warm-up includes all of it.
    n_bars = np.diff(block_ends, prepend=-1)
    run_idx = np.searchsorted(run_ends, block_ends)
    block_starts = block_ends - n_bars + 1
    run_starts = (run_ends - lengths + 1)[run_idx]
    can_resume = (block_starts > run_starts) & (position[block_starts] >= warmup)
    first_idx = np.where(can_resume, block_starts, run_starts)
    last_idx = np.clip(
        block_ends - position[block_ends] + warmup - 1, block_ends, run_ends[run_idx]
    )
    packed_idx = _concat_ranges(first_idx, last_idx - first_idx + 1)
    offsets = np.append(0, np.cumsum(last_idx - first_idx + 1))
    prices = np.column_stack([bars[name] for name in PRICE_COLUMNS])[packed_idx]
    block_columns = {
        N_BARS: n_bars,
        "_skipped": block_starts - first_idx,
        "_start": as_vectors(
            np.where(
                can_resume[:, None],
                np.roll(end_states, 1, axis=0),
                start_states[run_idx],
            )
        ),
        "_s": pa.ListArray.from_arrays(offsets, micros[packed_idx]),
        "_prices": pa.ListArray.from_arrays(
            offsets * len(PRICE_COLUMNS), prices.ravel()
        ),
        STATE: as_vectors(end_states),
    }

    output_mask = is_block_end | (position < warmup)
    block_idx = pa.array(
        np.cumsum(is_block_end[output_mask]) - 1, mask=~is_block_end[output_mask]
    )
    output_bars = (
        bars.append_column("i", [position])
        .append_column(ENDS_RUN, [is_run_end])
        .filter(output_mask)
    )
    columns = [*output_bars.columns, *pa.table(block_columns).take(block_idx).columns]
    return pa.table(columns, [*output_bars.column_names, *block_columns])


def _unpack_batches(
    recurrence: Recurrence,
    keys: Sequence[str],
    column_names: Sequence[str],
    piece_bars: int,
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        block_sizes = pc.list_value_length(batch["_s"]).to_numpy().astype(np.int64)
        chunk_offsets = np.flatnonzero(
            np.diff(np.cumsum(block_sizes) // piece_bars, prepend=-1)
        )
        for start, end in pairwise([*chunk_offsets, len(batch)]):
            chunk, lengths = batch[start:end], block_sizes[start:end]
            n_bars = chunk[N_BARS].to_numpy()
            output_idx = _concat_ranges(
                np.cumsum(lengths) - lengths + chunk["_skipped"].to_numpy(), n_bars
            )
            bars = dict(
                zip(
                    PRICE_COLUMNS,
                    as_matrix(chunk["_prices"], len(PRICE_COLUMNS)).T.copy(),
                )
            )
            bars["s"] = np.asarray(pc.list_flatten(chunk["_s"]))
            start_states = as_matrix(chunk["_start"], len(recurrence.fresh))
            outputs, _ = recurrence.advance(bars, lengths, start_states, output_idx)
            block_idx = np.repeat(np.arange(len(chunk)), n_bars)
            yield pa.record_batch(
                {key: chunk[key].take(block_idx) for key in keys}
                | {name: column[output_idx] for name, column in bars.items()}
                | {
                    name: pa.array(column, from_pandas=True)
                    for name, column in outputs.items()
                }
            ).select(column_names)


def _concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by `starts` and `lengths`."""
    return np.repeat(starts - np.cumsum(lengths) + lengths, lengths) + np.arange(
        lengths.sum()
    )
