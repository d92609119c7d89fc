"""Evaluate a recurrence over a timeline, processing the segments of a long series in parallel.

Each segment depends on the previous segment's end state. The averages are linear, so a segment
computed from an estimated start state can be corrected afterwards without rereading its bars:

    true end = end + decay ** length * (true start - estimated start)

Each pass therefore processes all segments in parallel, reduces each to one summary row, and
propagates the corrections through the summaries. The first pass resolves positions and previous
prices, and each later pass resolves one more level of nested averages, as found in the signal line
and ADX. This is a parallel prefix scan (Blelloch, "Prefix Sums and Their Applications", 1990).

If all segments are long enough for `decay ** length` to underflow to zero, the later passes would
not change any average and are skipped. That is the usual case at scale: one pass for the
summaries, one more if there are running totals, which never decay, and one for the result. Only
the last pass reads unsplit series.

Within a task, a segment is processed in chunks, and only its state is carried between them.
Task memory is therefore independent of both series length and segment length.
"""

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass, field, replace
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from candlemill.plans.lookup import Lookup
from candlemill.plans.recurrence import EVERY_BAR, Recurrence
from candlemill.plans.scratch import materialize
from candlemill.plans.segments import FIRST, SEGMENT, UNSPLIT_SEGMENT
from candlemill.plans.timeline import Timeline
from candlemill.schemas import DOUBLE, LONG, build_schema

STATE = "state"
IS_SEGMENT_START = "_opens"

_VECTOR = ArrayType(DOUBLE)
_CHUNK_ROWS = 50_000


def scan(
    bars: Timeline,
    recurrence: Recurrence,
    *,
    initial: DataFrame | None = None,
    keep: str | None = None,
    with_state: bool = False,
    state_seconds: int | None = None,
) -> Timeline:
    """Add the position `i` and the recurrence's outputs to every bar.

    Args:
        bars: bars with at least `h`, `l` and `c`. `bars.reach` must cover the steps' warm-up.
        recurrence: the steps to evaluate.
        initial: keys and `state` of series to resume. These must have completed their warm-up.
        keep: a boolean column selecting the bars to return. Other bars still update the state.
        with_state: also return the last bar of each segment, with the `state` after it.
        state_seconds: with `with_state`, do the same for each time window of this many seconds.
    """
    output_fields = build_schema(i=LONG, **dict.fromkeys(recurrence.outputs, DOUBLE))
    schema = build_schema(
        bars.rows.schema, output_fields, **({STATE: _VECTOR} if with_state else {})
    )
    scan_partition = partial(
        _advance, recurrence, keep, with_state, bars.order[0], state_seconds
    )
    result_df = with_start_states(bars, recurrence, initial).mapInArrow(
        scan_partition, schema.toNullable()
    )
    return replace(bars, rows=result_df, costly=True)


def with_start_states(
    bars: Timeline, recurrence: Recurrence, initial: DataFrame | None
) -> DataFrame:
    """Build the input for `iter_bar_chunks`: each segment's start state, followed by its bars."""
    if not bars.split:
        return _behind_starts(bars, initial)
    bars = bars.reusable()
    return _behind_starts(bars, _segment_starts(bars, recurrence, initial))


def final_states(bars: Timeline, recurrence: Recurrence) -> DataFrame:
    """Return the keys, length `n_bars` and final `state` of each series."""
    segment_ends = scan(
        bars.with_columns(_none=F.lit(False)), recurrence, keep="_none", with_state=True
    )
    return segment_ends.rows.groupBy(*bars.keys).agg(
        (F.max("i") + 1).alias("n_bars"), F.max_by(STATE, "i").alias(STATE)
    )


def _segment_starts(
    bars: Timeline, recurrence: Recurrence, initial: DataFrame | None
) -> DataFrame:
    """Compute the true start `state` of every segment that continues from earlier bars."""

    def get_initial_states(segment: int) -> DataFrame | None:
        if initial is None:
            return None
        return initial.select(*bars.keys, F.lit(segment).alias(SEGMENT), STATE)

    summaries = _propagate_states(
        bars,
        recurrence,
        _summarise_segments(bars, recurrence, get_initial_states(FIRST)),
    )
    if recurrence.depth is None:
        summaries = _rerun_until_stable(bars, recurrence, summaries)
    else:
        fully_decays = bars.reach >= recurrence.memory
        for _ in range(
            int(recurrence.has_totals) if fully_decays else recurrence.depth
        ):
            summaries = _propagate_states(
                bars, recurrence, _summarise_segments(bars, recurrence, summaries)
            )
    start_states_df = summaries.select(*bars.group, STATE)
    return (
        start_states_df
        if initial is None
        else start_states_df.union(get_initial_states(UNSPLIT_SEGMENT))
    )


def _rerun_until_stable(
    bars: Timeline, recurrence: Recurrence, summaries: DataFrame
) -> DataFrame:
    """Recompute segments whose start state has changed, until all of them converge.

    This handles nonlinear state, which cannot be corrected afterwards. Each pass resolves at least
    one more segment per series. State that becomes independent of its start within a segment, such
    as a trailing stop that reverses, converges in one or two passes.
    """
    is_converged = F.col(STATE).eqNullSafe(F.col("guess"))
    while True:
        summaries = materialize(summaries)
        changed_df = summaries.where(~is_converged)
        converged_df = summaries.where(is_converged).drop(STATE)
        changed_segments = Lookup(changed_df.select(*bars.group), bars.group)
        if not changed_segments.n_rows:
            return summaries
        rerun_bars = replace(bars, rows=changed_segments.attach(bars.rows, "semi"))
        summaries = _propagate_states(
            bars,
            recurrence,
            _summarise_segments(rerun_bars, recurrence, changed_df).union(converged_df),
        )


def _summarise_segments(
    bars: Timeline, recurrence: Recurrence, start_states_df: DataFrame | None
) -> DataFrame:
    """Return the `length`, start state `guess` and `end` state per segment of each split series."""
    key_schema = bars.rows.select(*bars.group).schema.toNullable()
    schema = build_schema(key_schema, length=LONG, guess=_VECTOR, end=_VECTOR)
    split_bars = replace(bars, rows=bars.rows.where(F.col(SEGMENT) != UNSPLIT_SEGMENT))
    return _behind_starts(split_bars, start_states_df).mapInArrow(
        partial(_compute_end_states, bars.group, recurrence), schema
    )


def _propagate_states(
    bars: Timeline, recurrence: Recurrence, summaries: DataFrame
) -> DataFrame:
    """Add the previous segment's corrected end state to each summary as `state`."""
    sorted_df = _partition_and_sort(summaries, bars.keys, [SEGMENT])
    schema = build_schema(summaries.schema, **{STATE: _VECTOR})
    return sorted_df.mapInArrow(partial(_corrected_starts, recurrence), schema)


def _behind_starts(bars: Timeline, start_states_df: DataFrame | None) -> DataFrame:
    """Sort each segment's bars and prepend a row with its start state, if it has one."""
    df = bars.rows
    if start_states_df is not None:
        state_rows_df = bars.shuffle(start_states_df.select(*bars.group, STATE))
        # Bars get an empty state: Spark converts long runs of null arrays to Arrow very slowly.
        df = df.withColumn(STATE, F.array()).unionByName(
            state_rows_df, allowMissingColumns=True
        )
    return _partition_and_sort(bars.shuffle(df), bars.group, bars.order)


def _partition_and_sort(
    rows: DataFrame, group: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Partition by `group`, sort by `order` and flag the first row of each group.

    The window also forces Spark to keep each group in one task. A repartition alone does not: it
    may be optimized away, leaving adaptive query execution free to rearrange the partitions.
    """
    is_first_row = F.row_number().over(Window.partitionBy(*group).orderBy(*order)) == 1
    return rows.withColumn(IS_SEGMENT_START, is_first_row).sortWithinPartitions(
        *group, *order
    )


def _advance(
    recurrence: Recurrence,
    keep: str | None,
    with_state: bool,
    time: str,
    state_seconds: int | None,
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for chunk in iter_bar_chunks(recurrence, batches, _CHUNK_ROWS):
        bars = chunk.bars
        has_state = np.zeros(len(bars), dtype=bool)
        has_state[np.cumsum(chunk.lengths) - 1] = with_state and not chunk.goes_on
        if with_state and state_seconds:
            timestamps = pa.chunked_array(
                [*bars[time].chunks, *chunk.next_bar[time].chunks]
            )
            window_ids = timestamps.cast(pa.int64()).to_numpy() // (
                state_seconds * 1_000_000
            )
            has_state[np.flatnonzero(np.diff(window_ids))] = True
        selection = bars[keep].to_numpy() | has_state if keep else EVERY_BAR
        stops = (
            np.union1d(np.flatnonzero(has_state), len(bars) - 1) if with_state else None
        )
        outputs, end_states = chunk.advance(selection, stops)
        result = bars.filter(selection) if keep else bars
        for name, column in outputs.items():
            result = result.append_column(name, pa.array(column, from_pandas=True))
        if with_state:
            state_idx = pa.array(
                np.cumsum(has_state[selection]) - 1, mask=~has_state[selection]
            )
            result = result.append_column(STATE, as_vectors(end_states).take(state_idx))
        yield from result.to_batches(_CHUNK_ROWS)


def _compute_end_states(
    group: Sequence[str], recurrence: Recurrence, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    pending_segment = None
    for chunk in iter_bar_chunks(recurrence, batches, _CHUNK_ROWS):
        _, end_states = chunk.advance(wanted=np.arange(0))
        lengths = chunk.lengths.copy()
        estimated_starts = chunk.starts.copy()
        if pending_segment:
            n_prior_bars, estimated_starts[0] = pending_segment
            lengths[0] += n_prior_bars
        pending_segment = (lengths[0], estimated_starts[0]) if chunk.goes_on else None
        if pending_segment:
            continue
        summaries = (
            chunk.bars.select(group)
            .take(np.cumsum(chunk.lengths) - 1)
            .append_column("length", pa.array(lengths))
            .append_column("guess", as_vectors(estimated_starts))
            .append_column("end", as_vectors(end_states))
        )
        yield from summaries.to_batches()


def _corrected_starts(
    recurrence: Recurrence, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    decay, prev_end_state = recurrence.decay, None
    for batch in batches:
        estimated_starts = as_matrix(batch["guess"], len(decay))
        end_states = as_matrix(batch["end"], len(decay))
        segment_decay = decay ** batch["length"].to_numpy()[:, None]
        start_states = estimated_starts.copy()
        for i, is_series_start in enumerate(batch[IS_SEGMENT_START].to_pylist()):
            if is_series_start:
                prev_end_state = end_states[i]
                continue
            start_states[i] = prev_end_state
            prev_end_state = end_states[i] + segment_decay[i] * np.nan_to_num(
                prev_end_state - estimated_starts[i]
            )
        yield batch.drop_columns(IS_SEGMENT_START).append_column(
            STATE, as_vectors(start_states)
        )


@dataclass
class BarChunk:
    """A bounded-size chunk of bars, with one run per segment.

    Attributes:
        lengths, starts: the length and start state of each run.
        next_bar: empty if every run completes its segment. Otherwise the chunk has a single run,
            and this is the bar that follows it.
        end: the state after the last bar, set by `advance`.
    """

    recurrence: Recurrence
    bars: pa.Table
    lengths: np.ndarray
    starts: np.ndarray
    next_bar: pa.Table
    end: np.ndarray = field(init=False, repr=False)

    @property
    def goes_on(self) -> bool:
        """Whether the segment continues in the next chunk."""
        return len(self.next_bar) > 0

    def advance(
        self, wanted: np.ndarray | slice, stops: np.ndarray | None = None
    ) -> tuple[dict[str, np.ndarray], np.ndarray]:
        """Run `Recurrence.advance` on this chunk. If given, `stops` must end with the last bar."""
        outputs, end_states = self.recurrence.advance(
            self.bars, self.lengths, self.starts, wanted, stops
        )
        self.end = end_states[-1]
        return outputs, end_states


def iter_bar_chunks(
    recurrence: Recurrence, batches: Iterable[pa.RecordBatch], chunk_size: int
) -> Iterator[BarChunk]:
    """Yield a partition's segments in chunks.

    Call `advance` on each chunk before requesting the next, which may resume from its end state.
    """
    prev_end_state = None
    # The first chunk of a series must fit the entire warm-up plus the start state row.
    for table, next_bar in _bounded_chunks(
        batches, max(chunk_size, recurrence.warmup + 1)
    ):
        run_offsets = np.union1d(0, np.flatnonzero(table[IS_SEGMENT_START]))
        table = table.drop_columns(IS_SEGMENT_START)
        lengths = np.diff(run_offsets, append=len(table))
        start_states = np.tile(recurrence.fresh, (len(run_offsets), 1))
        if prev_end_state is not None:
            start_states[0] = prev_end_state
        if STATE in table.column_names:
            is_state_row = pc.list_value_length(table[STATE]).to_numpy() > 0
            has_start_state = is_state_row[run_offsets]
            start_states[has_start_state] = as_matrix(
                table[STATE], len(recurrence.fresh)
            )
            lengths -= has_start_state
            table = table.drop_columns(STATE).filter(~is_state_row)
        if len(table):
            chunk = BarChunk(
                recurrence,
                table,
                lengths[lengths > 0],
                start_states[lengths > 0],
                next_bar,
            )
            yield chunk
            prev_end_state = chunk.end if chunk.goes_on else None


def _bounded_chunks(
    batches: Iterable[pa.RecordBatch], size: int
) -> Iterator[tuple[pa.Table, pa.Table]]:
    """Yield chunks of at most `size` rows, each with the next row if it is in the same segment.

    A segment is split only if it exceeds `size` on its own, so its split points are independent of
    neighbouring segments and input batch sizes.
    """
    buffer: list[pa.RecordBatch] = []
    for batch in batches:
        buffer.append(batch)
        while sum(map(len, buffer)) > size:
            table = pa.Table.from_batches(buffer)
            segment_offsets = np.flatnonzero(table[IS_SEGMENT_START][1 : size + 1]) + 1
            split_idx, n_lookahead = (
                (segment_offsets[-1], 0) if len(segment_offsets) else (size, 1)
            )
            yield table[:split_idx].combine_chunks(), table.slice(
                split_idx, n_lookahead
            )
            buffer = table[split_idx:].to_batches()
    if sum(map(len, buffer)):
        table = pa.Table.from_batches(buffer)
        yield table.combine_chunks(), table[:0]


def rebatch_by_segment(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Regroup Arrow batches into chunks aligned to the boundaries flagged by `IS_SEGMENT_START`."""
    buffer: list[pa.RecordBatch] = []
    for batch in batches:
        segment_offsets = np.flatnonzero(batch[IS_SEGMENT_START])
        if len(segment_offsets) and sum(map(len, buffer)) >= _CHUNK_ROWS:
            yield pa.Table.from_batches(
                [*buffer, batch[: segment_offsets[-1]]]
            ).combine_chunks()
            buffer = [batch[segment_offsets[-1] :]]
        else:
            buffer.append(batch)
    if buffer:
        yield pa.Table.from_batches(buffer).combine_chunks()


def as_vectors(matrix: np.ndarray) -> pa.ListArray:
    """Convert a matrix to an Arrow list array with one list per row."""
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, matrix.ravel())


def as_matrix(vectors: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """Flatten an Arrow list array and reshape it into a matrix with `width` columns."""
    return np.asarray(pc.list_flatten(vectors)).reshape(-1, width)
