"""Calculations that depend on their own previous result, which a Spark window cannot express.

A `Recurrence` takes a state and the next bars of a series, and returns per-bar values and the
updated state. Batch scans, incremental updates and streams all use the same recurrences, which
keeps their results consistent. It is vectorized over many series, concatenated in numpy arrays.
"""

import math
import zlib
from abc import ABC, abstractmethod
from collections.abc import Iterable, Mapping, Sequence
from typing import ClassVar

import numpy as np
from numpy.typing import ArrayLike
from pandas._libs.window.aggregations import ewm
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A state vector starts with a header: the number of bars processed, a checksum of the steps that
# produced it, and the last bar's prices. Each step's state values follow.
_STATE_PRICE_COLUMNS = ("h", "l", "c")
_HEADER_DECAY = (1.0, 0.0, 0.0, 0.0, 0.0)

EVERY_BAR = slice(None)

AdvanceResult = tuple[Sequence[np.ndarray], Sequence[np.ndarray]]


class Runs:
    """A batch of concatenated runs, each holding consecutive bars of one series.

    Attributes:
        stops: indices of the bars after which to emit the state. Defaults to each run's last bar.
    """

    def __init__(
        self,
        columns: Mapping[str, ArrayLike],
        lengths: np.ndarray,
        header: np.ndarray,
        stops: np.ndarray | None = None,
    ) -> None:
        self._columns = columns
        self._before = dict(zip(_STATE_PRICE_COLUMNS, header.T[2:]))
        self.lengths = lengths
        self.last = np.cumsum(lengths) - 1
        self.first = self.last - lengths + 1
        self.stops = self.last if stops is None else stops
        self.run = self.spread(np.arange(len(lengths)))
        n_prior_bars = header[:, 0].astype(np.int64)
        self.position = np.arange(lengths.sum()) + self.spread(
            n_prior_bars - self.first
        )

    def __getitem__(self, name: str) -> np.ndarray:
        return np.asarray(self._columns[name], dtype=np.float64)

    def spread(self, run_values: np.ndarray) -> np.ndarray:
        """Repeat each run's value once for every bar in the run."""
        return np.repeat(run_values, self.lengths)

    def total(self, values: np.ndarray) -> np.ndarray:
        """Sum the values in each run, adding them strictly in order."""
        return np.bincount(self.run, weights=values)

    def count(self, flags: np.ndarray, initial: np.ndarray) -> np.ndarray:
        """Return the cumulative count of flagged bars in each run, starting from `initial`."""
        counts = np.cumsum(flags)
        return counts + self.spread(initial - (counts - flags)[self.first])

    def shift(self, values: np.ndarray, initial: np.ndarray) -> np.ndarray:
        """Lag the values by one bar, using `initial` for the first bar of each run."""
        shifted = np.roll(values, 1)
        shifted[self.first] = initial
        return shifted

    def previous(self, price_column: str) -> np.ndarray:
        """Return the previous bar's high, low or close, or NaN at the start of a series."""
        return self.shift(self[price_column], self._before[price_column])

    def smooth(
        self, values: np.ndarray, period: float, initial: np.ndarray
    ) -> np.ndarray:
        """Compute the exponential moving average with smoothing factor 1/period.

        Each run is seeded with `initial`, or with its first finite value if `initial` is NaN.

        This uses the kernel behind `Series.ewm`, which processes all runs in one call. It rounds
        differently from numpy on processors with fused multiply-add (FMA), so short runs must use
        it too. Otherwise results would depend on where a series was split.
        """
        seeded = np.insert(values, self.first, initial)
        seeded[np.isinf(seeded)] = np.nan
        starts = self.first + np.arange(len(self.first))
        ends = starts + self.lengths + 1
        averages = ewm(
            seeded, starts, ends, minp=1, com=period - 1, adjust=False, ignore_na=False
        )
        return np.delete(averages, starts)


class Step(ABC):
    """One family of running values, and the indicator columns that Spark derives from them.

    Attributes:
        outputs: names of the per-bar arrays that `advance` returns.
        depth: length of the longest dependency chain among the running values. None if the state
            update is nonlinear.
    """

    outputs: ClassVar[tuple[str, ...]] = ()
    depth: ClassVar[int | None] = 1

    @property
    @abstractmethod
    def decay(self) -> Sequence[float]:
        """The decay factor of each state value: the fraction retained after one bar.

        A value with a factor of 1 is a running total, and starts at 0.
        """

    @property
    def memory(self) -> float:
        """The number of bars after which the start state's weight underflows to zero."""
        max_factor = max((factor for factor in self.decay if factor < 1), default=0)
        return (
            self.depth * math.log(math.ulp(0)) / math.log(max_factor)
            if max_factor
            else 0
        )

    @property
    def warmup(self) -> int:
        """The number of bars at the start of a series that must be processed in a single run."""
        return 1

    @property
    def fresh(self) -> Sequence[float]:
        """The initial state, before the first bar of a series."""
        return [np.nan] * len(self.decay)

    @abstractmethod
    def advance(self, runs: Runs, state: np.ndarray) -> AdvanceResult:
        """Return the per-bar outputs and next state. Each state value is an array over runs."""

    def columns(self, outputs: Mapping[str, Column]) -> dict[str, Column]:
        """Build the result columns from the outputs. The bar's position is in column `i`."""
        return dict(outputs)


class Recurrence:
    """Steps that advance together over the same bars, with one state vector per series."""

    def __init__(self, steps: Iterable[Step]) -> None:
        self.steps = tuple(dict.fromkeys(steps))
        self.outputs = self.outputs_of(self.steps)
        self._checksum = float(zlib.crc32(repr(self.steps).encode()))
        header = (0.0, self._checksum, np.nan, np.nan, np.nan)
        self.fresh = np.concatenate([header, *(step.fresh for step in self.steps)])
        self.decay = np.concatenate(
            [_HEADER_DECAY, *(step.decay for step in self.steps)]
        )
        self.has_totals = any(1 in step.decay for step in self.steps)
        depths = [step.depth for step in self.steps]
        self.depth = None if None in depths else max(depths, default=0)
        self.memory = max((step.memory for step in self.steps), default=0)
        self.warmup = max((step.warmup for step in self.steps), default=1)

    def advance(
        self,
        bars: Mapping[str, ArrayLike],
        lengths: np.ndarray,
        states: np.ndarray,
        wanted: np.ndarray | slice = EVERY_BAR,
        stops: np.ndarray | None = None,
    ) -> tuple[dict[str, np.ndarray], np.ndarray]:
        """Advance each run's state over its bars.

        Returns `i` and the outputs for the `wanted` bars, and the state after each run. Steps that
        support `Runs.stops`, such as the indicator families, can emit it at custom `stops` instead.
        """
        if (states[:, 1] != self._checksum).any():
            raise ValueError("a stored state was made with other indicator periods")
        offset = len(_HEADER_DECAY)
        runs = Runs(bars, lengths, states[:, :offset], stops)
        outputs = [runs.position[wanted]]
        end_states = [
            runs.position[runs.stops] + 1,
            np.full(len(runs.stops), self._checksum),
        ]
        end_states += [
            runs[price_column][runs.stops] for price_column in _STATE_PRICE_COLUMNS
        ]
        for step in self.steps:
            state_size = len(step.decay)
            with np.errstate(all="ignore"):
                step_outputs, step_state = step.advance(
                    runs, states.T[offset : offset + state_size]
                )
            outputs.extend(output[wanted] for output in step_outputs)
            end_states.extend(step_state)
            offset += state_size
        return dict(zip(("i", *self.outputs), outputs)), np.column_stack(end_states)

    def outputs_of(self, steps: Iterable[Step]) -> list[str]:
        """Return the column names that this recurrence uses for the outputs of `steps`."""
        return [name for step in steps for name in self._names(step).values()]

    def columns(self, steps: Iterable[Step]) -> dict[str, Column]:
        """Build the result columns of `steps` from their output columns."""
        columns: dict[str, Column] = {}
        for step in steps:
            columns |= step.columns(
                {output: F.col(name) for output, name in self._names(step).items()}
            )
        return columns

    def finish(self, df: DataFrame) -> DataFrame:
        """Replace the output columns in `df` with the result columns of all steps."""
        result_columns = [
            column.alias(name) for name, column in self.columns(self.steps).items()
        ]
        return df.select(
            *(name for name in df.columns if name not in self.outputs), *result_columns
        )

    def state_after_row(self, n_bars: Column, step_values: Sequence[Column]) -> Column:
        """Build the state vector for a series of `n_bars` bars that ends at the current row."""
        header = (n_bars.cast("double"), F.lit(self._checksum), *_STATE_PRICE_COLUMNS)
        return F.array(*header, *step_values)

    def _names(self, step: Step) -> dict[str, str]:
        return {name: f"_{name}_{self.steps.index(step)}" for name in step.outputs}
