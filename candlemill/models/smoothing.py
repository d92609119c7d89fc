"""Fit each symbol's exponential smoothing weight by minimizing next-close forecast error."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlemill.periods import DEFAULT_PERIODS
from candlemill.plans.recurrence import AdvanceResult, Recurrence, Runs, Step
from candlemill.plans.scan import STATE, final_states
from candlemill.plans.timeline import Timeline

WEIGHTS = tuple(hundredths / 100 for hundredths in range(1, 101))


@dataclass(frozen=True)
class ForecastErrors(Step):
    """Step whose state holds each weight's EMA of the close, then each weight's summed squared error."""

    weights: tuple[float, ...]

    depth = 2
    memory = (
        np.inf
    )  # The error sums retain the initial state's effect on the first forecasts.

    @property
    def decay(self) -> list[float]:
        return [1 - weight for weight in self.weights] + [1.0] * len(self.weights)

    @property
    def fresh(self) -> list[float]:
        return [np.nan] * len(self.weights) + [0.0] * len(self.weights)

    def advance(self, runs: Runs, state: np.ndarray) -> AdvanceResult:
        close, final_emas, error_sums = runs["c"], [], []
        for weight, prev_ema, prev_error_sum in zip(self.weights, *np.split(state, 2)):
            ema = runs.smooth(close, 1 / weight, prev_ema)
            residual = close - runs.shift(ema, prev_ema)
            final_emas.append(ema[runs.last])
            error_sums.append(
                prev_error_sum + runs.total(np.fmax(residual * residual, 0))
            )
        return (), final_emas + error_sums


def fit_weights(
    bars: Timeline,
    weights: Sequence[float] = WEIGHTS,
    min_bars: int = DEFAULT_PERIODS.warmup,
) -> DataFrame:
    """Return each symbol's weight `alpha` with the lowest one-bar-ahead mean squared error `mse`.

    All weights are evaluated in a single scan, so the bars are neither duplicated nor reread.
    """
    states = final_states(bars, Recurrence([ForecastErrors(tuple(weights))]))
    error_sums = F.slice(STATE, -len(weights), len(weights))
    min_error = F.array_min(error_sums)
    return states.where(F.col("n_bars") >= min_bars).select(
        "sym",
        "n_bars",
        F.get(
            F.lit(list(weights)),
            F.array_position(error_sums, min_error).cast("int") - 1,
        ).alias("alpha"),
        (min_error / (F.col("n_bars") - 1)).alias("mse"),
    )
