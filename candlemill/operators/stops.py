"""A trailing stop that follows the close at a multiple of the average true range (ATR)."""

from collections.abc import Mapping
from dataclasses import dataclass, replace

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from candlemill.functions.prices import PRICE_TOLERANCE
from candlemill.plans.recurrence import AdvanceResult, Recurrence, Runs, Step
from candlemill.plans.scan import scan
from candlemill.plans.timeline import Timeline

_LONG = 1.0


@dataclass(frozen=True)
class TrailingStop(Step):
    """Recurrence step that computes `side` and `stop_price` from `c` and `ATR`.

    The state is the side (1 for long, -1 for short) and the stop price multiplied by the side, so
    one update rule handles both sides. This recurrence is nonlinear, so unlike the others it is
    evaluated bar by bar.
    """

    multiple: float

    outputs = ("side", "level")
    depth = None
    decay = (0.0, 0.0)
    fresh = (_LONG, -np.inf)

    def advance(self, runs: Runs, state: np.ndarray) -> AdvanceResult:
        closes = runs["c"].tolist()
        distances = (self.multiple * runs["ATR"]).tolist()
        sides, levels = np.empty((2, len(closes)))
        for first, last, side, level in zip(runs.first, runs.last, *state.tolist()):
            for i in range(first, last + 1):
                if level - side * closes[i] > PRICE_TOLERANCE:
                    side, level = -side, -np.inf
                candidate_level = side * closes[i] - distances[i]
                if candidate_level > level:
                    level = candidate_level
                sides[i], levels[i] = side, level
        return (sides, levels), (sides[runs.last], levels[runs.last])

    def columns(self, values: Mapping[str, Column]) -> dict[str, Column]:
        side = values["side"]
        return {
            "side": F.when(side == _LONG, "long").otherwise("short"),
            "stop_price": side * values["level"],
        }


def trailing_stop(series: Timeline, atr_multiple: float = 3.0) -> DataFrame:
    """Compute a stop that starts long, only tightens, and reverses when the close crosses it."""
    recurrence = Recurrence([TrailingStop(atr_multiple)])
    scanned = scan(series.narrow("h", "l", "c", "ATR"), recurrence)
    stops = replace(scanned, rows=recurrence.finish(scanned.rows)).where(
        F.col("ATR").isNotNull()
    )
    return stops.select("sym", "s", "c", "side", "stop_price")
