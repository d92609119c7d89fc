"""The five indicator families: MACD, RSI, Bollinger Bands, ATR and DMI.

Only the running values are computed in NumPy. Rounding, ratios, zone codes and warm-up nulls are
Spark expressions over those values. Each class documents where it departs from the standard
definition.
"""

from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

from candlemill.functions.prices import percent, round3
from candlemill.periods import Periods
from candlemill.plans.recurrence import AdvanceResult, Runs, Step

# RSI thresholds (both inclusive) and the zone codes stored in RSIOVERLINE.
OVERSOLD_RSI, OVERBOUGHT_RSI = 30, 70
NEUTRAL, OVERSOLD, OVERBOUGHT = 0, 1, 2

# After thousands of flat bars, running sums approach floating-point underflow and their ratios
# become rounding noise. Treat them as zero well before that point.
UNDERFLOW_THRESHOLD = 1e-250


def _period_of_span(span: int) -> float:
    """Convert an EMA span to a smoothing period, 1/alpha, where alpha = 2/(span+1)."""
    return (span + 1) / 2


def _true_range(runs: Runs) -> np.ndarray:
    """Compute the high-low range extended to the previous close; NaN for a series' first bar."""
    high = runs["h"]
    low = runs["l"]
    prev_close = runs.previous("c")
    return np.maximum.reduce(
        [high - low, np.abs(high - prev_close), np.abs(low - prev_close)]
    )


def _zero_on_underflow(*sums: np.ndarray) -> list[np.ndarray]:
    """Zero out the sums wherever their combined total is below `UNDERFLOW_THRESHOLD`."""
    return [np.where(sum(sums) < UNDERFLOW_THRESHOLD, 0.0, values) for values in sums]


def rsi_zone(rsi: Column) -> Column:
    """Map an RSI to its oversold, overbought or neutral code. A null RSI is neutral."""
    code = F.when(rsi <= OVERSOLD_RSI, OVERSOLD).when(rsi >= OVERBOUGHT_RSI, OVERBOUGHT)
    return code.otherwise(NEUTRAL).cast("double")


@dataclass(frozen=True)
class Macd(Step):
    """Compute EMA12, EMA26, MACD, the signal line (Sig9) and the histogram (Diff).

    Each EMA is seeded with its first input and kept at full precision internally. Outputs are
    rounded to three decimals, and MACD and Diff are differences of the rounded values.
    """

    fast_span: int
    slow_span: int
    signal_span: int

    outputs = ("fast", "slow", "signal")
    depth = 2

    @classmethod
    def of(cls, periods: Periods) -> "Macd":
        return cls(periods.fast_span, periods.slow_span, periods.signal_span)

    @property
    def decay(self) -> list[float]:
        spans = (self.fast_span, self.slow_span, self.signal_span)
        return [1 - 1 / _period_of_span(span) for span in spans]

    def advance(self, runs: Runs, state: np.ndarray) -> AdvanceResult:
        fast = runs.smooth(runs["c"], _period_of_span(self.fast_span), state[0])
        slow = runs.smooth(runs["c"], _period_of_span(self.slow_span), state[1])
        macd = fast.round(3) - slow.round(3)
        emas = (
            fast,
            slow,
            runs.smooth(macd, _period_of_span(self.signal_span), state[2]),
        )
        return emas, [ema[runs.stops] for ema in emas]

    def columns(self, values: Mapping[str, Column]) -> dict[str, Column]:
        fast, slow, signal = (round3(values[name]) for name in self.outputs)
        macd = fast - slow
        return {
            "EMA12": fast,
            "EMA26": slow,
            "MACD": macd,
            "Sig9": signal,
            "Diff": macd - signal,
        }


@dataclass(frozen=True)
class Rsi(Step):
    """Compute avg_gain, avg_loss, RSI and its zone code (RSIOVERLINE).

    Gains and losses are exponentially weighted means over the whole series, with no SMA seed. The
    first bar counts as a zero price change, so RSI is first defined at bar `period - 1`.
    """

    period: int

    outputs = ("gains", "losses")

    @classmethod
    def of(cls, periods: Periods) -> "Rsi":
        return cls(periods.rsi_period)

    @property
    def decay(self) -> list[float]:
        return [1 - 1 / self.period] * 2

    def advance(self, runs: Runs, state: np.ndarray) -> AdvanceResult:
        change = runs["c"] - runs.previous("c")
        gains = runs.smooth(np.fmax(change, 0), self.period, state[0])
        losses = runs.smooth(np.fmax(0 - change, 0), self.period, state[1])
        return _zero_on_underflow(gains, losses), (
            gains[runs.stops],
            losses[runs.stops],
        )

    def columns(self, values: Mapping[str, Column]) -> dict[str, Column]:
        return self._columns_at(F.col("i"), values["gains"], values["losses"])

    def _columns_at(
        self, position: Column, gains: Column, losses: Column
    ) -> dict[str, Column]:
        is_warmed_up = position >= self.period - 1
        cumulative_weight = 1 - F.pow(F.lit(self.decay[0]), position + 1)
        rsi = F.when(is_warmed_up, percent(gains, gains + losses))
        return {
            "avg_gain": F.when(is_warmed_up, F.try_divide(gains, cumulative_weight)),
            "avg_loss": F.when(is_warmed_up, F.try_divide(losses, cumulative_weight)),
            "RSI": rsi,
            "RSIOVERLINE": rsi_zone(rsi),
        }


@dataclass(frozen=True)
class PreviousRsi(Rsi):
    """Compute prev_rsi and prev_zone: the RSI and its zone code, lagged by one bar."""

    def advance(self, runs: Runs, state: np.ndarray) -> AdvanceResult:
        averages, final_state = super().advance(runs, state)
        return list(map(runs.shift, averages, _zero_on_underflow(*state))), final_state

    def columns(self, values: Mapping[str, Column]) -> dict[str, Column]:
        lagged = self._columns_at(F.col("i") - 1, values["gains"], values["losses"])
        return {"prev_rsi": lagged["RSI"], "prev_zone": lagged["RSIOVERLINE"]}


@dataclass(frozen=True)
class Bands(Step):
    """Compute BBandBasis, the sample standard `deviation` of the closes, BBandUp and BBandDown.

    `windows.bollinger_bands` computes standalone bands with a Spark window function. This step is
    for streaming, which has no row-based windows, and for scans that already hold the closes.
    """

    window: int
    width: float

    outputs = ("basis", "deviation")
    depth = 0

    @classmethod
    def of(cls, periods: Periods) -> "Bands":
        return cls(periods.band_window, float(periods.band_width))

    @property
    def decay(self) -> list[float]:
        return [0.0] * (self.window - 1)

    def advance(self, runs: Runs, state: np.ndarray) -> AdvanceResult:
        close, lookback = runs["c"], self.window - 1
        padded = np.insert(close, np.repeat(runs.first, lookback), state.T.ravel())
        start_idx = np.arange(len(close)) + lookback * runs.run
        # For numerical stability, sum deltas from the latest close: they stay small and are
        # exactly zero for equal closes.
        latest_close = padded[lookback:]
        delta_sum, delta_sq_sum = np.zeros((2, len(latest_close)))
        for offset in range(lookback):
            delta = padded[offset : offset + len(latest_close)] - latest_close
            delta_sum += delta
            delta_sq_sum += delta * delta
        mean_delta = delta_sum[start_idx] / self.window
        stddev = np.sqrt(
            (delta_sq_sum[start_idx] - delta_sum[start_idx] * mean_delta) / lookback
        )
        final_state = [
            padded[start_idx[runs.stops] + 1 + offset] for offset in range(lookback)
        ]
        return (close + mean_delta, stddev), final_state

    def columns(self, values: Mapping[str, Column]) -> dict[str, Column]:
        basis = values["basis"]
        stddev = values["deviation"]
        return {
            "BBandBasis": basis,
            "deviation": stddev,
            "BBandUp": basis + self.width * stddev,
            "BBandDown": basis - self.width * stddev,
        }


@dataclass(frozen=True)
class Atr(Step):
    """Compute TR and ATR, using a smoothing factor of 2/(span+1) instead of Wilder's 1/span."""

    span: int

    outputs = ("TR", "ATR")

    @classmethod
    def of(cls, periods: Periods) -> "Atr":
        return cls(periods.atr_span)

    @property
    def decay(self) -> list[float]:
        return [1 - 1 / _period_of_span(self.span)]

    def advance(self, runs: Runs, state: np.ndarray) -> AdvanceResult:
        true_range = _true_range(runs)
        atr = runs.smooth(true_range, _period_of_span(self.span), state[0])
        return (true_range, atr), [atr[runs.stops]]


@dataclass(frozen=True)
class Dmi(Step):
    """Compute directional movement, Wilder's running sums, +DI, -DI, DX and ADX.

    With period p, the sums start at bar p; before that, PDMI14 and NDMI14 hold each bar's
    unsmoothed movement. The first ADX, at bar 2p-1, is the mean DX of bars p to 2p, so it has a
    one-bar look-ahead. If DX is undefined for all of those bars (e.g. prices start out flat), ADX
    is never defined. It also becomes permanently undefined at the first later bar with no DX.

    The state holds the three sums, the smoothed DX, and the count of those later bars with no DX.
    """

    period: int

    outputs = ("plus", "minus", "range_sum", "plus_sum", "minus_sum", "adx")
    depth = 2

    @classmethod
    def of(cls, periods: Periods) -> "Dmi":
        return cls(periods.dmi_period)

    @property
    def decay(self) -> list[float]:
        return [1 - 1 / self.period] * 4 + [1.0]

    @property
    def warmup(self) -> int:
        return 2 * self.period + 1

    @property
    def fresh(self) -> list[float]:
        return [np.nan] * 4 + [0.0]

    def advance(self, runs: Runs, state: np.ndarray) -> AdvanceResult:
        up_move = runs["h"] - runs.previous("h")
        down_move = runs.previous("l") - runs["l"]
        plus_dm = np.where(up_move > np.maximum(down_move, 0), up_move, 0.0)
        minus_dm = np.where(down_move > np.maximum(up_move, 0), down_move, 0.0)
        sums = [
            self._running_sum(runs, values, prev_sum)
            for values, prev_sum in zip((_true_range(runs), plus_dm, minus_dm), state)
        ]
        output_sums = _zero_on_underflow(sums[0]) + _zero_on_underflow(*sums[1:])
        plus_di = output_sums[1] / output_sums[0]
        minus_di = output_sums[2] / output_sums[0]
        dx = 100 * (np.abs(plus_di - minus_di) / (plus_di + minus_di))
        seed_mask = (runs.position <= 2 * self.period) & ~np.isnan(dx)
        n_missing = runs.count(
            (runs.position >= 2 * self.period) & np.isnan(dx), state[4]
        )
        n_seed, dx = runs.total(seed_mask), np.fmax(dx, 0)
        seed = runs.total(dx * seed_mask) / np.maximum(n_seed, 1)
        adx = runs.smooth(
            _seed_at_position(runs, 2 * self.period - 1, seed, dx),
            self.period,
            state[3],
        )
        has_adx = np.where(
            runs.position < 2 * self.period, runs.spread(n_seed > 0), n_missing == 0
        )
        final_state = [values[runs.stops] for values in (*sums, adx, n_missing)]
        return (
            plus_dm,
            minus_dm,
            *output_sums,
            np.where(has_adx, adx, np.nan),
        ), final_state

    def columns(self, values: Mapping[str, Column]) -> dict[str, Column]:
        plus_di = percent(values["plus_sum"], values["range_sum"])
        minus_di = percent(values["minus_sum"], values["range_sum"])
        di_diff = F.abs(plus_di - minus_di)
        di_sum = plus_di + minus_di
        return {
            "plus_dm": values["plus"],
            "minus_dm": values["minus"],
            "TR14": values["range_sum"],
            "PDMI14": F.coalesce(values["plus_sum"], values["plus"]),
            "NDMI14": F.coalesce(values["minus_sum"], values["minus"]),
            "PDI14": plus_di,
            "NDI14": minus_di,
            "DI14Diff": di_diff,
            "DI14Sum": di_sum,
            "DX": percent(di_diff, di_sum),
            "ADX": values["adx"],
        }

    def state_in_calc_row(self) -> list[Column]:
        """Return expressions that restore the step's full state from a calc row past warm-up."""
        adx = F.col("ADX")
        sums = map(F.col, ("TR14", "PDMI14", "NDMI14"))
        return [*sums, F.coalesce(adx, F.lit(0.0)), adx.isNull().cast("double")]

    def _running_sum(
        self, runs: Runs, values: np.ndarray, prev_sum: np.ndarray
    ) -> np.ndarray:
        """Compute Wilder's smoothed sum: an EMA scaled by `period` and seeded with a simple sum."""
        seed = runs.total(
            np.where(runs.position <= self.period, np.fmax(values, 0), 0.0)
        )
        seeded_values = _seed_at_position(runs, self.period, seed, values * self.period)
        return runs.smooth(seeded_values, self.period, prev_sum)


def _seed_at_position(
    runs: Runs, position: int, seed: np.ndarray, values: np.ndarray
) -> np.ndarray:
    """Return NaN before `position`, each run's `seed` at it, and `values` after it."""
    conditions = [runs.position > position, runs.position == position]
    return np.select(conditions, [values, runs.spread(seed)], np.nan)


Family = type[Macd | Rsi | Bands | Atr | Dmi]
ALL_FAMILIES: tuple[Family, ...] = (Macd, Rsi, Bands, Atr, Dmi)
