"""Pure-Python reference implementations of the indicators, used to verify the Spark results."""

import math
from collections import defaultdict
from statistics import fmean, stdev

from candlemill.periods import DEFAULT_PERIODS
from candlemill.schemas import CALC_SCHEMA
from tests.samples import to_arrow_table


def clean_series(rows):
    """Return each symbol's valid bars in time order, keeping the greatest bar per timestamp."""
    bars_by_symbol = defaultdict(dict)
    for bar in rows:
        if None not in bar and all(map(math.isfinite, bar[1:5])):
            bars_by_symbol[bar.sym][bar.s] = max(
                bar, bars_by_symbol[bar.sym].get(bar.s, bar)
            )
    return {sym: sorted(bars.values()) for sym, bars in bars_by_symbol.items()}


def compute_ema(values, alpha):
    result = list(values[:1])
    for value in values[1:]:
        result.append((1 - alpha) * result[-1] + alpha * value)
    return result


def compute_indicators(bars, periods=DEFAULT_PERIODS):
    """Return a dict of calc columns for each bar in a cleaned series."""
    columns = {}
    for indicator_fn in (
        _compute_macd,
        _compute_rsi,
        _compute_bollinger_bands,
        _compute_atr,
        _compute_adx,
    ):
        columns |= indicator_fn(bars, periods)
    return [
        bar._asdict() | {name: values[i] for name, values in columns.items()}
        for i, bar in enumerate(bars)
    ]


def build_calc_table(rows, periods=DEFAULT_PERIODS, min_bars=1):
    series = [bars for bars in clean_series(rows).values() if len(bars) >= min_bars]
    return to_arrow_table(
        [row for bars in series for row in compute_indicators(bars, periods)],
        CALC_SCHEMA,
    )


def compute_live_calc_rows(stored_bars, polled_bars):
    """Return the calc rows for one poll of a symbol, given its previously stored bars."""
    n = len(polled_bars)
    full_history_rows = compute_indicators(stored_bars + polled_bars)[-n:]
    lookback_rows = compute_indicators(stored_bars[-(n + 29) :] + polled_bars)[-n:]
    names = ("EMA12", "EMA26", "MACD", "Sig9", "Diff", "RSI", "RSIOVERLINE", "ATR")
    return [
        row | {name: lookback[name] for name in names}
        for row, lookback in zip(full_history_rows, lookback_rows)
    ]


def _percentage(part, total):
    return 100 * part / total if total else None


def _compute_macd(bars, periods):
    def compute_rounded_ema(values, span):
        return [
            round(value * 1000) / 1000 for value in compute_ema(values, 2 / (span + 1))
        ]

    closes = [bar.c for bar in bars]
    fast = compute_rounded_ema(closes, periods.fast_span)
    slow = compute_rounded_ema(closes, periods.slow_span)
    macd = [a - b for a, b in zip(fast, slow)]
    signal = compute_rounded_ema(macd, periods.signal_span)
    histogram = [a - b for a, b in zip(macd, signal)]
    return {
        "EMA12": fast,
        "EMA26": slow,
        "MACD": macd,
        "Sig9": signal,
        "Diff": histogram,
    }


def _compute_rsi(bars, periods):
    decay = 1 - 1 / periods.rsi_period
    gains = 0
    losses = 0
    rsi = []
    for i, bar in enumerate(bars):
        change = bar.c - bars[max(i - 1, 0)].c
        gains = decay * gains + max(change, 0)
        losses = decay * losses + max(-change, 0)
        rsi.append(
            _percentage(gains, gains + losses) if i >= periods.rsi_period - 1 else None
        )
    zones = [0 if value is None else (value <= 30) + 2 * (value >= 70) for value in rsi]
    return {"RSI": rsi, "RSIOVERLINE": zones}


def _compute_bollinger_bands(bars, periods):
    closes = [bar.c for bar in bars]
    n = periods.band_window
    windows = [closes[end - n : end] for end in range(n, len(bars) + 1)]
    window_stats = [(fmean(window), stdev(window)) for window in windows]
    return {
        name: [None] * (n - 1)
        + [mean + sign * periods.band_width * sd for mean, sd in window_stats]
        for name, sign in (("BBandUp", 1), ("BBandDown", -1), ("BBandBasis", 0))
    }


def _compute_atr(bars, periods):
    true_ranges = [
        max(b.h - b.l, abs(b.h - a.c), abs(b.l - a.c)) for a, b in zip(bars, bars[1:])
    ]
    return {
        "TR": [None, *true_ranges],
        "ATR": [None, *compute_ema(true_ranges, 2 / (periods.atr_span + 1))],
    }


def _compute_adx(bars, periods):
    period = periods.dmi_period

    def wilder_smooth(values):
        sums = [*values[:period], sum(values[1 : period + 1])]
        for value in values[period + 1 :]:
            sums.append(sums[-1] * (1 - 1 / period) + value)
        return sums[: len(bars)]

    moves = [(0, 0)] + [(b.h - a.h, a.l - b.l) for a, b in zip(bars, bars[1:])]
    plus_dm = wilder_smooth([up if up > max(down, 0) else 0 for up, down in moves])
    minus_dm = wilder_smooth([down if down > max(up, 0) else 0 for up, down in moves])
    smoothed_tr = [None] * period + wilder_smooth(_compute_atr(bars, periods)["TR"])[
        period:
    ]
    plus_di, minus_di = (
        [_percentage(*pair) for pair in zip(dm, smoothed_tr)]
        for dm in (plus_dm, minus_dm)
    )
    di_diff = [None if a is None else abs(a - b) for a, b in zip(plus_di, minus_di)]
    di_sum = [None if a is None else a + b for a, b in zip(plus_di, minus_di)]
    dx = [_percentage(*pair) for pair in zip(di_diff, di_sum)]
    seed_dx = [value for value in dx[period : 2 * period + 1] if value is not None]
    adx = (
        compute_ema([fmean(seed_dx), *dx[2 * period :]], 1 / period)
        if seed_dx
        else [None] * len(bars)
    )
    return {
        "TR14": smoothed_tr,
        "PDMI14": plus_dm,
        "NDMI14": minus_dm,
        "PDI14": plus_di,
        "NDI14": minus_di,
        "DI14Diff": di_diff,
        "DI14Sum": di_sum,
        "DX": dx,
        "ADX": [None] * (2 * period - 1) + adx,
    }
