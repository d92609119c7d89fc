"""Indicator parameters."""

from dataclasses import dataclass

MIN_PERIOD = 2
MACD_PERIODS = ("fast_span", "slow_span", "signal_span")
ALL_PERIODS = (*MACD_PERIODS, "rsi_period", "band_window", "atr_span", "dmi_period")


@dataclass(frozen=True)
class Periods:
    """Lookback periods in bars, and the Bollinger band width in standard deviations.

    Output columns keep their default names (`EMA12`, `TR14`, ...) regardless of the periods.
    """

    fast_span: int = 12
    slow_span: int = 26
    signal_span: int = 9
    rsi_period: int = 14
    band_window: int = 20
    atr_span: int = 14
    dmi_period: int = 14
    band_width: float = 2.0

    def __post_init__(self) -> None:
        invalid_names = [
            name for name in ALL_PERIODS if getattr(self, name) < MIN_PERIOD
        ]
        if invalid_names:
            raise ValueError(
                f"periods must be at least {MIN_PERIOD}: {', '.join(invalid_names)}"
            )

    @property
    def warmup(self) -> int:
        """Number of bars required before every indicator is defined and final (29 by default)."""
        return max(2 * self.dmi_period + 1, self.band_window, self.rsi_period)

    @property
    def first_adx(self) -> int:
        """Bar index of the first ADX, the only value that also depends on the next bar."""
        return 2 * self.dmi_period - 1


DEFAULT_PERIODS = Periods()
