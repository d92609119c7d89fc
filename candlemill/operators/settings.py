"""Compute indicators for many period settings, shuffling the bars once per page of settings."""

import logging
from collections.abc import Callable, Sequence
from functools import reduce
from itertools import batched

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from candlemill.functions.times import DAY
from candlemill.operators.cleaning import bar_series
from candlemill.operators.families import ALL_FAMILIES
from candlemill.operators.indicators import CLOSING, mark_closing_bars
from candlemill.periods import ALL_PERIODS, MIN_PERIOD, DEFAULT_PERIODS, Periods
from candlemill.plans.recurrence import Recurrence
from candlemill.plans.scan import scan

SETTINGS_PER_PAGE = 16

SettingsPage = dict[int, Periods]

_log = logging.getLogger(__name__)


def invalid_periods(period_names: Sequence[str]) -> Column:
    """Return an array of the `period_names` whose value in a settings row is below `MIN_PERIOD`."""
    invalid_names = (F.when(F.col(name) < MIN_PERIOD, name) for name in period_names)
    return F.array_compact(F.array(*invalid_names))


def for_each_page(
    settings: DataFrame,
    period_names: Sequence[str],
    compute_page: Callable[[SettingsPage], DataFrame],
) -> DataFrame:
    """Apply `compute_page` to each page of valid settings and union the results.

    Settings parameterize the query plan, so they are fetched to the driver one bounded page at a
    time. Invalid settings are logged and skipped.
    """

    def iter_valid_settings():
        validated = settings.withColumn("too_short", invalid_periods(period_names))
        for row in validated.toLocalIterator():
            if row.too_short:
                _log.warning(
                    "skipping setting %s: %s too short", row.setting_id, row.too_short
                )
            else:
                periods = {name: row[name] for name in period_names}
                yield row.setting_id, Periods(band_width=row.band_width, **periods)

    results = [
        compute_page(dict(page))
        for page in batched(iter_valid_settings(), SETTINGS_PER_PAGE)
    ]
    return (
        reduce(DataFrame.union, results)
        if results
        else compute_page({0: DEFAULT_PERIODS}).limit(0)
    )


def setting_id_column(setting_id: int) -> Column:
    """Return `setting_id` as a literal column."""
    return F.lit(setting_id).cast("long").alias("setting_id")


def day_end_indicators(raw: DataFrame, settings: DataFrame) -> DataFrame:
    """Compute the main indicators at each symbol's last bar per UTC date, for each valid setting."""
    output_cols = ("MACD", "Sig9", "RSI", "BBandUp", "BBandDown", "ATR", "ADX")

    def compute_page(page: SettingsPage) -> DataFrame:
        steps_by_setting = {
            key: [family.of(page[key]) for family in ALL_FAMILIES] for key in page
        }
        recurrence = Recurrence(
            step for steps in steps_by_setting.values() for step in steps
        )
        bars = bar_series(raw, reach=max(periods.warmup for periods in page.values()))
        daily_closes = scan(mark_closing_bars(bars, DAY), recurrence, keep=CLOSING)
        setting_structs = []
        for key, steps in steps_by_setting.items():
            columns = recurrence.columns(steps)
            setting_structs.append(
                F.struct(
                    setting_id_column(key), *(columns[n].alias(n) for n in output_cols)
                )
            )
        return daily_closes.select("sym", "s", F.inline(F.array(*setting_structs)))

    results = for_each_page(settings, ALL_PERIODS, compute_page)
    return results.select("setting_id", "sym", "s", *output_cols).withColumnRenamed(
        "Sig9", "macd_signal"
    )
