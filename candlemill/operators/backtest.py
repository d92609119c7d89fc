"""Backtest a MACD crossover strategy that trades one share with no transaction costs.

A crossover is only known once its bar has closed, so orders fill at the next bar's open.
"""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from candlemill.functions.times import week_start
from candlemill.operators.cleaning import bar_series, complete_bars
from candlemill.operators.families import Macd
from candlemill.operators.settings import SettingsPage, for_each_page, setting_id_column
from candlemill.operators.signals import UP, macd_direction, reversals
from candlemill.periods import MACD_PERIODS, DEFAULT_PERIODS, Periods
from candlemill.plans.recurrence import Recurrence
from candlemill.plans.scan import scan
from candlemill.plans.timeline import Timeline, running_max, nearest_non_null, total

TRADE_COLUMNS = (
    "entry_s",
    "entry_price",
    "exit_s",
    "exit_price",
    "profit",
    "bars_held",
)


def round_trips(raw: DataFrame, periods: Periods = DEFAULT_PERIODS) -> DataFrame:
    """Return one row per long trade. Exit columns are null for trades that are still open."""
    return _build_trades(raw, {0: periods}).select("sym", *TRADE_COLUMNS)


def sweep_parameters(raw: DataFrame, settings: DataFrame) -> DataFrame:
    """Compute closed trade count, wins, total profit and max drawdown per setting and symbol."""

    def compute_metrics(page: SettingsPage) -> DataFrame:
        profit = F.col("profit")
        balance = F.col("balance")
        zero = F.lit(0.0)
        trade_results = (
            _build_trades(raw, page)
            .where(profit.isNotNull())
            .narrow("profit")
            .with_earlier(banked=total(profit))
            .with_columns(balance=F.coalesce("banked", zero) + profit)
            .with_earlier(peak=running_max(balance))
            .select(
                "setting_id",
                "sym",
                profit,
                (F.greatest("peak", zero) - balance).alias("fall"),
            )
        )
        symbol_settings = _explode_settings(
            complete_bars(raw).select("sym").distinct(), page
        )
        return (
            trade_results.unionByName(symbol_settings, allowMissingColumns=True)
            .groupBy("setting_id", "sym")
            .agg(
                F.count(profit).alias("n_trades"),
                F.count_if(profit > 0).alias("n_wins"),
                F.coalesce(F.sum(profit), zero).alias("total_profit"),
                F.greatest(F.max("fall"), zero).alias("max_drawdown"),
            )
        )

    return for_each_page(settings, MACD_PERIODS, compute_metrics)


def walk_forward(raw: DataFrame, settings: DataFrame) -> DataFrame:
    """Return the results per symbol and week of the setting with the highest prior profit."""
    weekly_results = for_each_page(
        settings, MACD_PERIODS, lambda page: _weekly_results(raw, page)
    )
    prior_weeks_window = (
        Window.partitionBy("sym", "setting_id")
        .orderBy("week_start")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    past_profit = F.round(F.sum("realised").over(prior_weeks_window), 6)
    rank_window = Window.partitionBy("sym", "week_start").orderBy(
        F.desc("past_profit"), "setting_id"
    )
    return (
        weekly_results.withColumn("past_profit", past_profit)
        .dropna(subset="past_profit")
        .withColumn("place", F.row_number().over(rank_window))
        .where(F.col("place") == 1)
        .select("sym", "week_start", "setting_id", "past_profit", "n_trades", "profit")
    )


def _build_trades(raw: DataFrame, page: SettingsPage) -> Timeline:
    """Build the time-ordered trades for each symbol and setting.

    Settings stay in wide format, one column each, and are only unpivoted for bars where the MACD
    direction changes.
    """
    steps = {setting_id: Macd.of(periods) for setting_id, periods in page.items()}
    recurrence = Recurrence(steps.values())
    names = {setting_id: f"direction_{index}" for index, setting_id in enumerate(page)}
    directions = [
        macd_direction(recurrence.columns([step])["Diff"]).alias(names[setting_id])
        for setting_id, step in steps.items()
    ]

    def build_signal_columns(window: WindowSpec) -> dict[str, Column]:
        signals = {
            name: F.nullif(F.col(name), F.lag(name).over(window))
            for name in names.values()
        }
        return signals | {"fill": F.lead(F.struct("s", "o", "i")).over(window)}

    direction_structs = [
        F.struct(setting_id_column(setting_id), F.col(name).alias("direction"))
        for setting_id, name in names.items()
    ]
    direction_changes = (
        scan(bar_series(raw), recurrence)
        .narrow("i", "o", *directions)
        .with_neighbours(build_signal_columns, before=1, after=1)
        .where(F.col("fill").isNotNull())
        .branch("setting_id", F.array(*direction_structs))
        .narrow("direction", "fill")
    )
    orders = reversals(direction_changes).with_later(
        sale=nearest_non_null(F.col("fill"))
    )
    return orders.where(F.col("direction") == UP).narrow(
        F.col("fill.s").alias("entry_s"),
        F.col("fill.o").alias("entry_price"),
        F.col("sale.s").alias("exit_s"),
        F.col("sale.o").alias("exit_price"),
        (F.col("sale.o") - F.col("fill.o")).alias("profit"),
        (F.col("sale.i") - F.col("fill.i")).alias("bars_held"),
    )


def _weekly_results(raw: DataFrame, page: SettingsPage) -> DataFrame:
    """Aggregate trade results per setting and symbol for every week in which the symbol has a bar.

    `realised` is the profit of all trades closed during the week. `n_trades` and `profit` only
    include trades that were both opened and closed that week.
    """
    exit_week = week_start("exit_s")
    closed_trades = (
        _build_trades(raw, page)
        .where(F.col("profit").isNotNull())
        .select(
            "setting_id",
            "sym",
            exit_week.alias("week_start"),
            F.col("profit").alias("realised"),
            F.when(week_start("entry_s") == exit_week, F.col("profit")).alias("profit"),
        )
    )
    symbol_weeks = (
        complete_bars(raw).select("sym", week_start("s").alias("week_start")).distinct()
    )
    return (
        closed_trades.unionByName(
            _explode_settings(symbol_weeks, page), allowMissingColumns=True
        )
        .groupBy("setting_id", "sym", "week_start")
        .agg(
            F.count("profit").alias("n_trades"),
            *(
                F.coalesce(F.sum(name), F.lit(0.0)).alias(name)
                for name in ("realised", "profit")
            ),
        )
    )


def _explode_settings(df: DataFrame, page: SettingsPage) -> DataFrame:
    return df.withColumn(
        "setting_id", F.explode(F.array(*map(setting_id_column, page)))
    )
