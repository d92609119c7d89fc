"""Extract a symbol's rows for one day from a stored calc table, along with their lookback rows.

The table's daily row counts identify the date partitions containing those rows, however old they
are. Only these partitions are read, and for a small set of symbols only their buckets and pages.

Files are sorted by symbol and time. When a symbol's day is in a single file, as it usually is,
positions are derived from the file's row index, which avoids a shuffle and sort.
"""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from candlemill.functions.times import utc_date
from candlemill.jobs.bar_tables import get_distinct_dates
from candlemill.jobs.day_counts import current_day_counts
from candlemill.operators.daily import DAY_KEY
from candlemill.operators.selection import collect_symbols_if_few
from candlemill.periods import DEFAULT_PERIODS
from candlemill.plans.lookup import Lookup
from candlemill.plans.scratch import materialize
from candlemill.plans.timeline import Timeline
from candlemill.sources.tables import FILE, ROW_IN_FILE, Table

_SOURCE_KEY = ("sym", "stored_on")


def extract_day(
    calc: Table, symbol: str, day: date, lookback: int = DEFAULT_PERIODS.warmup
) -> DataFrame:
    """Run `extract_days` for a single symbol and date."""
    request_df = calc.spark.range(1).select(
        F.lit(symbol).alias("sym"), F.lit(day).alias("trade_date")
    )
    return extract_days(calc, request_df, lookback)


def extract_days(
    calc: Table, requests_df: DataFrame, lookback: int = DEFAULT_PERIODS.warmup
) -> DataFrame:
    """Return the rows for each requested `sym` and UTC `trade_date`, plus `lookback` prior rows.

    The stored columns are returned unchanged after `trade_date` and `pos`, which is 0 for the day's
    first row and negative for lookback rows. Requests are deduplicated, and those with a null or
    for a day without data return no rows. Extracts may overlap.
    """
    keys_df = requests_df.select(*DAY_KEY).dropna().distinct()
    symbols = collect_symbols_if_few(keys_df)

    def read_partitions(plan_df: DataFrame) -> DataFrame:
        calc_df = calc.read_files(
            get_distinct_dates(plan_df, F.col("stored_on")), symbols
        )
        return calc_df.withColumn("stored_on", utc_date("s"))

    def build_extracts(plan: Lookup, df: DataFrame, index_col: str) -> DataFrame:
        position = (F.col("first_pos") + F.col(index_col)).alias("pos")
        extracts_df = plan.attach(df).select("trade_date", position, *calc.schema.names)
        return extracts_df.where(F.col("pos") >= -lookback)

    plan_df = materialize(
        _plan_extract_days(current_day_counts(calc, symbols), keys_df, lookback)
    )
    calc_df = read_partitions(plan_df)
    first_row = F.when(F.min(FILE) == F.max(FILE), F.min(ROW_IN_FILE)).alias(
        "first_row"
    )
    files_df = calc_df.groupBy(*_SOURCE_KEY, FILE).agg(
        F.min(ROW_IN_FILE).alias(ROW_IN_FILE)
    )
    plan_df = materialize(
        plan_df.join(files_df.groupBy(*_SOURCE_KEY).agg(first_row), list(_SOURCE_KEY))
    )

    rebased_df = plan_df.withColumn(
        "first_pos", F.col("first_pos") - F.col("first_row")
    )
    extracts_df = build_extracts(
        Lookup(rebased_df.dropna().drop("first_row"), _SOURCE_KEY), calc_df, ROW_IN_FILE
    )
    multi_file_plan = Lookup(
        plan_df.where(F.isnull("first_row")).drop("first_row"), _SOURCE_KEY
    )
    if not multi_file_plan.n_rows:
        return extracts_df
    multi_file_df = multi_file_plan.attach(
        read_partitions(multi_file_plan.table).drop(FILE, ROW_IN_FILE), "semi"
    )
    indexed_df = (
        Timeline.of(multi_file_df, _SOURCE_KEY, reach=0).with_position().select("*")
    )
    return extracts_df.unionByName(build_extracts(multi_file_plan, indexed_df, "i"))


def _plan_extract_days(
    day_counts_df: DataFrame, keys_df: DataFrame, lookback: int
) -> DataFrame:
    """Return each extract's source dates and their `first_pos`. Windows hold only one row per date."""
    date_window = Window.partitionBy("sym").orderBy("trade_date")
    offsets_df = day_counts_df.withColumn(
        "before", F.sum("n_rows").over(date_window) - F.col("n_rows")
    )
    day_struct = F.struct("trade_date", "before", "n_rows")
    first_pos = F.col("day.before") - F.col("before")
    return (
        offsets_df.withColumn(
            "near",
            F.collect_list(day_struct).over(date_window.rowsBetween(-lookback, 0)),
        )
        .join(keys_df, list(DAY_KEY), "semi")
        .withColumn("day", F.explode("near"))
        .where(first_pos + F.col("day.n_rows") > -lookback)
        .select(
            *DAY_KEY,
            F.col("day.trade_date").alias("stored_on"),
            first_pos.alias("first_pos")
        )
    )
