"""Test helpers for tracking the columns a job shuffles and checkpoints."""

import re
from contextlib import contextmanager

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F
from pyspark.sql.classic.dataframe import DataFrame

from candlemill import schemas
from tests.samples import START, make_df


@contextmanager
def watching():
    """Yield a list recording the columns of each checkpoint and each shuffle before a write."""
    transfers = []

    def install_spy(monkeypatch, target_class, method_name, get_column_sets):
        original = getattr(target_class, method_name)

        def wrapper(self, *args, **kwargs):
            transfers.extend(get_column_sets(self))
            return original(self, *args, **kwargs)

        monkeypatch.setattr(target_class, method_name, wrapper)

    with pytest.MonkeyPatch.context() as monkeypatch:
        install_spy(
            monkeypatch,
            DataFrame,
            "checkpoint",
            lambda df: [set(df.columns), *get_shuffle_columns(df)],
        )
        for method_name in ("parquet", "csv"):
            install_spy(
                monkeypatch,
                DataFrameWriter,
                method_name,
                lambda writer: get_shuffle_columns(writer._df),
            )
        yield transfers


def get_shuffle_columns(df):
    """Return the input columns of each shuffle in the DataFrame's physical plan."""
    sql_utils = df.sparkSession._jvm.PythonSQLUtils
    plan = sql_utils.explainString(df._jdf.queryExecution(), "formatted")
    exchange_inputs = re.findall(r"\(\d+\) Exchange\s+Input \[\d+\]: (.*)", plan)
    return [set(re.findall(r"(\w+)#\d+", columns)) for columns in exchange_inputs]


def count_calc_row_transfers(transfers):
    """Count the shuffles and checkpoints that include all indicator columns."""
    return sum(columns >= set(schemas.INDICATOR_COLUMNS) for columns in transfers)


def write_market_folder(spark, data_dir, raw_bars):
    """Write the bars as Parquet to a market data directory and return its path."""
    make_df(spark, raw_bars).write.parquet(f"{data_dir}/raw_bars.parquet")
    return str(data_dir)


def make_dense_bars(spark, start_second, end_second):
    """Generate one bar per second for each of 100 symbols over [start_second, end_second)."""
    row_id = F.col("id")
    timestamp = F.timestamp_seconds(int(START.timestamp()) + F.floor(row_id / 100))
    prices = ((row_id % 7 + 10.0).alias(name) for name in schemas.PRICE_COLUMNS)
    symbol = F.format_string("S%d", row_id % 100).alias("sym")
    return spark.range(100 * start_second, 100 * end_second, 1, 2).select(
        timestamp.alias("s"), *prices, symbol
    )
