"""Skew-tolerant joins against a lookup table with one row per join key."""

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from candlemill.plans.scratch import materialize

BROADCAST_CELLS_SETTING = "spark.candlemill.broadcastCells"
DEFAULT_BROADCAST_CELLS = 5_000_000
HOT_KEY_ROWS_SETTING = "spark.candlemill.hotKeyRows"
DEFAULT_HOT_KEY_ROWS = 250_000

# Any key outside the top 10,000 has under 0.01% of the rows and needs no salting.
_MAX_HOT_KEYS = 10_000
_SALT, _SALTS = "_salt", "_salts"


def fits_broadcast(df: DataFrame, n_rows: int) -> bool:
    """Return whether a DataFrame of scalar columns with `n_rows` rows can be broadcast."""
    max_cells = df.sparkSession.conf.get(
        BROADCAST_CELLS_SETTING, str(DEFAULT_BROADCAST_CELLS)
    )
    return n_rows * len(df.columns) <= int(max_cells)


class Lookup:
    """A materialized lookup table with few rows per join key and a known row count.

    A small table is broadcast to avoid shuffling the other side. A large one uses a salted join,
    which distributes the rows of a hot key over as many tasks as needed, even if the rows are
    identical or the key is null. Only the lookup rows for hot keys are replicated.
    """

    def __init__(self, table: DataFrame, keys: Sequence[str] = ("sym",)) -> None:
        self.table = materialize(table)
        self.keys = list(keys)
        self.n_rows = self.table.count()

    def attach(self, df: DataFrame, how: str = "inner") -> DataFrame:
        """Join `df` to the lookup table with an inner, left, semi or anti join."""
        if fits_broadcast(self.table, self.n_rows):
            return df.join(F.broadcast(self.table), self.keys, how)
        hot_keys_df = F.broadcast(self._hot_keys(df))
        row_hash = _row_salt(df)
        n_salts = F.coalesce(_SALTS, F.lit(1))
        df, lookup_df = (
            side.join(hot_keys_df, self.keys, "left") for side in (df, self.table)
        )
        # A null join key never matches, so its rows can go to any task.
        has_null_key = F.array_contains(F.array(*map(F.isnull, self.keys)), True)
        salted_df = df.withColumn(
            _SALT, F.when(has_null_key, row_hash).otherwise(F.pmod(row_hash, n_salts))
        )
        replicated_df = lookup_df.withColumn(
            _SALT, F.explode(F.sequence(F.lit(0), n_salts - 1))
        ).drop(_SALTS)
        return (
            salted_df.drop(_SALTS)
            .join(replicated_df, [*self.keys, _SALT], how)
            .drop(_SALT)
        )

    def _hot_keys(self, df: DataFrame) -> DataFrame:
        rows_per_salt = int(
            df.sparkSession.conf.get(HOT_KEY_ROWS_SETTING, str(DEFAULT_HOT_KEY_ROWS))
        )
        salt_counts_df = df.groupBy(*self.keys).agg(
            F.ceil(F.count("*") / rows_per_salt).alias(_SALTS)
        )
        hot_keys_df = salt_counts_df.where(F.col(_SALTS) > 1).orderBy(
            F.desc(_SALTS), *self.keys
        )
        return materialize(hot_keys_df.limit(_MAX_HOT_KEYS))


def _row_salt(df: DataFrame) -> Column:
    """Hash each row with its partition ID, so that a retried task produces the same salts."""
    hashable_columns = [
        name for name, dtype in df.dtypes if not re.search("map<|variant", dtype)
    ]
    return F.xxhash64(F.spark_partition_id(), *hashable_columns)
