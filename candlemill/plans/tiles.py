"""Partition a per-group pairwise comparison of two DataFrames into tiles of bounded size."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from candlemill.plans.lookup import Lookup

TILE_KEY = ("_left_block", "_right_block")
BLOCK_ROWS = 1_000


def assign_tiles(
    left_df: DataFrame,
    right_df: DataFrame,
    group_key: str,
    item_key: str,
    block_rows: int = BLOCK_ROWS,
) -> tuple[DataFrame, DataFrame]:
    """Add tile keys so that every left/right row pair in a group shares exactly one tile.

    Each side of a group is hashed by `item_key` into blocks of about `block_rows` rows, and every
    block is replicated for each block on the other side. Join or cogroup the results on
    `group_key` and `TILE_KEY`.
    """
    sides_df = left_df.select(group_key, F.lit(0).alias("side")).union(
        right_df.select(group_key, F.lit(1))
    )
    block_counts = [
        F.ceil(F.count_if(F.col("side") == side) / block_rows) for side in (0, 1)
    ]
    counts_df = sides_df.groupBy(group_key).agg(
        block_counts[0].alias("_n0"), block_counts[1].alias("_n1")
    )
    counts_lookup = Lookup(
        counts_df.where((F.col("_n0") > 0) & (F.col("_n1") > 0)), [group_key]
    )

    def add_tile_keys(df: DataFrame, side: int) -> DataFrame:
        block_id: Column = F.pmod(F.xxhash64(item_key), F.col(f"_n{side}"))
        other_block_ids = F.explode(F.sequence(F.lit(0), F.col(f"_n{1 - side}") - 1))
        keyed_df = counts_lookup.attach(df).withColumn(TILE_KEY[side], block_id)
        return keyed_df.withColumn(TILE_KEY[1 - side], other_block_ids).drop(
            "_n0", "_n1"
        )

    return add_tile_keys(left_df, 0), add_tile_keys(right_df, 1)
