"""Compute daily return correlations between symbols that share a watchlist."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlemill.operators.selection import watchlist_entries
from candlemill.plans.components import component_roots
from candlemill.plans.lookup import Lookup
from candlemill.plans.scratch import materialize
from candlemill.plans.tiles import TILE_KEY, assign_tiles

MIN_COMMON_DAYS = 20


def watchlist_pairs(watchlists: DataFrame) -> DataFrame:
    """Return the distinct symbol pairs that share a watchlist, with `sym_a` < `sym_b`.

    Every pair is required in the output, so the self-join cannot be pruned. Large watchlists are
    split into tiles to distribute pair generation across tasks.
    """
    entries = watchlist_entries(watchlists)
    left, right = assign_tiles(entries, entries, "list_id", "sym")
    pairs = left.withColumnRenamed("sym", "sym_a").join(
        right.withColumnRenamed("sym", "sym_b"), ["list_id", *TILE_KEY]
    )
    return (
        pairs.where(F.col("sym_a") < F.col("sym_b")).select("sym_a", "sym_b").distinct()
    )


def pair_correlations(
    pairs: DataFrame, returns: DataFrame, min_days: int = MIN_COMMON_DAYS
) -> DataFrame:
    """Compute the number of common dates (`n_days`) and the Pearson `correlation` per pair.

    The correlation is null with fewer than `min_days` common dates or if either series is constant.

    Each symbol's returns are collected into a map keyed by date, so the date range bounds its size,
    and each pair is aggregated in the task that joins it. Neither join fans out, so Spark can split
    the skewed partitions of a symbol that appears in many pairs.
    """
    by_date = F.map_from_entries(
        F.sort_array(F.collect_list(F.struct("trade_date", "day_return")))
    )
    return_maps = materialize(returns.groupBy("sym").agg(by_date))
    joined = pairs.join(return_maps.toDF("sym_a", "a"), "sym_a", "left").join(
        return_maps.toDF("sym_b", "b"), "sym_b", "left"
    )
    zipped = F.map_zip_with(
        "a", "b", lambda _, a, b: F.when((a + b).isNotNull(), F.struct(a, b))
    )
    paired_returns = F.inline_outer(F.array_compact(F.map_values(zipped))).alias(
        "a", "b"
    )
    a, b = F.col("a"), F.col("b")
    is_defined = (
        (F.count(b) >= min_days) & (F.min(a) < F.max(a)) & (F.min(b) < F.max(b))
    )
    pearson = F.try_divide(F.covar_pop(a, b), F.stddev_pop(a) * F.stddev_pop(b))
    return (
        joined.select("sym_a", "sym_b", paired_returns)
        .groupBy("sym_a", "sym_b")
        .agg(
            F.count(b).alias("n_days"), F.when(is_defined, pearson).alias("correlation")
        )
    )


def correlation_groups(
    symbols: DataFrame, correlations: DataFrame, threshold: float = 0.7
) -> DataFrame:
    """Group symbols into connected components, using correlations >= `threshold` as edges.

    `group_sym` is the group's first symbol in sort order. A symbol with no edges is its own group.
    """
    edges = correlations.where(F.col("correlation") >= threshold).select(
        "sym_a", "sym_b"
    )
    root_lookup = Lookup(component_roots(edges).toDF("sym", "root"))
    members = root_lookup.attach(
        symbols.select("sym").dropna().distinct(), "left"
    ).select("sym", F.coalesce("root", "sym").alias("group_sym"))
    sizes = members.groupBy("group_sym").agg(F.count("*").alias("group_size"))
    return (
        Lookup(sizes, ["group_sym"])
        .attach(members)
        .select("sym", "group_sym", "group_size")
    )
