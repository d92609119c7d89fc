"""Approximate nearest-neighbour search for each symbol's most correlated peers in the market.

An inverted-file (IVF) index avoids comparing every pair. Some symbols serve as pivots, and each
symbol is assigned to the cell of its most similar pivot and probes only its nearest few cells.
The required probe depth depends on the data, so it is calibrated: a sample of symbols is searched
exhaustively, and the depth that reaches the target recall on that sample is used for all symbols.
A symbol with too few comparable peers at that depth also probes the remaining cells.
"""

import math
import zlib
from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from candlemill.operators.correlations import MIN_COMMON_DAYS
from candlemill.plans.scratch import materialize
from candlemill.plans.tiles import BLOCK_ROWS, TILE_KEY, assign_tiles

# The cell count is the square root of the symbol count, so the sample grows with the market.
SAMPLE_PER_CELL = 8

# A peer counts towards recall if its correlation is within this tolerance of the true k-th best.
_TOLERANCE = 0.02
# Squared deviations below this fraction of the sum of squares are rounding error on a constant series.
_CONSTANT = 1e-12


def find_similar_symbols(
    returns: DataFrame,
    places: int = 5,
    recall: float = 0.98,
    min_days: int = MIN_COMMON_DAYS,
) -> DataFrame:
    """Return up to `places` peers per symbol, with their exact correlation over common dates."""
    has_variance = F.array_min("returns") < F.array_max("returns")
    profiles = materialize(
        _build_return_profiles(returns).where(
            (F.size("days") >= min_days) & has_variance
        )
    )
    n_cells = math.isqrt(profiles.count())
    symbols = materialize(_rank_cells(profiles, n_cells))
    search = partial(_search_cells, symbols, places, min_days)
    depth = F.col("depth")

    sample = symbols.orderBy(F.hash("sym"), "sym").limit(SAMPLE_PER_CELL * n_cells)
    n_probes = _depth_for_recall(search(sample, F.lit(True)), places, recall)
    initial_peers = materialize(
        _top_k_neighbours(search(symbols, depth < n_probes), places).drop("place")
    )
    complete_symbols = (
        initial_peers.groupBy("sym").count().where(F.col("count") == places)
    )
    fallback_peers = search(
        symbols.join(complete_symbols, "sym", "anti"), depth >= n_probes
    )
    return _top_k_neighbours(initial_peers.unionByName(fallback_peers), places).select(
        "sym", "place", "peer", "correlation"
    )


def _build_return_profiles(returns: DataFrame) -> DataFrame:
    """Build one row per symbol with its ascending epoch `days` and the matching `returns`.

    The arrays have one entry per date, so their size is bounded by the calendar.
    """
    dated_return = F.struct(F.unix_date("trade_date").alias("day"), "day_return")
    profiles = returns.groupBy("sym").agg(
        F.sort_array(F.collect_list(dated_return)).alias("dated")
    )
    return profiles.select(
        "sym",
        F.col("dated.day").alias("days"),
        F.col("dated.day_return").alias("returns"),
    )


def _rank_cells(profiles: DataFrame, n_pivots: int) -> DataFrame:
    """Add `cells`, the indices of all pivots in descending order of similarity."""
    pivot_rows = profiles.orderBy(F.xxhash64("sym"), "sym").limit(n_pivots).collect()
    pivots = pd.DataFrame(pivot_rows, columns=profiles.columns)
    schema = "sym string, days array<int>, returns array<double>, cells array<int>"
    return profiles.mapInPandas(partial(_rank_cells_in_batches, pivots), schema)


def _search_cells(
    symbols: DataFrame,
    places: int,
    min_days: int,
    queries: DataFrame,
    depth_filter: Column,
) -> DataFrame:
    """Find each query symbol's top peers in every cell whose `depth` satisfies `depth_filter`."""
    profile_cols = ("sym", "days", "returns")
    probes = queries.select(
        *profile_cols, F.posexplode("cells").alias("depth", "cell")
    ).where(depth_filter)
    members = symbols.select(*profile_cols, F.get("cells", 0).alias("cell"))
    probes, members = assign_tiles(probes, members, "cell", "sym")
    # Both sides share lineage, so give one new attribute IDs to avoid ambiguous column references.
    members = members.toDF(*members.columns)
    return (
        probes.groupBy("cell", *TILE_KEY)
        .cogroup(members.groupBy("cell", *TILE_KEY))
        .applyInPandas(
            lambda left, right: _top_k_in_tile(left, right, places, min_days),
            "sym string, depth int, peer string, correlation double",
        )
    )


def _top_k_neighbours(candidates: DataFrame, places: int) -> DataFrame:
    rank_window = Window.partitionBy("sym").orderBy(F.desc("correlation"), "peer")
    return candidates.withColumn("place", F.row_number().over(rank_window)).where(
        F.col("place") <= places
    )


def _depth_for_recall(exhaustive_results: DataFrame, places: int, recall: float) -> int:
    """Return the number of cells to probe to reach `recall` on the sample, within `_TOLERANCE`."""
    by_symbol = Window.partitionBy("sym")
    rank = F.row_number().over(by_symbol.orderBy(F.desc("correlation")))
    kth_correlation = F.min(
        F.when(F.col("place") <= places, F.col("correlation"))
    ).over(by_symbol)
    earliest_hits = (
        exhaustive_results.withColumn("place", rank)
        .withColumn("bar", kth_correlation - _TOLERANCE)
        .where(F.col("correlation") >= F.col("bar"))
        .withColumn("order_found", F.row_number().over(by_symbol.orderBy("depth")))
        .where(F.col("order_found") <= places)
    )
    return (
        math.ceil(earliest_hits.agg(F.percentile("depth", recall)).first()[0] or 0) + 1
    )


def _rank_cells_in_batches(
    pivots: pd.DataFrame, batches: Iterable[pd.DataFrame]
) -> Iterator[pd.DataFrame]:
    blocks = (
        rows[n : n + BLOCK_ROWS]
        for rows in batches
        for n in range(0, len(rows), BLOCK_ROWS)
    )
    for batch in blocks:
        (values, _), (pivot_values, _) = _align_by_date(batch, pivots)
        # Break ties with deterministic jitter to spread symbols across equally similar pivots.
        seeds = [zlib.crc32(sym.encode()) for sym in batch["sym"]]
        jitter = np.array(
            [np.random.default_rng(seed).random(len(pivots)) for seed in seeds]
        )
        similarity = values @ pivot_values.T + 1e-9 * jitter
        yield batch.assign(cells=list(np.argsort(-similarity, axis=1).astype(np.int32)))


def _top_k_in_tile(
    probes: pd.DataFrame, members: pd.DataFrame, places: int, min_days: int
) -> pd.DataFrame:
    scores = _correlations(probes, members, min_days)
    scores[probes["sym"].to_numpy()[:, None] == members["sym"].to_numpy()] = np.nan
    top_k = np.argsort(-scores, axis=1)[:, :places]
    probe_idx = np.repeat(np.arange(len(probes)), top_k.shape[1])
    peer_idx = top_k.ravel()
    matches = probes[["sym", "depth"]].iloc[probe_idx]
    matches = matches.assign(
        peer=members["sym"].to_numpy()[peer_idx],
        correlation=scores[probe_idx, peer_idx],
    )
    return matches.dropna(subset="correlation")


def _correlations(left: pd.DataFrame, right: pd.DataFrame, min_days: int) -> np.ndarray:
    """Compute the Pearson correlation of each pair over its common dates.

    The result is NaN if there are fewer than `min_days` such dates or either series is constant.
    """
    (x, mask_x), (y, mask_y) = _align_by_date(left, right)
    n_days = mask_x @ mask_y.T
    sum_x, sum_y = x @ mask_y.T, mask_x @ y.T
    sum_sq_x = (x * x) @ mask_y.T
    sum_sq_y = mask_x @ (y * y).T
    with np.errstate(all="ignore"):
        sq_dev_x = sum_sq_x - sum_x**2 / n_days
        sq_dev_y = sum_sq_y - sum_y**2 / n_days
        pearson = (x @ y.T - sum_x * sum_y / n_days) / np.sqrt(sq_dev_x * sq_dev_y)
    has_variance = (sq_dev_x > _CONSTANT * sum_sq_x) & (sq_dev_y > _CONSTANT * sum_sq_y)
    return np.where(has_variance & (n_days >= min_days), pearson.clip(-1, 1), np.nan)


def _align_by_date(*pdfs: pd.DataFrame) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield each input's centred, L2-normalized returns and presence mask on a shared date axis."""
    all_days = np.unique(np.concatenate([days for pdf in pdfs for days in pdf["days"]]))
    for pdf in pdfs:
        values, mask = np.zeros((2, len(pdf), len(all_days)))
        for row, (days, returns) in enumerate(zip(pdf["days"], pdf["returns"])):
            centred = np.subtract(returns, np.mean(returns))
            day_idx = np.searchsorted(all_days, days)
            values[row, day_idx], mask[row, day_idx] = (
                centred / np.linalg.norm(centred),
                1,
            )
        yield values, mask
