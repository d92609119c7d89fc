"""Cluster all bars into market regimes using k-means on momentum, direction and trend strength."""

import warnings
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from candlemill.plans.scratch import materialize

REGIME_FEATURES = ("RSI", "PDI14", "NDI14", "ADX")

GRID_STEPS = 16
RESTARTS = 16

# Stop once a centroid update reduces the total squared distance by no more than this fraction.
_TOLERANCE = 1e-4
_MAX_PASSES = 100
_ROUNDING = 1e-20


def assign_regimes(
    points: DataFrame, features: Sequence[str] = REGIME_FEATURES, k: int = 4
) -> DataFrame:
    """Add `regime`, the index of the nearest of `k` fitted centroids.

    Multiple initializations run in parallel on a grid aggregated from all rows. Lloyd's algorithm
    then runs on the full data, with one aggregation per iteration, and needs only a few iterations
    from that starting point. Warns if it does not converge within the iteration limit.
    """
    points = materialize(points)
    centroids = _initial_centroids(points, features, k)
    for _ in range(_MAX_PASSES):
        regime, sq_distance = _nearest_centroid(centroids, features)
        clusters = (
            points.groupBy(regime.alias("regime"))
            .agg(F.count("*"), F.sum(sq_distance), F.array(*map(F.avg, features)))
            .collect()
        )
        cost = improvement = 0.0
        for cluster_id, size, cluster_cost, mean in clusters:
            cost += cluster_cost
            improvement += size * np.sum((centroids[cluster_id] - mean) ** 2)
            centroids[cluster_id] = mean
        if len(centroids) < k and cost > _ROUNDING * sum(
            size for _, size, _, _ in clusters
        ):
            farthest_point = F.max_by(
                F.array(*features), _nearest_centroid(centroids, features)[1]
            )
            centroids = np.vstack([centroids, points.agg(farthest_point).first()[0]])
        elif improvement <= _TOLERANCE * cost or cost <= _ROUNDING:
            break
    else:
        warnings.warn(
            f"the regimes have not converged in {_MAX_PASSES} passes", stacklevel=2
        )
    return points.withColumn("regime", _nearest_centroid(centroids, features)[0])


def _squared_distance(centroid: Sequence[float], features: Sequence[str]) -> Column:
    deltas = [F.col(name) - float(value) for name, value in zip(features, centroid)]
    return sum(delta * delta for delta in deltas)


def _nearest_centroid(
    centroids: np.ndarray, features: Sequence[str]
) -> tuple[Column, Column]:
    """Return the index of the nearest centroid and the squared distance to it."""
    distances = F.array(
        *(_squared_distance(centroid, features) for centroid in centroids)
    )
    min_distance = F.array_min(distances)
    return (F.array_position(distances, min_distance) - 1).cast("int"), min_distance


def _initial_centroids(
    points: DataFrame, features: Sequence[str], k: int
) -> np.ndarray:
    """Return the best centroids from several weighted k-means runs on non-empty grid cell means."""
    extent = points.agg(
        F.array_max(F.array(*(F.max(n) - F.min(n) for n in features)))
    ).first()[0]
    if not extent:
        return np.array(points.select(*features).take(1) or [[0.0] * len(features)])
    cell = F.array(*(F.floor(F.col(name) / extent * GRID_STEPS) for name in features))
    runs = (
        points.groupBy(cell.alias("cell"))
        .agg(
            *(F.avg(name).alias(name) for name in features),
            F.count("*").alias("weight"),
        )
        .drop("cell")
        .withColumn("seed", F.explode(F.sequence(F.lit(1), F.lit(RESTARTS))))
        .repartition(RESTARTS, "seed")
        .groupBy("seed")
        .applyInPandas(
            lambda cells: _weighted_k_means(
                cells.sort_values(list(features)), features, k
            ),
            "cost double, centres array<double>",
        )
    )
    return np.reshape(min(runs.collect()).centres, (-1, len(features)))


def _weighted_k_means(
    cells: pd.DataFrame, features: Sequence[str], k: int
) -> pd.DataFrame:
    values = cells[list(features)].to_numpy()
    weights = cells["weight"].to_numpy()
    rng = np.random.default_rng(cells["seed"].iloc[0])

    def squared_distances(centroids: Sequence[np.ndarray]) -> np.ndarray:
        return np.array(
            [((values - centroid) ** 2).sum(axis=1) for centroid in centroids]
        )

    centroids, init_weights = [], weights
    while len(centroids) < k and init_weights.any():
        centroids.append(
            values[rng.choice(len(values), p=init_weights / init_weights.sum())]
        )
        init_weights = weights * squared_distances(centroids).min(axis=0)
    cost = np.inf
    for _ in range(_MAX_PASSES):
        distances = squared_distances(centroids)
        prev_cost = cost
        cost = weights @ distances.min(axis=0)
        if prev_cost - cost <= _TOLERANCE / 10 * cost:
            break
        assignments = distances.argmin(axis=0)
        for cluster_id in np.unique(assignments):
            member_weights = weights * (assignments == cluster_id)
            centroids[cluster_id] = member_weights @ values / member_weights.sum()
    return pd.DataFrame({"cost": [cost], "centres": [np.ravel(centroids)]})
