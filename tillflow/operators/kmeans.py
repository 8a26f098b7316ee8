"""Deterministic k-means with multiple restarts.

MLlib's k-means has no restarts, and its result depends on how the rows are partitioned. Here all
restarts share one aggregation per iteration, and initialization uses hashes of the point ids. Only
the ``restarts * k`` centres are collected to the driver.
"""

from collections import defaultdict
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from tillflow.operators.literal import nested_literal

Centres = list[list[float]]

MAX_STEPS = 1_000
# Round means to this many decimals so that summation order does not affect the result.
_DECIMALS = 12


def nearest_centre(vector: Column | str, centres: Column) -> Column:
    """Return a struct of the nearest centre's ``squared_distance`` and index (``centre``)."""

    def compute_distance(centre: Column, index: Column) -> Column:
        squared_diffs = F.zip_with(vector, centre, lambda a, b: (a - b) * (a - b))
        total = F.aggregate(squared_diffs, F.lit(0.0), lambda acc, x: acc + x)
        return F.struct(total.alias("squared_distance"), index.alias("centre"))

    return F.array_min(F.transform(centres, compute_distance))


def _assign_points(points: DataFrame, trials: Sequence[Centres]) -> DataFrame:
    """Return one row per point and trial, with the ``nearest`` centre in that trial."""
    all_centres = nested_literal(trials, "array<array<array<double>>>")
    nearest = F.transform(
        all_centres, lambda centres: nearest_centre("vector", centres)
    )
    return points.select(
        "id", "vector", F.posexplode(nearest).alias("trial", "nearest")
    )


def _add_centres(points: DataFrame, trials: list[Centres], k: int, seed: int) -> bool:
    """Add a k-means++ centre to each trial with fewer than ``k``; return whether any was added."""
    if all(len(centres) == k for centres in trials):
        return False
    weight = F.coalesce("nearest.squared_distance", F.lit(1.0))
    uniform = (F.pmod(F.xxhash64(F.lit(seed), "trial", "id"), F.lit(1 << 52)) + 1) / (
        1 << 52
    )
    # Weighted sampling: the minimum exponential variate picks a point in proportion to its weight.
    sampled = (
        _assign_points(points, trials)
        .filter(weight > 10.0 ** (-2 * _DECIMALS + 2))
        .groupBy("trial")
        .agg(F.min_by("vector", -F.log(uniform) / weight).alias("vector"))
        .collect()
    )
    new_centres = [row for row in sampled if len(trials[row.trial]) < k]
    for row in new_centres:
        trials[row.trial].append(row.vector)
    return bool(new_centres)


def _summarize_clusters(
    points: DataFrame, trials: Sequence[Centres]
) -> list[list[Row]]:
    """Return the ``mean`` and ``cost`` of every non-empty cluster, grouped by trial."""
    dims = range(len(trials[0][0]))
    mean = F.expr(
        f"array({', '.join(f'round(avg(vector[{i}]), {_DECIMALS})' for i in dims)})"
    )
    cluster_stats = (
        _assign_points(points, trials)
        .groupBy("trial", "nearest.centre")
        .agg(mean.alias("mean"), F.sum("nearest.squared_distance").alias("cost"))
        .collect()
    )
    by_trial = defaultdict(list)
    for row in sorted(cluster_stats):
        by_trial[row.trial].append(row)
    return list(by_trial.values())


def fit_centres(
    points: DataFrame,
    id_column: str,
    vector_column: str,
    k: int,
    restarts: int = 24,
    seed: int = 1,
) -> Centres:
    """Run Lloyd's algorithm to convergence and return the centres of the lowest-cost restart.

    Returns fewer than ``k`` centres only if there are fewer distinct points. ``points`` is read
    once per iteration, so it should be cached or materialized.
    """
    points = points.select(
        F.col(id_column).alias("id"), F.col(vector_column).alias("vector")
    )
    trials: list[Centres] = [[] for _ in range(restarts)]
    for step in range(MAX_STEPS):
        if _add_centres(points, trials, k, seed * MAX_STEPS + step):
            continue
        if not trials[0]:
            return []
        clusters = _summarize_clusters(points, trials)
        means = [[cluster.mean for cluster in trial] for trial in clusters]
        if means == trials:
            costs = [
                round(sum(cluster.cost for cluster in trial), _DECIMALS)
                for trial in clusters
            ]
            return trials[costs.index(min(costs))]
        trials = means
    raise RuntimeError(f"k-means did not settle in {MAX_STEPS} steps")
