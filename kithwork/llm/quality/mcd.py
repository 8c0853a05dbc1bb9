"""Distributed minimum covariance determinant (MCD) estimation for many groups at once, using all their points.

A concentration step (C-step; Rousseeuw and Van Driessen, 1999) selects the fraction of points closest to the
current estimate and uses their mean and covariance as the next estimate, which lowers the determinant. Each step
is implemented as one aggregation: moments are summed per group and narrow distance bucket, then the closest
buckets are combined. A group of any size is therefore distributed across all tasks, and only its few hundred
bucket aggregates are shuffled to a single task.

C-steps only converge to a local minimum, so the first iterations run several initializations together and only
the best one continues. A variance floor keeps the covariance matrix nonsingular when most points are identical
(Boudt et al., 2020).

Input DataFrames have a ``group`` column and a ``point`` column (array of doubles). Each estimate has a ``group``,
its ``centre``, the row-major ``whitening`` matrix that transforms its covariance to the identity, and the
covariance's log-determinant ``log_det``.
"""

import itertools
import math
from collections.abc import Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kithwork.folders import Folder
from kithwork.operators.ranking import top_per_group
from kithwork.operators.skew import skew_join
from kithwork.workspace import store

_BANDS_PER_DOUBLING = 12
# A group has converged when a step reduces its determinant by less than this fraction.
_TOLERANCE = 0.01
_NUM_RANDOM_STARTS = 12
_TRIAL_STEPS = 2
_ESTIMATE_SCHEMA = "group string, start int, centre array<double>, whitening array<double>, log_det double, settled boolean"


def chi_square_cdf(value: float, degrees_of_freedom: int) -> float:
    """Compute the chi-square CDF by recurrence, in steps of two, from the closed form for 1 or 2 degrees of freedom."""
    half = value / 2
    cdf = math.erf(math.sqrt(half)) if degrees_of_freedom % 2 else 1 - math.exp(-half)
    for k in range(2 - degrees_of_freedom % 2, degrees_of_freedom, 2):
        cdf -= half ** (k / 2) * math.exp(-half) / math.gamma(k / 2 + 1)
    return cdf


def chi_square_quantile(probability: float, degrees_of_freedom: int) -> float:
    low, high = 0.0, 100.0 + 10 * degrees_of_freedom
    while high - low > 1e-9:
        mid = (low + high) / 2
        low, high = (
            (mid, high)
            if chi_square_cdf(mid, degrees_of_freedom) < probability
            else (low, mid)
        )
    return high


def squared_distance(num_features: int) -> Column:
    """Return the squared Mahalanobis distance of ``point`` under the estimate in the same row."""
    whitened_exprs = (
        " + ".join(
            f"whitening[{row * num_features + i}] * (point[{i}] - centre[{i}])"
            for i in range(row + 1)
        )
        for row in range(num_features)
    )
    return F.expr(" + ".join(f"pow({expr}, 2)" for expr in whitened_exprs))


def fit_mcd_estimates(
    points_df: DataFrame,
    std_floors: Sequence[float],
    support: float,
    min_points: int,
    scratch_dir: Folder,
) -> DataFrame:
    """Fit an MCD estimate for each group with at least ``min_points`` points, using the ``support`` fraction of them.

    ``std_floors`` holds one standard deviation per feature. Its square is added to that feature's variance.
    """
    num_features = len(std_floors)
    # Consistency correction: for normal data, the closest points underestimate the full covariance by this factor.
    shrinkage = (
        chi_square_cdf(chi_square_quantile(support, num_features), num_features + 2)
        / support
    )
    distance_bucket = F.floor(
        _BANDS_PER_DOUBLING * F.log2(squared_distance(num_features) + 0.01)
    )
    medians_df = store(
        _init_median_estimates(points_df, std_floors, min_points), scratch_dir
    ).rows
    initial_df = medians_df.drop("count").unionByName(
        _init_random_estimates(
            points_df, medians_df.select("group", "count"), std_floors
        )
    )

    current_df = store(initial_df, scratch_dir).rows
    converged_dfs = []
    for iteration in itertools.count(1):
        updated_df = _update_estimates(
            skew_join(points_df, current_df, "group"),
            distance_bucket,
            std_floors,
            support,
            shrinkage,
        )
        if iteration == _TRIAL_STEPS:
            updated_df = top_per_group(
                updated_df, "group", [F.round("log_det", 6), "start"], 1
            ).drop("position")
        checkpoint = store(
            updated_df, scratch_dir, moving=F.count_if(~F.col("settled"))
        )
        current_df = checkpoint.rows
        if iteration >= _TRIAL_STEPS:
            converged_dfs.append(current_df.filter("settled").drop("start", "settled"))
            if not checkpoint.figures["moving"]:
                return reduce(DataFrame.union, converged_dfs)
            current_df = current_df.filter("not settled")


def _update_estimates(
    points_df: DataFrame,
    bucket: Column,
    std_floors: Sequence[float],
    support: float,
    shrinkage: float,
) -> DataFrame:
    """Re-estimate each (``group``, ``start``) from the ``support`` fraction of its points in the lowest buckets."""
    sums_sql = ", ".join(f"sum(point[{i}])" for i in range(len(std_floors)))
    products_sql = ", ".join(
        f"sum(point[{i}] * point[{j}])"
        for i, j in zip(*np.tril_indices(len(std_floors)))
    )
    return (
        points_df.groupBy("group", "start", "log_det", bucket.alias("band"))
        .agg(
            F.count("*").alias("count"),
            F.expr(f"array({sums_sql}) sums"),
            F.expr(f"array({products_sql}) products"),
        )
        .groupBy("group", "start")
        .applyInArrow(
            lambda buckets: _run_concentration_step(
                buckets, np.array(std_floors), support, shrinkage
            ),
            _ESTIMATE_SCHEMA,
        )
    )


def _init_random_estimates(
    points_df: DataFrame, group_sizes_df: DataFrame, std_floors: Sequence[float]
) -> DataFrame:
    """Build initial estimates from hash-sampled subsets just large enough to span the feature space.

    Some of these subsets are expected to contain no outliers.
    """
    subset_size = len(std_floors) + 1
    sample_size = _NUM_RANDOM_STARTS * subset_size
    uniform_hash = F.xxhash64("point") / 2.0**64 + 0.5
    # Pre-filter by hash so that only points likely to be sampled are shuffled for ranking.
    candidates_df = skew_join(points_df, group_sizes_df, "group").filter(
        uniform_hash * F.col("count") <= 2 * sample_size
    )
    subsets_df = top_per_group(
        candidates_df, "group", [uniform_hash], sample_size
    ).withColumns(
        {
            "start": F.ceil(F.col("position") / subset_size).cast("int"),
            "log_det": F.lit(math.inf),
        }
    )
    return _update_estimates(
        subsets_df, F.col("position"), std_floors, support=1, shrinkage=1
    ).drop("settled")


def _init_median_estimates(
    points_df: DataFrame, std_floors: Sequence[float], min_points: int
) -> DataFrame:
    """Build initial estimates from each feature's median and interquartile range.

    Values are quantized so that exact, deterministic percentiles can be computed with little memory.
    """
    feature_indices = range(len(std_floors))
    bin_widths = [std_floor / 4 for std_floor in std_floors]
    quartiles = (
        F.percentile(
            F.rint(F.col("point")[i] / bin_widths[i]) * bin_widths[i], [0.25, 0.5, 0.75]
        ).alias(f"q{i}")
        for i in feature_indices
    )
    inverse_stds = [
        1 / F.hypot(F.expr(f"(q{i}[2] - q{i}[0]) / 1.349"), F.lit(std_floors[i]))
        for i in feature_indices
    ]
    return (
        points_df.groupBy("group")
        .agg(F.count("*").alias("count"), *quartiles)
        .filter(F.col("count") >= min_points)
        .select(
            "group",
            "count",
            F.lit(0).alias("start"),
            F.array(*(F.col(f"q{i}")[1] for i in feature_indices)).alias("centre"),
            F.array(
                *(
                    inverse_stds[i] if i == j else F.lit(0.0)
                    for i in feature_indices
                    for j in feature_indices
                )
            ).alias("whitening"),
            F.lit(math.inf).alias("log_det"),
        )
    )


def _run_concentration_step(
    buckets: pa.Table, std_floors: np.ndarray, support: float, shrinkage: float
) -> pa.Table:
    """Compute the next estimate for one group. The bucket containing the support cutoff is weighted proportionally."""
    buckets = buckets.sort_by("band")
    counts = buckets["count"].to_numpy()
    support_size = support * counts.sum()
    weights = (
        np.clip((support_size - (np.cumsum(counts) - counts)) / counts, 0, 1)
        / support_size
    )
    mean = weights @ np.stack(buckets["sums"].to_numpy())
    lower_moments = np.zeros((len(std_floors), len(std_floors)))
    lower_moments[np.tril_indices(len(std_floors))] = weights @ np.stack(
        buckets["products"].to_numpy()
    )
    covariance = lower_moments + np.tril(lower_moments, -1).T - np.outer(mean, mean)
    cholesky_factor = np.linalg.cholesky(
        covariance / shrinkage + np.diag(std_floors**2)
    )
    log_det = 2 * np.log(np.diag(cholesky_factor)).sum()
    return pa.table(
        {
            "group": buckets["group"][:1],
            "start": buckets["start"][:1],
            "centre": [mean],
            "whitening": [np.linalg.inv(cholesky_factor).ravel()],
            "log_det": [log_det],
            "settled": [bool(log_det > buckets["log_det"][0].as_py() - _TOLERANCE)],
        }
    )
