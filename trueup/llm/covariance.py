"""Minimum covariance determinant (MCD) estimation for any number of groups of any size.

Based on Rousseeuw and Van Driessen (1999): start from a robust estimate, refit on the rows closest
to it, and repeat while the determinant decreases. A group's rows are never sorted or collected.
Instead, each step bins rows by distance and sums their moments with map-side aggregation. The new
estimate combines the nearest bins, giving the boundary bin a fractional weight.
"""

import math
from collections.abc import Callable, Mapping, Sequence
from itertools import combinations_with_replacement

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trueup.operators.joins import lookup_join
from trueup.sources.scratch import ScratchSpace

_ESTIMATE_SCHEMA = "group string, centre array<double>, whitening array<double>, log_det double, gain double"
_DISTANCE_BINS_PER_UNIT = 32
_MAX_ITERATIONS = 20
_MIN_GAIN = 0.01
_REWEIGHTING_QUANTILE = 0.975

# Interquartile range of the standard normal distribution.
_NORMAL_IQR = 1.349


def fit_robust_covariance(
    df: DataFrame,
    min_stds: Mapping[str, float],
    support_fraction: float,
    min_rows: int,
    scratch: ScratchSpace,
) -> DataFrame:
    """Fit a ``centre`` and ``whitening`` matrix for each ``group`` with at least ``min_rows`` rows.

    Args:
        min_stds: Maps each feature column to its minimum standard deviation. This keeps the
            covariance non-singular when most rows have identical values.
        support_fraction: Fraction of each group used for the estimate. The remaining rows may be
            arbitrary outliers.
    """
    cutoff_bin = _DISTANCE_BINS_PER_UNIT * math.log1p(
        chi_squared_quantile(_REWEIGHTING_QUANTILE, len(min_stds))
    )

    def refit(estimates_df: DataFrame, fraction: float) -> DataFrame:
        return _concentration_step(
            df,
            estimates_df,
            min_stds,
            lambda _, counts: fraction * counts.sum(),
            fraction,
        )

    def count_inliers(bins: np.ndarray, counts: np.ndarray) -> float:
        return max(
            counts @ np.clip(cutoff_bin - bins, 0, 1), support_fraction * counts.sum()
        )

    # Quartiles ignore correlations, so use only the closest half of the rows to estimate them.
    initial_df = refit(_quartile_estimates(df, min_stds, min_rows), 0.5)
    estimates_df = scratch.keep(initial_df.withColumn("log_det", F.lit(math.inf)))
    for _ in range(_MAX_ITERATIONS):
        estimates_df = scratch.keep(refit(estimates_df, support_fraction))
        if estimates_df.filter(F.col("gain") > _MIN_GAIN).isEmpty():
            break
    # Outliers inflate the scale. Two reweighting passes over all inliers correct for this.
    for _ in range(2):
        estimates_df = scratch.keep(
            _concentration_step(
                df, estimates_df, min_stds, count_inliers, _REWEIGHTING_QUANTILE
            )
        )
    return estimates_df


def squared_distance(columns: Sequence[str]) -> Column:
    """Return the squared Mahalanobis distance between a row and the estimate joined to it."""
    deviations = [f"({column} - centre[{i}])" for i, column in enumerate(columns)]
    whitened_exprs = (
        " + ".join(
            f"whitening[{i * len(columns) + j}] * {deviations[j]}" for j in range(i + 1)
        )
        for i in range(len(columns))
    )
    return F.expr(" + ".join(f"pow({expr}, 2)" for expr in whitened_exprs))


def chi_squared_cdf(x: float, dof: int) -> float:
    """Compute the chi-squared CDF using the series expansion of the incomplete gamma function."""
    half_x = x / 2
    powers = (dof / 2 + k for k in range(int(2 * half_x) + 100))
    return sum(
        math.exp(power * math.log(half_x) - half_x - math.lgamma(power + 1))
        for power in powers
    )


def chi_squared_quantile(probability: float, dof: int) -> float:
    low, high = 0.0, 10.0 * dof + 100
    for _ in range(50):
        mid = (low + high) / 2
        low, high = (
            (mid, high) if chi_squared_cdf(mid, dof) < probability else (low, mid)
        )
    return high


def _quartile_estimates(
    df: DataFrame, min_stds: Mapping[str, float], min_rows: int
) -> DataFrame:
    """Compute initial estimates from medians and interquartile ranges.

    Values are quantized to bound the size of the percentile aggregation buffer.
    """
    quartiles = (
        F.percentile(
            F.round(F.col(name) * 8 / min_std) * min_std / 8, [0.25, 0.5, 0.75]
        ).alias(name)
        for name, min_std in min_stds.items()
    )
    inv_stds = {
        name: 1 / F.hypot((F.col(name)[2] - F.col(name)[0]) / _NORMAL_IQR, min_std)
        for name, min_std in min_stds.items()
    }
    diagonal = (
        inv_stds[row] if row == column else F.lit(0.0)
        for row in min_stds
        for column in min_stds
    )
    return (
        df.groupBy("group")
        .agg(F.count("*").alias("rows"), *quartiles)
        .filter(F.col("rows") >= min_rows)
        .select(
            "group",
            F.array(*(F.col(name)[1] for name in min_stds)).alias("centre"),
            F.array(*diagonal).alias("whitening"),
            F.lit(math.inf).alias("log_det"),
        )
    )


def _concentration_step(
    df: DataFrame,
    estimates_df: DataFrame,
    min_stds: Mapping[str, float],
    support_size_fn: Callable[[np.ndarray, np.ndarray], float],
    coverage: float,
) -> DataFrame:
    """Refit each group on the ``support_size_fn(bins, counts)`` rows closest to its estimate.

    A consistency factor corrects the covariance for normally distributed data, assuming that the
    selected rows make up the ``coverage`` fraction of the distribution.
    """
    n_features = len(min_stds)
    ridge = np.diag(np.square(list(min_stds.values())))
    consistency_factor = coverage / chi_squared_cdf(
        chi_squared_quantile(coverage, n_features), n_features + 2
    )

    def fit_group(bins: pa.Table) -> pa.Table:
        bins = bins.sort_by("ring")
        moments = np.array(bins["moments"].to_pylist())
        counts = moments[:, 0]
        support_size = support_size_fn(bins["ring"].to_numpy(), counts)
        means = (
            np.clip((support_size - counts.cumsum()) / counts + 1, 0, 1)
            @ moments
            / support_size
        )
        centre = means[1 : n_features + 1]
        second_moments = np.zeros((n_features, n_features))
        second_moments[np.triu_indices(n_features)] = second_moments.T[
            np.triu_indices(n_features)
        ] = means[n_features + 1 :]
        chol = np.linalg.cholesky(
            consistency_factor * (second_moments - np.outer(centre, centre)) + ridge
        )
        log_det = 2 * np.log(chol.diagonal()).sum()
        return pa.table(
            {
                "group": bins["group"][:1],
                "centre": [centre],
                "whitening": [np.linalg.inv(chol).ravel()],
                "log_det": [log_det],
                "gain": [bins["log_det"][0].as_py() - log_det],
            }
        )

    terms = (
        "1d",
        *min_stds,
        *map(" * ".join, combinations_with_replacement(min_stds, 2)),
    )
    distance_bin = F.floor(
        F.log1p(squared_distance(list(min_stds))) * _DISTANCE_BINS_PER_UNIT
    )
    return (
        lookup_join(df, estimates_df, ["group"], "inner")
        .groupBy("group", "log_det", distance_bin.alias("ring"))
        .agg(
            F.expr(f"array({', '.join(f'sum({term})' for term in terms)})").alias(
                "moments"
            )
        )
        .groupBy("group")
        .applyInArrow(fit_group, _ESTIMATE_SCHEMA)
    )
