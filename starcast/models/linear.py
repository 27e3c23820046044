"""Ordinary least squares on the six profile features: an interpretable baseline for the tree model."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, zeroifnull

from starcast.functions.scores import NEUTRAL_STARS, clamp_rating
from starcast.operators.features import FEATURES, count_missing_features

# Relative variance below this is floating-point summation error, so the feature is treated as constant.
_NOISE_TOLERANCE = 1e-11


@dataclass(frozen=True)
class LinearModel:
    """Predicts ``mean_stars`` plus the sum of ``slope * (value - mean)`` over all features."""

    mean_stars: float
    means: dict[str, float]
    slopes: dict[str, float]

    @classmethod
    def fit(cls, labelled: DataFrame) -> LinearModel:
        """Fit on the rows that have all six features.

        A single aggregation computes the means of all columns and their pairwise products, reducing the fit to a
        6x6 linear system. The pseudo-inverse gives a least-squares solution even with constant or collinear features.
        """
        names = [*FEATURES, "label"]
        moment_exprs = [
            f"avg(double({min(a, b)}) * {max(a, b)})" for a in names for b in names
        ]
        agg_exprs = [
            f"array({', '.join(terms)})"
            for terms in ([f"avg({name})" for name in names], moment_exprs)
        ]
        n_rows, means, moments = (
            labelled.filter(count_missing_features() == 0)
            .selectExpr("count(*)", *agg_exprs)
            .first()
        )
        if not n_rows:
            return cls(
                NEUTRAL_STARS,
                dict.fromkeys(FEATURES, 0.0),
                dict.fromkeys(FEATURES, 0.0),
            )

        covariances = np.reshape(moments, (len(names), -1)) - np.outer(means, means)
        cov_xx = covariances[:-1, :-1]
        cov_xy = covariances[:-1, -1]
        variances = np.diag(cov_xx)
        scale = np.sqrt(
            np.where(
                variances > _NOISE_TOLERANCE * np.square(means[:-1]), variances, np.inf
            )
        )
        scaled_slopes, *_ = np.linalg.lstsq(
            cov_xx / np.outer(scale, scale), cov_xy / scale, rcond=_NOISE_TOLERANCE
        )
        return cls(
            means[-1],
            dict(zip(FEATURES, means)),
            dict(zip(FEATURES, (scaled_slopes / scale).tolist())),
        )

    def score(self, features_df: DataFrame) -> DataFrame:
        """Replace the features with a ``complete`` flag and clamped ``prediction``. Incomplete rows get the mean."""
        linear_term = sum(
            (col(name) - self.means[name]) * self.slopes[name] for name in FEATURES
        )
        prediction = clamp_rating(self.mean_stars + zeroifnull(linear_term))
        return features_df.withColumns(
            {"complete": count_missing_features() == 0, "prediction": prediction}
        ).drop(*FEATURES)
