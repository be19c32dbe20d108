"""Turning classifier margins into probabilities."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BINS = 4000


def fit_logistic(scored: DataFrame, margin: str, label: str) -> tuple[float, float]:
    """Slope and intercept of P(label = 1) as a logistic function of the margin.

    Uses every row, through label counts in ``BINS`` equal steps of the margin,
    so the driver gets a table of fixed size. The slope is never negative;
    without both labels it is 0 and the intercept states the labels' share."""
    low, high = scored.agg(F.min(margin), F.max(margin)).first()
    if low is None:
        return 0.0, 0.0
    step = (high - low) / BINS or 1.0
    rows = scored.groupBy(F.floor((F.col(margin) - low) / step).alias("bin")).agg(
        F.avg(margin).alias("x"), F.sum(F.col(label).cast("double")).alias("ones"), F.count("*").alias("n")
    ).toPandas()
    x, ones, n = (rows[c].to_numpy(float) for c in ("x", "ones", "n"))
    centre, spread = np.average(x, weights=n), max(np.sqrt(np.cov(x, fweights=n.astype(int))) if n.sum() > 1 else 0.0, 1e-12)
    features = np.stack([(x - centre) / spread, np.ones_like(x)], axis=1)
    w, ridge = np.zeros(2), np.diag([1e-2, 1e-2])
    for _ in range(50):  # Newton's method; the small ridge keeps separable data finite
        p = 1 / (1 + np.exp(-np.clip(features @ w, -30, 30)))
        gradient = features.T @ (n * p - ones) + ridge @ w
        w = w - np.linalg.solve(features.T @ (features * (n * p * (1 - p))[:, None]) + ridge, gradient)
    slope = max(w[0], 0.0) / spread
    return float(slope), float(w[1] - slope * centre)


def probability(margin: Column, slope: float, intercept: float) -> Column:
    return 1 / (1 + F.exp(-(margin * slope + intercept)))
