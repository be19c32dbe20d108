"""Label rules. All thresholds are strict comparisons on already rounded values,
except the correlation labels, which read the unrounded coefficient."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Momentum above 1.0 is an uptrend, below -1.0 a downtrend.
MOMENTUM_THRESHOLD = 1.0
# A recent-trend slope above 0.05 per tick is an uptrend, below -0.05 a downtrend.
SLOPE_THRESHOLD = 0.05
# |z| above 2 flags an anomaly.
ANOMALY_Z = 2.0
# Correlation strength cut-offs on |r|.
STRONG_R = 0.7
MODERATE_R = 0.4


# Coefficients up to this size are zero but for rounding noise, whose sign means nothing.
ZERO_CORRELATION = 1e-12


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def _three_way(value: Column, threshold: float) -> Column:
    return (
        F.when(value > threshold, F.lit("UPTREND"))
        .when(value < -threshold, F.lit("DOWNTREND"))
        .otherwise(F.lit("SIDEWAYS"))
    )


def momentum_trend(momentum: Column | str, threshold: float = MOMENTUM_THRESHOLD) -> Column:
    return _three_way(_c(momentum), threshold)


def slope_trend(slope: Column | str, threshold: float = SLOPE_THRESHOLD) -> Column:
    return _three_way(_c(slope), threshold)


def band_signal(price: Column | str, upper: Column | str, lower: Column | str) -> Column:
    p, u, lo = _c(price), _c(upper), _c(lower)
    return (
        F.when(p > u, F.lit("BREAKOUT_UP"))
        .when(p < lo, F.lit("BREAKOUT_DOWN"))
        .otherwise(F.lit("WITHIN_BANDS"))
    )


def correlation_strength(r: Column | str, strong: float = STRONG_R, moderate: float = MODERATE_R) -> Column:
    a = F.abs(_c(r))
    return (
        F.when(_c(r).isNull(), F.lit(None).cast("string"))
        .when(a > strong, F.lit("STRONG"))
        .when(a > moderate, F.lit("MODERATE"))
        .otherwise(F.lit("WEAK"))
    )


def correlation_direction(r: Column | str) -> Column:
    return (
        F.when(_c(r).isNull(), F.lit(None).cast("string"))
        .when(_c(r) > ZERO_CORRELATION, F.lit("POSITIVE"))
        .otherwise(F.lit("NEGATIVE"))
    )
