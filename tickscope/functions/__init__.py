"""Column expressions shared by every operator: rounding, validity and labels."""

from tickscope.functions.labels import (
    band_signal,
    correlation_direction,
    correlation_strength,
    momentum_trend,
    slope_trend,
)
from tickscope.functions.rounding import r4, round_half_up
from tickscope.functions.validity import TICK_ORDER, is_finite, valid_tick

__all__ = [
    "TICK_ORDER",
    "band_signal",
    "correlation_direction",
    "correlation_strength",
    "is_finite",
    "momentum_trend",
    "r4",
    "round_half_up",
    "slope_trend",
    "valid_tick",
]
