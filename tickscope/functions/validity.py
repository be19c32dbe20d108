"""The tick validity rule and tick order.

A tick is valid when stock, price and timestamp are all present and price and
timestamp are finite numbers. Zero, negative or implausible prices and odd
timestamps stay valid: only missing or non-finite fields disqualify a tick.
Every batch analytic drops invalid ticks with this one predicate.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Within a symbol, ticks are ordered by their own time, then by arrival number.
TICK_ORDER = ("timestamp", "seq")

_INF = float("inf")


def is_finite(col: Column | str) -> Column:
    """True for finite doubles; false for null, NaN and infinities.

    Spark orders NaN above +Infinity, so one open range excludes both, and the
    comparison can be pushed down to the Parquet scan.
    """
    c = F.col(col) if isinstance(col, str) else col
    return c.isNotNull() & (c < F.lit(_INF)) & (c > F.lit(-_INF))


def valid_tick(stock: str = "stock", price: str = "price", timestamp: str = "timestamp") -> Column:
    """Validity predicate over the three tick fields."""
    return F.col(stock).isNotNull() & is_finite(price) & is_finite(timestamp)


VALID_TICK_SQL = (
    "stock IS NOT NULL AND price IS NOT NULL AND timestamp IS NOT NULL "
    "AND isfinite(price) AND isfinite(timestamp)"
)
