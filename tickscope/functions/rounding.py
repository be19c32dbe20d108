"""Half-up rounding that stays inside whole-stage codegen.

Spark's ``round`` rounds the shortest decimal text of a double, Python rounds
the binary value half-to-even, and SQL engines differ again, so a value that
ends in 5 can land on either side. All metrics here use one rule instead:
scale, add one half away from zero, floor, and scale back, in doubles. The SQL
twin of every query uses the same arithmetic (``r4_sql``), so both engines
agree bit for bit.

``floor`` returns a long, so magnitudes whose scaled value could leave the
exactly representable range (about 9e11 at 4 decimals) pass through unrounded;
at that size a double carries no fourth decimal anyway.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Largest magnitude that is rounded; above it the value is returned as is.
ROUNDING_LIMIT = 9e11


def round_half_up(col: Column | str, decimals: int = 4) -> Column:
    """Round to ``decimals`` places, halves away from zero; null and NaN pass."""
    c = F.col(col) if isinstance(col, str) else col
    scale = float(10**decimals)
    limit = ROUNDING_LIMIT * 10 ** (4 - decimals) if decimals <= 4 else ROUNDING_LIMIT / 10 ** (decimals - 4)
    rounded = F.signum(c) * F.floor(F.abs(c) * scale + 0.5) / scale
    return F.when(F.abs(c) < limit, rounded).otherwise(c)


def r4(col: Column | str) -> Column:
    """Four-decimal half-up rounding used by every reported metric."""
    return round_half_up(col, 4)


def round_half_up_sql(expr: str, decimals: int = 4) -> str:
    """The same rounding as SQL text, for the SQL twins of the queries."""
    scale = f"{10**decimals}.0"
    limit = ROUNDING_LIMIT * 10 ** (4 - decimals) if decimals <= 4 else ROUNDING_LIMIT / 10 ** (decimals - 4)
    return (
        f"(CASE WHEN abs({expr}) < {limit!r} "
        f"THEN sign({expr}) * floor(abs({expr}) * {scale} + 0.5) / {scale} "
        f"ELSE {expr} END)"
    )


def r4_sql(expr: str) -> str:
    return round_half_up_sql(expr, 4)


# Scaled prices up to this magnitude convert exactly between double and long.
_EXACT_SCALED_LIMIT = float(2**53)


def _exact_units_sql(col: str) -> str:
    scaled = f"({col} * 10000.0)"
    return f"(abs(round({scaled})) < {_EXACT_SCALED_LIMIT!r} AND abs({scaled} - round({scaled})) <= 1e-6)"


def mean_r4_expr(col: str = "price") -> str:
    """Spark SQL aggregate: the mean of ``col`` rounded to 4 decimals, halves
    up, exact.

    A mean of prices with at most 4 decimals often lies exactly on a tie (the
    mean of eight 2-decimal prices has 5 decimals), and a double sum then
    lands on either side depending on summation order. When every value is an
    exact multiple of 0.0001, the sum is taken in integer units of 0.0001 (as a
    decimal, so any number of values fits) and divided with integer half-up
    rounding, which is exact and independent of order and partitioning;
    otherwise the double mean is rounded instead.
    """
    exact = _exact_units_sql(col)
    total = f"sum(CASE WHEN {exact} THEN CAST(round({col} * 10000.0) AS DECIMAL(18,0)) END)"
    units = f"(sign({total}) * ((abs(CAST({total} AS DECIMAL(38,0))) * 2 + count({col})) div (count({col}) * 2)))"
    return (
        f"CASE WHEN count_if(NOT {exact}) = 0 AND count({col}) > 0 AND {total} IS NOT NULL "
        f"THEN {units} / 10000.0 ELSE {round_half_up_sql(f'avg({col})')} END"
    )


def mean_r4(col: str = "price") -> Column:
    """Column form of ``mean_r4_expr`` for ``groupBy().agg``."""
    return F.expr(mean_r4_expr(col))


def mean_r4_sql(col: str = "price") -> str:
    """The same exact rounded mean as SQL text for the SQL twins."""
    exact = _exact_units_sql(col)
    total = f"sum(CASE WHEN {exact} THEN CAST(round({col} * 10000.0) AS HUGEINT) END)"
    units = f"(sign({total}) * ((abs({total}) * 2 + count({col})) // (count({col}) * 2)))"
    return (
        f"(CASE WHEN count_if(NOT {exact}) = 0 AND count({col}) > 0 "
        f"THEN {units} / 10000.0 ELSE {round_half_up_sql(f'avg({col})')} END)"
    )
