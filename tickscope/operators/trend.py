"""Recent trend: least-squares slope of price over each symbol's last 20 ticks.

Positions run 0..m-1 oldest first, where m = min(20, n). Under 5 ticks the
trend is SIDEWAYS with slope 0 and no prices. The slope is rounded to 6
decimals and labelled with the 0.05 threshold; first and last prices are
rounded to 4 decimals and the percentage change is computed from them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickscope.functions.labels import slope_trend
from tickscope.functions.rounding import r4, r4_sql, round_half_up, round_half_up_sql
from tickscope.operators.ordering import RECENT_TICKS, recent_ticks, recent_ticks_sql

MIN_TREND_TICKS = 5
TREND_COLUMNS = ["stock", "trend", "slope", "recent_ticks", "first_price", "last_price", "pct_change"]


def trend_from_recent(recent: DataFrame, min_ticks: int = MIN_TREND_TICKS, keys: tuple[str, ...] = ()) -> DataFrame:
    """Trend per symbol (and ``keys``) from its recent ticks (stock, price,
    recency, recent_ticks)."""
    pos = F.col("recent_ticks") - F.col("recency")
    agg = recent.withColumn("pos", pos.cast("double")).groupBy(*keys, "stock").agg(
        F.first("recent_ticks").alias("recent_ticks"),
        F.covar_pop("pos", "price").alias("cxy"),
        F.var_pop("pos").alias("vx"),
        F.min_by("price", "pos").alias("first_raw"),
        F.max_by("price", "pos").alias("last_raw"),
    )
    enough = F.col("recent_ticks") >= min_ticks
    slope = F.when(enough, round_half_up(F.try_divide(F.col("cxy"), F.col("vx")), 6)).otherwise(F.lit(0.0))
    first = F.when(enough, r4("first_raw"))
    last = F.when(enough, r4("last_raw"))
    return (
        agg.select(*keys, "stock", "recent_ticks", slope.alias("slope"), first.alias("first_price"), last.alias("last_price"))
        .withColumn(
            "pct_change",
            F.when(
                enough,
                F.when(F.col("first_price") > 0, r4((F.col("last_price") - F.col("first_price")) / F.col("first_price") * 100.0))
                .otherwise(F.lit(0.0)),
            ),
        )
        .withColumn("trend", slope_trend("slope"))
        .select(*keys, *TREND_COLUMNS)
    )


def recent_trend(ticks: DataFrame, k: int = RECENT_TICKS, min_ticks: int = MIN_TREND_TICKS) -> DataFrame:
    return trend_from_recent(recent_ticks(ticks, k), min_ticks)


def trend_from_recent_sql(recent_sql: str, keys: tuple[str, ...] = ("stock",)) -> str:
    """SQL trend over a relation of recent ticks (keys, price, recency, recent_ticks)."""
    k = ", ".join(keys)
    return f"""
WITH r AS (SELECT *, (recent_ticks - recency)::DOUBLE AS pos FROM ({recent_sql})),
a AS (SELECT {k}, any_value(recent_ticks) AS m, covar_pop(pos, price) AS cxy, var_pop(pos) AS vx,
             arg_min(price, pos) AS f, arg_max(price, pos) AS l FROM r GROUP BY {k}),
b AS (SELECT {k}, m,
             CASE WHEN m >= {MIN_TREND_TICKS} THEN {round_half_up_sql('cxy / vx', 6)} ELSE 0.0 END AS slope,
             CASE WHEN m >= {MIN_TREND_TICKS} THEN {r4_sql('f')} END AS first_price,
             CASE WHEN m >= {MIN_TREND_TICKS} THEN {r4_sql('l')} END AS last_price FROM a)
SELECT {k},
       CASE WHEN slope > 0.05 THEN 'UPTREND' WHEN slope < -0.05 THEN 'DOWNTREND' ELSE 'SIDEWAYS' END AS trend,
       slope, m AS recent_ticks, first_price, last_price,
       CASE WHEN m < {MIN_TREND_TICKS} THEN NULL WHEN first_price > 0
            THEN {r4_sql('(last_price - first_price) / first_price * 100.0')} ELSE 0.0 END AS pct_change
FROM b
"""


def recent_trend_sql(ticks_sql: str, k: int = RECENT_TICKS) -> str:
    return trend_from_recent_sql(recent_ticks_sql(ticks_sql, k))
