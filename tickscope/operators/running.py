"""Running per-symbol statistics and the live snapshot signals.

The live snapshot is one row per symbol over every tick seen so far: mean,
extremes, count, sample standard deviation ("volatility") and the current
price (latest tick in tick order), each rounded to 4 decimals, plus signals
derived from those rounded values: coefficient of variation, z-score of the
current price, anomaly flag (|z| > 2), momentum (current minus mean) and a
momentum trend label.

The same aggregate serves the batch report and the streaming job. It is one
grouped aggregate over all symbols with partial (map-side) aggregation, so a
hot symbol never concentrates raw ticks in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickscope.functions.labels import ANOMALY_Z, momentum_trend
from tickscope.functions.rounding import mean_r4, mean_r4_sql, r4, r4_sql
from tickscope.functions.validity import TICK_ORDER

RUNNING_COLUMNS = ["stock", "avg_price", "max_price", "min_price", "total_ticks", "volatility", "current_price"]
SNAPSHOT_COLUMNS = RUNNING_COLUMNS + ["coeff_variation", "z_score", "is_anomaly", "momentum", "trend"]


def running_aggregates(order: Sequence[str] = TICK_ORDER) -> list[Column]:
    """Unrounded running aggregates; ``order`` names the tick-order columns."""
    n = F.count(F.lit(1))
    return [
        mean_r4("price").alias("avg_price"),
        F.max("price").alias("max_price"),
        F.min("price").alias("min_price"),
        n.alias("total_ticks"),
        F.when(n > 1, F.stddev_samp("price")).otherwise(F.lit(0.0)).alias("volatility"),
        F.max_by("price", F.struct(*order)).alias("current_price"),
    ]


def round_running(stats: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    return stats.select(
        *keys,
        "stock",
        r4("avg_price").alias("avg_price"),
        r4("max_price").alias("max_price"),
        r4("min_price").alias("min_price"),
        F.col("total_ticks").cast("bigint").alias("total_ticks"),
        r4(F.coalesce(F.col("volatility"), F.lit(0.0))).alias("volatility"),
        r4("current_price").alias("current_price"),
    )


def running_stats(ticks: DataFrame, order: Sequence[str] = TICK_ORDER) -> DataFrame:
    """Per-symbol running statistics, rounded to 4 decimals, halves up."""
    return round_running(ticks.groupBy("stock").agg(*running_aggregates(order)))


def add_signals(stats: DataFrame, anomaly_z: float = ANOMALY_Z, keys: Sequence[str] = ()) -> DataFrame:
    """Derive variation, z-score, anomaly flag, momentum and trend from the
    rounded running statistics; divisors that are not positive give 0.
    ``keys`` are extra columns kept in front (such as a day)."""
    avg_p, vol, cur = F.col("avg_price"), F.col("volatility"), F.col("current_price")
    z = F.when(vol > 0, r4((cur - avg_p) / vol)).otherwise(F.lit(0.0))
    return (
        stats.withColumn("coeff_variation", F.when(avg_p > 0, r4(vol / avg_p * 100.0)).otherwise(F.lit(0.0)))
        .withColumn("z_score", z)
        .withColumn("is_anomaly", F.abs(F.col("z_score")) > anomaly_z)
        .withColumn("momentum", r4(cur - avg_p))
        .withColumn("trend", momentum_trend("momentum"))
        .select(*keys, *SNAPSHOT_COLUMNS)
    )


def live_snapshot(ticks: DataFrame, order: Sequence[str] = TICK_ORDER) -> DataFrame:
    """Running statistics plus live signals, one row per symbol."""
    return add_signals(running_stats(ticks, order))


def anomalies(snapshot: DataFrame) -> DataFrame:
    """Snapshot rows whose current price is an outlier (|z| > 2)."""
    return snapshot.where("is_anomaly").select("stock", "current_price", "avg_price", "volatility", "z_score")


# --- SQL twins -------------------------------------------------------------

def running_stats_sql(ticks_sql: str, order_sql: str = "timestamp DESC, seq DESC", keys: tuple[str, ...] = ("stock",)) -> str:
    """SQL for ``running_stats`` over a relation with stock, price, timestamp,
    seq, grouped by ``keys``."""
    k = ", ".join(keys)
    on = " AND ".join(f"agg.{c} = cur.{c}" for c in keys)
    sel = ", ".join(f"agg.{c}" for c in keys)
    return f"""
WITH t AS ({ticks_sql}),
agg AS (
  SELECT {k}, {mean_r4_sql('price')} AS m, max(price) AS mx, min(price) AS mn, count(*) AS n,
         CASE WHEN count(*) > 1 THEN stddev_samp(price) ELSE 0.0 END AS sd
  FROM t GROUP BY {k}),
cur AS (
  SELECT {k}, price FROM (
    SELECT {k}, price, row_number() OVER (PARTITION BY {k} ORDER BY {order_sql}) AS rn FROM t)
  WHERE rn = 1)
SELECT {sel}, {r4_sql('m')} AS avg_price, {r4_sql('mx')} AS max_price, {r4_sql('mn')} AS min_price,
       n AS total_ticks, {r4_sql('sd')} AS volatility, {r4_sql('cur.price')} AS current_price
FROM agg JOIN cur ON {on}
"""


def live_snapshot_sql(ticks_sql: str, order_sql: str = "timestamp DESC, seq DESC", keys: tuple[str, ...] = ("stock",)) -> str:
    k = ", ".join(keys)
    return f"""
WITH rs AS ({running_stats_sql(ticks_sql, order_sql, keys)}),
z AS (
  SELECT *, CASE WHEN volatility > 0 THEN {r4_sql('(current_price - avg_price) / volatility')} ELSE 0.0 END AS z_score,
         {r4_sql('current_price - avg_price')} AS momentum
  FROM rs)
SELECT {k}, avg_price, max_price, min_price, total_ticks, volatility, current_price,
       CASE WHEN avg_price > 0 THEN {r4_sql('volatility / avg_price * 100.0')} ELSE 0.0 END AS coeff_variation,
       z_score, abs(z_score) > 2.0 AS is_anomaly, momentum,
       CASE WHEN momentum > 1.0 THEN 'UPTREND' WHEN momentum < -1.0 THEN 'DOWNTREND' ELSE 'SIDEWAYS' END AS trend
FROM z
"""
