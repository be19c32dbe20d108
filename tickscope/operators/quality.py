"""Data-quality operators over the tick archive: validity reasons, replayed
copies, cleaning, late arrivals and symbols that are not listed."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickscope.functions.validity import VALID_TICK_SQL, is_finite

# Arrival numbers are cut into ranges of this many for the two-level running
# maximum in ``late_ticks``; one range of one symbol is the largest unit a
# single task sorts.
SEQ_CHUNK = 1 << 20


def tick_validity(ticks: DataFrame) -> DataFrame:
    """Every row with the first reason that makes it invalid, else ``ok``."""
    reason = (
        F.when(F.col("stock").isNull(), "null_stock")
        .when(F.col("price").isNull(), "null_price")
        .when(F.col("timestamp").isNull(), "null_timestamp")
        .when(~is_finite("price"), "nonfinite_price")
        .when(~is_finite("timestamp"), "nonfinite_timestamp")
        .otherwise("ok")
    )
    return ticks.select("seq", reason.alias("reason"))


def duplicate_ticks(ticks: DataFrame) -> DataFrame:
    """Per symbol, extra copies of rows written more than once.

    Grouping keys treat null as equal to null and NaN as equal to NaN, so
    invalid rows group like any other.
    """
    groups = ticks.groupBy("seq", "stock", "price", "timestamp").agg(F.count(F.lit(1)).alias("n"))
    return (
        groups.where("n >= 2")
        .groupBy("stock")
        .agg(F.sum(F.col("n") - 1).cast("bigint").alias("duplicate_rows"), F.count(F.lit(1)).alias("affected_ticks"))
    )


def clean_ticks(valid: DataFrame) -> DataFrame:
    """Valid ticks with each replayed copy removed; values unchanged."""
    return valid.distinct()


def late_ticks(valid: DataFrame, seq_chunk: int = SEQ_CHUNK) -> DataFrame:
    """Ticks that arrived after a later-stamped tick of the same symbol.

    The running maximum of earlier timestamps is computed in two levels so a
    hot symbol is never sorted in one task: the maximum of every earlier
    arrival range of the symbol (a small table), then a running maximum
    within the tick's own range.
    """
    ticks = valid.distinct().withColumn("chunk", F.floor(F.col("seq") / seq_chunk))
    chunk_max = ticks.groupBy("stock", "chunk").agg(F.max("timestamp").alias("chunk_max"))
    prior = chunk_max.withColumn(
        "before_chunk",
        F.max("chunk_max").over(
            Window.partitionBy("stock").orderBy("chunk").rowsBetween(Window.unboundedPreceding, -1)
        ),
    ).select("stock", "chunk", "before_chunk")
    within = Window.partitionBy("stock", "chunk").orderBy("seq").rowsBetween(Window.unboundedPreceding, -1)
    scored = ticks.withColumn("before_in_chunk", F.max("timestamp").over(within)).join(prior, ["stock", "chunk"])
    earlier = F.greatest("before_in_chunk", "before_chunk")
    return scored.where(earlier > F.col("timestamp")).select(
        "seq", "stock", "timestamp", (earlier - F.col("timestamp")).alias("lateness_s")
    )


def unknown_symbol_ticks(valid: DataFrame, instruments: DataFrame) -> DataFrame:
    """Valid ticks whose symbol text is not exactly a listed symbol."""
    listed = instruments.select(F.col("symbol").alias("stock")).distinct()
    return (
        valid.join(listed, "stock", "left_anti")
        .groupBy("stock")
        .agg(F.count(F.lit(1)).alias("ticks"), F.min("timestamp").alias("first_ts"), F.max("timestamp").alias("last_ts"))
    )


def symbol_activity(valid: DataFrame, instruments: DataFrame) -> DataFrame:
    """Every listed instrument with its tick count and first and last tick
    time, including instruments that never ticked."""
    per_symbol = valid.groupBy(F.col("stock").alias("symbol")).agg(
        F.count(F.lit(1)).alias("ticks"), F.min("timestamp").alias("first_ts"), F.max("timestamp").alias("last_ts")
    )
    return instruments.select("symbol", "active").join(per_symbol, "symbol", "left").select(
        "symbol", "active", F.coalesce("ticks", F.lit(0)).cast("bigint").alias("ticks"), "first_ts", "last_ts"
    )


# --- SQL twins -------------------------------------------------------------

TICK_VALIDITY_SQL = """
SELECT seq, CASE WHEN stock IS NULL THEN 'null_stock' WHEN price IS NULL THEN 'null_price'
  WHEN timestamp IS NULL THEN 'null_timestamp' WHEN NOT isfinite(price) THEN 'nonfinite_price'
  WHEN NOT isfinite(timestamp) THEN 'nonfinite_timestamp' ELSE 'ok' END AS reason
FROM tick_log
"""

DUPLICATE_TICKS_SQL = """
SELECT stock, sum(n - 1)::BIGINT AS duplicate_rows, count(*) AS affected_ticks
FROM (SELECT seq, stock, price, timestamp, count(*) AS n FROM tick_log GROUP BY ALL HAVING count(*) >= 2)
GROUP BY stock
"""

CLEAN_TICKS_SQL = f"SELECT DISTINCT seq, stock, price, timestamp FROM tick_log WHERE {VALID_TICK_SQL}"

LATE_TICKS_SQL = f"""
SELECT seq, stock, timestamp, prior - timestamp AS lateness_s FROM (
  SELECT *, max(timestamp) OVER (PARTITION BY stock ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior
  FROM ({CLEAN_TICKS_SQL}))
WHERE prior > timestamp
"""

UNKNOWN_SYMBOL_TICKS_SQL = f"""
SELECT stock, count(*) AS ticks, min(timestamp) AS first_ts, max(timestamp) AS last_ts
FROM tick_log WHERE {VALID_TICK_SQL} AND stock NOT IN (SELECT symbol FROM instruments)
GROUP BY stock
"""

SYMBOL_ACTIVITY_SQL = f"""
SELECT i.symbol, i.active, coalesce(t.ticks, 0) AS ticks, t.first_ts, t.last_ts
FROM instruments i LEFT JOIN (
  SELECT stock, count(*) AS ticks, min(timestamp) AS first_ts, max(timestamp) AS last_ts
  FROM tick_log WHERE {VALID_TICK_SQL} GROUP BY stock) t ON i.symbol = t.stock
"""
