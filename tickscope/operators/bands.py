"""Whole-history Bollinger bands per symbol (not a rolling window): the middle
band is the mean, the outer bands are two sample standard deviations away,
all rounded to 4 decimals, with a breakout signal for the latest price.

The band table has one row per symbol. Attaching it to ticks is an equi-join
on the symbol; adaptive execution turns it into a broadcast join once the
band table's real size is known to be small, and otherwise keeps a shuffle
join with skew splitting for hot symbols.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickscope.functions.labels import band_signal
from tickscope.functions.rounding import mean_r4_sql, r4, r4_sql
from tickscope.operators.running import running_stats

BAND_WIDTH_SD = 2.0
BAND_COLUMNS = ["stock", "upper_band", "lower_band", "middle_band", "band_width", "current_price", "signal"]


def add_bands(stats: DataFrame, k: float = BAND_WIDTH_SD) -> DataFrame:
    """Add band columns to rows holding the rounded running statistics
    (``avg_price``, ``volatility``, ``current_price``): the bands are a
    projection of the same aggregate the live snapshot uses, so a plan that
    needs both aggregates the ticks once."""
    mid, sd = F.col("avg_price"), F.col("volatility")
    return (
        stats.withColumn("middle_band", mid)
        .withColumn("upper_band", r4(mid + k * sd))
        .withColumn("lower_band", r4(mid - k * sd))
        .withColumn("band_width", r4(F.col("upper_band") - F.col("lower_band")))
        .withColumn("signal", band_signal("current_price", "upper_band", "lower_band"))
    )


def bands_from_stats(stats: DataFrame, k: float = BAND_WIDTH_SD) -> DataFrame:
    return add_bands(stats, k).select(*BAND_COLUMNS)


def bollinger_bands(ticks: DataFrame, k: float = BAND_WIDTH_SD) -> DataFrame:
    """Whole-history bands per symbol with the breakout signal of the latest price."""
    return bands_from_stats(running_stats(ticks), k)


def band_overlay(ticks: DataFrame, bands: DataFrame) -> DataFrame:
    """Every tick with its symbol's bands attached."""
    return ticks.join(bands.select("stock", "upper_band", "middle_band", "lower_band"), "stock").select(
        "seq", "stock", "timestamp", "price", "upper_band", "middle_band", "lower_band"
    )


def band_breakout_ticks(ticks: DataFrame, bands: DataFrame) -> DataFrame:
    """Distinct ticks whose rounded price lies outside their symbol's bands."""
    p = r4("price")
    side = F.when(p > F.col("upper_band"), F.lit("UP")).when(p < F.col("lower_band"), F.lit("DOWN"))
    return (
        ticks.distinct()
        .join(bands.select("stock", "upper_band", "lower_band"), "stock")
        .withColumn("side", side)
        .where(F.col("side").isNotNull())
        .select("seq", "stock", "timestamp", "price", "side")
    )


# --- SQL twins -------------------------------------------------------------

def bollinger_bands_sql(ticks_sql: str) -> str:
    return f"""
WITH t AS ({ticks_sql}),
a AS (SELECT stock, {mean_r4_sql('price')} AS middle_band,
             {r4_sql('CASE WHEN count(*) > 1 THEN stddev_samp(price) ELSE 0.0 END')} AS sd,
             {r4_sql('arg_max(price, (timestamp, seq))')} AS current_price
      FROM t GROUP BY stock),
b AS (SELECT *, {r4_sql('middle_band + 2.0 * sd')} AS upper_band, {r4_sql('middle_band - 2.0 * sd')} AS lower_band FROM a)
SELECT stock, upper_band, lower_band, middle_band, {r4_sql('upper_band - lower_band')} AS band_width, current_price,
       CASE WHEN current_price > upper_band THEN 'BREAKOUT_UP' WHEN current_price < lower_band THEN 'BREAKOUT_DOWN'
            ELSE 'WITHIN_BANDS' END AS signal
FROM b
"""


def band_overlay_sql(ticks_sql: str) -> str:
    return f"""
SELECT t.seq, t.stock, t.timestamp, t.price, b.upper_band, b.middle_band, b.lower_band
FROM ({ticks_sql}) t JOIN ({bollinger_bands_sql(ticks_sql)}) b USING (stock)
"""


def band_breakout_ticks_sql(ticks_sql: str) -> str:
    return f"""
SELECT seq, stock, timestamp, price, side FROM (
  SELECT t.*, CASE WHEN {r4_sql('t.price')} > b.upper_band THEN 'UP'
                   WHEN {r4_sql('t.price')} < b.lower_band THEN 'DOWN' END AS side
  FROM (SELECT DISTINCT * FROM ({ticks_sql})) t JOIN ({bollinger_bands_sql(ticks_sql)}) b USING (stock))
WHERE side IS NOT NULL
"""
