"""Hourly index of the market and its sectors, in which a silent symbol keeps its last price.

A symbol stands at its last price in percent of its base price. Only the hours in
which a symbol moves are stored, as changes of its standing, and the indices are
running totals of these changes. So silent symbols cost nothing, however many
hours there are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickscope.functions.validity import TICK_ORDER, is_finite

HOUR = 3600
FIRST_SECOND, END_SECOND = -62135596800, 253402300800  # years 1 to 9999


def market_index(ticks: DataFrame, instruments: DataFrame) -> DataFrame:
    """One row per hour with ticks and sector with a counting symbol. Symbols
    without a sector count for the market only."""
    listed = instruments.where(is_finite("base_price") & (F.col("base_price") > 0)).select(F.col("symbol").alias("stock"), "sector", "base_price")
    counted = ticks.where((F.col("timestamp") >= FIRST_SECOND) & (F.col("timestamp") < END_SECOND)).join(listed, "stock")
    hour_end = (F.floor(F.col("timestamp") / HOUR) + 1) * HOUR
    last = counted.groupBy("stock", "sector", "base_price", hour_end.alias("hour_end")).agg(
        F.max_by("price", F.struct(*TICK_ORDER)).alias("price")
    )
    last = last.withColumn("standing", 100 * F.col("price") / F.col("base_price"))
    before = F.lag("standing").over(Window.partitionBy("stock").orderBy("hour_end"))
    moves = last.select("hour_end", "sector", (F.col("standing") - F.coalesce(before, F.lit(0.0))).alias("moved"), before.isNull().cast("bigint").alias("entered"))
    moves = moves.groupBy("hour_end", "sector").agg(F.sum("moved").alias("moved"), F.sum("entered").alias("entered"))

    def totals(rows: DataFrame, *keys: str) -> DataFrame:
        """Running totals over the hours, which are as few as the calendar's."""
        upto = Window.partitionBy(*keys).orderBy("hour_end").rowsBetween(Window.unboundedPreceding, Window.currentRow)
        return rows.select("hour_end", *keys, F.sum("moved").over(upto).alias("total"), F.sum("entered").over(upto).alias("symbols"))

    market = totals(moves.groupBy("hour_end").agg(F.sum("moved").alias("moved"), F.sum("entered").alias("entered")))
    market = market.select("hour_end", (F.col("total") / F.col("symbols")).alias("market_index"))
    sectors = moves.agg(F.collect_set("sector")).scalar()
    every_hour = market.select("hour_end", F.explode(sectors).alias("sector"))
    by_sector = totals(every_hour.join(moves, ["hour_end", "sector"], "left"), "sector").where("symbols > 0")
    return by_sector.join(market, "hour_end").select(
        "hour_end", "sector", "symbols", (F.col("total") / F.col("symbols")).alias("sector_index"), "market_index"
    )


def market_index_sql(ticks_sql: str) -> str:
    return f"""
WITH t AS (
  SELECT f.stock, f.timestamp, f.seq, i.sector, 100 * f.price / i.base_price AS standing
  FROM ({ticks_sql}) f JOIN instruments i ON f.stock = i.symbol
  WHERE isfinite(i.base_price) AND i.base_price > 0 AND f.timestamp >= {FIRST_SECOND} AND f.timestamp < {END_SECOND}),
h AS (SELECT DISTINCT CAST((floor(timestamp / 3600) + 1) * 3600 AS BIGINT) AS hour_end FROM t),
s AS (SELECT h.hour_end, t.stock, t.sector, arg_max(t.standing, (t.timestamp, t.seq)) AS standing
      FROM h JOIN t ON t.timestamp < h.hour_end GROUP BY ALL),
m AS (SELECT hour_end, avg(standing) AS market_index FROM s GROUP BY hour_end)
SELECT hour_end, sector, count(*) AS symbols, avg(standing) AS sector_index, any_value(market_index) AS market_index
FROM s JOIN m USING (hour_end) WHERE sector IS NOT NULL GROUP BY hour_end, sector
"""
