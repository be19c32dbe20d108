"""Ticks whose price cannot be right beside its neighbours, such as cents for units.

A tick is compared with the median price of the few ticks before and after it.
Each symbol's ticks are cut into pieces of a fixed length, and the ticks at an edge
also go to the next piece as neighbours, so no task sorts a whole hot symbol.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickscope.functions.validity import TICK_ORDER
from tickscope.operators.ordering import with_tick_index

NEIGHBOURS = 5  # on either side
FACTOR = 10.0
PIECE_TICKS = 1 << 20


def judge_prices(ticks: DataFrame, piece_ticks: int = PIECE_TICKS) -> DataFrame:
    """Every tick with ``typical_price``, the median of its neighbours (null if it
    has none), and ``kind``: ``nonpositive``, ``too_high``, ``too_low`` or null.

    ``piece_ticks`` must be at least ``NEIGHBOURS``.
    """
    place = F.col("tick_index") % piece_ticks
    own = F.floor(F.col("tick_index") / piece_ticks)
    pieces = F.array_compact(F.array(
        own, F.when(place < NEIGHBOURS, own - 1), F.when(place >= piece_ticks - NEIGHBOURS, own + 1)
    ))
    copies = with_tick_index(ticks).select("*", own.alias("_own"), F.explode(pieces).alias("_piece"))
    order = Window.partitionBy("stock", "_piece").orderBy(*TICK_ORDER)
    around = F.concat(
        F.collect_list("price").over(order.rowsBetween(-NEIGHBOURS, -1)), F.collect_list("price").over(order.rowsBetween(1, NEIGHBOURS))
    )
    judged = copies.select("*", F.sort_array(around).alias("_around")).where(F.col("_piece") == F.col("_own"))
    n = F.size("_around")
    middle = [F.get("_around", F.floor(i / 2).cast("int")) / 2 for i in (n - 1, n)]
    judged = judged.withColumn("typical_price", F.when(n > 0, middle[0] + middle[1]))
    price, typical = F.col("price"), F.col("typical_price")
    kind = (
        F.when(price <= 0, "nonpositive")
        .when((typical > 0) & (price > FACTOR * typical), "too_high")
        .when((typical > 0) & (price < typical / FACTOR), "too_low")
    )
    return judged.select("seq", "stock", "timestamp", "price", "typical_price", kind.alias("kind"))


def judge_prices_sql(clean_sql: str) -> str:
    return f"""
WITH t AS (
  SELECT *, median(price) OVER (PARTITION BY stock ORDER BY timestamp, seq
                                ROWS BETWEEN 5 PRECEDING AND 5 FOLLOWING EXCLUDE CURRENT ROW) AS typical_price
  FROM ({clean_sql}))
SELECT seq, stock, timestamp, price, typical_price,
       CASE WHEN price <= 0 THEN 'nonpositive'
            WHEN typical_price > 0 AND price > 10 * typical_price THEN 'too_high'
            WHEN typical_price > 0 AND price < typical_price / 10 THEN 'too_low' END AS kind
FROM t
"""
