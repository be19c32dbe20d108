"""Positions of ticks within their symbol: the zero-based tick index and the
latest ticks of each symbol.

A plain ``row_number`` over ``partitionBy(stock)`` sorts every tick of a
symbol in one task, so one hot symbol would bound the whole job. The tick
index is therefore computed in two levels: ticks are ranked within
(symbol, time chunk), and each chunk's offset is the running total of the
tick counts of the symbol's earlier chunks, a table with one row per chunk
that adaptive execution broadcasts when it is small and shuffles otherwise.
Chunks are cut by tick time, so identical copies and equal timestamps never
straddle a boundary.

The latest-k ticks use ``row_number() <= k``, which Spark plans as a partial
``WindowGroupLimit`` before the shuffle: at most k rows per symbol and input
partition are shuffled, whatever the skew.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickscope.functions.validity import TICK_ORDER

# Width in seconds of the time chunks that bound the per-task sort of the
# tick index; one chunk of one symbol is the unit a single task sorts. A
# minute keeps even a symbol with 10^5 ticks per second near 10^7 rows per
# task, while the table of chunk offsets stays at symbols x minutes.
CHUNK_SECONDS = 60.0
RECENT_TICKS = 20


def with_tick_index(ticks: DataFrame, chunk_seconds: float = CHUNK_SECONDS, with_count: bool = False) -> DataFrame:
    """Add ``tick_index``, the number of the symbol's ticks before each tick
    in tick order (timestamp, then seq); with ``with_count`` also ``n``, the
    symbol's tick count."""
    chunked = ticks.withColumn("_chunk", F.floor(F.col("timestamp") / chunk_seconds))
    local = chunked.withColumn(
        "_local", F.row_number().over(Window.partitionBy("stock", "_chunk").orderBy(*TICK_ORDER)) - 1
    )
    sizes = chunked.groupBy("stock", "_chunk").agg(F.count(F.lit(1)).alias("_size"))
    earlier = Window.partitionBy("stock").orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(
        "stock",
        "_chunk",
        F.coalesce(F.sum("_size").over(earlier), F.lit(0)).alias("_offset"),
        *([F.sum("_size").over(Window.partitionBy("stock")).alias("n")] if with_count else []),
    )
    out = local.join(offsets, ["stock", "_chunk"]).withColumn(
        "tick_index", (F.col("_offset") + F.col("_local")).cast("bigint")
    )
    return out.drop("_chunk", "_local", "_offset")


def tick_index(ticks: DataFrame, chunk_seconds: float = CHUNK_SECONDS) -> DataFrame:
    return with_tick_index(ticks, chunk_seconds).select("stock", "seq", "timestamp", "price", "tick_index")


def symbol_history(ticks: DataFrame, symbols: list[str], chunk_seconds: float = CHUNK_SECONDS) -> DataFrame:
    """Price series of the chosen symbols (matched exactly) with tick index."""
    return tick_index(ticks.where(F.col("stock").isin(list(symbols))), chunk_seconds)


def recent_ticks(ticks: DataFrame, k: int = RECENT_TICKS, keys: tuple[str, ...] = ()) -> DataFrame:
    """The last ``k`` ticks of every symbol (and ``keys``): recency 1 is the latest."""
    newest_first = Window.partitionBy(*keys, "stock").orderBy(*[F.desc(c) for c in TICK_ORDER])
    kept = ticks.withColumn("recency", F.row_number().over(newest_first)).where(F.col("recency") <= k)
    return kept.withColumn("recent_ticks", F.count(F.lit(1)).over(Window.partitionBy(*keys, "stock"))).select(
        *keys, "stock", "seq", "timestamp", "price", F.col("recency").cast("int").alias("recency"),
        F.col("recent_ticks").cast("bigint").alias("recent_ticks"),
    )


# --- SQL twins -------------------------------------------------------------

def tick_index_sql(ticks_sql: str) -> str:
    return f"""
SELECT stock, seq, timestamp, price,
       row_number() OVER (PARTITION BY stock ORDER BY timestamp, seq) - 1 AS tick_index
FROM ({ticks_sql})
"""


def recent_ticks_sql(ticks_sql: str, k: int = RECENT_TICKS) -> str:
    return f"""
SELECT stock, seq, timestamp, price, recency::INTEGER AS recency,
       count(*) OVER (PARTITION BY stock) AS recent_ticks
FROM (SELECT *, row_number() OVER (PARTITION BY stock ORDER BY timestamp DESC, seq DESC) AS recency FROM ({ticks_sql}))
WHERE recency <= {k}
"""
