"""One tick history from the archived CSV files, the tick archive and the
recorded stream, without repeats and with every instrument under its listed
symbol."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SOURCES = ("csv", "log", "stream")


def _folded(symbol: str) -> Column:
    """Symbol text without spaces at its ends and without letter case."""
    return F.lower(F.trim(F.col(symbol)))


def listed_symbols(ticks: DataFrame, instruments: DataFrame) -> DataFrame:
    """``ticks`` with ``stock`` replaced by the listed symbol it stands for, and
    whether it is ``listed``.

    A text that is itself a symbol stays; else the one symbol that equals it but
    for case and outer spaces is taken; with none or several the text stays.
    """
    symbols = instruments.select("symbol").where("symbol is not null").distinct()
    exact = symbols.select(F.col("symbol").alias("stock"), F.col("symbol").alias("_exact"))
    alike = symbols.groupBy(_folded("symbol").alias("_folded")).agg(F.min("symbol").alias("_alike"), F.count(F.lit(1)).alias("_n"))
    found = (
        ticks.withColumn("_folded", _folded("stock"))
        .join(exact, "stock", "left")
        .join(alike.where("_n = 1").drop("_n"), "_folded", "left")
        .withColumn("_symbol", F.coalesce("_exact", "_alike"))
    )
    return found.withColumn("stock", F.coalesce("_symbol", "stock")).withColumn("listed", F.col("_symbol").isNotNull()).select(
        *ticks.columns, "listed"
    )


def consolidate(sources: dict[str, DataFrame], instruments: DataFrame) -> DataFrame:
    """One row per distinct (stock, price, timestamp) of all ``sources`` (valid
    ticks by source name), with the number of rows it stands for in each.

    Prices and times are rounded to 4 decimals, halves up, by their decimal text.
    Repeats are counted within each source before symbols are looked up, so the
    lookup sees each distinct tick once.
    """
    rounded = [
        ticks.select("stock", F.round("price", 4).alias("price"), F.round("timestamp", 4).alias("timestamp"), F.lit(name).alias("source"))
        for name, ticks in sources.items()
    ]
    counts = [F.count_if(F.col("source") == name).alias(f"{name}_rows") for name in SOURCES]
    distinct = reduce(DataFrame.union, rounded).groupBy("stock", "price", "timestamp").agg(*counts)
    return (
        listed_symbols(distinct, instruments)
        .groupBy("stock", "price", "timestamp", "listed")
        .agg(*[F.sum(f"{name}_rows").alias(f"{name}_rows") for name in SOURCES])
    )
