"""Approximate price percentiles over any period from small daily summaries.

A summary is one quantile sketch per symbol and UTC day. Its size has a bound,
however many ticks the day has, and sketches merge, so a period is answered from
the summaries of its days without reading a tick. Late ticks only add a summary
of their own day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickscope.operators.descriptive import PERCENTILE_LEVELS, utc_day

# Items a sketch keeps at its widest level. Ranks are then right within about 0.3 %
# of the ticks; with fewer ticks than this they are exact.
SKETCH_SIZE = 1000
SUMMARY_SCHEMA = "stock string, sketch binary, day date"


def daily_summaries(ticks: DataFrame, size: int = SKETCH_SIZE) -> DataFrame:
    """One quantile sketch of the prices per symbol and UTC day; ticks outside the
    years 1 to 9999 are left out."""
    dated = ticks.withColumn("day", utc_day()).where("day is not null")
    return dated.groupBy("stock", "day").agg(F.kll_sketch_agg_double("price", size).alias("sketch")).select("stock", "sketch", "day")


def period_percentiles(summaries: DataFrame, days: int = 7, size: int = SKETCH_SIZE, levels: tuple[float, ...] = PERCENTILE_LEVELS) -> DataFrame:
    """Percentiles over the ``days`` calendar dates ending with each date that has a
    summary, for every symbol with ticks on them: ``day``, ``stock``, the exact
    number ``n`` of ticks and a price that occurred for each level."""
    merged = summaries.groupBy("stock", "day").agg(F.kll_merge_agg_double("sketch", size).alias("sketch"))
    ahead = F.transform(F.sequence(F.lit(0), F.lit(days - 1)), lambda i: F.date_add("day", i))
    periods = merged.select("stock", "sketch", F.explode(ahead).alias("day")).join(summaries.select("day").distinct(), "day", "left_semi")
    whole = periods.groupBy("day", "stock").agg(F.kll_merge_agg_double("sketch", size).alias("sketch"))
    found = whole.select("day", "stock", F.kll_sketch_get_n_double("sketch").alias("n"), F.kll_sketch_get_quantile_double("sketch", F.array(*map(F.lit, levels))).alias("q"))
    return found.select("day", "stock", "n", *[F.col("q")[i].alias(f"p{round(level * 100)}") for i, level in enumerate(levels)])
