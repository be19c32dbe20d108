"""tickscope: price-tick analytics on Spark.

Decodes and archives tick streams, keeps running per-symbol statistics with
anomaly and momentum signals, and computes descriptive statistics, Bollinger
bands, recent trends, ridge forecasts, time-aligned correlations, movers and
alerts over the tick history. Every operator is a lazy ``DataFrame ->
DataFrame`` function that handles all symbols at once with Spark built-ins.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
