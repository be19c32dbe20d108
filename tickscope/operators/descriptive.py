"""Descriptive statistics per symbol: moments, extremes, percentiles, counts.

Everything is one grouped aggregate per output, so each is a single shuffle of
partial aggregates keyed by symbol. Exact percentiles count ticks per
(symbol, price) first, so their ordered step works on distinct prices, whose
number is bounded by the price range and tick size, not by the tick count.
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickscope.functions.rounding import mean_r4, mean_r4_sql, r4, r4_sql
from tickscope.functions.validity import TICK_ORDER

PERCENTILE_LEVELS = (0.25, 0.5, 0.75, 0.95)
# Accuracy of the approximate percentile sketch: rank error at most n / 10000.
APPROX_ACCURACY = 10000

DESCRIPTIVE_COLUMNS = [
    "stock", "mean", "std", "min", "max", "count", "skewness", "kurtosis",
    "p25", "p50", "p75", "p95", "cv", "price_range",
]


def _zero_if_undefined(c):
    return F.when(c.isNull() | F.isnan(c), F.lit(0.0)).otherwise(c)


def _sample_std(n):
    return F.when(n > 1, F.stddev_samp("price")).otherwise(F.lit(0.0))


def _cv(std, mean):
    return F.when(mean > 0, r4(std / mean * 100.0)).otherwise(F.lit(0.0))


def nearest_rank_percentiles(ticks: DataFrame, levels: tuple[float, ...] = PERCENTILE_LEVELS) -> DataFrame:
    """Exact nearest-rank percentiles per symbol: for level q, the smallest
    price v with at least q * n prices at most v.

    Ticks are first counted per (symbol, price), a hash aggregate whose size
    is bounded by distinct prices; a running count over each symbol's sorted
    distinct prices then locates every level. The rank test is done in
    integers (levels as exact fractions), so 0.95 * n never rounds the wrong
    way.
    """
    return percentiles_from_counts(price_counts(ticks), levels)


def percentiles_from_counts(counts: DataFrame, levels: tuple[float, ...] = PERCENTILE_LEVELS) -> DataFrame:
    """Nearest-rank percentiles from per-(symbol, price) counts."""
    upto = Window.partitionBy("stock").orderBy("price").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ranked = counts.withColumn("cum", F.sum("c").over(upto)).withColumn("n", F.sum("c").over(Window.partitionBy("stock")))
    picks = []
    for q in levels:
        num, den = Fraction(q).limit_denominator(10000).as_integer_ratio()
        reached = F.col("cum") * den >= F.col("n") * num
        picks.append(F.min(F.when(reached, F.col("price"))).alias(f"p{int(round(q * 100))}"))
    return ranked.groupBy("stock").agg(*picks)


def symbol_moments(ticks: DataFrame, with_current: bool = True) -> DataFrame:
    """One aggregate per symbol shared by the descriptive, band and metadata
    sections: count, rounded mean, sample std and extremes, raw population
    skewness and excess kurtosis, and (``with_current``) the rounded current
    price, which needs the tick order columns."""
    n = F.count(F.lit(1))
    current = [r4(F.max_by("price", F.struct(*TICK_ORDER))).alias("current_price")] if with_current else []
    return ticks.groupBy("stock").agg(
        n.alias("count"),
        mean_r4("price").alias("mean"),
        r4(F.coalesce(_sample_std(n), F.lit(0.0))).alias("std"),
        r4(F.min("price")).alias("min"),
        r4(F.max("price")).alias("max"),
        F.skewness("price").alias("skewness"),
        F.kurtosis("price").alias("kurtosis"),
        *current,
    )


def descriptive_from_moments(moments: DataFrame, percentiles: DataFrame) -> DataFrame:
    """The descriptive section from ``symbol_moments`` and ``nearest_rank_percentiles``."""
    rounded = moments.join(percentiles, "stock").select(
        "stock", "mean", "std", "min", "max",
        F.col("count").cast("bigint").alias("count"),
        r4(_zero_if_undefined(F.col("skewness"))).alias("skewness"),
        r4(_zero_if_undefined(F.col("kurtosis"))).alias("kurtosis"),
        *[r4(F.col(f"p{int(q * 100)}")).alias(f"p{int(q * 100)}") for q in PERCENTILE_LEVELS],
    )
    return rounded.withColumn("cv", _cv(F.col("std"), F.col("mean"))).withColumn(
        "price_range", r4(F.col("max") - F.col("min"))
    ).select(*DESCRIPTIVE_COLUMNS)


def price_counts(ticks: DataFrame) -> DataFrame:
    """Ticks per (symbol, price): a hash aggregate bounded by distinct prices."""
    return ticks.groupBy("stock", "price").agg(F.count(F.lit(1)).alias("c"))


def moments_from_counts(counts: DataFrame) -> DataFrame:
    """``symbol_moments`` (without the current price) from per-price counts.

    Count, exact rounded mean (integer price units weighted by count) and
    extremes come from one aggregate; the central moments from a second
    pass over the same small table against each symbol's mean, the two-pass
    form that keeps them accurate.
    """
    scaled = F.col("price") * 10000.0
    units = F.round(scaled)
    exact = (F.abs(units) < 2.0**53) & (F.abs(scaled - units) <= 1e-6)
    first = counts.groupBy("stock").agg(
        F.sum("c").alias("count"),
        F.sum(F.when(exact, (units.cast("decimal(18,0)") * F.col("c")).cast("decimal(38,0)"))).cast("decimal(38,0)").alias("_units"),
        F.sum(F.when(~exact, F.col("c")).otherwise(F.lit(0))).alias("_inexact"),
        (F.sum(F.col("price") * F.col("c")) / F.sum("c")).alias("_mu"),
        F.min("price").alias("_lo"),
        F.max("price").alias("_hi"),
    )
    twice = (F.abs(F.col("_units").cast("decimal(38,0)")) * 2 + F.col("count").cast("decimal(38,0)")).cast("decimal(38,0)")
    divisor = (F.col("count") * 2).cast("decimal(38,0)")
    exact_mean = F.signum("_units") * ((twice - twice % divisor) / divisor).cast("bigint") / 10000.0
    d = F.col("price") - F.col("_mu")
    central = counts.join(first.select("stock", "_mu"), "stock").groupBy("stock").agg(
        F.sum(F.col("c") * d * d).alias("_m2"),
        F.sum(F.col("c") * d * d * d).alias("_m3"),
        F.sum(F.col("c") * d * d * d * d).alias("_m4"),
    )
    n = F.col("count").cast("double")
    # The mean of equal prices can differ from them in its last digit.
    m2 = F.when(F.col("_lo") < F.col("_hi"), F.col("_m2")).otherwise(F.lit(0.0))
    m3, m4 = F.col("_m3"), F.col("_m4")
    return first.join(central, "stock").select(
        "stock",
        F.col("count").cast("bigint").alias("count"),
        F.when((F.col("_inexact") == 0) & F.col("_units").isNotNull(), exact_mean).otherwise(r4("_mu")).alias("mean"),
        r4(F.when(n > 1, F.sqrt(m2 / (n - 1))).otherwise(F.lit(0.0))).alias("std"),
        r4("_lo").alias("min"),
        r4("_hi").alias("max"),
        F.when(m2 > 0, F.sqrt(n) * m3 / F.pow(m2, 1.5)).alias("skewness"),
        F.when(m2 > 0, n * m4 / (m2 * m2) - 3.0).alias("kurtosis"),
    )


def descriptive_stats(ticks: DataFrame) -> DataFrame:
    """Per-symbol count, mean, sample std, min, max, population skewness and
    excess kurtosis, nearest-rank p25/p50/p75/p95, CV and price range.

    One scan: ticks are counted per (symbol, price) and every statistic,
    percentiles included, is computed from those counts. Mean, std and
    extremes are rounded first; CV and range are computed from the rounded
    values and rounded again.
    """
    counts = price_counts(ticks)
    return descriptive_from_moments(moments_from_counts(counts), percentiles_from_counts(counts))


def metadata_from_moments(moments: DataFrame) -> DataFrame:
    """The report header from ``symbol_moments``: tick total and sorted symbols."""
    return moments.agg(
        F.coalesce(F.sum("count"), F.lit(0)).cast("bigint").alias("total_rows"),
        F.sort_array(F.collect_list("stock")).alias("stocks"),
    )


def session_summary(ticks: DataFrame) -> DataFrame:
    """Tick count, price range and coefficient of variation per symbol; the
    same values as the matching descriptive columns, without the percentiles."""
    n = F.count(F.lit(1))
    agg = ticks.groupBy("stock").agg(
        n.alias("total_ticks"),
        mean_r4("price").alias("mean"),
        r4(F.coalesce(_sample_std(n), F.lit(0.0))).alias("std"),
        r4(F.min("price")).alias("lo"),
        r4(F.max("price")).alias("hi"),
    )
    return agg.select(
        "stock",
        F.col("total_ticks").cast("bigint").alias("total_ticks"),
        r4(F.col("hi") - F.col("lo")).alias("price_range"),
        _cv(F.col("std"), F.col("mean")).alias("cv"),
    )


def price_percentiles_approx(ticks: DataFrame, accuracy: int = APPROX_ACCURACY) -> DataFrame:
    """Approximate quartiles and 95th percentile from one quantile sketch per
    symbol; every value is an observed price within n/accuracy ranks."""
    agg = ticks.groupBy("stock").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("price", list(PERCENTILE_LEVELS), accuracy).alias("q"),
    )
    return agg.select(
        "stock",
        F.col("n").cast("bigint").alias("n"),
        *[F.col("q")[i].alias(f"p{int(q * 100)}") for i, q in enumerate(PERCENTILE_LEVELS)],
    )


def latest_price(ticks: DataFrame) -> DataFrame:
    """Last tick of each symbol in tick order (timestamp, then seq)."""
    last = F.max_by(F.struct("price", "timestamp", "seq"), F.struct(*TICK_ORDER))
    return ticks.groupBy("stock").agg(last.alias("t")).select("stock", "t.price", "t.timestamp", "t.seq")


def symbol_counts(ticks: DataFrame) -> DataFrame:
    """Ticks per symbol and each symbol's share of all ticks.

    The total is a scalar subquery evaluated once, not a join or a window over
    a single partition.
    """
    counts = ticks.groupBy("stock").agg(F.count(F.lit(1)).alias("ticks"))
    total = ticks.select(F.count(F.lit(1)).cast("double")).scalar()
    return counts.select("stock", "ticks", (F.col("ticks") / total).alias("share"))


def report_metadata(ticks: DataFrame) -> DataFrame:
    """One row: number of ticks and the distinct symbols in binary order."""
    per_symbol = ticks.groupBy("stock").agg(F.count(F.lit(1)).alias("n"))
    return per_symbol.agg(
        F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("total_rows"),
        F.sort_array(F.collect_list("stock")).alias("stocks"),
    )


def utc_day(timestamp: str = "timestamp"):
    """UTC calendar date of epoch seconds, independent of the session time
    zone; null outside the years 1 to 9999."""
    day = F.floor(F.col(timestamp) / 86400.0)
    return F.date_from_unix_date(F.when(day.between(-719162, 2932896), day).cast("int"))


def daily_descriptive(ticks: DataFrame) -> DataFrame:
    """Per symbol and UTC day: count, mean, sample std, low, high, and the
    first and last price of the day in tick order."""
    n = F.count(F.lit(1))
    agg = ticks.withColumn("day", utc_day()).groupBy("stock", "day").agg(
        n.alias("count"),
        mean_r4("price").alias("mean"),
        _sample_std(n).alias("std"),
        F.min("price").alias("min"),
        F.max("price").alias("max"),
        F.min_by("price", F.struct(*TICK_ORDER)).alias("first_price"),
        F.max_by("price", F.struct(*TICK_ORDER)).alias("last_price"),
    )
    return agg.select(
        "stock", "day", F.col("count").cast("bigint").alias("count"),
        r4("mean").alias("mean"), r4(F.coalesce("std", F.lit(0.0))).alias("std"),
        r4("min").alias("min"), r4("max").alias("max"), "first_price", "last_price",
    )


# --- SQL twins -------------------------------------------------------------

def descriptive_stats_sql(ticks_sql: str) -> str:
    pct = ", ".join(
        f"quantile_disc(price, {q})::DOUBLE AS p{int(q * 100)}" for q in PERCENTILE_LEVELS
    )
    return f"""
WITH t AS ({ticks_sql}),
a AS (
  SELECT stock, {mean_r4_sql('price')} AS m, CASE WHEN count(*) > 1 THEN stddev_samp(price) ELSE 0.0 END AS sd,
         min(price) AS lo, max(price) AS hi, count(*) AS n,
         skewness(price) * (count(*) - 2) / sqrt(count(*) * (count(*) - 1.0)) AS sk,
         kurtosis_pop(price) AS ku, {pct}
  FROM t GROUP BY stock),
r AS (
  SELECT stock, {r4_sql('m')} AS mean, {r4_sql('sd')} AS std, {r4_sql('lo')} AS min, {r4_sql('hi')} AS max,
         n AS count,
         {r4_sql("CASE WHEN sk IS NULL OR isnan(sk) OR n < 3 THEN 0.0 ELSE sk END")} AS skewness,
         {r4_sql("CASE WHEN ku IS NULL OR isnan(ku) THEN 0.0 ELSE ku END")} AS kurtosis,
         {r4_sql('p25')} AS p25, {r4_sql('p50')} AS p50, {r4_sql('p75')} AS p75, {r4_sql('p95')} AS p95
  FROM a)
SELECT stock, mean, std, min, max, count, skewness, kurtosis, p25, p50, p75, p95,
       CASE WHEN mean > 0 THEN {r4_sql('std / mean * 100.0')} ELSE 0.0 END AS cv,
       {r4_sql('max - min')} AS price_range
FROM r
"""


def session_summary_sql(ticks_sql: str) -> str:
    return f"SELECT stock, count AS total_ticks, price_range, cv FROM ({descriptive_stats_sql(ticks_sql)})"


def latest_price_sql(ticks_sql: str) -> str:
    return f"""
SELECT stock, price, timestamp, seq FROM (
  SELECT *, row_number() OVER (PARTITION BY stock ORDER BY timestamp DESC, seq DESC) AS rn FROM ({ticks_sql}))
WHERE rn = 1
"""


def symbol_counts_sql(ticks_sql: str) -> str:
    return f"""
WITH t AS ({ticks_sql})
SELECT stock, count(*) AS ticks, count(*) / (SELECT count(*) FROM t)::DOUBLE AS share FROM t GROUP BY stock
"""


def report_metadata_sql(ticks_sql: str) -> str:
    return f"""
WITH t AS ({ticks_sql})
SELECT (SELECT count(*) FROM t) AS total_rows,
       coalesce((SELECT list(stock ORDER BY stock) FROM (SELECT DISTINCT stock FROM t)), []) AS stocks
"""


UTC_DAY_SQL = "(DATE '1970-01-01' + CAST(floor(timestamp / 86400.0) AS INTEGER))"


def daily_descriptive_sql(ticks_sql: str) -> str:
    return f"""
WITH t AS (SELECT *, {UTC_DAY_SQL} AS day FROM ({ticks_sql})),
o AS (SELECT *, row_number() OVER (PARTITION BY stock, day ORDER BY timestamp, seq) AS a,
             row_number() OVER (PARTITION BY stock, day ORDER BY timestamp DESC, seq DESC) AS b FROM t)
SELECT stock, day, count(*) AS count, {mean_r4_sql('price')} AS mean,
       {r4_sql('CASE WHEN count(*) > 1 THEN stddev_samp(price) ELSE 0.0 END')} AS std,
       {r4_sql('min(price)')} AS min, {r4_sql('max(price)')} AS max,
       max(CASE WHEN a = 1 THEN price END) AS first_price, max(CASE WHEN b = 1 THEN price END) AS last_price
FROM o GROUP BY stock, day
"""
