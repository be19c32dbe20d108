"""Time-aligned correlation of bucket-mean price levels between symbols.

Ticks are cut into fixed-width time buckets (timestamp / w truncated toward
zero). Each symbol's mean price per bucket forms its aligned series. A bucket
is *complete* when every symbol of the input ticked in it, and correlation
uses complete buckets only, the same ones for every pair, so a sparse symbol
shrinks the sample for all. The section is ``computed`` with at least 2
symbols and 5 complete buckets, else ``insufficient_symbols`` or
``insufficient_overlap``.

Work is a grouped aggregate per (bucket, symbol) and a count per bucket. The
correlation itself never lists pairs per bucket: each complete bucket becomes
one row of symbol deviations, each task reduces its rows to pair sums with a
single matrix product, and Spark adds those sums by pair. Deviations are
taken from each symbol's first complete bucket, which keeps the sums well
conditioned and makes a constant series exactly zero-variance, so it gets a
null coefficient instead of an error. ``aligned_pairs`` still produces the
side-by-side rows when that table itself is wanted.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickscope.functions.labels import ZERO_CORRELATION, correlation_direction, correlation_strength
from tickscope.functions.rounding import r4, r4_sql
from tickscope.operators.descriptive import utc_day

BUCKET_SECONDS = 5.0
MIN_SYMBOLS = 2
MIN_OVERLAP = 5
PAIR_SEPARATOR = "↔"  # the two-headed arrow between the symbols of a pair label

PAIR_COLUMNS = ["pair", "stock_a", "stock_b", "correlation", "strength", "direction"]


def restrict(ticks: DataFrame, symbols: Iterable[str] | None) -> DataFrame:
    return ticks if symbols is None else ticks.where(F.col("stock").isin(list(symbols)))


def time_bucket(width: float = BUCKET_SECONDS) -> Column:
    """Number of a tick's time bucket; null for times so far off that their bucket
    has no 64-bit number."""
    return (F.col("timestamp") / F.lit(float(width))).try_cast("bigint")


def bucket_prices(ticks: DataFrame, width: float = BUCKET_SECONDS) -> DataFrame:
    """Tick count and unrounded mean price per (bucket, symbol). Ticks without a
    bucket are in none, but their symbols count as symbols of the input."""
    return ticks.where(time_bucket(width).isNotNull()).groupBy(time_bucket(width).alias("bucket"), "stock").agg(
        F.count(F.lit(1)).alias("ticks"), F.avg("price").alias("mean_price")
    )


def _symbol_count(ticks: DataFrame):
    return ticks.select(F.count_distinct("stock")).scalar()


def complete_buckets(ticks: DataFrame, width: float = BUCKET_SECONDS, symbols: Iterable[str] | None = None) -> DataFrame:
    """Buckets in which every symbol of the input has a tick."""
    ticks = restrict(ticks, symbols)
    k = _symbol_count(ticks)
    per_bucket = bucket_prices(ticks, width).groupBy("bucket").agg(F.count(F.lit(1)).alias("symbols"))
    return per_bucket.where((F.col("symbols") == k) & (F.col("symbols") >= MIN_SYMBOLS))


def complete_bucket_prices(ticks: DataFrame, width: float = BUCKET_SECONDS, symbols: Iterable[str] | None = None) -> DataFrame:
    """The ``bucket_prices`` rows of complete buckets: one pass over the ticks
    for the means, and one over their symbols for how many there are."""
    ticks = restrict(ticks, symbols)
    return only_complete(bucket_prices(ticks, width), _symbol_count(ticks))


def only_complete(prices: DataFrame, k: Column) -> DataFrame:
    """The ``bucket_prices`` rows of buckets in which all ``k`` symbols ticked."""
    prices = prices.withColumn("_symbols", F.count(F.lit(1)).over(Window.partitionBy("bucket")))
    return prices.where((F.col("_symbols") == k) & (F.col("_symbols") >= MIN_SYMBOLS)).drop("_symbols")


def aligned_pairs(ticks: DataFrame, width: float = BUCKET_SECONDS, symbols: Iterable[str] | None = None) -> DataFrame:
    """Both bucket means side by side for every pair a < b and complete bucket."""
    kept = complete_bucket_prices(ticks, width, symbols).select("bucket", "stock", "mean_price")
    a = kept.select("bucket", F.col("stock").alias("stock_a"), F.col("mean_price").alias("price_a"))
    b = kept.select("bucket", F.col("stock").alias("stock_b"), F.col("mean_price").alias("price_b"))
    return a.join(b, "bucket").where(F.col("stock_a") < F.col("stock_b")).select(
        "stock_a", "stock_b", "bucket", "price_a", "price_b"
    )


def status_from_complete(complete: DataFrame, k: Column) -> DataFrame:
    """Exactly one status row from the ``complete_bucket_prices`` of ``k`` symbols."""
    used = complete.agg(F.count_distinct("bucket").alias("rows_used"))
    status = (
        F.when(k < MIN_SYMBOLS, F.lit("insufficient_symbols"))
        .when(F.col("rows_used") < MIN_OVERLAP, F.lit("insufficient_overlap"))
        .otherwise(F.lit("computed"))
    )
    return used.select(status.alias("status"), "rows_used")


PAIR_SUMS_SCHEMA = "stock_a string, stock_b string, n bigint, sa double, sb double, sab double, saa double, sbb double"


def pair_correlations_from_prices(prices: DataFrame, keys: tuple[str, ...] = (), min_overlap: int = MIN_OVERLAP) -> DataFrame:
    """Labelled Pearson r per symbol pair from bucket means of complete buckets
    (columns ``keys``, bucket, stock, mean_price), without materialising pairs
    per bucket.

    Each symbol's bucket means are taken as deviations from its first complete
    bucket (an anchor), so sums stay well conditioned and a constant series has
    exactly zero variance. Buckets become one row each (symbols in binary
    order, every complete bucket of a group holds the same symbols); each task
    turns its rows into pair sums with one matrix product, emitting one row per
    pair per task instead of per bucket; Spark then adds the partial sums by
    pair. Work stays quadratic in symbols, as pairwise correlation is, but
    linear in buckets.
    """
    group = list(keys)

    # Defined here so Spark ships it to the Python workers by value, with no
    # need to install this package on the executors.
    def _pair_sums(batches):
        """Per input batch of complete buckets (one row per bucket: the symbols in
        binary order and their deviations from each symbol's anchor), the pair
        sums over those buckets: count, sums, cross products and squares."""
        import numpy as np
        import pandas as pd

        for batch in batches:
            for _, rows in batch.groupby(batch["group_key"].map(tuple), sort=False):
                symbols = list(rows["symbols"].iloc[0])
                if len(symbols) < 2:
                    continue
                devs = np.vstack(rows["devs"].to_numpy())
                gram = devs.T @ devs
                sums = devs.sum(axis=0)
                a, b = np.triu_indices(len(symbols), k=1)
                names = np.array(symbols, dtype=object)
                yield pd.DataFrame({
                    "group_key": [list(rows["group_key"].iloc[0])] * len(a),
                    "stock_a": names[a], "stock_b": names[b], "n": len(devs),
                    "sa": sums[a], "sb": sums[b], "sab": gram[a, b], "saa": gram[a, a], "sbb": gram[b, b],
                })

    # Bucket means of one price differ by rounding alone: such a series is constant.
    series = Window.partitionBy(*group, "stock")
    spread = F.max("mean_price").over(series) - F.min("mean_price").over(series)
    wide = (
        prices.withColumn("_anchor", F.min_by("mean_price", "bucket").over(series))
        .withColumn("_varies", spread > 1e-13 * F.max(F.abs("mean_price")).over(series))
        .withColumn("_dev", F.when(F.col("_varies"), F.col("mean_price") - F.col("_anchor")).otherwise(F.lit(0.0)))
        .groupBy(*group, "bucket")
        .agg(F.sort_array(F.collect_list(F.struct("stock", "_dev"))).alias("_cells"))
        .select(
            F.array(*[F.col(k).cast("string") for k in group]).alias("group_key"),
            F.transform("_cells", lambda c: c["stock"]).alias("symbols"),
            F.transform("_cells", lambda c: c["_dev"]).alias("devs"),
        )
    )
    partial = wide.mapInPandas(_pair_sums, f"group_key array<string>, {PAIR_SUMS_SCHEMA}")
    totals = partial.groupBy("group_key", "stock_a", "stock_b").agg(
        *[F.sum(c).alias(c) for c in ("n", "sa", "sb", "sab", "saa", "sbb")]
    )
    n = F.col("n").cast("double")
    cov = n * F.col("sab") - F.col("sa") * F.col("sb")
    var_a = n * F.col("saa") - F.col("sa") * F.col("sa")
    var_b = n * F.col("sbb") - F.col("sb") * F.col("sb")
    r = F.when((var_a > 0) & (var_b > 0), cov / F.sqrt(var_a * var_b))
    return totals.where(F.col("n") >= min_overlap).select(
        *[F.col("group_key")[i].alias(k) for i, k in enumerate(group)],
        F.concat_ws(PAIR_SEPARATOR, "stock_a", "stock_b").alias("pair"),
        "stock_a",
        "stock_b",
        r4(r).alias("correlation"),
        correlation_strength(r).alias("strength"),
        correlation_direction(r).alias("direction"),
        F.col("n").cast("bigint").alias("rows_used"),
    )


def correlation_pairs(ticks: DataFrame, width: float = BUCKET_SECONDS, symbols: Iterable[str] | None = None) -> DataFrame:
    """The report's correlation section: one labelled row per pair, present
    only when the section is computed."""
    return pair_correlations_from_prices(complete_bucket_prices(ticks, width, symbols)).select(*PAIR_COLUMNS)


def correlation_status(ticks: DataFrame, width: float = BUCKET_SECONDS, symbols: Iterable[str] | None = None) -> DataFrame:
    """Exactly one row: whether correlation could be computed and from how
    many complete buckets."""
    ticks = restrict(ticks, symbols)
    return status_from_complete(complete_bucket_prices(ticks, width), _symbol_count(ticks))


def aligned_price_matrix(ticks: DataFrame, symbols: Iterable[str], width: float = BUCKET_SECONDS) -> DataFrame:
    """Wide form: one row per bucket in which all of ``symbols`` that tick at
    all have ticked, and one column per symbol holding its bucket-mean price."""
    symbols = list(symbols)
    return complete_bucket_prices(ticks, width, symbols).groupBy("bucket").pivot("stock", symbols).agg(F.first("mean_price"))


def sector_correlation(ticks: DataFrame, instruments: DataFrame, width: float = 3600.0) -> DataFrame:
    """Correlation within each sector of listed symbols, each sector with its
    own complete buckets; sectors that are not computed give no rows."""
    listed = instruments.where(F.col("sector").isNotNull()).select(F.col("symbol").alias("stock"), "sector")
    t = ticks.join(listed, "stock")
    prices = t.where(time_bucket(width).isNotNull()).groupBy("sector", time_bucket(width).alias("bucket"), "stock").agg(F.avg("price").alias("mean_price"))
    k = t.groupBy("sector").agg(F.count_distinct("stock").alias("k"))
    ticked = F.count(F.lit(1)).over(Window.partitionBy("sector", "bucket"))
    kept = prices.withColumn("n", ticked).join(k, "sector").where((F.col("n") == F.col("k")) & (F.col("k") >= MIN_SYMBOLS))
    return pair_correlations_from_prices(kept, keys=("sector",)).select(
        "sector", "stock_a", "stock_b", "correlation", "strength", "direction", "rows_used"
    )


def rolling_correlation(ticks: DataFrame, days: int = 7, width: float = 3600.0) -> DataFrame:
    """Correlation of every symbol pair over the ``days`` dates ending with each
    UTC date that has ticks.

    A pair uses the buckets in which both symbols ticked, so a sparse third
    symbol removes nothing. Ticks are reduced to bucket totals first; only those
    are repeated for the dates whose window they fall in.
    """
    bucket = time_bucket(width).alias("bucket")
    totals = (
        ticks.withColumn("day", utc_day())
        .where(F.col("day").isNotNull())
        .groupBy("day", "stock", bucket)
        .agg(F.sum("price").alias("total"), F.count(F.lit(1)).alias("n"))
    )
    windows = totals.withColumn("day", F.explode(F.transform(F.sequence(F.lit(0), F.lit(days - 1)), lambda ahead: F.date_add("day", ahead))))
    means = (
        windows.join(totals.select("day").distinct(), "day", "left_semi")
        .groupBy("day", "bucket", "stock")
        .agg((F.sum("total") / F.sum("n")).alias("mean"))
    )
    a = means.select("day", "bucket", F.col("stock").alias("stock_a"), F.col("mean").alias("a"))
    b = means.select("day", "bucket", F.col("stock").alias("stock_b"), F.col("mean").alias("b"))

    def varies(mean: str) -> Column:
        return F.max(mean) - F.min(mean) > 1e-13 * F.max(F.abs(mean))

    r = F.try_divide(F.covar_pop("a", "b"), F.stddev_pop("a") * F.stddev_pop("b"))
    pairs = (
        a.join(b, ["day", "bucket"])
        .where("stock_a < stock_b")
        .groupBy("day", "stock_a", "stock_b")
        .agg(F.count(F.lit(1)).alias("rows_used"), F.when(varies("a") & varies("b"), r).alias("r"))
        .where(F.col("rows_used") >= MIN_OVERLAP)
    )
    r = F.col("r")
    return pairs.select(
        "day", "stock_a", "stock_b", "rows_used",
        r4(r).alias("correlation"), correlation_strength(r).alias("strength"), correlation_direction(r).alias("direction"),
    )


# --- SQL twins -------------------------------------------------------------

def bucket_prices_sql(ticks_sql: str, width: float = BUCKET_SECONDS) -> str:
    return f"""
SELECT trunc(timestamp / {float(width)})::BIGINT AS bucket, stock, count(*) AS ticks, avg(price) AS mean_price
FROM ({ticks_sql}) GROUP BY ALL
"""


def complete_buckets_sql(ticks_sql: str, width: float = BUCKET_SECONDS) -> str:
    return f"""
WITH k AS (SELECT count(DISTINCT stock) AS k FROM ({ticks_sql}))
SELECT bucket, count(*) AS symbols FROM ({bucket_prices_sql(ticks_sql, width)})
GROUP BY bucket HAVING count(*) = (SELECT k FROM k) AND (SELECT k FROM k) >= {MIN_SYMBOLS}
"""


def aligned_pairs_sql(ticks_sql: str, width: float = BUCKET_SECONDS) -> str:
    return f"""
WITH p AS (SELECT * FROM ({bucket_prices_sql(ticks_sql, width)})
           WHERE bucket IN (SELECT bucket FROM ({complete_buckets_sql(ticks_sql, width)})))
SELECT a.stock AS stock_a, b.stock AS stock_b, a.bucket, a.mean_price AS price_a, b.mean_price AS price_b
FROM p a JOIN p b ON a.bucket = b.bucket AND a.stock < b.stock
"""


def correlation_pairs_sql(ticks_sql: str, width: float = BUCKET_SECONDS) -> str:
    return f"""
WITH g AS (SELECT stock_a, stock_b, count(*) AS n,
                  CASE WHEN stddev_pop(price_a) > 0 AND stddev_pop(price_b) > 0
                       THEN covar_pop(price_a, price_b) / (stddev_pop(price_a) * stddev_pop(price_b)) END AS r
           FROM ({aligned_pairs_sql(ticks_sql, width)}) GROUP BY stock_a, stock_b)
SELECT stock_a || '{PAIR_SEPARATOR}' || stock_b AS pair, stock_a, stock_b, {r4_sql('r')} AS correlation,
       CASE WHEN r IS NULL THEN NULL WHEN abs(r) > 0.7 THEN 'STRONG' WHEN abs(r) > 0.4 THEN 'MODERATE' ELSE 'WEAK' END AS strength,
       CASE WHEN r IS NULL THEN NULL WHEN r > {ZERO_CORRELATION} THEN 'POSITIVE' ELSE 'NEGATIVE' END AS direction
FROM g WHERE n >= {MIN_OVERLAP}
"""


def correlation_status_sql(ticks_sql: str, width: float = BUCKET_SECONDS) -> str:
    return f"""
WITH k AS (SELECT count(DISTINCT stock) AS k FROM ({ticks_sql})),
u AS (SELECT count(*) AS rows_used FROM ({complete_buckets_sql(ticks_sql, width)}))
SELECT CASE WHEN (SELECT k FROM k) < {MIN_SYMBOLS} THEN 'insufficient_symbols'
            WHEN rows_used < {MIN_OVERLAP} THEN 'insufficient_overlap' ELSE 'computed' END AS status, rows_used
FROM u
"""


def sector_correlation_sql(ticks_sql: str, width: float = 3600.0) -> str:
    return f"""
WITH t AS (SELECT t.*, i.sector FROM ({ticks_sql}) t JOIN instruments i ON t.stock = i.symbol WHERE i.sector IS NOT NULL),
p AS (SELECT sector, trunc(timestamp / {float(width)})::BIGINT AS bucket, stock, avg(price) AS mp FROM t GROUP BY ALL),
k AS (SELECT sector, count(DISTINCT stock) AS k FROM t GROUP BY sector),
c AS (SELECT p.sector, bucket FROM p JOIN k USING (sector) GROUP BY p.sector, bucket, k.k
      HAVING count(*) = k.k AND k.k >= {MIN_SYMBOLS}),
q AS (SELECT p.* FROM p JOIN c USING (sector, bucket)),
g AS (SELECT a.sector, a.stock AS stock_a, b.stock AS stock_b, count(*) AS n,
             CASE WHEN stddev_pop(a.mp) > 0 AND stddev_pop(b.mp) > 0
                  THEN covar_pop(a.mp, b.mp) / (stddev_pop(a.mp) * stddev_pop(b.mp)) END AS r
      FROM q a JOIN q b ON a.sector = b.sector AND a.bucket = b.bucket AND a.stock < b.stock
      GROUP BY a.sector, a.stock, b.stock)
SELECT sector, stock_a, stock_b, {r4_sql('r')} AS correlation,
       CASE WHEN r IS NULL THEN NULL WHEN abs(r) > 0.7 THEN 'STRONG' WHEN abs(r) > 0.4 THEN 'MODERATE' ELSE 'WEAK' END AS strength,
       CASE WHEN r IS NULL THEN NULL WHEN r > {ZERO_CORRELATION} THEN 'POSITIVE' ELSE 'NEGATIVE' END AS direction,
       n AS rows_used
FROM g WHERE n >= {MIN_OVERLAP}
"""


def rolling_correlation_sql(ticks_sql: str, days: int = 7, width: float = 3600.0) -> str:
    return f"""
WITH t AS (SELECT *, DATE '1970-01-01' + CAST(floor(timestamp / 86400.0) AS INTEGER) AS day FROM ({ticks_sql})
           WHERE floor(timestamp / 86400.0) BETWEEN -719162 AND 2932896),
m AS (SELECT d.day, trunc(timestamp / {float(width)})::BIGINT AS bucket, stock, avg(price) AS mp
      FROM (SELECT DISTINCT day FROM t) d JOIN t ON t.day BETWEEN d.day - {days - 1} AND d.day GROUP BY ALL),
g AS (SELECT a.day, a.stock AS stock_a, b.stock AS stock_b, count(*) AS rows_used,
             CASE WHEN max(a.mp) - min(a.mp) > 1e-13 * max(abs(a.mp)) AND max(b.mp) - min(b.mp) > 1e-13 * max(abs(b.mp))
                  THEN corr(a.mp, b.mp) END AS r
      FROM m a JOIN m b ON a.day = b.day AND a.bucket = b.bucket AND a.stock < b.stock GROUP BY ALL)
SELECT day, stock_a, stock_b, rows_used, {r4_sql('r')} AS correlation,
       CASE WHEN r IS NULL THEN NULL WHEN abs(r) > 0.7 THEN 'STRONG' WHEN abs(r) > 0.4 THEN 'MODERATE' ELSE 'WEAK' END AS strength,
       CASE WHEN r IS NULL THEN NULL WHEN r > {ZERO_CORRELATION} THEN 'POSITIVE' ELSE 'NEGATIVE' END AS direction
FROM g WHERE rows_used >= {MIN_OVERLAP}
"""
