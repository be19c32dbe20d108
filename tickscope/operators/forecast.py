"""Ridge-penalised linear forecast of price on tick index, per symbol.

The model is MLlib's ``LinearRegression`` with ``regParam=0.01`` and
standardization on, fitted on (tick index -> price). With one feature it
has a closed form in population moments, so all symbols fit in one grouped
aggregate instead of one MLlib job per symbol::

    slope     = cov(x, y) / var(x) / (1 + lambda / sd(y))     (0 when sd(y) = 0)
    intercept = mean(y) - slope * mean(x)
    mse       = max(0, var(y) - 2 * slope * cov(x, y) + slope^2 * var(x))
    rmse      = sqrt(mse),   r2 = 1 - mse / var(y)             (null when var(y) = 0)

Forecasts for steps h = 1..5 are ``intercept + slope * (n - 1 + h)`` from the
unrounded coefficients, then rounded. Symbols with fewer than 10 ticks get an
``insufficient_data`` row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickscope.functions.rounding import r4, r4_sql
from tickscope.functions.validity import TICK_ORDER
from tickscope.operators.descriptive import utc_day
from tickscope.operators.ordering import CHUNK_SECONDS, with_tick_index

RIDGE_LAMBDA = 0.01
MIN_FORECAST_TICKS = 10
FORECAST_STEPS = 5
BACKTEST_HOLDOUT = 5
MIN_BACKTEST_TICKS = 15

RIDGE_COLUMNS = ["stock", "slope", "intercept", "r2", "rmse", "data_points"]
FORECAST_COLUMNS = ["stock", "predicted_next", "predictions", "r2", "rmse", "model_status", "data_points"]


def ridge_moments(indexed: DataFrame, x: str = "tick_index") -> DataFrame:
    """Per-symbol moments of (x, price): n, means, population (co)variances."""
    return indexed.groupBy("stock").agg(
        F.count(F.lit(1)).alias("n"),
        F.avg(F.col(x).cast("double")).alias("mx"),
        F.avg("price").alias("my"),
        F.covar_pop(F.col(x).cast("double"), "price").alias("cxy"),
        F.var_pop(F.col(x).cast("double")).alias("vx"),
        F.var_pop("price").alias("vy"),
    )


def ridge_chunks(ticks: DataFrame, chunk_seconds: float = CHUNK_SECONDS, keys: tuple[str, ...] = ()) -> DataFrame:
    """What the fit needs of each (symbol, time chunk): count, mean price, and the
    co-moment of local rank and price, which is shift-invariant and so equal to
    the co-moment of the global index. A late tick changes its own chunk only.
    ``keys`` are columns that a chunk lies within, such as a day."""
    chunked = ticks.withColumn("_chunk", F.floor(F.col("timestamp") / chunk_seconds))
    local = chunked.withColumn(
        "_r", (F.row_number().over(Window.partitionBy("stock", *keys, "_chunk").orderBy(*TICK_ORDER)) - 1).cast("double")
    )
    return local.groupBy("stock", *keys, "_chunk").agg(
        F.count(F.lit(1)).alias("nc"),
        F.avg("price").alias("yc"),
        (F.covar_pop("_r", "price") * F.count(F.lit(1))).alias("cc"),
        (F.var_pop("price") * F.count(F.lit(1))).alias("mc"),
        F.min("price").alias("lo"),
        F.max("price").alias("hi"),
    )


def ridge_moments_from_chunks(chunks: DataFrame) -> DataFrame:
    """Per-symbol moments of tick index and price from ``ridge_chunks``, without
    materialising a global tick index.

    Chunk offsets come from a running count over the symbol's chunks, and chunks
    are merged with the parallel (co)variance formula, which only adds products
    of deviations from the global means, so nothing cancels catastrophically. The
    index 0..n-1 has exact mean (n-1)/2 and variance (n^2-1)/12.
    """
    before = Window.partitionBy("stock").orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy("stock")
    placed = (
        chunks.withColumn("offset", F.coalesce(F.sum("nc").over(before), F.lit(0)))
        .withColumn("n", F.sum("nc").over(whole))
        .withColumn("my", F.sum(F.col("nc") * F.col("yc")).over(whole) / F.col("n"))
    )
    xc = F.col("offset") + (F.col("nc") - 1) / 2.0
    mx = (F.col("n") - 1) / 2.0
    dy = F.col("yc") - F.col("my")
    merged = placed.groupBy("stock").agg(
        F.first("n").alias("n"),
        F.first("my").alias("my"),
        F.sum(F.col("cc") + F.col("nc") * (xc - mx) * dy).alias("c"),
        F.sum(F.col("mc") + F.col("nc") * dy * dy).alias("m"),
        F.min("lo").alias("lo"),
        F.max("hi").alias("hi"),
    )
    # Chunk means of equal prices can differ in their last digit; a constant
    # series has its own price as mean and no variance.
    varies = F.col("lo") < F.col("hi")
    n = F.col("n").cast("double")
    return merged.select(
        "stock",
        F.col("n").cast("bigint").alias("n"),
        ((n - 1) / 2.0).alias("mx"),
        F.when(varies, F.col("my")).otherwise(F.col("lo")).alias("my"),
        F.when(varies, F.col("c") / n).otherwise(F.lit(0.0)).alias("cxy"),
        ((n * n - 1) / 12.0).alias("vx"),
        F.when(varies, F.greatest(F.lit(0.0), F.col("m") / n)).otherwise(F.lit(0.0)).alias("vy"),
    )


def chunked_ridge_moments(ticks: DataFrame, chunk_seconds: float = CHUNK_SECONDS) -> DataFrame:
    """Per-symbol moments of tick index and price."""
    return ridge_moments_from_chunks(ridge_chunks(ticks, chunk_seconds))


def ridge_from_moments(moments: DataFrame, lam: float = RIDGE_LAMBDA) -> DataFrame:
    """Unrounded slope and intercept, rounded r2 and rmse, from the moments."""
    sd_y = F.sqrt("vy")
    slope = F.when(sd_y > 0, F.try_divide(F.try_divide(F.col("cxy"), F.col("vx")), 1.0 + F.try_divide(F.lit(lam), sd_y))).otherwise(
        F.lit(0.0)
    )
    fitted = moments.withColumn("slope", F.coalesce(slope, F.lit(0.0))).withColumn(
        "intercept", F.col("my") - F.col("slope") * F.col("mx")
    )
    mse = F.greatest(
        F.lit(0.0), F.col("vy") - 2.0 * F.col("slope") * F.col("cxy") + F.col("slope") * F.col("slope") * F.col("vx")
    )
    return fitted.withColumn("mse", mse).withColumn("rmse", r4(F.sqrt("mse"))).withColumn(
        "r2", F.when(F.col("vy") > 0, r4(1.0 - F.col("mse") / F.col("vy")))
    )


def ridge_fit(ticks: DataFrame, lam: float = RIDGE_LAMBDA, min_ticks: int = MIN_FORECAST_TICKS,
              chunk_seconds: float = CHUNK_SECONDS) -> DataFrame:
    """Coefficients and in-sample fit quality for every symbol with enough ticks."""
    fit = ridge_from_moments(chunked_ridge_moments(ticks, chunk_seconds), lam)
    return fit.where(F.col("n") >= min_ticks).select(
        "stock", "slope", "intercept", "r2", "rmse", F.col("n").cast("bigint").alias("data_points")
    )


def price_forecast(ticks: DataFrame, lam: float = RIDGE_LAMBDA, min_ticks: int = MIN_FORECAST_TICKS,
                   steps: int = FORECAST_STEPS, chunk_seconds: float = CHUNK_SECONDS) -> DataFrame:
    """Next ``steps`` prices per symbol with fit quality and a model status."""
    return forecast_from_moments(chunked_ridge_moments(ticks, chunk_seconds), lam, min_ticks, steps)


def forecast_from_moments(moments: DataFrame, lam: float = RIDGE_LAMBDA, min_ticks: int = MIN_FORECAST_TICKS,
                          steps: int = FORECAST_STEPS) -> DataFrame:
    """``price_forecast`` from the moments of tick index and price."""
    fit = ridge_from_moments(moments, lam)
    trained = F.col("n") >= min_ticks
    preds = F.transform(
        F.sequence(F.lit(1), F.lit(steps)),
        lambda h: r4(F.col("intercept") + F.col("slope") * (F.col("n") - 1 + h).cast("double")),
    )
    empty = F.array().cast("array<double>")
    return fit.select(
        "stock",
        F.when(trained, preds).otherwise(empty).alias("predictions"),
        F.when(trained, F.col("r2")).otherwise(F.lit(0.0)).alias("r2"),
        F.when(trained, F.col("rmse")).otherwise(F.lit(0.0)).alias("rmse"),
        F.when(trained, F.lit("trained")).otherwise(F.lit("insufficient_data")).alias("model_status"),
        F.col("n").cast("bigint").alias("data_points"),
    ).select(
        "stock",
        F.coalesce(F.get(F.col("predictions"), 0), F.lit(0.0)).alias("predicted_next"),
        "predictions", "r2", "rmse", "model_status", "data_points",
    )


def forecast_steps(forecast: DataFrame) -> DataFrame:
    """One row per trained symbol and forecast step."""
    return forecast.where(F.col("model_status") == "trained").select(
        "stock", "data_points", F.posexplode("predictions").alias("pos", "predicted")
    ).select(
        "stock",
        (F.col("pos") + 1).cast("int").alias("step"),
        (F.col("data_points") + F.col("pos")).cast("bigint").alias("tick_index"),
        "predicted",
    )


def forecast_backtest(ticks: DataFrame, lam: float = RIDGE_LAMBDA, holdout: int = BACKTEST_HOLDOUT,
                      min_ticks: int = MIN_BACKTEST_TICKS, chunk_seconds: float = CHUNK_SECONDS) -> DataFrame:
    """Fit on all but each symbol's last ``holdout`` ticks, forecast them and
    measure the absolute error, for symbols with at least ``min_ticks`` ticks."""
    indexed = with_tick_index(ticks, chunk_seconds, with_count=True).where(F.col("n") >= min_ticks)
    cut = F.col("n") - holdout
    train = indexed.where(F.col("tick_index") < cut)
    test = indexed.where(F.col("tick_index") >= cut).select(
        "stock", (F.col("tick_index") - cut + 1).cast("int").alias("step"), "tick_index", F.col("price").alias("actual")
    )
    fit = ridge_from_moments(ridge_moments(train), lam).select("stock", "slope", "intercept")
    scored = test.join(fit, "stock").withColumn(
        "predicted", r4(F.col("intercept") + F.col("slope") * F.col("tick_index").cast("double"))
    )
    return scored.select("stock", "step", "actual", "predicted", r4(F.abs(F.col("actual") - F.col("predicted"))).alias("abs_error"))


def forecast_track_record(ticks: DataFrame, lam: float = RIDGE_LAMBDA, min_ticks: int = MIN_FORECAST_TICKS,
                          steps: int = FORECAST_STEPS, chunk_seconds: float = 3600.0) -> DataFrame:
    """Error of the forecast as it stood at the end of every UTC day, against
    the up to ``steps`` ticks that followed, beside repeating the last price.

    Moments are taken per (symbol, hour) and added up along the symbol's
    hours, so no task sorts more than an hour of a symbol. The next ticks of a
    day are among the first ones of the ``steps`` following days with ticks.
    """
    t = ticks.withColumn("day", utc_day()).where(F.col("day").isNotNull()).withColumn("_chunk", F.floor(F.col("timestamp") / chunk_seconds))
    rank = F.row_number().over(Window.partitionBy("stock", "day", "_chunk").orderBy(*TICK_ORDER))
    size = F.count(F.lit(1))
    chunks = t.withColumn("_r", (rank - 1).cast("double")).groupBy("stock", "day", "_chunk").agg(
        size.alias("nc"),
        F.avg("price").alias("yc"),
        (F.covar_pop("_r", "price") * size).alias("cc"),
        (F.var_pop("price") * size).alias("mc"),
        F.min("price").alias("lo"),
        F.max("price").alias("hi"),
        F.max_by("price", "_r").alias("last"),
    )
    along = Window.partitionBy("stock").orderBy("_chunk")
    upto = along.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    # Prices count as deviations from the symbol's first hour, which keeps the sums small.
    placed = (
        chunks.withColumn("n", F.sum("nc").over(upto))
        .withColumn("ref", F.first("yc").over(along))
        .withColumn("dy", F.col("yc") - F.col("ref"))
        .withColumn("xc", F.col("n") - F.col("nc") + (F.col("nc") - 1) / 2.0)
    )
    so_far = placed.select(
        "stock", "day", "last", "n", "ref", F.lead("day").over(along).alias("next_day"),
        F.sum(F.col("nc") * F.col("dy")).over(upto).alias("sy"),
        F.sum(F.col("mc") + F.col("nc") * F.col("dy") * F.col("dy")).over(upto).alias("syy"),
        F.sum(F.col("cc") + F.col("nc") * F.col("xc") * F.col("dy")).over(upto).alias("sxy"),
        F.min("lo").over(upto).alias("lo"),
        F.max("hi").over(upto).alias("hi"),
    )
    ends = so_far.where(F.col("next_day").isNull() | (F.col("next_day") > F.col("day")))
    n, varies = F.col("n").cast("double"), F.col("lo") < F.col("hi")
    mean = F.col("sy") / n
    moments = ends.select(
        "stock", "day", "last", "n",
        F.row_number().over(Window.partitionBy("stock").orderBy("day")).alias("idx"),
        ((n - 1) / 2.0).alias("mx"),
        F.when(varies, F.col("ref") + mean).otherwise(F.col("lo")).alias("my"),
        F.when(varies, F.col("sxy") / n - (n - 1) / 2.0 * mean).otherwise(F.lit(0.0)).alias("cxy"),
        ((n * n - 1) / 12.0).alias("vx"),
        F.when(varies, F.greatest(F.lit(0.0), F.col("syy") / n - mean * mean)).otherwise(F.lit(0.0)).alias("vy"),
    )
    fits = ridge_from_moments(moments, lam)
    # A tick that is r-th on its day is r-th after the day before, and further
    # after earlier days by the ticks in between.
    opening = Window.partitionBy("stock", "day").orderBy(*TICK_ORDER)
    first = t.withColumn("r", F.row_number().over(opening)).where(F.col("r") <= steps).select("stock", "day", "price", "r")
    started = first.join(fits.select("stock", "day", "idx", F.coalesce(F.lag("n").over(Window.partitionBy("stock").orderBy("day")), F.lit(0)).alias("before")), ["stock", "day"])
    later = started.select("stock", "price", (F.col("before") + F.col("r")).alias("position"), "idx", F.explode(F.sequence(F.lit(1), F.lit(steps))).alias("back"))
    later = later.select("stock", "price", "position", (F.col("idx") - F.col("back")).alias("idx"))
    step = F.col("position") - F.col("n")
    judged = fits.where(F.col("n") >= min_ticks).join(later, ["stock", "idx"]).where(step <= steps)
    predicted = r4(F.col("intercept") + F.col("slope") * (F.col("position") - 1).cast("double"))
    return judged.groupBy("day", "stock").agg(
        size.cast("int").alias("steps"),
        F.avg(F.abs(F.col("price") - predicted)).alias("mae"),
        F.avg(F.abs(F.col("price") - F.col("last"))).alias("naive_mae"),
    )


# --- SQL twins -------------------------------------------------------------

def _moments_sql(indexed_sql: str) -> str:
    return f"""
SELECT stock, count(*) AS n, avg(x) AS mx, avg(price) AS my, covar_pop(x, price) AS cxy,
       var_pop(x) AS vx, var_pop(price) AS vy
FROM ({indexed_sql}) GROUP BY stock
"""


def _fit_sql(moments_sql: str, lam: float = RIDGE_LAMBDA) -> str:
    return f"""
WITH m AS ({moments_sql}),
s AS (SELECT *, CASE WHEN sqrt(vy) > 0 THEN cxy / vx / (1 + {lam} / sqrt(vy)) ELSE 0.0 END AS slope FROM m),
f AS (SELECT *, my - slope * mx AS intercept,
             greatest(0.0, vy - 2 * slope * cxy + slope * slope * vx) AS mse FROM s)
SELECT *, {r4_sql('sqrt(mse)')} AS rmse, CASE WHEN vy > 0 THEN {r4_sql('1 - mse / vy')} END AS r2 FROM f
"""


def _indexed_sql(ticks_sql: str) -> str:
    return f"""
SELECT *, (row_number() OVER (PARTITION BY stock ORDER BY timestamp, seq) - 1)::DOUBLE AS x,
       count(*) OVER (PARTITION BY stock) AS cnt
FROM ({ticks_sql})
"""


def ridge_fit_sql(ticks_sql: str) -> str:
    return f"""
SELECT stock, slope, intercept, r2, rmse, n AS data_points
FROM ({_fit_sql(_moments_sql(_indexed_sql(ticks_sql)))}) WHERE n >= {MIN_FORECAST_TICKS}
"""


def price_forecast_sql(ticks_sql: str) -> str:
    preds = ", ".join(r4_sql(f"(intercept + slope * (n - 1 + {h}))") for h in range(1, FORECAST_STEPS + 1))
    return f"""
WITH f AS ({_fit_sql(_moments_sql(_indexed_sql(ticks_sql)))})
SELECT stock,
       CASE WHEN n >= {MIN_FORECAST_TICKS} THEN {r4_sql('(intercept + slope * n)')} ELSE 0.0 END AS predicted_next,
       CASE WHEN n >= {MIN_FORECAST_TICKS} THEN [{preds}] ELSE []::DOUBLE[] END AS predictions,
       CASE WHEN n >= {MIN_FORECAST_TICKS} THEN r2 ELSE 0.0 END AS r2,
       CASE WHEN n >= {MIN_FORECAST_TICKS} THEN rmse ELSE 0.0 END AS rmse,
       CASE WHEN n >= {MIN_FORECAST_TICKS} THEN 'trained' ELSE 'insufficient_data' END AS model_status,
       n AS data_points
FROM f
"""


def forecast_steps_sql(ticks_sql: str) -> str:
    return f"""
SELECT stock, h::INTEGER AS step, (data_points - 1 + h)::BIGINT AS tick_index, predictions[h] AS predicted
FROM ({price_forecast_sql(ticks_sql)}), range(1, {FORECAST_STEPS + 1}) r(h)
WHERE model_status = 'trained'
"""


def forecast_backtest_sql(ticks_sql: str) -> str:
    indexed = _indexed_sql(ticks_sql)
    return f"""
WITH i AS (SELECT * FROM ({indexed}) WHERE cnt >= {MIN_BACKTEST_TICKS}),
fit AS ({_fit_sql(_moments_sql(f"SELECT * FROM i WHERE x < cnt - {BACKTEST_HOLDOUT}"))}),
t AS (SELECT stock, (x - (cnt - {BACKTEST_HOLDOUT}) + 1)::INTEGER AS step, x, price AS actual
      FROM i WHERE x >= cnt - {BACKTEST_HOLDOUT}),
p AS (SELECT t.stock, step, actual, {r4_sql('(intercept + slope * x)')} AS predicted FROM t JOIN fit USING (stock))
SELECT stock, step, actual, predicted, {r4_sql('abs(actual - predicted)')} AS abs_error FROM p
"""


def forecast_track_record_sql(ticks_sql: str) -> str:
    as_of = f"""
SELECT d.day, i.stock, i.x, i.price
FROM (SELECT DISTINCT stock, day FROM i) d JOIN i ON i.stock = d.stock AND i.day <= d.day
"""
    keyed = _moments_sql(as_of).replace("SELECT stock,", "SELECT day, stock,").replace("GROUP BY stock", "GROUP BY day, stock")
    return f"""
WITH v AS (SELECT * FROM ({ticks_sql}) WHERE floor(timestamp / 86400.0) BETWEEN -719162 AND 2932896),
i AS (SELECT *, DATE '1970-01-01' + CAST(floor(timestamp / 86400.0) AS INTEGER) AS day FROM ({_indexed_sql("SELECT * FROM v")})),
fit AS ({_fit_sql(keyed)}),
p AS (SELECT f.day, f.stock, i.price, {r4_sql('(intercept + slope * i.x)')} AS predicted, l.price AS last
      FROM fit f JOIN i ON i.stock = f.stock AND i.x BETWEEN f.n AND f.n + {FORECAST_STEPS - 1}
      JOIN i l ON l.stock = f.stock AND l.x = f.n - 1
      WHERE f.n >= {MIN_FORECAST_TICKS})
SELECT day, stock, count(*)::INTEGER AS steps, avg(abs(price - predicted)) AS mae, avg(abs(price - last)) AS naive_mae
FROM p GROUP BY day, stock
"""
