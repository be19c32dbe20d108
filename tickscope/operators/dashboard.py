"""Dashboard tables: per-symbol cards, headline figures, alerts and movers.

The cards join the live snapshot with the batch sections by symbol. Every
section has one row per symbol, so the joins are one-to-one; adaptive
execution broadcasts whichever side turns out small at run time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickscope.functions.rounding import r4, r4_sql

OVERVIEW_COLUMNS = [
    "stock", "current_price", "avg_price", "momentum", "trend", "z_score", "is_anomaly",
    "signal", "upper_band", "lower_band", "predicted_next", "model_status", "slope", "slope_trend",
]
MOVER_COLUMNS = ["rank", "stock", "momentum", "trend", "z_score", "signal", "predicted_next"]


def overview(snapshot: DataFrame, bands: DataFrame | None, forecast: DataFrame, trend: DataFrame) -> DataFrame:
    """One card per snapshot symbol with its bands, forecast and recent trend.

    ``bands`` may be None when the snapshot rows already carry the band
    columns (see ``bands.add_bands``), which saves a second aggregate.
    """
    cards = snapshot.select(
        "stock", "current_price", "avg_price", "momentum", "trend", "z_score", "is_anomaly",
        *(["signal", "upper_band", "lower_band"] if bands is None else []),
    )
    if bands is not None:
        cards = cards.join(bands.select("stock", "signal", "upper_band", "lower_band"), "stock", "left")
    return (
        cards.join(forecast.select("stock", "predicted_next", "model_status"), "stock", "left")
        .join(trend.select("stock", "slope", F.col("trend").alias("slope_trend")), "stock", "left")
        .select(*OVERVIEW_COLUMNS)
    )


def kpis(snapshot: DataFrame) -> DataFrame:
    """Exactly one row of headline figures; zeros when the snapshot is empty."""
    return snapshot.agg(
        F.coalesce(F.sum("total_ticks"), F.lit(0)).cast("bigint").alias("total_messages"),
        F.count(F.lit(1)).cast("bigint").alias("active_stocks"),
        F.count_if(F.col("is_anomaly")).cast("bigint").alias("anomaly_count"),
    )


def alerts(snapshot: DataFrame, bands: DataFrame | None = None, with_breakouts: bool | None = None) -> DataFrame:
    """One row per symbol and alert: session high or low, anomaly, and a band
    breakout when bands are given or the snapshot rows carry ``signal``."""
    cards = snapshot if bands is None else snapshot.join(bands.select("stock", "signal"), "stock", "left")
    if with_breakouts is None:
        with_breakouts = "signal" in cards.columns
    moved = F.col("max_price") > F.col("min_price")
    candidates = [
        F.when(moved & (F.col("current_price") == F.col("max_price")), F.lit("SESSION_HIGH")),
        F.when(moved & (F.col("current_price") == F.col("min_price")), F.lit("SESSION_LOW")),
        F.when(F.col("is_anomaly"), F.lit("ANOMALY")),
    ]
    if with_breakouts:
        candidates.append(F.when(F.col("signal").isin("BREAKOUT_UP", "BREAKOUT_DOWN"), F.col("signal")))
    return cards.select(
        "stock", F.explode(F.array_compact(F.array(*candidates))).alias("alert_type"), F.col("current_price").alias("price")
    )


def top_movers(cards: DataFrame, k: int = 3, absolute: bool = False, columns: list[str] | None = None) -> DataFrame:
    """The ``k`` symbols with the largest momentum (signed, or absolute), ties
    by symbol. A global top-k by ``row_number() <= k``: Spark keeps k rows per
    partition (a partial window group limit) before one small final merge."""
    key = F.abs(F.col("momentum")) if absolute else F.col("momentum")
    w = Window.orderBy(F.desc("_key"), F.asc("stock"))
    ranked = cards.withColumn("_key", key).withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= k)
    return ranked.select(*(columns or MOVER_COLUMNS))


def prediction_panel(bands: DataFrame, forecast: DataFrame) -> DataFrame:
    """Current price beside the predicted next price and its fit quality."""
    joined = bands.select("stock", "current_price").join(
        forecast.select("stock", "predicted_next", "r2", "rmse", "model_status"), "stock"
    )
    change = F.when(F.col("model_status") == "trained", r4(F.col("predicted_next") - F.col("current_price")))
    return joined.select(
        "stock", "current_price", "predicted_next", change.alias("expected_change"), "r2", "rmse", "model_status"
    )


def sector_summary(snapshot: DataFrame, instruments: DataFrame) -> DataFrame:
    """Snapshot rolled up by instrument sector; unlisted symbols are left out."""
    listed = instruments.select(F.col("symbol").alias("stock"), "sector")
    return (
        snapshot.join(listed, "stock")
        .groupBy("sector")
        .agg(
            F.count(F.lit(1)).alias("symbols"),
            F.sum("total_ticks").cast("bigint").alias("ticks"),
            F.count_if(F.col("is_anomaly")).cast("bigint").alias("anomaly_count"),
            F.count_if(F.col("trend") == "UPTREND").cast("bigint").alias("uptrend_count"),
            F.count_if(F.col("trend") == "DOWNTREND").cast("bigint").alias("downtrend_count"),
        )
    )


# --- SQL twins -------------------------------------------------------------

def overview_sql(snapshot_sql: str, bands_sql: str, forecast_sql: str, trend_sql: str) -> str:
    return f"""
SELECT s.stock, s.current_price, s.avg_price, s.momentum, s.trend, s.z_score, s.is_anomaly,
       b.signal, b.upper_band, b.lower_band, f.predicted_next, f.model_status, t.slope, t.trend AS slope_trend
FROM ({snapshot_sql}) s
LEFT JOIN ({bands_sql}) b USING (stock)
LEFT JOIN ({forecast_sql}) f USING (stock)
LEFT JOIN ({trend_sql}) t USING (stock)
"""


def kpis_sql(snapshot_sql: str) -> str:
    return f"""
SELECT coalesce(sum(total_ticks), 0)::BIGINT AS total_messages, count(*) AS active_stocks,
       count(*) FILTER (WHERE is_anomaly) AS anomaly_count
FROM ({snapshot_sql})
"""


def alerts_sql(snapshot_sql: str, bands_sql: str | None = None) -> str:
    band_part = ""
    if bands_sql is not None:
        band_part = f"""
UNION ALL
SELECT s.stock, b.signal, s.current_price FROM ({snapshot_sql}) s JOIN ({bands_sql}) b USING (stock)
WHERE b.signal IN ('BREAKOUT_UP', 'BREAKOUT_DOWN')"""
    return f"""
SELECT stock, 'SESSION_HIGH' AS alert_type, current_price AS price FROM ({snapshot_sql})
WHERE max_price > min_price AND current_price = max_price
UNION ALL
SELECT stock, 'SESSION_LOW', current_price FROM ({snapshot_sql}) WHERE max_price > min_price AND current_price = min_price
UNION ALL
SELECT stock, 'ANOMALY', current_price FROM ({snapshot_sql}) WHERE is_anomaly{band_part}
"""


def top_movers_sql(cards_sql: str, absolute: bool = False, k: int = 3) -> str:
    key = "abs(momentum)" if absolute else "momentum"
    return f"""
SELECT rank::INTEGER AS rank, stock, momentum, trend, z_score, signal, predicted_next FROM (
  SELECT *, row_number() OVER (ORDER BY {key} DESC, stock ASC) AS rank FROM ({cards_sql}))
WHERE rank <= {k}
"""


def prediction_panel_sql(bands_sql: str, forecast_sql: str) -> str:
    return f"""
SELECT b.stock, b.current_price, f.predicted_next,
       CASE WHEN f.model_status = 'trained' THEN {r4_sql('f.predicted_next - b.current_price')} END AS expected_change,
       f.r2, f.rmse, f.model_status
FROM ({bands_sql}) b JOIN ({forecast_sql}) f USING (stock)
"""


def sector_summary_sql(snapshot_sql: str) -> str:
    return f"""
SELECT i.sector, count(*) AS symbols, sum(s.total_ticks)::BIGINT AS ticks,
       count(*) FILTER (WHERE s.is_anomaly) AS anomaly_count,
       count(*) FILTER (WHERE s.trend = 'UPTREND') AS uptrend_count,
       count(*) FILTER (WHERE s.trend = 'DOWNTREND') AS downtrend_count
FROM ({snapshot_sql}) s JOIN instruments i ON s.stock = i.symbol
GROUP BY i.sector
"""
