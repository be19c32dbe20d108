"""Jobs over the shared ``events`` table read as ticks, so every tick analytic
runs on any keyed time series: one series per event type, or per user."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickscope.functions.validity import is_finite
from tickscope.operators import correlation, forecast, peers, running
from tickscope.sources.tables import EVENTS_AS_TICKS_SQL, events, events_as_ticks

HOUR = 3600.0

EVENTS_BY_USER_SQL = """
SELECT event_id AS seq, CAST(user_id AS VARCHAR) AS stock, value AS price, epoch_us(ts) / 1e6 AS timestamp
FROM events
WHERE user_id IS NOT NULL AND value IS NOT NULL AND isfinite(value) AND ts IS NOT NULL
"""
EVENTS_LIVE_SNAPSHOT_SQL = running.live_snapshot_sql(EVENTS_AS_TICKS_SQL)
EVENTS_CORRELATION_HOURLY_SQL = correlation.correlation_pairs_sql(EVENTS_AS_TICKS_SQL, HOUR)
EVENTS_USER_FORECAST_SQL = forecast.price_forecast_sql(EVENTS_BY_USER_SQL)
EVENTS_AS_TICKS_QUERY_SQL = EVENTS_AS_TICKS_SQL
USER_DAYS_SQL = """
SELECT user_id AS series, CAST(ts AS DATE) AS moment, avg(value) AS value FROM events
WHERE user_id IS NOT NULL AND ts IS NOT NULL AND value IS NOT NULL AND isfinite(value) GROUP BY ALL
"""
EVENTS_USER_PEERS_SQL = f"SELECT series AS user_id, peer, correlation, shared AS shared_days FROM ({peers.closest_peers_sql(USER_DAYS_SQL)})"


def events_as_ticks_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The events table as ticks, one series per event type."""
    return events_as_ticks(events(spark, tables_dir))


def events_live_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Live snapshot per event type."""
    return running.live_snapshot(events_as_ticks(events(spark, tables_dir)))


def events_correlation_hourly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Correlation of hourly mean values between event types."""
    return correlation.correlation_pairs(events_as_ticks(events(spark, tables_dir)), HOUR)


def events_user_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ridge forecast of the next five values of every user's series."""
    return forecast.price_forecast(events_as_ticks(events(spark, tables_dir), series="user_id"))


def events_user_peers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every user, the user whose daily mean values move most alike."""
    known = events(spark, tables_dir).where(F.col("user_id").isNotNull() & F.col("ts").isNotNull() & is_finite("value"))
    days = known.groupBy(F.col("user_id").alias("series"), F.unix_date(F.to_date("ts")).alias("moment")).agg(F.avg("value").alias("value"))
    return peers.closest_peers(days).select(F.col("series").alias("user_id"), "peer", "correlation", F.col("shared").alias("shared_days"))
