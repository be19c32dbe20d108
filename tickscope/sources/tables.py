"""Readers for the stored tables, each with an explicit schema.

Reading with a fixed schema means no inference job and a stable plan; the
projection to the tick columns lets the Parquet scan prune everything else.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickscope.functions.validity import is_finite, valid_tick
from tickscope.session import table_path

TICK_SCHEMA = "stock string, price double, timestamp double"
TICK_LOG_SCHEMA = "seq bigint, stock string, price double, timestamp double"
INSTRUMENTS_SCHEMA = (
    "symbol string, name string, sector string, currency string, "
    "base_price double, listed_on date, active boolean"
)
MESSAGES_SCHEMA = (
    "partition int, offset bigint, timestamp timestamp, timestampType int, "
    "topic string, key binary, value binary"
)
HISTORY_CSV_SCHEMA = "file string, line_no bigint, line string"
EVENTS_SCHEMA = (
    "event_id bigint, ts timestamp_ntz, user_id bigint, event_type string, "
    "value double, props string"
)


def read_table(spark: SparkSession, tables_dir: str, name: str, schema: str) -> DataFrame:
    return spark.read.schema(schema).parquet(table_path(tables_dir, name))


def tick_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All archived ticks as stored: seq, stock, price, timestamp."""
    return read_table(spark, tables_dir, "tick_log", TICK_LOG_SCHEMA).select("seq", "stock", "price", "timestamp")


def valid_ticks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archived ticks that pass the validity rule; repeated rows are kept."""
    return tick_log(spark, tables_dir).where(valid_tick())


def read_tick_archive(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Read a tick archive folder written by the live job (Parquet, or CSV
    files with a ``stock,price,timestamp`` header) with the fixed tick schema,
    never inferring it. Archived ticks carry no arrival number, so ``seq``
    holds the price: equal timestamps are ordered by ascending price."""
    reader = spark.read.schema(TICK_SCHEMA)
    df = reader.option("header", "true").option("mode", "PERMISSIVE").csv(path) if fmt == "csv" else reader.parquet(path)
    return df.select(F.col("price").alias("seq"), "stock", "price", "timestamp")


def instruments(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "instruments", INSTRUMENTS_SCHEMA)


def tick_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "tick_messages", MESSAGES_SCHEMA)


def history_csv(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "history_csv", HISTORY_CSV_SCHEMA)


def events(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "events", EVENTS_SCHEMA)


def epoch_seconds_of_utc_wall_clock(col: str) -> F.Column:
    """Seconds since 1970-01-01 00:00 of a timestamp without time zone read as
    UTC, microseconds as the fraction; independent of the session time zone."""
    return F.expr(f"timestampdiff(MICROSECOND, TIMESTAMP_NTZ'1970-01-01 00:00:00', {col})") / F.lit(1e6)


def events_as_ticks(events_df: DataFrame, series: str = "event_type") -> DataFrame:
    """Shared events table as ticks: one series per ``series`` column value.

    ``series`` is ``event_type`` or ``user_id`` (written as decimal text). Rows
    with a missing series key, value or time, or a non-finite value, are left out.
    """
    stock = F.col(series).cast("string")
    return events_df.where(F.col(series).isNotNull() & is_finite("value") & F.col("ts").isNotNull()).select(
        F.col("event_id").alias("seq"),
        stock.alias("stock"),
        F.col("value").alias("price"),
        epoch_seconds_of_utc_wall_clock("ts").alias("timestamp"),
    )


EVENTS_AS_TICKS_SQL = """
SELECT event_id AS seq, event_type AS stock, value AS price, epoch_us(ts) / 1e6 AS timestamp
FROM events
WHERE event_type IS NOT NULL AND value IS NOT NULL AND isfinite(value) AND ts IS NOT NULL
"""

__all__ = [
    "EVENTS_AS_TICKS_SQL",
    "events_as_ticks",
    "instruments",
    "tick_log",
    "valid_tick",
    "valid_ticks",
]
