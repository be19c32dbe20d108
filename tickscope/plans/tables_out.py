"""Jobs that write derived tick tables: the cleaned history and the archive
partitioned by UTC day."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickscope.operators import consolidation, quality, summaries
from tickscope.operators.descriptive import utc_day
from tickscope.session import run_folder
from tickscope.functions.validity import VALID_TICK_SQL
from tickscope.sources import csv_history, messages
from tickscope.sources.tables import history_csv, instruments, tick_log, tick_messages, valid_ticks

CLEAN_SCHEMA = "seq bigint, stock string, price double, timestamp double"
BY_DAY_SCHEMA = "seq bigint, stock string, price double, timestamp double, day date"


def write_clean_ticks(ticks: DataFrame, output: str) -> None:
    """Write the cleaned ticks (valid, each replayed copy removed) as a new
    table at ``output``; an existing table there is an error, never replaced."""
    quality.clean_ticks(ticks).write.parquet(output)


def clean_ticks(spark: SparkSession, tables_dir: str, output: str | None = None) -> DataFrame:
    """Clean the archive into its own table and return that table."""
    target = output or run_folder(spark, "clean-ticks")
    write_clean_ticks(valid_ticks(spark, tables_dir), target)
    return spark.read.schema(CLEAN_SCHEMA).parquet(target)


def write_by_day(ticks: DataFrame, output: str) -> None:
    """Write ticks partitioned by the UTC day of their time.

    Only the days present in ``ticks`` are replaced (dynamic partition
    overwrite), so rerunning a day's load replaces its rows and never
    duplicates them, and other days stay untouched. Rows are range-
    partitioned by (day, timestamp) first, so each task writes few day
    folders and a busy day is spread over many tasks.
    """
    (
        ticks.withColumn("day", utc_day())
        .repartitionByRange("day", "timestamp")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("day")
        .parquet(output)
    )


def archive_by_day(spark: SparkSession, tables_dir: str, output: str | None = None) -> DataFrame:
    """Rewrite the valid archive partitioned by UTC day; return the table."""
    target = output or run_folder(spark, "archive-by-day")
    write_by_day(valid_ticks(spark, tables_dir), target)
    return spark.read.schema(BY_DAY_SCHEMA).parquet(target).select("seq", "stock", "price", "timestamp", "day")


def read_days(spark: SparkSession, folder: str, first: str, last: str) -> DataFrame:
    """Ticks of a day range from the day-partitioned archive; the day filter
    prunes whole folders."""
    return spark.read.schema(BY_DAY_SCHEMA).parquet(folder).where(F.col("day").between(first, last))


def add_summaries(ticks: DataFrame, folder: str) -> None:
    """Add the daily price summaries of a batch of ticks to the table in ``folder``.
    Days that have summaries already keep them; readers merge all of a day."""
    summaries.daily_summaries(ticks).repartitionByRange("day", "stock").write.mode("append").partitionBy("day").parquet(folder)


def period_percentiles(spark: SparkSession, tables_dir: str, output: str | None = None, days: int = 7) -> DataFrame:
    """Store daily summaries of the archive and answer the trailing period of every
    day from them alone."""
    target = output or run_folder(spark, "price-summaries")
    add_summaries(valid_ticks(spark, tables_dir), target)
    return summaries.period_percentiles(spark.read.schema(summaries.SUMMARY_SCHEMA).parquet(target), days)


def rejected_rows(lines: DataFrame, log: DataFrame, records: DataFrame) -> DataFrame:
    """Rows of the three sources that are no valid ticks: their source, where
    they are in it, the reason and their content as bytes."""
    bad_lines = csv_history.bad_lines(lines).select(
        F.lit("csv").alias("source"), F.concat_ws(":", "file", "line_no").alias("position"), "reason", F.encode("line", "UTF-8").alias("content")
    )
    bad_ticks = quality.tick_validity(log).where("reason <> 'ok'").select(
        F.lit("log"), F.col("seq").cast("string"), "reason", F.lit(None).cast("binary")
    )
    bad_records = messages.quarantine(records).select(F.lit("stream"), F.concat_ws(":", "partition", "offset"), "reason", "value")
    return bad_lines.union(bad_ticks).union(bad_records)


def history_consolidation(spark: SparkSession, tables_dir: str, output: str | None = None) -> DataFrame:
    """Merge archived CSV lines, tick archive and recorded stream into one
    history table (``output``/history), with rejected rows beside it
    (``output``/rejected); returns the history."""
    target = output or run_folder(spark, "consolidated")
    lines, log, records = history_csv(spark, tables_dir), tick_log(spark, tables_dir), tick_messages(spark, tables_dir)
    sources = {
        "csv": csv_history.good_ticks(lines),
        "log": valid_ticks(spark, tables_dir),
        "stream": messages.decode(records).where("valid"),
    }
    consolidation.consolidate(sources, instruments(spark, tables_dir)).write.parquet(f"{target}/history")
    rejected_rows(lines, log, records).write.parquet(f"{target}/rejected")
    return spark.read.parquet(f"{target}/history")


ARCHIVE_BY_DAY_SQL = f"""
SELECT seq, stock, price, timestamp, DATE '1970-01-01' + CAST(floor(timestamp / 86400.0) AS INTEGER) AS day
FROM tick_log WHERE {VALID_TICK_SQL}
"""
