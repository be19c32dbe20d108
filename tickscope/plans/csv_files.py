"""Jobs over archived CSV history lines (``history_csv``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickscope.operators import descriptive
from tickscope.session import path_exists, run_folder, table_path
from tickscope.sources import csv_history
from tickscope.sources.tables import history_csv


def ingest(lines: DataFrame, output: str) -> bool:
    """Parse ``lines`` and write typed ticks to ``output``/ticks and
    quarantined lines to ``output``/bad_lines, both new tables. An empty
    input is no run: nothing is written and False is returned.

    Both outputs come from one parse: the classified lines are persisted
    for the two writes and released afterwards.
    """
    if lines.isEmpty():
        return False
    parsed = csv_history.parse_lines(lines).persist()
    try:
        parsed.where("kind = 'good'").select(*csv_history.TICK_COLUMNS).write.parquet(f"{output}/ticks")
        parsed.where("kind = 'bad'").select(*csv_history.BAD_LINE_COLUMNS).write.parquet(f"{output}/bad_lines")
    finally:
        parsed.unpersist()
    return True


def history_csv_ingest(spark: SparkSession, tables_dir: str, output: str | None = None) -> DataFrame:
    """Parse archived CSV lines into a typed tick table plus a quarantine
    table; returns the typed ticks. A missing or empty input is no run and
    returns an empty table."""
    target = output or run_folder(spark, "history-csv")
    empty = spark.createDataFrame([], "file string, line_no bigint, stock string, price double, timestamp double")
    if not path_exists(spark, table_path(tables_dir, "history_csv")):
        return empty
    if not ingest(history_csv(spark, tables_dir), target):
        return empty
    return spark.read.parquet(f"{target}/ticks")


def csv_bad_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archived CSV lines that are neither headers, empty nor good ticks."""
    return csv_history.bad_lines(history_csv(spark, tables_dir))


def csv_descriptive_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Descriptive statistics straight from the raw archived CSV lines."""
    return descriptive.descriptive_stats(csv_history.good_ticks(history_csv(spark, tables_dir)))


__all__ = ["csv_bad_lines", "csv_descriptive_stats", "history_csv_ingest", "ingest"]
