"""Archive CSV history as a stream: new line files are parsed as they arrive
and appended to a typed tick table, bad lines to a quarantine table.

Arriving files hold archive lines with their position (file, line_no, line),
read with that fixed schema. Each output is a file sink with its own
checkpoint, so after a restart every line is taken exactly once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickscope.sources import csv_history
from tickscope.sources.tables import HISTORY_CSV_SCHEMA


def line_stream(spark: SparkSession, landing_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(HISTORY_CSV_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(landing_dir)


def start(lines: DataFrame, output: str, trigger: dict | None = None):
    """Start the tick and quarantine queries under ``output``."""
    trig = trigger or {"processingTime": "10 seconds"}
    ticks = (
        csv_history.good_ticks(lines)
        .writeStream.format("parquet")
        .option("path", f"{output}/ticks")
        .option("checkpointLocation", f"{output}/_checkpoints/ticks")
        .outputMode("append")
        .trigger(**trig)
        .start()
    )
    bad = (
        csv_history.bad_lines(lines)
        .writeStream.format("parquet")
        .option("path", f"{output}/bad_lines")
        .option("checkpointLocation", f"{output}/_checkpoints/bad_lines")
        .outputMode("append")
        .trigger(**trig)
        .start()
    )
    return ticks, bad


def run_available(spark: SparkSession, landing_dir: str, output: str, max_files_per_trigger: int | None = None) -> None:
    queries = start(line_stream(spark, landing_dir, max_files_per_trigger), output, {"availableNow": True})
    for q in queries:
        q.awaitTermination()
    for q in queries:
        if q.exception():
            raise q.exception()
