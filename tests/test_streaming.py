"""Streaming jobs equal their batch twins, across several micro-batches and a
restart from the checkpoints."""

from __future__ import annotations

import os
import tempfile

from conftest import assert_same, tables_dir
from pyspark.sql import Window
from pyspark.sql import functions as F
from tickscope.streaming import csv_files as csv_stream


def split_records(spark, records, parts, folder):
    """Write the records as ``parts`` single Parquet files named like the
    source table, in partition/offset order."""
    ranked = records.withColumn("_part", F.ntile(parts).over(Window.orderBy("partition", "offset")))
    for i in range(1, parts + 1):
        tmp = tempfile.mkdtemp(prefix="part-")
        ranked.where(F.col("_part") == i).drop("_part").coalesce(1).write.mode("overwrite").parquet(f"{tmp}/out")
        (part,) = [f for f in os.listdir(f"{tmp}/out") if f.endswith(".parquet")]
        os.rename(f"{tmp}/out/{part}", f"{folder}/tick_messages_{i:03d}.parquet")


def test_csv_stream_equals_batch(spark):
    from tickscope.sources import csv_history

    d = tables_dir("odd")
    lines = spark.read.parquet(f"{d}/history_csv.parquet")
    landing = tempfile.mkdtemp(prefix="csv-landing-")
    lines.repartition(3, "file").write.mode("append").parquet(landing)
    out = tempfile.mkdtemp(prefix="csv-out-")
    csv_stream.run_available(spark, landing, out, max_files_per_trigger=1)
    csv_stream.run_available(spark, landing, out, max_files_per_trigger=1)
    got = spark.read.parquet(f"{out}/ticks").toPandas()
    expected = csv_history.good_ticks(lines).toPandas()
    assert_same(got, expected, ["file", "line_no"])
    bad = spark.read.parquet(f"{out}/bad_lines").count()
    assert bad == csv_history.bad_lines(lines).count()


def _record_file(spark, folder, name, rows):
    """One Parquet file of made-up stream records built from (offset, timestamp, price)."""
    import json as _json

    data = [
        (0, off, None, 0, "ticks", None, _json.dumps({"stock": "S", "price": p, "timestamp": ts}).encode())
        for off, ts, p in rows
    ]
    df = spark.createDataFrame(
        data,
        "partition int, offset bigint, timestamp timestamp, timestampType int, topic string, key binary, value binary",
    )
    tmp = tempfile.mkdtemp(prefix="rec-")
    df.coalesce(1).write.parquet(f"{tmp}/o")
    (part,) = [f for f in os.listdir(f"{tmp}/o") if f.endswith(".parquet")]
    os.rename(f"{tmp}/o/{part}", f"{folder}/{name}")
