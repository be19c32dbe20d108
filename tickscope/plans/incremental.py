"""The batch report kept current, batch by batch.

The history is stored by UTC day, and beside the ticks of a day lie its *parts*,
small tables from which every section of the report can be put together: ticks
per price, chunk moments of the forecast, the day's last ticks and bucket totals.
A merge reads and rewrites only the days that its ticks fall on; a late tick
changes the parts of its own day. The report is then made from the parts of all
days, without the ticks.

Each merge writes a new version folder: the touched days, the report, and a list
that names for every day the version that holds it. A marker written last
publishes all of it at once, so readers never see a half-merged report, and a
merge that died is ignored and can be repeated. The batch is part of the folder's
name, which is how a batch that was merged already is recognised. One writer
merges at a time; readers may read at any time.
"""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickscope.functions.rounding import r4
from tickscope.functions.validity import valid_tick
from tickscope.operators import bands, correlation, descriptive, forecast, ordering, trend
from tickscope.plans.report import POOL
from tickscope.session import COMPLETE_MARKER, child_folders, path_exists, touch

DAYS_SCHEMA = "day int, folder string"
# What is stored of every day; the day itself is in the folder's name.
TABLES = {
    "ticks": "stock string, price double, timestamp double, seq bigint",
    "prices": "stock string, price double, c bigint",
    "chunks": "stock string, _chunk bigint, nc bigint, yc double, cc double, mc double, lo double, hi double",
    "recent": "stock string, price double, timestamp double, seq bigint",
    "buckets": "bucket bigint, stock string, ticks bigint, total double",
}
REPORT_COLUMNS = [
    "stock", "count", "mean", "std", "min", "max", "skewness", "kurtosis", "p25", "p50", "p75", "p95", "upper_band", "lower_band",
    "current_price", "signal", "predicted_next", "r2", "rmse", "model_status", "slope", "trend",
]
# Days beyond this many from 1970 count as one, so that a nonsensical timestamp cannot make a folder of its own.
LAST_DAY = 3_000_000


def storage_day() -> Column:
    """Number of the UTC day that a tick is stored under."""
    return F.floor(F.greatest(F.lit(-LAST_DAY * 1.0), F.least(F.lit(LAST_DAY * 1.0), F.col("timestamp") / 86400.0))).cast("int")


def day_parts(ticks: DataFrame, bucket_seconds: float = correlation.BUCKET_SECONDS) -> dict[str, DataFrame]:
    """The parts of every day in ``ticks``, which has its storage ``day``."""
    return {
        "prices": ticks.groupBy("day", "stock", "price").agg(F.count(F.lit(1)).alias("c")),
        "chunks": forecast.ridge_chunks(ticks, keys=("day",)),
        "recent": ordering.recent_ticks(ticks, keys=("day",)).select("day", "stock", "price", "timestamp", "seq"),
        "buckets": ticks.groupBy("day", correlation.time_bucket(bucket_seconds).alias("bucket"), "stock").agg(
            F.count(F.lit(1)).alias("ticks"), F.sum("price").alias("total")
        ),
    }


def report_from_parts(parts: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """The report's sections from the parts of all days: ``report``, one row per
    symbol, and ``correlation``."""
    counts = parts["prices"].groupBy("stock", "price").agg(F.sum("c").alias("c"))
    described = descriptive.descriptive_from_moments(descriptive.moments_from_counts(counts), descriptive.percentiles_from_counts(counts))
    recent = ordering.recent_ticks(parts["recent"])
    current = recent.where("recency = 1").select("stock", r4("price").alias("current_price"))
    banded = bands.add_bands(described.join(current, "stock").withColumn("avg_price", F.col("mean")).withColumn("volatility", F.col("std")))
    predicted = forecast.forecast_from_moments(forecast.ridge_moments_from_chunks(parts["chunks"]))
    report = banded.join(predicted, "stock").join(trend.trend_from_recent(recent).select("stock", "slope", "trend"), "stock")
    means = parts["buckets"].where("bucket is not null").groupBy("bucket", "stock").agg((F.sum("total") / F.sum("ticks")).alias("mean_price"))
    complete = correlation.only_complete(means, parts["recent"].select(F.count_distinct("stock")).scalar())
    return {
        "report": report.select(*REPORT_COLUMNS),
        "correlation": correlation.pair_correlations_from_prices(complete).select(*correlation.PAIR_COLUMNS),
    }


class IncrementalReport:
    """A report and the history behind it, stored under ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def _versions(self, pattern: str = "v=*") -> list[str]:
        """Published version folders, oldest first."""
        return [folder for folder in child_folders(self.spark, self.root, pattern) if path_exists(self.spark, f"{folder}/{COMPLETE_MARKER}")]

    def _days(self, version: str | None) -> dict[int, str]:
        """Per stored day the version folder that holds it."""
        if version is None:
            return {}
        return {r.day: r.folder for r in self.spark.read.schema(DAYS_SCHEMA).parquet(f"{version}/days").collect()}

    def _read(self, table: str, days: dict[int, str]) -> DataFrame:
        """A table's rows of the given days, read from the folders of these days alone."""
        paths = [f"{folder}/{table}/day={day}" for day, folder in days.items()]
        schema = TABLES[table]
        return self.spark.read.schema(schema).parquet(*paths) if paths else self.spark.createDataFrame([], schema)

    @staticmethod
    def _all(jobs: list[tuple]) -> None:
        """Run independent jobs together, so that their stages share the cluster."""
        for job in [POOL.submit(*job) for job in jobs]:
            job.result()

    @staticmethod
    def _write(rows: DataFrame, path: str) -> None:
        """One folder a day; a day with many rows is spread over several files."""
        within = [c for c in ("stock", "price", "timestamp") if c in rows.columns]
        rows.repartitionByRange("day", *within).write.partitionBy("day").parquet(path)

    def merge(self, batch: DataFrame, batch_id: str) -> bool:
        """Merge a batch of archived ticks; returns False when it was merged before."""
        name = hashlib.sha256(batch_id.encode()).hexdigest()[:32]
        if self._versions(f"v=*-{name}-*"):
            return False
        versions = self._versions()
        days = self._days(versions[-1] if versions else None)
        target = f"{self.root}/v={len(versions):010d}-{name}-{uuid.uuid4().hex[:8]}"
        ticks = batch.where(valid_tick()).select("stock", "price", "timestamp", "seq")
        touched = {r.day for r in ticks.select(storage_day().alias("day")).distinct().collect()}
        if touched:
            before = self._read("ticks", {day: folder for day, folder in days.items() if day in touched})
            self._write(before.unionByName(ticks).withColumn("day", storage_day()), f"{target}/ticks")
            now = self.spark.read.schema(f"{TABLES['ticks']}, day int").parquet(f"{target}/ticks")
            self._all([(self._write, rows, f"{target}/{part}") for part, rows in day_parts(now).items()])
            days |= dict.fromkeys(touched, target)
        self.spark.createDataFrame(list(days.items()), DAYS_SCHEMA).coalesce(1).write.parquet(f"{target}/days")
        sections = report_from_parts({part: self._read(part, days) for part in TABLES if part != "ticks"})
        self._all([(rows.write.parquet, f"{target}/{section}") for section, rows in sections.items()])
        touch(self.spark, f"{target}/{COMPLETE_MARKER}")
        return True

    @staticmethod
    def _all(jobs: list[tuple]) -> None:
        """Run independent jobs together, so that their stages share the cluster."""
        for job in [POOL.submit(*job) for job in jobs]:
            job.result()

    @staticmethod
    def _write(rows: DataFrame, path: str) -> None:
        """One folder a day; days with many rows are spread over several files."""
        rows.repartitionByRange("day", "stock").write.partitionBy("day").parquet(path)

    def section(self, name: str) -> DataFrame:
        """``report`` or ``correlation`` of the newest published version."""
        versions = self._versions()
        if not versions:
            raise LookupError(f"no report under {self.root} yet")
        return self.spark.read.parquet(f"{versions[-1]}/{name}")


def incremental_report_sql(ticks_sql: str) -> str:
    """SQL twin of the ``report`` section, made from all ticks at once."""
    return f"""
SELECT d.stock, d.count, d.mean, d.std, d.min, d.max, d.skewness, d.kurtosis, d.p25, d.p50, d.p75, d.p95, b.upper_band, b.lower_band,
       b.current_price, b.signal, f.predicted_next, f.r2, f.rmse, f.model_status, t.slope, t.trend
FROM ({descriptive.descriptive_stats_sql(ticks_sql)}) d
JOIN ({bands.bollinger_bands_sql(ticks_sql)}) b USING (stock)
JOIN ({forecast.price_forecast_sql(ticks_sql)}) f USING (stock)
JOIN ({trend.recent_trend_sql(ticks_sql)}) t USING (stock)
"""
