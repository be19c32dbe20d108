"""The scheduled batch report and the dashboard's read-back of results.

A report run reads the whole tick archive with an explicit schema, skips the
run when fewer than 5 valid ticks exist, and otherwise writes each section
(descriptive, forecast, bands, trend, correlation pairs and status) as its own
Parquet output plus a metadata row, all under a new run folder. A ``_COMPLETE``
marker written last publishes the run: readers take the newest marked run, so
a reader never sees a partial report and a failed run is simply ignored.

The raw ticks are never cached: at archive scale one more columnar scan is
cheaper than materialising them. What the sections share is cached instead:
the per-symbol aggregate and the bucket means of complete buckets. The jobs
are independent and are submitted together, so their stages share the
cluster instead of queueing behind each other.
"""

from __future__ import annotations

import time
import uuid
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickscope.operators import bands, correlation, dashboard, descriptive, forecast, trend
from tickscope.session import COMPLETE_MARKER, path_exists, run_folder, touch
from tickscope.sources.tables import read_tick_archive, valid_ticks
from tickscope.streaming import live

MIN_REPORT_TICKS = 5
# Threads that submit independent section jobs concurrently.
POOL = ThreadPoolExecutor(max_workers=8, thread_name_prefix="report-section")
SECTIONS = ("descriptive", "forecast", "bands", "trend", "correlation", "correlation_status", "metadata")
METADATA_COLUMNS = ["status", "total_rows", "stocks", "correlation_status", "rows_used"]


def run_report(ticks: DataFrame, report_root: str) -> DataFrame:
    """Run one report over ``ticks`` into a new run folder under
    ``report_root``; returns the one-row run summary.

    The descriptive, band and metadata sections come from one per-symbol
    aggregate, and the correlation pairs and status from the means of complete
    buckets; both are kept for the run, then released. Only scalars reach the driver (the tick
    total for the gate and the correlation status); the symbol list goes from
    the aggregate straight to the metadata output.
    """
    spark = ticks.sparkSession
    moments = descriptive.symbol_moments(ticks).persist()
    complete = correlation.complete_bucket_prices(ticks).persist()
    meta = descriptive.metadata_from_moments(moments)
    try:
        total_job = POOL.submit(lambda: int(meta.select("total_rows").first()[0]))
        overlap = correlation.status_from_complete(complete, moments.select(F.count(F.lit(1))).scalar())
        status_row = overlap.first()
        total = total_job.result()
        written = total >= MIN_REPORT_TICKS
        status = F.lit(status_row["status"]).alias("correlation_status")
        rows_used = F.lit(int(status_row["rows_used"])).cast("bigint").alias("rows_used")
        if not written:
            return spark.createDataFrame(
                [("skipped", total, [], status_row["status"], int(status_row["rows_used"]))],
                "status string, total_rows bigint, stocks array<string>, correlation_status string, rows_used bigint",
            )
        run = f"{report_root}/run={time.strftime('%Y%m%dT%H%M%S', time.gmtime())}-{uuid.uuid4().hex[:8]}"
        band_input = moments.select(
            "stock", F.col("mean").alias("avg_price"), F.col("std").alias("volatility"), "current_price"
        )
        pairs = correlation.pair_correlations_from_prices(complete).select(*correlation.PAIR_COLUMNS)
        if status_row["status"] != "computed":
            # No complete overlap: the section is empty, so skip the pair work.
            pairs = pairs.limit(0)
        sections = {
            "descriptive": descriptive.descriptive_from_moments(moments, descriptive.nearest_rank_percentiles(ticks)),
            "forecast": forecast.price_forecast(ticks),
            "bands": bands.bands_from_stats(band_input),
            "trend": trend.recent_trend(ticks),
            "correlation": pairs,
            "correlation_status": overlap,
            "metadata": meta.select(F.lit(time.time()).alias("run_time"), "total_rows", "stocks"),
        }
        # The sections are independent jobs; submitting them together lets
        # the scheduler run their stages side by side.
        writes = [POOL.submit(df.write.parquet, f"{run}/{name}") for name, df in sections.items()]
        for w in writes:
            w.result()
        touch(spark, f"{run}/{COMPLETE_MARKER}")
    finally:
        moments.unpersist()
        complete.unpersist()
    return spark.read.parquet(f"{run}/metadata").select(
        F.lit("written").alias("status"), "total_rows", "stocks", status, rows_used
    )


def batch_report(spark: SparkSession, tables_dir: str, report_root: str | None = None) -> DataFrame:
    """Scheduled report over the whole tick archive."""
    return run_report(valid_ticks(spark, tables_dir), report_root or run_folder(spark, "report"))


def latest_report(spark: SparkSession, report_root: str) -> str | None:
    """Folder of the newest complete report run, or None."""
    jvm = spark.sparkContext._jvm
    base = jvm.org.apache.hadoop.fs.Path(report_root)
    fs = base.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(base):
        return None
    runs = sorted(
        f"{report_root.rstrip('/')}/{s.getPath().getName()}"
        for s in fs.listStatus(base)
        if s.isDirectory() and s.getPath().getName().startswith("run=")
    )
    complete = [r for r in runs if path_exists(spark, f"{r}/{COMPLETE_MARKER}")]
    return complete[-1] if complete else None


def _read_or_empty(spark: SparkSession, path: str | None, schema: str) -> DataFrame:
    """Read a result folder; missing, empty or unreadable output reads as
    empty. Readability is checked by counting rows, which opens every file's
    footer on the executors without bringing any row to the driver."""
    empty = spark.createDataFrame([], schema)
    if path is None or not path_exists(spark, path):
        return empty
    try:
        df = spark.read.schema(schema).parquet(path)
        if df.count() == 0:
            return empty
    except Exception:
        return empty
    return df


BANDS_SCHEMA = (
    "stock string, upper_band double, lower_band double, middle_band double, band_width double, "
    "current_price double, signal string"
)
FORECAST_SCHEMA = (
    "stock string, predicted_next double, predictions array<double>, r2 double, rmse double, "
    "model_status string, data_points bigint"
)
TREND_SCHEMA = (
    "stock string, trend string, slope double, recent_ticks bigint, first_price double, "
    "last_price double, pct_change double"
)


def _card_sections(spark: SparkSession, run: str | None) -> list[DataFrame]:
    """Bands, forecast and trend of a report run; empty tables without one."""
    return [
        _read_or_empty(spark, f"{run}/{name}" if run else None, schema)
        for name, schema in (("bands", BANDS_SCHEMA), ("forecast", FORECAST_SCHEMA), ("trend", TREND_SCHEMA))
    ]


def read_back(spark: SparkSession, live_root: str, report_root: str) -> DataFrame:
    """What the dashboard serves: the newest complete live snapshot merged
    with the newest complete report, one row per symbol of either, with
    ``batch_status`` ``ok`` or ``no_batch_data``. Live columns are null for
    symbols that only the report knows, and the other way round."""
    feeds = _read_or_empty(spark, live.latest_feeds_path(spark, live_root), live.FEEDS_SCHEMA)
    snapshot = feeds.where(F.col("kind") == live.SNAPSHOT).select(*live.FEED_COLUMNS[live.SNAPSHOT])
    run = latest_report(spark, report_root)
    status = F.lit("ok" if run else "no_batch_data").alias("batch_status")
    sections = _card_sections(spark, run)
    symbols = snapshot.select("stock")
    for section in sections:
        symbols = symbols.union(section.select("stock"))
    cards = dashboard.overview(symbols.distinct().join(snapshot, "stock", "left"), *sections)
    return cards.select("*", status)


SERVED_SECTIONS = {"descriptive": "descriptive", "predictions": "forecast", "bollinger": "bands", "trends": "trend", "pairs": "correlation"}
SERVED_SCHEMA = "batch_status string, run_time double, total_rows bigint, correlation_status string, rows_used bigint, " + ", ".join(
    f"{name} bigint" for name in SERVED_SECTIONS
)


def served(spark: SparkSession, report_root: str) -> DataFrame:
    """One row on the newest complete report: when it was made, how many ticks
    it covers, its correlation status and the rows of every section.

    Without a complete report ``batch_status`` is ``no_batch_data`` and the rest
    is null; a missing or unreadable section counts as 0 rows.
    """
    run = latest_report(spark, report_root)
    if run is None:
        return spark.createDataFrame([("no_batch_data", *[None] * (3 + 1 + len(SERVED_SECTIONS)))], SERVED_SCHEMA)
    made = _read_or_empty(spark, f"{run}/metadata", "run_time double, total_rows bigint").agg(
        F.first("run_time").alias("run_time"), F.first("total_rows").alias("total_rows")
    )
    overlap = _read_or_empty(spark, f"{run}/correlation_status", "status string, rows_used bigint")
    sizes = [
        _read_or_empty(spark, f"{run}/{section}", "pair string" if section == "correlation" else "stock string")
        .select(F.count(F.lit(1))).scalar().alias(name)
        for name, section in SERVED_SECTIONS.items()
    ]
    return made.select(
        F.lit("ok").alias("batch_status"), "run_time", "total_rows",
        overlap.select(F.first("status")).scalar().alias("correlation_status"),
        overlap.select(F.first("rows_used")).scalar().alias("rows_used"),
        *sizes,
    )


def served_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Make a report of the whole archive and say what is served from it."""
    root = run_folder(spark, "served-report")
    run_report(valid_ticks(spark, tables_dir), root)
    return served(spark, root)


def report_readback(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the live pipeline and a report over the tables, then read both
    back as the dashboard would."""
    root = run_folder(spark, "serving")
    job = live.run_available(live.record_stream(spark, tables_dir), f"{root}/live")
    run_report(valid_ticks(spark, tables_dir), f"{root}/report")
    return read_back(spark, job.root, f"{root}/report")


PLATFORM_COLUMNS = [
    "stock", "current_price", "avg_price", "total_ticks", "z_score", "is_anomaly", "momentum", "trend", "upper_band", "lower_band",
    "signal", "predicted_next", "r2", "rmse", "model_status", "slope", "slope_trend",
]


def stream_to_dashboard(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The whole platform over the record stream: the live snapshot, the tick
    archive, a report on that archive alone, and the cards made of both.

    Every card has its live figures; without a report the others are null.
    """
    root = run_folder(spark, "platform")
    job = live.run_available(live.record_stream(spark, tables_dir), f"{root}/live")
    run_report(read_tick_archive(spark, job.archive), f"{root}/report")
    feeds = _read_or_empty(spark, live.latest_feeds_path(spark, job.root), live.FEEDS_SCHEMA)
    cards = feeds.where(F.col("kind") == live.SNAPSHOT).select(*live.FEED_COLUMNS[live.SNAPSHOT])
    bands_now, forecast_now, trend_now = _card_sections(spark, latest_report(spark, f"{root}/report"))
    trend_now = trend_now.select("stock", "slope", F.col("trend").alias("slope_trend"))
    for section in (bands_now.drop("current_price"), forecast_now, trend_now):
        cards = cards.join(section, "stock", "left")
    return cards.select(*PLATFORM_COLUMNS)


def batch_report_sql(ticks_sql: str) -> str:
    """SQL twin of the run summary a report returns."""
    return f"""
WITH m AS ({descriptive.report_metadata_sql(ticks_sql)}),
c AS ({correlation.correlation_status_sql(ticks_sql)})
SELECT CASE WHEN m.total_rows >= {MIN_REPORT_TICKS} THEN 'written' ELSE 'skipped' END AS status,
       m.total_rows,
       CASE WHEN m.total_rows >= {MIN_REPORT_TICKS} THEN m.stocks ELSE []::VARCHAR[] END AS stocks,
       c.status AS correlation_status, c.rows_used
FROM m, c
"""
