"""Jobs that write tables: the batch report, read-back, cleaned and
day-partitioned archives, and the incremental statistics table."""

from __future__ import annotations

import os
import tempfile

from conftest import assert_matches_sql, assert_same, run_sql, tables_dir
from pyspark.sql import functions as F

from tickscope.operators import consolidation, running
from tickscope.plans import history, report, tables_out
from tickscope.plans.upsert import StatsTable
from tickscope.sources import csv_history
from tickscope.sources.tables import history_csv, tick_log, tick_messages, valid_ticks


def test_batch_report_writes_sections_and_gates(spark):
    d = tables_dir("sf0.001")
    root = tempfile.mkdtemp(prefix="report-")
    row = report.batch_report(spark, d, root).collect()[0]
    meta = run_sql(d, history.REPORT_METADATA_SQL)
    assert row["status"] == "written" and row["total_rows"] == meta["total_rows"][0]
    assert list(row["stocks"]) == list(meta["stocks"][0])
    run = report.latest_report(spark, root)
    assert run is not None
    for name in ("descriptive", "forecast", "bands", "trend", "correlation", "correlation_status", "metadata"):
        assert os.path.isdir(f"{run}/{name}"), name
    got = spark.read.parquet(f"{run}/descriptive").toPandas()
    assert_same(got, history.descriptive_stats(spark, d).toPandas(), ["stock"])
    # Four valid ticks are below the gate: nothing is written.
    few = valid_ticks(spark, d).orderBy("seq").limit(4)
    small_root = tempfile.mkdtemp(prefix="report-small-")
    skipped = report.run_report(few, small_root).collect()[0]
    assert skipped["status"] == "skipped" and list(skipped["stocks"]) == []
    assert report.latest_report(spark, small_root) is None


def test_readback_handles_missing_and_corrupt(spark):
    empty_root = tempfile.mkdtemp(prefix="serve-")
    out = report.read_back(spark, f"{empty_root}/live", f"{empty_root}/report")
    assert out.count() == 0
    d = tables_dir("sf0.001")
    served = report.report_readback(spark, d).toPandas()
    assert len(served) > 0 and set(served["batch_status"]) == {"ok"}
    # A report folder whose marker exists but whose files are junk reads as empty.
    bad = tempfile.mkdtemp(prefix="bad-report-")
    os.makedirs(f"{bad}/run=1/bands")
    with open(f"{bad}/run=1/bands/part-0.parquet", "w") as fh:
        fh.write("not parquet")  # deliberately corrupt file, made up for the test
    open(f"{bad}/run=1/_COMPLETE", "w").close()
    cards = report.read_back(spark, f"{empty_root}/live", bad)
    assert cards.count() == 0


def test_report_is_served_without_a_live_snapshot(spark):
    d = tables_dir("odd")
    root = tempfile.mkdtemp(prefix="served-")
    assert report.served(spark, root).collect()[0].asDict() == dict.fromkeys(report.served(spark, root).columns) | {"batch_status": "no_batch_data"}
    report.batch_report(spark, d, root)
    row = report.served(spark, root).collect()[0]
    symbols = history.symbol_counts(spark, d).count()
    assert (row["batch_status"], row["total_rows"]) == ("ok", valid_ticks(spark, d).count())
    assert [row[c] for c in ("descriptive", "predictions", "bollinger", "trends")] == [symbols] * 4
    status = history.correlation_status(spark, d).collect()[0]
    assert (row["correlation_status"], row["rows_used"]) == (status["status"], status["rows_used"])
    assert row["pairs"] == history.correlation_pairs(spark, d).count()
    cards = report.read_back(spark, f"{root}/no-live", root).toPandas()
    assert len(cards) == symbols and set(cards["batch_status"]) == {"ok"} and cards["upper_band"].notna().all()


def test_consolidated_history(spark):
    ticks = "stock string, price double, timestamp double"
    # made-up ticks: a listed symbol in three spellings, an ambiguous one and an unlisted one
    sources = {
        "csv": spark.createDataFrame([("ABC", 1.00005, 5.0), (" abc ", 1.0001, 5.0)], ticks),
        "log": spark.createDataFrame([("Abc", 1.0001, 5.0), ("xy", 2.0, 6.0)], ticks),
        "stream": spark.createDataFrame([("none", 3.0, 7.0), ("XY", 2.0, 6.0)], ticks),
    }
    listed = spark.createDataFrame([("ABC",), ("XY",), ("Xy",)], "symbol string")
    got = {tuple(r) for r in consolidation.consolidate(sources, listed).collect()}
    assert got == {
        ("ABC", 1.0001, 5.0, True, 2, 1, 0), ("xy", 2.0, 6.0, False, 0, 1, 0),
        ("XY", 2.0, 6.0, True, 0, 0, 1), ("none", 3.0, 7.0, False, 0, 0, 1),
    }


def test_consolidation_loses_no_row(spark):
    d = tables_dir("odd")
    out = tempfile.mkdtemp(prefix="consolidated-") + "/t"
    merged = tables_out.history_consolidation(spark, d, out)
    assert merged.count() == merged.select("stock", "price", "timestamp").distinct().count()
    kept = merged.agg(*[F.sum(f"{s}_rows").alias(s) for s in consolidation.SOURCES]).collect()[0]
    rejected = {r["source"]: r["count"] for r in spark.read.parquet(f"{out}/rejected").groupBy("source").count().collect()}
    assert kept["log"] + rejected["log"] == tick_log(spark, d).count()
    assert kept["stream"] + rejected["stream"] == tick_messages(spark, d).count()
    assert kept["csv"] == csv_history.good_ticks(history_csv(spark, d)).count()


def test_clean_ticks_table(spark):
    d = tables_dir("odd")
    out = tempfile.mkdtemp(prefix="clean-")
    got = tables_out.clean_ticks(spark, d, f"{out}/t")
    assert_matches_sql(got, d, history.CLEAN_TICKS_SQL, ["seq"])


def test_archive_by_day_rerun_replaces(spark):
    d = tables_dir("sf0.001")
    out = f"{tempfile.mkdtemp(prefix='byday-')}/t"
    first = tables_out.archive_by_day(spark, d, out)
    n = first.count()
    day = first.select(F.min("day")).collect()[0][0]
    on_day = first.where(F.col("day") == day).count()
    assert n == valid_ticks(spark, d).count()
    tables_out.archive_by_day(spark, d, out)
    assert tables_out.read_days(spark, out, "1900-01-01", "2999-12-31").count() == n
    one_day = tables_out.read_days(spark, out, str(day), str(day))
    plan = one_day._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters" in plan
    assert one_day.count() == on_day


def test_stats_upsert_equals_full_recompute(spark):
    d = tables_dir("odd")
    ticks = tick_log(spark, d)
    table = StatsTable(spark, tempfile.mkdtemp(prefix="upsert-"))
    parts = [F.col("seq") < 10000, (F.col("seq") >= 10000) & (F.col("seq") < 30000), F.col("seq") >= 30000]
    assert table.merge(ticks.where(parts[2]), "c")
    assert table.merge(ticks.where(parts[0]), "a")
    assert not table.merge(ticks.where(parts[2]), "c")
    assert table.merge(ticks.where(parts[1]), "b")
    got = table.stats().toPandas()
    expected = running.running_stats(valid_ticks(spark, d)).toPandas()
    assert_same(got, expected, ["stock"])


def test_batch_report_matches_sql(spark):
    d = tables_dir("odd")
    got = report.batch_report(spark, d, tempfile.mkdtemp(prefix="report-odd-"))
    assert_matches_sql(got, d, history.BATCH_REPORT_SQL, [])


def test_archive_by_day_matches_sql(spark):
    d = tables_dir("odd")
    got = tables_out.archive_by_day(spark, d, f"{tempfile.mkdtemp(prefix='byday-odd-')}/t")
    assert_matches_sql(got, d, tables_out.ARCHIVE_BY_DAY_SQL, ["seq", "stock", "price", "timestamp"])


def _jobs_for(spark, ticks):
    sc = spark.sparkContext
    group = f"report-{id(ticks)}"
    sc.setJobGroup(group, "report job count")
    try:
        report.run_report(ticks, tempfile.mkdtemp(prefix="report-jobs-"))
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    return len(sc.statusTracker().getJobIdsForGroup(group))


def test_report_job_count_does_not_grow_with_symbols(spark):
    def ticks_for(symbols):
        # made-up random-walk-free series: symbol i ticks every second with price 10 + i + j/100
        rows = [(j * symbols + i, f"S{i:03d}", 10.0 + i + j / 100, 1700000000.0 + j)
                for i in range(symbols) for j in range(30)]
        return spark.createDataFrame(rows, "seq bigint, stock string, price double, timestamp double")

    few = _jobs_for(spark, ticks_for(3))
    many = _jobs_for(spark, ticks_for(60))
    assert few == many, (few, many)
