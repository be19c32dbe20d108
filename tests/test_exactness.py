"""Flat series, later arrivals and very large sums, on made-up ticks."""

from __future__ import annotations

import pytest

from tickscope.operators import correlation, descriptive, forecast, running

TICK = "seq long, stock string, price double, timestamp double"


def ticks(spark, rows):
    return spark.createDataFrame([(i, s, float(p), float(t)) for i, (s, p, t) in enumerate(rows)], TICK)


def test_flat_series_has_no_shape(spark):
    row = descriptive.descriptive_stats(ticks(spark, [("A", 0.1, t) for t in range(3)])).first()
    assert (row.std, row.skewness, row.kurtosis) == (0, 0, 0)


def test_flat_series_has_no_fit(spark):
    row = forecast.ridge_fit(ticks(spark, [("A", 61.65, 7 * t) for t in range(40)])).first()
    assert row.slope == 0 and row.intercept == 61.65 and row.r2 is None and row.rmse == 0


def test_flat_series_has_no_correlation(spark):
    rows = [("A", 0.1, 5 * b + i / 10) for b in range(12) for i in range(2 + b % 3)]
    rows += [("B", 10 + b % 4, 5 * b) for b in range(12)]
    row = correlation.correlation_pairs(ticks(spark, rows)).first()
    assert row.correlation is None


def test_sums_beyond_64_bits(spark):
    many = spark.range(20000).selectExpr("id AS seq", "'A' AS stock", "1.5e11 AS price", "CAST(id AS double) AS timestamp")
    many = many.withColumn("price", many.price.cast("double"))
    assert descriptive.descriptive_stats(many).first()["mean"] == 1.5e11
    assert running.running_stats(many).first()["avg_price"] == 1.5e11


def test_correlation_reads_the_ticks_twice(spark, small_dir):
    from tickscope.plans import history

    for job in (history.correlation_pairs, history.sector_correlation, history.listed_correlation_daily, history.correlation_status):
        plan = job(spark, small_dir)._jdf.queryExecution().optimizedPlan().toString()
        assert plan.count("Relation [seq") <= (3 if job is history.correlation_status else 2), job.__name__
