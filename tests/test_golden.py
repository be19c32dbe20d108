"""Hand-computed expected values on small made-up series."""

from __future__ import annotations

import pytest

from tickscope.operators import bands, correlation, dashboard, descriptive, forecast, running, trend

SERIES = {
    # made-up price series; tick i has timestamp 1700000000 + i and seq i
    "ONE": [100],
    "EDGE": [99, 101],
    "FOUR": [10, 11, 12, 13],
    "FIVE": [1, 2, 3, 4, 10],
    "LINE": list(range(100, 110)),
    "FLAT": [50] * 12,
    "SPIKE": [100] * 9 + [130],
    "DROP": [100] * 9 + [70],
    "TURN": list(range(100, 200, 10)) + list(range(200, 180, -1)),
}


@pytest.fixture(scope="module")
def ticks(spark):
    rows = [(i, s, float(p), 1700000000.0 + i) for s, ps in SERIES.items() for i, p in enumerate(ps)]
    return spark.createDataFrame(rows, "seq bigint, stock string, price double, timestamp double")


def by_stock(df):
    return {r["stock"]: r for r in df.collect()}


def test_descriptive(ticks):
    d = by_stock(descriptive.descriptive_stats(ticks))
    expected = {
        "ONE": (1, 100, 0, 0, 0, 100, 100, 100, 100, 0, 0),
        "EDGE": (2, 100, 1.4142, 0, -2, 99, 99, 101, 101, 1.4142, 2),
        "FOUR": (4, 11.5, 1.291, 0, -1.36, 10, 11, 12, 13, 11.2261, 3),
        "FIVE": (5, 4, 3.5355, 1.1384, -0.212, 2, 3, 4, 10, 88.3875, 9),
        "LINE": (10, 104.5, 3.0277, 0, -1.2242, 102, 104, 107, 109, 2.8973, 9),
        "FLAT": (12, 50, 0, 0, 0, 50, 50, 50, 50, 0, 0),
        "SPIKE": (10, 103, 9.4868, 2.6667, 5.1111, 100, 100, 100, 130, 9.2105, 30),
        "DROP": (10, 97, 9.4868, -2.6667, 5.1111, 100, 100, 100, 100, 9.7802, 30),
        "TURN": (30, 175.3333, 27.9881, -1.4874, 0.9597, 170, 186, 193, 199, 15.9628, 100),
    }
    cols = ["count", "mean", "std", "skewness", "kurtosis", "p25", "p50", "p75", "p95", "cv", "price_range"]
    for stock, values in expected.items():
        got = tuple(d[stock][c] for c in cols)
        assert got == pytest.approx(values, abs=1e-9), (stock, got)


def test_bands_and_trend(ticks):
    b = by_stock(bands.bollinger_bands(ticks))
    t = by_stock(trend.recent_trend(ticks))
    expected = {
        "ONE": (100, 100, "WITHIN_BANDS", 0, "SIDEWAYS", None),
        "EDGE": (97.1716, 102.8284, "WITHIN_BANDS", 0, "SIDEWAYS", None),
        "FOUR": (8.918, 14.082, "WITHIN_BANDS", 0, "SIDEWAYS", None),
        "FIVE": (-3.071, 11.071, "WITHIN_BANDS", 2, "UPTREND", 900),
        "LINE": (98.4446, 110.5554, "WITHIN_BANDS", 1, "UPTREND", 9),
        "FLAT": (50, 50, "WITHIN_BANDS", 0, "SIDEWAYS", 0),
        "SPIKE": (84.0264, 121.9736, "BREAKOUT_UP", 1.636364, "UPTREND", 30),
        "DROP": (78.0264, 115.9736, "BREAKOUT_DOWN", -1.636364, "DOWNTREND", -30),
        "TURN": (119.3571, 231.3095, "WITHIN_BANDS", -1, "DOWNTREND", -9.5),
    }
    for stock, (lo, hi, signal, slope, label, pct) in expected.items():
        assert (b[stock]["lower_band"], b[stock]["upper_band"], b[stock]["signal"]) == (pytest.approx(lo), pytest.approx(hi), signal)
        assert b[stock]["lower_band"] <= b[stock]["middle_band"] <= b[stock]["upper_band"]
        assert t[stock]["slope"] == pytest.approx(slope) and t[stock]["trend"] == label, stock
        assert (t[stock]["pct_change"] is None) == (pct is None)
        if pct is not None:
            assert t[stock]["pct_change"] == pytest.approx(pct)


def test_forecast(ticks):
    f = by_stock(forecast.price_forecast(ticks))
    for s in ("ONE", "EDGE", "FOUR", "FIVE"):
        assert f[s]["model_status"] == "insufficient_data" and list(f[s]["predictions"]) == []
        assert f[s]["predicted_next"] == 0 and f[s]["r2"] == 0 and f[s]["rmse"] == 0
    expected = {
        "LINE": ([109.9809, 110.9774, 111.974, 112.9705, 113.967], 1, 0.01),
        "FLAT": ([50] * 5, None, 0),
        "SPIKE": ([111.99, 113.6246, 115.2591, 116.8937, 118.5282], 0.2727, 7.6752),
        "DROP": ([88.01, 86.3754, 84.7409, 83.1063, 81.4718], 0.2727, 7.6752),
        "TURN": ([207.8043, 209.8992, 211.9941, 214.089, 216.1839], 0.4345, 20.6931),
    }
    for s, (preds, r2, rmse) in expected.items():
        assert list(f[s]["predictions"]) == pytest.approx(preds), s
        assert f[s]["predicted_next"] == pytest.approx(preds[0])
        assert (f[s]["r2"] is None and r2 is None) or f[s]["r2"] == pytest.approx(r2)
        assert f[s]["rmse"] == pytest.approx(rmse)


def test_ridge_matches_mllib(spark, ticks):
    from pyspark.ml.feature import VectorAssembler
    from pyspark.ml.regression import LinearRegression
    from pyspark.sql import functions as F

    from tickscope.operators.ordering import with_tick_index

    fit = by_stock(forecast.ridge_fit(ticks))
    for stock in ("SPIKE", "TURN", "LINE"):
        data = with_tick_index(ticks.where(F.col("stock") == stock)).withColumn("x", F.col("tick_index").cast("double"))
        model = LinearRegression(featuresCol="f", labelCol="price", maxIter=20, regParam=0.01).fit(
            VectorAssembler(inputCols=["x"], outputCol="f").transform(data)
        )
        assert fit[stock]["slope"] == pytest.approx(model.coefficients[0], rel=1e-9)
        assert fit[stock]["intercept"] == pytest.approx(model.intercept, rel=1e-9)


def test_dashboard(ticks):
    snap = running.live_snapshot(ticks)
    k = dashboard.kpis(snap).collect()[0]
    assert (k["total_messages"], k["active_stocks"], k["anomaly_count"]) == (84, 9, 2)
    cards = dashboard.overview(snap, bands.bollinger_bands(ticks), forecast.price_forecast(ticks), trend.recent_trend(ticks))
    assert [r["stock"] for r in dashboard.top_movers(cards).collect()] == ["SPIKE", "FIVE", "TURN"]
    assert [r["stock"] for r in dashboard.top_movers(cards, absolute=True).collect()] == ["DROP", "SPIKE", "FIVE"]
    alerts = {(r["stock"], r["alert_type"]) for r in dashboard.alerts(snap, bands.bollinger_bands(ticks)).collect()}
    assert alerts == {
        ("EDGE", "SESSION_HIGH"), ("FOUR", "SESSION_HIGH"), ("FIVE", "SESSION_HIGH"), ("LINE", "SESSION_HIGH"),
        ("SPIKE", "SESSION_HIGH"), ("DROP", "SESSION_LOW"), ("SPIKE", "ANOMALY"), ("DROP", "ANOMALY"),
        ("SPIKE", "BREAKOUT_UP"), ("DROP", "BREAKOUT_DOWN"),
    }
    assert dashboard.kpis(snap.limit(0)).collect()[0].asDict() == {"total_messages": 0, "active_stocks": 0, "anomaly_count": 0}


CORR = {
    # made-up bucket means; bucket b has timestamp 1700000001 + 5b
    "A": [[0.5, 1.5], [2], [3], [4], [5], [6], [999]],
    "B": [[2], [4], [6], [8], [10], [12], [1]],
    "C": [[6], [5], [4], [3], [2], [1]],
    "D": [[3], [1], [2], [6], [5], [4]],
    "E": [[3], [6], [1], [4], [2], [5]],
}


@pytest.fixture(scope="module")
def corr_ticks(spark):
    rows, seq = [], 0
    for stock, buckets in CORR.items():
        for b, prices in enumerate(buckets):
            for p in prices:
                rows.append((seq, stock, float(p), 1700000001.0 + 5 * b))
                seq += 1
    return spark.createDataFrame(rows, "seq bigint, stock string, price double, timestamp double")


def test_correlation(corr_ticks):
    status = correlation.correlation_status(corr_ticks).collect()[0]
    assert (status["status"], status["rows_used"]) == ("computed", 6)
    pairs = {(r["stock_a"], r["stock_b"]): r for r in correlation.correlation_pairs(corr_ticks).collect()}
    expected = {
        ("A", "B"): (1, "STRONG", "POSITIVE"), ("A", "C"): (-1, "STRONG", "NEGATIVE"), ("B", "C"): (-1, "STRONG", "NEGATIVE"),
        ("A", "D"): (0.6, "MODERATE", "POSITIVE"), ("B", "D"): (0.6, "MODERATE", "POSITIVE"),
        ("C", "D"): (-0.6, "MODERATE", "NEGATIVE"), ("A", "E"): (0.0286, "WEAK", "POSITIVE"),
        ("B", "E"): (0.0286, "WEAK", "POSITIVE"), ("C", "E"): (-0.0286, "WEAK", "NEGATIVE"),
        ("D", "E"): (-0.1429, "WEAK", "NEGATIVE"),
    }
    assert set(pairs) == set(expected)
    for key, (r, strength, direction) in expected.items():
        row = pairs[key]
        assert (row["correlation"], row["strength"], row["direction"]) == (pytest.approx(r), strength, direction)
        assert row["pair"] == f"{key[0]}↔{key[1]}"


def test_correlation_variants(spark, corr_ticks):
    from pyspark.sql import functions as F

    early = corr_ticks.where(F.col("timestamp") < 1700000001.0 + 20)
    assert correlation.correlation_status(early).collect()[0]["status"] == "insufficient_overlap"
    assert correlation.correlation_pairs(early).count() == 0
    only_a = corr_ticks.where(F.col("stock") == "A")
    assert correlation.correlation_status(only_a).collect()[0].asDict() == {"status": "insufficient_symbols", "rows_used": 0}
    flat = spark.createDataFrame(
        [(1000 + b, "F", 7.0, 1700000001.0 + 5 * b) for b in range(6)], corr_ticks.schema
    )
    rows = correlation.correlation_pairs(corr_ticks.unionByName(flat)).where("stock_b = 'F'").collect()
    assert len(rows) == 5 and all(r["correlation"] is None and r["strength"] is None for r in rows)


def test_constant_series_across_chunks(spark):
    # made-up constant series spread over several minutes, price not exact in binary
    rows = [(i, "K", 61.65, 1700000000.0 + 37.0 * i) for i in range(40)]
    ticks = spark.createDataFrame(rows, "seq bigint, stock string, price double, timestamp double")
    f = forecast.price_forecast(ticks).collect()[0]
    assert f["model_status"] == "trained" and f["r2"] is None and f["rmse"] == 0
    assert list(f["predictions"]) == [61.65] * 5
    fit = forecast.ridge_fit(ticks).collect()[0]
    assert fit["slope"] == 0 and fit["intercept"] == 61.65
