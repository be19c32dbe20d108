from __future__ import annotations

import pytest
from conftest import assert_matches_sql

from tickscope.operators import running
from tickscope.plans import history

FIXTURE_TICKS = {
    # Prices of small made-up series; tick i has timestamp 1700000000 + i.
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


def fixture_ticks(spark):
    rows = []
    for stock, prices in FIXTURE_TICKS.items():
        for i, p in enumerate(prices):
            rows.append((i, stock, float(p), 1700000000.0 + i))
    return spark.createDataFrame(rows, "seq bigint, stock string, price double, timestamp double")


def test_live_snapshot_fixture(spark):
    snap = {r["stock"]: r for r in running.live_snapshot(fixture_ticks(spark)).collect()}
    assert snap["ONE"]["volatility"] == 0.0 and snap["ONE"]["z_score"] == 0.0
    assert snap["EDGE"]["z_score"] == pytest.approx(0.7071) and snap["EDGE"]["trend"] == "SIDEWAYS"
    assert snap["FOUR"]["momentum"] == 1.5 and snap["FOUR"]["trend"] == "UPTREND"
    assert snap["SPIKE"]["z_score"] == pytest.approx(2.8461) and snap["SPIKE"]["is_anomaly"]
    assert snap["DROP"]["z_score"] == pytest.approx(-2.8461) and snap["DROP"]["trend"] == "DOWNTREND"
    assert snap["TURN"]["z_score"] == pytest.approx(0.2025) and snap["TURN"]["momentum"] == pytest.approx(5.6667)
    assert snap["FLAT"]["coeff_variation"] == 0.0 and not snap["FLAT"]["is_anomaly"]


def test_running_stats_ignores_row_order(spark):
    ticks = fixture_ticks(spark)
    a = sorted(running.running_stats(ticks).collect())
    b = sorted(running.running_stats(ticks.repartition(7).orderBy("price")).collect())
    assert a == b


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_live_snapshot_matches_sql(spark, name, request):
    from conftest import tables_dir

    d = tables_dir(name)
    assert_matches_sql(history.live_snapshot(spark, d), d, history.LIVE_SNAPSHOT_SQL, ["stock"])
    assert_matches_sql(history.running_stats(spark, d), d, history.RUNNING_STATS_SQL, ["stock"])
    assert_matches_sql(history.anomalies(spark, d), d, history.ANOMALIES_SQL, ["stock"])
