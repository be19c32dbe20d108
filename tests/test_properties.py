"""Properties and brute-force checks on generated series."""

from __future__ import annotations

import math
from decimal import ROUND_HALF_UP, Decimal

import pytest
from conftest import tables_dir
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tickscope.operators import bands, running
from tickscope.plans import history


def half_up(x: float | Decimal, places: int = 4) -> float:
    return float(Decimal(str(x)).quantize(Decimal(1).scaleb(-places), rounding=ROUND_HALF_UP))


def brute_snapshot(prices: list[float]) -> dict:
    """The live snapshot of one symbol, computed directly with decimals."""
    n = len(prices)
    exact_mean = sum(Decimal(str(p)) for p in prices) / n
    mean = float(exact_mean)
    sd = math.sqrt(sum((p - mean) ** 2 for p in prices) / (n - 1)) if n > 1 else 0.0
    avg, vol, cur = half_up(exact_mean), half_up(sd), half_up(prices[-1])
    z = half_up((cur - avg) / vol) if vol > 0 else 0.0
    return {"avg_price": avg, "volatility": vol, "current_price": cur, "z_score": z,
            "momentum": half_up(cur - avg), "total_ticks": n}


# Made-up price series: cents between 1.00 and 500.00, one to forty ticks.
series = st.lists(st.integers(min_value=100, max_value=50000).map(lambda c: c / 100), min_size=1, max_size=40)


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(prices=series)
def test_snapshot_matches_brute_force(spark, prices):
    rows = [(i, "S", p, 1000.0 + i) for i, p in enumerate(prices)]
    ticks = spark.createDataFrame(rows, "seq bigint, stock string, price double, timestamp double")
    got = running.live_snapshot(ticks).collect()[0]
    expected = brute_snapshot(prices)
    for key, value in expected.items():
        if key in ("volatility", "z_score"):
            assert got[key] == pytest.approx(value, abs=1e-4), (key, prices)
        else:
            assert got[key] == value, (key, got[key], value, prices)
    b = bands.bollinger_bands(ticks).collect()[0]
    assert b["lower_band"] <= b["middle_band"] <= b["upper_band"]


def test_results_do_not_depend_on_partitioning(spark):
    from conftest import assert_same

    d = tables_dir("odd")
    ticks = history.valid_ticks(spark, d)
    a = running.live_snapshot(ticks).toPandas()
    b = running.live_snapshot(ticks.repartition(13, "seq")).toPandas()
    # Exact for ordinary prices; prices near 1e13 (beyond 4-decimal double
    # precision) may differ in the last binary digit with the split.
    assert_same(a, b, ["stock"], rel=1e-12, abs_tol=0.0)
    ordinary = a["max_price"] < 9e11
    assert a[ordinary].sort_values("stock").reset_index(drop=True).equals(
        b[ordinary].sort_values("stock").reset_index(drop=True)
    )


JOBS = [getattr(history, name) for name in (
    "running_stats", "live_snapshot", "descriptive_stats", "price_percentiles_approx", "latest_price",
    "daily_descriptive", "late_ticks", "tick_index", "recent_trend", "bollinger_bands", "band_overlay",
    "ridge_fit", "price_forecast", "forecast_backtest", "correlation_pairs", "sector_correlation",
    "dashboard_overview", "alerts_feed", "end_of_day_snapshot", "daily_trend", "anomaly_replay",
)]


# Pairwise correlation turns each task's buckets into pair sums with one
# Arrow-batched matrix product; every other job is pure JVM expressions.
ARROW_BATCHED = {"correlation_pairs", "sector_correlation"}


@pytest.mark.parametrize("job", JOBS, ids=[j.__name__ for j in JOBS])
def test_plans_stay_in_the_jvm(spark, job):
    plan = job(spark, tables_dir("sf0.001"))._jdf.queryExecution().executedPlan().toString()
    assert "BatchEvalPython" not in plan, job.__name__
    if job.__name__ not in ARROW_BATCHED:
        for python_node in ("ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas"):
            assert python_node not in plan, (job.__name__, python_node)
