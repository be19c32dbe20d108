from __future__ import annotations

import random

import pytest
from conftest import assert_matches_sql, assert_same, tables_dir

from tickscope.operators import peers
from tickscope.plans import events as ev

CASES = [
    (ev.events_as_ticks_job, ev.EVENTS_AS_TICKS_QUERY_SQL, ["seq"]),
    (ev.events_live_snapshot, ev.EVENTS_LIVE_SNAPSHOT_SQL, ["stock"]),
    (ev.events_correlation_hourly, ev.EVENTS_CORRELATION_HOURLY_SQL, ["stock_a", "stock_b"]),
    (ev.events_user_forecast, ev.EVENTS_USER_FORECAST_SQL, ["stock"]),
    (ev.events_user_peers, ev.EVENTS_USER_PEERS_SQL, ["user_id"]),
]


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql,keys", CASES, ids=[c[0].__name__ for c in CASES])
def test_events_job_matches_sql(spark, name, job, sql, keys):
    d = tables_dir(name)
    assert_matches_sql(job(spark, d), d, sql, keys)


def test_hourly_correlation_is_computed(spark):
    rows = ev.events_correlation_hourly(spark, tables_dir("sf0.01")).collect()
    assert len(rows) == 10 and all(-1 <= r["correlation"] <= 1 for r in rows)


def test_peers_are_the_same_in_many_blocks(spark):
    # Made-up series with gaps, copies of each other, a constant one and a short one.
    rng = random.Random(1)
    rows = [(i, day, float(rng.randint(0, 9)) if i % 9 else float(day % 7)) for i in range(40) for day in range(20) if rng.random() < 0.7]
    rows += [(50, day, 3.3) for day in range(20)] + [(51, day, day * 1.0) for day in range(4)]
    points = spark.createDataFrame(rows, "series long, moment int, value double")
    whole = peers.closest_peers(points).toPandas()
    assert_same(peers.closest_peers(points, block_series=7).toPandas(), whole, ["series"])
    assert set(whole["series"]) == set(range(40))
    assert whole[whole["series"] == 9]["peer"].item() == 0  # copies tie, the smallest wins
    assert peers.closest_peers(points.limit(0)).isEmpty()
