"""The incremental report against the same sections made from all ticks at once."""

from __future__ import annotations

import random

import pytest
from conftest import assert_same

from tickscope.operators import bands, correlation, descriptive, forecast, trend
from tickscope.plans.incremental import REPORT_COLUMNS, IncrementalReport
from tickscope.session import run_folder

SCHEMA = "stock string, price double, timestamp double, seq bigint"


def _ticks(rng: random.Random) -> list[tuple]:
    """Made-up ticks of three days, some late, repeated, invalid or stamped far off."""
    rows = [(rng.choice("AABC"), round(rng.uniform(5, 50), 2), day * 86400.0 + rng.choice([rng.uniform(0, 86400), 40_000 + 5 * rng.randint(0, 9)]), 0) for day in (-1, 20_000, 20_001) for _ in range(300)]
    rows = [(*row[:3], i) for i, row in enumerate(rows)]
    rows += [("FLAT", 7.1, 20_000 * 86400.0 + 40_000 + 5 * i, 2000 + i) for i in range(12)] + [(None, 1.0, 2.0, 3001), ("A", float("nan"), 2.0, 3002)]
    return rows + [("A", 9.99, 1e20, 3003), ("B", 9.98, -1e24, 3004)] + rows[:40]


def _expected(ticks):
    described = descriptive.descriptive_stats(ticks)
    banded = bands.bollinger_bands(ticks).select("stock", "upper_band", "lower_band", "current_price", "signal")
    predicted = forecast.price_forecast(ticks).select("stock", "predicted_next", "r2", "rmse", "model_status")
    return described.join(banded, "stock").join(predicted, "stock").join(trend.recent_trend(ticks).select("stock", "slope", "trend"), "stock").select(*REPORT_COLUMNS)


@pytest.mark.parametrize("seed", [1, 2])
def test_any_split_and_order_gives_the_full_report(spark, seed):
    rng = random.Random(seed)
    rows = _ticks(random.Random(0))
    rng.shuffle(rows)
    cuts = sorted(rng.sample(range(len(rows)), 2))
    batches = [rows[: cuts[0]], rows[cuts[0] : cuts[1]], rows[cuts[1] :]]
    report = IncrementalReport(spark, run_folder(spark, "incremental"))
    for i, batch in enumerate(batches):
        assert report.merge(spark.createDataFrame(batch, SCHEMA), f"batch {i}")
    assert not report.merge(spark.createDataFrame(batches[1], SCHEMA), "batch 1")
    ticks = spark.createDataFrame([r for r in rows if r[0] is not None and r[1] == r[1]], SCHEMA)
    assert_same(report.section("report").toPandas(), _expected(ticks).toPandas(), ["stock"])
    pairs = correlation.correlation_pairs(ticks).toPandas()
    assert len(pairs) == 6  # some buckets have ticks of all four symbols
    assert_same(report.section("correlation").toPandas(), pairs, ["pair"])


def test_a_merge_that_died_is_ignored_and_can_be_repeated(spark, monkeypatch):
    from tickscope.plans import incremental

    report = IncrementalReport(spark, run_folder(spark, "incremental"))
    ticks = [spark.createDataFrame([("A", float(i + k), i * 1.0, i) for i in range(20)], SCHEMA) for k in (0, 5)]
    with pytest.raises(LookupError):
        report.section("report")
    report.merge(ticks[0], "first")
    before = report.section("report").collect()

    def dies(*_):
        raise OSError("made up for the test")

    with monkeypatch.context() as broken:
        broken.setattr(incremental, "touch", dies)
        with pytest.raises(OSError):
            report.merge(ticks[1], "second")
    assert report.section("report").collect() == before
    assert report.merge(ticks[1], "second")
    assert report.section("report").first()["count"] == 40
