"""Period percentiles from stored daily summaries, by rank against all ticks."""

from __future__ import annotations

import datetime
import math
import random

import pytest

from tickscope.operators import summaries
from tickscope.plans import tables_out
from tickscope.session import run_folder

DAY = 20_000  # days since 1970 of the first made-up tick


def test_ranks_are_right_after_late_batches(spark):
    rng = random.Random(4)
    rows = [(rng.choice(["HOT"] * 9 + ["B"]), round(rng.gauss(50, 9), 2), (DAY + rng.choice([0, 1, 3, 9])) * 86400 + rng.uniform(0, 86399)) for _ in range(40_000)]
    rows += [("FAR", 5.0, 1e20), ("ONE", 7.5, DAY * 86400.0)]
    folder = run_folder(spark, "summaries")
    for batch in (rows[::2], rows[1::2]):  # every day gets ticks twice
        tables_out.add_summaries(spark.createDataFrame(batch, "stock string, price double, timestamp double"), folder)
    stored = spark.read.schema(summaries.SUMMARY_SCHEMA).parquet(folder)
    assert stored.selectExpr("max(length(sketch))").first()[0] < 40_000
    found = {((r.day - datetime.date(1970, 1, 1)).days - DAY, r.stock): r for r in summaries.period_percentiles(stored).collect()}
    days = {0: [0], 1: [0, 1], 3: [0, 1, 3], 9: [3, 9]}
    assert set(found) == {(d, s) for d in days for s in ("HOT", "B", "ONE") if s != "ONE" or d < 9}
    for (day, stock), r in found.items():
        prices = sorted(p for s, p, t in rows if s == stock and t < 1e19 and int(t // 86400) - DAY in days[day])
        assert r.n == len(prices) and r.p25 <= r.p50 <= r.p75 <= r.p95
        for level, price in ((0.25, r.p25), (0.5, r.p50), (0.75, r.p75), (0.95, r.p95)):
            places = [i + 1 for i, p in enumerate(prices) if p == price]
            wanted = math.ceil(level * len(prices))
            assert min(abs(i - wanted) for i in range(places[0], places[-1] + 1)) <= 0.01 * len(prices) + 1, (day, stock, level)


def test_job_counts_all_ticks_of_the_last_week(spark, small_dir):
    found = tables_out.period_percentiles(spark, small_dir)
    assert found.where("n < 1 or p25 > p95").isEmpty()
    assert found.groupBy("day", "stock").count().where("count > 1").isEmpty()


@pytest.mark.parametrize("rows", [[], [("A", 1.0, 1e20)]])
def test_without_dated_ticks_there_are_no_rows(spark, rows):
    ticks = spark.createDataFrame(rows, "stock string, price double, timestamp double")
    assert summaries.period_percentiles(summaries.daily_summaries(ticks)).isEmpty()
