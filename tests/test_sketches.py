"""Queries without a SQL statement of their result, checked by brute force."""

from __future__ import annotations

import math

import numpy as np
from conftest import tables_dir

from tickscope.operators import correlation
from tickscope.plans import history


def test_approx_percentiles_within_rank_bound(spark):
    d = tables_dir("sf0.01")
    got = {r["stock"]: r for r in history.price_percentiles_approx(spark, d).collect()}
    prices = {}
    for r in history.valid_ticks(spark, d).select("stock", "price").collect():
        prices.setdefault(r["stock"], []).append(r["price"])
    assert set(got) == set(prices)
    for stock, values in prices.items():
        ordered = np.sort(np.array(values))
        n = len(ordered)
        row = got[stock]
        assert row["n"] == n
        previous = -math.inf
        for q in (25, 50, 75, 95):
            v = row[f"p{q}"]
            assert v >= previous
            previous = v
            lo = int(np.searchsorted(ordered, v, side="left")) + 1
            hi = int(np.searchsorted(ordered, v, side="right"))
            assert hi >= lo, (stock, q, v)
            target = math.ceil(q * n / 100)
            slack = 0.0001 * n + 1
            assert lo - slack <= target <= hi + slack, (stock, q, v, lo, hi, target)


def test_aligned_matrix_matches_pairs(spark):
    rows = []
    for b in range(6):
        for s, base in (("A", 1.0), ("B", 2.0), ("C", 5.0)):
            rows.append((b * 3 + len(rows), s, base + b, 1700000001.0 + 5 * b))
    rows.append((999, "A", 9.0, 1700000001.0 + 5 * 7))  # made-up tick in a bucket only A has
    ticks = spark.createDataFrame(rows, "seq bigint, stock string, price double, timestamp double")
    wide = correlation.aligned_price_matrix(ticks, ["A", "B", "C"]).orderBy("bucket").collect()
    assert [c for c in wide[0].asDict()] == ["bucket", "A", "B", "C"]
    assert len(wide) == 6
    assert [r["B"] for r in wide] == [2.0 + b for b in range(6)]
