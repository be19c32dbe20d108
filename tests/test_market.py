"""Misquoted prices and the market index against plain SQL."""

from __future__ import annotations

import pytest
from conftest import assert_matches_sql, assert_same, tables_dir

from tickscope.operators import misquotes, quality
from tickscope.plans import market
from tickscope.sources.tables import valid_ticks


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_misquotes_and_index_match_sql(spark, name):
    d = tables_dir(name)
    assert_matches_sql(market.price_misquotes(spark, d), d, market.PRICE_MISQUOTES_SQL, ["seq"])
    assert_matches_sql(market.market_index(spark, d), d, market.MARKET_INDEX_SQL, ["hour_end", "sector"])


def test_neighbours_cross_the_edges_of_pieces(spark):
    ticks = quality.clean_ticks(valid_ticks(spark, tables_dir("odd")))
    whole, cut = (misquotes.judge_prices(ticks, n).toPandas() for n in (misquotes.PIECE_TICKS, 7))
    assert_same(cut, whole, ["seq"])
