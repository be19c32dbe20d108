"""Each archive job against its SQL twin on the smallest tables and on the
table copy with nulls, repeated rows and repeated keys."""

from __future__ import annotations

import pytest
from conftest import assert_matches_sql, run_sql, tables_dir

from tickscope.operators import correlation
from tickscope.plans import history as h

CASES = [
    (h.descriptive_stats, h.DESCRIPTIVE_STATS_SQL, ["stock"]),
    (h.session_summary, h.SESSION_SUMMARY_SQL, ["stock"]),
    (h.latest_price, h.LATEST_PRICE_SQL, ["stock"]),
    (h.symbol_counts, h.SYMBOL_COUNTS_SQL, ["stock"]),
    (h.report_metadata, h.REPORT_METADATA_SQL, []),
    (h.daily_descriptive, h.DAILY_DESCRIPTIVE_SQL, ["stock", "day"]),
    (h.tick_validity, h.TICK_VALIDITY_SQL, ["seq", "reason"]),
    (h.duplicate_ticks, h.DUPLICATE_TICKS_SQL, ["stock"]),
    (h.late_ticks, h.LATE_TICKS_SQL, ["seq"]),
    (h.unknown_symbol_ticks, h.UNKNOWN_SYMBOL_TICKS_SQL, ["stock"]),
    (h.symbol_activity, h.SYMBOL_ACTIVITY_SQL, ["symbol"]),
    (h.tick_index, h.TICK_INDEX_SQL, ["stock", "tick_index"]),
    (h.recent_ticks, h.RECENT_TICKS_SQL, ["stock", "recency"]),
    (h.recent_trend, h.RECENT_TREND_SQL, ["stock"]),
    (h.bollinger_bands, h.BOLLINGER_BANDS_SQL, ["stock"]),
    (h.band_overlay, h.BAND_OVERLAY_SQL, ["seq", "stock"]),
    (h.band_breakout_ticks, h.BAND_BREAKOUT_TICKS_SQL, ["seq"]),
    (h.ridge_fit, h.RIDGE_FIT_SQL, ["stock"]),
    (h.price_forecast, h.PRICE_FORECAST_SQL, ["stock"]),
    (h.forecast_steps, h.FORECAST_STEPS_SQL, ["stock", "step"]),
    (h.forecast_backtest, h.FORECAST_BACKTEST_SQL, ["stock", "step"]),
    (h.bucket_prices, h.BUCKET_PRICES_SQL, ["bucket", "stock"]),
    (h.complete_buckets, h.COMPLETE_BUCKETS_SQL, ["bucket"]),
    (h.aligned_pairs, h.ALIGNED_PAIRS_SQL, ["stock_a", "stock_b", "bucket"]),
    (h.correlation_pairs, h.CORRELATION_PAIRS_SQL, ["stock_a", "stock_b"]),
    (h.correlation_status, h.CORRELATION_STATUS_SQL, []),
    (h.sector_correlation, h.SECTOR_CORRELATION_SQL, ["sector", "stock_a", "stock_b"]),
    (h.dashboard_overview, h.DASHBOARD_OVERVIEW_SQL, ["stock"]),
    (h.dashboard_kpis, h.DASHBOARD_KPIS_SQL, []),
    (h.alerts_feed, h.ALERTS_FEED_SQL, ["stock", "alert_type"]),
    (h.top_movers, h.TOP_MOVERS_SQL, ["rank"]),
    (h.top_movers_abs, h.TOP_MOVERS_ABS_SQL, ["rank"]),
    (h.prediction_panel, h.PREDICTION_PANEL_SQL, ["stock"]),
    (h.sector_summary, h.SECTOR_SUMMARY_SQL, ["sector"]),
    (h.symbol_history, h.SYMBOL_HISTORY_SQL, ["stock", "tick_index"]),
    (h.end_of_day_snapshot, h.END_OF_DAY_SNAPSHOT_SQL, ["day", "stock"]),
    (h.snapshot_history, h.SNAPSHOT_HISTORY_SQL, ["hour_end", "stock"]),
    (h.band_width_history, h.BAND_WIDTH_HISTORY_SQL, ["day", "stock"]),
    (h.correlation_rolling, h.CORRELATION_ROLLING_SQL, ["day", "stock_a", "stock_b"]),
    (h.daily_trend, h.DAILY_TREND_SQL, ["day", "stock"]),
    (h.anomaly_replay, h.ANOMALY_REPLAY_SQL, ["seq"]),
    (h.anomaly_episodes, h.ANOMALY_EPISODES_SQL, ["stock", "first_seq"]),
    (h.forecast_track_record, h.FORECAST_TRACK_RECORD_SQL, ["day", "stock"]),
    (h.listed_correlation_daily, h.LISTED_CORRELATION_DAILY_SQL, ["stock_a", "stock_b"]),
]


def test_price_matrix_holds_every_listed_symbol(spark):
    d = tables_dir("sf0.001")
    rows = h.aligned_price_matrix(spark, d).toPandas().set_index("bucket")
    means = run_sql(d, correlation.bucket_prices_sql(h.LISTED_TICKS_SQL, h.DAY_SECONDS)).pivot(index="bucket", columns="stock", values="mean_price")
    expected = means.dropna()
    assert len(rows) == len(expected) and len(rows.columns) == 48
    assert abs(rows.loc[expected.index, expected.columns] - expected).max().max() < 1e-9 if len(expected) else True


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql,keys", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, name, job, sql, keys):
    d = tables_dir(name)
    assert_matches_sql(job(spark, d), d, sql, keys)
