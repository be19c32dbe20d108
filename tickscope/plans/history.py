"""Jobs over the tick archive (``tick_log``), each a function of
``(spark, tables_dir)`` that returns a lazy DataFrame.

Every job reads the archive with an explicit schema and applies the validity
rule as a filter that the Parquet scan can push down; repeated rows count
each time and symbols are compared exactly as stored. Next to each job is its
SQL twin: the same result stated in plain SQL over the table of the same
name, used to test the job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickscope.functions.validity import VALID_TICK_SQL
from tickscope.operators import bands, correlation, dashboard, descriptive, forecast, ordering, quality, replay, running, trend
from tickscope.plans.incremental import incremental_report_sql
from tickscope.plans.report import batch_report_sql
from tickscope.sources.tables import instruments, tick_log, valid_ticks

DAY_SECONDS = 86400.0
VALID_TICK_LOG_SQL = f"SELECT seq, stock, price, timestamp FROM tick_log WHERE {VALID_TICK_SQL}"

# --- live statistics -------------------------------------------------------

RUNNING_STATS_SQL = running.running_stats_sql(VALID_TICK_LOG_SQL)
LIVE_SNAPSHOT_SQL = running.live_snapshot_sql(VALID_TICK_LOG_SQL)
ANOMALIES_SQL = f"SELECT stock, current_price, avg_price, volatility, z_score FROM ({LIVE_SNAPSHOT_SQL}) WHERE is_anomaly"


def running_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-symbol running statistics over the whole archive."""
    return running.running_stats(valid_ticks(spark, tables_dir))


def live_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The live dashboard snapshot computed in batch over the whole archive."""
    return running.live_snapshot(valid_ticks(spark, tables_dir))


def anomalies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Symbols whose current price is an outlier against their own history."""
    return running.anomalies(live_snapshot(spark, tables_dir))


# --- descriptive -----------------------------------------------------------

DESCRIPTIVE_STATS_SQL = descriptive.descriptive_stats_sql(VALID_TICK_LOG_SQL)
SESSION_SUMMARY_SQL = descriptive.session_summary_sql(VALID_TICK_LOG_SQL)
LATEST_PRICE_SQL = descriptive.latest_price_sql(VALID_TICK_LOG_SQL)
SYMBOL_COUNTS_SQL = descriptive.symbol_counts_sql(VALID_TICK_LOG_SQL)
REPORT_METADATA_SQL = descriptive.report_metadata_sql(VALID_TICK_LOG_SQL)
BATCH_REPORT_SQL = batch_report_sql(VALID_TICK_LOG_SQL)
INCREMENTAL_REPORT_SQL = incremental_report_sql(VALID_TICK_LOG_SQL)
DAILY_DESCRIPTIVE_SQL = descriptive.daily_descriptive_sql(VALID_TICK_LOG_SQL)


def descriptive_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Moments, extremes, percentiles, variation and range per symbol."""
    return descriptive.descriptive_stats(valid_ticks(spark, tables_dir))


def price_percentiles_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sketch-based quartiles and 95th percentile per symbol."""
    return descriptive.price_percentiles_approx(valid_ticks(spark, tables_dir))


def session_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tick count, price range and coefficient of variation per symbol."""
    return descriptive.session_summary(valid_ticks(spark, tables_dir))


def latest_price(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latest price of each symbol by tick time, with its time and arrival number."""
    return descriptive.latest_price(valid_ticks(spark, tables_dir))


def symbol_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid ticks per symbol and each symbol's share of all valid ticks."""
    return descriptive.symbol_counts(valid_ticks(spark, tables_dir))


def report_metadata(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number of valid ticks and the sorted list of symbols."""
    return descriptive.report_metadata(valid_ticks(spark, tables_dir))


def daily_descriptive(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per symbol and UTC day: count, mean, std, low, high, first and last price."""
    return descriptive.daily_descriptive(valid_ticks(spark, tables_dir))


# --- data quality ----------------------------------------------------------

TICK_VALIDITY_SQL = quality.TICK_VALIDITY_SQL
CLEAN_TICKS_SQL = quality.CLEAN_TICKS_SQL
DUPLICATE_TICKS_SQL = quality.DUPLICATE_TICKS_SQL
LATE_TICKS_SQL = quality.LATE_TICKS_SQL
UNKNOWN_SYMBOL_TICKS_SQL = quality.UNKNOWN_SYMBOL_TICKS_SQL
SYMBOL_ACTIVITY_SQL = quality.SYMBOL_ACTIVITY_SQL


def tick_validity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every archived row with the reason it is invalid, or ok."""
    return quality.tick_validity(tick_log(spark, tables_dir))


def duplicate_ticks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Extra copies of replayed rows, per symbol."""
    return quality.duplicate_ticks(tick_log(spark, tables_dir))


def late_ticks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ticks that arrived after a later-stamped tick of the same symbol."""
    return quality.late_ticks(valid_ticks(spark, tables_dir))


def unknown_symbol_ticks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid ticks whose symbol text is not a listed instrument."""
    return quality.unknown_symbol_ticks(valid_ticks(spark, tables_dir), instruments(spark, tables_dir))


def symbol_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every listed instrument with its tick count and first and last tick time."""
    return quality.symbol_activity(valid_ticks(spark, tables_dir), instruments(spark, tables_dir))


# --- ordering, bands and trend ---------------------------------------------

TICK_INDEX_SQL = ordering.tick_index_sql(VALID_TICK_LOG_SQL)
RECENT_TICKS_SQL = ordering.recent_ticks_sql(VALID_TICK_LOG_SQL)
RECENT_TREND_SQL = trend.recent_trend_sql(VALID_TICK_LOG_SQL)
BOLLINGER_BANDS_SQL = bands.bollinger_bands_sql(VALID_TICK_LOG_SQL)
BAND_OVERLAY_SQL = bands.band_overlay_sql(VALID_TICK_LOG_SQL)
BAND_BREAKOUT_TICKS_SQL = bands.band_breakout_ticks_sql(VALID_TICK_LOG_SQL)

# Symbols the single-symbol chart shows by default: the listed symbols whose
# text needs care (a non-ASCII letter and a dot), plus a plain one.
CHART_SYMBOLS = ("ÖRN", "QXK.B", "QXK")
SYMBOL_HISTORY_SQL = (
    f"SELECT * FROM ({TICK_INDEX_SQL}) WHERE stock IN ({', '.join(repr(s) for s in CHART_SYMBOLS)})"
)


def tick_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Zero-based position of every valid tick within its symbol."""
    return ordering.tick_index(valid_ticks(spark, tables_dir))


def symbol_history(spark: SparkSession, tables_dir: str, symbols: tuple[str, ...] = CHART_SYMBOLS) -> DataFrame:
    """Price series of chosen symbols in tick order with their tick index."""
    return ordering.symbol_history(valid_ticks(spark, tables_dir), list(symbols))


def recent_ticks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 latest ticks of every symbol."""
    return ordering.recent_ticks(valid_ticks(spark, tables_dir))


def recent_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Slope, label and percentage change over each symbol's last 20 ticks."""
    return trend.recent_trend(valid_ticks(spark, tables_dir))


def bollinger_bands(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whole-history Bollinger bands and breakout signal per symbol."""
    return bands.bollinger_bands(valid_ticks(spark, tables_dir))


def band_overlay(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every tick with its symbol's bands attached."""
    ticks = valid_ticks(spark, tables_dir)
    return bands.band_overlay(ticks, bands.bollinger_bands(ticks))


def band_breakout_ticks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Historical ticks outside their symbol's whole-history bands."""
    ticks = valid_ticks(spark, tables_dir)
    return bands.band_breakout_ticks(ticks, bands.bollinger_bands(ticks))


# --- forecast --------------------------------------------------------------

RIDGE_FIT_SQL = forecast.ridge_fit_sql(VALID_TICK_LOG_SQL)
PRICE_FORECAST_SQL = forecast.price_forecast_sql(VALID_TICK_LOG_SQL)
FORECAST_STEPS_SQL = forecast.forecast_steps_sql(VALID_TICK_LOG_SQL)
FORECAST_BACKTEST_SQL = forecast.forecast_backtest_sql(VALID_TICK_LOG_SQL)
FORECAST_TRACK_RECORD_SQL = forecast.forecast_track_record_sql(VALID_TICK_LOG_SQL)


def ridge_fit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ridge line of price on tick index per symbol, with fit quality."""
    return forecast.ridge_fit(valid_ticks(spark, tables_dir))


def price_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Next five prices per symbol with fit quality and model status."""
    return forecast.price_forecast(valid_ticks(spark, tables_dir))


def forecast_steps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five forecast steps of every trained symbol, one row per step."""
    return forecast.forecast_steps(price_forecast(spark, tables_dir))


def forecast_backtest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Forecast error on each symbol's last five ticks, fitted on the rest."""
    return forecast.forecast_backtest(valid_ticks(spark, tables_dir))


def forecast_track_record(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far every day's closing forecast was from the prices that followed."""
    return forecast.forecast_track_record(valid_ticks(spark, tables_dir))


# --- correlation -----------------------------------------------------------

BUCKET_PRICES_SQL = correlation.bucket_prices_sql(VALID_TICK_LOG_SQL)
COMPLETE_BUCKETS_SQL = correlation.complete_buckets_sql(VALID_TICK_LOG_SQL)
ALIGNED_PAIRS_SQL = correlation.aligned_pairs_sql(VALID_TICK_LOG_SQL)
CORRELATION_PAIRS_SQL = correlation.correlation_pairs_sql(VALID_TICK_LOG_SQL)
CORRELATION_STATUS_SQL = correlation.correlation_status_sql(VALID_TICK_LOG_SQL)
SECTOR_CORRELATION_SQL = correlation.sector_correlation_sql(VALID_TICK_LOG_SQL)
CORRELATION_ROLLING_SQL = correlation.rolling_correlation_sql(VALID_TICK_LOG_SQL)


def bucket_prices(spark: SparkSession, tables_dir: str, width: float = correlation.BUCKET_SECONDS) -> DataFrame:
    """Mean price of each symbol in each time bucket."""
    return correlation.bucket_prices(valid_ticks(spark, tables_dir), width)


def complete_buckets(spark: SparkSession, tables_dir: str, width: float = correlation.BUCKET_SECONDS) -> DataFrame:
    """Buckets in which every symbol ticked."""
    return correlation.complete_buckets(valid_ticks(spark, tables_dir), width)


def aligned_price_matrix(spark: SparkSession, tables_dir: str, width: float = DAY_SECONDS) -> DataFrame:
    """Daily mean prices of all listed instruments side by side, one column each."""
    listed = [row.symbol for row in instruments(spark, tables_dir).select("symbol").orderBy("symbol").toLocalIterator()]
    return correlation.aligned_price_matrix(valid_ticks(spark, tables_dir), listed, width)


def aligned_pairs(spark: SparkSession, tables_dir: str, width: float = correlation.BUCKET_SECONDS) -> DataFrame:
    """Bucket means of every symbol pair side by side over complete buckets."""
    return correlation.aligned_pairs(valid_ticks(spark, tables_dir), width)


def correlation_pairs(spark: SparkSession, tables_dir: str, width: float = correlation.BUCKET_SECONDS) -> DataFrame:
    """Labelled pairwise correlation of bucket-mean prices."""
    return correlation.correlation_pairs(valid_ticks(spark, tables_dir), width)


def correlation_status(spark: SparkSession, tables_dir: str, width: float = correlation.BUCKET_SECONDS) -> DataFrame:
    """Whether correlation could be computed, and from how many buckets."""
    return correlation.correlation_status(valid_ticks(spark, tables_dir), width)


def sector_correlation(spark: SparkSession, tables_dir: str, width: float = 3600.0) -> DataFrame:
    """Correlation of listed symbols within each sector."""
    return correlation.sector_correlation(valid_ticks(spark, tables_dir), instruments(spark, tables_dir), width)


def correlation_rolling(spark: SparkSession, tables_dir: str, days: int = 7) -> DataFrame:
    """Correlation of hourly mean prices over a trailing window of days."""
    return correlation.rolling_correlation(valid_ticks(spark, tables_dir), days)


# --- dashboard -------------------------------------------------------------

DASHBOARD_OVERVIEW_SQL = dashboard.overview_sql(LIVE_SNAPSHOT_SQL, BOLLINGER_BANDS_SQL, PRICE_FORECAST_SQL, RECENT_TREND_SQL)
DASHBOARD_KPIS_SQL = dashboard.kpis_sql(LIVE_SNAPSHOT_SQL)
ALERTS_FEED_SQL = dashboard.alerts_sql(LIVE_SNAPSHOT_SQL, BOLLINGER_BANDS_SQL)
TOP_MOVERS_SQL = dashboard.top_movers_sql(DASHBOARD_OVERVIEW_SQL)
TOP_MOVERS_ABS_SQL = dashboard.top_movers_sql(DASHBOARD_OVERVIEW_SQL, absolute=True)
PREDICTION_PANEL_SQL = dashboard.prediction_panel_sql(BOLLINGER_BANDS_SQL, PRICE_FORECAST_SQL)
SECTOR_SUMMARY_SQL = dashboard.sector_summary_sql(LIVE_SNAPSHOT_SQL)


def _snapshot_with_bands(ticks: DataFrame) -> DataFrame:
    """Live snapshot rows that also carry the bands, from one aggregate."""
    return bands.add_bands(running.live_snapshot(ticks))


def dashboard_overview(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One card per symbol: live snapshot with bands, forecast and trend."""
    ticks = valid_ticks(spark, tables_dir)
    return dashboard.overview(_snapshot_with_bands(ticks), None, forecast.price_forecast(ticks), trend.recent_trend(ticks))


def dashboard_kpis(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Total ticks, active symbols and anomalous symbols."""
    return dashboard.kpis(live_snapshot(spark, tables_dir))


def alerts_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Session highs and lows, anomalies and band breakouts."""
    return dashboard.alerts(_snapshot_with_bands(valid_ticks(spark, tables_dir)))


def top_movers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The three symbols with the largest momentum."""
    return dashboard.top_movers(dashboard_overview(spark, tables_dir))


def top_movers_abs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The three symbols moving most in either direction."""
    return dashboard.top_movers(dashboard_overview(spark, tables_dir), absolute=True)


def prediction_panel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current price beside the predicted next price and its fit quality."""
    ticks = valid_ticks(spark, tables_dir)
    return dashboard.prediction_panel(bands.bollinger_bands(ticks), forecast.price_forecast(ticks))


def sector_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Live snapshot rolled up by instrument sector."""
    return dashboard.sector_summary(live_snapshot(spark, tables_dir), instruments(spark, tables_dir))


# --- history replay --------------------------------------------------------

END_OF_DAY_SNAPSHOT_SQL = replay.end_of_day_snapshot_sql(VALID_TICK_LOG_SQL)
DAILY_TREND_SQL = replay.daily_trend_sql(VALID_TICK_LOG_SQL)
ANOMALY_REPLAY_SQL = replay.anomaly_replay_sql(VALID_TICK_LOG_SQL)
ANOMALY_EPISODES_SQL = replay.anomaly_episodes_sql(VALID_TICK_LOG_SQL)
SNAPSHOT_HISTORY_SQL = replay.snapshot_history_sql(VALID_TICK_LOG_SQL)
BAND_WIDTH_HISTORY_SQL = replay.band_width_history_sql(VALID_TICK_LOG_SQL)


def end_of_day_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The live snapshot as it stood at the end of every UTC day."""
    return replay.end_of_day_snapshot(valid_ticks(spark, tables_dir))


def snapshot_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The live snapshot as it stood at the end of every hour with ticks."""
    return replay.snapshot_history(valid_ticks(spark, tables_dir))


def band_width_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bollinger bands as of every day's end and the change of their width."""
    return replay.band_width_history(valid_ticks(spark, tables_dir))


def daily_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20-tick recent trend of each symbol as of the end of each day it ticked."""
    return replay.daily_trend(valid_ticks(spark, tables_dir))


def anomaly_replay(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every tick the live snapshot would have flagged as anomalous on arrival."""
    return replay.anomaly_replay(valid_ticks(spark, tables_dir))


def anomaly_episodes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Excursions of the price that the live snapshot flagged, one row each."""
    return replay.anomaly_episodes(valid_ticks(spark, tables_dir))


# --- correlation of listed instruments -------------------------------------

LISTED_TICKS_SQL = f"{VALID_TICK_LOG_SQL} AND stock IN (SELECT symbol FROM instruments)"
LISTED_CORRELATION_DAILY_SQL = correlation.correlation_pairs_sql(LISTED_TICKS_SQL, DAY_SECONDS)


def listed_correlation_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Correlation of daily mean prices between all listed instruments.

    Case, spacing and junk variants of symbols are left out (they would never
    tick in every bucket and would empty the section). Daily buckets keep the
    section computed even for thinly traded listings, whose hours are often
    empty.
    """
    listed = instruments(spark, tables_dir).select(F.col("symbol").alias("stock"))
    ticks = valid_ticks(spark, tables_dir).join(listed, "stock", "left_semi")
    return correlation.correlation_pairs(ticks, DAY_SECONDS)
