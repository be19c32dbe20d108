"""Jobs over the archive without misquoted prices: ``(spark, tables_dir) -> DataFrame``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickscope.operators import market_index as index
from tickscope.operators import misquotes, quality
from tickscope.plans.history import CLEAN_TICKS_SQL
from tickscope.session import run_folder
from tickscope.sources.tables import instruments, valid_ticks

JUDGED_SCHEMA = "seq bigint, stock string, timestamp double, price double, typical_price double, kind string, misquoted boolean"
PRICE_MISQUOTES_SQL = f"SELECT * FROM ({misquotes.judge_prices_sql(CLEAN_TICKS_SQL)}) WHERE kind IS NOT NULL"
FAIR_TICKS_SQL = f"SELECT seq, stock, price, timestamp FROM ({misquotes.judge_prices_sql(CLEAN_TICKS_SQL)}) WHERE kind IS NULL"
MARKET_INDEX_SQL = index.market_index_sql(FAIR_TICKS_SQL)


def write_judged(ticks: DataFrame, output: str) -> None:
    """Write the cleaned ticks as a new table in two parts, fair and misquoted."""
    judged = misquotes.judge_prices(quality.clean_ticks(ticks))
    judged.withColumn("misquoted", F.col("kind").isNotNull()).write.partitionBy("misquoted").parquet(output)


def fair_ticks(spark: SparkSession, folder: str) -> DataFrame:
    """The history without misquoted ticks."""
    return spark.read.schema(JUDGED_SCHEMA).parquet(folder).where("NOT misquoted").select("seq", "stock", "price", "timestamp")


def price_misquotes(spark: SparkSession, tables_dir: str, output: str | None = None) -> DataFrame:
    """Set ticks with impossible prices aside; return them."""
    target = output or run_folder(spark, "judged-ticks")
    write_judged(valid_ticks(spark, tables_dir), target)
    return spark.read.schema(JUDGED_SCHEMA).parquet(target).where("misquoted").drop("misquoted")


def market_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly index of the market and each sector over fair prices."""
    folder = run_folder(spark, "judged-ticks")
    write_judged(valid_ticks(spark, tables_dir), folder)
    return index.market_index(fair_ticks(spark, folder), instruments(spark, tables_dir))
