"""Incremental per-symbol statistics: merge each new batch of archived ticks
into a stored state table instead of rereading the whole history.

The state holds mergeable, unrounded moments per symbol: tick count, the
mean and sum of squared deviations (merged with Chan's pairwise formula, as
Spark merges its own partial aggregates), extremes, the latest tick in tick
order, and the price sum in integer units of 0.0001 that makes the rounded
mean exact. A merge aggregates the batch by symbol (one shuffle of partial
aggregates), full-outer-joins it with the state by symbol (update existing
rows, insert new ones) and writes a new state version.

Each version folder holds the state and the list of batch ids applied so far,
and is published by a ``_COMPLETE`` marker written last. One writer merges at
a time; readers may read concurrently. A batch id already
in the newest version's list is skipped, so a retried merge counts once, and
a merge that dies half-way leaves no marker and is ignored.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickscope.functions.rounding import r4
from tickscope.functions.validity import TICK_ORDER, valid_tick
from tickscope.operators.running import RUNNING_COLUMNS
from tickscope.session import COMPLETE_MARKER, path_exists, touch

STATE_SCHEMA = (
    "stock string, n bigint, mean double, m2 double, lo double, hi double, "
    "last struct<timestamp: double, seq: bigint, price: double>, units decimal(38,0), inexact bigint"
)
_UNIT_LIMIT = float(2**53)


def batch_moments(ticks: DataFrame) -> DataFrame:
    """Per-symbol mergeable moments of one batch of valid ticks."""
    scaled = F.col("price") * 10000.0
    units = F.round(scaled)
    exact = (F.abs(units) < _UNIT_LIMIT) & (F.abs(scaled - units) <= 1e-6)
    return ticks.where(valid_tick()).groupBy("stock").agg(
        F.count(F.lit(1)).alias("n"),
        F.avg("price").alias("mean"),
        (F.var_pop("price") * F.count(F.lit(1))).alias("m2"),
        F.min("price").alias("lo"),
        F.max("price").alias("hi"),
        F.max(F.struct(*TICK_ORDER, "price")).alias("last"),
        F.sum(F.when(exact, units.cast("decimal(18,0)"))).cast("decimal(38,0)").alias("units"),
        F.count_if(~exact).alias("inexact"),
    )


def merge_moments(state: DataFrame, batch: DataFrame) -> DataFrame:
    """Combine two moment tables by symbol: update shared symbols, keep the rest."""
    a = state.alias("a")
    b = batch.alias("b")
    j = a.join(b, F.col("a.stock") == F.col("b.stock"), "full_outer")
    na, nb = F.coalesce(F.col("a.n"), F.lit(0)), F.coalesce(F.col("b.n"), F.lit(0))
    n = na + nb
    ma, mb = F.coalesce(F.col("a.mean"), F.lit(0.0)), F.coalesce(F.col("b.mean"), F.lit(0.0))
    delta = mb - ma
    mean = F.when(nb == 0, ma).when(na == 0, mb).otherwise(ma + delta * nb / n)
    m2 = (
        F.coalesce(F.col("a.m2"), F.lit(0.0))
        + F.coalesce(F.col("b.m2"), F.lit(0.0))
        + F.when((na > 0) & (nb > 0), delta * delta * na * nb / n).otherwise(F.lit(0.0))
    )
    units = F.when(F.col("a.stock").isNull(), F.col("b.units")).when(F.col("b.stock").isNull(), F.col("a.units")).otherwise(
        F.col("a.units") + F.col("b.units")
    )
    return j.select(
        F.coalesce(F.col("a.stock"), F.col("b.stock")).alias("stock"),
        n.cast("bigint").alias("n"),
        mean.alias("mean"),
        m2.alias("m2"),
        F.least(F.col("a.lo"), F.col("b.lo")).alias("lo"),
        F.greatest(F.col("a.hi"), F.col("b.hi")).alias("hi"),
        F.greatest(F.col("a.last"), F.col("b.last")).alias("last"),
        units.cast("decimal(38,0)").alias("units"),
        (F.coalesce(F.col("a.inexact"), F.lit(0)) + F.coalesce(F.col("b.inexact"), F.lit(0))).cast("bigint").alias("inexact"),
    )


def stats_from_state(state: DataFrame) -> DataFrame:
    """The running statistics (rounded as the live snapshot rounds them)."""
    exact = (F.col("inexact") == 0) & F.col("units").isNotNull()
    exact_mean = F.expr(
        "sign(units) * ((abs(CAST(units AS DECIMAL(38,0))) * 2 + n) div (n * 2)) / 10000.0"
    )
    vol = F.when(F.col("n") > 1, F.sqrt(F.col("m2") / (F.col("n") - 1))).otherwise(F.lit(0.0))
    return state.select(
        "stock",
        F.when(exact, exact_mean).otherwise(r4("mean")).alias("avg_price"),
        r4("hi").alias("max_price"),
        r4("lo").alias("min_price"),
        F.col("n").alias("total_ticks"),
        r4(vol).alias("volatility"),
        r4("last.price").alias("current_price"),
    ).select(*RUNNING_COLUMNS)


class StatsTable:
    """A stored per-symbol statistics table under ``root``, one folder per version."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def _versions(self) -> list[int]:
        jvm = self.spark.sparkContext._jvm
        base = jvm.org.apache.hadoop.fs.Path(self.root)
        fs = base.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
        if not fs.exists(base):
            return []
        found = []
        for s in fs.listStatus(base):
            name = s.getPath().getName()
            if s.isDirectory() and name.startswith("v=") and path_exists(self.spark, f"{self.root}/{name}/{COMPLETE_MARKER}"):
                found.append((int(name[2:].split("-")[0]), name))
        return [v for v, _ in sorted(found)]

    def _path(self, version: int) -> str:
        """Folder of the complete ``version``."""
        jvm = self.spark.sparkContext._jvm
        base = jvm.org.apache.hadoop.fs.Path(self.root)
        fs = base.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
        prefix = f"v={version:010d}-"
        names = sorted(
            s.getPath().getName() for s in fs.listStatus(base) if s.getPath().getName().startswith(prefix)
            and path_exists(self.spark, f"{self.root}/{s.getPath().getName()}/{COMPLETE_MARKER}")
        )
        return f"{self.root}/{names[-1]}"

    def state(self) -> DataFrame:
        versions = self._versions()
        if not versions:
            return self.spark.createDataFrame([], STATE_SCHEMA)
        return self.spark.read.schema(STATE_SCHEMA).parquet(f"{self._path(versions[-1])}/state")

    def applied(self) -> list[str]:
        versions = self._versions()
        if not versions:
            return []
        return [r["batch_id"] for r in self.spark.read.parquet(f"{self._path(versions[-1])}/applied").collect()]

    def merge(self, batch: DataFrame, batch_id: str) -> bool:
        """Merge one batch of ticks; returns False when the batch was already applied."""
        applied = self.applied()
        if batch_id in applied:
            return False
        versions = self._versions()
        # A fresh folder per attempt: a merge that died half-way leaves an
        # unmarked folder that is never read.
        target = f"{self.root}/v={(versions[-1] + 1) if versions else 0:010d}-{uuid.uuid4().hex[:8]}"
        merge_moments(self.state(), batch_moments(batch)).write.parquet(f"{target}/state")
        self.spark.createDataFrame([(b,) for b in [*applied, batch_id]], "batch_id string").write.parquet(f"{target}/applied")
        touch(self.spark, f"{target}/{COMPLETE_MARKER}")
        return True

    def stats(self) -> DataFrame:
        return stats_from_state(self.state())
