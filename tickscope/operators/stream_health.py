"""Health of the recorded stream: gaps, invalid records and delays of every
topic partition."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickscope.sources import messages

PARTITION = ["topic", "partition"]
DELAY_PERCENTS = (50, 95)


def _delay_percentiles(delays: DataFrame) -> DataFrame:
    """Exact nearest-rank percentiles of ``delay`` per topic partition.

    Counts per millisecond of delay tell in which millisecond each percentile
    lies; only the delays of that millisecond are then sorted, so no task sorts
    a whole partition of the stream.
    """
    timed = delays.withColumn("ms", F.floor(F.col("delay") * 1000))
    whole = Window.partitionBy(*PARTITION)
    counts = (
        timed.groupBy(*PARTITION, "ms")
        .agg(F.count(F.lit(1)).alias("n"))
        .withColumn("upto", F.sum("n").over(whole.orderBy("ms")))
        .withColumn("total", F.sum("n").over(whole))
        .withColumn("percent", F.explode(F.array(*map(F.lit, DELAY_PERCENTS))))
        # Whole-number arithmetic: the rank is exact at every size.
        .withColumn("rank", F.expr("(total * percent + 99) div 100 - (upto - n)"))
        .where("rank between 1 and n")
    )
    distinct = timed.groupBy(*PARTITION, "ms", "delay").agg(F.count(F.lit(1)).alias("copies"))
    within = Window.partitionBy(*PARTITION, "ms", "percent").orderBy("delay")
    reached = (
        distinct.join(counts.select(*PARTITION, "ms", "percent", "rank"), [*PARTITION, "ms"])
        .withColumn("reached", F.sum("copies").over(within))
        .where("reached >= rank")
    )
    return reached.groupBy(*PARTITION).agg(
        *[F.min(F.when(F.col("percent") == p, F.col("delay"))).alias(f"delay_p{p}") for p in DELAY_PERCENTS]
    )


def stream_health(records: DataFrame) -> DataFrame:
    """Per topic partition: records, first and last offset, offsets missing in
    between, invalid records, the delay of valid ticks behind their own time in
    seconds (null without any), and the latest broker timestamp."""
    decoded = messages.decode(records.withColumnRenamed("timestamp", "seen"), keep=(*PARTITION, "offset", "seen"))
    totals = decoded.groupBy(*PARTITION).agg(
        F.count(F.lit(1)).alias("records"),
        F.min("offset").alias("first_offset"),
        F.max("offset").alias("last_offset"),
        F.count_if(~F.col("valid")).alias("invalid"),
        F.max("seen").alias("last_seen"),
    )
    delay = F.unix_micros("seen") / 1e6 - F.col("timestamp")
    percentiles = _delay_percentiles(decoded.where("valid").select(*PARTITION, delay.alias("delay")))
    return totals.join(percentiles, PARTITION, "left").select(
        *PARTITION, "records", "first_offset", "last_offset",
        (F.col("last_offset") - F.col("first_offset") + 1 - F.col("records")).alias("missing_offsets"),
        "invalid", "delay_p50", "delay_p95", "last_seen",
    )
