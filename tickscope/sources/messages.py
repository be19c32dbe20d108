"""Tick stream records: decoding, validation reasons, replays and encoding.

A record's value is UTF-8 JSON such as ``{"stock": "ABC", "price": 12.34,
"timestamp": 1772409603.18}``. Decoding uses ``from_json`` with a fixed schema:
the symbol is read as a variant so that a JSON string and a JSON number are
both accepted (a number gives its text) while objects, arrays and booleans
are rejected; price and timestamp must be JSON numbers, and ``NaN`` and
``Infinity`` literals parse as non-finite numbers. Single-quoted pseudo-JSON
is rejected, and bytes that are not valid UTF-8 decode to nothing.

Everything is built-in expressions, evaluated per row inside whole-stage
code generation, for batch tables and streams alike.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickscope.functions.rounding import round_half_up
from tickscope.functions.stages import parse_once
from tickscope.functions.validity import is_finite, valid_tick

DECODE_FIELDS = "stock: variant, price: double, timestamp: double"
JSON_OPTIONS = {"allowSingleQuotes": "false"}

QUARANTINE_COLUMNS = ["partition", "offset", "ingested_at", "value", "reason"]


def _number(field: str) -> Column:
    """A parsed number; the parser also reads quoted "NaN" and "Infinity", which are text."""
    value = F.col(f"_parsed.{field}")
    quoted = F.col("_text").rlike(rf'"{field}"\s*:\s*"')
    return F.when(F.col("_utf8") & ~(~is_finite(value) & quoted), value)


def _staged_decode(records: DataFrame, keep: tuple[str, ...]) -> DataFrame:
    """Decoded stock, price and timestamp next to ``keep``, with the UTF-8
    text and the parsed struct each computed once per record."""
    staged = (
        records.select(*keep, F.col("value").cast("string").alias("_text"))
        .withColumn("_utf8", F.is_valid_utf8("_text"))
        # As the only element of an array, a value with anything after it fails to parse.
        .withColumn("_values", F.from_json(F.concat(F.lit("["), "_text", F.lit("]")), f"array<struct<{DECODE_FIELDS}>>", JSON_OPTIONS))
        .withColumn("_parsed", F.when(F.size("_values") == 1, F.get("_values", F.lit(0))))
        .withColumn("_stock_type", F.schema_of_variant(F.col("_parsed.stock")))
    )
    number = F.col("_stock_type").rlike("^(BIGINT|INT|SMALLINT|TINYINT|DECIMAL|DOUBLE|FLOAT)")
    # The parsers forget how a number was written.
    written = F.nullif(F.regexp_extract("_text", r'"stock"\s*:\s*(-?[0-9][0-9.eE+-]*)', 1), F.lit(""))
    stock = F.when(F.col("_stock_type") == "STRING", F.col("_parsed.stock").cast("string")).when(
        number, F.coalesce(written, F.col("_parsed.stock").cast("string"))
    )
    return staged.select(
        *keep,
        "_text",
        F.when(F.col("_utf8"), stock).alias("stock"),
        _number("price").alias("price"),
        _number("timestamp").alias("timestamp"),
        (F.col("_utf8") & F.col("_parsed").isNotNull()).alias("_object"),
    )


def decode(records: DataFrame, keep: tuple[str, ...] = ("partition", "offset")) -> DataFrame:
    """One row per record: ``keep`` columns, decoded fields and ``valid``."""
    decoded = _staged_decode(records, keep).withColumn("valid", valid_tick())
    return parse_once(decoded, list(keep), ["stock", "price", "timestamp", "valid"])


def invalid_reason() -> Column:
    """The first reason a decoded record is not a valid tick, or null."""
    return (
        F.when(valid_tick(), F.lit(None).cast("string"))
        .when(~F.coalesce("_object", F.lit(False)), F.lit("not_json"))
        .when(F.col("stock").isNull(), F.lit("missing_stock"))
        .when(F.col("price").isNull(), F.lit("missing_price"))
        .when(F.col("timestamp").isNull(), F.lit("missing_timestamp"))
        .otherwise(F.lit("bad_number"))
    )


def quarantine(records: DataFrame) -> DataFrame:
    """Records that do not decode into a valid tick, with raw bytes and reason."""
    keep = ("partition", "offset", "ingested_at", "value")
    renamed = records.withColumnRenamed("timestamp", "ingested_at")
    decoded = _staged_decode(renamed, keep).withColumn("reason", invalid_reason())
    return parse_once(decoded, list(keep), ["reason"]).where(F.col("reason").isNotNull()).select(*QUARANTINE_COLUMNS)


def replays(records: DataFrame) -> DataFrame:
    """Values whose exact bytes were sent more than once: copies, where the
    first copy appeared, and when the copies were first and last seen."""
    first = F.min_by(F.struct("partition", "offset"), F.struct("timestamp", "partition", "offset"))
    return (
        records.where(F.col("value").isNotNull())
        .groupBy("value")
        .agg(
            F.count(F.lit(1)).alias("copies"),
            first.alias("first"),
            F.min("timestamp").alias("first_seen"),
            F.max("timestamp").alias("last_seen"),
        )
        .where(F.col("copies") >= 2)
        .select(
            "value", "copies", F.col("first.partition").alias("first_partition"),
            F.col("first.offset").alias("first_offset"), "first_seen", "last_seen",
        )
    )


def encode(ticks: DataFrame) -> DataFrame:
    """One stream message per valid tick: ``seq`` and the UTF-8 JSON ``value``
    with the price rounded to 2 decimals (halves up) and no message key."""
    body = F.to_json(
        F.struct(
            F.col("stock").alias("stock"),
            round_half_up("price", 2).alias("price"),
            F.col("timestamp").alias("timestamp"),
        )
    )
    return ticks.where(valid_tick()).select("seq", F.encode(body, "UTF-8").alias("value"))


def publish_to_folder(messages: DataFrame, folder: str) -> None:
    """Write message values as text lines, one JSON object per line, into a
    folder a file-stream reader or a topic loader can pick up."""
    messages.select(F.col("value").cast("string").alias("value")).write.mode("append").text(folder)


def publish_to_topic(messages: DataFrame, servers: str, topic: str) -> None:
    """Publish message values to a Kafka topic (requires the Kafka connector)."""
    (
        messages.select("value")
        .write.format("kafka")
        .option("kafka.bootstrap.servers", servers)
        .option("topic", topic)
        .save()
    )


__all__ = [
    "decode",
    "encode",
    "invalid_reason",
    "publish_to_folder",
    "publish_to_topic",
    "quarantine",
    "replays",
]
