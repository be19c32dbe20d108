"""Archived CSV history: raw lines to typed ticks, with bad lines quarantined.

A history file starts with the header ``stock,price,timestamp`` followed by
data lines. Files may carry a byte-order mark, Windows line ends, repeated
headers, empty lines and malformed lines. Each line is handled on its own,
so the parse is a projection that runs in parallel over any number of files:

* a trailing carriage return and a leading byte-order mark are removed;
* empty lines and header lines are skipped;
* the rest are split as CSV with double-quote quoting (``""`` inside a
  quoted field is a literal quote); a line is good when it has exactly 3
  fields, a non-empty symbol, and a finite decimal price and timestamp
  (exponent form allowed, spaces around numbers ignored);
* every other line is quarantined with the first reason that applies.

The symbol keeps its text exactly as written, spaces included.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickscope.functions.stages import parse_once
from tickscope.functions.validity import is_finite

HEADER = "stock,price,timestamp"
BOM = "\ufeff"
# A decimal number, optionally signed, with an optional exponent.
DECIMAL_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"
# A double-quoted CSV field, with doubled quotes inside; a quote opens a field
# only at its start, and one that is never closed runs to the end of the line.
QUOTED_FIELD_PATTERN = r'(^|,)"[^"]*(?:""[^"]*)*"'
UNCLOSED_FIELD_PATTERN = r'(?s)(^|,)".*$'
FIELD_SCHEMA = "f0 string, f1 string, f2 string"
CSV_OPTIONS = {"quote": '"', "escape": '"', "mode": "PERMISSIVE"}

TICK_COLUMNS = ["file", "line_no", "stock", "price", "timestamp"]
BAD_LINE_COLUMNS = ["file", "line_no", "line", "reason"]


def _clean_text(line: str = "line") -> Column:
    no_cr = F.regexp_replace(F.col(line), "\r$", "")
    return F.when(no_cr.startswith(BOM), F.substring(no_cr, 2, 1 << 30)).otherwise(no_cr)


def _number(field: Column) -> Column:
    t = F.trim(field)
    return F.when(t.rlike(DECIMAL_PATTERN), t.try_cast("double"))


def parse_lines(lines: DataFrame) -> DataFrame:
    """Classify every line: adds ``kind`` (skip, good or bad), the parsed
    fields, and ``reason`` for bad lines.

    Each intermediate (clean text, CSV fields, field count, numbers) is its
    own projected column, so the regular expressions and casts run once per
    line instead of once per rule that reads them.
    """
    text = _clean_text()
    unquoted = F.regexp_replace(F.regexp_replace("_text", QUOTED_FIELD_PATTERN, "$1"), UNCLOSED_FIELD_PATTERN, "$1")
    parsed = (
        lines.withColumn("_text", text)
        .withColumn("_fields", F.from_csv(F.col("_text"), FIELD_SCHEMA, CSV_OPTIONS))
        .withColumn("_unquoted", unquoted)
        .withColumn("_n", F.length("_unquoted") - F.length(F.regexp_replace("_unquoted", ",", "")) + 1)
        .withColumn("_stock", F.col("_fields.f0"))
        .withColumn("_price", _number(F.col("_fields.f1")))
        .withColumn("_ts", _number(F.col("_fields.f2")))
    )
    reason = (
        F.when(F.col("_n") != 3, F.lit("field_count"))
        .when(F.col("_stock").isNull() | (F.col("_stock") == ""), F.lit("empty_stock"))
        .when(~is_finite("_price"), F.lit("bad_price"))
        .when(~is_finite("_ts"), F.lit("bad_timestamp"))
    )
    skip = (F.col("_text") == "") | (F.col("_text") == HEADER)
    classified = parsed.withColumn("_reason", F.when(~skip, reason)).select(
        "file", "line_no", "line",
        F.when(skip, F.lit("skip")).when(F.col("_reason").isNull(), F.lit("good")).otherwise(F.lit("bad")).alias("kind"),
        F.col("_stock").alias("stock"), F.col("_price").alias("price"), F.col("_ts").alias("timestamp"),
        F.col("_reason").alias("reason"),
    )
    return parse_once(classified, ["file", "line_no", "line"], ["kind", "stock", "price", "timestamp", "reason"])


def good_ticks(lines: DataFrame) -> DataFrame:
    """Typed ticks from the good lines: file, line_no, stock, price, timestamp."""
    return parse_lines(lines).where(F.col("kind") == "good").select(*TICK_COLUMNS)


def bad_lines(lines: DataFrame) -> DataFrame:
    """Quarantined lines with their original text and the first failing rule."""
    return parse_lines(lines).where(F.col("kind") == "bad").select(*BAD_LINE_COLUMNS)
