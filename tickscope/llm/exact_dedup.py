"""Exact deduplication with a separate way for texts that occur very often.

Misra-Gries summaries, one for each task, find every text that holds more than
a fixed share of all rows. Their exact counts and winners are a table of bounded
size, which is broadcast, so their rows are resolved where they are read. All
other texts have few copies and meet in an ordinary shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickscope.llm.tables import stored

FREQUENT = 1000  # texts with more than 1 / FREQUENT of all rows are always found


def _summary(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    """Misra-Gries counters of the first column; lower bounds of the counts."""
    values, counts = pa.array([], pa.string()), np.zeros(0, np.int64)
    for batch in batches:
        found = pc.value_counts(batch.column(0))
        values = pa.concat_arrays([values, found.field("values").cast(pa.string())])
        table = pa.table({"value": values, "n": np.append(counts, found.field("counts"))}).group_by("value").aggregate([("n", "sum")])
        counts = table["n_sum"].to_numpy()
        if len(counts) > size:
            counts = counts - np.partition(counts, -size - 1)[-size - 1]
        values = table["value"].combine_chunks().filter(pa.array(counts > 0))
        counts = counts[counts > 0]
    yield pa.RecordBatch.from_arrays([values, pa.array(counts)], ["digest", "n"])


def exact_duplicates(documents: DataFrame, frequent: int = FREQUENT) -> DataFrame:
    """Per row of ``documents``: ``doc_id``, ``keep_id``, ``group_size``, ``kept``
    and ``text_sha256``.

    Texts are equal when they agree without the characters space and U+0009 to
    U+000D; null is the empty text. Of equal texts the one with most characters
    stays, then the smallest doc_id. A row that occurs twice is kept twice.
    Other columns are ignored.
    """
    text = F.coalesce("text", F.lit(""))
    rows = stored(
        documents.select("doc_id", F.sha2(F.regexp_replace(text, r"[\x20\x09-\x0D]+", ""), 256).alias("digest"), F.length(text).alias("length")),
        "text-digests",
    )
    best = F.min(F.struct((-F.col("length")).alias("shorter"), "doc_id")).alias("best")
    counters = rows.select("digest").mapInArrow(lambda batches: _summary(batches, frequent), "digest string, n long")
    candidates = counters.groupBy("digest").agg(F.sum("n").alias("n")).orderBy(F.desc("n")).limit(frequent).select("digest")
    winners = rows.join(F.broadcast(candidates), "digest", "left_semi").groupBy("digest").agg(best, F.count("*").alias("group_size"))
    winners = stored(winners.where("group_size > 1"), "frequent-texts")  # at most `frequent` rows
    often = rows.join(F.broadcast(winners), "digest")
    group = Window.partitionBy("digest")
    rare = rows.join(F.broadcast(winners), "digest", "left_anti").select(
        "*", F.min(F.struct((-F.col("length")).alias("shorter"), "doc_id")).over(group).alias("best"), F.count("*").over(group).alias("group_size")
    )
    return often.unionByName(rare).select(
        "doc_id", F.col("best.doc_id").alias("keep_id"), "group_size",
        F.col("doc_id").eqNullSafe(F.col("best.doc_id")).alias("kept"), F.col("digest").alias("text_sha256"),
    )
