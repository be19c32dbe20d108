"""Text quality from a support-vector classifier over naive Bayes features.

A text's features are the character n-grams it contains, each scaled by the
log ratio of how common it is in good and in poor texts. A linear hinge-loss
model over them is fitted by dual coordinate descent.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickscope.llm import arrays
from tickscope.llm.calibration import fit_logistic, probability
from tickscope.llm.tables import stored

BUCKETS = 1 << 16
LENGTHS = (1, 2, 3)  # characters in an n-gram
SAMPLE_PER_LABEL = 2000  # most texts of each label that the linear model is fitted on
COST = 0.1
PASSES = 30
ROWS_AT_ONCE = 64


@dataclass(frozen=True)
class QualityModel:
    scale: np.ndarray  # log-count ratio of each bucket
    weights: np.ndarray  # of the linear model, over scaled features
    bias: float
    slope: float = 0.0
    intercept: float = 0.0

    def margins(self, text: pa.Array) -> np.ndarray:
        """Signed distance from the boundary; texts without n-grams give the bias."""
        out = np.zeros(len(text))
        both = np.stack([self.weights * self.scale, self.scale**2], axis=1).astype(np.float32)
        for rows, has in _grams(arrays.plain(text)):
            value, square = (has.astype(np.float32) @ both).T
            out[rows] = value / np.maximum(np.sqrt(square), 1e-9) + self.bias
        return out


def _grams(text: pa.Array) -> Iterator[tuple[slice, np.ndarray]]:
    """Which n-gram buckets each text has, as a 0/1 matrix for a few rows at a time."""
    at = 0
    for block in arrays.blocks(text):
        offsets, codes = arrays.spaced(block)
        grams, mixed = [], np.zeros(len(codes), np.uint32)
        for n in range(max(LENGTHS)):
            mixed = (mixed ^ np.roll(codes, -n)) * np.uint32(0x9E3779B1)
            mixed ^= mixed >> np.uint32(15)
            if n + 1 in LENGTHS:
                grams.append((mixed * np.uint32(0x85EBCA77)) >> np.uint32(16))
        for first in range(0, len(block), ROWS_AT_ONCE):
            last = min(first + ROWS_AT_ONCE, len(block))
            has = np.zeros((last - first, BUCKETS), np.uint8)
            base = np.repeat(np.arange(last - first) * BUCKETS, np.diff(offsets[first : last + 1]))
            inside = codes[offsets[first] : offsets[last]] > 0
            for gram in grams:
                has.ravel()[(base + gram[offsets[first] : offsets[last]])[inside]] = 1
            yield slice(at + first, at + last), has
        at += len(block)


def _fit_hinge(rows: list[np.ndarray], signs: np.ndarray, scale: np.ndarray, seed: int = 1) -> tuple[np.ndarray, float]:
    """Dual coordinate descent for the L2-regularised squared hinge loss. A row
    lists the buckets it has; rows have unit length, plus one constant feature."""
    w, bias, duals = np.zeros(len(scale)), 0.0, np.zeros(len(rows))
    values = [scale[r] / max(np.sqrt((scale[r] ** 2).sum()), 1e-9) for r in rows]
    order, random = np.arange(len(rows)), np.random.default_rng(seed)
    for _ in range(PASSES):
        random.shuffle(order)
        for i in order:
            error = signs[i] * (w[rows[i]] @ values[i] + bias) - 1 + duals[i] / (2 * COST)
            change = max(duals[i] - error / (2 + 1 / (2 * COST)), 0.0) - duals[i]
            if change:
                duals[i] += change
                w[rows[i]] += change * signs[i] * values[i]
                bias += change * signs[i]
    return w, bias


def train(documents: DataFrame, text: str = "text", good: str = "quality", sample_per_label: int = SAMPLE_PER_LABEL) -> QualityModel:
    """Learn from every row with a text and a 0/1 label.

    N-gram ratios and the calibration use all labelled rows; the linear model
    is fitted on at most ``sample_per_label`` different whole texts of each
    label, chosen by a hash of the text. A repeated text counts there once, and as
    often as it occurs elsewhere. Without examples of both labels every text gets
    the same score.
    """
    labelled = documents.where(F.col(text).isNotNull() & F.col(good).isNotNull()).select(
        F.col(text).alias("text"), F.col(good).cast("int").alias("good")
    )
    labelled = stored(labelled, "labelled-texts")  # read several times below

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = np.zeros((2, BUCKETS), np.int64)
        for batch in batches:
            good = batch.column("good").to_numpy(zero_copy_only=False)
            for rows, has in _grams(arrays.plain(batch.column("text"))):
                for label in (0, 1):
                    found[label] += has[good[rows] == label].sum(axis=0, dtype=np.int64)
        bucket = np.flatnonzero(found.any(axis=0))
        yield pa.RecordBatch.from_arrays([pa.array(bucket), pa.array(found[0, bucket]), pa.array(found[1, bucket])], ["bucket", "n0", "n1"])

    sizes = {r["good"]: r["count"] for r in labelled.groupBy("good").count().collect()}
    if not sizes.get(0) or not sizes.get(1):
        return QualityModel(np.zeros(BUCKETS), np.zeros(BUCKETS), 0.0)
    counts = np.ones((2, BUCKETS))
    rows = labelled.mapInArrow(count, "bucket long, n0 long, n1 long").groupBy("bucket").agg(F.sum("n0").alias("n0"), F.sum("n1").alias("n1")).toPandas()
    counts[:, rows["bucket"]] += rows[["n0", "n1"]].to_numpy(float).T
    scale = np.log(counts[1] / counts[1].sum()) - np.log(counts[0] / counts[0].sum())

    @F.arrow_udf("array<int>")
    def buckets(batch: pa.Array) -> pa.Array:
        found = [np.flatnonzero(row).astype(np.int32) for _, has in _grams(arrays.plain(batch)) for row in has]
        return arrays.lists(np.array([len(x) for x in found]), np.concatenate(found))

    hashed = labelled.withColumn("order", F.xxhash64("text"))
    chosen = F.lit(False)
    for label in (0, 1):
        first = hashed.where(F.col("good") == label).select("order").distinct().orderBy("order").limit(sample_per_label)
        chosen |= (F.col("good") == label) & (F.col("order") <= first.agg(F.max("order")).first()[0])
    texts = hashed.where(chosen).groupBy("good", "order").agg(F.first("text").alias("text"))
    sample = texts.select("good", "order", buckets("text").alias("buckets")).toArrow().sort_by([("order", "ascending"), ("good", "ascending")])
    signs = sample["good"].to_numpy() * 2.0 - 1
    weights, bias = _fit_hinge([x.values.to_numpy() for x in sample["buckets"]], signs, scale)
    model = QualityModel(scale, weights, bias)
    slope, intercept = fit_logistic(labelled.select("good", margin("text", model).alias("margin")), "margin", "good")
    return QualityModel(scale, weights, bias, slope, intercept)


def margin(text: str | Column, model: QualityModel) -> Column:
    @F.arrow_udf("double")
    def quality_margin(batch: pa.Array) -> pa.Array:
        return pa.array(model.margins(batch))

    return quality_margin(text)


def quality(text: str | Column, model: QualityModel) -> Column:
    """Probability that a text is of good quality; null reads as empty."""
    return probability(margin(text, model), model.slope, model.intercept)
