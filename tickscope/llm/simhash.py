"""SimHash near-duplicate detection with deletion-variant signatures.

Two 64-bit fingerprints with at most four differing bits differ by at most one
bit in one of three segments. Each distinct fingerprint is therefore indexed
under every segment with every single bit of it wiped (64 keys); fingerprints
that share a key are compared bit by bit.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickscope.llm import arrays
from tickscope.llm.components import connected_components
from tickscope.llm.tables import stored

SHINGLE_WORDS = 4
MAX_BITS = 4
GROUP = 4096  # fingerprints of one key compared in one piece
SAMPLED = 64  # one fingerprint in so many shows which keys need splitting


def fingerprint_array(text: pa.Array, words: int) -> pa.Array:
    """Fingerprints as signed 64-bit numbers; no words give zero."""
    out = np.zeros(len(text), np.uint64)
    digest = xxhash.xxh64_intdigest
    for i, value in enumerate(arrays.plain(text)):
        tokens = value.as_py().encode().lower().split()  # bytes: ASCII case and spaces only
        if not tokens:
            continue
        joined = b" ".join(tokens)
        ends = np.cumsum(np.fromiter(map(len, tokens), np.int64, len(tokens)) + 1) - 1
        starts = np.append(0, ends[:-1] + 1)
        n = max(1, len(tokens) - words + 1)
        spans = zip(starts[:n].tolist(), ends[min(words, len(tokens)) - 1 :].tolist())
        hashes = np.fromiter((digest(joined[a:b], 42) for a, b in spans), np.uint64, n)
        bits = np.unpackbits(hashes.view(np.uint8).reshape(n, 8), axis=1, bitorder="little")
        out[i] = np.packbits(bits.sum(axis=0, dtype=np.int64) * 2 > n, bitorder="little").view(np.uint64)[0]
    return pa.array(out.view(np.int64))


def fingerprint(text: str | Column, words: int = SHINGLE_WORDS) -> Column:
    """SimHash of the word shingles of a text, repeats included."""

    @F.arrow_udf("long")
    def simhash(batch: pa.Array) -> pa.Array:
        return fingerprint_array(batch, words)

    return simhash(text)


def _segments(max_bits: int) -> list[np.ndarray]:
    """Bit positions cut into the fewest segments of which one has at most one differing bit."""
    return np.array_split(np.arange(64), max_bits // 2 + 1)


def _variants(batches: Iterator[pa.RecordBatch], max_bits: int) -> Iterator[pa.RecordBatch]:
    masks, names = [], []
    for segment in _segments(max_bits):
        whole = np.bitwise_or.reduce(np.uint64(1) << segment.astype(np.uint64))
        for bit in segment:
            masks.append(whole & ~(np.uint64(1) << np.uint64(bit)))
            names.append(bit)
    masks, names = np.array(masks, np.uint64), np.array(names, np.uint64)
    for batch in batches:
        prints = batch.column(0).to_numpy()
        # Spread the wiped bit's number over the other bits: one number names segment, bit and value.
        keys = (prints.view(np.uint64)[:, None] & masks) ^ (~masks & ((names + 1) * np.uint64(0x9E3779B97F4A7C15)))
        yield pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64).ravel()), pa.array(np.repeat(prints, len(masks)))], ["key", "print"])


def _near(a: np.ndarray, b: np.ndarray | np.int64, max_bits: int) -> np.ndarray:
    return np.bitwise_count((a ^ b).view(np.uint64)) <= max_bits


def _spanning_links(prints: np.ndarray, max_bits: int) -> list[tuple[np.ndarray, np.ndarray]]:
    """Links that connect whatever is connected among ``prints``: a search from
    one to the next, comparing only with those not reached yet."""
    out, left = [], prints
    while len(left):
        frontier, left = [left[0]], left[1:]
        while frontier and len(left):
            at = frontier.pop()
            near = _near(left, at, max_bits)
            found, left = left[near], left[~near]
            out.append((np.full(len(found), at), found))
            frontier.extend(found)
    return out


def _links(batches: Iterator[pa.RecordBatch], max_bits: int) -> Iterator[pa.RecordBatch]:
    """Links within each run of equal (key, part), the input being sorted by them."""
    rest: list[np.ndarray] = []

    def linked(rows: np.ndarray) -> pa.RecordBatch:
        group = np.flatnonzero(np.append(True, (rows[:2, 1:] != rows[:2, :-1]).any(axis=0)))
        size = np.diff(np.append(group, rows.shape[1]))
        pairs = [x for g, n in zip(group[size > 32], size[size > 32]) for x in _spanning_links(np.unique(rows[2, g : g + n]), max_bits)]
        small = rows[:, np.repeat((size > 1) & (size <= 32), size)]
        for step in range(1, 32):
            a, b = small[:, :-step], small[:, step:]
            same = (a[:2] == b[:2]).all(axis=0)
            if not same.any():
                break
            a, b = a[2, same], b[2, same]
            near = _near(a, b, max_bits) & (a != b)
            pairs.append((a[near], b[near]))
        a, b = (np.concatenate([p[i] for p in pairs] or [rows[2, :0]]) for i in (0, 1))
        return pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], ["a", "b"])

    for batch in batches:
        rows = np.stack([c.to_numpy() for c in batch.columns])
        if not rows.shape[1]:
            continue
        last = np.flatnonzero((rows[:2] != rows[:2, -1:]).any(axis=0))
        if len(last):  # a group ends in this batch
            yield linked(np.concatenate([*rest, rows[:, : last[-1] + 1]], axis=1))
            rows, rest = rows[:, last[-1] + 1 :], []
        elif rest and (rest[-1][:2, -1] != rows[:2, 0]).any():
            yield linked(np.concatenate(rest, axis=1))
            rest = []
        rest.append(rows)
    if rest:
        yield linked(np.concatenate(rest, axis=1))


def near_links(prints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Links ``(a, b)`` between distinct fingerprints ``prints(print)`` that
    connect exactly those within ``max_bits`` of each other, directly or by
    further links.

    Keys that many fingerprints share, as found in a sample, are split into
    parts, and each pair of parts is compared in its own group, so no group
    grows with the key. The sample only spreads work: every pair that shares a
    key meets in some group.
    """
    index = prints.mapInArrow(lambda batches: _variants(batches, max_bits), "key long, print long")
    sample = prints.where(F.pmod(F.xxhash64("print"), F.lit(SAMPLED)) == 0)
    common = sample.mapInArrow(lambda batches: _variants(batches, max_bits), "key long, print long").groupBy("key").count()
    parts = F.ceil(F.col("count") * SAMPLED / GROUP).cast("int")
    common = stored(common.where(F.col("count") >= GROUP // SAMPLED).select("key", parts.alias("parts")), "common-keys")
    own = F.pmod(F.xxhash64(F.lit(1), "print"), F.col("parts"))
    pairs = F.transform(F.sequence(F.lit(0), F.col("parts") - 1), lambda other: F.least(own, other) * F.col("parts") + F.greatest(own, other))
    split = index.join(common, "key", "left").select(
        "key", F.explode(F.when(F.col("parts") > 1, pairs).otherwise(F.array(F.lit(0).cast("long")))).alias("part"), "print"
    )
    grouped = split.repartition("key", "part").sortWithinPartitions("key", "part")
    return grouped.mapInArrow(lambda batches: _links(batches, max_bits), "a long, b long")


def near_duplicates(documents: DataFrame, words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """Per document: ``doc_id``, its ``fingerprint`` as 16 hex digits, and
    ``component_id``, the smallest doc_id reachable over links of at most
    ``max_bits`` differing bits.

    Null and empty texts have fingerprint zero and link like any other. Other
    columns are ignored; repeated rows are returned as often as they occur.
    """
    prints = stored(documents.select("doc_id", fingerprint("text", words).alias("print")), "fingerprints")
    roots = connected_components(near_links(stored(prints.select("print").distinct(), "distinct-fingerprints"), max_bits))
    rooted = prints.join(roots.withColumnRenamed("node", "print"), "print", "left").select(
        "doc_id", "print", F.coalesce("root", "print").alias("root")
    )
    smallest = rooted.groupBy("root").agg(F.min("doc_id").alias("component_id"))
    return rooted.join(smallest, "root").select(
        "doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id"
    )
