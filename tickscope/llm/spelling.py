"""Spelling variants: words one edit apart, and the common form each leads to.

Most of the strings one edit away from a word are no words at all. Every task
generates the edits of its own words and asks blocked Bloom filters of the
vocabulary, one for each word length, whether they may exist. Only those few
leave the task, for an exact join with the vocabulary that removes the false
positives.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickscope.llm import arrays
from tickscope.llm.tables import stored

MIN_LENGTH = 5  # code points
MIN_COUNT = 3
DOMINANCE = 2  # a form occurs at least so many times as often as its variant
BITS = 24  # of the filter for each word; about one in a thousand unknown strings passes
FILTER_WORDS = 1 << 23  # words in one set of filters, which then takes 24 MB
TASK_WORDS = 20_000  # words whose edits one task generates
BASE = np.uint64(0x9E3779B97F4A7C15)


def _by_length(words: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Row numbers and code points (one row a word) of the words of each length."""
    offsets, codes = arrays.code_points(words)
    sizes = np.diff(offsets)
    for size in np.unique(sizes):
        rows = np.flatnonzero(sizes == size)
        yield rows, codes[offsets[rows, None] + np.arange(size)]


def _hashes(letters: np.ndarray) -> np.ndarray:
    """Polynomial hash of every row; the hash of an edited word follows from its parts."""
    total = np.zeros(len(letters), np.uint64)
    for column in letters.T:
        total = total * BASE + column
    return total


def _places(hashes: np.ndarray, blocks: int) -> tuple[np.ndarray, np.ndarray]:
    """Block of the filter and the (up to five) bits in it that stand for each hash."""
    mixed = (hashes ^ (hashes >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    bits = np.zeros(mixed.shape, np.uint64)
    for shift in (0, 6, 12, 18, 24):
        bits |= np.uint64(1) << ((mixed >> np.uint64(shift)) & np.uint64(63))
    return ((mixed >> np.uint64(32)) * np.uint64(blocks)) >> np.uint64(32), bits


def _filters(vocabulary: DataFrame, sizes: dict[int, int]) -> dict[int, np.ndarray]:
    """The filter of each word length; Spark unites the bits of words that share a block."""
    blocks = {length: -(-count * BITS // 64) for length, count in sizes.items()}

    def places(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, letters in _by_length(batch.column(0)):
                length = letters.shape[1]
                block, bits = _places(_hashes(letters), blocks[length])
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(block), length, np.int32)), pa.array(block.astype(np.int64)), pa.array(bits.view(np.int64))], ["length", "block", "bits"]
                )

    found = vocabulary.select("word").mapInArrow(places, "length int, block long, bits long").groupBy("length", "block").agg(F.bit_or("bits").alias("bits")).toArrow()
    lengths, at, bits = (found[name].to_numpy() for name in ("length", "block", "bits"))
    filters = {length: np.zeros(count, np.uint64) for length, count in blocks.items()}
    for length, own in filters.items():
        own[at[lengths == length]] = bits[lengths == length].view(np.uint64)
    return filters


def _edits(letters: np.ndarray, alphabet: np.ndarray, filters: dict[int, np.ndarray]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Rows and code points of the edits that the filters let pass.

    Deletions and replacements by a later letter are enough: the remaining edits
    are the same pairs seen from their other word.
    """
    size = letters.shape[1]
    powers = np.multiply.accumulate(np.append(np.uint64(1), np.full(size, BASE)))[::-1]  # of each place, and 1
    whole, before = _hashes(letters), np.zeros(len(letters), np.uint64)

    def known(hashes: np.ndarray, own: np.ndarray) -> np.ndarray:
        block, bits = _places(hashes, len(own))
        return own[block] & bits == bits

    for i in range(size):
        letter, power = letters[:, i].astype(np.uint64), powers[i + 1]
        after = whole - (before * BASE + letter) * power
        if size - 1 in filters:
            # Deleting any letter of a run of equal ones gives the same word.
            first = np.ones(len(letters), bool) if i == 0 else letters[:, i] != letters[:, i - 1]
            rows = np.flatnonzero(known(before * power + after, filters[size - 1]) & first)
            yield rows, np.delete(letters[rows], i, axis=1)
        if size in filters:
            rest = whole - letter * power
            rows, new = np.nonzero(known(rest[:, None] + alphabet.astype(np.uint64) * power, filters[size]) & (alphabet > letters[:, i, None]))
            changed = letters[rows]
            changed[:, i] = alphabet[new]
            yield rows, changed
        before = before * BASE + letter


def _strings(letters: np.ndarray) -> list[str]:
    text, size = letters.astype("<u4").tobytes().decode("utf-32-le"), letters.shape[1]
    return [text[i : i + size] for i in range(0, len(text), size)] if size else [""] * len(letters)


def near_words(vocabulary: DataFrame) -> DataFrame:
    """Every pair of words of ``vocabulary(word, n)`` that differ by one inserted,
    deleted or replaced code point, once: ``a``, ``a_n``, ``b`` and ``b_n``.

    The filters sent to all tasks have a fixed greatest size; a vocabulary that
    needs more is asked for in several parts.
    """
    letters = vocabulary.select(F.explode(F.array_distinct(F.split("word", ""))).alias("letter")).distinct()
    alphabet = np.array(sorted(ord(r.letter) for r in letters.where("letter <> ''").collect()), np.uint32)
    total = vocabulary.count()
    parts = max(1, -(-total // FILTER_WORDS))
    spread = vocabulary.repartition(max(1, total // TASK_WORDS))
    pairs = None
    for part in range(parts):
        own = vocabulary if parts == 1 else vocabulary.where(F.pmod(F.xxhash64("word"), F.lit(parts)) == part)
        sizes = {r.length: r["count"] for r in own.groupBy(F.length("word").alias("length")).count().collect()}
        filters = _filters(own, sizes)

        def probe(batches: Iterator[pa.RecordBatch], filters=filters) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for numbers, letters in _by_length(batch.column(0)):
                    for rows, edited in _edits(letters, alphabet, filters):
                        if len(rows):
                            taken = batch.take(pa.array(numbers[rows]))
                            yield pa.RecordBatch.from_arrays([taken.column(0), taken.column(1), pa.array(_strings(edited), pa.string())], ["a", "a_n", "b"])

        found = spread.select("word", "n").mapInArrow(probe, "a string, a_n long, b string")
        exact = found.join(own.select(F.col("word").alias("b"), F.col("n").alias("b_n")), "b")
        pairs = exact if pairs is None else pairs.unionByName(exact)
    return pairs


def _with_roots(forms: DataFrame) -> DataFrame:
    """Follow the forms of ``forms(word, form)`` to the last. Every step doubles how
    far a word looks, and counts at least double from form to form."""
    links = stored(forms.select("word", F.col("form").alias("root")), "spelling-roots")
    while True:
        further = links.select(F.col("word").alias("root"), F.col("root").alias("next"))
        moved = links.join(further, "root", "left")
        links = stored(moved.select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), "spelling-roots")
        if links.where("moved").isEmpty():
            return links.select("word", "root")


def spelling_variants(words: DataFrame, min_length: int = MIN_LENGTH, min_count: int = MIN_COUNT, dominance: int = DOMINANCE) -> DataFrame:
    """Group the words of a text corpus by spelling, given a row for each occurrence.

    Returns every distinct ``word`` of at least ``min_length`` code points that
    occurs ``min_count`` times or more, with its occurrences ``n``, the number
    ``n_near`` of such words one edit away, the most frequent of these as ``form``
    with its ``form_n`` if that is at least ``dominance`` times ``n`` (ties: the
    smallest in code-point order; otherwise null), and ``root``, where following
    the forms ends. Null words and other columns are ignored.
    """
    counts = words.where(F.length("word") >= min_length).groupBy("word").agg(F.count("*").alias("n")).where(F.col("n") >= min_count)
    vocabulary = stored(counts, "vocabulary")
    pairs = near_words(vocabulary)
    best = F.min(F.struct((-F.col("near_n")).alias("rarer"), "near")).alias("best")
    both = F.explode(F.array(F.struct(F.col("a").alias("word"), F.col("b").alias("near"), F.col("b_n").alias("near_n")), F.struct(F.col("b").alias("word"), F.col("a").alias("near"), F.col("a_n").alias("near_n"))))
    near = stored(pairs.select(both.alias("pair")).select("pair.*").groupBy("word").agg(F.count("*").alias("n_near"), best), "near-words")
    common = -F.col("best.rarer") >= dominance * F.col("n")
    found = vocabulary.join(near, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(common, F.col("best.near")).alias("form"), F.when(common, -F.col("best.rarer")).alias("form_n")
    )
    found = stored(found, "spelling-forms")
    return found.join(_with_roots(found.where("form is not null")), "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"
    )
