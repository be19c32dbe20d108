"""Language identification of whole texts and of their mixed-language spans.

Every word is scored by the letter trigrams of each language that uses its
script; a Viterbi pass with a penalty for every switch then labels the words,
so short foreign phrases become spans of their own and stray words do not.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickscope.llm import arrays

BUCKETS = 1 << 16
ROWS_PER_LANGUAGE = 3000  # expected number of labelled rows that a language's profile is learned from
SWITCH_PENALTY = 12.0  # log-likelihood that a change of language has to gain
SCRIPT_SHARE = 0.01  # a language uses a script that holds this share of its letters
UNKNOWN = "und"

# Unicode ranges of scripts, by first and last code point.
SCRIPTS = {
    "latin": [(0x41, 0x24F), (0x1E00, 0x1EFF)],
    "greek": [(0x370, 0x3FF), (0x1F00, 0x1FFF)],
    "cyrillic": [(0x400, 0x52F)],
    "armenian": [(0x530, 0x58F)],
    "hebrew": [(0x590, 0x5FF)],
    "arabic": [(0x600, 0x6FF), (0x750, 0x77F)],
    "indic": [(0x900, 0xDFF)],
    "thai": [(0xE00, 0xE7F)],
    "georgian": [(0x10A0, 0x10FF)],
    "hangul": [(0x1100, 0x11FF), (0xAC00, 0xD7AF)],
    "kana": [(0x3040, 0x30FF)],
    "han": [(0x3400, 0x4DBF), (0x4E00, 0x9FFF), (0x20000, 0x3134F)],
}


@lru_cache(maxsize=1)
def _scripts() -> np.ndarray:
    """Per code point its script's number, from 1; 0 is any other script."""
    script = np.zeros(0x110000, np.uint8)
    for number, spans in enumerate(SCRIPTS.values(), 1):
        for first, last in spans:
            script[first : last + 1] = number
    return script


@dataclass(frozen=True)
class Words:
    """The words (runs of letters) of a block of texts."""

    rows: np.ndarray  # text that each word is in
    starts: np.ndarray  # first character, counted over the block
    sizes: np.ndarray
    scripts: np.ndarray
    trigrams: np.ndarray  # bucket of the trigram around every letter
    texts: np.ndarray  # first character of each text, and the end

    @classmethod
    def of(cls, text: pa.Array) -> Words:
        offsets, codes = arrays.spaced(text)
        letters = arrays.letters()[codes]
        is_letter = letters > 0
        edges = np.diff(is_letter.astype(np.int8), prepend=0)
        starts, ends = np.flatnonzero(edges == 1), np.flatnonzero(edges == -1)
        before, after = np.roll(letters, 1), np.roll(letters, -1)  # the block ends with a separator
        mixed = (before * np.uint32(0x9E3779B1) ^ letters * np.uint32(0x85EBCA77)) * np.uint32(0xC2B2AE3D) + after * np.uint32(0x27D4EB2F)
        buckets = ((mixed ^ (mixed >> np.uint32(15))) * np.uint32(0x2C1B3C6D) >> np.uint32(16)).astype(np.uint16)
        rows = np.searchsorted(offsets, starts, side="right") - 1
        return cls(rows, starts, ends - starts, _scripts()[codes[starts]].astype(np.int64), buckets[is_letter], offsets)


@dataclass(frozen=True)
class LanguageModel:
    languages: list[str]
    trigrams: np.ndarray  # (BUCKETS, languages) log-likelihoods
    uses: np.ndarray  # (scripts + 1, languages) whether the language uses the script


def train(documents: DataFrame, text: str = "text", language: str = "lang", rows_per_language: int = ROWS_PER_LANGUAGE) -> LanguageModel:
    """Learn letter-trigram profiles from labelled texts.

    About ``rows_per_language`` rows of each language are used, whole, chosen
    by a hash of the text; rows without text or label teach nothing. What
    reaches the driver is one count for each language and bucket.
    """
    labelled = documents.where(F.col(text).isNotNull() & F.col(language).isNotNull()).select(
        F.col(text).alias("text"), F.col(language).alias("lang")
    )
    shares = {r["lang"]: min(1.0, rows_per_language / r["count"]) for r in labelled.groupBy("lang").count().collect()}
    languages = sorted(shares)
    if not languages:
        return LanguageModel([], np.zeros((BUCKETS, 0), np.float32), np.zeros((len(SCRIPTS) + 1, 0), bool))
    # A hash below the language's share of its range; no row is drawn at random.
    bounds = F.create_map(*[F.lit(x) for name in languages for x in (name, shares[name] * 2**32)])
    sample = labelled.where(F.pmod(F.xxhash64("text"), F.lit(1 << 32)) < bounds[F.col("lang")])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros((len(languages), BUCKETS + len(SCRIPTS) + 1), np.int64)
        for batch in batches:
            langs = np.array([languages.index(x) for x in batch.column("lang").to_pylist()])
            at = 0
            for block in arrays.blocks(arrays.plain(batch.column("text"))):
                words = Words.of(block)
                lang = langs[at + words.rows]
                at += len(block)
                np.add.at(counts, (np.repeat(lang, words.sizes), words.trigrams), 1)
                np.add.at(counts, (lang, BUCKETS + words.scripts), words.sizes)
        lang, bucket = np.nonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(lang), pa.array(bucket), pa.array(counts[lang, bucket])], ["lang", "bucket", "n"])

    totals = np.zeros((BUCKETS + len(SCRIPTS) + 1, len(languages)))
    counted = sample.mapInArrow(count, "lang long, bucket long, n long").groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toPandas()
    totals[counted["bucket"], counted["lang"]] = counted["n"]
    trigrams, scripts = totals[:BUCKETS] + 0.1, totals[BUCKETS:]
    uses = scripts >= SCRIPT_SHARE * np.maximum(scripts.sum(axis=0), 1)
    return LanguageModel(languages, np.log(trigrams / trigrams.sum(axis=0)).astype(np.float32), uses)


def _label_words(model: LanguageModel, words: Words, penalty: float) -> np.ndarray:
    """Most likely language of every word, given that switches are rare."""
    scores = np.add.reduceat(model.trigrams[words.trigrams], np.cumsum(words.sizes) - words.sizes, axis=0)
    uses = model.uses[words.scripts]
    scores[~uses & uses.any(axis=1)[:, None]] -= 1000.0  # a script that nobody uses excludes nobody
    counts = np.bincount(words.rows, minlength=len(words.texts) - 1)
    order = np.argsort(-counts, kind="stable")
    order = order[counts[order] > 0]
    first, counts = (np.cumsum(counts) - counts)[order], counts[order]
    # Texts, longest first, advance word by word together.
    running = np.searchsorted(-counts, -np.arange(counts[0]), side="left")
    number = np.min_scalar_type(scores.shape[1])  # one byte up to 255 languages
    states = np.arange(scores.shape[1], dtype=number)
    came = np.empty(scores.shape, number)
    value = np.zeros((len(first), scores.shape[1]), np.float32)
    for step, n in enumerate(running):
        at, now = first[:n] + step, value[:n]
        best = now.argmax(axis=1)
        switched = np.take_along_axis(now, best[:, None], 1) - (penalty if step else 0)
        came[at] = np.where(now >= switched, states, best[:, None])
        np.maximum(now, switched, out=now)
        now += scores[at]
        now -= now.max(axis=1, keepdims=True)
    labels = np.empty(len(scores), number)
    state = value.argmax(axis=1)
    for step in range(len(running) - 1, -1, -1):
        at = first[: running[step]] + step
        labels[at] = state[: running[step]]
        state[: running[step]] = came[at, labels[at]]
    return labels


SCHEMA = "struct<lang:string, score:double, spans:array<struct<start:int, end:int, lang:string>>>"


def identify_array(model: LanguageModel, text: pa.Array, penalty: float = SWITCH_PENALTY) -> pa.Array:
    out = [_identify_block(model, block, penalty) for block in arrays.blocks(arrays.plain(text))]
    span = pa.struct([("start", pa.int32()), ("end", pa.int32()), ("lang", pa.string())])
    kind = pa.struct([("lang", pa.string()), ("score", pa.float64()), ("spans", pa.list_(span))])
    return pa.concat_arrays([x.cast(kind) for x in out]) if out else pa.array([], kind)


def _identify_block(model: LanguageModel, text: pa.Array, penalty: float) -> pa.Array:
    words = Words.of(text)
    names = pa.array([*model.languages, UNKNOWN])
    rows, unknown = len(text), len(model.languages)
    known = len(words.rows) > 0 and unknown > 0
    labels = _label_words(model, words, penalty) if known else np.full(len(words.rows), unknown)
    letters = np.bincount(words.rows * (unknown + 1) + labels, words.sizes, rows * (unknown + 1)).reshape(rows, -1)
    total = letters.sum(axis=1)
    top = np.where(total > 0, letters.argmax(axis=1), unknown)
    score = letters.max(axis=1) / np.maximum(total, 1) * (top < unknown)
    # A span runs from its first word's start to its last word's end.
    new = np.flatnonzero((np.diff(words.rows, prepend=-1) != 0) | (np.diff(labels.astype(np.int64), prepend=-1) != 0))
    last = np.append(new[1:], len(words.rows)) - 1 if len(new) else new
    row = words.rows[new]
    spans = pa.StructArray.from_arrays(
        [
            pa.array((words.starts[new] - words.texts[row]).astype(np.int32)),
            pa.array((words.starts[last] + words.sizes[last] - words.texts[row]).astype(np.int32)),
            names.take(pa.array(labels[new])),
        ],
        ["start", "end", "lang"],
    )
    spans = arrays.lists(np.bincount(row, minlength=rows), spans)
    return pa.StructArray.from_arrays([names.take(pa.array(top)), pa.array(score), spans], ["lang", "score", "spans"])


def identify(text: str | Column, model: LanguageModel, penalty: float = SWITCH_PENALTY) -> Column:
    """Struct column of a text's main ``lang``, its ``score`` (the share of
    letters in that language) and the ``spans`` of equal language, with
    character positions. Null texts and texts without letters are ``und`` with
    score 0 and no spans, as is everything when no language was learned; equal
    shares go to the alphabetically first language."""

    @F.arrow_udf(SCHEMA)
    def language(batch: pa.Array) -> pa.Array:
        return identify_array(model, batch, penalty)

    return language(text)
