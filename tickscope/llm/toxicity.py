"""Toxicity scores from class-conditional Kneser-Ney language models.

Toxic and ordinary texts each have a model of word pairs that backs off to the
class's words, weighed by how many different words they follow, then to words
that begin alike, and at each step to counts that both classes share: what
discounting took from either. An expression that neither class has often then
says little about the class. Most
of a toxic text is ordinary writing, so pairs and words of its model are the
ordinary ones mixed with a little of the toxic ones; differences of language or
subject between the classes stay small that way, and insults stand out. A
text's margin is the difference of its two log-likelihoods, for each word.

That difference is a sum over the text's words and word pairs. Every one that
changes it is in a stored table which grows with the labelled texts. Texts find
the frequent ones inside their task and join the table for all others. Counts and
lookups of very many expressions are shuffled as packed arrays, one for each block
of texts and part of the table.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from tickscope.llm import arrays
from tickscope.llm.calibration import fit_logistic, probability
from tickscope.llm.filters import key_filter, passing
from tickscope.llm.tables import Store, stored, temporary

FREQUENT = 1e-6  # share of all words from which on tasks hold an expression themselves
DISCOUNT = 0.75  # texts that the smaller class gives up for each expression
MIXED = 0.02  # share of a toxic text that differs from ordinary writing
PART_BYTES = 8 << 20  # text whose expressions are counted or looked up together
SPREAD = 16  # a word's pairs are in one of so many parts
PAIR = ["left", "right", "n0", "n1"]
STEM_LETTERS = 4  # words back off to all words with the same first letters
HALF = np.uint64(32)
WORD, STEM = 1, 2  # stand in the second place of a pair for the first alone


@dataclass(frozen=True)
class ToxicityModel:
    """``rare`` has ``(key, ratio)`` of all expressions that are not in ``keys``,
    which are at most ``3 / FREQUENT``. Other expressions have ratio 0."""

    rare: DataFrame
    keys: np.ndarray  # sorted hashes of frequent words and pairs
    ratios: np.ndarray  # what each adds to the log-likelihood ratio, toxic against ordinary
    seen: np.ndarray  # filter over all expressions
    unseen: float = 0.0  # log-likelihood ratio of a word without an entry
    slope: float = 1.0
    intercept: float = 0.0


def _sequence(text: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The word before every word, the word, its text, and how many there are in
    each text. Word 0 stands before and after a text that has words. The
    upper half of a word's hash is that of its stem."""
    whole, counts = arrays.word_hashes(text, split=True)
    stems, _ = arrays.word_hashes(text, STEM_LETTERS, split=True)
    whole = (stems >> HALF << HALF) | (whole & np.uint64(0xFFFFFFFF))
    sizes = counts + (counts > 0)
    right = np.zeros(sizes.sum(), np.uint64)
    right[arrays.ranges(arrays.starts_of(sizes)[:-1], counts)] = whole
    return np.roll(right, 1), right, np.repeat(np.arange(len(sizes)), sizes), sizes


def _pair_keys(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    mixed = (left ^ np.uint64(0xA5A5A5A5A5A5A5A5)) * np.uint64(0x9E3779B97F4A7C15) + right
    mixed = (mixed ^ (mixed >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return mixed ^ (mixed >> np.uint64(32))


def _pair_key(left: str | Column, right: str | Column) -> Column:
    @F.arrow_udf("long")
    def pair_key(left: pa.Array, right: pa.Array) -> pa.Array:
        return pa.array(_pair_keys(*(side.to_numpy(zero_copy_only=False).view(np.uint64) for side in (left, right))).view(np.int64))

    return pair_key(left, right)


def _parts(texts: DataFrame, text: str) -> int:
    """So many parts that each has the expressions of about ``PART_BYTES`` of text."""
    return 1 + (texts.agg(F.sum(F.octet_length(text))).first()[0] or 0) // PART_BYTES


def _count(parts: int):
    """Word pairs with the numbers of ordinary and toxic texts that have them,
    packed by part. The words before a frequent one are spread over many parts."""
    spread = np.uint64(-(-parts // SPREAD))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            toxic, at = batch.column("toxic").to_numpy(zero_copy_only=False).astype(np.int64), 0
            for block in arrays.blocks(arrays.plain(batch.column("text")), 2 * arrays.BLOCK_BYTES):
                left, right, rows, _ = _sequence(block)
                keys = _pair_keys(left, right)
                once = np.unique(_pair_keys(keys, rows.astype(np.uint64)), return_index=True)[1]
                ones = toxic[at : at + len(block)][rows[once]]
                at += len(block)
                left, right, n0, n1 = _added(left[once], right[once], 1 - ones, ones)
                part = ((_pair_keys(right, np.uint64(0)) >> HALF) + left % spread) % np.uint64(parts)
                order = np.argsort(part, kind="stable")  # equal words in a row take little room
                found, starts = np.unique(part[order], return_index=True)
                columns = [[arrays.packed(piece) for piece in np.split(c[order], starts[1:])][: len(found)] for c in (left, right, n0, n1)]
                yield pa.RecordBatch.from_arrays([pa.array(found.astype(np.int32)), *[pa.array(c, pa.binary()) for c in columns]], ["part", *PAIR])

    return count


def _added(left: np.ndarray, right: np.ndarray, n0: np.ndarray, n1: np.ndarray) -> tuple[np.ndarray, ...]:
    """Every pair once, in the order of its second word, with the sums of its counts."""
    if not len(left):
        return left, right, n0, n1
    order = np.lexsort((left, right))
    left, right = left[order], right[order]
    first = np.flatnonzero(np.concatenate([[True], (left[1:] != left[:-1]) | (right[1:] != right[:-1])]))
    return left[first], right[first], np.add.reduceat(n0[order], first), np.add.reduceat(n1[order], first)


def _add(counted: pa.Table) -> pa.Table:
    """Sums over one part of all pairs."""
    columns = [np.concatenate([arrays.unpacked(piece, np.int64) for piece in counted[name].to_pylist()]) for name in PAIR]
    return pa.table([pa.array(c) for c in _added(*columns)], PAIR)


def _mixed(ordinary: Column, toxic: Column) -> Column:
    return (1 - MIXED) * ordinary + MIXED * toxic


def _expressions(pairs: DataFrame, store: Store) -> tuple[DataFrame, float, float] | None:
    """All words and pairs whose ratio is not that of unseen ones, as ``(key, n,
    ratio, ratio0, ratio1)``, the ratio of unseen words, and the number of all
    words. ``ratio0`` and ``ratio1`` leave out one ordinary or toxic text."""
    col, classes = F.col, (0, 1)
    sums = pairs.agg(*[F.sum(f"n{c}") for c in classes], *[F.count_if(col(f"n{c}") > 0) for c in classes]).first()
    if not sums[0] or not sums[1]:
        return None
    total, contexts = sums[:2], sums[2:]
    # Both classes give up the same share of their words.
    discount = [DISCOUNT * n / min(total) for n in total]
    given_up = [DISCOUNT * n / min(contexts) for n in contexts]
    left_out = {"ratio": (0, 0), "ratio0": (1, 0), "ratio1": (0, 1)}

    def kept(count: str, less: list[float], out: tuple[int, int] = (0, 0)) -> list[Column]:
        return [F.greatest(col(f"{count}{c}") - out[c] - less[c], F.lit(0.0)) for c in classes]

    def shared(count: str, less: list[float], of: list[int], out: tuple[int, int] = (0, 0)) -> Column:
        return sum(F.least(F.greatest(col(f"{count}{c}") - out[c], F.lit(0)).cast("double"), F.lit(less[c])) / of[c] for c in classes) + 1e-15

    over = kept("n", discount)
    lefts = pairs.groupBy(col("left").alias("word")).agg(
        *[F.sum(f"n{c}").alias(f"before{c}") for c in classes], *[F.sum(over[c]).alias(f"over{c}") for c in classes]
    )
    rights = pairs.groupBy(col("right").alias("word")).agg(*[F.count_if(col(f"n{c}") > 0).alias(f"after{c}") for c in classes])
    words = store(lefts.join(rights, "word"), "word-counts")

    stem = F.shiftrightunsigned("word", 32)
    stems = words.groupBy(stem.alias("stem")).agg(*[F.sum(f"after{c}").alias(f"stem{c}") for c in classes])

    # Each level has its own part in either class, and a common part with which it backs off.
    def level(table: DataFrame, count: str) -> tuple[list[float], float]:
        *own, common = table.agg(*[F.sum(kept(count, given_up)[c]) / contexts[c] for c in classes], F.sum(shared(count, given_up, contexts))).first()
        return [1 - n for n in own], common

    def ratio(ordinary: str, toxic: str) -> Column:
        return F.ln(col(toxic) / col(ordinary))

    rest, backoff = level(stems, "stem")
    columns = {"stem_common": shared("stem", given_up, contexts) / backoff}
    for name, out in left_out.items():
        own, common = kept("stem", given_up, out), shared("stem", given_up, contexts, out) / backoff
        columns[f"{name}_stem0"] = own[0] / contexts[0] + rest[0] * common
        columns[f"{name}_stem1"] = _mixed(own[0] / contexts[0], own[1] / contexts[1]) + _mixed(*rest) * common
    unseen = float(np.log(_mixed(*rest) / rest[0]))
    often = kept("stem", given_up)
    stems = stems.withColumns(columns)
    beginnings = stems.where((often[0] > 0) | (often[1] > 0)).select(
        _pair_key("stem", F.lit(STEM).cast("long")).alias("key"), (col("stem0") + col("stem1")).alias("n"),
        *[(ratio(f"{name}_stem0", f"{name}_stem1") - unseen).cast("float").alias(name) for name in left_out],
    )

    rest, backoff = level(words, "after")
    after = [1 - col(f"over{c}") / F.greatest(f"before{c}", F.lit(1)) for c in classes]
    columns = {"common": shared("after", given_up, contexts) / backoff, "rest0": after[0], "rest1": _mixed(*after), "next": F.ln(_mixed(*after) / after[0])}
    columns["taken"] = sum((col(f"before{c}") - col(f"over{c}")) / total[c] for c in classes)
    for name, out in left_out.items():
        own, common = kept("after", given_up, out), shared("after", given_up, contexts, out) / backoff / col("stem_common")
        columns[f"{name}_word0"] = own[0] / contexts[0] + rest[0] * common * col(f"{name}_stem0")
        columns[f"{name}_word1"] = _mixed(own[0] / contexts[0], own[1] / contexts[1]) + _mixed(*rest) * common * col(f"{name}_stem1")
    new = float(np.log(_mixed(*rest) / rest[0]))
    words = words.withColumn("stem", stem).join(stems, "stem").withColumns(columns)
    often = kept("after", given_up)
    single = words.where((often[0] > 0) | (often[1] > 0) | (col("over0") > 0) | (col("over1") > 0)).select(
        _pair_key("word", F.lit(WORD).cast("long")).alias("key"), (col("before0") + col("before1")).alias("n"),
        *[(ratio(f"{name}_word0", f"{name}_word1") - ratio(f"{name}_stem0", f"{name}_stem1") - new + col("next")).cast("float").alias(name) for name in left_out],
    )

    # A pair's common part is its share of what both classes gave up after its
    # first word. Its own part counts by how much larger it is.
    left = words.select(col("word").alias("left"), "before0", "before1", "rest0", "rest1", "taken")
    right = words.select(col("word").alias("right"), *[(col("common") / col(f"{name}_word{c}")).cast("float").alias(f"{name}_part{c}") for name in left_out for c in classes])
    larger = []
    for name, out in left_out.items():
        own = [n / F.greatest(f"before{c}", F.lit(1)) for c, n in enumerate(kept("n", discount, out))]
        common = shared("n", discount, total, out) / col("taken")
        larger += [(n / col(f"rest{c}") / common).cast("float").alias(f"{name}{c}") for c, n in enumerate((own[0], _mixed(*own)))]
    double = pairs.where((over[0] > 0) | (over[1] > 0)).join(left, "left").select("left", "right", "n0", "n1", *larger).join(right, "right")
    grown = lambda name, c: 1 + col(f"{name}{c}").cast("double") * col(f"{name}_part{c}")
    ratios = [F.ln(grown(name, 1) / grown(name, 0)).cast("float").alias(name) for name in left_out]
    double = double.select(_pair_key("left", "right").alias("key"), (col("n0") + col("n1")).alias("n"), *ratios)
    return stored(beginnings.union(single).union(double), "expressions"), unseen + new, float(sum(total))


def train(documents: DataFrame, text: str = "text", toxic: str = "toxic") -> ToxicityModel:
    """Learn from every row with a text and a 0/1 label.

    All words and word pairs are counted and kept on the cluster; the driver
    receives the frequent ones. Without examples of both classes every text gets
    the same score.
    """
    labelled = documents.where(F.col(text).isNotNull() & F.col(toxic).isNotNull()).select(
        F.col(text).alias("text"), F.col(toxic).cast("int").alias("toxic")
    )
    with temporary(documents.sparkSession) as store:
        return _train(store(labelled, "labelled-texts"), store)  # read several times


def _train(labelled: DataFrame, store: Store) -> ToxicityModel:
    counted = labelled.mapInArrow(_count(_parts(labelled, "text")), "part int, left binary, right binary, n0 binary, n1 binary")
    pairs = counted.groupBy("part").applyInArrow(_add, "left long, right long, n0 long, n1 long")
    with temporary(labelled.sparkSession) as until_weighed:
        found = _expressions(until_weighed(pairs, "pair-counts"), until_weighed)
    if found is None:
        nothing = labelled.sparkSession.createDataFrame([], "key long, ratio float")
        return ToxicityModel(nothing, np.zeros(0, np.uint64), np.zeros(0), np.zeros(1, np.uint64))
    expressions, unseen, total = found
    often = F.col("n") >= FREQUENT * total
    frequent, rare = expressions.where(often).drop("n").toArrow(), expressions.where(~often)
    keys = frequent["key"].to_numpy().view(np.uint64)
    order = np.argsort(keys)
    seen = key_filter(expressions)

    def model(ratio: str) -> ToxicityModel:
        own = rare.select("key", F.col(ratio).alias("ratio"))
        return ToxicityModel(own, keys[order], frequent[ratio].to_numpy()[order], seen, unseen)

    # Every text is scored as if it had not been learned from.
    scored = [with_margin(labelled.where(F.col("toxic") == c), model(f"ratio{c}")) for c in (0, 1)]
    slope, intercept = fit_logistic(store(scored[0].union(scored[1]), "margins"), "margin", "toxic")
    return replace(model("ratio"), slope=slope, intercept=intercept)


def _ask(model: ToxicityModel, parts: int):
    """For every block of texts a row with its documents, their numbers of words
    and the sums of their frequent expressions' ratios, and a row for each part
    of the rare ones, with the keys to look for there and how many each text has."""
    keys, ratios, seen = model.keys, model.ratios, model.seen

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 32
        for batch in batches:
            at = 0
            for block in arrays.blocks(arrays.plain(batch.column("text"))):
                left, right, rows, sizes = _sequence(block)
                known, rare, owner = np.zeros(len(sizes)), [], []
                for wanted in (_pair_keys(right >> HALF, np.uint64(STEM)), _pair_keys(right, np.uint64(WORD)), _pair_keys(left, right)):
                    found = passing(seen, wanted)
                    wanted, row = wanted[found], rows[found]
                    if len(keys):
                        found = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
                        hit = keys[found] == wanted
                        known += np.bincount(row[hit], ratios[found[hit]], len(sizes))
                        wanted, row = wanted[~hit], row[~hit]
                    rare.append(wanted)
                    owner.append(row)
                rare, owner = np.concatenate(rare), np.concatenate(owner)
                part = rare.view(np.int64) % parts
                order = np.lexsort((owner, part))
                asked, starts = np.unique(part[order], return_index=True)
                pieces = zip(asked.tolist(), np.split(rare[order], starts[1:]), np.split(owner[order], starts[1:]))
                out = [(number % parts, number, None, arrays.packed(sizes), arrays.packed(known))]
                out += [(p, number, wanted.tobytes(), arrays.packed(np.bincount(row, minlength=len(sizes))), None) for p, wanted, row in pieces]
                columns = [pa.array(c, kind) for c, kind in zip(zip(*out), (pa.int32(), pa.int64(), pa.binary(), pa.binary(), pa.binary()))]
                own = arrays.lists(np.array([len(block)]), batch.column("document").slice(at, len(block)))
                columns.append(pa.concat_arrays([own, pa.nulls(len(asked), own.type)]))
                yield pa.RecordBatch.from_arrays(columns, ["part", "block", "keys", "counts", "ratios", "documents"])
                at += len(block)
                number += 1

    return ask


def _answer(asked: pa.Table, rare: pa.Table) -> pa.Table:
    """The sums of each text's rare ratios in one part, in place of its keys."""
    keys = rare["key"].to_numpy().view(np.uint64)
    order = np.argsort(keys)
    keys, ratios = keys[order], rare["ratio"].to_numpy()[order].astype(float)
    rows = {"counts": [], "ratios": []}
    for wanted, counts, known in zip(*(asked[name].to_pylist() for name in ("keys", "counts", "ratios"))):
        if wanted is not None:
            wanted, owner = np.frombuffer(wanted, np.uint64), arrays.unpacked(counts, np.int64)
            at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
            found = np.where(keys[at] == wanted, ratios[at], 0.0) if len(keys) else np.zeros(len(wanted))
            counts, known = None, arrays.packed(np.bincount(np.repeat(np.arange(len(owner)), owner), found, len(owner)))
        rows["counts"].append(counts)
        rows["ratios"].append(known)
    sums = {name: pa.array(column, pa.binary()) for name, column in rows.items()}
    return pa.table({name: sums.get(name, asked[name]) for name in ("part", "block", "counts", "ratios", "documents")})


def _margins(unseen: float):
    def margins(answers: pa.Table) -> pa.Table:
        """One block's documents with their margins."""
        answers = answers.sort_by("part")  # sums don't depend on the order of arrival
        own = answers.filter(pc.is_valid(answers["documents"]))
        sizes = arrays.unpacked(own["counts"][0].as_py(), np.int64)
        ratios = sum(arrays.unpacked(piece, np.float64) for piece in answers["ratios"].to_pylist())
        margin = np.where(sizes > 0, ratios / np.maximum(sizes, 1) + unseen, 0.0)
        return pa.table([pc.list_flatten(own["documents"]), pa.array(margin)], ["document", "margin"])

    return margins


def with_margin(documents: DataFrame, model: ToxicityModel, text: str = "text") -> DataFrame:
    """All rows, with ``margin`` in place of the text: the log-likelihood ratio for
    each word. Texts without words have margin 0."""
    others = [c for c in documents.columns if c != text]
    parts = _parts(documents, text)
    read = documents.select(F.struct(*others).alias("document"), F.col(text).alias("text"))
    own = read.schema["document"].dataType
    asked, answer = (StructType.fromDDL(f"part int, block long, {keys} counts binary, ratios binary").add("documents", ArrayType(own)) for keys in ("keys binary,", ""))
    asked = read.mapInArrow(_ask(model, parts), asked)
    rare = model.rare.withColumn("part", F.pmod("key", F.lit(parts)).cast("int"))
    answers = asked.groupBy("part").cogroup(rare.groupBy("part")).applyInArrow(_answer, answer)
    found = answers.groupBy("block").applyInArrow(_margins(model.unseen), StructType().add("document", own).add("margin", "double"))
    return found.select(*[F.col("document")[c].alias(c) for c in others], "margin")


def with_toxicity(documents: DataFrame, model: ToxicityModel, text: str = "text") -> DataFrame:
    """All rows, with ``score`` in place of the text: the probability that it is toxic."""
    scored = with_margin(documents, model, text)
    return scored.withColumn("score", probability(F.col("margin"), model.slope, model.intercept)).drop("margin")
