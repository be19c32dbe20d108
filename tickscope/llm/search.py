"""Exact top-k text search by BM25 over a stored inverted index with block maxima.

The index is written once, a row for each block of documents: every term of the
block with the documents that have it. Queries are answered many at a time. A
block whose largest weights cannot beat a query's k-th best score so far is
skipped for that query. Otherwise terms that many queries and documents share
are scored by one matrix product, rarer ones along their lists, and only
documents that may be among the best get an exact score. Weights use the
statistics of the whole corpus, so the best results of all tasks merge into the
exact answer.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickscope.llm import arrays
from tickscope.llm.tables import stored

K1, B = 1.2, 0.75
QUERIES_TOGETHER = 4000
TERMS_TOGETHER = 2_000_000  # query terms held by a task at once
PAIRS_TOGETHER = 1 << 20  # pairs of a query's and a document's term handled at once
DENSE = 750  # terms shared by more than one in so many pairs go into the matrix product
ROOM = 1 + 1e-3  # for the rounding of single-precision scores
INDEX = {"ids": np.int64, "lengths": np.int64, "terms": np.uint64, "documents": np.uint32, "rows": np.uint32, "counts": np.uint32}


def _term_counts(text: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Row, term and count of every distinct term of each text, by term and row, and the texts' lengths in words."""
    terms, lengths = arrays.word_hashes(text, digits=True)
    order = np.argsort(terms, kind="stable")
    terms, rows = terms[order], np.repeat(np.arange(len(lengths)), lengths)[order]
    first = np.flatnonzero(np.append(True, (terms[1:] != terms[:-1]) | (rows[1:] != rows[:-1]))[: len(terms)])
    return rows[first], terms[first], np.diff(np.append(first, len(terms))), lengths


def _postings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        at = 0
        for block in arrays.blocks(arrays.plain(batch.column("text"))):
            rows, terms, counts, _ = _term_counts(block)
            ids = batch.column("id").slice(at, len(block))
            at += len(block)
            yield pa.RecordBatch.from_arrays([ids.take(pa.array(rows)), pa.array(terms.view(np.int64)), pa.array(counts)], ["id", "term", "n"])


def _index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A row for each block of documents: its terms, in how many documents each is, and these documents with their counts."""
    for batch in batches:
        ids, at = batch.column("id").to_numpy(), 0
        for block in arrays.blocks(arrays.plain(batch.column("text"))):
            rows, terms, counts, lengths = _term_counts(block)
            terms, documents = np.unique(terms, return_counts=True)
            columns = (ids[at : at + len(block)], lengths, terms, documents, rows, counts)
            at += len(block)
            packed = [pa.array([column.astype(kind).tobytes()], pa.binary()) for column, kind in zip(columns, INDEX.values())]
            yield pa.RecordBatch.from_arrays(packed, list(INDEX))


def _unpacked(batch: pa.RecordBatch) -> Iterator[list[np.ndarray]]:
    """The columns of every block in a batch of index rows."""
    for row in range(batch.num_rows):
        yield [np.frombuffer(column[row].as_buffer(), INDEX[name]) for name, column in zip(batch.schema.names, batch.columns)]


def _document_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Documents with each term; term 0 counts documents and words."""
    for batch in batches:
        for lengths, terms, documents in _unpacked(batch):
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(np.append(terms.view(np.int64), 0)),
                    pa.array(np.append(documents.astype(np.int64), len(lengths))),
                    pa.array(np.append(np.zeros(len(terms), np.int64), lengths.sum())),
                ],
                ["term", "documents", "words"],
            )


class _Queries:
    """Queries numbered from 0, with their weights listed by term and by query."""

    def __init__(self, terms: np.ndarray, query: np.ndarray, weight: np.ndarray):
        self.terms, first, term = np.unique(terms, return_index=True, return_inverse=True)  # lists come in order of terms
        self.offsets, self.query, self.weight = np.append(first, len(terms)), query, weight
        order = np.argsort(query, kind="stable")
        self.term_of, self.weight_of = term[order], weight[order]
        self.sizes = np.bincount(query)
        self.starts = arrays.starts_of(self.sizes)
        # Whole multiples of a power of two add up exactly, so the order of
        # terms does not matter and equal documents rank as equal.
        self.scale = 2.0 ** (51 - np.ceil(np.log2(np.bincount(query, weight) * (K1 + 1) + 1e-300)))

    def exact(self, query: np.ndarray, terms: np.ndarray, weights: np.ndarray, held: np.ndarray) -> np.ndarray:
        """Scores of one document for some queries; ``held`` is a zero for each term, and is left so."""
        held[terms] = weights
        sizes = self.sizes[query]
        entries = arrays.ranges(self.starts[query], sizes)
        parts = np.rint(held[self.term_of[entries]] * self.weight_of[entries] * np.repeat(self.scale[query], sizes))
        held[terms] = 0
        return np.add.reduceat(parts, arrays.starts_of(sizes)[:-1]) / self.scale[query]


def _search_block(block: list[np.ndarray], queries: _Queries, least: np.ndarray, k: int, mean_length: float, held: np.ndarray) -> Iterator[tuple]:
    """Yield (query, document, score) of documents that may be among a query's
    best; ``least`` is the k-th best score of every query so far."""
    ids, lengths, found, documents, rows, counts = block
    if not len(found):
        return
    at = np.minimum(np.searchsorted(queries.terms, found), len(queries.terms) - 1)
    known = queries.terms[at] == found
    if not known.any():
        return
    posting = np.repeat(known, documents)
    at, documents, rows, counts = at[known], documents[known].astype(np.int64), rows[posting].astype(np.int64), counts[posting]
    term = np.repeat(np.arange(len(at)), documents)
    weights = counts * (K1 + 1) / (counts + K1 * (1 - B + B * lengths[rows] / mean_length))

    asked = queries.offsets[at + 1] - queries.offsets[at]
    entries = arrays.ranges(queries.offsets[at], asked)
    query, weight, of = queries.query[entries], queries.weight[entries], np.repeat(np.arange(len(at)), asked)
    largest = np.maximum.reduceat(weights, arrays.starts_of(documents)[:-1])
    bound = np.bincount(query, weight * largest[of], len(least))
    live = np.flatnonzero((bound > 0) & (bound * ROOM >= least))
    if not len(live):
        return
    place = np.full(len(least), -1)
    place[live] = np.arange(len(live))
    query = place[query]
    if len(live) < len(least):
        kept = query >= 0
        query, weight, of = query[kept], weight[kept], of[kept]
        asked = np.bincount(of, minlength=len(at))

    dense = asked * documents * DENSE > len(live) * len(ids)
    column = np.cumsum(dense) - 1
    wanted, index = np.zeros((len(live), dense.sum()), np.float32), np.zeros((dense.sum(), len(ids)), np.float32)
    often, common = dense[of], dense[term]
    wanted[query[often], column[of[often]]] = weight[often]
    index[column[term[common]], rows[common]] = weights[common]
    scores = wanted @ index
    flat, first, single = scores.reshape(-1), arrays.starts_of(asked), weight.astype(np.float32)
    rare = np.flatnonzero(~common & (asked[term] > 0))
    pairs = np.cumsum(asked[term[rare]])
    for part in np.split(rare, np.searchsorted(pairs, np.arange(PAIRS_TOGETHER, pairs[-1], PAIRS_TOGETHER)) if len(rare) else []):
        many = asked[term[part]]
        entry = arrays.ranges(first[term[part]], many)
        np.add.at(flat, query[entry] * len(ids) + np.repeat(rows[part], many), single[entry] * np.repeat(weights[part].astype(np.float32), many))

    line = least[live] / ROOM
    if len(ids) > k:
        busy = np.flatnonzero(np.count_nonzero(scores >= line[:, None].astype(np.float32), axis=1) > k)
        line[busy] = np.maximum(line[busy], np.partition(scores[busy], -k, axis=1)[:, -k] / ROOM)
    q, d = np.nonzero((scores > 0) & (scores >= line[:, None].astype(np.float32)))
    by_row = np.argsort(rows.astype(np.min_scalar_type(len(ids))), kind="stable")
    ends = np.searchsorted(rows[by_row], np.arange(len(ids) + 1))
    order = np.argsort(d, kind="stable")
    q, d = live[q[order]], d[order]
    starts = np.flatnonzero(np.diff(d, prepend=-1))
    for start, stop in zip(starts, np.append(starts[1:], len(d))):
        own = by_row[ends[d[start]] : ends[d[start] + 1]]
        yield q[start:stop], ids[d[start:stop]], queries.exact(q[start:stop], at[term[own]], weights[own], held)


def search(documents: DataFrame, queries: DataFrame, k: int = 10, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The ``k`` best documents for each query: ``query_id``, ``rank``, ``doc_id``
    and BM25 ``score``; equal scores are ranked by document id.

    Both tables have a ``key`` and a ``text``; words are runs of
    letters and digits in whole texts, and one that a query repeats counts as often. Documents that share no word with a
    query are no results, so null and empty queries have none. Other columns are
    ignored. Queries are answered ``QUERIES_TOGETHER`` at a time, each time
    against the whole index, so tasks hold a bounded number of them.
    """
    rows = documents.select(F.col(key).alias("id"), F.col(text).alias("text"))
    asked = queries.select(F.col(key).alias("id"), F.col(text).alias("text")).mapInArrow(_postings, "id long, term long, n long")
    asked = stored(asked, "query-terms")
    index = stored(rows.mapInArrow(_index, ", ".join(f"{name} binary" for name in INDEX)), "text-index")
    counted = index.select("lengths", "terms", "documents").mapInArrow(_document_counts, "term long, documents long, words long")
    terms = asked.select("term").union(asked.sparkSession.range(1).select(F.lit(0).cast("long"))).distinct()
    counted = stored(counted.join(terms, "term", "left_semi").groupBy("term").agg(F.sum("documents").alias("documents"), F.sum("words").alias("words")), "term-statistics")
    total = counted.where("term = 0").first()
    size, words = (total["documents"], total["words"]) if total else (0, 0)
    mean_length = max(words / max(size, 1), 1e-9)
    rarity = F.log(1 + (size - F.col("documents") + 0.5) / (F.col("documents") + 0.5))
    weighted = stored(asked.join(counted.where("term <> 0"), "term").select("id", "term", (F.col("n") * rarity).alias("weight")), "query-weights")
    # Group queries by id ranges that hold a bounded number of queries and terms.
    sizes = weighted.groupBy("id").agg(F.count("*").alias("terms"))
    groups, held, many = [], 0, 0
    for row in sizes.orderBy("id").toLocalIterator():
        if not groups or held == QUERIES_TOGETHER or many + row["terms"] > TERMS_TOGETHER:
            groups.append([row["id"], row["id"]])
            held = many = 0
        groups[-1][1], held, many = row["id"], held + 1, many + row["terms"]
    found = [_answer(index, weighted.where(F.col("id").between(*group)), k, mean_length) for group in groups]
    schema = "query_id long, doc_id long, score double"
    best = reduce(DataFrame.union, found) if found else documents.sparkSession.createDataFrame([], schema)
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "doc_id")
    return best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "doc_id", "score")


def _answer(index: DataFrame, weighted: DataFrame, k: int, mean_length: float) -> DataFrame:
    group = weighted.toArrow()  # bounded by QUERIES_TOGETHER and TERMS_TOGETHER
    ids, query = np.unique(group["id"].to_numpy(), return_inverse=True)
    terms, weight = group["term"].to_numpy().view(np.uint64), group["weight"].to_numpy()
    order = np.lexsort((query, terms))
    terms, query, weight = terms[order], query[order], weight[order]

    def answer(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        queries = _Queries(terms, query, weight)
        least, held = np.zeros(len(ids)), np.zeros(len(queries.terms))
        best = [np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0)]
        for batch in batches:
            for block in _unpacked(batch):
                found = [best, *_search_block(block, queries, least, k, mean_length, held)]
                best = _top([np.concatenate(column) for column in zip(*found)], k)
                full = np.flatnonzero(np.bincount(best[0], minlength=len(ids)) == k)
                least[full] = best[2][np.searchsorted(best[0], full, side="right") - 1]
        yield pa.RecordBatch.from_arrays([pa.array(ids[best[0]]), pa.array(best[1]), pa.array(best[2])], ["query_id", "doc_id", "score"])

    return index.mapInArrow(answer, "query_id long, doc_id long, score double")


def _top(found: list[np.ndarray], k: int) -> list[np.ndarray]:
    """The k best (query, document, score) of each query."""
    query, document, score = found
    order = np.lexsort((document, -score, query))
    query = query[order]
    place = np.arange(len(query)) - np.searchsorted(query, query)
    order = order[place < k]
    return [found[0][order], document[order], score[order]]
