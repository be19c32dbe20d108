"""Binary files of token ids with direct access to every token.

Ids are stored as directly addressable codes: the lowest eight bits of every id
form the first level; a bitmap marks the ids that go on, whose next eight bits
form the second level, and so on. Counts of set bits kept with the bitmap tell
where an id continues, so any token is read without decoding those before it.

A file is a row of segments. A segment holds whole documents: its header, the
documents' ids and first tokens, and the levels.
"""

from __future__ import annotations

import uuid
import zlib
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickscope.llm import arrays
from tickscope.llm.tables import stored

MAGIC = 0x31434144  # "DAC1"
SEGMENT_TOKENS = 4 << 20
MANIFEST = "part int, file string, at long, size long, before long, tokens long"


@dataclass(frozen=True)
class DirectCodes:
    """Levels of (8-bit chunks, 64-bit bitmap words, set bits before each word)."""

    levels: list[tuple[np.ndarray, np.ndarray, np.ndarray]]

    @classmethod
    def encode(cls, ids: np.ndarray) -> DirectCodes:
        levels, rest = [], np.asarray(ids, np.uint32)
        while len(rest) or not levels:
            more = rest > 255
            bits = np.packbits(np.append(more, np.zeros(-len(more) % 64, bool)), bitorder="little").view(np.uint64)
            ranks = np.cumsum(np.bitwise_count(bits), dtype=np.uint32) - np.bitwise_count(bits)
            levels.append(((rest & 255).astype(np.uint8), bits, ranks.astype(np.uint32)))
            rest = rest[more] >> 8
        return cls(levels)

    def __getitem__(self, positions: np.ndarray) -> np.ndarray:
        """Ids at any positions, in the order asked for."""
        out = np.zeros(len(positions), np.uint32)
        at, into = np.asarray(positions, np.int64), np.arange(len(positions))
        for level, (chunks, bits, ranks) in enumerate(self.levels):
            out[into] |= chunks[at].astype(np.uint32) << np.uint32(8 * level)
            word, bit = bits[at >> 6], (at & 63).astype(np.uint64)
            more = (word >> bit) & np.uint64(1) == 1
            word, bit, into, block = word[more], bit[more], into[more], at[more] >> 6
            if not len(into):
                break
            at = ranks[block].astype(np.int64) + np.bitwise_count(word & ((np.uint64(1) << bit) - np.uint64(1)))
        return out

    def all(self) -> np.ndarray:
        """Every id in order, faster than asking for each position."""
        rest = np.zeros(0, np.uint32)
        for chunks, bits, _ in reversed(self.levels):
            ids = chunks.astype(np.uint32)
            more = np.unpackbits(bits.view(np.uint8), count=len(ids), bitorder="little").view(bool)
            ids[more] |= rest << np.uint32(8)
            rest = ids
        return rest


def write_segment(documents: np.ndarray, starts: np.ndarray, ids: np.ndarray) -> bytes:
    """``starts`` has one entry more than ``documents``."""
    codes = DirectCodes.encode(ids)
    header = np.array([MAGIC, len(documents), len(codes.levels), *[len(c) for c, _, _ in codes.levels]], "<i8")
    parts = [header, documents.astype("<i8"), starts.astype("<i8")]
    for chunks, bits, ranks in codes.levels:
        parts += [bits.astype("<u8"), ranks.astype("<u4"), chunks]
    return b"".join(p.tobytes() for p in parts)


def read_segment(data: bytes) -> tuple[np.ndarray, np.ndarray, DirectCodes]:
    """Document ids, first tokens, and the codes, all as views of ``data``."""
    at = 0

    def take(kind: str, n: int) -> np.ndarray:
        nonlocal at
        found = np.frombuffer(data, kind, n, at)
        at += found.nbytes
        return found

    magic, n, depth = take("<i8", 3).tolist()
    if magic != MAGIC:
        raise ValueError("not a token segment")
    sizes = take("<i8", depth).tolist()
    documents, starts, levels = take("<i8", n), take("<i8", n + 1), []
    for size in sizes:
        words = -(-size // 64)
        bits, ranks = take("<u8", words), take("<u4", words)
        levels.append((take("u1", size), bits, ranks))
    return documents, starts, DirectCodes(levels)


def _open(path: str):
    from pyarrow import fs

    return fs.FileSystem.from_uri(path)


def write_token_files(documents: DataFrame, encode: Callable[[pa.Array], pa.Array], end_id: int, folder: str) -> DataFrame:
    """Encode ``text``, append ``end_id`` to each document, and write the ids in
    ascending ``doc_id`` order to new files in ``folder``, which all executors
    and the driver share.

    Returns the manifest, one row per segment. Each attempt of a task writes a
    file of its own, and only files of successful attempts are in the manifest.
    """

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part = TaskContext.get().partitionId()
        name = f"{folder}/tokens-{part:06d}-{uuid.uuid4().hex}.dac"
        held, size, at, before, file = [], 0, 0, 0, None

        def flush() -> pa.RecordBatch:
            nonlocal held, size, at, before
            numbers, counts, ids = (np.concatenate(column) for column in zip(*held))
            data = write_segment(numbers, arrays.starts_of(counts), ids)
            file.write(data)
            row = [part, name, at, len(data), before, size]
            at, before, held, size = at + len(data), before + size, [], 0
            return pa.RecordBatch.from_arrays([pa.array([v], t) for v, t in zip(row, (pa.int32(), pa.string(), *[pa.int64()] * 4))], ["part", "file", "at", "size", "before", "tokens"])

        for batch in batches:
            for first in range(0, batch.num_rows, 1024):
                rows = batch.slice(first, 1024)
                encoded = encode(rows.column("text"))
                counts = np.diff(encoded.offsets.to_numpy()) + 1
                ids = np.full(counts.sum(), end_id, np.uint32)
                own = np.ones(len(ids), bool)
                own[np.cumsum(counts) - 1] = False
                ids[own] = encoded.values.to_numpy()
                if file is None:
                    system, path = _open(name)
                    file = system.open_output_stream(path)
                held.append((rows.column("doc_id").to_numpy(), counts, ids))
                size += len(ids)
                if size >= SEGMENT_TOKENS:
                    yield flush()
        if held:
            yield flush()
        if file is not None:
            file.close()

    system, path = _open(folder)
    system.create_dir(path)
    ordered = documents.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    return stored(ordered.mapInArrow(write, MANIFEST), "token-manifest")


def read_documents(manifest: DataFrame) -> DataFrame:
    """Per document, read from the files: ``doc_id``, ``start`` (tokens of all
    documents before it), ``n_tokens`` and ``ids_crc32`` (of its ids as
    little-endian 32-bit numbers)."""
    # One row per file is enough to place all of them.
    files = manifest.groupBy("part").agg(F.sum("tokens").alias("tokens"))
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    files = files.select("part", F.coalesce(F.sum("tokens").over(earlier), F.lit(0)).alias("base"))
    segments = manifest.join(files, "part").select("file", "at", "size", (F.col("base") + F.col("before")).alias("first"))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                system, path = _open(row["file"])
                with system.open_input_file(path) as file:
                    documents, starts, codes = read_segment(file.read_at(row["size"], row["at"]))
                ids = memoryview(codes.all().astype("<u4", copy=False)).cast("B")
                crc = [zlib.crc32(ids[4 * a : 4 * b]) for a, b in zip(starts[:-1].tolist(), starts[1:].tolist())]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(documents), pa.array(starts[:-1] + row["first"]), pa.array(np.diff(starts)), pa.array(crc, pa.int64())],
                    ["doc_id", "start", "n_tokens", "ids_crc32"],
                )

    # The rows are few and small but stand for much work: ask for as many tasks as wrote the files.
    tasks = (manifest.agg(F.max("part")).first()[0] or 0) + 1
    return segments.repartition(tasks).mapInArrow(read, "doc_id long, start long, n_tokens long, ids_crc32 long")
