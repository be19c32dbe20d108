"""Flat-array views of Arrow string columns, shared by the vectorised text operators."""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 2 << 20  # text handled at once inside a task; bounds its memory


def plain(text: pa.Array) -> pa.Array:
    """A string array without nulls (null reads as the empty text)."""
    text = text.combine_chunks() if isinstance(text, pa.ChunkedArray) else text
    return pc.fill_null(text.cast(pa.string()), "")


def blocks(text: pa.Array, size: int = BLOCK_BYTES) -> Iterator[pa.Array]:
    """Consecutive slices of about ``size`` bytes; a longer text stands alone."""
    offsets, _ = parts(text)
    start = 0
    while start < len(text):
        stop = max(start + 1, int(np.searchsorted(offsets, offsets[start] + size, side="right")) - 1)
        yield text.slice(start, stop - start)
        start = stop


def parts(text: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Offsets from zero (one more than rows) and the UTF-8 bytes of all rows."""
    if not len(text):
        return np.zeros(1, np.int64), np.zeros(0, np.uint8)
    _, offsets, data = text.buffers()
    offsets = np.frombuffer(offsets, np.int32)[text.offset : text.offset + len(text) + 1].astype(np.int64)
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return offsets - offsets[0], data[offsets[0] : offsets[-1]]


def strings(offsets: np.ndarray, data: np.ndarray) -> pa.Array:
    """String array over the given offsets into UTF-8 bytes, without copying."""
    return pa.StringArray.from_buffers(len(offsets) - 1, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data))


def starts_of(lengths: np.ndarray) -> np.ndarray:
    """Offsets from zero, one more than ``lengths``."""
    return np.concatenate([[0], np.cumsum(lengths)]).astype(np.int64)


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Indices start, start + 1, ... of every range, one range after the other."""
    offsets = starts_of(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def code_points(text: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Offsets from zero in characters, and the code points of all rows."""
    _, data = parts(text)
    codes = np.frombuffer(data.tobytes().decode("utf-8").encode("utf-32-le"), np.uint32)
    return starts_of(pc.utf8_length(text).to_numpy(zero_copy_only=False)), codes


def lists(lengths: np.ndarray, values: pa.Array | np.ndarray) -> pa.Array:
    """List array with the given row lengths."""
    return pa.ListArray.from_arrays(pa.array(starts_of(lengths).astype(np.int32)), pa.array(values))


@lru_cache(maxsize=1)
def letters() -> np.ndarray:
    """Per code point its lower-case letter, or 0 if it is no letter. Combining
    marks and the vowel signs of Indic scripts and Thai belong to their word."""
    lower = np.zeros(0x110000, np.uint32)
    for c in range(0x32000):
        if chr(c).isalpha() or 0x300 <= c < 0x370 or 0x900 <= c < 0xE80 and chr(c).isprintable() and not chr(c).isdigit():
            small = chr(c).lower()
            lower[c] = ord(small) if len(small) == 1 else c
    return lower


def spaced(text: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Like ``code_points``, with a zero after every text that keeps n-grams and
    words of two texts apart."""
    offsets, codes = code_points(text)
    offsets = offsets + np.arange(len(offsets))
    out = np.zeros(offsets[-1], np.uint32)
    inner = np.ones(len(out), bool)
    inner[offsets[1:] - 1] = False
    out[inner] = codes
    return offsets, out


@lru_cache(maxsize=1)
def unspaced() -> np.ndarray:
    """Per code point, whether its script writes words without spaces between them."""
    found = np.zeros(0x110000, bool)
    # Thai and Lao, Myanmar, Khmer, kana, Chinese characters, narrow kana, rarer Chinese characters
    for first, last in ((0xE00, 0xEFF), (0x1000, 0x109F), (0x1780, 0x17FF), (0x3040, 0x30FF), (0x31F0, 0x31FF), (0x3400, 0x9FFF), (0xF900, 0xFAFF), (0xFF66, 0xFF9F), (0x20000, 0x323AF)):
        found[first : last + 1] = True
    return found


@lru_cache(maxsize=1)
def letters_and_digits() -> np.ndarray:
    """Like ``letters``, with digits as letters."""
    lower = letters().copy()
    digits = [c for c in range(0x20000) if chr(c).isdigit()]
    lower[digits] = digits
    return lower


def word_hashes(text: pa.Array, stem: int | None = None, split: bool = False, digits: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit hash of every lower-cased word (run of letters, with ``digits``
    also of digits), and the number of words in each text. With ``stem``, only so
    many first letters count. With ``split``, scripts that do not space words have
    a word at every letter, made of that letter and the next."""
    offsets, codes = spaced(text)
    lower = (letters_and_digits() if digits else letters())[codes]
    single = (lower > 0) & unspaced()[codes] if split else np.zeros(len(codes), bool)
    edges = np.diff(((lower > 0) & ~single).astype(np.int8), prepend=0)
    starts, ends = np.flatnonzero(edges == 1), np.flatnonzero(edges == -1)
    if single.any():
        at = np.flatnonzero(single)
        starts, ends = np.concatenate([starts, at]), np.concatenate([ends, at + 1 + single[at + 1]])
        order = np.argsort(starts, kind="stable")
        starts, ends = starts[order], ends[order]
    counts = np.diff(np.searchsorted(starts, offsets))
    if not len(starts):
        return np.zeros(0, np.uint64), counts
    sizes = ends - starts if stem is None else np.minimum(ends - starts, stem)
    powers = np.multiply.accumulate(np.full(sizes.max(), 0x9E3779B97F4A7C15, np.uint64))
    terms = lower[ranges(starts, sizes)] * powers[ranges(np.zeros(len(sizes), np.int64), sizes)]
    mixed = np.add.reduceat(terms, np.cumsum(sizes) - sizes)
    return mixed ^ (mixed >> np.uint64(32)), counts


def packed(values: np.ndarray) -> bytes:
    """Numbers in few bytes, for shuffles of very many."""
    return values.nbytes.to_bytes(8, "little") + pa.compress(np.ascontiguousarray(values), codec="zstd", asbytes=True)


def unpacked(data: bytes, kind: type) -> np.ndarray:
    return np.frombuffer(pa.decompress(memoryview(data)[8:], int.from_bytes(data[:8], "little"), codec="zstd"), kind)
