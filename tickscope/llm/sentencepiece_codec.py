"""SentencePiece BPE encoding and decoding in vectorised merge rounds.

A text is cut before every space that follows another character; no piece
spans such a cut, so each distinct word of a batch is encoded once. All words
then merge together: a round finds every word's best-scored pair, joins its
occurrences from the left, and drops finished words, until no pair is left.
The ids are those of the sentencepiece library for BPE models with byte
fallback, identity normalisation and a leading dummy space.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickscope.llm import arrays

SPACE = "▁"
NO_PAIR = np.int32(2**31 - 1)


@dataclass(frozen=True)
class PieceModel:
    """Lookup tables of one vocabulary. Characters outside it are carried as
    ``size + code point`` until they are written as bytes."""

    size: int
    char_codes: np.ndarray  # code points that are pieces, ascending
    char_ids: np.ndarray
    pair_keys: np.ndarray  # left id * size + right id, ascending
    pair_ranks: np.ndarray  # 0 merges first; equal scores share a rank
    pair_ids: np.ndarray
    byte_ids: np.ndarray
    piece_offsets: np.ndarray  # bytes that each id decodes to
    piece_bytes: np.ndarray

    @classmethod
    def load(cls, path: str) -> PieceModel:
        """Read a ``.model`` file of the sentencepiece library."""
        import sentencepiece

        model = sentencepiece.SentencePieceProcessor(model_file=path)
        size = model.get_piece_size()
        names = [model.id_to_piece(i) for i in range(size)]
        special = [model.is_control(i) or model.is_unknown(i) or model.is_byte(i) for i in range(size)]
        ids = {name: i for i, name in enumerate(names) if not special[i]}
        _, ranks = np.unique([-model.get_score(i) for i in range(size)], return_inverse=True)
        pairs = sorted(
            (ids[name[:k]] * size + ids[name[k:]], ranks[i], i)
            for name, i in ids.items()
            for k in range(1, len(name))
            if name[:k] in ids and name[k:] in ids
        )
        chars = sorted((ord(" " if name == SPACE else name), i) for name, i in ids.items() if len(name) == 1)
        texts = [
            bytes([int(name[3:5], 16)]) if model.is_byte(i) else b"" if model.is_control(i)
            else " ⁇ ".encode() if model.is_unknown(i) else name.replace(SPACE, " ").encode()
            for i, name in enumerate(names)
        ]
        keys, pair_ranks, pair_ids = np.array(pairs, np.int64).reshape(-1, 3).T.copy()
        codes, char_ids = np.array(chars, np.int64).reshape(-1, 2).T.copy()
        return cls(
            size, codes, char_ids.astype(np.int32), keys, pair_ranks.astype(np.int32), pair_ids.astype(np.int32),
            np.array([model.piece_to_id(f"<0x{b:02X}>") for b in range(256)], np.int32),
            arrays.starts_of(np.array([len(t) for t in texts])), np.frombuffer(b"".join(texts), np.uint8),
        )

    def symbols(self, codes: np.ndarray) -> np.ndarray:
        """Starting symbol of every character."""
        at = np.minimum(np.searchsorted(self.char_codes, codes), len(self.char_codes) - 1)
        return np.where(self.char_codes[at] == codes, self.char_ids[at], self.size + codes.astype(np.int64)).astype(np.int32)

    def pairs(self, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Rank and merged id of each pair; NO_PAIR where it does not merge."""
        keys = left.astype(np.int64) * self.size + right
        at = np.minimum(np.searchsorted(self.pair_keys, keys), len(self.pair_keys) - 1)
        known = (self.pair_keys[at] == keys) & (left < self.size) & (right < self.size)
        return np.where(known, self.pair_ranks[at], NO_PAIR), self.pair_ids[at]


def merge_words(model: PieceModel, symbols: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Merge every word to its final symbols; returns them flat, with lengths.

    Occurrences of a word's best pair merge in one round, as long as no merge
    creates a pair that would have to go before the next occurrence.
    """
    words = np.arange(len(lengths))
    done: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = [(words[lengths == 0], lengths[lengths == 0], symbols[:0])]
    words, lengths = words[lengths > 0], lengths[lengths > 0]
    ranks = np.full(len(symbols), NO_PAIR)
    if len(symbols) > 1:
        ranks[:-1] = model.pairs(symbols[:-1], symbols[1:])[0]
    ranks[np.cumsum(lengths) - 1] = NO_PAIR
    while len(words):
        best = np.minimum.reduceat(ranks, np.cumsum(lengths) - lengths)
        live = best < NO_PAIR
        if not live.all():
            stays = np.repeat(live, lengths)
            done.append((words[~live], lengths[~live], symbols[~stays]))
            words, lengths, best, symbols, ranks = words[live], lengths[live], best[live], symbols[stays], ranks[stays]
            if not len(words):
                break
        ends = np.cumsum(lengths)
        at = np.flatnonzero(ranks == np.repeat(best, lengths))
        order = np.arange(len(at))
        run = np.maximum.accumulate(np.where(np.diff(at, prepend=-2) != 1, order, 0))
        at = at[(order - run) % 2 == 0]  # from the left, without overlap
        word = np.searchsorted(ends, at, side="right")
        merged = model.pairs(symbols[at], symbols[at + 1])[1]
        if len(at) > len(words):
            keep = _independent(model, symbols, ends - lengths, ends, at, word, merged, best)
            at, word, merged = at[keep], word[keep], merged[keep]
        symbols[at] = merged
        stays = np.ones(len(symbols), bool)
        stays[at + 1] = False
        ranks[at] = ranks[at + 1]  # NO_PAIR where the merged pair ended its word
        symbols, ranks = symbols[stays], ranks[stays]
        lengths = lengths - np.bincount(word, minlength=len(words))
        ends = np.cumsum(lengths)
        at = at - np.arange(len(at))
        inner = at[at < ends[word] - 1]
        ranks[inner] = model.pairs(symbols[inner], symbols[inner + 1])[0]
        inner = at[at > (ends - lengths)[word]] - 1
        ranks[inner] = model.pairs(symbols[inner], symbols[inner + 1])[0]
    words, lengths, symbols = (np.concatenate(x) for x in zip(*done))
    order = np.argsort(words, kind="stable")
    return symbols[arrays.ranges((np.cumsum(lengths) - lengths)[order], lengths[order])], lengths[order]


def _independent(model, symbols, starts, ends, at, word, merged, best) -> np.ndarray:
    """Which merges of a round may happen together: each word's first ones, up
    to the first that creates a pair at least as good as the merged one."""
    before = symbols[np.maximum(at - 1, 0)]
    follows = np.diff(at, prepend=-9) == 2
    before[follows] = merged[np.flatnonzero(follows) - 1]
    left = np.where(at > starts[word], model.pairs(before, merged)[0], NO_PAIR)
    after = symbols[np.minimum(at + 2, len(symbols) - 1)]
    right = np.where(at + 2 < ends[word], model.pairs(merged, after)[0], NO_PAIR)
    breaks = np.minimum(left, right) <= best[word]
    earlier = np.cumsum(breaks) - breaks
    return earlier == earlier[np.searchsorted(word, word)]


def encode_array(model: PieceModel, text: pa.Array) -> pa.Array:
    """Token ids of every text; null and empty texts have none."""
    out = [_encode_block(model, block) for block in arrays.blocks(arrays.plain(text))]
    return pa.concat_arrays(out) if out else pa.array([], pa.list_(pa.int32()))


def _encode_block(model: PieceModel, text: pa.Array) -> pa.Array:
    text = pc.replace_substring(text, SPACE, " ")
    text = pc.if_else(pc.equal(text, ""), "", pc.binary_join_element_wise(" ", text, ""))
    offsets, data = arrays.parts(text)
    space = data == 32
    cut = space.copy()
    cut[1:] &= ~space[:-1]
    filled = offsets[:-1] < offsets[1:]
    cut[offsets[:-1][filled]] = True
    cuts = np.flatnonzero(cut)
    per_text = np.diff(np.searchsorted(cuts, offsets))
    words = arrays.strings(np.append(cuts, len(data)), data).dictionary_encode()
    lengths, codes = arrays.code_points(words.dictionary)
    ids, lengths = merge_words(model, model.symbols(codes), np.diff(lengths))
    ids, lengths = _bytes_for_unknown(model, ids, lengths)
    word = words.indices.to_numpy()
    sizes = lengths[word]
    ids = ids[arrays.ranges((np.cumsum(lengths) - lengths)[word], sizes)]
    return arrays.lists(np.diff(arrays.starts_of(sizes)[arrays.starts_of(per_text)]), ids.astype(np.int32))


def _bytes_for_unknown(model: PieceModel, ids: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Write characters outside the vocabulary as one id per UTF-8 byte."""
    unknown = np.flatnonzero(ids >= model.size)
    if not len(unknown):
        return ids, lengths
    texts = [chr(c).encode() for c in ids[unknown] - model.size]
    extra = np.array([len(t) for t in texts])
    sizes = np.ones(len(ids), np.int64)
    sizes[unknown] = extra
    word = np.repeat(np.arange(len(lengths)), lengths)
    out = np.repeat(ids, sizes)
    out[arrays.ranges((np.cumsum(sizes) - sizes)[unknown], extra)] = model.byte_ids[np.frombuffer(b"".join(texts), np.uint8)]
    return out, np.bincount(word, sizes, len(lengths)).astype(np.int64)


def decode_array(model: PieceModel, ids: pa.Array) -> pa.Array:
    """Text of every id list; null lists give the empty text. Byte ids that do
    not form UTF-8 decode to replacement characters."""
    ids = ids.combine_chunks() if isinstance(ids, pa.ChunkedArray) else ids
    step = max(1, len(ids) * arrays.BLOCK_BYTES // max(1, 4 * len(ids.flatten())))
    out = [_decode_block(model, ids.slice(i, step)) for i in range(0, len(ids), step)]
    return pa.concat_arrays(out) if out else pa.array([], pa.string())


def _decode_block(model: PieceModel, ids: pa.Array) -> pa.Array:
    counts = pc.fill_null(pc.list_value_length(ids), 0).to_numpy(zero_copy_only=False)
    flat = ids.flatten().to_numpy(zero_copy_only=False)
    sizes = np.diff(model.piece_offsets)[flat]
    data = model.piece_bytes[arrays.ranges(model.piece_offsets[flat], sizes)]
    offsets = arrays.starts_of(sizes)[arrays.starts_of(counts)]
    filled = np.flatnonzero(np.diff(offsets))
    dummy = offsets[filled][data[offsets[filled]] == 32]  # the space put before every text
    lengths = np.diff(offsets)
    lengths[np.searchsorted(offsets, dummy, side="right") - 1] -= 1
    data = np.delete(data, dummy)
    offsets = arrays.starts_of(lengths)
    try:
        data.tobytes().decode("utf-8")
        return arrays.strings(offsets, data)
    except UnicodeDecodeError:
        return pa.array([data[a:b].tobytes().decode("utf-8", "replace") for a, b in zip(offsets, offsets[1:])], pa.string())


def encode(text: str | Column, model: PieceModel) -> Column:
    """Column of token ids (``array<int>``) of a text column."""

    @F.arrow_udf("array<int>")
    def token_ids(batch: pa.Array) -> pa.Array:
        return encode_array(model, batch)

    return token_ids(text)


def decode(ids: str | Column, model: PieceModel) -> Column:
    """Column of texts that the token ids stand for."""

    @F.arrow_udf("string")
    def token_text(batch: pa.Array) -> pa.Array:
        return decode_array(model, batch)

    return token_text(ids)


def digests(documents: DataFrame, model: PieceModel) -> DataFrame:
    """Per document: number of ids, and digests of its ids and of the text they
    decode to. Null texts count as empty; columns other than ``doc_id`` and
    ``text`` are ignored; repeated rows are encoded each for itself."""

    @F.arrow_udf("struct<ids:array<int>, text:string>")
    def roundtrip(batch: pa.Array) -> pa.Array:
        ids = encode_array(model, batch)
        return pa.StructArray.from_arrays([ids, decode_array(model, ids)], ["ids", "text"])

    return documents.select("doc_id", roundtrip("text").alias("both")).select(
        "doc_id",
        F.size("both.ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("both.ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2(F.col("both.text"), 256).alias("decoded_sha256"),
    )
