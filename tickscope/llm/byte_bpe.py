"""Token ids of the tokenizers library's byte-level BPE, one call per distinct word.

Byte-level BPE never merges across the start of a word that follows a space, so
a batch is cut there, each distinct part is encoded by the library once, and
the ids are put back in order. A worker remembers parts that it has met.
"""

from __future__ import annotations

import os
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tickscope.llm import arrays

TOGETHER = 1000  # words passed to the library as one text
REMEMBERED = 800_000  # words whose ids a worker keeps, about 180 MB
BLOCK_BYTES = 8 << 20  # text handled at once
# At most one space, and then neither white space nor the start of a special token.
WORD = r"^ ?[^\s\v\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}<]+$"


@lru_cache(maxsize=2)
def _tokenizer(definition: str):
    from tokenizers import Tokenizer

    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already runs one task per core
    tokenizer = Tokenizer.from_str(definition)
    sizes = np.zeros(tokenizer.get_vocab_size(), np.int64)
    for token, i in tokenizer.get_vocab().items():
        sizes[i] = len(token)  # the byte alphabet has one character per byte
    return tokenizer, sizes, {}


def encode_array(definition: str, text: pa.Array) -> pa.Array:
    """Ids of every text, without added special tokens; null reads as empty.
    ``definition`` is the content of the tokenizer's JSON file."""
    out = [_encode_block(definition, block) for block in arrays.blocks(arrays.plain(text), BLOCK_BYTES)]
    return pa.concat_arrays(out) if out else pa.array([], pa.list_(pa.uint32()))


def _encode_block(definition: str, text: pa.Array) -> pa.Array:
    offsets, data = arrays.parts(text)
    # Cut before a space next to a visible ASCII character: it always starts a new token.
    visible = (data > 32) & (data < 127)
    cut = np.zeros(len(data), bool)
    cut[1:] = (data[1:] == 32) & (visible[:-1] | np.append(visible[2:], False))
    line = np.flatnonzero((data[1:-1] == 10) & visible[:-2] & visible[2:]) + 1
    cut[line] = cut[line + 1] = True  # a line break between visible characters stands alone
    cut[offsets[:-1][offsets[:-1] < offsets[1:]]] = True
    cuts = np.flatnonzero(cut)
    per_text = np.diff(np.searchsorted(cuts, offsets))
    words = arrays.strings(np.append(cuts, len(data)), data).dictionary_encode()
    found = _encode_words(definition, words.dictionary.to_pylist())
    lengths = np.fromiter(map(len, found), np.int64, len(found)) // 4
    ids = np.frombuffer(b"".join(found), np.uint32)
    word = words.indices.to_numpy()
    sizes = lengths[word]
    ids = ids[arrays.ranges((np.cumsum(lengths) - lengths)[word], sizes)]
    return arrays.lists(np.diff(arrays.starts_of(sizes)[arrays.starts_of(per_text)]), ids)


def _encode_words(definition: str, words: list[str]) -> list[bytes]:
    """The ids of each word, as 32-bit numbers."""
    tokenizer, token_bytes, known = _tokenizer(definition)
    found = list(map(known.get, words))
    missing = [i for i, ids in enumerate(found) if ids is None]
    new = pa.array([words[i] for i in missing], pa.string())
    plain = pc.match_substring_regex(new, WORD)
    # Line breaks between words keep them apart; each is a token of its own.
    joined = pc.binary_join_element_wise("\n", new.filter(plain), "")
    offsets, data = arrays.parts(joined)
    edges = offsets[np.append(np.arange(0, len(joined), TOGETHER), len(joined))]
    texts = [data[a:b].tobytes().decode() for a, b in zip(edges, edges[1:])]
    ids = [np.array(e.ids, np.uint32) for e in tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
    ids = np.concatenate([*ids, np.zeros(0, np.uint32)])
    ends = np.searchsorted(np.cumsum(token_bytes[ids]), offsets, side="right") * 4
    data = ids.tobytes()
    of_plain = iter([data[a + 4 : b] for a, b in zip(ends[:-1].tolist(), ends[1:].tolist())])
    others = tokenizer.encode_batch_fast(new.filter(pc.invert(plain)).to_pylist(), add_special_tokens=False)
    of_others = iter([np.array(e.ids, np.uint32).tobytes() for e in others])
    for i, is_plain in zip(missing, plain.to_pylist()):
        found[i] = next(of_plain if is_plain else of_others)
    known.update((words[i], found[i]) for i in missing[: max(0, REMEMBERED - len(known))])
    return found
