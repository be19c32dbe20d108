"""Small filters over many keys, which keep rows without a partner out of a join's shuffle.

A filter lets every key through that it was built from, and a few others; the
join decides.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

LARGEST = 27  # 2^27 bits are 16 MB; a fuller filter lets more other keys through


def key_filter(keys: DataFrame) -> np.ndarray:
    """Filter over the evenly spread 64-bit numbers in column ``key``. Each sets
    two bits, found by either half of the number."""
    bits = min(LARGEST, max(6, int(np.ceil(np.log2(8 * keys.count() + 1)))))
    halves = F.array(F.shiftrightunsigned("key", 64 - bits), F.col("key").bitwiseAND((1 << bits) - 1))
    slots = keys.select(F.explode(halves).alias("slot"))
    number = F.shiftrightunsigned("slot", 6).cast("int").alias("number")
    rows = slots.groupBy(number).agg(F.bit_or(F.expr("shiftleft(1L, cast(slot & 63 as int))")).alias("bits")).toArrow()
    found = np.zeros(1 << (bits - 6), np.uint64)
    found[rows["number"].to_numpy()] = rows["bits"].to_numpy().view(np.uint64)
    return found


def passing(found: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Positions of the keys that the filter lets through."""
    bits = len(found).bit_length() + 5

    def bit(slot: np.ndarray) -> np.ndarray:
        return (found[slot >> np.uint64(6)] >> (slot & np.uint64(63)) & np.uint64(1)).astype(bool)

    at = np.flatnonzero(bit(keys >> np.uint64(64 - bits)))
    return at[bit(keys[at] & np.uint64((1 << bits) - 1))]


def passes(found: np.ndarray, key: Column) -> Column:
    @F.arrow_udf("boolean")
    def let_through(key: pa.Array) -> pa.Array:
        out = np.zeros(len(key), bool)
        out[passing(found, key.to_numpy(zero_copy_only=False).view(np.uint64))] = True
        return pa.array(out)

    return let_through(key)
