"""A bounded bitmap of keys that tasks consult before they send rows to a shuffle.

The bitmap grows with the number of keys up to a fixed size, so it can be
broadcast. It has no false negatives: a row that matters always passes, and a
row that passes by chance is only sent in vain.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlab.llm.arrays import mix

# Bits for each key, and the limits of the bitmap.
KEY_BITS = 16
FEWEST_BITS, MOST_BITS = 1 << 16, 1 << 31
_BLOCK = 1 << 20


def _places(keys: np.ndarray, bits: int) -> np.ndarray:
    return (mix(keys.view(np.uint64)) & np.uint64(bits - 1)).astype(np.int64)


def build(keys: DataFrame, column: str, bits: int | None = None) -> Broadcast:
    """Broadcast a bitmap over the long ``column``, with ``bits`` bits (a power of two) or as many as its rows ask for."""
    if bits is None:
        bits = min(MOST_BITS, max(FEWEST_BITS, 1 << (KEY_BITS * keys.count()).bit_length()))
    block = min(_BLOCK, bits)

    def fill(batches):
        seen = np.zeros(bits // 8, np.uint8)
        for batch in batches:
            places = np.unique(_places(batch.column(0).to_numpy(zero_copy_only=False), bits))
            at, first = np.unique(places >> 3, return_index=True)
            if len(at):
                seen[at] |= np.bitwise_or.reduceat(np.uint8(128) >> (places & 7).astype(np.uint8), first)
        rows = [(i, part.tobytes()) for i, part in enumerate(seen.reshape(-1, block // 8)) if part.any()]
        yield pa.RecordBatch.from_pydict({"block": pa.array([r[0] for r in rows], pa.int32()),
                                          "map": pa.array([r[1] for r in rows], pa.binary())})

    def unite(key, table):
        maps = [np.frombuffer(m, np.uint8) for m in table.column("map").to_pylist()]
        return pa.table({"block": pa.array([key[0].as_py()], pa.int32()),
                         "map": pa.array([np.bitwise_or.reduce(maps).tobytes()], pa.binary())})

    parts = (keys.select(F.col(column).cast("long")).where(F.col(column).isNotNull())
             .mapInArrow(fill, "block int, map binary")
             .groupBy("block").applyInArrow(unite, "block int, map binary"))
    whole = np.zeros((bits // block, block // 8), np.uint8)
    for row in parts.toLocalIterator():
        whole[row["block"]] = np.frombuffer(row["map"], np.uint8)
    return keys.sparkSession.sparkContext.broadcast(whole.reshape(-1))


def passes(bitmap: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Which ``keys`` may be in the bitmap."""
    at = _places(keys, 8 * len(bitmap))
    return (bitmap[at >> 3] >> (7 - (at & 7)).astype(np.uint8)) & 1 == 1
