"""How often each 64-bit key occurs in a corpus, as a coarse table small enough to broadcast.

The table has cells of four bits. A cell holds the logarithm of the highest
count among its keys, so a key that occurs more than once never looks like one
that occurs once; the reverse can happen and only costs work. The number of
cells follows the number of keys up to a fixed limit.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame

# Keys that one task counts at a time, and the limits of the table, in cells.
PART_KEYS = 1 << 21
FEWEST_CELLS, MOST_CELLS = 1 << 16, 1 << 29
# A task reports a key at most this often among as many keys, so a key in every text stays cheap.
MOST_AT_ONCE = 8


def _bits(number: int) -> int:
    return max(0, int(number) - 1).bit_length()


def _cell(keys: np.ndarray, cells: int) -> np.ndarray:
    return (keys >> np.uint64(64 - _bits(cells))).astype(np.int64)


def levels(table: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Rounded-down binary logarithm of each key's count, or more; 0 for a key that occurs once."""
    at = _cell(keys, 2 * len(table))
    return (table[at >> 1] >> (4 * (at & 1)).astype(np.uint8)) & np.uint8(15)


def count(rows: DataFrame, keys_of: Callable[[pa.RecordBatch], Iterable[np.ndarray]], total: int) -> Broadcast:
    """Broadcast the table of about ``total`` keys that ``keys_of`` finds in the batches of ``rows``.

    Keys are dealt to parts by their first bits and travel as 32 further bits,
    which tell them apart well enough for counts that may only be too high.
    """
    parts = _bits(total / PART_KEYS)
    cells = max(FEWEST_CELLS, 2 << parts, min(MOST_CELLS, 1 << _bits(total / 2)))
    share = cells >> parts

    def gather(batches):
        held, size = [], 0
        for batch in batches:
            for keys in keys_of(batch):
                held.append(keys)
                size += len(keys)
                if size >= PART_KEYS:
                    yield np.concatenate(held)
                    held, size = [], 0
        if held:
            yield np.concatenate(held)

    def deal(batches):
        for keys in gather(batches):
            keys, n = np.unique(keys, return_counts=True)
            keys = np.repeat(keys, np.minimum(n, MOST_AT_ONCE))
            edges = np.searchsorted(keys >> np.uint64(63 - parts) >> np.uint64(1), np.arange((1 << parts) + 1, dtype=np.uint64))
            short = (keys >> np.uint64(32 - parts)).astype(np.uint32)
            filled = [i for i in range(1 << parts) if edges[i] < edges[i + 1]]
            yield pa.RecordBatch.from_pydict({"part": pa.array(filled, pa.int32()),
                                              "keys": pa.array([short[edges[i]:edges[i + 1]].tobytes() for i in filled], pa.binary())})

    def tally(key, table):
        keys = np.sort(np.concatenate([np.frombuffer(k, np.uint32) for k in table.column("keys").to_pylist()]))
        first = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))
        n = np.diff(np.append(first, len(keys)))
        at = (keys[first] >> np.uint32(32 - _bits(share))).astype(np.int64) if share > 1 else np.zeros(len(first), np.int64)
        cell = np.flatnonzero(np.concatenate([[True], at[1:] != at[:-1]]))
        level = np.zeros(share, np.uint8)
        level[at[cell]] = np.maximum.reduceat(np.minimum(np.log2(n), 15).astype(np.uint8), cell)
        return pa.table({"part": pa.array([key[0].as_py()], pa.int32()),
                         "cells": pa.array([(level[::2] | level[1::2] << 4).tobytes()], pa.binary())})

    counted = rows.mapInArrow(deal, "part int, keys binary").groupBy("part").applyInArrow(tally, "part int, cells binary")
    whole = np.zeros((1 << parts, share // 2), np.uint8)
    for row in counted.toLocalIterator():
        whole[row["part"]] = np.frombuffer(row["cells"], np.uint8)
    return rows.sparkSession.sparkContext.broadcast(whole.reshape(-1))
