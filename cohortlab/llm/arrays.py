"""Vectorised text primitives for Arrow batches: words, slice hashes, window anchors.

All functions work on the concatenated UTF-8 bytes of several documents, with
an offsets array that says where each document begins, so a batch of short
texts costs a few NumPy calls and never a Python loop over words.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Texts are handled in slices of about this many bytes, which bounds the
# temporary arrays; one longer text forms a slice of its own.
SLICE_BYTES = 2 << 20

_BASE = np.uint64(0x9E3779B97F4A7C15 | 1)
_BASE_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))
_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every output bit depends on every input bit."""
    x = x ^ (x >> np.uint64(30))
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


BYTE_SYMBOLS = mix(np.arange(1, 257, dtype=np.uint64) * _BASE)
SPACE = np.zeros(256, bool)
SPACE[[0x20, *range(0x09, 0x0E)]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32


def _power_tables(n: int) -> list[np.ndarray]:
    if len(_powers[0]) < n:
        size = max(n, SLICE_BYTES + 1)
        for i, base in enumerate((_BASE, _BASE_INVERSE)):
            table = np.full(size, base, np.uint64)
            table[0] = 1
            _powers[i] = np.cumprod(table, dtype=np.uint64)
    return _powers


class SliceHash:
    """Prefix polynomial hashes (mod 2**64): the hash of any slice in constant time."""

    def __init__(self, symbols: np.ndarray):
        power, self._inverse = _power_tables(len(symbols) + 1)
        self._prefix = np.zeros(len(symbols) + 1, np.uint64)
        np.cumsum(symbols * power[:len(symbols)], out=self._prefix[1:])

    def __call__(self, start: np.ndarray, length) -> np.ndarray:
        return (self._prefix[start + length] - self._prefix[start]) * self._inverse[start]


def text_slices(column: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(first row, offsets, bytes) of runs of texts; a null text counts as empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = pc.fill_null(column.cast(pa.large_binary()), b"")
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    first = 0
    while first < len(column):
        last = int(np.searchsorted(offsets, offsets[first] + SLICE_BYTES, "right")) - 1
        last = min(max(last, first + 1), len(column))
        part = offsets[first:last + 1]
        yield first, part - part[0], data[part[0]:part[-1]]
        first = last


def words(offsets: np.ndarray, data: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(starts, ends, word offsets of the documents) of all words ``[^\\x20\\x09-\\x0D]+``."""
    space = SPACE[data]
    edge = np.ones(len(data) + 1, bool)
    edge[1:] = False
    edge[offsets] = True
    before = edge.copy()
    before[1:] |= space
    after = edge
    after[:-1] |= space
    after[-1] = True
    starts = np.flatnonzero(~space & before[:-1])
    ends = np.flatnonzero(~space & after[1:]) + 1
    return starts, ends, np.searchsorted(starts, offsets)


def word_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """One 64-bit hash per word, equal for equal words wherever they stand."""
    return mix(SliceHash(BYTE_SYMBOLS[data])(starts, ends - starts) + (ends - starts).astype(np.uint64))


def ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The concatenation of ``arange(start, start + count)`` for each pair."""
    if not len(counts):
        return np.zeros(0, np.int64)
    before = np.cumsum(counts) - counts
    return np.arange(int(counts.sum())) + np.repeat(starts - before, counts)


def shingles(word_hash: np.ndarray, word_offsets: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """(hashes, offsets of the documents) of all runs of ``size`` words.

    A document with fewer words has its whole sequence as its one shingle; a
    document without words has none.
    """
    n = np.diff(word_offsets)
    counts = np.where(n >= size, n - size + 1, np.minimum(n, 1))
    at = ranges(word_offsets[:-1], counts)
    length = np.repeat(np.minimum(n, size), counts)
    hashes = mix(SliceHash(word_hash)(at, length) + length.astype(np.uint64))
    return hashes, np.concatenate([[0], np.cumsum(counts)])


def window_anchors(symbols: SliceHash, offsets: np.ndarray, window: int, key_length: int):
    """Content-chosen anchors of all windows of ``window`` symbols.

    Each window picks the position of its smallest ``key_length`` slice hash,
    so equal windows pick equal slices at the same place inside them, and
    neighbouring windows mostly share one anchor. Returns (document, anchor
    position, anchor hash, first window start, window count), one row per run
    of windows with the same anchor.
    """
    total = int(offsets[-1])
    inner = window - key_length + 1
    if total < window:
        return tuple(np.zeros(0, t) for t in (np.int64, np.int64, np.uint64, np.int64, np.int64))
    bits = np.uint64(max(1, total.bit_length()))
    places = np.arange(total - key_length + 1)
    hashes = mix(symbols(places, key_length))
    least = (hashes >> bits << bits) | places.astype(np.uint64)
    span = 1
    while 2 * span <= inner:
        least = np.minimum(least[:-span], least[span:])
        span *= 2
    if span < inner:
        least = np.minimum(least[:span - inner], least[inner - span:])
    lengths = np.diff(offsets)
    counts = np.maximum(lengths - window + 1, 0)
    starts = ranges(offsets[:-1], counts)
    document = np.repeat(np.arange(len(lengths)), counts)
    anchor = (least[starts] & ((np.uint64(1) << bits) - np.uint64(1))).astype(np.int64)
    if not len(starts):
        return document, anchor, hashes[:0], starts, starts
    new = np.flatnonzero(np.concatenate([[True], (anchor[1:] != anchor[:-1]) | (document[1:] != document[:-1])]))
    return document[new], anchor[new], hashes[anchor[new]], starts[new], np.diff(np.append(new, len(starts)))


def whole_groups(batches: Iterator[pa.RecordBatch], key: str) -> Iterator[pa.Table]:
    """Re-cut batches sorted by ``key`` so that no key's rows are spread over two tables."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        keys = batch.column(key)
        last = keys[-1].as_py()
        cut = pc.index(keys, pa.scalar(last, keys.type)).as_py()
        if held and held[-1].column(key)[-1].as_py() == last and cut == 0:
            held.append(batch)
            continue
        if held or cut:
            yield pa.Table.from_batches([*held, batch.slice(0, cut)])
        held = [batch.slice(cut)]
    if held:
        yield pa.Table.from_batches(held)
