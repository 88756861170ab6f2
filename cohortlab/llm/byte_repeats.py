"""Removal of repeated byte strings by a hash-compared suffix sort.

Suffixes that may begin equal strings meet in one place (``repeats``). There a
merge sort puts them in order; two suffixes are compared through their common
extension, found by binary search over prefix polynomial hashes, so a
comparison costs the logarithm of the string length. Neighbours that agree on
the whole length are checked byte by byte, so a hash collision removes nothing.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from cohortlab.llm.repeats import Symbols, merge, repeated_spans, with_spans

STRING_BYTES = 100
ANCHOR_BYTES = 24


def common_extension(hashes, a: np.ndarray, b: np.ndarray, depth: int) -> np.ndarray:
    """Length, up to ``depth``, on which the suffixes at ``a`` and ``b`` agree."""
    length = np.zeros(len(a), np.int64)
    step = 1 << (depth.bit_length() - 1)
    while step:
        reach = np.minimum(step, depth - length)
        length += np.where(hashes(a + length, reach) == hashes(b + length, reach), reach, 0)
        step >>= 1
    return length


def sort_suffixes(symbols: Symbols, starts: np.ndarray, bucket: np.ndarray, depth: int) -> np.ndarray:
    """Stable order of the suffixes by bucket, then by their first ``depth`` bytes."""
    order = np.argsort(bucket, kind="stable")
    sorted_bucket = bucket[order]
    new = np.concatenate([[True], sorted_bucket[1:] != sorted_bucket[:-1]])
    begins = np.flatnonzero(new)
    sizes = np.diff(np.append(begins, len(order)))
    first, size = np.repeat(begins, sizes), np.repeat(sizes, sizes)
    place = np.arange(len(order)) - first
    width = 1
    while width < sizes.max(initial=0):
        rows = np.flatnonzero(size > width)
        run = place[rows] // width
        other = first[rows] + (run ^ 1) * width
        low = other.copy()
        high = np.maximum(np.minimum(other + width, first[rows] + size[rows]), other)
        own, right = starts[order[rows]], run & 1 == 1
        while len(open_ := np.flatnonzero(low < high)):
            middle = (low[open_] + high[open_]) >> 1
            a, b = starts[order[middle]], own[open_]
            length = common_extension(symbols.hashes, a, b, depth)
            equal = length >= depth
            at = np.minimum(length, depth - 1)
            before = np.where(equal, right[open_], symbols.data[a + at] < symbols.data[b + at])
            low[open_] = np.where(before, middle + 1, low[open_])
            high[open_] = np.where(before, high[open_], middle)
        target = first[rows] + (run & ~1) * width + place[rows] - run * width + low - other
        merged = order.copy()
        merged[target] = order[rows]
        order = merged
        width *= 2
    return order


def equal_strings(symbols: Symbols, starts: np.ndarray, bucket: np.ndarray) -> np.ndarray:
    """A label per suffix; equal labels begin with the same ``STRING_BYTES`` bytes."""
    order = sort_suffixes(symbols, starts, bucket, STRING_BYTES)
    a, b = starts[order[:-1]], starts[order[1:]]
    equal = bucket[order[1:]] == bucket[order[:-1]]
    pairs = np.flatnonzero(equal)
    equal[pairs] = common_extension(symbols.hashes, a[pairs], b[pairs], STRING_BYTES) >= STRING_BYTES
    pairs = np.flatnonzero(equal)
    span = np.arange(STRING_BYTES)
    for part in np.array_split(pairs, len(pairs) // 20_000 + 1):
        equal[part] = (symbols.data[a[part, None] + span] == symbols.data[b[part, None] + span]).all(1)
    label = np.zeros(len(order), np.int64)
    label[order[1:]] = np.cumsum(~equal)
    return label


def remove_repeated_bytes(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, n_bytes, removed spans, kept bytes) of every document.

    A byte goes when a string of 100 bytes over it also starts earlier: in a
    document with a smaller id, or earlier in its own. A null text is empty; a
    row without an id is never compared and stays whole; a document that is
    delivered twice keeps its text in both rows. Other columns are not read.
    """
    spans = repeated_spans(docs, id_col, text_col, STRING_BYTES, ANCHOR_BYTES, False, equal_strings)

    def cut(batches):
        for batch in batches:
            sizes, runs, kept = [], [], []
            for text, found in zip(batch.column("text"), batch.column("spans").to_pylist()):
                text = text.as_buffer().to_pybytes() if text.is_valid else b""
                found = merge(found, len(text))
                edges = [0, *(x for run in found for x in run), len(text)]
                sizes.append(len(text))
                runs.append([{"start": s, "end": e} for s, e in found])
                kept.append(b"".join(text[s:e] for s, e in zip(edges[::2], edges[1::2])))
            yield pa.RecordBatch.from_pydict({
                id_col: batch.column("id"), "n_bytes": pa.array(sizes, pa.int64()),
                "removed": pa.array(runs, pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))),
                "kept": pa.array(kept, pa.binary())})

    return with_spans(docs, spans, id_col, text_col).mapInArrow(
        cut, f"`{id_col}` long, n_bytes long, removed array<struct<start:long,end:long>>, kept binary")
