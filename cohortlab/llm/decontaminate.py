"""Benchmark passages inside documents, by SimHash fingerprints of item-sized windows.

A window can only be similar to a benchmark item where the two share a shingle,
so windows of the item's size are laid over the places where one occurs. Each
window's 64-bit fingerprint is looked up in a multi-index: eight blocks of
eight bits, of which at least one differs in two bits or fewer when the whole
differs in 23 or fewer, so every item within that radius is found. Those items
are then compared exactly, by the weighted Jaccard similarity of the shingles.

At a similarity of 0.75 fingerprints differ in 11 bits on average with a
standard deviation of 3, so the radius lies four deviations out.
"""

from __future__ import annotations

import math
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortlab.llm.arrays import ranges, shingles, text_slices, word_hashes, words
from cohortlab.llm.workers import kept
from cohortlab.session import ship_library

SHINGLE_WORDS = 5
SIMILARITY = 0.75
RADIUS = 23
BLOCKS = 8
# A part of the benchmark that is broadcast at once has at most about this size; a larger benchmark takes more passes.
PART_ITEMS = 20_000
PART_BYTES = 32 << 20
PAIRS_AT_ONCE = 1 << 20


def fingerprints(hashes: np.ndarray, starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """SimHash (64 bits as 8 bytes) of each run of shingle hashes; a repeated shingle weighs as often as it occurs."""
    out = np.zeros((len(starts), 8), np.uint8)
    for part in np.array_split(np.flatnonzero(counts), int(counts.sum()) // PAIRS_AT_ONCE + 1):
        if len(part):
            bits = np.unpackbits(hashes[ranges(starts[part], counts[part])].view(np.uint8).reshape(-1, 8), axis=1)
            first = np.cumsum(counts[part]) - counts[part]
            out[part] = np.packbits(2 * np.add.reduceat(bits, first, axis=0, dtype=np.int32) > counts[part, None], axis=1)
    return out


class Index:
    """Benchmark items by shingle and by fingerprint block; all texts are expected in lower case."""

    def __init__(self, texts: list[str]):
        found = [(at, hashes) for _, hashes, at, _ in _slices(pa.array(texts, pa.string()))]
        sizes = np.concatenate([np.diff(at) for at, _ in found] or [np.zeros(0, np.int64)])
        self.hashes = np.concatenate([h for _, h in found] or [np.zeros(0, np.uint64)])
        self.counts = sizes
        self.starts = np.cumsum(sizes) - sizes
        self.prints = fingerprints(self.hashes, self.starts, sizes) if len(sizes) else np.zeros((0, 8), np.uint8)
        item = np.repeat(np.arange(len(sizes)), sizes)
        order = np.argsort(self.hashes, kind="stable")
        self.sorted, self.item = self.hashes[order], item[order]
        self.place = (np.arange(len(item)) - self.starts[item])[order]
        values = np.arange(256, dtype=np.uint8)
        near = np.bitwise_count(values[:, None] ^ values) <= RADIUS // BLOCKS
        self.near = [[np.flatnonzero(near[v][self.prints[:, b]]) for v in range(256)] for b in range(BLOCKS)]
        self.weights = [Counter(self.hashes[s:s + n].tolist()) for s, n in zip(self.starts, sizes)]

    def within_radius(self, prints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(row, item) pairs whose fingerprints differ in at most ``RADIUS`` bits."""
        found = [np.zeros((0, 2), np.int64)]
        for row, value in enumerate(prints):
            items = np.unique(np.concatenate([self.near[b][value[b]] for b in range(BLOCKS)]))
            items = items[np.bitwise_count(self.prints[items] ^ value).sum(1) <= RADIUS]
            found.append(np.stack([np.full(len(items), row), items], 1))
        return tuple(np.concatenate(found).T)

    def matches(self, column: pa.Array):
        """(row, item, first word, similarity) of the best window of each item found in each text."""
        for first_row, hashes, at, _ in _slices(column):
            low = np.searchsorted(self.sorted, hashes)
            hit = np.flatnonzero(self.sorted[np.minimum(low, len(self.sorted) - 1)] == hashes) if len(self.sorted) else []
            if not len(hit):
                continue
            count = np.searchsorted(self.sorted, hashes[hit], "right") - low[hit]
            owner = ranges(low[hit], count)
            item, place, shingle = self.item[owner], self.place[owner], np.repeat(hit, count)
            row = np.searchsorted(at, shingle, "right") - 1
            size = np.minimum(self.counts[item], at[row + 1] - at[row])
            start = np.clip(shingle - place, at[row], at[row + 1] - size)
            windows = np.unique(np.stack([row, start, size, self.counts[item]], 1), axis=0)
            best: dict[tuple[int, int], tuple[float, int]] = {}
            for w, i in zip(*self.within_radius(fingerprints(hashes, windows[:, 1], windows[:, 2]))):
                row, start, size, wanted = windows[w].tolist()
                if wanted == self.counts[i]:
                    similarity = weighted_jaccard(Counter(hashes[start:start + size].tolist()), self.weights[i])
                    if similarity >= SIMILARITY:
                        key = row, int(i)
                        best[key] = max(best.get(key, (0.0, 0)), (similarity, -int(start - at[row])))
            for (row, i), (similarity, start) in sorted(best.items()):
                yield first_row + row, i, -start, similarity


def weighted_jaccard(a: Counter, b: Counter) -> float:
    return (a & b).total() / (a | b).total()


def _slices(column):
    for first_row, offsets, data in text_slices(column):
        starts, ends, word_offsets = words(offsets, data)
        yield first_row, *shingles(word_hashes(data, starts, ends), word_offsets, SHINGLE_WORDS), word_offsets


def _index(texts: Broadcast) -> Index:
    """One index per Python worker and part of the benchmark."""
    return kept(("benchmark", hash(tuple(texts.value))), lambda: Index(texts.value))


def _one_case(text_col: str) -> Column:
    """The text in lower case in any script; 'ß' is written 'SS' in capitals, so it counts as 'ss'."""
    return F.replace(F.lower(F.col(text_col).cast("string")), F.lit("ß"), F.lit("ss"))


def _parts(benchmark: DataFrame, id_col: str | None, text_col: str):
    """The benchmark in parts of bounded size: (ids, broadcast texts)."""
    items = benchmark.where(F.col(text_col).isNotNull()).select(
        (F.col(id_col) if id_col else F.lit(None)).alias("id"), _one_case(text_col).alias("text"))
    size = items.agg(F.count("*").alias("n"), F.coalesce(F.sum(F.octet_length("text")), F.lit(0)).alias("b")).first()
    parts = max(1, math.ceil(max(size["n"] / PART_ITEMS, size["b"] / PART_BYTES)))
    for part in range(parts):
        rows = items.where(F.pmod(F.xxhash64("text"), F.lit(parts)) == part).collect()
        yield [r["id"] for r in rows], benchmark.sparkSession.sparkContext.broadcast([r["text"] for r in rows])


def find_leaks(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text",
               item_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """(document id, item id, first_word, similarity) for every benchmark item that a document holds.

    Texts are compared without regard to case by five-word shingles; an item with
    fewer words is found only where it is the whole text. Null texts hold and
    are nothing. Repeated rows are reported once each. Other columns are not read.
    """
    ship_library(docs.sparkSession)
    texts = docs.select(_one_case(text_col).alias("text"), F.col(id_col).alias("id"))
    id_type, item_type = texts.schema["id"].dataType, benchmark.schema[item_col].dataType
    schema = f"id {id_type.simpleString()}, item {item_type.simpleString()}, first_word long, similarity double"

    def finder(ids, shared):
        def find(batches):
            index = _index(shared)
            for batch in batches:
                rows = list(index.matches(batch.column(0)))
                yield pa.RecordBatch.from_pydict({
                    "id": batch.column(1).take(pa.array([r[0] for r in rows], pa.int64())),
                    "item": pa.array([ids[r[1]] for r in rows]) if rows else pa.array([], pa.int64()),
                    "first_word": pa.array([r[2] for r in rows], pa.int64()),
                    "similarity": pa.array([r[3] for r in rows], pa.float64())})
        return find

    found = None
    for ids, shared in _parts(benchmark, item_col, item_text_col):
        part = texts.mapInArrow(finder(ids, shared), schema)
        found = part if found is None else found.unionByName(part)
    return found.select(F.col("id").alias(id_col), F.col("item").alias(item_col), "first_word", "similarity")


def drop_leaks(docs: DataFrame, benchmark: DataFrame, text_col: str = "text", item_text_col: str = "text") -> DataFrame:
    """``docs`` without the documents that hold a benchmark item; rows and columns stay as they are."""
    ship_library(docs.sparkSession)

    def keeper(shared):
        def keep(batches):
            index = _index(shared)
            for batch in batches:
                clean = np.ones(batch.num_rows, bool)
                clean[[row for row, *_ in index.matches(batch.column(batch.num_columns - 1))]] = False
                yield batch.select(list(range(batch.num_columns - 1))).filter(pa.array(clean))
        return keep

    for _, shared in _parts(benchmark, None, item_text_col):
        docs = docs.select("*", _one_case(text_col).alias("text in one case")).mapInArrow(keeper(shared), docs.schema)
    return docs
