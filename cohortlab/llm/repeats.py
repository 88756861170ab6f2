"""Passages that repeat across a corpus: the steps shared by the byte and the word operator.

A passage is a window of a fixed number of symbols (bytes or words). Equal
windows choose the same anchor slice inside them, so only anchors are counted
corpus-wide; a bounded bitmap of the repeated ones then tells which stretches
of text are worth sending. Stretches with the same anchor meet in one place,
where an operator's own method finds the equal windows among them. A stretch
that many documents share is reduced to its first occurrence per slice of
documents before it is sent, so no place receives one row per copy.

An anchor inside a very common passage has a different stretch in every
document, as the text around the passage differs. Stretches of such anchors are
split into their windows, which an operator's method compares like any others;
each of them then meets only its equals.

Hashes bring equal texts together but never decide alone: whatever counts as
repeated has been compared symbol by symbol with the copy before it.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlab.llm import key_filter
from cohortlab.llm.arrays import (BYTE_SYMBOLS, SliceHash, mix, ranges, text_slices, whole_groups, window_anchors,
                                  word_hashes, words)
from cohortlab.session import materialize, ship_library

# Anchors with more occurrences than this are split, which bounds the stretches that one place holds.
GROUP_ROWS = 1 << 13
# Values of ``lead`` for rows without an anchor: windows known to be repeated, and a window that meets its equals.
REPEATED, SINGLE = -1, -2
# ``places`` holds the starts of a single window in its document, as 64-bit integers.
ROW = "key long, id long, start long, lead int, count int, stretch binary, places binary"
# Symbols that are compared at once.
COMPARED = 1 << 21


class Symbols:
    """The bytes or the words of a slice of texts."""

    def __init__(self, offsets: np.ndarray, data: np.ndarray, by_words: bool):
        self.data = data
        if by_words:
            self.starts, self.ends, self.offsets = words(offsets, data)
            self.hashes = SliceHash(word_hashes(data, self.starts, self.ends))
        else:
            self.starts = self.ends = None
            self.offsets = offsets
            self.hashes = SliceHash(BYTE_SYMBOLS[data])

    def byte_ranges(self, first: np.ndarray, length: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        if self.starts is None:
            return first, first + length
        return self.starts[first], self.ends[first + length - 1]

    def _differ(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Whether the symbols at ``a`` and ``b`` differ, one by one."""
        if self.starts is None:
            return self.data[a] != self.data[b]
        size = self.ends[a] - self.starts[a]
        differ = size != self.ends[b] - self.starts[b]
        same = np.flatnonzero(~differ)
        size = size[same]
        unequal = self.data[ranges(self.starts[a[same]], size)] != self.data[ranges(self.starts[b[same]], size)]
        differ[np.repeat(same, size)[unequal]] = True
        return differ

    def equal(self, a: np.ndarray, b: np.ndarray, length: np.ndarray) -> np.ndarray:
        """Whether the runs of ``length`` symbols at ``a`` and ``b`` are equal.

        Runs of one length that overlap in the same way on both sides share their comparisons.
        """
        out = np.zeros(len(a), bool)
        order = np.lexsort((a, length, b - a))
        for part in np.array_split(order, int(length.sum()) // COMPARED + 1):
            if not len(part):
                continue
            x, y, size = a[part], b[part], length[part]
            new = size.copy()
            joined = (np.diff(y - x) == 0) & (np.diff(size) == 0)
            new[1:][joined] = np.minimum(np.diff(x), size[1:])[joined]
            skip = size - new
            differ = self._differ(ranges(x + skip, new), ranges(y + skip, new))
            total, end = np.concatenate([[0], np.cumsum(differ)]), np.cumsum(new)
            out[part] = total[end] == total[end - size]
        return out

    def checked(self, label: np.ndarray, first: np.ndarray, length: np.ndarray) -> np.ndarray:
        """Labels of runs, equal only where ``label`` is equal and so is the text; they ascend with ``label``."""
        order = np.argsort(label, kind="stable")
        first, length = first[order], length[order]
        equal = (label[order[1:]] == label[order[:-1]]) & (length[1:] == length[:-1])
        pairs = np.flatnonzero(equal)
        equal[pairs] = self.equal(first[pairs], first[pairs + 1], length[pairs])
        out = np.zeros(len(order), np.int64)
        out[order[1:]] = np.cumsum(~equal)
        return out


def later_copies(label: np.ndarray, ids: np.ndarray, starts: np.ndarray, across: bool):
    """(keep, repeated) per row of equal ``label``.

    ``repeated`` rows have an earlier row of their label: a smaller id or, unless
    ``across``, the same id and a smaller start. The same place twice, from a
    document that was delivered twice, isn't earlier than itself. ``keep`` rows
    must still be compared with the rest of the corpus.
    """
    order = np.lexsort((starts, ids, label))
    label, ids, starts = label[order], ids[order], starts[order]
    new = np.concatenate([[True], label[1:] != label[:-1]])
    first = np.flatnonzero(new)[np.cumsum(new) - 1]
    repeated = ids != ids[first]
    if not across:
        repeated |= starts != starts[first]
    out = np.zeros(len(order), bool)
    out[order] = repeated
    return ~out, out


def _binary(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
    lengths = ends - starts
    offsets = np.concatenate([[0], np.cumsum(lengths)]).astype(np.int32)
    return pa.BinaryArray.from_buffers(pa.binary(), len(starts),
                                       [None, pa.py_buffer(offsets), pa.py_buffer(data[ranges(starts, lengths)])])


def repeated_spans(docs: DataFrame, id_col: str, text_col: str, window: int, key_length: int, by_words: bool,
                   classes: Callable[[Symbols, np.ndarray, np.ndarray], np.ndarray],
                   filter_bits: int | None = None) -> DataFrame:
    """(id, start, end) in symbols of every run of windows that also start earlier in the corpus.

    "Earlier" is a smaller id; for bytes also an earlier start in the same
    text. ``classes`` labels the windows of one place (symbols, window starts,
    buckets that equal windows share) so that equal labels mean equal windows.
    """
    ship_library(docs.sparkSession)
    texts = docs.where(F.col(id_col).isNotNull()).select(F.col(text_col).cast("string").alias("text"),
                                                         F.col(id_col).cast("long").alias("id"))

    def anchors(column):
        for first_row, offsets, data in text_slices(column):
            symbols = Symbols(offsets, data, by_words)
            row, anchor, key, first, count = window_anchors(symbols.hashes, symbols.offsets, window, key_length)
            yield symbols, first_row, row, anchor, key, first, count

    def count_keys(batches):
        for batch in batches:
            keys = [key for *_, key, _, _ in anchors(batch.column(0))]
            keys, n = np.unique(np.concatenate(keys or [np.zeros(0, np.uint64)]), return_counts=True)
            yield pa.RecordBatch.from_pydict({"key": keys.view(np.int64), "n": n})

    def known(doc, start, end):
        """Rows for windows that cover these symbols and need no more comparison."""
        return pa.RecordBatch.from_pydict({
            "key": mix(doc.astype(np.uint64) + start.astype(np.uint64)).view(np.int64), "id": doc, "start": start,
            "lead": np.full(len(doc), REPEATED, np.int32), "count": (end - start - window + 1).astype(np.int32),
            "stretch": pa.array([b""] * len(doc), pa.binary()), "places": pa.nulls(len(doc), pa.binary())})

    def singles(symbols, doc, start, at):
        """One row per distinct window, keyed by all its symbols, with its places in the first document that has it."""
        key = mix(symbols.hashes(at, window))
        label = symbols.checked(key, at, np.full(len(at), window))
        keep, repeated = later_copies(label, doc, start, by_words)
        kept = np.flatnonzero(keep)
        kept = kept[np.lexsort((start[kept], label[kept]))]
        new = np.flatnonzero(np.concatenate([[True], label[kept[1:]] != label[kept[:-1]]]))
        places, heads = np.diff(np.append(new, len(kept))), kept[new]
        ends = 8 * np.cumsum(places)
        begin, end = symbols.byte_ranges(at[heads], np.full(len(heads), window))
        yield pa.RecordBatch.from_pydict({
            "key": key[heads].view(np.int64), "id": doc[heads], "start": start[heads],
            "lead": np.full(len(heads), SINGLE, np.int32), "count": places.astype(np.int32),
            "stretch": _binary(symbols.data, begin, end),
            "places": _binary(start[kept].astype(np.int64).view(np.uint8), ends - 8 * places, ends)})
        if repeated.any():
            spans = _joined(doc[repeated], start[repeated], start[repeated] + window)
            yield known(spans["id"], spans["start"], spans["end"])

    def send(batches):
        for batch in batches:
            ids = batch.column(1).to_numpy()
            for symbols, first_row, row, anchor, key, first, count in anchors(batch.column(0)):
                hit = key_filter.passes(wanted.value, key)
                split = np.flatnonzero(hit & key_filter.passes(crowded.value, key))
                if len(split):
                    at, of = ranges(first[split], count[split]), np.repeat(row[split], count[split])
                    yield from singles(symbols, ids[first_row + of], at - symbols.offsets[of], at)
                    hit[split] = False
                hit = np.flatnonzero(hit)
                if not len(hit):
                    continue
                row, anchor, key, first, count = (x[hit] for x in (row, anchor, key, first, count))
                lead, length = anchor - first, count + window - 1
                same = mix(symbols.hashes(first, length) ^ mix(key + lead.astype(np.uint64))) + count.astype(np.uint64)
                doc, start = ids[first_row + row], first - symbols.offsets[row]
                keep, repeated = later_copies(symbols.checked(same, first, length), doc, start, by_words)
                begin, end = symbols.byte_ranges(first[keep], length[keep])
                yield pa.RecordBatch.from_pydict({
                    "key": key[keep].view(np.int64), "id": doc[keep], "start": start[keep],
                    "lead": lead[keep].astype(np.int32), "count": count[keep].astype(np.int32),
                    "stretch": _binary(symbols.data, begin, end), "places": pa.nulls(int(keep.sum()), pa.binary())})
                if repeated.any():
                    yield known(doc[repeated], start[repeated], (start + length)[repeated])

    def match(batches):
        for table in whole_groups(batches, "key"):
            table = table.combine_chunks()
            key, doc, start, lead, count = (table.column(c).to_numpy() for c in ("key", "id", "start", "lead", "count"))
            done = lead == REPEATED
            found = [(doc[done], start[done], count[done].astype(np.int64))]
            _, group, size = np.unique(key, return_inverse=True, return_counts=True)
            rows = np.flatnonzero((lead == SINGLE) & (size[group] > 1))
            if len(rows):
                picked = table.select(["stretch", "places"]).take(pa.array(rows))
                symbols = Symbols(*_one_slice(picked.column("stretch")), by_words)
                at = symbols.offsets[:-1]
                label = symbols.checked(classes(symbols, at, group[rows]), at, np.full(len(at), window))
                _, repeated = later_copies(label, doc[rows], start[rows], by_words)
                offsets, places = _one_slice(picked.column("places"))
                places, n = np.frombuffer(places.tobytes(), np.int64), count[rows][repeated].astype(np.int64)
                found.append((np.repeat(doc[rows][repeated], n), places[ranges(offsets[:-1][repeated] // 8, n)],
                              np.ones(int(n.sum()), np.int64)))
            rows = np.flatnonzero((lead >= 0) & (size[group] > 1))
            if len(rows):
                group, doc, start, lead, count = (x[rows].astype(np.int64) for x in (group, doc, start, lead, count))
                symbols = Symbols(*_one_slice(table.column("stretch").take(pa.array(rows))), by_words)
                at = symbols.offsets[:-1]
                same = mix(symbols.hashes(at, count + window - 1) + mix((group * 2 * window + lead).astype(np.uint64)))
                same = symbols.checked(same + count.astype(np.uint64), at, count + window - 1)
                keep, repeated = later_copies(same, doc, start, by_words)
                found.append((doc[repeated], start[repeated], count[repeated]))
                alone = np.bincount(group[keep], minlength=int(group.max()) + 1) < 2
                kept = np.flatnonzero(keep & ~alone[group])
                windows = ranges(np.zeros(len(kept), np.int64), count[kept])
                of = np.repeat(kept, count[kept])
                if len(of):
                    label = classes(symbols, at[of] + windows, group[of] * 2 * window + windows - lead[of] + window)
                    label = symbols.checked(label, at[of] + windows, np.full(len(of), window))
                    _, repeated = later_copies(label, doc[of], start[of] + windows, by_words)
                    found.append((doc[of][repeated], (start[of] + windows)[repeated], np.ones(int(repeated.sum()), np.int64)))
            doc, start, count = (np.concatenate(x) for x in zip(*found))
            yield pa.RecordBatch.from_pydict(_joined(doc, start, start + count + window - 1))

    repeated = materialize(texts.mapInArrow(count_keys, "key long, n long").groupBy("key").agg(F.sum("n").alias("n"))
                           .where("n > 1").select("key", (F.col("n") > GROUP_ROWS).alias("crowded")))
    wanted = key_filter.build(repeated, "key", filter_bits)
    crowded = key_filter.build(repeated.where("crowded"), "key", filter_bits)
    return (texts.mapInArrow(send, ROW).repartition("key").sortWithinPartitions("key")
            .mapInArrow(match, "id long, start long, end long"))


def _one_slice(column):
    """(offsets, bytes) of all of ``column``."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int32)[column.offset:column.offset + len(column) + 1].astype(np.int64)
    return offsets - offsets[0], np.frombuffer(data, np.uint8)[offsets[0]:offsets[-1]]


def _joined(doc: np.ndarray, start: np.ndarray, end: np.ndarray) -> dict[str, np.ndarray]:
    """Spans of a document that touch or overlap become one; all spans have at least a window's length."""
    order = np.lexsort((start, doc))
    doc, start, end = doc[order], start[order], end[order]
    if len(doc):
        # Ends of one document never fall behind an earlier one by more than its own span, so a running maximum per
        # document is the running maximum of (document rank, end).
        rank = np.cumsum(np.concatenate([[0], doc[1:] != doc[:-1]])) * (int(end.max()) + 1)
        reach = np.maximum.accumulate(rank + end)
        new = np.flatnonzero(np.concatenate([[True], rank[1:] + start[1:] > reach[:-1]]))
        doc, start, end = doc[new], start[new], (reach - rank)[np.append(new[1:] - 1, len(reach) - 1)]
    return {"id": doc, "start": start, "end": end}


def merge(spans, length: int) -> list[tuple[int, int]]:
    """Maximal runs of one document's spans, cut to its length."""
    out: list[tuple[int, int]] = []
    for start, end in sorted((s["start"], min(s["end"], length)) for s in spans or ()):
        if start >= end:
            continue
        if out and start <= out[-1][1]:
            out[-1] = (out[-1][0], max(out[-1][1], end))
        else:
            out.append((start, end))
    return out


def with_spans(docs: DataFrame, spans: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Every document (id, text) with the list of its spans, or NULL."""
    by_document = spans.groupBy("id").agg(F.collect_list(F.struct("start", "end")).alias("spans"))
    return (docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"))
            .join(by_document, "id", "left"))
