"""Byte-level BPE encoding of whole texts, and decoding back to bytes.

A text is split into pre-tokens by a pattern, and each pre-token's bytes are
merged by rank. Long texts are cut into overlapping chunks that are
pre-tokenised in parallel. Matching from a boundary onwards depends only on
what follows, so once two neighbouring chunks share a boundary inside their
overlap they agree from there on: the text is cut at that point and its pieces
are encoded in parallel. Where two chunks share none, they stay one piece.
"""

from __future__ import annotations

import base64
import heapq
import struct
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlab.llm.workers import kept
from cohortlab.session import ship_library

SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
CHUNK_CHARS = 1 << 18
OVERLAP_CHARS = 1 << 12
# A worker's cache of encoded pre-tokens holds about this many bytes; longer ones are merged anew each time. Half of it
# holds the pre-tokens in use, the other half those of the time before, so that common ones are never lost.
CACHE_BYTES, ENTRY_BYTES = 1 << 26, 200
LONG_PIECE_BYTES = 256
# Texts that are encoded and decoded together; a whole batch of them, its ids and its bytes would take several times the memory.
TEXTS_AT_ONCE = 512
# A boundary this close to the end of a chunk may depend on characters beyond it.
LOOKAHEAD_CHARS = 4


def read_ranks(lines: list[str]) -> dict[bytes, int]:
    """Rank of each token, from lines of base64 token and rank."""
    return {base64.b64decode(token): int(rank) for token, rank in (line.split() for line in lines if line.strip())}


def merge(piece: bytes, ranks: dict[bytes, int]) -> list[int]:
    """Token ids of one pre-token: the adjacent pair of lowest rank merges first, leftmost on a tie."""
    if piece in ranks:
        return [ranks[piece]]
    if len(piece) > LONG_PIECE_BYTES:
        return _merge_long(piece, ranks)
    none, rank = len(ranks) + 1, ranks.get
    edges = list(range(len(piece) + 1))
    pairs = [rank(piece[i:i + 2], none) for i in edges[:-2]]
    while pairs and (least := min(pairs)) < none:
        i = pairs.index(least)
        del edges[i + 1], pairs[i]
        if i < len(pairs):
            pairs[i] = rank(piece[edges[i]:edges[i + 2]], none)
        if i:
            pairs[i - 1] = rank(piece[edges[i - 1]:edges[i + 1]], none)
    return [ranks[piece[a:b]] for a, b in zip(edges, edges[1:])]


def _merge_long(piece: bytes, ranks: dict[bytes, int]) -> list[int]:
    """The same merges through a heap, so that the time of a very long run stays near linear."""
    end = len(piece)
    after = list(range(1, end + 1))
    before = list(range(-1, end - 1))
    heap = [(ranks[piece[i:i + 2]], i, i + 2) for i in range(end - 1) if piece[i:i + 2] in ranks]
    heapq.heapify(heap)
    while heap:
        _, left, stop = heapq.heappop(heap)
        middle = after[left]
        if middle <= left or middle >= end or after[middle] != stop:
            continue
        after[left], after[middle] = stop, -1
        if stop < end:
            before[stop] = left
            rank = ranks.get(piece[left:after[stop]])
            if rank is not None:
                heapq.heappush(heap, (rank, left, after[stop]))
        if before[left] >= 0:
            rank = ranks.get(piece[before[left]:stop])
            if rank is not None:
                heapq.heappush(heap, (rank, before[left], stop))
    out, at = [], 0
    while at < end:
        out.append(ranks[piece[at:after[at]]])
        at = after[at]
    return out


class Encoder(dict):
    """Pre-token -> its ids as little-endian unsigned 32-bit integers, worked out once per process."""

    def __init__(self, ranks: dict[bytes, int], pattern: str):
        super().__init__()
        self.size, self.older = 0, {}
        self.ranks = ranks
        tokens = [b""] * (max(ranks.values()) + 1)
        for token, rank in ranks.items():
            tokens[rank] = token
        self.tokens = pa.array(tokens, pa.binary())
        self.split = regex.compile(pattern)

    def __missing__(self, piece: str) -> bytes:
        ids = self.older.get(piece)
        if ids is None:
            tokens = merge(piece.encode(), self.ranks)
            ids = struct.pack(f"<{len(tokens)}I", *tokens)
        if len(piece) <= LONG_PIECE_BYTES:
            if self.size > CACHE_BYTES // 2:
                self.older = dict(self)
                self.clear()
                self.size = 0
            self[piece] = ids
            self.size += ENTRY_BYTES + len(piece) + len(ids)
        return ids

    def encode(self, text: str) -> bytes:
        return b"".join(map(self.__getitem__, self.split.findall(text)))

    def decode(self, encoded: list[bytes]) -> pa.Array:
        """The bytes of each encoded text: the tokens of all are looked up at once and lie one behind the other."""
        found = self.tokens.take(pa.array(np.frombuffer(b"".join(encoded), "<u4")))
        _, offsets, data = found.buffers()
        texts = np.cumsum([0, *map(len, encoded)]) // 4
        starts = np.frombuffer(offsets, np.int32)[texts] if len(found) else np.zeros(len(texts), np.int32)
        return pa.Array.from_buffers(pa.binary(), len(encoded), [None, pa.py_buffer(starts), data or pa.py_buffer(b"")])

    def boundaries(self, text: str, start: int, stop: int) -> list[int]:
        """Pre-token boundaries in [start, stop] when matching begins at the start of ``text``."""
        return [m.start() for m in self.split.finditer(text) if start <= m.start() <= stop]


def few_texts(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of at most ``TEXTS_AT_ONCE``."""
    for batch in batches:
        for at in range(0, len(batch), TEXTS_AT_ONCE):
            yield batch.slice(at, TEXTS_AT_ONCE)


def _encoder(shared: Broadcast, pattern: str) -> Encoder:
    """One encoder per Python worker, so that later tasks find its pieces."""
    return kept(("encoder", hash(tuple(shared.value)), pattern), lambda: Encoder(read_ranks(shared.value), pattern))


def encode_texts(docs: DataFrame, ranks_path: str, id_col: str = "doc_id", text_col: str = "text",
                 pattern: str = SPLIT_PATTERN, chunk: int = CHUNK_CHARS, overlap: int = OVERLAP_CHARS) -> DataFrame:
    """(id, n_tokens, ids, decoded) of every document, repeated rows included.

    ``ids`` are little-endian unsigned 32-bit integers and ``decoded`` is the
    bytes they stand for. A null text is empty and has no tokens. Special
    tokens in a text are ordinary text. Other columns are not read.
    """
    spark = docs.sparkSession
    ship_library(spark)
    with open(ranks_path, encoding="ascii") as lines:
        shared = spark.sparkContext.broadcast(lines.readlines())
    texts = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("text"))
    long_text = F.char_length("text") > chunk

    def encode(batches):
        """Encode texts, and decode the ids at once: a second worker would need a vocabulary of its own."""
        encoder = _encoder(shared, pattern)
        for batch in few_texts(batches):
            ids = [encoder.encode(t) for t in batch.column("text").to_pylist()]
            yield (batch.drop_columns(["text"]).append_column("ids", pa.array(ids, pa.binary()))
                   .append_column("decoded", encoder.decode(ids)))

    def cut(batches):
        for batch in batches:
            for key, text in zip(batch.column("key").to_pylist(), batch.column("text").to_pylist()):
                starts = range(0, len(text), chunk)
                yield pa.RecordBatch.from_pydict({
                    "key": [key] * len(starts), "part": pa.array(range(len(starts)), pa.int32()),
                    "text": [text[s:s + chunk + overlap] for s in starts]})

    def pretokenise(batches):
        encoder = _encoder(shared, pattern)
        for batch in batches:
            parts = batch.column("text").to_pylist()
            heads = [encoder.boundaries(t[:2 * overlap], 1, overlap - 1) for t in parts]
            tails = [[b - chunk for b in encoder.boundaries(t, chunk + 1, chunk + overlap - LOOKAHEAD_CHARS)] for t in parts]
            ints = pa.list_(pa.int32())
            yield batch.append_column("head", pa.array(heads, ints)).append_column("tail", pa.array(tails, ints))

    def stitch(table):
        rows = sorted(table.to_pylist(), key=lambda r: r["part"])
        text = "".join(r["text"][:chunk] for r in rows)
        return stitched(rows, text, chunk)

    def joined(table):
        table = table.sort_by("part")
        return pa.table({"key": table.column("key")[:1], **{
            c: pa.array([b"".join(table.column(c).to_pylist())], pa.binary()) for c in ("ids", "decoded")}})

    kind = docs.select(F.col(id_col).alias("id")).schema["id"].dataType.simpleString()
    short = texts.where(~long_text).mapInArrow(encode, f"id {kind}, ids binary, decoded binary")
    keyed = texts.where(long_text).withColumn("key", F.sha2("text", 256))
    pieces = (keyed.select("key", "text").mapInArrow(cut, "key string, part int, text string")
              .dropDuplicates(["key", "part"]).repartition("key", "part")
              .mapInArrow(pretokenise, "key string, part int, text string, head array<int>, tail array<int>")
              .groupBy("key").applyInArrow(stitch, "key string, part int, text string"))
    encoded = (pieces.repartition("key", "part").mapInArrow(encode, "key string, part int, ids binary, decoded binary")
               .groupBy("key").applyInArrow(joined, "key string, ids binary, decoded binary"))
    whole = short.unionByName(keyed.select("id", "key").join(encoded, "key").drop("key"))
    return whole.select(F.col("id").alias(id_col), (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), "ids", "decoded")


def stitched(rows: list[dict], text: str, chunk: int) -> pa.Table:
    """The pieces of one text between boundaries that neighbouring chunks share.

    A chunk's own boundaries hold only if it began at one, or after it met the
    chunk before it; so after a pair that never meets, the rest stays whole.
    """
    cuts = [0]
    for left, right in zip(rows, rows[1:]):
        start = right["part"] * chunk
        shared = sorted(b for b in set(left["tail"]) & set(right["head"]) if not text[start + b - 1].isspace())
        if not shared:
            break
        cuts.append(start + shared[0])
    cuts.append(len(text))
    return pa.table({"key": pa.array([rows[0]["key"]] * (len(cuts) - 1)), "part": pa.array(range(len(cuts) - 1), pa.int32()),
                     "text": pa.array([text[a:b] for a, b in zip(cuts, cuts[1:])])})
