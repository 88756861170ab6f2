"""Token alignment of two tokenizers over a corpus.

Equal texts are tokenised once: a shuffle by the full text leaves one row per
distinct text with the number of its copies. Byte offsets at which tokens of
both tokenizers end cut a text into groups, and the two tokens that end there are
linked. How often the corpus links two token ids is counted with each text's
copies, and a text's measures then reach all documents that have it.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
import sentencepiece
import tiktoken
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortlab.llm.bpe import SPLIT_PATTERN, Encoder, read_ranks
from cohortlab.llm.workers import kept
from cohortlab.session import materialize, ship_library

# The library's pattern matcher can overflow its stack on white space this long, so longer texts take our own encoder.
LIBRARY_CHARS = 1 << 17
# Texts are aligned together until they hold about this many characters.
SLICE_CHARS = 1 << 20
# Digits of the largest token id.
DIGITS = 7
SPACE = "\N{LOWER ONE EIGHTH BLOCK}"
# Texts with at least this share of all documents are joined by a broadcast; there can't be more than its inverse.
HOT_SHARE = 1e-4


class Pieces:
    """The bytes of each token id, and its digits."""

    def __init__(self, tokens: list[bytes]):
        self.lengths = np.array([len(t) for t in tokens])
        self.tokens = pa.array(tokens, pa.binary())
        self.digits = np.array([str(i).encode() for i in range(len(tokens))], f"S{DIGITS}").view(np.uint8).reshape(-1, DIGITS)

    def join(self, ids: np.ndarray) -> bytes:
        joined = self.tokens.take(pa.array(ids)).buffers()[2]
        return joined.to_pybytes() if joined else b""


class Aligner:
    """Both tokenizers, loaded once per Python worker."""

    def __init__(self, ranks: bytes, model: bytes, pattern: str):
        table = read_ranks(ranks.decode("ascii").splitlines())
        self.own = Encoder(table, pattern)
        self.library = tiktoken.Encoding("bytes", pat_str=pattern, mergeable_ranks=table, special_tokens={})
        self.pieces = sentencepiece.SentencePieceProcessor(model_proto=model)
        tokens = [b""] * (max(table.values()) + 1)
        for token, rank in table.items():
            tokens[rank] = token
        self.a = Pieces(tokens)
        self.b = Pieces([bytes([int(self.pieces.id_to_piece(i)[3:5], 16)]) if self.pieces.is_byte(i)
                         else self.pieces.id_to_piece(i).replace(SPACE, " ").encode() for i in range(self.pieces.get_piece_size())])

    def encode(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        """Ids of both tokenizers for a space and ``text``, or none if either changes its bytes."""
        whole = " " + text
        if len(text) > LIBRARY_CHARS:
            a = np.frombuffer(self.own.encode(whole), "<u4").astype(np.int64)
        else:
            a = np.array(self.library.encode_ordinary(whole), np.int64)
        b = np.array(self.pieces.encode(text), np.int64)
        whole = whole.encode()
        if not text or self.a.join(a) != whole or self.b.join(b) != whole:
            a = b = np.zeros(0, np.int64)
        return a, b

    def align(self, texts: list[str]) -> pa.RecordBatch:
        """The ``ALIGNED`` columns of several texts, whose token ends are matched in one go."""
        a_ids, b_ids = zip(*map(self.encode, texts))
        a_last, b_last = (np.cumsum([0, *map(len, ids)]) for ids in (a_ids, b_ids))
        a, b = np.concatenate(a_ids), np.concatenate(b_ids)
        a_ends, b_ends = np.cumsum(self.a.lengths[a]), np.cumsum(self.b.lengths[b])
        ends = np.zeros((2, int(a_ends[-1]) + 1 if len(a) else 1), bool)
        ends[0, a_ends], ends[1, b_ends] = True, True
        a_cut, b_cut = np.flatnonzero(ends[1, a_ends]), np.flatnonzero(ends[0, b_ends])
        links = a[a_cut] * len(self.b.lengths) + b[b_cut]
        at = np.searchsorted(a_cut, a_last)
        codes, hashes = links.astype(code_type(len(self.a.lengths), len(self.b.lengths))), []

        # Tokens in writing order: a group's tokens of the first tokenizer, then those of the second.
        a_first, b_first = (np.concatenate([[0], cut + 1]) for cut in (a_cut, b_cut))
        a_place = np.arange(len(a)) + np.repeat(b_first[:-1], np.diff(a_first))
        b_place = np.arange(len(b)) + np.repeat(a_first[1:], np.diff(b_first))
        signs = np.zeros((len(a) + len(b), 1 + DIGITS), np.uint8)
        signs[:, 0] = ord(",")
        signs[b_place[b_first[:-1]], 0] = ord("|")
        signs[a_place[a_first[:-1]], 0] = ord(";")
        signs[a_place[a_last[:-1][np.diff(a_last) > 0]], 0] = 0
        signs[a_place, 1:], signs[b_place, 1:] = self.a.digits[a], self.b.digits[b]
        used = signs != 0
        stop = np.concatenate([[0], np.cumsum(used.sum(1))])[a_last + b_last]
        written = signs[used].tobytes()
        for start, end in zip(stop, stop[1:]):
            hashes.append(hashlib.sha256(written[start:end]).hexdigest() if end > start else "")
        return pa.RecordBatch.from_arrays([
            pa.array(np.diff(a_last)), pa.array(np.diff(b_last)), pa.array(np.diff(at)), pa.array(hashes, pa.string()),
            pa.array([codes[x:y].tobytes() for x, y in zip(at, at[1:])], pa.binary())], ["n_a", "n_b", "n_groups", "groups_sha256", "links"])


def code_type(n_a: int, n_b: int) -> str:
    """The narrowest type for the number ``a * n_b + b`` of a pair of ids."""
    return "<u4" if n_a * n_b <= 1 << 32 else "<u8"


def count_links(links: list[bytes], copies: np.ndarray, kind: str):
    """(codes, how often they occur) of texts with equally many copies, which only need their links sorted."""
    for times in np.unique(copies).tolist():
        found = b"".join(links[i] for i in np.flatnonzero(copies == times).tolist())
        codes, n = np.unique(np.frombuffer(found, kind), return_counts=True)
        yield codes, n * times


def _aligner(shared: Broadcast) -> Aligner:
    return kept(("aligner", *map(hash, shared.value)), lambda: Aligner(*shared.value))


def _slices(texts: list[str]):
    """Index ranges of ``texts`` that hold about ``SLICE_CHARS`` characters each."""
    start, size = 0, 0
    for i, text in enumerate(texts):
        size += len(text)
        if size >= SLICE_CHARS or i == len(texts) - 1:
            yield start, i + 1
            start, size = i + 1, 0


def align_tokens(docs: DataFrame, ranks_path: str, model_path: str, id_col: str = "doc_id", text_col: str = "text",
                 pattern: str = SPLIT_PATTERN) -> DataFrame:
    """Per document: tokens of both tokenizers, groups, links, and how common its links are in the corpus.

    ``n_a`` and ``n_b`` count the tokens of a space and the text, ``n_groups``
    and ``n_links`` the groups and links, ``n_best`` the links whose pair is the
    commonest of its second id (ties included) and ``count_sum`` adds up the
    corpus-wide counts of all links. ``groups_sha256`` is the digest of the
    groups as ``a1,a2|b1;a3|b2,b3``. A text that is null or empty, or that a
    tokenizer can't give back byte by byte, has zeros and an empty digest.
    Repeated rows and rows without an id count and are returned like others.
    Other columns are not read.
    """
    spark = docs.sparkSession
    ship_library(spark)
    with open(ranks_path, "rb") as ranks, open(model_path, "rb") as model:
        shared = spark.sparkContext.broadcast((ranks.read(), model.read(), pattern))
    n_a, n_b = (len(p.lengths) for p in (_aligner(shared).a, _aligner(shared).b))
    text = F.col(text_col).cast("string")
    counted = materialize(docs.select(F.col(id_col).alias("id"), F.when(text != "", F.unhex(F.sha2(text, 256))).alias("key")))

    def align(batches):
        for batch in batches:
            texts = batch.column("text").to_pylist()
            for start, end in _slices(texts):
                found, rest = _aligner(shared).align(texts[start:end]), batch.slice(start, end - start)
                yield pa.RecordBatch.from_arrays([rest.column("key"), rest.column("copies"), *found.columns],
                                                 ["key", "copies", *found.schema.names])

    distinct = docs.select(text.alias("text")).where("text <> ''").groupBy("text").agg(F.count("*").alias("copies"))
    aligned = materialize(distinct.select("text", "copies", F.unhex(F.sha2("text", 256)).alias("key")).mapInArrow(
        align, "key binary, copies long, n_a long, n_b long, n_groups long, groups_sha256 string, links binary"))
    kind = code_type(n_a, n_b)

    def count(batches):
        for batch in batches:
            for codes, total in count_links(batch.column("links").to_pylist(), batch.column("copies").to_numpy(), kind):
                yield pa.RecordBatch.from_pydict({"code": codes.astype(np.int64), "n": total})

    # Of two linked tokens one ends with the other, so there are at most as many pairs as tokens have endings.
    pairs = materialize(aligned.select("copies", "links").mapInArrow(count, "code long, n long").groupBy("code").agg(F.sum("n").alias("n")))
    most = F.max("n").over(Window.partitionBy(F.col("code") % n_b))
    table = pairs.select("code", "n", (F.col("n") == most).alias("best")).toPandas().sort_values("code")
    known = spark.sparkContext.broadcast(tuple(table[c].to_numpy() for c in ("code", "n", "best")))

    def measure(batches):
        codes, counts, best = known.value
        codes = codes.astype(kind)
        for batch in batches:
            found = [np.searchsorted(codes, np.frombuffer(x, kind)) for x in batch.column("links").to_pylist()]
            yield (batch.drop_columns(["links"]).append_column("n_best", pa.array([int(best[f].sum()) for f in found], pa.int64()))
                   .append_column("count_sum", pa.array([int(counts[f].sum()) for f in found], pa.int64())))

    measures = materialize(aligned.mapInArrow(
        measure, "key binary, copies long, n_a long, n_b long, n_groups long, groups_sha256 string, n_best long, count_sum long"))
    # Copies of a very common text would all meet in one task of a shuffle join.
    hot = F.col("copies") >= HOT_SHARE * counted.count()
    common = F.broadcast(measures.where(hot))
    rest = counted.where("key is not null").join(common.select("key"), "key", "left_anti")
    found = (counted.join(common, "key").unionByName(rest.join(measures.where(~hot), "key"))
             .unionByName(counted.where("key is null"), allowMissingColumns=True))
    numbers = [F.coalesce(c, F.lit(0).cast("long")).alias(name) for name, c in [
        ("n_a", "n_a"), ("n_b", "n_b"), ("n_groups", "n_groups"), ("n_links", "n_groups"), ("n_best", "n_best"), ("count_sum", "count_sum")]]
    return found.select(F.col("id").alias(id_col), *numbers, F.coalesce("groups_sha256", F.lit("")).alias("groups_sha256"))
