"""Token counts by a tokenizer compiled to a finite-state transducer.

Reading a word symbol by symbol, the transducer's transitions say how many
tokens the symbol adds or takes away, so a word is counted without building its
tokens. States are compiled when they are first reached. White space leads
every state back to the start, which makes the state map of a chunk of text
small: a count, and the unfinished runs at its two ends. Such maps compose
associatively, so long texts are read as chunks in parallel and their maps are
combined by a scan.
"""

from __future__ import annotations

import json
import unicodedata
from functools import reduce
from typing import NamedTuple

import pyarrow as pa
import regex
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlab.llm.workers import kept
from cohortlab.session import ship_library

CHUNK_CHARS = 1 << 18
# A worker's cache of counted runs holds about this many bytes; longer runs are counted anew each time.
CACHE_BYTES, ENTRY_BYTES, LONG_RUN = 1 << 26, 150, 256
MAX_STATES = 1 << 19
WORD_END = "</w>"
WHITE_SPACE = regex.compile(r"\s+")
# Control characters that Python splits on although they are not white space.
NOT_WHITE_SPACE = regex.compile("[\x1c-\x1f]")


def byte_characters() -> list[str]:
    """The printable character that stands for each byte: itself, or the next free one from U+0100."""
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = iter(range(0x100, 0x200))
    return [chr(b if b in printable else next(others)) for b in range(256)]


class Transducer:
    """Counts the tokens of a word under a list of pair merges."""

    def __init__(self, vocabulary, merges):
        self.rank = {tuple(pair): i for i, pair in enumerate(merges)}
        self.vocabulary = set(vocabulary)
        self.prefixes = {token[:i] for token in self.vocabulary for i in range(len(token))}
        self.reset()

    def reset(self):
        # A state is the text that may still become part of a longer token, and for each place in it the last token
        # before that place with the token count up to there, relative to the newest.
        self.start = ("", ((None, 0),))
        self.moves: dict[tuple, dict[str, tuple]] = {self.start: {}}
        self.adjacent: dict[tuple, bool] = {}

    def merged(self, symbols: list[str]) -> list[str]:
        while len(symbols) > 1:
            rank, i = min((self.rank.get(pair, len(self.rank)), i) for i, pair in enumerate(zip(symbols, symbols[1:])))
            if rank == len(self.rank):
                break
            symbols[i:i + 2] = [symbols[i] + symbols[i + 1]]
        return symbols

    def stays_apart(self, left: str | None, token: str) -> bool:
        """Do ``left`` and ``token`` stay two tokens side by side (or ``token`` one token at a word's start)?"""
        if (left, token) not in self.adjacent:
            body = token.removesuffix(WORD_END)
            symbols = [*(left or ""), *body[:-1], body[-1] + token[len(body):]]
            self.adjacent[left, token] = self.merged(symbols) == [t for t in (left, token) if t is not None]
        return self.adjacent[left, token]

    def compile(self, state: tuple, symbol: str) -> tuple:
        """(next state, tokens added) for a transition that is taken for the first time."""
        pending, places = state
        for back in range(len(pending), -1, -1):
            token = pending[len(pending) - back:] + symbol
            if token in self.vocabulary and self.stays_apart(places[back][0], token):
                break
        added = places[back][1] + 1
        pending += symbol
        keep = next(k for k in range(len(pending), -1, -1) if pending[len(pending) - k:] in self.prefixes)
        target = (pending[len(pending) - keep:], ((token, 0), *((t, n - added) for t, n in places))[:keep + 1])
        self.moves.setdefault(target, {})
        self.moves[state][symbol] = target, added
        return target, added

    def count(self, word: str) -> int:
        if len(self.moves) > MAX_STATES:
            self.reset()
        state, total = self.start, 0
        for symbol in (*word[:-1], word[-1] + WORD_END):
            state, added = self.moves[state].get(symbol) or self.compile(state, symbol)
            total += added
        return total


class StateMap(NamedTuple):
    """What a chunk does to a count: ``count`` is None when the chunk has no white space."""

    head: str
    count: int | None
    tail: str


class Counter(dict):
    """Run of text without white space -> its token count, worked out once per process."""

    def __init__(self, definition: dict):
        super().__init__()
        self.size = 0
        model, split = definition["model"], definition["pre_tokenizer"]["pretokenizers"][0]
        self.transducer = Transducer(model["vocab"], model["merges"])
        self.split = regex.compile(split["pattern"]["Regex"])
        self.special = regex.compile("|".join(regex.escape(t["content"]) for t in definition["added_tokens"]))
        self.characters = byte_characters()

    def __missing__(self, run: str) -> int:
        total = len(self.special.findall(run))
        for part in self.special.split(run) if total else [run]:
            # Lower case is taken letter by letter: a final sigma is no exception.
            part = unicodedata.normalize("NFC", part).replace("Σ", "σ").lower()
            for word in self.split.findall(part):
                total += self.transducer.count("".join([self.characters[b] for b in word.encode()]))
        if len(run) <= LONG_RUN:
            if self.size > CACHE_BYTES:
                self.clear()
                self.size = 0
            self[run] = total
            self.size += ENTRY_BYTES + len(run)
        return total

    def chunk_map(self, text: str) -> StateMap:
        if NOT_WHITE_SPACE.search(text):
            runs = WHITE_SPACE.split(text)
        else:
            runs = [""] * text[:1].isspace() + text.split() + [""] * text[-1:].isspace()
        runs = runs or [""]
        if len(runs) == 1:
            return StateMap(runs[0], None, "")
        return StateMap(runs[0], sum(map(self.__getitem__, runs[1:-1])), runs[-1])

    def compose(self, a: StateMap, b: StateMap) -> StateMap:
        if a.count is None:
            return StateMap(a.head + b.head, b.count, b.tail)
        if b.count is None:
            return StateMap(a.head, a.count, a.tail + b.head)
        return StateMap(a.head, a.count + self[a.tail + b.head] + b.count, b.tail)

    def total(self, maps: list[StateMap]) -> int:
        """Tokens of a text made of the chunks with these state maps."""
        whole = reduce(self.compose, maps, StateMap("", None, ""))
        return self[whole.head] + (whole.count or 0) + self[whole.tail]


def _counter(shared: Broadcast) -> Counter:
    """One compiled tokenizer per Python worker."""
    return kept(("counter", hash(shared.value)), lambda: Counter(json.loads(shared.value)))


def count_tokens(docs: DataFrame, tokenizer_path: str, id_col: str = "doc_id", text_col: str = "text",
                 chunk: int = CHUNK_CHARS) -> DataFrame:
    """(id, n_bytes, n_tokens) of every document, repeated rows included.

    ``tokenizer_path`` is a JSON definition of a lower-casing word BPE. A null
    text is empty. Special strings inside a text count as one token each; none
    are added. Other columns are not read.
    """
    spark = docs.sparkSession
    ship_library(spark)
    with open(tokenizer_path, encoding="utf-8") as definition:
        shared = spark.sparkContext.broadcast(definition.read())
    texts = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("text"))
    texts = texts.withColumn("n_bytes", F.octet_length("text").cast("long"))
    long_text = F.char_length("text") > chunk
    kind = texts.schema["id"].dataType.simpleString()

    def count(batches):
        counter = _counter(shared)
        for batch in batches:
            totals = [counter.total([counter.chunk_map(t)]) for t in batch.column("text").to_pylist()]
            yield batch.drop_columns(["text"]).append_column("n_tokens", pa.array(totals, pa.int64()))

    def cut(batches):
        for batch in batches:
            for key, text in zip(batch.column("key").to_pylist(), batch.column("text").to_pylist()):
                parts = [text[s:s + chunk] for s in range(0, len(text), chunk)]
                yield pa.RecordBatch.from_pydict({"key": [key] * len(parts), "text": parts,
                                                  "part": pa.array(range(len(parts)), pa.int32())})

    def summarise(batches):
        counter = _counter(shared)
        for batch in batches:
            maps = [counter.chunk_map(t) for t in batch.column("text").to_pylist()]
            out = batch.drop_columns(["text"])
            for i, (name, type_) in enumerate([("head", pa.string()), ("count", pa.int64()), ("tail", pa.string())]):
                out = out.append_column(name, pa.array([m[i] for m in maps], type_))
            yield out

    def combine(table):
        rows = sorted(table.to_pylist(), key=lambda r: r["part"])
        total = _counter(shared).total([StateMap(r["head"], r["count"], r["tail"]) for r in rows])
        return pa.table({"key": table.column("key")[:1], "n_tokens": pa.array([total], pa.int64())})

    keyed = texts.where(long_text).withColumn("key", F.sha2("text", 256))
    totals = (keyed.select("key", "text").mapInArrow(cut, "key string, text string, part int")
              .dropDuplicates(["key", "part"]).repartition("key", "part")
              .mapInArrow(summarise, "key string, part int, head string, count long, tail string")
              .groupBy("key").applyInArrow(combine, "key string, n_tokens long"))
    return (texts.where(~long_text).mapInArrow(count, f"id {kind}, n_bytes long, n_tokens long")
            .unionByName(keyed.join(totals, "key").select("id", "n_bytes", "n_tokens"))
            .withColumnRenamed("id", id_col))
