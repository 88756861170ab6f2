import base64
import os
import random

import numpy as np
import pyarrow as pa
import tiktoken

from cohortlab.llm import bpe
from cohortlab.llm.bpe import SPLIT_PATTERN, encode_texts
from tests.llm.samples import random_words


def library(path):
    with open(path, "rb") as f:
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, f)}
    return tiktoken.Encoding("own", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})


def test_same_ids_as_the_library_and_exact_round_trip(spark):
    """Made-up texts, among them long runs in which chunks never share a boundary."""
    rng = random.Random(3)
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    odd = ["a", " ", "\n", "  ", "'s", "'", "1", "é", "日", " ", "\x1c", "😀", "<|endoftext|>", "!!", "ll", "x's"]
    texts = [None, "", "a" * 700, " " * 300 + "b", "1" * 500, "it's we'll  go\n\n now ", "!" * 400]
    texts += ["".join(rng.choice(odd) for _ in range(rng.randint(1, 400))) for _ in range(60)]
    texts += [" ".join(random_words(rng, 150)) for _ in range(5)] * 2 + ["ab " * 60 + "q" * 300 + " cd" * 90]
    docs = spark.createDataFrame([(i if i else None, t, b"") for i, t in enumerate(texts)],
                                 "doc_id long, text string, ids binary").repartition(4)
    expected = library(path)
    got = {r.doc_id: r for r in encode_texts(docs, path, chunk=64, overlap=24).collect()}
    assert len(got) == len(texts)
    for i, text in enumerate(texts):
        row, text = got[i if i else None], text or ""
        ids = np.frombuffer(row.ids, "<u4").tolist()
        assert ids == expected.encode_ordinary(text)
        assert (row.n_tokens, bytes(row.decoded)) == (len(ids), text.encode())


def test_large_batches_are_encoded_in_parts():
    batch = pa.RecordBatch.from_pydict({"id": list(range(1300)), "text": [f"text {i}" for i in range(1300)]})
    parts = list(bpe.few_texts([batch, batch.slice(0, 0), batch.slice(1299)]))
    assert [len(p) for p in parts] == [512, 512, 276, 1]
    assert pa.Table.from_batches(parts).to_pylist() == batch.to_pylist() + batch.slice(1299).to_pylist()


def test_common_pieces_outlast_many_rare_ones(monkeypatch):
    """Made-up words: one comes back again and again among others that fill the cache many times."""
    ranks = {bytes([i]): i for i in range(256)}
    merged, plain = [], bpe.merge
    monkeypatch.setattr(bpe, "CACHE_BYTES", 20_000)
    monkeypatch.setattr(bpe, "merge", lambda piece, r: merged.append(piece) or plain(piece, r))
    encoder = bpe.Encoder(ranks, SPLIT_PATTERN)
    texts = [f"common{i}" for i in range(1000)]
    encoded = [encoder.encode(t) for t in texts] + [b""]
    assert merged.count(b"common") == 1
    assert encoder.decode(encoded).to_pylist() == [t.encode() for t in texts] + [b""]
    assert encoder.decode([b"", b""]).to_pylist() == [b"", b""] and encoder.decode([]).to_pylist() == []
