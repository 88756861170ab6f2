import hashlib
import os
import random
from collections import Counter

import numpy as np
import sentencepiece
from tokenizers import Tokenizer

from cohortlab.llm import alignment
from cohortlab.llm.alignment import align_tokens
from cohortlab.llm.token_counts import byte_characters
from tests.llm.samples import random_words


def tokens(texts, folder):
    """(id, bytes) of the tokens of both tokenizers, from the libraries' own definitions."""
    first = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    first.encode_special_tokens = True
    second = sentencepiece.SentencePieceProcessor(model_file=os.path.join(folder, "piece_bpe_32k.model"))
    byte = {c: i for i, c in enumerate(byte_characters())}
    for text in texts:
        a = first.encode(" " + text, add_special_tokens=False) if text else None
        b = second.encode(text) if text else []
        a = [(i, bytes(byte[c] for c in t)) for i, t in zip(a.ids, a.tokens)] if a else []
        b = [(i, bytes([int(p[3:5], 16)]) if second.is_byte(i) else p.replace("▁", " ").encode())
             for i in b for p in [second.id_to_piece(i)]]
        same = all(b"".join(t for _, t in x) == (" " + (text or "")).encode() for x in (a, b))
        yield (a, b) if same else ([], [])


def expected(texts, folder):
    """Brute force: every pair of token occurrences is compared."""
    found, counts = [], Counter()
    for a, b in tokens(texts, folder):
        ends = [[], []]
        for side, row in enumerate((a, b)):
            at = 0
            for i, t in row:
                at += len(t)
                ends[side].append((i, at))
        links = [(i, j) for i, x in ends[0] for j, y in ends[1] if x == y]
        cuts = sorted({x for _, x in ends[0]} & {x for _, x in ends[1]})
        parts = ["|".join(",".join(str(i) for i, e in side if low < e <= high) for side in ends) for low, high in zip([0, *cuts], cuts)]
        counts.update(links)
        found.append((len(a), len(b), len(cuts), links, hashlib.sha256(";".join(parts).encode()).hexdigest() if a else ""))
    most = Counter()
    for (_, j), n in counts.items():
        most[j] = max(most[j], n)
    return [(a, b, g, len(links), sum(counts[x] == most[x[1]] for x in links), sum(counts[x] for x in links), digest)
            for a, b, g, links, digest in found]


def test_matches_brute_force(spark, monkeypatch):
    """Made-up texts, some with special strings, bytes outside the vocabularies and characters that a tokenizer changes."""
    rng = random.Random(6)
    folder = os.environ["TOKENIZER_DIR"]
    texts = [None, "", " ", "a", "  two  spaces \n", "<s> and <|endoftext|> </s>", "▁x", "日本語 😀 \x00 é", "<0x41>", "tab\there", "\x1c", "a" * 700]
    texts += [" ".join(random_words(rng, rng.randint(1, 60))) for _ in range(25)] + ["The same text again."] * 30
    texts += ["The river rose in the night, and by morning the lower fields were under water. " * n for n in (1, 3, 9)]
    docs = spark.createDataFrame([(i if i else None, t, "x", 3) for i, t in enumerate(texts)], "doc_id long, text string, key string, n_a int")
    want = {i if i else None: row for i, row in enumerate(expected(texts, folder))}
    paths = [os.path.join(folder, f) for f in ("byte_bpe_50k.tiktoken", "piece_bpe_32k.model")]
    for share in (1e-4, 0.2):
        monkeypatch.setattr(alignment, "HOT_SHARE", share)
        got = align_tokens(docs.repartition(4), *paths).collect()
        assert len(got) == len(texts) and {r[0]: tuple(r)[1:] for r in got} == want
    assert align_tokens(docs.limit(0), *paths).collect() == []


def test_long_texts_and_slices(monkeypatch):
    """Texts beyond the library's limit and slices of any size give the same columns."""
    folder = os.environ["TOKENIZER_DIR"]
    files = [open(os.path.join(folder, f), "rb").read() for f in ("byte_bpe_50k.tiktoken", "piece_bpe_32k.model")]
    aligner = alignment.Aligner(*files, alignment.SPLIT_PATTERN)
    texts = ["One two.", "", " " * 3_000_000 + "a", "It's a new day\n\n now"]
    whole = aligner.align(texts).to_pylist()
    monkeypatch.setattr(alignment, "LIBRARY_CHARS", 0)
    assert [aligner.align([t]).to_pylist()[0] for t in texts] == whole and whole[2]["n_a"] > 0


def test_links_are_counted_with_the_copies_of_their_text():
    links = [np.array(x, "<u4").tobytes() for x in ([5, 7, 5], [], [7, 9], [5])]
    counted = list(alignment.count_links(links, np.array([1, 4, 3, 1]), "<u4"))
    total = Counter()
    for codes, n in counted:
        total.update(dict(zip(codes.tolist(), n.tolist())))
    assert total == {5: 3, 7: 4, 9: 3}
    assert len(counted) == 3
