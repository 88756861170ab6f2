import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from cohortlab.llm import repeats
from cohortlab.llm.byte_repeats import equal_strings, remove_repeated_bytes
from cohortlab.llm.word_repeats import deep_nodes, remove_repeated_passages
from tests.llm.samples import WORD, random_words


def cut(symbols, size, seen, across):
    """Brute force for one document: which symbols a repeated window covers."""
    gone, own = [False] * len(symbols), set()
    for i in range(len(symbols) - size + 1):
        w = tuple(symbols[i:i + size]) if across else symbols[i:i + size]
        if w in seen or not across and w in own:
            gone[i:i + size] = [True] * size
        own.add(w)
    seen |= own
    return gone


def runs(gone):
    return [(i) for i, g in enumerate(gone) if g and (i == 0 or not gone[i - 1])]


def corpus():
    """Made-up texts with copies, shared passages, periodic runs and odd rows."""
    rng = random.Random(11)
    shared = [" ".join(random_words(rng, n)) for n in (12, 30, 49, 50, 51, 120)]
    texts = [None, "", "x" * 99, "x" * 100, "x" * 101, "y" + "x" * 350, "ab" * 200, " ".join(["a b c"] * 60),
             " ".join(["a b c"] * 20), "é" * 120, " ".join(["p"] * 49), " ".join(["p"] * 50), "\n".join(["p"] * 51)]
    for i in range(60):
        part = [" ".join(random_words(rng, rng.randint(0, 90))), *rng.sample(shared, rng.randint(0, 3)),
                " ".join(random_words(rng, rng.randint(0, 40)))]
        rng.shuffle(part)
        texts.append(rng.choice([" ", "\n", "  "]).join(part))
        if i % 9 == 0:
            w = texts[-1].split(" ")
            w[len(w) // 2] = "edit"
            texts += [texts[-1], " ".join(w)]
    ids = rng.sample(range(1000), len(texts))
    return sorted(zip(ids, texts))


def frame(spark, rows):
    return spark.createDataFrame([(t, i, "k", 1) for i, t in rows] + [("x" * 200, None, "k", 1)],
                                 "text string, doc_id long, key string, start int").repartition(6)


def test_repeated_bytes_match_brute_force(spark):
    rows, seen, want = corpus(), set(), {}
    for i, text in rows:
        text = (text or "").encode()
        gone = cut(text, 100, seen, False)
        want[i] = (len(text), runs(gone), bytes(b for b, g in zip(text, gone) if not g))
    got = {r.doc_id: (r.n_bytes, [s.start for s in r.removed], bytes(r.kept))
           for r in remove_repeated_bytes(frame(spark, rows)).collect()}
    assert got.pop(None) == (200, [], b"x" * 200)
    assert got == want


def test_repeated_passages_match_brute_force(spark):
    rows, seen, want = corpus(), set(), {}
    for i, text in rows:
        w = WORD.findall(text or "")
        gone = cut(w, 50, seen, True)
        want[i] = (len(w), runs(gone), " ".join(x for x, g in zip(w, gone) if not g))
    got = {r.doc_id: (r.n_words, [s.start for s in r.removed], r.kept)
           for r in remove_repeated_passages(frame(spark, rows)).collect()}
    assert got.pop(None) == (1, [], "x" * 200)
    assert got == want


@pytest.mark.parametrize("size, key_length, by_words, classes", [(50, 8, True, deep_nodes), (100, 24, False, equal_strings)])
def test_common_passage_is_not_held_in_one_place(spark, monkeypatch, size, key_length, by_words, classes):
    """A passage of all documents, each with its own text around it, in few rows a place and with the same result."""
    rng = random.Random(5)
    shared = " ".join(random_words(rng, 70))
    rows = [(i, " ".join([*random_words(rng, 60), shared, *random_words(rng, 60)])) for i in range(300)]
    rows += [(300 + i, " ".join(["a b c"] * 60)) for i in range(4)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(6)

    def watched(symbols, starts, bucket):
        assert np.unique(bucket, return_counts=True)[1].max() <= 40
        return classes(symbols, starts, bucket)

    monkeypatch.setattr(repeats, "GROUP_ROWS", 40, raising=False)
    found = repeats.repeated_spans(docs, "doc_id", "text", size, key_length, by_words, watched)
    got = {r.id: repeats.merge(r.spans, 1 << 40) for r in found.groupBy("id").agg(
        F.collect_list(F.struct("start", "end")).alias("spans")).collect()}
    seen, want = set(), {}
    for i, text in rows:
        gone = [False, *cut(WORD.findall(text) if by_words else text.encode(), size, seen, by_words), False]
        edges = [k for k in range(len(gone) - 1) if gone[k] != gone[k + 1]]
        want[i] = list(zip(edges[::2], edges[1::2]))
    assert len(got) > 300 and got == {i: w for i, w in want.items() if w}


def test_document_delivered_twice_keeps_its_text(spark):
    rng = random.Random(8)
    text = " ".join(random_words(rng, 90))
    docs = spark.createDataFrame([(4, text), (4, text), (9, "x " + text)], "doc_id long, text string").repartition(3)
    assert sorted(bytes(r.kept) for r in remove_repeated_bytes(docs).collect()) == sorted([b"x ", text.encode(), text.encode()])
    assert sorted(r.kept for r in remove_repeated_passages(docs).collect()) == sorted(["x", text, text])


def test_no_documents(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert remove_repeated_bytes(empty).collect() == [] == remove_repeated_passages(empty).collect()


@pytest.mark.parametrize("by_words, text, window", [(False, b"abcabcabdabcabcabc", 4), (True, b"a b c  a b\nc a b d aa b c a b c a b c", 3)])
def test_equal_hashes_are_checked_against_the_text(by_words, text, window):
    """All windows get one and the same hash; only those with equal text may end up with equal labels."""
    symbols = repeats.Symbols(np.array([0, len(text)]), np.frombuffer(text, np.uint8), by_words)
    items = text.split() if by_words else text
    at = np.arange(len(items) - window + 1)
    texts = [tuple(items[i:i + window]) for i in at]
    assert [bool(x) for x in symbols.equal(np.repeat(at, len(at)), np.tile(at, len(at)), np.full(len(at) ** 2, window))] == [
        a == b for a in texts for b in texts]
    label = symbols.checked(np.zeros(len(at), np.int64), at, np.full(len(at), window))
    assert all(texts[i] == texts[j] for i in at for j in at if label[i] == label[j])
    by_text = np.unique([hash(t) for t in texts], return_inverse=True)[1]
    label = symbols.checked(by_text, at, np.full(len(at), window))
    assert all((texts[i] == texts[j]) == (label[i] == label[j]) for i in at for j in at)
