import random

import numpy as np
import pytest

from cohortlab.llm import frequency
from cohortlab.llm.graph import connected_components
from cohortlab.llm.ngram_join import drop_copies, similar_groups
from tests.llm.samples import WORD, random_words


def expected(rows):
    sets, least = {}, {}
    for i, text in rows:
        w = [x.translate(LOWER) for x in WORD.findall(text or "")]
        sets[i] = {tuple(w[j:j + 5]) for j in range(max(1, len(w) - 4))} if w else set()
        least[i] = i
    ids = sorted(sets)
    changed = True
    links = [(a, b) for a in ids for b in ids if a < b and sets[a] and sets[b]
             and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b])]
    while changed:
        changed = False
        for a, b in links:
            m = min(least[a], least[b])
            changed |= least[a] != m or least[b] != m
            least[a] = least[b] = m
    return sorted((i, len(sets[i]), least[i]) for i in ids)


LOWER = {c: c + 32 for c in range(65, 91)}


def corpus():
    """Made-up texts: clusters of copies with growing edits, shared passages, odd rows."""
    rng = random.Random(5)
    texts = [None, "", " \t\n", "one", "ONE", "one two three four", "one two  three\x0bfour", "Été a b c d", "été a b c d"]
    shared = random_words(rng, 40)
    for size in (8, 30, 90, 250):
        base = random_words(rng, size)
        for edits in range(14):
            w = list(base)
            for _ in range(edits):
                w[rng.randrange(len(w))] = rng.choice(["new", "other"])
            texts.append(" ".join(w if edits % 3 else [x.upper() for x in w]))
        texts += [" ".join(base + shared), " ".join(base[: size // 2] + shared)]
    texts += [texts[20]] * 5
    return [(3 * i + 1, t) for i, t in enumerate(texts)]


@pytest.mark.parametrize("tile", [4096, 7])
def test_groups_match_brute_force(spark, tile):
    rows = corpus()
    docs = spark.createDataFrame([(i, t, "x", 1) for i, t in rows] + [(None, "one", "x", 1)],
                                 "doc_id long, text string, class string, n int").repartition(5)
    got = sorted(map(tuple, similar_groups(docs, tile_classes=tile).collect()))
    assert got == expected(rows)


def test_copies_are_counted_once(spark, monkeypatch):
    """Made-up copies in many partitions: one of each text stands in for all, so its shingles still occur once."""
    rng = random.Random(3)
    texts = [" ".join(random_words(rng, 60)) for _ in range(3)]
    docs = spark.createDataFrame([(i, texts[i % 3]) for i in range(60)], "doc_id long, text string").repartition(6)
    tables, count = [], frequency.count

    def counted(rows, keys_of, total):
        tables.append((total, count(rows, keys_of, total)))
        return tables[-1][1]

    monkeypatch.setattr(frequency, "count", counted)
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in similar_groups(docs).collect()}
    assert got == {i: (56, i % 3) for i in range(60)}
    assert [total for total, _ in tables] == [3 * 56]
    assert not tables[0][1].value.any()


def test_no_documents(spark):
    assert similar_groups(spark.createDataFrame([], "doc_id long, text string")).collect() == []


def test_components_of_a_long_chain(spark):
    order = np.random.default_rng(1).permutation(60).tolist()
    edges = spark.createDataFrame([*zip(order[:40], order[1:41]), (70, 71), (71, 70), (72, 72)], "a long, b long")
    got = {r.node: r.component for r in connected_components(edges).collect()}
    assert got == {**{n: min(order[:41]) for n in order[:41]}, 70: 70, 71: 70}


def test_one_document_of_each_group_stays(spark):
    """Made-up rows: copies without an id, with a repeated id, one id on two texts, documents without words."""
    one, two = "one two three four five six", "ten nine eight seven six five"
    rows = [(None, one, 1), (5, one, 2), (5, one, 3), (5, two, 4), (9, two.upper(), 5), (7, None, 6), (8, "", 7), (7, None, 8), (None, "z", 9)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, key int")
    kept = drop_copies(docs.repartition(3))
    assert kept.columns == docs.columns
    assert sorted(((r.doc_id, r.text) for r in kept.collect()), key=repr) == sorted(
        [(5, one), (5, two), (7, None), (8, ""), (None, "z")], key=repr)
    assert drop_copies(docs.limit(0)).collect() == []
