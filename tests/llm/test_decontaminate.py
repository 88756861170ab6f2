import random
from collections import Counter

import numpy as np

from cohortlab.llm import decontaminate
from cohortlab.llm.decontaminate import drop_leaks, find_leaks, weighted_jaccard
from tests.llm.samples import WORD, random_words


LOWER = {c: c + 32 for c in range(65, 91)}


def bag(words):
    return Counter(tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4)))


def best(text, item):
    """Brute force: the most similar item-sized window of a text."""
    t, w = ([x.translate(LOWER) for x in WORD.findall(s or "")] for s in (text, item))
    if len(w) < 5:
        return float(t == w != [])
    return max(weighted_jaccard(bag(t[i:i + len(w)]), bag(w)) for i in range(max(1, len(t) - len(w) + 1))) if t else 0.0


def corpus():
    """Made-up texts, some with a benchmark item at their start, middle or end, whole or edited."""
    rng = random.Random(4)
    items = [" ".join(random_words(rng, n)) for n in [5, 6, 12, *range(20, 60, 2)]] + ["Ba lo", None, ""]
    texts = [None, "", "ba lo", "ba lo ti", items[5], items[5].translate({c + 32: c for c in LOWER})]
    for i in range(150):
        parts = [" ".join(random_words(rng, rng.randint(0, 80))), " ".join(random_words(rng, rng.randint(0, 30)))]
        if i % 2:
            w = rng.choice(items[:-3]).split()
            for _ in range(rng.randint(0, 3)):
                w[rng.randrange(len(w))] = "edit"
            parts.insert(rng.randint(0, 2), " ".join(w))
        texts.append("\n".join(parts))
    return texts, items


def test_leaks_match_brute_force(spark, monkeypatch):
    texts, items = corpus()
    docs = spark.createDataFrame([(t, i, "x") for i, t in enumerate(texts)], "text string, doc_id long, item_id string").repartition(3)
    bench = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    want = {(i, j): round(s, 9) for i, t in enumerate(texts) for j, item in enumerate(items) if (s := best(t, item)) >= 0.75}
    assert len(want) > 25
    for items_at_once in (20_000, 9):
        monkeypatch.setattr(decontaminate, "PART_ITEMS", items_at_once)
        assert {(r.doc_id, r.item_id): round(r.similarity, 9) for r in find_leaks(docs, bench).collect()} == want
    kept = drop_leaks(docs, bench)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == set(range(len(texts))) - {i for i, _ in want}


def test_capitals_of_any_script(spark):
    items = ["Où êtes-vous né, près de la forêt où l'été était déjà passé à côté?",
             "Die größte Straße führt über schöne Hügel, später müssen Gäste zu Fuß gehen.",
             "Река поднялась ночью, и утром нижние поля были уже под водой."]
    docs = spark.createDataFrame([(i, f"a b {t.upper()} c") for i, t in enumerate(items)], "doc_id long, text string")
    bench = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    assert sorted(map(tuple, find_leaks(docs, bench).collect())) == [(i, i, 2, 1.0) for i in range(3)]
    assert drop_leaks(docs, bench).collect() == []


def test_index_finds_every_fingerprint_within_the_radius():
    rng = np.random.default_rng(2)
    index = decontaminate.Index([" ".join(random_words(random.Random(i), 30)) for i in range(300)])
    probes = index.prints[:60] ^ np.packbits(rng.random((60, 64)) < 0.3, axis=1)
    distance = np.bitwise_count(probes[:, None] ^ index.prints).sum(2)
    assert set(zip(*map(np.ndarray.tolist, index.within_radius(probes)))) == set(zip(*map(np.ndarray.tolist, np.nonzero(distance <= 23))))


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a b c d e f")], "doc_id long, text string")
    bench = spark.createDataFrame([], "item_id long, text string")
    assert find_leaks(docs, bench).collect() == [] == find_leaks(docs.limit(0), bench).collect()
    assert drop_leaks(docs, bench).count() == 1
