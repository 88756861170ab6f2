import random
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest

from cohortlab.llm.mixing import mix_sources, pivot, source_targets

SCHEMA = "doc_id long, text string, source string, size string, part int"


def expected_targets(sizes):
    """Shares by weight, with what lies above twice a source's size shared again until nothing does."""
    names = sorted((s for s in sizes if s is not None)) + [None] * (None in sizes)
    weight = {s: (5, 2, 1)[i % 3] for i, s in enumerate(names)}
    target, left, free = {}, 1.5 * sum(sizes.values()), set(names)
    while free:
        unit = left / sum(weight[s] for s in free)
        above = {s for s in free if 2 * sizes[s] < unit * weight[s]}
        if not above:
            return target | {s: unit * weight[s] for s in free}
        target |= {s: 2.0 * sizes[s] for s in above}
        left -= sum(2 * sizes[s] for s in above)
        free -= above
    return target


def corpus():
    """Made-up texts: a large source, small ones, a source without words, one very long text, odd rows."""
    rng = random.Random(2)
    rows = [(i, " ".join(["w"] * rng.randint(1, 60)), rng.choice(["big"] * 6 + ["a", "ä", "b", "Z", "𝛼", "～", None])) for i in range(3000)]
    rows += [(5000, "v\x0b\t" * 20_000, "big"), (5001, None, "empty"), (5002, " \n", "empty"), (5003, "\x1cone\xa0word", "b"),
             (None, "x y z", "a"), (None, "x y z", "a"), *[(7, "again and again", "b")] * 40]
    return [(*r, "m", 3) for r in rows]


@pytest.mark.parametrize("cell_rows", [4096, 6])
def test_sources_come_near_their_targets(spark, cell_rows):
    rows = corpus()
    docs = spark.createDataFrame(rows, SCHEMA)
    got = mix_sources(docs.repartition(5), cell_rows=cell_rows).collect()
    words = [(i, len([w for w in (t or "").translate(dict.fromkeys(range(9, 14), " ")).split(" ") if w]), s) for i, t, s, *_ in rows]
    assert sorted(((r.doc_id, r["size"], r.source) for r in got), key=repr) == sorted(words, key=repr)
    sizes, taken = defaultdict(int), defaultdict(int)
    for _, n, s in words:
        sizes[s] += n
    for r in got:
        assert r.taken == r.copies * r["size"] and r.copies in (0, 1, 2) and r.source_size == sizes[r.source]
        taken[r.source] += r.taken
    targets = expected_targets(sizes)
    for r in got:
        assert r.target == pytest.approx(targets[r.source])
        assert r["size"] == 0 or abs(r.copies - r.target / r.source_size) < 1
    longest = {s: max(n for _, n, of in words if of == s) for s in sizes}
    assert all(abs(taken[s] - targets[s]) <= longest[s] for s in sizes)
    assert abs(taken["big"] - targets["big"]) < 100
    again = mix_sources(docs.orderBy("text").repartition(3), cell_rows=cell_rows).collect()
    assert sorted(map(tuple, got), key=repr) == sorted(map(tuple, again), key=repr)


def test_every_document_keeps_its_chance():
    """Over many seeds each fraction rounds up as often as it says, and the words taken hardly change."""
    part, size = [0.3, 0.3, 0.8, 0.5, 0.3, 0.6], [9, 7, 5, 3, 3, 1]
    rows = pa.RecordBatch.from_pydict({"place": [4] * 6, "cell": [2] * 6, "size": size, "part": part})
    up = []
    for seed in range(6000):
        batches = pivot(iter([rows.slice(0, 1), rows.slice(1, 0), rows.slice(1, 3), rows.slice(4)]), seed, True)
        got = {r["size"] + 0.1 * i: r["part"] for i, r in enumerate(r for b in batches for r in b.to_pylist())}
        up.append(got)
    sizes = np.array([[int(s) * p for s, p in g.items()] for g in up]).sum(1)
    assert np.abs(sizes - np.dot(part, size)).max() < 9
    for s in (9, 7, 5, 1):
        chance = np.mean([p for g in up for k, p in g.items() if int(k) == s])
        assert abs(chance - part[size.index(s)]) < 0.025


def test_targets_of_sources_without_words(spark):
    sizes = spark.createDataFrame([("a", 0), ("b", 0)], "source string, source_size long")
    assert [(r.place, r.target) for r in source_targets(sizes).orderBy("place").collect()] == [(0, 0.0), (1, 0.0)]


def test_no_documents(spark):
    assert mix_sources(spark.createDataFrame([], SCHEMA)).collect() == []
