import numpy as np
import pyarrow as pa
import pytest

from cohortlab.llm import frequency
from cohortlab.llm.arrays import mix


@pytest.mark.parametrize("part_keys, fewest", [(1 << 21, 1 << 16), (500, 1 << 16), (500, 4)])
def test_levels_are_never_too_low(spark, monkeypatch, part_keys, fewest):
    """Keys occur once, 3 times or 40 times; with enough cells the levels are also right for nearly all."""
    monkeypatch.setattr(frequency, "PART_KEYS", part_keys)
    monkeypatch.setattr(frequency, "FEWEST_CELLS", fewest)
    monkeypatch.setattr(frequency, "MOST_AT_ONCE", 64)
    keys = mix(np.arange(1, 2001, dtype=np.uint64))
    n = np.array([1, 3, 40, 1] * 500)
    every = np.random.default_rng(3).permutation(np.repeat(keys, n)).view(np.int64)
    rows = spark.createDataFrame([(int(k),) for k in every], "key long").repartition(6)
    table = frequency.count(rows, lambda b: [b.column(0).to_numpy().view(np.uint64)], len(every)).value
    found, least = frequency.levels(table, keys), np.array([0, 1, 5, 0] * 500)
    assert (found >= np.minimum(least, 1)).all()
    if part_keys > 500:
        assert (found >= least).all() and (found == least).mean() > 0.97


def test_no_keys(spark):
    rows = spark.createDataFrame([], "key long")
    table = frequency.count(rows, lambda b: [b.column(0).to_numpy().view(np.uint64)], 0).value
    assert not frequency.levels(table, np.arange(9, dtype=np.uint64)).any()
