import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from cohortlab.functions.running import running_sums


def made_up_scores():
    """Scores of three models; one has no positives, one has rows without a probability."""
    rng = random.Random(9)
    rows = []
    for model, n, share in (("a", 400, 0.3), ("b", 60, 0.5), ("none", 20, 0.0)):
        for i in range(n):
            label = int(rng.random() < share)
            p = round(min(1.0, max(0.0, rng.gauss(0.4 + 0.2 * label, 0.2))), 2)
            rows.append((model, "test", f"s{i}", label, None if model == "b" and i % 10 == 0 else p))
    return rows


@pytest.fixture()
def scores(spark):
    return spark.createDataFrame(made_up_scores(), "model string, split string, sample_id string, label int, probability double").repartition(3)


def by_model():
    groups = defaultdict(list)
    for model, _, _, label, p in made_up_scores():
        groups[model].append((p, label))
    return groups


def test_running_sums_over_several_partitions(spark):
    """One group in many range partitions, without merging small ones."""
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        rows = [("k" if i % 5 else None, i, i % 7) for i in range(500)]
        df = spark.createDataFrame(rows, "key string, at int, v int").repartition(4)
        got = running_sums(df, ["key"], F.col("at").desc(), {"total": "v"})
        totals, want = defaultdict(int), []
        for key, at, v in reversed(rows):
            totals[key] += v
            want.append((at, totals[key]))
        assert sorted((r["at"], r["total"]) for r in got.collect()) == sorted(want)
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
