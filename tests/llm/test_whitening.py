import math

import numpy as np
import pytest

from cohortlab.llm.whitening import leading_components, whitened_components

SCHEMA = "vec_id long, embedding array<double>, x int, n string"


def brute_force(vectors):
    x = np.floor(1024 * np.array(vectors)) + 100_000
    ints = [[int(v) for v in row] for row in x]
    totals = [sum(column) for column in zip(*ints)]
    deviation = [sum((len(ints) * v - t) ** 2 for v, t in zip(row, totals)) for row in ints]
    centred = x - x.mean(0)
    values, axes = np.linalg.eigh(centred.T @ centred / len(x))
    values, axes = values[::-1], axes[:, ::-1]
    return deviation, values, centred @ axes / np.sqrt(np.maximum(values, 1e-30))


@pytest.mark.parametrize("n, d", [(300, 40), (50, 5), (4, 12)])
def test_matches_a_dense_decomposition(spark, n, d):
    """Made-up vectors with a large mean, among them repeated rows and rows that can't be used."""
    rng = np.random.default_rng(d)
    vectors = (5 + rng.standard_normal((n, d)) * np.linspace(0.2, 1.5, d)).tolist()
    vectors[1] = vectors[0]
    odd = [None, [], [None] * d, [math.nan] * d, [1.0] * (d - 1) + [math.inf], [1.0] * (d + 1), [1e300] * d]
    table = [(i if i else None, v, 3, "m") for i, v in enumerate(vectors)] + [(1000 + i, v, 3, "m") for i, v in enumerate(odd)]
    got = whitened_components(spark.createDataFrame(table, SCHEMA).repartition(4)).toPandas()
    deviation, values, scores = brute_force(vectors)
    k = min(8, d, n - 2)
    assert len(got) == n * k and got.identity_error.max() < 1e-9 and set(got.n) == {n}
    for component, rows in got.groupby("component"):
        rows = rows.assign(vec_id=rows.vec_id.fillna(0)).sort_values("vec_id")
        assert rows.deviation.astype(object).map(int).tolist() == deviation
        assert np.allclose(rows.explained, values[component - 1] / values.sum(), rtol=1e-9)
        want = scores[:, component - 1]
        assert min(np.abs(rows.whitened - want).max(), np.abs(rows.whitened + want).max()) < 1e-7


def test_large_entries_keep_their_exact_deviation(spark):
    vectors = [[float(1 << 41), 0.0], [-3.5, 2.0], [7.25, 1.0]]
    table = spark.createDataFrame([(i, v, 0, "") for i, v in enumerate(vectors)], SCHEMA)
    got = {r.vec_id: int(r.deviation) for r in whitened_components(table).collect()}
    assert [got[i] for i in range(3)] == brute_force(vectors)[0]


def test_equal_components_and_nearly_equal_ones():
    """Eigenvalues that repeat or differ by a billionth are all found."""
    rng = np.random.default_rng(1)
    turn = np.linalg.qr(rng.standard_normal((90, 90)))[0]
    spectrum = np.concatenate([[9, 9, 9, 8, 8 - 8e-9, 7, 6, 6, 6], np.linspace(5, 0.1, 81)])
    matrix = turn * spectrum @ turn.T
    values, axes = leading_components(lambda w: matrix @ w, 90, 8)
    assert np.allclose(values, spectrum[:8], rtol=1e-12)
    assert np.allclose(axes.T @ axes, np.eye(8), atol=1e-12) and np.abs(matrix @ axes - axes * values).max() < 1e-12


def test_nothing_to_whiten(spark):
    same = spark.createDataFrame([(i, [1.0, 2.0], 0, "") for i in range(3)], SCHEMA)
    assert whitened_components(same).collect() == [] == whitened_components(same.limit(0)).collect()
