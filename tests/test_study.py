"""Marker tests, classifiers and profile comparison on small built studies."""

import numpy as np

from cohortlab.operators import diffexpr as de
from cohortlab.operators import normalize
from cohortlab.operators.similarity import similar_profiles
from cohortlab.plans.model_jobs import score_with_stored, train_and_store


def _folds(spark, counts, n_case):
    """Fold changes of genes whose counts are cases first, then controls; all size factors 1."""
    n = counts.shape[1]
    cases = [1.0] * n_case + [0.0] * (n - n_case)
    arrays = spark.createDataFrame([(f"g{i:02d}", row.astype(float).tolist(), [1.0] * n, cases)
                                    for i, row in enumerate(counts)], de.GENE_ARRAYS)
    fits = de.genewise_dispersion(arrays, n).cache()
    disp = de.map_dispersion(arrays, fits, de.dispersion_trend(fits), n)
    return {r["gene"]: r for r in de.fold_change(arrays, disp, n).collect()}


def test_outlier_in_a_large_condition_is_replaced_whatever_the_other_size(spark):
    rng = np.random.default_rng(4)
    counts = rng.poisson(100, (40, 24))
    clean = _folds(spark, counts, 19)["g00"]
    counts[0, 3] = 6000  # a case: 19 samples
    counts[1, 22] = 6000  # a control: 5 samples
    got = _folds(spark, counts, 19)
    assert got["g00"]["refitted"] and not got["g00"]["untestable"]
    assert abs(got["g00"]["log2_fold_change"] - clean["log2_fold_change"]) < 0.1
    assert got["g00"]["lfc_se"] < 2 * clean["lfc_se"]  # the dispersion was fitted again
    assert got["g01"]["untestable"] and not got["g01"]["refitted"]
    assert not got["g05"]["cooks_outlier"]


def test_stored_scaling_serves_samples_with_other_genes(spark):
    known = spark.createDataFrame(
        [(g, s, v) for g, vs in {"B": (1.0, 3.0), "A": (10.0, 30.0), "C": (5.0, 5.0)}.items()
         for s, v in zip("xy", vs)], "gene string, sample_id string, value double")
    scaling = normalize.gene_scaling(known)
    new = spark.createDataFrame([("n", "B", 2.0 + 2 ** .5), ("n", "Z", 9.0), ("n", "A", None), ("n", "C", 7.0),
                                 ("empty", None, None)], "sample_id string, gene string, value double")
    got = {r["sample_id"]: r["features"] for r in normalize.scaled_vectors(new, scaling).collect()}
    assert np.allclose(got["n"], [0, 1, 0]) and got["empty"] == [0, 0, 0]


def test_log_scale_is_judged_per_sample(spark):
    rows = spark.createDataFrame([("raw", "A", 1024.0), ("raw", "B", -3.0), ("log", "A", 10.0), ("none", "A", None)],
                                 "sample_id string, gene string, value double")
    got = {(r["sample_id"], r["gene"]): r["value"] for r in normalize.log2_if_needed(rows, by="sample_id").collect()}
    assert np.isclose(got["raw", "A"], 10) and got["raw", "B"] == -3
    assert got["log", "A"] == 10 and got["none", "A"] is None


def test_similar_profiles_are_all_pairs_above_the_limit(spark):
    rng = np.random.default_rng(6)
    x = rng.normal(8, 2, (30, 50))
    x[7], x[21], x[22] = (x[3] + rng.normal(0, e, 50) for e in (.1, .2, .9))
    x[3, 4] = x[21, 9] = np.nan
    x[11] = 5.0  # no variance
    x[12] = np.nan
    rows = [(f"s{i:02d}", [None if np.isnan(v) else float(v) for v in row]) for i, row in enumerate(x)]
    vecs = spark.createDataFrame(rows, "sample_id string, features array<double>")
    want = {}
    for i in range(30):
        for j in range(i + 1, 30):
            ok = ~np.isnan(x[i]) & ~np.isnan(x[j])
            if ok.sum() > 1 and x[i][ok].std() > 0 and x[j][ok].std() > 0:
                r = np.corrcoef(x[i][ok], x[j][ok])[0, 1]
                if r > .97:
                    want[f"s{i:02d}", f"s{j:02d}"] = (int(ok.sum()), r)
    for block_rows in (8, 512):
        got = {(r["sample_a"], r["sample_b"]): (r["n_genes"], r["r"])
               for r in similar_profiles(vecs, block_rows=block_rows).collect()}
        assert len(want) == 3 and got.keys() == want.keys()
        assert all(got[k][0] == want[k][0] and np.isclose(got[k][1], want[k][1]) for k in want)


def test_stored_model_scores_samples_in_any_gene_order(spark, tmp_path):
    """Made-up study: gene A is high in cases. The stored model gives the same score whatever order genes arrive in."""
    rng = np.random.default_rng(12)
    rows = [("AML" if s < 10 else "Healthy", g, f"s{s:02d}", s, float(rng.normal(8 + 4 * (g == "A") * (s < 10), 0.5)))
            for s in range(20) for g in "DACB"]
    matrix = spark.createDataFrame(rows, "cohort string, gene string, sample_id string, sample_ord long, value double")
    train_and_store(matrix, str(tmp_path))
    scores = {r.sample_id: r.probability for r in score_with_stored(matrix, str(tmp_path)).collect()}
    assert all((scores[f"s{s:02d}"] >= 0.5) == (s < 10) for s in range(20))
    asked = [("new", g, v) for _, g, s, _, v in sorted(rows, reverse=True) if s == "s03"] + [("new", "other", 1e6)]
    again = score_with_stored(spark.createDataFrame(asked, "sample_id string, gene string, value double"), str(tmp_path)).first()
    assert again.sample_id == "new" and np.isclose(again.probability, scores["s03"], rtol=1e-12)
