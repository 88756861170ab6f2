import datetime as dt
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from cohortlab.operators import diffexpr as de
from cohortlab.operators import impute, intake, normalize, sampling
from cohortlab.operators import matrix as mx
from cohortlab.operators.impute import knn_impute
from tests.conftest import rows

CELLS = "probe_id string, sample_id string, series_id string, platform_id string, cohort string, " \
        "sample_ord bigint, value double, abs_call string, detection_p double, source_file string, " \
        "loaded_at timestamp"
T0 = dt.datetime(2024, 1, 1)
T1 = dt.datetime(2024, 6, 1)


def test_latest_deliveries_is_idempotent(spark):
    data = [
        ("p1", "s1", "S", "P", "AML", 1, 1.0, "P", 0.01, "f", T0),
        ("p1", "s1", "S", "P", "AML", 1, 2.0, "P", 0.01, "f", T1),
        ("p1", "s1", "S", "P", "AML", 1, 2.0, "P", 0.01, "f", T1),
        ("p2", "s1", "S", "P", "AML", 1, float("nan"), None, None, "f", T0),
    ]
    df = spark.createDataFrame(data, CELLS)
    once = intake.latest_deliveries(df)
    twice = intake.latest_deliveries(once.unionByName(df))
    assert once.count() == 2
    assert sorted(map(str, once.collect())) == sorted(map(str, twice.collect()))
    assert once.where("probe_id = 'p1'").first()["value"] == 2.0


def test_quarantine_reasons_and_probe_qc(spark):
    # made-up cells covering each check
    data = [
        ("a", "s", "S", "P", "AML", 1, None, "P", 0.01, "f", T0),
        ("b", "s", "S", "P", "AML", 1, -1.0, "P", 0.01, "f", T0),
        ("c", "s", "S", "P", "AML", 1, 5.0, " p ", 0.01, "f", T0),
        ("d", "s", "S", "P", "AML", 1, 5.0, "X", 0.01, "f", T0),
        ("e", "s", "S", "P", "AML", 1, 5.0, "P", 1.5, "f", T0),
        ("f", "s", "S", "P", "Healthy", 1, 5.0, None, None, "f", T0),
    ]
    rejected = intake.with_reason(spark.createDataFrame(data, CELLS)).where("reason is not null")
    assert rows(rejected, "probe_id", "reason") == [("a", "missing_value"), ("b", "negative_value"),
                                                    ("d", "bad_call"), ("e", "bad_p")]
    qc = [("P", 0.049), ("P", 0.05), ("A", 0.01), (None, 0.01), ("P", None)]
    df = spark.createDataFrame([(f"x{i}", "s", "S", "P", "AML", 1, 1.0, c, p, "f", T0)
                                for i, (c, p) in enumerate(qc)], CELLS)
    assert sorted(r["probe_id"] for r in intake.probe_qc(df).collect()) == ["x0", "x3"]


def test_round_clip_log2_zscore(spark):
    m = spark.createDataFrame([("c", "g", f"s{i}", i, v) for i, v in enumerate([-1.2, 0.5, 1.5, 2.5, None])],
                              "cohort string, gene string, sample_id string, sample_ord bigint, value double")
    assert sorted(r["count"] for r in mx.round_counts(m).collect()) == [0, 0, 2, 2]
    lg = spark.createDataFrame([("c", "g", f"s{i}", i, v) for i, v in enumerate([-5.0, 0.0, 1024.0])],
                               "cohort string, gene string, sample_id string, sample_ord bigint, value double")
    got = sorted(round(r["value"], 6) for r in normalize.log2_if_needed(lg).collect())
    assert got == [-19.931569, -5.0, 10.0]
    z = spark.createDataFrame([("c", "g1", "a", 1, 1.0), ("c", "g1", "b", 2, 3.0),
                               ("c", "g2", "a", 1, 7.0), ("c", "g2", "b", 2, 7.0)],
                              "cohort string, gene string, sample_id string, sample_ord bigint, value double")
    got = {(r["gene"], r["sample_id"]): round(r["value"], 6) for r in normalize.zscore_genes(z).collect()}
    assert got == {("g1", "a"): -0.707107, ("g1", "b"): 0.707107, ("g2", "a"): 7.0, ("g2", "b"): 7.0}


def _brute_knn(mat, k=3):
    genes = sorted(mat)
    m = len(next(iter(mat.values())))
    out = {}
    for g in genes:
        for s in range(m):
            if mat[g][s] is not None:
                out[(g, s)] = mat[g][s]
                continue
            cands = []
            for h in genes:
                if h == g or mat[h][s] is None:
                    continue
                both = [j for j in range(m) if mat[g][j] is not None and mat[h][j] is not None]
                if not both:
                    continue
                ss = sum((mat[g][j] - mat[h][j]) ** 2 for j in both)
                cands.append(((m / len(both) * ss) ** 0.5, h))
            cands.sort()
            if cands:
                out[(g, s)] = sum(mat[h][s] for _, h in cands[:k]) / len(cands[:k])
            else:
                vals = [mat[h][s] for h in genes if mat[h][s] is not None]
                out[(g, s)] = sum(vals) / len(vals)
    return out


def test_knn_impute_small_example(spark):
    cols = "cohort string, gene string, sample_id string, sample_ord bigint, value double"
    ex = {"g1": [1.0, None], "g2": [1.0, 10.0], "g3": [2.0, 20.0], "g4": [3.0, 30.0], "g5": [9.0, 90.0]}
    df = spark.createDataFrame([("c", g, f"s{j}", j, v) for g, vs in ex.items() for j, v in enumerate(vs)], cols)
    got = {(r["gene"], r["sample_id"]): r["value"] for r in knn_impute(df).collect()}
    assert got[("g1", "s1")] == pytest.approx(20.0)


@pytest.mark.parametrize("block_samples", [4096, 3])
def test_knn_impute_matches_brute_force(spark, block_samples):
    rng = random.Random(3)
    mat = {f"g{i:02d}": [None if rng.random() < 0.15 else round(rng.gauss(5, 2), 3) for _ in range(7)]
           for i in range(30)}
    mat["g99"] = [None] * 7
    cols = "cohort string, gene string, sample_id string, sample_ord bigint, value double"
    df = spark.createDataFrame([("c", g, f"s{j}", j, v) for g, vs in mat.items() for j, v in enumerate(vs)], cols)
    got = {(r["gene"], int(r["sample_id"][1:])): r["value"] for r in knn_impute(df, block_cells=40, block_samples=block_samples).collect()}
    want = _brute_knn(mat)
    assert set(got) == set(want)
    for key, v in want.items():
        assert got[key] == pytest.approx(v, rel=1e-9)


def _walk(metrics_by_rank, members):
    n = len(metrics_by_rank)
    k = len(members)
    tot = sum(abs(metrics_by_rank[r - 1]) for r in members)
    run, best_pos, best_neg = 0.0, 0.0, 0.0
    for r in range(1, n + 1):
        run += abs(metrics_by_rank[r - 1]) / tot if r in members else -1.0 / (n - k)
        best_pos, best_neg = max(best_pos, run), min(best_neg, run)
    return best_pos if best_pos >= -best_neg else best_neg


def test_bh_size_factors_and_significance(spark):
    tests = spark.createDataFrame([("a", 0.01), ("b", 0.04), ("c", 0.03), ("d", 0.20), ("e", None)],
                                  "gene string, pvalue double")
    got = {r["gene"]: r["padj"] for r in de.adjust_pvalues(tests).collect()}
    assert [round(got[g], 6) for g in "abcd"] == [0.04, 0.053333, 0.053333, 0.2] and got["e"] is None
    counts = spark.createDataFrame([("g1", "s1", "A", 1, 2), ("g1", "s2", "H", 0, 8), ("g2", "s1", "A", 1, 3),
                                    ("g2", "s2", "H", 0, 12), ("g3", "s1", "A", 1, 0), ("g3", "s2", "H", 0, 5)],
                                   "gene string, sample_id string, condition string, case int, count bigint")
    sf = {r["sample_id"]: r["size_factor"] for r in de.size_factors(counts).collect()}
    assert sf["s1"] == pytest.approx(0.5) and sf["s2"] == pytest.approx(2.0)
    adj = spark.createDataFrame([("a", 1.0, 0.05), ("b", 0.5, 0.01), ("c", -0.6, 0.01), ("d", 2.0, None)],
                                "gene string, log2_fold_change double, padj double")
    assert [r["gene"] for r in de.significant_genes(adj).collect()] == ["c"]


def test_size_factors_take_the_middle_of_sorted_ratios(spark):
    rng = np.random.default_rng(5)
    for n_genes in (6, 7):
        k = rng.integers(1, 50, (n_genes, 4))
        counts = spark.createDataFrame([(f"g{g}", f"s{s}", int(k[g, s])) for g in range(n_genes) for s in range(4)],
                                       "gene string, sample_id string, count long")
        factors = de.size_factors(counts)
        assert "percentile(" not in factors._jdf.queryExecution().optimizedPlan().toString()
        want = np.exp(np.median(np.log(k) - np.log(k).mean(axis=1, keepdims=True), axis=0))
        assert [r.size_factor for r in factors.orderBy("sample_id").collect()] == pytest.approx(list(want))


def test_nb_fit_recovers_planted_fold_change(spark):
    rng = np.random.default_rng(11)
    data = []
    for g in range(40):
        mean, lfc, alpha = rng.uniform(50, 500), (2.0 if g < 10 else 0.0), 0.05
        for s in range(16):
            case = int(s < 8)
            mu = mean * (2 ** lfc if case else 1.0)
            lam = rng.gamma(1 / alpha, mu * alpha)
            data.append((f"g{g:02d}", f"s{s:02d}", "AML" if case else "Healthy", case, int(rng.poisson(lam))))
    counts = spark.createDataFrame(data, "gene string, sample_id string, condition string, case int, count bigint")
    sf = de.size_factors(counts)
    arrays = de.gene_arrays(counts, sf)
    fits = de.genewise_dispersion(arrays, 16)
    disp = de.map_dispersion(arrays, fits, de.dispersion_trend(fits), 16)
    folds = {r["gene"]: r["log2_fold_change"] for r in de.fold_change(arrays, disp, 16).collect()}
    up = np.mean([folds[f"g{g:02d}"] for g in range(10)])
    flat = np.mean([abs(folds[f"g{g:02d}"]) for g in range(10, 40)])
    assert 1.6 < up < 2.4 and flat < 0.3


def test_splits_and_folds(spark):
    samples = spark.createDataFrame([(f"s{i:03d}", int(i % 3 == 0)) for i in range(47)], "sample_id string, label int")
    rs = sampling.random_split(samples, 0.2, 42)
    assert rs.where("split = 'test'").count() == 10 and rs.count() == 47
    assert rows(rs, "sample_id", "split") == rows(sampling.random_split(samples.repartition(5), 0.2, 42),
                                                   "sample_id", "split")
    ss = sampling.stratified_split(samples, 0.2, 42)
    per = {r["label"]: r["n"] for r in ss.where("split = 'test'").groupBy("label").agg(F.count("*").alias("n")).collect()}
    assert sum(per.values()) == 10 and per == {0: 7, 1: 3}
    folds = sampling.stratified_folds(samples, 5, 42)
    sizes = folds.groupBy("label", "fold").count().collect()
    for lab in (0, 1):
        c = [r["count"] for r in sizes if r["label"] == lab]
        assert max(c) - min(c) <= 1


def _significance_brute_force(obs, null):
    sizes = {s for _, s, _ in null}
    pm = {s: np.mean([e for _, t, e in null if t == s and e >= 0] or [np.nan]) for s in sizes}
    nm = {s: np.mean([-e for _, t, e in null if t == s and e < 0] or [np.nan]) for s in sizes}
    per_size = {s: sum(1 for _, t, _ in obs if t == s) for s in sizes}

    def nes(s, e):
        return e / pm[s] if e >= 0 else e / nm[s]
    o = {term: (s, e, nes(s, e)) for term, s, e in obs}
    nn = [(p, s, nes(s, e), per_size[s]) for p, s, e in null if per_size[s]]
    perms = sorted({p for p, _, _, _ in nn})
    out = {}
    for term, (s, e, v) in o.items():
        pos = e >= 0
        same = [x for _, t, x in null if t == s]
        beyond = (lambda x: x >= v) if pos else (lambda x: x <= v)
        p_nom = sum(1 for x in same if (x >= e if pos else x <= e)) / sum(1 for x in same if (x >= 0) == pos)
        side_null = [(x, w) for _, _, x, w in nn if (x >= 0) == pos]
        side_obs = [x for _, _, x in o.values() if (x >= 0) == pos]
        null_frac = sum(w for x, w in side_null if beyond(x)) / sum(w for _, w in side_null)
        obs_frac = sum(1 for x in side_obs if beyond(x)) / len(side_obs)
        ext = [(max if pos else min)(x for q, _, x, _ in nn if q == p) for p in perms]
        out[term] = (v, p_nom, min(1.0, null_frac / obs_frac), sum(1 for x in ext if beyond(x)) / len(perms))
    return out


@pytest.mark.parametrize("scale", [1.0, 1e-30, 1e145])
def test_nearest_donors_are_found_without_measuring_every_pair(monkeypatch, scale):
    """Values are drawn for the test; some genes are equal, and some lack half of the samples."""
    rng = np.random.default_rng(5)
    x = (rng.uniform(3, 13, (400, 1)) + rng.normal(size=(400, 60))) * scale
    x[rng.random(x.shape) < 0.05] = np.nan
    x[::40, :30] = np.nan
    x[10:14] = x[9]
    genes = np.array([f"G{i:03d}" for i in range(400)])
    ss, n = impute._differences(x, x)
    sums = {"genes": genes, "donors": genes, "ss": ss.tobytes(), "n": n.tobytes()}
    measured, plain = [], impute._differences
    monkeypatch.setattr(impute, "_differences", lambda a, b: measured.append(len(a) * len(b)) or plain(a, b))

    def rows(found):
        return sorted(zip(*(np.concatenate(c).tolist() for c in zip(*found))))

    assert rows(impute._from_values(genes, x, 60, genes, x, 60.0, 3)) == rows(impute._from_sums(sums, genes, x, genes, x, 60.0, 3))
    assert scale > 1e140 or sum(measured) < 400 * 400 / 4
