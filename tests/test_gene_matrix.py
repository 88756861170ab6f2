"""The gene matrix that every study job starts from, against a plain Python version."""

import datetime as dt
import math
import random
from statistics import mean

import pytest

from cohortlab.operators import matrix as mx
from cohortlab.operators.vectors import sample_vectors

VALUES = ("probe_id string, sample_id string, series_id string, platform_id string, cohort string, sample_ord bigint, "
          "value double, abs_call string, detection_p double, source_file string, loaded_at timestamp")
ANNOTATION = {"1_at": "TP53", "2_at": "TP53|MDM2", "3_at": "EGFR", "4_at": "", "5_at": None, "6_at": "tp53", "9_at": "NEVER"}
SYMBOLS = {"ENSG1": "TP53", "ENSG2": "EGFR", "ENSG3": "EGFR", "ENSG4": None, "ENSG5": "ONLYCONTROL"}


def deliveries():
    """Made-up cells of two cohorts: repeated deliveries, missing and negative values, unknown probes, missing rows."""
    rng = random.Random(21)
    rows = []
    for cohort, probes, n in (("AML", [*list(ANNOTATION)[:-1], "8_at"], 4), ("Healthy", [f"{e}_at" for e in [*SYMBOLS, "ENSG9"]], 3)):
        for s in range(n):
            sample = "both" if s == 0 else f"{cohort}{s}"
            for p in probes:
                if rng.random() < 0.1:
                    continue
                for day in range(1, rng.choice([2, 2, 3])):
                    value = rng.choice([None, float("nan"), -2.5, round(rng.uniform(0, 9), 2), round(rng.uniform(0, 9), 2)])
                    rows.append((p, sample, "S", "P", cohort, s + 1, value, "P", 0.01, "f", dt.datetime(2024, 1, day)))
    return rows + rows[:5]


def expected():
    latest = {}
    for r in sorted(deliveries(), key=lambda r: r[10]):
        latest[r[4], r[0], r[1]] = r
    cells, order = {}, {}
    for (cohort, probe, sample), r in latest.items():
        gene = (ANNOTATION.get(probe) or "").split("|")[0] if cohort == "AML" else SYMBOLS.get(probe.removesuffix("_at"))
        order[cohort, sample] = r[5]
        if gene:
            cells.setdefault((cohort, gene), {}).setdefault(sample, []).append(r[6])
    out = {}
    for (cohort, gene), found in cells.items():
        for c, sample in order:
            if c == cohort:
                known = [v for v in found.get(sample, []) if v is not None and not math.isnan(v)]
                out[cohort, gene, sample] = (order[c, sample], mean(known) if known else None)
    return out


@pytest.fixture(scope="module")
def tables(spark):
    values = spark.createDataFrame(deliveries(), VALUES).repartition(4)
    annotation = spark.createDataFrame([(p, s, "", "", "") for p, s in ANNOTATION.items()],
                                       "probe_id string, gene_symbols string, gene_title string, chromosome string, sequence_type string")
    id_map = spark.createDataFrame([(e, s, "", 1) for e, s in SYMBOLS.items()], "ensembl_id string, symbol string, biotype string, release int")
    return values, annotation, id_map


@pytest.fixture(scope="module")
def matrix(tables):
    return mx.collapse_duplicates(*tables).cache()


def test_cells_are_shuffled_once_for_their_means(tables):
    means = mx.gene_cells(*tables).groupBy("cohort", "sample_id", "gene").avg("value")
    assert means._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning(sample_id") == 1
    assert means._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning") == 1


def hash_shuffles(df):
    return df._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning")


def test_measured_cells_enter_the_matrix_without_a_shuffle(tables):
    assert hash_shuffles(mx.collapse_duplicates(*tables).where("value IS NOT NULL")) == 0


def test_sample_vectors_need_every_gene_once_and_one_shuffle(spark):
    def vectors(*genes):
        cells = [("AML", g, "s1", 1, float(i)) for i, g in enumerate(genes)] + [("Healthy", g, "s2", 1, None) for g in "Bab"]
        return sample_vectors(spark.createDataFrame(cells, "cohort string, gene string, sample_id string, sample_ord bigint, value double"))

    good = vectors("b", "B", "a")
    assert hash_shuffles(good) == 1
    assert {r.sample_id: (r.label, r.features) for r in good.collect()} == {"s1": (1, [1.0, 2.0, 0.0]), "s2": (0, [None] * 3)}
    for genes in ("ab", "abb", "abBB"):
        with pytest.raises(Exception, match="sample without the full gene set"):
            vectors(*genes).collect()


def as_cells(df, cohort="cohort"):
    return {(r[cohort], r.gene, r.sample_id): (r.sample_ord, r.value) for r in df.collect()}


def test_every_gene_and_sample_has_one_mean(matrix):
    got, want = as_cells(matrix), expected()
    assert matrix.count() == len(want) and got.keys() == want.keys()
    assert all(got[k] == pytest.approx(want[k]) for k in want)


def test_cohorts_keep_their_shared_genes(matrix):
    got = as_cells(mx.align_cohorts(matrix))
    assert {g for _, g, _ in got} == {"TP53", "EGFR"}
    assert got == {k: v for k, v in as_cells(matrix).items() if k[1] in ("TP53", "EGFR")}


def test_a_sample_of_both_cohorts_counts_as_a_case(matrix):
    got = as_cells(mx.combine_cohorts(matrix), "condition")
    want = {k: (o, None if v is None else max(v, 0.0)) for k, (o, v) in as_cells(matrix).items() if k[0] == "AML" or k[2] != "both"}
    assert got == want and ("AML", "TP53", "both") in got and ("Healthy", "TP53", "both") not in got
