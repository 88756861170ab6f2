"""Steps over the gene matrix keep their work and memory in proportion to its cells."""

import pandas as pd

from cohortlab.operators import diffexpr as de
from cohortlab.operators.impute import knn_impute


def test_measured_cells_pass_imputation_without_a_join(spark):
    cells = [("AML", f"g{g}", f"s{s}", s, None if g == s else float(g + s)) for g in range(5) for s in range(4)]
    filled = knn_impute(spark.createDataFrame(cells, "cohort string, gene string, sample_id string, sample_ord long, value double"))
    plan = filled._jdf.queryExecution().optimizedPlan()
    assert plan.nodeName() == "Union" and "Join" not in plan.children().head().toString()
    got = {(r.gene, r.sample_id): r.value for r in filled.collect()}
    assert len(got) == len(cells) and None not in got.values()
    assert all(got[g, s] == v for _, g, s, _, v in cells if v is not None)


def test_fits_hold_few_counts_whatever_the_number_of_samples():
    samples = de.FIT_CELLS // 3
    batch = pd.DataFrame({"gene": list("abcdefgh"), "counts": [[1.0] * samples] * 8})
    parts = list(de._cache_sized([batch.iloc[:0], batch]))
    assert [g for p in parts for g in p["gene"]] == list("abcdefgh")
    assert max(p["counts"].map(len).sum() for p in parts) <= de.FIT_CELLS
