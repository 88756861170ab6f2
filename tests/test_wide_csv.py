import csv
import random

from cohortlab.sources.delimited import read_expression_csv
from cohortlab.sources.sinks import write_matrix_csv


def test_cells_survive_a_round_trip(spark, tmp_path):
    """Made-up names with commas and quotes, a missing cell, an empty one and a cell given twice."""
    genes, samples = ["TP53", 'A,"B"', "C\\D", "NPM1"], ["GSM2", "GSM1", 'x,"1"', "last one"]
    values = {(g, s): float(i * 10 + j) / 4 for i, g in enumerate(genes) for j, s in enumerate(samples)}
    values["TP53", "GSM2"] = None
    for gone in [("NPM1", "GSM1"), ("NPM1", "last one"), ('A,"B"', "GSM2")]:
        del values[gone]
    rows = [("AML", g, s, samples.index(s) + 7, v) for (g, s), v in values.items()] + [("AML", "C\\D", "GSM1", 8, 99.0), ("CTRL", "X", "Y", 1, 1.0)]
    random.Random(2).shuffle(rows)
    matrix = spark.createDataFrame(rows, "cohort string, gene string, sample_id string, sample_ord long, value double")
    path = write_matrix_csv(matrix, str(tmp_path), "AML")
    (file,) = (tmp_path / "AML").glob("*.csv")
    lines = list(csv.reader(file.read_text().splitlines(), doublequote=False, escapechar="\\"))
    want = [[g, *("" if values.get((g, s)) is None else str(values[g, s]) for s in samples)] for g in sorted(genes)]
    assert lines == [["Gene Symbol", *samples], *want]
    got = {(r.gene, r.sample_id): (r.sample_ord, r.value) for r in read_expression_csv(spark, path, "AML").collect()}
    assert got == {(g, s): (i + 1, values.get((g, s))) for g in genes for i, s in enumerate(samples)}


def test_fifty_thousand_samples(spark, tmp_path):
    n = 50_000
    matrix = spark.range(3 * n).selectExpr("'AML' cohort", f"concat('G', id div {n}) gene", f"concat('S', id % {n}) sample_id",
                                           f"id % {n} sample_ord", "id / 8 value")
    back = read_expression_csv(spark, write_matrix_csv(matrix, str(tmp_path), "AML"), "AML")
    assert back.selectExpr("count(*)", "max(sample_ord)", "sum(value)").first()[:] == (3 * n, n, sum(range(3 * n)) / 8)
    assert back.where(f"value * 8 <> int(substr(gene, 2)) * {n} + int(substr(sample_id, 2)) or sample_ord <> int(substr(sample_id, 2)) + 1").isEmpty()


def test_short_and_long_lines(spark, tmp_path):
    (tmp_path / "m.csv").write_text('"Gene Symbol",a,b\nG1,1\n\nG2,x, 2 ,3\n,4,5\n')
    got = [tuple(r)[1:] for r in read_expression_csv(spark, str(tmp_path / "m.csv"), "AML").collect()]
    assert got == [("G1", "a", 1, 1.0), ("G1", "b", 2, None), ("G2", "a", 1, None), ("G2", "b", 2, 2.0), (None, "a", 1, 4.0), (None, "b", 2, 5.0)]
