import datetime as dt

import pytest

from cohortlab.operators.matrix import cohort_grid
from cohortlab.plans import intake_jobs
from cohortlab.sources.series_matrix import scan_series_matrix
from cohortlab.sources.sinks import VersionedTable, write_matrix_csv
from cohortlab.streaming import intake
from cohortlab.streaming.intake import ingest_arrivals

TEXT = ["!Series_title\t\"x\"", "!series_matrix_table_begin", '"ID_REF"\t"GSM1"\t"GSM2"', '"p1_at"\t1.5\tnull', '"p2_at"\t2',
        '"p3_at"\t3\t4\t5\r', "!series_matrix_table_end"]


def lines(spark, *names):
    return spark.createDataFrame([(n, i + 1, t) for n in names for i, t in enumerate(TEXT)], "file_name string, line_no long, line string")


def test_series_matrix_cells(spark):
    """Short rows leave missing cells; cells beyond the header are not samples."""
    got = sorted((r.probe_id, r.sample_id, r.sample_ord, r.value) for r in scan_series_matrix(lines(spark, "a.txt")).collect())
    assert got == [("p1_at", "GSM1", 1, 1.5), ("p1_at", "GSM2", 2, None), ("p2_at", "GSM1", 1, 2.0), ("p2_at", "GSM2", 2, None),
                   ("p3_at", "GSM1", 1, 3.0), ("p3_at", "GSM2", 2, 4.0)]


def test_second_run_loads_only_what_is_new(spark, tmp_path):
    schema = "arrival_id long, file_name string, series_id string, kind string, arrived_at timestamp, checksum string"
    sql = "select {0}L arrival_id, '{1}' file_name, 's' series_id, 'series_matrix' kind, timestamp'2024-01-0{0}' arrived_at, '{1}' checksum"
    first = spark.sql(" union all ".join(sql.format(i, n) for i, n in ((1, "a"), (2, "late")))).to(spark.createDataFrame([], schema).schema)
    both = first.union(spark.sql(sql.format(3, "b")))
    actions = lambda df: {r.file_name: r.action for r in df.collect()}
    store = str(tmp_path)
    assert actions(ingest_arrivals(spark, first, lines(spark, "a"), store)) == {"a": "load", "late": "load"}
    assert actions(ingest_arrivals(spark, both, lines(spark, "a", "b", "late"), store)) == {"a": "skip", "late": "load", "b": "load"}
    assert actions(ingest_arrivals(spark, both, lines(spark, "a", "b", "late"), store)) == {"a": "skip", "late": "skip", "b": "skip"}
    assert spark.read.parquet(f"{store}/rows").count() == 18


def test_a_stopped_run_repeats_only_its_last_group(spark, tmp_path, monkeypatch):
    """Made-up files a to f in groups; the third group fails, and the next run reads only what is left."""
    names = "abcdef"
    schema = "arrival_id long, file_name string, series_id string, kind string, arrived_at timestamp, checksum string"
    arrivals = spark.createDataFrame([(i, n, "s", "series_matrix", dt.datetime(2024, 1, 1), n) for i, n in enumerate(names)], schema)
    seen = []

    def watched(part):
        seen.append(sorted(r.file_name for r in part.select("file_name").distinct().collect()))
        if len(seen) == 3:
            raise RuntimeError("made-up failure")
        return scan_series_matrix(part)

    monkeypatch.setattr(intake, "scan_series_matrix", watched)
    with pytest.raises(RuntimeError):
        ingest_arrivals(spark, arrivals, lines(spark, *names), str(tmp_path), group_files=1)
    done = {n for group in seen[:2] for n in group}
    first, seen[:] = seen[2], [[], [], []]
    ingest_arrivals(spark, arrivals, lines(spark, *names), str(tmp_path), group_files=1)
    again = sorted(n for group in seen for n in group)
    assert again == sorted(set(names) - done) and set(first) <= set(again)
    rows = spark.read.parquet(f"{tmp_path}/rows")
    assert rows.count() == 6 * len(names) and rows.select("source_file").distinct().count() == len(names)


def test_checked_cells_are_filed_in_two_parts(spark, data_root, tmp_path):
    folder, out = f"{data_root}/sf0.001", str(tmp_path / "cells")
    rejected, passed = intake_jobs.quarantine_probe_values(spark, folder, out), intake_jobs.passed_probe_values(spark, out)
    cells = spark.read.parquet(f"{folder}/probe_values.parquet")
    assert passed.columns == cells.columns == rejected.columns[:-1]
    assert passed.unionByName(rejected.drop("reason")).exceptAll(cells).count() == 0
    assert passed.count() + rejected.count() == cells.count() and 0 < rejected.count() < passed.count()
    assert passed.where("value is null or isnan(value) or value < 0").count() == 0


def test_a_failed_merge_does_not_block_the_next(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path / "t"))
    assert table.read() is None
    table.write_next(spark.range(3))
    (tmp_path / "t" / "version=2").mkdir()
    assert table.read().count() == 3
    table.write_next(spark.range(5))
    assert table.versions() == [1, 3] and table.read().count() == 5


def test_matrix_is_one_file_and_its_grid_is_spread(spark, tmp_path):
    samples = spark.range(40).selectExpr("'AML' cohort", "concat('GSM', id) sample_id", "id sample_ord")
    genes = spark.range(30).selectExpr("'AML' cohort", "concat('G', lpad(id, 2, '0')) gene")
    grid = cohort_grid(samples, genes)
    assert grid.count() == 1200
    assert grid.selectExpr("spark_partition_id() p").distinct().count() > 1
    path = write_matrix_csv(grid.selectExpr("*", "1.5 value"), str(tmp_path), "AML")
    files = list((tmp_path / "AML").glob("*.csv"))
    text = files[0].read_text().splitlines()
    assert path.endswith("AML") and len(files) == 1 and len(text) == 31
    assert [line[:3] for line in text[1:]] == [f"G{i:02d}" for i in range(30)]
