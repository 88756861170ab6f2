"""Raw text files of a folder; their content is made up for the test."""

from cohortlab.plans.folder_jobs import load_raw_folders
from cohortlab.sources.folders import read_lines


def _write(folder, **files):
    folder.mkdir()
    for name, lines in files.items():
        (folder / f"{name}.txt").write_text("".join(line + "\n" for line in lines), newline="")
    return str(folder)


def test_lines_keep_their_order_when_a_file_is_cut(spark, tmp_path):
    folder = _write(tmp_path / "in", a=[f"line {i}" for i in range(5000)], b=["x", "", "y\r"])
    setting = "spark.sql.files.maxPartitionBytes"
    before = spark.conf.get(setting)
    try:
        spark.conf.set(setting, "7000")
        got = read_lines(spark, folder).orderBy("file_name", "line_no").collect()
    finally:
        spark.conf.set(setting, before)
    assert [r.line for r in got] == [f"line {i}" for i in range(5000)] + ["x", "", "y\r"]
    assert len({(r.file_name, r.line_no) for r in got}) == 5003
    assert [r.line_no for r in got[-3:]] == [1, 2, 3]


def test_folders_become_one_gene_table(spark, tmp_path):
    matrices = _write(
        tmp_path / "matrix",
        case=["!title", "!series_matrix_table_begin", '"ID_REF"\t"GSM1"\t"GSM2"\r', '"1_at"\t2\t4\r', '"2_at"\t4\tnull\r',
              '"3_at"\t9\t9\r', "!series_matrix_table_end"],
        control=["!series_matrix_table_begin", '"ID_REF"\t"GSM3"', '"ENSG1_at"\tNaN', '"ENSG2_at"\t1', "!series_matrix_table_end"])
    records = _write(
        tmp_path / "soft",
        s=["^SERIES = S", "^SAMPLE = GSM1", "!Sample_geo_accession = GSM1", "!Sample_source_name_ch1 =  Marrow \r",
           "!Sample_source_name_ch1 = Blood - x", "^SAMPLE = GSM2", "!Sample_geo_accession = GSM2"])
    annotation = spark.createDataFrame([("1_at", "A|B"), ("2_at", "A"), ("3_at", None)], "probe_id string, gene_symbols string")
    id_map = spark.createDataFrame([("ENSG1", "A"), ("ENSG2", None)], "ensembl_id string, symbol string")
    got = load_raw_folders(matrices, records, annotation, id_map, str(tmp_path / "out")).collect()
    assert sorted(map(tuple, got), key=str) == [
        ("case.txt", "A", "GSM1", 1, "Blood - x", 3.0), ("case.txt", "A", "GSM2", 2, None, 4.0),
        ("control.txt", "A", "GSM3", 1, None, None)]
