"""Jobs over the gene matrix, each taking (spark, study folder).

The reference SQL beside each job states its result over the study tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlab.operators import matrix as mx
from cohortlab.operators import normalize, profile, sampling, vectors
from cohortlab.operators.impute import knn_impute as impute
from cohortlab.plans import sql_parts as q
from cohortlab.plans.study import Study
from cohortlab.session import materialize, scratch_path
from cohortlab.sources import sinks
from cohortlab.sources.gene_sets import scan_gene_sets as gene_set_rows
from cohortlab.sources.series_matrix import matrix_inventory as inventory
from cohortlab.sources.series_matrix import scan_series_matrix as series_rows
from cohortlab.sources.soft import tissue_samples as tissue

COLLAPSE_DUPLICATES_SQL = q.with_(q.GENE_MATRIX) + "SELECT * FROM gene_matrix"
COMMON_GENES_SQL = q.with_(q.GENE_MATRIX, q.COMMON) + "SELECT gene FROM common"
ALIGN_COHORTS_SQL = q.with_(q.GENE_MATRIX, q.COMMON) + "SELECT * FROM aligned"
SCAN_SOFT_SAMPLES_SQL = q.with_(q.SOFT_RECORDS) + "SELECT file_name, sample_id, block FROM records"
TISSUE_SAMPLES_SQL = q.with_(q.SOFT_RECORDS, q.tissue()) + "SELECT sample_id FROM tissue"
SELECT_SAMPLES_SQL = q.with_(q.GENE_MATRIX, q.SOFT_RECORDS, q.tissue()) + """
SELECT * FROM gene_matrix WHERE cohort = 'Healthy' AND sample_id IN (SELECT sample_id FROM tissue)"""
MISSING_COUNTS_SQL = q.with_(q.GENE_MATRIX) + """
SELECT cohort, count(*) AS n_cells, count(*) FILTER (WHERE value IS NULL) AS n_missing,
       count(*) FILTER (WHERE value IS NULL) > 0 AS needs_impute
FROM gene_matrix GROUP BY cohort"""
DESCRIBE_SAMPLES_SQL = q.with_(q.GENE_MATRIX) + """
SELECT cohort, sample_id, count(value) AS n, avg(value) AS mean, stddev_samp(value) AS std,
       min(value) AS min, quantile_cont(value, 0.25) AS q25, quantile_cont(value, 0.5) AS q50,
       quantile_cont(value, 0.75) AS q75, max(value) AS max
FROM gene_matrix GROUP BY cohort, sample_id"""
SCALE_PERCENTILE_SQL = q.with_(q.GENE_MATRIX) + """
SELECT cohort, quantile_cont(value, 0.95) AS p95, quantile_cont(value, 0.95) > 50 AS log2_needed
FROM gene_matrix WHERE value IS NOT NULL GROUP BY cohort"""
LOG2_IF_NEEDED_SQL = q.with_(q.GENE_MATRIX, q.log2("gene_matrix", "logged")) + "SELECT * FROM logged"
ROUND_COUNTS_SQL = q.with_(q.GENE_MATRIX) + """
SELECT cohort, gene, sample_id,
       CAST(round_even(CASE WHEN value < 0 THEN 0.0 ELSE value END, 0) AS BIGINT) AS count
FROM gene_matrix WHERE value IS NOT NULL"""
KNN_IMPUTE_SQL = q.with_(q.GENE_MATRIX, q.knn("gene_matrix", "imputed", keep_empty=False)) + \
    "SELECT * FROM imputed"
PREPARE_COHORTS_SQL = q.with_(q.PREPARED) + "SELECT * FROM prepared"
FIRST_GENES_SQL = q.with_(q.PREPARED) + """
SELECT * FROM prepared WHERE gene IN (SELECT DISTINCT gene FROM prepared ORDER BY gene LIMIT 5)"""
COMBINE_COHORTS_SQL = q.with_(q.PREPARED, q.combined("prepared", "comb", False)) + "SELECT * FROM comb"
STACK_SAMPLES_SQL = q.with_(q.PREPARED) + """
SELECT sample_id, min(sample_ord) AS sample_ord, cohort AS condition FROM prepared
GROUP BY cohort, sample_id"""
ZSCORE_GENES_SQL = q.with_(q.PREPARED, q.log2("prepared", "relog")) + """,
st AS (SELECT cohort, gene, avg(value) AS mu, stddev_samp(value) AS sd FROM relog GROUP BY cohort, gene)
SELECT r.cohort, r.gene, r.sample_id, r.sample_ord,
       CASE WHEN st.sd IS NOT NULL AND st.sd <> 0 THEN (r.value - st.mu) / st.sd ELSE r.value END AS value
FROM relog r JOIN st USING (cohort, gene)"""
SAMPLE_VECTORS_SQL = q.with_(q.PREPARED, q.vectors("prepared", "vecs")) + "SELECT * FROM vecs"
MATRIX_SHAPE_SQL = q.with_(q.PREPARED) + """
SELECT 'collapsed' AS stage, cohort, count(DISTINCT gene) AS n_genes, count(DISTINCT sample_id) AS n_samples
FROM gene_matrix GROUP BY cohort
UNION ALL
SELECT 'aligned', cohort, count(DISTINCT gene), count(DISTINCT sample_id) FROM aligned GROUP BY cohort
UNION ALL
SELECT 'prepared', cohort, count(DISTINCT gene), count(DISTINCT sample_id) FROM prepared GROUP BY cohort"""
VALUE_HISTOGRAM_SQL = q.with_(q.GENE_MATRIX, q.log2("gene_matrix", "logged")) + """,
st AS (SELECT 'raw' AS stage, cohort, value FROM gene_matrix
       UNION ALL SELECT 'log2', cohort, value FROM logged),
rg0 AS (SELECT stage, cohort, min(value) AS lo0, max(value) AS hi0 FROM st WHERE value IS NOT NULL
        GROUP BY stage, cohort),
rg AS (SELECT stage, cohort, CASE WHEN lo0 = hi0 THEN lo0 - 0.5 ELSE lo0 END AS lo,
              CASE WHEN lo0 = hi0 THEN hi0 + 0.5 ELSE hi0 END AS hi FROM rg0),
cnt AS (SELECT s.stage, s.cohort,
               CAST(least(floor((s.value - rg.lo) / (rg.hi - rg.lo) * 50), 49) AS INTEGER) AS bin,
               count(*) AS n
        FROM st s JOIN rg USING (stage, cohort) WHERE s.value IS NOT NULL GROUP BY ALL),
grid AS (SELECT stage, cohort, lo, hi, CAST(unnest(range(50)) AS INTEGER) AS bin FROM rg)
SELECT g.stage, g.cohort, g.bin, g.lo + g.bin * (g.hi - g.lo) / 50 AS start,
       g.lo + (g.bin + 1) * (g.hi - g.lo) / 50 AS "end", coalesce(c.n, 0) AS count
FROM grid g LEFT JOIN cnt c USING (stage, cohort, bin)"""
SAMPLE_CORRELATION_SQL = q.with_(q.GENE_MATRIX, q.knn("gene_matrix", "imputed", keep_empty=False)) + """,
st AS (SELECT 'raw' AS stage, * FROM gene_matrix UNION ALL SELECT 'imputed', * FROM imputed),
anc AS (SELECT stage, cohort, sample_id AS anchor FROM (
          SELECT stage, cohort, sample_id, row_number() OVER (
            PARTITION BY stage, cohort ORDER BY min(sample_ord), sample_id) AS r
          FROM st GROUP BY stage, cohort, sample_id) WHERE r <= 5),
pairs AS (
  SELECT a.stage, a.cohort, an.anchor, b.sample_id,
         CASE WHEN a.value IS NOT NULL AND b.value IS NOT NULL THEN a.value END AS x,
         CASE WHEN a.value IS NOT NULL AND b.value IS NOT NULL THEN b.value END AS y
  FROM st a JOIN anc an ON an.stage = a.stage AND an.cohort = a.cohort AND an.anchor = a.sample_id
  JOIN st b ON b.stage = a.stage AND b.cohort = a.cohort AND b.gene = a.gene),
agg AS (SELECT stage, cohort, anchor, sample_id, count(x) AS n_genes, covar_samp(x, y) AS cv,
               var_samp(x) AS vx, var_samp(y) AS vy FROM pairs GROUP BY ALL)
SELECT stage, cohort, anchor, sample_id, n_genes,
       CASE WHEN n_genes >= 2 AND vx > 0 AND vy > 0 THEN cv / sqrt(vx * vy) END AS r FROM agg"""
SINK_MATRIX_CSV_SQL = q.with_(q.GENE_MATRIX) + """
SELECT cohort, count(DISTINCT gene) AS n_genes, count(DISTINCT sample_id) AS n_samples,
       count(DISTINCT gene) * count(DISTINCT sample_id) - count(value) AS n_empty
FROM gene_matrix GROUP BY cohort"""
HOLDOUT_LAST_SQL = """
SELECT sample_id, condition, CAST(position AS INTEGER) AS position FROM (
  SELECT sample_id, min(cohort) AS condition, row_number() OVER (
    PARTITION BY min(cohort) ORDER BY min(sample_ord) DESC, sample_id DESC) AS position
  FROM probe_values GROUP BY sample_id)
WHERE position <= 2"""
RANDOM_SPLIT_SQL = q.with_(q.PREPARED, q.vectors("prepared", "vecs"), q.hashed("vecs", "hv", 42)) + """
SELECT sample_id, label,
       CASE WHEN row_number() OVER (ORDER BY h, sample_id) <= (count(*) OVER () + 4) // 5
            THEN 'test' ELSE 'train' END AS split
FROM hv"""
STRATIFIED_FOLDS_SQL = q.with_(q.PREPARED, q.vectors("prepared", "vecs"), q.hashed("vecs", "hv", 42)) + """
SELECT sample_id, label,
       CAST((row_number() OVER (PARTITION BY label ORDER BY h, sample_id) - 1) % 5 AS INTEGER) AS fold
FROM hv"""
STRATIFIED_SPLIT_SQL = q.with_(q.PREPARED, q.vectors("prepared", "vecs")) + """,
held AS (""" + HOLDOUT_LAST_SQL + """),
pool AS (SELECT * FROM vecs WHERE sample_id NOT IN (SELECT sample_id FROM held)),
""" + q.hashed("pool", "hv", 42).strip() + """,
tot AS (SELECT count(*) AS n, (count(*) + 4) // 5 AS t FROM hv),
cls AS (SELECT label, count(*) AS nc FROM hv GROUP BY label),
base AS (SELECT c.label, c.nc * tot.t // tot.n AS seats, c.nc * tot.t % tot.n AS rem FROM cls c, tot),
extra AS (SELECT label, seats, row_number() OVER (ORDER BY rem DESC, label) AS k FROM base),
quota AS (SELECT label, seats + CASE WHEN k <= (SELECT t FROM tot) - (SELECT sum(seats) FROM base)
                                THEN 1 ELSE 0 END AS seats FROM extra)
SELECT h.sample_id, h.label,
       CASE WHEN row_number() OVER (PARTITION BY h.label ORDER BY h.h, h.sample_id) <= quota.seats
            THEN 'test' ELSE 'train' END AS split
FROM hv h JOIN quota USING (label)"""
SCAN_GENE_SETS_SQL = q.with_(q.GMT_SETS) + "SELECT * FROM gene_sets"
GENE_SET_COVERAGE_SQL = q.with_(q.GENE_MATRIX, q.GMT_SETS) + """
SELECT s.library, s.term, count(*) AS n_members,
       count(*) FILTER (WHERE s.gene IN (SELECT gene FROM gene_matrix)) AS n_measured,
       count(*) FILTER (WHERE s.gene IN (SELECT gene FROM gene_matrix)) / count(*) AS coverage
FROM gene_sets s GROUP BY s.library, s.term"""
SERIES_LAYOUT = """
lay AS (
  SELECT file_name,
         min(CASE WHEN starts_with(line, '"ID_REF"') THEN line_no END) AS header_no,
         min(CASE WHEN regexp_replace(line, '\\r$', '') = '!series_matrix_table_begin' THEN line_no END)
           AS begin_no,
         min(CASE WHEN regexp_replace(line, '\\r$', '') = '!series_matrix_table_end' THEN line_no END)
           AS end_no
  FROM series_lines GROUP BY file_name),
hdr AS (
  SELECT l.file_name, string_split(regexp_replace(s.line, '\\r$', ''), chr(9)) AS f
  FROM lay l JOIN series_lines s ON s.file_name = l.file_name AND s.line_no = l.header_no)
"""
MATRIX_INVENTORY_SQL = q.with_(SERIES_LAYOUT) + """
SELECT l.file_name,
       count(*) FILTER (WHERE s.line_no > l.header_no AND (l.end_no IS NULL OR s.line_no < l.end_no))
         AS n_rows,
       CAST(any_value(len(h.f)) AS BIGINT) AS n_columns,
       count(*) FILTER (WHERE s.line_no < l.begin_no) AS n_preamble
FROM lay l JOIN series_lines s USING (file_name) LEFT JOIN hdr h USING (file_name)
GROUP BY l.file_name"""
SCAN_SERIES_MATRIX_SQL = q.with_(SERIES_LAYOUT) + """,
ids AS (SELECT file_name, unnest(f) AS fld, generate_subscripts(f, 1) AS i FROM hdr),
smp AS (SELECT file_name, i - 1 AS sample_ord,
               regexp_replace(regexp_replace(fld, '\\r$', ''), '^"|"$', '', 'g') AS sample_id
        FROM ids WHERE i >= 2),
dat AS (SELECT s.file_name, string_split(s.line, chr(9)) AS f FROM series_lines s JOIN lay l USING (file_name)
        WHERE s.line_no > l.header_no AND (l.end_no IS NULL OR s.line_no < l.end_no)),
cellv AS (SELECT d.file_name, d.f, m.sample_id, m.sample_ord,
                 TRY_CAST(regexp_replace(d.f[m.sample_ord + 1], '^\\s+|\\s+$', '', 'g') AS DOUBLE) AS v
          FROM dat d JOIN smp m USING (file_name))
SELECT file_name AS source_file,
       regexp_replace(regexp_replace(f[1], '\\r$', ''), '^"|"$', '', 'g') AS probe_id,
       sample_id, CAST(sample_ord AS BIGINT) AS sample_ord, CASE WHEN isnan(v) THEN NULL ELSE v END AS value
FROM cellv"""


def _study(spark: SparkSession, data_dir: str) -> Study:
    return Study(spark, data_dir)


def collapse_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    return _study(spark, data_dir).gene_matrix()


def common_genes(spark: SparkSession, data_dir: str) -> DataFrame:
    return mx.common_genes(_study(spark, data_dir).gene_matrix())


def align_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    return mx.align_cohorts(_study(spark, data_dir).gene_matrix())


def scan_soft_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    return _study(spark, data_dir).sample_blocks()


def tissue_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    return tissue(_study(spark, data_dir).sample_blocks())


def select_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    s = _study(spark, data_dir)
    return mx.select_samples(s.gene_matrix(), s.chosen_controls())


def missing_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.missing_counts(_study(spark, data_dir).gene_matrix())


def describe_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.describe_samples(_study(spark, data_dir).gene_matrix())


def scale_percentile(spark: SparkSession, data_dir: str) -> DataFrame:
    return normalize.scale_percentile(materialize(_study(spark, data_dir).gene_matrix()))


def log2_if_needed(spark: SparkSession, data_dir: str) -> DataFrame:
    return normalize.log2_if_needed(_study(spark, data_dir).gene_matrix())


def round_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return mx.round_counts(_study(spark, data_dir).gene_matrix())


def knn_impute(spark: SparkSession, data_dir: str) -> DataFrame:
    return impute(materialize(_study(spark, data_dir).gene_matrix()))


def preparation(matrix: DataFrame, controls: DataFrame | None = None) -> dict[str, DataFrame]:
    """The three preparation stages of a gene matrix; the aligned one is a filter of the collapsed one.

    ``matrix`` is read several times: it comes from ``collapse_duplicates``, which has its cells written already.
    ``controls`` lists the control samples to keep; without it all are kept.
    """
    aligned = mx.align_cohorts(matrix)
    chosen = materialize(aligned if controls is None else mx.keep_control_samples(aligned, controls))
    imputed = materialize(impute(chosen, keep_empty_samples=True))  # read twice: for the scale and for its values
    prepared = materialize(normalize.log2_if_needed(imputed))
    return {"collapsed": matrix, "aligned": aligned, "prepared": prepared}


def prepared_stages(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """Preparation of the delivered probe cells, with the control samples of the chosen tissue."""
    st = _study(spark, data_dir)
    return preparation(st.gene_matrix(), st.chosen_controls())


def prepared_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    return prepared_stages(spark, data_dir)["prepared"]


def prepare_cohorts(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Clean, aligned, imputed, log-scale matrices; written per cohort with the stage shapes."""
    stages = prepared_stages(spark, data_dir)
    out = (out_dir or scratch_path(spark, "prepared")).rstrip("/")
    stages["prepared"].write.mode("overwrite").partitionBy("cohort").parquet(f"{out}/matrix")
    profile.matrix_shape(stages).write.mode("overwrite").parquet(f"{out}/shape")
    back = spark.read.parquet(f"{out}/matrix")
    return back.select(*mx.MATRIX_COLUMNS)


def matrix_shape(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.matrix_shape(prepared_stages(spark, data_dir))


def value_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = materialize(_study(spark, data_dir).gene_matrix())
    return profile.value_histogram({"raw": raw, "log2": normalize.log2_if_needed(raw)})


def sample_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = materialize(_study(spark, data_dir).gene_matrix())
    imputed = materialize(impute(raw))
    return profile.sample_correlation({"raw": raw, "imputed": imputed})


def first_genes(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    return mx.first_genes(prepared_matrix(spark, data_dir), n)


def combine_cohorts(spark: SparkSession, data_dir: str, round_values: bool = False) -> DataFrame:
    return mx.combine_cohorts(prepared_matrix(spark, data_dir), round_values)


def stack_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    return mx.stack_samples(prepared_matrix(spark, data_dir))


def zscore_genes(spark: SparkSession, data_dir: str) -> DataFrame:
    return normalize.zscore_genes(normalize.log2_if_needed(prepared_matrix(spark, data_dir)))


def sample_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    return vectors.sample_vectors(prepared_matrix(spark, data_dir))


def holdout_last(spark: SparkSession, data_dir: str) -> DataFrame:
    return sampling.holdout_last(mx.sample_metadata(_study(spark, data_dir).values))


def random_split(spark: SparkSession, data_dir: str, seed: int = 42) -> DataFrame:
    return sampling.random_split(materialize(sample_vectors(spark, data_dir)), seed=seed)


def stratified_folds(spark: SparkSession, data_dir: str, seed: int = 42) -> DataFrame:
    return sampling.stratified_folds(sample_vectors(spark, data_dir), seed=seed)


def stratified_split(spark: SparkSession, data_dir: str, seed: int = 42) -> DataFrame:
    held = holdout_last(spark, data_dir)
    pool = sample_vectors(spark, data_dir).join(F.broadcast(held.select("sample_id")), "sample_id",
                                                "left_anti")
    return sampling.stratified_split(materialize(pool), seed=seed)


def scan_gene_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    return gene_set_rows(_study(spark, data_dir).table("gmt_lines"))


def gene_set_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    st = _study(spark, data_dir)
    return profile.gene_set_coverage(gene_set_rows(st.table("gmt_lines")), st.gene_matrix())


def matrix_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    return inventory(_study(spark, data_dir).table("series_lines"))


def scan_series_matrix(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Parse the series text into long rows and store them as a table partitioned by source file."""
    rows = series_rows(_study(spark, data_dir).table("series_lines"))
    path = out_dir or scratch_path(spark, "series-long")
    rows.write.mode("overwrite").partitionBy("source_file").parquet(path)
    return spark.read.parquet(path).select("source_file", "probe_id", "sample_id", "sample_ord", "value")


def sink_matrix_csv(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write each cohort's gene matrix as a wide CSV; return lines, columns and empty cells."""
    matrix = materialize(_study(spark, data_dir).gene_matrix())
    out = out_dir or scratch_path(spark, "matrix-csv")
    for row in matrix.select("cohort").distinct().collect():
        sinks.write_matrix_csv(matrix, out, row["cohort"])
    return sinks.matrix_csv_summary(matrix)
