"""Building blocks of the reference SQL (DuckDB) that states what the jobs return.

Each function returns common-table-expression text (without WITH); the
job modules join them into one statement per job.
"""

from __future__ import annotations

from cohortlab.functions.columns import seeded_hash_sql


def with_(*parts: str) -> str:
    return "WITH " + ",\n".join(p.strip().rstrip(",") for p in parts) + "\n"


LATEST = """
latest AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (
      PARTITION BY probe_id, sample_id
      ORDER BY loaded_at DESC, series_id DESC NULLS LAST, platform_id DESC NULLS LAST,
               cohort DESC NULLS LAST, sample_ord DESC NULLS LAST, value DESC NULLS LAST,
               abs_call DESC NULLS LAST, detection_p DESC NULLS LAST,
               source_file DESC NULLS LAST) AS rn
    FROM probe_values)
  WHERE rn = 1)
"""

GENE_MATRIX = LATEST + """,
gm_cells AS (
  SELECT cohort, probe_id, sample_id, CASE WHEN isnan(value) THEN NULL ELSE value END AS value
  FROM latest),
gm_mapped AS (
  SELECT c.cohort, split_part(a.gene_symbols, '|', 1) AS gene, c.sample_id, c.value
  FROM gm_cells c JOIN probe_annotation a USING (probe_id) WHERE c.cohort = 'AML'
  UNION ALL
  SELECT c.cohort, e.symbol AS gene, c.sample_id, c.value
  FROM gm_cells c LEFT JOIN ensembl_map e ON e.ensembl_id = replace(c.probe_id, '_at', '')
  WHERE c.cohort = 'Healthy'),
gm_means AS (
  SELECT cohort, gene, sample_id, avg(value) AS value FROM gm_mapped
  WHERE gene IS NOT NULL AND gene <> '' GROUP BY cohort, gene, sample_id),
gm_samples AS (SELECT cohort, sample_id, min(sample_ord) AS sample_ord FROM latest GROUP BY cohort, sample_id),
gm_genes AS (SELECT DISTINCT cohort, gene FROM gm_means),
gene_matrix AS (
  SELECT s.cohort, g.gene, s.sample_id, s.sample_ord, m.value
  FROM gm_samples s JOIN gm_genes g USING (cohort)
  LEFT JOIN gm_means m ON m.cohort = s.cohort AND m.gene = g.gene AND m.sample_id = s.sample_id)
"""

COMMON = """
common AS (
  SELECT gene FROM gene_matrix WHERE cohort = 'AML' AND gene IS NOT NULL
  INTERSECT
  SELECT gene FROM gene_matrix WHERE cohort = 'Healthy' AND gene IS NOT NULL),
aligned AS (SELECT * FROM gene_matrix WHERE gene IN (SELECT gene FROM common))
"""

SOFT_RECORDS = """
soft_marked AS (
  SELECT file_name, line_no, line,
         max(CASE WHEN starts_with(line, '^SAMPLE') THEN line_no END)
           OVER (PARTITION BY file_name ORDER BY line_no ROWS UNBOUNDED PRECEDING) AS block_start
  FROM soft_lines),
soft_blocks AS (
  SELECT file_name, string_agg(line, chr(10) ORDER BY line_no) AS block
  FROM soft_marked WHERE block_start IS NOT NULL GROUP BY file_name, block_start),
records AS (
  SELECT DISTINCT file_name, sample_id, block FROM (
    SELECT file_name, block,
           nullif(regexp_extract(block, '!Sample_geo_accession = (GSM[0-9]+)', 1), '') AS sample_id
    FROM soft_blocks)
  WHERE sample_id IS NOT NULL)
"""


def tissue(term: str = "blood -") -> str:
    return f"""
tissue AS (SELECT DISTINCT sample_id FROM records WHERE contains(lower(block), '{term}'))
"""


CHOSEN = """
chosen AS (
  SELECT * FROM aligned
  WHERE cohort <> 'Healthy' OR sample_id IN (SELECT sample_id FROM tissue))
"""


def knn(src: str, out: str, keep_empty: bool) -> str:
    keep = "" if keep_empty else "WHERE s.nv > 0"
    return f"""
{out}_m AS (SELECT cohort, count(DISTINCT sample_id) AS m FROM {src} GROUP BY cohort),
{out}_inc AS (SELECT DISTINCT cohort, gene FROM {src} WHERE value IS NULL),
{out}_pair AS (
  SELECT a.cohort, a.gene AS g, b.gene AS h, count(*) AS n,
         sum((a.value - b.value) * (a.value - b.value)) AS ss
  FROM {src} a JOIN {out}_inc i ON a.cohort = i.cohort AND a.gene = i.gene
  JOIN {src} b ON b.cohort = a.cohort AND b.sample_id = a.sample_id AND b.gene <> a.gene
  WHERE a.value IS NOT NULL AND b.value IS NOT NULL
  GROUP BY a.cohort, a.gene, b.gene),
{out}_dist AS (
  SELECT p.cohort, p.g, p.h, sqrt(m.m / p.n * p.ss) AS d FROM {out}_pair p JOIN {out}_m m USING (cohort)),
{out}_cand AS (
  SELECT z.cohort, z.gene, z.sample_id, c.value AS v,
         row_number() OVER (PARTITION BY z.cohort, z.gene, z.sample_id ORDER BY k.d, k.h) AS rn
  FROM {src} z JOIN {out}_dist k ON k.cohort = z.cohort AND k.g = z.gene
  JOIN {src} c ON c.cohort = z.cohort AND c.gene = k.h AND c.sample_id = z.sample_id
  WHERE z.value IS NULL AND c.value IS NOT NULL),
{out}_fill AS (
  SELECT cohort, gene, sample_id, avg(v) AS v FROM {out}_cand WHERE rn <= 3
  GROUP BY cohort, gene, sample_id),
{out}_smean AS (
  SELECT cohort, sample_id, avg(value) AS smean, count(value) AS nv FROM {src} GROUP BY cohort, sample_id),
{out} AS (
  SELECT x.cohort, x.gene, x.sample_id, x.sample_ord, coalesce(x.value, f.v, s.smean) AS value
  FROM {src} x LEFT JOIN {out}_fill f USING (cohort, gene, sample_id)
  JOIN {out}_smean s USING (cohort, sample_id) {keep})
"""


def log2(src: str, out: str, threshold: float = 50.0) -> str:
    return f"""
{out}_p AS (SELECT cohort, quantile_cont(value, 0.95) AS p95 FROM {src} GROUP BY cohort),
{out} AS (
  SELECT x.cohort, x.gene, x.sample_id, x.sample_ord,
         CASE WHEN p.p95 > {threshold} AND x.value + 1e-6 > 0 THEN log2(x.value + 1e-6)
              ELSE x.value END AS value
  FROM {src} x LEFT JOIN {out}_p p USING (cohort))
"""


PREPARED = (GENE_MATRIX + "," + COMMON + "," + SOFT_RECORDS + "," + tissue() + "," + CHOSEN + ","
            + knn("chosen", "imputed", keep_empty=True) + "," + log2("imputed", "prepared"))


def combined(src: str, out: str, round_values: bool) -> str:
    v = "CASE WHEN value < 0 THEN 0.0 ELSE value END"
    if round_values:
        v = f"round_even({v}, 0)"
    return f"""
{out} AS (
  SELECT gene, sample_id, cohort AS condition, sample_ord, {v} AS value FROM {src}
  WHERE cohort = 'AML' OR sample_id NOT IN (SELECT sample_id FROM {src} WHERE cohort = 'AML'))
"""


def vectors(src: str, out: str) -> str:
    return f"""
{out} AS (
  SELECT sample_id, min(sample_ord) AS sample_ord,
         CAST(max(CASE WHEN cohort = 'AML' THEN 1 ELSE 0 END) AS INTEGER) AS label,
         list(value ORDER BY gene) AS features
  FROM {src} GROUP BY sample_id)
"""


def hashed(src: str, out: str, seed: int) -> str:
    return f"""
{out} AS (SELECT *, {seeded_hash_sql(seed, 'sample_id')} AS h FROM {src})
"""


GMT_SETS = """
gmt_split AS (SELECT library, string_split(line, chr(9)) AS f FROM gmt_lines),
gene_sets AS (
  SELECT DISTINCT library, term, gene FROM (
    SELECT library, f[1] AS term, unnest(f[3:]) AS gene FROM gmt_split)
  WHERE gene <> '')
"""
