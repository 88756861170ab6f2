"""Jobs over delivered probe cells, each taking (spark, study folder).

Each job's reference SQL (DuckDB, over the study tables as views) states
what it returns and is used by the tests.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlab.operators import annotate, intake
from cohortlab.operators import matrix as mx
from cohortlab.operators.vectors import encode_labels as encode
from cohortlab.session import scratch_path
from cohortlab.sources import sinks
from cohortlab.sources.soft import scan_soft_samples
from cohortlab.sources.tables import read_table

# Latest row per (probe_id, sample_id): greatest loaded_at, ties broken by the
# other columns in table order, greatest first, NULL lowest.
LATEST_PROBE_VALUES_SQL = """
SELECT probe_id, sample_id, series_id, platform_id, cohort, sample_ord, value, abs_call,
       detection_p, source_file, loaded_at
FROM (
  SELECT *, row_number() OVER (
    PARTITION BY probe_id, sample_id
    ORDER BY loaded_at DESC, series_id DESC NULLS LAST, platform_id DESC NULLS LAST,
             cohort DESC NULLS LAST, sample_ord DESC NULLS LAST, value DESC NULLS LAST,
             abs_call DESC NULLS LAST, detection_p DESC NULLS LAST, source_file DESC NULLS LAST) AS rn
  FROM probe_values)
WHERE rn = 1
"""

QUARANTINE_SQL = """
SELECT * FROM (
  SELECT *, CASE
    WHEN value IS NULL OR isnan(value) THEN 'missing_value'
    WHEN value < 0 THEN 'negative_value'
    WHEN cohort = 'AML' AND (abs_call IS NULL OR
         upper(regexp_replace(abs_call, '^\\s+|\\s+$', '', 'g')) NOT IN ('P', 'M', 'A')) THEN 'bad_call'
    WHEN cohort = 'AML' AND (detection_p IS NULL OR isnan(detection_p) OR detection_p < 0
         OR detection_p > 1) THEN 'bad_p'
  END AS reason
  FROM probe_values)
WHERE reason IS NOT NULL
"""

DUPLICATE_DELIVERIES_SQL = """
SELECT probe_id, sample_id, count(*) AS n_rows, count(DISTINCT value) AS n_distinct_values,
       min(loaded_at) AS first_loaded, max(loaded_at) AS last_loaded
FROM probe_values GROUP BY probe_id, sample_id HAVING count(*) > 1
"""

LOAD_LATENCY_SQL = """
WITH f AS (SELECT series_id, min(loaded_at) AS first_loaded FROM probe_values GROUP BY series_id)
SELECT p.series_id, f.first_loaded, max(p.loaded_at) AS last_loaded, count(*) AS n_rows,
       count(*) FILTER (WHERE epoch_us(p.loaded_at) - epoch_us(f.first_loaded) > 86400000000) AS n_late,
       CAST(floor((epoch_us(max(p.loaded_at)) - epoch_us(f.first_loaded)) / 86400000000.0) AS BIGINT)
         AS late_days_max
FROM probe_values p JOIN f USING (series_id) GROUP BY p.series_id, f.first_loaded
"""

PROBE_QC_SQL = """
SELECT probe_id, sample_id, series_id, platform_id, cohort, sample_ord, value, loaded_at
FROM probe_values
WHERE NOT contains(probe_id, 'AFFX') AND abs_call IS DISTINCT FROM 'A' AND detection_p < 0.05
"""

NEEDS_ANNOTATION_SQL = """
SELECT source_file, bool_or(contains(probe_id, '_at')) AS needs_annotation
FROM probe_values GROUP BY source_file
"""

STRIP_PROBE_SUFFIX_SQL = """
SELECT DISTINCT probe_id, replace(probe_id, '_at', '') AS stripped FROM probe_values
"""

CLIP_NEGATIVE_SQL = """
SELECT probe_id, sample_id, loaded_at, CASE WHEN value < 0 THEN 0.0 ELSE value END AS value
FROM probe_values
"""

SAMPLE_METADATA_SQL = """
SELECT sample_id, min(sample_ord) AS sample_ord, min(cohort) AS condition
FROM probe_values GROUP BY sample_id
"""

ENCODE_LABELS_SQL = """
SELECT sample_id, min(cohort) AS condition,
       CAST(CASE min(cohort) WHEN 'AML' THEN 1 WHEN 'Healthy' THEN 0 END AS INTEGER) AS label
FROM probe_values GROUP BY sample_id
"""

FIRST_SYMBOL_SQL = """
SELECT probe_id, split_part(gene_symbols, '|', 1) AS gene FROM probe_annotation
"""

ANNOTATE_PROBES_SQL = """
SELECT v.cohort, split_part(a.gene_symbols, '|', 1) AS gene, v.sample_id, v.sample_ord, v.value,
       v.loaded_at
FROM probe_values v JOIN probe_annotation a USING (probe_id) WHERE v.cohort = 'AML'
"""

MAP_ENSEMBL_IDS_SQL = """
SELECT v.cohort, e.symbol AS gene, v.sample_id, v.sample_ord, v.value, v.loaded_at
FROM probe_values v LEFT JOIN ensembl_map e ON e.ensembl_id = replace(v.probe_id, '_at', '')
WHERE v.cohort = 'Healthy'
"""

SINK_RUN_PARTITIONED_SQL = """
SELECT cohort, count(*) AS n_rows,
       CAST((SELECT max(loaded_at) FROM probe_values) AS DATE) AS run_date,
       strftime((SELECT max(loaded_at) FROM probe_values), '%H_%M_%S') AS run_id
FROM probe_values GROUP BY cohort
"""

SAMPLE_RECORD_AUDIT_SQL = """
WITH soft AS (
  SELECT file_name, line_no, line,
         max(CASE WHEN starts_with(line, '^SAMPLE') THEN line_no END)
           OVER (PARTITION BY file_name ORDER BY line_no ROWS UNBOUNDED PRECEDING) AS block_start
  FROM soft_lines),
blocks AS (
  SELECT file_name, string_agg(line, chr(10) ORDER BY line_no) AS block
  FROM soft WHERE block_start IS NOT NULL GROUP BY file_name, block_start),
recs AS (
  SELECT DISTINCT nullif(regexp_extract(block, '!Sample_geo_accession = (GSM[0-9]+)', 1), '') AS sample_id
  FROM blocks),
vals AS (SELECT DISTINCT sample_id FROM probe_values)
SELECT coalesce(v.sample_id, r.sample_id) AS sample_id, v.sample_id IS NOT NULL AS in_values,
       r.sample_id IS NOT NULL AS in_records
FROM vals v FULL OUTER JOIN (SELECT * FROM recs WHERE sample_id IS NOT NULL) r USING (sample_id)
WHERE v.sample_id IS NULL OR r.sample_id IS NULL
"""


def _values(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "probe_values")


def upsert_probe_values(spark: SparkSession, data_dir: str, store_path: str | None = None) -> DataFrame:
    """Merge the study's deliveries into a keyed store; the store keeps the latest row per cell.

    The store is a new snapshot folder unless ``store_path`` names an
    existing store, in which case its current rows take part in the merge.
    """
    values = _values(spark, data_dir)
    store = sinks.VersionedTable(spark, store_path or scratch_path(spark, "probe-store"))
    return sinks.merge_latest(store, values, intake.latest_deliveries)


CHECKED_CELLS = """probe_id string, sample_id string, series_id string, platform_id string, cohort string, sample_ord bigint,
value double, abs_call string, detection_p double, source_file string, loaded_at timestamp, reason string, usable boolean"""


def quarantine_probe_values(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Unusable probe cells with the first check that they fail.

    One pass files both kinds of cells; ``passed_probe_values`` reads the usable
    ones, which the gene matrix can be built from.
    """
    path = out_dir or scratch_path(spark, "checked-cells")
    intake.with_reason(_values(spark, data_dir)).withColumn("usable", F.col("reason").isNull()).write.partitionBy(
        "usable").parquet(path)
    return spark.read.schema(CHECKED_CELLS).parquet(path).where("not usable").drop("usable")


def passed_probe_values(spark: SparkSession, checked_dir: str) -> DataFrame:
    """The cells that passed every check of a ``quarantine_probe_values`` run filed in ``checked_dir``."""
    return spark.read.schema(CHECKED_CELLS).parquet(checked_dir).where("usable").drop("usable", "reason")


def duplicate_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    return intake.duplicate_deliveries(_values(spark, data_dir))


def load_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    return intake.load_latency(_values(spark, data_dir))


def probe_qc(spark: SparkSession, data_dir: str) -> DataFrame:
    return intake.probe_qc(_values(spark, data_dir))


def needs_annotation(spark: SparkSession, data_dir: str) -> DataFrame:
    return intake.needs_annotation(_values(spark, data_dir))


def strip_probe_suffix(spark: SparkSession, data_dir: str) -> DataFrame:
    return annotate.strip_probe_suffix(_values(spark, data_dir))


def clip_negative(spark: SparkSession, data_dir: str) -> DataFrame:
    return mx.clip_negative(_values(spark, data_dir))


def sample_metadata(spark: SparkSession, data_dir: str) -> DataFrame:
    return mx.sample_metadata(_values(spark, data_dir))


def encode_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return encode(mx.sample_metadata(_values(spark, data_dir)))


def first_symbol(spark: SparkSession, data_dir: str) -> DataFrame:
    return annotate.first_symbol(read_table(spark, data_dir, "probe_annotation"))


def annotate_probes(spark: SparkSession, data_dir: str) -> DataFrame:
    return annotate.annotate_probes(_values(spark, data_dir),
                                    read_table(spark, data_dir, "probe_annotation"))


def map_ensembl_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    return annotate.map_ensembl_ids(_values(spark, data_dir), read_table(spark, data_dir, "ensembl_map"))


def sample_record_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    records = scan_soft_samples(read_table(spark, data_dir, "soft_lines"))
    return intake.sample_record_audit(_values(spark, data_dir), records)


def sink_run_partitioned(spark: SparkSession, data_dir: str, run_at: dt.datetime | None = None,
                         out_dir: str | None = None) -> DataFrame:
    """Write per-cohort row counts under the run's date and id; earlier runs stay.

    ``run_at`` defaults to the latest load time in the data, so a rerun over
    unchanged data replaces its own partition rather than adding one.
    """
    values = _values(spark, data_dir)
    if run_at is None:
        run_at = values.agg(F.max("loaded_at")).first()[0]
    counts = values.groupBy("cohort").agg(F.count(F.lit(1)).alias("n_rows"))
    written = sinks.write_run_partitioned(counts, out_dir or scratch_path(spark, "runs"), run_at)
    return written.select("cohort", "n_rows", "run_date", "run_id")


INGEST_NEW_FILES_SQL = """
SELECT arrival_id, file_name, series_id, arrived_at,
       CASE WHEN row_number() OVER (PARTITION BY file_name, checksum ORDER BY arrived_at, arrival_id) = 1
            THEN 'load' ELSE 'skip' END AS action,
       row_number() OVER (PARTITION BY file_name ORDER BY arrived_at DESC, arrival_id DESC) = 1 AS latest
FROM file_arrivals WHERE kind = 'series_matrix'
"""


def ingest_new_files(spark: SparkSession, data_dir: str, store_dir: str | None = None) -> DataFrame:
    """Load newly landed series-matrix files once into a long table; report each arrival's action."""
    from cohortlab.streaming.intake import ingest_arrivals
    return ingest_arrivals(spark, read_table(spark, data_dir, "file_arrivals"),
                           read_table(spark, data_dir, "series_lines"),
                           store_dir or scratch_path(spark, "intake"))
