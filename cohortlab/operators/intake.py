"""Checks and merges of delivered probe cells."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlab import CASE
from cohortlab.functions.columns import trimmed
from cohortlab.functions.sizing import broadcast_if_small

KEY = ["probe_id", "sample_id"]


def latest_deliveries(values: DataFrame, key: list[str] = KEY,
                      order_col: str = "loaded_at") -> DataFrame:
    """One row per key: the row with the greatest ``order_col``.

    An aggregate of ``max(struct(loaded_at, ...))`` rather than a window:
    map-side partial aggregation folds repeated keys (a hot control probe
    spotted a thousand times per sample, batches loaded twice) before the
    shuffle. Rows tied on ``order_col`` resolve by the remaining columns, so
    the result is deterministic and re-applying it changes nothing. Rows are
    sorted for it; a hash of the key leads the sort, since most probe ids
    begin alike and would be compared in full.
    """
    cols = values.columns
    rest = [c for c in cols if c not in key and c != order_col]
    hashed = values.withColumn("_key_hash", F.xxhash64(*key))
    picked = hashed.groupBy("_key_hash", *key).agg(F.max(F.struct(order_col, *rest)).alias("_r"))
    return picked.select(*[F.col(c) if c in key else F.col(f"_r.{c}").alias(c) for c in cols])


def quarantine_reason(cohort_case: str = CASE):
    """First failing check of a probe cell, or NULL when the cell is usable."""
    value = F.col("value")
    call = F.upper(trimmed(F.col("abs_call")))
    p = F.col("detection_p")
    case = F.col("cohort") == F.lit(cohort_case)
    return (
        F.when(value.isNull() | F.isnan(value), F.lit("missing_value"))
        .when(value < 0, F.lit("negative_value"))
        .when(case & (call.isNull() | ~call.isin("P", "M", "A")), F.lit("bad_call"))
        .when(case & (p.isNull() | F.isnan(p) | (p < 0) | (p > 1)), F.lit("bad_p"))
    )


def with_reason(values: DataFrame) -> DataFrame:
    """``values`` with the first check that each row fails as ``reason``, or NULL."""
    return values.withColumn("reason", quarantine_reason())


def duplicate_deliveries(values: DataFrame) -> DataFrame:
    """Probe cells delivered more than once and how many distinct values they carry."""
    return (
        values.groupBy("probe_id", "sample_id")
        .agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.count_distinct("value").alias("n_distinct_values"),
            F.min("loaded_at").alias("first_loaded"),
            F.max("loaded_at").alias("last_loaded"),
        )
        .where(F.col("n_rows") > 1)
    )


DAY_MICROS = 86_400_000_000


def _micros(name: str):
    """Microseconds since the epoch of a timestamp column, with or without time zone."""
    return F.unix_micros(F.col(name).cast("timestamp"))


def load_latency(values: DataFrame) -> DataFrame:
    """Per series: first and last load, rows, rows loaded over a day late, and the span in days."""
    first = values.groupBy("series_id").agg(F.min("loaded_at").alias("first_loaded"))
    late_micros = _micros("loaded_at") - _micros("first_loaded")
    return (
        values.select("series_id", "loaded_at")
        .join(broadcast_if_small(first), "series_id")
        .groupBy("series_id")
        .agg(
            F.first("first_loaded").alias("first_loaded"),
            F.max("loaded_at").alias("last_loaded"),
            F.count(F.lit(1)).alias("n_rows"),
            F.count_if(late_micros > F.lit(DAY_MICROS)).alias("n_late"),
        )
        .withColumn("late_days_max", F.floor(
            (_micros("last_loaded") - _micros("first_loaded")) / F.lit(DAY_MICROS)
        ).cast("long"))
    )


def probe_qc(values: DataFrame) -> DataFrame:
    """Drop control probes (AFFX), absent calls and cells with detection p not below 0.05."""
    keep = (
        ~F.col("probe_id").contains("AFFX")
        & ~F.col("abs_call").eqNullSafe(F.lit("A"))
        & (F.col("detection_p") < 0.05)
    )
    return values.where(keep).drop("abs_call", "detection_p", "source_file")


def needs_annotation(values: DataFrame, key_col: str = "probe_id",
                     file_col: str = "source_file") -> DataFrame:
    """Per source file: do its keys still need mapping to genes?

    True when some key contains '_at' and the key column is not already the
    gene-symbol column.
    """
    if key_col == "Gene Symbol":
        return values.select(file_col).distinct().withColumn("needs_annotation", F.lit(False))
    return values.groupBy(file_col).agg(
        F.bool_or(F.col(key_col).contains("_at")).alias("needs_annotation"))


def sample_record_audit(values: DataFrame, records: DataFrame) -> DataFrame:
    """Samples measured without a record, or recorded without measurements."""
    measured = values.select("sample_id").distinct().withColumn("in_values", F.lit(True))
    recorded = records.select("sample_id").distinct().withColumn("in_records", F.lit(True))
    both = measured.join(recorded, "sample_id", "full_outer")
    return (
        both.select(
            "sample_id",
            F.coalesce("in_values", F.lit(False)).alias("in_values"),
            F.coalesce("in_records", F.lit(False)).alias("in_records"),
        )
        .where(~(F.col("in_values") & F.col("in_records")))
    )
