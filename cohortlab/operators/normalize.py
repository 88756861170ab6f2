"""Scale checks and transforms of the gene matrix."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortlab.functions.quantiles import exact_percentiles, percentile_exceeds
from cohortlab.functions.sizing import broadcast_if_small

LOG_OFFSET = 1e-6


def scale_percentile(matrix: DataFrame, q: float = 0.95, threshold: float = 50.0) -> DataFrame:
    """Per cohort: the exact q-quantile of its values and whether it exceeds ``threshold``."""
    p = exact_percentiles(matrix, ["cohort"], "value", q).withColumnRenamed("value", "p95")
    return p.withColumn("log2_needed", F.col("p95") > F.lit(float(threshold)))


def log2_decision(matrix: DataFrame, q: float = 0.95, threshold: float = 50.0,
                  by: str = "cohort") -> DataFrame:
    """(by, log2_needed) from one aggregate pass; see ``percentile_exceeds``."""
    return matrix.groupBy(by).agg(percentile_exceeds(F.col("value"), q, threshold).alias("log2_needed"))


def log2_value(col):
    """log2(v + 1e-6), keeping v where v + 1e-6 <= 0."""
    shifted = col + F.lit(LOG_OFFSET)
    return F.when(shifted > 0, F.log2(shifted)).otherwise(col)


def log2_if_needed(matrix: DataFrame, q: float = 0.95, threshold: float = 50.0,
                   by: str = "cohort") -> DataFrame:
    """Put each cohort (or each other group ``by``) on log2 scale when its q-quantile is above ``threshold``."""
    decision = log2_decision(matrix, q, threshold, by)
    if by == "cohort":  # two rows; other groupings may have many
        decision = F.broadcast(decision)
    flagged = matrix.join(decision, by, "left")
    value = F.when(F.col("log2_needed"), log2_value(F.col("value"))).otherwise(F.col("value"))
    return flagged.select(*[value.alias(c) if c == "value" else F.col(c) for c in matrix.columns])


def gene_scaling(matrix: DataFrame) -> DataFrame:
    """(gene, idx, mean, sd) over all samples of a matrix; idx is the gene's place in feature vectors."""
    stats = matrix.groupBy("gene").agg(F.avg("value").alias("mean"), F.stddev_samp("value").alias("sd"))
    place = F.row_number().over(Window.orderBy("gene")) - 1  # one row per gene, bounded by the platform
    return stats.select("gene", place.cast("int").alias("idx"), "mean", "sd")


def scaled_vectors(values: DataFrame, scaling: DataFrame) -> DataFrame:
    """(sample_id, features): a vector of (value - mean) / sd per sample, in the order of ``scaling``.

    Works for any samples in any gene order: genes without a value, or
    without spread in the scaling, take the mean (0); other genes are ignored.
    """
    scaling = scaling.where(F.col("mean").isNotNull())
    z = F.coalesce(F.try_divide(F.col("value") - F.col("mean"), F.col("sd")), F.lit(0.0))
    known = F.when(F.col("idx").isNotNull() & F.col("value").isNotNull(), F.struct("idx", z.alias("z")))
    cells = values.join(broadcast_if_small(scaling), "gene", "left").groupBy("sample_id").agg(
        F.collect_list(known).alias("_c"))
    places = F.array_sort(F.lit([r["idx"] for r in scaling.select("idx").collect()]).cast("array<int>"))
    absent = F.transform(F.array_except(places, F.transform("_c", lambda c: c["idx"])),
                         lambda i: F.struct(i.alias("idx"), F.lit(0.0).alias("z")))
    return cells.select("sample_id", F.transform(
        F.array_sort(F.concat("_c", absent)), lambda c: c["z"]).alias("features"))


def zscore_genes(matrix: DataFrame, group_cols: tuple[str, ...] = ("cohort", "gene")) -> DataFrame:
    """(v - mean) / sample sd per group; values stay when the sd is 0 or undefined.

    Gene statistics are a grouped aggregate joined back (one row per gene
    and cohort, broadcast after a size check), not a window, so a gene's
    samples are never gathered into one task.
    """
    keys = list(group_cols)
    stats = matrix.groupBy(*keys).agg(
        F.avg("value").alias("_mean"), F.stddev_samp("value").alias("_sd"))
    joined = matrix.join(broadcast_if_small(stats), keys, "left")
    ok = F.col("_sd").isNotNull() & (F.col("_sd") != 0)
    value = F.when(ok, (F.col("value") - F.col("_mean")) / F.col("_sd")).otherwise(F.col("value"))
    return joined.select(*[value.alias(c) if c == "value" else F.col(c) for c in matrix.columns])
