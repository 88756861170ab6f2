"""The gene-by-sample matrix in long form: building, aligning and reshaping it."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlab import CASE, CONTROL
from cohortlab.functions.columns import clean_double, strip_probe_suffix
from cohortlab.functions.sizing import broadcast_if_small, shuffle_tasks
from cohortlab.operators.annotate import first_symbol
from cohortlab.operators.intake import latest_deliveries
from cohortlab.session import materialize

MATRIX_COLUMNS = ["cohort", "gene", "sample_id", "sample_ord", "value"]
MATRIX_KEY = ["cohort", "gene", "sample_id"]
GRID_SALTS = 64


def cohort_grid(samples: DataFrame, genes: DataFrame, gene_bound: int | None = None) -> DataFrame:
    """Every (cohort, gene, sample) pair of each cohort.

    Genes are bounded by the platform, samples grow with the data, so the
    gene side is broadcast when a count proves it small and the pairs are
    produced where the sample rows lie, spread over all tasks beforehand. Otherwise both sides meet on
    (cohort, salt): samples take a hashed salt and genes are copied once per
    salt, so no task holds a whole cohort.
    """
    samples = samples.repartition(shuffle_tasks(samples.sparkSession), "sample_id")  # few rows, but each becomes one per gene
    small = broadcast_if_small(genes, bound=gene_bound)
    if small is not genes:
        return samples.join(small, "cohort")
    salted_samples = samples.withColumn("_salt", F.pmod(F.hash("sample_id"), F.lit(GRID_SALTS)))
    salted_genes = genes.withColumn("_salt", F.explode(F.sequence(F.lit(0), F.lit(GRID_SALTS - 1))))
    return salted_samples.join(salted_genes, ["cohort", "_salt"]).drop("_salt")


def gene_cells(values: DataFrame, annotation: DataFrame, id_map: DataFrame) -> DataFrame:
    """Latest delivery of every probe cell with its gene, NaN read as NULL.

    Case probes map through the first symbol of the platform annotation,
    control probes through the Ensembl lookup (``_at`` stripped). Cells
    whose probe has no usable symbol keep a NULL gene, so the cell still
    counts for its sample. Both lookups are bounded by the platform and are
    broadcast as one table after a count; the cell table is scanned and reduced once. Its
    rows are dealt by sample, which serves this step and means per sample and
    gene alike, so the cells are shuffled once.
    """
    # Only the tie-breaking prefix up to ``value`` is kept: columns after it
    # in the table order can not change which value wins, and dropping them
    # keeps the delivery shuffle narrow.
    cols = values.columns
    upto = cols[:cols.index("value") + 1] + ["loaded_at"]
    latest = latest_deliveries(values.select(*upto).repartition(shuffle_tasks(values.sparkSession), "sample_id")).select(
        "probe_id", "cohort", "sample_id", "sample_ord", clean_double(F.col("value")).alias("value"))
    genes = first_symbol(annotation).select(F.lit(CASE).alias("cohort"), F.col("probe_id").alias("_probe"), "gene").unionByName(
        id_map.select(F.lit(CONTROL).alias("cohort"), F.col("ensembl_id").alias("_probe"), F.col("symbol").alias("gene")))
    probe = F.when(F.col("cohort") == F.lit(CASE), F.col("probe_id")).otherwise(strip_probe_suffix(F.col("probe_id")))
    mapped = latest.where(F.col("cohort").isin(CASE, CONTROL)).withColumn("_probe", probe).join(
        broadcast_if_small(genes, bound=annotation.count() + id_map.count()), ["cohort", "_probe"], "left")
    gene = F.when(F.col("gene") != "", F.col("gene"))
    return mapped.select("cohort", gene.alias("gene"), "sample_id", "sample_ord", "value")


def collapse_duplicates(values: DataFrame, annotation: DataFrame, id_map: DataFrame) -> DataFrame:
    """Dense gene matrix: per cohort, every gene x every sample, probes of a gene averaged.

    A cell is the mean of the non-NULL values of the sample's probes for the
    gene; it is NULL when there are none or the probe set was not delivered.
    The per-(sample, gene) means are written once and feed the sample list,
    the gene list and the cell values, so the delivery table is reduced once.
    They are cells of the matrix as they stand. Only genes that some sample
    lacks are laid out against all samples, to find the cells without a mean.
    """
    per_gene = materialize(gene_cells(values, annotation, id_map).groupBy("cohort", "sample_id", "gene").agg(
        F.avg("value").alias("value"), F.min("sample_ord").alias("sample_ord")))
    samples = materialize(per_gene.groupBy("cohort", "sample_id").agg(F.min("sample_ord").alias("sample_ord")))
    means = per_gene.where(F.col("gene").isNotNull()).select(*MATRIX_KEY, "value")
    sizes = samples.groupBy("cohort").agg(F.count(F.lit(1)).alias("_samples"))
    lacking = materialize(
        means.groupBy("cohort", "gene").agg(F.count("sample_id").alias("_measured"))
        .join(F.broadcast(sizes), "cohort").where(F.col("_measured") < F.col("_samples")).select("cohort", "gene"))
    # Every gene comes from one reference row, so the lookups bound the gene list.
    bound = annotation.count() + id_map.count()
    some = means.join(broadcast_if_small(lacking, bound=bound), ["cohort", "gene"], "left_semi")
    absent = materialize(cohort_grid(samples, lacking, bound).join(some, MATRIX_KEY, "left_anti")).withColumn(
        "value", F.lit(None).cast("double"))
    present = means.join(broadcast_if_small(samples), ["cohort", "sample_id"])
    return present.select(*MATRIX_COLUMNS).unionByName(absent.select(*MATRIX_COLUMNS))


def common_genes(matrix: DataFrame) -> DataFrame:
    """Distinct non-NULL genes present in both cohorts (exact comparison)."""
    measured = matrix.where(F.col("gene").isNotNull()).groupBy("gene").agg(
        *[F.bool_or(F.col("cohort") == cohort).alias(cohort) for cohort in (CASE, CONTROL)])
    return measured.where(F.col(CASE) & F.col(CONTROL)).select("gene")


def align_cohorts(matrix: DataFrame) -> DataFrame:
    """Rows of genes measured in both cohorts."""
    return matrix.join(broadcast_if_small(materialize(common_genes(matrix))), "gene", "left_semi").select(
        *matrix.columns)


def select_samples(matrix: DataFrame, sample_ids: DataFrame, cohort: str = CONTROL) -> DataFrame:
    """Rows of ``cohort`` whose sample is in ``sample_ids``."""
    ids = broadcast_if_small(materialize(sample_ids.select("sample_id").distinct()))
    rows = matrix.where(F.col("cohort") == F.lit(cohort))
    return rows.join(ids, "sample_id", "left_semi").select(*matrix.columns)


def keep_control_samples(matrix: DataFrame, sample_ids: DataFrame) -> DataFrame:
    """Case rows unchanged; control rows only for the chosen samples."""
    case = matrix.where(F.col("cohort") != F.lit(CONTROL))
    return case.unionByName(select_samples(matrix, sample_ids, CONTROL))


def restrict_to_genes(matrix: DataFrame, genes: DataFrame) -> DataFrame:
    """Rows whose gene is in ``genes``."""
    keep = broadcast_if_small(genes.select("gene").distinct())
    return matrix.join(keep, "gene", "left_semi").select(*matrix.columns)


def first_genes(matrix: DataFrame, n: int = 5) -> DataFrame:
    """Rows of the ``n`` smallest genes in binary string order."""
    genes = matrix.select("gene").where(F.col("gene").isNotNull()).distinct().orderBy("gene").limit(n)
    return matrix.join(F.broadcast(genes), "gene", "left_semi").select(*matrix.columns)


def clip_value(col):
    """Negatives become 0; NULL and NaN pass."""
    return F.when(col < 0, F.lit(0.0)).otherwise(col)


def combine_cohorts(matrix: DataFrame, round_values: bool = False) -> DataFrame:
    """Both cohorts as one matrix; a sample in both keeps its case rows; negatives clipped."""
    case = matrix.where(F.col("cohort") == F.lit(CASE))
    control = matrix.where(F.col("cohort") == F.lit(CONTROL))
    case_ids = broadcast_if_small(case.select("sample_id").distinct())
    control = control.join(case_ids, "sample_id", "left_anti")
    value = clip_value(F.col("value"))
    if round_values:
        value = F.bround(value, 0)
    return case.unionByName(control.select(*matrix.columns)).select(
        "gene", "sample_id", F.col("cohort").alias("condition"), "sample_ord", value.alias("value"))


def stack_samples(matrix: DataFrame) -> DataFrame:
    """One row per (cohort, sample): sample_id, sample_ord, condition."""
    return matrix.groupBy("cohort", "sample_id").agg(F.min("sample_ord").alias("sample_ord")).select(
        "sample_id", "sample_ord", F.col("cohort").alias("condition"))


def sample_metadata(values: DataFrame) -> DataFrame:
    """One row per sample: its column position and its cohort as condition."""
    return values.groupBy("sample_id").agg(
        F.min("sample_ord").alias("sample_ord"), F.min("cohort").alias("condition"))


def round_counts(matrix: DataFrame) -> DataFrame:
    """Non-NULL cells as whole counts: negatives to 0, halves to even."""
    return matrix.where(F.col("value").isNotNull()).select(
        "cohort", "gene", "sample_id",
        F.bround(clip_value(F.col("value")), 0).cast("long").alias("count"))


def clip_negative(values: DataFrame) -> DataFrame:
    """Probe cells with negative values set to 0."""
    return values.select("probe_id", "sample_id", "loaded_at",
                         clip_value(F.col("value")).alias("value"))
