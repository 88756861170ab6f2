"""Differential expression and gene-set enrichment jobs, each taking (spark, study folder)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlab.operators import diffexpr as de
from cohortlab.operators import enrichment as en
from cohortlab.operators import matrix as mx
from cohortlab.plans import sql_parts as q
from cohortlab.plans.cohort_jobs import prepared_matrix
from cohortlab.session import materialize
from cohortlab.sources.gene_sets import scan_gene_sets
from cohortlab.sources.tables import read_table

COUNTS_PARTS = q.with_(q.PREPARED, q.combined("prepared", "comb", True), """
cnt AS (SELECT gene, sample_id, condition, CAST(value AS BIGINT) AS count FROM comb WHERE value IS NOT NULL),
nm_m AS (SELECT count(DISTINCT sample_id) AS m FROM cnt),
pg AS (SELECT gene, count(*) AS n, min(count) AS mn,
              avg(ln(CASE WHEN count > 0 THEN count END)) AS g FROM cnt GROUP BY gene),
used AS (SELECT gene, g FROM pg, nm_m WHERE pg.n = nm_m.m AND pg.mn > 0),
sf AS (SELECT c.sample_id, exp(median(ln(c.count) - u.g)) AS size_factor
       FROM cnt c JOIN used u USING (gene) GROUP BY c.sample_id)
""")

SIZE_FACTORS_SQL = COUNTS_PARTS + "SELECT sample_id, size_factor FROM sf"

NORMALIZED_MOMENTS_SQL = COUNTS_PARTS + """,
inv AS (SELECT avg(1.0 / size_factor) AS iv FROM sf),
nq AS (SELECT c.gene, c.count / s.size_factor AS q FROM cnt c JOIN sf s USING (sample_id)),
mo AS (SELECT gene, avg(q) AS base_mean, var_samp(q) AS base_var FROM nq GROUP BY gene)
SELECT gene, base_mean, base_var,
       CASE WHEN base_mean <> 0 THEN (base_var - base_mean * iv) / (base_mean * base_mean) END
         AS start_dispersion
FROM mo, inv"""


class CountModel:
    """The count-model stages of one prepared matrix, each materialised once."""

    def __init__(self, prepared: DataFrame):
        self.prepared = prepared
        self.counts = materialize(de.counts_from_combined(mx.combine_cohorts(self.prepared, True)))
        self.factors = materialize(de.size_factors(self.counts))
        self.m = self.factors.count()
        self.arrays = materialize(de.gene_arrays(self.counts, self.factors))
        self._fits = self._disp = self._folds = None
        self._trend = None

    @property
    def fits(self) -> DataFrame:
        if self._fits is None:
            self._fits = materialize(de.genewise_dispersion(self.arrays, self.m))
        return self._fits

    @property
    def trend(self) -> tuple[float, float]:
        if self._trend is None:
            self._trend = de.dispersion_trend(self.fits)
        return self._trend

    @property
    def dispersions(self) -> DataFrame:
        if self._disp is None:
            self._disp = materialize(de.map_dispersion(self.arrays, self.fits, self.trend, self.m))
        return self._disp

    @property
    def folds(self) -> DataFrame:
        if self._folds is None:
            self._folds = materialize(de.fold_change(self.arrays, self.dispersions, self.m))
        return self._folds

    def results(self, alpha: float = 0.05) -> DataFrame:
        """(gene, base_mean, log2_fold_change, lfc_se, stat, pvalue, padj, ...)."""
        joined = self.fits.select("gene", "base_mean").join(self.folds, "gene").join(
            self.dispersions.select("gene", "dispersion"), "gene")
        tested = de.wald_test(joined)
        tested = tested.withColumn("pvalue", F.when(~F.col("untestable"), F.col("pvalue")))
        return de.independent_filter(materialize(tested), alpha)


def size_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    counts = de.counts_from_combined(mx.combine_cohorts(prepared_matrix(spark, data_dir), True))
    return de.size_factors(materialize(counts))


def normalized_moments(spark: SparkSession, data_dir: str) -> DataFrame:
    counts = materialize(de.counts_from_combined(mx.combine_cohorts(prepared_matrix(spark, data_dir), True)))
    return de.normalized_moments(counts, materialize(de.size_factors(counts)))


def genewise_dispersion(spark: SparkSession, data_dir: str) -> DataFrame:
    return CountModel(prepared_matrix(spark, data_dir)).fits


def dispersion_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trend coefficients and the fitted trend value of every gene."""
    model = CountModel(prepared_matrix(spark, data_dir))
    a0, a1 = model.trend
    return model.fits.select(
        "gene", "base_mean", "disp_gene", F.lit(a0).alias("a0"), F.lit(a1).alias("a1"),
        F.when(F.col("base_mean") > 0, F.lit(a0) + F.lit(a1) / F.col("base_mean")).alias("disp_trend"))


def map_dispersion(spark: SparkSession, data_dir: str) -> DataFrame:
    return CountModel(prepared_matrix(spark, data_dir)).dispersions


def fold_change(spark: SparkSession, data_dir: str) -> DataFrame:
    return CountModel(prepared_matrix(spark, data_dir)).folds.select("gene", "log2_fold_change", "lfc_se", "converged")


def cooks_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    return CountModel(prepared_matrix(spark, data_dir)).folds.select(
        "gene", "max_cooks", "cooks_outlier", "refitted", "untestable")


def differential_expression(spark: SparkSession, data_dir: str) -> DataFrame:
    """The DE table between cases and controls: fold changes, Wald p-values, adjusted p-values."""
    return CountModel(prepared_matrix(spark, data_dir)).results().select(
        "gene", "base_mean", "log2_fold_change", "lfc_se", "stat", "pvalue", "padj")


def enrichment_inputs(spark: SparkSession, data_dir: str, restrict: bool = True):
    """(ranking, gene sets, kept sets): the ranking uses DE-significant genes unless ``restrict`` is off."""
    model = CountModel(prepared_matrix(spark, data_dir))
    combined = mx.combine_cohorts(model.prepared, False)
    if restrict:
        sig = materialize(de.significant_genes(model.results()))
        combined = mx.restrict_to_genes(combined, sig)
    ranking = materialize(en.signal_to_noise(combined))
    sets = materialize(scan_gene_sets(read_table(spark, data_dir, "gmt_lines")))
    kept = materialize(en.filter_gene_sets(ranking, sets))
    return ranking, sets, kept


def permutation_null(spark: SparkSession, data_dir: str, n_perm: int = 1000, seed: int = 42) -> DataFrame:
    ranking, _, kept = enrichment_inputs(spark, data_dir)
    sizes = [r["size"] for r in kept.select("size").distinct().collect()]
    return en.permutation_null(ranking, sizes, n_perm, seed)


def gene_set_enrichment(spark: SparkSession, data_dir: str, n_perm: int = 1000, seed: int = 42,
                        restrict: bool = True) -> DataFrame:
    """Enrichment table: size, es, nes, p_nominal, fdr_q, fwer_p, tag_frac, gene_frac, lead_genes."""
    ranking, sets, kept = enrichment_inputs(spark, data_dir, restrict)
    walk = materialize(en.enrichment_walk(ranking, sets, kept))
    sizes = [r["size"] for r in kept.select("size").distinct().collect()]
    null = materialize(en.permutation_null(ranking, sizes, n_perm, seed))
    sig = en.enrichment_significance(walk, null)
    lead = en.leading_edge(ranking, sets, walk)
    return sig.join(lead, ["library", "term"], "left").select(
        "library", "term", "size", "es", "nes", "p_nominal", "fdr_q", "fwer_p", "tag_frac", "gene_frac",
        "lead_genes")


def enrichment_significance(spark: SparkSession, data_dir: str) -> DataFrame:
    return gene_set_enrichment(spark, data_dir).select(
        "library", "term", "nes", "p_nominal", "fdr_q", "fwer_p")
