"""The shared stages of a study, built from the tables of one study folder.

Each stage is a lazy DataFrame; callers that reuse one several times
materialise it first (``cohortlab.session.materialize``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cohortlab.operators import matrix as mx
from cohortlab.operators.impute import knn_impute
from cohortlab.operators.normalize import log2_if_needed
from cohortlab.sources import tables
from cohortlab.sources.soft import BLOOD_TERM, scan_soft_samples, tissue_samples


class Study:
    """Tables and stages of the study stored in ``data_dir``."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir

    def table(self, name: str) -> DataFrame:
        return tables.read_table(self.spark, self.data_dir, name)

    @property
    def values(self) -> DataFrame:
        return self.table("probe_values")

    def gene_matrix(self) -> DataFrame:
        """Dense gene matrix of both cohorts (latest deliveries, probes averaged)."""
        return mx.collapse_duplicates(self.values, self.table("probe_annotation"),
                                      self.table("ensembl_map"))

    def sample_blocks(self) -> DataFrame:
        return scan_soft_samples(self.table("soft_lines"))

    def chosen_controls(self, term: str = BLOOD_TERM) -> DataFrame:
        return tissue_samples(self.sample_blocks(), term)

    def stages(self, term: str = BLOOD_TERM, k: int = 3,
               threshold: float = 50.0) -> dict[str, DataFrame]:
        """collapsed -> aligned -> prepared (tissue, imputation, log2)."""
        collapsed = self.gene_matrix()
        aligned = mx.align_cohorts(collapsed)
        chosen = mx.keep_control_samples(aligned, self.chosen_controls(term))
        imputed = knn_impute(chosen, k, keep_empty_samples=True)
        prepared = log2_if_needed(imputed, threshold=threshold)
        return {"collapsed": collapsed, "aligned": aligned, "prepared": prepared}

    def prepared(self, **kw) -> DataFrame:
        return self.stages(**kw)["prepared"]
