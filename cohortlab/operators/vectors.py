"""Per-sample feature vectors and class labels."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortlab import CASE, CONTROL
from cohortlab.functions.sizing import broadcast_if_small
from cohortlab.session import materialize


def encode_labels(samples: DataFrame, case: str = CASE, control: str = CONTROL) -> DataFrame:
    """label 1 for ``case``, 0 for ``control``; any other condition fails the job."""
    cond = F.col("condition")
    label = (
        F.when(cond == F.lit(case), F.lit(1))
        .when(cond == F.lit(control), F.lit(0))
        .otherwise(F.raise_error(F.concat(F.lit("unknown condition: "),
                                          F.coalesce(cond, F.lit("NULL")))))
    )
    return samples.select("sample_id", "condition", label.cast("int").alias("label"))


def sample_vectors(matrix: DataFrame, case: str = CASE) -> DataFrame:
    """One row per sample: its values ordered by gene (binary order), NULLs kept.

    A sample's vector is bounded by the number of genes. Every sample must
    carry every gene of the matrix; the job fails otherwise. Cells carry the
    place of their gene in the vector, which is shorter to move and to sort
    than its name.
    """
    place = F.row_number().over(Window.orderBy("gene")) - 1  # one row per gene, bounded by the platform
    genes = materialize(matrix.select("gene").distinct().select("gene", place.alias("idx")))
    n_genes = genes.count()
    per = matrix.join(broadcast_if_small(genes, bound=n_genes), "gene").groupBy("sample_id").agg(
        F.min("sample_ord").alias("sample_ord"),
        F.max((F.col("cohort") == F.lit(case)).cast("int")).alias("label"),
        F.sort_array(F.collect_list(F.struct("idx", "value"))).alias("_cells"),
    )
    checked = F.when(
        F.transform("_cells", lambda c: c["idx"]) == F.sequence(F.lit(0), F.lit(n_genes - 1)),
        F.transform("_cells", lambda c: c["value"]),
    ).otherwise(F.raise_error(F.concat(F.lit("sample without the full gene set: "), F.col("sample_id"))))
    return per.select("sample_id", "sample_ord", F.col("label").cast("int"), checked.alias("features"))
