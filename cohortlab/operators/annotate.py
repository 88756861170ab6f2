"""Mapping probe cells to gene symbols."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlab import CASE, CONTROL
from cohortlab.functions.columns import first_symbol as first_symbol_expr
from cohortlab.functions.columns import strip_probe_suffix as strip_expr
from cohortlab.functions.sizing import broadcast_if_small

CELL_COLUMNS = ["cohort", "gene", "sample_id", "sample_ord", "value", "loaded_at"]


def first_symbol(annotation: DataFrame) -> DataFrame:
    """(probe_id, gene): the first '|'-separated symbol of each annotated probe."""
    return annotation.select("probe_id", first_symbol_expr(F.col("gene_symbols")).alias("gene"))


def strip_probe_suffix(values: DataFrame) -> DataFrame:
    """Distinct probe ids with every '_at' removed."""
    return values.select("probe_id").distinct().withColumn("stripped", strip_expr(F.col("probe_id")))


def annotate_probes(values: DataFrame, annotation: DataFrame, cohort: str = CASE) -> DataFrame:
    """Case-platform cells with the first symbol of their probe; unannotated probes drop.

    The annotation is one row per probe (bounded by the platform), so it is
    broadcast after a size check and the cell table is never shuffled here.
    """
    symbols = broadcast_if_small(first_symbol(annotation), bound=annotation.count())
    cells = values.where(F.col("cohort") == F.lit(cohort))
    return cells.join(symbols, "probe_id", "inner").select(*CELL_COLUMNS)


def map_ensembl_ids(values: DataFrame, id_map: DataFrame, cohort: str = CONTROL) -> DataFrame:
    """Control-platform cells with the symbol of their Ensembl id; every row kept."""
    lookup = broadcast_if_small(
        id_map.select(F.col("ensembl_id"), F.col("symbol").alias("gene")), bound=id_map.count())
    cells = values.where(F.col("cohort") == F.lit(cohort)).withColumn(
        "ensembl_id", strip_expr(F.col("probe_id")))
    return cells.join(lookup, "ensembl_id", "left").select(*CELL_COLUMNS)
