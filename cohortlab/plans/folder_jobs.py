"""From folders of downloaded text files to one gene-level table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlab.functions.columns import strip_probe_suffix
from cohortlab.functions.sizing import broadcast_if_small
from cohortlab.operators.annotate import first_symbol
from cohortlab.session import scratch_path
from cohortlab.sources.folders import read_lines
from cohortlab.sources.series_matrix import scan_series_matrix
from cohortlab.sources.soft import scan_soft_samples

TISSUE_LINE = "!Sample_source_name_ch1 = "


def sample_tissues(blocks: DataFrame) -> DataFrame:
    """(sample_id, tissue) of sample records; of several texts the smallest."""
    line = F.explode(F.filter(F.split("block", "\n"), lambda x: x.startswith(TISSUE_LINE)))
    text = F.regexp_replace(F.substr("line", F.lit(len(TISSUE_LINE) + 1)), r"^\s+|\s+$", "")
    return blocks.select("sample_id", line.alias("line")).groupBy("sample_id").agg(F.min(text).alias("tissue"))


def load_raw_folders(matrix_folder: str, record_folder: str, annotation: DataFrame, id_map: DataFrame,
                     out_dir: str | None = None) -> DataFrame:
    """(source_file, gene, sample_id, sample_ord, tissue, value) of all matrix files.

    Probes of a gene are averaged; probes without a gene drop. A sample
    without a record, or whose record names no tissue, has a NULL tissue. The
    table is written to ``out_dir``, or else to the shared checkpoint folder.
    """
    spark = annotation.sparkSession
    cells = scan_series_matrix(read_lines(spark, matrix_folder))
    tissues = sample_tissues(scan_soft_samples(read_lines(spark, record_folder)))
    symbols = broadcast_if_small(first_symbol(annotation).toDF("probe_id", "_named"), bound=annotation.count())
    lookup = broadcast_if_small(id_map.select("ensembl_id", "symbol"), bound=id_map.count())
    ensembl = F.col("probe_id").startswith("ENSG")
    genes = cells.join(symbols, "probe_id", "left").join(
        lookup, ensembl & (strip_probe_suffix(F.col("probe_id")) == F.col("ensembl_id")), "left").withColumn(
        "gene", F.when(ensembl, F.col("symbol")).otherwise(F.col("_named"))).where("gene <> ''")
    table = genes.groupBy("source_file", "gene", "sample_id").agg(
        F.min("sample_ord").alias("sample_ord"), F.avg("value").alias("value")).join(tissues, "sample_id", "left")
    out = out_dir or scratch_path(spark, "raw-genes")
    table.select("source_file", "gene", "sample_id", "sample_ord", "tissue", "value").write.parquet(out)
    return spark.read.parquet(out)
