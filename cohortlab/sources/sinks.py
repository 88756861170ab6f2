"""Writers: wide CSV matrices, prediction rows, run-partitioned tables and a merged cell store."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cohortlab.functions.sizing import broadcast_if_small
from cohortlab.session import materialize
from cohortlab.sources.delimited import GENE_HEADER, csv_field

def write_matrix_csv(matrix: DataFrame, out_dir: str, cohort: str) -> str:
    """Write one cohort as a wide CSV: 'Gene Symbol', then samples; genes ascending.

    A gene's line is built from its cells in the order of the samples, so a
    cohort may have any number of them; a cell that is missing stays empty, and
    of a cell given twice the smaller value is written. The folder holds one
    file at every size, so its last step is one task that sorts (and spills)
    the finished lines.
    """
    cells = matrix.where(F.col("cohort") == F.lit(cohort))
    samples = cells.groupBy("sample_id").agg(F.min("sample_ord").alias("sample_ord"))
    # One row per sample of the cohort, numbered in one task.
    places = materialize(samples.withColumn("place", F.row_number().over(Window.orderBy("sample_ord", "sample_id"))))
    n = places.count()
    header = places.agg(F.concat_ws(",", F.lit(GENE_HEADER), F.transform(
        F.sort_array(F.collect_list(F.struct("place", "sample_id"))), lambda s: csv_field(s["sample_id"]))).alias("line"))

    # Every cell brings the commas since the one before it. The grouping reuses the window's partitions.
    by_place = Window.partitionBy("gene").orderBy("place", "value")
    before = F.coalesce(F.lag("place").over(by_place), F.lit(0))
    pieces = (cells.join(broadcast_if_small(places.select("sample_id", "place"), bound=n), "sample_id")
              .select("gene", "place", "value", (F.col("place") - before).alias("gap")).where("gap > 0")
              .select("gene", "place", F.concat(F.repeat(F.lit(","), F.col("gap")), F.coalesce(
                  F.col("value").cast("string"), F.lit(""))).alias("piece")))
    lines = pieces.groupBy("gene").agg(
        F.array_join(F.transform(F.sort_array(F.collect_list(F.struct("place", "piece"))), lambda c: c["piece"]), "").alias("cells"),
        F.max("place").alias("last")).select(F.lit(1).alias("part"), "gene", F.concat(
            csv_field(F.col("gene")), "cells", F.repeat(F.lit(","), n - F.col("last"))).alias("line"))
    path = f"{out_dir.rstrip('/')}/{cohort}"
    # The lines are finished: a separator that they can't hold keeps the writer from quoting them.
    (header.select(F.lit(0).alias("part"), F.lit(None).cast("string").alias("gene"), "line").unionByName(lines)
     .repartition(1).sortWithinPartitions("part", "gene").select("line")
     .write.mode("overwrite").option("sep", "\u0001").option("quote", "").option("ignoreLeadingWhiteSpace", "false")
     .option("ignoreTrailingWhiteSpace", "false").csv(path))
    return path


def matrix_csv_summary(matrix: DataFrame) -> DataFrame:
    """Per cohort: data lines, sample columns and empty cells of its wide CSV."""
    per_cohort = matrix.groupBy("cohort").agg(
        F.count_distinct("gene").alias("n_genes"),
        F.count_distinct("sample_id").alias("n_samples"),
    )
    filled = (
        matrix.where(F.col("value").isNotNull()).select("cohort", "gene", "sample_id").distinct()
        .groupBy("cohort").agg(F.count(F.lit(1)).alias("_filled"))
    )
    return per_cohort.join(filled, "cohort", "left").select(
        "cohort", "n_genes", "n_samples",
        (F.col("n_genes") * F.col("n_samples") - F.coalesce("_filled", F.lit(0))).alias("n_empty"),
    )


def prediction_rows(scores: DataFrame) -> DataFrame:
    """(model, probabilities map): a sample scored more than once keeps its greatest probability."""
    best = scores.groupBy("model", "sample_id").agg(F.max("probability").alias("probability"))
    return best.groupBy("model").agg(
        F.map_from_entries(F.array_sort(F.collect_list(F.struct("sample_id", "probability"))))
        .alias("probabilities"))


def write_predictions_csv(predictions: DataFrame, out_dir: str, label: str = "probability") -> str:
    """One CSV per model: a header of sample ids and one row labelled ``label``."""
    keys = F.array_sort(F.map_keys("probabilities"))
    header = F.concat(F.lit("row,"), F.array_join(keys, ","))
    values = F.transform(keys, lambda k: F.coalesce(
        F.col("probabilities")[k].cast("string"), F.lit("")))
    line = F.concat(F.lit(f"{label},"), F.array_join(values, ","))
    lines = predictions.select(
        "model", F.explode(F.array(
            F.struct(F.lit(0).alias("kind"), header.alias("value")),
            F.struct(F.lit(1).alias("kind"), line.alias("value")))).alias("_l"))
    (
        lines.select("model", "_l.kind", "_l.value")
        .repartition("model").sortWithinPartitions("model", "kind")
        .drop("kind")
        .write.mode("overwrite").partitionBy("model").text(out_dir)
    )
    return out_dir


def run_columns(df: DataFrame, run_at: dt.datetime) -> DataFrame:
    """Add run_date and run_id (HH_mm_ss) of the run timestamp."""
    ts = F.lit(run_at).cast("timestamp")
    return df.withColumn("run_date", F.to_date(ts)).withColumn("run_id", F.date_format(ts, "HH_mm_ss"))


def write_run_partitioned(df: DataFrame, out_dir: str, run_at: dt.datetime,
                          fmt: str = "parquet") -> DataFrame:
    """Write ``df`` under run_date=/run_id= of ``run_at``, replacing only that run's partition."""
    stamped = run_columns(df, run_at)
    (
        stamped.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
        .partitionBy("run_date", "run_id").format(fmt).save(out_dir)
    )
    run = stamped.select("run_date", "run_id").first()
    spark = df.sparkSession
    return spark.read.format(fmt).load(out_dir).where(
        (F.col("run_date") == F.lit(run["run_date"])) & (F.col("run_id") == F.lit(run["run_id"])))


class VersionedTable:
    """A Parquet table kept as numbered, complete snapshots ``version=N``.

    A merge writes a new snapshot and never rewrites the files it reads, so
    a failure part-way leaves the previous snapshot intact; readers take the
    greatest complete version. Older snapshots stay as history.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    def _snapshots(self) -> dict[int, bool]:
        """Every snapshot folder by number, and whether its write was completed."""
        hadoop = self.spark._jvm.org.apache.hadoop.fs
        root = hadoop.Path(self.path)
        files = root.getFileSystem(self.spark._jsc.hadoopConfiguration())
        if not files.exists(root):
            return {}
        folders = [s.getPath() for s in files.listStatus(root) if s.getPath().getName().startswith("version=")]
        return {int(f.getName().split("=", 1)[1]): files.exists(hadoop.Path(f, "_SUCCESS")) for f in folders}

    def versions(self) -> list[int]:
        """Numbers of the complete snapshots."""
        return sorted(n for n, complete in self._snapshots().items() if complete)

    def read(self) -> DataFrame | None:
        versions = self.versions()
        if not versions:
            return None
        return self.spark.read.parquet(f"{self.path}/version={versions[-1]}")

    def write_next(self, df: DataFrame) -> DataFrame:
        nxt = max(self._snapshots(), default=0) + 1
        target = f"{self.path}/version={nxt}"
        df.write.mode("errorifexists").parquet(target)
        return self.spark.read.parquet(target)


def merge_latest(store: VersionedTable, deliveries: DataFrame, reduce) -> DataFrame:
    """Merge ``deliveries`` into ``store``: ``reduce`` keeps the latest row per key."""
    current = store.read()
    combined = deliveries if current is None else current.unionByName(deliveries)
    return store.write_next(reduce(combined))
