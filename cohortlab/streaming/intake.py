"""Incremental intake of series-matrix files, loading each delivered file once.

Two entry points share the parser in ``cohortlab.sources.series_matrix``:

* ``ingest_arrivals`` works from an arrival log and a table of file lines.
  A ledger of (file_name, checksum) pairs already loaded decides what to
  load. Files are loaded in groups: a group's rows are written partitioned by
  source file with dynamic partition overwrite, then its ledger entries. A
  stopped run therefore repeats only the group it was at, whose partitions it
  overwrites, so a restart never duplicates or loses a file.
* ``stream_landing_files`` reads a landing folder with Structured Streaming
  (``Trigger.AvailableNow``): the stream checkpoint records which files were
  processed, so every new file is parsed exactly once and a stopped run
  resumes where it left off.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from cohortlab.functions.columns import source_file_name
from cohortlab.session import materialize, scratch_path
from cohortlab.sources.series_matrix import scan_series_matrix

LEDGER_SCHEMA = "file_name string, checksum string, loaded_at timestamp"
GROUP_FILES = 500


def plan_arrivals(arrivals: DataFrame, loaded: DataFrame) -> DataFrame:
    """(arrival_id, file_name, series_id, arrived_at, action, latest) for series-matrix arrivals.

    'load' when the arrival's (file_name, checksum) is neither loaded nor
    carried by an earlier arrival (by arrived_at, then arrival_id); 'skip'
    otherwise. ``latest`` marks the last arrival of each file name.
    """
    sm = arrivals.where(F.col("kind") == "series_matrix")
    first = Window.partitionBy("file_name", "checksum").orderBy("arrived_at", "arrival_id")
    last = Window.partitionBy("file_name").orderBy(F.col("arrived_at").desc(), F.col("arrival_id").desc())
    done = loaded.select("file_name", "checksum").distinct().withColumn("_done", F.lit(True))
    ranked = (
        sm.withColumn("_first", F.row_number().over(first) == 1)
        .withColumn("latest", F.row_number().over(last) == 1)
        .join(done, ["file_name", "checksum"], "left")
    )
    action = F.when(F.col("_first") & F.col("_done").isNull(), F.lit("load")).otherwise(F.lit("skip"))
    return ranked.select("arrival_id", "file_name", "series_id", "arrived_at", action.alias("action"),
                         "latest", "checksum")


def read_ledger(spark: SparkSession, store_dir: str) -> DataFrame:
    try:
        return spark.read.parquet(f"{store_dir.rstrip('/')}/ledger")
    except AnalysisException:
        return spark.createDataFrame([], LEDGER_SCHEMA)


def ingest_arrivals(spark: SparkSession, arrivals: DataFrame, lines: DataFrame, store_dir: str,
                    group_files: int = GROUP_FILES) -> DataFrame:
    """Load new series-matrix files into ``store_dir``/rows and record them in the ledger.

    About ``group_files`` files are committed at a time. The returned actions
    are those decided before the load. A file whose text has not arrived is
    reported as 'load' but not recorded, so it stays open.
    """
    store = store_dir.rstrip("/")
    plan = materialize(plan_arrivals(arrivals, read_ledger(spark, store)))
    to_load = plan.where(F.col("action") == "load").select("file_name", "checksum")
    groups = -(-to_load.count() // group_files)
    if groups:
        # The text is read and dealt to groups once, so each group then reads only its own lines.
        group = F.pmod(F.xxhash64("file_name"), F.lit(groups)).cast("int")
        staged = scratch_path(spark, "landed")
        lines.join(to_load, "file_name", "left_semi").withColumn("_group", group).write.partitionBy("_group").parquet(staged)
        landed = spark.read.parquet(staged)
        for number in [r["_group"] for r in landed.select("_group").distinct().orderBy("_group").collect()]:
            part = landed.where(F.col("_group") == number).drop("_group")
            (
                scan_series_matrix(part).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
                .partitionBy("source_file").parquet(f"{store}/rows")
            )
            arrived = to_load.join(part, "file_name", "left_semi")
            arrived.withColumn("loaded_at", F.current_timestamp()).write.mode("append").parquet(f"{store}/ledger")
    return plan.drop("checksum")


def landing_lines(spark: SparkSession, landing_dir: str, pattern: str = "*series_matrix.txt*") -> DataFrame:
    """A streaming DataFrame of (file_name, line_no, line) for files appearing in ``landing_dir``.

    Each file is read whole (plain or gzip), so line numbers are exact.
    """
    files = (
        spark.readStream.format("text").option("wholetext", "true").option("pathGlobFilter", pattern)
        .load(landing_dir)
    )
    return files.select(
        source_file_name().alias("file_name"),
        F.posexplode(F.split(F.col("value"), "\n")).alias("_pos", "line"),
    ).select("file_name", (F.col("_pos") + 1).cast("long").alias("line_no"), "line")


def stream_landing_files(spark: SparkSession, landing_dir: str, store_dir: str, checkpoint: str):
    """Parse every new landing file once into long rows partitioned by source file; returns the query."""
    store = store_dir.rstrip("/")

    def write(batch: DataFrame, _batch_id: int) -> None:
        (
            scan_series_matrix(batch).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
            .partitionBy("source_file").parquet(f"{store}/rows")
        )

    return (
        landing_lines(spark, landing_dir).writeStream.foreachBatch(write)
        .option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    )
