"""SOFT sample records: '^SAMPLE' blocks of '!Key = value' lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortlab.functions.sizing import broadcast_if_small

SAMPLE_PREFIX = "^SAMPLE"
ACCESSION_PATTERN = r"!Sample_geo_accession = (GSM[0-9]+)"
BLOOD_TERM = "blood -"


def carry_forward_start(lines: DataFrame, is_start, group: str = "file_name",
                        order: str = "line_no", bucket_width: int = 65_536) -> DataFrame:
    """Add ``block_start``: the ``order`` value of the latest start line at or before each line.

    Lines are cut into ranges of ``bucket_width`` line numbers. The last start
    of every range is a small table whose running maximum carries a block
    into the next ranges; the running maximum inside a range is a window over
    at most ``bucket_width`` rows, so one huge file still spreads over tasks.
    """
    tagged = lines.withColumn("_start", F.when(is_start, F.col(order))).withColumn(
        "_bucket", F.floor(F.col(order) / F.lit(bucket_width)))
    last = tagged.groupBy(group, "_bucket").agg(F.max("_start").alias("_last"))
    before = Window.partitionBy(group).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    carry = last.withColumn("_carry", F.max("_last").over(before)).drop("_last")
    inside = Window.partitionBy(group, "_bucket").orderBy(order).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    return (
        tagged.join(broadcast_if_small(carry), [group, "_bucket"], "left")
        .withColumn("block_start", F.coalesce(F.max("_start").over(inside), F.col("_carry")))
        .drop("_start", "_bucket", "_carry")
    )


def scan_soft_samples(lines: DataFrame) -> DataFrame:
    """(file_name, sample_id, block): one row per distinct sample block with an accession."""
    marked = carry_forward_start(lines, F.col("line").startswith(SAMPLE_PREFIX))
    blocks = (
        marked.where(F.col("block_start").isNotNull())
        .groupBy("file_name", "block_start")
        .agg(F.array_sort(F.collect_list(F.struct("line_no", "line"))).alias("_lines"))
        .select("file_name", F.array_join(F.transform("_lines", lambda x: x["line"]), "\n").alias("block"))
    )
    accession = F.regexp_extract(F.col("block"), ACCESSION_PATTERN, 1)
    return (
        blocks.withColumn("sample_id", F.when(accession != "", accession))
        .where(F.col("sample_id").isNotNull())
        .select("file_name", "sample_id", "block")
        .distinct()
    )


def tissue_samples(blocks: DataFrame, term: str = BLOOD_TERM) -> DataFrame:
    """Distinct samples whose lower-cased block contains ``term`` as is."""
    return blocks.where(F.lower(F.col("block")).contains(term)).select("sample_id").distinct()
