"""Folders of raw text files, read as tables of numbered lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlab.functions.columns import source_file_name
from cohortlab.functions.sizing import broadcast_if_small
from cohortlab.session import materialize


def read_lines(spark: SparkSession, folder: str) -> DataFrame:
    """(file_name, line_no, line) of every text file in ``folder``.

    Large files are read in pieces by several tasks. line_no grows along each
    file and starts at 1; where a file was cut, it jumps, since a piece counts
    on from its byte offset. A carriage return at the end of a line stays.
    """
    read = materialize(spark.read.option("lineSep", "\n").text(folder).select(
        source_file_name().alias("file_name"), F.col("_metadata.file_block_start").alias("offset"),
        F.monotonically_increasing_id().alias("id"), F.col("value").alias("line")))
    pieces = read.groupBy("file_name", "offset").agg(F.min("id").alias("first"))
    return read.join(broadcast_if_small(pieces), ["file_name", "offset"]).select(
        "file_name", (F.col("offset") + F.col("id") - F.col("first") + 1).alias("line_no"), "line")
