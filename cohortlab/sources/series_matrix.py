"""Series-matrix text: a '!' preamble, a quoted header and one tab-separated row per probe."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlab.functions.columns import parse_double
from cohortlab.functions.sizing import broadcast_if_small

HEADER_PREFIX = '"ID_REF"'
TABLE_BEGIN = "!series_matrix_table_begin"
TABLE_END = "!series_matrix_table_end"


def _unquote(col):
    return F.regexp_replace(F.regexp_replace(col, "\r$", ""), '^"|"$', "")


def _no_cr(col):
    return F.regexp_replace(col, "\r$", "")


def file_layout(lines: DataFrame) -> DataFrame:
    """Per file: line numbers of the table markers and of the header."""
    line = _no_cr(F.col("line"))
    return lines.groupBy("file_name").agg(
        F.min(F.when(F.col("line").startswith(HEADER_PREFIX), F.col("line_no"))).alias("header_no"),
        F.min(F.when(line == TABLE_BEGIN, F.col("line_no"))).alias("begin_no"),
        F.min(F.when(line == TABLE_END, F.col("line_no"))).alias("end_no"),
    )


def _headers(lines: DataFrame, layout: DataFrame) -> DataFrame:
    """(file_name, header_no, end_no, sample_ids) for files with a header."""
    header = lines.join(layout, "file_name").where(F.col("line_no") == F.col("header_no"))
    fields = F.split(_no_cr(F.col("line")), "\t", -1)
    return header.select(
        "file_name", "header_no", "end_no",
        F.transform(F.slice(fields, 2, 1 << 30), _unquote).alias("sample_ids"),
    )


def matrix_inventory(lines: DataFrame) -> DataFrame:
    """Per file: data rows, header columns and preamble lines."""
    layout = file_layout(lines)
    headers = _headers(lines, layout)
    in_table = (F.col("line_no") > F.col("header_no")) & (
        F.col("end_no").isNull() | (F.col("line_no") < F.col("end_no")))
    counts = lines.join(broadcast_if_small(layout), "file_name").groupBy("file_name").agg(
        F.count_if(in_table).alias("n_rows"),
        F.count_if(F.col("line_no") < F.col("begin_no")).alias("n_preamble"),
    )
    return counts.join(broadcast_if_small(headers), "file_name", "left").select(
        "file_name", "n_rows",
        (F.size("sample_ids") + F.lit(1)).cast("long").alias("n_columns"),
        "n_preamble",
    )


def scan_series_matrix(lines: DataFrame) -> DataFrame:
    """Long rows (source_file, probe_id, sample_id, sample_ord, value) of every data line.

    Header facts (a few fields per file) are joined to the data lines by
    broadcast; each line's fields are split once and exploded against the
    header's sample ids, so files of any size spread over all tasks.
    """
    layout = file_layout(lines)
    headers = broadcast_if_small(_headers(lines, layout))
    data = lines.join(headers, "file_name").where(
        (F.col("line_no") > F.col("header_no"))
        & (F.col("end_no").isNull() | (F.col("line_no") < F.col("end_no"))))
    fields = F.split(F.col("line"), "\t", -1)
    rows = data.select(
        "file_name", F.substring_index("line", "\t", 1).alias("_id"),
        F.posexplode(F.arrays_zip(F.col("sample_ids").alias("s"), F.slice(fields, 2, 1 << 30).alias("v"))).alias("_pos", "_cell"),
    ).where(F.col("_cell.s").isNotNull())
    return rows.select(
        F.col("file_name").alias("source_file"),
        _unquote(F.col("_id")).alias("probe_id"),
        F.col("_cell.s").alias("sample_id"),
        (F.col("_pos") + F.lit(1)).cast("long").alias("sample_ord"),
        parse_double(F.col("_cell.v")).alias("value"),
    )

