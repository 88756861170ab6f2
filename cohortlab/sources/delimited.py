"""Delimited text inputs: the probe annotation and annotated wide gene matrices."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlab.functions.columns import parse_double

GENE_HEADER = "Gene Symbol"


def read_annotation(spark: SparkSession, path: str) -> DataFrame:
    """Probe annotation TSV (whole-line '#' comments) as (probe_id, gene_symbols).

    Columns are found by header name, so extra columns are ignored; empty
    fields read as NULL. Quoting is off, as in the platform files.
    """
    raw = (
        spark.read.option("sep", "\t").option("header", "true").option("comment", "#")
        .option("quote", "\u0000").option("inferSchema", "false").csv(path)
    )
    return raw.select(F.col("ProbeName").alias("probe_id"),
                      F.col("GeneSymbols").alias("gene_symbols"))


def read_expression_csv(spark: SparkSession, path: str, cohort: str) -> DataFrame:
    """A wide comma-separated gene matrix as long rows of ``cohort``.

    The header is 'Gene Symbol' then sample ids; sample_ord is a sample's
    1-based position after the gene column. Every line gives rows, so a gene
    listed twice gives rows for both lines; fields that a line lacks are NULL
    and fields beyond the header are left out. Lines are split against the one
    stored header, so the plan is the same for any number of samples.
    """
    lines = spark.read.text(path).where("value <> ''")
    header = lines.where(F.col("value").rlike(f'^"?{GENE_HEADER}"?(,|$)')).first()
    if header is None:
        raise ValueError(f"no header that begins with '{GENE_HEADER}' in {path}")
    names = csv_fields(F.lit(header["value"]))
    cells = F.arrays_zip(F.slice(names, 2, F.size(names)).alias("sample_id"), F.slice("fields", 2, F.size(names) - 1).alias("text"))
    return (lines.where(F.col("value") != header["value"]).select(csv_fields(F.col("value")).alias("fields"))
            # The gene is read first, so that the rows of a line don't each carry the whole line.
            .select(F.nullif(F.get("fields", F.lit(0)), F.lit("")).alias("gene"), cells.alias("cells"))
            .select("gene", F.posexplode("cells").alias("place", "cell"))
            .select(F.lit(cohort).alias("cohort"), "gene", F.col("cell.sample_id").alias("sample_id"),
                    (F.col("place") + 1).cast("long").alias("sample_ord"), parse_double(F.col("cell.text")).alias("value")))


def csv_fields(line: Column) -> Column:
    """The fields of a comma-separated line; quotes inside quoted fields are doubled or follow a backslash."""
    quoted = F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(r',("(?:[^"\\]|\\.|"")*+"|[^,]*+)'), F.lit(1))
    plain = F.transform(quoted, lambda f: F.when(f.startswith('"'), F.regexp_replace(
        F.regexp_replace(f, '^"|"$', ""), r'\\(.)|"(")', "$1$2")).otherwise(f))
    return F.when(F.contains(line, F.lit('"')), plain).otherwise(F.split(line, ","))


def csv_field(value: Column) -> Column:
    """``value`` as one field of a comma-separated line, quoted where it has to be."""
    text = F.coalesce(value.cast("string"), F.lit(""))
    return F.when(text.rlike(r'[",\\\r\n]'), F.concat(F.lit('"'), F.regexp_replace(text, r'(["\\])', r"\\$1"), F.lit('"'))).otherwise(text)
