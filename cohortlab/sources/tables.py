"""Readers for the Parquet tables of a study folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cohortlab.session import data_path

TABLES = (
    "probe_values",
    "series_lines",
    "soft_lines",
    "probe_annotation",
    "ensembl_map",
    "gmt_lines",
    "file_arrivals",
)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one table of the study folder ``data_dir`` (``<name>.parquet``)."""
    return spark.read.parquet(data_path(data_dir, name))


def probe_values(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "probe_values")


def probe_annotation(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "probe_annotation")


def ensembl_map(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "ensembl_map")


def series_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "series_lines")


def soft_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "soft_lines")


def gmt_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "gmt_lines")


def file_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "file_arrivals")
