"""Documents to training tokens: clean, deduplicate, decontaminate, pseudonymise, encode.

Each stage takes what the one before it kept. ``run`` writes every stage as a
table in the shared checkpoint folder, so a lost executor or a later failure
never repeats the stages that are done.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlab.llm.bpe import encode_texts
from cohortlab.llm.decontaminate import drop_leaks
from cohortlab.llm.jobs import surrogate_key, tokenizer_file
from cohortlab.llm.ngram_join import drop_copies
from cohortlab.llm.pii import replace_personal_data
from cohortlab.llm.quality import keep_clean
from cohortlab.session import data_path, materialize


def _measured(docs: DataFrame) -> DataFrame:
    """``n_chars`` follows the changed text."""
    return docs.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType))


def clean(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop poor documents, and page furniture from the others."""
    return _measured(keep_clean(docs))


def deduplicate(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return drop_copies(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold a benchmark item."""
    return drop_leaks(docs, spark.read.parquet(data_path(folder, "benchmark")))


def pseudonymise(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace personal data and secrets by surrogates."""
    return _measured(replace_personal_data(docs, surrogate_key(spark)))


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of each document, and the text that they decode to."""
    return encode_texts(docs, tokenizer_file("byte_bpe_50k.tiktoken")).select(
        "doc_id", "n_tokens", "ids", F.col("decoded").cast("string").alias("text"))


STAGES = [
    ("quality rules", clean),
    ("n-gram Jaccard join", deduplicate),
    ("benchmark decontamination", decontaminate),
    ("personal data", pseudonymise),
    ("byte-level BPE", encode),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents of a corpus folder."""
    docs = spark.read.parquet(data_path(folder, "documents"))
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, folder))
    return docs
