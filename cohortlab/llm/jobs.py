"""Jobs of (spark, corpus folder) that apply each operator to its whole table."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlab.llm.alignment import align_tokens
from cohortlab.llm.bpe import encode_texts
from cohortlab.llm.byte_repeats import remove_repeated_bytes
from cohortlab.llm.decontaminate import find_leaks
from cohortlab.llm.html_text import extract_text
from cohortlab.llm.language import identify
from cohortlab.llm.mixing import mix_sources
from cohortlab.llm.ngram_join import similar_groups
from cohortlab.llm.pii import replace_personal_data
from cohortlab.llm.quality import clean_lines
from cohortlab.llm.token_counts import count_tokens
from cohortlab.llm.whitening import whitened_components
from cohortlab.llm.word_repeats import remove_repeated_passages
from cohortlab.session import data_path

# Context length of the models that the token counts are meant for.
CONTEXT_TOKENS = 2048


def tokenizer_file(name: str) -> str:
    """A vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def surrogate_key(spark: SparkSession) -> str:
    """The secret behind the surrogates; set spark.cohortlab.surrogateKey to one of your own."""
    return spark.conf.get("spark.cohortlab.surrogateKey", "cohortlab")


def _documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(data_path(folder, "documents"))


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near-duplicates that each document belongs to."""
    return similar_groups(_documents(spark, folder))


def personal_data_replaced(spark: SparkSession, folder: str) -> DataFrame:
    """All documents with surrogates for personal data and secrets."""
    return replace_personal_data(_documents(spark, folder), surrogate_key(spark), count_col="n_replaced")


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold a benchmark item, with the item and its place."""
    return find_leaks(_documents(spark, folder), spark.read.parquet(data_path(folder, "benchmark")))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and verdict of line-first cleaning for every document."""
    return clean_lines(_documents(spark, folder)).drop("clean_text")


def repeated_bytes(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document without byte strings that occur earlier."""
    return remove_repeated_bytes(_documents(spark, folder)).select(
        "doc_id", "n_bytes", (F.col("n_bytes") - F.octet_length("kept")).alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))


def encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Byte-level BPE ids of each document and what they decode to, as digests."""
    return encode_texts(_documents(spark, folder), tokenizer_file("byte_bpe_50k.tiktoken")).select(
        "doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Token count of each document and whether it exceeds the context."""
    return count_tokens(_documents(spark, folder), tokenizer_file("word_bpe_49k.json")).withColumn(
        "over_limit", F.col("n_tokens") > CONTEXT_TOKENS)


def page_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every web page, learned from the labelled documents."""
    return identify(spark.read.parquet(data_path(folder, "pages")), _documents(spark, folder))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document without word passages of documents before it."""
    removed = F.aggregate("removed", F.lit(0).cast("long"), lambda total, s: total + s["end"] - s["start"])
    return remove_repeated_passages(_documents(spark, folder)).select(
        "doc_id", "n_words", removed.alias("n_removed"), F.sha2("kept", 256).alias("kept_sha256"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Visible text of every web page."""
    return extract_text(spark.read.parquet(data_path(folder, "pages")))


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Eight whitened components of every embedding; a squared deviation too large for a long is NULL."""
    return whitened_components(spark.read.parquet(data_path(folder, "embeddings"))).withColumn(
        "deviation", F.expr("try_cast(deviation as bigint)"))


def mixed_sources(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document a mix of the sources takes."""
    return mix_sources(_documents(spark, folder))


def aligned_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """How the tokens of a byte-level and a sentence-piece vocabulary match in each document."""
    return align_tokens(_documents(spark, folder), tokenizer_file("byte_bpe_50k.tiktoken"), tokenizer_file("piece_bpe_32k.model"))
