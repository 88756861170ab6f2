import os

import pytest
from pyspark.sql import functions as F

from cohortlab.llm.language import fit, identify


def test_held_out_accuracy(spark, data_root):
    """Pages made of documents that the classifier has not seen, with a declaration that is wrong on every fifth."""
    docs = spark.read.parquet(os.path.join(data_root, "sf0.01", "documents.parquet"))
    held_out = F.col("doc_id") % 3 == 0
    declared = F.when(F.col("doc_id") % 5 == 0, "en").otherwise(F.col("lang"))
    pages = docs.where(held_out & (F.char_length("text") > 80)).select(
        F.col("doc_id").alias("page_id"), F.col("lang").alias("truth"),
        F.concat(F.lit("http://www."), "lang", F.lit(".example.com/x")).alias("url"),
        F.concat(F.lit('<html lang="'), declared, F.lit('"><p>'), F.substring("text", 1, 300)).alias("html"))
    found = identify(pages, docs.where(~held_out)).join(pages, "page_id")
    right = found.agg(F.avg((F.col("lang") == F.col("truth")).cast("int"))).first()[0]
    assert right > 0.97


def test_evidence_beyond_the_text(spark):
    """Made-up pages: those without text follow their declaration or their host."""
    labelled = spark.createDataFrame([("the house and the garden", "en"), ("das haus und der garten", "de"), (None, "de"), ("x", None)],
                                     "text string, lang string")
    german, english = "das haus und der garten " * 3, "the house and the garden " * 3
    pages = [(i, "http://a.example.de/", f"<html lang='de'>{german}", "s") for i in range(20)]
    pages += [(i, "http://b.example.uk/", f"<html lang=en-GB>{english}", "s") for i in range(20, 60)]
    pages += [(100, "http://a.example.de/1", "", "s"), (101, None, "<html lang=de>", "s"), (102, None, None, None), (102, None, None, None),
              (None, "nonsense", english, "s")]
    got = identify(spark.createDataFrame(pages, "page_id long, url string, html string, suffix string"), labelled).collect()
    lang = {r.page_id: r.lang for r in got}
    assert len(got) == len(pages)
    assert [lang[i] for i in (0, 30, 100, 101, 102, None)] == ["de", "en", "de", "de", "en", "en"]
    assert all(0 < r.probability <= 1 for r in got)


def test_no_labels(spark):
    with pytest.raises(ValueError):
        identify(spark.createDataFrame([], "page_id long, url string, html string"), spark.createDataFrame([], "text string, lang string"))


def test_copies_and_row_order_teach_nothing(spark):
    texts = [("the house and the garden", "en"), ("das haus", "de"), ("der garten", "de"), ("", "fr")]
    once, often = (spark.createDataFrame(rows, "text string, lang string") for rows in (texts, texts[::-1] + texts[1:2] * 50))
    (names, table), (again, same) = fit(once), fit(often)
    assert names == again == ["de", "en", "fr"] and (table == same).all()
