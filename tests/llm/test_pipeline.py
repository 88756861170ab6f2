import hashlib
import os

import corpus_pipeline
from cohortlab.session import materialize


def test_stages_take_effect(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    docs = spark.read.parquet(os.path.join(folder, "documents.parquet"))
    columns, left = docs.columns, docs.count()
    for name, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, folder)
        if stage is not corpus_pipeline.encode:
            assert docs.columns == columns
            docs = spark.createDataFrame(docs.collect(), docs.schema)
        assert 0 < docs.count() <= left
        left = docs.count()
    assert docs.count() == left
    assert all(r.n_tokens * 4 == len(r.ids) for r in docs.collect())


def test_odd_rows_pass_every_stage(spark, data_root):
    """Made-up rows: nulls in any column, repeated rows, a very long text."""
    folder = os.path.join(data_root, "sf0.001")
    prose = "The river rose in the night, and by morning the lower fields were under water."
    rows = [(None, prose, None, None, None), (1, None, "en", "s", 0), (2, "", "en", "s", 0), (3, prose * 2000, "en", "s", 1),
            (4, prose, "en", "s", 5), (4, prose, "en", "s", 5), (5, prose + " Yes.", None, "s", 5)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    for _, stage in corpus_pipeline.STAGES:
        docs = materialize(stage(spark, docs, folder))
    digest = hashlib.sha256(prose.encode()).hexdigest()
    got = sorted((r.doc_id or 0, hashlib.sha256(r.text.encode()).hexdigest()) for r in docs.collect())
    assert got == [(4, digest)]
