"""Removal of repeated word passages by prefix-partitioned suffix trees.

Suffixes are split by a prefix of their words (``repeats``). Each part is a
subtree of the corpus's suffix tree: it is grown level by level, every node
splitting its suffixes by the words that follow, so parts that hold many
suffixes are told apart by longer prefixes and a suffix that stands alone is
dropped at once. The nodes that remain at the passage length are the deep
internal nodes: passages that occur more than once.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from cohortlab.llm.arrays import mix
from cohortlab.llm.repeats import Symbols, merge, repeated_spans, with_spans

PASSAGE_WORDS = 50
ANCHOR_WORDS = 8
LEVELS = (2, 6, 14, 30, 50)


def deep_nodes(symbols: Symbols, starts: np.ndarray, bucket: np.ndarray) -> np.ndarray:
    """A label per suffix; equal labels begin with the same ``PASSAGE_WORDS`` words."""
    label = -1 - np.arange(len(starts))
    live, node, depth = np.arange(len(starts)), bucket, 0
    for level in LEVELS:
        branch = mix(symbols.hashes(starts[live] + depth, level - depth)) ^ mix(node.astype(np.uint64))
        _, child, leaves = np.unique(branch, return_inverse=True, return_counts=True)
        inner = leaves[child] > 1
        live, node, depth = live[inner], child[inner], level
    label[live] = node
    return label


def remove_repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, n_words, removed word spans, kept words joined by one space) of every document.

    A word goes when a run of 50 words over it also starts in a document with a
    smaller id. A null text has no words; a row without an id is never compared
    and stays whole; rows that repeat an id are judged as copies of one
    document. Other columns are not read.
    """
    spans = repeated_spans(docs, id_col, text_col, PASSAGE_WORDS, ANCHOR_WORDS, True, deep_nodes)

    def cut(batches):
        for batch in batches:
            sizes, runs, kept = [], [], []
            for text, found in zip(batch.column("text"), batch.column("spans").to_pylist()):
                text = text.as_buffer().to_pybytes().split() if text.is_valid else []
                found = merge(found, len(text))
                edges = [0, *(x for run in found for x in run), len(text)]
                sizes.append(len(text))
                runs.append([{"start": s, "end": e} for s, e in found])
                kept.append(b" ".join(w for s, e in zip(edges[::2], edges[1::2]) for w in text[s:e]))
            yield pa.RecordBatch.from_pydict({
                id_col: batch.column("id"), "n_words": pa.array(sizes, pa.int64()),
                "removed": pa.array(runs, pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))),
                "kept": pa.array(kept, pa.binary()).cast(pa.string())})

    return with_spans(docs, spans, id_col, text_col).mapInArrow(
        cut, f"`{id_col}` long, n_words long, removed array<struct<start:long,end:long>>, kept string")
