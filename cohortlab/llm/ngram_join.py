"""Exact similarity join of documents on their word n-grams, up to connected groups.

Two documents are linked when the Jaccard similarity of their sets of
five-word shingles is at least 0.75. Documents with equal sets form one class,
for which one of them stands in: copies are neither counted nor compared again.
A pair of linked classes must share one of the rarest quarter of each set's
shingles (prefix filter). A shingle that occurs once can't be shared, so a class
with enough of those is done: only texts that are mostly found elsewhere go on.
Classes that hang together through such shingles form a candidate group, cut
into tiles of neighbouring set sizes. Inside a tile, hashed bitmap signatures
bound the overlap of a pair from above by a bit count; pairs that pass are
compared by exact intersection of their sorted shingle arrays, and pairs that
are already connected are skipped.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortlab.llm import frequency, key_filter, workers
from cohortlab.llm.arrays import LOWER, mix, shingles, text_slices, word_hashes, words
from cohortlab.llm.graph import connected_components
from cohortlab.session import materialize, ship_library

SHINGLE_WORDS = 5
# A size band of a tile holds about this many classes and shingles; larger ones are cut into pairs of blocks.
TILE_CLASSES, TILE_SHINGLES = 4096, 1 << 21


def _document_sets(column: pa.Array):
    """(row, sorted distinct shingles, fingerprint) of every text."""
    for first, offsets, data in text_slices(column):
        data = LOWER[data]
        starts, ends, word_offsets = words(offsets, data)
        hashes, at = shingles(word_hashes(data, starts, ends), word_offsets, SHINGLE_WORDS)
        for i in range(len(offsets) - 1):
            found = np.sort(hashes[at[i]:at[i + 1]])
            if len(found) > 1:
                found = found[np.concatenate([[True], found[1:] != found[:-1]])]
            yield first + i, found, int(mix(found * np.uint64(3)).sum(dtype=np.uint64).view(np.int64))


def _new_sets(batch: pa.RecordBatch):
    """The distinct non-empty sets of a batch."""
    seen = set()
    for _, found, print_ in _document_sets(batch.column(0)):
        if len(found) and print_ not in seen:
            seen.add(print_)
            yield found, print_


def _standing_in(batch: pa.RecordBatch, chosen: np.ndarray) -> pa.RecordBatch:
    """The rows (text, id) whose id is among the ``chosen``; a few others pass by chance."""
    return batch.filter(pa.array(key_filter.passes(chosen, batch.column(1).to_numpy())))


def _prefixes(batches, cells: np.ndarray):
    """Rows (key, class) for the shuffle, and links (leader, class) already found in the batch."""
    for batch in batches:
        keys, owners = [], []
        for found, print_ in _new_sets(batch):
            length = len(found) - (3 * len(found) + 3) // 4 + 1
            level = frequency.levels(cells, found)
            once = np.count_nonzero(level == 0)
            if once < length:
                prefix = found[np.argsort(level, kind="stable")[once:length]]
                keys.append(prefix)
                owners.append(np.full(len(prefix), print_))
        if not keys:
            continue
        keys, owners = np.concatenate(keys), np.concatenate(owners)
        order = np.argsort(keys, kind="stable")
        keys, owners = keys[order], owners[order]
        new = np.concatenate([[True], keys[1:] != keys[:-1]])
        first = np.flatnonzero(new)
        leader = np.minimum.reduceat(owners, first)
        of = leader[np.cumsum(new) - 1]
        links = np.unique(np.stack([of, owners], 1)[of != owners], axis=0)
        yield pa.RecordBatch.from_pydict({
            "key": np.concatenate([keys[first].view(np.int64), links[:, 0]]),
            "class": np.concatenate([leader, links[:, 1]]),
            "link": np.repeat([False, True], [len(first), len(links)])})


def _signature(found: np.ndarray) -> bytes:
    """A hashed bitmap with at least two bits for each shingle."""
    flags = np.zeros(max(512, 1 << (2 * len(found)).bit_length()), bool)
    flags[(found & np.uint64(len(flags) - 1)).astype(np.int64)] = True
    return np.packbits(flags, bitorder="little").tobytes()


def possible_pairs(sizes: np.ndarray, signatures: list[bytes], side: np.ndarray | None):
    """(i, all j < i that may be similar to i), for sets in order of size.

    Two sets differ in at least as many shingles as their bitmaps differ in
    bits, which bounds their overlap from above. Bitmaps are folded to the
    narrowest one. With ``side``, only sets of different sides are paired.
    """
    width = min(map(len, signatures))
    bitmaps = np.stack([np.bitwise_or.reduce(np.frombuffer(s, np.uint8).reshape(-1, width)) for s in signatures]).view(np.uint64)
    for i in range(1, len(sizes)):
        low = int(np.searchsorted(4 * sizes[:i], 3 * sizes[i]))
        differing = np.bitwise_count(bitmaps[low:i] ^ bitmaps[i]).sum(1, dtype=np.int64)
        overlap = (sizes[low:i] + sizes[i] - differing) // 2
        near = low + np.flatnonzero(7 * overlap >= 3 * (sizes[low:i] + sizes[i]))
        yield i, near if side is None else near[side[near] != side[i]]


def _links(table):
    """(class, smallest class) of the classes of a tile that similar ones connect, directly or by others."""
    table = table.combine_chunks()
    _, first = np.unique(table.column("class").to_numpy(), return_index=True)
    first = first[np.argsort(table.column("n").to_numpy()[first], kind="stable")]
    sizes, classes, side = (table.column(c).to_numpy()[first] for c in ("n", "class", "side"))
    sets, side = [np.frombuffer(table.column("shingles")[i].as_buffer(), np.uint64) for i in first.tolist()], side if side.any() else None
    group = np.arange(len(sets))
    for i, near in possible_pairs(sizes, [_signature(x) for x in sets], side):
        while len(near := near[group[near] != group[i]]):
            j, near = int(near[-1]), near[:-1]
            place = np.searchsorted(sets[i], sets[j])
            shared = int((sets[i][np.minimum(place, sizes[i] - 1)] == sets[j]).sum())
            if 7 * shared >= 3 * (sizes[i] + sizes[j]):
                group[group == group[j]] = group[i]
    least = np.full(len(sets), np.iinfo(np.int64).max)
    np.minimum.at(least, group, classes)
    linked = least[group] != classes
    return pa.table({"a": classes[linked], "b": least[group][linked]})


def similar_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                   tile_classes: int = TILE_CLASSES) -> DataFrame:
    """Per document: its id, ``n_shingles`` and ``component_id``, the smallest id linked to it.

    A document without words has no shingles and is linked with nothing. Rows
    without an id are left out, as nothing can name them. Repeated rows are
    ordinary copies. Other columns of ``docs`` are not read.
    """
    spark = docs.sparkSession
    ship_library(spark)
    texts = docs.where(F.col(id_col).isNotNull()).select(
        F.col(text_col).cast("string").alias("text"), F.col(id_col).cast("long").alias("id"))

    def measure(batches):
        workers.clear()
        for batch in batches:
            rows = [(len(found), print_) for _, found, print_ in _document_sets(batch.column(0))]
            yield pa.RecordBatch.from_pydict({"id": batch.column(1), "n": pa.array([r[0] for r in rows], pa.int64()),
                                              "class": pa.array([r[1] for r in rows], pa.int64())})

    members = materialize(texts.mapInArrow(measure, "id long, n long, class long"))
    classes = materialize(members.where("n > 0").groupBy("class").agg(F.first("n").alias("n"), F.min("id").alias("id")))
    total = classes.agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]
    first_ids = key_filter.build(classes, "id")
    cells = frequency.count(texts, lambda batch: (found for found, _ in _new_sets(_standing_in(batch, first_ids.value))), total)
    rows = texts.mapInArrow(lambda batches: _prefixes((_standing_in(b, first_ids.value) for b in batches), cells.value),
                            "key long, class long, link boolean")
    # Links found in a batch keep their leader; each is a window of its own.
    leader = F.min("class").over(Window.partitionBy("key", F.when(F.col("link"), F.col("class"))))
    candidates = rows.select("class", F.when(F.col("link"), F.col("key")).otherwise(leader).alias("leader")).where("class <> leader")
    groups = connected_components(candidates.select(F.col("leader").alias("a"), F.col("class").alias("b")))

    band = F.floor(F.log(F.col("n").cast("double")) / F.log(F.lit(4 / 3)) + 1e-9).cast("int")
    placed = materialize(classes.join(groups.withColumnRenamed("node", "class"), "class").withColumn("band", band))
    largest = (placed.groupBy("component", "band").agg(F.greatest(F.count("*") / tile_classes, F.sum("n") / TILE_SHINGLES).alias("load"))
               .groupBy("component").agg(F.ceil(F.max("load")).cast("int").alias("blocks")))
    placed = placed.join(largest, "component").withColumn("block", F.pmod(F.xxhash64("class"), F.col("blocks")).cast("int"))
    # Similar sets are at most one size band apart: tile t holds the bands t and t + 1. The tile of a large group is cut
    # into pairs of blocks (r <= c), in which sets of different blocks have different sides.
    pairs = F.explode(F.expr(
        "flatten(transform(array(band, band - 1), t -> transform(sequence(0, blocks - 1), o -> "
        "struct(t as tile, least(block, o) as r, greatest(block, o) as c, "
        "if(block = o, 0, if(block < o, 1, 2)) as side))))"))
    tiles = placed.select("component", pairs.alias("t"), "class", "n").select("component", "t.*", "class", "n")
    wanted = key_filter.build(placed, "id")

    def arrays(batches):
        for batch in batches:
            kept = [(print_, found.tobytes()) for found, print_ in _new_sets(_standing_in(batch, wanted.value))]
            yield pa.RecordBatch.from_pydict({"class": pa.array([k[0] for k in kept], pa.int64()),
                                              "shingles": pa.array([k[1] for k in kept], pa.binary())})

    links = materialize(texts.mapInArrow(arrays, "class long, shingles binary").join(tiles, "class")
                        .groupBy("component", "tile", "r", "c").applyInArrow(_links, "a long, b long"))
    linked = connected_components(links)
    named = members.join(linked, members["class"] == linked["node"], "left").select(
        F.col("id"), "n", F.when(F.col("n") == 0, F.struct(F.lit(1).alias("k"), F.col("id").alias("v")))
        .otherwise(F.struct(F.lit(0).alias("k"), F.coalesce("component", "class").alias("v"))).alias("group"))
    first = named.groupBy("group").agg(F.min("id").alias("component_id"))
    return named.join(first, "group").select(F.col("id").alias(id_col), F.col("n").alias("n_shingles"), "component_id")


def drop_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One document of each group of similar ones: that with the smallest id, documents without an id last.

    Rows that agree in id and text are copies too and leave one row. Documents
    without words are copies of nothing else. Columns stay as they are.
    """
    key = "key of id and text"
    keyed = docs.withColumn(key, F.xxhash64(id_col, text_col))
    rows = keyed.groupBy(F.col(key).alias("key")).agg(F.first(id_col).alias("id"), F.count("*").alias("n"))
    groups = similar_groups(keyed, key, text_col).select(F.col(key).alias("key"), "component_id").distinct()
    members = materialize(rows.join(groups, "key"))
    first = members.groupBy("component_id").agg(F.min(F.struct(F.col("id").isNull().alias("none"), "id", "key")).alias("first"))
    others = members.join(first, "component_id").where(F.col("key") != F.col("first.key")).select(F.col("key").alias(key))
    kept = keyed.join(others, key, "left_anti")
    again = materialize(members.where("n > 1").select(F.col("key").alias(key)))
    if not again.isEmpty():
        kept = kept.join(again, key, "left_anti").unionByName(kept.join(again, key, "left_semi").dropDuplicates([key]))
    return kept.select(*docs.columns)
