"""Mixes a corpus to target weights by pivotal dependent rounding.

Each source has a target number of words, so each of its documents has the same
fractional number of copies. Two documents at a time pass words between their
fractions until one fraction becomes whole: the expected copies of each stay as
they were, and the words taken from the source don't change at all. A cell of
documents leaves one open fraction. The open ones of many cells meet in the next
level of a reduction tree, until one document a source is left, which chance
rounds, so the source misses its target by less than that document.

Long documents would stay open to the end, as short ones can't pass them enough
words. Those with more than a thousandth of their source's words are therefore
rounded first, and the last of them passes words to all shorter ones at once.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortlab.functions.sizing import broadcast_if_small
from cohortlab.session import materialize, ship_library

WEIGHTS = (5.0, 2.0, 1.0)
SHARE, MOST_COPIES = 1.5, 2.0
# About this many documents share a cell, and this many cells a cell of the next level.
CELL_ROWS = 1 << 12
# A document with more than one in this many of its source's words is long; a source has fewer of them than that.
LONG_SHARE = 1000
WORD = r"[^\x20\x09-\x0D]+"


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = WEIGHTS, share: float = SHARE,
                   most_copies: float = MOST_COPIES) -> DataFrame:
    """``sizes`` (source, source_size, ...) with a number ``place`` for each source and its ``target`` in words.

    Sources in order of their name, the one without a name last, weigh
    ``weights`` in turn. A target stops at ``most_copies`` times the source's
    size; what lies above is shared again by weight among the others, until
    none is above.
    """
    # The sort deals the sources to partitions in order; written, they keep their numbers.
    sources = materialize(sizes.orderBy(F.col("source").asc_nulls_last()).withColumn("at", F.monotonically_increasing_id())
                          .withColumn("most", most_copies * F.col("source_size")))
    part = F.shiftright("at", 33)
    before = sources.groupBy(part.alias("part")).count().select(
        "part", (F.sum("count").over(Window.orderBy("part")) - F.col("count")).alias("before"))
    place = F.col("before") + F.col("at") - F.shiftleft("part", 33)
    sources = materialize(sources.withColumn("part", part).join(F.broadcast(before), "part").withColumn("place", place).withColumn(
        "weight", F.element_at(F.array(*map(F.lit, weights)), (F.col("place") % len(weights) + 1).cast("int"))))
    level, stopped = 0.0, -1
    while True:
        full = F.col("most") <= level * F.col("weight")
        now = sources.agg(F.sum("source_size").alias("size"), F.count_if(full).alias("stopped"),
                          F.sum(F.when(full, F.col("most")).otherwise(0.0)).alias("full"),
                          F.sum(F.when(full, 0.0).otherwise(F.col("weight"))).alias("open")).first()
        if now["stopped"] == stopped or not now["open"]:
            break
        stopped, level = now["stopped"], (share * now["size"] - now["full"]) / now["open"]
    return sources.withColumn("target", F.least("most", level * F.col("weight"))).drop("at", "part", "before", "most", "weight")


def _pass_words(p: float, size: int, q: float, other: int, chance: float) -> tuple[float, float]:
    """Two fractions after words moved between their documents until one fraction is whole."""
    to_first, to_other = min((1 - p) * size, q * other), min(p * size, (1 - q) * other)
    words = to_first if chance * (to_first + to_other) < to_other else -to_other
    p, q = p + words / size, q - words / other
    return tuple(float(round(x)) if min(x, 1 - x) < 1e-12 else x for x in (p, q))


def pivot(batches, seed: int, last: bool):
    """Round the column ``part`` of rows sorted by (place, cell) to 0 or 1, but for one row a cell.

    With ``last``, chance rounds that row too. One row at a time waits for the
    next, so a cell of any size fits in memory.
    """
    cell, random, held = None, None, []
    for batch in batches:
        if not batch.num_rows:
            continue
        batch = pa.Table.from_batches([*held, batch]).combine_chunks().to_batches()[0]
        open_ = 0 if held else None
        places, cells, sizes, parts = (batch.column(c).to_pylist() for c in ("place", "cell", "size", "part"))
        for i in range(len(held), len(parts)):
            if (places[i], cells[i]) != cell:
                if last and open_ is not None:
                    parts[open_] = float(random.random() < parts[open_])
                cell, open_ = (places[i], cells[i]), None
                random = np.random.default_rng([seed, *cell])
            if open_ is not None:
                parts[open_], parts[i] = _pass_words(parts[open_], sizes[open_], parts[i], sizes[i], random.random())
                if parts[open_] in (0, 1):
                    open_ = None
            if open_ is None and 0 < parts[i] < 1:
                open_ = i
        batch = batch.set_column(batch.schema.get_field_index("part"), "part", pa.array(parts, pa.float64()))
        end = len(parts) if open_ is None else open_
        held = [] if open_ is None else [batch.slice(end, 1)]
        yield batch.slice(0, end)
        yield batch.slice(end + 1)
    for batch in held:
        if last:
            part = pa.array([float(random.random() < batch.column("part")[0].as_py())])
            batch = batch.set_column(batch.schema.get_field_index("part"), "part", part)
        yield batch


def _level(rows: DataFrame, order: list, seed: int, last: bool) -> DataFrame:
    """One level of the tree: ``part`` rounded within each (place, cell), larger documents first."""
    kinds = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in rows.schema)
    return materialize(rows.repartition("place", "cell").sortWithinPartitions("place", "cell", F.desc("size"), *order)
                       .mapInArrow(lambda batches: pivot(batches, seed, last), kinds))


def mix_sources(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
                weights: tuple[float, ...] = WEIGHTS, share: float = SHARE, most_copies: float = MOST_COPIES,
                seed: int = 13, cell_rows: int = CELL_ROWS) -> DataFrame:
    """Per document: id, source, ``size`` in words, ``source_size``, ``target``, ``copies`` and ``taken`` words.

    ``target`` is the number of words to take from the document's source, see
    ``source_targets``; the mix holds ``share`` times the words of the corpus.
    Each document has as many copies as its source's share of words asks for,
    rounded up or down. The same rows give the same result in any order. A null
    text has no words and no copies; a null source is a source of its own; rows
    with a repeated or missing id are documents of their own. Other columns are
    not read.
    """
    ship_library(docs.sparkSession)
    measured = materialize(docs.select(
        F.col(id_col).alias("id"), F.col(source_col).alias("source"), F.xxhash64(text_col).alias("print"),
        F.coalesce(F.regexp_count(text_col, F.lit(WORD)), F.lit(0)).cast("long").alias("size")))
    by_source = measured.groupBy("source").agg(F.sum("size").alias("source_size"), F.count_if(F.col("size") > 0).alias("documents"))
    targets = materialize(source_targets(by_source, weights, share, most_copies))
    places = broadcast_if_small(targets)
    cells = F.ceil(F.col("documents") / cell_rows)
    copies = F.when(F.col("size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    placed = measured.join(places.withColumnRenamed("source", "name"), F.col("source").eqNullSafe(F.col("name"))).select(
        "id", "print", "size", "place", F.floor(copies).alias("copies"), (copies - F.floor(copies)).alias("part"),
        F.when(F.col("size") > 0, F.pmod(F.xxhash64("id", "print"), cells)).otherwise(0).alias("cell"),
        (LONG_SHARE * F.col("size") > F.col("source_size")).alias("long"))
    open_, block = (F.col("part") > 0) & (F.col("part") < 1), F.col("block")
    long_ = F.col("long")
    first = _level(placed.where(open_ & long_).withColumn("cell", F.lit(0).cast("long")), ["id", "print"], seed, False)
    # The last long document of a source meets its shorter ones as if they were one document.
    meeting = (first.where(open_).select("place", "cell", "size", "part", F.lit(False).alias("block"))
               .unionByName(placed.where(open_ & ~long_).groupBy("place").agg(F.sum("size").alias("size"), F.first("part").alias("part"))
                            .select("place", F.lit(0).cast("long").alias("cell"), "size", "part", F.lit(True).alias("block"))))
    met = _level(meeting, ["block"], seed + 1, False)
    chance = F.pmod(F.xxhash64("place", F.lit(seed)), F.lit(1 << 52)) / (1 << 52)
    last_long = met.where(~block).select("place", F.when(open_, (chance < F.col("part")).cast("double")).otherwise(F.col("part")).alias("late"))
    short = placed.where(open_ & ~long_).drop("part").join(broadcast_if_small(met.where(block).select("place", "part")), "place")

    widest, fan = targets.agg(F.max(cells)).first()[0] or 0, 1
    settled = _level(short.select(*placed.columns), ["id", "print"], seed + 2, widest <= 1)
    rest, late = settled.where(open_).select("place", F.col("cell").alias("leaf"), "size", "part"), []
    while fan < widest:
        fan *= cell_rows
        level = _level(rest.withColumn("cell", F.floor(F.col("leaf") / fan)), ["leaf"], seed + 3 + len(late), fan >= widest)
        late.append(level.where(~open_).select("place", F.col("leaf").alias("cell"), F.col("part").alias("late")))
        rest = level.where(open_).drop("cell")
    whole = placed.where(~open_).unionByName(first.where(~open_)).unionByName(settled.where(~open_))
    for found, answers, keys in [(first, last_long, ["place"]), *((settled, level, ["place", "cell"]) for level in late)]:
        whole = whole.unionByName(found.where(open_).join(answers, keys).withColumn("part", F.col("late")).drop("late"))
    total = (F.col("copies") + F.col("part")).cast("long")
    return whole.join(places, "place").select(F.col("id").alias(id_col), F.col("source").alias(source_col), "size", "source_size",
                                              "target", total.alias("copies"), (total * F.col("size")).alias("taken"))
