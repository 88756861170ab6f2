"""Language of web pages by fusing the evidence a page carries.

The text speaks through character trigrams, counted on labelled documents. To
its likelihood are added what the markup declares, the ending of the address,
and a prior for the host. How far declarations and endings can be trusted is
counted on the pages themselves, as is the prior: a host with few pages leans
on its domain, a domain on the ending of its address, and that on all pages.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortlab.llm.arrays import LOWER, SPACE, mix, text_slices
from cohortlab.session import materialize, ship_library

FEATURES = 1 << 16
# About this many different labelled texts teach each language, chosen by a hash of the text.
TRAINING_TEXTS = 5000
COUNTING_TASKS = 16
# Pages that a wider group counts for in the prior of a narrower one.
PRIOR_WEIGHT = 5.0
# Trigrams overlap, so a text counts as this share of its trigrams, and as this many at most.
INDEPENDENT_SHARE, MOST_TRIGRAMS = 0.3, 200.0
LETTERS = SPACE.copy()
LETTERS[[*range(65, 91), *range(97, 123), *range(128, 256)]] = True


def _trigrams(column: pa.Array):
    """(first row, offsets, feature numbers) of the letter trigrams of texts; other characters are left out."""
    for first, offsets, data in text_slices(column):
        kept = LETTERS[data]
        offsets = np.concatenate([[0], np.cumsum(kept)])[offsets]
        data = np.where(SPACE[data], np.uint8(32), LOWER[data])[kept].astype(np.uint64)
        padded = np.concatenate([data, np.zeros(2, np.uint64)])
        code = padded[:-2] | padded[1:-1] << np.uint64(8) | padded[2:] << np.uint64(16)
        yield first, offsets, (mix(code) & np.uint64(FEATURES - 1)).astype(np.int64)


def fit(docs: DataFrame, text_col: str = "text", lang_col: str = "lang") -> tuple[list[str], np.ndarray]:
    """(languages, log probability of each feature in each language) from labelled documents."""
    labelled = docs.select(F.col(lang_col).cast("string").alias("lang"), F.col(text_col).cast("string").alias("text")).dropna()
    labelled = labelled.withColumn("hash", F.xxhash64("text"))
    known = labelled.groupBy("lang").agg(F.approx_count_distinct("hash").alias("texts"))  # one row per language
    drawn = F.pmod("hash", F.lit(1 << 31)) / float(1 << 31) * F.col("texts") < TRAINING_TEXTS
    # Copies share a hash; they collapse before the shuffle.
    sample = labelled.join(F.broadcast(known), "lang").where(drawn).groupBy("lang", "hash").agg(F.min("text").alias("text"))

    def count(batches):
        totals: dict[str, np.ndarray] = {}
        for batch in batches:
            names = batch.column("lang").dictionary_encode()
            codes = names.indices.to_numpy().astype(np.int64)
            for first, offsets, features in _trigrams(batch.column("text")):
                n = np.diff(offsets)
                place = np.repeat(codes[first:first + len(n)], n) * FEATURES + features
                found = np.bincount(place, minlength=len(names.dictionary) * FEATURES).reshape(-1, FEATURES)
                for lang, row in zip(names.dictionary.to_pylist(), found):
                    totals[lang] = totals.get(lang, 0) + row
        if totals:
            yield pa.RecordBatch.from_pydict({"lang": list(totals), "counts": [t.tobytes() for t in totals.values()]})

    summed: dict[str, np.ndarray] = {}
    for r in sample.coalesce(COUNTING_TASKS).select("lang", "text").mapInArrow(count, "lang string, counts binary").collect():
        summed[r["lang"]] = summed.get(r["lang"], 0) + np.frombuffer(r["counts"], np.int64)
    languages = sorted(summed)
    if not languages:
        raise ValueError("no labelled documents to learn languages from")
    counts = np.stack([summed[lang] for lang in languages]) + 0.1
    return languages, np.log(counts / counts.sum(1, keepdims=True))


def _visible(html: Column) -> Column:
    return F.trim(F.regexp_replace(html, r"(?is)<(script|style|nav|footer)\b[^>]*+>.*?</\1>|<!--.*?-->|<[^>]*+>", " "))


def _log_shares(counts: DataFrame, key: str, wider: DataFrame, wider_key: str, languages: int) -> DataFrame:
    """Per ``key``: smoothed language shares, leaning on those of its wider group."""
    summed = counts.groupBy(key, wider_key).agg(*[F.sum(F.get("n", F.lit(i))).alias(f"n{i}") for i in range(languages)])
    total = sum((F.col(f"n{i}") for i in range(languages)), F.lit(0.0))
    share = F.array(*[(F.col(f"n{i}") + PRIOR_WEIGHT * F.get("wider", F.lit(i))) / (total + PRIOR_WEIGHT) for i in range(languages)])
    return summed.join(wider, wider_key).select(key, share.alias("share"))


def identify(pages: DataFrame, labelled: DataFrame, id_col: str = "page_id", url_col: str = "url",
             html_col: str = "html") -> DataFrame:
    """(id, lang, probability, text_lang, declared_lang) of every page, repeated rows included.

    ``labelled`` has columns text and lang. A page without text, declaration or
    address gets the most common language. Other columns are not read.
    """
    ship_library(pages.sparkSession)
    languages, table = fit(labelled)
    size = len(languages)
    shared = pages.sparkSession.sparkContext.broadcast(table.T.astype(np.float32))
    html = F.col(html_col).cast("string")
    host = F.lower(F.regexp_extract(F.coalesce(F.col(url_col).cast("string"), F.lit("")), r"^\w+://(?:[^/@]*@)?([^/:?#]+)", 1))
    declared = F.lower(F.regexp_extract(F.coalesce(html, F.lit("")), r"(?i)<html[^>]*?\blang\s*=\s*[\"']?([a-z]+)", 1))
    read = pages.select(F.col(id_col).alias("id"), host.alias("host"), declared.alias("declared"), _visible(html).alias("text"))

    def score(batches):
        for batch in batches:
            scores = np.zeros((batch.num_rows, size))
            for first, offsets, features in _trigrams(batch.column("text")):
                n = np.diff(offsets)
                rows = np.flatnonzero(n >= 3)
                if len(rows):
                    sums = np.add.reduceat(shared.value[features], offsets[:-1][n > 0], axis=0, dtype=np.float64)[n[n > 0] >= 3]
                    weight = np.minimum(INDEPENDENT_SHARE * n[rows], MOST_TRIGRAMS) / n[rows]
                    scores[first + rows] = sums * weight[:, None]
            yield batch.drop_columns(["text"]).append_column("scores", pa.array(list(scores), pa.list_(pa.float64())))

    kind = read.schema["id"].dataType.simpleString()
    scored = read.mapInArrow(score, f"id {kind}, host string, declared string, scores array<double>")
    best = F.array_position("scores", F.array_max("scores")).cast("int") - 1
    known = F.array_max("scores") > F.array_min("scores")
    scored = materialize(scored.withColumn("text_best", F.when(known, best)).withColumn(
        "domain", F.regexp_extract("host", r"([^.]+\.[^.]+)$", 1)).withColumn("suffix", F.regexp_extract("host", r"([^.]*)$", 1)))

    one_hot = F.array(*[F.when(F.col("text_best") == i, F.col("pages")).otherwise(0).cast("double") for i in range(size)])
    counts = materialize(scored.groupBy("host", "domain", "suffix", "declared", "text_best").agg(F.count("*").alias("pages"))
                         .withColumn("n", one_hot))
    overall = counts.select(*[F.coalesce(F.sum(F.get("n", F.lit(i))), F.lit(0.0)).alias(f"n{i}") for i in range(size)]).first()
    base = (np.array(overall, float) + 1) / (sum(overall) + size)
    everything = scored.sparkSession.createDataFrame([(True, base.tolist())], "all boolean, wider array<double>")
    counts = counts.withColumn("all", F.lit(True))
    suffixes = _log_shares(counts, "suffix", everything, "all", size)
    domains = _log_shares(counts, "domain", suffixes.withColumnRenamed("share", "wider"), "suffix", size)
    hosts = _log_shares(counts, "host", domains.withColumnRenamed("share", "wider"), "domain", size)

    def trust(column: str) -> DataFrame:
        """log P(value | language) up to a constant: the languages of pages with the value, against all pages."""
        shares = _log_shares(counts, column, everything, "all", size)
        return shares.select(column, F.array(*[F.log(F.get("share", F.lit(i)) / float(base[i])) for i in range(size)]).alias(f"by_{column}"))

    joined = scored.join(hosts, "host", "left").join(trust("declared"), "declared", "left").join(trust("suffix"), "suffix", "left")
    code = F.array(*map(F.lit, languages))
    fused = F.array(*[F.get("scores", F.lit(i)) + F.log(F.get("share", F.lit(i)))
                      + F.when(F.col("declared") == "", 0.0).otherwise(F.get("by_declared", F.lit(i)))
                      + F.get("by_suffix", F.lit(i)) for i in range(size)])
    top = F.array_max("fused")
    return joined.withColumn("fused", fused).select(
        F.col("id").alias(id_col), F.get(code, F.array_position("fused", top).cast("int") - 1).alias("lang"),
        (1 / F.aggregate("fused", F.lit(0.0), lambda total, x: total + F.exp(x - top))).alias("probability"),
        F.get(code, F.col("text_best")).alias("text_lang"), F.nullif("declared", F.lit("")).alias("declared_lang"))
