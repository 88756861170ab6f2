"""Hold-outs, splits and folds over sample tables, reproducible for a seed.

Draws come from a seeded md5 hash of the sample id, so the same seed and
input give the same split whatever the partitioning. Ranks within a class
use ``exact_rank`` (range buckets of the hash), not a one-task window.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortlab.functions.columns import seeded_hash
from cohortlab.functions.sizing import exact_rank


def holdout_last(samples: DataFrame, n: int = 2) -> DataFrame:
    """The last ``n`` samples of each condition by (sample_ord, sample_id); position 1 is the last.

    ``row_number() <= n`` lets Spark keep a per-partition top-n before the
    shuffle, so only a few rows per condition move.
    """
    w = Window.partitionBy("condition").orderBy(F.col("sample_ord").desc(), F.col("sample_id").desc())
    return samples.withColumn("position", F.row_number().over(w).cast("int")).where(
        F.col("position") <= n).select("sample_id", "condition", "position")


def _with_draw(samples: DataFrame, seed: int) -> DataFrame:
    return samples.withColumn("_h", seeded_hash(seed, F.col("sample_id")))


def random_split(samples: DataFrame, test_fraction: float = 0.2, seed: int = 42) -> DataFrame:
    """Exactly ceil(test_fraction * n) samples to 'test', chosen by the seeded draw alone."""
    drawn = _with_draw(samples.select("sample_id", "label"), seed).withColumn("_all", F.lit(0))
    ranked = exact_rank(drawn, ["_all"], "_h", "sample_id", "_r")
    n = samples.count()
    n_test = _ceil_fraction(n, test_fraction)
    return ranked.select(
        "sample_id", "label",
        F.when(F.col("_r") <= n_test, F.lit("test")).otherwise(F.lit("train")).alias("split"))


def _ceil_fraction(n: int, fraction: float) -> int:
    from decimal import ROUND_CEILING, Decimal
    return int((Decimal(n) * Decimal(str(fraction))).to_integral_value(rounding=ROUND_CEILING))


def class_quotas(counts: dict[int, int], n_test: int) -> dict[int, int]:
    """Test seats per class: floor shares, then leftover seats by largest remainder, ties to the smaller label."""
    n = sum(counts.values())
    base = {c: (k * n_test) // n for c, k in counts.items()}
    left = n_test - sum(base.values())
    order = sorted(counts, key=lambda c: (-((counts[c] * n_test) % n), c))
    for c in order[:left]:
        base[c] += 1
    return base


def stratified_split(samples: DataFrame, test_fraction: float = 0.2, seed: int = 42) -> DataFrame:
    """ceil(test_fraction * n) test samples, shared between classes by largest remainder."""
    counts = {r["label"]: r["n"] for r in samples.groupBy("label").agg(F.count(F.lit(1)).alias("n")).collect()}
    n = sum(counts.values())
    quotas = class_quotas(counts, _ceil_fraction(n, test_fraction)) if n else {}
    quota = F.create_map(*[x for c, q in quotas.items() for x in (F.lit(c), F.lit(q))]) if quotas else None
    ranked = exact_rank(_with_draw(samples.select("sample_id", "label"), seed), ["label"], "_h",
                        "sample_id", "_r")
    if quota is None:
        return ranked.select("sample_id", "label", F.lit("train").alias("split"))
    return ranked.select(
        "sample_id", "label",
        F.when(F.col("_r") <= quota[F.col("label")], F.lit("test")).otherwise(F.lit("train")).alias("split"))


def stratified_folds(samples: DataFrame, k: int = 5, seed: int = 42) -> DataFrame:
    """Folds 0..k-1 dealt round-robin in seeded order within each class: sizes differ by at most 1."""
    ranked = exact_rank(_with_draw(samples.select("sample_id", "label"), seed), ["label"], "_h",
                        "sample_id", "_r")
    return ranked.select("sample_id", "label", ((F.col("_r") - 1) % k).cast("int").alias("fold"))
