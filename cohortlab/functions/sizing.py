"""Size-checked broadcasting and exact per-group ranking without one-task windows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

# A side is broadcast only after a count shows it has at most this many rows.
BROADCAST_ROW_LIMIT = 2_000_000


def broadcast_if_small(df: DataFrame, limit: int = BROADCAST_ROW_LIMIT,
                       bound: int | None = None) -> DataFrame:
    """Broadcast ``df`` when its row count is proven at most ``limit``.

    ``bound`` is an upper bound the caller already knows (for example the
    row count of the reference table a gene list comes from); without one, a
    count of the reduced table decides. Above the limit the join stays a
    shuffle join, which AQE may still turn into a broadcast or split when
    skewed.
    """
    if bound is None:
        bound = df.limit(limit + 1).count()
    if bound <= limit:
        return F.broadcast(df)
    return df


def exact_rank(df: DataFrame, partition_cols: list[str], order_col: str, tie_col: str,
               rank_name: str = "rank", n_buckets: int = 64) -> DataFrame:
    """1-based position within ``partition_cols`` by (order_col, tie_col), ascending.

    ``order_col`` must be a non-negative long below 2**60, such as a seeded hash. Rows are
    cut into range buckets of the key, bucket sizes are counted (a small
    table), the offsets of earlier buckets are summed, and the final
    row_number runs within each bucket. No task sees a whole partition group.
    """
    bits = 60
    shift = bits - max(1, (n_buckets - 1).bit_length())
    keyed = df.withColumn("_bucket", F.shiftright(F.col(order_col), shift))
    sizes = keyed.groupBy(*partition_cols, "_bucket").agg(F.count(F.lit(1)).alias("_n"))
    w = Window.partitionBy(*partition_cols).orderBy("_bucket").rowsBetween(
        Window.unboundedPreceding, -1)
    offsets = sizes.withColumn("_offset", F.coalesce(F.sum("_n").over(w), F.lit(0))).drop("_n")
    inner = Window.partitionBy(*partition_cols, "_bucket").orderBy(order_col, tie_col)
    return (
        keyed.join(F.broadcast(offsets), [*partition_cols, "_bucket"])
        .withColumn(rank_name, (F.row_number().over(inner) + F.col("_offset")).cast("long"))
        .drop("_bucket", "_offset")
    )


def shuffle_tasks(spark: SparkSession) -> int:
    """Partitions for a shuffle whose tasks do much work per byte, so that none is left with several shares of it."""
    return max(spark.sparkContext.defaultParallelism, int(spark.conf.get("spark.sql.shuffle.partitions")))


def spread(df: DataFrame) -> DataFrame:
    """Round-robin ``df`` over the default parallelism when it has fewer partitions.

    A small stage written as a table reads back as one or two partitions,
    which would put a per-row NumPy kernel into one or two tasks; a large
    input already has enough partitions and is left as it is (no shuffle).
    """
    target = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < target:
        return df.repartition(target)
    return df
