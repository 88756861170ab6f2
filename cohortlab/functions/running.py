"""Running sums of large groups, spread over tasks by range partitions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortlab.session import materialize


def running_sums(df: DataFrame, keys: list[str], order: Column, sums: dict[str, str]) -> DataFrame:
    """``df`` with a column per item of ``sums`` (new name -> summed column) for the rows of ``keys`` up to each row.

    Rows are dealt to range partitions by keys and ``order``, in which no two
    rows of a key may be equal. Each partition's totals give the offsets of the
    partitions after it, and only the rest is summed row by row. So one group of
    any size uses all tasks.
    """
    dealt = materialize(df.repartitionByRange(*keys, order).withColumn("_part", F.spark_partition_id()))
    totals = dealt.groupBy(*keys, "_part").agg(*(F.sum(column).alias(f"_{name}") for name, column in sums.items()))
    before = Window.partitionBy(*keys).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    # One row per partition and key in it: at most as many as partitions and keys together.
    offsets = totals.select(
        *(F.col(k).alias(f"_k{i}") for i, k in enumerate(keys)), F.col("_part").alias("_p"),
        *(F.coalesce(F.sum(f"_{name}").over(before), F.lit(0)).alias(f"_{name}") for name in sums))
    same = F.col("_part") == F.col("_p")
    for i, k in enumerate(keys):
        same &= F.col(k).eqNullSafe(F.col(f"_k{i}"))
    within = Window.partitionBy(*keys, "_part").orderBy(order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return dealt.join(offsets, same).select(
        *df.columns, *((F.sum(column).over(within) + F.col(f"_{name}")).alias(name) for name, column in sums.items()))
