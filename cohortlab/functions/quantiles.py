"""Exact quantiles of large groups without holding a group in one buffer.

Spark's ``percentile`` keeps every distinct value of a group in one
aggregation buffer, which does not scale to a cohort of billions of cells.
Here a group's value range is cut into equal-width bins, bin counts are
aggregated (a table of at most groups x bins rows), the bin holding the
wanted order statistic is kept, and the range narrows until few enough
values remain to pick the exact one. Bins are assigned by a monotone
function of the value, so the values of a bin are exactly those between its
smallest and largest member, and no value is lost at a bin edge.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _state_frame(spark, key_fields, rows):
    schema = T.StructType(list(key_fields) + [
        T.StructField("_tid", T.LongType()),
        T.StructField("_lo", T.DoubleType()),
        T.StructField("_hi", T.DoubleType()),
    ])
    return spark.createDataFrame(rows, schema)


def exact_percentiles(df: DataFrame, keys: list[str], value_col: str, q: float,
                      bins: int = 1024, exact_limit: int = 200_000,
                      max_passes: int = 16) -> DataFrame:
    """Per group of ``keys``, the q-quantile of non-NULL ``value_col`` values.

    Linear interpolation between the order statistics at position q (n - 1),
    as NumPy's default. Groups without values are absent from the result.
    """
    spark = df.sparkSession
    x = df.select(*keys, F.col(value_col).cast("double").alias("_x")).where(F.col("_x").isNotNull())
    key_fields = [x.schema[k] for k in keys]
    stats = x.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("_n"), F.min("_x").alias("_min"), F.max("_x").alias("_max")
    ).collect()

    targets = []  # [key tuple, rank, lo, hi, offset, count, value]
    groups = []
    for row in stats:
        key = tuple(row[k] for k in keys)
        n = row["_n"]
        pos = q * (n - 1)
        r_lo, r_hi = math.floor(pos), math.ceil(pos)
        idx = []
        for r in sorted({r_lo, r_hi}):
            idx.append(len(targets))
            targets.append([key, r, row["_min"], row["_max"], 0, n, None])
        groups.append((key, pos, r_lo, r_hi, idx))

    for _ in range(max_passes):
        active = [i for i, t in enumerate(targets)
                  if t[6] is None and t[5] > exact_limit and t[2] < t[3]]
        if not active:
            break
        state = _state_frame(spark, key_fields,
                             [(*targets[i][0], i, targets[i][2], targets[i][3]) for i in active])
        width = F.col("_hi") - F.col("_lo")
        binned = (
            x.join(F.broadcast(state), keys)
            .where(F.col("_x").between(F.col("_lo"), F.col("_hi")))
            .withColumn("_bin", F.least(F.floor((F.col("_x") - F.col("_lo")) / width * bins),
                                        F.lit(bins - 1)).cast("int"))
            .groupBy("_tid", "_bin")
            .agg(F.count(F.lit(1)).alias("_c"), F.min("_x").alias("_bmin"), F.max("_x").alias("_bmax"))
            .collect()
        )
        by_target: dict[int, list] = {}
        for r in binned:
            by_target.setdefault(r["_tid"], []).append(r)
        for i in active:
            t = targets[i]
            before = t[4]
            for r in sorted(by_target.get(i, []), key=lambda r: r["_bin"]):
                if before + r["_c"] > t[1]:
                    t[2], t[3], t[4], t[5] = r["_bmin"], r["_bmax"], before, r["_c"]
                    break
                before += r["_c"]

    for t in targets:
        if t[6] is None and t[2] == t[3]:
            t[6] = t[2]
    pending = [i for i, t in enumerate(targets) if t[6] is None]
    if pending:
        state = _state_frame(spark, key_fields,
                             [(*targets[i][0], i, targets[i][2], targets[i][3]) for i in pending])
        picked = (
            x.join(F.broadcast(state), keys)
            .where(F.col("_x").between(F.col("_lo"), F.col("_hi")))
            .groupBy("_tid")
            .agg(F.array_sort(F.collect_list("_x")).alias("_vals"))
            .collect()
        )
        for r in picked:
            t = targets[r["_tid"]]
            t[6] = r["_vals"][t[1] - t[4]]

    out = []
    for key, pos, r_lo, r_hi, idx in groups:
        v_lo = targets[idx[0]][6]
        v_hi = targets[idx[-1]][6]
        out.append((*key, v_lo + (pos - r_lo) * (v_hi - v_lo)))
    schema = T.StructType(list(key_fields) + [T.StructField(value_col, T.DoubleType())])
    return spark.createDataFrame(out, schema)


def percentile_exceeds(x: Column, q: float, threshold: float) -> Column:
    """Aggregate: is the q-quantile (linear interpolation) of ``x`` above ``threshold``?

    Exact from one pass: the count n, the count of values <= threshold, the
    largest value <= threshold and the smallest value above it decide the
    answer, because the interpolated quantile only needs the two order
    statistics around position q (n - 1). NULL when there are no values.
    """
    t = F.lit(float(threshold))
    n = F.count(x)
    c = F.count_if(x <= t)
    a = F.max(F.when(x <= t, x))
    b = F.min(F.when(x > t, x))
    pos = F.lit(float(q)) * (n - F.lit(1))
    lo = F.floor(pos)
    hi = F.ceil(pos)
    between = a + (pos - lo) * (b - a) > t
    return (
        F.when(n == 0, F.lit(None).cast("boolean"))
        .when(hi < c, F.lit(False))
        .when(lo >= c, F.lit(True))
        .otherwise(between)
    )
