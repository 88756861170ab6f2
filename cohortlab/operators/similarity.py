"""Samples whose whole profiles are nearly the same."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlab.session import ship_library

PAIRS = "sample_a string, sample_b string, n_genes long, r double"


def correlations(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Shared genes and Pearson r of every row of ``a`` with every row of ``b``; NaN is missing.

    Each pair is measured over the genes where both rows have a value.
    """
    wa, wb = ~np.isnan(a), ~np.isnan(b)
    xa, xb = np.where(wa, a, 0.0), np.where(wb, b, 0.0)
    wa, wb = wa.astype(float), wb.astype(float)
    n = wa @ wb.T
    with np.errstate(divide="ignore", invalid="ignore"):
        sa, sb = xa @ wb.T, wa @ xb.T
        cov = xa @ xb.T - sa * sb / n
        var_a, var_b = (xa * xa) @ wb.T - sa * sa / n, wa @ (xb * xb).T - sb * sb / n
        spread = (var_a > 1e-9 * n) & (var_b > 1e-9 * n)
        return n, np.where(spread & (n > 1), cov / np.sqrt(var_a * var_b), np.nan)


def similar_profiles(vecs: DataFrame, min_r: float = 0.97, block_rows: int = 512) -> DataFrame:
    """(sample_a, sample_b, n_genes, r): every pair of samples correlated above ``min_r``, sample_a first.

    ``vecs`` holds (sample_id, features). Samples are hashed into blocks of
    about ``block_rows``; every two blocks meet in one task, which returns only
    the pairs above the limit.
    """
    ship_library(vecs.sparkSession)
    blocks = max(1, math.ceil(vecs.count() / block_rows))
    own = F.pmod(F.xxhash64("sample_id"), F.lit(blocks)).cast("int")
    met = F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))
    placed = vecs.select("sample_id", "features", own.alias("own"), met.alias("other")).select(
        "sample_id", "features", "own", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"))

    def compare(pdf: pd.DataFrame) -> pd.DataFrame:
        low, high = int(pdf["low"].iloc[0]), int(pdf["high"].iloc[0])
        sides = [pdf[pdf["own"] == block] for block in (low, high)]
        if any(side.empty for side in sides):
            return pd.DataFrame({"sample_a": [], "sample_b": [], "n_genes": [], "r": []})
        values = [np.vstack(side["features"].to_numpy()).astype(float) for side in sides]
        # Centring each sample by its own mean keeps the sums small and changes no correlation.
        values = [v - np.nan_to_num(np.nanmean(np.c_[v, np.zeros(len(v))], axis=1))[:, None] for v in values]
        n, r = correlations(*values)
        first, second = (side["sample_id"].to_numpy() for side in sides)
        i, j = np.nonzero(r > min_r)
        a, b = first[i], second[j]
        keep = a < b if low == high else a != b
        swap = a > b
        return pd.DataFrame({"sample_a": np.where(swap, b, a)[keep], "sample_b": np.where(swap, a, b)[keep],
                             "n_genes": n[i, j][keep].astype("int64"), "r": np.minimum(r[i, j][keep], 1.0)})

    return placed.groupBy("low", "high").applyInPandas(compare, PAIRS)
