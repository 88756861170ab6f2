"""Differential expression between cases and controls with a negative-binomial model.

The steps follow the published median-of-ratios / negative-binomial GLM
method (Anders & Huber 2010; Love, Huber & Anders 2014): size factors,
gene-wise dispersions maximising the Cox-Reid adjusted likelihood, a
mean-dispersion trend, shrunken (MAP) dispersions, a two-coefficient GLM
per gene (intercept and case indicator) with Wald tests, Cook's distance
outlier handling and Benjamini-Hochberg adjustment.

Counts are long rows (gene, sample_id, condition, count). Per-sample and
per-gene statistics are grouped aggregates. The per-gene fits need a gene's
counts together: each gene becomes one row of arrays (bounded by the number
of samples) and batches of genes are fitted with vectorised NumPy in
``mapInPandas``, so every task fits many genes at once.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cohortlab import CASE
from cohortlab.functions.columns import two_sided_normal_p
from cohortlab.functions.sizing import broadcast_if_small, spread
from cohortlab.functions import special
from cohortlab.session import ship_library

MIN_DISPERSION = 1e-8
LN2 = math.log(2.0)
FIT_CELLS = 1 << 15  # counts that are fitted at once


def counts_from_combined(combined: DataFrame, case: str = CASE) -> DataFrame:
    """(gene, sample_id, condition, case, count) from a rounded combined matrix; NULL cells dropped."""
    return combined.where(F.col("value").isNotNull()).select(
        "gene", "sample_id", "condition",
        (F.col("condition") == F.lit(case)).cast("int").alias("case"),
        F.col("value").cast("long").alias("count"))


def size_factors(counts: DataFrame) -> DataFrame:
    """(sample_id, size_factor) by the median-of-ratios rule; fails when no gene qualifies.

    Genes used have a positive count in every sample. Per sample the factor
    is exp(median over used genes of ln K - mean_gene(ln K)); the median of
    an even number of values is the mean of the middle two. A sample's values,
    one per gene, are sorted as an array: a percentile aggregate would keep a
    map of them, which is slower to merge.
    """
    samples = counts.select("sample_id").distinct()
    m = samples.count()
    per_gene = counts.groupBy("gene").agg(
        F.count(F.lit(1)).alias("_n"), F.min("count").alias("_min"),
        F.avg(F.ln(F.col("count").cast("double"))).alias("_g"))
    used = per_gene.where((F.col("_n") == F.lit(m)) & (F.col("_min") > 0)).select("gene", "_g")
    ratios = counts.join(broadcast_if_small(used), "gene").select(
        "sample_id", (F.ln(F.col("count").cast("double")) - F.col("_g")).alias("_r"))
    ordered = ratios.groupBy("sample_id").agg(F.sort_array(F.collect_list("_r")).alias("_rs"))
    n = F.size("_rs")
    middle = [F.get("_rs", F.floor(i / 2).cast("int")) for i in (n - 1, n)]
    med = ordered.select("sample_id", (middle[0] * 0.5 + middle[1] * 0.5).alias("_med"))
    out = samples.join(med, "sample_id", "left")
    factor = F.when(F.col("_med").isNotNull(), F.exp("_med")).otherwise(
        F.raise_error(F.lit("no gene has a positive count in every sample")))
    return out.select("sample_id", factor.cast("double").alias("size_factor"))


def normalized_moments(counts: DataFrame, factors: DataFrame) -> DataFrame:
    """(gene, base_mean, base_var, start_dispersion) of the normalised counts K / s."""
    inv_mean = factors.agg(F.avg(1.0 / F.col("size_factor"))).first()[0]
    norm = counts.join(broadcast_if_small(factors), "sample_id").select(
        "gene", (F.col("count") / F.col("size_factor")).alias("_q"))
    st = norm.groupBy("gene").agg(F.avg("_q").alias("base_mean"), F.var_samp("_q").alias("base_var"))
    mu = F.col("base_mean")
    return st.withColumn("start_dispersion", F.when(
        mu != 0, (F.col("base_var") - mu * F.lit(inv_mean)) / (mu * mu)))


def wald_test(stats: DataFrame) -> DataFrame:
    """Adds stat = log2_fold_change / lfc_se and its two-sided normal p-value."""
    stat = F.try_divide(F.col("log2_fold_change"), F.col("lfc_se"))
    return stats.withColumn("stat", stat).withColumn("pvalue", two_sided_normal_p(F.col("stat")))


def adjust_pvalues(tests: DataFrame, p_col: str = "pvalue", out_col: str = "padj",
                   group_cols: list[str] | None = None) -> DataFrame:
    """Benjamini-Hochberg: min over j >= i of p_j n / j, capped at 1; NULL p gives NULL.

    One row per gene, so the ordering windows run over a gene-sized table.
    ``group_cols`` adjusts each group separately (used for filtering cut-offs).
    """
    groups = group_cols or []
    valid = tests.where(F.col(p_col).isNotNull())
    asc = Window.partitionBy(*groups).orderBy(F.col(p_col), F.col("gene"))
    desc = Window.partitionBy(*groups).orderBy(F.col(p_col).desc(), F.col("gene").desc()).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    ranked = valid.withColumn("_i", F.row_number().over(asc)).withColumn(
        "_n", F.count(F.lit(1)).over(Window.partitionBy(*groups)))
    adj = ranked.withColumn(out_col, F.least(F.lit(1.0), F.min(
        F.col(p_col) * F.col("_n") / F.col("_i")).over(desc))).select(*groups, "gene", out_col)
    return tests.join(adj, [*groups, "gene"], "left")


def significant_genes(adjusted: DataFrame, alpha: float = 0.05, min_lfc: float = 0.5) -> DataFrame:
    """Genes with padj < alpha and |log2 fold change| > min_lfc (both strict)."""
    return adjusted.where((F.col("padj") < alpha) & (F.abs(F.col("log2_fold_change")) > min_lfc)).select(
        "gene", "log2_fold_change", "padj")


# ---- per-gene negative-binomial fits -------------------------------------------------

GENE_ARRAYS = T.StructType([
    T.StructField("gene", T.StringType()),
    T.StructField("counts", T.ArrayType(T.DoubleType())),
    T.StructField("factors", T.ArrayType(T.DoubleType())),
    T.StructField("cases", T.ArrayType(T.DoubleType())),
])


def gene_arrays(counts: DataFrame, factors: DataFrame) -> DataFrame:
    """One row per gene: its counts, the samples' size factors and case flags, aligned."""
    joined = counts.join(broadcast_if_small(factors), "sample_id")
    cells = F.sort_array(F.collect_list(F.struct(
        "sample_id", F.col("count").cast("double").alias("k"),
        F.col("size_factor").alias("s"), F.col("case").cast("double").alias("c"))))
    per = joined.groupBy("gene").agg(cells.alias("_cells"))
    return per.select(
        "gene",
        F.transform("_cells", lambda x: x["k"]).alias("counts"),
        F.transform("_cells", lambda x: x["s"]).alias("factors"),
        F.transform("_cells", lambda x: x["c"]).alias("cases"),
    )


def _cache_sized(batches):
    """The genes of all batches, a few at a time.

    The fits pass over their arrays hundreds of times. Parts of this size stay
    in the processor's cache, and memory doesn't grow with the number of samples.
    """
    for batch in batches:
        genes = max(1, FIT_CELLS // max(batch["counts"].map(len).max(), 1)) if len(batch) else 1
        for at in range(0, len(batch), genes):
            yield batch.iloc[at:at + genes].reset_index(drop=True)


def _pad(batch: pd.DataFrame):
    """Stack a batch's arrays into (genes x width) matrices with a presence mask."""
    width = max((len(c) for c in batch["counts"]), default=0)
    g = len(batch)
    k = np.zeros((g, width))
    s = np.ones((g, width))
    x = np.zeros((g, width))
    w = np.zeros((g, width), dtype=bool)
    for i, (kk, ss, cc) in enumerate(zip(batch["counts"], batch["factors"], batch["cases"])):
        n = len(kk)
        k[i, :n] = kk
        s[i, :n] = ss
        x[i, :n] = cc
        w[i, :n] = True
    return k, s, x, w


def _group_means(k, s, x, w):
    """Fitted means from per-condition means of normalised counts (the linear start)."""
    q = np.where(w, k / s, 0.0)
    n1 = (w & (x > 0)).sum(1)
    n0 = (w & (x <= 0)).sum(1)
    m1 = np.where(n1 > 0, (q * (x > 0)).sum(1) / np.maximum(n1, 1), 0.0)
    m0 = np.where(n0 > 0, (q * (x <= 0)).sum(1) / np.maximum(n0, 1), 0.0)
    mu = s * np.where(x > 0, m1[:, None], m0[:, None])
    return np.maximum(mu, 1e-8)


def _cr_loglik(log_alpha, k, mu, x, w, prior_mean=None, prior_var=None, ln_factorial=None):
    """Cox-Reid adjusted NB log-likelihood for a vector of log dispersions (one per gene).

    ``ln_factorial`` is ln k!, which a search over many dispersions works out once.
    """
    if ln_factorial is None:
        ln_factorial = special.gammaln(k + 1.0)
    alpha = np.exp(log_alpha)[:, None]
    r = 1.0 / alpha
    ll = (special.gammaln(k + r) - special.gammaln(r) - ln_factorial
          + k * np.log(alpha * mu / (1.0 + alpha * mu)) - r * np.log1p(alpha * mu))
    ll = np.where(w, ll, 0.0).sum(1)
    wt = np.where(w, mu / (1.0 + alpha * mu), 0.0)
    a = wt.sum(1)
    b = (wt * x).sum(1)
    d = (wt * x * x).sum(1)
    det = np.maximum(a * d - b * b, 1e-300)
    ll = ll - 0.5 * np.log(det)
    if prior_mean is not None:
        ll = ll - (log_alpha - prior_mean) ** 2 / (2.0 * prior_var)
    return ll


def _maximise_log_alpha(k, mu, x, w, lo, hi, prior_mean=None, prior_var=None, grid=64, rounds=3):
    """Vectorised search for the log dispersion: a grid, then two refinements around the best."""
    g = k.shape[0]
    lo_v = np.full(g, lo)
    hi_v = np.full(g, hi)
    best = np.full(g, lo)
    ln_factorial = special.gammaln(k + 1.0)
    for _ in range(rounds):
        pts = np.linspace(0.0, 1.0, grid)
        cand = lo_v[:, None] + (hi_v - lo_v)[:, None] * pts[None, :]
        vals = np.stack([_cr_loglik(cand[:, j], k, mu, x, w, prior_mean, prior_var, ln_factorial)
                         for j in range(grid)], axis=1)
        j = np.argmax(vals, axis=1)
        best = cand[np.arange(g), j]
        step = (hi_v - lo_v) / (grid - 1)
        lo_v = np.maximum(best - step, lo)
        hi_v = np.minimum(best + step, hi)
    return best


def _irls(k, s, x, w, alpha, iters=50, tol=1e-8):
    """NB GLM log(mu) = log s + b0 + b1 x by iteratively reweighted least squares, per gene."""
    g = k.shape[0]
    q = np.where(w, k / s, 0.0)
    n1 = np.maximum((w & (x > 0)).sum(1), 1)
    n0 = np.maximum((w & (x <= 0)).sum(1), 1)
    m0 = np.maximum((q * (x <= 0)).sum(1) / n0, 0.1)
    m1 = np.maximum((q * (x > 0)).sum(1) / n1, 0.1)
    beta = np.stack([np.log(m0), np.log(m1) - np.log(m0)], axis=1)
    converged = np.zeros(g, dtype=bool)
    a = alpha[:, None]
    for _ in range(iters):
        eta = np.log(s) + beta[:, :1] + beta[:, 1:2] * x
        mu = np.exp(np.clip(eta, -30, 30))
        wt = np.where(w, mu / (1.0 + a * mu), 0.0)
        z = eta - np.log(s) + (k - mu) / mu
        a11 = wt.sum(1) + 1e-6
        a12 = (wt * x).sum(1)
        a22 = (wt * x * x).sum(1) + 1e-6
        r1 = (wt * z).sum(1)
        r2 = (wt * x * z).sum(1)
        det = a11 * a22 - a12 * a12
        nb0 = (a22 * r1 - a12 * r2) / det
        nb1 = (a11 * r2 - a12 * r1) / det
        new = np.stack([nb0, nb1], axis=1)
        delta = np.abs(new - beta).max(1)
        beta = np.where(converged[:, None], beta, new)
        converged |= delta < tol
        if converged.all():
            break
    eta = np.log(s) + beta[:, :1] + beta[:, 1:2] * x
    mu = np.exp(np.clip(eta, -30, 30))
    wt = np.where(w, mu / (1.0 + a * mu), 0.0)
    a11 = wt.sum(1)
    a12 = (wt * x).sum(1)
    a22 = (wt * x * x).sum(1)
    det = a11 * a22 - a12 * a12
    with np.errstate(divide="ignore", invalid="ignore"):
        var_b1 = np.where(det > 0, a11 / det, np.nan)
        h_scale = np.where(det > 0, 1.0 / det, np.nan)
    # hat values of the weighted design: w_j x_j^T (X^T W X)^-1 x_j
    hat = wt * (a22[:, None] - 2 * a12[:, None] * x + a11[:, None] * x * x) * h_scale[:, None]
    return beta, np.sqrt(var_b1), mu, hat, converged


FIT_SCHEMA = T.StructType([
    T.StructField("gene", T.StringType()),
    T.StructField("n", T.LongType()),
    T.StructField("all_zero", T.BooleanType()),
    T.StructField("base_mean", T.DoubleType()),
    T.StructField("disp_gene", T.DoubleType()),
])


def genewise_dispersion(arrays: DataFrame, n_samples: int) -> DataFrame:
    """(gene, n, all_zero, base_mean, disp_gene): Cox-Reid adjusted ML dispersion per gene.

    Searched on ln(alpha) within [1e-8, max(10, m)] around fitted means from
    the per-condition means of the normalised counts.
    """
    ship_library(arrays.sparkSession)
    hi = math.log(max(10.0, float(n_samples)))
    lo = math.log(MIN_DISPERSION)

    def fit(batches):
        for batch in _cache_sized(batches):
            k, s, x, w = _pad(batch)
            mu = _group_means(k, s, x, w)
            q = np.where(w, k / s, 0.0)
            n = w.sum(1)
            base_mean = q.sum(1) / np.maximum(n, 1)
            zero = (np.where(w, k, 0.0).sum(1) == 0)
            la = _maximise_log_alpha(k, mu, x, w, lo, hi)
            yield pd.DataFrame({"gene": batch["gene"], "n": n.astype("int64"), "all_zero": zero,
                                "base_mean": base_mean,
                                "disp_gene": np.where(zero, np.nan, np.exp(la))})

    return spread(arrays).mapInPandas(fit, FIT_SCHEMA)


def dispersion_trend(fits: DataFrame, max_rounds: int = 10) -> tuple[float, float]:
    """Coefficients (a0, a1) of alpha ~ a0 + a1 / base_mean by iterated gamma regression.

    Genes with gene-wise dispersion above 100 x the minimum take part; each
    round refits the gamma GLM (identity link, weights 1 / fitted^2 as five
    grouped sums) on genes whose residual ratio lies within [1e-4, 15].
    Falls back to a constant trend (the mean dispersion) when the fit fails
    or leaves a non-positive coefficient.
    """
    usable = fits.where(F.col("disp_gene") > 100 * MIN_DISPERSION).where(F.col("base_mean") > 0).select(
        (1.0 / F.col("base_mean")).alias("_u"), F.col("disp_gene").alias("_y"))
    mean_disp = fits.where(F.col("disp_gene").isNotNull()).agg(F.avg("disp_gene")).first()[0]
    fallback = (float(mean_disp) if mean_disp else MIN_DISPERSION, 0.0)
    a0, a1 = 0.1, 1.0
    for _ in range(max_rounds):
        fitted = F.lit(a0) + F.lit(a1) * F.col("_u")
        ratio = F.col("_y") / fitted
        keep = usable.where((ratio > 1e-4) & (ratio < 15))
        wgt = 1.0 / (fitted * fitted)
        row = keep.agg(
            F.sum(wgt).alias("s00"), F.sum(wgt * F.col("_u")).alias("s01"),
            F.sum(wgt * F.col("_u") * F.col("_u")).alias("s11"),
            F.sum(wgt * F.col("_y")).alias("t0"), F.sum(wgt * F.col("_u") * F.col("_y")).alias("t1"),
        ).first()
        if row is None or row["s00"] is None:
            return fallback
        det = row["s00"] * row["s11"] - row["s01"] ** 2
        if det <= 0:
            return fallback
        n0 = (row["s11"] * row["t0"] - row["s01"] * row["t1"]) / det
        n1 = (row["s00"] * row["t1"] - row["s01"] * row["t0"]) / det
        if n0 <= 0 or n1 <= 0:
            return fallback
        done = abs(math.log(n0 / a0)) + abs(math.log(n1 / a1)) < 1e-6
        a0, a1 = n0, n1
        if done:
            break
    return a0, a1


def map_dispersion(arrays: DataFrame, fits: DataFrame, trend: tuple[float, float],
                   n_samples: int, n_coefficients: int = 2) -> DataFrame:
    """(gene, disp_trend, disp_map, dispersion, disp_outlier, ...): dispersions shrunk toward the trend.

    Prior variance of ln alpha is max(MAD^2 of ln(gene-wise / trend) -
    trigamma((m - p) / 2), 0.25), MAD normal-scaled. Genes more than 2 MADs
    above the trend keep their gene-wise value. ``prior_var`` and
    ``outlier_margin`` (2 MADs) let a later step shrink changed counts alike.
    """
    ship_library(arrays.sparkSession)
    a0, a1 = trend
    trend_col = F.lit(a0) + F.lit(a1) / F.col("base_mean")
    resid = fits.where(F.col("disp_gene") > 100 * MIN_DISPERSION).select(
        (F.ln("disp_gene") - F.ln(trend_col)).alias("_r"))
    med = resid.agg(F.median("_r")).first()[0]
    mad = None
    if med is not None:
        mad = resid.agg(F.median(F.abs(F.col("_r") - F.lit(med)))).first()[0]
    mad = 1.4826 * (mad or 0.0)
    nu = max(n_samples - n_coefficients, 1)
    prior_var = max(mad * mad - special.trigamma(nu / 2.0), 0.25)
    hi = math.log(max(10.0, float(n_samples)))
    lo = math.log(MIN_DISPERSION)

    def fit(batches):
        for batch in _cache_sized(batches):
            k, s, x, w = _pad(batch)
            mu = _group_means(k, s, x, w)
            base = batch["base_mean"].to_numpy(dtype=float)
            trend_v = a0 + a1 / np.where(base > 0, base, np.nan)
            prior = np.log(np.where(np.isfinite(trend_v), trend_v, a0))
            la = _maximise_log_alpha(k, mu, x, w, lo, hi, prior, prior_var)
            gw = batch["disp_gene"].to_numpy(dtype=float)
            outlier = np.log(np.where(gw > 0, gw, MIN_DISPERSION)) > prior + 2 * math.sqrt(max(mad * mad, 1e-12))
            disp_map = np.exp(la)
            final = np.where(outlier, gw, disp_map)
            zero = batch["all_zero"].to_numpy(dtype=bool)
            yield pd.DataFrame({"gene": batch["gene"], "all_zero": zero, "disp_trend": np.exp(prior),
                                "disp_map": np.where(zero, np.nan, disp_map),
                                "dispersion": np.where(zero, np.nan, final),
                                "disp_outlier": outlier & ~zero, "prior_var": prior_var,
                                "outlier_margin": 2 * mad})

    # One row per gene on both sides: the gene-level fits are broadcast after a
    # count, so the kernel keeps the (spread) partitions of the arrays.
    joined = spread(arrays).join(broadcast_if_small(fits), "gene")
    schema = T.StructType([
        T.StructField("gene", T.StringType()), T.StructField("all_zero", T.BooleanType()),
        T.StructField("disp_trend", T.DoubleType()),
        T.StructField("disp_map", T.DoubleType()), T.StructField("dispersion", T.DoubleType()),
        T.StructField("disp_outlier", T.BooleanType()),
        T.StructField("prior_var", T.DoubleType()), T.StructField("outlier_margin", T.DoubleType()),
    ])
    return joined.mapInPandas(fit, schema)


def cooks_cutoff(n_samples: int, n_coefficients: int = 2, q: float = 0.99) -> float:
    """0.99 quantile of F(p, m - p) for p = 2: (nu / 2)((1 - q)^(-2 / nu) - 1)."""
    nu = max(n_samples - n_coefficients, 1)
    return (nu / 2.0) * ((1.0 - q) ** (-2.0 / nu) - 1.0)


def shrunk_dispersion(k, s, x, w, trend, prior_var, margin, n_samples: int) -> np.ndarray:
    """Dispersions of changed counts: gene-wise fit, then shrinkage toward the trend as before."""
    lo, hi = math.log(MIN_DISPERSION), math.log(max(10.0, float(n_samples)))
    mu = _group_means(k, s, x, w)
    own = _maximise_log_alpha(k, mu, x, w, lo, hi)
    prior = np.log(trend)
    shrunk = _maximise_log_alpha(k, mu, x, w, lo, hi, prior, prior_var)
    return np.exp(np.where(own > prior + margin, own, shrunk))


def fold_change(arrays: DataFrame, disp: DataFrame, n_samples: int, n_coefficients: int = 2,
                min_replicates: int = 7, min_judged: int = 3, trim: float = 0.2) -> DataFrame:
    """Per gene: log2 fold change of cases over controls, its standard error, Cook's flags.

    A cell is an outlier when its Cook's distance exceeds the F(p, m - p) 0.99
    quantile; conditions with fewer than ``min_judged`` samples are not judged.
    Each condition is treated by its own size: with ``min_replicates`` samples
    its outliers are replaced by the trimmed mean of the gene's normalised
    counts over all samples, times the size factor, and the gene's dispersion
    and fold change are fitted again (``refitted``). An outlier in a smaller
    condition stays and makes the gene ``untestable``.
    """
    ship_library(arrays.sparkSession)
    cutoff = cooks_cutoff(n_samples, n_coefficients)
    p = float(n_coefficients)

    def fit(batches):
        for batch in _cache_sized(batches):
            k, s, x, w = _pad(batch)
            alpha = np.nan_to_num(batch["dispersion"].to_numpy(dtype=float), nan=MIN_DISPERSION)
            beta, se, mu, hat, conv = _irls(k, s, x, w, alpha)
            var = mu + robust_dispersion(k / s, w, x, min_judged)[:, None] * mu * mu
            with np.errstate(divide="ignore", invalid="ignore"):
                pearson2 = np.where(w, (k - mu) ** 2 / var, 0.0)
                cooks = np.where(w, pearson2 / p * hat / (1.0 - hat) ** 2, 0.0)
            cooks = np.nan_to_num(cooks, nan=0.0, posinf=0.0)
            case = x > 0
            peers = np.where(case, (w & case).sum(1)[:, None], (w & ~case).sum(1)[:, None])
            flagged = (cooks > cutoff) & (peers >= min_judged)
            replaced = flagged & (peers >= min_replicates)
            zero = batch["all_zero"].to_numpy(dtype=bool)
            again = replaced.any(1) & ~zero
            if again.any():
                centre = _trimmed_mean(np.where(w, k / s, np.nan)[again], trim)
                k2 = np.where(replaced[again], np.round(centre[:, None] * s[again]), k[again])
                part = (k2, s[again], x[again], w[again])
                prior = batch.loc[again, ["disp_trend", "prior_var", "outlier_margin"]].to_numpy(dtype=float).T
                beta[again], se[again], _, _, conv[again] = _irls(
                    *part, shrunk_dispersion(*part, *prior, n_samples))
            yield pd.DataFrame({
                "gene": batch["gene"],
                "log2_fold_change": np.where(zero, np.nan, beta[:, 1] / LN2),
                "lfc_se": np.where(zero, np.nan, se / LN2),
                "max_cooks": np.where(w, cooks, 0.0).max(1),
                "cooks_outlier": flagged.any(1) & ~zero,
                "refitted": again,
                "untestable": (flagged & ~replaced).any(1) & ~zero,
                "converged": conv,
            })

    schema = ("gene string, log2_fold_change double, lfc_se double, max_cooks double, cooks_outlier boolean, "
              "refitted boolean, untestable boolean, converged boolean")
    needed = disp.select("gene", "dispersion", "all_zero", "disp_trend", "prior_var", "outlier_margin")
    return spread(arrays).join(broadcast_if_small(needed), "gene").mapInPandas(fit, schema)


def _trimmed_mean(vals: np.ndarray, trim) -> np.ndarray:
    """Mean of each row's values (NaN is missing) without the share ``trim`` at either end."""
    ordered = np.sort(vals, axis=1)  # NaN last
    n = (~np.isnan(vals)).sum(1)
    cut = np.floor(n * trim)
    at = np.arange(vals.shape[1])[None, :]
    kept = (at >= cut[:, None]) & (at < (n - cut)[:, None])
    with np.errstate(invalid="ignore"):
        return np.where(kept, ordered, 0.0).sum(1) / np.where(n > 0, kept.sum(1), np.nan)


# Robust variance of a condition: (largest size, share trimmed at either end,
# factor that makes the trimmed squares of normal values average to their variance).
TRIMMED_VARIANCE = [(3, 1 / 3, 2.04), (23, 1 / 4, 1.86), (math.inf, 1 / 8, 1.51)]
ROBUST_DISPERSION_FLOOR = 0.04


def robust_dispersion(q, w, x, min_judged: int = 3) -> np.ndarray:
    """Moments dispersion of normalised counts that single outliers hardly move.

    The variance is the larger of the conditions' trimmed variances. A fitted
    dispersion would grow with an outlier and so hide it.
    """
    variance = np.zeros(len(q))
    for member in (w & (x > 0), w & (x <= 0)):
        n = member.sum(1)
        rule = np.searchsorted([size for size, _, _ in TRIMMED_VARIANCE], n)
        trim, factor = (np.array([r[i] for r in TRIMMED_VARIANCE])[rule] for i in (1, 2))
        values = np.where(member, q, np.nan)
        squares = (values - _trimmed_mean(values, trim)[:, None]) ** 2
        own = factor * _trimmed_mean(squares, trim)
        variance = np.where(n >= min_judged, np.fmax(variance, own), variance)
    mean = np.where(w, q, 0.0).sum(1) / np.maximum(w.sum(1), 1)
    with np.errstate(divide="ignore", invalid="ignore"):
        return np.fmax((variance - mean) / mean ** 2, ROBUST_DISPERSION_FLOOR)


def independent_filter(tests: DataFrame, alpha: float = 0.05, n_theta: int = 50) -> DataFrame:
    """Adjusted p-values after dropping low-mean genes at the cut-off with most discoveries.

    Candidate cut-offs are quantiles 0 .. 0.95 of base_mean; each is a group
    of the BH window, so all candidates are adjusted in one pass over a
    (candidates x genes) table, and the first cut-off with the most genes
    below ``alpha`` wins. Genes below the chosen cut-off get NULL padj.
    """
    thetas = [0.95 * i / (n_theta - 1) for i in range(n_theta)]
    valid = tests.where(F.col("pvalue").isNotNull())
    qs = valid.agg(F.percentile("base_mean", thetas).alias("_q")).first()["_q"]
    if qs is None:
        return tests.withColumn("padj", F.lit(None).cast("double"))
    cut_arr = F.array(*[F.lit(float(c)) for c in qs])
    cand = valid.select("gene", "base_mean", "pvalue").withColumn("theta", F.explode(F.filter(
        F.sequence(F.lit(0), F.lit(len(qs) - 1)), lambda i: F.col("base_mean") >= cut_arr[i])))
    adj = adjust_pvalues(cand, group_cols=["theta"])
    best = adj.groupBy("theta").agg(F.count_if(F.col("padj") < alpha).alias("_r")).orderBy(
        F.col("_r").desc(), F.col("theta")).first()
    chosen = adj.where(F.col("theta") == F.lit(best["theta"])).select("gene", "padj")
    return tests.join(chosen, "gene", "left")
