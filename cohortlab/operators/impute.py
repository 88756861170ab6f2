"""Nearest-neighbour imputation of missing gene-matrix cells.

A missing cell (gene g, sample s) of a cohort takes the plain mean of the
values in s of the 3 genes nearest to g among genes measured in s. The
distance between genes g and h is sqrt(m / n * sum of squared differences)
over the n samples where both have values (m = samples of the cohort);
genes sharing no sample are never donors, ties go to the smaller gene. A
cell with no donor takes the mean of its sample's values; a sample without
any value is dropped.

Exact search compares every incomplete gene with every gene. Genes and samples
are cut into blocks of fixed size; a block of incomplete genes meets each block
of candidate donors in one task a block of samples (a replicated equi-join on
block ids), so a gene is copied equally often however many samples there are.
Matrix products bound the distance of each pair of genes from below, and only
donors that may be among the nearest are measured exactly. With more than one
block of samples, the squared differences of all pairs are added up first and a
second meeting uses the sums. The 3 best donors of each missing cell are kept,
and the winners of the donor blocks are merged by a grouped aggregate, which
gives exactly the global 3 best.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortlab.functions.columns import seeded_hash
from cohortlab.functions.sizing import broadcast_if_small, exact_rank
from cohortlab.session import materialize, ship_library

N_NEIGHBORS = 3
# Samples of a block, cells of one side of a meeting, and the fewest blocks that the genes of a cohort are cut into.
BLOCK_SAMPLES = 4096
BLOCK_CELLS = 8_000_000
MIN_BLOCKS = 4
# Genes and samples that are multiplied at once, the most that rounding takes from such a product, as a share of the
# squares in it (3 * 128 terms, each rounded to 2 ** -24), and the number of donors measured first.
SLICE_GENES, SLICE_SAMPLES = 512, 128
ROUNDING = 1e-4
FIRST_DONORS = 12
MEETING = ["cohort", "a_block", "b_block"]

CANDIDATE_SCHEMA = "cohort string, gene string, j long, donor string, d double, v double"
SUMS_SCHEMA = "cohort string, a_block long, b_block long, genes array<string>, donors array<string>, ss binary, n binary"


def _side(pdf: pd.DataFrame, role: str, width: int) -> tuple[np.ndarray, np.ndarray]:
    """(genes in order, their values) of one side of a meeting; a cell without a value is NaN."""
    rows = pdf[pdf["role"] == role].sort_values("gene", kind="stable")
    x = np.full((len(rows), width), np.nan)
    if len(rows):
        x[np.repeat(np.arange(len(rows)), rows["at"].map(len)), np.concatenate(rows["at"].to_numpy())] = np.concatenate(
            rows["vals"].to_numpy())
    return rows["gene"].to_numpy(), x


def _differences(xa: np.ndarray, xb: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(sum of squared differences, samples in common) of every gene of ``xa`` with every gene of ``xb``."""
    mb = ~np.isnan(xb)
    xb0 = np.where(mb, xb, 0.0)
    ss, n = np.zeros((len(xa), len(xb))), np.zeros((len(xa), len(xb)), np.int32)
    for i, xg in enumerate(xa):
        both = mb & ~np.isnan(xg)
        diff = np.where(both, xb0 - np.nan_to_num(xg), 0.0)
        ss[i], n[i] = np.einsum("ij,ij->i", diff, diff), both.sum(axis=1)
    return ss, n


def _partial_sums(width: int):
    def kernel(pdf: pd.DataFrame) -> pd.DataFrame:
        (genes, xa), (donors, xb) = _side(pdf, "A", width), _side(pdf, "B", width)
        ss, n = _differences(xa, xb)
        return pd.DataFrame({**{c: [pdf[c].iloc[0]] for c in MEETING}, "genes": [genes], "donors": [donors],
                             "ss": [ss.tobytes()], "n": [n.tobytes()], "s_block": [pdf["s_block"].iloc[0]]})
    return kernel


def _total_sums(pdf: pd.DataFrame) -> pd.DataFrame:
    """The sums of all blocks of samples; a gene without cells in a block adds nothing there."""
    genes, donors = (np.unique(np.concatenate(pdf[c].to_numpy())) for c in ("genes", "donors"))
    ss, n = np.zeros((len(genes), len(donors))), np.zeros((len(genes), len(donors)), np.int32)
    for row in pdf.sort_values("s_block").itertuples():
        place = np.ix_(np.searchsorted(genes, row.genes), np.searchsorted(donors, row.donors))
        shape = len(row.genes), len(row.donors)
        ss[place] += np.frombuffer(row.ss).reshape(shape)
        n[place] += np.frombuffer(row.n, np.int32).reshape(shape)
    return pd.DataFrame({**{c: [pdf[c].iloc[0]] for c in MEETING}, "genes": [genes], "donors": [donors],
                         "ss": [ss.tobytes()], "n": [n.tobytes()]})


def _least_distances(xa: np.ndarray, xb: np.ndarray, samples: float) -> np.ndarray:
    """A lower bound of the squared distance of every gene of ``xa`` to every gene of ``xb``.

    Matrix products in single precision give the sums of squared differences
    but for rounding, whose most is taken off. Each covers few samples, which
    keeps that small. Genes without a sample in common are infinitely far.
    """
    top = max(np.nanmax(np.abs(x), initial=0) for x in (xa, xb))
    if not 0 < top < 1e140:  # the squares have no range left: nothing is known
        return np.zeros((len(xa), len(xb)))

    def halves(x):
        known, x = ~np.isnan(x), np.nan_to_num(x / top).astype(np.float32)
        return known.astype(np.float32), x, x * x

    ma, a, a2 = halves(xa)
    least = np.empty((len(xa), len(xb)))
    for at in range(0, len(xb), SLICE_GENES):
        mb, b, b2 = halves(xb[at:at + SLICE_GENES])
        ss = -ROUNDING * (a2.sum(1, dtype=float)[:, None] + b2.sum(1, dtype=float)) - 1e-30
        for s in range(0, a.shape[1], SLICE_SAMPLES):
            c = slice(s, s + SLICE_SAMPLES)
            ss += np.hstack([a2[:, c], ma[:, c], -2 * a[:, c]]) @ np.hstack([mb[:, c], b2[:, c], b[:, c]]).T
        n = ma @ mb.T
        np.maximum(ss, 0, out=ss)
        with np.errstate(divide="ignore", invalid="ignore"):
            ss *= samples * top * top / n
        ss[n == 0] = np.inf
        least[:, at:at + SLICE_GENES] = ss
    return least


def _nearest(x: np.ndarray, gene: str, missing: np.ndarray, least: np.ndarray, donors: np.ndarray, xb: np.ndarray,
             samples: float, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(place in ``missing``, donor, distance) of the k nearest donors of each missing cell of one gene.

    Donors are measured in order of ``least``, until none of the others can be as near as those found.
    """
    take = FIRST_DONORS
    while True:
        if take < len(donors):
            near = np.argpartition(least, take)
            beyond, near = least[near[take]], np.sort(near[:take])
        else:
            beyond, near = np.inf, np.arange(len(donors))
        ss, n = (v[0] for v in _differences(x[None], xb[near]))
        d = np.where((n > 0) & (donors[near] != gene), np.sqrt(samples / np.maximum(n, 1) * ss), np.inf)
        order = np.argsort(d, kind="stable")
        able = ~np.isnan(xb[np.ix_(near[order], missing)]) & np.isfinite(d[order])[:, None]
        rank = np.cumsum(able, axis=0)
        rows, cols = np.nonzero(able & (rank <= k))
        if beyond == np.inf or (rank[-1].min() >= k and d[order[rows.max()]] ** 2 < beyond * (1 - 1e-9)):
            return cols, near[order[rows]], d[order[rows]]
        take *= 8


def _block_candidates(k: int, width: int):
    def kernel(pdf: pd.DataFrame) -> pd.DataFrame:
        (genes, xa), (donors, xb) = _side(pdf, "A", width), _side(pdf, "B", width)
        if not len(genes) or not len(donors):
            return _empty_candidates()
        samples = float(pdf["m"].max())
        first = int(pdf["s_block"].iloc[0]) * width
        real = int(pdf["last"].max()) - first + 1
        sums = pdf[pdf["role"] == "D"]
        found = list(_from_sums(sums.iloc[0], genes, xa[:, :real], donors, xb, samples, k) if len(sums)
                     else _from_values(genes, xa, real, donors, xb, samples, k))
        if not found:
            return _empty_candidates()
        i, sample, donor, d = (np.concatenate(x) for x in zip(*found))
        return pd.DataFrame({"cohort": pdf["cohort"].iloc[0], "gene": genes[i], "j": first + sample,
                             "donor": donors[donor], "d": d, "v": xb[donor, sample]})
    return kernel


def _from_values(genes, xa, real, donors, xb, samples, k):
    """(gene, sample, donor, distance) of the best donors, for genes whose samples all lie in one block."""
    for at in range(0, len(genes), 4 * SLICE_GENES):
        part = xa[at:at + 4 * SLICE_GENES]
        least = _least_distances(part, xb, samples)
        for i, x in enumerate(part, at):
            missing = np.flatnonzero(np.isnan(x[:real]))
            if len(missing):
                cols, donor, d = _nearest(x, genes[i], missing, least[i - at], donors, xb, samples, k)
                yield np.full(len(cols), i), missing[cols], donor, d


def _from_sums(row, genes, xa, donors, xb, samples, k):
    """The same from sums of squared differences that cover all blocks of samples."""
    place = np.ix_(np.searchsorted(row["genes"], genes), np.searchsorted(row["donors"], donors))
    shape = len(row["genes"]), len(row["donors"])
    ss = np.frombuffer(row["ss"]).reshape(shape)[place]
    n = np.frombuffer(row["n"], np.int32).reshape(shape)[place]
    distance = np.where((n > 0) & (genes[:, None] != donors), np.sqrt(samples / np.maximum(n, 1) * ss), np.inf)
    measured = ~np.isnan(xb)
    for i, d in enumerate(distance):
        missing = np.flatnonzero(np.isnan(xa[i]))
        order = np.argsort(d, kind="stable")
        able = measured[order][:, missing] & np.isfinite(d[order])[:, None]
        rows, cols = np.nonzero(able & (np.cumsum(able, axis=0) <= k))
        yield np.full(len(rows), i), missing[cols], order[rows], d[order[rows]]


def _empty_candidates() -> pd.DataFrame:
    return pd.DataFrame({
        "cohort": pd.Series([], dtype=object), "gene": pd.Series([], dtype=object),
        "j": pd.Series([], dtype="int64"), "donor": pd.Series([], dtype=object),
        "d": pd.Series([], dtype="float64"), "v": pd.Series([], dtype="float64"),
    })


def knn_impute(matrix: DataFrame, k: int = N_NEIGHBORS, keep_empty_samples: bool = False,
               block_cells: int = BLOCK_CELLS, block_samples: int = BLOCK_SAMPLES) -> DataFrame:
    """Fill NULL cells of (cohort, gene, sample_id, sample_ord, value) from the k nearest genes."""
    # Two small tables answer all later questions about genes and samples without another pass over the cells.
    by_gene = materialize(matrix.groupBy("cohort", "gene").agg(F.bool_or(F.col("value").isNull()).alias("incomplete")))
    by_sample = materialize(matrix.groupBy("cohort", "sample_id").agg(
        F.min("sample_ord").alias("sample_ord"), F.avg("value").alias("_smean"), F.count("value").alias("_nvals")))
    m_rows = {r["cohort"]: r["m"] for r in by_sample.groupBy("cohort").agg(F.count("sample_id").alias("m")).collect()}
    if not m_rows:
        return matrix
    stats = by_gene.groupBy("cohort").agg(
        F.count("gene").alias("n_genes"), F.count(F.when(F.col("incomplete"), F.col("gene"))).alias("n_inc")).collect()
    n_genes = {r["cohort"]: r["n_genes"] for r in stats}
    n_inc = {r["cohort"]: r["n_inc"] for r in stats if r["n_inc"] > 0}
    n_samples = sum(m_rows.values())
    if not n_inc:
        return matrix if keep_empty_samples else _drop_empty(matrix, n_samples)
    # Each cohort is cut into at least MIN_BLOCKS blocks per side, so the block pairs spread the work over tasks even
    # when the genes would fit in one.
    width = min(block_samples, max(m_rows.values()))
    by_spread = -(-max(n_genes.values()) // MIN_BLOCKS)
    block = int(max(16, min(1 << 14, block_cells // width, by_spread)))

    indexed = materialize(exact_rank(by_sample.withColumn("_h", seeded_hash(0, F.col("sample_id"))),
                                     ["cohort"], "_h", "sample_id", "_r").select(
        "cohort", "sample_id", (F.col("_r") - 1).alias("j"), "_smean", "_nvals"))

    def per_cohort(numbers: dict[str, int]) -> Column:
        return F.create_map(*[x for c, n in numbers.items() for x in (F.lit(c), F.lit(n))])[F.col("cohort")].cast("long")

    places = broadcast_if_small(indexed, bound=n_samples)
    cells = matrix.join(places.select("cohort", "sample_id", "j"), ["cohort", "sample_id"]).select(
        "cohort", "gene", F.floor(F.col("j") / width).alias("s_block"), "j", "value")
    cell = F.struct((F.col("j") % width).cast("smallint").alias("at"), F.coalesce("value", F.lit(float("nan"))).alias("value"))
    # Cells are dealt by gene first, so that they are sorted once, where their lists are built. Both sides read the lists.
    genes = materialize(
        cells.repartition("cohort", "gene", "s_block").groupBy("cohort", "gene", "s_block")
        .agg(F.collect_list(cell).alias("_c"))
        .join(broadcast_if_small(by_gene.where("incomplete"), bound=sum(n_inc.values())), ["cohort", "gene"], "left")
        .withColumn("m", per_cohort(m_rows)).withColumn("last", F.col("m") - 1)
        .select("cohort", "gene", "s_block", "m", "last", "incomplete", F.col("_c.at").alias("at"), F.col("_c.value").alias("vals"))
    )
    nb, na = (per_cohort({c: max(1, -(-n // block)) for c, n in numbers.items()}) for numbers in (n_genes, n_inc))
    slot = F.pmod(F.xxhash64("gene"), F.lit(1 << 30))
    columns = ["cohort", "gene", "s_block", "m", "last", "at", "vals"]
    role_b = genes.select(*columns, (slot % nb).alias("b_block"), F.explode(F.sequence(F.lit(0).cast("long"), na - 1)).alias("a_block"),
                          F.lit("B").alias("role"))
    role_a = genes.where("incomplete").select(
        *columns, F.explode(F.sequence(F.lit(0).cast("long"), nb - 1)).alias("b_block"), (slot % na).alias("a_block"), F.lit("A").alias("role"))
    pairs = role_a.unionByName(role_b)
    # One partition or more for every meeting: by their bytes alone, few tasks would get them all.
    meetings = sum(-(-n // block) * -(-n_genes[c] // block) * -(-m_rows[c] // width) for c, n in n_inc.items())
    ship_library(matrix.sparkSession)
    if max(m_rows.values()) > width:
        parts = pairs.groupBy(*MEETING, "s_block").applyInPandas(_partial_sums(width), SUMS_SCHEMA + ", s_block long")
        sums = parts.groupBy(*MEETING).applyInPandas(_total_sums, SUMS_SCHEMA)
        blocks = F.sequence(F.lit(0).cast("long"), F.floor((per_cohort(m_rows) - 1) / width))
        pairs = pairs.unionByName(sums.select("*", F.explode(blocks).alias("s_block"), F.lit("D").alias("role")), allowMissingColumns=True)
    candidates = pairs.repartition(2 * meetings, *MEETING, "s_block").groupBy(*MEETING, "s_block").applyInPandas(_block_candidates(k, width), CANDIDATE_SCHEMA)

    best = candidates.groupBy("cohort", "gene", "j").agg(
        F.slice(F.array_sort(F.collect_list(F.struct("d", "donor", "v"))), 1, k).alias("_top"))
    filled = best.select(
        "cohort", "gene", "j",
        (F.aggregate(F.col("_top"), F.lit(0.0), lambda acc, x: acc + x["v"]) / F.size("_top")).alias("_knn"))

    # Only missing cells meet their new values; all others pass as they are, without a shuffle.
    gaps = matrix.where(F.col("value").isNull()).join(places, ["cohort", "sample_id"]).join(
        filled, ["cohort", "gene", "j"], "left")
    if not keep_empty_samples:
        gaps = gaps.where(F.col("_nvals") > 0)
    value = F.coalesce(F.col("_knn"), F.col("_smean"))
    return matrix.where(F.col("value").isNotNull()).dropna(subset=["cohort", "sample_id"]).unionByName(
        gaps.select(*[value.alias(c) if c == "value" else F.col(c) for c in matrix.columns]))


def _drop_empty(matrix: DataFrame, n_samples: int) -> DataFrame:
    has = matrix.groupBy("cohort", "sample_id").agg(F.count("value").alias("_n")).where(F.col("_n") > 0)
    return matrix.join(broadcast_if_small(has.select("cohort", "sample_id"), bound=n_samples),
                       ["cohort", "sample_id"], "left_semi")
