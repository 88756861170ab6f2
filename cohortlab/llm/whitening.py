"""Whitened principal components of embeddings by a distributed Jacobi-Davidson iteration.

The covariance matrix is never built: a job multiplies it with a few vectors at
a time, each task centring its rows before it multiplies them. The search space
grows by solutions of the projected correction equations, which an inner MINRES
finds with such products for all open components at once. Rayleigh-Ritz on the
search space gives the components; those whose residual has reached double
precision are locked, and the iteration ends when all are.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlab.session import materialize, ship_library

SCALE, OFFSET = 1024, 100_000
COMPONENTS = 8
# Values in a stored block of rows; a product reads one block at a time.
BLOCK_VALUES = 1 << 19
# From here on, neighbouring doubles are further apart than the whole numbers they are turned into.
LARGEST_ENTRY = float(1 << 42)
INNER_STEPS, OUTER_STEPS = 4, 500
# Residuals are judged against the largest eigenvalue.
TOLERANCE = 1e-14
# A component with less than this share of the largest eigenvalue has no variance beyond rounding.
NO_VARIANCE = 1e-12

Product = Callable[[np.ndarray], np.ndarray]


def orthonormal(vectors: np.ndarray, *others: np.ndarray) -> np.ndarray:
    """An orthonormal basis of what ``vectors`` add to the span of ``others``."""
    for _ in range(2):
        for other in others:
            vectors = vectors - other @ (other.T @ vectors)
        length = np.linalg.norm(vectors, axis=0)
        vectors = vectors[:, length > 1e-300] / length[length > 1e-300]
        basis, weights, _ = np.linalg.svd(vectors, full_matrices=False)
        vectors = basis[:, weights > 1e-10]
    return vectors


def minres(multiply: Product, right: np.ndarray, steps: int, tolerance: float) -> np.ndarray:
    """Approximate solutions of one symmetric system per column of ``right``, by Lanczos steps taken together."""
    beta = np.linalg.norm(right, axis=0)
    start, alive = beta.copy(), beta > 0
    before, v = np.zeros_like(right), right / np.where(alive, beta, 1)
    solution, w, w_before = (np.zeros_like(right) for _ in range(3))
    rest, beta = beta, np.zeros_like(beta)
    cos, sin, cos_before, sin_before = np.ones_like(beta), np.zeros_like(beta), np.ones_like(beta), np.zeros_like(beta)
    for _ in range(steps):
        u = multiply(v) - before * beta
        alpha = (u * v).sum(0)
        u -= v * alpha
        following = np.linalg.norm(u, axis=0)
        # The last column of the tridiagonal matrix, turned by the two rotations before it and then by a new one.
        third, second = sin_before * beta, cos * cos_before * beta + sin * alpha
        first = cos * alpha - sin * cos_before * beta
        length = np.hypot(first, following)
        alive &= length > 0
        length = np.where(alive, length, 1)
        cos_before, sin_before, cos, sin = cos, sin, first / length, following / length
        w, w_before = (v - w * second - w_before * third) / length, w
        solution += np.where(alive, cos * rest, 0) * w
        rest = np.where(alive, -sin * rest, 0)
        alive &= following > 1e-14 * np.abs(alpha)
        if (np.abs(rest) <= tolerance * start).all() or not alive.any():
            break
        before, v, beta = v, np.where(alive, u / np.where(following > 0, following, 1), 0), following
    return solution


def leading_components(multiply: Product, size: int, wanted: int, seed: int = 7) -> tuple[np.ndarray, np.ndarray]:
    """(eigenvalues, unit eigenvectors in columns) of the largest ``wanted`` eigenvalues of a covariance matrix."""
    wanted = min(wanted, size)
    locked, found = np.zeros((size, 0)), np.zeros(0)
    basis = orthonormal(np.random.default_rng(seed).standard_normal((size, min(size, 2 * wanted))))
    image = multiply(basis)
    for _ in range(OUTER_STEPS):
        small = basis.T @ image
        values, turn = np.linalg.eigh((small + small.T) / 2)
        values, turn = values[::-1], turn[:, ::-1]
        open_ = wanted - len(found)
        vectors, products = basis @ turn, image @ turn
        residual = products[:, :open_] - vectors[:, :open_] * values[:open_]
        residual -= locked @ (locked.T @ residual)
        largest = max(values[0], *found, 0.0)
        error = np.linalg.norm(residual, axis=0)
        done = int(np.argmin(np.append(error <= TOLERANCE * largest, False)))
        if len(found) + basis.shape[1] == size:
            done = open_
        locked, found = np.hstack([locked, vectors[:, :done]]), np.append(found, values[:done])
        if len(found) == wanted:
            order = np.argsort(-found, kind="stable")
            return found[order], locked[:, order]
        keep = slice(done, done + 4 * wanted)
        basis, image = vectors[:, keep], products[:, keep]
        near, target, residual = vectors[:, done:open_], values[done:open_], residual[:, done:]

        def project(x):
            x = x - locked @ (locked.T @ x)
            return x - near * (near * x).sum(0)

        def corrected(x):
            x = project(x)
            return project(multiply(x) - x * target)

        step = orthonormal(project(minres(corrected, project(-residual), INNER_STEPS, 0.05)), locked, basis)
        if not step.shape[1]:
            step = orthonormal(np.random.default_rng(len(found)).standard_normal((size, wanted)), locked, basis)
        basis, image = np.hstack([basis, step]), np.hstack([image, multiply(step)])
    raise RuntimeError(f"{wanted - len(found)} components did not reach double precision in {OUTER_STEPS} steps")


class Centre:
    """Exact totals of the scaled vectors; rows are centred as whole numbers first, so nothing cancels."""

    def __init__(self, n: int, totals: list[int]):
        self.n = n
        self.base = np.array([t // n for t in totals], np.int64)
        self.rest = [t % n for t in totals]
        self.fraction = np.array([r / n for r in self.rest])

    def rows(self, x: np.ndarray) -> np.ndarray:
        return (x - self.base) - self.fraction

    def deviations(self, x: np.ndarray) -> list[int]:
        """Exact sum over dimensions of (n * x - total) ** 2 for each row."""
        x = x - self.base
        if not x.size:
            return [0] * len(x)
        if self.n * (int(np.abs(x).max()) + 1) < 1 << 52 and x.shape[1] <= 1 << 10:
            high, low = np.divmod(self.n * x - np.array(self.rest), 1 << 26)
            parts = ((high * high).sum(1), (high * low).sum(1), (low * low).sum(1))
            return [(a << 52) + (b << 27) + c for a, b, c in zip(*(p.tolist() for p in parts))]
        exact = self.n * x.astype(object) - np.array(self.rest, object)
        return (exact * exact).sum(1).tolist()


def _scaled(vectors: DataFrame, vector_col: str) -> DataFrame:
    """Rows whose vector is complete and of the commonest length, with the vector ``x`` in whole numbers."""
    value = F.col(vector_col).cast("array<double>")
    whole = F.forall(value, lambda c: F.coalesce(F.abs(c) < LARGEST_ENTRY, F.lit(False)))
    vectors = vectors.where(F.col(vector_col).isNotNull() & (F.size(vector_col) > 0) & whole)
    length = vectors.groupBy(F.size(vector_col).alias("d")).count().orderBy(F.desc("count"), F.desc("d")).first()
    return vectors.where(F.size(vector_col) == (length["d"] if length else 0)).withColumn(
        "x", F.transform(value, lambda c: F.floor(SCALE * c) + OFFSET))


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def whitened_components(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding",
                        components: int = COMPONENTS) -> DataFrame:
    """Per vector and component: its whitened score, with the figures of the fit.

    Columns are the id, ``component`` (from 1, by falling variance), ``n``
    vectors in the fit, ``deviation`` (exact squared distance from the mean in
    units of 1/n), ``whitened``, ``explained`` (the component's share of the
    variance) and ``identity_error`` (largest deviation of the scores'
    covariance from the identity). Entries are scaled by 1024 and rounded down
    to whole numbers before all else.

    Vectors that are null or empty, hold a null, an infinite entry or one
    beyond 2 ** 42, or have another length than most are left out. Repeated
    rows count as often as they occur, and a row without an id is an ordinary
    row. Components without variance are left out, so equal vectors give no
    rows. Other columns are not read.
    """
    ship_library(vectors.sparkSession)
    rows = _scaled(vectors.select(F.col(id_col).alias("id"), F.col(vector_col).alias("vector")), "vector").select("id", "x")

    def store(batches):
        for batch in batches:
            x = _matrix(batch.column(0)) if batch.num_rows else np.zeros((0, 1), np.int64)
            step = max(1, BLOCK_VALUES // x.shape[1])
            parts = [x[i:i + step] for i in range(0, len(x), step)]
            yield pa.RecordBatch.from_pydict({"n": pa.array(map(len, parts), pa.int64()),
                                              "x": pa.array([p.tobytes() for p in parts], pa.binary())})

    blocks = materialize(rows.select("x").mapInArrow(store, "n long, x binary"))

    def total(kernel: Callable[[np.ndarray], np.ndarray], width: int, kind: str = "double") -> np.ndarray:
        """The sum over all blocks of the arrays, ``width`` numbers wide, that ``kernel`` makes of them."""
        names = [f"v{i}" for i in range(width)]

        def add(batches):
            part = None
            for batch in batches:
                for n, x in zip(*(c.to_pylist() for c in batch.columns)):
                    result = kernel(np.frombuffer(x, np.int64).reshape(n, -1))
                    part = result if part is None else part + result
            if part is not None:
                yield pa.RecordBatch.from_arrays([pa.array(range(len(part)), pa.int32()), *map(pa.array, part.T)], ["row", *names])

        sums = (blocks.mapInArrow(add, "row int, " + ", ".join(f"{c} {kind}" for c in names))
                .groupBy("row").agg(*(F.sum(c).alias(c) for c in names)).toPandas().sort_values("row"))
        return sums[names].to_numpy()

    n = int(blocks.agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0])
    if not n:
        return _projected(rows, id_col, None)
    # Summed in two halves, so that long totals stay exact.
    halves = total(lambda x: np.stack([(x >> 26).sum(0), (x & ((1 << 26) - 1)).sum(0)], 1), 2, "long")
    centre = Centre(n, [(int(a) << 26) + int(b) for a, b in halves])

    def product(w: np.ndarray) -> np.ndarray:
        def kernel(x):
            x = centre.rows(x)
            return x.T @ (x @ w)
        return total(kernel, w.shape[1]) / n

    variance = float(total(lambda x: (centre.rows(x) ** 2).sum(0)[:, None], 1).sum()) / n
    values, axes = leading_components(product, len(centre.base), components)
    real = values > NO_VARIANCE * max(values[0], 0.0)
    values, axes = values[real], axes[:, real] / np.sqrt(values[real])
    if not len(values):
        return _projected(rows, id_col, None)

    def moments(x):
        scores = centre.rows(x) @ axes
        return scores.T @ np.hstack([scores, np.ones((len(scores), 1))])

    sums = total(moments, len(values) + 1) / n
    covariance = sums[:, :-1] - np.outer(sums[:, -1], sums[:, -1])
    error = float(np.abs(covariance - np.eye(len(values))).max())
    return _projected(rows, id_col, (centre, axes, values / variance, error))


def _projected(rows: DataFrame, id_col: str, fit: tuple | None) -> DataFrame:
    """The result rows of a fit (centre, scaled axes, shares of the variance, identity error), or none."""

    def project(batches):
        for batch in batches:
            if fit is None or not batch.num_rows:
                continue
            centre, axes, explained, error = fit
            k, x = axes.shape[1], _matrix(batch.column(1))
            deviation = pa.array(centre.deviations(x), pa.decimal128(38, 0))
            of = pa.array(np.repeat(np.arange(len(x)), k))
            yield pa.RecordBatch.from_pydict({
                id_col: batch.column(0).take(of), "component": np.tile(np.arange(1, k + 1, dtype=np.int32), len(x)),
                "n": np.full(len(of), centre.n), "deviation": deviation.take(of),
                "whitened": (centre.rows(x) @ axes).ravel(), "explained": np.tile(explained, len(x)),
                "identity_error": np.full(len(of), error)})

    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(project, f"`{id_col}` {kind}, component int, n long, deviation decimal(38,0), whitened double, "
                                    "explained double, identity_error double")
