"""Whitening: vectors on uncorrelated axes of equal variance.

The covariance is gathered in two passes over the table as exact sums of whole numbers.  Only
that square matrix reaches the driver, where spectral divide and conquer splits it: the polar
factor of the shifted covariance gives the projector on the eigenvectors above the shift, which
parts the space into two invariant subspaces, and each is split again until every subspace is
one component.  The polar factors come from the dynamically weighted Halley iteration (QDWH).
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

EPS = float(np.finfo(float).eps)


@dataclass
class Whitener:
    """Centre and components of a table; ``axes`` holds one unit eigenvector per column."""

    n: int
    #: Whole numbers near the mean, and what the sums of all deviations from them are.
    origin: np.ndarray
    excess: list[int]
    values: np.ndarray
    axes: np.ndarray
    trace: float


def polar_factor(a: np.ndarray) -> np.ndarray:
    """Orthogonal polar factor of a symmetric matrix, by the QDWH iteration."""
    norm = np.linalg.norm(a)
    x, low, eye = a / norm, EPS, np.eye(len(a))
    for _ in range(20):
        d = np.cbrt(4 * (1 - low**2) / low**4)
        w = np.sqrt(1 + d) + np.sqrt(8 - 4 * d + 8 * (2 - low**2) / (low**2 * np.sqrt(1 + d))) / 2
        b = (w - 1) ** 2 / 4
        c = w + b - 1
        q, _ = np.linalg.qr(np.vstack((np.sqrt(c) * x, eye)))
        new = b / c * x + (w - b / c) / np.sqrt(c) * q[: len(a)] @ q[len(a) :].T
        new = (new + new.T) / 2
        low = min(1.0, low * (w + b * low**2) / (1 + c * low**2))
        moved, x = np.linalg.norm(new - x), new
        if 1 - low < 10 * EPS and moved < EPS ** (1 / 3):
            return x
    return x


def components(a: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues in falling order and unit eigenvectors of a symmetric matrix."""
    axes = np.hstack(_split(a, np.eye(len(a)), np.linalg.norm(a))) if len(a) else a
    values = np.einsum("ij,ij->j", axes, a @ axes)
    order = np.argsort(-values, kind="stable")
    return values[order], axes[:, order]


def _split(a: np.ndarray, basis: np.ndarray, scale: float) -> list[np.ndarray]:
    """Bases of the single components within the subspace that ``basis`` spans; ``a`` acts on it."""
    size = len(a)
    middle = np.trace(a) / size
    spread = np.linalg.norm(a - middle * np.eye(size))
    if size == 1 or spread <= 4 * EPS * size * scale:  # equal eigenvalues: any axes will do
        return [basis]
    # The mean of the eigenvalues lies strictly between them.  One that sits on the shift
    # belongs to neither side, so the shift then moves a little.
    for step in (0, 1, -1, 2, -2, 3, -3):
        sign = polar_factor(a - (middle + 0.01 * step * spread / size) * np.eye(size))
        projector = (sign + np.eye(size)) / 2
        above = round(np.trace(projector))
        if 0 < above < size and np.linalg.norm(projector @ projector - projector) < 1e-10:
            break
    else:
        raise ArithmeticError("the covariance could not be split")
    mixed = np.random.default_rng(0).normal(size=(size, size))
    for _ in range(2):
        mixed, _ = np.linalg.qr(np.hstack((projector @ mixed[:, :above], mixed[:, above:] - projector @ mixed[:, above:])))
    parts = []
    for q in (mixed[:, :above], mixed[:, above:]):
        own = q.T @ a @ q
        parts += _split((own + own.T) / 2, basis @ q, scale)
    return parts


def _pairs(batch: np.ndarray) -> pd.DataFrame:
    """Sums of products of each two columns, one row per pair."""
    i, j = np.triu_indices(batch.shape[1])
    return pd.DataFrame({"i": i, "j": j, "total": (batch.T @ batch)[i, j]})


def _matrix(sums: DataFrame, size: int, kind: type) -> np.ndarray:
    out = np.zeros((size, size), kind)
    for r in sums.groupBy("i", "j").agg(F.sum("total").alias("total")).collect():
        out[r.i, r.j] = out[r.j, r.i] = r.total
    return out


def learn_whitener(vectors: DataFrame, column: str = "embedding") -> Whitener | None:
    """Mean, covariance and components of all vectors of whole numbers in ``column``.

    Vectors are taken relative to the whole numbers nearest to their mean, so products stay small
    and their sums exact; what the mean differs from those numbers is taken off in whole numbers
    too.  Null vectors don't count, and of vectors of several lengths only the commonest does (the longest
    of equally common ones).  A table without vectors has no whitener.
    """
    lengths = vectors.where(F.size(column) > 0).groupBy(F.size(column).alias("size")).count()
    common = lengths.orderBy(F.desc("count"), F.desc("size")).first()
    if common is None:
        return None
    size, n = common
    same = vectors.where(F.size(column) == size).select(F.col(column).alias("v"))
    entries = same.select([F.sum(F.get("v", F.lit(i)).cast("decimal(19,0)")).alias(str(i)) for i in range(size)]).first()
    sums = [int(s) for s in entries]
    origin = np.array([(2 * s + n) // (2 * n) for s in sums], np.int64)
    excess = [s - n * int(o) for s, o in zip(sums, origin, strict=True)]

    def products(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = None
        for batch in batches:
            if len(batch):
                own = _pairs(np.stack(batch["v"].to_numpy()) - origin)
                total = own if total is None else total.assign(total=total["total"] + own["total"])
        if total is not None:
            yield total

    squares = _matrix(same.mapInPandas(products, "i int, j int, total long"), size, object)
    covariance = np.array([[(n * int(squares[i, j]) - excess[i] * excess[j]) / (n * n) for j in range(size)] for i in range(size)])
    values, axes = components(covariance)
    varied = values > EPS * size * max(values[0], 0)
    return Whitener(n, origin, excess, values[varied], axes[:, varied], float(np.trace(covariance)))


def whiten(vectors: DataFrame, whitener: Whitener | None, column: str = "embedding", most: int = 32) -> DataFrame:
    """``vectors`` with ``whitened``, an array of up to ``most`` entries, and ``deviation`` for ``column``.

    Entry k is the centred vector projected on the component of k-th largest variance, over
    that variance's root.  Components without variance have none.  ``deviation`` is the exact
    sum over dimensions of the squares of (n x - sum of all x), a decimal.  Vectors that the whitener
    doesn't fit are left out; columns named like the new ones are replaced.
    """
    if whitener is None:
        return vectors.where(F.lit(False)).withColumns({"whitened": F.array().cast("array<double>"), "deviation": F.lit(None).cast("decimal(38,0)")})
    origin, n = whitener.origin, whitener.n
    excess, scaled = np.array(whitener.excess), whitener.axes[:, :most] / np.sqrt(whitener.values[:most])

    @F.pandas_udf("struct<square long, cross long, whitened array<double>>")
    def project(v: pd.Series) -> pd.DataFrame:
        if not len(v):
            return pd.DataFrame({"square": [], "cross": [], "whitened": []})
        x = np.stack(v.to_numpy()) - origin
        return pd.DataFrame({"square": (x * x).sum(1), "cross": x @ excess, "whitened": list((x - excess / n) @ scaled)})

    whole = lambda x: F.lit(x).cast("decimal(38,0)")
    rows = vectors.where(F.size(column) == len(origin)).withColumn("_projected", project(column))
    # The square of n x - sum, in parts that longs can hold.
    part = F.col("_projected.square").cast("decimal(19,0)") * F.lit(n).cast("decimal(18,0)") - F.col("_projected.cross").cast("decimal(19,0)") * 2
    deviation = (part.cast("decimal(38,0)") * F.lit(n).cast("decimal(18,0)")).cast("decimal(38,0)") + whole(sum(e * e for e in whitener.excess))
    return rows.withColumns({"whitened": F.col("_projected.whitened"), "deviation": deviation.cast("decimal(38,0)")}).drop("_projected")


def identity_error(whitened: DataFrame, n: int, size: int) -> float:
    """Largest entry of the covariance of ``whitened.whitened`` minus the identity; 0 without components."""
    if not size:
        return 0.0

    def products(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):  # a column of ones gives the sums for the means
                yield _pairs(np.column_stack((np.stack(batch["whitened"].to_numpy()), np.ones(len(batch)))))

    sums = _matrix(whitened.select("whitened").mapInPandas(products, "i int, j int, total double"), size + 1, float) / n
    return float(np.abs(sums[:-1, :-1] - np.outer(sums[-1, :-1], sums[-1, :-1]) - np.eye(size)).max())


def whitened_components(vectors: DataFrame, column: str = "embedding", most: int = 32) -> DataFrame:
    """One row per vector and component, learned from the same vectors.

    Returns vec_id, component (from 1), n, deviation, whitened, the share ``explained`` of the whole
    variance, and ``identity_error``, how far the covariance of the result is from the identity.  A
    deviation beyond the range of longs is null; see :func:`whiten` for the rest.
    """
    whitener = learn_whitener(vectors, column)
    rows = whiten(vectors, whitener, column, most)
    values = [] if whitener is None else whitener.values[:most]
    n, trace = (0, 1.0) if whitener is None else (whitener.n, whitener.trace)
    error = identity_error(rows, n, len(values))
    explained = F.array(*[F.lit(float(v / trace)) for v in values]).cast("array<double>")
    return rows.select("vec_id", "deviation", F.posexplode("whitened").alias("at", "whitened")).select(
        "vec_id", (F.col("at") + 1).cast("int").alias("component"), F.lit(n).cast("long").alias("n"),
        F.col("deviation").try_cast("long").alias("deviation"), "whitened",
        F.get(explained, F.col("at")).alias("explained"), F.lit(error).alias("identity_error"))
