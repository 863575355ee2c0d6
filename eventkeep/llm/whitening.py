"""Whitened vectors: leading principal components from a distributed covariance.

Spark sums the vectors and the products of their centred entries. That leaves a
square matrix as wide as a vector, whatever the number of rows, and its leading
eigenvectors are found here: Householder reflections make it tridiagonal, Sturm
counts with bisection give the eigenvalues, inverse iteration the vectors. All
rows are then projected with the broadcast components.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventkeep.llm.common import stored

COMPONENTS = 32
#: Embeddings are taken in steps of 1/64, shifted to be positive.
STEPS, SHIFT = 64, 1_000_000


# ---------------------------------------------------------------------------
# eigenvectors of a symmetric matrix


def tridiagonal(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Diagonal and off-diagonal of a similar tridiagonal matrix, and the basis that makes it so."""
    a, size = matrix.copy(), len(matrix)
    basis = np.eye(size)
    for k in range(size - 2):
        mirror = a[k + 1 :, k].copy()
        length = np.linalg.norm(mirror)
        if not np.any(mirror[1:]):
            continue
        mirror[0] += np.copysign(length, mirror[0])
        mirror /= np.linalg.norm(mirror)
        a[k + 1 :] -= 2 * np.outer(mirror, mirror @ a[k + 1 :])
        a[:, k + 1 :] -= 2 * np.outer(a[:, k + 1 :] @ mirror, mirror)
        basis[:, k + 1 :] -= 2 * np.outer(basis[:, k + 1 :] @ mirror, mirror)
    return np.diag(a).copy(), np.diag(a, -1).copy(), basis


def smaller_eigenvalues(diagonal: np.ndarray, beside: np.ndarray, than: np.ndarray) -> np.ndarray:
    """How many eigenvalues lie below each number of ``than``: the negative pivots of a Sturm sequence."""
    tiny = np.finfo(float).tiny * max(1.0, float(np.max(beside**2, initial=0)))
    pivot, found = np.full(len(than), 1.0), np.zeros(len(than), int)
    for d, e in zip(diagonal, [0.0, *beside]):
        pivot = d - than - e * e / pivot
        pivot = np.where(np.abs(pivot) < tiny, -tiny, pivot)
        found += pivot < 0
    return found


def leading_eigenvalues(diagonal: np.ndarray, beside: np.ndarray, count: int) -> np.ndarray:
    """The ``count`` greatest eigenvalues, falling, each halved in until its bounds are neighbours."""
    size = len(diagonal)
    radius = np.abs(np.append(beside, 0)) + np.abs(np.append(0, beside))
    low = np.full(count, (diagonal - radius).min())
    high = np.full(count, (diagonal + radius).max())
    rank = size - np.arange(count)  # so many eigenvalues lie at or below the wanted one
    for _ in range(200):
        middle = low + (high - low) / 2
        if np.all((middle <= low) | (middle >= high)):
            break
        above = smaller_eigenvalues(diagonal, beside, middle) >= rank
        high, low = np.where(above, middle, high), np.where(above, low, middle)
    return low + (high - low) / 2


def solved(diagonal: np.ndarray, beside: np.ndarray, shift: float, right: np.ndarray) -> np.ndarray:
    """``x`` of (T - shift) x = right, by elimination with row exchange; zero pivots are made tiny.

    Expects entries scaled to at most about 1.
    """
    size, x = len(diagonal), right.copy()
    main, upper, second = diagonal - shift, np.append(beside, 0.0), np.zeros(size)
    tiny = np.finfo(float).eps * max(np.abs(diagonal).max(), np.abs(beside).max(initial=0), 1.0)
    for i in range(size - 1):
        below = beside[i]
        if abs(below) > abs(main[i]):
            factor = main[i] / below
            main[i], main[i + 1], upper[i] = below, upper[i] - factor * main[i + 1], main[i + 1]
            second[i], upper[i + 1] = upper[i + 1], -factor * upper[i + 1]
            x[i], x[i + 1] = x[i + 1], x[i] - factor * x[i + 1]
        else:
            main[i] = main[i] if abs(main[i]) > tiny else tiny
            factor = below / main[i]
            main[i + 1] -= factor * upper[i]
            x[i + 1] -= factor * x[i]
    for i in range(size - 1, -1, -1):
        rest = x[i] - (upper[i] * x[i + 1] if i + 1 < size else 0) - (second[i] * x[i + 2] if i + 2 < size else 0)
        x[i] = rest / (main[i] if abs(main[i]) > tiny else tiny)
    return x


def leading_eigenvectors(matrix: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """The greatest ``count`` eigenvalues of a symmetric matrix, falling, and their unit vectors as columns.

    Inverse iteration gives nearly parallel vectors for close eigenvalues, so
    within such a cluster each vector is made orthogonal to those before it.
    """
    size = len(matrix)
    scale = np.abs(matrix).max(initial=0) or 1.0
    diagonal, beside, basis = tridiagonal(matrix / scale)
    values = leading_eigenvalues(diagonal, beside, min(count, size))
    norm = np.abs(diagonal).max() + 2 * np.abs(beside).max(initial=0)
    found = np.empty((size, len(values)))
    draw, first = np.random.default_rng(0), 0
    for k, value in enumerate(values):
        if k and values[k - 1] - value > 1e-3 * norm:
            first = k
        cluster = found[:, first:k]
        vector = draw.standard_normal(size)
        for _ in range(5):
            vector = solved(diagonal, beside, value, vector / np.linalg.norm(vector))
            vector /= np.abs(vector).max()
            for _ in range(2):
                vector -= cluster @ (cluster.T @ vector)
        found[:, k] = vector / np.linalg.norm(vector)
    return values * scale, basis @ found


# ---------------------------------------------------------------------------
# sums over all rows


def entries(column: pa.Array, size: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, size)


def column_sums(vectors: DataFrame, size: int, kind: str) -> tuple[int, np.ndarray]:
    """The number of vectors and the sum of each entry (long sums are exact)."""

    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            total = entries(batch.column(0), size).sum(0)
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(size)), pa.array(total), pa.array([batch.num_rows] * size)], names=["entry", "total", "n"])

    sums = vectors.mapInArrow(partial, f"entry long, total {kind}, n long").groupBy("entry").agg(F.sum("total").alias("total"), F.sum("n").alias("n"))
    rows = sorted(sums.collect())  # one for each entry of a vector
    return (rows[0]["n"], np.array([r["total"] for r in rows])) if rows else (0, np.zeros(size))


def covariance(vectors: DataFrame, size: int, kind: str) -> tuple[int, np.ndarray, np.ndarray]:
    """Number, entry sums and covariance of the vectors, each centred before it is multiplied."""
    n, sums = column_sums(vectors, size, kind)
    above = np.triu_indices(size)

    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        products = np.zeros((size, size))
        for batch in batches:
            centred = centre(entries(batch.column(0), size), n, sums)
            products += centred.T @ centred
        yield pa.RecordBatch.from_arrays([pa.array(above[0]), pa.array(above[1]), pa.array(products[above])], names=["i", "j", "part"])

    matrix = np.zeros((size, size))
    for i, j, total in vectors.mapInArrow(partial, "i long, j long, part double").groupBy("i", "j").agg(F.sum("part")).collect():
        matrix[i, j] = matrix[j, i] = total / n
    return n, sums, matrix


def centre(x: np.ndarray, n: int, sums: np.ndarray) -> np.ndarray:
    """``x`` less the mean. Whole numbers are subtracted exactly, where they fit, and divided last."""
    if x.dtype.kind == "i" and n * max(float(np.abs(x).max(initial=0)), 1.0) < 2**62:
        return (n * x - sums) / n
    return x - sums / n


# ---------------------------------------------------------------------------
# whitening


def whitened(vectors: DataFrame, components: int = COMPONENTS) -> DataFrame:
    """Project ``vectors`` (vec_id, x: array of long) on their leading components, each to variance 1.

    Returns vec_id, n, deviation (the squared length of n*x less the sums; null
    beyond a long), whitened and explained (arrays, one number for each
    component) and identity_error, the largest entry by which the covariance of
    the results differs from the identity.

    Vectors that are null or hold nulls are left out. So are those of another
    length than most have (of equally frequent lengths the greater counts), as
    no common covariance exists. Components without variance can't be whitened
    and are left out too. Repeated rows count and are returned each time.
    """
    spark = vectors.sparkSession
    whole = vectors.where("x is not null and not exists(x, v -> v is null)")
    lengths = whole.groupBy(F.size("x").alias("size")).count().orderBy(F.desc("count"), F.desc("size")).limit(1).collect()
    size = lengths[0]["size"] if lengths else 0
    shape = "vec_id long, n long, deviation long, whitened array<double>"
    empty = spark.createDataFrame([], shape + ", explained array<double>, identity_error double")
    if not size:
        return empty
    fit = whole.where(F.size("x") == size).select("vec_id", "x")
    n, sums, matrix = covariance(fit.select("x"), size, "long")
    values, axes = leading_eigenvectors(matrix, components)
    usable = values > size * np.finfo(float).eps * max(values[0], 0)
    if not usable.any():
        return empty
    values, axes = values[usable], axes[:, usable]
    shared = spark.sparkContext.broadcast(axes / np.sqrt(values))  # as wide as a vector

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = entries(batch.column(1), size)
            apart = n * x - sums
            fits = pa.array((apart.astype(float) ** 2).sum(1) < 2**63 * (1 - 1e-9))
            deviation = pc.if_else(fits, pa.array((apart * apart).sum(1)), None)
            out = centre(x, n, sums) @ shared.value
            ends = np.arange(len(x) + 1, dtype="i4") * out.shape[1]
            lists = pa.ListArray.from_arrays(pa.array(ends), pa.array(out.ravel()))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array([n] * len(x)), deviation, lists], names=["vec_id", "n", "deviation", "whitened"])

    projected = stored(fit.mapInArrow(project, shape))
    _, _, left = covariance(projected.select("whitened"), len(values), "double")
    error = float(np.abs(left - np.eye(len(values))).max())
    explained = F.array(*[F.lit(float(v)) for v in values / np.trace(matrix)])
    return projected.select("*", explained.alias("explained"), F.lit(error).alias("identity_error"))


def whitened_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every usable embedding on its leading components, a row for each."""
    vectors = spark.read.parquet(f"{sf_dir}/embeddings.parquet")
    finite = "embedding is not null and not exists(embedding, v -> v is null or isnan(v) or abs(v) = double('infinity'))"
    steps = F.expr(f"transform(embedding, v -> floor({STEPS} * double(v)) + {SHIFT})")
    rows = whitened(vectors.where(finite).select("vec_id", steps.alias("x")))
    each = rows.select("*", F.posexplode("whitened").alias("place", "value"))
    return each.select(
        "vec_id", (F.col("place") + 1).alias("component"), "n", "deviation", F.col("value").alias("whitened"),
        F.get("explained", F.col("place")).alias("explained"), "identity_error",
    )
