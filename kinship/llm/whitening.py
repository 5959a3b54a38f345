"""Whitening: the strongest directions of a set of embeddings, at unit variance.

Vectors are turned into whole numbers first, so that counts, sums and products
add up exactly, in any order.  The covariance is fitted to distinct vectors:
copies don't pull the directions towards them.  Spark adds it up in two passes
(means, then products of centred values); what reaches one place is a matrix
whose side is the length of a vector.

The eigenvectors come from contour integration (the FEAST method).  Counting
the signs of a factorisation gives the number of eigenvalues above any value,
which finds an interval with the wanted ones.  Solving shifted systems at
points around that interval filters out all other directions, and the
Rayleigh-Ritz method reads the eigenvectors off what is left.  The count tells
whether one is missing.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kinship.session import work_dir

SCALE = 256      # steps of a whole number for each unit of a vector's entry
COMPONENTS = 4
POINTS = 8       # of the quadrature, on the upper half of the contour
ROUNDS = 100     # of filtering at most; a handful is usual
HALVINGS = 20    # to find where an eigenvalue lies


def count_above(matrix: np.ndarray, value: float) -> int:
    """How many eigenvalues of a symmetric matrix exceed ``value``.

    By Sylvester's law, as many as the positive pivots of matrix - value I.
    Pairs of rows serve as a pivot where single ones are too small.
    """
    rest, above = matrix - value * np.eye(len(matrix)), 0
    while len(rest):
        size = np.abs(rest)
        i, j = np.unravel_index(np.argmax(size), size.shape)
        k = int(np.argmax(np.diag(size)))
        if size[i, j] == 0:
            break
        pivot = [k] if size[k, k] >= 0.64 * size[i, j] else [i, j]
        above += 1 if len(pivot) == 2 or rest[k, k] > 0 else 0  # a pair has one value of each sign
        others = np.delete(np.arange(len(rest)), pivot)
        side = rest[np.ix_(others, pivot)]
        rest = rest[np.ix_(others, others)] - side @ np.linalg.solve(rest[np.ix_(pivot, pivot)], side.T)
    return above


def eigenpairs_above(matrix: np.ndarray, low: float, high: float, count: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``count`` eigenvalues between ``low`` and ``high``, falling, and their unit vectors as columns."""
    size = len(matrix)
    angles, weights = np.polynomial.legendre.leggauss(POINTS)
    turns = np.exp(0.5j * np.pi * (angles + 1))
    middle, radius = (low + high) / 2, (high - low) / 2
    inverses = [np.linalg.inv((middle + radius * turn) * np.eye(size) - matrix) for turn in turns]
    space = np.random.default_rng(0).standard_normal((size, min(size, count + count // 2 + 4)))
    least = np.inf
    for _ in range(ROUNDS):
        filtered = sum(w * (radius * turn * (inverse @ space)).real for w, turn, inverse in zip(weights, turns, inverses))
        basis = np.linalg.qr(filtered)[0]
        values, mix = np.linalg.eigh(basis.T @ matrix @ basis)
        values, space = values[::-1], (basis @ mix)[:, ::-1]
        error = np.abs(matrix @ space[:, :count] - space[:, :count] * values[:count]).max()
        if error <= 1e-12 * high and error >= least / 2 and np.sum(values > low) == count:  # as exact as it gets
            return values[:count], space[:, :count]
        least = min(least, error)
    raise ArithmeticError(f"found {np.sum(values > low)} of {count} eigenvalues, error {least}")


def bracket(matrix: np.ndarray, nth: int, low: float, high: float) -> tuple[float, float]:
    """Two close values with the nth largest eigenvalue between them, if it is between ``low`` and ``high``."""
    for _ in range(HALVINGS):
        middle = float(np.sqrt(low * high))
        low, high = (middle, high) if count_above(matrix, middle) >= nth else (low, middle)
    return low, high


def principal_components(covariance: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """The largest ``count`` eigenvalues (fewer if the others are zero), falling, and their vectors as columns."""
    size, total = len(covariance), float(np.trace(covariance))
    if not total > 0:
        return np.zeros(0), np.zeros((size, 0))
    matrix = covariance / total
    zero = 1e-14 * size
    count = min(count, count_above(matrix, zero))
    last = bracket(matrix, count, zero, 1.1)[0]
    wanted = count_above(matrix, last)  # more than ``count`` if the last one has equals
    after = bracket(matrix, wanted + 1, zero, last)[1] if wanted < size else 0.0
    values, vectors = eigenpairs_above(matrix, (last + after) / 2, 1.1 * bracket(matrix, 1, last, 1.1)[1], wanted)
    return values[:count] * total, vectors[:, :count]


def whole_numbers(vector: Column) -> Column:
    """The entries in steps of 1 / SCALE, rounded down."""
    return F.transform(vector, lambda c: F.floor(SCALE * c.cast("double")))


def _matrix(column: pa.ListArray, width: int) -> np.ndarray:
    """Rows of whole numbers; short ones are filled up with zeros."""
    lengths = np.diff(column.offsets.to_numpy())
    rows = np.zeros((len(column), width), np.int64)
    rows[np.arange(width) < lengths[:, None]] = column.flatten().to_numpy()
    return rows


def _add_up(fit: DataFrame, width: int, part: Callable[[np.ndarray], np.ndarray], kind: str) -> np.ndarray:
    """Sum of ``part(rows)``, a matrix of fixed shape, over all rows of the fit list."""
    shape = part(np.zeros((0, width), np.int64)).shape

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum((part(_matrix(batch.column("x"), width)) for batch in batches), np.zeros(shape, kind)).ravel()
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total))), pa.array(total)], names=["cell", "total"])

    exact = "decimal(38,0)" if kind == "int64" else "double"
    cells = (fit.mapInArrow(run, f"cell long, total {'long' if kind == 'int64' else 'double'}")
             .groupBy("cell").agg(F.sum(F.col("total").cast(exact)).alias("total")).orderBy("cell").collect())
    return np.array([cell.total for cell in cells], object if kind == "int64" else float).reshape(shape)


def _halves(rows: np.ndarray) -> np.ndarray:
    """Row count, and column sums of the upper and lower 32 bits, which can't overflow."""
    return np.stack([np.full(rows.shape[1], len(rows)), (rows >> 32).sum(axis=0), (rows & 0xFFFFFFFF).sum(axis=0)])


def whiten(rows: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding",
           components: int = COMPONENTS) -> DataFrame:
    """Per row and component: id, component, n, deviation, whitened, explained, identity_error.

    Rows whose vector is null or has a null or non-finite entry are left out;
    short vectors are filled up with zeros.  ``n`` is the number of distinct
    vectors.  ``deviation`` is n^2 times the squared distance from the mean
    (null beyond the range of a long), ``explained`` the component's share of
    the variance, ``identity_error`` how far the covariance of the whitened fit
    list is from the identity.  Directions without variance give no component,
    so an empty table or one distinct vector gives no rows.  Repeated rows and
    null ids stay as they are.
    """
    spark, vector = rows.sparkSession, F.col(vector_col)
    finite = F.forall(vector, lambda c: F.coalesce(F.abs(c) < float("inf"), F.lit(False)) & ~F.isnan(c))
    vectors = rows.where(vector.isNotNull() & finite).select(F.col(id_col).alias("id"), whole_numbers(vector).alias("x"))
    path = os.path.join(work_dir(spark, "whitening"), "fit")
    vectors.select("x").distinct().write.parquet(path)
    fit = spark.read.parquet(path)
    width = fit.agg(F.max(F.size("x"))).first()[0] or 0
    schema = (f"id {vectors.schema['id'].dataType.simpleString()}, component int, n long, deviation long, "
              "whitened double, explained double, identity_error double")
    if not width:
        return spark.createDataFrame([], schema).withColumnRenamed("id", id_col)

    counted = _add_up(fit, width, _halves, "int64")
    n, sums = int(counted[0, 0]), [int(a) * (1 << 32) + int(b) for a, b in zip(counted[1], counted[2])]
    near = np.array([(2 * s + n) // (2 * n) for s in sums], np.int64)             # the means, rounded
    off = np.array([(s - n * int(m)) / n for s, m in zip(sums, near)])            # and what is missing from them

    def centred(x: np.ndarray) -> np.ndarray:
        return (x - near).astype(float) - off

    covariance = _add_up(fit, width, lambda x: centred(x).T @ centred(x), "float64") / n
    values, directions = principal_components(covariance, components)
    stretched = directions / np.sqrt(values)
    spread = _add_up(fit, width, lambda x: (centred(x) @ stretched).T @ (centred(x) @ stretched), "float64") / n
    error = float(np.abs(spread - np.eye(len(values))).max(initial=0))
    explained = values / max(np.trace(covariance), 1e-300)
    left = np.array([s - n * int(m) for s, m in zip(sums, near)], np.int64)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x, k = _matrix(batch.column("x"), width) - near, len(values)
            exact = ((n * x - left) ** 2).sum(axis=1)  # right modulo 2^64, so right wherever it fits
            fits = ((n * x.astype(float) - left) ** 2).sum(axis=1) < 2.0 ** 63
            columns = {
                "id": batch.column("id").take(pa.array(np.repeat(np.arange(len(x)), k))),
                "component": np.tile(np.arange(1, k + 1, dtype=np.int32), len(x)),
                "n": np.full(len(x) * k, n),
                "deviation": pa.array(np.repeat(exact, k), mask=~np.repeat(fits, k)),
                "whitened": ((x - off) @ stretched).ravel(),
                "explained": np.tile(explained, len(x)),
                "identity_error": np.full(len(x) * k, error)}
            yield pa.RecordBatch.from_arrays([c if isinstance(c, pa.Array) else pa.array(c) for c in columns.values()],
                                             names=list(columns))

    return vectors.mapInArrow(run, schema).withColumnRenamed("id", id_col)
