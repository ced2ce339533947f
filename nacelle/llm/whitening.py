"""Embedding whitening with a covariance that is exact before it is rounded once.

Entries become integers on a fixed grid. The covariance of two dimensions
follows from variances alone, by polarisation:

    2 cov(a, b) = var(a + b) - var(a) - var(b)

so tasks add up nothing but squares, of every dimension and of every sum of
two dimensions. Integers add up the same in any order, whatever the
partitions, retries and lost executors. The driver gets one number per pair of
dimensions, and solves for the components.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from math import isfinite

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from nacelle.llm.work import python_ready, written

GRID, OFFSET = 1024, 100_000
# Beyond this, sums over a block of vectors would leave 64 bits.
LARGEST = 2.0 ** 42
BLOCK_ROWS = 1_024


def on_grid(values: np.ndarray) -> np.ndarray:
    """``floor(1024 * c) + 100000`` of every entry, as exact integers."""
    return np.floor(values.astype(np.float64) * GRID).astype(np.int64) + OFFSET


def _matrices(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
    """Vectors of ``BLOCK_ROWS`` rows or fewer at a time, all of the same length."""
    for batch in batches:
        for at in range(0, batch.num_rows, BLOCK_ROWS):
            vectors = batch.column("vector").slice(at, BLOCK_ROWS)
            yield on_grid(vectors.flatten().to_numpy(zero_copy_only=False).reshape(len(vectors), -1))


def squares(centred: np.ndarray) -> np.ndarray:
    """Sums of squares over the rows: of dimension i at (i, i), of the sum of dimensions i and j at (i, j) for i < j."""
    peak = int(np.abs(centred).max(initial=0))
    if len(centred) * (2 * peak) ** 2 >= 1 << 63:  # rare: too large for 64 bits, so Python's integers
        centred = centred.astype(object)
    dims = centred.shape[1]
    out = np.zeros((dims, dims), object)
    for i in range(dims):
        sums = centred[:, i + 1:] + centred[:, i:i + 1]
        out[i, i] = int((centred[:, i] * centred[:, i]).sum())
        out[i, i + 1:] = (sums * sums).sum(axis=0).astype(object)
    return out


def covariance(total_squares: dict[tuple[int, int], int], rest: list[int], n: int) -> np.ndarray:
    """Covariance matrix from the summed ``squares`` of integers that were centred up to ``rest``.

    The integer mean leaves a rest of less than one per row; ``rest`` holds its
    sum per dimension, and taking it off is exact too. Only the last division rounds.
    """
    dims = len(rest)
    variance = {(i, j): n * total_squares[i, j] - (rest[i] if i == j else rest[i] + rest[j]) ** 2
                for i in range(dims) for j in range(i, dims)}
    out = np.zeros((dims, dims))
    for (i, j), value in variance.items():
        out[i, j] = out[j, i] = (value / n ** 2 if i == j
                                 else (value - variance[i, i] - variance[j, j]) / (2 * n ** 2))
    return out


@dataclass(frozen=True)
class Whitening:
    """What was learned from the vectors; applies to vectors of the same length."""
    n: int
    centre: np.ndarray      # nearest integer to each dimension's mean
    rest: list[int]         # sum of (x - centre) over all vectors
    components: np.ndarray  # one unit eigenvector per column, by falling eigenvalue
    eigenvalues: np.ndarray
    explained: np.ndarray   # share of the total variance

    def deviation(self, centred: np.ndarray) -> list[int]:
        """Exact sum over the dimensions of (n x - S)^2, for each row."""
        wide = centred.astype(object)
        rest = np.array(self.rest, object)
        return [int(v) for v in ((self.n * wide - rest) ** 2).sum(axis=1)]

    def transform(self, centred: np.ndarray) -> np.ndarray:
        """Coordinates of unit variance; NaN for components without variance."""
        mean = np.array([r / self.n for r in self.rest])
        scale = np.where(self.eigenvalues > 0, np.sqrt(np.maximum(self.eigenvalues, 0)), np.nan)
        return (centred - mean) @ self.components / scale


def usable(vectors: DataFrame, column: str) -> DataFrame:
    """Rows whose vector has entries, all of them numbers within the grid's range."""
    within = F.forall(column, lambda c: F.coalesce((c > -LARGEST) & (c < LARGEST), F.lit(False)))
    return vectors.filter(F.col(column).isNotNull() & (F.size(column) > 0) & within)


def _sums(vectors: DataFrame) -> tuple[int, list[int]]:
    """Number of vectors, and the sum of each dimension."""
    def add(batches):
        n, total = 0, None
        for x in _matrices(batches):
            n, total = n + len(x), x.sum(axis=0).astype(object) + (0 if total is None else total)
        if n:
            yield pa.record_batch([pa.array([str(v) for v in total]), pa.array(range(len(total)), pa.int32()),
                                   pa.array([n] * len(total))], ["total", "i", "n"])

    rows = (vectors.mapInArrow(add, "total string, i int, n bigint").groupBy("i")
            .agg(F.sum(F.col("total").cast("decimal(38,0)")).alias("total"), F.sum("n").alias("n")).orderBy("i").collect())
    return (rows[0]["n"] if rows else 0), [int(r["total"]) for r in rows]


def _squares(vectors: DataFrame, centre: np.ndarray) -> dict[tuple[int, int], int]:
    def add(batches):
        total = sum((squares(x - centre) for x in _matrices(batches)), np.zeros((len(centre),) * 2, object))
        i, j = np.triu_indices(len(centre))
        if total.any():
            yield pa.record_batch([pa.array([str(v) for v in total[i, j]]), pa.array(i, pa.int32()), pa.array(j, pa.int32())],
                                  ["total", "i", "j"])

    rows = (vectors.mapInArrow(add, "total string, i int, j int").groupBy("i", "j")
            .agg(F.sum(F.col("total").cast("decimal(38,0)")).alias("total")).collect())
    found = {(r["i"], r["j"]): int(r["total"]) for r in rows}
    return {(i, j): found.get((i, j), 0) for i in range(len(centre)) for j in range(i, len(centre))}


def fit_whitening(vectors: DataFrame, column: str = "embedding", components: int = 8) -> Whitening | None:
    """Learn from all usable vectors; None when there are none.

    All usable vectors must be of one length. What reaches the driver is one
    number per pair of dimensions.
    """
    python_ready()
    vectors = usable(vectors, column).select(F.col(column).alias("vector"))
    lengths = [r[0] for r in vectors.select(F.size("vector")).distinct().limit(2).collect()]
    if not lengths:
        return None
    if len(lengths) > 1:
        raise ValueError(f"vectors of different lengths, such as {lengths[0]} and {lengths[1]}")
    n, sums = _sums(vectors)
    centre = np.array([(2 * s + n) // (2 * n) for s in sums], np.int64)
    rest = [s - n * int(c) for s, c in zip(sums, centre)]
    matrix = covariance(_squares(vectors, centre), rest, n)
    values, columns = np.linalg.eigh(matrix)
    values, columns = values[::-1], columns[:, ::-1]
    trace = float(np.trace(matrix))
    # What rounding leaves of a component without variance is no variance.
    values = np.where(values > len(sums) * np.finfo(float).eps * max(values[0], 0), values, 0.0)
    top = slice(0, components)
    return Whitening(n, centre, rest, columns[:, top], values[top], values[top] / trace if trace else values[top])


def whitened(vectors: DataFrame, model: Whitening, column: str = "embedding") -> DataFrame:
    """Usable rows with two more columns: ``deviation`` (decimal) and ``whitened`` (one number per component)."""
    python_ready()
    centre = model.centre

    @F.arrow_udf("struct<deviation:string,whitened:array<double>>")
    def apply(column: pa.Array) -> pa.Array:
        deviation, coordinates = [], []
        for x in _matrices(iter([pa.record_batch([column], ["vector"])])):
            deviation += map(str, model.deviation(x - centre))
            coordinates += [[v if isfinite(v) else None for v in row] for row in model.transform(x - centre).tolist()]
        return pa.StructArray.from_arrays([pa.array(deviation, pa.string()), pa.array(coordinates, pa.list_(pa.float64()))],
                                          ["deviation", "whitened"])

    return (usable(vectors, column).withColumn("__white", apply(column))
            .withColumns({"deviation": F.col("__white.deviation").cast("decimal(38,0)"), "whitened": F.col("__white.whitened")})
            .drop("__white"))


def identity_error(rows: DataFrame, components: int) -> float | None:
    """How far the covariance of the whitened rows is from the identity: the largest entry of the difference."""
    def part(k: int) -> Column:
        return F.get("whitened", F.lit(k))

    pairs = [(i, j) for i in range(components) for j in range(i, components)]
    found = rows.agg(*[F.covar_pop(part(i), part(j)) for i, j in pairs]).first()
    errors = [abs(value - (i == j)) for (i, j), value in zip(pairs, found) if value is not None]
    return max(errors, default=None)


def whiten(vectors: DataFrame, id_col: str = "vec_id", column: str = "embedding", components: int = 8) -> DataFrame:
    """``id_col, component, n, deviation, whitened, explained, identity_error``: one row per vector and component.

    Components are numbered from 1 by falling variance. Vectors that are null
    or empty, or that hold null, NaN or infinite entries, or entries beyond
    2^42, are left out. Repeated rows count and come back each time; a null id
    is kept. Along a component without variance ``whitened`` is null. An empty
    table gives an empty result. Other columns are not returned.
    """
    vectors = vectors.select(F.col(id_col).alias("id"), F.col(column).alias("vector"))
    model = fit_whitening(vectors, "vector", components)
    if model is None:
        return vectors.select(F.col("id").alias(id_col), *[F.lit(None).cast(kind).alias(name) for name, kind in (
            ("component", "int"), ("n", "bigint"), ("deviation", "decimal(38,0)"), ("whitened", "double"),
            ("explained", "double"), ("identity_error", "double"))]).limit(0)
    rows = written(whitened(vectors, model, "vector").drop("vector"), "whitened")
    error = identity_error(rows, len(model.eigenvalues))
    explained = F.array(*map(F.lit, model.explained.tolist()))
    return (rows.select("id", "deviation", F.posexplode("whitened").alias("at", "whitened"))
            .select(F.col("id").alias(id_col), (F.col("at") + 1).alias("component"), F.lit(model.n).cast("bigint").alias("n"),
                    "deviation", "whitened", F.get(explained, F.col("at")).alias("explained"),
                    F.lit(error).cast("double").alias("identity_error")))
