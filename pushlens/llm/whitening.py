"""Whitening of embeddings: centred, turned to their principal axes and scaled to unit variance.

The axes come from a shifted Cholesky QR. Each pass over the vectors sums their Gram matrix where they lie, and
only those sums travel. The Cholesky factor of the sum, shifted at first so that it exists even for nearly
dependent dimensions, makes the next pass's rows more orthogonal by a triangular solve. The composed factors
hold the singular values and axes of the whole table, without squaring its condition number as a covariance
matrix would.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pushlens.llm.storage import stored

#: Steps per unit to which entries are rounded down, so that sums over all rows are exact.
STEPS = 256
FACTORS = 2
#: Share of the whole variance below which an axis counts as constant.
NO_VARIANCE = 1e-12
_WIDTH = 1 << 12  # rows that one call of numpy handles


@dataclass(frozen=True)
class Whitening:
    """`n` fitted vectors with `sums` per dimension; `axes` as columns, by falling `variances`."""

    n: int
    sums: np.ndarray
    axes: np.ndarray
    variances: np.ndarray
    explained: np.ndarray

    def whitened(self, vectors: np.ndarray) -> np.ndarray:
        return (vectors - self.sums / self.n) @ self.axes / np.sqrt(self.variances)

    def deviations(self, vectors: np.ndarray) -> pa.Array:
        """The exact sum over dimensions of (n * x - S) ** 2; null where 64 bits don't hold it."""
        rough = ((self.n * vectors.astype(float) - self.sums) ** 2).sum(axis=1)
        return pa.array(((self.n * vectors - self.sums) ** 2).sum(axis=1), mask=rough > 2.0**62)


def matrix(vectors: pa.ChunkedArray | pa.Array, width: int) -> np.ndarray:
    """The vectors as rows of whole numbers; shorter ones end in zeros."""
    lengths = np.asarray(vectors.value_lengths())
    rows = np.zeros((len(vectors), width), np.int64)
    rows[np.arange(width) < lengths[:, None]] = vectors.flatten().to_numpy(zero_copy_only=False)
    return rows


def summed(vectors: DataFrame, width: int, part: Callable[[np.ndarray], np.ndarray], name: str) -> np.ndarray:
    """The sum of `part` over all vectors, `part` giving a matrix for a slice of them.

    Each partition adds up its own slices; the partitions' sums are added row by row, each row of the matrix in a
    task of its own. Only the total reaches the driver.
    """

    def add_slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            for start in range(0, batch.num_rows, _WIDTH):
                found = part(matrix(batch.column("x").slice(start, _WIDTH), width))
                total = found if total is None else total + found
        if total is not None:
            yield pa.record_batch({"row": np.arange(len(total), dtype=np.int32), "sums": list(total)})

    def add_partitions(rows: pa.Table) -> pa.Table:
        return pa.table({"row": rows["row"][:1], "sums": [np.sum(rows["sums"].to_pylist(), axis=0)]})

    schema = f"row int, sums array<{name}>"
    found = vectors.select("x").mapInArrow(add_slices, schema).groupBy("row").applyInArrow(add_partitions, schema).collect()
    return np.array([r["sums"] for r in sorted(found)])


def orthogonalised(rows: np.ndarray, factors: list[np.ndarray]) -> np.ndarray:
    """Rows times the inverses of the upper triangular factors, in turn."""
    for factor in factors:
        rows = np.linalg.solve(factor.T, rows.T).T
    return rows


def fit(vectors: DataFrame) -> Whitening | None:
    """The whitening of a table of distinct whole-number vectors `x`; None if they do not differ."""
    width = vectors.agg(F.max(F.size("x"))).first()[0]
    if not width:
        return None
    sums, counts = summed(vectors, width, lambda rows: np.vstack([rows.sum(axis=0), np.full(width, len(rows))]), "long")
    n = int(counts[0])
    factors: list[np.ndarray] = []

    def gram() -> np.ndarray:
        def product(rows: np.ndarray, factors: list[np.ndarray] = list(factors)) -> np.ndarray:
            found = orthogonalised(rows - sums / n, factors)
            return found.T @ found

        return summed(vectors, width, product, "double")

    composed = np.eye(width)
    for _ in range(FACTORS):
        total = gram()
        if not total.any():
            return None
        # Bounds the rounding of the sums, so that the factor exists for dependent and constant dimensions too.
        shift = 11 * (n * width + width * (width + 1)) * np.finfo(float).eps * np.trace(total)
        factors.append(np.linalg.cholesky(total + shift * np.eye(width)).T)
        composed = factors[-1] @ composed
    # What the last factor left short of orthogonal is taken in by the square root of the rows' Gram matrix.
    values, turned = np.linalg.eigh(gram())
    _, singular, axes = np.linalg.svd(np.sqrt(np.maximum(values, 0))[:, None] * (turned.T @ composed))
    variances = singular**2 / n
    real = variances > variances.sum() * NO_VARIANCE
    return Whitening(n, sums, axes[real].T, variances[real], (variances / variances.sum())[real])


def whitened(rows: DataFrame, key: str, vector: str, components: int) -> DataFrame:
    """`key`, `component`, `n`, `deviation`, `whitened`, `explained` and `identity_error`, a row per component.

    Entries are rounded down to 1/256. Every distinct vector is fitted once, however often it occurs, so copies
    don't bend the axes. Components are numbered from 1 by falling variance; those without variance are left out,
    so a table of equal vectors, or an empty one, has no rows. Rows whose vector is null or holds a null, NaN or
    infinite entry are left out; shorter vectors count as ending in zeros. Rows with a null or repeated key stay.
    `deviation` is null where 64 bits do not hold it. `identity_error` measures the fit: the largest entry by which
    the whitened vectors' covariance differs from the identity.
    """
    entry_ok = F.forall(vector, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) != float("inf")))
    whole = F.transform(vector, lambda c: F.floor(c.cast("double") * STEPS))
    sound = rows.where(F.col(vector).isNotNull() & entry_ok).select(F.col(key).alias("key"), whole.alias("x"))
    # Without zeros at their end, vectors of different lengths are equal where they mean the same.
    last = F.array_position(F.transform(F.reverse("x"), lambda c: c != 0), True)
    sound = sound.withColumn("x", F.slice("x", 1, F.when(last == 0, 0).otherwise(F.size("x") + 1 - last).cast("int")))
    distinct = stored(sound.select("x").distinct(), "vectors")
    model = fit(distinct)
    types = f"key {dict(rows.dtypes)[key]}, component int, n long, deviation long, whitened double, explained double"
    if model is None:
        empty = rows.sparkSession.createDataFrame([], f"{types}, identity_error double")
        return empty.withColumnRenamed("key", key)
    width, count = len(model.sums), min(components, len(model.variances))
    model = Whitening(model.n, model.sums, model.axes[:, :count], model.variances[:count], model.explained[:count])

    def covariance(found: np.ndarray) -> np.ndarray:
        found = model.whitened(found)
        return found.T @ found

    error = float(np.abs(summed(distinct, width, covariance, "double") / model.n - np.eye(count)).max())

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, _WIDTH):
                part = batch.slice(start, _WIDTH)
                found = matrix(part.column("x"), width)
                each = pa.array(np.repeat(np.arange(len(found)), count))
                yield pa.record_batch({
                    "key": part.column("key").take(each),
                    "component": np.tile(np.arange(1, count + 1, dtype=np.int32), len(found)),
                    "n": np.full(len(each), model.n),
                    "deviation": model.deviations(found).take(each),
                    "whitened": model.whitened(found).ravel(),
                    "explained": np.tile(model.explained, len(found))})

    return sound.mapInArrow(apply, types).withColumn("identity_error", F.lit(error)).withColumnRenamed("key", key)
