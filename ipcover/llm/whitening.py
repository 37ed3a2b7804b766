"""Whitening of embeddings: uncorrelated components of unit variance.

Spark sums the covariance of all vectors, already centred, in parts.  Its
eigenvectors are found in mixed precision: a fast single-precision solver
gives a first guess, and the Ogita-Aishima iteration, which consists of matrix
products in extended precision, doubles the correct digits with every step.
Eigenvalues too close together for the current precision are handled as a
cluster: the matrix, shifted to the cluster and restricted to its vectors, is
solved on its own, which tells them apart.

Only sums of the size of the covariance matrix (width by width) reach the
driver, whatever the number of vectors.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ipcover.llm.rows import packed, unpacked

# Steps after which refinement stops at the latest; three usually suffice.
MAX_STEPS = 12

# Variances below this share of the largest are rounding noise of the covariance.
NO_VARIANCE = 1e-14


@dataclass(frozen=True)
class Whitening:
    """Count and exact sums of the fitted vectors, eigenvalues (falling) and unit eigenvectors (columns)."""

    count: int
    sums: list[int]
    eigenvalues: np.ndarray
    vectors: np.ndarray

    @property
    def explained(self) -> list[float]:
        """Share of the total variance per component."""
        total = float(self.eigenvalues.sum())
        return [float(v) / total if total else 0.0 for v in self.eigenvalues]


def is_finite(vector: str) -> Column:
    """Whether a vector is there, with neither null nor non-finite entries."""
    entry_fine = F.forall(
        vector, lambda c: c.isNotNull() & ~F.isnan(c.cast("double")) & (F.abs(c.cast("double")) < float("inf"))
    )
    return F.col(vector).isNotNull() & F.coalesce(entry_fine, F.lit(False))


def _matrix(column: pa.Array, width: int, dtype: type) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).astype(dtype).reshape(len(column), width)


def _sums(vectors: DataFrame, column: str, width: int) -> list[int]:
    """Exact sum of every entry of whole-number vectors."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        high, low = 0, 0
        for batch in batches:
            values = _matrix(batch.column(0), width, np.int64)
            # In halves, so that no sum of a batch leaves 64 bits.
            high = high + (values >> 31).sum(axis=0).astype(object)
            low = low + (values & ((1 << 31) - 1)).sum(axis=0).astype(object)
        total = np.zeros(width, dtype=object) + high * (1 << 31) + low
        yield pa.RecordBatch.from_arrays(
            [pa.array(range(width), pa.int32()), pa.array([str(v) for v in total])], names=["entry", "total"]
        )

    parts = vectors.select(column).mapInArrow(run, "entry int, total string")
    rows = parts.groupBy("entry").agg(F.sum(F.col("total").cast("decimal(38,0)")).alias("total")).collect()
    return [int(r["total"]) for r in sorted(rows, key=lambda r: r["entry"])]


def _products(vectors: DataFrame, column: str, width: int, whole: list[int], rest: np.ndarray) -> np.ndarray:
    """Sum of the outer products of all vectors less their mean, ``whole + rest``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((width, width))
        for batch in batches:
            values = batch.column(0)
            kind = np.int64 if pa.types.is_integer(values.type.value_type) else np.float64
            centred = (_matrix(values, width, kind) - np.array(whole, dtype=kind)).astype(np.float64) - rest
            total += centred.T @ centred
        yield pa.RecordBatch.from_arrays(
            [pa.array(range(width), pa.int32()), pa.array(list(total), pa.list_(pa.float64()))], names=["entry", "row"]
        )

    def add(rows: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame({"entry": rows["entry"].iloc[:1], "row": [np.sum(np.stack(rows["row"]), axis=0)]})

    parts = vectors.select(column).mapInArrow(run, "entry int, row array<double>")
    rows = parts.groupBy("entry").applyInPandas(add, "entry int, row array<double>").collect()
    return np.array([r["row"] for r in sorted(rows, key=lambda r: r["entry"])])


def refine(matrix: np.ndarray, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues (falling) and unit eigenvectors of a symmetric matrix from approximate ones.

    Each step measures how far the vectors are from being orthonormal and
    from making the matrix diagonal, and corrects both.
    """
    a = matrix.astype(np.longdouble)
    x = vectors.astype(np.longdouble)
    one = np.eye(len(a), dtype=np.longdouble)
    for _ in range(MAX_STEPS):
        r = one - x.T @ x
        s = x.T @ a @ x
        # Kept symmetric: rounding then turns close vectors, but leaves them orthonormal.
        s = (s + s.T) / 2
        values = np.diag(s) / (1 - np.diag(r))
        blur = 2 * (np.linalg.norm((s - np.diag(values)).astype(float)) + abs(values).max() * np.linalg.norm(r.astype(float)))
        gaps = values[None, :] - values[:, None]
        apart = abs(gaps) > blur
        e = np.where(apart, (s + values[None, :] * r) / np.where(apart, gaps, 1), r / 2)
        x = x + x @ e
        x = _split_clusters(a, x, values, blur)
        if blur < abs(values).max() * np.finfo(float).eps:
            break
    x = x / np.sqrt((x * x).sum(axis=0))
    values = ((a @ x) * x).sum(axis=0)
    order = np.argsort(-values, kind="stable")
    return values[order].astype(float), x[:, order].astype(float)


def _split_clusters(a: np.ndarray, x: np.ndarray, values: np.ndarray, blur: float) -> np.ndarray:
    """Turn the vectors of every cluster of close eigenvalues into those of the matrix within their span."""
    order = np.argsort(values)
    breaks = np.flatnonzero(np.diff(values[order]) > blur) + 1
    for cluster in np.split(order, breaks):
        if len(cluster) > 1:
            span = x[:, cluster]
            middle = values[cluster].mean()
            # Shifted to the cluster, the small differences are all that is left.
            inner = span.T @ (a @ span) - middle * (span.T @ span)
            largest = abs(inner).max()
            if largest > 0:
                _, turn = np.linalg.eigh((inner / largest).astype(float))
                x[:, cluster] = span @ turn
    return x


def eigen(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues (falling) and unit eigenvectors of a symmetric matrix to double precision."""
    largest = abs(matrix).max() if matrix.size else 0.0
    if not largest:
        return np.zeros(len(matrix)), np.eye(len(matrix))
    scaled = matrix / largest
    _, guess = np.linalg.eigh(scaled.astype(np.float32))
    values, vectors = refine(scaled, guess)
    return values * largest, vectors


def fit(vectors: DataFrame, column: str) -> Whitening:
    """Whitening of all ``vectors``, arrays of whole numbers of one common length.

    The arrays may hold neither nulls nor be null (see ``is_finite``).  An
    empty table gives a fit of no vectors; vectors of different lengths fail.
    """
    sizes = vectors.agg(
        F.count(F.lit(1)).alias("n"), F.min(F.size(column)).alias("low"), F.max(F.size(column)).alias("high")
    ).first()
    count, width = sizes["n"], sizes["high"] or 0
    if sizes["low"] != sizes["high"]:
        raise ValueError(f"vectors of {sizes['low']} to {sizes['high']} entries cannot be whitened together")
    if not width:
        return Whitening(count, [], np.zeros(0), np.zeros((0, 0)))
    sums = _sums(vectors, column, width)
    products = _products(vectors, column, width, *_mean(sums, count))
    return Whitening(count, sums, *eigen(products / count))


def _mean(sums: list[int], count: int) -> tuple[list[int], np.ndarray]:
    """Whole part and rest of the mean, which keeps the centred values exact."""
    return [s // count for s in sums], np.array([(s % count) / count for s in sums])


def whiten(vectors: DataFrame, column: str, fitted: Whitening, components: int) -> DataFrame:
    """All columns of ``vectors`` and ``whitened``, its first ``components`` (at most its width).

    Each is the centred vector's length along that eigenvector over the
    standard deviation; null where the fitted vectors don't vary.
    """
    k = min(components, len(fitted.eigenvalues))
    rows = vectors.select(packed(vectors), F.col(column).alias("_vector"))
    if not k:
        return unpacked(rows, F.array().cast("array<double>").alias("whitened"))
    values = fitted.eigenvalues[:k]
    varies = values > NO_VARIANCE * fitted.eigenvalues[0]
    scaled = fitted.vectors[:, :k] / np.sqrt(np.where(varies, values, np.nan))
    whole, rest = _mean(fitted.sums, fitted.count)

    @F.pandas_udf("array<double>")
    def project(column: pd.Series) -> pd.Series:
        centred = (np.stack(column.to_numpy()) - np.array(whole)).astype(np.float64) - rest
        return pd.Series([[None if np.isnan(v) else v for v in row] for row in centred @ scaled])

    return unpacked(rows.withColumn("_white", project("_vector")), F.col("_white").alias("whitened"))


def identity_error(white: DataFrame, column: str = "whitened") -> float | None:
    """Largest difference between the covariance of whitened vectors and the identity.

    Components without variance don't count; null when there are none others.
    """
    first = white.select(column).first()
    kept = [i for i, v in enumerate(first[0]) if v is not None] if first else []
    if not kept:
        return None
    values = white.select(F.array(*(F.get(column, F.lit(i)) for i in kept)).alias("v"))
    # Whitened vectors are centred already.
    products = _products(values, "v", len(kept), [0] * len(kept), np.zeros(len(kept)))
    return float(abs(products / white.count() - np.eye(len(kept))).max())
