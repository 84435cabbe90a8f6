"""Whitening of embedding vectors by the exact spectrum of their covariance.

Entries become whole numbers, so sums and the scatter matrix are exact however
many vectors there are and however far they lie from zero. The eigenvalues are
the roots of the scatter's characteristic polynomial, and the components are
found from them by inverse iteration.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace
from decimal import Decimal

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.llm.scratch import saved
from strata.llm.spectrum import characteristic_polynomial, largest_roots, null_vectors
from strata.llm.vectors import finite, matrix, usual_length, whole_numbers


@dataclass(frozen=True)
class Whitening:
    """Fitted on `n` distinct vectors with these sums; row i of `components` belongs to the i-th largest variance."""

    scale: int
    n: int
    sums: list[int]
    components: np.ndarray
    variances: np.ndarray
    explained: list[float]
    identity_error: float = 0.0

    def from_mean(self, x: np.ndarray) -> np.ndarray:
        """n times each vector, less the sums, exactly."""
        most = self.n * max(1, int(np.abs(x).max(initial=0))) + max(map(abs, self.sums), default=0)
        kind = np.int64 if most < 1 << 62 else object
        return x.astype(kind) * self.n - np.array(self.sums, kind)

    def white(self, apart: np.ndarray) -> np.ndarray:
        return (apart / self.n).astype(np.float64) @ (self.components / np.sqrt(self.variances)[:, None]).T


def square_sums(apart: np.ndarray) -> list[int]:
    """The exact sum of squares of each row."""
    most = int(np.abs(apart).max(initial=0))
    exact = apart if most ** 2 * apart.shape[1] < 1 << 63 else apart.astype(object)
    return (exact * exact).sum(1).tolist()


def products(x: np.ndarray) -> np.ndarray:
    """The exact sums of products of every two columns, as Python integers."""
    rows = min((1 << 53) // max(1, int(np.abs(x).max(initial=0))) ** 2, 1 << 16)
    if not rows:  # too large for floating-point numbers to be exact
        return x.T.astype(object) @ x.astype(object)
    parts = (x[i: i + rows].astype(np.float64) for i in range(0, len(x), rows))
    return sum((p.T @ p).astype(np.int64).astype(object) for p in parts)


def _scatter(length: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = 0
        for rows in batches:
            x = matrix(rows.column(0), length)
            total = total + products(np.column_stack([np.ones(len(x), np.int64), x]))
        if isinstance(total, np.ndarray):
            i, j = np.triu_indices(length + 1)
            yield pa.RecordBatch.from_arrays(
                [pa.array(i, pa.int32()), pa.array(j, pa.int32()),
                 pa.array([Decimal(v) for v in total[i, j]], pa.decimal128(38, 0))], ["i", "j", "total"])

    return run


def _covariance(model: Whitening):
    """Partial sums of products of the whitened vectors, which have their mean at zero."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((len(model.components),) * 2)
        for rows in batches:
            white = model.white(model.from_mean(matrix(rows.column(0), len(model.sums))))
            total += white.T @ white
        i, j = np.indices(total.shape).reshape(2, -1)
        yield pa.RecordBatch.from_arrays([pa.array(i, pa.int32()), pa.array(j, pa.int32()), pa.array(total.ravel())],
                                         ["i", "j", "total"])

    return run


def fit_whitening(rows: DataFrame, vector: str = "embedding", scale: int = 64, most: int = 16) -> Whitening:
    """The `most` strongest components of the distinct vectors, each entry times `scale` and rounded down.

    Vectors that are null or hold null or non-finite entries take no part, nor
    do those with another number of entries than most. Directions in which the
    vectors don't differ are no components, so equal vectors have none.
    """
    length = usual_length(rows.where(finite(F.col(vector))), vector)
    distinct = rows.where(finite(F.col(vector)) & (F.size(vector) == length)).select(
        whole_numbers(F.col(vector), scale).alias("x")).distinct()
    if not length:
        return Whitening(scale, 0, [], np.zeros((0, 0)), np.zeros(0), [])
    distinct = saved(distinct)
    sums = {(r.i, r.j): int(r.total) for r in distinct.mapInArrow(_scatter(length), "i int, j int, total decimal(38,0)")
            .groupBy("i", "j").agg(F.sum("total").cast("decimal(38,0)").alias("total")).collect()}
    n, total = sums[0, 0], [sums[0, i + 1] for i in range(length)]
    at = lambda i, j: n * sums[min(i, j) + 1, max(i, j) + 1] - total[i] * total[j]
    scatter = [[at(i, j) for j in range(length)] for i in range(length)]  # n * n times the covariance
    trace = sum(scatter[i][i] for i in range(length))
    roots, shift = largest_roots(characteristic_polynomial(rows.sparkSession, scatter), trace, most)
    variances = np.array([root / (n * n << shift) for root in roots])
    model = Whitening(scale, n, total, null_vectors(scatter, roots, shift), variances,
                      [root / (trace << shift) for root in roots])
    if not roots:
        return model
    found = distinct.mapInArrow(_covariance(model), "i int, j int, total double").groupBy("i", "j").agg(
        F.abs(F.sum("total") / n - (F.col("i") == F.col("j")).cast("int")).alias("error"))
    return replace(model, identity_error=found.agg(F.max("error")).first()[0])


def whiten(rows: DataFrame, model: Whitening, vector: str = "embedding") -> DataFrame:
    """The rows with usable vectors and a struct column `whitening`: deviation decimal, whitened array<double>.

    `deviation` is the exact sum of (n * x - sums) squared. Every such row comes
    back once, repeated ones too; a column called `whitening` is replaced.
    """
    length = len(model.sums)

    def run(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for vectors in batches:
            apart = model.from_mean(np.stack(vectors) if len(vectors) else np.zeros((0, length), np.int64))
            yield pd.DataFrame({"deviation": [Decimal(v) for v in square_sums(apart)], "whitened": list(model.white(apart))})

    udf = F.pandas_udf(run, "deviation decimal(38,0), whitened array<double>").asNondeterministic()
    usable = rows.where(finite(F.col(vector)) & (F.size(vector) == length))
    return usable.withColumn("whitening", udf(whole_numbers(F.col(vector), model.scale)))
