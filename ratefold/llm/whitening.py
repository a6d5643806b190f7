"""Whitening of embeddings: principal components with unit variance and no correlation.

Vectors are scaled to whole numbers, so their sums and the distance of each from
the mean are exact. The covariance matrix is never built. A Jacobi-Davidson
solver asks for its products with a few vectors; each is one pass over the
data, in which tasks centre their rows, multiply, and add up.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratefold.llm.eigen import leading_pairs
from ratefold.llm.tables import read, stored

COMPONENTS = 32
SCALE, SHIFT = 64, 1_000_000


def whole_vectors(embeddings: DataFrame) -> DataFrame:
    """``vec_id`` and ``x``, the vector's entries as whole numbers, of every usable row."""
    usable = F.forall("vector", lambda c: c.isNotNull() & (F.abs(c) < float("inf"))) & (F.size("vector") > 0)
    rows = embeddings.select(F.col("vec_id").cast("bigint"), F.col("embedding").cast("array<double>").alias("vector")).where(F.coalesce(usable, F.lit(False)))
    return rows.select("vec_id", F.transform("vector", lambda c: F.floor(c * SCALE).cast("bigint") + SHIFT).alias("x"))


def deviations(batch: pa.RecordBatch, n: int, sums: np.ndarray) -> np.ndarray:
    """n times each row's deviation from the mean, as exact whole numbers."""
    return n * batch.column("x").flatten().to_numpy().reshape(-1, len(sums)) - sums


def total(rows: DataFrame, n: int, sums: np.ndarray, part: Callable[[np.ndarray], np.ndarray], shape: tuple[int, ...]) -> np.ndarray:
    """Sum of ``part`` of the centred rows of each batch; only an array of ``shape`` leaves a task."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = np.zeros(shape)
        for batch in batches:
            found += part(deviations(batch, n, sums) / n)
        yield pa.record_batch({"place": pa.array(np.arange(found.size)), "value": pa.array(found.reshape(-1))})

    found = rows.select("x").mapInArrow(add, "place bigint, value double").groupBy("place").agg(F.sum("value").alias("value")).toArrow()
    out = np.zeros(int(np.prod(shape)))
    out[found.column("place").to_numpy()] = found.column("value").to_numpy()
    return out.reshape(shape)


def whiten(embeddings: DataFrame, components: int = COMPONENTS) -> DataFrame:
    """One row for each usable vector and component, numbered from 1 by falling variance.

    ``whitened`` is the centred vector's share of the component over its standard
    deviation, ``explained`` the component's part of the total variance,
    ``deviation`` the exact squared distance from the mean times n squared, and
    ``identity_error`` the largest entry of the whitened values' covariance less the
    identity, from a pass of its own.

    NULL or empty vectors and those with NULL or non-finite entries take no part,
    nor do those of another length than most. Components without variance
    are left out, so equal vectors, or a single one, give no rows. Repeated rows
    count each time; other columns are ignored.
    """
    rows = whole_vectors(embeddings)
    length = rows.groupBy(F.size("x").alias("size")).agg(F.count(F.lit(1)).alias("n")).orderBy(F.desc("n"), "size").first()
    size, n = (length.size, length.n) if length else (1, 0)
    fit = stored(rows.where(F.size("x") == size))
    sums = np.zeros(size, dtype=np.int64)
    for place, value in fit.select(F.posexplode("x")).groupBy("pos").agg(F.sum("col")).collect():
        sums[place] = value
    covariance_times = lambda block: total(fit, n, sums, lambda y: y.T @ (y @ block), block.shape) / n
    variance = float(total(fit, n, sums, lambda y: (y * y).sum(), ())) / n if n else 0.0
    values, vectors, error = np.zeros(0), np.zeros((size, 0)), 0.0
    if variance > 0:
        values, vectors = leading_pairs(covariance_times, size, components)
        some = values > size * np.finfo(float).eps * 10 * values[0]
        values, vectors = values[some], vectors[:, some]
        scaled = vectors / np.sqrt(values)
        error = float(np.abs(scaled.T @ covariance_times(scaled) - np.eye(len(values))).max())
    unit, explained = vectors / np.sqrt(values), values / (variance or 1.0)

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        k = len(values)
        for batch in batches:
            deviation = deviations(batch, n, sums)
            exact = deviation if np.abs(deviation.astype(float)).max(initial=0) ** 2 * size < 2**62 else deviation.astype(object)
            squares = pa.array((exact * exact).sum(axis=1).tolist(), pa.decimal128(38, 0))
            rows = batch.num_rows
            row = np.repeat(np.arange(rows), k)
            yield pa.record_batch(
                {
                    "vec_id": batch.column("vec_id").take(pa.array(row)),
                    "component": pa.array(np.tile(np.arange(1, k + 1, dtype=np.int32), rows)),
                    "n": pa.array(np.full(rows * k, n)),
                    "deviation": squares.take(pa.array(row)),
                    "whitened": pa.array((deviation / n @ unit).reshape(-1)),
                    "explained": pa.array(np.tile(explained, rows)),
                    "identity_error": pa.array(np.full(rows * k, error)),
                }
            )

    return fit.mapInArrow(project, "vec_id bigint, component int, n bigint, deviation decimal(38,0), whitened double, explained double, identity_error double")


def embeddings_whitened(spark: SparkSession, folder: str) -> DataFrame:
    """The 32 leading whitened components of every row of ``embeddings``."""
    found = whiten(read(spark, folder, "embeddings"))
    return found.withColumn("deviation", F.col("deviation").try_cast("bigint"))
