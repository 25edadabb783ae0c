"""Whitening of embeddings: rotate and scale vectors so that their first components are uncorrelated with variance 1.

Covariances come from variances alone: the variance of a sum of two dimensions exceeds the sum of their variances by twice
their covariance. Variances are sums of squared whole numbers, which are exact in whatever order Spark's tasks add them up.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from decimal import Decimal
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DecimalType, DoubleType, StructField, StructType

from edgeline.llm.common import stored
from edgeline.sources.tables import table


class Axes(NamedTuple):
    """What whitening needs to know of the vectors it was fitted on."""

    n: int
    sums: list[int]
    directions: np.ndarray  # one column for each component
    variances: np.ndarray
    explained: list[float | None]


def whole_entries(vector: Column, scale: int = 256) -> Column:
    """A vector's entries times ``scale``, rounded down to whole numbers."""
    return F.transform(vector.cast("array<double>"), lambda c: F.floor(c * scale))


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.int64).reshape(-1, width)


def _exact(values: np.ndarray, largest: int) -> np.ndarray:
    """``values`` as Python's unbounded integers if sums of squares of up to ``largest`` might not fit 64 bits."""
    return values if largest**2 * max(values.shape) < 2**62 else values.astype(object)


def _sums(x: np.ndarray) -> Iterator[np.ndarray]:
    yield _exact(x, int(np.abs(x).max())).sum(axis=0)


def _squares(x: np.ndarray, centre: list[int]) -> Iterator[np.ndarray]:
    """Sums of squares of each centred dimension, then of its sums with each later one."""
    x = x - np.array(centre)
    x = _exact(x, 2 * int(np.abs(x).max()))
    yield (x * x).sum(axis=0)
    for i in range(x.shape[1] - 1):
        both = x[:, i : i + 1] + x[:, i + 1 :]
        yield (both * both).sum(axis=0)


def _added(batches: Iterator[pa.RecordBatch], width: int, parts: Callable[[np.ndarray], Iterator[np.ndarray]]) -> Iterator[pa.RecordBatch]:
    total: np.ndarray | int = 0
    for batch in batches:
        if batch.num_rows:
            total = total + np.concatenate(list(parts(_matrix(batch.column(0), width)))).astype(object)
    if isinstance(total, np.ndarray):
        values = pa.array([Decimal(int(v)) for v in total], pa.decimal128(38, 0))
        yield pa.RecordBatch.from_arrays([pa.array(range(len(total)), pa.int32()), values], ["place", "total"])


def _totals(fit: DataFrame, width: int, parts: Callable[[np.ndarray], Iterator[np.ndarray]]) -> list[int]:
    """The sums of ``parts`` over all vectors. Their number depends on the width of a vector, not on how many there are."""
    found = fit.mapInArrow(partial(_added, width=width, parts=parts), "place int, total decimal(38,0)")
    return [int(r.total) for r in found.groupBy("place").agg(F.sum("total").cast("decimal(38,0)").alias("total")).orderBy("place").collect()]


def covariances(fit: DataFrame, width: int) -> tuple[int, list[int], np.ndarray]:
    """Number of vectors, sum of each dimension, and covariance matrix with that number as divisor.

    ``fit`` has one column, arrays of ``width`` whole numbers. They are centred on the whole number nearest to each mean;
    what is left of the mean is taken off exactly afterwards.
    """
    n, sums = fit.count(), _totals(fit, width, _sums)
    centre = [(2 * s + n) // (2 * n) for s in sums]
    rest = [s - n * c for s, c in zip(sums, centre)]
    squares = _totals(fit, width, partial(_squares, centre=centre))
    spread = [n * q - r * r for q, r in zip(squares, rest)]  # variances, times the square of n
    matrix = np.diag([v / n**2 for v in spread])
    place = width
    for i in range(width):
        for j in range(i + 1, width):
            both = n * squares[place] - (rest[i] + rest[j]) ** 2
            matrix[i, j] = matrix[j, i] = (both - spread[i] - spread[j]) / (2 * n**2)
            place += 1
    return n, sums, matrix


def fit_axes(fit: DataFrame, width: int, components: int) -> Axes:
    """The ``components`` directions in which the vectors of ``fit`` vary most, strongest first."""
    n, sums, matrix = covariances(fit, width)
    values, vectors = np.linalg.eigh(matrix)
    values, vectors = values[::-1][:components], vectors[:, ::-1][:, :components]
    vectors = vectors * np.where(vectors[np.abs(vectors).argmax(axis=0), np.arange(vectors.shape[1])] < 0, -1, 1)
    trace = float(np.trace(matrix))
    values = np.where(values > trace * width * np.finfo(float).eps, values, 0.0)
    return Axes(n, sums, vectors, values, [float(v / trace) if trace else None for v in values])


def _project(batches: Iterator[pa.RecordBatch], axes: Axes) -> Iterator[pa.RecordBatch]:
    """Replace the last column, ``x``, by each vector's squared distance from the mean and its whitened components."""
    some = axes.variances > 0
    scaled = axes.directions[:, some] / np.sqrt(axes.variances[some])
    for batch in batches:
        x = _matrix(batch.column(batch.num_columns - 1), len(axes.sums))
        far = axes.n * int(np.abs(x).max(initial=0)) + max(map(abs, axes.sums))
        centred = _exact(x, far) * axes.n - _exact(np.array(axes.sums, object if far >= 2**62 else np.int64), far)
        whitened = np.full((len(x), len(some)), np.nan)
        whitened[:, some] = (centred / axes.n).astype(float) @ scaled
        distance = pa.array([Decimal(int(d)) for d in (centred * centred).sum(axis=1)], pa.decimal128(38, 0))
        ends = pa.array(range(0, whitened.size + 1, len(some)), pa.int32())
        lists = pa.ListArray.from_arrays(ends, pa.array(whitened.ravel(), from_pandas=True))
        yield pa.RecordBatch.from_arrays([*batch.columns[:-1], distance, lists], [*batch.schema.names[:-1], "deviation", "whitened"])


def projected(rows: DataFrame, axes: Axes) -> DataFrame:
    """``rows`` with ``deviation`` and ``whitened`` in place of their last column ``x``."""
    new = [StructField("deviation", DecimalType(38, 0)), StructField("whitened", ArrayType(DoubleType()))]
    return rows.mapInArrow(partial(_project, axes=axes), StructType(rows.schema.fields[:-1] + new))


def identity_error(fit: DataFrame, axes: Axes) -> float | None:
    """How far the covariance matrix of the whitened vectors is from the identity, at its worst entry."""
    some = [i for i, v in enumerate(axes.variances) if v > 0]
    pairs = [(i, j) for i in some for j in some if i <= j]
    if not pairs:
        return None
    found = projected(fit, axes).agg(*(F.covar_pop(F.col("whitened")[i], F.col("whitened")[j]) for i, j in pairs)).first()
    return max(abs(v - (i == j)) for v, (i, j) in zip(found, pairs))


def whitened(vectors: DataFrame, components: int = 4) -> DataFrame:
    """The first whitened components of each vector: one row for each ``vec_id`` and ``component``, numbered from 1.

    ``vectors`` has columns ``vec_id`` and ``embedding``; others are ignored. Entries are first turned into whole numbers,
    see ``whole_entries``. Mean and directions are fitted on the distinct vectors, of which there are ``n``; every row gets
    its components, repeated ones too. ``deviation`` is the squared distance from the mean, times the square of ``n``.
    ``explained`` is the component's share of the total variance and ``identity_error`` that of ``identity_error()``.

    Null vectors and those with null or non-finite entries are left out. Shorter vectors count as ending in zeros. Where
    the vectors don't vary in as many directions, the remaining components are null and explain nothing. An empty table
    gives an empty result.
    """
    usable = F.forall("embedding", lambda c: F.coalesce(F.abs(c) < float("inf"), F.lit(False)))  # NaN is above infinity
    rows = vectors.where(usable).select("vec_id", whole_entries(F.col("embedding")).alias("x"))
    fit = stored(rows.select("x").distinct(), "vectors")
    least, width = fit.agg(F.min(F.size("x")), F.max(F.size("x"))).first()
    if not width:
        none = {"component": "int", "n": "bigint", "deviation": "decimal(38,0)", "whitened": "double", "explained": "double", "identity_error": "double"}
        return rows.select("vec_id", *(F.lit(None).cast(kind).alias(name) for name, kind in none.items())).limit(0)
    if least < width:
        filled = F.concat("x", F.array_repeat(F.lit(0).cast("long"), F.lit(width) - F.size("x"))).alias("x")
        rows, fit = rows.select("vec_id", filled), stored(fit.select(filled).distinct(), "vectors")
    axes = fit_axes(fit, width, components)
    error = F.lit(identity_error(fit, axes)).cast("double")
    explained = F.array(*(F.lit(v).cast("double") for v in axes.explained))
    long = projected(rows, axes).select("vec_id", "deviation", F.posexplode("whitened").alias("place", "whitened"))
    return long.select("vec_id", (F.col("place") + 1).alias("component"), F.lit(axes.n).cast("long").alias("n"), "deviation", "whitened", explained[F.col("place")].alias("explained"), error.alias("identity_error"))


def whitened_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first four whitened components of all embeddings; a ``deviation`` beyond 64 bits is null."""
    return whitened(table(spark, tables_dir, "embeddings")).withColumn("deviation", F.col("deviation").try_cast("long"))
