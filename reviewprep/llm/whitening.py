"""Whitening of embeddings: their strongest directions, scaled so that all have variance 1 and none correlate.

The leading eigenvectors of the covariance are found by subspace iteration. Each pass over the vectors
multiplies the centred table with its own product with a narrow block of directions, so the covariance
itself is never built. A Chebyshev polynomial of such passes damps all directions outside the block;
QR and a small eigenvalue problem (Rayleigh-Ritz) then sort those inside, until all wanted pairs are exact.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewprep.llm._tables import fresh_name
from reviewprep.storage import stored

#: Directions that are followed beside the wanted ones.
SPARE = 24
#: Passes in one polynomial.
DEGREE = 10
#: A pair is exact when its residual is below this share of the largest eigenvalue.
TOLERANCE = 1e-13
#: Directions with less than this share of all variance are constant but for rounding.
LEAST_SHARE = 1e-12


@dataclass(frozen=True)
class Whitening:
    """Fitted statistics: rows, each dimension's sum, the wanted eigenvalues and eigenvectors (in columns),
    and the sum of all eigenvalues."""

    count: int
    sums: np.ndarray
    values: np.ndarray
    vectors: np.ndarray
    trace: float


def finite(vector: str) -> Column:
    """Whether a vector is there and all its entries are finite numbers."""
    bad = lambda x: x.isNull() | F.isnan(x.cast("double")) | (F.abs(x.cast("double")) == float("inf"))
    return F.col(vector).isNotNull() & ~F.coalesce(F.exists(vector, bad), F.lit(False))


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, width)


def products(df: DataFrame, vector: str, mean: np.ndarray, block: np.ndarray) -> tuple[np.ndarray, float]:
    """``Xᵀ(X block)`` for the centred vectors X of ``df``, and the sum of their squares.

    Each task sums up its own part, a row for each dimension; parts are added by Spark.
    """
    width, names = len(mean), [f"q{i}" for i in range(block.shape[1])]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, squares = np.zeros(block.shape), np.zeros(width)
        for batch in batches:
            x = _matrix(batch[0], width) - mean
            total += x.T @ (x @ block)
            squares += (x**2).sum(axis=0)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(width)), pa.array(squares), *map(pa.array, total.T)], ["dimension", "squares", *names])

    schema = ", ".join(["dimension long", "squares double", *(f"{n} double" for n in names)])
    parts = df.select(vector).mapInArrow(run, schema).groupBy("dimension").agg(*[F.sum(c).alias(c) for c in ("squares", *names)])
    rows = np.array(sorted(map(tuple, parts.collect()))).reshape(-1, 2 + len(names))
    return (rows[:, 2:], float(rows[:, 1].sum())) if len(rows) else (np.zeros(block.shape), 0.0)


def fit_whitening(df: DataFrame, vector: str, components: int) -> Whitening:
    """Fit the leading ``components`` directions of the numeric arrays in ``vector``.

    All arrays must have the same length and only finite entries. Directions without variance are left
    out, so equal vectors, a single one or an empty table give none.
    """
    sums = df.select(F.posexplode(vector).alias("dimension", "x")).groupBy("dimension").agg(F.sum("x"), F.count("*"))
    rows = sorted(map(tuple, sums.collect()))
    if not rows:
        return Whitening(df.count(), np.zeros(0), np.zeros(0), np.zeros((0, 0)), 0.0)
    count, width = rows[0][2], len(rows)
    if any(n != count for _, _, n in rows):
        raise ValueError("vectors differ in length")
    total = np.array([s for _, s, _ in rows])
    mean = total / count
    size, pick = min(width, components + SPARE), np.random.default_rng(0)

    def sorted_pairs(block: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, float]:
        """Orthogonal directions that span ``block``, their products, and eigenvalues, largest first."""
        block = np.linalg.qr(block)[0]
        image, squares = products(df, vector, mean, block)
        small = block.T @ image / count
        values, turn = np.linalg.eigh((small + small.T) / 2)
        turn = turn[:, ::-1]
        return block @ turn, image @ turn / count, values[::-1], squares / count

    block, image, values, trace = sorted_pairs(pick.standard_normal((width, size)))
    error = np.inf
    while size < width and values[0] > LEAST_SHARE * trace:
        last, error = error, np.linalg.norm(image - block * values, axis=0)[:components].max() / values[0]
        if error < TOLERANCE or (error < 100 * TOLERANCE and error > last / 2):
            break  # exact, or as near as sums in double precision get
        if error > last / 2:  # too many directions are alike: follow more of them
            more = min(width, 2 * size) - size
            block, image, values, trace = sorted_pairs(np.hstack([block, pick.standard_normal((width, more))]))
            size, error = size + more, np.inf
            continue
        # Eigenvalues from 0 to the block's least are mapped to -1 to 1, where the polynomial stays small.
        half = max(values[-1], 1e-3 * values[0]) / 2
        scale = first = half / (values[0] - half) if values[0] > 2 * half else 1.0
        before, now = block, (image - half * block) * scale / half
        for _ in range(DEGREE - 1):
            following = 1 / (2 / first - scale)
            ahead = products(df, vector, mean, now)[0] / count
            before, now = now, 2 * (ahead - half * now) * following / half - scale * following * before
            scale = following
        block, image, values, trace = sorted_pairs(now)
    kept = min(components, int((values > LEAST_SHARE * trace).sum()))
    return Whitening(count, total, values[:kept], block[:, :kept], trace)


def whiten(df: DataFrame, vector: str, fitted: Whitening, column: str = "whitened") -> DataFrame:
    """``df`` with ``column``: each vector, centred, along the fitted directions in units of their deviation."""
    width, scaled = len(fitted.sums), fitted.vectors / np.sqrt(fitted.values)
    mean, place = fitted.sums / max(fitted.count, 1), df.columns.index(vector)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = (_matrix(batch[place], width) - mean) @ scaled if width else np.zeros((batch.num_rows, 0))
            bounds = np.arange(batch.num_rows + 1, dtype=np.int32) * found.shape[1]
            yield batch.append_column(column, pa.ListArray.from_arrays(pa.array(bounds), pa.array(found.ravel())))

    schema = df.withColumn(column, F.lit(None).cast("array<double>")).schema
    return df.mapInArrow(run, schema)


def identity_error(df: DataFrame, vector: str, fitted: Whitening) -> float:
    """How far the covariance of whitened vectors is from the identity: the largest difference of an entry."""
    size = len(fitted.values)
    if not size:
        return 0.0
    means = df.agg(*[F.avg(F.col(vector)[i]) for i in range(size)]).first()
    return float(np.abs(products(df, vector, np.array(means), np.eye(size))[0] / fitted.count - np.eye(size)).max())


def squared_deviation(vector: str, fitted: Whitening) -> Column:
    """For whole-number vectors: the sum over dimensions of (count * entry - sum) squared, exactly."""
    wide = "decimal(38,0)"
    sums = F.lit([int(s) for s in fitted.sums]) if len(fitted.sums) else F.array().cast("array<bigint>")
    apart = F.zip_with(vector, sums, lambda x, s: (x * fitted.count - s).cast("decimal(19,0)"))
    return F.aggregate(apart, F.lit(0).cast(wide), lambda total, d: (total + d * d).cast(wide))


def whiten_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The eight strongest directions of all embeddings, whitened; a row for each vector and component.

    Entries are used as whole numbers of 1/1024, moved up by 100,000. Null vectors and those with a null or
    non-finite entry are left out.
    """
    table = spark.read.parquet(f"{sf_dir}/embeddings.parquet").where(finite("embedding"))
    fixed = F.transform("embedding", lambda c: F.floor(c.cast("double") * 1024).cast("long") + 100_000)
    rows = stored(table.select("vec_id", fixed.alias("x")), "whole-number-vectors")
    fitted = fit_whitening(rows, "x", 8)
    rows = stored(whiten(rows, "x", fitted), "whitened-vectors")
    error = identity_error(rows, "whitened", fitted)
    explained = F.lit([float(v / fitted.trace) for v in fitted.values]) if len(fitted.values) else F.array().cast("array<double>")
    parts = F.posexplode(F.arrays_zip(F.col("whitened"), explained.alias("explained"))).alias("place", "part")
    rows = rows.select("vec_id", squared_deviation("x", fitted).try_cast("long").alias("deviation"), parts)
    return rows.select(
        "vec_id",
        (F.col("place") + 1).alias("component"),
        F.lit(fitted.count).cast("long").alias("n"),
        "deviation",
        F.col("part.whitened").alias("whitened"),
        F.col("part.explained").alias("explained"),
        F.lit(error).alias("identity_error"),
    )
