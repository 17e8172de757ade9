"""Whitening of embeddings by Golub-Kahan-Lanczos bidiagonalisation.

The centred vectors are the rows of a matrix X that never leaves the
executors.  Each step sends a few directions out and gets their images
back: every task multiplies its rows by the directions (Xv) and the result
by its rows again (X'u), and the small images are summed.  A left vector u
is a combination of rows' products with known directions, so it is held as
that combination; both sides are orthogonalised against all earlier
vectors without another pass over the data.  The singular values and
vectors of the small bidiagonal matrix give the components and their
deviations.

Steps run on blocks of as many directions as components are wanted, which
takes as many times fewer passes.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

COMPONENTS = 8
SEED = 31
#: Entries are rounded down to this many parts of one and shifted, so that sums of them are exact in any order.
PARTS, SHIFT = 1024, 100_000
#: Relative size under which a direction or a residual counts as nothing.
NOTHING = 1e-13


@dataclass(frozen=True)
class Whitening:
    """Components of a set of vectors; ``components`` holds one unit vector a column."""

    rows: int
    sums: np.ndarray
    components: np.ndarray
    deviations: np.ndarray
    explained: np.ndarray

    @property
    def mean(self) -> np.ndarray:
        return self.sums / max(1, self.rows)


def _fixed_point(column: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Which vectors of a batch are usable, and these as a matrix of whole numbers."""
    lists = column.cast(pa.list_(pa.float64()))
    usable = np.flatnonzero(np.asarray(lists.value_lengths().fill_null(-1)) == size)
    flat = lists.take(pa.array(usable)).flatten()
    rows = np.asarray(flat.fill_null(np.nan), np.float64).reshape(-1, size)
    whole = np.isfinite(rows).all(axis=1)
    return usable[whole], np.floor(PARTS * rows[whole]).astype(np.int64) + SHIFT


def _summed(vectors: DataFrame, size: int, part: Callable[[np.ndarray], np.ndarray], kind: str) -> np.ndarray:
    """Sum over all batches of ``part`` of their matrix, a flat array of fixed length."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            _, rows = _fixed_point(batch.column(0), size)
            if len(rows):
                total = part(rows) if total is None else total + part(rows)
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total))), pa.array(total)], ["place", "value"])

    sums = vectors.mapInArrow(run, f"place long, value {kind}").groupBy("place").agg(F.sum("value").alias("value"))
    found = sorted(map(tuple, sums.collect()))
    return np.array([v for _, v in found])


def _orthonormal(block: np.ndarray, against: np.ndarray) -> np.ndarray:
    """Orthonormal basis of what ``block`` adds to the orthonormal columns ``against``."""
    size = np.linalg.norm(block, axis=0).max(initial=0)
    for _ in range(2):
        block = block - against @ (against.T @ block)
    basis, lengths, _ = np.linalg.svd(block, full_matrices=False)
    basis = basis[:, lengths > NOTHING * size]
    return np.linalg.qr(basis - against @ (against.T @ basis))[0]


def bidiagonalise(
    product: Callable[[np.ndarray], np.ndarray], size: int, wanted: int, seed: int = SEED
) -> tuple[np.ndarray, np.ndarray]:
    """The ``wanted`` largest singular values of X, falling, and its right singular vectors (columns).

    ``product`` returns X'(XV) for a block V of directions.  Left vectors
    are U = XP; with G = X'U known, U'XV is P'(X'XV) and needs no pass.
    Fewer values come back where X has a smaller rank.
    """
    right = np.empty((size, 0))
    left, images = np.empty((size, 0)), np.empty((size, 0))  # P and G
    block = _orthonormal(np.random.default_rng(seed).standard_normal((size, min(wanted, size))), right)
    while True:
        image = product(block)
        right = np.hstack([right, block])
        # Orthogonalise XV against every earlier left vector, twice.
        pieces = block
        for _ in range(2):
            shares = left.T @ image
            pieces, image = pieces - left @ shares, image - images @ shares
        squares, turn = np.linalg.eigh((pieces.T @ image + image.T @ pieces) / 2)
        kept = squares > (NOTHING * max(squares.max(initial=0), np.abs(images).max(initial=0) ** 2))
        scale = turn[:, kept] / np.sqrt(squares[kept])
        left, images = np.hstack([left, pieces @ scale]), np.hstack([images, image @ scale])
        # The images of the left vectors hold what is missing from the right ones.
        block = _orthonormal(images[:, images.shape[1] - int(kept.sum()):], right)
        turned, values, vectors = np.linalg.svd(images.T @ right, full_matrices=False)
        rest = block.T @ images @ turned[:, :wanted]
        done = len(values) >= wanted and np.linalg.norm(rest) <= NOTHING * values[0]
        if done or not block.shape[1] or right.shape[1] + block.shape[1] > size:
            real = values[:wanted] > 1e-7 * max(values.max(initial=0), 1e-300)
            return values[:wanted][real], (right @ vectors.T)[:, :wanted][:, real]


def fit_whitening(df: DataFrame, vector_col: str = "embedding", wanted: int = COMPONENTS) -> Whitening:
    """Learn the ``wanted`` strongest components of all usable vectors.

    A vector is usable if it is not null, has no null or non-finite entry
    and has the most frequent length.  Repeated vectors count each time.
    Only sums as long as a vector, times ``wanted``, reach the driver.
    """
    vectors = df.select(df[vector_col].alias("vector")).where("vector is not null")
    sizes = vectors.groupBy(F.size("vector").alias("size")).count().orderBy(F.desc("count"), F.desc("size"))
    size = next((r["size"] for r in sizes.limit(1).collect()), 0)
    counted = _summed(vectors, size, lambda rows: np.append(rows.sum(axis=0), len(rows)), "long")
    if not size or not len(counted):
        return Whitening(0, np.zeros(size, np.int64), np.empty((size, 0)), np.empty(0), np.empty(0))
    sums, n = counted[:-1], int(counted[-1])
    mean = sums / n
    spread = _summed(vectors, size, lambda rows: np.array([((rows - mean) ** 2).sum()]), "double")[0]

    def product(block: np.ndarray) -> np.ndarray:
        def part(rows: np.ndarray) -> np.ndarray:
            centred = rows - mean
            return (centred.T @ (centred @ block)).ravel()

        return _summed(vectors, size, part, "double").reshape(block.shape)

    if not spread:
        return Whitening(n, sums, np.empty((size, 0)), np.empty(0), np.empty(0))
    values, components = bidiagonalise(product, size, min(wanted, size))
    return Whitening(n, sums, components, values / np.sqrt(n), values**2 / spread)


def whiten(df: DataFrame, model: Whitening, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """``id_col``, ``deviation`` and ``whitened`` (array of doubles) for every usable vector of ``df``.

    ``whitened`` has mean 0, deviation 1 and no correlation over the
    vectors learned from.  It is shorter than wanted where they span fewer
    dimensions, and empty where all are equal.  ``deviation`` is the exact
    squared distance from the mean, times the square of the number of
    vectors learned from; one beyond 64 bits raises an error.  Other
    columns are ignored.
    """
    n, sums, size = model.rows, model.sums, len(model.sums)
    mean, turn = model.mean, model.components / model.deviations

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            usable, rows = _fixed_point(batch.column(1), size)
            apart = n * rows - sums
            if len(rows) and (apart.astype(np.float64) ** 2).sum(axis=1).max() >= 2.0**63:
                raise OverflowError("a squared distance from the mean needs more than 64 bits")
            projected = (rows - mean) @ turn
            ends = np.arange(len(rows) + 1, dtype=np.int32) * turn.shape[1]
            whitened = pa.ListArray.from_arrays(pa.array(ends), pa.array(projected.ravel()))
            columns = [batch.column(0).take(pa.array(usable)), pa.array((apart**2).sum(axis=1)), whitened]
            yield pa.RecordBatch.from_arrays(columns, [id_col, "deviation", "whitened"])

    rows = df.select(df[id_col].alias("id"), df[vector_col].alias("vector")).where("vector is not null")
    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(run, f"`{id_col}` {kind}, deviation long, whitened array<double>")


def identity_error(whitened: DataFrame) -> float:
    """Largest difference between the covariance of the column ``whitened`` and the identity matrix."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = 0
        for batch in batches:
            rows = np.asarray(batch.column(0).flatten()).reshape(batch.num_rows, -1)
            rows = np.hstack([rows, np.ones((len(rows), 1))])
            total = total + rows.T @ rows
        if np.ndim(total):
            flat = np.ravel(total)
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(flat))), pa.array(flat)], ["place", "value"])

    sums = whitened.select("whitened").mapInArrow(run, "place long, value double").groupBy("place").agg(F.sum("value"))
    flat = np.array([v for _, v in sorted(map(tuple, sums.collect()))])
    if len(flat) < 4:
        return 0.0
    table = flat.reshape(int(len(flat) ** 0.5), -1)
    table = table / table[-1, -1]
    mean = table[-1, :-1]
    return float(np.abs(table[:-1, :-1] - np.outer(mean, mean) - np.eye(len(mean))).max())


def whitened_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All ``embeddings`` on their eight strongest components, whitened; one row per vector and component."""
    vectors = spark.read.parquet(f"{sf_dir}/embeddings.parquet")
    model = fit_whitening(vectors)
    found = whiten(vectors, model)
    explained = F.lit(model.explained.tolist()).cast("array<double>")
    error = F.lit(identity_error(found))
    rows = found.select("vec_id", "deviation", F.posexplode("whitened").alias("place", "whitened"))
    return rows.select(
        "vec_id", (F.col("place") + 1).alias("component"), F.lit(model.rows).cast("long").alias("n"), "deviation", "whitened",
        F.get(explained, F.col("place")).alias("explained"), error.alias("identity_error"),
    )
