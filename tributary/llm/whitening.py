"""Whitening of embeddings by their principal components.

Spark adds up the covariance of the distinct vectors.  Its eigenvectors are
first found in single precision and then corrected by matrix products in
extended precision, after Ogita and Aishima: each step doubles the right
digits of all vectors whose eigenvalues lie apart.  Vectors of eigenvalues
that lie too close are told apart by solving the small problem that the
cluster spans, shifted by its mean, and corrected again.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tributary.llm.common import prepare, table, written

COMPONENTS = 16
SCALE = 64
OFFSET = 1_000_000
STEPS = 20


def _correction(matrix: np.ndarray, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray, float]:
    """The correction of approximate eigenvectors, their eigenvalues, and the distance below which two count as one."""
    lack = np.eye(len(matrix), dtype=matrix.dtype) - vectors.T @ vectors
    seen = vectors.T @ (matrix @ vectors)
    seen = (seen + seen.T) / 2
    values = np.diag(seen) / (1 - np.diag(lack))
    size = np.abs(values).max()
    close = 2 * (np.linalg.norm((seen - np.diag(values)).astype(float)) + float(size) * np.linalg.norm(lack.astype(float)))
    gaps = values[None, :] - values[:, None]
    apart = np.abs(gaps) > close
    safe = np.where(apart, gaps, 1)
    return np.where(apart, (seen + values[None, :] * lack) / safe, lack / 2), values, close


def _clusters(values: np.ndarray, close: float) -> list[np.ndarray]:
    """Runs of two or more eigenvalues with neighbours at most ``close`` away."""
    order = np.argsort(values)
    cuts = np.flatnonzero(np.diff(values[order]) > close) + 1
    return [c for c in np.split(order, cuts) if len(c) > 1]


def eigenvectors(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues, falling, and unit eigenvectors (columns) of a symmetric matrix, to double precision."""
    scale = np.abs(matrix).max() if matrix.size else 0
    if not scale:
        return np.zeros(len(matrix)), np.eye(len(matrix))
    exact = (matrix / scale).astype(np.longdouble)
    vectors = np.linalg.eigh(exact.astype(np.float32))[1].astype(np.longdouble)
    tiny = np.finfo(float).eps / 8
    for _ in range(STEPS):
        change, values, close = _correction(exact, vectors)
        vectors = vectors + vectors @ change
        turned = False
        # What is still one cluster is solved in the space it spans, where its small differences are large.
        for cluster in _clusters(values, close):
            own = vectors[:, cluster]
            mean = values[cluster].mean()
            small = own.T @ (exact @ own - mean * own)
            size = np.abs(small).max()
            off = np.abs(small - np.diag(np.diag(small))).max()
            if off > tiny * size and size > tiny:
                turned = True
                vectors[:, cluster] = own @ np.linalg.eigh((small / size).astype(float))[1].astype(np.longdouble)
        if not turned and close < tiny * len(matrix):
            break
    values = np.einsum("ij,ij->j", vectors, exact @ vectors) / np.einsum("ij,ij->j", vectors, vectors)
    order = np.argsort(-values, kind="stable")
    vectors = vectors[:, order] / np.sqrt((vectors[:, order]**2).sum(axis=0))
    return (values[order] * scale).astype(float), vectors.astype(float)


def whole_vectors(vectors: DataFrame, scale: int = SCALE, offset: int = OFFSET) -> DataFrame:
    """``vec_id`` and the vector ``x`` of whole numbers ``floor(scale * c) + offset``.

    Vectors that are null or empty, hold null or non-finite entries, or have
    another length than most are left out.
    """
    entry = F.col("embedding")
    sound = vectors.where((F.size(entry) > 0) & F.forall(entry, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf"))))
    lengths = sound.groupBy(F.size(entry).alias("n")).count().orderBy(F.desc("count"), "n").first()
    whole = F.transform(entry, lambda c: F.floor(c.cast("double") * scale) + F.lit(offset).cast("long"))
    return sound.where(F.size(entry) == (lengths["n"] if lengths else 0)).select("vec_id", whole.alias("x"))


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _sums(rows: DataFrame, of, size: int) -> np.ndarray:
    """The sum over all rows of ``of(x)``, a matrix of ``size`` rows: partial sums a task, added up row by row."""
    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = 0
        for batch in batches:
            if batch.num_rows:
                total = total + of(_matrix(batch.column(0)))
        if not np.isscalar(total):
            yield pa.RecordBatch.from_arrays([pa.array(range(len(total)), pa.int32()), pa.array([r.tobytes() for r in total], pa.binary())],
                                             ["line", "part"])

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for line, part in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                sums[line] = sums.get(line, 0) + np.frombuffer(part, kind)
        yield pa.RecordBatch.from_arrays([pa.array(list(sums), pa.int32()), pa.array([s.tobytes() for s in sums.values()], pa.binary())],
                                         ["line", "part"])

    kind = of(np.zeros((1, size), np.int64)).dtype
    schema = "line int, part binary"
    lines = rows.select("x").mapInArrow(partial, schema).repartition("line").mapInArrow(add, schema).collect()
    return np.stack([np.frombuffer(r.part, kind) for r in sorted(lines, key=lambda r: r.line)])


class Centre:
    """Subtracts the mean ``sums / count``; its whole part exactly, before any rounding."""

    def __init__(self, sums: np.ndarray, count: int):
        self.whole = np.array([int(s) // count for s in sums], np.int64)
        self.rest = np.array([int(s) % count / count for s in sums])

    def __call__(self, x: np.ndarray) -> np.ndarray:
        return (x - self.whole).astype(float) - self.rest


def whiten(vectors: DataFrame, components: int = COMPONENTS, scale: int = SCALE, offset: int = OFFSET) -> DataFrame:
    """Every vector's coordinate on each of the leading ``components``, in units of their spread.

    Vectors become whole numbers (see ``whole_vectors``, which also says which
    rows are left out); mean and covariance are those of the distinct ones, so
    copies weigh nothing.  One row per input row and component: ``vec_id``,
    ``component`` (from 1, by falling variance), ``n`` distinct vectors,
    ``deviation`` (squared distance from the mean, times ``n`` squared),
    ``whitened``, ``explained`` (share of all variance) and ``identity_error``
    (largest entry of the whitened vectors' covariance minus the identity).
    Components without variance cannot be scaled and are left out, so equal
    vectors give no rows, like an empty table.  A deviation beyond 64 bits is
    an error.
    """
    spark = prepare(vectors.sparkSession)
    schema = ("vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double")
    rows = whole_vectors(vectors, scale, offset)
    fit = written(rows.select("x").distinct(), "whitening-fit")
    count, size = fit.agg(F.count(F.lit(1)), F.max(F.size("x"))).first()
    if not count:
        return spark.createDataFrame([], schema)
    sums = _sums(fit, lambda x: x.sum(axis=0)[:, None], size)[:, 0]
    centre = Centre(sums, count)

    def products(x: np.ndarray) -> np.ndarray:
        centred = centre(x)
        return centred.T @ centred

    covariance = _sums(fit, products, size) / count
    values, directions = eigenvectors(covariance)
    # Rounding leaves variances of this size where there are none.
    used = int((values[:components] > values[0] * size * np.finfo(float).eps * 8).sum())
    if not used:
        return spark.createDataFrame([], schema)
    weights = directions[:, :used] / np.sqrt(values[:used])
    explained = values[:used] / np.trace(covariance)

    def spread(x: np.ndarray) -> np.ndarray:
        own = centre(x) @ weights
        return own.T @ own

    error = float(np.abs(_sums(fit, spread, size) / count - np.eye(used)).max())

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            x = _matrix(batch.column(1))
            own = count * x - sums
            if float(np.abs(own).max())**2 * size < 2**63:
                deviation = (own**2).sum(axis=1)
            else:
                deviation = [sum(int(d)**2 for d in row) for row in own]
            each = pa.array(np.repeat(np.arange(len(x)), used))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(each), pa.array(np.tile(np.arange(1, used + 1), len(x)), pa.int32()),
                 pa.array(np.full(len(each), count), pa.int64()), pa.array(deviation, pa.int64()).take(each),
                 pa.array((centre(x) @ weights).ravel()), pa.array(np.tile(explained, len(x))), pa.array(np.full(len(each), error))],
                schema.replace(",", "").split()[::2])

    return rows.select(F.col("vec_id").cast("long"), "x").mapInArrow(project, schema)


def embedding_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every embedding on the 16 leading components of all distinct ones."""
    return whiten(table(spark, tables_dir, "embeddings"))
