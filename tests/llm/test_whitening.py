import math
import os

import numpy as np
import pytest

from tributary.llm import whitening


def orthogonal(size, random):
    return np.linalg.qr(random.normal(size=(size, size)))[0]


@pytest.mark.parametrize("values", [
    [9, 5, 3, 1, 0.5], [5, 5, 5, 1, 1], [1, 1, 1, 1, 1], [0, 0, 0, 0, 0], [4, 2, 1, 0, 0],
    [3 + 1e-9, 3, 3 - 1e-9, 1, 1e-6], [1e12, 1e3, 999.9999, 1, 1e-3], np.r_[np.full(30, 2) + np.arange(30) * 1e-8, np.arange(20)]])
def test_eigenvectors_solve_the_matrix(values):
    """Also for equal eigenvalues and for clusters that single precision cannot tell apart."""
    random = np.random.default_rng(1)
    turn = orthogonal(len(values), random)
    matrix = turn @ np.diag(np.array(values, float)) @ turn.T
    matrix = (matrix + matrix.T) / 2
    found, vectors = whitening.eigenvectors(matrix)
    size = max(np.abs(matrix).max(), 1e-300)
    assert np.abs(vectors.T @ vectors - np.eye(len(values))).max() < 1e-14
    assert np.abs(matrix @ vectors - vectors * found).max() / size < 1e-14 * len(values)
    assert np.allclose(found, np.sort(np.array(values, float))[::-1], rtol=0, atol=1e-14 * size * len(values))


def plain_rows(vectors, components=16):
    """The same result in numpy, by its own eigensolver."""
    kept = [(i, v) for i, v in vectors if v and all(c is not None and math.isfinite(c) for c in v)]
    x = {i: [math.floor(64 * c) + 1_000_000 for c in v] for i, v in kept}
    fit = np.array(sorted(set(map(tuple, x.values()))))
    n, sums = len(fit), fit.sum(axis=0)
    centred = (fit - sums // n) - sums % n / n
    values, turn = np.linalg.eigh(centred.T @ centred / n)
    values, turn = values[::-1], turn[:, ::-1]
    return {(i, c + 1): (n, sum((n * a - int(s))**2 for a, s in zip(v, sums)), ((np.array(v) - sums // n) - sums % n / n) @ turn[:, c] / values[c]**0.5,
                         values[c] / values.sum()) for i, v in x.items() for c in range(min(components, int((values > 1e-9).sum())))}


def check(found, expected):
    rows = {(r.vec_id, r.component): r for r in found}
    assert rows.keys() == expected.keys() and len(found) == len(rows)
    signs = {}
    for key, (n, deviation, whitened, explained) in expected.items():
        r = rows[key]
        assert (r.n, r.deviation) == (n, deviation)
        assert abs(r.explained / explained - 1) < 1e-10 and r.identity_error < 1e-10
        if abs(whitened) > 1e-6:
            sign = signs.setdefault(key[1], math.copysign(1, r.whitened * whitened))
            assert abs(r.whitened * sign - whitened) < 1e-8


def test_odd_rows(spark):
    """Made-up vectors: null, empty, with null and non-finite entries, repeated, and one of another length."""
    random = np.random.default_rng(4)
    vectors = [(i, [float(c) for c in row]) for i, row in enumerate(random.normal(size=(60, 5)) * [9, 4, 2, 1, 0.5])]
    vectors += [(100, vectors[0][1]), (101, vectors[0][1]), (102, [0.0] * 5)]
    odd = [(200, None), (201, []), (202, [1.0, None, 1.0, 1.0, 1.0]), (203, [float("nan")] * 5), (204, [float("inf")] * 5)]
    df = spark.createDataFrame([(i, v, "x") for i, v in vectors + odd + [(205, [1.0, 2.0])]], "vec_id long, embedding array<double>, x string")
    check(whitening.whiten(df.repartition(4), 3).collect(), plain_rows(vectors, 3))
    repeated = df.where("vec_id < 10").union(df.where("vec_id = 3"))
    assert whitening.whiten(repeated).where("vec_id = 3").count() == 10


@pytest.mark.parametrize("vectors", [[], [(1, None)], [(1, [1.0, 2.0]), (2, [1.0, 2.0])]])
def test_nothing_to_scale(spark, vectors):
    assert whitening.whiten(spark.createDataFrame(vectors, "vec_id long, embedding array<float>")).collect() == []


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_embeddings_match_numpy(spark, data_root, folder):
    folder = os.path.join(data_root, folder)
    vectors = [(r.vec_id, r.embedding) for r in spark.read.parquet(os.path.join(folder, "embeddings.parquet")).collect()]
    if len({i for i, _ in vectors}) == len(vectors):
        check(whitening.embedding_components(spark, folder).collect(), plain_rows(vectors))
