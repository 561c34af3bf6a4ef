import numpy as np
import pytest

from tributary.llm import neighbours


def exact(rows, every, k):
    """Brute force over the rows that take part."""
    usable = {}
    for vec_id, v in rows:
        if vec_id is not None and v is not None and len(v) == 8 and all(x is not None and np.isfinite(x) for x in v) and any(v):
            usable[vec_id] = min(v, usable.get(vec_id, v))
    out = {}
    for q in usable:
        if q % every == 0:
            scored = sorted((-float(np.dot(usable[q], v)), i) for i, v in usable.items() if i != q)
            out[q] = [(i, -s) for s, i in scored[:k]]
    return out


def found(df):
    out = {}
    for r in sorted(df.collect(), key=lambda r: (r.query_id, r.rank)):
        out.setdefault(r.query_id, []).append((r.vec_id, r.score))
        assert r.rank == len(out[r.query_id])
    return out


def grid(values):
    return [float(x) for x in np.round(np.asarray(values) * 8) / 8]  # inner products are exact then


def frame(spark, rows):
    return spark.createDataFrame([(i, v, 1) for i, v in rows], "vec_id long, embedding array<float>, entry int")


def test_full_walk_equals_brute_force(spark):
    random = np.random.default_rng(6)
    rows = [(i, grid(random.normal(size=8) * random.uniform(0.2, 3))) for i in range(700)]
    rows += [(1000 + i, rows[40][1]) for i in range(60)] + [(40, rows[40][1]), (60, rows[61][1])]
    rows += [(2000, None), (2020, [0.0] * 8), (2040, [1.0] * 7 + [None]), (2060, [float("nan")] * 8), (2080, [float("inf")] * 8), (2100, [1.0]), (2120, []), (None, rows[0][1])]
    got = found(neighbours.nearest(frame(spark, rows), 20, k=5, leaf_rows=40, recall=1.0, query_rows=16))
    want = exact(rows, 20, 5)
    assert set(got) == set(want)
    hits = sum(len(set(got[q]) & set(want[q])) for q in want)
    assert hits >= 0.99 * sum(map(len, want.values()))
    single = found(neighbours.nearest(frame(spark, rows), 20, k=5, leaf_rows=10_000))
    assert single == want  # one leaf holds all


def test_recall_with_partial_walk(spark):
    random = np.random.default_rng(9)
    centres = random.normal(size=(30, 8)) * 2
    rows = [(i, grid(centres[i % 30] + random.normal(size=8))) for i in range(3000)]
    got, want = found(neighbours.nearest(frame(spark, rows), 20, leaf_rows=60)), exact(rows, 20, 20)
    assert sum(len(set(got[q]) & set(want[q])) for q in want) >= 0.9 * sum(map(len, want.values()))


@pytest.mark.parametrize("rows", [[], [(20, None)], [(20, [1.0, 2.0])], [(20, [1.0, 2.0]), (21, [1.0, 2.0])]])
def test_few_vectors(spark, rows):
    got = found(neighbours.nearest(frame(spark, rows), 20))
    assert got == ({20: [(21, 5.0)]} if len(rows) == 2 else {})
