"""Nearest neighbours by inner product from a forest of random-projection trees.

Vectors are lengthened to one common length by an extra coordinate, which
turns the largest inner product into the smallest angle.  Every tree halves
the space again and again along random directions; a query walks all trees
from one priority queue, nearest boundary first.  A task then streams one
tree's vectors, leaf by leaf, past the queries that visit the leaf, and keeps
each query's best by their exact products.  Equal vectors are one entry, however many rows hold them.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tributary.functions.ordering import with_position
from tributary.llm.common import prepare, table, written

K = 20
TREES = 6
LEAF_ROWS = 512
# Leaves are visited until this share of true neighbours is met, as measured on the sample.
RECALL = 0.95
TRIALS = 200
# The trees are fitted on at most so many vectors; all vectors are indexed.
SAMPLE_ROWS = 50_000
# Queries that one task holds, with their best candidates, while vectors stream past.
QUERY_ROWS = 32_768


def _split(points: np.ndarray, random: np.random.Generator) -> tuple[np.ndarray, float]:
    """Direction between two centres that start as random points, cut halfway between them."""
    some = points[random.integers(0, len(points), min(len(points), 256))]
    centres = some[random.permutation(len(some))[:2]]
    for _ in range(4):
        direction = centres[1] - centres[0]
        above = some @ direction > direction @ (centres[0] + centres[1]) / 2
        if above.all() or not above.any():
            break
        centres = np.stack([some[~above].mean(axis=0), some[above].mean(axis=0)])
    direction = centres[1] - centres[0]
    size = np.linalg.norm(direction)
    direction = direction / size if size else random.normal(size=points.shape[1])
    return direction, float(direction @ (centres[0] + centres[1]) / 2)


@dataclass(frozen=True)
class Tree:
    """Node i sends points beyond ``cuts[i]`` along ``directions[i]`` to ``children[i, 1]``, others to ``children[i, 0]``.

    A child below zero is a leaf.
    """

    directions: np.ndarray
    cuts: np.ndarray
    children: np.ndarray

    @classmethod
    def fit(cls, points: np.ndarray, leaf_points: float, random: np.random.Generator) -> Tree:
        directions, cuts, children, leaves = [], [], [], 0
        waiting = [(points, None)]
        while waiting:
            own, parent = waiting.pop()
            if len(own) > leaf_points:
                direction, cut = _split(own, random)
                along = own @ direction
                if not 0.02 < (along > cut).mean() < 0.98:
                    direction = random.normal(size=own.shape[1])
                    direction /= np.linalg.norm(direction)
                    along = own @ direction
                    cut = float(np.median(along))
                above = along > cut
                at = len(cuts)
                directions.append(direction)
                cuts.append(cut)
                children.append([0, 0])
                if above.any():
                    waiting += [(own[~above], (at, 0)), (own[above], (at, 1))]
                else:  # all points lie on the cut
                    children[at] = [-leaves - 1, -leaves - 2]
                    leaves += 2
            else:
                leaves += 1
                at = -leaves
            if parent:
                children[parent[0]][parent[1]] = at
        return cls(np.array(directions).reshape(-1, points.shape[1]), np.array(cuts), np.array(children, int).reshape(-1, 2))

    def leaves(self, points: np.ndarray) -> np.ndarray:
        out = np.full(len(points), -1)
        waiting = [(0, np.arange(len(points)))] if len(self.cuts) else []
        while waiting:
            node, rows = waiting.pop()
            above = points[rows] @ self.directions[node] > self.cuts[node]
            for side, own in ((0, rows[~above]), (1, rows[above])):
                child = int(self.children[node, side])
                if child < 0:
                    out[own] = child
                elif own.size:
                    waiting.append((child, own))
        return out


@dataclass(frozen=True)
class Forest:
    trees: tuple[Tree, ...]
    longest: float
    probes: int | None = None

    @classmethod
    def fit(cls, sample: np.ndarray, longest: float, rows: int, k: int = K, trees: int = TREES, leaf_rows: int = LEAF_ROWS,
            recall: float = RECALL, seed: int = 7) -> Forest:
        """Trees on ``sample`` with leaves of about ``leaf_rows`` of all ``rows`` vectors.

        A leaf keeps at least 8 sampled vectors, so leaves grow where the
        sample is a small part of all.
        """
        random = np.random.default_rng(seed)
        points = cls._lengthened(sample, longest)
        forest = cls(tuple(Tree.fit(points, max(8, leaf_rows * len(sample) / rows), random) for _ in range(trees)), longest)
        leaves, needed = forest.leaves(sample), []
        for at in random.permutation(len(sample))[:TRIALS]:
            visits = {leaf: i for i, leaf in enumerate(forest.near_leaves(sample[at]), 1)}
            for near in np.argsort(-(sample @ sample[at]), kind="stable")[:k + 1]:
                needed.append(min(visits[tree, leaf] for tree, leaf in enumerate(leaves[near].tolist())))
        return replace(forest, probes=int(np.ceil(np.quantile(needed, recall))))

    @staticmethod
    def _lengthened(vectors: np.ndarray, longest: float) -> np.ndarray:
        rest = np.sqrt(np.maximum(longest**2 - (vectors**2).sum(axis=1), 0))
        return np.c_[vectors, rest] / longest

    def leaves(self, vectors: np.ndarray) -> np.ndarray:
        """The leaf of each vector in each tree."""
        points = self._lengthened(vectors, self.longest)
        return np.stack([tree.leaves(points) for tree in self.trees], axis=1)

    def near_leaves(self, query: np.ndarray) -> list[tuple[int, int]]:
        """The leaves (tree, leaf) that the query is nearest to over all trees, ``probes`` of them or all."""
        point = np.r_[query / np.linalg.norm(query), 0.0]
        sides = [(tree.directions @ point - tree.cuts).tolist() for tree in self.trees]
        found, waiting = [], [(0.0, i, 0 if len(tree.cuts) else -1) for i, tree in enumerate(self.trees)]
        while waiting and len(found) != self.probes:
            missed, tree, node = heapq.heappop(waiting)
            while node >= 0:
                side = sides[tree][node]
                near, far = self.trees[tree].children[node][::1 if side <= 0 else -1].tolist()
                heapq.heappush(waiting, (max(missed, abs(side)), tree, far))
                node = near
            found.append((tree, node))
        return found


def _matrix(column: pa.Array) -> np.ndarray:
    flat = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return flat.flatten().to_numpy(zero_copy_only=False).astype(float).reshape(len(flat), -1)


class _Best:
    """The ``keep`` best candidates so far of every query that a task holds; ties go to the smaller name."""

    def __init__(self, queries: int, keep: int):
        self.keep = keep
        self.least = np.full(queries, -np.inf)
        self.held, self.new, self.waiting = [np.empty((0,))] * 3, [], 0

    def add(self, asking: np.ndarray, points: np.ndarray, names: np.ndarray, vectors: np.ndarray) -> None:
        for start in range(0, len(asking), 1024):
            part = asking[start:start + 1024]
            scores = points[part] @ vectors.T
            bound = self.least[part]
            if len(names) > self.keep:
                bound = np.maximum(bound, np.partition(scores, -self.keep, axis=1)[:, -self.keep])
            q, c = np.nonzero(scores >= bound[:, None])
            self.new.append((part[q], names[c], scores[q, c]))
            self.waiting += len(q)
        if self.waiting > 4 * self.keep * len(self.least):
            self.settle()

    def settle(self) -> list[np.ndarray]:
        """Query, name and score of the best, having dropped the rest."""
        if self.new:
            rows = [np.concatenate(c) for c in zip(*([tuple(self.held)] if len(self.held[0]) else []), *self.new)]
            order = np.lexsort((rows[1], -rows[2], rows[0]))
            rows = [r[order] for r in rows]
            starts = np.searchsorted(rows[0], rows[0])
            place = np.arange(len(starts)) - starts
            last = place == self.keep - 1
            self.least[rows[0][last]] = rows[2][last]
            self.held, self.new, self.waiting = [r[place < self.keep] for r in rows], [], 0
        return self.held


def clean_vectors(vectors: DataFrame) -> DataFrame:
    """``vec_id``, ``vector`` of the rows that take part in a search.

    Left out are vectors that are null, zero, or hold null or non-finite
    components, those of another length than most, and rows without
    ``vec_id``.  Of rows that share a ``vec_id`` the smallest vector counts.
    """
    vector = F.col("embedding")
    usable = (F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
              & F.exists(vector, lambda x: x != 0))
    sound = vectors.where(F.col("vec_id").isNotNull() & usable).select(F.col("vec_id").cast("long"), vector.alias("vector"))
    common = sound.groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), "n").first()
    return sound.where(F.size("vector") == (common["n"] if common else 0)).groupBy("vec_id").agg(F.min("vector").alias("vector"))


def nearest(vectors: DataFrame, query_every: int, k: int = K, trees: int = TREES, leaf_rows: int = LEAF_ROWS,
            recall: float = RECALL, sample_rows: int = SAMPLE_ROWS, query_rows: int = QUERY_ROWS) -> DataFrame:
    """``query_id``, ``rank``, ``vec_id``, ``score``: the ``k`` largest inner products found.

    Queries are the rows whose ``vec_id`` is divisible by ``query_every``;
    candidates are all others.  Scores are in double precision on the
    vectors as given; ties go to the smaller ``vec_id``.  ``clean_vectors``
    says which rows take part.  No usable vector: an empty result.
    """
    spark = prepare(vectors.sparkSession)
    rows = written(clean_vectors(vectors), "vectors")
    # Of equal vectors only the k + 1 smallest ids can be among a query's neighbours.
    by_id = Window.partitionBy("vector").orderBy("vec_id")
    ids = rows.withColumn("place", F.row_number().over(by_id)).where(F.col("place") <= k + 1)
    entries = written(ids.groupBy("vector").agg(F.min("vec_id").alias("entry"), F.collect_list("vec_id").alias("ids")), "vector-entries")
    asked = written(rows.where(F.col("vec_id") % query_every == 0).select("vector", F.col("vec_id").alias("query_id"))
                    .join(entries.select("vector", "entry"), "vector").select("query_id", "entry"), "vector-queries")
    queries = entries.join(asked.select("entry").distinct(), "entry", "left_semi").select("entry", "vector")

    square = F.aggregate("vector", F.lit(0.0), lambda s, x: s + x.cast("double") * x)
    count, longest = entries.agg(F.count(F.lit(1)), F.sqrt(F.max(square))).first()
    sample = entries.select("vector").orderBy(F.xxhash64("vector"), "vector").limit(sample_rows).toArrow()
    if not count:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    forest = Forest.fit(_matrix(sample["vector"]), longest, count, k, trees, leaf_rows, recall)

    def homes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(forest.leaves(_matrix(batch.column(1)))[:, 0], pa.int32())], ["entry", "vector", "home"])

    def walk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """A row a query and tree, with the visited leaves as bits."""
        for batch in batches:
            trees, at, visited = [], [], []
            for row, point in enumerate(_matrix(batch.column(1)) if batch.num_rows else []):
                near = np.array(forest.near_leaves(point))
                for tree in np.unique(near[:, 0]).tolist():
                    bits = np.zeros(len(forest.trees[tree].cuts) + 1, bool)
                    bits[-1 - near[near[:, 0] == tree, 1]] = True
                    trees.append(tree)
                    at.append(row)
                    visited.append(np.packbits(bits, bitorder="little").tobytes())
            own = batch.take(pa.array(at, pa.int64()))
            yield pa.RecordBatch.from_arrays([pa.array(trees, pa.int32()), own.column(2), pa.array(np.full(len(at), -1), pa.int32()), own.column(0), own.column(1), pa.array(visited, pa.binary())], names)

    def seen_leaves(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The leaves that any query of a task's parts visits."""
        seen: dict[tuple[int, int], np.ndarray] = {}
        for batch in batches:
            for tree, part, visited in zip(*(c.to_pylist() for c in batch.columns)):
                bits = np.frombuffer(visited, np.uint8)
                seen[tree, part] = seen[tree, part] | bits if (tree, part) in seen else bits
        rows = [(tree, part, leaf) for (tree, part), bits in seen.items() for leaf in np.flatnonzero(np.unpackbits(bits, bitorder="little")).tolist()]
        yield pa.RecordBatch.from_arrays([pa.array(c, pa.int32()) for c in (zip(*rows) if rows else ((), (), ()))], ["tree", "part", "leaf"])

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                leaves = -1 - forest.leaves(_matrix(batch.column(1)))
                own = batch.take(pa.array(np.repeat(np.arange(len(leaves)), leaves.shape[1])))
                yield pa.RecordBatch.from_arrays([pa.array(np.tile(np.arange(leaves.shape[1]), len(leaves)), pa.int32()), pa.array(leaves.ravel(), pa.int32()), *own.columns],
                                                 ["tree", "leaf", "entry", "vector"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Rows come by tree and part: first its queries, then vectors by leaf."""
        group, asked, best = None, [], None

        def close() -> pa.RecordBatch:
            q, near, scores = best.settle() if best else ((), (), ())
            return pa.RecordBatch.from_arrays([pa.array(entries_of[q] if len(q) else [], pa.int64()), pa.array(near, pa.int64()), pa.array(scores, pa.float64())], ["entry", "near", "score"])

        for batch in batches:
            if not batch.num_rows:
                continue
            keys = np.stack([c.to_numpy() for c in batch.columns[:3]])
            cuts = np.flatnonzero((np.diff(keys) != 0).any(axis=0)) + 1
            for start, end in zip(np.r_[0, cuts].tolist(), np.r_[cuts, batch.num_rows].tolist()):
                tree, part, leaf = keys[:, start].tolist()
                rows = batch.slice(start, end - start)
                if (tree, part) != group:
                    if best:
                        yield close()
                    group, asked, best = (tree, part), [], None
                if leaf < 0:
                    asked.append(rows)
                    continue
                if best is None:
                    entries_of = np.concatenate([r["entry"].to_numpy() for r in asked])
                    points = np.concatenate([_matrix(r["vector"]) for r in asked])
                    visited = np.frombuffer(b"".join(b for r in asked for b in r["visited"].to_pylist()), np.uint8).reshape(len(points), -1)
                    best, asked = _Best(len(points), k + 1), []
                asking = np.flatnonzero(visited[:, leaf >> 3] >> (leaf & 7) & 1)
                best.add(asking, points, rows["entry"].to_numpy(), _matrix(rows["vector"]))
        if best:
            yield close()

    kind = dict(entries.dtypes)["vector"]
    names = ["tree", "part", "leaf", "entry", "vector", "visited"]
    schema = f"tree int, part int, leaf int, entry long, vector {kind}, visited binary"
    # Queries that are near each other share a task, so that it needs few leaves.
    located = with_position(queries.mapInArrow(homes, f"entry long, vector {kind}, home int"), [F.col("home"), F.col("entry")])
    parted = located.select("entry", "vector", F.floor((F.col("position") - 1) / query_rows).cast("int").alias("part"))
    sought = written(parted.mapInArrow(walk, schema), "vector-walks")
    needed = sought.select("tree", "part", "visited").mapInArrow(seen_leaves, "tree int, part int, leaf int").distinct()
    stored = (entries.select("entry", "vector").mapInArrow(index, f"tree int, leaf int, entry long, vector {kind}")
              .join(needed, ["tree", "leaf"]).withColumn("visited", F.lit(None).cast("binary")).select(*names))
    pairs = (sought.union(stored).repartition("tree", "part").sortWithinPartitions("tree", "part", "leaf")
             .mapInArrow(compare, "entry long, near long, score double")
             .groupBy("entry", "near").agg(F.max("score").alias("score")))

    def ranked(df: DataFrame, group: str, name: str, keep: int) -> DataFrame:
        place = F.row_number().over(Window.partitionBy(group).orderBy(F.desc("score"), name))
        return df.withColumn("rank", place).where(F.col("rank") <= keep)

    best = ranked(pairs, "entry", "near", k + 1).drop("rank")
    named = best.join(entries.select(F.col("entry").alias("near"), "ids"), "near").select("entry", "score", F.explode("ids").alias("vec_id"))
    results = ranked(named, "entry", "vec_id", k + 1).drop("rank").join(asked, "entry").where("vec_id <> query_id")
    return ranked(results, "query_id", "vec_id", k).select("query_id", "rank", "vec_id", "score")


def embedding_neighbours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 nearest embeddings of every twentieth one."""
    return nearest(table(spark, tables_dir, "embeddings"), 20)
