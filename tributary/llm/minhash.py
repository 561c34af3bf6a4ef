"""MinHash near-duplicates from bottom-k sketches of one hash function.

A text is the set of its hashed word shingles, and its sketch the smallest
hashes of that set.  Two sets that are alike share most of the smallest
hashes of their union, so somewhere three of them follow each other in both
sketches.  Inverted lists over such runs find every candidate, while texts
that merely share a passage rarely meet.  The texts of a list are compared by
the estimate of their joined sketches, then exactly on their full sets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tributary.llm.common import prepare, spread_lookup, table, written
from tributary.llm.components import components

SHINGLE_WORDS = 3
PERCENT = 85
# Two sets at 85 % miss a common run of 3 among their 32 smallest hashes once in 1.5 million pairs.
RETAINED = 32
RUN = 3
# The estimate uses this many hashes of two joined sketches and passes pairs up to this many deviations too low.
ESTIMATE_HASHES = 128
DEVIATIONS = 5.5
# Texts that meet in more hashes than this are compared in several tasks.
BLOCK_HASHES = 1 << 21


def _mixed(x: np.ndarray) -> np.ndarray:
    """A bijective scramble of 64-bit words."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _runs(hashes: np.ndarray, length: int) -> np.ndarray:
    """One hash for every ``length`` neighbours in ``hashes``."""
    count = len(hashes) - length + 1
    run = _mixed(hashes[:count])
    for i in range(1, length):
        run = _mixed(run + hashes[i:count + i])
    return run


def shingle_set(text: bytes, shingle_words: int) -> np.ndarray:
    """Sorted distinct hashes of all shingles; of the whole text if it has fewer words, none without words."""
    words = text.lower().split()
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    return np.unique(_runs(hashes, min(shingle_words, len(words)))) if words else hashes


class _Inverted:
    """Which of many hash sets hold each hash."""

    def __init__(self, sets: list[np.ndarray]):
        self.count = len(sets)
        hashes = np.concatenate(sets)
        order = np.argsort(hashes, kind="stable")
        self.hashes = hashes[order]
        self.owners = np.repeat(np.arange(len(sets), dtype=np.int32), [len(s) for s in sets])[order]

    def common(self, own: np.ndarray) -> np.ndarray:
        """For every set, how many hashes it shares with ``own``."""
        starts = np.searchsorted(self.hashes, own)
        spans = np.searchsorted(self.hashes, own, "right") - starts
        places = np.repeat(starts - np.cumsum(spans) + spans, spans) + np.arange(spans.sum())
        return np.bincount(self.owners[places], minlength=self.count)


def alike(sets: list[np.ndarray], percent: int) -> tuple[list[int], list[int]]:
    """Links that join all sets which chains of pairs with ``percent`` similarity join.

    Each set is compared only with those that no chain has reached yet, first
    by the estimate of the joined sketches, then exactly.
    """
    sketches = [s[:ESTIMATE_HASHES] for s in sets]
    retained, full = _Inverted(sketches), _Inverted(sets)
    sizes = np.array([len(s) for s in sets])
    none = np.uint64(2**64 - 1)
    padded = np.full((len(sets), ESTIMATE_HASHES), none)
    for row, sketch in zip(padded, sketches):
        row[:len(sketch)] = sketch
    share = percent / 100
    left, a, b = np.arange(len(sets)), [], []
    waiting = []
    while left.size:
        if not waiting:
            waiting.append(int(left[0]))
            left = left[1:]
        at = waiting.pop()
        low, high = np.minimum(sizes[left], sizes[at]), np.maximum(sizes[left], sizes[at])
        overlap = retained.common(sketches[at])[left]
        fits = (overlap > 0) & (100 * low >= percent * high)
        near, overlap = left[fits], overlap[fits]
        # Both sketches are complete up to the smaller of their last hashes.
        upto = np.minimum(padded[near, -1], padded[at, -1])
        theirs = np.minimum((padded[near] <= upto[:, None]).sum(axis=1), sizes[near])
        union = np.searchsorted(sketches[at], upto, "right") + theirs - overlap
        near = near[overlap >= union * share - DEVIATIONS * np.sqrt(union * share * (1 - share))]
        if near.size:
            both = full.common(sets[at])[near]
            found = near[100 * both >= percent * (sizes[at] + sizes[near] - both)]
            a += [at] * len(found)
            b += found.tolist()
            waiting += found.tolist()
            left = np.setdiff1d(left, found, assume_unique=True)
    return a, b


def _sketched(docs: DataFrame, shingle_words: int) -> DataFrame:
    """``doc_id``, ``n_shingles``, a digest ``set_id`` of the set, and the ``runs`` of its sketch."""
    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [shingle_set(t.as_py() or b"", shingle_words) for t in batch.column(1)]
            # A set smaller than a run is like no other set.
            runs = [_runs(s[:RETAINED], RUN).view(np.int64) if len(s) >= RUN else [] for s in sets]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([len(s) for s in sets], pa.int64()),
                 pa.array([xxhash.xxh3_128_digest(s.tobytes()) for s in sets], pa.binary()),
                 pa.array(runs, pa.list_(pa.int64()))], ["doc_id", "n_shingles", "set_id", "runs"])

    return (docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary"))
            .mapInArrow(sketch, "doc_id long, n_shingles long, set_id binary, runs array<long>"))


def _full_sets(texts: DataFrame, shingle_words: int) -> DataFrame:
    """``node`` and ``hashes`` of the rows whose ``text`` has the set ``set_id``; repeated documents may have others."""
    def full(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for node, set_id, text in zip(*(batch.column(c) for c in ("node", "set_id", "text"))):
                hashes = shingle_set(text.as_py() or b"", shingle_words).tobytes()
                if xxhash.xxh3_128_digest(hashes) == set_id.as_py():
                    rows.append((node.as_py(), hashes))
            nodes, sets = zip(*rows) if rows else ((), ())
            yield pa.RecordBatch.from_arrays([pa.array(nodes, pa.int64()), pa.array(sets, pa.binary())], ["node", "hashes"])

    return texts.select("node", "set_id", F.col("text").cast("binary")).mapInArrow(full, "node long, hashes binary")


def _meetings(sets: DataFrame, block_hashes: int) -> DataFrame:
    """Who is compared where: ``head``, ``low``, ``high`` name a meeting, ``node`` one of its sets.

    All sets of an inverted list meet at the list's smallest node.  Neighbouring
    lists mostly share that node, so a set attends few meetings.  A large
    meeting is cut into blocks, and every two blocks meet.
    """
    postings = sets.select("node", "n_shingles", F.explode("runs").alias("run"))
    heads = postings.groupBy("run").agg(F.min("node").alias("head"), F.count(F.lit(1)).alias("n")).where("n > 1").drop("n")
    met = written(postings.join(heads, "run").groupBy("head", "node").agg(F.min("n_shingles").alias("n_shingles")), "minhash-meetings")
    blocks = met.groupBy("head").agg(F.ceil(F.sum("n_shingles") / block_hashes).cast("int").alias("blocks"))
    own = F.pmod(F.xxhash64("node"), "blocks").cast("int")
    others = F.filter(F.sequence(F.lit(0), F.col("blocks") - 1), lambda i: (i != F.col("own")) | (F.col("blocks") == 1))
    return (met.join(blocks, "head").withColumn("own", own).withColumn("other", F.explode(others))
            .select("head", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"), "node"))


def _links(attending: DataFrame, percent: int) -> DataFrame:
    """``a``, ``b``: nodes that are alike, found meeting by meeting."""
    def linked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        meeting, nodes, sets = None, [], []

        def close() -> pa.RecordBatch:
            a, b = alike(sets, percent) if len(sets) > 1 else ([], [])
            names = np.array(nodes, np.int64)
            return pa.RecordBatch.from_arrays([pa.array(names[a], pa.int64()), pa.array(names[b], pa.int64())], ["a", "b"])

        for batch in batches:
            keys = zip(*(c.to_pylist() for c in batch.columns[:3]))
            for key, node, hashes in zip(keys, batch.column(3).to_pylist(), batch.column(4)):
                if key != meeting:
                    if len(sets) > 1:
                        yield close()
                    meeting, nodes, sets = key, [], []
                nodes.append(node)
                sets.append(np.frombuffer(hashes.as_py(), np.uint64))
        if len(sets) > 1:
            yield close()

    key = ("head", "low", "high")
    return (attending.select(*key, "node", "hashes").repartition(*key).sortWithinPartitions(*key)
            .mapInArrow(linked, "a long, b long"))


def near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, percent: int = PERCENT,
                    block_hashes: int = BLOCK_HASHES) -> DataFrame:
    """``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` of every row of ``docs``.

    Two texts are linked if their common shingles are at least ``percent`` % of
    all their shingles; ``component_id`` is the smallest ``doc_id`` that links
    reach, and ``kept`` tells whether it is the row's own.  Null and blank
    texts have no shingles and are linked with nothing.  Rows that repeat a
    ``doc_id`` are compared each for itself.  A null ``doc_id`` never names a
    component.  An empty table gives an empty result.
    """
    prepare(docs.sparkSession)
    sketched = written(_sketched(docs, shingle_words), "minhash-sketches")
    filled = sketched.where("n_shingles > 0")
    sets = written(filled.groupBy("set_id").agg(F.min("doc_id").alias("first_id"), F.any_value("n_shingles").alias("n_shingles"),
                                                F.any_value("runs").alias("runs"))
                   .withColumn("node", F.monotonically_increasing_id()), "minhash-sets")
    meetings = _meetings(sets.where("first_id is not null"), block_hashes)
    needed = written(meetings.select("node").distinct().join(sets.select("node", "set_id", "first_id"), "node"), "minhash-compared")
    # Texts move once, whatever their number; only those that met another are hashed again.
    texts = docs.select("doc_id", "text").join(needed.withColumnRenamed("first_id", "doc_id").hint("shuffle_hash"), "doc_id")
    full = written(_full_sets(texts, shingle_words), "minhash-full")
    links = written(_links(meetings.join(full, "node"), percent), "minhash-links")
    linked = sets.select("set_id", "first_id", "node").join(components(links), "node", "left").withColumn("root", F.coalesce("root", "node"))
    names = linked.groupBy("root").agg(F.min("first_id").alias("component_id"))
    classes = written(linked.join(names, "root").select("set_id", "component_id"), "minhash-classes")
    component = F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id"))
    return (spread_lookup(sketched.select("doc_id", "n_shingles", "set_id"), classes, "set_id")
            .withColumn("component_id", component)
            .select("doc_id", "n_shingles", "component_id", F.col("doc_id").eqNullSafe(F.col("component_id")).alias("kept")))


def document_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate component of every document by shingle similarity."""
    return near_duplicates(table(spark, tables_dir, "documents"))
