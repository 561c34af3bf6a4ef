"""SimHash near-duplicates, found with covering locality-sensitive hashing.

Two 64-bit fingerprints that differ in at most ``radius`` bits always agree
on all bits of some mask.  The masks come from a linear code: every bit
position gets a non-zero label of ``radius + 1`` bits, and mask ``v`` holds
the positions whose label has an odd overlap with ``v``.  The labels of up to
``radius`` differing positions cannot span the whole label space, so some
``v`` has an even overlap with all of them, and its mask skips them all.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tributary.llm.common import prepare, table, written
from tributary.llm.components import components

BITS = 64
SEED = 42
SHINGLE_WORDS = 3
RADIUS = 3
# A bucket with more fingerprints than this is dealt out again by a second
# family of masks over the bits that its own mask leaves free.
BUCKET_ROWS = 1 << 16
_BYTE_BITS = (np.arange(256)[:, None] >> np.arange(8)) & 1


def covering_masks(positions: list[int], radius: int) -> list[int]:
    """Masks over ``positions``; any ``radius`` of them are skipped by one mask."""
    labels = {p: i % (2 ** (radius + 1) - 1) + 1 for i, p in enumerate(positions)}
    return [sum(1 << p for p, label in labels.items() if (label & v).bit_count() % 2)
            for v in range(1, 2 ** (radius + 1))]


def _signed(mask: int) -> int:
    return mask - (1 << 64) if mask >> 63 else mask


def fingerprint(text: bytes, shingle_words: int) -> int:
    """Majority of the bits of all shingle hashes; 0 for a text without words."""
    words = text.lower().split()
    if not words:
        return 0
    digest = xxhash.xxh64_intdigest
    if len(words) <= shingle_words:
        return digest(b" ".join(words), SEED)
    shingles = zip(*(words[i:] for i in range(shingle_words)))
    hashes = np.array([digest(b" ".join(s), SEED) for s in shingles], dtype="<u8")
    columns = hashes.view(np.uint8).reshape(-1, 8)
    counts = np.concatenate([np.bincount(columns[:, i], minlength=256) @ _BYTE_BITS for i in range(8)])
    return int(np.packbits(2 * counts > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``doc_id`` and the signed 64-bit ``simhash`` of every whole text."""
    prepare(docs.sparkSession)

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = [_signed(fingerprint(t.as_py() or b"", shingle_words)) for t in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(prints, pa.int64())], ["doc_id", "simhash"])

    return (docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary"))
            .mapInArrow(hashed, "doc_id long, simhash long"))


def spanning_links(prints: np.ndarray, radius: int) -> tuple[list[int], list[int]]:
    """Links that join all fingerprints which chains of near pairs join.

    Each fingerprint is compared only with those that no chain has reached
    yet, so a dense group costs about one comparison a member, not one a pair.
    """
    left, waiting, a, b = np.arange(len(prints)), [], [], []
    while left.size:
        if not waiting:
            waiting.append(int(left[0]))
            left = left[1:]
        at = waiting.pop()
        near = np.bitwise_count(prints[left] ^ prints[at]) <= radius
        if near.any():
            found = left[near].tolist()
            a += [at] * len(found)
            b += found
            waiting += found
            left = left[~near]
    return a, b


def _bucket_links(keyed: DataFrame, radius: int, limit: int | None) -> DataFrame:
    """Links within each (``mask``, ``key``) bucket of ``simhash`` rows.

    A task reads its buckets in order and holds one at a time.  Members of a
    bucket beyond ``limit`` come back with ``b`` null and their mask.
    """
    def linked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = np.empty((3, 0), dtype=np.int64)
        over = None

        def out(a, b, mask) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays(
                [pa.array(a, pa.int64()), pa.array(b, pa.int64()), pa.array(mask, pa.int64())], ["a", "b", "mask"])

        def open_rows(rows: np.ndarray) -> pa.RecordBatch:
            return out(rows[2], [None] * rows.shape[1], rows[0])

        def close(rows: np.ndarray) -> Iterator[pa.RecordBatch]:
            edges = np.flatnonzero((np.diff(rows[:2]) != 0).any(axis=0)) + 1
            starts, ends = np.r_[0, edges], np.r_[edges, rows.shape[1]]
            a, b = [], []
            for i in np.flatnonzero(ends - starts > 1):
                prints = rows[2, starts[i]:ends[i]]
                x, y = spanning_links(prints.view(np.uint64), radius)
                a.append(prints[x])
                b.append(prints[y])
            if a:
                a, b = np.concatenate(a), np.concatenate(b)
                yield out(a, b, np.zeros(len(a), np.int64))

        for batch in batches:
            rows = np.stack([c.to_numpy(zero_copy_only=False) for c in batch.columns[:3]])
            if over is not None:
                same = (rows[:2] == over).all(axis=0)
                if same.any():
                    yield open_rows(rows[:, same])
                    rows = rows[:, ~same]
            if not rows.shape[1]:
                continue
            over = None
            rows = np.concatenate([held, rows], axis=1)
            last = int(np.flatnonzero((rows[:2] != rows[:2, -1:]).any(axis=0))[-1]) + 1 \
                if (rows[:2] != rows[:2, -1:]).any() else 0
            if last:
                yield from close(rows[:, :last])
            held = rows[:, last:]
            if limit and held.shape[1] > limit:
                over = held[:2, -1:].copy()
                yield open_rows(held)
                held = held[:, :0]
        if held.shape[1]:
            yield from close(held)

    return (keyed.select("mask", "key", "simhash").repartition("mask", "key").sortWithinPartitions("mask", "key")
            .mapInArrow(linked, "a long, b long, mask long"))


def near_links(prints: DataFrame, radius: int = RADIUS, bucket_rows: int = BUCKET_ROWS) -> DataFrame:
    """Links ``a``, ``b`` that connect all distinct ``simhash`` values within ``radius`` bits.

    Buckets too large for one task are split by masks over their free bits;
    those cover the same radius, so no link is lost.
    """
    masks = covering_masks(list(range(BITS)), radius)

    def keyed(rows: DataFrame, choices: Column) -> DataFrame:
        return (rows.select("simhash", F.explode(choices).alias("mask"))
                .withColumn("key", F.col("simhash").bitwiseAND(F.col("mask"))))

    def literal(values: list[int]) -> Column:
        return F.array(*(F.lit(_signed(v)).cast("long") for v in values))

    first = written(_bucket_links(keyed(prints, literal(masks)), radius, bucket_rows), "simhash-links")
    links = first.where("b is not null").select("a", "b")
    rest = first.where("b is null")
    if rest.isEmpty():
        return links
    finer = F.create_map(*(x for m in masks for x in (
        F.lit(_signed(m)).cast("long"),
        literal([m | s for s in covering_masks([p for p in range(BITS) if not m >> p & 1], radius)]))))
    again = keyed(rest.select(F.col("a").alias("simhash"), "mask"), finer[F.col("mask")])
    return links.union(_bucket_links(again.distinct(), radius, None).select("a", "b"))


def near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, radius: int = RADIUS) -> DataFrame:
    """``doc_id``, ``fingerprint`` and ``component_id`` of every row of ``docs``.

    ``component_id`` is the smallest ``doc_id`` that links of at most
    ``radius`` differing bits reach.  Null and blank texts have fingerprint
    zero and are linked like any other.  Rows that repeat a ``doc_id`` are
    fingerprinted each for itself.  A null ``doc_id`` never names a component
    unless all its members are null.  An empty table gives an empty result.
    """
    signed = written(fingerprints(docs, shingle_words), "simhash")
    distinct = written(signed.groupBy("simhash").agg(F.min("doc_id").alias("first_id")), "simhash-distinct")
    roots = written(components(near_links(distinct.select("simhash"), radius)), "simhash-roots")
    linked = distinct.join(roots.withColumnRenamed("node", "simhash"), "simhash")
    names = linked.groupBy("root").agg(F.min("first_id").alias("component_id"))
    named = linked.join(names, "root").select("simhash", "component_id")
    classes = (distinct.join(named, "simhash", "left")
               .select("simhash", F.coalesce("component_id", "first_id").alias("component_id")))
    return (signed.join(classes, "simhash")
            .select("doc_id", F.lower(F.lpad(F.hex("simhash"), 16, "0")).alias("fingerprint"), "component_id"))


def one_per_group(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, radius: int = RADIUS) -> DataFrame:
    """``docs`` without those that have a near-duplicate with a smaller ``doc_id``.

    Rows without a ``doc_id`` stay; rows that share one stay or go together.
    """
    found = near_duplicates(docs, shingle_words, radius)
    # No component_id exceeds its row's doc_id, so the largest tells whether all rows are copies.
    gone = written(found.groupBy("doc_id").agg(F.max("component_id").alias("last"))
                   .where("last < doc_id").select("doc_id"), "simhash-copies")
    return docs.join(gone.hint("shuffle_hash"), "doc_id", "left_anti").select(*docs.columns)


def document_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate component of every document."""
    return near_duplicates(table(spark, tables_dir, "documents"))
