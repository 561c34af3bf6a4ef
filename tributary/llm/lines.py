"""Incremental, reversible removal of lines that many documents share.

The exact tables tell which documents hold which line.  Beside them, a
cuckoo filter per shard of keys holds the lines that are now repeated, so a
reader of new or stored documents can pass over almost all other lines
without a look-up.  Cuckoo filters forget a key again, so a deleted document
leaves no trace.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tributary.llm.common import prepare, table, written

MIN_CHARS = 40
MIN_DOCS = 5
BLANKS = b" \t\n\x0b\x0c\r"
SLOTS = 4
SHARD_KEYS = 50_000
# Filters above this size stay on the executors; the exact join then takes every line.
BROADCAST_BYTES = 64 * 1024 * 1024


def line_key(line: bytes, min_chars: int) -> bytes | None:
    """Digest of a line without outer blanks, A-Z lower-cased; None if it is short."""
    line = line.strip(BLANKS)
    if len(line) < min_chars or not line.isascii() and len(line.decode()) < min_chars:
        return None
    return hashlib.blake2b(line.lower(), digest_size=16).digest()


def _places(keys: np.ndarray, buckets: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Fingerprint and both buckets of 16-byte keys given as pairs of 64-bit words."""
    prints = (keys[:, 0] & np.uint64(0xFFFF)).astype(np.uint64)
    prints[prints == 0] = 1
    first = keys[:, 1] & np.uint64(buckets - 1)
    return prints, first, first ^ _jump(prints, buckets)


def _jump(prints, buckets: int):
    return (prints * np.uint64(0x5BD1E995) >> np.uint64(7)) & np.uint64(buckets - 1)


class CuckooFilter:
    """A set of 16-byte keys with deletion, false positives and no false negatives.

    Each key leaves a 16-bit fingerprint in one of two buckets.  Fingerprints
    that find no place after many moves go to a spill list, so no key is lost.
    Only keys that were added may be removed.
    """

    def __init__(self, buckets: int, slots: np.ndarray | None = None, spill: list[tuple[int, int]] | None = None):
        self.buckets = buckets
        self.slots = np.zeros((buckets, SLOTS), np.uint16) if slots is None else slots
        self.spill = spill or []

    @classmethod
    def sized(cls, keys: int) -> CuckooFilter:
        return cls(1 << max(4, (2 * max(keys, 1) // SLOTS).bit_length()))

    @classmethod
    def load(cls, data: bytes) -> CuckooFilter:
        buckets = int.from_bytes(data[:8], "little")
        end = 8 + buckets * SLOTS * 2
        slots = np.frombuffer(data[8:end], np.uint16).reshape(-1, SLOTS).copy()
        return cls(buckets, slots, [tuple(x) for x in np.frombuffer(data[end:], np.int64).reshape(-1, 2).tolist()])

    def dump(self) -> bytes:
        return self.buckets.to_bytes(8, "little") + self.slots.tobytes() + np.array(self.spill, np.int64).tobytes()

    def add(self, keys: np.ndarray) -> None:
        for mark, at, other in zip(*(x.tolist() for x in _places(keys, self.buckets))):
            for turn in range(500):
                free = [b for b in (at, other) if not self.slots[b].all()]
                if free:
                    row = self.slots[free[0]]
                    row[int(np.argmin(row != 0))] = mark
                    break
                slot = turn % SLOTS
                mark, self.slots[at, slot] = int(self.slots[at, slot]), mark
                at = at ^ int(_jump(np.uint64(mark), self.buckets))
                other = at
            else:
                self.spill.append((mark, at))

    def remove(self, keys: np.ndarray) -> None:
        for mark, at, other in zip(*(x.tolist() for x in _places(keys, self.buckets))):
            for bucket in (at, other):
                hit = np.flatnonzero(self.slots[bucket] == mark)
                if hit.size:
                    self.slots[bucket, hit[0]] = 0
                    break
            else:
                self.spill.remove(next(x for x in self.spill if x[0] == mark and x[1] in (at, other)))

    def holds(self, keys: np.ndarray) -> np.ndarray:
        prints, first, second = _places(keys, self.buckets)
        found = ((self.slots[first] == prints[:, None]) | (self.slots[second] == prints[:, None])).any(axis=1)
        for mark, at in self.spill:
            found |= (prints == mark) & ((first == at) | (second == at))
        return found


def _words(keys: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(keys.to_pylist()), "<u8").reshape(-1, 2)


def _shards(words: np.ndarray, shards: int) -> np.ndarray:
    return ((words[:, 0] >> np.uint64(32)) % np.uint64(shards)).astype(np.int64)


@dataclass(frozen=True)
class LineIndex:
    """Which documents hold which long lines.

    ``references``: ``key``, ``doc_id``, once for each document and line;
    ``counts``: ``key``, ``n_docs``, ``last_doc``, one row per line;
    ``filters``: ``shard``, ``filter``, the cuckoo filters of repeated lines.
    """

    references: DataFrame
    counts: DataFrame
    filters: DataFrame
    shards: int
    min_docs: int
    min_chars: int


def _references(docs: DataFrame, min_chars: int) -> DataFrame:
    prepare(docs.sparkSession)

    def keyed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, keys = [], []
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                own = {line_key(line, min_chars) for line in (text.as_py() or b"").split(b"\n")} - {None}
                ids += [doc_id] * len(own)
                keys += own
            yield pa.RecordBatch.from_arrays([pa.array(keys, pa.binary()), pa.array(ids, pa.int64())], ["key", "doc_id"])

    return (docs.where("doc_id is not null").select(F.col("doc_id").cast("long"), F.col("text").cast("binary"))
            .mapInArrow(keyed, "key binary, doc_id long"))


def _counted(references: DataFrame) -> DataFrame:
    return references.groupBy("key").agg(F.count(F.lit(1)).alias("n_docs"), F.max("doc_id").alias("last_doc"))


def _refreshed(filters: DataFrame, changes: DataFrame, shards: int) -> DataFrame:
    """``filters`` after ``changes`` (``key``, ``added``), each shard in a task of its own."""
    def shard_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                shard = pa.array(_shards(_words(batch.column(0)), shards))
                yield pa.RecordBatch.from_arrays([shard, *batch.columns], ["shard", "key", "added"])

    def refresh(key: tuple, stored: pa.Table, changed: pa.Table) -> pa.Table:
        held = (CuckooFilter.load(stored["filter"][0].as_py()) if stored.num_rows
                else CuckooFilter.sized(max(changed.num_rows, SHARD_KEYS // 50)))
        if changed.num_rows:
            words = _words(changed["key"].combine_chunks())
            added = changed["added"].to_numpy(zero_copy_only=False).astype(bool)
            held.remove(words[~added])
            held.add(words[added])
        return pa.table({"shard": pa.array([key[0].as_py()], pa.int64()), "filter": pa.array([held.dump()], pa.binary())})

    sharded = changes.select("key", "added").mapInArrow(shard_of, "shard long, key binary, added boolean")
    return (filters.groupBy("shard").cogroup(sharded.groupBy("shard"))
            .applyInArrow(refresh, "shard long, filter binary"))


def build(docs: DataFrame, min_docs: int = MIN_DOCS, min_chars: int = MIN_CHARS) -> LineIndex:
    """Index the long lines of ``docs``.  Rows without ``doc_id`` take no part."""
    spark = docs.sparkSession
    references = written(_references(docs, min_chars).distinct(), "line-references")
    counts = written(_counted(references), "line-counts")
    repeated = counts.where(F.col("n_docs") >= min_docs)
    shards = repeated.count() // SHARD_KEYS + 1
    none = spark.createDataFrame([], "shard long, filter binary")
    filters = written(_refreshed(none, repeated.withColumn("added", F.lit(True)), shards), "line-filters")
    return LineIndex(references, counts, filters, shards, min_docs, min_chars)


def _changed(index: LineIndex, references: DataFrame, touched: DataFrame) -> LineIndex:
    """The index over new ``references``, of which only ``touched`` keys differ."""
    references = written(references, "line-references")
    fresh = written(_counted(references.join(touched, "key", "left_semi")), "line-counts-new")
    counts = written(index.counts.join(touched, "key", "left_anti").union(fresh), "line-counts")
    many = F.col("n_docs") >= index.min_docs
    before = touched.join(index.counts.where(many), "key", "left_semi").withColumn("was", F.lit(True))
    after = fresh.where(many).select("key").withColumn("now", F.lit(True))
    crossed = (before.join(after, "key", "full").where("was is null or now is null")
               .select("key", F.col("now").isNotNull().alias("added")))
    filters = written(_refreshed(index.filters, crossed, index.shards), "line-filters")
    return LineIndex(references, counts, filters, index.shards, index.min_docs, index.min_chars)


def add_documents(index: LineIndex, docs: DataFrame) -> LineIndex:
    """The index with the lines of ``docs`` added; lines already known for a document count once."""
    fresh = written(_references(docs, index.min_chars).distinct().join(index.references, ["key", "doc_id"], "left_anti"),
                    "line-references-new")
    return _changed(index, index.references.union(fresh), fresh.select("key").distinct())


def remove_documents(index: LineIndex, doc_ids: DataFrame) -> LineIndex:
    """The index as if the documents named in ``doc_ids`` had never been added."""
    ids = doc_ids.select(F.col("doc_id").cast("long")).distinct()
    touched = written(index.references.join(ids, "doc_id", "left_semi").select("key").distinct(), "line-keys-touched")
    return _changed(index, index.references.join(ids, "doc_id", "left_anti").select("key", "doc_id"), touched)


def _maybe_repeated(index: LineIndex) -> DataFrame:
    """References whose line may be repeated, judged by the filters."""
    size = index.filters.agg(F.sum(F.length("filter"))).first()[0] or 0
    if size > BROADCAST_BYTES:
        return index.references
    stored, shards = {r["shard"]: bytes(r["filter"]) for r in index.filters.collect()}, index.shards

    def sifted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        loaded = {shard: CuckooFilter.load(data) for shard, data in stored.items()}
        for batch in batches:
            if not batch.num_rows:
                continue
            words = _words(batch.column(0))
            own, found = _shards(words, shards), np.zeros(len(words), bool)
            for shard, held in loaded.items():
                at = np.flatnonzero(own == shard)
                found[at] = held.holds(words[at])
            yield batch.filter(pa.array(found))

    return index.references.mapInArrow(sifted, "key binary, doc_id long")


def drop_repeated_lines(docs: DataFrame, index: LineIndex | None = None, min_docs: int = MIN_DOCS,
                        min_chars: int = MIN_CHARS) -> DataFrame:
    """``docs`` with repeated lines removed from ``text``, plus ``n_lines`` and ``n_dropped``.

    A line is compared without outer blanks and with A-Z lower-cased.  If it
    has at least ``min_chars`` characters and stands in at least ``min_docs``
    documents, it stays only in the one with the largest ``doc_id``, there
    with all its repeats.  ``n_lines`` counts the lines before.  A null text
    is one empty line and comes back empty.  Rows that share a ``doc_id``
    count as one document; rows without one keep all lines.  Columns of
    ``docs`` named ``n_lines`` or ``n_dropped`` are replaced.
    """
    index = index or build(docs, min_docs, min_chars)
    repeated = index.counts.where(F.col("n_docs") >= index.min_docs)
    cuts = (_maybe_repeated(index).join(repeated, "key").where("doc_id < last_doc")
            .groupBy("doc_id").agg(F.collect_list("key").alias("_cut")))
    names = [c for c in docs.columns if c not in ("text", "n_lines", "n_dropped")]
    min_chars = index.min_chars
    joined = docs.select(*names, "text").join(cuts.hint("shuffle_hash"), "doc_id", "left").select(*names, "text", "_cut")
    schema = joined.drop("_cut").schema.add("n_lines", "long").add("n_dropped", "long")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, before, dropped = [], [], []
            for text, gone in zip(*(batch.column(i) for i in (-2, -1))):
                lines = (text.as_py() or "").split("\n")
                before.append(len(lines))
                if gone.is_valid:
                    gone = set(gone.as_py())
                    lines = [x for x in lines if line_key(x.encode(), min_chars) not in gone]
                dropped.append(before[-1] - len(lines))
                texts.append("\n".join(lines))
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:-2], pa.array(texts, pa.string()), pa.array(before, pa.int64()),
                 pa.array(dropped, pa.int64())], names=[*names, "text", "n_lines", "n_dropped"])

    return joined.mapInArrow(cut, schema)


def document_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: its lines, those dropped as repeated, and a digest of the rest."""
    return (drop_repeated_lines(table(spark, tables_dir, "documents").select("doc_id", "text"))
            .select("doc_id", "n_lines", "n_dropped", F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256")))
