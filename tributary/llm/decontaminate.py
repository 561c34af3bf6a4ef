"""Benchmark texts found in documents despite small edits.

If a text holds a benchmark item with at most ``k`` edits and the item is cut
into ``k + 1`` pieces, one piece is untouched.  An automaton finds all pieces
in one pass over a document; around each hit, Myers' bit-parallel algorithm
measures the true edit distance.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tributary.llm.common import prepare, table, written

EDIT_RATE = 0.06
MIN_CHARS = 40
# Benchmark text searched for in one pass over the documents.
BLOCK_CHARS = 2_000_000


def normal(text: str | None) -> str:
    """Lower case, words one space apart."""
    return " ".join((text or "").lower().split())


def pieces(item: str, budget: int) -> list[tuple[int, str]]:
    """``budget + 1`` pieces of near-equal length that cover ``item``, with their offsets."""
    cuts = [len(item) * i // (budget + 1) for i in range(budget + 2)]
    return [(a, item[a:b]) for a, b in zip(cuts, cuts[1:]) if b > a]


def closest(item: str, text: str) -> int:
    """Fewest edits that turn ``item`` into some part of ``text`` (Myers 1999)."""
    full, top = (1 << len(item)) - 1, 1 << (len(item) - 1)
    places: dict[str, int] = defaultdict(int)
    for i, c in enumerate(item):
        places[c] |= 1 << i
    up, down, distance = full, 0, len(item)
    best = distance
    for c in text:
        same = places.get(c, 0)
        level = (((same & up) + up) ^ up) | same | down
        rise, fall = (down | ~(level | up)) & full, up & level
        distance += bool(rise & top) - bool(fall & top)
        best = min(best, distance)
        rise, fall = rise << 1, fall << 1
        up, down = (fall | ~((same | down) | rise)) & full, rise & (same | down) & full
    return best


def stands_alone(text: str, start: int, end: int) -> bool:
    """Whether ``text[start:end]`` begins and ends where words do."""
    return not any(0 < at < len(text) and text[at - 1].isalnum() and text[at].isalnum() for at in (start, end))


class Searcher:
    """Finds the items of one block in any number of texts."""

    def __init__(self, items: list[tuple[int, str]], edit_rate: float, min_chars: int = MIN_CHARS):
        self.min_chars = min_chars
        self.items = [(item_id, text, int(len(text) * edit_rate) if len(text) >= min_chars else 0) for item_id, text in items]
        self.automaton = ahocorasick.Automaton()
        holders: dict[str, list[tuple[int, int]]] = defaultdict(list)
        for at, (_, text, budget) in enumerate(self.items):
            for offset, piece in pieces(text, budget):
                holders[piece].append((at, offset + len(piece) - 1))
        for piece, own in holders.items():
            self.automaton.add_word(piece, own)
        self.automaton.make_automaton()

    def search(self, text: str) -> Iterator[tuple[int, int]]:
        """``item_id`` and fewest edits of each item that ``text`` holds within its budget."""
        starts: dict[int, set[int]] = defaultdict(set)
        for end, own in self.automaton.iter(text):
            for at, offset in own:
                starts[at].add(end - offset)
        for at, found in starts.items():
            item_id, item, budget = self.items[at]
            if len(item) < self.min_chars:
                if any(stands_alone(text, start, start + len(item)) for start in found):
                    yield item_id, 0
                continue
            if item in text:
                yield item_id, 0
                continue
            best, last = budget + 1, None
            for start in [*sorted(found), None]:  # windows that overlap are searched as one
                if last is not None and (start is None or start - budget > last):
                    best = min(best, closest(item, text[max(first, 0):last]))
                    last = None
                if start is not None:
                    if last is None:
                        first = start - budget
                    last = start + len(item) + budget
            if best <= budget:
                yield item_id, best


def _blocks(benchmark: DataFrame, block_chars: int) -> Iterator[list[tuple[int, str]]]:
    block, size = [], 0
    for row in benchmark.select(F.col("item_id").cast("long"), "text").distinct().toLocalIterator():
        item = normal(row["text"])
        if item:
            block.append((row["item_id"], item))
            size += len(item)
        if size >= block_chars:
            yield block
            block, size = [], 0
    if block:
        yield block


def find_leaks(docs: DataFrame, benchmark: DataFrame, edit_rate: float = EDIT_RATE, min_chars: int = MIN_CHARS,
               block_chars: int = BLOCK_CHARS) -> DataFrame:
    """``doc_id``, ``item_id`` and ``edits`` where a document holds a benchmark item.

    Letter case and white space do not count; up to ``edit_rate`` edits a
    character of the item do not hide it.  Items of under ``min_chars``
    characters are too easily met by edited prose, so they count only as they
    are and as whole words.  Empty and null texts are left out.  Rows that share ids are each compared, and reported once with
    the fewest edits.  The benchmark is searched for in blocks of bounded
    size, each against all documents.
    """
    prepare(docs.sparkSession)
    schema = "doc_id long, item_id long, edits int"
    texts = docs.select(F.col("doc_id").cast("long"), "text").where("text is not null")

    def searched(items: list[tuple[int, str]]) -> DataFrame:
        def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            searcher = Searcher(items, edit_rate, min_chars)
            for batch in batches:
                rows = [(doc_id, *found) for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1))
                        for found in searcher.search(normal(text.as_py()))]
                columns = zip(*rows) if rows else ((), (), ())
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int64(), pa.int32()))],
                                                 ["doc_id", "item_id", "edits"])

        return texts.mapInArrow(search, schema)

    found = docs.sparkSession.createDataFrame([], schema)
    for block in _blocks(benchmark, block_chars):
        found = found.union(written(searched(block), "leaks"))
    return found.groupBy("doc_id", "item_id").agg(F.min("edits").alias("edits"))


def clean_documents(docs: DataFrame, benchmark: DataFrame, edit_rate: float = EDIT_RATE) -> DataFrame:
    """``docs`` without the documents that hold a benchmark item.

    Rows that share a ``doc_id`` go together; rows without one stay.
    """
    leaked = find_leaks(docs, benchmark, edit_rate).select("doc_id").distinct()
    return docs.join(leaked.hint("shuffle_hash"), "doc_id", "left_anti").select(*docs.columns)


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents that hold benchmark items, with the items."""
    return find_leaks(table(spark, tables_dir, "documents"), table(spark, tables_dir, "benchmark"))
