"""Which tokens of two tokenizers stand for each other, counted over a corpus.

Both token sequences of a text cover the same bytes, and tokens that share
bytes are linked.  The distinct linked pairs get a minimal perfect hash; dense
count vectors indexed by it are added up over all tasks, and another pass
aligns the texts again and looks the counts up.

Neither tokenizer joins a space to what stands before it, so many texts are
aligned at once by their distinct words.
"""

from __future__ import annotations

import hashlib
import json
import os
import re
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tributary.llm.common import prepare, table, written

BYTE_FILE = "byte_bpe_50k.json"
PIECE_FILE = "piece_bpe_32k.model"
# How a byte-level vocabulary cuts a text before it merges.
BYTE_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
# Pairs counted at a time: their keys and counts take 16 bytes each in the driver and every task.
SLICE_PAIRS = 2_000_000
# Count vectors are added up in parts of this length, at most so many in one task of the first level.
PART_COUNTS = 1 << 16
FAN_IN = 64
# Texts whose distinct words a task aligns at a time.
TEXTS = 1_000
# Words that the piece tokenizer merges at a time; its effort grows faster than their length.
RUN_WORDS = 50
_WORD = np.uint64(64)


def _scrambled(keys: np.ndarray, seed: int) -> np.ndarray:
    x = keys.astype(np.uint64) + np.uint64(0x9E3779B97F4A7C15 * (seed + 1) % 2**64)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@dataclass(frozen=True)
class PerfectHash:
    """Numbers distinct keys 0, 1, 2, ... without gaps.

    Every level marks the places that exactly one of its keys falls on; the
    other keys go on to the next level.  A key's number is the count of marks
    before its own.  ``keys`` holds each number's key, to tell strangers.
    """

    levels: tuple[np.ndarray, ...]
    before: tuple[np.ndarray, ...]
    keys: np.ndarray

    @classmethod
    def build(cls, keys: np.ndarray) -> PerfectHash:
        levels, before, rest, total = [], [], keys, 0
        while rest.size:
            words = len(rest) * 2 // 64 + 1
            places = _scrambled(rest, len(levels)) % np.uint64(words * 64)
            alone = np.bincount(places.astype(np.int64), minlength=words * 64) == 1
            marks = np.packbits(alone, bitorder="little").view(np.uint64)
            ones = np.bitwise_count(marks).astype(np.int64)
            levels.append(marks)
            before.append(total + np.cumsum(ones) - ones)
            total += int(ones.sum())
            rest = rest[~alone[places.astype(np.int64)]]
        made = cls(tuple(levels), tuple(before), np.empty(0, np.int64))
        held = np.empty(len(keys), np.int64)
        held[made._numbers(keys)] = keys
        return cls(made.levels, made.before, held)

    def _numbers(self, keys: np.ndarray) -> np.ndarray:
        out, open_ = np.full(len(keys), -1), np.arange(len(keys))
        for seed, (marks, before) in enumerate(zip(self.levels, self.before)):
            places = _scrambled(keys[open_], seed) % (_WORD * np.uint64(len(marks)))
            word, bit = (places // _WORD).astype(np.int64), places % _WORD
            here = (marks[word] >> bit) & np.uint64(1) == 1
            below = marks[word] & ((np.uint64(1) << bit) - np.uint64(1))
            out[open_[here]] = (before[word] + np.bitwise_count(below))[here]
            open_ = open_[~here]
            if not open_.size:
                break
        return out

    def find(self, keys: np.ndarray) -> np.ndarray:
        """The number of each key, -1 for keys that were not among those numbered."""
        if not self.keys.size:
            return np.full(len(keys), -1)
        numbers = self._numbers(keys)
        return np.where((numbers >= 0) & (self.keys[numbers] == keys), numbers, -1)


def _byte_of() -> dict[str, int]:
    """The byte behind each character of a byte-level vocabulary: printable ones stand for themselves."""
    own = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in own]
    return {chr(b): b for b in own} | {chr(256 + i): b for i, b in enumerate(others)}


@lru_cache(maxsize=2)
def byte_tokenizer(path: str):
    """An encoder of words with a space before each, and the token bytes by id, of a byte-level vocabulary file.

    Special tokens are left out, so their strings in a text are plain text.
    """
    import tiktoken

    with open(path, encoding="utf-8") as file:
        model = json.load(file)["model"]
    code = _byte_of()
    ranks = {bytes(code[c] for c in token): i for token, i in model["vocab"].items() if all(c in code for c in token)}
    pairs = (m.split(" ") if isinstance(m, str) else m for m in model["merges"])
    merged = [model["vocab"][a + b] for a, b in pairs]
    if merged != sorted(merged):
        raise ValueError(f"{path} does not number its tokens in the order of its merges")
    encoding = tiktoken.Encoding(os.path.basename(path), pat_str=BYTE_PATTERN, mergeable_ranks=ranks, special_tokens={})
    tokens = [b""] * (max(ranks.values()) + 1)
    for token, i in ranks.items():
        tokens[i] = token
    return lambda words: encoding.encode_ordinary(" " + " ".join(words)), tokens


@lru_cache(maxsize=2)
def piece_tokenizer(path: str):
    """The same of a piece model file; the model itself puts a space before a text."""
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=path)
    pieces = [model.id_to_piece(i) for i in range(model.get_piece_size())]
    if any(re.search("[^▁]▁", p) for p in pieces):
        raise ValueError(f"{path} holds pieces with a space after other text")
    tokens = [bytes([int(p[3:5], 16)]) if re.fullmatch("<0x[0-9A-F]{2}>", p) else p.replace("▁", " ").encode() for p in pieces]

    def encode(words: list[str]) -> list[int]:
        runs = [" ".join(words[i:i + RUN_WORDS]) for i in range(0, len(words), RUN_WORDS)]
        return [i for ids in model.encode(runs, num_threads=1) for i in ids]

    return encode, tokens


class Tokenizers:
    """Both encoders, with the bytes of their tokens and the digits of their ids."""

    def __init__(self, byte_file: str, piece_file: str):
        self.encoders, self.tokens = zip(byte_tokenizer(byte_file), piece_tokenizer(piece_file))
        self.sizes = [np.array([len(t) for t in tokens], np.int64) for tokens in self.tokens]
        names = np.array([str(i).encode() for i in range(max(map(len, self.tokens)))])
        self.digits = names.view(np.uint8).reshape(len(names), -1)

    def encode(self, words: list[str]) -> tuple[np.ndarray, ...] | None:
        """Ids of both sides for a space and each word; None if the tokens do not spell that."""
        spelt, sides = (" " + " ".join(words)).encode(), []
        for encode, tokens in zip(self.encoders, self.tokens):
            ids = encode(words)
            if b"".join(map(tokens.__getitem__, ids)) != spelt:
                return None
            sides.append(np.array(ids, np.int64))
        return tuple(sides)


@lru_cache(maxsize=1)
def _tokenizers(byte_file: str, piece_file: str) -> Tokenizers:
    return Tokenizers(byte_file, piece_file)


def words(text: str) -> list[str]:
    """``text`` cut before each space that follows other text, without those spaces.

    White space in a row stays together, and so does a last space with its word.
    """
    if text[-1:] == " " or re.search(r"\s ", " " + text):
        return [w[1:] for w in re.split(r"(?s)(?<=\S)(?= .)", " " + text)]
    return text.split(" ")


def _decoded(text: bytes | None) -> str:
    """An empty string also for bytes that are no UTF-8."""
    try:
        return (text or b"").decode()
    except UnicodeDecodeError:
        return ""


class _Words:
    """Alignment of distinct words, each with a space before it.

    Arrays by word: ``n_a``, ``n_b``, ``n_groups``, ``n_links`` and whether it
    is ``spelt``; ``groups``: the ids of its groups as text; by link: ``pairs``
    (``a << 32 | b``) and ``owner``, the number of its word.
    """

    def __init__(self, words: list[str], tokenizers: Tokenizers):
        self.spelt = np.ones(len(words), bool)
        # A word that ends in white space would join what follows it.
        closed = [i for i, w in enumerate(words) if not w[-1:].isspace()]
        waiting = [closed, *([i] for i, w in enumerate(words) if w[-1:].isspace())]
        order, sides = [], ([], [])
        while waiting:
            some = waiting.pop()
            found = tokenizers.encode([words[i] for i in some]) if some else None
            if found:
                order += some
                for side, ids in zip(sides, found):
                    side.append(ids)
            elif len(some) > 1:
                waiting += [some[:len(some) // 2], some[len(some) // 2:]]
            elif some:
                self.spelt[some[0]] = False
        a, b = (np.concatenate(side) if side else np.empty(0, np.int64) for side in sides)
        order = np.array(order, np.int64)
        word_ends = np.cumsum([len(words[i].encode()) + 1 for i in order.tolist()])
        a_ends, b_ends = np.cumsum(tokenizers.sizes[0][a]), np.cumsum(tokenizers.sizes[1][b])
        both = np.concatenate([a_ends, b_ends])
        both.sort(kind="stable")
        again = np.r_[both[1:] == both[:-1], False] if both.size else np.empty(0, bool)
        links, common = both[~again], both[again]

        def owners(ends: np.ndarray) -> np.ndarray:
            return order[np.searchsorted(word_ends, ends)] if ends.size else ends

        self.n_a, self.n_b, self.n_groups, self.n_links = (np.bincount(owners(e), minlength=len(words)) for e in (a_ends, b_ends, common, links))
        self.owner = owners(links)
        self.pairs = a[np.searchsorted(a_ends, links)] << 32 | b[np.searchsorted(b_ends, links)]
        self.groups = [""] * len(words)
        if links.size:
            self._write_groups(a, b, np.searchsorted(common, a_ends), np.searchsorted(common, b_ends), order, tokenizers.digits)

    def _write_groups(self, a: np.ndarray, b: np.ndarray, a_group: np.ndarray, b_group: np.ndarray, order: np.ndarray, digits: np.ndarray) -> None:
        """``a1,a2|b1;a3|b2,b3``: all ids as one text in the order of their groups, then cut into words."""
        a_at = np.arange(len(a)) + np.searchsorted(b_group, a_group)
        b_at = np.arange(len(b)) + np.searchsorted(a_group, b_group, "right")
        text = np.zeros((len(a) + len(b), digits.shape[1] + 1), np.uint8)
        for at, ids, group, end in ((a_at, a, a_group, b"|"), (b_at, b, b_group, b";")):
            text[at, :-1] = digits[ids]
            text[at, -1] = np.where(np.r_[group[1:] != group[:-1], True], end[0], b","[0])
        used = text != 0
        ends = np.cumsum(used.sum(axis=1))[np.cumsum((self.n_a + self.n_b)[order]) - 1].tolist()
        whole = text[used].tobytes().decode()
        for word, start, end in zip(order.tolist(), [0, *ends], ends):
            self.groups[word] = whole[start:end - 1]


class _Texts:
    """Some texts as numbers of their distinct words; those that hold an unspelt word are empty."""

    def __init__(self, texts: list[bytes | None], tokenizers: Tokenizers):
        numbers: dict[str, int] = defaultdict(count().__next__)
        self.cut = [[numbers[w] for w in words(t)] if t else [] for t in map(_decoded, texts)]
        self.words = _Words(list(numbers), tokenizers)
        if not self.words.spelt.all():
            unspelt = set(np.flatnonzero(~self.words.spelt).tolist())
            self.cut = [[] if unspelt.intersection(c) else c for c in self.cut]
        self.flat = np.array([w for c in self.cut for w in c], np.int64)
        self.ends = np.cumsum([len(c) for c in self.cut])
        self.times = np.bincount(self.flat, minlength=len(numbers))

    def per_text(self, per_word: np.ndarray) -> np.ndarray:
        """Values of words added up over each text."""
        sums = np.r_[0, np.cumsum(per_word[self.flat])]
        return sums[self.ends] - sums[np.r_[0, self.ends[:-1]]]


def _texts(batches: Iterator[pa.RecordBatch], tokenizers: Tokenizers) -> Iterator[tuple[pa.RecordBatch, _Texts]]:
    for batch in batches:
        for start in range(0, batch.num_rows, TEXTS):
            part = batch.slice(start, TEXTS)
            yield part, _Texts(part.column("text").to_pylist(), tokenizers)


def _sliced(pairs: np.ndarray, slices: int) -> np.ndarray:
    """The slice of each pair; all pairs of one ``b`` share it."""
    return (_scrambled(pairs & 0xFFFFFFFF, 99) % np.uint64(slices)).astype(np.int64)


def _summed(parts: DataFrame) -> np.ndarray:
    """Vectors cut into numbered parts, added up in two levels."""
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for part, counts in zip(batch.column("part").to_pylist(), batch.column("counts")):
                own = np.frombuffer(counts.as_py(), np.int64)
                sums[part] = sums[part] + own if part in sums else own
        yield pa.RecordBatch.from_arrays([pa.array(list(sums), pa.int32()), pa.array([s.tobytes() for s in sums.values()], pa.binary())],
                                         ["part", "counts"])

    schema = "part int, counts binary"
    some = parts.withColumn("twig", F.pmod(F.spark_partition_id(), F.lit(FAN_IN))).repartition("part", "twig").select("part", "counts")
    whole = some.mapInArrow(add, schema).repartition("part").mapInArrow(add, schema)
    return np.concatenate([np.frombuffer(r.counts, np.int64) for r in sorted(whole.collect(), key=lambda r: r.part)])


def align(docs: DataFrame, byte_file: str, piece_file: str, slice_pairs: int = SLICE_PAIRS) -> DataFrame:
    """How each row's two token sequences fit, and how common its links are in all of ``docs``.

    ``n_a``, ``n_b``: tokens of either side; ``n_groups``: stretches between
    common token ends; ``n_links``: pairs of tokens that share bytes;
    ``n_best``: links that are the commonest of their right-hand token, ties
    included; ``count_sum``: the corpus-wide counts of all links, added up;
    ``groups_sha256``: digest of ``a1,a2|b1;a3|b2,b3``, the ids of each group.
    Texts that are null or empty, and those whose tokens do not spell a space
    and the text, have no tokens: zeros and an empty digest.  Repeated rows
    count each time.  An empty table gives an empty result.

    Pairs are counted ``slice_pairs`` at a time, all pairs of a right-hand
    token together; every slice reads the texts again.
    """
    prepare(docs.sparkSession)
    sums = ("n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum")
    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary"))

    def tally(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """A task's links, added up by pair."""
        held = np.empty(0, np.int64), np.empty(0, np.int64)
        for _, own in _texts(batches, _tokenizers(byte_file, piece_file)):
            pairs = np.concatenate([held[0], own.words.pairs])
            pairs, place = np.unique(pairs, return_inverse=True)
            counts = np.zeros(len(pairs), np.int64)
            np.add.at(counts, place, np.concatenate([held[1], own.times[own.words.owner]]))
            held = pairs[counts > 0], counts[counts > 0]
        yield pa.RecordBatch.from_arrays([pa.array(h) for h in held], ["pair", "links"])

    tallies = written(texts.select("text").mapInArrow(tally, "pair long, links long"), "alignment-links")
    pairs = written(tallies.select("pair").distinct(), "alignment-pairs")
    slices = max(1, -(-pairs.count() // slice_pairs))

    def own_slice(which: int):
        def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                yield batch.filter(pa.array(_sliced(batch.column(0).to_numpy(), slices) == which))
        return keep

    def counting(index: PerfectHash):
        def vector(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            counts = np.zeros(len(index.keys), np.int64)
            for batch in batches:
                pairs, links = (c.to_numpy() for c in batch.columns)
                found = index.find(pairs)
                np.add.at(counts, found[found >= 0], links[found >= 0])
            parts = [counts[i:i + PART_COUNTS].tobytes() for i in range(0, len(counts), PART_COUNTS)]
            yield pa.RecordBatch.from_arrays([pa.array(range(len(parts)), pa.int32()), pa.array(parts, pa.binary())], ["part", "counts"])
        return vector

    def looking_up(index: PerfectHash, counts: np.ndarray, best: np.ndarray, columns: list[str]):
        def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch, own in _texts(batches, _tokenizers(byte_file, piece_file)):
                found = index.find(own.words.pairs)
                word, found = own.words.owner[found >= 0], found[found >= 0]
                here = {name: np.zeros(len(own.times), np.int64) for name in ("n_best", "count_sum")}
                np.add.at(here["n_best"], word[best[found]], 1)
                np.add.at(here["count_sum"], word, counts[found])
                out = {name: own.per_text(h) + batch.column(name).to_numpy() for name, h in here.items()}
                out |= {name: own.per_text(getattr(own.words, name)) for name in ("n_a", "n_b", "n_groups", "n_links")}
                if "groups_sha256" in columns:
                    out["groups_sha256"] = [hashlib.sha256(";".join([own.words.groups[w] for w in c]).encode()).hexdigest() if c else "" for c in own.cut]
                yield pa.RecordBatch.from_arrays([pa.array(out[c]) if c in out else batch.column(c) for c in columns], columns)
        return look_up

    for which in range(slices):
        keys = pairs.mapInArrow(own_slice(which), "pair long").toArrow()["pair"].to_numpy()
        index = PerfectHash.build(keys)
        counts = _summed(tallies.mapInArrow(counting(index), "part int, counts binary")) if keys.size else np.empty(0, np.int64)
        right = index.keys & 0xFFFFFFFF
        highest = np.zeros(int(right.max(initial=0)) + 1, np.int64)
        np.maximum.at(highest, right, counts)
        before = texts if which else texts.withColumns({name: F.lit(0).cast("long") for name in ("n_best", "count_sum")})
        last = which == slices - 1
        columns = ["doc_id", *sums, "groups_sha256"] if last else ["doc_id", "text", "n_best", "count_sum"]
        kinds = {"text": "binary", "groups_sha256": "string"}
        after = before.mapInArrow(looking_up(index, counts, highest[right] == counts, columns), ", ".join(f"{c} {kinds.get(c, 'long')}" for c in columns))
        texts = after if last else written(after, "alignment-counted")
    return texts


def document_alignment(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """How the tokens of a byte-level and a piece tokenizer fit in every document.

    ``tokenizer_dir`` holds the two vocabulary files on every machine; the
    default is the environment variable ``TOKENIZER_DIR``.
    """
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return align(table(spark, tables_dir, "documents"), os.path.join(folder, BYTE_FILE), os.path.join(folder, PIECE_FILE))
