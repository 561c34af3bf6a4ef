"""Toxicity from character n-grams.

A text is the average of the embeddings of all its n-grams, put into a linear
softmax; embeddings and softmax are trained together.  A misspelt word shares
most n-grams with the word it stands for, so it is recognised unseen.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tributary.llm.common import held_out, labelled_sample, prepare, table

BUCKETS = 1 << 16
SIZES = (3, 4, 5)
DIMENSIONS = 4
PER_CLASS = 4_000
STEPS = 300
RATE = 0.03
BATCH = 64
# Embeddings shrink by so much at each step; those that earn nothing vanish.
SHRINK = 0.05
FOLDS, HELD_OUT = 5, 0
# A long text is read in pieces of about so many characters, cut between words; their sums add up.
PIECE = 1 << 20
_IN_WORD = np.array([chr(c).isalnum() for c in range(1 << 16)])


def _in_word(character: str) -> bool:
    return character > "\uffff" or character.isalnum()


def _pieces(text: str) -> Iterator[str]:
    """``text`` in pieces; a word longer than a piece stays whole."""
    start = 0
    while start < len(text):
        end = start + PIECE
        while start < end < len(text) and _in_word(text[end - 1]) and _in_word(text[end]):
            end -= 1
        if end == start:
            end += PIECE
            while end < len(text) and _in_word(text[end]):
                end += 1
        yield text[start:end]
        start = end


def ngrams(text: str) -> Iterator[np.ndarray]:
    """Bucket numbers of the n-grams of all words, word edges included, piece by piece."""
    for part in _pieces(text):
        piece = f" {part.lower()} "
        codes = np.frombuffer(piece.encode("utf-32-le", "surrogatepass"), np.uint32).copy()
        word = _IN_WORD[np.minimum(codes, 0xFFFF)] | (codes > 0xFFFF)
        codes[~word] = 0
        keep = word | np.r_[True, word[:-1]]
        codes, word = codes[keep], word[keep]
        mixed, inside = codes * np.uint32(0x01000193), None
        for n in range(2, max(SIZES) + 1):
            if len(codes) < n:
                break
            if n > 2:  # only the ends of an n-gram may lie outside the word
                inner = word[n - 2:len(word) - 1]
                inside = inner if inside is None else inside[:-1] & inner
            mixed = (mixed[:len(codes) - n + 1] ^ codes[n - 1:]) * np.uint32(0x01000193)
            if n in SIZES:
                found = mixed[inside]
                yield ((found ^ (found >> np.uint32(15)) + np.uint32(n)) & np.uint32(BUCKETS - 1)).astype(np.uint16)


@dataclass(frozen=True)
class ToxicityModel:
    """``weights``: what each n-gram adds to the log-odds of an average; ``bias``: log-odds without any."""

    weights: np.ndarray
    bias: float

    def score(self, text: str) -> float:
        total, count = 0.0, 0
        for found in ngrams(text):
            total += float(self.weights[found].sum(dtype=np.float64))
            count += len(found)
        return float(1 / (1 + np.exp(-np.clip(self.bias + total / max(count, 1), -50, 50))))


def _bags(sample: DataFrame) -> list[tuple[int, np.ndarray, np.ndarray]]:
    """Label, n-gram buckets and their shares of each sampled text."""
    def bagged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for text, y in zip(batch.column(0), batch.column(1).to_pylist()):
                counts = sum((np.bincount(x, minlength=BUCKETS) for x in ngrams(text.as_py())), np.zeros(BUCKETS))
                at = np.flatnonzero(counts)
                share = (counts[at] / max(counts.sum(), 1)).astype(np.float32)
                yield pa.RecordBatch.from_arrays([pa.array([y], pa.int32()), pa.array([at.astype(np.uint16).tobytes()]),
                                                  pa.array([share.tobytes()])], ["y", "at", "share"])

    rows = sample.select("text", F.col("y").cast("int")).mapInArrow(bagged, "y int, at binary, share binary").collect()
    bags = [(r["y"], np.frombuffer(r["at"], np.uint16), np.frombuffer(r["share"], np.float32)) for r in rows]
    return sorted(bags, key=lambda bag: (bag[0], bag[1].tobytes(), bag[2].tobytes()))


def train(bags: list[tuple[int, np.ndarray, np.ndarray]], steps: int = STEPS, seed: int = 7) -> ToxicityModel:
    """Fit embeddings and softmax together by Adam on balanced batches, with a group lasso on embeddings.

    Without examples of both labels the score is the smoothed share of label 1.
    """
    classes = [[b for b in bags if b[0] == y] for y in (0, 1)]
    if not all(classes):
        return ToxicityModel(np.zeros(BUCKETS, np.float32), float(np.log((len(classes[1]) + 1) / (len(classes[0]) + 1))))
    random = np.random.default_rng(seed)
    # An average moves little with one word, so embeddings act on a larger scale.
    scale = 100.0
    parts = [random.normal(0, 0.01, (BUCKETS, DIMENSIONS)).astype(np.float32),
             random.normal(0, 0.5, (DIMENSIONS, 2)).astype(np.float32), np.zeros(2, np.float32)]
    means, squares = [np.zeros_like(p) for p in parts], [np.zeros_like(p) for p in parts]
    for step in range(1, steps + 1):
        batch = [c[i] for c in classes for i in random.integers(0, len(c), BATCH // 2)]
        x = np.zeros((len(batch), BUCKETS), np.float32)
        for row, (_, at, share) in zip(x, batch):
            row[at] = share * scale
        embedded, softmax, bias = parts
        hidden = x @ embedded
        logits = hidden @ softmax + bias
        error = np.exp(logits - logits.max(axis=1, keepdims=True))
        error /= error.sum(axis=1, keepdims=True)
        error[np.arange(len(batch)), [b[0] for b in batch]] -= 1
        error /= len(batch)
        for i, slope in enumerate((x.T @ (error @ softmax.T), hidden.T @ error, error.sum(axis=0))):
            means[i] += 0.1 * (slope - means[i])
            squares[i] += 0.01 * (slope * slope - squares[i])
            parts[i] -= RATE * (means[i] / (1 - 0.9 ** step)) / (np.sqrt(squares[i] / (1 - 0.99 ** step)) + 1e-8)
        sizes = np.sqrt(np.einsum("ij,ij->i", parts[0], parts[0]))[:, None]
        parts[0] *= np.maximum(0, 1 - SHRINK / np.maximum(sizes, SHRINK))
    embedded, softmax, bias = parts
    return ToxicityModel((embedded @ (softmax[:, 1] - softmax[:, 0]) * scale).astype(np.float32), float(bias[1] - bias[0]))


def score_toxicity(docs: DataFrame, labels: DataFrame, per_class: int = PER_CLASS) -> DataFrame:
    """``doc_id``, ``held_out``, ``score`` and ``predicted`` of every row of ``docs``.

    Learns from at most ``per_class`` documents of each label in ``labels``
    that are not held out.  Null and empty texts score as texts without
    words.  Every row is scored by its text alone.
    """
    prepare(docs.sparkSession)
    model = train(_bags(labelled_sample(docs, labels, "toxic", per_class, ~held_out(FOLDS, HELD_OUT))))

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = pa.array([model.score(t.as_py() or "") for t in batch.column(1)], pa.float64())
            yield pa.RecordBatch.from_arrays([batch.column(0), scores], ["doc_id", "score"])

    return (docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(scored, "doc_id long, score double")
            .select("doc_id", held_out(FOLDS, HELD_OUT).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")))


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document, learnt from the labelled ones."""
    return score_toxicity(table(spark, tables_dir, "documents"), table(spark, tables_dir, "labels"))
