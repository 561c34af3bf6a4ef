import zlib

import numpy as np
import pytest

from tributary.llm import quality, toxicity
from tributary.llm.common import held_out

WORDS = ["river", "stone", "window", "garden", "letter", "travel", "summer", "market", "bottle", "silver"]


def corpus(spark, spoil, label, odd):
    """Made-up prose, every third text spoilt, with labels and odd rows."""
    random = np.random.default_rng(11)
    rows, labels = [], []
    for i in range(360):
        words = [str(w) for w in random.choice(WORDS, int(random.integers(40, 200)))]
        bad = i % 3 == 0
        rows.append((i, spoil(words, random) if bad else " ".join(words), 0.5))
        labels.append((i, int(bad)))
    docs = spark.createDataFrame(rows + odd, "doc_id long, text string, score double")
    return docs, spark.createDataFrame(labels + [(3, None), (None, 1), (9999, 1)], f"doc_id long, {label} int"), dict(labels)


def check(result, labels, folds, fold, odd):
    rows = result.collect()
    assert len(rows) == len(labels) + len(odd)
    assert all(0 <= r.score <= 1 and r.predicted == int(r.score >= 0.5) for r in rows)
    assert all(r.held_out == (r.doc_id is not None and zlib.crc32(str(r.doc_id).encode()) % folds == fold) for r in rows)
    unseen = [r for r in rows if r.held_out and r.doc_id in labels]
    assert np.mean([r.predicted == labels[r.doc_id] for r in unseen]) > 0.95


ODD = [(2000, None, 0.0), (2001, "", 0.0), (2002, " \n", 0.0), (None, "river stone", 0.0), (2003, "long text " * 200_000, 0.0), (2003, "😀", 0.0)]


def test_misspelt_words_are_recognised(spark):
    def spoil(words, random):  # each text has the made-up slur in a spelling of its own
        return " ".join(words[:30] + ["grumblewort" + "".join(random.choice(list("abcdefgh"), 3))] + words[30:])

    docs, labels, known = corpus(spark, spoil, "toxic", ODD)
    check(toxicity.score_toxicity(docs, labels), known, 5, 0, ODD)


def test_rules_find_junk(spark):
    docs, labels, known = corpus(spark, lambda words, _: " ".join(w + "%%%" for w in words), "quality", ODD)
    check(quality.score_quality(docs, labels), known, 3, 1, ODD)
    kept = quality.good_documents(docs, labels)
    assert kept.columns == docs.columns
    assert set(known) & {r.doc_id for r in kept.select("doc_id").collect()} == {i for i, bad in known.items() if bad}


@pytest.mark.parametrize("score", [lambda d, x: toxicity.score_toxicity(d, x.withColumnRenamed("y", "toxic")),
                                   lambda d, x: quality.score_quality(d, x.withColumnRenamed("y", "quality"))])
def test_without_labels_or_documents(spark, score):
    docs = spark.createDataFrame([(1, "a b"), (2, None)], "doc_id long, text string")
    labels = spark.createDataFrame([], "doc_id long, y int")
    assert {r.score for r in score(docs, labels).collect()} == {0.5}
    assert score(docs.limit(0), labels).count() == 0


def test_long_texts_are_read_whole(monkeypatch):
    text = "alpha beta gamma " * 50
    whole = sorted(np.concatenate(list(toxicity.ngrams(text))).tolist())
    assert len(whole) == 50 * sum(max(0, len(w) + 2 - n + 1) for w in ("alpha", "beta", "gamma") for n in toxicity.SIZES)
    monkeypatch.setattr(toxicity, "PIECE", 17)  # cuts fall between words here
    assert sorted(np.concatenate(list(toxicity.ngrams(text))).tolist()) == whole


def test_statistics_of_a_text(spark):
    docs = spark.createDataFrame([(1, "Ab ab ab %5\nÄ")], "doc_id long, text string")
    got = quality.with_statistics(docs).first().statistics
    assert got == pytest.approx([np.log2(5), 13 / 5, 2 / 13, 1 / 13, 1 / 13, 1 / 5, 1 / 5])
    assert held_out(5, 0) is not None


@pytest.mark.parametrize("size", [1, 3, 7, 20])
def test_pieces_keep_every_ngram(monkeypatch, size):
    """Cuts that would fall inside words, also inside one longer than a piece."""
    text = "some words, andaveryveryverylongone \U0001d4d0\U0001d4d1 café 12ab  end"
    grams = lambda: sorted(x for found in toxicity.ngrams(text) for x in found.tolist())
    whole = grams()
    monkeypatch.setattr(toxicity, "PIECE", size)
    assert grams() == whole
