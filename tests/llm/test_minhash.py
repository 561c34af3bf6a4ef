import os

import numpy as np
import pytest

from tributary.llm import minhash

WORDS = "the a of river stone under light carries old boats slowly past quiet fields and towns".split()


def plain_set(text):
    words = (text or "").encode().lower().split()
    return frozenset(tuple(words[i:i + 3]) for i in range(max(1, len(words) - 2))) if words else frozenset()


def plain_components(texts, percent=85):
    """Smallest reachable id of each text, all pairs compared."""
    sets = {i: plain_set(t) for i, t in texts.items()}
    label = {i: i for i in texts}

    def find(i):
        while label[i] != i:
            i = label[i]
        return i

    order = sorted((i for i in texts if sets[i]), key=lambda i: len(sets[i]))
    for at, i in enumerate(order):
        for j in order[at + 1:]:
            if 100 * len(sets[i]) < percent * len(sets[j]):
                break
            both = len(sets[i] & sets[j])
            if 100 * both >= percent * (len(sets[i]) + len(sets[j]) - both):
                low, high = sorted((find(i), find(j)))
                label[high] = low
    return {i: (len(sets[i]), find(i)) for i in texts}


def found(df):
    return {r.doc_id: (r.n_shingles, r.component_id) for r in df.collect()}


@pytest.mark.parametrize("block_hashes", [minhash.BLOCK_HASHES, 500])
def test_groups_of_edited_copies_match_all_pairs(spark, block_hashes):
    """Copies with more and more changed words lie on both sides of the threshold."""
    random = np.random.default_rng(3)
    texts = {}
    for group in range(4):
        base = [f"{random.choice(WORDS)}{random.integers(40)}" for _ in range(60 + 90 * group)]
        for copy in range(30):
            words = list(base)
            for at in random.integers(0, len(words), copy % 8):
                words[at] = f"changed{random.integers(1000)}"
            texts[len(texts) * 3] = " ".join(words)
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string").repartition(5)
    expected = plain_components(texts)
    assert len({c for _, c in expected.values()}) > 8
    assert found(minhash.near_duplicates(docs, block_hashes=block_hashes)) == expected


def test_odd_rows(spark):
    """Made-up rows: no text, few words, repeated rows, and a column named like an inner one."""
    long_text = " ".join(f"word{i}" for i in range(50_000))
    texts = [(9, None), (8, ""), (7, " \n\t"), (6, "One"), (5, "one "), (4, "one two"), (3, "a b c"), (2, "A  b\nc"),
             (1, long_text), (0, long_text + " more"), (10, "x y z v"), (10, "x y z v"), (None, "a b c"), (None, None)]
    docs = spark.createDataFrame([(i, t, "n") for i, t in texts], "doc_id long, text string, node string")
    rows = [tuple(r) for r in minhash.near_duplicates(docs).collect()]
    assert sorted(rows, key=str) == sorted([
        (9, 0, 9, True), (8, 0, 8, True), (7, 0, 7, True), (6, 1, 5, False), (5, 1, 5, True), (4, 1, 4, True),
        (3, 1, 2, False), (2, 1, 2, True), (1, 49_998, 0, False), (0, 49_999, 0, True),
        (10, 2, 10, True), (10, 2, 10, True), (None, 1, 2, False), (None, 0, None, True)], key=str)


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert minhash.near_duplicates(docs).collect() == []


def test_documents_match_all_pairs(spark, data_root):
    docs = spark.read.parquet(os.path.join(data_root, "sf0.01", "documents.parquet"))
    texts = {r.doc_id: r.text for r in docs.select("doc_id", "text").collect()}
    assert found(minhash.near_duplicates(docs)) == plain_components(texts)
