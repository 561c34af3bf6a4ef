import hashlib
import os
from collections import Counter

import numpy as np
import pytest

from tributary.llm import alignment

FOLDER = os.environ.get("TOKENIZER_DIR")
needs_files = pytest.mark.skipif(not FOLDER, reason="TOKENIZER_DIR is not set")


def plain_tokens(text):
    """Ids and byte ranges of both sides, from the libraries that the files were made for."""
    from sentencepiece import SentencePieceProcessor
    from tokenizers import Tokenizer

    if not hasattr(plain_tokens, "ready"):
        a = Tokenizer.from_file(os.path.join(FOLDER, alignment.BYTE_FILE))
        a.encode_special_tokens = True
        plain_tokens.ready = a, SentencePieceProcessor(model_file=os.path.join(FOLDER, alignment.PIECE_FILE))
    a, b = plain_tokens.ready
    code, out = alignment._byte_of(), []
    if not text:
        return [], []
    pieces = [(i, bytes(code[c] for c in a.id_to_token(i))) for i in a.encode(" " + text, add_special_tokens=False).ids]
    others = [(i, bytes([int(p[3:5], 16)]) if b.is_byte(i) else p.replace("▁", " ").encode())
              for i in b.encode(text) for p in [b.id_to_piece(i)]]
    for side in (pieces, others):
        if b"".join(t for _, t in side) != (" " + text).encode():
            return [], []
        at, spans = 0, []
        for i, t in side:
            spans.append((i, at, at + len(t)))
            at += len(t)
        out.append(spans)
    return out


def plain_alignment(texts):
    """Every pair of overlapping ranges, found by walking both sides."""
    rows, counts = [], Counter()
    for text in texts:
        a, b = plain_tokens(text)
        links, j = [], 0
        for i, start, end in a:
            while j < len(b) and b[j][2] <= start:
                j += 1
            k = j
            while k < len(b) and b[k][1] < end:
                links.append((i, b[k][0]))
                k += 1
        ends = sorted({e for *_, e in a} & {e for *_, e in b})
        groups = [[",".join(str(i) for i, s, e in side if last < e <= end) for side in (a, b)] for last, end in zip([0, *ends], ends)] \
            if len(a) < 3000 else None
        counts.update(links)
        rows.append((a, b, links, groups))
    best = {}
    for (_, b), n in counts.items():
        best[b] = max(best.get(b, 0), n)
    return [(len(a), len(b), len(g) if g is not None else None, len(links), sum(counts[x] == best[x[1]] for x in links), sum(counts[x] for x in links),
             None if g is None else hashlib.sha256(";".join("|".join(x) for x in g).encode()).hexdigest() if g else "") for a, b, links, g in rows]


@pytest.mark.parametrize("count", [1, 2, 1000, 50_000])
def test_every_key_gets_its_own_number(count):
    keys = np.random.default_rng(2).choice(1 << 40, count, replace=False)
    index = alignment.PerfectHash.build(keys)
    assert sorted(index.find(keys).tolist()) == list(range(count))
    assert (index.find(keys + (1 << 41)) == -1).all()


@needs_files
@pytest.mark.parametrize("slice_pairs", [alignment.SLICE_PAIRS, 150])
def test_odd_texts_match_a_plain_walk(spark, slice_pairs):
    """Made-up texts: special strings, marks that one side cannot spell, long runs, null and empty."""
    texts = [None, "", " ", "a", "<|endoftext|> and </s><s>", "<0x41>", "a▁b", "﻿x", "naïve café \U0001f600\U0001f680", "  two\n\n\tlines\r\n",
             "\x00", "12345 67", "x" * 5000, " " * 4000, "漢字" * 300, "the cat sat on the mat", "the cat sat on the mat", "unbelievable words", "end ", "ends  ",
             " \n x \t  y\u00a0 z \x1c w", "don't  stop 's", "a \n", "a\u3000 b"]
    docs = spark.createDataFrame([(i, t, "c") for i, t in enumerate(texts)], "doc_id long, text string, a string").repartition(3)
    files = [os.path.join(FOLDER, f) for f in (alignment.BYTE_FILE, alignment.PIECE_FILE)]
    rows = {r[0]: tuple(r)[1:] for r in alignment.align(docs, *files, slice_pairs).collect()}
    for i, expected in enumerate(plain_alignment(texts)):
        assert [x for x, e in zip(rows[i], expected) if e is not None] == [e for e in expected if e is not None], texts[i]


@needs_files
def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    files = [os.path.join(FOLDER, f) for f in (alignment.BYTE_FILE, alignment.PIECE_FILE)]
    assert alignment.align(docs, *files).collect() == []


@needs_files
def test_documents_match_a_plain_walk(spark, data_root):
    docs = spark.read.parquet(os.path.join(data_root, "sf0.01", "documents.parquet"))
    texts = docs.select("doc_id", "text").collect()
    rows = {r[0]: tuple(r)[1:] for r in alignment.document_alignment(spark, os.path.join(data_root, "sf0.01")).collect()}
    assert len(rows) == len(texts)
    for doc, expected in zip(texts, plain_alignment([t.text for t in texts])):
        assert [x for x, e in zip(rows[doc.doc_id], expected) if e is not None] == [e for e in expected if e is not None]
