"""The corpus stages on a small made-up corpus with odd rows."""

import tempfile

import pytest

import corpus_pipeline

WORDS = "amber bridge candle dragon engine forest glacier harbor island jungle kettle lantern meadow needle orchard pepper".split()


def prose(seed, words=60):
    return " ".join(WORDS[(seed * 7 + i * i * (seed % 5 + 1) + i) % 16] + str((seed + i * 3) % 23) for i in range(words))


@pytest.fixture
def folder(spark):
    path = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    line = "this made-up footer stands at the end of many documents of the corpus"
    leak = "which made-up question of the benchmark asks about seventeen green lanterns by the harbor at night?"
    docs = [(i, prose(i) + (f"\n{line}" if i < 6 else ""), "en", "web", 9) for i in range(12)]
    docs += [(20, prose(9), "en", "books", 9), (21, f"{prose(30)} {leak} {prose(31)}", "en", "books", 9), (22, None, None, None, None),
             (23, "", "en", "web", 0), (24, prose(24), None, None, 9), (24, prose(24), None, None, 9)]
    spark.createDataFrame(docs, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame([(i, 1, 0) for i in range(12)], "doc_id long, quality int, toxic int").write.parquet(f"{path}/labels.parquet")
    spark.createDataFrame([(1, leak), (2, None)], "item_id long, text string").write.parquet(f"{path}/benchmark.parquet")
    return path


def test_every_stage_does_its_work(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    columns, ids = docs.columns, lambda df: sorted(r.doc_id for r in df.select("doc_id").collect())
    stages = dict(corpus_pipeline.STAGES)
    good = stages["quality"](spark, docs, folder)  # all known labels are good, so nothing is rejected
    assert good.columns == columns and ids(good) == ids(docs)
    lines = stages["lines"](spark, docs, folder)
    texts = {r.doc_id: r for r in lines.collect()}
    assert lines.columns == columns and ids(lines) == ids(docs)
    assert [i for i in range(12) if "footer" in texts[i].text] == [5]
    assert all(r.n_chars == len(r.text) for r in texts.values() if r.text)
    alone = stages["near-duplicates"](spark, docs, folder)
    assert alone.columns == columns and ids(alone) == [i for i in ids(docs) if i not in (20, 23)]
    clean = stages["benchmark"](spark, docs, folder)
    assert clean.columns == columns and ids(clean) == [i for i in ids(docs) if i != 21]


def test_run_keeps_clean_documents(spark, folder):
    kept = {r.doc_id for r in corpus_pipeline.run(spark, folder).collect()}
    assert kept and kept <= set(range(12)) | {22, 24}
