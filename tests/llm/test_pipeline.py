"""The corpus pipeline on a small made-up corpus: which rows each stage keeps."""

import random

from tests.llm.test_models import sentence


def test_stages_keep_clean_documents(spark, scratch):
    import corpus_pipeline

    rng = random.Random(11)
    item = sentence(rng, "xa", 40)
    rows = [(i, sentence(rng, lang, 120), lang, f"site{i % 2}", 0) for i, lang in enumerate(["xa", "xb"] * 40)]
    clean = {r[0]: r[1] for r in rows}
    rows = [(i, "accept all cookies now\n" + text, *rest) for i, text, *rest in rows]  # a line that each page holds
    rows += [(100, "лщ цжэ " * 200, None, "site0", 0), (101, rows[4][1], *rows[4][2:]),
             (102, f"{sentence(rng, 'xa', 60)} {item} {sentence(rng, 'xa', 60)}", "xa", "site1", 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    left = []
    for name, stage in corpus_pipeline.STAGES[:4]:
        docs = stage(spark, docs, scratch).checkpoint()
        assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars"]
        left.append({r.doc_id: r.text for r in docs.collect()})
    known, lined, single, decontaminated = left
    assert set(known) == {*clean, 101, 102}  # an unknown language goes
    assert set(lined) == set(known) and all(lined[i] == text for i, text in clean.items())
    assert set(single) == {*clean, 102}  # of two copies one stays
    assert decontaminated == clean
