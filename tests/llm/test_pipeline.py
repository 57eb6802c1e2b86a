"""The corpus pipeline keeps clean documents and drops what it should."""

from __future__ import annotations

import corpus_pipeline


def test_stages_keep_clean_documents(spark, workdir):
    # Made-up texts, one with a made-up address.
    clean = [f"the number {i} is followed by {i + 1} and by {i * 7} in this list" for i in range(20)]
    rows = [(i, text, "en", "a", len(text)) for i, text in enumerate(clean)]
    rows += [(30, clean[0], "en", "a", 0), (31, None, "en", "b", None), (32, "12 34", None, None, 5), (33, "write to me@example.com today", "en", None, 29)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    for _, stage in corpus_pipeline.STAGES[:3]:
        docs = stage(spark, docs, workdir)
    found = {r["doc_id"]: (r["text"], r["n_chars"]) for r in docs.collect()}
    assert found == {i: (t, len(t)) for i, t in enumerate(clean)} | {33: ("write to <EMAIL> today", 22)}
    docs.write.parquet(f"{workdir}/documents.parquet")
    assert corpus_pipeline.run(spark, workdir).where("size(tokens) > 0").count() > 0


def test_texts_that_share_an_id_are_judged_apart(spark, workdir):
    # Made-up texts: id 1 is used twice, once for a copy of 0, and one row is there three times.
    texts = [(0, "a b c d e f g"), (1, "a b c d e f g"), (1, "quite another text than all of these"), (2, "one row that is there three times")]
    rows = [(i, text, "en", "a", 0) for i, text in [*texts, texts[3], texts[3], (None, None)]]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    found = [r["text"] for r in corpus_pipeline.one_of_each_group(spark, docs, workdir).collect()]
    assert sorted(found, key=str) == sorted([texts[0][1], texts[2][1], texts[3][1], None], key=str)
