"""Stages of the corpus pipeline on small rows with missing and repeated ids."""

from __future__ import annotations

import corpus_pipeline as P

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long"


def test_one_document_of_each_group_stays(spark):
    copies = " ".join(f"w{i}" for i in range(60))
    other, third = "one two three four five six", "seven eight nine ten eleven twelve"
    rows = [(1, copies), (2, copies), (2, other), (3, copies + " end"), (None, copies), (None, third), (None, third), (4, None), (5, ""), (5, "")]
    docs = spark.createDataFrame([(i, t, "en", "web", len(t or "")) for i, t in rows], COLUMNS)
    kept = P.drop_near_duplicates(spark, docs, "")
    assert kept.columns == docs.columns
    texts = [r["text"] for r in kept.collect()]
    assert sum((t or "").startswith("w0 ") for t in texts) == 1
    assert sorted(t or "" for t in texts if not (t or "").startswith("w0 ")) == ["", "", other, third]
    assert P.drop_near_duplicates(spark, docs.limit(0), "").count() == 0
