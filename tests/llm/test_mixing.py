"""The mix meets its targets, repeats evenly and holds the documents' own words."""

from __future__ import annotations

import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from fillwise.llm import mixing as M


def test_excess_is_shared_again():
    assert M.share_out([100, 100, 100], [5, 2, 1], 3) == pytest.approx([187.5, 75, 37.5])
    # The first source stops at 30; the others share 180 by 2 to 1, and the last one stops at 15.
    assert M.share_out([10, 195, 5], [5, 2, 1], 3) == pytest.approx([30, 165, 15])
    assert M.share_out([0, 7], [5, 2], 3) == pytest.approx([0, 7])
    assert M.share_out([], [], 3) == []


@pytest.mark.parametrize("size", [1, 2, 3, 17, 64, 1000])
def test_permutations_are_complete(size):
    at = np.arange(size)
    for key in (0, 5):
        assert sorted(M.permuted(at, np.full(size, size), np.full(size, key))) == list(range(size))


def test_stored_documents_meet_their_targets(spark, documents):
    rows = M.Mixture(documents).usage("doc_id", "source", "text").collect()
    assert len(rows) == documents.count()
    taken, targets, sizes = Counter(), {}, Counter()
    for r in rows:
        assert r["size"] == len([w for w in re.findall(r"[^\x20\x09-\x0D]+", r["text"] or "")])
        assert r["taken"] <= 3 * r["size"]
        taken[r["source"]] += r["taken"]
        sizes[r["source"]] += r["size"]
        targets[r["source"]] = (r["target"], r["source_size"])
    assert sum(t for t, _ in targets.values()) == pytest.approx(sum(sizes.values()))
    for source, (target, size) in targets.items():
        assert size == sizes[source]
        assert abs(taken[source] - target) <= 0.01 * target + M.BLOCK_WORDS
    again = M.Mixture(documents.repartition(7)).usage("doc_id").collect()
    assert {(r["doc_id"], r["taken"]) for r in again} == {(r["doc_id"], r["taken"]) for r in rows}


def test_blocks_hold_every_word_once(spark, monkeypatch):
    monkeypatch.setattr(M, "SLICE_DOCUMENTS", 3)
    monkeypatch.setattr(M, "LANE_WORDS", 50)
    monkeypatch.setattr(M, "SHARD_GROUP", 3)
    docs = [(i, s, " ".join(f"{s}{i}_{j}" for j in range(n))) for i, (s, n) in enumerate(
        [("a", 0), ("a", 3), ("a", 40), ("b", 1), ("b", 7), ("a", 8), ("b", 300), ("a", 5)])]
    docs += [(20, None, "\tx\x0by \n z "), (21, None, None), (21, None, None), (22, "a", "same"), (22, "a", "same")]
    df = spark.createDataFrame(docs, "doc_id int, source string, text string")
    mix = M.Mixture(df, block_words=8, shard_blocks=5)
    blocks = {(r[0], r[1]): r[2].replace(M.DOCUMENT_END, " ").split() for r in mix.blocks().collect()}
    assert Counter(w for b in blocks.values() for w in b) == Counter(w for _, _, t in docs for w in (t or "").split())
    assert max(map(len, blocks.values())) <= 8
    out = mix.output().collect()
    for source in mix.sources.collect():
        mine = Counter(r["block"] for r in out if r["source"] == source["source"])
        assert sum(mine.values()) == source["slots"]
        assert not mine or max(mine.values()) - min([mine.get(i, 0) for i in range(source["blocks"])]) <= 1
    assert sum(r["taken"] for r in mix.usage("doc_id").collect()) == sum(len(r["text"].replace(M.DOCUMENT_END, " ").split()) for r in out)
    assert M.Mixture(df.limit(0)).usage("doc_id").count() == 0
    assert M.Mixture(df.where("text is null")).output().count() == 0


def test_blocks_keep_line_breaks_and_mark_document_ends(spark):
    texts = ["def f(x):\n\treturn  x\n", "one\n\ntwo"]
    df = spark.createDataFrame([(i, "a", t) for i, t in enumerate(texts)], "doc_id int, source string, text string")
    (block,) = [r["text"] for r in M.Mixture(df).blocks().collect()]
    assert sorted(block.split(M.DOCUMENT_END)) == sorted(["", *texts])


def test_small_sources_fill_their_blocks(spark, monkeypatch):
    monkeypatch.setattr(M, "SLICE_DOCUMENTS", 5)
    rows = [(i, "large", "w " * 60) for i in range(3000)] + [(i, "small", "w " * 60) for i in range(200)]
    mix = M.Mixture(spark.createDataFrame(rows, "doc_id int, source string, text string"))
    for r in mix.sources.collect():
        assert r["source_size"] / r["blocks"] > 0.98 * M.BLOCK_WORDS
