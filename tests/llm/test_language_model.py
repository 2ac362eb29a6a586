"""Counts and scores equal a plain count in one place; learned weights help on unseen texts."""

from __future__ import annotations

import math
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from fillwise.llm import language_model as M


def made_up_rows() -> list[tuple]:
    rng = random.Random(3)
    words = [f"w{i}" for i in range(60)] + ["É", "É".lower(), "THE", "The"]

    def text():
        out = [rng.choice(words)]
        for _ in range(rng.randint(0, 60)):
            out.append(words[(words.index(out[-1]) * 7 + 1) % len(words)] if rng.random() < 0.7 else rng.choice(words))
        return rng.choice([" ", "\n", " \t\x0b "]).join(out)
    rows = [(i, text(), i % 10 != 0) for i in range(400)]
    return rows + [(400, None, True), (401, "", False), (402, "unseen words only", False), (403, " \n ", True), (None, "w1 w2", None), (3, rows[3][1], True)]


def tokens(text):
    lower = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return [*(text or "").translate(lower).replace("\x0b", " ").split(), M.END.decode()]


@pytest.fixture
def small_blocks(monkeypatch):
    monkeypatch.setattr(M, "BLOCK_BYTES", 2000)
    monkeypatch.setattr(M, "RANGE_BYTES", 5000)


def test_scores_equal_a_count_in_one_place(spark, small_blocks, monkeypatch):
    weights = np.tile([0.5, 0.3, 0.2], (65, 1))
    weights[0] = [0, 0.6, 0.4]
    monkeypatch.setattr(M, "learn_weights", lambda cells: weights)
    rows = made_up_rows()
    documents = spark.createDataFrame(rows, "doc_id long, text string, learn boolean").repartition(3)
    found = M.score_texts(documents, F.col("learn"), ["doc_id", "text"]).collect()
    learned = [tokens(t) for _, t, learn in rows if learn]
    single = Counter(w for t in learned for w in t)
    pairs = Counter(p for t in learned for p in zip([t[-1], *t], t))
    total, types = sum(single.values()), len(single)
    assert len(found) == len(rows)
    for r in found:
        mine, score = tokens(r["text"]), 0
        for a, b in zip([mine[-1], *mine], mine):
            w = weights[1 if single[a] else 0]
            score += math.log10(w[0] * pairs[a, b] / max(single[a], 1) + w[1] * single[b] / total + w[2] / (types + 1))
        assert (r["n_tokens"], r["n_known"], r["train_tokens"]) == (len(mine), sum(single[w] > 0 for w in mine), total)
        assert r["base_score"] == pytest.approx(sum(math.log10((single[w] + 0.1) / (total + 0.1 * (types + 1))) for w in mine))
        assert r["score"] == pytest.approx(score)


def test_learned_weights_predict_unseen_texts_better(spark, small_blocks):
    documents = spark.createDataFrame(made_up_rows(), "doc_id long, text string, learn boolean")
    unseen = M.score_texts(documents, F.col("learn"), ["doc_id", "learn"]).where("not learn").agg(F.sum("score"), F.sum("base_score")).first()
    assert unseen[0] > 0.6 * unseen[1]


def test_weights_maximise_the_held_out_likelihood():
    # Two buckets whose words follow their pairs nine times and one time in ten.
    cells = np.array([[3, 40, 8, 90], [3, M.NEVER, 8, 10], [5, 40, 8, 10], [5, M.NEVER, 8, 90]])
    weights = M.learn_weights(cells)
    assert weights[3, 0] > 0.8 and weights[5, 0] < 0.15
    assert weights.sum(axis=1) == pytest.approx(np.ones(65)) and weights[0, 0] == 0
    assert np.all(np.isfinite(M.learn_weights(np.zeros((0, 4), int))))


def test_nothing_to_learn_from(spark):
    documents = spark.createDataFrame([(1, "a b"), (2, None)], "doc_id long, text string")
    found = M.score_texts(documents, F.lit(False), ["doc_id"]).collect()
    assert {(r["doc_id"], r["n_tokens"], r["n_known"], r["train_tokens"]) for r in found} == {(1, 3, 0, 0), (2, 1, 0, 0)}
    assert all(math.isfinite(r["score"]) for r in found)
    assert M.score_texts(documents.limit(0), F.lit(True), ["doc_id"]).count() == 0
