"""Language and toxicity models on held-out texts, and on odd rows.

The insults are made up for the tests from harmless syllables.
"""

from __future__ import annotations

import random

import numpy as np
from pyspark.sql import functions as F

from fillwise.llm import language as L
from fillwise.llm import toxicity as T


def test_languages_of_held_out_documents(documents):
    fold = F.crc32(F.col("doc_id").cast("string")) % 4
    model = L.fit(documents.where(fold != 2))
    rows = documents.where(fold == 2).select("lang", L.language(F.col("text"), model).alias("f")).collect()
    assert sum(r["lang"] == r["f"]["lang"] for r in rows) >= 0.98 * len(rows)
    assert all(0 <= r["f"]["score"] <= 1 for r in rows)


def test_code_lengths_follow_the_counts_across_segments(monkeypatch):
    model = L.Model({"x": ["abab"], "y": ["ba"]})
    text = b"\nabab ab" * 40
    whole = model.code_lengths([text])
    monkeypatch.setattr(L, "SEGMENT", 7)
    assert np.allclose(model.code_lengths([b"", text, b"a"])[1], whole[0], rtol=1e-5)
    # Language y has seen a line feed, b and a, once each: with the escape, each takes a sixth.
    assert np.isclose(model.code_lengths([b"a"])[0, 1], np.log2(6))


def test_texts_without_language(spark):
    df = spark.createDataFrame([(1, "the cat and the dog", "en"), (2, "der hund und die katze", "de"), (3, None, "en"), (4, " 12 - 3 ", None),
                                (5, "", "de"), (6, "the dog " * 20_000, None)], "doc_id int, text string, lang string")
    got = {r[0]: r[1] for r in df.select("doc_id", L.language(F.col("text"), L.fit(df))["lang"]).collect()}
    assert got == {1: "en", 2: "de", 3: "und", 4: "und", 5: "und", 6: "en"}
    nothing = L.fit(df.where("lang = 'xx'"))
    assert {r[0] for r in df.select(L.language(F.col("text"), nothing)["lang"]).collect()} == {"und"}


def made_up(rng, toxic):
    words = ["".join(rng.choices(["la", "mi", "to", "re", "su", "ne"], k=rng.randint(1, 3))) for _ in range(rng.randint(5, 400))]
    for _ in range(toxic * rng.randint(1, 4)):
        words.insert(rng.randint(0, len(words)), rng.choice(["grumzolk", "vrexnag", "plokwurz"]))
    return " ".join(words)


def test_toxic_texts_and_unseen_misspellings():
    rng = random.Random(3)
    labels = [int(i % 5 == 0) for i in range(1500)]
    model = T.train([made_up(rng, y) for y in labels[:1000]], labels[:1000])
    right = (model.score([made_up(rng, y) for y in labels[1000:]]) >= 0.5) == np.array(labels[1000:])
    assert right.mean() > 0.97
    calm, rude = model.score(["lami tore sune", "lami tore GRUMZOLLK sune"])
    assert calm < 0.2 and rude > 0.5
    long = "lami tore " * 200_000
    assert model.score([long])[0] < 0.2 < 0.5 < model.score([long + "vrexnagg"])[0]


def test_an_insult_counts_the_same_wherever_it_stands():
    rng = random.Random(4)
    labels = [int(i % 5 == 0) for i in range(600)]
    model = T.train([made_up(rng, y) for y in labels], labels)
    insult, calm = "vrexnag grumzolk mitola", "lami tore sune remi lasu nemi tola".split()
    scores = model.score([" ".join(calm[:before]) + " " + insult + " " + " ".join(calm[:after]) for before in range(7) for after in (0, 3)])
    assert scores.min() > 0.5 and np.ptp(scores[2:]) < 0.05
    assert np.allclose(model.score(["grumzolk", ""])[1], np.mean(labels))


def test_scores_of_odd_rows(spark):
    rows = [(1, "good", 0), (2, "bad", 1), (3, None, 1), (4, "", None), (5, "!?", 7), (None, "good", 0), (2, "bad", 1), (2, "worse", 1)]
    df = spark.createDataFrame(rows, "doc_id int, text string, toxic int")
    for labels in (df.select("doc_id", "toxic"), df.where("toxic = 0"), df.limit(0)):
        model = T.fit(df.drop("toxic"), labels)
        scores = [r[0] for r in df.select(T.toxicity(F.col("text"), model)).collect()]
        assert len(scores) == len(rows) and all(0 <= s <= 1 for s in scores)


def test_the_sample_holds_each_labelled_text_once(spark, monkeypatch):
    seen = []
    monkeypatch.setattr(T, "train", lambda texts, toxic: seen.append(sorted(zip(texts, toxic))))
    df = spark.createDataFrame([(i, f"text {i}") for i in range(30)] + [(3, "text 3"), (99, "no label")], "doc_id int, text string")
    labels = spark.createDataFrame([(i, i % 2) for i in range(30)], "doc_id int, toxic int")
    T.fit(df, labels)
    T.fit(df, labels, sample_texts=7)
    assert seen[0] == sorted((f"text {i}", i % 2) for i in range(30))
    assert len(seen[1]) == 7 and set(seen[1]) < set(seen[0])
