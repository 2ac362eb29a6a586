"""Benchmark passages, nearest vectors and near duplicates against brute force."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from fillwise.llm import decontamination as D
from fillwise.llm import near_duplicates as N
from fillwise.llm.components import connected_components
from fillwise.llm.nearest import top_k

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def passages(docs, items, window=10):
    words = lambda t: WORD.findall((t or "").translate(LOWER))
    windows: dict = {}
    for item, text in items:
        w = words(text)
        size = min(window, len(w))
        for i in range(len(w) - size + 1 if size else 0):
            windows.setdefault(tuple(w[i:i + size]), set()).add(str(item))
    sizes = {len(w) for w in windows}
    out = {}
    for doc, text in docs:
        w, hit, found = words(text), set(), set()
        for size in sizes:
            for i in range(len(w) - size + 1):
                if ids := windows.get(tuple(w[i:i + size])):
                    hit.update(range(i, i + size))
                    found |= ids
        out[doc] = (len(w), len(hit), sorted(found))
    return out


def found_passages(docs, bench):
    rows = D.find_passages(docs, bench).select("doc_id", "n_words", "n_hit", "hit_items").collect()
    return {r[0]: (r[1], r[2], r[3]) for r in rows}


def test_passages_in_stored_documents(spark, documents, texts, sf_dir):
    bench = spark.read.parquet(f"{sf_dir}/benchmark.parquet")
    want = passages(texts.items(), [tuple(r) for r in bench.select("item_id", "text").collect()])
    assert found_passages(documents.withColumn("key", F.lit(1)), bench) == want
    assert any(hit for _, hit, _ in want.values())


def test_passages_of_odd_rows(spark):
    long = " ".join(f"w{i % 23}" for i in range(60))
    items = [(1, "one"), (2, "Two words"), (3, None), (4, " .. "), (5, long), (6, long), (7, "a a a a a a a a a a a a"), (9, "é1 É1")]
    docs = [(1, "ONE two, words; one"), (2, None), (3, ""), (4, long[5:] + " x " + long), (5, "a " * 30), (6, "a " * 9), (7, "é1-É1 é1 é1"),
            (8, " ".join(long.split()[20:30])), (9, " ".join(long.split()[20:29])), (10, "ONE two, words; one")]
    frame = spark.createDataFrame(docs, "doc_id int, text string")
    assert found_passages(frame, spark.createDataFrame(items, "item_id int, text string")) == passages(docs, items)
    none = spark.createDataFrame([], "item_id int, text string")
    assert all(hit == 0 for _, hit, _ in found_passages(frame, none).values())
    assert found_passages(frame.limit(0), none) == {}


def best(vectors, queries, k):
    out = []
    for q in queries:
        scored = sorted((-sum(a * b for a, b in zip(vectors[q], v)), i) for i, v in vectors.items() if i != q)[:k]
        out += [(q, r + 1, i, -s) for r, (s, i) in enumerate(scored)]
    return sorted(out)


@pytest.mark.parametrize("size,most,block", [(60, 3, 8192), (300, 2, 7), (15, 10**9, 4)])
def test_nearest_vectors(spark, monkeypatch, size, most, block):
    monkeypatch.setattr("fillwise.llm.nearest.CANDIDATE_BLOCK", block)
    monkeypatch.setattr("fillwise.llm.nearest.QUERY_BLOCK", 5)
    rng = random.Random(size)
    vectors = {i: [rng.randint(-most, most) for _ in range(4)] for i in range(size)}
    odd = [(1000, None), (1020, [None, 1, 1, 1]), (1040, [])]
    df = spark.createDataFrame([*vectors.items(), (0, vectors[0]), *odd], "vec_id long, embedding array<long>")
    vectors[1040] = []
    got = sorted(tuple(r) for r in top_k(df, F.col("vec_id") % 20 == 0).collect())
    assert got == best(vectors, [i for i in vectors if i % 20 == 0], 20)
    assert top_k(df.limit(0), F.col("vec_id") % 20 == 0).count() == 0


def test_sketches_estimate_probability_jaccard():
    rng = np.random.default_rng(1)
    items = rng.integers(0, 2**63, 600).astype(np.uint64)
    a, b = rng.uniform(1, 4, 600), rng.uniform(1, 4, 600)
    a[:100], b[-100:] = 0, 0
    both = np.flatnonzero((a > 0) & (b > 0))
    exact = sum(1 / np.maximum(a / a[i], b / b[i]).sum() for i in both)
    same = N.sketch(items[a > 0], a[a > 0], 4096) == N.sketch(items[b > 0], b[b > 0], 4096)
    assert abs(same.mean() - exact) < 0.03


def shingle_set(text):
    w = re.findall(r"\w+", (text or "").lower())
    return set(zip(*[w[i:] for i in range(min(5, len(w)))])) if w else set()


def components_of(docs, threshold=0.8):
    sets = {i: shingle_set(t) for i, t in docs}
    group = {i: i for i in sets}

    def root(i):
        while group[i] != i:
            i = group[i]
        return i
    ids = sorted(sets)
    for x, i in enumerate(ids):
        for j in ids[x + 1:]:
            a, b = sets[i], sets[j]
            if a and b and min(len(a), len(b)) >= threshold * max(len(a), len(b)) and len(a & b) >= threshold * len(a | b):
                low, high = sorted((root(i), root(j)))
                group[high] = low
    return {i: root(i) for i in ids}


def test_near_duplicates_of_stored_documents(documents, texts):
    got = {r[0]: r[1] for r in N.similar_groups(documents).collect()}
    want = components_of(texts.items())
    assert got == want and len(set(want.values())) < len(want)


def test_near_duplicates_in_a_large_group_without_its_origin(spark):
    """Copies with one changed word each: most pairs are too far apart, chains join them."""
    rng = random.Random(5)
    base = [f"w{rng.randint(0, 5000)}" for _ in range(90)]
    docs = [(i, " ".join(base[:p] + [f"x{i}"] + base[p + 1:])) for i, p in enumerate(rng.choices(range(90), k=300))]
    docs += [(1000, None), (1001, ""), (1002, "..."), (1003, "One two"), (1004, "one, TWO"), (1005, "other words entirely")]
    df = spark.createDataFrame(docs, "doc_id long, text string")
    got = {r[0]: r[1] for r in N.similar_groups(df).collect()}
    want = components_of(docs)
    assert got == want
    assert N.similar_groups(df.limit(0)).count() == 0


def test_near_duplicates_among_texts_of_one_form(spark):
    """All texts share most of their wording; only two of each kind are near copies."""
    form = " ".join(f"w{i}" for i in range(300))
    docs = [(i, " ".join([form, *(f"k{i // 2}x{j}" for j in range(16)), *(f"t{i}x{j}" for j in range(34 + i % 3))])) for i in range(600)]
    df = spark.createDataFrame(docs, "doc_id long, text string")
    got = {r[0]: r[1] for r in N.similar_groups(df).collect()}
    assert got == {i: i - i % 2 for i in range(600)}


@pytest.mark.parametrize("threshold", [0.5, 0.8])
def test_possible_pairs_miss_no_similar_pair(spark, threshold):
    rng = random.Random(3)
    sets = {}
    for i in range(150):
        base = set(sets[rng.randrange(i)]) if i % 5 else set(rng.sample(range(400), rng.randint(1, 60)))
        sets[i] = sorted(base - set(rng.sample(range(400), 30)) | set(rng.sample(range(400), rng.randint(1, 6))))
    df = spark.createDataFrame([(i, i % 40, s) for i, s in sets.items()], "node long, group long, shingles array<int>")
    want = {(a, b) for a in sets for b in range(a) if a % 40 != b % 40
            and len({*sets[a]} & {*sets[b]}) >= threshold * len({*sets[a]} | {*sets[b]})}
    got = {tuple(r) for r in N.possible_pairs(df, threshold).collect()}
    assert want and want <= got and len(got) < 150 * 149 / 2


def test_repeated_rows_and_null_keys(spark):
    df = spark.createDataFrame([(3, "a b c d e f"), (3, "a b c d e f"), (2, "A b c d e f"), (None, "a b c d e f"), (None, "z")],
                               "doc_id long, text string")
    got = sorted(((r[0], r[1]) for r in N.similar_groups(df).collect()), key=str)
    assert got == [(2, 2), (3, 2), (3, 2), (None, 2), (None, None)]


def test_near_copies_of_texts_with_a_shared_or_missing_key(spark):
    def text(name, last):
        return " ".join([*(f"{name}{i}" for i in range(60)), last])

    rows = [(1, text("a", "x")), (1, text("b", "x")), (2, text("a", "y")), (3, text("b", "y")),
            (None, text("c", "x")), (5, text("c", "y")), (4, text("c", "z")), (None, text("d", "x")), (None, text("d", "y"))]
    df = spark.createDataFrame(rows, "doc_id long, text string")
    got = sorted(((r[0], r[1]) for r in N.similar_groups(df).collect()), key=str)
    assert got == [(1, 1), (1, 1), (2, 1), (3, 1), (4, 4), (5, 4), (None, 4), (None, None), (None, None)]

    # Two different texts under one key do not join the copies of both.
    rows = [(7, text("a", "x")), (7, text("b", "x")), (8, text("a", "y")), (9, text("b", "y")), (6, text("b", "z"))]
    df = spark.createDataFrame(rows, "doc_id long, text string")
    assert {tuple(r) for r in N.similar_groups(df).collect()} == {(7, 7), (7, 6), (8, 7), (9, 6), (6, 6)}


def test_connected_components_of_a_chain(spark):
    edges = [(i, i + 1) for i in range(40) if i != 20] + [(5, 5), (7, 6)]
    got = {r[0]: r[1] for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert got == {i: 0 if i <= 20 else 21 for i in range(41) if i not in (0, 21)}
