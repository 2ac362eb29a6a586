"""Variant groups equal those found by comparing all words with each other."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np

from fillwise.llm import contracts
from fillwise.llm import spelling as S


def is_near(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) == len(short) + 1 and any(long[:i] + long[i + 1:] == short for i in range(len(long)))


def compare_all(texts: list[str | None]) -> dict:
    lower = str.maketrans(S.UPPER, S.LOWER)
    counts = Counter(w for t in texts for w in re.findall("[A-Za-zÀ-ÿ]+", t or "") for w in [w.translate(lower)] if len(w) >= 5)
    counts = {w: n for w, n in counts.items() if n >= 3}
    forms = {}
    for word, n in counts.items():
        near = sorted((-counts[o], o) for o in counts if is_near(word, o))
        best = near[0] if near and -near[0][0] >= 2 * n else (None, None)
        forms[word] = (n, len(near), best[1], best[0] and -best[0])

    def root(word):
        return root(forms[word][2]) if forms[word][2] else word
    return {w: (*f, root(w)) for w, f in forms.items()}


def made_up_texts() -> list[str | None]:
    """Words that differ in few letters, so that many are near each other."""
    rng = random.Random(5)
    stems = ["".join(rng.choice("abcé") for _ in range(rng.randint(4, 8))) for _ in range(150)]
    texts = [" ".join(rng.choice(stems[:rng.randint(2, 150)]) for _ in range(40)) for _ in range(150)]
    chain = "Aaaaaaa " * 3 + "aaaaaab " * 6 + "aaaaabb " * 12 + "aaaabbb, " * 24 + "aaabbbb " * 48 + "aabbbbb " * 96
    return [*texts, chain, None, "", "ÉCOLE École école ÉCOLE ÉCOLE écoles×÷ÿ", "x" * 3000 + " " + "x" * 3001 + " z"] + ["x" * 3000 + " " + "x" * 3001] * 2


def test_equals_comparing_all_words(spark):
    texts = made_up_texts()
    documents = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id long, text string").repartition(5)
    found = {r["word"]: (r["n"], r["n_near"], r["form"], r["form_n"], r["root"]) for r in contracts.word_variants(documents).collect()}
    want = compare_all(texts)
    assert found == want
    assert want["aaaaaaa"][4] == "aabbbbb"
    assert S.variants(documents.limit(0)).count() == 0


def test_full_filters_change_nothing(spark, monkeypatch):
    documents = spark.createDataFrame([(t,) for t in made_up_texts()], "text string")
    rows = {tuple(r) for r in S.variants(documents).collect()}
    monkeypatch.setattr(S, "FILTER_BYTES", 64)
    assert {tuple(r) for r in S.variants(documents).collect()} == rows


def test_hashes_of_edits_are_those_of_the_edited_words():
    words = ["abcde", "zzééa", "q", "aaaa"]
    found, seen = S.Words(words), set()
    for at, hashes, length, letter in found.edits():
        for i, h, n in zip(at, hashes, length):
            word, k = words[found.of[i]], found.at[i]
            edited = word[:k] + letter + word[k + 1:]
            assert len(edited) == n and (not edited or S.Words([edited]).hash[0] == h)
            seen.add((word, edited))
    assert {("abcde", "abde"), ("zzééa", "zééa"), ("q", ""), ("aaaa", "aaa"), ("abcde", "abcdÿ")} <= seen
    assert np.all(S.Words(words).size == [5, 5, 1, 4])
