"""Score toxicity with a bag of subwords, so that unseen misspellings still count.

Every run of one to ``WINDOW_WORDS`` words is a bag of its character n-grams, word ends
included.  The bag's mean embedding goes through a linear softmax; embeddings and
softmax are trained together, in numpy, on a bounded sample of labelled texts.  A
text is as toxic as its worst run, in training as in scoring, so an insult counts the
same wherever it stands and however long the text is.  Whole texts are always read.

Texts without words, null ones too, get the share of toxic texts in the sample.  A
sample without both classes gives that constant for every text.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fillwise.llm.common import share

SAMPLE_TEXTS = 6000
SAMPLE_CHARS = 12_000_000
WINDOW_WORDS = 3
GRAMS = (3, 4, 5, 6)
BUCKETS = 1 << 18
WIDTH = 8
#: Gradient steps, each on one text; small samples are gone through more often.
STEPS = 60_000
RATE = 0.6
#: Bound of the softmax weights; without it, embeddings and softmax can drive each other up.
SOFT_LIMIT = 10
#: Characters that are hashed at once.
BLOCK_CHARS = 1_000_000


@cache
def _letters() -> np.ndarray:
    """Which code points belong to words."""
    return np.fromiter((chr(i).isalnum() for i in range(0x110000)), bool, 0x110000)


def grams(texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The n-grams of some texts: the bucket of each, its word, and each word's text."""
    lowered = [t.lower() for t in texts]
    codes = np.frombuffer((" " + " ".join(lowered) + " ").encode("utf-32-le", "replace"), np.uint32)
    word = _letters()[codes]
    begins = np.flatnonzero(word & ~np.concatenate([[False], word[:-1]]))
    number = np.zeros(len(codes), int)
    number[begins] = 1
    number = np.cumsum(number) - 1
    ends = np.cumsum([len(t) + 1 for t in lowered])
    text_of = np.searchsorted(ends, begins, "left")
    codes = np.where(word, codes, 0).astype(np.uint64)
    buckets, words = [np.zeros(0, np.int32)], [np.zeros(0, int)]
    rolling, inside = np.zeros(len(codes), np.uint64), np.ones(len(codes), bool)
    for n in range(1, min(max(GRAMS), len(codes)) + 1):
        size = len(codes) - n + 1
        rolling = rolling[:size] * np.uint64(0x100000001B3) + codes[n - 1:]
        if n > 2:  # all but the first and last character must belong to one word
            inside = inside[:size] & word[n - 2:n - 2 + size]
        if n in GRAMS:
            at = np.flatnonzero(inside)
            mixed = (rolling[at] + np.uint64(n)) * np.uint64(0x9E3779B97F4A7C15)
            mixed ^= mixed >> np.uint64(32)
            buckets.append(((mixed * np.uint64(0xD6E8FEB86659FD93)) >> np.uint64(46)).astype(np.int32))
            words.append(number[at + 1])
    return np.concatenate(buckets), np.concatenate(words), text_of


def runs(sums: np.ndarray, counts: np.ndarray, text_of: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """The mean over the n-grams of all runs of one word, of two words and so on, by first
    word; minus infinity where the text ends before the run."""
    for length in range(1, min(WINDOW_WORDS, len(sums)) + 1):
        last = len(sums) - length + 1
        total, number = np.zeros(last), np.zeros(last)
        for i in range(length):
            total += sums[i:i + last]
            number += counts[i:i + last]
        inside = (text_of[:last] == text_of[length - 1:]) & (number > 0)
        yield length, np.where(inside, total / np.maximum(number, 1), -np.inf)


class Model:
    """``weight`` is what a bucket adds to the log odds: its embedding times the softmax."""

    def __init__(self, weight: np.ndarray, bias: float, share: float):
        self.weight, self.bias, self.share = weight, bias, share

    def score(self, texts: list[str]) -> np.ndarray:
        out, begin = np.full(len(texts), self.share), 0
        while begin < len(texts):
            end, chars = begin + 1, len(texts[begin])
            while end < len(texts) and chars + len(texts[end]) < BLOCK_CHARS:
                chars += len(texts[end])
                end += 1
            bucket, word, text_of = grams(texts[begin:end])
            sums, counts = np.bincount(word, self.weight[bucket], len(text_of)), np.bincount(word, minlength=len(text_of))
            worst = np.full(end - begin, -np.inf)
            for length, means in runs(sums, counts, text_of):
                np.maximum.at(worst, text_of[:len(means)], means + self.bias)
            out[begin:end] = np.where(worst > -np.inf, 1 / (1 + np.exp(-np.clip(worst, -50, 50))), self.share)
            begin = end
        return out


def train(texts: list[str], toxic: list[int]) -> Model:
    """Fit embeddings and softmax by stochastic gradient steps on each text's worst run."""
    rng = np.random.default_rng(7)
    share = float(np.mean(toxic)) if toxic else 0.0
    if not 0 < share < 1:
        return Model(np.zeros(BUCKETS, np.float32), -50.0 if share == 0 else 50.0, share)
    embed = rng.uniform(-1 / WIDTH, 1 / WIDTH, (BUCKETS, WIDTH)).astype(np.float32)
    soft = np.zeros((WIDTH, 2), np.float32)
    bias = np.array([0.0, np.log(share / (1 - share))], np.float32)
    bags = []
    for text in texts:
        bucket, word, text_of = grams([text])
        bags.append((bucket[np.argsort(word, kind="stable")], np.bincount(word, minlength=len(text_of)), text_of))
    epochs = -(-STEPS // len(bags))
    steps, done = epochs * len(bags), 0
    for _ in range(epochs):
        for i in rng.permutation(len(bags)):
            if done % 256 == 0:
                weight = embed @ (soft[:, 1] - soft[:, 0])
            done += 1
            bucket, counts, text_of = bags[i]
            if not len(bucket):
                continue
            edges = np.concatenate([[0], np.cumsum(counts)])
            sums = np.diff(np.concatenate([[0], np.cumsum(weight[bucket], dtype=float)])[edges])
            _, first, length = max((means.max(), int(means.argmax()), length) for length, means in runs(sums, counts, text_of))
            ids = bucket[edges[first]:edges[first + length]]
            hidden = embed[ids].mean(axis=0)
            logit = hidden @ soft + bias
            error = np.exp(logit - logit.max())
            error /= error.sum()
            error[toxic[i]] -= 1
            rate = RATE * (1 - done / steps)
            back = soft @ error
            soft = np.clip(soft - rate * np.outer(hidden, error), -SOFT_LIMIT, SOFT_LIMIT)
            bias -= rate * error
            np.subtract.at(embed, ids, rate * back)
    return Model(embed @ (soft[:, 1] - soft[:, 0]), float(bias[1] - bias[0]), share)


def fit(documents: DataFrame, labels: DataFrame, text: str = "text", toxic: str = "toxic", key: str = "doc_id",
        sample_texts: int = SAMPLE_TEXTS, sample_chars: int = SAMPLE_CHARS) -> Model:
    """Train on a sample of the documents that ``labels`` (``key, toxic``) marks with 0 or 1.

    A hash of the key picks it: at most ``sample_texts`` texts, none longer than
    ``sample_chars / sample_texts`` * 10, and the first of them that together have no more
    than ``sample_chars``.  Keys, lengths and hashes alone are joined to the labels; only
    the texts of the sample are fetched.  Repeated rows count once.
    """
    marked = labels.where(F.col(toxic).isin(0, 1)).select(key, F.col(toxic).cast("int").alias("toxic"))
    named = documents.where(F.col(text).isNotNull()).select(key, F.col(text).alias("text"), F.xxhash64(text).alias("digest"))
    chosen = (named.select(key, "digest", F.length("text").alias("chars")).where(F.col("chars") <= 10 * sample_chars // sample_texts)
              .join(marked, key).distinct().orderBy(F.xxhash64(key), "digest", "toxic").limit(sample_texts).toPandas())
    chosen = chosen[chosen["chars"].cumsum() <= sample_chars].drop(columns="chars")
    if chosen.empty:
        return train([], [])
    wanted = documents.sparkSession.createDataFrame(chosen.reset_index(names="at"), f"at long, {key} {documents.schema[key].dataType.simpleString()}, digest long, toxic int")
    rows = named.join(F.broadcast(wanted), [key, "digest"]).dropDuplicates(["at"]).orderBy("at").toPandas()
    return train(rows["text"].tolist(), rows["toxic"].tolist())


def toxicity(text: Column, model: Model) -> Column:
    """The probability that a text is toxic."""
    shared = share(model)

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            yield pd.Series(shared.value.score(batch.fillna("").tolist()))
    return score(text)
