"""Identify languages by prediction by partial matching.

For each language a context tree counts which byte follows the last 0 to ``ORDER``
bytes.  A byte that a context has not seen escapes to the next shorter one, with a
probability that grows with the number of different bytes seen there.  The counts
are frozen after training, so the trees of all languages can be compiled into one
table: context and byte give the next context and the code length in bits, by
language.  The language with the shortest code for the whole text wins.

Texts are lower-cased.  Null texts and texts without a letter are ``und``, with
score 0, and so is every text when there was nothing to learn from.  Ties go to the
language that comes first by code point.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from fillwise.llm.common import share

UNKNOWN = "und"
ORDER = 4
MAX_CONTEXTS = 12_000
#: The sample: so many texts of each language, none longer than so many characters.
SAMPLE_TEXTS = 300
SAMPLE_CHARS = 20_000
#: Texts are read in segments side by side; each starts with the context before it.
SEGMENT = 512
BLOCK_BYTES = 4_000_000
#: The score counts at most so many bytes of evidence; more would always give 0 or 1.
EVIDENCE_BYTES = 64
LETTER = re.compile(r"[^\W\d_]")


def _packed(data: np.ndarray, n: int) -> np.ndarray:
    """All runs of ``n`` bytes as integers that also tell runs of unequal length apart."""
    out = np.ones(max(len(data) - n + 1, 0), np.int64)
    for i in range(n):
        out = (out << 8) | data[i:i + len(out)]
    return out


class Model:
    """``following[context, byte]`` and ``bits[context, byte, language]``, flattened."""

    def __init__(self, samples: dict[str, list[str]]):
        self.languages = sorted(samples)
        if not self.languages:
            return
        data = [np.frombuffer("\n".join([""] + samples[x]).lower().encode("utf-8", "replace"), np.uint8).astype(np.int64)
                for x in self.languages]
        runs = [[np.unique(_packed(d, n), return_counts=True) for n in range(1, ORDER + 2)] for d in data]
        # The most frequent contexts of all languages; one that is kept has all its suffixes kept.
        totals = [self._merge([r[n] for r in runs]) for n in range(ORDER)]
        counts = np.concatenate([c for _, c in totals])
        least = np.sort(counts)[-MAX_CONTEXTS] if len(counts) > MAX_CONTEXTS else 0
        contexts = [np.ones(1, np.int64)] + [k[c > least] for k, c in totals]
        self._compile(contexts, runs)

    @staticmethod
    def _merge(found: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
        keys, at = np.unique(np.concatenate([k for k, _ in found]), return_inverse=True)
        return keys, np.bincount(at, np.concatenate([c for _, c in found]), len(keys)).astype(np.int64)

    def _compile(self, contexts: list[np.ndarray], runs: list) -> None:
        first = np.cumsum([0] + [len(c) for c in contexts])
        following = np.zeros((first[-1], 256), np.int32)
        bits = np.full((first[-1], 256, len(self.languages)), 1 / 256, np.float32)
        for n, keys in enumerate(contexts):
            if not len(keys):
                break
            own = slice(first[n], first[n + 1])
            if n:  # start from the context without its oldest byte
                suffix = (keys & ((1 << 8 * (n - 1)) - 1)) | (1 << 8 * (n - 1))
                shorter = first[n - 1] + np.searchsorted(contexts[n - 1], suffix)
                following[own], bits[own] = following[shorter], bits[shorter]
            if n < ORDER and len(contexts[n + 1]):
                longer = contexts[n + 1]
                at = np.searchsorted(keys, longer >> 8)
                known = (at < len(keys)) & (keys[np.minimum(at, len(keys) - 1)] == longer >> 8)
                following[first[n] + at[known], longer[known] & 255] = first[n + 1] + np.flatnonzero(known)
            for i, language in enumerate(runs):
                run, count = language[n]
                at = np.searchsorted(keys, run >> 8)
                known = (at < len(keys)) & (keys[np.minimum(at, len(keys) - 1)] == run >> 8)
                seen = np.zeros((len(keys), 256), np.float32)
                seen[at[known], run[known] & 255] = count[known]
                total, kinds = seen.sum(1, keepdims=True), (seen > 0).sum(1, keepdims=True)
                escape = np.where(total > 0, kinds / np.maximum(total + kinds, 1), 1)
                bits[own, :, i] = np.where(seen > 0, seen / np.maximum(total + kinds, 1), escape * bits[own, :, i])
        self.following = following.ravel()
        self.bits = -np.log2(bits).reshape(-1, len(self.languages))

    def code_lengths(self, texts: list[bytes]) -> np.ndarray:
        """Bits for each text and language."""
        data = np.frombuffer(b"".join(texts), np.uint8)
        lengths = np.array([len(t) for t in texts])
        begins = np.cumsum(lengths) - lengths
        parts = -(-lengths // SEGMENT)
        text = np.repeat(np.arange(len(texts)), parts)
        start = (np.arange(len(text)) - np.repeat(np.cumsum(parts) - parts, parts)) * SEGMENT
        size = np.minimum(SEGMENT, lengths[text] - start)
        order = np.argsort(-size, kind="stable")  # those still running stay in front
        text, start, size = text[order], start[order], size[order]
        at, state, bits = begins[text] + start, np.zeros(len(text), np.int64), np.zeros((len(text), len(self.languages)))
        for back in range(min(ORDER, len(data)), 0, -1):
            inner = np.flatnonzero(start >= back)
            state[inner] = self.following[state[inner] * 256 + data[at[inner] - back]]
        for i in range(size[0] if len(size) else 0):
            live = np.searchsorted(-size, -i, "left")
            step = state[:live] * 256 + data[at[:live] + i]
            bits[:live] += self.bits[step]
            state[:live] = self.following[step]
        out = np.zeros((len(texts), len(self.languages)))
        for i in range(len(self.languages)):
            out[:, i] = np.bincount(text, bits[:, i], len(texts))
        return out

    def identify(self, texts: list[str | None]) -> pd.DataFrame:
        """``lang, score, bits``: the language, its posterior and the bits for a byte."""
        out = pd.DataFrame({"lang": UNKNOWN, "score": 0.0, "bits": 0.0}, index=range(len(texts)))
        good = [i for i, t in enumerate(texts) if t and LETTER.search(t)] if self.languages else []
        while good:
            block, held = [], 0
            while good and (not block or held + len(texts[good[-1]]) < BLOCK_BYTES):
                held += len(texts[good[-1]])
                block.append(good.pop())
            raw = [texts[i].lower().encode("utf-8", "replace") for i in block]
            per_byte = self.code_lengths(raw) / np.array([[len(t)] for t in raw])
            best = per_byte.argmin(1)
            shortest = per_byte.min(1)
            evidence = np.minimum([len(t) for t in raw], EVIDENCE_BYTES)
            score = 1 / np.exp2((shortest[:, None] - per_byte) * evidence[:, None]).sum(1)
            out.loc[block] = pd.DataFrame({"lang": np.array(self.languages, object)[best], "score": score, "bits": shortest}, index=block)
        return out


def fit(labelled: DataFrame, text: str = "text", lang: str = "lang", key: str = "doc_id",
        sample_texts: int = SAMPLE_TEXTS, sample_chars: int = SAMPLE_CHARS) -> Model:
    """Learn from at most ``sample_texts`` texts of each language, which a hash of the key picks."""
    order = Window.partitionBy(lang).orderBy("order", "text")
    rows = (labelled.where(F.col(lang).isNotNull() & F.length(text).between(1, sample_chars))
            .select(F.col(lang).alias("lang"), F.col(text).alias("text"), F.xxhash64(key).alias("order"))
            .withColumn("nr", F.row_number().over(order)).where(F.col("nr") <= sample_texts).orderBy("lang", "nr"))
    samples: dict[str, list[str]] = {}
    for row in rows.select("lang", "text").toLocalIterator():
        samples.setdefault(row[0], []).append(row[1])
    return Model(samples)


def language(text: Column, model: Model) -> Column:
    """``struct<lang,score,bits>`` for each text."""
    shared = share(model)

    @F.pandas_udf("lang string, score double, bits double")
    def identify(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield shared.value.identify([t if isinstance(t, str) else None for t in batch])
    return identify(text)
