"""Group the spelling variants of a corpus around their most common form.

Words are near if one inserted, deleted or replaced character makes them equal.  Every
word's possible deletions and replacements are hashed by arithmetic on the word's own
hash, without writing them out, and looked up in Bloom filters that every executor holds:
one for each word length, of 64-bit blocks.  Only the hits are written out and joined
with the vocabulary, which removes the filters' false positives.  Insertions are the
deletions of the longer word, and of two replacements one is enough.

All filters together take at most ``FILTER_BYTES``.  A vocabulary too large for this has
more false positives to join and the same result.

Words are runs of the letters ``LETTERS``, with A-Z in lower case.  Null and empty texts
hold none.  Repeated rows count as often as they occur.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fillwise.llm.common import share, stage

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: a-z and the letters (with the two signs between them) of the Latin-1 range.
LETTERS = np.array([*range(0x61, 0x7B), *range(0xC0, 0x100)], np.uint64)
RUN = r"[a-zÀ-ÿ]+"
MIN_LENGTH = 5
MIN_COUNT = 3
#: A word's most common near word is its form if it is so many times as common.
FORM_RATIO = 2
FILTER_BYTES = 64 << 20
BITS_FOR_WORD = 16
#: Characters whose edits are hashed at once.
BATCH_CHARS = 200_000
BASE = 0x9E3779B97F4A7C15
INVERSE = pow(BASE, -1, 1 << 64)


def words(text: Column) -> Column:
    """The words of a text in order."""
    return F.regexp_extract_all(F.translate(text, UPPER, LOWER), F.lit(RUN), 0)


def vocabulary(documents: DataFrame, text: str = "text", min_length: int = MIN_LENGTH, min_count: int = MIN_COUNT) -> DataFrame:
    """``word, n`` for the words long and common enough."""
    return (documents.select(F.explode(words(F.col(text))).alias("word")).where(F.length("word") >= min_length)
            .groupBy("word").agg(F.count("*").alias("n")).where(F.col("n") >= min_count))


def _powers(base: int, n: int) -> np.ndarray:
    """``base`` to the powers of 0 to ``n``, modulo 2**64."""
    factors = np.full(n + 1, base, np.uint64)
    factors[0] = 1
    return np.cumprod(factors, dtype=np.uint64)


class Words:
    """Some words as one array of characters, and their polynomial hashes."""

    def __init__(self, spelled: list[str]):
        self.size = np.array([len(w) for w in spelled], np.int64)
        self.chars = np.frombuffer("".join(spelled).encode("utf-32-le"), np.uint32).astype(np.uint64)
        self.of = np.repeat(np.arange(len(spelled)), self.size)
        self.start = np.cumsum(self.size) - self.size
        self.at = np.arange(len(self.chars)) - self.start[self.of]
        self.power = _powers(BASE, int(self.size.max(initial=0)))[self.at]
        self.before = np.zeros(len(self.chars) + 1, np.uint64)
        np.cumsum(self.chars * self.power, dtype=np.uint64, out=self.before[1:])
        self.hash = self.before[self.start + self.size] - self.before[self.start]

    def edits(self) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, str]]:
        """Deletions, then replacements by each later letter: the characters that go, the hashes
        and lengths of the new words, and what stands in place of the characters."""
        i = np.flatnonzero((self.at == 0) | (self.chars != np.roll(self.chars, 1)))  # one deletion for a run of equal letters
        word = self.of[i]
        left = self.before[i] - self.before[self.start[word]]
        right = self.before[self.start[word] + self.size[word]] - self.before[i + 1]
        yield i, left + right * np.uint64(INVERSE), self.size[word] - 1, ""
        for letter in LETTERS:
            i = np.flatnonzero(self.chars < letter)
            yield i, self.hash[self.of[i]] + (letter - self.chars[i]) * self.power[i], self.size[self.of[i]], chr(letter)


def _place(hashes: np.ndarray, blocks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The block of each hash, out of ``blocks``, and the five bits it sets there."""
    mixed = (hashes ^ (hashes >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    mixed ^= mixed >> np.uint64(32)
    bits = np.zeros(len(hashes), np.uint64)
    for i in range(5):
        bits |= np.uint64(1) << ((mixed >> np.uint64(6 * i)) & np.uint64(63))
    return (((mixed >> np.uint64(32)) * blocks) >> np.uint64(32)).astype(np.int64), bits


class Filters:
    """Bloom filters for the words of each length, laid end to end."""

    def __init__(self, lengths: np.ndarray, counts: np.ndarray):
        self.lengths = lengths
        wanted = counts * BITS_FOR_WORD / 64
        self.blocks = np.maximum(wanted * min(1.0, FILTER_BYTES / 8 / max(wanted.sum(), 1)), 1).astype(np.uint64)
        self.first = np.cumsum(self.blocks).astype(np.int64) - self.blocks.astype(np.int64)
        self.bits = np.zeros(int(self.blocks.sum()), np.uint64)

    def find(self, hashes: np.ndarray, length: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Whether there are words of this length, the block in ``bits``, and the bits to be set."""
        shard = np.minimum(np.searchsorted(self.lengths, length), len(self.lengths) - 1)
        block, bits = _place(hashes, self.blocks[shard])
        return self.lengths[shard] == length, self.first[shard] + block, bits

    def holds(self, hashes: np.ndarray, length: np.ndarray) -> np.ndarray:
        known, block, bits = self.find(hashes, length)
        return known & ((self.bits[block] & bits) == bits)


def fit_filters(vocabulary: DataFrame) -> Filters:
    """Filters for all words; executors merge the bits, so the driver gets each block once."""
    sizes = vocabulary.groupBy(F.length("word").alias("length")).agg(F.count("*").alias("words")).orderBy("length").toPandas()
    filters = Filters(sizes["length"].to_numpy(np.int64), sizes["words"].to_numpy(np.float64))
    if sizes.empty:
        return filters
    shared = share(filters)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = Words(batch["word"].tolist())
            _, block, bits = shared.value.find(found.hash, found.size)
            yield pd.DataFrame({"block": block, "bits": bits.view(np.int64)})

    merged = vocabulary.select("word").mapInPandas(run, "block long, bits long").groupBy("block").agg(F.bit_or("bits").alias("bits"))
    rows = merged.toPandas()
    filters.bits[rows["block"].to_numpy()] = rows["bits"].to_numpy(np.int64).view(np.uint64)
    return filters


def near_words(vocabulary: DataFrame) -> DataFrame:
    """``word, near, n`` for all near words of each word, ``n`` being how common the near one is."""
    shared = share(fit_filters(vocabulary))

    def probe(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for _, some in batch.groupby(batch["word"].str.len().cumsum() // BATCH_CHARS):
                spelled, n = some["word"].tolist(), some["n"].to_numpy()
                found = Words(spelled)
                for at, hashes, length, letter in found.edits():
                    at = at[shared.value.holds(hashes, length)]
                    word = found.of[at]
                    near = [spelled[w][:i] + letter + spelled[w][i + 1:] for w, i in zip(word, found.at[at])]
                    yield pd.DataFrame({"word": some["word"].to_numpy()[word], "n": n[word], "near": pd.Series(near, dtype=object)})

    hits = vocabulary.mapInPandas(probe, "word string, n long, near string")
    pairs = hits.join(vocabulary.select(F.col("word").alias("near"), F.col("n").alias("near_n")), "near")
    both = F.array(F.struct("word", "near", F.col("near_n").alias("n")),
                   F.struct(F.col("near").alias("word"), F.col("word").alias("near"), "n"))
    return pairs.select(F.explode(both).alias("pair")).select("pair.*")


def variants(documents: DataFrame, text: str = "text") -> DataFrame:
    """``word, n, n_near, form, form_n, root`` for every word of the vocabulary.

    ``form`` is the most common near word, the first in code point order on ties, if it is
    ``FORM_RATIO`` times as common.  ``root`` follows forms to the last.  As counts double on
    the way, a few rounds that each double the distance reach it.
    """
    known = stage(vocabulary(documents, text), "vocabulary")
    best = (near_words(known).groupBy("word")
            .agg(F.count("*").alias("n_near"), F.min(F.struct((-F.col("n")).alias("down"), "near")).alias("best")))
    is_form = -F.col("best.down") >= FORM_RATIO * F.col("n")
    found = stage(known.join(best, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(is_form, F.col("best.near")).alias("form"), F.when(is_form, -F.col("best.down")).alias("form_n")), "forms")
    steps = found.where("form is not null").select("word", F.col("form").alias("root"))
    while True:
        onward = steps.select(F.col("word").alias("root"), F.col("root").alias("further"))
        steps = stage(steps.join(onward, "root", "left").select("word", F.coalesce("further", "root").alias("root"),
                                                                F.col("further").isNotNull().alias("moved")), "roots")
        if steps.where("moved").isEmpty():
            break
        steps = steps.drop("moved")
    return found.join(steps.select("word", "root"), "word", "left").withColumn("root", F.coalesce("root", "word"))
