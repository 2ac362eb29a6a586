"""Group near-duplicate documents with ProbMinHash sketches, banding and verification.

A text is a set of shingles of five words, weighted by ``1 + ln(count)``.  Every
shingle sends out a Poisson process of arrivals, each at a random register of the
sketch, with a rate equal to its weight; a register keeps the shingle that arrives
first.  Two texts agree in a register with their probability Jaccard similarity.  A
shingle stops as soon as its next arrival comes later than all registers were taken,
so a text costs little more than one step for each shingle.

Registers are joined in bands.  Texts that share a band are candidates.  In each band
bucket all members are compared with one hub, not with each other: the exact Jaccard
similarity of their shingle sets has to reach ``threshold``.  Links give groups, and the
work follows the size of a bucket, not its square.

Hubs join large groups cheaply but leave pairs untested.  The texts of buckets that still
hold several groups are therefore searched once more, exactly: similar texts of different
groups have to share some of their rarest shingles (see ``rare_shingles``).  Here too each
text first meets one hub, and only what then still belongs to different groups is paired.

Equal texts (by words, ignoring case and punctuation) are one node from the start.
Texts of fewer than five words have one shingle, the whole text; texts without words,
null ones too, are groups of their own.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fillwise.llm.common import stage
from fillwise.llm.components import connected_components

SHINGLE = 5
THRESHOLD = 0.8
BANDS = 24
BAND_REGISTERS = 4
#: Rare shingles that two texts have to share in the exact search.
SHARED_RARE = 3
WORD = re.compile(r"\w+")
#: Ratio of the largest to the smallest shingle set that are searched as one size.
SIZE_STEP = 1.02
GOLDEN = np.uint64(0x9E3779B97F4A7C15)


def _mix(x: np.ndarray) -> np.ndarray:
    """SplitMix64's output function."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def shingles(words: list[str], size: int = SHINGLE) -> np.ndarray:
    """A 64-bit hash of each run of ``size`` words; of all words if there are fewer."""
    each = _mix(np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words)))
    size = min(size, len(each))
    out = np.zeros(len(each) - size + 1 if size else 0, np.uint64)
    for i in range(size):
        out = _mix(out * np.uint64(31) + each[i:i + len(out)] + GOLDEN)
    return out


def sketch(items: np.ndarray, weights: np.ndarray, registers: int) -> np.ndarray:
    """ProbMinHash: for every register the item whose first arrival there is earliest."""
    first = np.full(registers, np.inf)
    holder = np.zeros(registers, np.uint64)
    at, seeds = np.zeros(len(items)), items
    while len(items):
        seeds = seeds + GOLDEN
        draw = _mix(seeds)
        at = at - np.log(((draw >> np.uint64(11)).astype(float) + 0.5) / 2**53) / weights
        register = (_mix(draw) % np.uint64(registers)).astype(np.int64)
        np.minimum.at(first, register, at)
        won = at == first[register]
        holder[register[won]] = items[won]
        running = at < first.max()
        items, weights, at, seeds = items[running], weights[running], at[running], seeds[running]
    return holder


def bands(holder: np.ndarray, number: int) -> np.ndarray:
    """One hash for the registers of each band."""
    out = np.arange(1, number + 1, dtype=np.uint64)
    for column in holder.reshape(number, -1).T:
        out = _mix(out * GOLDEN + column)
    return out.view(np.int64)


def sketch_texts(documents: DataFrame, key: str, text: str, band_count: int, band_registers: int) -> DataFrame:
    """``key, digest, words, bands`` for each document: hashes of its text and of its words,
    and the band hashes; nulls where a text has no words."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for begin in range(0, len(batch), 500):
                out = []
                for own, digest, content in batch.iloc[begin:begin + 500].itertuples(index=False):
                    found = WORD.findall(content.lower())
                    if not found:
                        out.append((own, digest, None, None))
                        continue
                    items, counts = np.unique(shingles(found), return_counts=True)
                    holder = sketch(items, 1 + np.log(counts), band_count * band_registers)
                    out.append((own, digest, xxhash.xxh3_128_hexdigest(" ".join(found)), bands(holder, band_count)))
                yield pd.DataFrame(out, columns=["key", "digest", "words", "bands"]).astype({"key": "Int64"})

    content = F.coalesce(text, F.lit(""))
    return (documents.select(F.col(key).cast("long").alias("key"), F.xxhash64(content).alias("digest"), content.alias("text"))
            .mapInPandas(run, "key long, digest long, words string, bands array<long>"))


def shingle_sets(documents: DataFrame, text: str, wanted: DataFrame) -> DataFrame:
    """``node, shingles, n`` for the texts in ``wanted`` (``node, digest``).

    Only these few are split again; storing the shingles of all texts would take more room
    than the texts.  Copies fall together before texts move.
    """
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for begin in range(0, len(batch), 500):
                some = batch.iloc[begin:begin + 500]
                sets = [np.unique(shingles(WORD.findall(t.lower()))).view(np.int64) for t in some["text"]]
                yield pd.DataFrame({"node": some["node"].to_numpy(), "shingles": sets, "n": [len(s) for s in sets]})

    texts = documents.select(F.xxhash64(F.coalesce(text, F.lit(""))).alias("digest"), F.col(text).alias("text")).groupBy("digest").agg(F.first("text").alias("text"))
    return (texts.join(wanted.hint("merge"), "digest").select("node", "text")
            .mapInPandas(run, "node long, shingles array<long>, n int"))


def similar(pairs: DataFrame, sets: DataFrame, threshold: float) -> DataFrame:
    """Those ``pairs`` (``a, b``) whose shingle sets have a Jaccard similarity of ``threshold``."""
    sides = pairs
    for side in ("a", "b"):
        sides = sides.join(sets.select(F.col("node").alias(side), F.col("shingles").alias(f"of_{side}")), side)
    sizes = F.size("of_a"), F.size("of_b")
    shared = F.size(F.array_intersect("of_a", "of_b"))
    return (sides.where(F.least(*sizes) >= threshold * F.greatest(*sizes))
            .where(shared >= threshold * (sizes[0] + sizes[1] - shared)).select("a", "b"))


def _pair(one: str, other: str) -> list[Column]:
    return [F.greatest(one, other).alias("a"), F.least(one, other).alias("b")]


def rare_shingles(texts: DataFrame, threshold: float) -> DataFrame:
    """``node, group, own, other, least, shingle``: the shingles of ``texts`` by which similar
    texts of different groups must meet.

    Sets of n and m shingles reach the threshold t with t / (1 + t) * (n + m) shared ones.
    With all shingles in one order, the first ``least`` shared ones then come early in both
    sets.  Shingles of a single group come first, as they join nothing, then rare ones.  How
    early depends on both sizes, so each text is sent once to every size it can match.
    """
    each = texts.select("node", "group", F.size("shingles").alias("n"), F.explode("shingles").alias("shingle"))
    common = (each.groupBy("shingle").agg(F.count("*").alias("texts"), F.min("group").alias("low"), F.max("group").alias("high"))
              .where("low < high").select("shingle", "texts"))
    ordered = (each.join(common, "shingle").groupBy("node", "group", "n")
               .agg(F.sort_array(F.collect_list(F.struct("texts", "shingle"))).alias("shared"))
               .where(F.size("shared") >= threshold * F.col("n")))

    def size_class(n: Column) -> Column:
        return F.floor(F.log(n) / math.log(SIZE_STEP) + 1e-9).cast("int")

    n = F.col("n")
    smallest = F.greatest(F.pow(F.lit(SIZE_STEP), F.col("other") - 1e-6), threshold * n)
    needed = F.ceil(threshold / (1 + threshold) * (n + smallest) - 1e-6)
    least = F.least(needed, F.lit(SHARED_RARE)).cast("int")
    early = F.greatest(F.size("shared") - needed + least, F.lit(0)).cast("int")
    return stage(ordered.withColumn("own", size_class(n))
                 .withColumn("other", F.explode(F.sequence(size_class(threshold * n), size_class(n / threshold))))
                 .select("node", "group", "own", "other", least.alias("least"),
                         F.explode(F.slice("shared", 1, early)["shingle"]).alias("shingle")), "rare-shingles")


def possible_pairs(texts: DataFrame, threshold: float) -> DataFrame:
    """The pairs ``a, b`` of different groups in ``texts`` (``node, group, shingles``) that can
    be similar; no similar pair is missing.

    Each pair has a text outside the largest group of the shingle by which they meet, so the
    members of a large group never meet each other.
    """
    rare = rare_shingles(texts, threshold)
    key = [F.least("own", "other").alias("lower"), F.greatest("own", "other").alias("upper"), "shingle"]
    largest = (rare.groupBy(*key, "group").agg(F.count("*").alias("size")).groupBy("lower", "upper", "shingle")
               .agg(F.max_by("group", F.struct("size", "group")).alias("largest"), F.count("*").alias("groups")).where("groups > 1"))
    few = (rare.select("*", *key[:2]).join(largest, ["lower", "upper", "shingle"]).where("group <> largest")
           .select(F.col("node").alias("one"), F.col("group").alias("one_group"), F.col("least").alias("one_least"), "largest",
                   F.col("own").alias("other"), F.col("other").alias("own"), "shingle"))
    return (few.join(rare, ["own", "other", "shingle"]).where("group <> one_group and (group = largest or node < one)")
            .groupBy(*_pair("node", "one")).agg(F.count("*").alias("shared"), F.min(F.least("least", "one_least")).alias("least"))
            .where("shared >= least").select("a", "b"))


def similar_groups(documents: DataFrame, key: str = "doc_id", text: str = "text", threshold: float = THRESHOLD,
                   band_count: int = BANDS, band_registers: int = BAND_REGISTERS) -> DataFrame:
    """``key, group_id`` for every document; a group is named by its smallest key.

    ``key`` has to be an integer.  Rows that share a key and differ in text can come
    with different groups.  Rows without a key are compared like all others; a group
    has no name if none of its rows has a key.
    """
    sketched = stage(sketch_texts(documents, key, text, band_count, band_registers)
                     .withColumn("node", F.monotonically_increasing_id()), "sketches")
    # A distinct text is one node, its first row, whatever keys its rows have.
    nodes = stage(sketched.where(F.col("words").isNotNull()).groupBy("words")
                  .agg(F.min("node").alias("node"), F.min_by("digest", "node").alias("digest"), F.min("key").alias("name")), "distinct-texts")
    # These tables grow with the corpus, so they are merged and not broadcast at any size.
    own = sketched.select("node", "bands").join(nodes.hint("merge"), "node", "left_semi")
    members = own.select("node", F.explode("bands").alias("bucket")).distinct()
    sizes = members.groupBy("bucket").agg(F.count("*").alias("size")).where(F.col("size") > 1)
    crowded = stage(members.join(sizes.hint("merge"), "bucket"), "buckets")
    wanted = crowded.select("node").distinct().hint("merge").join(nodes.select("node", "digest"), "node")
    sets = stage(shingle_sets(documents, text, wanted), "shingle-sets")
    # The hub of a bucket is the text that shares most bands with most others.
    degree = crowded.groupBy("node").agg(F.sum("size").alias("degree"))
    crowded = stage(crowded.join(degree, "node").join(sets.select("node", "n"), "node").select("bucket", "node", "degree", "n"), "ranked-buckets")

    def grouped(table: DataFrame) -> DataFrame:
        if groups is None:
            return table.withColumn("group", F.col("node"))
        return table.join(groups, "node", "left").withColumn("group", F.coalesce("component", "node")).drop("component")

    groups, links, tested = None, None, None

    def compare(pairs: DataFrame) -> None:
        """Test ``pairs`` that were not tested before and merge the groups of similar texts."""
        nonlocal groups, links, tested
        pairs = stage(pairs if tested is None else pairs.join(tested, ["a", "b"], "left_anti"), "candidates")
        found = stage(similar(pairs, sets, threshold), "links")
        tested = pairs if tested is None else tested.unionByName(pairs)
        if not found.isEmpty():
            links = found if links is None else links.unionByName(found)
            groups = connected_components(links)

    hubs = crowded.groupBy("bucket").agg(F.max_by(F.struct(F.col("node").alias("hub"), F.col("n").alias("hub_n")), F.struct("degree", "node")).alias("h"))
    compare(crowded.join(hubs.select("bucket", "h.*"), "bucket").where("node <> hub")
            .where(F.least("n", "hub_n") >= threshold * F.greatest("n", "hub_n")).select(*_pair("node", "hub")).distinct())
    now = grouped(crowded)
    mixed = now.groupBy("bucket").agg(F.min("group").alias("low"), F.max("group").alias("high")).where("low < high").select("bucket")
    left = stage(now.join(mixed, "bucket", "left_semi").select("node", "group").distinct(), "unsettled-texts")
    compare(possible_pairs(left.join(sets, "node"), threshold))

    if groups is not None:
        named = grouped(nodes)
        names = named.groupBy("group").agg(F.min("name").alias("name"))
        nodes = named.select("words", "group").join(names, "group")
    return (sketched.select("key", "words").join(nodes.select("words", "name"), "words", "left")
            .select(F.col("key").alias(key), F.when(F.col("words").isNull(), F.col("key")).otherwise(F.col("name")).alias("group_id")))
