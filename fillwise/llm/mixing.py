"""Mix sources to target weights, as blocks of equal length.

The words of each source are packed into blocks of ``block_words``.  Every output
shard draws from a multinomial how many of its slots each source gets.  A source
numbers its slots across the shards, and a pseudorandom permutation of its block
numbers says which block a slot holds, so every block is used once before any is
used again.  Slots beyond a source's target are dropped and missing ones are added
in a last shard; what a source gives is thus its target to within a block.

Blocks are packed within *lanes* of about a million words of one source, so that no
source needs one running sum over all of its documents.  A hash deals documents into
slices, and a lane takes as many slices of its source as it needs.  All choices follow
from hashes and seeds: reruns agree.

Blocks keep the text between words, line breaks included.  ``DOCUMENT_END`` follows the
last word of each document.

Null texts hold no words and take no part in blocks; a null source is a source of
its own.  Repeated rows are separate documents.  The list of sources, with a few
numbers each, is held on the driver, as the weights of a mixture are.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from fillwise.llm.common import stage

WEIGHTS = (5.0, 2.0, 1.0)
MAX_REPEATS = 3
BLOCK_WORDS = 128
SHARD_BLOCKS = 4096
SLICE_DOCUMENTS = 2000
LANE_WORDS = 1_000_000
#: Shards whose draws are added up at once.
SHARD_GROUP = 4096
#: Lists of sources up to this length are sent to every executor; longer ones are joined.
BROADCAST_SOURCES = 100_000
DOCUMENT_END = "<|endoftext|>"
WHITE = r"[\x20\x09-\x0D]"
SEED = 20240229


def words(text: Column) -> Column:
    """The runs of characters other than ASCII white space; none for null."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), f"{WHITE}+"), "")


def spaced_words(text: Column) -> Column:
    """The words of ``words``, each with the white space behind it."""
    return F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(r"[^\x20\x09-\x0D]+" + f"{WHITE}*"), 0)


def share_out(sizes: list[int], weights: list[float], most: float) -> list[float]:
    """Split the sum of ``sizes`` by weight, none above ``most`` times its own size.

    What a source cannot take is shared again among the others by weight.
    """
    targets, rest = [0.0] * len(sizes), float(sum(sizes))
    free = sorted((i for i in range(len(sizes)) if sizes[i]), key=lambda i: most * sizes[i] / weights[i])
    weight = sum(weights[i] for i in free)
    for i in free:
        targets[i] = min(rest * weights[i] / weight, float(most * sizes[i]))
        rest -= targets[i]
        weight = max(weight - weights[i], 1e-300)
    return targets


def permuted(index: np.ndarray, size: np.ndarray, key: np.ndarray) -> np.ndarray:
    """Where a keyed permutation of ``range(size)`` sends each index.

    A Feistel network permutes the next power of four; indexes that leave the
    range are sent on until they are back in it.
    """
    bits = np.maximum(1, np.ceil(np.log2(np.maximum(size, 2)) / 2)).astype(np.uint64)
    mask = (np.uint64(1) << bits) - np.uint64(1)
    out = index.astype(np.uint64)
    todo = np.arange(len(out))
    while len(todo):
        left, right = out[todo] >> bits[todo], out[todo] & mask[todo]
        for turn in range(4):
            mixed = (right + key[todo].astype(np.uint64) + np.uint64(turn + 1)) * np.uint64(0x9E3779B97F4A7C15)
            mixed = (mixed ^ (mixed >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
            left, right = right, left ^ ((mixed >> np.uint64(32)) & mask[todo])
        out[todo] = (left << bits[todo]) | right
        todo = todo[out[todo] >= size[todo]]
    return out.astype(np.int64)


class Mixture:
    """A mix of ``documents``: its sources, their blocks and the slots they fill.

    ``sources`` has ``source_no, source, source_size, target, blocks, slots``.
    """

    def __init__(self, documents: DataFrame, source: str = "source", text: str = "text", key: str = "doc_id",
                 weights: tuple[float, ...] = WEIGHTS, max_repeats: int = MAX_REPEATS,
                 block_words: int = BLOCK_WORDS, shard_blocks: int = SHARD_BLOCKS):
        """Sources in code point order (null last) get ``weights`` in turn."""
        self.spark, self.text = documents.sparkSession, text
        self.block_words, self.shard_blocks = block_words, shard_blocks
        slices = math.ceil(documents.count() / SLICE_DOCUMENTS) or 1
        sized = (documents.withColumn("__size", F.size(words(F.col(text))).cast("long"))
                 .withColumn("__order", F.xxhash64(F.col(key), F.col(text)))
                 .withColumn("__slice", F.pmod("__order", F.lit(slices))))
        earlier = Window.partitionBy("source").rowsBetween(Window.unboundedPreceding, -1)
        dealt = stage(sized.groupBy(F.col(source).alias("source"), F.col("__slice").alias("slice")).agg(F.sum("__size").alias("words"))
                      .withColumn("lane", F.floor(F.coalesce(F.sum("words").over(earlier.orderBy("slice")), F.lit(0)) / LANE_WORDS)), "mixture-slices")
        lanes = stage(dealt.groupBy("source", "lane").agg(F.sum("words").alias("words"), F.ceil(F.sum("words") / block_words).alias("blocks"))
                      .withColumn("base", F.coalesce(F.sum("blocks").over(earlier.orderBy("lane")), F.lit(0))), "mixture-lanes")
        found = lanes.groupBy("source").agg(F.sum("words"), F.sum("blocks")).orderBy(F.col("source").asc_nulls_last()).collect()
        sizes = [r[1] for r in found]
        targets = share_out(sizes, [weights[i % len(weights)] for i in range(len(found))], max_repeats)
        rows = [(i, r[0], r[1], t, r[2], min(max_repeats * r[2], round(t / r[1] * r[2])) if r[1] else 0)
                for i, (r, t) in enumerate(zip(found, targets))]
        self._rows = rows
        self.sources = self.spark.createDataFrame(
            rows, "source_no int, source string, source_size long, target double, blocks long, slots long")
        if len(rows) <= BROADCAST_SOURCES:
            self.sources = F.broadcast(self.sources)

        def named(table: DataFrame, *columns: Column) -> tuple[DataFrame, Column]:
            other = table.select(F.col("source").alias("__source"), *columns)
            return other, F.col("source").eqNullSafe(F.col("__source"))

        bases, same = named(lanes, F.col("lane").alias("__lane"), F.col("base").alias("__base"))
        numbers, same_source = named(self.sources, F.col("source_no").alias("__source_no"))
        places = (dealt.join(bases, same & (F.col("lane") == F.col("__lane"))).drop("__source").join(numbers, same_source)
                  .select("__source", F.col("slice").alias("__of_slice"), "__lane", "__base", "__source_no"))
        self._sized = sized.join(places, F.col(source).eqNullSafe(F.col("__source")) & (F.col("__slice") == F.col("__of_slice")))

    def slots(self) -> DataFrame:
        """``shard, source_no, block`` for every slot of the mix."""
        wanted = [r[5] for r in self._rows]
        total, size = sum(wanted), self.shard_blocks
        shares = np.array(wanted, dtype=float) / max(total, 1)

        def draw(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for batch in batches:
                for shard in batch["id"]:
                    counts = np.random.default_rng([SEED, shard]).multinomial(min(size, total - shard * size), shares)
                    yield pd.DataFrame({"shard": shard, "source_no": np.arange(len(counts)), "drawn": counts})

        shards = math.ceil(total / size)
        drawn = self.spark.range(shards).mapInPandas(draw, "shard long, source_no int, drawn long")
        # The last shard is open-ended: it gets what the draws have left of each source.
        last = self.sources.select(F.lit(shards).cast("long").alias("shard"), "source_no", F.col("slots").alias("drawn"))
        # Running sums in two steps, so that no task orders all shards of a source.
        drawn = drawn.unionByName(last).withColumn("group", F.floor(F.col("shard") / SHARD_GROUP))
        before = Window.partitionBy("source_no").orderBy("group").rowsBetween(Window.unboundedPreceding, -1)
        groups = (drawn.groupBy("source_no", "group").agg(F.sum("drawn").alias("in_group"))
                  .select("source_no", "group", F.coalesce(F.sum("in_group").over(before), F.lit(0)).alias("earlier")))
        within = Window.partitionBy("source_no", "group").orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
        runs = (drawn.join(groups, ["source_no", "group"])
                .withColumn("first", F.col("earlier") + F.coalesce(F.sum("drawn").over(within), F.lit(0)))
                .join(self.sources.select("source_no", "blocks", "slots"), "source_no")
                .withColumn("end", F.least(F.col("first") + F.col("drawn"), F.col("slots")))
                .where(F.col("first") < F.col("end")))

        @F.pandas_udf("long")
        def block(slot: pd.Series, blocks: pd.Series, source_no: pd.Series) -> pd.Series:
            return pd.Series(permuted((slot % blocks).to_numpy(), blocks.to_numpy(), source_no.to_numpy()))

        return (runs.select("shard", "source_no", "blocks", F.explode(F.sequence("first", F.col("end") - 1)).alias("slot"))
                .select("shard", "source_no", block("slot", "blocks", "source_no").alias("block")))

    def placed(self, with_text: bool = True) -> DataFrame:
        """The documents with ``__source_no`` and ``__pieces``: which of their words
        stand in which block, as ``array<struct<block,at,words[,text]>>``."""
        lane = Window.partitionBy("__source_no", "__lane").orderBy("__order", "__size")
        first = F.coalesce(F.sum("__size").over(lane.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
        wide = F.lit(self.block_words).cast("long")

        def piece(block: Column) -> Column:
            start = F.greatest(block * wide, F.col("__first"))
            end = F.least((block + 1) * wide, F.col("__first") + F.col("__size"))
            fields = [(F.col("__base") + block).alias("block"), start.alias("at"), (end - start).alias("words")]
            if with_text:
                at = (start - F.col("__first") + 1).cast("int")
                closing = F.when(end == F.col("__first") + F.col("__size"), DOCUMENT_END).otherwise("")
                fields.append(F.concat(F.array_join(F.slice("__words", at, (end - start).cast("int")), ""), closing).alias("text"))
            return F.struct(*fields)

        kept = self._sized.withColumn("__first", first).withColumn("__nr", F.row_number().over(lane))
        if with_text:
            kept = kept.withColumn("__words", spaced_words(F.col(self.text)))
        touched = F.sequence(F.floor(F.col("__first") / wide), F.floor((F.col("__first") + F.col("__size") - 1) / wide))
        # Naming the words twice keeps the optimizer from splitting the text anew for each piece.
        filled = F.size("__words") > 0 if with_text else F.col("__size") > 0
        return kept.withColumn("__pieces", F.when(filled, F.transform(touched, piece)))

    def blocks(self) -> DataFrame:
        """``source_no, block, text``: the packed text of every block."""
        # An outer explode: for an inner one the optimizer adds a filter that builds all pieces twice.
        pieces = (self.placed().select(F.col("__source_no").alias("source_no"), "__lane", F.explode_outer("__pieces").alias("piece"))
                  .where(F.col("piece").isNotNull()))
        parts = F.array_sort(F.collect_list(F.struct("piece.at", "piece.text")))
        # Blocks lie within a lane: grouping by it as well keeps the texts where the lanes have put them.
        return (pieces.groupBy("source_no", "__lane", F.col("piece.block").alias("block"))
                .agg(F.array_join(F.transform(parts, lambda p: p["text"]), "").alias("text")).drop("__lane"))

    def output(self) -> DataFrame:
        """The mixed corpus: ``shard, source, block, text``, a row for each slot."""
        return (self.slots().join(self.blocks(), ["source_no", "block"])
                .join(self.sources.select("source_no", "source"), "source_no")
                .select("shard", "source", "block", "text"))

    def usage(self, *columns: str) -> DataFrame:
        """For each document its ``columns``, ``size``, ``source_size``, ``target`` and
        ``taken``: how many of its words the mix holds, repeats counted."""
        repeats = self.slots().groupBy("source_no", "block").agg(F.count("*").alias("repeats"))
        placed = self.placed(with_text=False).select(
            *columns, F.col("__size").alias("size"), F.col("__source_no").alias("source_no"), "__lane", "__nr",
            F.explode_outer("__pieces").alias("piece"))
        joined = placed.withColumn("block", F.col("piece.block")).join(repeats, ["source_no", "block"], "left")
        taken = F.coalesce(F.sum(F.col("piece.words") * F.col("repeats")), F.lit(0)).alias("taken")
        return (joined.groupBy(*columns, "size", "source_no", "__lane", "__nr").agg(taken)
                .join(self.sources.select("source_no", "source_size", "target"), "source_no")
                .select(*columns, "size", "source_size", "target", "taken"))
