"""Find benchmark passages in documents with a prefix-filtered join of shingles.

A benchmark item is cut into windows of ``WINDOW`` consecutive words (a shorter item
is one window).  A window can only occur where all of its ``SHINGLE``-word shingles
occur, so it is enough to look where its rarest one does: documents give the
positions of benchmark shingles, these are counted, and each window joins them on
its rarest shingle only.  The shingle's offset says where the window would begin;
positions that leave no room for it are dropped, and for the rest every shingle of the
window has to stand at its own offset.  64-bit hashes stand for shingles.

Words are the runs of ASCII letters and digits and of non-ASCII characters, with A-Z
in lower case.  Null and empty texts have no words.  Equal texts are examined once.
An item without an id marks words but is not listed.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fillwise.llm.common import stage, text_key

WINDOW = 10
SHINGLE = 5


def words(text: Column) -> Column:
    lower = F.translate(F.coalesce(text, F.lit("")), string.ascii_uppercase, string.ascii_lowercase)
    return F.array_remove(F.split(lower, r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"), "")


def runs(items: Column, length: Column, form) -> Column:
    """``form(at, run)`` for every run of ``length`` array items; none if there are fewer."""
    starts = F.sequence(F.lit(1), F.greatest(F.size(items) - length + 1, F.lit(1)))
    return F.when(F.size(items) >= length, F.transform(starts, lambda i: form(i - 1, F.slice(items, i, length))))


def benchmark_windows(benchmark: DataFrame, text: str, item_id: str, window: int) -> DataFrame:
    """Distinct windows (``window``, an array of words) with the items that hold them."""
    items = benchmark.select(F.col(item_id).cast("string").alias("item"), words(F.col(text)).alias("words"))
    wide = F.least(F.size("words"), F.lit(window))
    return (items.where(F.size("words") > 0).select("item", F.explode(runs(F.col("words"), wide, lambda _, w: w)).alias("window"))
            .groupBy("window").agg(F.collect_set("item").alias("items")))


def find_passages(documents: DataFrame, benchmark: DataFrame, text: str = "text", item_text: str = "text",
                  item_id: str = "item_id", window: int = WINDOW, shingle: int = SHINGLE) -> DataFrame:
    """``documents`` with ``n_words``, ``n_hit`` (words inside occurring windows) and
    ``hit_items`` (ids of items with occurring windows, sorted as strings)."""
    windows = stage(benchmark_windows(benchmark, item_text, item_id, window)
                    .withColumn("window_id", F.monotonically_increasing_id()), "windows")
    wide = F.least(F.size("window"), F.lit(shingle))
    shingles = stage(windows.select("window_id", F.size("window").alias("length"), wide.alias("wide"), F.explode(
        runs(F.col("window"), wide, lambda at, run: F.struct(at.alias("offset"), F.xxhash64(run).alias("shingle")))).alias("s"))
        .select("window_id", "length", "wide", "s.*"), "window-shingles")

    # Where documents hold any benchmark shingle; only items of few words make shorter shingles.
    position = "array<struct<at:int,shingle:bigint>>"
    texts = documents.select(text_key(F.col(text)).alias("key"), words(F.col(text)).alias("words"))
    every = F.concat(F.array().cast(position), *[
        F.coalesce(runs(F.col("words"), F.lit(r["wide"]), lambda at, run: F.struct(at.alias("at"), F.xxhash64(run).alias("shingle"))),
                   F.array().cast(position)) for r in shingles.select("wide").distinct().collect()])
    # An outer explode: for an inner one the optimizer adds a filter that builds all shingles twice.
    found = (texts.select("key", F.size("words").alias("n_words"), F.explode_outer(every).alias("s"))
             .select("key", "n_words", "s.at", "s.shingle"))
    found = stage(found.join(stage(shingles.select("shingle").distinct(), "shingles"), "shingle", "left_semi").distinct(),
                  "shingle-positions")

    counts = found.groupBy("shingle").agg(F.count("*").alias("n"))
    rarity = F.struct(F.coalesce("n", F.lit(0)).alias("n"), "shingle", "offset")
    prefix = (shingles.join(counts, "shingle", "left").groupBy("window_id", "length")
              .agg(F.min(rarity).alias("rarest"), F.count("*").alias("parts"))
              .where(F.col("rarest.n") > 0).select("window_id", "length", "parts", "rarest.shingle", "rarest.offset"))
    begin = F.col("at") - F.col("offset")
    possible = (found.join(prefix, "shingle").where((begin >= 0) & (begin + F.col("length") <= F.col("n_words")))
                .select("key", begin.alias("begin"), "window_id", "length", "parts"))

    # A window occurs where each of its shingles stands at its own offset.
    aligned = (possible.join(shingles.select("window_id", "offset", "shingle"), "window_id")
               .withColumn("at", F.col("begin") + F.col("offset"))
               .join(found.select("key", "at", "shingle"), ["key", "at", "shingle"])
               .groupBy("key", "begin", "window_id", "length", "parts").agg(F.count("*").alias("n")).where("n = parts"))
    real = (aligned.join(windows.select("window_id", "items"), "window_id").groupBy("key")
            .agg(F.sort_array(F.collect_set(F.struct("begin", "length"))).alias("ranges"), F.collect_set("items").alias("items")))

    def cover(state, r):
        end = r["begin"] + r["length"]
        return F.struct((state["n"] + F.greatest(end - F.greatest(state["end"], r["begin"]), F.lit(0))).alias("n"),
                        F.greatest(state["end"], end).alias("end"))

    hits = real.select(F.col("key").alias("__key"), F.array_sort(F.array_distinct(F.flatten("items"))).alias("__items"), F.aggregate(
        "ranges", F.struct(F.lit(0).alias("n"), F.lit(0).alias("end")), cover, lambda s: s["n"]).alias("__hit"))
    # Hits grow with the corpus, so they are merged and not broadcast at any size.
    return (documents.withColumn("n_words", F.size(words(F.col(text))).cast("long")).withColumn("__key", text_key(F.col(text)))
            .join(stage(hits, "passages").hint("merge"), "__key", "left")
            .withColumn("n_hit", F.coalesce("__hit", F.lit(0)).cast("long"))
            .withColumn("hit_items", F.coalesce("__items", F.array().cast("array<string>")))
            .drop("__key", "__hit", "__items"))
