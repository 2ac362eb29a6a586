"""Prepare a document table for language-model training.

``STAGES`` in order: keep texts in a known language, keep one document of each group
of near duplicates, drop documents that hold benchmark passages, mask secrets, and mix
the sources to their target weights.  Every stage takes ``(spark, docs, folder)`` and
its result is written as Parquet and read back for the next one.  All but the last
return the columns of ``documents``; the last returns the blocks of the mixed corpus.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fillwise.llm import decontamination, language, mixing, near_duplicates, secret_scan
from fillwise.llm.common import stage
from fillwise.tables import read_table

#: Bits for a byte from which a text is in none of the known languages: random bytes take 8.
FOREIGN_BITS = 8.0


def keep_known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents in a known language, which becomes their ``lang`` where that is missing."""
    model = language.fit(docs)
    found = docs.withColumn("__found", language.language(F.col("text"), model))
    return (found.where((F.col("__found.lang") != language.UNKNOWN) & (F.col("__found.bits") < FOREIGN_BITS))
            .withColumn("lang", F.coalesce("lang", "__found.lang")).drop("__found"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near duplicates, whether its id is missing or repeated."""
    keyed = docs.withColumn("__row", F.xxhash64("doc_id", "text"))
    groups = near_duplicates.similar_groups(keyed, "__row")
    kept = stage(groups.where(F.col("__row") == F.col("group_id")).select("__row").distinct(), "kept-documents")
    return (keyed.join(kept.hint("merge"), "__row", "left_semi").dropDuplicates(["__row", "doc_id"])
            .select(*docs.columns))


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without any benchmark passage."""
    found = decontamination.find_passages(docs, read_table(spark, folder, "benchmark"))
    return found.where(F.col("n_hit") == 0).select(*docs.columns)


def mask_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, with ``[secret]`` in place of each secret."""
    found, _ = secret_scan.scan_documents(docs, "text")
    masked = found.withColumn("text", secret_scan.mask_secrets(F.col("text"), F.col("spans")))
    return masked.withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Blocks of the mixed corpus: ``shard, source, block, text``."""
    return mixing.Mixture(docs).output()


STAGES = [
    ("language", keep_known_languages),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_passages),
    ("secrets", mask_secrets),
    ("mixing", mix_sources),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to ``documents`` and return the mixed corpus."""
    docs = read_table(spark, folder, "documents")
    for name, step in STAGES:
        docs = stage(step(spark, docs, folder), f"corpus-{name}")
    return docs
