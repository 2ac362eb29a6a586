"""The corpus operators applied to the stored tables of one folder.

Every function takes ``(spark, folder)`` and returns one row per document, page,
query hit or conversation: identifiers, counts and digests of what the operator found.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fillwise.llm import (
    chat, decontamination, fill_middle, language, language_model, main_text, mixing, near_duplicates, nearest, personal_data,
    secret_scan, spelling, toxicity,
)
from fillwise.llm.common import span_digest
from fillwise.tables import read_table


def _span_columns(spans: Column, kinds: tuple[str, ...]) -> list[Column]:
    """A count for each base kind, the digest of the base spans, and all spans."""
    def of(*names: str) -> Column:
        return F.filter(spans, lambda s: s["kind"].isin(*names))

    base = of(*kinds)
    return [*[F.size(of(k)).cast("long").alias(f"n_{k}") for k in kinds], F.sha2(span_digest(base), 256).alias("base_sha256"), span_digest(spans).alias("spans")]


def _fold(parts: int) -> Column:
    """A document's part in held-out tests."""
    return F.crc32(F.col("doc_id").cast("string")) % parts


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in every document: counts and places of each kind."""
    found = read_table(spark, folder, "documents").select("doc_id", personal_data.personal_data(F.col("text")).alias("found"))
    return found.select("doc_id", *_span_columns(F.col("found"), personal_data.BASE_KINDS))


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in every document: counts and places of each kind."""
    found, _ = secret_scan.scan_documents(read_table(spark, folder, "documents").select("doc_id", "text"), "text")
    return found.select("doc_id", *_span_columns(F.col("spans"), secret_scan.BASE_KINDS))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Learns from three quarters of the documents; the others show how well it does."""
    documents = read_table(spark, folder, "documents")
    model = language.fit(documents.where(_fold(4) != 2))
    held_out = F.coalesce(_fold(4) == 2, F.lit(False)).alias("held_out")
    return (documents.select("doc_id", held_out, language.language(F.col("text"), model).alias("found"))
            .select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score", "found.bits"))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Learns from four fifths of the labelled documents; the others show how well it does."""
    documents = read_table(spark, folder, "documents")
    labels = read_table(spark, folder, "labels").where(_fold(5) != 0).select("doc_id", "toxic")
    model = toxicity.fit(documents, labels)
    held_out = F.coalesce(_fold(5) == 0, F.lit(False)).alias("held_out")
    return (documents.select("doc_id", held_out, toxicity.toxicity(F.col("text"), model).alias("score"))
            .withColumn("predicted", (F.col("score") >= 0.5).cast("int")))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every stored web page."""
    pages = main_text.main_text(read_table(spark, folder, "pages").select("page_id", "url", "html"))
    return pages.select("page_id", "url", F.col("main_text").alias("text"), F.length("main_text").cast("long").alias("n_chars"))


def benchmark_passages(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document stands in a benchmark, and in which items."""
    found = decontamination.find_passages(read_table(spark, folder, "documents").select("doc_id", "text"),
                                          read_table(spark, folder, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("hit_items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("hit_items", ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest other vectors of every 20th one, by components in steps of 1/64."""
    vectors = read_table(spark, folder, "embeddings").select("vec_id", F.transform(
        "embedding", lambda x: F.floor(F.when(~F.isnan(x) & (F.abs(x) != float("inf")), x.cast("double")) * 64)).alias("embedding"))
    return nearest.top_k(vectors, F.col("vec_id") % 20 == 0)


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near duplicates of every document."""
    return near_duplicates.similar_groups(read_table(spark, folder, "documents"))


def mixture_usage(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document the mixed corpus takes."""
    return mixing.Mixture(read_table(spark, folder, "documents")).usage("doc_id")


def text_probabilities(spark: SparkSession, folder: str) -> DataFrame:
    """Learns from nine tenths of the documents and scores all of them."""
    documents = read_table(spark, folder, "documents").select(
        "doc_id", "text", F.coalesce(_fold(10) == 0, F.lit(False)).alias("held_out"))
    return language_model.score_texts(documents, ~F.col("held_out"), ["doc_id", "held_out"])


def word_variants(documents: DataFrame) -> DataFrame:
    """Every word of ``documents`` with the more common spelling it stands for."""
    return spelling.variants(documents).select("word", "form", "root", "n", "n_near", "form_n")


def filled_middles(spark: SparkSession, folder: str) -> DataFrame:
    """Fill-in-middle forms of all documents, and what is restored from them."""
    seed = F.concat(F.lit("1:"), F.col("doc_id").cast("string"))
    found = read_table(spark, folder, "documents").select("doc_id", fill_middle.fill_middle(F.col("text"), seed).alias("f"))
    return found.select("doc_id", F.col("f.chars").alias("n"), "f.form", "f.prefix_chars", "f.middle_chars",
                        F.sha2("f.output", 256).alias("output_sha256"),
                        F.sha2(fill_middle.restore(F.col("f.output"), F.col("f.form")), 256).alias("restored_sha256"))


def conversation_formats(table: DataFrame) -> DataFrame:
    """Formats ``table`` and reports what is read back from the result."""
    found = chat.format_conversations(table)
    turns = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    loss = F.array_join("loss_texts", "")
    return found.select("conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(F.array_join(turns, ""), 256).alias("turns_sha256"),
                        F.length(loss).cast("long").alias("loss_chars"), F.sha2(loss, 256).alias("loss_sha256"),
                        F.length("formatted").cast("long").alias("formatted_chars"))
