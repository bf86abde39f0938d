"""Jobs over the stored corpus tables: each applies one operator to whole
tables and reduces its output to counts and digests that are easy to compare."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakemill.llm import byte_pairs, decontamination, language_id, near_duplicates, packing, quality_rules, repeated_passages, sanitization
from lakemill.llm import phrases, token_alignment, token_counts, toxicity
from lakemill.session import table_path


def _read(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, name))


def _remainder(divisor: int) -> F.Column:
    """A document's share of a fixed split: its id's CRC-32 modulo ``divisor``; -1 without an id."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % divisor, F.lit(-1))


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: words, words inside benchmark passages, and the items found."""
    found = decontamination.find_benchmark_words(_read(spark, folder, "documents"), _read(spark, folder, "benchmark"))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        decontamination.is_contaminated().alias("contaminated"))


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: words, words removed as repeats of earlier documents, and a digest of the rest."""
    kept = repeated_passages.remove_repeated_passages(_read(spark, folder, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: its words and the word pieces they are cut into."""
    return token_counts.count_tokens(_read(spark, folder, "documents"))


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every piece of every document with its place in a training sequence."""
    return packing.pack_documents(_read(spark, folder, "documents"))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Per document the class of equal and nearly equal texts it belongs to, named by its least id."""
    return near_duplicates.near_duplicate_classes(_read(spark, folder, "documents")).select("doc_id", "class_id")


def toxic_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Per document its probability of being toxic, learned from two thirds of the labels."""
    docs, labels = _read(spark, folder, "documents"), _read(spark, folder, "labels")
    model = toxicity.fit(docs, labels.where(_remainder(3) != 1))
    return toxicity.score(docs, model).select(
        "doc_id", (_remainder(3) == 1).alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"),
        F.size("passages").alias("n_passages"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Per document its predicted language, learned from four fifths of the documents."""
    docs = _read(spark, folder, "documents")
    model = language_id.fit(docs.where(_remainder(5) != 0))
    return language_id.identify(docs, model).select("doc_id", (_remainder(5) == 0).alias("held_out"), "lang_pred", "score")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Per document its counts, and whether it passes the quality rules."""
    return quality_rules.judge(_read(spark, folder, "documents")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "failed_rules")


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: personal data found, by kind, and the places of all that is replaced."""
    found = sanitization.sanitize(_read(spark, folder, "documents").select("doc_id", "text"))
    kinds = list(sanitization.PATTERNS)
    return found.select(
        "doc_id", *[F.size(sanitization.of_kind(F.col("spans"), kind)).cast("long").alias(f"n_{kind}") for kind in kinds],
        F.sha2(sanitization.span_list(F.col("spans"), kinds), 256).alias("base_sha256"),
        sanitization.span_list(F.col("spans"), [*kinds, "term", "removed"]).alias("spans"), F.sha2("clean_text", 256).alias("clean_sha256"))


def encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Per document digests of its token ids and of the text they decode to."""
    encoded = byte_pairs.encode(_read(spark, folder, "documents"))
    return byte_pairs.decode(encoded).select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"), F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))


def aligned_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Per document how two tokenizers' tokens of it meet, and how usual their links are in the corpus."""
    aligned = token_alignment.align_documents(_read(spark, folder, "documents"))
    return aligned.select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum",
        F.when(F.col("n_a") > 0, F.sha2("groups", 256)).otherwise("").alias("groups_sha256"))


def collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The phrases of each language whose words belong together most."""
    return phrases.mine_phrases(_read(spark, folder, "documents"))
