"""Corpus jobs: (spark, tables_dir) -> DataFrame over the whole ``documents`` table."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hirelens.llm import (
    chunk_dedup,
    decontamination,
    jaccard_join,
    language_tagger,
    masked_lm,
    mixing,
    quality_ranker,
    quality_rules,
    ranked_search,
    sharding,
    token_blocks,
    toxicity,
)
from hirelens.llm.text import fold
from hirelens.sources.sinks import materialize
from hirelens.sources.tables import read_table
from hirelens.sources.workspace import new_folder

SOURCE_WEIGHTS = (3, 1, 2)
SHARDS = 8


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words the weighted mix of sources takes of every document, and for which of its shards."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "source", "text")
    return mixing.words_taken(*mixing.mix_sources(docs, SOURCE_WEIGHTS, keep=["doc_id"])).select(
        "row.doc_id", "size", "source_size", "target", "taken", "shards")


def shard_manifest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shard and slot of every document, with its size and the checksum of its text."""
    text = F.coalesce("text", F.lit(""))
    return sharding.shard_documents(read_table(spark, tables_dir, "documents").select("doc_id", "text"), SHARDS).select(
        "doc_id", sharding.row_bytes(F.col("text")).alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"),
        F.lit("bytes").alias("law"), "shard", F.col("slot").cast("long").alias("slot"),
        F.lit(None).cast("int").alias("grown_shard"))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality score of every document; labels of every fifth document (by id hash) are held out."""
    docs = read_table(spark, tables_dir, "documents")
    held_out = F.coalesce(fold(F.col("doc_id"), 5) == 0, F.lit(False))
    ranker = quality_ranker.learn_ranker(docs, read_table(spark, tables_dir, "labels").where(~held_out))
    return (docs.select("doc_id", held_out.alias("held_out"), ranker.score(F.col("text")).alias("score"))
            .withColumn("predicted", (F.col("score") >= quality_ranker.ACCEPT_SCORE).cast("int")))


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity score of every document; labels of every fourth document (by id hash) are held out."""
    docs = read_table(spark, tables_dir, "documents")
    held_out = F.coalesce(fold(F.col("doc_id"), 4) == 2, F.lit(False))
    model = toxicity.learn_toxicity(docs, read_table(spark, tables_dir, "labels").where(~held_out))
    return (docs.select("doc_id", held_out.alias("held_out"), model.score(F.col("text")).alias("score"))
            .withColumn("predicted", (F.col("score") >= toxicity.FLAG_SCORE).cast("int")))


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every benchmark item found in a document, with the share of the item that the document holds."""
    found = decontamination.contained_items(read_table(spark, tables_dir, "documents"),
                                            read_table(spark, tables_dir, "benchmark"))
    return found.select("doc_id", "item_id", "containment")


def rule_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts of every document and whether the certified quality rules keep it."""
    measures = materialize(spark, quality_rules.measure_documents(read_table(spark, tables_dir, "documents")),
                           new_folder(spark, "document-measures"))
    cutoffs = quality_rules.certified_cutoffs(measures, read_table(spark, tables_dir, "labels"))
    return quality_rules.judge_documents(measures, cutoffs).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every passage of a document that other documents hold too."""
    return chunk_dedup.repeated_spans(read_table(spark, tables_dir, "documents"))


def token_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Position, length and checksum of every document's token ids, read back from the written blocks.

    The tokenizer file lies in the folder that ``TOKENIZER_DIR`` names.
    """
    path = new_folder(spark, "token-blocks")
    token_blocks.write_token_blocks(read_table(spark, tables_dir, "documents"),
                                    os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), 2, path)
    return token_blocks.read_token_documents(spark, path).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def near_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The component of every document under links of 85 per cent common four-word shingles."""
    return jaccard_join.similar_documents(read_table(spark, tables_dir, "documents"), width=4, percent=85).select(
        "doc_id", "n_shingles", "component_id")


def language_model_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Summed and mean log-probability of every document's tokens under a model of the whole corpus."""
    docs = read_table(spark, tables_dir, "documents")
    frequent = masked_lm.frequent_words(docs)
    network = masked_lm.train(docs, frequent)
    return (docs.select("doc_id", masked_lm.log_likelihood(F.col("text"), frequent, network).alias("s"))
            .select("doc_id", "s.n_tokens", "s.log_prob",
                    F.try_divide("s.log_prob", "s.n_tokens").alias("mean_log_prob")))


def benchmark_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The twenty documents that match each benchmark item best, by words in common."""
    return ranked_search.search(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))


def document_language(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of every document; those of one fold in four (by id hash) teach nothing."""
    docs = read_table(spark, tables_dir, "documents")
    held_out = F.coalesce(fold(F.col("doc_id"), 4) == 2, F.lit(False))
    tagger = language_tagger.learn_languages(docs.where(~held_out))
    return (docs.select("doc_id", held_out.alias("held_out"), language_tagger.text_language(tagger, F.col("text")).alias("found"))
            .select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score"))
