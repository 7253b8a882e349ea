"""Corpus preparation from raw documents to training shards, one written table per stage.

The stages run in this order; each works on all that the one before it kept:

1. drop the documents that the quality ranking rejects;
2. keep one document of every group of near copies (five-word shingles, 80 per cent);
3. drop documents that hold benchmark items;
4. mix the sources by weight, repeating or cutting documents;
5. deal the mix to shards of equal bytes.

All stages but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hirelens.llm import decontamination, jaccard_join, jobs, mixing, quality_ranker, sharding
from hirelens.sources.sinks import materialize
from hirelens.sources.tables import read_table
from hirelens.sources.workspace import new_folder


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    ranker = quality_ranker.learn_ranker(docs, read_table(spark, sf_dir, "labels"))
    return quality_ranker.accepted_documents(docs, ranker)


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return jaccard_join.without_near_copies(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    found = decontamination.contained_items(docs, read_table(spark, sf_dir, "benchmark"))
    return decontamination.clean_documents(docs, found)


def mix_by_source(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    mixed = mixing.mixed_documents(*mixing.mix_sources(docs, jobs.SOURCE_WEIGHTS))
    return mixed.withColumn("n_chars", F.length("text").cast("long"))


def deal_to_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return sharding.shard_documents(docs, jobs.SHARDS)


STAGES = [
    ("quality classifier", keep_good_documents),
    ("near copies", keep_one_of_near_copies),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("source mix", mix_by_source),
    ("sharding", deal_to_shards),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The sharded corpus made from ``documents`` in ``sf_dir``."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(spark, stage(spark, docs, sf_dir), new_folder(spark, "corpus-stage"))
    return docs
