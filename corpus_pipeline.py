"""Prepare a crawled corpus for training: filter, deduplicate, mix and tokenize it.

Every stage takes the documents that the one before it kept and returns whole
rows; the last returns their tokens. Tables with nulls, repeated rows or no rows
pass through all stages.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from shardloom.llm import content_sort, quality_rules, raking, shingle_join, speculative_bpe
from shardloom.session import write_scratch_table


def keep_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop the documents that the base rule or a learned rule rejects."""
    return quality_rules.keep_good(docs, spark.read.parquet(f"{folder}/labels.parquet"))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of equal texts."""
    return content_sort.drop_copies(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group that shares most of its five-word shingles."""
    return shingle_join.keep_first(docs, words=5, percent=80)


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Sample documents so that languages, topics and sources have their target shares."""
    return raking.sample(docs)


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The token ids of every document, with digests that prove the round trip."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return speculative_bpe.encode_documents(docs, path, with_ids=True)


STAGES = [
    ("quality rules", keep_quality),
    ("exact copies", drop_exact_copies),
    ("near copies", drop_near_copies),
    ("source mix", mix_sources),
    ("token ids", encode),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to ``documents``; each stage reads what the one before it wrote."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        docs = write_scratch_table(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
