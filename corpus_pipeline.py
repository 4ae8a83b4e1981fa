"""Prepare a text corpus for training: filter, deduplicate, decontaminate, mask secrets, tokenize.

Each stage takes the session, the documents that the stage before it kept and
the tables folder. All but the last return the columns of `documents`.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from stargaze.llm import byte_bpe, decontamination, quality_rules, secret_scan, simhash
from stargaze.session import checkpoint_root, new_work_dir


def keep_good_quality(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Drop documents that the voting rules reject."""
    checkpoint_root(spark)
    return quality_rules.keep_good(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    checkpoint_root(spark)
    return simhash.keep_one_per_group(docs, shingle=3, max_distance=2)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Drop documents that hold a benchmark passage."""
    return decontamination.keep_clean(docs, spark.read.parquet(f"{tables}/benchmark.parquet"))


def mask_secrets(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Replace passwords, keys and other secrets in the texts."""
    checkpoint_root(spark)
    return secret_scan.mask(docs)


def encode_texts(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Add the token ids of each text."""
    ranks = byte_bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))
    return docs.withColumn("ids", byte_bpe.encode(spark, ranks, "text"))


STAGES = [
    ("quality rules", keep_good_quality),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("secrets", mask_secrets),
    ("byte-level BPE", encode_texts),
]


def run(spark: SparkSession, tables: str) -> DataFrame:
    """All stages over the documents table; each stage's result is written and read again."""
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    folder = new_work_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, tables).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
