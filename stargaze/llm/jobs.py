"""The corpus jobs over a tables folder: each takes the session and the folder and returns a DataFrame."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stargaze.llm import (byte_bpe, decontamination, language_model, quality_rules, repeated_text, secret_scan,
                          simhash, source_divergence, token_files, toxicity, url_filter, vector_codes)
from stargaze.llm.url_filter import Rule
from stargaze.session import checkpoint_root, new_work_dir


def _table(spark: SparkSession, tables: str, name: str) -> DataFrame:
    checkpoint_root(spark)
    return spark.read.parquet(f"{tables}/{name}.parquet")


def _vocabulary(name: str, folder: str | None) -> str:
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def quality_verdicts(spark: SparkSession, tables: str) -> DataFrame:
    """Which documents are worth keeping, judged by voting rules with learned accuracies?"""
    return quality_rules.judge(_table(spark, tables, "documents"))


def secrets(spark: SparkSession, tables: str) -> DataFrame:
    """Where do documents hold passwords, keys and other secrets?"""
    return secret_scan.scan(_table(spark, tables, "documents"))


def near_duplicates(spark: SparkSession, tables: str) -> DataFrame:
    """Which documents are near copies of one another?"""
    return simhash.components(_table(spark, tables, "documents"), shingle=3, max_distance=2)


def benchmark_leaks(spark: SparkSession, tables: str) -> DataFrame:
    """Which documents contain which benchmark passages?"""
    return decontamination.find(_table(spark, tables, "documents"), _table(spark, tables, "benchmark"))


def bpe_round_trip(spark: SparkSession, tables: str, vocabularies: str | None = None) -> DataFrame:
    """Encode every document with a byte-level vocabulary and decode it again; digests of both."""
    ranks = byte_bpe.read_ranks(_vocabulary("byte_bpe_multi_50k.tiktoken", vocabularies))
    encoded = _table(spark, tables, "documents").select("doc_id", byte_bpe.encode(spark, ranks, "text").alias("ids"))
    decoded = encoded.withColumn("decoded", byte_bpe.decode(spark, ranks, "ids"))
    return decoded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                          F.sha2(F.array_join("ids", ","), 256).alias("ids_sha256"),
                          F.sha2("decoded", 256).alias("decoded_sha256"))


def token_file_index(spark: SparkSession, tables: str, vocabularies: str | None = None) -> DataFrame:
    """Write all documents as token files in id order and read back each one's place and checksum."""
    folder = new_work_dir(spark, "token-files")
    token_files.write(_table(spark, tables, "documents"), folder, _vocabulary("word_bpe_49k.json", vocabularies), end_id=1)
    return token_files.index(spark, folder)


def toxicity_scores(spark: SparkSession, tables: str) -> DataFrame:
    """How likely is each document toxic? Learned from three quarters of the labels."""
    docs = _table(spark, tables, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    labels = _table(spark, tables, "labels").where(~held_out)
    scored = toxicity.score(docs, toxicity.learn(docs, labels))
    return scored.select("doc_id", held_out.alias("held_out"), "score",
                         F.when(F.col("score") >= 0.3, 1).otherwise(0).alias("predicted"), "passages")


def language_model_scores(spark: SparkSession, tables: str) -> DataFrame:
    """How probable is each document under a model of the documents that are not held out?"""
    docs = _table(spark, tables, "documents")
    held_out = F.coalesce(language_model.held_out(), F.lit(False))
    model, counted = language_model.learn(docs.where(~held_out))
    scored = language_model.score(docs, model, counted)
    return scored.select("doc_id", held_out.alias("held_out"), *scored.columns[1:])


def repeated_passages(spark: SparkSession, tables: str) -> DataFrame:
    """How much of each document repeats passages of earlier ones, and what is left without them?"""
    stripped = repeated_text.remove_repeated(_table(spark, tables, "documents"))
    return stripped.withColumn("kept_sha256", F.sha2("kept", 256)).drop("kept")


def source_audit(spark: SparkSession, tables: str) -> DataFrame:
    """How do the sources of each language differ from one another, and by which words?"""
    return source_divergence.audit(_table(spark, tables, "documents"))


def vector_code_table(spark: SparkSession, tables: str) -> DataFrame:
    """Short codes for all embeddings, with the error that they cost each vector and each label."""
    codes, books = vector_codes.encode(_table(spark, tables, "embeddings"), keep=["label"])
    return vector_codes.with_total_error(codes, "label").select(
        "vec_id", F.array_join(F.transform("code", lambda entry: F.lpad(F.lower(F.hex(entry)), 2, "0")), "").alias("code"),
        "error", "label_error", F.lit(vector_codes.digest(books)).alias("codebooks_sha256"))


#: Which addresses are known to be wanted or not; the longest rule that fits counts.
URL_RULES = [Rule("allow", "com", "/"), Rule("block", "example.com", "/en/"), Rule("allow", "www.example.com", "/en/"),
             Rule("block", "net", "/es/"), Rule("block", "net", "/fr/")]


def url_verdicts(spark: SparkSession, tables: str) -> DataFrame:
    """Which pages may be used, by their addresses alone?"""
    pages = _table(spark, tables, "pages")
    texts = pages.select(F.regexp_replace("html", r"<[^>]*>", " ").alias("text"))
    return url_filter.judge(pages, URL_RULES, texts)
